"""Grouping spelling variants: words that differ by one letter, under the commonest form.

The words form a trie, and so do the reversed words; their nodes are numbered. A word
cut before and after one of its letters gives a pair (node of the part before, node of
the part after), and a word cut between two letters gives another. Two words differ by
one letter exactly if such pairs are equal: both with the same letter left out
(replaced), or one with a letter left out and the other cut (inserted or deleted).

Letters are A to Z, a to z and U+00C0 to U+00FF, so at most 90 words share a pair.
"""

from __future__ import annotations

import re
import sys
from collections import Counter
from math import ceil, log, log2
from os.path import commonprefix

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.session import cut_lineage, ship_by_value

WORD = re.compile("[A-Za-zÀ-ÿ]+")
_GAP = re.compile("[^A-Za-zÀ-ÿ]|$")
_MOST_WORDS = 200_000
_STEP = 1 << 20


def count_words(texts: DataFrame, column: str, min_length: int = 6, min_count: int = 5) -> DataFrame:
    """Words of at least ``min_length`` letters found ``min_count`` times or more: ``word``, ``n``.

    Only A to Z are lower-cased. Null texts have no words.
    """
    def run(batches):
        counts: Counter[str] = Counter()

        def counted():
            long = {w: n for w, n in counts.items() if len(w) >= min_length}
            counts.clear()
            return pa.RecordBatch.from_pydict({"word": pa.array(long.keys(), pa.string()), "n": pa.array(long.values(), pa.int64())})

        for batch in batches:
            for text in batch.column(0):
                text = (text.as_py() or "").encode().lower().decode()
                start = 0
                while start < len(text):
                    end = _GAP.search(text, start + _STEP).start() if start + _STEP < len(text) else len(text)
                    counts.update(WORD.findall(text, start, end))
                    start = end
                if len(counts) > _MOST_WORDS:
                    yield counted()
        yield counted()

    found = texts.select(F.col(f"`{column}`").cast("string")).mapInArrow(run, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def number_nodes(words: DataFrame, column: str) -> DataFrame:
    """Each distinct word and its ``path``: the trie nodes from the root to the word's end.

    The words are sorted, so a word shares its first nodes with the one before it.
    Each part of the sort numbers its own nodes. Only the path of its first word can
    repeat nodes of earlier parts; ``heads``, one row for each part, puts those right.
    """
    def run(batches):
        part = TaskContext.get().partitionId()
        before, used = "", part << 40
        path = [used]
        for batch in batches:
            paths = []
            for word in batch.column(0).to_pylist():
                same, new = len(commonprefix((before, word))), len(word)
                path = path[:same + 1] + list(range(used + 1, used + 1 + new - same))
                used, before = used + new - same, word
                paths.append(path)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([part] * len(paths), pa.int64()), pa.array(paths, pa.list_(pa.int64()))],
                names=[column, "part", "path"])

    stored = cut_lineage(words.select(column).repartitionByRange(column).sortWithinPartitions(column).mapInArrow(
        run, f"{column} string, part long, path array<long>"))
    ends = stored.groupBy("part").agg(F.min(column).alias("first"), F.max(column).alias("last"),
                                      F.max_by("path", column).alias("path")).orderBy("part").collect()
    heads, before, way = [], "", []
    for end in ends:
        head = way[:len(commonprefix((before, end["first"]))) + 1]
        heads.append((end["part"], head))
        start = end["part"] << 40
        way = [head[i] if i < len(head) and node == start + i else node for i, node in enumerate(end["path"])]
        before = end["last"]
    heads = words.sparkSession.createDataFrame(heads, "part long, head array<long>")
    first = lambda node, i: node == F.shiftleft("part", 40) + i
    return stored.join(F.broadcast(heads), "part").select(
        column, F.transform("path", lambda node, i: F.coalesce(F.when(first(node, i), F.get("head", i)), node)).alias("path"))


def near_words(words: DataFrame) -> DataFrame:
    """How many words are one letter away from each word, and the commonest of them.

    Takes ``id`` (in the order of the words), ``n``, the word's ``letters`` and the paths
    ``forward`` and ``backward``; returns ``id``, ``n_near`` and ``best`` (``n``, ``minus_id``). Words
    without near words are left out.
    """
    length = F.size("forward") - 1
    letter = lambda i: F.get("letters", i)
    # In a row of equal letters, leaving out any gives the same word: the first one counts.
    starts = lambda i: (i == 0) | (letter(i) != letter(i - 1))
    pair = lambda i, rest, kind: F.struct(F.get("forward", i).alias("before"), F.get("backward", length - i - rest).alias("after"),
                                          kind.alias("kind"))
    left_out = F.transform(F.sequence(F.lit(0), length - 1), lambda i: pair(i, 1, F.when(starts(i), 1).otherwise(0)))
    cut = F.transform(F.sequence(F.lit(0), length), lambda i: pair(i, 0, F.lit(2)))
    rank = F.struct("n", (-F.col("id")).alias("minus_id"))
    pairs = words.select(rank.alias("word"), F.explode(F.concat(left_out, cut)).alias("pair"))
    of = lambda kinds: F.sort_array(F.collect_list(F.when(F.col("pair.kind").isin(kinds), F.col("word"))), asc=False)
    groups = pairs.groupBy("pair.before", "pair.after").agg(
        of([0, 1]).alias("replaced"), of([1]).alias("longer"), of([2]).alias("shorter"))

    link = lambda word, n, best: F.struct(word["minus_id"].alias("minus_id"), n.cast("long").alias("n_near"), best.alias("best"))
    other = lambda w: F.when(w == F.get("replaced", F.lit(0)), F.get("replaced", F.lit(1))).otherwise(F.get("replaced", F.lit(0)))
    links = F.concat(
        F.when(F.size("replaced") > 1, F.transform("replaced", lambda w: link(w, F.size("replaced") - 1, other(w)))).otherwise(F.array()),
        F.when(F.size("shorter") > 0, F.transform("longer", lambda w: link(w, F.lit(1), F.get("shorter", F.lit(0))))).otherwise(F.array()),
        F.when(F.size("longer") > 0, F.transform("shorter", lambda w: link(w, F.size("longer"), F.get("longer", F.lit(0))))).otherwise(F.array()))
    return groups.select(F.explode(links).alias("link")).groupBy((-F.col("link.minus_id")).alias("id")).agg(
        F.sum("link.n_near").alias("n_near"), F.max("link.best").alias("best"))


def group_variants(words: DataFrame, ratio: int = 5) -> DataFrame:
    """Put every word of ``words`` (``word``, ``n``) under the form that it is a variant of.

    A word's ``form`` is its commonest near word (ties: the first in the order of code
    points), if that is at least ``ratio`` times as common, else null. ``root`` follows the
    forms to the last. Returns ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.
    """
    words = cut_lineage(words.select("word", "n"))
    forward = number_nodes(words, "word").withColumnRenamed("path", "forward")
    backward = number_nodes(words.select(F.reverse("word").alias("turned")), "turned")
    backward = backward.select(F.reverse("turned").alias("word"), F.col("path").alias("backward"))
    # The node at a word's end is its own, and these nodes ascend with the words.
    numbered = cut_lineage(words.join(forward, "word").join(backward, "word")
                           .withColumns({"id": F.element_at("forward", -1), "letters": F.split("word", "")}))
    near = cut_lineage(numbered.select("id", "n").join(near_words(numbered), "id").select(
        "id", "n_near", F.when(F.col("best.n") >= ratio * F.col("n"), -F.col("best.minus_id")).alias("form")))

    # Each form is ``ratio`` times as common as the one before, which bounds the way to the root.
    ends = words.agg(F.min("n"), F.max("n")).first()
    steps = int(log(ends[1] / ends[0], ratio)) + 1 if ends[0] else 1
    roots = near.where(F.col("form").isNotNull()).select("id", F.col("form").alias("root"))
    for _ in range(ceil(log2(steps)) if steps > 1 else 0):
        further = roots.select(F.col("id").alias("root"), F.col("root").alias("next"))
        roots = cut_lineage(roots.join(further, "root", "left").select("id", F.coalesce("next", "root").alias("root")))

    names = numbered.select("id", "word", "n")
    named = lambda column, *more: names.select(F.col("id").alias(column), F.col("word").alias(f"{column}_word"), *more)
    return names.join(near, "id", "left").join(roots, "id", "left") \
        .join(named("form", F.col("n").alias("form_n")), "form", "left").join(named("root"), "root", "left") \
        .select("word", F.col("form_word").alias("form"), F.coalesce("root_word", "word").alias("root"), "n",
                F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n")


ship_by_value(sys.modules[__name__])
