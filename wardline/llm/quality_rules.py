"""Quality rules: a decision list learned from labelled documents.

Sequential covering learns one rule at a time for the documents to reject. A
rule grows by the threshold that leaves the purest part of the documents it
still covers, is pruned on documents that it didn't grow on, and
is kept if it is precise enough there; what it covers is then set aside. The
result is an ordered list of threshold conjunctions that reads as text and runs
as one conditional Spark expression.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.llm.text import WORD_PATTERN, let
from wardline.session import cut_lineage

SYMBOLS = r"[#*$%&|<>]"

#: Learnable features: a count of ``text_counts``, alone or for each unit of a second one.
FEATURES = {
    "n_words": ("n_words", None),
    "chars_per_word": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "repeated_share": ("n_repeat_words", "n_words"),
    "dup_lines_per_word": ("n_dup_lines", "n_words"),
    "capitals_per_char": ("n_capitals", "word_chars"),
    "exclamations_per_word": ("n_exclamations", "n_words"),
}


def feature(name: str) -> Column:
    """Value of a learnable feature; documents without words have shares of 0."""
    count, unit = FEATURES[name]
    return F.col(count).cast("double") if unit is None else F.coalesce(F.try_divide(count, unit), F.lit(0.0))


def repeated_words(words: Column, window: int = 3) -> Column:
    """Number of words that stand in a word window found twice or more in the text."""
    def covered(hashes: Column) -> Column:
        ranked = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def places(s: Column) -> Column:
            again = lambda x, k: F.coalesce(F.get(s, k - 1)["h"] == x["h"], F.lit(False)) \
                | F.coalesce(F.get(s, k + 1)["h"] == x["h"], F.lit(False))
            return F.sort_array(F.transform(F.filter(s, again), lambda x: x["i"]))

        start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
        grow = lambda acc, i: F.struct((i + window).alias("end"), (acc["n"] + i + window - F.greatest(i, acc["end"])).alias("n"))
        total = F.aggregate(let(ranked, places), start, grow, lambda acc: acc["n"])
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(total)

    def windows(w: Column) -> Column:
        hashes = F.transform(F.sequence(F.lit(0), F.size(w) - window),
                             lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(window)]))
        return F.when(F.size(w) < window, 0).otherwise(let(hashes, covered))

    return let(words, windows).cast("long")


def text_counts(text: Column) -> dict[str, Column]:
    """Counts from which quality is judged. A null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), F.lit(0))
    count = lambda pattern: F.regexp_count(text, F.lit(pattern)).cast("long")
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(WORD_PATTERN))
    measured = lambda w: F.struct(F.size(w).cast("long").alias("n_words"),
                                  F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
                                  repeated_words(w).alias("n_repeat_words"))
    return {"__words": let(words, measured), "n_symbols": count(SYMBOLS),
            "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
            "n_capitals": count("[A-Z]"), "n_exclamations": count("!")}


def with_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts of every whole text, replacing input columns of the same names."""
    made = text_counts(F.col(f"`{text}`"))
    inner = ["n_words", "word_chars", "n_repeat_words"]
    keep = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in {*made, *inner}]
    counted = docs.select(*keep, *[c.alias(n) for n, c in made.items()])
    return counted.select(*keep, *[F.col(f"__words.{n}").alias(n) for n in inner],
                          *[n for n in made if n != "__words"])


def base_failed(min_words: int = 50, most_repeated_percent: int = 50) -> Column:
    """Too short, or too many words in repeated passages."""
    return (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > most_repeated_percent * F.col("n_words"))


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = feature(self.feature)
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:g}"


Rules = list[tuple[Condition, ...]]


def keeps(rules: Rules) -> Column:
    """The verdict of a decision list: the first rule that holds rejects, else the text is kept."""
    verdict = None
    for rule in rules:
        holds = rule[0].column()
        for c in rule[1:]:
            holds &= c.column()
        verdict = F.when(holds, False) if verdict is None else verdict.when(holds, False)
    return F.lit(True) if verdict is None else verdict.otherwise(True)


def learn(labelled: DataFrame, label: str = "quality", max_rules: int = 8, max_conditions: int = 3,
          precision: float = 0.9, min_cover: int = 5, cuts: int = 24) -> Rules:
    """Learn the rules that reject documents labelled 0.

    ``labelled`` holds the columns of ``with_counts`` and a 0/1 label; other
    labels are left out. Each step counts labels by feature and threshold over
    all labelled documents that no earlier rule covers. ``precision`` is the
    least share of bad documents among those that a rule covers, on the half
    it grew on and on the other. Without labels of both kinds there are no rules.
    """
    rows = labelled.where(F.col(label).isin(0, 1)).select(
        *[feature(f).alias(f) for f in FEATURES], (F.col(label) == 0).cast("int").alias("bad"))
    # A third of the labelled rows is held back from growing and prunes.
    rows = cut_lineage(rows.withColumn("prune", F.pmod(F.xxhash64(*FEATURES), F.lit(3)) == 0))
    steps = [i / cuts for i in range(cuts + 1)]
    spread = {r["bad"]: r for r in rows.groupBy("bad").agg(
        *[F.percentile_approx(f, steps, 2000).alias(f) for f in FEATURES]).collect()}
    if len(spread) < 2:
        return []
    edges = {f: sorted({*spread[0][f], *spread[1][f]}) for f in FEATURES}
    # From here on only the place of each value among its thresholds counts.
    place = lambda f: F.size(F.filter(F.array(*map(F.lit, edges[f])), lambda e: e < F.col(f)))
    cells = cut_lineage(rows.select("bad", "prune", *[place(f).alias(f) for f in FEATURES])
                        .groupBy("prune", *FEATURES).agg(F.sum("bad").alias("bad"), F.sum(1 - F.col("bad")).alias("good")))

    rules: Rules = []
    while len(rules) < max_rules:
        rule = _grow(cells.where("not prune"), edges, max_conditions)
        rule = _prune(cells.where("prune"), edges, rule)
        holds = _cell_filter(rule, edges)
        seen = {r["prune"]: (r["bad"], r["good"]) for r in
                cells.where(holds).groupBy("prune").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")).collect()}
        bad, good = (sum(x[i] for x in seen.values()) for i in (0, 1))
        if not rule or bad < min_cover or any(b < precision * (b + g) for b, g in seen.values()):
            break
        rules.append(rule)
        cells = cells.where(~holds)
    return rules


def _cell_filter(rule: tuple[Condition, ...], edges: dict[str, list[float]]) -> Column:
    out = F.lit(True)
    for c in rule:
        k = edges[c.feature].index(c.threshold)
        out &= F.col(c.feature) > k if c.above else F.col(c.feature) <= k
    return out


def _grow(cells: DataFrame, edges: dict[str, list[float]], most: int) -> tuple[Condition, ...]:
    """Add the condition that leaves the purest cover until none makes it purer.

    Purity is the share of bad documents with one document of each kind added,
    so that of two pure covers the larger one wins.
    """
    rule: tuple[Condition, ...] = ()
    purity = lambda b, g: (b + 1) / (b + g + 2)
    reached = 0.0
    while len(rule) < most:
        pairs = F.explode(F.array(*[F.struct(F.lit(f).alias("f"), F.col(f).alias("k")) for f in edges])).alias("x")
        counts = cells.where(_cell_filter(rule, edges)).select(pairs, "bad", "good") \
            .groupBy("x.f", "x.k").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")).collect()
        first = [r for r in counts if r["f"] == next(iter(edges))]
        bad, good = sum(r["bad"] for r in first), sum(r["good"] for r in first)
        best = (max(reached, purity(bad, good)), None)
        for f, cut in edges.items():
            for k, threshold in enumerate(cut):
                low = [sum(r[n] for r in counts if r["f"] == f and r["k"] <= k) for n in ("bad", "good")]
                for above, cover in ((False, low), (True, (bad - low[0], good - low[1]))):
                    if purity(*cover) > best[0]:
                        best = (purity(*cover), Condition(f, above, threshold))
        if best[1] is None:
            break
        reached, rule = best[0], rule + (best[1],)
    return rule


def _prune(cells: DataFrame, edges: dict[str, list[float]], rule: tuple[Condition, ...]) -> tuple[Condition, ...]:
    """Drop final conditions that don't help on the documents held back."""
    if not rule:
        return rule
    sums = [F.sum(F.when(_cell_filter(rule[:n], edges), F.col(c)).otherwise(0)) for n in range(1, len(rule) + 1)
            for c in ("bad", "good")]
    found = [x or 0 for x in cells.agg(*sums).first()]
    worth = [(b - g) / (b + g) if b + g else -1.0 for b, g in zip(found[::2], found[1::2])]
    return rule[:worth.index(max(worth)) + 1]


def select_kept(docs: DataFrame, rules: Rules, text: str = "text") -> DataFrame:
    """Keep the documents that no rule rejects, all columns unchanged."""
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    counted = with_counts(docs.select(row.alias("__row"), F.col(f"`{text}`").alias("text")))
    return counted.where(keeps(rules)).select("__row.*")
