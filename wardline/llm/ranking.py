"""Quality scores learned from preference pairs (Bradley-Terry).

Every document has a strength, a weighted sum of features of its text. Of a
good and a bad document, the good one is preferred with a probability that is
the logistic function of the difference of their strengths; the weights are
fitted to pairs of all labelled documents. All pairs would be too many, so a hash
deals the documents into groups, and each good one meets the bad ones of its group.
The threshold between good and bad is the quantile of strengths below which the bad
share of the labelled documents lies.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardline.llm import text as texts
from wardline.operators.ordering import edge_bucket, ordered_scan, quantile_edges
from wardline.session import cut_lineage, ship_by_value

#: Classes of ASCII characters whose shares are features; other bytes form one more class.
CLASSES = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789",
           b"#*$%&|<>", b"!?", b".,;:'\"-()", b"\n", b" \t\r\x0b\x0c"]
N_FEATURES = len(CLASSES) + 1 + 4


def text_features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of features for each text: shares of character classes and of repetition."""
    n, k = len(offsets) - 1, len(CLASSES) + 1
    kind = np.full(256, k - 1, np.int64)
    for i, chars in enumerate(CLASSES):
        kind[list(chars)] = i
    owner = np.repeat(np.arange(n) * k, np.diff(offsets))
    shares = np.bincount(owner + kind[data], minlength=n * k).reshape(n, k) / np.maximum(np.diff(offsets), 1)[:, None]

    starts, ends, text = texts.word_spans(data, offsets)
    words = texts.span_hash(texts.prefix_sums(data, True), starts, ends)
    n_words = np.bincount(text, minlength=n)
    runs, run_text = texts.shingles(words, text, 3)
    some = np.maximum(n_words, 1)
    return np.column_stack([
        np.sqrt(shares), np.log1p(n_words) / 10, np.bincount(text, ends - starts, n) / some / 10,
        _distinct(words, text, n) / some, _distinct(runs, run_text, n) / np.maximum(np.bincount(run_text, minlength=n), 1)])


def _distinct(values: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """Number of different values of each owner."""
    order = np.lexsort((values, owner))
    values, owner = values[order], owner[order]
    new = np.append(True, (values[1:] != values[:-1]) | (owner[1:] != owner[:-1]))[:len(values)]
    return np.bincount(owner[new], minlength=n)


def with_features(docs: DataFrame, text: str = "text", output: str = "features") -> DataFrame:
    """Replace the column ``text`` by the features of every whole text; nulls count as empty.

    An input column named like ``output``, in any case, is replaced.
    """
    keep = [c for c in docs.columns if c.lower() not in (text.lower(), output.lower())]
    source = docs.select(*[F.col(f"`{c}`") for c in keep], F.col(f"`{text}`").alias("__text"))
    schema = T.StructType([*source.schema.fields[:-1], T.StructField(output, T.ArrayType(T.DoubleType()))])

    def run(batches):
        for batch in batches:
            for part in texts.slices(batch, "__text"):
                found = text_features(*texts.text_bytes(part.columns[-1])).ravel()
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(part) + 1, dtype=np.int32) * N_FEATURES), pa.array(found))
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], lists], names=schema.names)

    return source.mapInArrow(run, schema)


def _strength(features: Column, weights) -> Column:
    return F.aggregate(F.zip_with(features, F.array(*map(F.lit, weights)), lambda x, w: x * w), F.lit(0.0), lambda a, x: a + x)


@dataclass
class Ranker:
    weights: list[float]
    threshold: float

    def score(self, features: Column, at_threshold: float = 0.7) -> Column:
        """Probability that the document is good; ``at_threshold`` exactly at the learned threshold."""
        shift = float(np.log(at_threshold / (1 - at_threshold)))
        return 1 / (1 + F.exp(-F.greatest(F.lit(-500.0), _strength(features, self.weights) - self.threshold + shift)))


def _pair_slopes(good: np.ndarray, bad: np.ndarray, n_good: np.ndarray, n_bad: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Slope and curvature of the logistic loss, summed over all pairs of a good and a bad row, as one flat array."""
    k = len(weights)
    slope, curve = np.zeros(k), np.zeros((k, k))
    for at in range(0, len(good), 1024):
        x, n = good[at:at + 1024], n_good[at:at + 1024]
        p = 1 / (1 + np.exp(-np.clip((x @ weights)[:, None] - bad @ weights, -500, 500)))
        pairs = n[:, None] * n_bad
        miss, bend = pairs * (1 - p), pairs * p * (1 - p)
        slope += miss.sum(axis=1) @ x - miss.sum(axis=0) @ bad
        cross = x.T @ bend @ bad
        curve += (x.T * bend.sum(axis=1)) @ x + (bad.T * bend.sum(axis=0)) @ bad - cross - cross.T
    return np.concatenate([[n_good.sum() * n_bad.sum()], slope, curve.ravel()])


def fit(labelled: DataFrame, label: str = "quality", features: str = "features", group_rows: int = 64,
        ridge: float = 1e-3, seed: int = 0) -> Ranker:
    """Fit on all documents with a 0/1 label; other labels are left out.

    Rows equal in label and features become one with a count, by which it weighs.
    A group holds about ``group_rows`` rows of the rarer label. With labels of one
    kind only, all documents get the same score.
    """
    rows = cut_lineage(labelled.where(F.col(label).isin(0, 1)).groupBy(F.col(label).cast("int").alias("good"), F.col(features).alias("x"))
                       .agg(F.count(F.lit(1)).alias("n")))
    kinds = {r["good"]: r for r in rows.groupBy("good").agg(F.count(F.lit(1)).alias("rows"), F.sum("n").alias("n")).collect()}
    if len(kinds) < 2:
        return Ranker([0.0] * N_FEATURES, 0.0)
    n_groups = max(1, min(r["rows"] for r in kinds.values()) // group_rows)
    group = F.pmod(F.xxhash64("x", "good", F.lit(seed)), F.lit(n_groups)).alias("group")
    sides = ["good_x", "good_n", "bad_x", "bad_n"]

    def pack(frame):
        found = []
        for kind in (1, 0):
            f = frame[frame["good"] == kind]
            found += [b"".join(x.tobytes() for x in f["x"]), f["n"].to_numpy(float).tobytes()]
        return pd.DataFrame([found], columns=sides)

    grouped = cut_lineage(rows.select(group, "good", "x", "n").groupBy("group")
                          .applyInPandas(pack, ", ".join(f"{c} binary" for c in sides)))

    weights = np.zeros(N_FEATURES)
    for _ in range(25):  # Newton steps of the logistic loss on differences
        def run(frames, weights=weights):
            total = np.zeros(1 + N_FEATURES + N_FEATURES ** 2)
            for frame in frames:
                for packed in zip(*(frame[c] for c in sides)):
                    good, n_good, bad, n_bad = map(np.frombuffer, packed)
                    total += _pair_slopes(good.reshape(-1, N_FEATURES), bad.reshape(-1, N_FEATURES), n_good, n_bad, weights)
            yield pd.DataFrame({"place": range(len(total)), "value": total})

        sums = grouped.mapInPandas(run, "place int, value double").groupBy("place").agg(F.sum("value").alias("value")).collect()
        total = np.array([r["value"] for r in sorted(sums)])
        n_pairs = max(total[0], 1.0)
        slope = total[1:1 + N_FEATURES] / n_pairs - ridge * weights
        curve = total[1 + N_FEATURES:].reshape(N_FEATURES, -1) / n_pairs + ridge * np.eye(N_FEATURES)
        step = np.linalg.solve(curve, slope)
        weights = weights + step
        if np.abs(step).max() < 1e-6:
            break

    # The two strengths between which the bad share of all documents ends.
    bad = kinds[0]["n"]
    strengths = cut_lineage(rows.select(_strength(F.col("x"), weights.tolist()).alias("strength"), "n")
                            .groupBy("strength").agg(F.sum("n").alias("copies")))
    ranked = ordered_scan(strengths, [], edge_bucket(F.col("strength"), quantile_edges(strengths, "strength")), [F.col("strength")], ["copies"])
    upto = F.col("_cum_copies")
    low, high = ranked.agg(F.min(F.when(upto >= bad, F.col("strength"))), F.min(F.when(upto > bad, F.col("strength")))).first()
    return Ranker(weights.tolist(), (low + high) / 2)


ship_by_value(texts)
ship_by_value(sys.modules[__name__])
