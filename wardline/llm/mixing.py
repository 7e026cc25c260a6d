"""Mixing sources to target weights by pivotal dependent rounding.

Every source gets a target number of words. All its texts start with the same
expected number of copies, target / size of the source; the whole part is given
to each, and the fraction is settled by dependent rounding. Two texts exchange
probability so that the expected words stay the same and one of them ends at 0
or 1; the other goes on to the next pair. Blocks of texts are settled side by
side, and the one open text that each block leaves joins the next level of the
tree, until a source has one open text, which a weighted coin decides. So every
text keeps its expected number of copies, and a source misses its target by
less than one text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.llm.text import WORD_PATTERN, let
from wardline.session import cut_lineage

#: Texts that one step of the tree settles together.
BLOCK = 256


def word_count(text: Column) -> Column:
    """Number of words; null texts have none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def _unit(*parts: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) * F.lit(2.0 ** -53)


def source_targets(sizes: DataFrame, weights: list[float], share: float, most: float) -> DataFrame:
    """Add ``target`` to rows of (``source``, ``source_size``).

    The weights repeat over the sources in code-point order, nulls last. The
    targets add up to ``share`` times all sizes, in proportion to the weights;
    none exceeds ``most`` times its source, and what is cut off goes to the
    other sources by weight until none is above.
    """
    # Ranges of the order are numbered by separate tasks and shifted by the rows before them.
    order = F.col("source").asc_nulls_last()
    ranged = cut_lineage(sizes.repartitionByRange(order).withColumn("__range", F.spark_partition_id()))
    counts = {r["__range"]: r["count"] for r in ranged.groupBy("__range").count().collect()}
    before, shift = 0, []
    for k in sorted(counts):
        shift += [F.lit(k), F.lit(before)]
        before += counts[k]
    if not shift:
        return sizes.withColumn("target", F.lit(0.0))
    place = F.row_number().over(Window.partitionBy("__range").orderBy(order)) - 1 + F.create_map(*shift)[F.col("__range")]
    weight = F.array(*[F.lit(float(w)) for w in weights])[(place % len(weights)).cast("int")]
    ranked = cut_lineage(ranged.withColumn("__weight", weight).drop("__range"))

    limit = F.col("source_size") * float(most)
    total = share * (ranked.agg(F.sum("source_size")).first()[0] or 0)
    per_weight, capped = 0.0, -1
    while True:
        full = limit <= F.col("__weight") * per_weight
        r = ranked.agg(F.count_if(full), F.sum(F.when(full, limit).otherwise(0.0)),
                       F.sum(F.when(full, 0.0).otherwise(F.col("__weight")))).first()
        if r[0] == capped or not r[2]:
            break
        capped, per_weight = r[0], (total - r[1]) / r[2]
    target = F.least(limit, F.col("__weight") * per_weight) if r[2] else limit
    return ranked.withColumn("target", target).drop("__weight")


def _settle(block: Column, seed: Column) -> Column:
    """Settle an array of (size, key, chance) structs; at most one stays between 0 and 1."""
    def meet(state: Column, x: Column) -> Column:
        def exchange(p: Column) -> Column:
            a, b = state["open"], x
            rise, fall = p["rise"], p["fall"]
            up = _unit(a["key"], b["key"], seed) * (rise + fall) < fall
            a_full, a_empty = (1 - a["chance"]) * a["size"], a["chance"] * a["size"]
            b_full, b_empty = (1 - b["chance"]) * b["size"], b["chance"] * b["size"]
            new_a = F.when(up, F.when(rise >= a_full, 1.0).otherwise(a["chance"] + rise / a["size"])) \
                     .otherwise(F.when(fall >= a_empty, 0.0).otherwise(a["chance"] - fall / a["size"]))
            new_b = F.when(up, F.when(rise >= b_empty, 0.0).otherwise(b["chance"] - rise / b["size"])) \
                     .otherwise(F.when(fall >= b_full, 1.0).otherwise(b["chance"] + fall / b["size"]))
            return F.struct(_with(a, new_a).alias("a"), _with(b, new_b).alias("b"))

        def go_on(q: Column) -> Column:
            a_done = q["a"]["chance"].isin(0.0, 1.0)
            return F.struct(F.concat(state["done"], F.array(F.when(a_done, q["a"]).otherwise(q["b"]))).alias("done"),
                            F.when(a_done, q["b"]).otherwise(q["a"]).alias("open"))

        moved = F.struct(
            F.least((1 - state["open"]["chance"]) * state["open"]["size"], x["chance"] * x["size"]).alias("rise"),
            F.least(state["open"]["chance"] * state["open"]["size"], (1 - x["chance"]) * x["size"]).alias("fall"))
        return F.when(state["open"]["chance"].isin(0.0, 1.0),
                      F.struct(F.concat(state["done"], F.array(state["open"])).alias("done"), x.alias("open"))) \
                .otherwise(let(let(moved, exchange), go_on))

    kind = "struct<size:double,key:bigint,chance:double>"
    start = F.struct(F.array().cast(f"array<{kind}>").alias("done"), F.element_at(block, 1).cast(kind).alias("open"))
    return F.aggregate(F.slice(block, 2, F.greatest(F.size(block) - 1, F.lit(0))), start, meet,
                       lambda s: F.concat(s["done"], F.array(s["open"])))


def _with(x: Column, chance: Column) -> Column:
    return F.struct(x["size"].alias("size"), x["key"].alias("key"), chance.alias("chance"))


def round_copies(units: DataFrame, seed: int = 0, block: int = BLOCK) -> DataFrame:
    """Settle units of (``source``, ``key``, ``size``, ``chance``) to a ``chance`` of 0 or 1.

    Within a source the sum of size times chance stays the same but for the
    last open unit. Sizes are above zero and keys are unique within a source.
    """
    open_units, settled, level = units, None, 0
    while True:
        counts = open_units.groupBy("source").agg(F.ceil(F.count(F.lit(1)) / block).alias("__blocks"))
        # The large go first, so that small ones are left to take up the rest.
        item = F.struct(F.col("size").cast("double").alias("size"), "key", "chance")
        mine = (F.col("source").eqNullSafe(F.col("__source")))
        solved = cut_lineage(
            open_units.join(counts.withColumnRenamed("source", "__source"), mine)
            .groupBy("source", F.pmod(F.xxhash64("key", F.lit(seed), F.lit(level)), F.col("__blocks")).alias("__block"))
            .agg(F.sort_array(F.collect_list(item), asc=False).alias("__items"), F.first("__blocks").alias("__blocks"))
            .select("source", "__blocks", F.explode(_settle(F.col("__items"), F.lit(seed + level))).alias("u"))
            .select("source", "__blocks", "u.*"))
        last = solved.where("__blocks = 1").withColumn(
            "chance", F.when(_unit(F.col("key"), F.lit(seed), F.lit("last")) < F.col("chance"), 1.0).otherwise(0.0))
        rest = solved.where("__blocks > 1")
        done = last.unionByName(rest.where("chance in (0, 1)")).drop("__blocks")
        settled = done if settled is None else settled.unionByName(done)
        open_units, level = rest.where("chance not in (0, 1)").drop("__blocks"), level + 1
        if open_units.isEmpty():
            return settled


def plan_mix(texts: DataFrame, weights: list[float], share: float, most: float = 2.0, seed: int = 0) -> DataFrame:
    """Number of copies of each text in the mix.

    ``texts`` has ``source``, ``key`` (a hash of the row) and ``size`` in words.
    Returns one row for each ``key``: ``source_size``, ``target`` and ``copies``.
    Equal rows share a key and get the same number of copies each. Texts without
    words are drawn one by one, as they don't count towards a target.
    """
    units = cut_lineage(texts.groupBy("source", "key", "size").agg(F.count(F.lit(1)).alias("__rows")))
    sizes = units.groupBy("source").agg(F.sum(F.col("size") * F.col("__rows")).alias("source_size"))
    targets = cut_lineage(source_targets(sizes, weights, share, most))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(1.0)
    rated = units.join(targets.withColumnRenamed("source", "__source"),
                       F.col("source").eqNullSafe(F.col("__source"))).drop("__source") \
        .withColumn("__whole", F.floor(rate)).withColumn("chance", rate - F.floor(rate))
    part = (F.col("chance") > 0) & (F.col("size") > 0)
    drawn = round_copies(rated.where(part).select("source", "key", (F.col("size") * F.col("__rows")).alias("size"),
                                                  "chance"), seed)
    extra = F.coalesce(F.col("__up"), (_unit(F.col("key"), F.lit(seed)) < F.col("chance")).cast("double"))
    return rated.join(drawn.select("key", F.col("chance").alias("__up")), "key", "left") \
        .select("key", "source_size", "target", (F.col("__whole") + extra).cast("int").alias("copies"))


def row_key(docs: DataFrame, columns: list[str]) -> Column:
    return F.xxhash64(*[F.col(f"`{c}`") for c in columns], *[F.col(f"`{c}`").isNull() for c in columns])


def mix(docs: DataFrame, weights: list[float], share: float = 1.0, most: float = 2.0, seed: int = 0,
        text: str = "text", source: str = "source", id_column: str = "doc_id") -> DataFrame:
    """The mixed corpus: every row of ``docs`` as often as the mix takes it, columns unchanged.

    A null source is a source of its own; null and empty texts have no words.
    """
    keyed = docs.withColumn("__key", row_key(docs, [id_column, source, text]))
    slim = cut_lineage(keyed.select(F.col(f"`{source}`").alias("source"), F.col("__key").alias("key"),
                                    word_count(F.col(f"`{text}`")).alias("size")))
    copies = plan_mix(slim, weights, share, most, seed).where("copies > 0") \
        .select(F.col("key").alias("__key"), F.array_repeat(F.lit(0), F.col("copies")).alias("__copies"))
    return keyed.join(copies, "__key").withColumn("__copy", F.explode("__copies")).select(*[F.col(f"`{c}`") for c in docs.columns])
