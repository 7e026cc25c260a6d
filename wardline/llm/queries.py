"""Whole-corpus jobs: each applies one operator to a table in ``tables_dir``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm import (languages, lines, mixing, near_duplicates, neighbours, quality_rules, ranking, sharding,
                          suffixes, tokens, topk)
from wardline.session import cut_lineage


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of every document's token ids and decoded text."""
    coded = tokens.encode(_table(spark, tables_dir, "documents"), tokens.default_tokenizer(),
                          keep=["doc_id"], decoded="decoded")
    return coded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded"), 256).alias("decoded_sha256"))


def shard_documents(spark: SparkSession, tables_dir: str, shards: int = 40) -> DataFrame:
    """Every document's shard and slot, and its shard once there is one shard more.

    The id and the number of shards decide (the ``key`` law), so that a new
    shard takes its documents from all others and nothing else moves.
    """
    docs = _table(spark, tables_dir, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"), F.lit("key").alias("law"))
    placed = sharding.assign(docs, ["doc_id"], dict.fromkeys(range(shards), 1.0), added={shards: 1.0})
    return sharding.number_slots(placed, ["doc_id", "size", "text_crc32"]).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of 150 % of the corpus takes from every document.

    Sources weigh 5, 2, 1 in turn, and none is repeated more than twice.
    """
    docs = _table(spark, tables_dir, "documents")
    texts = cut_lineage(docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"),
                                    mixing.row_key(docs, ["doc_id", "source", "text"]).alias("key")))
    plan = mixing.plan_mix(texts, [5, 2, 1], share=1.5, most=2.0)
    return texts.join(plan, "key").select("doc_id", "size", "source_size", "target",
                                          (F.col("size") * F.col("copies")).alias("taken"))


def drop_shared_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that 10 or more documents hold: counts and digest."""
    kept = lines.drop_shared_lines(_table(spark, tables_dir, "documents").select("doc_id", "text"), min_docs=10)
    return kept.select("doc_id", "n_lines", "n_dropped",
                       F.sha2(F.coalesce(F.col("text"), F.lit("")), 256).alias("kept_sha256"))


def judge_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts of every document and whether base limits and learned rules keep it."""
    counted = cut_lineage(quality_rules.with_counts(_table(spark, tables_dir, "documents").select("doc_id", "text"))
                          .drop("text"))
    labels = _table(spark, tables_dir, "labels").select("doc_id", "quality")
    rules = quality_rules.learn(counted.join(labels, "doc_id"))
    failed = quality_rules.base_failed()
    return counted.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                          failed.alias("base_failed"), (~failed & quality_rules.keeps(rules)).alias("kept"))


def _held_out(doc_id: str = "doc_id") -> Column:
    """A quarter of the documents, by a checksum of the id, from which nothing is learned."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def detect_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, by a model that learned from the documents not held out."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", "lang", _held_out().alias("held_out"))
    model = languages.train(docs.where(~F.col("held_out") & F.col("doc_id").isNotNull()))
    return languages.detect(docs.select("doc_id", "held_out", "text"), model, spans=False)


def rank_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels of those not held out."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", _held_out().alias("held_out"))
    measured = cut_lineage(ranking.with_features(docs))
    labels = _table(spark, tables_dir, "labels").select("doc_id", "quality")
    ranker = ranking.fit(measured.where(~F.col("held_out")).join(labels, "doc_id"))
    return measured.select("doc_id", "held_out", ranker.score(F.col("features"), at_threshold=0.7).alias("score")) \
        .withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 vectors with the highest inner product for every 50th vector."""
    vectors = _table(spark, tables_dir, "embeddings")
    index = topk.build_index(topk.quantised(vectors, "vec_id", "embedding", F.col("vec_id") % 50 == 0))
    return topk.search(index, 5).select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 vectors nearest to every 20th vector, found by their one-bit codes."""
    vectors = _table(spark, tables_dir, "embeddings")
    index = neighbours.build_index(vectors, "vec_id", "embedding", F.col("vec_id") % 20 == 0)
    return neighbours.search(index, 20).select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document: 85 % overlap of 3-word shingles."""
    groups = near_duplicates.group(_table(spark, tables_dir, "documents"), shingle_words=3, percent=85)
    return groups.select(F.col("id").alias("doc_id"), "n_shingles", "component_id", "kept")


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the strings of 200 bytes that occur twice or more: counts and digest."""
    kept = suffixes.remove_repeats(_table(spark, tables_dir, "documents").select("doc_id", "text"), length=200)
    return kept.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"),
                       F.sha2("text", 256).alias("kept_sha256"))
