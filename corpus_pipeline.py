"""From raw documents to token ids: the corpus pipeline.

Each stage takes the documents that the one before it kept. Stage results are
written to the shared folder that ``spark.checkpoint.dir`` names and read again,
so a lost executor never costs more than the running stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardline.llm import lines, mixing, near_duplicates, quality_rules, tokens
from wardline.session import cut_lineage


def reject_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents that no rule learned from the labels rejects; short ones may be good."""
    labels = spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet").select("doc_id", "quality")
    rules = quality_rules.learn(quality_rules.with_counts(docs.select("doc_id", "text").join(labels, "doc_id")))
    return quality_rules.select_kept(docs, rules)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove lines that 10 or more documents hold."""
    return lines.drop_shared_lines(docs, min_docs=10).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its 5-word shingles."""
    return near_duplicates.deduplicate(docs, shingle_words=5, percent=80)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Mix as many words as there are, with sources weighing 5, 2, 1 in turn."""
    return mixing.mix(docs, [5, 2, 1], share=1.0, most=2.0)


def encode_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add the token ids of every text and the text that they decode to."""
    return tokens.encode(docs, tokens.default_tokenizer(), decoded="decoded")


STAGES = [
    ("quality rules", reject_low_quality),
    ("line dedup", drop_shared_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("source mix", mix_sources),
    ("token encoding", encode_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``tables_dir``."""
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, tables_dir))
    return docs
