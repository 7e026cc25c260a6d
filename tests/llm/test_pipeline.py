"""The corpus pipeline on the small tables: every stage's decisions take effect."""

from pyspark.sql import functions as F

import corpus_pipeline
from wardline.llm import tokens


def test_stages(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.cut_lineage(stage(spark, docs, small_dir))
        assert docs.columns == columns, name
        after = docs.count()
        assert 0 < after <= (before if name != "source mix" else 2 * before), name
        before = after
    coded = tokens.encode(docs, tokens.default_tokenizer(), decoded="decoded")
    assert coded.where(F.coalesce("text", F.lit("")) != F.col("decoded")).count() == 0


def test_odd_rows(spark, odd_dir):
    assert corpus_pipeline.run(spark, odd_dir).count() > 0
