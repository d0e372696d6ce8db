"""The corpus pipeline's stages on documents with columns named as the stages' own results."""

from __future__ import annotations

import corpus_pipeline
import pytest
from pyspark.sql import functions as F


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stages_pass_every_column_on(spark, sf0001, name, stage):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    docs = docs.withColumns({c: F.concat(F.lit(f"{c} of "), "doc_id") for c in ("measures", "verdict", "score", "mix", "predicted", "doc")})
    kept = stage(spark, docs, sf0001)
    assert kept.columns == docs.columns and 0 < kept.count() <= docs.count()
    assert kept.exceptAll(docs).isEmpty()
    assert stage(spark, docs.limit(0), sf0001).count() == 0


def test_pipeline_packs_what_the_stages_keep(spark, sf0001):
    packed = corpus_pipeline.run(spark, sf0001)
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 2048").isEmpty()
    assert 0 < packed.select("doc_id").distinct().count() < spark.read.parquet(f"{sf0001}/documents.parquet").count()
