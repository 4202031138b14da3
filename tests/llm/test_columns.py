"""Columns of the caller come out as they went in, whatever they are called."""

import pytest
from pyspark.sql import functions as F

from slocast.llm import mixing, near_duplicates, sharding

pipeline = pytest.importorskip("corpus_pipeline")

NAMES = ["_source", "_key", "_row", "_quality", "_at", "_rank", "_turn", "key", "row", "rank", "part", "block", "of", "at", "turn",
         "row_hash", "alone", "place", "quality", "found", "copy", "count"]


@pytest.fixture
def docs(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    return docs.withColumns({c: F.concat(F.lit(c), F.col("doc_id").cast("string")) for c in NAMES})


def unchanged(found, without=()):
    names = [c for c in NAMES if c not in without]
    assert set(names) <= set(found.columns)
    wrong = [~F.col(c).eqNullSafe(F.concat(F.lit(c), F.col("doc_id").cast("string"))) for c in names]
    rows = found.agg(F.count("*").alias("n"), F.count_if(F.exists(F.array(*wrong), lambda x: x)).alias("wrong")).first()
    assert rows["n"] > 0 and rows["wrong"] == 0


def test_operators(docs):
    unchanged(sharding.assign_shards(docs, 5))
    unchanged(mixing.mix_sources(docs, mixing.repetition_rates(docs)), without=["copy"])
    unchanged(near_duplicates.drop_near_duplicates(docs))


@pytest.mark.parametrize("name,stage", pipeline.STAGES, ids=[n for n, _ in pipeline.STAGES])
def test_pipeline_stages(spark, odd, docs, name, stage):
    found = stage(spark, docs, odd)
    assert found.columns[:len(docs.columns)] == docs.columns
    unchanged(found)
    assert stage(spark, docs.limit(0), odd).count() == 0
