"""From raw documents to training shards: filter, deduplicate, decontaminate, mix and shuffle.

Each stage reads the table that the stage before it wrote, so a failed run can go on from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slocast.llm import decontaminate, mixing, near_duplicates, quality_rules, sharding
from slocast.llm.batches import free_name
from slocast.sources.sinks import stored
from slocast.sources.tables import table_path

SHARDS = 24


def keep_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules.  Null and empty texts don't; repeated rows are judged alike."""
    name = free_name(docs, "quality")
    measured = quality_rules.measure_quality(docs, quality_rules.language_references(docs), name=name)
    return measured.where(quality_rules.is_prose(measured[name])).drop(name)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near-duplicates, and of repeated rows.  Texts without words all stay."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a notable share of benchmark items.  Null and empty texts have none."""
    benchmark = spark.read.parquet(table_path(sf_dir, "benchmark"))
    name = free_name(docs, "found")
    marked = decontaminate.mark_contamination(docs, benchmark, name=name)
    return marked.where(~decontaminate.is_contaminated(marked[name])).drop(name)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated so that large and small sources are drawn together.  Those without a source are one."""
    plain = docs.withColumnsRenamed({c: free_name(docs, "copy_") for c in docs.columns if c.lower() == "copy"})
    mixed = mixing.mix_sources(plain, mixing.repetition_rates(docs)).drop("copy")
    return mixed.toDF(*docs.columns)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with the shard and slot that a uniform shuffle gives them, whatever their values."""
    return sharding.assign_shards(docs, SHARDS)


STAGES = [
    ("quality rules", keep_prose),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``, each written and read again."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
