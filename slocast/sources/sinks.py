"""File sinks: date-partitioned tables, JSON-lines archives, quarantine tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slocast.functions.time import utc_date
from slocast.session import scratch_path


def write_by_date(df: DataFrame, path: str, ts_col: str = "ts", mode: str = "overwrite") -> None:
    """Write a table partitioned by the UTC date of ``ts_col``.

    The writer sorts each task's rows by date locally; no task is handed a
    whole day, so a busy day is written by many tasks in parallel.
    """
    df.withColumn("date", utc_date(F.col(ts_col))).write.mode(mode).partitionBy("date").parquet(path)


def stored(df: DataFrame, name: str, partitions: list[str] | None = None) -> DataFrame:
    """``df`` written to a new table in the shared checkpoint folder and read back."""
    path = scratch_path(df.sparkSession, name)
    df.write.partitionBy(*partitions or []).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def no_rows(spark: SparkSession, schema) -> DataFrame:
    """An empty table that is known to be empty, so what it is joined or united with keeps its size estimate."""
    return spark.createDataFrame([], schema).limit(0)


def split_rejects(df: DataFrame, rejected: Column, name: str) -> DataFrame:
    """Write rows to ``rejected=true`` and ``rejected=false`` folders of a new table in one pass and read it back."""
    return stored(df.withColumn("rejected", rejected), name, ["rejected"])


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    df.write.mode(mode).parquet(path)


def deliver_alerts(events: DataFrame, path: str) -> None:
    """Append alert events to an alert sink folder (one file set per delivery, by UTC date)."""
    write_by_date(events, path, mode="append")
