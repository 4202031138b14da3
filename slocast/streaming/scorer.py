"""Scoring records with the load model as they arrive.

A context needs the two records before, so each micro-batch leaves the last two of every
host in a table named after it, which the next one reads.  A batch that is run again
reads and writes the same tables, so a restart neither loses nor repeats scores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slocast import DEFAULT_THRESHOLD
from slocast.operators.archive import classify_lines, latest_records
from slocast.operators.transitions import STEPS, cpu_level, score_levels
from slocast.sources.sinks import no_rows
from slocast.sources.versioned import path_exists
from slocast.streaming.archive_stream import read_archive_stream

# Any of eight scores raises a live alarm, so each has to be clearer than a single one.
LIVE_THRESHOLD = 0.85
LAST_SCHEMA = "series_id string, ts timestamp, cpu double"
SCORE_SCHEMA = ("series_id string, ts timestamp, cpu double, score double, scores array<double>, "
                "forecasts array<double>, alarm boolean")
PREDICTION_SCHEMA = ("series_id string, ts timestamp, cpu int, mean bigint, violation boolean, scores array<double>, "
                     "alarm boolean")


def _score_next(fresh: DataFrame, batch_id: int, model: DataFrame, out_dir: str, finish) -> None:
    """Score records later than those of earlier micro-batches and write what ``finish`` makes of them."""
    spark = fresh.sparkSession
    before = f"{out_dir}/last/{batch_id - 1}"
    last = spark.read.schema(LAST_SCHEMA).parquet(before) if path_exists(spark, before) \
        else no_rows(spark, LAST_SCHEMA)
    reached = last.groupBy("series_id").agg(F.max("ts").alias("reached"))
    fresh = fresh.join(reached, "series_id", "left").where("reached is null or ts > reached").drop("reached")
    rows = fresh.withColumn("fresh", F.lit(True)) \
        .unionByName(last.withColumn("fresh", F.lit(False)), allowMissingColumns=True).persist()
    try:
        # One host's records of one micro-batch, which are sorted on disk where they are many.
        in_time = Window.partitionBy("series_id").orderBy("ts")
        level = cpu_level(F.col("cpu"))
        levels = rows.withColumns({"level": level, "before": F.lag(level, 1).over(in_time),
                                   "earlier": F.lag(level, 2).over(in_time)}).where("fresh")
        finish(score_levels(levels, model)).write.mode("overwrite").parquet(f"{out_dir}/scores/batch_id={batch_id}")
        newest = F.row_number().over(Window.partitionBy("series_id").orderBy(F.col("ts").desc()))
        rows.withColumn("n", newest).where("n <= 2").select("series_id", "ts", "cpu") \
            .write.mode("overwrite").parquet(f"{out_dir}/last/{batch_id}")
    finally:
        rows.unpersist()


def _score_lines(model: DataFrame, out_dir: str, threshold: float):
    def finish(scored: DataFrame) -> DataFrame:
        return scored.withColumn("alarm", F.coalesce(F.col("score") > threshold, F.lit(False))) \
            .select("series_id", "ts", "cpu", "score", "scores", "forecasts", "alarm")

    def run(batch: DataFrame, batch_id: int) -> None:
        fresh = latest_records(classify_lines(batch)).select("series_id", "ts", "cpu")
        _score_next(fresh, batch_id, model, out_dir, finish)
    return run


def score_rollups(model: DataFrame, out_dir: str, threshold: float = LIVE_THRESHOLD):
    """What scores each micro-batch of rollups, to be called with it and its number.

    Writes a prediction per second below ``out_dir/scores`` and its alarms below
    ``out_dir/alerts``.  ``scores`` says how unexpected the second is and how unsure the next
    seven are: 1 after a context never seen, 0 while there are no earlier seconds to judge by,
    and null for hosts that were not learnt.  Any of them above ``threshold`` raises the alarm,
    except on a host's first second.
    """
    def finish(scored: DataFrame) -> DataFrame:
        unsure = F.when(F.col("before").isNotNull(), 1.0).otherwise(0.0)
        own = F.array(F.coalesce("score", F.lit(0.0)))
        ahead = F.transform(F.slice("scores", 2, STEPS), lambda x: F.coalesce(x, unsure))
        alarm = F.col("before").isNotNull() & F.exists("scores", lambda x: x > threshold)
        return scored.withColumn("scores", F.when(F.col("known"), F.concat(own, ahead))) \
            .withColumn("alarm", F.coalesce(alarm, F.lit(False))) \
            .select("series_id", "ts", F.col("cpu").cast("int").alias("cpu"), "mean", "violation", "scores", "alarm")

    def run(batch: DataFrame, batch_id: int) -> None:
        _score_next(batch.select("series_id", "ts", "cpu", "mean", "violation"), batch_id, model, out_dir, finish)
        done = batch.sparkSession.read.schema(PREDICTION_SCHEMA).parquet(f"{out_dir}/scores/batch_id={batch_id}")
        done.where("alarm").write.mode("overwrite").parquet(f"{out_dir}/alerts/batch_id={batch_id}")
    return run


def start_scorer(spark: SparkSession, archive_path: str, model: DataFrame, out_dir: str, checkpoint: str,
                 threshold: float = DEFAULT_THRESHOLD, max_files_per_trigger: int | None = None):
    """Score archive lines that arrive below ``archive_path``; returns the StreamingQuery.

    A record that is not later than the last one scored for its host is left out.
    """
    lines = read_archive_stream(spark, archive_path, max_files_per_trigger)
    return lines.writeStream.option("checkpointLocation", checkpoint) \
        .foreachBatch(_score_lines(model, out_dir, threshold)).trigger(availableNow=True).start()


def read_scores(spark: SparkSession, out_dir: str, schema: str = SCORE_SCHEMA) -> DataFrame:
    """Everything scored so far."""
    if not path_exists(spark, f"{out_dir}/scores"):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{out_dir}/scores").drop("batch_id")
