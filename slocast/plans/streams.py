"""Streaming jobs run to completion over recorded inputs (``availableNow`` triggers).

Each job keeps its checkpoint below its output folder, so running it again
with the same folders resumes where it stopped instead of starting over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slocast.operators import archive as A
from slocast.plans.telemetry import rollup_frame, rollup_wire
from slocast.session import scratch_path
from slocast.sources.archive import read_rollup_lines, write_rollup_archive
from slocast.sources.tables import table_path
from slocast.sources.topics import read_topic_dump
from slocast.sources.versioned import path_exists
from slocast.streaming import alerts, labeller, rollup_service

EVENT_SCHEMA = "series_id string, seq long, kind string, ts timestamp, model string"
LABEL_SCHEMA = ("series_id string, seq long, alarm boolean, violation boolean, label string, "
                "lead_score int, lead_records int")
REPORT_SCHEMA = ("series_id string, seq long, tp long, fp long, tn long, fn long, "
                 "avg_lead_score double, accuracy double")


def read_folder(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Everything a streaming sink wrote below ``path`` (empty if nothing yet)."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    cols = [c.split(" ")[0] for c in schema.split(", ")]
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(path).select(*cols)


def run_rollup_service(spark: SparkSession, tables_dir: str, out_dir: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    q = rollup_service.start_rollup_service(
        spark, table_path(tables_dir, "stat_messages"), table_path(tables_dir, "response_messages"),
        out_dir, f"{out_dir}/_checkpoint", max_files_per_trigger=max_files_per_trigger)
    messages = [read_topic_dump(spark, table_path(tables_dir, t), True, max_files_per_trigger)
                for t in ("stat_messages", "response_messages")]
    rejects = rollup_service.start_reject_sink(*messages, f"{out_dir}/rejects", f"{out_dir}/_rejects_checkpoint")
    q.awaitTermination()
    rejects.awaitTermination()
    return rollup_service.read_service_rollups(spark, out_dir)


def stream_rollup_service(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming per-second rollup of both topics with a 6 s watermark, published and archived."""
    return run_rollup_service(spark, tables_dir, scratch_path(spark, "stream_rollup_service"))


def run_alert_feed(spark: SparkSession, archive_path: str, out_dir: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    q = alerts.start_alert_feed(spark, archive_path, out_dir, f"{out_dir}/_checkpoint",
                                max_files_per_trigger=max_files_per_trigger)
    q.awaitTermination()
    return read_folder(spark, f"{out_dir}/events", EVENT_SCHEMA)


def stream_alert_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming alarm and violation events over the rollup archive."""
    return run_alert_feed(spark, table_path(tables_dir, "rollup_archive"),
                          scratch_path(spark, "stream_alert_events"))


def run_labeller(spark: SparkSession, archive_path: str, out_dir: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    q = labeller.start_labeller(spark, archive_path, out_dir, f"{out_dir}/_checkpoint",
                                max_files_per_trigger=max_files_per_trigger)
    q.awaitTermination()
    return read_folder(spark, f"{out_dir}/labels", LABEL_SCHEMA)


def stream_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final labels emitted once each by the streaming labeller."""
    return run_labeller(spark, table_path(tables_dir, "rollup_archive"),
                        scratch_path(spark, "stream_label"))


def run_violation_feed(spark: SparkSession, responses_path: str, out_dir: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Deliver an event per slow request that arrived since the last run; returns all events so far."""
    messages = read_topic_dump(spark, responses_path, True, max_files_per_trigger)
    q = alerts.start_violation_feed(messages, f"{out_dir}/events", f"{out_dir}/_checkpoint")
    q.awaitTermination()
    return alerts.violation_table(spark, f"{out_dir}/events").read()


def violating_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One event for each request that broke the latency objective."""
    return run_violation_feed(spark, table_path(tables_dir, "response_messages"),
                              scratch_path(spark, "violating_requests"))


def run_archive_replay(spark: SparkSession, archive_path: str, out_dir: str) -> DataFrame:
    """Take in the archive lines appended since the last run; returns the numbered records of all so far."""
    lines = A.classify_lines(read_rollup_lines(spark, archive_path, stream=True))
    lines.writeStream.format("parquet").option("path", f"{out_dir}/lines") \
        .option("checkpointLocation", f"{out_dir}/_checkpoint").trigger(availableNow=True).start().awaitTermination()
    return A.replay_lines(spark.read.schema(lines.schema).parquet(f"{out_dir}/lines"))


def replay_live_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the rollup of both topics as JSON lines and replay them as a stream into numbered records."""
    out = scratch_path(spark, "replay-live-archive")
    write_rollup_archive(rollup_wire(rollup_frame(spark, tables_dir)), f"{out}/archive")
    records = run_archive_replay(spark, f"{out}/archive", out)
    return records.select("series_id", "seq", "ts", "cpu", "mem", "violations", "mean", "violation")
