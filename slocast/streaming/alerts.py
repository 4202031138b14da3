"""Streaming alert feed: one event per alarm and per violating record, as records arrive.

The stand-in score needs only the record before, so an alarm is decided the moment its record arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slocast import DEFAULT_THRESHOLD, SLO_MS
from slocast.operators import evaluate as E
from slocast.operators.messages import classify_response_messages
from slocast.sources.versioned import PartitionedTable, merge_batches
from slocast.streaming.archive_stream import read_archive_stream
from slocast.streaming.tails import go_on, write_batch

VIOLATION_SCHEMA = "series_id string, ts timestamp, response_ms long, partition int, offset long"


def deliver_next(out_dir: str, threshold: float = DEFAULT_THRESHOLD):
    """What writes the alarm and violation events of each micro-batch of archive lines below ``out_dir/events``."""
    def run(lines: DataFrame, batch_id: int) -> None:
        scored = E.stand_in_score(go_on(lines, batch_id, out_dir, keep=1))
        write_batch(E.alert_events(E.raise_alarms(scored, threshold).where("seq > done")), f"{out_dir}/events", batch_id)
    return run


def start_alert_feed(spark: SparkSession, archive_path: str, out_dir: str, checkpoint: str,
                     available_now: bool = True, max_files_per_trigger: int | None = None):
    lines = read_archive_stream(spark, archive_path, max_files_per_trigger)
    w = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(deliver_next(out_dir))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 second")
    return w.start()


def violation_table(spark: SparkSession, path: str) -> PartitionedTable:
    """The delivered events of ``start_violation_feed``."""
    return PartitionedTable(spark, path, T._parse_datatype_string(VIOLATION_SCHEMA))


def start_violation_feed(responses: DataFrame, path: str, checkpoint: str, slo_ms: int = SLO_MS):
    """Deliver each valid message of a stream with ``slo_ms`` or more once to the table at ``path``; returns the StreamingQuery.

    Messages count however late they come.
    """
    slow = classify_response_messages(responses).where(F.col("reason").isNull() & (F.col("response_ms") >= slo_ms))
    deliver = merge_batches(violation_table(responses.sparkSession, path), ["partition", "offset"])
    return slow.select("series_id", "ts", "response_ms", "partition", "offset").writeStream.foreachBatch(deliver) \
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
