"""Streaming labeller: hold each prediction until its outcome is known, then label it once.

A record's label depends on the next ``horizon`` records only, so a micro-batch needs the last
``horizon`` records of each host from before it, and one more for the first score.  Labels and
reports come from the batch operators; the running report starts from totals that the micro-batch
before left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slocast import DEFAULT_THRESHOLD, HORIZON
from slocast.operators import evaluate as E
from slocast.sources.sinks import stored
from slocast.streaming.archive_stream import read_archive_stream
from slocast.streaming.tails import go_on, read_batch, write_batch

TOTALS_SCHEMA = "series_id string, tp bigint, fp bigint, tn bigint, fn bigint, lead bigint"


def label_next(out_dir: str, threshold: float = DEFAULT_THRESHOLD, horizon: int = HORIZON, every: int = 60):
    """What labels each micro-batch of archive lines, to be called with it and its number.

    Writes below ``out_dir`` the labels of records whose outcome it settles, and a report for every
    ``every``-th record.
    """
    def run(lines: DataFrame, batch_id: int) -> None:
        rows = go_on(lines, batch_id, out_dir, horizon + 1)
        settled = E.label_all(E.stand_in_score(rows), threshold, horizon).where(F.col("seq") > F.col("done") - horizon)
        labels = stored(E.label_records(settled), "labels")
        write_batch(labels, f"{out_dir}/labels", batch_id)
        before = read_batch(lines, f"{out_dir}/totals", batch_id - 1, TOTALS_SCHEMA)
        write_batch(E.running_report(labels, rows.where("seq > done"), every, horizon, before), f"{out_dir}/reports", batch_id)
        totals = before.unionByName(E.label_totals(labels)).groupBy("series_id") \
            .agg(*[F.sum(c).alias(c) for c in before.columns[1:]])
        write_batch(totals, f"{out_dir}/totals", batch_id)
    return run


def start_labeller(spark: SparkSession, archive_path: str, out_dir: str, checkpoint: str,
                   available_now: bool = True, max_files_per_trigger: int | None = None):
    lines = read_archive_stream(spark, archive_path, max_files_per_trigger)
    w = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(label_next(out_dir))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 second")
    return w.start()
