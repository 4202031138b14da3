"""Per-second rollup of host samples and request latencies.

For each host and event second the rollup joins the last sample (cpu, mem)
with latency statistics of the requests measured in that second, and flags
an SLO violation when any request took ``slo_ms`` or more or the integer mean
reached it.

Shuffle plan: both sides are gathered by ``(series_id, ts)`` in as many tasks as
their size asks for, and de-duplicated, aggregated and joined there, so the whole
rollup costs one exchange per input.  Host samples need no de-duplication before
``max_by``, as a copy of the winning message is the same message.  A hot host
spreads over its many seconds, so no task holds a whole host.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slocast import SLO_MS
from slocast.functions.joins import gather, gather_tasks

KEY = ["series_id", "ts"]


def latest_stats(samples: DataFrame, with_counts: bool = True, tasks: int | None = None) -> DataFrame:
    """One (cpu, mem) per host and second; the greatest offset (then partition) wins.

    ``samples`` are parsed host samples, copies of one message allowed.  With
    ``with_counts`` a ``samples`` column counts distinct messages per second.
    """
    winner = F.max_by(F.struct("cpu", "mem"), F.struct("offset", "partition"))
    samples = gather(samples.select(*KEY, "cpu", "mem", "partition", "offset"), *KEY, tasks=tasks)
    if not with_counts:
        return (samples.groupBy(*KEY).agg(winner.alias("w"))
                .select(*KEY, "w.cpu", "w.mem"))
    return (samples.distinct().groupBy(*KEY).agg(winner.alias("w"), F.count(F.lit(1)).alias("samples"))
            .select(*KEY, "w.cpu", "w.mem", "samples"))


def response_rollup(responses: DataFrame, slo_ms: int = SLO_MS, count_zero: bool = False,
                    deduplicate: bool = True, tasks: int | None = None) -> DataFrame:
    """Latency sum, count, max, SLO-violating count and integer mean per host and second.

    0 ms replies are not counted unless ``count_zero``.  ``responses`` may hold
    copies of one message (same partition and offset); each message counts once.
    """
    df = responses if count_zero else responses.where(F.col("response_ms") > 0)
    if deduplicate:
        df = gather(df.select(*KEY, "response_ms", "partition", "offset"), *KEY, tasks=tasks).distinct()
    agg = df.groupBy(*KEY).agg(
        F.try_sum("response_ms").alias("summation"),
        F.count(F.lit(1)).alias("count"),
        F.max("response_ms").alias("max"),
        F.count_if(F.col("response_ms") >= slo_ms).alias("violations"),
    )
    return agg.withColumn("mean", F.expr("summation div count"))


def flag_slo(df: DataFrame, slo_ms: int = SLO_MS) -> DataFrame:
    """``violation = violations > 0 or mean >= slo_ms``."""
    return df.withColumn("violation", (F.col("violations") > 0) | (F.col("mean") >= slo_ms))


def join_rollup(stats: DataFrame, responses: DataFrame, slo_ms: int = SLO_MS,
                keep_zero_cpu: bool = False) -> DataFrame:
    """Inner join of the per-second sample and latency sides, flagged for SLO."""
    if not keep_zero_cpu:
        stats = stats.where(F.col("cpu") != 0)
    joined = stats.join(responses, KEY, "inner")
    return flag_slo(joined, slo_ms).select(
        "series_id", "ts", "cpu", "mem", "summation", "count", "max", "violations", "mean",
        "violation")


def rollup(samples: DataFrame, responses: DataFrame, slo_ms: int = SLO_MS,
           keep_zeros: bool = False) -> DataFrame:
    """Whole-history per-second rollup from parsed samples and latencies.

    ``keep_zeros`` keeps 0 ms replies in the statistics and zero-cpu seconds.
    """
    tasks = gather_tasks(samples, responses)
    stats = latest_stats(samples, with_counts=False, tasks=tasks)
    lat = response_rollup(responses, slo_ms=slo_ms, count_zero=keep_zeros, tasks=tasks)
    return join_rollup(stats, lat, slo_ms=slo_ms, keep_zero_cpu=keep_zeros)
