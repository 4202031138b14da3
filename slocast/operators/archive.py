"""Replay the JSON-lines rollup archive into numbered per-host records.

A line is one of:

* a **record**: a JSON object whose ``timestamp``, ``violations`` and ``mean``
  are integers (JSON numbers or quoted decimal strings) and whose ``cpu`` and
  ``mem`` are numbers or quoted numbers;
* **missing metric**: a JSON object whose ``cpu`` or ``mem`` is absent, null,
  ``"None"`` or ``"null"`` -- dropped, as model training and testing skip them;
* a **reject**: anything else (blank, torn, non-numeric), kept for inspection.

When several records share ``(series_id, timestamp)`` the greatest ``line_id``
wins (a re-written second supersedes the earlier line).  Records are numbered
``seq`` = 1, 2, ... by time within the series; gaps in time are not filled, so
everything downstream counts records, not seconds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slocast import SLO_MS
from slocast.functions.joins import gather
from slocast.functions.parsing import epoch_to_timestamp, strict_long, strict_number, trim_space
from slocast.operators.rollup import flag_slo
from slocast.operators.sequence import number_rows, time_block
from slocast.sources.sinks import stored

# The fields that a record is made of; others are skipped unread.
RECORD_FIELDS = ["timestamp", "cpu", "mem", "violations", "mean"]
# Every field is read as text so that quoted and bare numbers, nulls and the
# strings "None"/"null" can be told apart by explicit rules.  Turning a number
# into text is most of the work of reading a line.
LINE_SCHEMA = "array<struct<" + ", ".join(f"`{f}`: string" for f in RECORD_FIELDS) + ">>"
RECORD_COLUMNS = ["series_id", "seq", "ts", "cpu", "mem", "violations", "mean", "violation"]


def _missing(c: Column) -> Column:
    return c.isNull() | c.isin("None", "null")


def classify_lines(archive: DataFrame) -> DataFrame:
    """Add ``kind`` ('record', 'missing_metric', 'reject') and typed fields to each line."""
    # Read as the first of two list elements, so that text after the object, or a second object, shows.
    parsed = F.from_json(F.concat(F.lit("["), "line", F.lit(",{}]")), LINE_SCHEMA, {"allowSingleQuotes": "false"})
    is_one = F.startswith(trim_space(F.col("line")), F.lit("{"))
    only = F.transform(F.array(parsed), lambda x: F.when((F.size(x) == 2) & is_one, x[0]))
    # A generated column is computed once, where a projected one is copied into every use of its fields.
    df = archive.select("line_id", "series_id", "line", F.explode(only).alias("o"))
    is_object = F.col("o").isNotNull()
    epoch = strict_long(F.col("o.timestamp"))
    violations = strict_long(F.col("o.violations"))
    mean = strict_long(F.col("o.mean"))
    cpu = strict_number(F.col("o.cpu"))
    mem = strict_number(F.col("o.mem"))
    ts = epoch_to_timestamp(epoch)
    dropped = is_object & (_missing(F.col("o.cpu")) | _missing(F.col("o.mem")))
    record = (is_object & ~dropped & ts.isNotNull() & violations.isNotNull() & mean.isNotNull()
              & cpu.isNotNull() & mem.isNotNull())
    kind = (F.when(dropped, F.lit("missing_metric"))
            .when(record, F.lit("record"))
            .otherwise(F.lit("reject")))
    return df.select(
        "line_id", "series_id", "line", kind.alias("kind"), ts.alias("ts"),
        cpu.alias("cpu"), mem.alias("mem"), violations.alias("violations"), mean.alias("mean"),
    )


def latest_records(classified: DataFrame) -> DataFrame:
    """One record per ``(series_id, ts)``: the line with the greatest ``line_id``."""
    recs = gather(classified.where(F.col("kind") == "record").drop("kind", "line"), "series_id", "ts")
    best = F.max_by(F.struct("line_id", "cpu", "mem", "violations", "mean"), F.col("line_id"))
    return (recs.groupBy("series_id", "ts").agg(best.alias("r"))
                .select("series_id", "ts", "r.line_id", "r.cpu", "r.mem", "r.violations", "r.mean"))


def number_records(records: DataFrame) -> DataFrame:
    """``seq`` = 1-based rank by ``ts`` within the series, computed per day block."""
    return number_rows(records, "series_id", ["ts"], time_block(F.col("ts")))


def replay_archive(archive: DataFrame, slo_ms: int = SLO_MS) -> DataFrame:
    """Numbered records ``series_id, seq, ts, cpu, mem, violations, mean, violation``."""
    return replay_lines(classify_lines(archive), slo_ms)


def replay_lines(classified: DataFrame, slo_ms: int = SLO_MS) -> DataFrame:
    """Numbered records among classified archive lines."""
    # Written once, as numbering reads them twice.
    recs = stored(latest_records(classified), "latest-records")
    return flag_slo(number_records(recs), slo_ms).select(*RECORD_COLUMNS)


def archive_rejects(archive: DataFrame) -> DataFrame:
    """Lines that are neither records nor lines with a missing metric."""
    return (classify_lines(archive).where(F.col("kind") == "reject")
            .select("line_id", "series_id", "line"))


def archive_quality_report(archive: DataFrame) -> DataFrame:
    """Per-host line accounting and the seconds missing between first and last record.

    ``lines = rejected + missing_metric + superseded + records``.
    """
    c = classify_lines(archive)
    per_kind = c.groupBy("series_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("kind") == "reject").alias("rejected"),
        F.count_if(F.col("kind") == "missing_metric").alias("missing_metric"),
        F.count_if(F.col("kind") == "record").alias("record_lines"),
    )
    kept = latest_records(c).groupBy("series_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
    )
    span = F.floor((F.unix_micros("last_ts") - F.unix_micros("first_ts")) / 1_000_000) + 1
    return (per_kind.join(kept, "series_id", "left")
            .select(
                "series_id", "lines", "rejected", "missing_metric",
                (F.col("record_lines") - F.coalesce("records", F.lit(0))).alias("superseded"),
                F.coalesce("records", F.lit(0)).alias("records"),
                "first_ts", "last_ts",
                F.coalesce((span - F.col("records")).cast("bigint"), F.lit(0)).alias("missing_seconds"),
            ))
