"""Parse the two telemetry topics into typed rows and quarantine the rest.

Wire formats (comma separated, one message per sample or per served request):

* ``stats``         ``epoch,cpu,mem``   -- one host sample per second
* ``responsetime``  ``millis,epoch``    -- one served request; time comes second

A message is identified by ``(topic, partition, offset)``; rows that repeat a
message are copies of it.  Every message ends in exactly one of the parsed
outputs or the rejects output, with a reason, so a bad line never stops a job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slocast.functions.joins import gather
from slocast.functions.parsing import epoch_to_timestamp

MESSAGE_ID = ["topic", "partition", "offset"]


# Whole-value shapes: integers separated by commas, white space allowed around each of them.
STATS_SHAPE = r"^\s*-?[0-9]+\s*,\s*-?[0-9]+\s*,\s*-?[0-9]+\s*\z"
RESPONSE_SHAPE = r"^\s*-?[0-9]+\s*,\s*-?[0-9]+\s*\z"


def _with_fields(raw: DataFrame, shape: str, **types: str) -> DataFrame:
    """Message columns and ``o``, the comma-separated fields of the value by name and type; null if it has another shape.

    A field is null if its number is out of range.  Casts ignore white space around a number.
    """
    text = F.col("value_text")
    fields = [F.substring_index(F.substring_index(text, ",", i + 1), ",", -1).try_cast(kind).alias(name)
              for i, (name, kind) in enumerate(types.items())]
    df = raw.select(
        "topic", "partition", "offset", F.col("timestamp").alias("broker_ts"),
        F.col("key").cast("string").alias("key_text"),
        F.col("value").cast("string").alias("value_text"),
    )
    # A generated column is computed once, where a projected one is copied into every use of its fields.
    return df.select("*", F.explode(F.array(F.when(text.rlike(shape), F.struct(*fields)))).alias("o"))


def _once(parsed: DataFrame) -> DataFrame:
    """Parsed messages without copies, which are gathered by their place in the topic."""
    return gather(parsed, "partition", "offset").distinct()


def classify_stat_messages(raw: DataFrame) -> DataFrame:
    """Attach parsed fields and a reject reason (NULL when valid) to every row."""
    df = _with_fields(raw, STATS_SHAPE, epoch="bigint", cpu="int", mem="int")
    ts = epoch_to_timestamp(F.col("o.epoch"))
    reason = (F.when(F.col("key_text").isNull(), F.lit("no_key"))
              .when(F.col("o.cpu").isNull() | F.col("o.mem").isNull() | ts.isNull(), F.lit("malformed")))
    return df.select(
        "topic", "partition", "offset", "broker_ts", "key_text", "value_text",
        F.col("key_text").alias("series_id"), ts.alias("ts"), "o.cpu", "o.mem",
        reason.alias("reason"),
    )


def classify_response_messages(raw: DataFrame) -> DataFrame:
    """Attach parsed fields and a reject reason (NULL when valid) to every row."""
    df = _with_fields(raw, RESPONSE_SHAPE, millis="bigint", epoch="bigint")
    ts = epoch_to_timestamp(F.col("o.epoch"))
    reason = (F.when(F.col("key_text").isNull(), F.lit("no_key"))
              .when(F.col("o.millis").isNull() | ts.isNull(), F.lit("malformed"))
              .when(F.col("o.millis") < 0, F.lit("negative")))
    return df.select(
        "topic", "partition", "offset", "broker_ts", "key_text", "value_text",
        F.col("key_text").alias("series_id"), ts.alias("ts"),
        F.col("o.millis").alias("response_ms"), reason.alias("reason"),
    )


def parse_stats(raw: DataFrame, dedupe: bool = True) -> DataFrame:
    """Valid host samples: ``series_id, ts, cpu, mem, partition, offset``.

    With ``dedupe`` each message yields one row; callers that aggregate per
    second anyway can pass ``dedupe=False`` and let the aggregation absorb copies.
    """
    return valid_stats(classify_stat_messages(raw), dedupe)


def valid_stats(classified: DataFrame, dedupe: bool = True) -> DataFrame:
    """The samples among classified messages of the ``stats`` topic."""
    df = classified.where(F.col("reason").isNull()).select(
        "topic", "series_id", "ts", "cpu", "mem", "partition", "offset")
    if dedupe:
        # Copies of a message are whole-row copies, so they parse to equal rows.
        df = _once(df)
    return df.drop("topic")


def parse_stats_with_broker_time(raw: DataFrame) -> DataFrame:
    df = classify_stat_messages(raw).where(F.col("reason").isNull())
    return _once(df.select("topic", "series_id", "ts", "cpu", "mem", "partition", "offset", "broker_ts"))


def parse_responses(raw: DataFrame, dedupe: bool = True) -> DataFrame:
    """Valid request latencies: ``series_id, ts, response_ms, partition, offset``.

    Zero latencies are kept here; the rollup decides whether they count.
    """
    return valid_responses(classify_response_messages(raw), dedupe)


def valid_responses(classified: DataFrame, dedupe: bool = True) -> DataFrame:
    """The latencies among classified messages of the ``responsetime`` topic."""
    df = classified.where(F.col("reason").isNull()).select(
        "topic", "series_id", "ts", "response_ms", "partition", "offset")
    if dedupe:
        df = _once(df)
    return df.drop("topic")


def parse_responses_with_broker_time(raw: DataFrame) -> DataFrame:
    df = classify_response_messages(raw).where(F.col("reason").isNull())
    return _once(df.select("topic", "series_id", "ts", "response_ms", "partition", "offset", "broker_ts"))


def message_rejects(stat_raw: DataFrame, response_raw: DataFrame) -> DataFrame:
    """Messages of either topic that fail parsing, once each, with a reason."""
    cols = ["topic", "partition", "offset", "key_text", "value_text", "reason"]
    bad_stats = classify_stat_messages(stat_raw).where(F.col("reason").isNotNull()).select(cols)
    bad_resp = classify_response_messages(response_raw).where(F.col("reason").isNotNull()).select(cols)
    return bad_stats.unionByName(bad_resp).distinct()


def typed_messages(stat_raw: DataFrame, response_raw: DataFrame) -> DataFrame:
    """Both topics as one typed message table (valid messages only, not deduplicated)."""
    s = classify_stat_messages(stat_raw).where(F.col("reason").isNull()).select(
        "topic", "partition", "offset", F.lit("sample").alias("kind"), "series_id", "ts",
        "cpu", "mem", F.lit(None).cast("bigint").alias("response_ms"), "broker_ts")
    r = classify_response_messages(response_raw).where(F.col("reason").isNull()).select(
        "topic", "partition", "offset", F.lit("response").alias("kind"), "series_id", "ts",
        F.lit(None).cast("int").alias("cpu"), F.lit(None).cast("int").alias("mem"),
        "response_ms", "broker_ts")
    return s.unionByName(r)
