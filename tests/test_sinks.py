"""File sinks round-trip: what is published and archived reads back as what was computed."""

import tempfile
from datetime import datetime

from pyspark.sql import functions as F
from pyspark.sql import types as T

from slocast.operators import archive as A
from slocast.plans import prediction, streams, telemetry
from slocast.sources import topics
from slocast.sources.archive import read_rollup_lines, write_rollup_archive
from slocast.sources.tables import MESSAGE_SCHEMA
from slocast.streaming import rollup_service


def test_rollup_archive_round_trip(spark, sf001):
    out = tempfile.mkdtemp(prefix="slocast-pub-")
    published = telemetry.publish_rollups_to(spark, sf001, out)
    lines = read_rollup_lines(spark, f"{out}/archive")
    replayed = A.replay_archive(lines)
    expected = telemetry.rollup_frame(spark, sf001)
    cols = ["series_id", "ts", "cpu", "mem", "violations", "mean", "violation"]
    got = replayed.select(*cols).withColumn("cpu", F.col("cpu").cast("int")).withColumn(
        "mem", F.col("mem").cast("int"))
    assert got.exceptAll(expected.select(*cols)).count() == 0
    assert expected.select(*cols).exceptAll(got).count() == 0
    assert published.count() == expected.count()


def test_score_log_has_header_and_one_line_per_record(spark, sf001):
    log = prediction.write_score_log(spark, sf001)
    assert log.columns == ["series_id", "seq", "actual", "forecasts", "avg_errors", "anomaly_score", "step_s"]
    n = log.count()
    assert n > 0 and log.select("series_id", "seq").distinct().count() == n


def test_archive_keeps_host_names_and_later_appends_win(spark):
    """Made-up rollups of a host whose name is a number, one second of which is written twice."""
    out = tempfile.mkdtemp(prefix="slocast-lines-")
    for append, cpu in ((1, 10), (2, 20)):
        wire = spark.sql(f"""select '007' series_id, timestamp_seconds(1772323200 + id) ts, cast(concat(
            '{{"timestamp":', 1772323200 + id, ',"cpu":{cpu},"mem":1,"violations":0,"mean":5}}') as string) value
            from range({append - 1}, 2)""")
        write_rollup_archive(wire, f"{out}/archive", append=append)
    query = read_rollup_lines(spark, f"{out}/archive", stream=True).writeStream.format("parquet").option(
        "path", f"{out}/copy").option("checkpointLocation", f"{out}/checkpoint").trigger(availableNow=True).start()
    query.awaitTermination()
    for lines in (read_rollup_lines(spark, f"{out}/archive"), spark.read.parquet(f"{out}/copy")):
        got = A.replay_archive(lines).orderBy("ts").collect()
        assert [(r.series_id, r.cpu) for r in got] == [("007", 10.0), ("007", 20.0)]


def test_rejects_are_delivered_once_over_restarts(spark, sf001):
    out = tempfile.mkdtemp(prefix="slocast-rejects-")
    for _ in range(2):
        streams.run_rollup_service(spark, sf001, out)
    got = rollup_service.reject_table(spark, f"{out}/rejects").read().drop("broker_ts")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, telemetry.message_rejects(spark, sf001).select(got.columns).collect()))


def test_messages_of_a_repeated_batch_are_read_once(spark):
    # Made-up messages: batch 1 is published twice, and batch 2 says again what batch 1 said.
    folder = tempfile.mkdtemp(prefix="slocast-repeated-")
    schema = T.StructType([*MESSAGE_SCHEMA.fields, T.StructField("batch", T.IntegerType())])
    for i, batch in enumerate((1, 1, 2)):
        rows = [(b"h", f"second {s}".encode(), "aggregate", 0, 10 * i + s, datetime(2026, 3, 2, 0, 0, i), batch) for s in range(3)]
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{i}")
    read = [spark.read.schema(schema).parquet(f"{folder}/*"),
            spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{folder}/*")]
    once = [topics.published_once(df.withColumn("headers", F.col("batch").cast("string"))) for df in read]
    assert once[0].count() == 6
    once[1].writeStream.format("parquet").option("path", f"{folder}-out").option("checkpointLocation", f"{folder}-checkpoint") \
        .trigger(availableNow=True).start().awaitTermination()
    assert spark.read.parquet(f"{folder}-out").groupBy("batch").count().orderBy("batch").collect() == [(1, 3), (2, 3)]
