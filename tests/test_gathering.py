"""Tasks that gather messages by key stay the same size however many messages there are."""

import pytest

from slocast.functions import joins
from slocast.operators import archive as A
from slocast.operators import messages as M
from slocast.operators import rollup as R
from slocast.sources.tables import ARCHIVE_SCHEMA, MESSAGE_SCHEMA
from slocast.streaming import rollup_service


@pytest.fixture
def topics(spark, tmp_path):
    """Messages made up for the test: 3,000 seconds with a sample and a response each, every message stored twice."""
    found = []
    for topic, value in (("stats", "concat(1772409600 + id, ',40,50')"), ("responsetime", "concat('7,', 1772409600 + id)")):
        rows = spark.range(3000).selectExpr(
            "cast('web-1' as binary) key", f"cast({value} as binary) value", f"'{topic}' topic", "0 partition",
            "id offset", "timestamp_seconds(1772409600 + id) timestamp")
        rows.union(rows).coalesce(1).write.parquet(f"{tmp_path}/{topic}")
        found.append(spark.read.schema(MESSAGE_SCHEMA).parquet(f"{tmp_path}/{topic}"))
    return found


def test_more_messages_get_more_tasks(topics, monkeypatch):
    monkeypatch.setattr(joins, "GATHER_BYTES", 1000)
    stats, responses = topics
    rollup = R.rollup(M.parse_stats(stats, dedupe=False), M.parse_responses(responses, dedupe=False))
    for df in (rollup, M.parse_responses(responses), M.parse_stats_with_broker_time(stats)):
        assert df.count() == 3000
        assert df.rdd.getNumPartitions() > 20


def test_archive_lines_get_more_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(joins, "GATHER_BYTES", 1000)
    line = """concat('{"timestamp":', id, ',"cpu":5,"mem":6,"violations":0,"mean":3}') line"""
    spark.range(3000).selectExpr("id line_id", "'web-1' series_id", line).coalesce(1).write.parquet(f"{tmp_path}/lines")
    latest = A.latest_records(A.classify_lines(spark.read.schema(ARCHIVE_SCHEMA).parquet(f"{tmp_path}/lines")))
    assert latest.count() == 3000
    assert latest.rdd.getNumPartitions() > 20


def test_a_backlog_leaves_only_open_seconds(topics, tmp_path, monkeypatch):
    monkeypatch.setattr(joins, "GATHER_BYTES", 1000)
    typed = M.typed_messages(*topics).select(*rollup_service.MESSAGES.names)
    rollups = rollup_service.roll_up_batch(typed, 0, f"{tmp_path}/state")
    assert rollups.count() == 2993
    assert rollups.rdd.getNumPartitions() > 20
    # Seven seconds with a sample and a response, each stored twice.
    assert typed.sparkSession.read.parquet(f"{tmp_path}/state/open/0").count() == 28


def test_a_value_is_parsed_once(topics):
    for df in (M.parse_stats(topics[0], dedupe=False), M.parse_responses(topics[1], dedupe=False)):
        assert df._jdf.queryExecution().optimizedPlan().toString().count("RLIKE") == 1


def test_rows_of_no_table_are_gathered_too(spark):
    df = spark.createDataFrame([(1,), (1,), (2,)], "a int")
    assert joins.gather_tasks(df) is None or joins.gather_tasks(df) >= 1
    assert joins.gather(df, "a").distinct().count() == 2
