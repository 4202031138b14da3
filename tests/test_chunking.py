"""Ordered per-series work is cut into chunks with halos; results must not depend on the cut."""

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows
from slocast.operators import archive as A
from slocast.operators import evaluate as E
from slocast.operators import forecast as FC
from slocast.operators.sequence import number_rows
from slocast.plans import archive_sql
from slocast.sources.tables import read_table

CHUNKS = [7, 64, 1000]


@pytest.fixture(scope="module")
def records(spark, odd):
    return A.replay_archive(read_table(spark, odd, "rollup_archive")).cache()


@pytest.mark.parametrize("chunk", CHUNKS)
def test_labels_independent_of_chunk_size(spark, odd, records, chunk):
    scored = E.stand_in_score(records, chunk_rows=chunk)
    labelled = E.label_all(scored, chunk_rows=chunk)
    assert_same_rows(E.label_records(labelled), archive_sql.LABEL_RECORDS_SQL, odd)
    assert_same_rows(E.labels_documented(labelled), archive_sql.LABELS_DOCUMENTED_SQL, odd)


@pytest.mark.parametrize("chunk", [13, 500])
def test_sweep_independent_of_chunk_size(spark, odd, records, chunk):
    scored = E.stand_in_score(records, chunk_rows=chunk)
    assert_same_rows(E.threshold_sweep(scored, chunk_rows=chunk), archive_sql.THRESHOLD_SWEEP_SQL, odd)


@pytest.mark.parametrize("chunk", [5, 300])
def test_forecast_and_episodes_independent_of_chunk_size(spark, odd, records, chunk):
    fc = FC.align_forecasts(FC.persistence_forecasts(records), chunk_rows=chunk)
    assert_same_rows(fc, archive_sql.ALIGN_FORECASTS_SQL, odd)
    assert_same_rows(FC.forecast_error(fc, chunk_rows=chunk), archive_sql.FORECAST_ERROR_SQL, odd)
    assert_same_rows(FC.best_forecast(records, chunk_rows=chunk), archive_sql.BEST_FORECAST_SQL, odd)
    assert_same_rows(E.violation_episodes(records, chunk_rows=chunk), archive_sql.VIOLATION_EPISODES_SQL, odd)


def test_number_rows_with_tiny_blocks(spark, records):
    # One block per 10 seconds: many blocks per series, numbering must still be 1..n.
    again = number_rows(records.withColumnRenamed("seq", "expected"), "series_id", ["ts"],
                        F.floor(F.unix_seconds("ts") / 10), out="seq")
    bad = again.where(F.col("seq") != F.col("expected")).count()
    assert bad == 0


def test_running_sum_with_tiny_blocks(spark, odd):
    # One block per second of request start: most clients span hundreds of blocks.
    from slocast.operators import requests as Q
    from slocast.operators.sequence import running_sum
    from slocast.plans import requests_sql
    facts = Q.request_facts(read_table(spark, odd, "page_requests")).where("latency_ms IS NOT NULL")
    cum = running_sum(facts, "client_id", ["started_at", "request_id"], F.floor(F.unix_seconds("started_at")),
                      {"n": F.lit(1).cast("long"), "total_ms": F.col("latency_ms")})
    out = cum.select("client_id", "request_id", "n", "total_ms",
                     F.floor(F.col("total_ms") / F.col("n")).cast("bigint").alias("running_mean_ms"))
    assert_same_rows(out, requests_sql.RUNNING_LATENCY_SQL, odd)
