"""Archive jobs over two interleaved hosts with different violations, against whole-series SQL."""

import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows
from slocast.plans import archive, archive_sql, streams


@pytest.fixture(scope="module")
def two_hosts(spark, odd):
    """The given host, and a made-up one that lives through the same day backwards."""
    lines = spark.read.parquet(f"{odd}/rollup_archive.parquet")
    # Timestamps count down from their mirror, so line numbers must as well.
    start = F.regexp_extract("line", r'"timestamp": ?"?(\d+)', 1)
    mirrored = F.when(start != "", F.replace("line", start, (F.lit(2 * 1772323200 + 90000) - start.try_cast("bigint")).cast("string"))) \
        .otherwise(F.col("line"))
    top = lines.agg(F.max("line_id")).first()[0]
    other = lines.select((2 * top - F.col("line_id") + 1).alias("line_id"), F.lit("zz-mirror").alias("series_id"), mirrored.alias("line"))
    folder = tempfile.mkdtemp(prefix="slocast-two-hosts-")
    lines.select("line_id", "series_id", "line").union(other).orderBy(F.xxhash64("line_id")).coalesce(1) \
        .write.parquet(f"{folder}/parts")
    import glob
    import os
    os.link(glob.glob(f"{folder}/parts/part-*.parquet")[0], f"{folder}/rollup_archive.parquet")
    return folder


@pytest.mark.parametrize(("job", "sql"), [
    (archive.replay_archive, archive_sql.REPLAY_ARCHIVE_SQL), (archive.label_records, archive_sql.LABEL_RECORDS_SQL),
    (archive.threshold_sweep, archive_sql.THRESHOLD_SWEEP_SQL), (archive.running_report, archive_sql.RUNNING_REPORT_SQL),
    (archive.violation_onset_profile, archive_sql.VIOLATION_ONSET_PROFILE_SQL),
    (streams.stream_label, archive_sql.LABEL_RECORDS_SQL), (streams.stream_alert_events, archive_sql.ALERT_EVENTS_SQL),
])
def test_hosts_do_not_mix(spark, two_hosts, job, sql):
    got = job(spark, two_hosts)
    if "series_id" in got.columns:
        assert got.select("series_id").distinct().count() == 2
    assert_same_rows(got, sql, two_hosts)
