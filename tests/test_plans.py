"""Plan shape: the scale design (one exchange per input, chunked windows, pruned scans) holds."""

import re

from slocast.operators.archive import classify_lines
from slocast.plans import archive, telemetry
from slocast.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_rollup_shuffles_each_input_once(spark, sf001):
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # plan as for large inputs
    try:
        plan = _plan(telemetry.rollup_frame(spark, sf001))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    exchanges = re.findall(r"Exchange (\w+)", plan)
    assert exchanges == ["hashpartitioning", "hashpartitioning"], exchanges
    assert "SortMergeJoin" in plan or "ShuffledHashJoin" in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(telemetry.parse_stats(spark, sf001))
    scans = re.findall(r"FileScan parquet \[([^\]]*)\]", plan)
    assert scans and all("timestamp" not in s for s in scans), scans


def test_label_windows_are_chunked(spark, sf001):
    plan = _plan(archive.label_records(spark, sf001))
    specs = re.findall(r"windowspecdefinition\(([^,]+), ([^,]+), seq", plan)
    assert specs, plan
    assert all(a.startswith("series_id") and b.startswith("_chunk") for a, b in specs), specs


def test_archive_lines_are_parsed_once(spark, sf001):
    lines = classify_lines(read_table(spark, sf001, "rollup_archive"))
    plan = lines.where("kind = 'record'")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1, plan
    assert "from_json" not in _plan(archive.threshold_sweep(spark, sf001))
