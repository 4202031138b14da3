"""Values and lines that only look right are refused.  All inputs are made up."""

from datetime import datetime

from pyspark.sql import functions as F

from slocast.functions import parsing
from slocast.operators import rollup as R
from slocast.operators.archive import classify_lines


def test_numbers_end_where_the_text_ends(spark):
    texts = ["12", "12\n", "-3", ".5", "2.5", "+1.", "1e2", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(parsing.strict_long(F.col("t")), parsing.strict_decimal(F.col("t"))).collect()
    assert [r[0] for r in got] == [12, None, -3, None, None, None, None, None, None]
    assert [r[1] for r in got] == [12.0, None, -3.0, None, 2.5, 1.0, None, None, None]


def test_a_line_is_one_object(spark):
    good = '{"timestamp":1,"cpu":5,"mem":6,"violations":0,"mean":3}'
    lines = {good: "record", f" {good}\r\n": "record", good + " trailing": "reject", good + good: "reject",
             f"{good},{good}": "reject", good + "]": "reject", f"{good}] {good}": "reject", f"[{good}]": "reject",
             good.replace('"', "'"): "reject", good[:-4]: "reject", "{}": "missing_metric", "": "reject"}
    df = spark.createDataFrame([(i, "h", x) for i, x in enumerate(lines)], "line_id bigint, series_id string, line string")
    assert [r.kind for r in classify_lines(df).orderBy("line_id").collect()] == list(lines.values())


def test_sums_beyond_64_bits_do_not_stop_the_job(spark):
    t, big = datetime(2026, 1, 1), 2**63 - 1
    df = spark.createDataFrame([("h", t, big, 0, 1), ("h", t, big, 0, 2), ("i", t, big, 0, 3)],
                               "series_id string, ts timestamp, response_ms bigint, partition int, offset bigint")
    got = {r.series_id: (r.summation, r["mean"], r["max"]) for r in R.response_rollup(df).collect()}
    assert got == {"h": (None, None, big), "i": (big, big, big)}


def test_whole_numbers_of_any_size(spark):
    values = [54.9, -0.4, 0.0, -7.8, 2.0**60, 1e25, -1e25, 1e300, -1e300, None]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r[0] for r in df.select(parsing.whole_number(F.col("v"))).collect()]
    assert got == ["54", "0", "0", "-7", str(2**60), "1" + "0" * 25, "-1" + "0" * 25, "9" * 38, "-" + "9" * 38, None]
