"""Source mixing: the distribution, the rates, and what happens to odd rows."""

import math

from pyspark.sql import functions as F

from slocast.llm import mixing


def test_distribution(spark):
    for rate in (0.0, 0.3, 2.5, 900.0):
        upto = spark.range(1).select(mixing.poisson_distribution(F.lit(rate)).alias("x")).first().x
        want, total = [], 0.0
        for k in range(len(upto)):
            total += math.exp(-rate + k * math.log(rate) - math.lgamma(k + 1)) if rate else float(k == 0)
            want.append(total)
        assert max(abs(a - b) for a, b in zip(upto, want, strict=True)) < 1e-9
        assert upto[-1] > 1 - 1e-9


def test_sources_reach_their_weights(spark):
    docs = spark.range(30000).selectExpr(
        "id as doc_id", "'same' as text", "case when id % 3 = 0 then 'hot' when id % 30 = 1 then null "
        "when id % 30 = 2 then 'off' else 'rest' end as source", "'x' as copy")
    rates = mixing.repetition_rates(docs, weights={"hot": 1.0, "rest": 1.0, "gone": 3.0}, target_rows=20000)
    got = {r.source: r.n for r in mixing.mix_sources(docs, rates).groupBy("source").agg(F.count("*").alias("n")).collect()}
    assert set(got) == {"hot", "rest"}
    assert abs(got["hot"] - got["rest"]) < 800
    tempered = {r.source: r.rate for r in mixing.repetition_rates(docs).collect()}
    assert tempered[None] == tempered["off"] > 1 > tempered["rest"]


def test_odd_rows(spark):
    rows = [(1, None, "a"), (1, None, "a"), (None, "", None), (3, "x", "a")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    rates = spark.createDataFrame([("a", 50.0), (None, 40.0)], "source string, rate double")
    got = mixing.mix_sources(docs, rates).groupBy("doc_id", "text", "source").agg(
        F.count("*").alias("n"), F.max("copy").alias("last")).collect()
    n = {r.doc_id: (r.n, r.last) for r in got}
    assert n[1][0] == 2 * n[1][1] and n[None][0] == n[None][1] and 10 < n[3][0] < 100
    assert mixing.mix_sources(docs.limit(0), rates).collect() == []
    assert mixing.repetition_rates(docs.limit(0)).collect() == []
