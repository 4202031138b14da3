"""Shards: exact sizes, gapless slots, every row once, and a shuffle without favourites."""

import numpy as np
import pytest

from slocast.llm import sharding


def test_matrix_sums():
    parts = [0, 7, 1000, 3, 250]
    matrix = sharding.communication_matrix(parts, 6, 1)
    assert matrix.sum(axis=1).tolist() == parts
    assert set(matrix.sum(axis=0)) == {210}
    assert sharding.communication_matrix([2], 4, 0).sum() == 2


def test_large_totals_keep_exact_sums(monkeypatch):
    monkeypatch.setattr(sharding, "GENERATOR_ROWS", 100)
    matrix = sharding.communication_matrix([400, 50, 5, 600], 7, 3)
    assert matrix.min() >= 0
    assert matrix.sum(axis=1).tolist() == [400, 50, 5, 600]
    assert np.ptp(matrix.sum(axis=0)) <= 1


def test_draws_of_any_size():
    rng = np.random.default_rng(2)
    for good, bad, drawn in ((5, 7, 6), (3, 200, 150), (40, 0, 9), (0, 9, 4), (6, 5, 11)):
        got = [sharding.hypergeometric(rng, good, bad, drawn) for _ in range(4000)]
        want = rng.hypergeometric(good, bad, drawn, 4000)
        assert abs(np.mean(got) - np.mean(want)) < 0.2 and abs(np.std(got) - np.std(want)) < 0.15
    huge = [sharding.hypergeometric(rng, 4 * 10**11, 10**13, 10**6) for _ in range(500)]
    assert abs(np.mean(huge) - 10**6 * 4 / 104) < 50 and 150 < np.std(huge) < 240


def test_equal_rows_are_spread(spark):
    docs = spark.range(24000).selectExpr("if(id < 1000, -1, id) as doc_id", "'text' as text").coalesce(1)
    per_shard = sharding.assign_shards(docs, 24).where("doc_id = -1").groupBy("shard").count().collect()
    assert len(per_shard) == 24 and max(r["count"] for r in per_shard) < 80


@pytest.mark.parametrize("block_rows", [5000, 7])
def test_every_row_once(spark, monkeypatch, block_rows):
    monkeypatch.setattr(sharding, "BLOCK_ROWS", block_rows)
    rows = [(i % 300 if i % 50 else None, None if i % 7 == 0 else "same text" * (i % 3), i) for i in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, shard int").repartition(5)
    got = sharding.assign_shards(docs, 24).collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in got) == sorted((r[0] or 0, r[1] or "") for r in rows)
    slots = {}
    for r in got:
        slots.setdefault(r.shard, []).append(r.slot)
    assert sorted(map(len, slots.values()))[0] >= 41 and len(slots) == 24
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.assign_shards(docs.limit(0), 24).collect() == []


def test_shuffle_is_uniform(spark):
    docs = spark.range(40000).selectExpr("id as doc_id", "cast(id as string) as text")
    got = sharding.assign_shards(docs, 4).toPandas()
    quarter = got.doc_id // 10000
    for place in (got.shard, got.slot // 2500):
        counts = np.histogram2d(quarter, place, bins=4)[0]
        assert ((counts - 2500) ** 2 / 2500).sum() < 28   # 9 degrees of freedom, one in a thousand
