"""Near-duplicate classes against brute force over all pairs, and the signatures' law."""

import random

import numpy as np
import pytest

from slocast.llm import near_duplicates as nd
from slocast.llm.components import connected_components


def classes(pairs, nodes):
    root = {n: n for n in nodes}
    def find(x):
        while root[x] != x:
            x = root[x]
        return x
    for a, b in pairs:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def shingles(text, size=5):
    w = text.split()
    return {tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))} if w else set()


def documents():
    rng = random.Random(11)
    texts = []
    for _ in range(12):
        base = [str(rng.randrange(3000)) for _ in range(rng.choice([3, 20, 60, 300]))]
        for _ in range(rng.randint(1, 12)):
            copy = list(base)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = str(rng.randrange(3000))
            texts.append(" ".join(copy))
    texts += [texts[0], texts[0], " ".join(["boiler plate text of all pages"] * 3), "word " * 20000]
    return list(enumerate(texts))


@pytest.mark.parametrize("block_shingles, leaders", [(4_000_000, 16), (300, 16), (300, 2)])
def test_equals_brute_force(spark, monkeypatch, block_shingles, leaders):
    monkeypatch.setattr(nd, "BLOCK_SHINGLES", block_shingles)
    monkeypatch.setattr(nd, "LEADERS", leaders)
    rows = documents()
    sets = [shingles(t) for _, t in rows]
    pairs = [(i, j) for i in range(len(sets)) for j in range(i) if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])]
    want = classes(pairs, range(len(rows)))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(4)
    got = nd.near_duplicate_classes(docs).collect()
    assert {r.id: r.class_id for r in got} == want
    assert sorted(r.class_id for r in got if r.kept) == sorted(set(want.values()))


def test_odd_rows(spark):
    rows = [(1, None, 5), (2, None, 5), (3, "", 5), (4, " \n", 5), (5, "a b", 5), (5, "a b", 5), (None, "a b", 5),
            (None, "only here", 5), (7, "a b c d e f g", 5), (7, "other text with this id", 5)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, node int")
    got = {(r.id, r.class_id, r.n_members, r.kept) for r in nd.near_duplicate_classes(docs).collect()}
    assert {(1, 1, 1, True), (3, 3, 1, True), (4, 4, 1, True), (5, 5, 3, True), (5, 5, 3, False), (None, 5, 3, False),
            (None, None, 1, True), (7, 7, 1, True)} <= got
    left = nd.drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(map(repr, left.collect())) == sorted(
        map(repr, (r for i, r in enumerate(docs.collect()) if i not in (5, 6))))
    assert nd.near_duplicate_classes(docs.limit(0)).collect() == []


def test_equal_rows_without_words_all_stay(spark):
    rows = [(1, None), (1, None), (None, " "), (None, " "), (2, "a"), (2, "a")]
    left = nd.drop_near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted(map(repr, map(tuple, left))) == sorted(map(repr, rows[:5]))


def test_leaders_of_each_set():
    rng = np.random.default_rng(5)
    pool = np.arange(60, dtype=np.uint32)
    sets = [np.sort(rng.choice(pool, rng.integers(40, 60), replace=False)) for _ in range(40)]
    got = nd.linked_leaders(sets[:5], sets, 0.8)
    for own, mask in zip(sets, got.tolist(), strict=True):
        similar = [len(set(own) & set(x)) >= 0.8 * len(set(own) | set(x)) for x in sets[:5]]
        assert mask == sum(1 << k for k, yes in enumerate(similar) if yes)


def test_signatures_agree_as_often_as_weighted_sets_are_similar():
    rng = np.random.default_rng(2)
    elements = rng.integers(0, 1 << 63, 300).astype(np.uint64)
    for _ in range(3):
        a, b = rng.uniform(0, 3, 300), rng.uniform(0, 3, 300)
        a[:100] = b[:100]
        signed = nd.dart_signatures(np.concatenate([elements, elements]), np.concatenate([a, b]),
                                    np.array([0, 300, 600]), 4000)
        similarity = np.minimum(a, b).sum() / np.maximum(a, b).sum()
        assert abs((signed[0] == signed[1]).mean() - similarity) < 0.035


def test_components(spark):
    rng = random.Random(4)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(220)] + [(k, k + 1) for k in range(400, 450)]
    edges += [(900, k) for k in range(500, 560)] + [(7, None), (None, 2000)]
    want = classes([e for e in edges if None not in e], {x for e in edges for x in e if x is not None})
    got = connected_components(spark.createDataFrame(edges, "src bigint, dst bigint")).collect()
    assert {r.node: r.component for r in got} == want
    assert len(got) == len(want)
