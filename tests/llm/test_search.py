"""Ranked search against scoring every document by itself."""

import math
import random
import re
from collections import Counter

import pytest

from slocast.llm import search

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def plain(docs, items, top):
    bags = [(i, Counter(terms(text))) for i, text in docs]
    bags = [(i, bag, sum(bag.values())) for i, bag in bags if bag]
    n_docs, total = len(bags), sum(n for _, _, n in bags)
    having = Counter(t for _, bag, _ in bags for t in bag)
    out = []
    for item, text in set(items):
        scored = []
        for i, bag, n in bags:
            length = 50 + 50 * n * n_docs // total
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * having[t] + 1)))
                        * (10**9 * bag[t] // (1000 * bag[t] + 20 * length)) for t in set(terms(text)) if bag[t])
            if score > 0:
                scored.append((-score, i is not None, i or 0))
        out += [(item, k, i if known else None, -s) for k, (s, known, i) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out, key=repr)


@pytest.mark.parametrize("top,pairs,block_bytes", [(50, 2_000_000, 1 << 20), (3, 40, 200)])
def test_ranks(spark, monkeypatch, top, pairs, block_bytes):
    monkeypatch.setattr(search, "PAIRS", pairs)
    rng = random.Random(3)
    words = ["the", "Of", "café", "x1", "ÉTÉ", "rare", "a_b", *(f"w{i}" for i in range(30))]
    docs = [(i, " ".join(rng.choices(words, k=rng.randint(0, 40)))) for i in range(200)]
    docs += [(1000 + i, docs[7][1]) for i in range(70)] + [(2000 - i, "RARE. of, the") for i in range(60)]
    docs += [(None, "rare"), (None, None), (5, None), (6, "..."), docs[3], (7, "the " * 30000)]
    items = [(1, "The rare café"), (2, "nothing shared here"), (3, None), (4, ""), (5, "w1 w2 w3 w1"), (5, "w1 w2 w3 w1"),
             (None, "été ÉTÉ x1"), (6, docs[7][1]), (7, "b")]
    df = spark.createDataFrame(docs, "doc_id bigint, text string").repartition(6)
    got = search.search(df, spark.createDataFrame(items, "item_id bigint, text string"), top=top, block_bytes=block_bytes)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect()), key=repr) == plain(docs, items, top)


def test_nothing_to_search(spark):
    docs = spark.createDataFrame([("a", "b c")], "doc_id string, text string")
    items = spark.createDataFrame([("i", "c")], "item_id string, text string")
    assert search.search(docs, items).first()["doc_id"] == "a"
    assert search.search(docs.limit(0), items).count() == 0
    assert search.search(docs, items.limit(0)).count() == 0
