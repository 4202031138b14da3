"""Benchmark windows in documents, against a plain search of every window."""

import random
import re

import pytest

from slocast.llm.decontaminate import mark_contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(text, items, window):
    w, hit, names = words(text), set(), set()
    for item, item_text in items:
        x = words(item_text)
        size = min(window, len(x))
        for k in range(len(x) - size + 1) if x else ():
            for i in range(len(w) - size + 1):
                if w[i:i + size] == x[k:k + size]:
                    hit.update(range(i, i + size))
                    names |= {str(item)} if item is not None else set()
    return len(w), len(hit), sorted(names)


@pytest.mark.parametrize("block_bytes", [1 << 20, 400])
def test_equals_plain_search(spark, block_bytes):
    rng = random.Random(3)
    text = lambda n: " ".join(rng.choices(["Ab", "b-c", "c", "É", "e1", "f", "x\ny"], k=n))
    items = [(i, text(rng.choice([1, 2, 4, 9, 15, 30]))) for i in range(2, 14)] \
        + [(None, text(6)), (20, None), (21, "..."), (22, ""), (2, "c")]
    items.append(items[0])
    docs = [(i, " | ".join(rng.choice([text(7), rng.choice(items)[1] or ""]) for _ in range(rng.randint(0, 8))), 1)
            for i in range(60)] + [(60, None, 1), (61, "", 1), (None, items[0][1], 1), (62, (items[3][1] + " ") * 2000, 1)]
    got = mark_contamination(spark.createDataFrame(docs, "doc_id bigint, text string, contamination int").repartition(3),
                             spark.createDataFrame(items, "item_id bigint, text string"), window=5,
                             block_bytes=block_bytes).collect()
    assert len(got) == len(docs)
    for row in got:
        r = row.contamination
        want = (len(words(row.text)), len(words(row.text)), None) if row.doc_id == 62 else plain(row.text, items, 5)
        assert (r.n_words, r.n_hit) == want[:2]
        assert want[2] is None or r["items"] == want[2]
        assert sum(x.end - x.start for x in r.hits) == r.n_hit


def test_columns_of_the_caller_stay(spark):
    docs = spark.createDataFrame([(1, "one two three", "a", "b", "c"), (2, None, "d", None, "e")],
                                 "doc_id bigint, text string, contamination_digest string, contamination_more string, `_next` string")
    items = spark.createDataFrame([(i, t) for i, t in enumerate(["two three", "one two", "three", "four"])],
                                  "item_id bigint, text string")
    for keep_text in (True, False):
        got = mark_contamination(docs, items, block_bytes=8, keep_text=keep_text)
        assert got.columns == [c for c in docs.columns if keep_text or c != "text"] + ["contamination"]
        first, second = got.orderBy("doc_id").collect()
        assert (*first[-4:-1], *second[-4:-1]) == ("a", "b", "c", "d", None, "e")
        assert (first.contamination.n_hit, first.contamination["items"]) == (3, ["0", "1", "2"])
        assert (second.contamination.n_words, second.contamination.n_hit) == (0, 0)


def test_no_items_and_no_documents(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id bigint, text string")
    items = spark.createDataFrame([], "item_id bigint, text string")
    assert mark_contamination(docs, items).first().contamination.n_hit == 0
    assert mark_contamination(docs.limit(0), items).collect() == []
