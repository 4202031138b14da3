"""Repeated passages against a plain version that keeps every window in a dictionary."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from slocast.llm import passages
from slocast.llm.passages import _blocks_of, remove_repeated_passages
from slocast.llm.words import window_hashes


def plain(rows, window):
    first = {}
    for i, text in rows:
        if i is None:
            continue
        w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        for k in range(len(w) - window + 1):
            key = tuple(w[k:k + window])
            first[key] = min(first.get(key, i), i)
    out = []
    for i, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for k in range(len(w) - window + 1):
            if i is not None and first[tuple(w[k:k + window])] < i:
                gone.update(range(k, k + window))
        out.append((i, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    return sorted(out, key=repr)


@pytest.mark.parametrize("window", [3, 13])
def test_equals_plain_version(spark, window):
    rng = random.Random(5)
    shared = [" ".join(rng.choices("abcdefgh", k=rng.randint(2, 40))) for _ in range(6)]
    rows = [(rng.randrange(-5, 90), "\n ".join(rng.choice([rng.choice(shared), " ".join(rng.choices("uvwxyzé", k=9))])
                                              for _ in range(rng.randint(0, 5)))) for _ in range(80)]
    rows += [(200, None), (201, ""), (202, " \t "), (None, shared[0]), (None, None), rows[0], rows[1],
             (203, "long " * 30000), (204, "x" * 300000), (205, "long " * 20)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(5)
    got = [tuple(r) for r in remove_repeated_passages(docs, window=window).collect()]
    assert sorted(got, key=repr) == plain(rows, window)


def test_no_rows_and_clashing_columns(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string, known int, id string, n_words string")
    assert remove_repeated_passages(docs).collect() == []


def test_windows_with_one_fingerprint_go_to_different_blocks():
    rng = np.random.default_rng(3)
    hashes = rng.integers(0, 1 << 63, 200_000, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    prints, block = window_hashes(hashes, 13), _blocks_of(hashes, 13, 1 << 10)
    assert len(block) == len(prints)
    assert np.bincount(block, minlength=1 << 10).min() > 100
    # Windows whose fingerprints begin alike are spread as widely as any others.
    alike = block[prints >> np.uint64(56) == 7]
    assert len(np.unique(alike)) > 500


def test_texts_that_share_nothing_stay_whole(spark):
    texts = [(i, " ".join(f"w{i}-{k}" for k in range(20))) for i in range(3)]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string").coalesce(1)
    assert sorted(tuple(r) for r in remove_repeated_passages(docs).collect()) == [(i, 20, 0, t) for i, t in texts]


def test_a_large_block_is_sorted_in_parts(monkeypatch):
    rng = np.random.default_rng(4)
    sent = [passages._send(rng.integers(0, 1 << 62, 4000, dtype=np.uint64) // np.uint64(1 << 50) << np.uint64(50),
                           np.repeat(np.arange(k, k + 400), 10), np.zeros(4000, np.int32), 1, k) for k in range(5)]
    block = pa.Table.from_batches(sent)
    whole = passages._look_up(block)
    monkeypatch.setattr(passages, "PART_WINDOWS", 700)
    assert whole.num_rows > 300 and passages._look_up(block) == whole
