"""Removal of passages that an earlier document already has.

Each document is factored greedily against a reference made of all documents
with a smaller id: where ``window`` consecutive words also start in the
reference, a factor begins, and it runs on as long as the following windows are
known too.  Its words are removed; what lies between factors stays.

The reference is indexed by window fingerprints and dealt into blocks by a
second hash, so every document meets every reference block without meeting every
other document.  Blocks get packed arrays rather than rows: a batch of documents
sends each distinct window once, with its first document, so a passage that a
third of all documents share costs one entry per batch.

Two windows count as equal if both hashes say so: 64 bits are sent, and the block
stands for 6 more, or for up to 20 as the documents grow.  Of 10**13 different
windows, some 100 TB of text, two or three pairs are expected to be taken for equal.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slocast.functions.joins import estimated_bytes
from slocast.llm.words import covered, split_words, window_hashes, window_starts
from slocast.session import ship_package

WINDOW_WORDS = 13
BLOCK_BYTES = 8 << 20
MIN_BLOCKS = 64
BATCH_WINDOWS = 1_000_000
PART_WINDOWS = 500_000

_SENT = pa.schema([("block", pa.int32()), ("found", pa.bool_()), ("ids", pa.binary()),
                   ("counts", pa.binary()), ("prints", pa.binary())])
_KNOWN = pa.schema([("id", pa.int64()), ("prints", pa.binary())])
_CUT = pa.schema([("id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept_text", pa.string())])


def _runs(*keys: np.ndarray) -> np.ndarray:
    """Starts of the runs of equal keys."""
    new = np.ones(len(keys[0]), bool)
    new[1:] = False
    for key in keys:
        new[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(new)


def _planes(numbers: np.ndarray) -> bytes:
    """All first bytes, then all second bytes and so on, which compresses well where numbers are alike."""
    return numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes()


def _from_planes(kind: type) -> Callable[[pa.Buffer], np.ndarray]:
    size = np.dtype(kind).itemsize
    return lambda b: np.ascontiguousarray(np.frombuffer(b, np.uint8).reshape(size, -1).T).view(kind)[:, 0]


def _joined(column: pa.ChunkedArray, unpack: Callable[[pa.Buffer], np.ndarray]) -> np.ndarray:
    return np.concatenate([unpack(packed.as_buffer()) for packed in column])


def _later(prints: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which windows have an equal one in a smaller id, and one entry of the first id per window."""
    order = np.argsort(prints)
    starts = _runs(prints[order])
    sizes = np.diff(np.append(starts, len(order)))
    by_print = ids[order]
    lowest = np.minimum.reduceat(by_print, starts)
    later = np.empty(len(prints), bool)
    later[order] = by_print > np.repeat(lowest, sizes)
    first = np.zeros(len(prints), bool)
    candidates = np.where(by_print == np.repeat(lowest, sizes), order, len(prints))
    first[np.minimum.reduceat(candidates, starts)] = True
    return later, first


def _blocks_of(hashes: np.ndarray, window: int, blocks: int) -> np.ndarray:
    """The reference block of every window, from the sum of its words' hashes, which its fingerprint doesn't tell."""
    upto = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes, out=upto[1:])
    sums = upto[window:] - upto[:-window]
    return ((sums >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)).astype(np.int32)


def _send(prints: np.ndarray, ids: np.ndarray, block: np.ndarray, blocks: int, salt: int) -> pa.RecordBatch:
    later, first = _later(prints, ids)
    rows = []
    for found, chosen in ((False, first), (True, later)):
        at = np.flatnonzero(chosen)
        if not len(at):
            continue
        if found:   # already decided here: any block can pass them on
            where = ((ids[at] + salt) % blocks).astype(np.int32)
        else:
            where = block[at]
        order = np.argsort(where, kind="stable")
        at, where = at[order], where[order]
        run = _runs(where, ids[at])
        counts = np.diff(np.append(run, len(at))).astype(np.int32)
        edges = _runs(where[run])
        for lo, hi in zip(edges, np.append(edges[1:], len(run)), strict=True):
            a, b = run[lo], run[hi] if hi < len(run) else len(at)
            rows.append((where[a], found, _planes(ids[at[run[lo:hi]]]), _planes(counts[lo:hi]),
                         prints[at[a:b]].tobytes()))
    return pa.RecordBatch.from_arrays(
        [pa.array([r[i] for r in rows], f.type) for i, f in enumerate(_SENT)], schema=_SENT)


def _fingerprints(blocks: int, window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prints, ids, places, held, salt = [], [], [], 0, 0
        for batch in batches:
            doc_ids = batch.column(0).to_numpy(zero_copy_only=False)
            for words in split_words(batch.column(1)):
                starts = window_starts(words.bounds, window)
                if len(starts):
                    counts = np.maximum(np.diff(words.bounds) - window + 1, 0)
                    hashes = words.hashes()
                    prints.append(window_hashes(hashes, window)[starts])
                    places.append(_blocks_of(hashes, window, blocks)[starts])
                    ids.append(np.repeat(doc_ids[words.first_row:words.first_row + words.n_texts], counts))
                    held += len(starts)
                if held >= BATCH_WINDOWS:
                    yield _send(*map(np.concatenate, (prints, ids, places)), blocks, salt)
                    prints, ids, places, held, salt = [], [], [], 0, salt + 1
        if held:
            yield _send(*map(np.concatenate, (prints, ids, places)), blocks, salt)
    return run


def _look_up(table: pa.Table) -> pa.Table:
    """The windows of one reference block that an earlier document has, by document."""
    found = table["found"].to_numpy(zero_copy_only=False)
    prints = _joined(table["prints"], lambda b: np.frombuffer(b, np.uint64))
    ids = np.repeat(_joined(table["ids"], _from_planes(np.int64)),
                    _joined(table["counts"], _from_planes(np.int32)))
    sizes = [len(p.as_buffer()) // 8 for p in table["prints"]]
    passed_on = np.repeat(found, sizes)
    known = passed_on.copy()
    # Sorting takes many times the memory of what is sorted, so the block is sorted in parts.
    parts = -(-len(prints) // PART_WINDOWS)
    part = ((prints >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.uint16)
    for k in range(parts):
        at = np.flatnonzero((part == k) & ~passed_on)
        if len(at):
            known[at] = _later(prints[at], ids[at])[0]
    ids, prints = ids[known], prints[known]
    if not len(ids):
        return _KNOWN.empty_table()
    order = np.argsort(ids, kind="stable")
    ids, prints = ids[order], prints[order]
    starts = _runs(ids)
    offsets = (np.append(starts, len(ids)) * 8).astype(np.int32)
    packed = pa.BinaryArray.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(prints)])
    return pa.table([pa.array(ids[starts]), packed], schema=_KNOWN)


def _cut(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = batch.column(2)
            n_words, n_removed, kept = [], [], []
            for words in split_words(batch.column(1)):
                data = words.data.tobytes()
                n_words += np.diff(words.bounds).tolist()
                repeats = known.slice(words.first_row, words.n_texts).to_pylist()
                prints = None
                for i, packed in enumerate(repeats):
                    text = data[words.text_at[i]:words.text_at[i + 1]].split()
                    removed = 0
                    if packed and len(text) >= window:
                        if prints is None:
                            prints = window_hashes(words.hashes(), window)
                        own = prints[words.bounds[i]:words.bounds[i + 1] - window + 1]
                        factors = np.flatnonzero(np.isin(own, np.frombuffer(b"".join(packed), np.uint64)))
                        gone = covered(len(text), factors, window)
                        removed = int(gone.sum())
                        text = [text[k] for k in np.flatnonzero(~gone)]
                    n_removed.append(removed)
                    kept.append(b" ".join(text))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
                 pa.array(kept, pa.binary()).cast(pa.string())], schema=_CUT)
    return run


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             window: int = WINDOW_WORDS, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Documents with ``n_words``, ``n_removed`` and ``kept_text``: the words that stay, joined by a space.

    A word goes if it lies in ``window`` consecutive words that also start in a
    document with a smaller id; all documents are judged as they came in.  A null
    or empty text, or one shorter than the window, loses nothing.  Rows that share
    an id never remove each other's words.  A row without an id is neither cut nor
    a reference.  Other columns are left out, so their names cannot clash.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    blocks = max(MIN_BLOCKS, min(1 << 20, estimated_bytes(docs) // block_bytes))
    sent = docs.where("id is not null and text is not null").mapInArrow(
        _fingerprints(blocks, window), "block int, found boolean, ids binary, counts binary, prints binary")
    known = sent.groupBy("block").applyInArrow(_look_up, "id bigint, prints binary")
    known = known.groupBy("id").agg(F.collect_list("prints").alias("known"))
    cut = docs.join(known, "id", "left").select("id", "text", "known").mapInArrow(
        _cut(window), "id bigint, n_words bigint, n_removed bigint, kept_text string")
    return cut.withColumnRenamed("id", id_col)
