"""Groups of near-duplicate documents.

Signatures come from throwing darts: each shingle owns a region as wide as its
weight, hashing places darts in it, every dart belongs to one coordinate, and each
coordinate keeps the dart that lands first.  Two weighted sets agree in a
coordinate with the probability of their weighted Jaccard similarity, and the cost
is one pass over the shingles whatever the number of coordinates.

Documents that agree in a band of coordinates meet in a bucket.  There their
shingle sets are compared exactly, but as a search for connected groups rather
than pair by pair: members already reached need no further comparison, and only
members that share one of their rarest shingles are compared at all.  Buckets with
equal members are searched once.  In very large ones all members are first compared
with a few leaders, which connects most of them in one pass; the others then meet
every member, block by block.  A last step joins the groups of all buckets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slocast.functions.joins import broadcast_if_small
from slocast.llm.batches import add_results, packed_rows, quoted
from slocast.llm.components import connected_components
from slocast.llm.words import Words, mix, ranges, split_words, window_hashes
from slocast.session import ship_package
from slocast.sources.sinks import stored

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, BAND_ROWS = 30, 5
BLOCK_SHINGLES = 4_000_000
DARTS = 500_000   # thrown at a time
LEADERS = 16

# Chance that a region of area 1 has at most 0, 1, 2, ... darts.
_AT_MOST = np.cumsum([math.exp(-1) / math.factorial(n) for n in range(20)])


def shingle_sets(words: Words, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text, how often each occurs, and where each text's begin.

    A text with fewer words than ``size`` has one shingle of all its words.
    """
    hashes = words.hashes()
    long = window_hashes(hashes, size)
    sets, weights, bounds = [], [], [0]
    for lo, hi in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist(), strict=True):
        own = long[lo:hi - size + 1] if hi - lo >= size else window_hashes(hashes[lo:hi], max(1, hi - lo))
        own, counts = np.unique(own, return_counts=True)
        sets.append(own)
        weights.append(counts)
        bounds.append(bounds[-1] + len(own))
    return np.concatenate(sets), np.concatenate(weights), np.array(bounds)


def dart_signatures(elements: np.ndarray, weights: np.ndarray, bounds: np.ndarray, k: int) -> np.ndarray:
    """For each weighted set the first dart of each of ``k`` coordinates, as sets x k; 0 for empty sets.

    Small sets need as many darts as others, so sets are taken in parts of about ``DARTS`` darts.
    """
    work = np.cumsum(np.maximum(np.diff(bounds), k * math.log(k) + 2 * k) / DARTS).astype(np.int64)
    cuts = np.unique(np.concatenate([[0], np.flatnonzero(np.diff(work)) + 1, [len(work)]]))
    parts = [_throw_darts(elements[bounds[a]:bounds[b]], weights[bounds[a]:bounds[b]], bounds[a:b + 1] - bounds[a], k)
             for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    return np.concatenate(parts) if parts else np.empty((0, k), np.uint64)


def _throw_darts(elements: np.ndarray, weights: np.ndarray, bounds: np.ndarray, k: int) -> np.ndarray:
    n = len(bounds) - 1
    out = np.full((n, k), np.iinfo(np.uint64).max, np.uint64)
    owner = np.repeat(np.arange(n), np.diff(bounds))
    total = np.bincount(owner, weights, n)
    # Enough darts to reach every coordinate of nearly all sets; the others throw on, twice as far.
    upto = np.ceil((k * math.log(k) + 2 * k) / np.maximum(total, 1e-9)).astype(np.int64)
    thrown = np.zeros(n, np.int64)
    todo = total > 0
    while todo.any():
        use = np.flatnonzero(todo[owner])
        layers = np.ceil(weights[use]).astype(np.int64)
        at = np.repeat(use, layers)
        layer = ranges(np.zeros(len(use), np.int64), layers)
        steps = (upto - thrown)[owner[at]]
        cell_at, cell_layer = np.repeat(at, steps), np.repeat(layer, steps)
        step = ranges(thrown[owner[at]], steps).astype(np.uint64)
        seed = mix(elements[cell_at] ^ mix((step << np.uint64(24)) + cell_layer.astype(np.uint64) + np.uint64(1)))
        darts = np.searchsorted(_AT_MOST, (seed >> np.uint64(11)) * 2.0**-53)
        cell = np.repeat(np.arange(len(seed)), darts)
        dart = mix(seed[cell] + ranges(np.ones(len(seed), np.int64), darts).astype(np.uint64))
        place = mix(dart + np.uint64(0x9E3779B97F4A7C15))
        inside = cell_layer[cell] + (dart >> np.uint64(11)) * 2.0**-53 < weights[cell_at[cell]]
        coordinate = ((place >> np.uint64(32)) * np.uint64(k) >> np.uint64(32)).astype(np.int64)
        time = (step[cell] << np.uint64(44)) | (mix(place) >> np.uint64(20))
        where = owner[cell_at[cell]] * k + coordinate
        np.minimum.at(out.reshape(-1), where[inside], time[inside])
        missing = (out == np.iinfo(np.uint64).max).any(axis=1)
        thrown = np.where(todo, upto, thrown)
        todo &= missing
        upto = np.where(todo, upto * 2, upto)
    out[total <= 0] = 0
    return out


def band_keys(signatures: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One hash for each band of each signature."""
    keys = np.empty((len(signatures), bands), np.uint64)
    for b in range(bands):
        h = np.full(len(signatures), b + 1, np.uint64)
        for r in range(rows):
            h = mix(h * np.uint64(0x9E3779B97F4A7C15) + signatures[:, b * rows + r])
        keys[:, b] = h
    return keys


_SIGNED = {"n": T.LongType(), "set_a": T.LongType(), "set_b": T.LongType(), "shingles": T.BinaryType(),
           "keys": T.ArrayType(T.LongType())}


def _sign(size: int, bands: int, rows: int, by_count: bool):
    def run(texts: pa.Array) -> list[pa.Array]:
        n, a, b, sets, keys = [], [], [], [], []
        for words in split_words(texts):
            elements, weights, bounds = shingle_sets(words, size)
            counts = np.diff(bounds)
            has_words = np.diff(words.bounds) > 0
            weights = weights.astype(float) if by_count else np.ones(len(elements))
            signed = band_keys(dart_signatures(elements, weights, bounds, bands * rows), bands, rows)
            short = (elements >> np.uint64(32)).astype(np.uint32)
            sums = [np.append(np.uint64(0), np.cumsum(mix(elements + np.uint64(s)), dtype=np.uint64)) for s in (1, 2)]
            n.append(np.where(has_words, counts, 0))
            a.append(sums[0][bounds[1:]] - sums[0][bounds[:-1]])
            b.append(sums[1][bounds[1:]] - sums[1][bounds[:-1]])
            sets += [short[lo:hi].tobytes() for lo, hi in zip(bounds[:-1], bounds[1:], strict=True)]
            keys.append(signed)
        keys = np.concatenate(keys) if keys else np.empty((0, bands), np.uint64)
        join = lambda x, kind: pa.array(np.concatenate(x).view(np.int64) if x else np.empty(0, np.int64), kind)
        lists = pa.ListArray.from_arrays(pa.array(np.arange(0, keys.size + 1, bands, dtype=np.int32)),
                                         pa.array(keys.reshape(-1).view(np.int64)))
        return [join(n, pa.int64()), join(a, pa.int64()), join(b, pa.int64()), pa.array(sets, pa.binary()), lists]
    return run


def linked_groups(sets: list[np.ndarray], similarity: float) -> np.ndarray:
    """For each set the index of the first member of its group, groups being linked by Jaccard similarity."""
    n = len(sets)
    root = np.arange(n)
    size = np.array([len(s) for s in sets])
    tokens, which, often = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    bounds = np.append(0, np.cumsum(size))
    owner = np.repeat(np.arange(n), size)
    # Two similar sets share one of the rarest size - ceil(similarity * size) + 1 tokens of each.
    order = np.lexsort((which, often[which], owner))
    place = np.arange(len(which)) - np.repeat(bounds[:-1], size)
    prefix = place < np.repeat(size - np.ceil(similarity * size - 1e-9).astype(int) + 1, size)
    rare, rare_owner = which[order][prefix], owner[order][prefix]
    by_token = np.argsort(rare, kind="stable")
    posted = rare_owner[by_token]
    post_at = np.searchsorted(rare[by_token], np.arange(len(tokens) + 1))
    rare_at = np.searchsorted(rare_owner, np.arange(n + 1))
    left = np.ones(n, bool)
    n_left = n
    mark = np.zeros(len(tokens), bool)
    for first in range(n):
        if not left[first]:
            continue
        left[first] = False
        n_left -= 1
        reached = [first]
        while reached and n_left:
            u = reached.pop()
            own = rare[rare_at[u]:rare_at[u + 1]]
            lengths = post_at[own + 1] - post_at[own]
            if lengths.sum() == len(own):
                continue
            others = np.unique(posted[ranges(post_at[own], lengths)])
            others = others[left[others]]
            low, high = similarity * size[u], size[u] / similarity
            others = others[(size[others] >= low - 1e-9) & (size[others] <= high + 1e-9)]
            if not len(others):
                continue
            mine = which[bounds[u]:bounds[u + 1]]
            mark[mine] = True
            seen = mark[which[ranges(bounds[others], size[others])]]
            common = np.add.reduceat(seen, np.append(0, np.cumsum(size[others])[:-1]), dtype=np.int64)
            mark[mine] = False
            new = others[common >= similarity * (size[u] + size[others] - common) - 1e-9]
            left[new] = False
            n_left -= len(new)
            root[new] = first
            reached += new.tolist()
    return root


def _stretches(batch: pa.RecordBatch) -> Iterator[tuple[tuple[int, int], int, int]]:
    """Values of the first two columns, and where rows with them start and end."""
    keys = np.stack([batch.column(i).to_numpy() for i in range(2)], 1)
    starts = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]).any(axis=1))) if len(keys) else []
    for lo, hi in zip(starts, [*starts[1:], len(keys)], strict=True):
        yield tuple(keys[lo]), lo, hi


def _search(similarity: float):
    """Groups within each bucket; a bucket's rows come one after another."""
    names = ["node", "other"]

    def links(nodes: list[np.ndarray], sets: list[bytes]) -> pa.RecordBatch:
        nodes = np.concatenate(nodes)
        root = linked_groups([np.frombuffer(s, np.uint32) for s in sets], similarity)
        linked = root != np.arange(len(root))
        return pa.RecordBatch.from_arrays([pa.array(nodes[linked]), pa.array(nodes[root[linked]])], names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, nodes, sets = None, [], []
        for batch in batches:
            own = batch.column(2).to_numpy()
            packed = batch.column(3).to_pylist()
            for key, lo, hi in _stretches(batch):
                if key != held and nodes:
                    yield links(nodes, sets)
                    nodes, sets = [], []
                held = key
                nodes.append(own[lo:hi])
                sets += packed[lo:hi]
        if nodes:
            yield links(nodes, sets)
    return run


def linked_leaders(leaders: list[np.ndarray], sets: list[np.ndarray], similarity: float) -> np.ndarray:
    """For each set a bit mask of the leaders it is similar to."""
    size = np.array([len(s) for s in sets])
    starts = np.append(0, np.cumsum(size)[:-1])
    tokens, which = np.unique(np.concatenate(leaders), return_inverse=True)
    owners = np.zeros(len(tokens), np.int32)
    np.bitwise_or.at(owners, which, np.repeat(1 << np.arange(len(leaders), dtype=np.int32), [len(s) for s in leaders]))
    found = np.concatenate(sets)
    at = np.minimum(np.searchsorted(tokens, found), len(tokens) - 1)
    owned = np.where(tokens[at] == found, owners[at], 0)
    linked = np.zeros(len(sets), np.int32)
    for k, leader in enumerate(leaders):
        common = np.add.reduceat(owned >> k & 1, starts, dtype=np.int64)
        linked |= (common >= similarity * (size + len(leader) - common) - 1e-9).astype(np.int32) << k
    return linked


def _ask_leaders(similarity: float, most: int):
    """Which leaders each member is similar to; in a block of a bucket the leaders come first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, leaders = None, []
        for batch in batches:
            is_leader = batch.column(2).to_numpy() <= most
            sets = [np.frombuffer(s, np.uint32) for s in batch.column(4).to_pylist()]
            for key, lo, hi in _stretches(batch):
                if key != held:
                    held, leaders = key, []
                first = lo + int(is_leader[lo:hi].sum())
                leaders += sets[lo:first]
                if first < hi:
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).slice(first, hi - first), batch.column(3).slice(first, hi - first),
                         pa.array(linked_leaders(leaders, sets[first:hi], similarity))], names=["key", "node", "linked"])
    return run


def _connected_members(crowded: DataFrame, signed: DataFrame, similarity: float) -> DataFrame:
    """``key, node, anchor``: members of large buckets that leaders connect, and the one all are connected to.

    Leaders are random members.  Those that have a member in common, over any number of
    steps, belong together, and so do all members that are similar to one of them.
    """
    by_chance = Window.partitionBy("key").orderBy(F.xxhash64("node"), "node")
    leaders = stored(crowded.select("key", "node", "blocks", F.row_number().over(by_chance).alias("place"))
                     .where(F.col("place") <= LEADERS), "leaders")
    asked = crowded.select("key", "node", "blocks", F.lit(LEADERS + 1).alias("place")).unionByName(leaders)
    block = F.when(F.col("place") <= LEADERS, F.sequence(F.lit(0), F.col("blocks") - 1)) \
        .otherwise(F.array(F.pmod(F.hash("node"), F.col("blocks"))))
    asked = asked.join(signed.select("node", "shingles"), "node") \
        .select("key", F.explode(block).alias("block"), "place", "node", "shingles")
    linked = stored(asked.repartition("key", "block").sortWithinPartitions("key", "block", "place")
                    .mapInArrow(_ask_leaders(similarity, LEADERS), "key bigint, node bigint, linked int"), "linked-leaders")
    by_leader = [F.when(F.col("linked").bitwiseAND(1 << k) != 0, F.col("linked")) for k in range(LEADERS)]
    together = linked.groupBy("key").agg(
        F.array(*[F.coalesce(F.bit_or(x), F.lit(0)) for x in by_leader]).alias("together"),
        F.array_max(F.array(*[F.struct(F.count(x).alias("n"), F.lit(k + 1).alias("place"))
                              for k, x in enumerate(by_leader)]))["place"].alias("place"))
    core = F.aggregate(F.flatten(F.array_repeat("together", LEADERS)), F.expr("shiftleft(1, place - 1)"),
                       lambda core, x: F.when(core.bitwiseAND(x) != 0, core.bitwiseOR(x)).otherwise(core))
    anchors = stored(together.withColumn("core", core).join(leaders, ["key", "place"])
                     .select("key", "core", F.col("node").alias("anchor")), "anchors")
    return linked.join(broadcast_if_small(anchors), "key").where(F.col("linked").bitwiseAND(F.col("core")) != 0) \
        .select("key", "node", "anchor")


def _blocks(shingles: Column) -> Column:
    return F.ceil(F.coalesce(F.sum(shingles), F.lit(0)) / BLOCK_SHINGLES).cast("int")


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           similarity: float = SIMILARITY, shingle_words: int = SHINGLE_WORDS, bands: int = BANDS,
                           band_rows: int = BAND_ROWS, by_count: bool = False) -> DataFrame:
    """``id, row_hash, class_id, n_members, kept``: one row per row of ``docs``.

    Documents are linked when the Jaccard similarity of their sets of
    ``shingle_words`` consecutive words is at least ``similarity``; a class is
    everything that links connect, named after its smallest id, and one row of it is
    ``kept``: one with that id.  With ``by_count`` the signatures weigh shingles by how
    often they occur; links stay those of the plain sets.  ``row_hash`` is ``xxhash64`` of
    id and text.  Repeated rows are copies of each other.  Null texts and texts without
    words are like no other text: each row is a class of its own.  A class in which no
    row has an id has a null ``class_id``.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(quoted(id_col)).cast("bigint").alias("id"), F.col(quoted(text_col)).alias("text"))
    rows = rows.withColumn("row_hash", F.xxhash64("id", "text"))
    signed = add_results(rows, "text", "made", _SIGNED, _sign(shingle_words, bands, band_rows, by_count),
                         keep_text=False)
    signed = stored(signed.select("id", "row_hash", "made.*", F.monotonically_increasing_id().alias("node")),
                    "signatures")
    # Copies have one set of shingles, and one of them stands for all.
    same = ["set_a", "set_b"]
    chosen = stored(signed.where("n > 0").groupBy(*same).agg(F.min("node").alias("copy_of")), "distinct-sets")
    distinct = signed.join(chosen.select(F.col("copy_of").alias("node")), "node", "left_semi")
    keyed = stored(distinct.select("node", "n", F.explode("keys").alias("key")), "band-keys")
    buckets = keyed.groupBy("key").agg(
        F.count("*").alias("members"), F.sum("n").alias("total"), F.sum(F.hash("node").cast("bigint")).alias("x"),
        F.bit_xor(F.xxhash64("node")).alias("y")).where("members > 1")
    # Bands that bring the same members together need one search.
    buckets = stored(buckets.groupBy("members", "total", "x", "y").agg(F.min("key").alias("key")).select(
        "key", F.ceil(F.col("total") / BLOCK_SHINGLES).cast("int").alias("blocks")), "buckets")
    crowded = stored(keyed.join(broadcast_if_small(buckets.where("blocks > 1")), "key"), "large-buckets")
    connected = stored(_connected_members(crowded, signed, similarity), "connected-members")
    # Of a large bucket the members not connected yet meet all others, and the connected ones only those.
    crowded = stored(crowded.join(connected, ["key", "node"], "left"), "large-bucket-members")
    is_open = F.col("anchor").isNull()
    sizes = stored(crowded.groupBy("key").agg(_blocks(F.when(is_open, F.col("n"))).alias("open"),
                                              _blocks(F.when(~is_open, F.col("n"))).alias("closed")), "large-bucket-sizes")
    split = crowded.drop("blocks").join(broadcast_if_small(sizes), "key").withColumn("blocks", F.expr("open + closed"))
    split = split.select(
        "node", "key", "blocks", F.when(is_open, F.col("blocks")).otherwise(F.col("open")).alias("meets"),
        F.when(is_open, F.expr("pmod(hash(node), open)")).otherwise(F.expr("open + pmod(hash(node), closed)")).alias("own"))
    whole = keyed.join(broadcast_if_small(buckets.where("blocks = 1")), "key") \
        .select("node", "key", "blocks", F.lit(1).alias("meets"), F.lit(0).alias("own"))
    places = stored(whole.union(split.where("meets > 0")).groupBy("node").agg(
        F.collect_list(F.struct("key", "blocks", "meets", "own")).alias("places")), "bucket-members")
    meeting = signed.select("node", "shingles").join(broadcast_if_small(places), "node") \
        .select("node", "shingles", F.explode("places").alias("p")).select("node", "shingles", "p.*") \
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("meets") - 1))) \
        .withColumn("pair", F.least("own", "other") * F.col("blocks").cast("bigint") + F.greatest("own", "other")) \
        .select("key", "pair", "node", "shingles")
    links = meeting.repartition("key", "pair").sortWithinPartitions("key", "pair") \
        .mapInArrow(_search(similarity), "node bigint, other bigint") \
        .union(connected.select("node", "anchor"))
    # Stored, so that its size is known and a large group of copies can be split where it is joined.
    joined = stored(connected_components(links).withColumnRenamed("node", "copy_of"), "components")
    member = signed.select("id", "row_hash", "node", *same).join(chosen, same, "left") \
        .join(broadcast_if_small(joined), "copy_of", "left")
    member = stored(member.select("id", "row_hash", "node",
                                  F.coalesce("component", "copy_of", "node").alias("component")), "members")
    first = F.struct(F.col("id").isNull().alias("none"), "id", "node")
    classes = stored(member.groupBy("component").agg(F.min(first).alias("first"), F.count("*").alias("n_members")),
                     "classes")
    return member.join(classes, "component").select(
        "id", "row_hash", F.col("first.id").alias("class_id"), "n_members",
        (F.col("node") == F.col("first.node")).alias("kept"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """One document of each class of near-duplicates, with all columns of ``docs``.

    ``options`` are those of ``near_duplicate_classes``, which also says what is a class.
    """
    kept = near_duplicate_classes(docs, id_col, text_col, **options).where("kept").select("row_hash")
    # Rows without words are copies of nothing, even where they are equal.
    words = F.coalesce(F.col(quoted(text_col)), F.lit("")).rlike(r"[^\x20\x09-\x0D]")
    hashed = docs.select(packed_rows(docs), F.xxhash64(F.col(quoted(id_col)).cast("bigint"), quoted(text_col)).alias("row_hash"),
                         F.when(~words, F.monotonically_increasing_id()).alias("alone"))
    turn = F.row_number().over(Window.partitionBy("row_hash", "alone").orderBy(F.lit(1)))
    return hashed.join(kept.distinct(), "row_hash", "left_semi").withColumn("turn", turn).where("turn = 1").select("row.*")
