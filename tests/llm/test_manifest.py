"""The dataset manifest against a plain hash tree, over trees of every height."""

import zlib
from hashlib import sha256

import pytest

from slocast.llm import manifest


def H(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def grow(nodes):
    """The root over some nodes, and the siblings of each, level by level."""
    ways, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for way, i in zip(ways, at, strict=True):
            first = i - i % 8
            way.append(("".join(nodes[first:i]), "".join(nodes[i + 1:first + 8])))
        nodes, at = [H(*nodes[i:i + 8]) for i in range(0, len(nodes), 8)], [i // 8 for i in at]
    return nodes[0], ways


def plain(rows):
    """``(id, leaf): (subroot, root, siblings)`` for rows ``id, group, digest``."""
    trees = {}
    for i, group, digest in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[2])):
        trees.setdefault(group, []).append((i, digest))
    groups = sorted(trees, key=lambda g: (g is not None, (g or "").encode()))
    grown = [grow([d for _, d in trees[g]]) for g in groups]
    root, tops = grow([r for r, _ in grown])
    return sorted((str(leaf), subroot, root, way + top) for g, (subroot, ways), top in zip(groups, grown, tops, strict=True)
                  for leaf, way in zip(trees[g], ways, strict=True))


@pytest.mark.parametrize("block_levels", [4, 1])
def test_proofs(spark, monkeypatch, block_levels):
    monkeypatch.setattr(manifest, "BLOCK_LEVELS", block_levels)
    sizes = {"a": 1, "b": 8, None: 9, "": 2, "é": 65, "Z": 513, "zz": 64}
    rows = [(i if i % 40 else None, g, H(str(i % 300), str(g))) for g, n in sizes.items() for i in range(n)]
    rows += rows[20:60]
    leaves = spark.createDataFrame([(*r, r[0], "x") for r in rows], "id int, lang string, digest string, leaf int, root string")
    found = manifest.prove_rows(manifest.build_manifest(leaves.repartition(5), "digest", "lang", "id"))
    assert found.columns == ["id", "lang", "digest", "leaf", "subroot", "root", "proof"]
    proven = found.withColumn("again", manifest.proven_root(found["digest"], found["proof"])).collect()
    assert all(r.leaf == r.digest and r.again == r.root for r in proven)
    assert sorted((str((r.id, r.leaf)), r.subroot, r.root, [tuple(x) for x in r.proof]) for r in proven) == plain(rows)


def test_log_places():
    for leaves in range(1, 80):
        levels = manifest._height(leaves)
        names = [str(i) for i in range(leaves)]
        log = manifest.append_log(names, levels)
        level = names
        for h in range(levels + 1):
            assert [log[manifest.place_in_log(h, i, leaves)] for i in range(len(level))] == level
            level = [H(*level[i:i + 8]) for i in range(0, len(level), 8)]


def test_no_rows_and_one(spark):
    none = spark.createDataFrame([], "id int, lang string, digest string")
    built = manifest.build_manifest(none, "digest", "lang", "id")
    assert built.root is None and manifest.prove_rows(built).count() == 0
    one = spark.createDataFrame([(None, None, "d")], none.schema)
    row = manifest.prove_rows(manifest.build_manifest(one, "digest", "lang", "id")).first()
    assert (row.leaf, row.subroot, row.root, row.proof) == ("d", "d", "d", [])


def test_row_digest(spark):
    rows = [(1, "é", None), (None, "", "1:a")]
    df = spark.createDataFrame(rows, "a int, b string, c string")
    got = [r[0] for r in df.select(manifest.row_digest(df["a"], df["b"], df["c"])).collect()]
    assert got == [H("1:1", "2:é", "-"), H("-", "0:", "3:1:a")]


def test_altered_documents(spark, odd):
    from slocast.llm.queries import document_proofs

    docs = {}
    for r in spark.read.parquet(f"{odd}/documents.parquet").collect():
        docs.setdefault(r.doc_id, []).append(r.text)
    for r in document_proofs(spark, odd).collect():
        altered = r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % 3 == 0
        capital = any(t and any("A" <= c <= "Z" for c in t) for t in docs[r.doc_id])
        assert r.verified == (r.folded_root == r.root) == (not (altered and capital))
