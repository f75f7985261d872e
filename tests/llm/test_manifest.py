"""Manifests and proofs against a direct computation."""

from __future__ import annotations

import hashlib

import pytest

from shardstream.llm.manifest import proofs, write_manifest
from shardstream.session import run_dir

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, node string, digest string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def climb(nodes):
    """The root of some nodes, and each node's siblings on the way up."""
    paths, spans = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 3, len(nodes))) for i in range(0, len(nodes), 3)]
        for run in runs:
            for i in run:
                for member in spans[i]:
                    paths[member] += [nodes[j] for j in run if j != i]
        spans = [[m for i in run for m in spans[i]] for run in runs]
        nodes = [digest(*(nodes[i] for i in run)) for run in runs]
    return nodes[0], paths


def expected(rows):
    """Per document: leaf, subroot, root and the digest of its proof."""
    trees = {}
    for row in sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0] is not None, r[0] or 0, leaf(r))):
        trees.setdefault(row[1], []).append(row)
    built = [(tree, *climb([leaf(r) for r in tree])) for tree in trees.values()]
    root, above = climb([subroot for _, subroot, _ in built])
    return sorted(
        (str(row[0]), leaf(row), subroot, root, digest(*path, *up))
        for (tree, subroot, paths), up in zip(built, above, strict=True)
        for row, path in zip(tree, paths, strict=True)
    )


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 3, "é": 2300, None: 1, "b": 10, "": 2, "c": 729, "d": 730}])
def test_matches_direct_computation(spark, sizes):
    rows = [(10 * i + k, s, None if i % 5 == 0 else "en", i, None if i == 4 else f"é {i}\n" * (i % 4)) for k, (s, n) in enumerate(sizes.items()) for i in range(n)]
    if len(rows) > 1:
        rows += [rows[5], rows[5], (None, "b", "en", 1, "no id"), (rows[7][0], "b", "en", 1, "the same id")]
    path = run_dir(spark, "manifest_test")
    docs = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)
    write_manifest(docs, path)
    got = proofs(docs, path).collect()
    assert sorted((str(r.doc_id), r.leaf, r.subroot, r.root, r.proof_sha256) for r in got) == expected(rows)
    assert all(r.verified and r.folded_root == r.root for r in got)


def test_changed_and_lost_documents_fail(spark):
    """The changed text is made up for this test."""
    rows = [(i, "s", "en", i, f"text {i}", "", "") for i in range(11)]
    path = run_dir(spark, "manifest_test")
    write_manifest(spark.createDataFrame(rows, SCHEMA), path)
    now = [(*r[:4], "changed", "", "") if r[0] == 7 else r for r in rows if r[0] != 3]
    got = {r.doc_id: r for r in proofs(spark.createDataFrame(now, SCHEMA), path).collect()}
    assert {i for i, r in got.items() if not r.verified} == {3, 7}
    assert got[3].folded_root is None
    changed = [leaf(r[:5]) for r in sorted({r[0]: r for r in rows + now}.values())]
    assert got[7].folded_root == climb(changed)[0]


def test_empty_table(spark):
    path = run_dir(spark, "manifest_test")
    docs = spark.createDataFrame([], SCHEMA)
    write_manifest(docs, path)
    assert proofs(docs, path).count() == 0
