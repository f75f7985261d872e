"""Exact copies against a direct grouping, and the hash they are looked up in."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from shardstream.llm import exact_copies as ec


@given(st.integers(0, 3000), st.integers(0, 9))
def test_hash_is_minimal_and_perfect(n, seed):
    digests = np.frombuffer(np.random.default_rng(seed).bytes(32 * n), "V32")
    assert sorted(ec.slots_of(digests, ec.build_hash(digests)).tolist()) == list(range(n))


def bare(text):
    return "".join(c for c in text or "" if c not in " \t\n\v\f\r")


def expected(rows):
    groups = {}
    for i, t in rows:
        groups.setdefault(bare(t), []).append((-len(t or ""), i is not None, i or 0))
    out = []
    for i, t in rows:
        g = groups[bare(t)]
        keep = min(g)
        out.append((i, keep[2] if keep[1] else None, len(g), hashlib.sha256(bare(t).encode()).hexdigest()))
    return sorted(map(str, out))


@pytest.mark.parametrize("batches", [1, 2, 5])
def test_matches_direct_grouping(spark, batches, monkeypatch):
    monkeypatch.setattr(ec, "build_index", lambda groups, build=ec.build_index: build(groups, bucket=30))
    monkeypatch.setattr(ec, "BUCKET", 7)
    rows = [(i, f"text {i % 13} é" + " " * (i % 7)) for i in range(-5, 90)] + [(i, f"only {i}") for i in range(100, 150)]
    rows += [(200, None), (201, ""), (202, " \n\t"), (203, " "), (3, "text 3 é"), (None, "text 4 é" + " " * 9), (None, "new"), (204, "x" * 100_000)]
    rows += [(205, "again"), (205, "again")]
    docs = spark.createDataFrame([(*r, 1, "q") for r in rows], "doc_id long, text string, n int, digest string")
    got = ec.exact_copies(docs, batches).collect()
    assert sorted(str((r.doc_id, r.keep_id, r.group_size, r.text_sha256)) for r in got) == expected(rows)
    assert sum(r.kept for r in got) == len({bare(t) for _, t in rows})
    assert all(r.doc_id == r.keep_id for r in got if r.kept)


def test_empty_table_and_null_ids(spark):
    assert ec.exact_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    rows = ec.exact_copies(spark.createDataFrame([(None, "a"), (None, "a ")], "doc_id long, text string")).collect()
    assert sorted((r.kept, r.group_size) for r in rows) == [(False, 2), (True, 2)]


def test_corpus(spark, small_dir):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()]
    got = ec.copy_groups(spark, small_dir).collect()
    assert sorted(str((r.doc_id, r.keep_id, r.group_size, r.text_sha256)) for r in got) == expected(rows)
