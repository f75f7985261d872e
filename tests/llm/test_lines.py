"""Shared lines against a direct count, over many small partitions."""

from __future__ import annotations

import hashlib
import random

import pytest

from shardstream.llm.lines import deduplicated_lines, drop_shared_lines


def key(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(" \t\n\v\f\r"))


def row_hashes(spark, texts):
    """Rows that share an id are ordered by their texts' hashes."""
    df = spark.createDataFrame([(t,) for t in set(texts)], "text string")
    return {r.text: r.h for r in df.selectExpr("text", "xxhash64(text) h").collect()}


def expected(docs, hashes):
    holders = {}
    for doc_id, text in set(docs):
        for line in (text or "").split("\n"):
            if len(key(line)) >= 40:
                holders.setdefault(key(line), set()).add((-1 if doc_id is None else doc_id, hashes[text]))
    out = []
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        mine = (-1 if doc_id is None else doc_id, hashes[text])
        keep = [x for x in lines if len(holders.get(key(x), ())) < 5 or max(holders[key(x)]) == mine]
        out.append((doc_id, len(lines), len(lines) - len(keep), "\n".join(keep)))
    return out


@pytest.mark.parametrize("partitions", ["1", "4", "37"])
def test_matches_direct_count(spark, partitions):
    random.seed(8)
    lines = [f"shared line number {i} with enough letters in it, Été" for i in range(12)] + ["short", "", "  \t", "x" * 39]
    docs = []
    for i in range(150):
        own = [random.choice(lines) for _ in range(random.choice([0, 1, 4, 9]))]
        own += [lines[0] if i % 3 else f"  {lines[0].replace('s', 'S')}\r"] * (i % 4)
        docs.append((i, "\n".join([*own, f"a line that only document {i} has, and nobody else {i}"])))
    docs += [(9, "another text of the id\n" + lines[2])]
    docs += [(200, None), (201, ""), (202, "\n\n"), docs[7], docs[7], (None, "\n".join(lines)), (203, "y" * 5000 + "\n" + lines[1])]
    df = spark.createDataFrame([(*d, 1, "q") for d in docs], "doc_id long, text string, n_lines int, row string")
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = [(r.doc_id, r.n_lines, r.n_dropped, r.text or "") for r in drop_shared_lines(df).collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    order = lambda r: (-1 if r[0] is None else r[0], *r[1:])
    assert sorted(got, key=order) == sorted(expected(docs, row_hashes(spark, [t for _, t in docs])), key=order)
    assert drop_shared_lines(df.limit(0)).count() == 0


def test_corpus(spark, small_dir):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()]
    want = {(i, n, d, hashlib.sha256(t.encode()).hexdigest()) for i, n, d, t in expected(rows, row_hashes(spark, [t for _, t in rows]))}
    assert {tuple(r) for r in deduplicated_lines(spark, small_dir).collect()} == want
