"""Repeated passages against a direct look at every window."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np

from shardstream.llm import passages
from shardstream.llm.passages import factors, remove_repeats, unrepeated_text


def expected(docs, window=13):
    split = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for _, t in docs]
    ids = [-1 if i is None else i for i, _ in docs]
    first = {}
    for i, w in zip(ids, split):
        for k in range(len(w) - window + 1):
            key = tuple(w[k : k + window])
            first[key] = min(first.get(key, i), i)
    out = []
    for i, w in zip(ids, split):
        gone = {k + j for k in range(len(w) - window + 1) if first[tuple(w[k : k + window])] < i for j in range(window)}
        out.append((i, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    return sorted(out)


def test_matches_direct_search(spark, monkeypatch):
    random.seed(12)
    say = lambda n: " ".join(random.choice(["a", "b", "É", "word", "long-word-" * 30]) for _ in range(n))
    passage = [say(random.choice([12, 13, 14, 60])) for _ in range(8)]
    docs = []
    for i in range(120):
        parts = [say(random.choice([0, 1, 30])) if random.random() < 0.5 else random.choice(passage) for _ in range(4)]
        docs.append((i * 7 % 120, random.choice([" ", "\n", " \t "]).join(parts)))
    docs += [(500, None), (501, ""), docs[3], docs[3], (None, passage[7]), (docs[4][0], passage[7] + " end"), (502, passage[7] * 3)]
    df = spark.createDataFrame([(*d, 5) for d in docs], "doc_id long, text string, row int")
    for pack in (1000, 1 << 20):
        monkeypatch.setattr(passages, "PACK_BYTES", pack)
        rows = remove_repeats(df).collect()
        got = sorted((-1 if r.doc_id is None else r.doc_id, r.n_words, r.n_removed, r.kept) for r in rows)
        assert got == expected(docs)
    assert remove_repeats(df.limit(0)).count() == 0


def test_factors():
    assert factors(np.array([], np.int64)) == []
    assert factors(np.array([5, 3, 4, 9, 30, 4]), 13) == [(3, 18), (9, 22), (30, 43)]


def test_corpus(spark, small_dir):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()]
    want = {(i, n, k, hashlib.sha256(t.encode()).hexdigest()) for i, n, k, t in expected(docs)}
    assert {tuple(r) for r in unrepeated_text(spark, small_dir).collect()} == want
