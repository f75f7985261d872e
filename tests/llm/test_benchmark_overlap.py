"""Benchmark overlap against a direct search for every window."""

from __future__ import annotations

import hashlib
import os
import random
import re

import pyarrow.parquet as pq
import pytest

from shardstream.llm.benchmark_overlap import clean_documents, contaminated_documents, with_overlap

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def tokens(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def expected(text, items):
    w, hit, ids = tokens(text), set(), set()
    for item_id, item in items:
        t = tokens(item)
        size = min(13, len(t))
        for k in range(len(t) - size + 1) if size else ():
            for i in range(len(w) - size + 1):
                if w[i : i + size] == t[k : k + size]:
                    hit |= set(range(i, i + size))
                    ids |= {str(item_id)} - {"None"}
    return len(w), sorted(hit), sorted(ids), bool(hit) and 20 * len(hit) >= len(w)


@pytest.mark.parametrize("max_windows", [200_000, 20])
def test_overlap_matches_direct_search(spark, max_windows):
    random.seed(11)
    words = ["a", "of", "THE", "été", "x1", "Rare", "tail", "go", "sea", "Σ"]
    say = lambda n: " ".join(random.choice(words) for _ in range(n))
    items = [(i, say(n)) for i, n in enumerate([30, 13, 14, 5, 1, 0])] + [(7, None), (None, say(20)), (9, "unique benchmark words, only here")]
    items.append(items[0])
    docs = [(i, say(random.choice([0, 3, 40]))) for i in range(30)]
    docs += [(100, say(300) + " " + items[0][1]), (101, items[0][1].upper().replace(" ", "--")), (102, None), (None, items[1][1])]
    docs += [(103, "Unique benchmark words ONLY here"), (103, "other text of the id"), docs[3], (104, items[0][1][:40]), (105, items[8][1])]
    frame = spark.createDataFrame([(*d, "z") for d in docs], "doc_id long, text string, items string")
    bench = spark.createDataFrame(items, "item_id int, text string")
    got = with_overlap(frame, bench, max_windows=max_windows).select("doc_id", "overlap.*").collect()
    key = lambda r: (r[0] is None, r[0] or 0, *map(str, r[1:]))
    assert sorted(((r.doc_id, r.n_words, sorted(r.hits), r["items"], r.contaminated) for r in got), key=key) == sorted(
        ((i, *expected(t, items)) for i, t in docs), key=key
    )
    clean = clean_documents(frame, bench)
    assert clean.columns == frame.columns and clean.count() == sum(not expected(t, items)[-1] for _, t in docs)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id int, text string")
    assert [tuple(r[0]) for r in with_overlap(docs, none).select("overlap").collect()] == [(2, [], [], False)]
    assert clean_documents(docs.limit(0), none).count() == 0


def test_digests_of_all_documents(spark, small_dir):
    read = lambda name: pq.read_table(os.path.join(small_dir, f"{name}.parquet")).to_pylist()
    items = {}  # the first word of each window finds it
    for r in read("benchmark"):
        t = tokens(r["text"])
        for k in range(max(1, len(t) - 12) if t else 0):
            items.setdefault(t[k], []).append((t[k : k + 13], r["item_id"]))
    want = {}
    for r in read("documents"):
        w, hit, ids = tokens(r["text"]), set(), set()
        for i, word in enumerate(w):
            for window, item in items.get(word, ()):
                if w[i : i + len(window)] == window:
                    hit |= set(range(i, i + len(window)))
                    ids |= {str(item)} if item is not None else set()
        digest = hashlib.sha256(",".join(sorted(ids)).encode()).hexdigest()
        want[r["doc_id"]] = (len(w), len(hit), len(ids), digest, bool(hit) and 20 * len(hit) >= len(w))
    assert {r[0]: tuple(r[1:]) for r in contaminated_documents(spark, small_dir).collect()} == want
