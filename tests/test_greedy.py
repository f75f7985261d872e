"""Parallel greedy framing against a sequential brute force."""

from __future__ import annotations

import random
from shardstream.operators.greedy import FRAME_OVERHEAD, entry_bytes, greedy_frames


def _sequential(sizes, max_bytes, max_entries):
    frames, total, n, f = [], FRAME_OVERHEAD, 0, 0
    for k, d in sizes:
        c = entry_bytes(n, k, d)
        if n > 0 and (total + c > max_bytes or n + 1 > max_entries):
            f, total, n = f + 1, FRAME_OVERHEAD, 0
            c = entry_bytes(0, k, d)
        total += c
        n += 1
        frames.append(f)
    return frames


def test_chunked_greedy_matches_sequential(spark):
    rnd = random.Random(3)
    sizes = []
    for _ in range(4000):
        r = rnd.random()
        d = rnd.randrange(0, 50) if r < 0.7 else rnd.randrange(50, 3000) if r < 0.98 else rnd.randrange(5000, 20000)
        sizes.append((rnd.randrange(1, 8), d))
    df = spark.createDataFrame([(i, k, d) for i, (k, d) in enumerate(sizes)], "id long, key_len int, data_len int")
    for max_bytes, max_entries in [(10_000, 50), (4_000, 500), (60_000, 7)]:
        got = greedy_frames(df, "id", max_bytes, max_entries, chunk_rows=max_entries + 301)
        got = [r.frame_index for r in got.orderBy("id").collect()]
        assert got == _sequential(sizes, max_bytes, max_entries)


def _capped_sequential(weights, cap):
    out, b, acc = [], 0, 0
    for w in weights:
        out.append(b)
        acc += w
        if acc > cap:
            b, acc = b + 1, 0
    return out


def test_capped_batches_match_sequential(spark):
    from shardstream.operators.greedy import capped_batches

    rnd = random.Random(11)
    rows = []
    want = {}
    for g in ["a", "b", "c"]:
        n = {"a": 3000, "b": 40, "c": 1}[g]
        weights = [rnd.choice([0, 0, 1, 3, 250, 260, 900, 1200]) for _ in range(n)]
        want[g] = _capped_sequential(weights, 999)
        rows += [(g, i, w) for i, w in enumerate(weights)]
    df = spark.createDataFrame(rows, "shard string, page long, users long")
    got = capped_batches(df, ["shard"], "page", "users", 999, chunk_items=97)
    by = {}
    for r in got.orderBy("shard", "page").collect():
        by.setdefault(r.shard, []).append(r.batch)
    assert by == want


def test_more_chunks_than_one_block_composes(spark):
    from shardstream.operators.greedy import capped_batches

    rnd = random.Random(12)
    weights = {g: [rnd.choice([0, 1, 2, 5, 30]) for _ in range(n)] for g, n in (("a", 5000), ("b", 3))}
    df = spark.createDataFrame([(g, i, w) for g, ws in weights.items() for i, w in enumerate(ws)], "shard string, page long, users long")
    got = {(r.shard, r.page): r.batch for r in capped_batches(df, ["shard"], "page", "users", 20, chunk_items=4, block=40).collect()}
    assert got == {(g, i): b for g, ws in weights.items() for i, b in enumerate(_capped_sequential(ws, 20))}

    sizes = [(1, rnd.randrange(0, 60)) for _ in range(4500)]
    df = spark.createDataFrame([(i, k, d) for i, (k, d) in enumerate(sizes)], "id long, key_len int, data_len int")
    frames = greedy_frames(df, "id", 150, 3, chunk_rows=4, block=40).orderBy("id").collect()
    assert [r.frame_index for r in frames] == _sequential(sizes, 150, 3)
