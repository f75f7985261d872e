"""Lag of checkpointed queries against a count of every record for every document."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from shardstream.operators import backlog
from shardstream.plans.lag import consumer_lag_history, reading_batches, trace_records_to_batches
from shardstream.schema import RECORDS_SCHEMA

TYPES = {"TRIM_HORIZON", "LATEST", "AT_TIMESTAMP", "AT_SEQUENCE_NUMBER", "AFTER_SEQUENCE_NUMBER", "SHARD_END"}


def well_formed(text):
    try:
        doc = json.loads(text)
        shards = {k: (v["iteratorType"].upper(), v["iteratorPosition"]) for k, v in doc.items() if k != "metadata"}
        meta = doc["metadata"]
        ok = isinstance(meta["batchId"], str) and isinstance(meta["streamName"], str) and {t for t, _ in shards.values()} <= TYPES
        return (meta["streamName"], shards) if ok else None
    except (ValueError, KeyError, TypeError, AttributeError):
        return None


def selected(rows, kind, position):
    key = lambda s: (len(s), s)
    if kind == "AT_TIMESTAMP":
        after = [key(s) for s, a in rows if a.timestamp() * 1000 >= int(position)]
        return [r for r in rows if after and key(r[0]) >= min(after)]
    tests = {"TRIM_HORIZON": lambda s: True, "AT_SEQUENCE_NUMBER": lambda s: key(s) >= key(position), "AFTER_SEQUENCE_NUMBER": lambda s: key(s) > key(position)}
    return [r for r in rows if kind in tests and tests[kind](r[0])]


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_matches_full_count(spark, data_root, which, monkeypatch):
    monkeypatch.setattr(backlog, "BLOCK", 16)
    folder = os.path.join(data_root, which)
    read = lambda name: pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()
    log = {}
    for r in read("stream_records"):
        if r["approximateArrivalTimestamp"] is not None:
            log.setdefault((r["streamName"], r["shardId"]), set()).add((r["sequenceNumber"], r["approximateArrivalTimestamp"]))
    docs = {(d["checkpoint"], d["batchId"]): (well_formed(d["doc"]), d["writtenAt"]) for d in read("offset_docs")}
    docs = {k: v for k, v in docs.items() if v[0]}
    votes = {}
    for (checkpoint, _), ((stream, _), _) in docs.items():
        votes.setdefault(checkpoint, Counter())[stream] += 1
    want = []
    for (checkpoint, batch), ((_, shards), start) in docs.items():
        stream = min(votes[checkpoint], key=lambda s: (-votes[checkpoint][s], s))
        arrivals = [a for shard, at in shards.items() for _, a in selected(sorted(log.get((stream, shard), ())), *at) if a <= start]
        oldest = min(arrivals, default=None)
        want.append((checkpoint, batch, stream, len(arrivals), oldest and int((start - oldest).total_seconds() * 1000 + 1e-4)))
    got = [(r.checkpoint, r.batchId, r.streamName, r.unread_records, r.age_ms) for r in consumer_lag_history(spark, folder).collect()]
    assert want and sorted(got) == sorted(want)


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_records_traced_to_batches_match_every_document(spark, data_root, which):
    folder = os.path.join(data_root, which)
    read = lambda name: pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()
    never = dt.datetime(1, 1, 1, tzinfo=dt.timezone.utc)  # records without an arrival time
    log = {}
    for r in read("stream_records"):
        log.setdefault((r["streamName"], r["shardId"]), set()).add((r["sequenceNumber"], r["approximateArrivalTimestamp"] or never))
    docs = {(d["checkpoint"], d["batchId"]): well_formed(d["doc"]) for d in read("offset_docs")}
    by_checkpoint = {}
    for (checkpoint, batch), doc in docs.items():
        if doc:
            by_checkpoint.setdefault(checkpoint, {})[batch] = doc
    want = {}
    for checkpoint, batches in by_checkpoint.items():
        votes = Counter(stream for stream, _ in batches.values())
        stream = min(votes, key=lambda s: (-votes[s], s))
        order = sorted(batches)
        for batch, following in zip(order, [*order[1:], None]):
            for shard, at in batches[batch][1].items():
                for number, _ in selected(log.get((stream, shard), ()), *at):
                    want[checkpoint, stream, shard, number] = following and (batch, following - 1)
    want = {(*k, *v) for k, v in want.items() if v}
    got = [tuple(r) for r in trace_records_to_batches(spark, folder).collect()]
    assert want and set(got) == want and len(got) == len(want)


def test_tracing_stores_no_row_per_checkpoint_and_record(spark, monkeypatch):
    at = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    log = spark.createDataFrame([(bytearray(b"x"), "s", "k", str(n), at, "a") for n in range(1000, 1600)], RECORDS_SCHEMA)
    doc = lambda batch, n: json.dumps({"metadata": {"batchId": str(batch), "streamName": "s"}, "a": {"iteratorType": "AT_SEQUENCE_NUMBER", "iteratorPosition": str(n)}})
    docs = [(f"c{c}", b, doc(b, n), at) for c in range(40) for b, n in enumerate((1000, 1300, 1600))]
    stored, frame = [], type(log)
    checkpoint = frame.checkpoint

    def counted(df, eager=True):
        out = checkpoint(df, eager)
        stored.append(out.count())
        return out

    monkeypatch.setattr(frame, "checkpoint", counted)
    found = reading_batches(spark.createDataFrame(docs, "checkpoint string, batchId long, doc string, writtenAt timestamp"), log)
    got = Counter((r.first_batch, r.last_batch) for r in found.collect())
    assert got == {(0, 0): 40 * 300, (1, 1): 40 * 300}
    assert max(stored) <= 600
