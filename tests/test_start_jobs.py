"""Where the reading jobs start, worked out record by record in plain Python."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from shardstream.plans import frames, progress, reads

TELEMETRY, CHECKOUT, AUDIT = "telemetry-ingest", "checkout-events", "audit-trail-v1"
NOW = 1773964800000  # 2026-03-20 00:00 UTC


def _row(r):
    return (r.streamName, r.shardId, r.sequenceNumber, r.subSequenceNumber, r.partitionKey, r.explicitHashKey, r.data and bytes(r.data))


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def log(request, spark, data_root):
    folder = os.path.join(data_root, request.param)
    arrivals, rows = defaultdict(dict), defaultdict(list)
    for r in pq.read_table(os.path.join(folder, "stream_records.parquet")).to_pylist():
        at = r["approximateArrivalTimestamp"]
        arrivals[r["streamName"], r["shardId"]][r["sequenceNumber"]] = at and at.timestamp() * 1000
    for r in frames.unpack_records(spark, folder).collect():
        rows[r.streamName, r.shardId, r.sequenceNumber].append(_row(r))
    return folder, arrivals, rows


def _order(number):
    return len(number), number


def _from(records, kind, position):
    """The sequence numbers of one shard that a position selects."""
    kind = kind.upper()
    if kind in ("LATEST", "AT_TIMESTAMP"):
        time = NOW if kind == "LATEST" else int(position)
        first = min((_order(s) for s, at in records.items() if at is not None and at >= time), default=None)
        return [s for s in records if first and _order(s) >= first]
    if kind == "SHARD_END":
        return []
    least = {"TRIM_HORIZON": lambda s: True, "AT_SEQUENCE_NUMBER": lambda s: _order(s) >= _order(position), "AFTER_SEQUENCE_NUMBER": lambda s: _order(s) > _order(position)}
    return [s for s in records if least[kind](s)]


def _expected(log, stream, positions, default=None):
    """User rows of a stream with (type, position) per shard; other shards start at ``default`` or aren't read."""
    _, arrivals, rows = log
    out = Counter()
    for (name, shard), records in arrivals.items():
        at = positions.get(shard, default)
        if name == stream and at:
            out.update(row for number in _from(records, *at) for row in rows[name, shard, number])
    return out


def _consumer(folder, name):
    rows = pq.read_table(os.path.join(folder, "shard_positions.parquet")).to_pylist()
    return {r["shardId"]: (r["iteratorType"], r["iteratorPosition"]) for r in rows if r["consumer"] == name}


@pytest.mark.parametrize(
    "job,stream,positions,default",
    [
        (reads.start_trim_horizon, TELEMETRY, {}, ("TRIM_HORIZON", "")),
        (reads.start_at_timestamp, CHECKOUT, {}, ("AT_TIMESTAMP", "1773532800000")),
        (reads.start_latest, CHECKOUT, {}, ("LATEST", "")),
        (reads.start_at_sequence, AUDIT, {"shardId-000000000002": ("AT_SEQUENCE_NUMBER", "99999999999999")}, None),
        (reads.start_after_sequence, TELEMETRY, {"shardId-000000000006": ("AFTER_SEQUENCE_NUMBER", "49177439680000000000100600000000000000000000000000000000")}, None),
    ],
    ids=lambda v: getattr(v, "__name__", ""),
)
def test_one_position(spark, log, job, stream, positions, default):
    want = _expected(log, stream, positions, default)
    assert Counter(map(_row, job(spark, log[0]).collect())) == want
    assert want or log[0].endswith("odd")


def test_positions_of_consumers(spark, log):
    folder = log[0]
    mixed = _consumer(folder, "cp-telemetry-mixed")
    assert Counter(map(_row, reads.start_per_shard(spark, folder).collect())) == _expected(log, TELEMETRY, mixed, ("LATEST", ""))
    ended = {s: at for s, at in _consumer(folder, "cp-telemetry-agg").items() if at[0].upper() == "SHARD_END"}
    assert Counter(map(_row, reads.skip_ended_shards(spark, folder).collect())) == _expected(log, TELEMETRY, ended, ("TRIM_HORIZON", ""))


def test_whole_pages_up_to_the_cap(spark, log):
    folder, arrivals, rows = log
    want = Counter()
    for (stream, shard), records in arrivals.items():
        numbers, taken = sorted(records, key=_order), 0
        for page in range(0, len(numbers) if stream == TELEMETRY else 0, 250):
            users = {row for number in numbers[page : page + 250] for row in rows[stream, shard, number]}
            want.update((row[1:4], page // 250) for row in users)
            taken += len(users)
            if taken > 999:
                break
    assert Counter((_row(r)[1:4], r.page) for r in progress.fetch_limit(spark, folder).collect()) == want
