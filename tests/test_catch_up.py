"""Consumers that restart as streams read what the same positions select in a batch, each record once."""

from __future__ import annotations

import datetime as dt
import threading

import pytest
from shardstream.operators.progress import sync_positions
from shardstream.schema import RECORDS_SCHEMA
from shardstream.streaming.source import places, start_at

CONSUMER = "cp-checkout-audit"


def test_times_become_places_in_the_log(spark):
    at = lambda h: None if h is None else dt.datetime(2026, 3, 1, h, tzinfo=dt.timezone.utc)
    rows = [("a", 8, 1), ("a", 9, 12), ("a", 10, 9), ("a", 11, None), ("b", 5, 3), ("c", 7, 11), ("d", 6, 4)]
    schema = RECORDS_SCHEMA
    log = spark.createDataFrame([(bytearray(b"x"), "s", "k", str(n), at(h), shard) for shard, n, h in rows], schema)
    named = [("a", "AT_TIMESTAMP", str(int(at(10).timestamp() * 1000))), ("b", "LATEST", ""), ("d", "TRIM_HORIZON", ""), ("e", "LATEST", "")]
    found = places(log, ["f"], named, "LATEST", at(10))
    assert found == [
        ("a", "AT_SEQUENCE_NUMBER", "9"),  # later records count, whenever they arrived
        ("b", "AFTER_SEQUENCE_NUMBER", "5"),
        ("c", "AT_SEQUENCE_NUMBER", "7"),
        ("d", "TRIM_HORIZON", ""),
        ("e", "TRIM_HORIZON", ""),
        ("f", "TRIM_HORIZON", ""),
    ]
    assert sorted((r.shardId, r.sequenceNumber) for r in start_at(log, found).collect()) == [("a", "10"), ("a", "11"), ("a", "9"), ("c", "7"), ("d", "6")]
