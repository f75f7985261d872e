"""Starting positions over hand-built shards, including numeric sequence order."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shardstream.operators.positions import PositionError, select_from, select_from_positions, skip_ended
from shardstream.schema import RECORDS_SCHEMA

UTC = dt.timezone.utc


def _t(h):
    return dt.datetime(2026, 3, 1, h, tzinfo=UTC)


@pytest.fixture()
def log(spark):
    # Shard A: sequence numbers that plain string order would misplace; one late arrival.
    rows = [
        (b"a9", "s", "k", "9", _t(1), "A"),
        (b"a10", "s", "k", "10", _t(3), "A"),
        (b"a111", "s", "k", "111", _t(2), "A"),
        (b"a1000", "s", "k", "1000", _t(4), "A"),
        (b"b1", "s", "k", "1", _t(5), "B"),
        (b"b2", "s", "k", "2", None, "B"),
    ]
    return spark.createDataFrame([(bytearray(d), *rest) for d, *rest in rows], RECORDS_SCHEMA)


def _data(df):
    return sorted(bytes(r.data).decode() for r in df.collect())


def test_at_and_after_sequence_are_numeric(log):
    assert _data(select_from(log.filter("shardId = 'A'"), "AT_SEQUENCE_NUMBER", "10")) == ["a10", "a1000", "a111"]
    assert _data(select_from(log.filter("shardId = 'A'"), "after_sequence_number", "10")) == ["a1000", "a111"]


def test_trim_horizon_and_earliest(log):
    assert len(_data(select_from(log, "trim_horizon"))) == 6
    assert len(_data(select_from(log, "EARLIEST"))) == 6


def test_timestamp_start_takes_later_late_arrivals(log):
    # A's first record in sequence order arriving at or after 03:00 is '10'; '111' arrived
    # earlier (02:00) but comes later in sequence order, so it is read too.
    ms = str(int(_t(3).timestamp() * 1000))
    assert _data(select_from(log, "at_timestamp", ms)) == ["a10", "a1000", "a111", "b1", "b2"]


def test_latest_uses_pinned_now(log):
    assert _data(select_from(log, "latest", now=_t(5))) == ["b1", "b2"]
    assert _data(select_from(log, "latest", now=_t(6))) == []


def test_per_shard_positions_with_default(spark, log):
    pos = spark.createDataFrame([("s", "A", "after_sequence_number", "111")], "streamName string, shardId string, iteratorType string, iteratorPosition string")
    assert _data(select_from_positions(log, pos, "TRIM_HORIZON")) == ["a1000", "b1", "b2"]
    assert _data(select_from_positions(log, pos, "SHARD_END")) == ["a1000"]


def test_unknown_type_fails_before_reading(spark, log):
    pos = spark.createDataFrame([("s", "A", "FROM_OLDEST", "")], "streamName string, shardId string, iteratorType string, iteratorPosition string")
    with pytest.raises(PositionError):
        select_from_positions(log, pos, "TRIM_HORIZON")


def test_skip_ended_keeps_untracked_shards(spark, log):
    pos = spark.createDataFrame([("s", "A", "Shard_End", "")], "streamName string, shardId string, iteratorType string, iteratorPosition string")
    assert _data(skip_ended(log, pos)) == ["b1", "b2"]
    assert log.filter(F.col("shardId") == "A").count() == 4
