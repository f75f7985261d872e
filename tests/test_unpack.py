"""Unpacking, labelling and packing frames on Spark, against hand-built rows."""

from __future__ import annotations

import datetime as dt
import hashlib

import pytest
from pyspark.sql import functions as F
from shardstream.operators.unpack import unpack
from shardstream.schema import RECORDS_SCHEMA
from shardstream.sources import tables

SEQ = "49590338271490256608559692538361571095921575989136588898"
ARRIVAL = dt.datetime(2023, 11, 14, 22, 13, 20, tzinfo=dt.timezone.utc)


def _rows(spark, payloads, shard="shardId-000000000000"):
    rows = [
        (None if p is None else bytearray(p), "s", key, f"{SEQ[:-3]}{i:03d}", ARRIVAL, shard)
        for i, (p, key) in enumerate(payloads)
    ]
    return spark.createDataFrame(rows, RECORDS_SCHEMA)


def _user(df):
    return [
        (r.partitionKey, r.subSequenceNumber, r.explicitHashKey, None if r.data is None else bytes(r.data))
        for r in df.orderBy("sequenceNumber", F.col("subSequenceNumber").asc_nulls_first()).collect()
    ]


def test_plain_records_pass_through(spark):
    df = _rows(spark, [(b"hello", "pk-1"), (b"world", "pk-2")])
    assert _user(unpack(df)) == [("pk-1", None, None, b"hello"), ("pk-2", None, None, b"world")]


def test_the_log_is_read_once(spark, small_dir):
    rows = unpack(tables.records(spark, small_dir))
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1
