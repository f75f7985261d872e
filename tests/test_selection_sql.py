"""Physical record selection by position, checked with independent DuckDB queries."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import duckdb
from pyspark.sql import functions as F

from shardstream.operators.positions import select_from, select_from_positions
from shardstream.plans.reads import PINNED_NOW
from shardstream.sources import tables

SEQ_LT = "(length({a}) < length({b}) OR (length({a}) = length({b}) AND {a} < {b}))"


def _duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ["stream_records", "shard_positions"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _keys(rows):
    return Counter((r[0], r[1], r[2]) for r in rows)


def test_timestamp_start_matches_sql(spark, mid_dir):
    t = dt.datetime(2026, 3, 15, tzinfo=dt.timezone.utc)
    recs = tables.records(spark, mid_dir).filter(F.col("streamName") == "checkout-events")
    got = select_from(recs, "at_timestamp", str(int(t.timestamp() * 1000))).select("streamName", "shardId", "sequenceNumber")
    sql = f"""
    WITH r AS (SELECT * FROM stream_records WHERE streamName = 'checkout-events'),
    s AS (SELECT shardId, arg_min(sequenceNumber, (length(sequenceNumber), sequenceNumber)) AS s0
          FROM r WHERE approximateArrivalTimestamp >= TIMESTAMPTZ '2026-03-15 00:00:00+00' GROUP BY shardId)
    SELECT r.streamName, r.shardId, r.sequenceNumber FROM r JOIN s USING (shardId)
    WHERE NOT {SEQ_LT.format(a="r.sequenceNumber", b="s.s0")}
    """
    assert _keys(got.collect()) == _keys(_duck(mid_dir).execute(sql).fetchall())


def test_per_shard_positions_match_sql(spark, mid_dir):
    pos = tables.positions(spark, mid_dir).filter(F.col("consumer") == "cp-telemetry-mixed").drop("consumer")
    recs = tables.records(spark, mid_dir).filter(F.col("streamName") == "telemetry-ingest")
    got = select_from_positions(recs, pos, "latest", None, PINNED_NOW).select("streamName", "shardId", "sequenceNumber")
    now_ms = int(PINNED_NOW.timestamp() * 1000)
    sql = f"""
    WITH r AS (SELECT * FROM stream_records WHERE streamName = 'telemetry-ingest'),
    p AS (SELECT shardId, upper(iteratorType) AS t, iteratorPosition AS v FROM shard_positions
          WHERE consumer = 'cp-telemetry-mixed'),
    j AS (SELECT r.*, coalesce(p.t, 'LATEST') AS t, p.v FROM r LEFT JOIN p USING (shardId)),
    tt AS (SELECT *, CASE WHEN t = 'LATEST' THEN {now_ms} WHEN t = 'AT_TIMESTAMP' THEN CAST(v AS BIGINT) END AS ms FROM j),
    s AS (SELECT shardId, arg_min(sequenceNumber, (length(sequenceNumber), sequenceNumber)) AS s0 FROM tt
          WHERE ms IS NOT NULL AND epoch_ms(approximateArrivalTimestamp) >= ms GROUP BY shardId)
    SELECT tt.streamName, tt.shardId, tt.sequenceNumber FROM tt LEFT JOIN s USING (shardId)
    WHERE t = 'TRIM_HORIZON'
       OR (t = 'AT_SEQUENCE_NUMBER' AND NOT {SEQ_LT.format(a="sequenceNumber", b="v")})
       OR (t = 'AFTER_SEQUENCE_NUMBER' AND {SEQ_LT.format(a="v", b="sequenceNumber")})
       OR (t IN ('LATEST', 'AT_TIMESTAMP') AND s.s0 IS NOT NULL AND NOT {SEQ_LT.format(a="sequenceNumber", b="s.s0")})
    """
    assert _keys(got.collect()) == _keys(_duck(mid_dir).execute(sql).fetchall())
