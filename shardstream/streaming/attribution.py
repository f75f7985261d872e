"""Purchases matched with the click that came before them, from two streams that fill independently.

A click may show up after the purchase it led to. A streaming join would drop
what is later than its watermark and keep every click of a busy user in state.
Here both streams are landed as tables by day, and a purchase is matched and
published once, when both streams are complete up to its time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shardstream.functions.order import materialize_slices, max_before, null_safe_join, utc_date
from shardstream.session import run_dir
from shardstream.sources import tables
from shardstream.streaming.ingest import FILES_PER_TRIGGER
from shardstream.streaming.jobs import run_available
from shardstream.streaming.typed import stored

_EVENT = ["event_id", "user_id", "time", "value", "props", "day"]
EVENT_SCHEMA = "event_id long, user_id long, time timestamp, value double, props string, day date"
MATCHED_SCHEMA = f"{EVENT_SCHEMA}, click_id long, click_time timestamp"


def _utc(events: DataFrame, column: str) -> Column:
    """A time; one without a time zone is read as UTC, whatever the session's zone."""
    local = dict(events.dtypes)[column] == "timestamp_ntz"
    return F.concat(F.col(column).cast("string"), F.lit("Z")).cast("timestamp") if local else F.col(column)


def events_of(events: DataFrame, kind: str) -> DataFrame:
    """The events of one type that have a user and a time."""
    rows = events.where((F.col("event_type") == kind) & F.col("ts").isNotNull() & F.col("user_id").isNotNull())
    rows = rows.withColumn("time", _utc(events, "ts"))
    return rows.withColumn("day", utc_date("time")).select(*_EVENT)


def last_clicks(purchases: DataFrame, clicks: DataFrame, hours: int = 24) -> DataFrame:
    """Purchases with ``click_id`` and ``click_time`` of the user's last click, if it is at most ``hours`` old.

    Of clicks at the same time the one with the greatest id counts. Both sides are
    sorted together by user and time, and a busy user spreads over many tasks.
    """
    click = F.struct("time", "event_id")
    both = purchases.select(*_EVENT, F.lit(1).alias("bought"), F.lit(None).cast("struct<time: timestamp, event_id: long>").alias("click"))
    none = [F.lit(None).cast(kind).alias(name) for name, kind in purchases.select("value", "props").dtypes]
    both = both.unionByName(clicks.select("event_id", "user_id", "time", "day", *none, F.lit(0).alias("bought"), click.alias("click")))
    found = max_before(both, ["user_id"], [F.col("time"), F.col("bought")], "click", "last").where("bought = 1")
    recent = F.col("last.time") >= F.col("time") - F.expr(f"INTERVAL {hours} HOURS")
    return found.select(*_EVENT, F.when(recent, F.col("last.event_id")).alias("click_id"), F.when(recent, F.col("last.time")).alias("click_time"))


def _land(events: DataFrame, base: str, name: str) -> None:
    writer = events.writeStream.format("parquet").partitionBy("day").option("path", f"{base}/{name}")
    run_available(writer.option("checkpointLocation", f"{base}/{name}-checkpoint"))


def attribute(spark: SparkSession, clicks: DataFrame, purchases: DataFrame, base: str, complete_to: dt.datetime | None = None) -> DataFrame:
    """Read what is new on both streams, publish the purchases that can be decided, and return all published ones.

    ``complete_to`` is the time up to which both streams are complete; without it
    they have ended. Later purchases wait for a further run with the same
    ``base``. A purchase that comes late is published by the run that reads it, and
    no published row ever changes. Rows that are equal in every column count once.
    """
    _land(clicks, base, "clicks")
    _land(purchases, base, "purchases")
    done = stored(spark, f"{base}/matched", MATCHED_SCHEMA)
    waiting = stored(spark, f"{base}/purchases", EVENT_SCHEMA).dropDuplicates()
    if complete_to is not None:
        waiting = waiting.where(F.col("time") <= F.lit(complete_to))
    waiting = materialize_slices(null_safe_join(waiting, done.select(*_EVENT), _EVENT, "left_anti"))
    first = waiting.agg(F.min("day")).first()[0]
    if first is not None:
        near = stored(spark, f"{base}/clicks", EVENT_SCHEMA).where(F.col("day") >= F.lit(first - dt.timedelta(days=1)))
        last_clicks(waiting, near).write.mode("append").partitionBy("day").parquet(f"{base}/matched")
    return stored(spark, f"{base}/matched", MATCHED_SCHEMA)


def attribute_purchases_to_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Each purchase with the same user's last click in the 24 hours before it, or without one."""
    base = run_dir(spark, "attribute_purchases_to_clicks")
    schema = tables.read_table(spark, folder, "events").schema
    clicks, purchases = [
        events_of(tables.stream_table(spark, folder, "events", schema, FILES_PER_TRIGGER), kind) for kind in ("click", "purchase")
    ]
    matched = attribute(spark, clicks, purchases, base)
    return matched.select("event_id", "user_id", "value", F.col("time").alias("purchase_time"), "click_id", "click_time")


# Expected result in SQL (DuckDB): purchases with the user's last click of the 24 hours before.
PURCHASE_CLICKS_SQL = r"""
WITH e AS (SELECT DISTINCT * FROM events WHERE ts IS NOT NULL AND user_id IS NOT NULL),
p AS (SELECT row_number() OVER () AS n, * FROM e WHERE event_type = 'purchase'),
m AS (
  SELECT p.n, max(struct_pack(ts := c.ts, id := c.event_id)) AS c
  FROM p JOIN e c ON c.event_type = 'click' AND c.user_id = p.user_id AND c.ts <= p.ts AND c.ts >= p.ts - INTERVAL 24 HOURS
  GROUP BY p.n
)
SELECT p.event_id, p.user_id, p.value, timezone('UTC', p.ts) AS purchase_time, m.c.id AS click_id, timezone('UTC', m.c.ts) AS click_time
FROM p LEFT JOIN m ON m.n = p.n
"""
