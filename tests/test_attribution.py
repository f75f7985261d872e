"""Purchases and clicks that arrive in parts and out of order. The events are made up."""

from __future__ import annotations

import datetime as dt

from shardstream.streaming.attribution import EVENT_SCHEMA, attribute

T0 = dt.datetime(2026, 5, 1, 12, tzinfo=dt.timezone.utc)


def _at(hours):
    return T0 + dt.timedelta(hours=hours)


def test_purchases_wait_for_late_clicks_and_are_published_once(spark, tmp_path):
    def put(side, *rows):
        rows = [(i, user, _at(h), 1.5, props, _at(h).date()) for i, user, h, props in rows]
        spark.createDataFrame(rows, EVENT_SCHEMA).coalesce(1).write.mode("append").parquet(f"{tmp_path}/{side}")

    def run(complete_to=None):
        sides = [spark.readStream.schema(EVENT_SCHEMA).option("maxFilesPerTrigger", "1").parquet(f"{tmp_path}/{s}") for s in ("c", "p")]
        rows = attribute(spark, *sides, f"{tmp_path}/out", complete_to).collect()
        return sorted(((r.event_id, r.props or "", r.click_id) for r in rows), key=str)

    put("c", (1, 7, 0, None), (2, 7, 0, None), (3, 8, 0, None))
    # Exactly 24 hours after the click, a moment's repeat in one column, an exact copy, and one too late.
    put("p", (10, 7, 24, "a"), (10, 7, 24, None), (10, 7, 24, None), (11, 8, 24.001, None), (12, 9, 0, None), (13, 7, 40, None))
    assert run(_at(30)) == [(10, "", 2), (10, "a", 2), (11, "", None), (12, "", None)]
    put("c", (5, 7, 39, None), (6, 7, 40, None), (4, 7, 41, None), (9, 9, 0, None))
    put("p", (14, 9, 0, None), (10, 7, 24, None))
    assert run() == [(10, "", 2), (10, "a", 2), (11, "", None), (12, "", None), (13, "", 6), (14, "", 9)]


def test_no_events(spark, tmp_path):
    for side in ("c", "p"):
        spark.createDataFrame([], EVENT_SCHEMA).write.parquet(f"{tmp_path}/{side}")
    sides = [spark.readStream.schema(EVENT_SCHEMA).parquet(f"{tmp_path}/{s}") for s in ("c", "p")]
    assert attribute(spark, *sides, f"{tmp_path}/out").collect() == []
