"""Typed tables and alerts from payloads, however the records arrive. Hand-written payloads are made up."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter, defaultdict
from decimal import Decimal

from pyspark.sql import functions as F
from shardstream.functions.payloads import read_order
from shardstream.operators.unpack import distinct_records, unpack
from shardstream.schema import RECORDS_SCHEMA
from shardstream.sources import tables
from shardstream.streaming import business

DAY = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def _order(ref, amount, status="paid", items=1, currency="EUR", day=0):
    lines = [{"sku": f"s{i}", "name": "n", "qty": i} for i in range(items)]
    ts = int((DAY + dt.timedelta(days=day)).timestamp() * 1000)
    return json.dumps({"order_ref": ref, "customer": "c", "ts": ts, "amount": amount, "currency": currency, "status": status, "items": lines}).encode()


def _record(number, data, arrival=DAY, shard="s0", stream="x"):
    return (None if data is None else bytearray(data), stream, "k", str(number), arrival, shard)


def _deliver(spark, folder, rows):
    spark.createDataFrame(rows, RECORDS_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def _user_rows(spark, folder, name):
    return unpack(distinct_records(tables.records(spark, folder).where(F.col("streamName") == name))).collect()


def test_checkout_jobs_equal_a_plain_reading(spark, mid_dir):
    lines, days = Counter(), defaultdict(lambda: [0, 0, Decimal("0.00"), Decimal("0.00")])
    for r in _user_rows(spark, mid_dir, "checkout-events"):
        try:
            o = json.loads(bytes(r.data or b"").decode())
            items = [(i["sku"], i["name"], i["qty"]) for i in o["items"]]
            status = o["status"].strip().lower()
        except (ValueError, KeyError, TypeError):
            continue
        for n, item in enumerate(items):
            lines[r.shardId, r.sequenceNumber, r.subSequenceNumber, n, o["order_ref"], status, o["amount"], *item] += 1
        total = days[dt.datetime.fromtimestamp(o["ts"] / 1000, dt.timezone.utc).date(), o["currency"]]
        total[0] += 1
        total[1] += status == "paid"
        total[2] += Decimal(o["amount"]) * (status == "paid")
        total[3] += Decimal(o["amount"]) * (status == "refunded")
    got = business.checkout_order_lines(spark, mid_dir).collect()
    assert lines and Counter((*r[:5], r.status, str(r.amount), r.sku, r.name, r.qty) for r in got) == lines
    assert {(r[0], r[1]): list(r[2:]) for r in business.checkout_revenue_per_day(spark, mid_dir).collect()} == days


def test_audit_lines(spark, tmp_path):
    payloads = [
        "1772409600000|t |delete|ok|u|Göteborg".encode(), "1772409600000|t||ok|u|Göteborg".encode("latin-1"), b"1|||||", b"1772409600000|t|a|ok|u",
        b"1|t|a|ok|u|c|", b"x1|t|a|ok|u|c", b"1\n|t|a|ok|u|c", b"1234567890123456|t|a|ok|u|c", "١|t|a|ok|u|c".encode(), b"", None,
    ]
    rows = spark.createDataFrame([_record(i, p) for i, p in enumerate(payloads)], RECORDS_SCHEMA)
    parsed = business.with_audit_line(unpack(rows))
    lines = {int(r.sequenceNumber): r[4:] for r in business.audit_lines(parsed).collect()}
    assert lines == {0: ("t ", "delete", "ok", "u", "Göteborg", "utf-8"), 1: ("t", "", "ok", "u", "Göteborg", "latin-1"), 2: ("", "", "", "", "", "utf-8")}
    assert {int(r.sequenceNumber) for r in business.unread(parsed).collect()} == set(range(3, len(payloads)))


def test_audit_job_keeps_every_record_once(spark, small_dir):
    want = {}
    for r in _user_rows(spark, small_dir, "audit-trail-v1"):
        raw = bytes(r.data or b"")
        try:
            fields = [*raw.decode().split("|"), "utf-8"]
        except UnicodeDecodeError:
            fields = [*raw.decode("latin-1").split("|"), "latin-1"]
        if len(fields) == 7 and fields[0].isdigit():
            want[r.shardId, r.sequenceNumber, r.subSequenceNumber] = tuple(fields[1:])
    got = business.audit_log_table(spark, small_dir).collect()
    assert want and {tuple(r[:3]): tuple(r[4:]) for r in got} == want and len(got) == len(want)


def _alerts(readings):
    """Alerts by walking each device's readings in order: (shard, number, sub-number)."""
    by_device, found = defaultdict(list), set()
    for r in readings:
        try:
            o = json.loads(bytes(r.data or b"").decode())
            by_device[o["dev"]].append((o["ts"], r.shardId, len(r.sequenceNumber), r.sequenceNumber, -1 if r.subSequenceNumber is None else r.subSequenceNumber, o["bat"]))
        except (ValueError, KeyError, TypeError):
            continue
    for rows in by_device.values():
        before = 100
        for _, shard, _, number, sub, bat in sorted(rows):
            if bat < 10 <= before:
                found.add((shard, number, None if sub < 0 else sub))
            before = bat
    return found


def test_battery_job_equals_a_walk_over_each_device(spark, small_dir):
    got = business.low_battery_alerts(spark, small_dir).collect()
    want = _alerts(_user_rows(spark, small_dir, "telemetry-ingest"))
    assert want and {tuple(r[:3]) for r in got} == want and len(got) == len(want)


def test_alerts_are_published_once(spark, small_dir, tmp_path):
    reading = lambda n, ts, bat, dev="d": _record(n, json.dumps({"dev": dev, "ts": ts, "bat": bat}).encode())
    shards = tables.listing(spark, small_dir).where("streamName = 'telemetry-ingest'").withColumn("streamName", F.lit(business.ALERTS))
    log, target = f"{tmp_path}/log", f"{tmp_path}/stream"

    def run():
        records = spark.readStream.schema(RECORDS_SCHEMA).option("maxFilesPerTrigger", "1").parquet(log)
        alerts = business.watch_batteries(spark, records, shards, f"{tmp_path}/out", target)
        published = unpack(spark.read.parquet(target).select(*RECORDS_SCHEMA.names)).collect()
        assert Counter(bytes(r.data) for r in published) == Counter(bytes(r.data) for r in alerts.collect())
        assert {r.partitionKey for r in published} <= {"d", "e"}
        return sorted(int(r.sequenceNumber) for r in alerts.collect())

    _deliver(spark, log, [reading(3, 30, 5), reading(4, 40, 4)])
    _deliver(spark, log, [reading(1, 10, 50), reading(2, 20, 10), reading(3, 30, 5), reading(5, 5, 9, "e")])
    assert run() == [3, 5]
    assert run() == [3, 5]
    _deliver(spark, log, [reading(6, 50, 10), reading(7, 60, 9), reading(3, 30, 5)])
    assert run() == [3, 5, 7]


def _bursts(orders):
    """Alerts by looking at each customer's failed orders one after the other."""
    found, by_customer = {}, defaultdict(list)
    for place, customer, ts, amount in orders:
        by_customer[customer].append((ts, place, Decimal(amount)))
    for rows in by_customer.values():
        rows.sort()
        recent = [[r for r in rows[: i + 1] if r[0] >= row[0] - 86_400_000] for i, row in enumerate(rows)]
        for i, row in enumerate(rows):
            if len(recent[i]) >= 3 and (i == 0 or len(recent[i - 1]) < 3):
                found[row[1]] = (recent[i][0][0], sum(r[2] for r in recent[i]))
    return found


def test_failed_payments_in_parts(spark, tmp_path):
    hour = 3_600_000
    # Customer a: a burst of four, a pause, then exactly 24 hours between first and third. b: two at one time. c: just over a day.
    times = {"a": [0, 1, 2, 3, 100, 112, 124], "b": [5, 5], "c": [0, 1, 24.001]}
    orders = [((n, customer), customer, int((500_000 + t) * hour), f"{n}.10") for customer, ts in times.items() for n, t in enumerate(ts)]
    payload = lambda c, ts, amount, status: json.dumps({"order_ref": "r", "customer": c, "ts": ts, "amount": amount, "currency": "EUR", "status": status, "items": []}).encode()
    rows = [_record(i, payload(c, ts, amount, " Failed")) for i, (_, c, ts, amount) in enumerate(orders)]
    rows.append(_record(99, payload("b", orders[7][2], "1.00", "paid")))
    want = {i: found for i, found in ((i, _bursts(orders).get(o[0])) for i, o in enumerate(orders)) if found}
    assert sorted(want) == [2, 6]

    def run():
        records = spark.readStream.schema(RECORDS_SCHEMA).option("maxFilesPerTrigger", "1").parquet(f"{tmp_path}/log")
        alerts = business.watch_payments(spark, records, f"{tmp_path}/out").collect()
        return {int(r.sequenceNumber): (round(r.first_failure.timestamp() * 1000), r.failed_amount) for r in alerts}, len(alerts)

    _deliver(spark, f"{tmp_path}/log", rows[5:] + rows[:1])
    _deliver(spark, f"{tmp_path}/log", rows[1:5] + rows[3:6])
    assert run() == (want, 2)
    _deliver(spark, f"{tmp_path}/log", rows)
    assert run() == (want, 2)


def test_payment_job_equals_a_walk_over_each_customer(spark, mid_dir):
    orders = []
    for r in _user_rows(spark, mid_dir, "checkout-events"):
        o = read_order(r.data and bytes(r.data))
        if o and o["status"] == "failed":
            orders.append(((r.shardId, len(r.sequenceNumber), r.sequenceNumber), o["customer"], o["ts"], o["amount"]))
    got = business.payment_failure_alerts(spark, mid_dir).collect()
    found = {(r.shardId, len(r.sequenceNumber), r.sequenceNumber): (round(r.first_failure.timestamp() * 1000), r.failed_amount) for r in got}
    assert found == _bursts(orders) and len(found) == len(got) and found
