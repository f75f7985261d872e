"""Typed tables and alerts from the payloads of the checkout, audit and telemetry streams.

Orders, revenue and audit lines are written as the records come. Payloads that
can't be read go to a quarantine table beside them, with their raw bytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardstream.functions.order import last_before, latest_before, null_safe_join, seq_sort, utc_date
from shardstream.functions.payloads import order_of, reading_of
from shardstream.operators.unpack import USER_KEY
from shardstream.session import run_dir
from shardstream.sources import tables
from shardstream.streaming.ingest import FILES_PER_TRIGGER
from shardstream.streaming.jobs import run_available
from shardstream.streaming.sink import write_stream
from shardstream.streaming.source import record_stream
from shardstream.streaming.typed import stored, write_typed

_RECORD = "shardId string, sequenceNumber string, subSequenceNumber int"
RECORD_ID = ["shardId", "sequenceNumber", "subSequenceNumber"]
LINES_SCHEMA = (
    f"{_RECORD}, line int, order_ref string, customer string, order_time timestamp, amount decimal(18,2), "
    "currency string, status string, sku string, name string, qty long"
)
TOTALS_SCHEMA = (
    "order_date date, currency string, orders long, paid_orders long, paid_amount decimal(28,2), refunded_amount decimal(28,2)"
)
AUDIT_SCHEMA = (
    f"{_RECORD}, event_time timestamp, tenant string, action string, outcome string, user string, city string, encoding string"
)
READINGS_SCHEMA = f"streamName string, {_RECORD}, dev string, alert_time timestamp, bat long, data binary"
UNREAD_SCHEMA = f"streamName string, {_RECORD}, data binary"
FAILURES_SCHEMA = f"streamName string, {_RECORD}, customer string, order_ref string, alert_time timestamp, amount decimal(18,2)"
FAILURE_ALERTS_SCHEMA = (
    f"streamName string, {_RECORD}, customer string, order_ref string, alert_time timestamp, first_failure timestamp, failed_amount decimal(28,2)"
)
ALERTS = "battery-alerts"


def with_order(rows: DataFrame) -> DataFrame:
    """User records with the order in their payload, or null."""
    return rows.withColumn("parsed", order_of("data"))


def unread(rows: DataFrame) -> DataFrame:
    """The records whose payload couldn't be read, as they came."""
    return rows.where("parsed IS NULL").select(*USER_KEY, "data")


def order_lines(rows: DataFrame) -> DataFrame:
    """One row per item of each order; ``line`` numbers them from 0."""
    order = F.col("parsed")
    lines = rows.select(*RECORD_ID, "parsed", F.posexplode("parsed.items").alias("line", "item"))
    return lines.select(
        *RECORD_ID,
        "line",
        order["order_ref"].alias("order_ref"),
        order["customer"].alias("customer"),
        F.timestamp_millis(order["ts"]).alias("order_time"),
        order["amount"].cast("decimal(18,2)").alias("amount"),
        order["currency"].alias("currency"),
        order["status"].alias("status"),
        "item.*",
    )


def daily_totals(rows: DataFrame) -> DataFrame:
    """Orders, paid and refunded amounts per UTC date of the order and currency."""
    amount = F.col("parsed.amount").cast("decimal(18,2)")
    paid, refunded = F.col("parsed.status") == "paid", F.col("parsed.status") == "refunded"
    day = utc_date(F.timestamp_millis("parsed.ts")).alias("order_date")
    return rows.where("parsed IS NOT NULL").groupBy(day, F.col("parsed.currency").alias("currency")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(paid).alias("paid_orders"),
        F.sum(F.when(paid, amount).otherwise(0)).cast("decimal(28,2)").alias("paid_amount"),
        F.sum(F.when(refunded, amount).otherwise(0)).cast("decimal(28,2)").alias("refunded_amount"),
    )


def merged_totals(parts: DataFrame) -> DataFrame:
    """The totals of all micro-batches added up. Sums of exact amounts don't depend on how records were grouped."""
    sums = [F.sum(c).cast(kind).alias(c) for c, kind in parts.dtypes if c not in ("order_date", "currency")]
    return parts.groupBy("order_date", "currency").agg(*sums)


def with_audit_line(rows: DataFrame) -> DataFrame:
    """User records with the fields of their pipe-separated line, or null.

    Old producers write Latin-1. A payload is read so if it isn't valid UTF-8 as a whole.
    """
    utf8 = F.is_valid_utf8(F.col("data").cast("string"))
    text = F.when(utf8, F.col("data").cast("string")).otherwise(F.decode("data", "ISO-8859-1"))
    rows = rows.withColumn("fields", F.split(text, r"\|", -1))
    part = lambda i: F.get("fields", F.lit(i))
    whole = (F.size("fields") == 6) & part(0).rlike(r"\A[0-9]{1,15}\z")
    line = F.struct(
        F.timestamp_millis(F.when(whole, part(0)).cast("long")).alias("event_time"),
        *[part(i).alias(name) for i, name in enumerate(("tenant", "action", "outcome", "user", "city"), 1)],
        F.when(utf8, "utf-8").otherwise("latin-1").alias("encoding"),
    )
    return rows.withColumn("parsed", F.when(whole, line)).drop("fields")


def audit_lines(rows: DataFrame) -> DataFrame:
    return rows.where("parsed IS NOT NULL").select(*RECORD_ID, "parsed.*")


def work_off(spark: SparkSession, folder: str, stream_name: str, job: str, parse, outputs) -> str:
    """Work off what is there of a stream, and return the folder of the job's tables."""
    base = run_dir(spark, job)
    records = record_stream(spark, folder, stream_name, FILES_PER_TRIGGER)
    run_available(write_typed(records, parse, outputs, base, f"{base}/checkpoint"))
    return base


def checkout_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """checkout-events as a typed table of order lines; records that aren't orders are quarantined."""
    base = work_off(spark, folder, "checkout-events", "checkout_order_lines", with_order, {"lines": order_lines, "quarantine": unread})
    return stored(spark, f"{base}/lines", LINES_SCHEMA)


def checkout_revenue_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, paid and refunded amounts of checkout-events per day and currency.

    Each micro-batch writes its own totals, which are added up when read, so a
    late record only adds a row, and no state is kept or expires.
    """
    base = work_off(spark, folder, "checkout-events", "checkout_revenue_per_day", with_order, {"totals": daily_totals})
    return merged_totals(stored(spark, f"{base}/totals", TOTALS_SCHEMA))


def audit_log_table(spark: SparkSession, folder: str) -> DataFrame:
    """audit-trail-v1 as a typed table, old Latin-1 lines included; broken lines are quarantined."""
    base = work_off(spark, folder, "audit-trail-v1", "audit_log_table", with_audit_line, {"lines": audit_lines, "quarantine": unread})
    return stored(spark, f"{base}/lines", AUDIT_SCHEMA)


def with_reading(rows: DataFrame) -> DataFrame:
    """User records with the battery reading in their payload, or null."""
    return rows.withColumn("parsed", reading_of("data"))


def readings(rows: DataFrame) -> DataFrame:
    time = F.timestamp_millis("parsed.ts").alias("alert_time")
    return rows.where("parsed IS NOT NULL").select(*USER_KEY, "parsed.dev", time, "parsed.bat", "data")


def battery_drops(readings: DataFrame, low: int = 10) -> DataFrame:
    """Readings below ``low`` whose device's previous reading wasn't, or that are its first.

    A device's readings are put in order by their own time, then by their place in
    the log. Only keys and levels are ordered, and a busy device spreads over many tasks.
    """
    order = [F.col("alert_time"), F.col("shardId"), *seq_sort("sequenceNumber"), F.col("subSequenceNumber")]
    levels = last_before(readings.select(*USER_KEY, "dev", "alert_time", "bat"), ["dev"], order, "bat", "before")
    drops = levels.where((F.col("bat") < low) & (F.col("before").isNull() | (F.col("before") >= low)))
    return null_safe_join(readings, drops.select(*USER_KEY), USER_KEY, "left_semi")


def watch_batteries(spark: SparkSession, records: DataFrame, listing: DataFrame, base: str, target: str) -> DataFrame:
    """Read new readings from a stream of records, publish new alerts to the log at ``target``, and return all alerts.

    Readings come late and out of order, and an alert can't be taken back. So
    alerts are decided once the readings at hand are stored, and not per
    micro-batch. A further run with the same ``base`` reads and publishes only what is new.
    ``listing`` holds the shards of the stream of alerts.
    """
    run_available(write_typed(records, with_reading, {"readings": readings}, base, f"{base}/checkpoint"))
    alerts = stored(spark, f"{base}/alerts", READINGS_SCHEMA)
    found = battery_drops(stored(spark, f"{base}/readings", READINGS_SCHEMA))
    null_safe_join(found, alerts, USER_KEY, "left_anti").write.mode("append").parquet(f"{base}/alerts")
    new = spark.readStream.schema(READINGS_SCHEMA).parquet(f"{base}/alerts").select(F.col("dev").alias("partitionKey"), "data")
    run_available(write_stream(new, target, listing, f"{base}/publish", stream_name=ALERTS))
    return stored(spark, f"{base}/alerts", READINGS_SCHEMA)


def low_battery_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Publish an alert to battery-alerts each time a device of telemetry-ingest falls below 10 percent.

    The stream of alerts has as many shards as the one of readings.
    """
    base = run_dir(spark, "low_battery_alerts")
    shards = tables.listing(spark, folder).where("streamName = 'telemetry-ingest'").withColumn("streamName", F.lit(ALERTS))
    records = record_stream(spark, folder, "telemetry-ingest", FILES_PER_TRIGGER)
    alerts = watch_batteries(spark, records, shards, base, f"{base}/stream")
    return alerts.select(*RECORD_ID, "dev", "alert_time", "bat", "data")


def failed_payments(rows: DataFrame) -> DataFrame:
    time, amount = F.timestamp_millis("parsed.ts").alias("alert_time"), F.col("parsed.amount").cast("decimal(18,2)").alias("amount")
    return rows.where("parsed.status = 'failed'").select(*USER_KEY, "parsed.customer", "parsed.order_ref", time, amount)


def failure_bursts(failed: DataFrame) -> DataFrame:
    """Failed orders that are a customer's third within 24 hours, unless the one before already was.

    The order before then has at most one recent failure besides itself, so an
    alert always stands for three orders, and three earlier ones decide it.
    """
    order = [F.col("alert_time"), F.col("shardId"), *seq_sort("sequenceNumber"), F.col("subSequenceNumber")]
    failed = failed.withColumn("own", F.struct("alert_time", "amount"))
    rows = latest_before(failed, ["customer"], order, "own", 3, "before")
    day = F.expr("INTERVAL 24 HOURS")
    within = lambda time: F.filter("before", lambda o: o["alert_time"] >= time - day)
    rows = rows.withColumns({"recent": within(F.col("alert_time")), "previous": within(F.try_element_at("before", F.lit(-1))["alert_time"])})
    total = F.aggregate("recent", F.col("amount").cast("decimal(28,2)"), lambda sum_, o: (sum_ + o["amount"]).cast("decimal(28,2)"))
    return rows.where((F.size("recent") >= 2) & (F.size("previous") < 3)).select(
        *USER_KEY, "customer", "order_ref", "alert_time", F.col("recent")[0]["alert_time"].alias("first_failure"), total.alias("failed_amount")
    )


def watch_payments(spark: SparkSession, records: DataFrame, base: str) -> DataFrame:
    """Read new orders from a stream of records, write new alerts, and return all of them.

    As with batteries, alerts are decided once the orders at hand are stored, and
    a further run with the same ``base`` writes only what is new.
    """
    run_available(write_typed(records, with_order, {"failed": failed_payments}, base, f"{base}/checkpoint"))
    alerts = stored(spark, f"{base}/alerts", FAILURE_ALERTS_SCHEMA)
    found = failure_bursts(stored(spark, f"{base}/failed", FAILURES_SCHEMA))
    null_safe_join(found, alerts, USER_KEY, "left_anti").write.mode("append").parquet(f"{base}/alerts")
    return stored(spark, f"{base}/alerts", FAILURE_ALERTS_SCHEMA)


def payment_failure_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """An alert each time a customer of checkout-events reaches three failed payments within 24 hours."""
    base = run_dir(spark, "payment_failure_alerts")
    return watch_payments(spark, record_stream(spark, folder, "checkout-events", FILES_PER_TRIGGER), base).drop("streamName")
