"""Pass orders on to a partner's stream without anything that names the customer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardstream.functions.payloads import order_of
from shardstream.operators.unpack import unpack
from shardstream.schema import RECORDS_SCHEMA
from shardstream.session import run_dir
from shardstream.sources import tables
from shardstream.streaming.business import unread
from shardstream.streaming.ingest import FILES_PER_TRIGGER
from shardstream.streaming.jobs import run_available
from shardstream.streaming.sink import write_stream
from shardstream.streaming.source import record_stream
from shardstream.streaming.typed import write_typed

SHARED = "checkout-shared"
# Made up, for the bundled log. Real secrets come from the caller.
EXAMPLE_SECRET = "example-secret"
_ORDER = "pseudonym string, order_ref string, ts long, amount string, currency string, status string, items array<struct<sku: string, name: string, qty: long>>"


def with_exact_order(rows: DataFrame) -> DataFrame:
    return rows.withColumn("parsed", order_of("data", exact=True))


def messages(rows: DataFrame, secret: str) -> DataFrame:
    """One keyed message per order. A customer always gets the same pseudonym, which only the secret ties to them."""
    pseudonym = F.sha2(F.concat(F.lit(secret), F.col("parsed.customer")).cast("binary"), 256)
    kept = [F.col(f"parsed.{name}") for name in ("order_ref", "ts", "amount", "currency", "status", "items")]
    message = F.to_json(F.struct(pseudonym.alias("pseudonym"), *kept)).cast("binary")
    return rows.where("parsed IS NOT NULL").select(pseudonym.alias("partitionKey"), message.alias("data"))


def share_orders(spark: SparkSession, records: DataFrame, listing: DataFrame, base: str, target: str, secret: str) -> None:
    """Write the new orders of a stream of records to the log at ``target``; other records go to ``<base>/quarantine``.

    ``listing`` holds the shards of the partner's stream. A further run with the
    same ``base`` passes on only what is new.
    """
    outputs = {"messages": lambda rows: messages(rows, secret), "quarantine": unread}
    run_available(write_typed(records, with_exact_order, outputs, base, f"{base}/checkpoint"))
    new = spark.readStream.schema("partitionKey string, data binary").parquet(f"{base}/messages")
    run_available(write_stream(new, target, listing, f"{base}/publish", stream_name=SHARED))


def shared_orders(records: DataFrame) -> DataFrame:
    """The orders in the partner's stream."""
    order = unpack(records).select(F.from_json(F.col("data").cast("string"), _ORDER).alias("o")).select("o.*")
    return order.select(
        "pseudonym", "order_ref", F.timestamp_millis("ts").alias("order_time"), F.col("amount").cast("decimal(18,2)").alias("amount"), "currency", "status", "items"
    )


def share_orders_with_partner(spark: SparkSession, folder: str) -> DataFrame:
    """The orders of checkout-events in checkout-shared, which has as many shards, with pseudonyms for customers."""
    base = run_dir(spark, "share_orders_with_partner")
    shards = tables.listing(spark, folder).where("streamName = 'checkout-events'").withColumn("streamName", F.lit(SHARED))
    share_orders(spark, record_stream(spark, folder, "checkout-events", FILES_PER_TRIGGER), shards, base, f"{base}/stream", EXAMPLE_SECRET)
    return shared_orders(spark.read.parquet(f"{base}/stream").select(*RECORDS_SCHEMA.names))
