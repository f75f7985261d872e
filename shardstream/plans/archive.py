"""Jobs that look after the archived log: erasing a key, listing payload fields, and planning shard splits."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shardstream.functions.hashkey import decimal_of_hex, effective_key, hex_of_decimal
from shardstream.functions.order import sum_before
from shardstream.functions.payloads import fields_of
from shardstream.operators.erase import KEPT, UNREADABLE, erase_key
from shardstream.operators.joins import join_small
from shardstream.operators.positions import SHARD_KEY
from shardstream.operators.unpack import USER_KEY, distinct_records, unpack
from shardstream.schema import RECORDS_SCHEMA
from shardstream.session import run_dir, ship_package
from shardstream.sources import tables

ERASED_KEY = "gw-7f3a9c-0001"
SPLIT_SINCE = dt.datetime(2026, 3, 23, tzinfo=dt.timezone.utc)


def rewrite_archive(records: DataFrame, key: str, base: str) -> None:
    """Write the log without ``key`` to ``base``, in one pass.

    The new archive and the quarantine, which takes frames that may hide the key,
    are two partitions there; ``rewritten_records`` reads either.
    """
    judged = erase_key(distinct_records(records), key).where(F.col("verdict").isin(KEPT, UNREADABLE))
    judged.select(*RECORDS_SCHEMA.names, "verdict").write.partitionBy("verdict").parquet(base)


def rewritten_records(spark: SparkSession, base: str, verdict: str = KEPT) -> DataFrame:
    """The new archive's records, or with another verdict the quarantined ones."""
    schema = T.StructType([*RECORDS_SCHEMA.fields, T.StructField("verdict", T.StringType())])
    return spark.read.schema(schema).parquet(base).where(F.col("verdict") == verdict).select(*RECORDS_SCHEMA.names)


def erase_key_from_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite the log without one device's records, and return the user records of the new archive."""
    base = run_dir(spark, "erase_key_from_archive")
    rewrite_archive(tables.records(spark, folder), ERASED_KEY, base)
    return unpack(rewritten_records(spark, base))


def payload_fields(records: DataFrame) -> DataFrame:
    """Per stream, each path and JSON type in the payloads, how many user records hold it, and when they arrived."""
    ship_package(records.sparkSession)
    rows = unpack(distinct_records(records))
    found = rows.select("streamName", "approximateArrivalTimestamp", F.explode(fields_of("data")).alias("field"))
    return found.groupBy("streamName", "field.path", "field.type").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("approximateArrivalTimestamp").alias("first_arrival"),
        F.max("approximateArrivalTimestamp").alias("last_arrival"),
    )


def payload_field_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Every field and JSON type of each stream's payloads."""
    return payload_fields(tables.records(spark, folder))


def split_points(records: DataFrame, listing: DataFrame) -> DataFrame:
    """Per open shard, the hash key that parts its user records most evenly.

    Records are first counted per hash key, so a hot key is one row. Running
    counts in key order are then taken over slices of a shard's keys, so a hot
    shard spreads over many tasks.
    """
    shards = listing.where("endingSequenceNumber IS NULL").select(
        *SHARD_KEY, hex_of_decimal("startingHashKey").alias("low"), hex_of_decimal("endingHashKey").alias("high")
    )
    rows = unpack(records).select(*USER_KEY, effective_key("partitionKey", "explicitHashKey").alias("key")).dropDuplicates(USER_KEY)
    placed = join_small(rows, shards, SHARD_KEY, "inner").where(F.col("key").between(F.col("low"), F.col("high")))
    keys = placed.groupBy(*SHARD_KEY, "key").agg(F.count(F.lit(1)).alias("n"))
    totals = keys.groupBy(*SHARD_KEY).agg(F.sum("n").alias("records"))
    cuts = join_small(sum_before(keys, SHARD_KEY, [F.col("key")], "n", "lower"), totals, SHARD_KEY, "inner").where("lower > 0")
    gap = F.abs(F.col("records") - 2 * F.col("lower"))
    best = cuts.groupBy(*SHARD_KEY).agg(F.min(F.struct(gap.alias("gap"), "key", "lower")).alias("cut"))
    out = shards.join(totals, SHARD_KEY, "left").join(best, SHARD_KEY, "left")
    return out.select(
        *SHARD_KEY,
        F.coalesce("records", F.lit(0)).alias("records"),
        decimal_of_hex("cut.key").alias("split_key"),
        F.col("cut.lower").alias("lower_records"),
        (F.col("records") - F.col("cut.lower")).alias("upper_records"),
    )


def shard_split_points(spark: SparkSession, folder: str) -> DataFrame:
    """Where to split each open shard, by the user records that arrived since SPLIT_SINCE."""
    recent = tables.records(spark, folder).where(F.col("approximateArrivalTimestamp") >= F.lit(SPLIT_SINCE))
    return split_points(recent, tables.listing(spark, folder))
