"""Tables about devices from the readings in telemetry-ingest: hourly climate and firmware history.

Both count every reading once, however late it comes, by the reading's own time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardstream.functions.order import last_before, utc_hour
from shardstream.functions.payloads import climate_of, firmware_of
from shardstream.sources import versions
from shardstream.streaming.business import work_off
from shardstream.streaming.typed import stored

# Exact sums, so that the order of arrival can't change a mean. Values that don't fit are summed as doubles.
_EXACT, _EXACT_SUM = "decimal(28,15)", "decimal(38,15)"
HOURS_SCHEMA = "dev string, hour timestamp, readings long, min_t_c double, max_t_c double, " + ", ".join(
    f"{name} {_EXACT_SUM}, {name}_rest double" for name in ("t_c", "rh")
)
VERSIONS_SCHEMA = "dev string, time timestamp, last struct<shardId: string, digits: int, number: string, sub: int, fw: string>"


def with_climate(rows: DataFrame) -> DataFrame:
    """User records with the temperature and humidity in their payload, or null."""
    return rows.withColumn("parsed", climate_of("data"))


def hourly_sums(rows: DataFrame) -> DataFrame:
    """Per device and UTC hour, what means and extremes of several micro-batches are made of."""
    sums = []
    for name in ("t_c", "rh"):
        value = F.col(f"parsed.{name}")
        exact = value.try_cast(_EXACT)
        sums += [F.sum(F.coalesce(exact, F.lit(0))).cast(_EXACT_SUM).alias(name), F.sum(F.when(exact.isNull(), value).otherwise(0.0)).alias(f"{name}_rest")]
    hour = utc_hour(F.timestamp_millis("parsed.ts")).alias("hour")
    return rows.where("parsed IS NOT NULL").groupBy("parsed.dev", hour).agg(
        F.count(F.lit(1)).alias("readings"), F.min("parsed.t_c").alias("min_t_c"), F.max("parsed.t_c").alias("max_t_c"), *sums
    )


def hourly_climate(parts: DataFrame) -> DataFrame:
    """The sums of all micro-batches as readings, extremes and means per device and hour."""
    mean = lambda name: ((F.sum(name).cast("double") + F.sum(f"{name}_rest")) / F.sum("readings")).alias(f"mean_{name}")
    return parts.groupBy("dev", "hour").agg(
        F.sum("readings").alias("readings"), F.min("min_t_c").alias("min_t_c"), F.max("max_t_c").alias("max_t_c"), mean("t_c"), mean("rh")
    )


def device_climate_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly temperature and humidity per device."""
    base = work_off(spark, folder, "telemetry-ingest", "device_climate_per_hour", with_climate, {"hours": hourly_sums})
    return hourly_climate(stored(spark, f"{base}/hours", HOURS_SCHEMA))


def with_firmware(rows: DataFrame) -> DataFrame:
    """User records with the firmware version in their payload, or null."""
    return rows.withColumn("parsed", firmware_of("data"))


def reported_versions(rows: DataFrame) -> DataFrame:
    """Per device and time, the version of the last reading by its place in the log."""
    place = F.struct(
        "shardId", F.length("sequenceNumber").alias("digits"), F.col("sequenceNumber").alias("number"),
        F.col("subSequenceNumber").alias("sub"), F.col("parsed.fw").alias("fw"),
    )
    return rows.where("parsed IS NOT NULL").groupBy("parsed.dev", F.timestamp_millis("parsed.ts").alias("time")).agg(F.max(place).alias("last"))


def firmware_periods(reported: DataFrame) -> DataFrame:
    """Per device, the versions it ran, from when to when; the current one has no end.

    Only changes of version are kept after the first ordering, and a device's
    readings spread over many tasks.
    """
    readings = reported.groupBy("dev", "time").agg(F.max("last")["fw"].alias("fw"))
    changes = last_before(readings, ["dev"], [F.col("time")], "fw", "before").where("before IS NULL OR before != fw")
    changes = changes.select("dev", "fw", F.col("time").alias("valid_from"))
    return last_before(changes, ["dev"], [-F.unix_micros("valid_from")], "valid_from", "valid_to")


def device_firmware_history(spark: SparkSession, folder: str) -> DataFrame:
    """The firmware history of each device, written anew as a whole, so late readings correct it."""
    base = work_off(spark, folder, "telemetry-ingest", "device_firmware_history", with_firmware, {"versions": reported_versions})
    return spark.read.parquet(versions.write_next(firmware_periods(stored(spark, f"{base}/versions", VERSIONS_SCHEMA)), f"{base}/history"))
