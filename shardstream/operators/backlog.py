"""How much of the log lies after a position and had arrived by a time, for many positions at once.

The log is sorted once by shard and sequence number and cut into slices, and
these into blocks of about a thousand records. A slice or block that lies wholly
after a position and before its time counts by its totals. Only those that a
position or a time runs through are looked into, so records are never copied
for every position that has yet to read them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shardstream.functions.order import materialize_slices, seq_min
from shardstream.operators.joins import bounded, join_small
from shardstream.operators.positions import SHARD_KEY, start_time, upper_types, validate_positions

BLOCK = 1024
# Stands for the arrival of records without one: later than any time asked for.
_NEVER = dt.datetime(9999, 1, 1, tzinfo=dt.timezone.utc)
_TOTALS = ["n", "oldest"]


def place(sequence: str | Column, reached: int) -> Column:
    """A place in a shard: at a sequence number, or with ``reached`` just after it."""
    sequence = F.col(sequence) if isinstance(sequence, str) else sequence
    return F.struct(F.length(sequence).alias("digits"), sequence.alias("number"), F.lit(reached).alias("reached"))


def starts(log: DataFrame, positions: DataFrame, now: Column | None = None) -> DataFrame:
    """Positions as places that everything unread lies after. Those that select nothing are left out.

    ``log`` holds the records' keys and their ``arrival``. LATEST means ``now``, or selects nothing without it.
    """
    kind, position = F.col("iteratorType"), F.col("iteratorPosition")
    latest = F.lit(None).cast("timestamp") if now is None else now
    time = F.when(kind == "LATEST", latest).when(kind == "AT_TIMESTAMP", F.timestamp_millis(position.try_cast("bigint")))
    positions = upper_types(positions).withColumn("__time", time)
    times = positions.where("__time IS NOT NULL").select(*SHARD_KEY, "__time").distinct()
    first = log.join(bounded(times), SHARD_KEY).where((F.col("arrival") >= F.col("__time")) & (F.col("arrival") < F.lit(_NEVER)))
    first = first.groupBy(*SHARD_KEY, "__time").agg(seq_min("sequenceNumber").alias("__first"))
    after = (
        F.when(kind == "TRIM_HORIZON", place(F.lit(""), 0))
        .when(kind == "AT_SEQUENCE_NUMBER", place(position, 0))
        .when(kind == "AFTER_SEQUENCE_NUMBER", place(position, 1))
        .when(F.col("__first").isNotNull(), place("__first", 0))
    )
    return positions.join(first, [*SHARD_KEY, "__time"], "left").withColumn("after", after).where("after IS NOT NULL")


def in_blocks(log: DataFrame, size: int) -> DataFrame:
    """The log sorted by shard and ``place``, cut into a ``slice`` per task and ``block``s of about ``size`` records.

    ``log`` is read twice and should be stored.
    """
    order = [*SHARD_KEY, "place"]
    number = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    sliced = log.repartitionByRange(*order).sortWithinPartitions(*order)
    return materialize_slices(sliced.select("*", F.spark_partition_id().alias("slice"), F.floor(number / size).alias("block")))


def unread(records: DataFrame, positions: DataFrame, keys: list[str], now: Column | None = None) -> DataFrame:
    """Per ``keys`` of ``positions``: the unread records ``n`` and the ``oldest`` arrival among them.

    ``positions`` holds a position per shard and the time ``until``. Records that
    arrived later, and those without an arrival time, aren't counted; where ``until``
    is null, all are. Each physical record counts once. Keys with nothing unread have no row.
    """
    log = records.select(*SHARD_KEY, "sequenceNumber", F.coalesce("approximateArrivalTimestamp", F.lit(_NEVER)).alias("arrival"))
    log = log.dropDuplicates([*SHARD_KEY, "sequenceNumber"])
    log = materialize_slices(log.withColumn("place", place("sequenceNumber", 1)))  # range partitioning reads it twice
    sliced = in_blocks(log, BLOCK)

    asked = starts(log, positions, now).withColumn("until", F.coalesce("until", F.lit(_NEVER)))
    asked = materialize_slices(asked.select(*dict.fromkeys([*keys, *SHARD_KEY]), "after", "until"))
    columns, counted = asked.columns, []
    for part in (["slice"], ["slice", "block"]):
        ends = [F.min("place").alias("first"), F.max("place").alias("last"), F.min("arrival").alias("oldest"), F.max("arrival").alias("newest")]
        totals = sliced.groupBy(*SHARD_KEY, *part).agg(*ends, F.count(F.lit(1)).alias("n"))
        met = asked.join(bounded(materialize_slices(totals)), [*SHARD_KEY, *part[:-1]])
        met = materialize_slices(met.where((F.col("last") > F.col("after")) & (F.col("oldest") <= F.col("until"))))
        whole = (F.col("first") > F.col("after")) & (F.col("newest") <= F.col("until"))
        counted.append(met.where(whole).select(*keys, *_TOTALS))
        asked = met.where(~whole).select(*columns, *part)
    rows = asked.join(sliced, [*SHARD_KEY, "slice", "block"]).where((F.col("place") > F.col("after")) & (F.col("arrival") <= F.col("until")))
    counted.append(rows.select(*keys, F.lit(1).cast("long").alias("n"), F.col("arrival").alias("oldest")))
    found = counted[0].unionByName(counted[1]).unionByName(counted[2])
    return found.groupBy(*keys).agg(F.sum("n").alias("n"), F.nullif(F.min("oldest"), F.lit(_NEVER)).alias("oldest"))


def unread_per_shard(records: DataFrame, positions: DataFrame, owner: list[str], now: dt.datetime | str | None = None) -> DataFrame:
    """The ``owner`` columns and shard of each position, with ``unread_records`` and ``oldest_unread_arrival``.

    LATEST means ``now``. Shards with nothing unread show 0.
    """
    keys = [*owner, *SHARD_KEY]
    latest = start_time(now) if "LATEST" in validate_positions(positions) else None
    found = unread(records, positions.withColumn("until", F.lit(None).cast("timestamp")), keys, latest)
    count = F.coalesce("n", F.lit(0)).cast("long").alias("unread_records")
    return positions.select(*keys).join(found, keys, "left").select(*keys, count, F.col("oldest").alias("oldest_unread_arrival"))


def shard_report(records: DataFrame, positions: DataFrame, listing: DataFrame, owner: list[str], now: dt.datetime | str | None = None) -> DataFrame:
    """Per position of a listed shard: open or closed, what is unread, the latest arrival, and whether there is new data."""
    is_open = F.col("endingSequenceNumber").isNull().alias("is_open")
    listed = positions.join(listing.select(*SHARD_KEY), SHARD_KEY, "left_semi")
    tips = records.groupBy(*SHARD_KEY).agg(F.max("approximateArrivalTimestamp").alias("tip_arrival"))
    behind = unread_per_shard(records, listed, owner, now).join(tips, SHARD_KEY, "left")
    return join_small(behind, listing.select(*SHARD_KEY, is_open), SHARD_KEY, "left").select(
        *owner, *SHARD_KEY, "is_open", "unread_records", "oldest_unread_arrival", "tip_arrival", (F.col("unread_records") > 0).alias("has_new_data")
    )
