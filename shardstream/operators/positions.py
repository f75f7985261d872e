"""Starting positions: which records of each shard a read returns.

A position is (iteratorType, iteratorPosition) per shard:

* TRIM_HORIZON (alias ``earliest``) takes every retained record;
* AT_SEQUENCE_NUMBER / AFTER_SEQUENCE_NUMBER take sequence numbers at or
  after / strictly after the position, compared numerically;
* AT_TIMESTAMP (epoch milliseconds) and LATEST (the query's pinned start
  time) start at the first record, in sequence order, whose arrival is at or
  after the time, and take everything after it, late arrivals included;
* SHARD_END takes nothing.

Sequence-number starts are row filters. Time starts need each shard's first
qualifying sequence number: a per-shard ``min`` aggregate (partial on the map
side, so a hot shard never lands in one task) joined back as a small table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shardstream.functions.order import seq_ge, seq_gt, seq_key, seq_min
from shardstream.operators.joins import bounded, join_small
from shardstream.schema import ITERATOR_TYPES

SHARD_KEY = ["streamName", "shardId"]
TIME_TYPES = ("LATEST", "AT_TIMESTAMP")

_ALIASES = {"EARLIEST": "TRIM_HORIZON"}


class PositionError(ValueError):
    """A position names an unknown iterator type or lacks a required value."""


def require_stream_name(name: str | None) -> str:
    if name is None or not str(name).strip():
        raise ValueError("a stream name is required: set the 'streamName' option to a non-empty value")
    return str(name)


def normalize_type(iterator_type: str) -> str:
    t = str(iterator_type).strip().upper()
    t = _ALIASES.get(t, t)
    if t not in ITERATOR_TYPES:
        raise PositionError(f"unknown iterator type: {iterator_type!r}")
    return t


def upper_types(positions: DataFrame) -> DataFrame:
    return positions.withColumn("iteratorType", F.upper(F.col("iteratorType")))


def validate_positions(positions: DataFrame) -> set[str]:
    """Fail, before any record is read, if a position names an unknown type.

    Positions hold one row per tracked shard, so the check reads a small
    table. Returns the (upper-cased) types present.
    """
    found = {r[0] for r in upper_types(positions).select("iteratorType").distinct().collect()}
    unknown = sorted(str(t) for t in found if t not in ITERATOR_TYPES)
    if unknown:
        raise PositionError(f"unknown iterator type(s): {', '.join(unknown)}")
    return found


def start_time(now: dt.datetime | str | None) -> Column:
    """The time that LATEST stands for."""
    if now is None:
        raise PositionError("LATEST needs the query's start time ('now')")
    if isinstance(now, str):
        now = dt.datetime.fromisoformat(now)
    if now.tzinfo is None:
        now = now.replace(tzinfo=dt.timezone.utc)
    return F.timestamp_micros(F.lit(int(now.timestamp() * 1_000_000)))


def select_from_positions(
    records: DataFrame,
    positions: DataFrame | None,
    default_type: str = "LATEST",
    default_position: str | None = None,
    now: dt.datetime | str | None = None,
    extra_keys: tuple[str, ...] = (),
) -> DataFrame:
    """The physical records each shard's position selects.

    ``positions`` has streamName, shardId, iteratorType and iteratorPosition;
    shards it does not name use the default position. Type names ignore
    case; an unknown type fails before any record is read. The output has the
    input's columns. ``extra_keys`` are further position columns (such as a
    consumer) that key the positions: a record is then returned once per
    matching position row, with those columns added.
    """
    default_type = normalize_type(default_type)
    keys = [*extra_keys, *SHARD_KEY]
    types = {default_type}
    if positions is not None:
        types |= validate_positions(positions)
        pos = upper_types(positions).select(
            *keys, F.col("iteratorType").alias("__type"), F.col("iteratorPosition").alias("__pos")
        )
        recs = join_small(records, pos, SHARD_KEY, "left")
        untracked = F.col("__type").isNull()
        recs = recs.withColumn(
            "__pos", F.when(untracked, F.lit(default_position).cast("string")).otherwise(F.col("__pos"))
        ).withColumn("__type", F.coalesce(F.col("__type"), F.lit(default_type)))
    else:
        recs = records.withColumn("__type", F.lit(default_type)).withColumn(
            "__pos", F.lit(default_position).cast("string")
        )

    typ, pos_col, seq = F.col("__type"), F.col("__pos"), F.col("sequenceNumber")
    needs_time = bool(types & set(TIME_TYPES))
    if needs_time:
        now_col = start_time(now) if "LATEST" in types else F.lit(None).cast("timestamp")
        since = (
            F.when(typ == "LATEST", now_col)
            .when(typ == "AT_TIMESTAMP", F.timestamp_millis(pos_col.try_cast("bigint")))
        )
        recs = recs.withColumn("__t", since)
        starts = (
            recs.filter(F.col("__t").isNotNull() & (F.col("approximateArrivalTimestamp") >= F.col("__t")))
            .groupBy(*keys)
            .agg(seq_min("sequenceNumber").alias("__start"))
        )
        recs = recs.join(bounded(starts, materialize=True), keys, "left")
        time_ok = F.col("__start").isNotNull() & seq_ge(seq, F.col("__start"))
    else:
        time_ok = F.lit(False)

    keep = (
        F.when(typ == "TRIM_HORIZON", F.lit(True))
        .when(typ == "AT_SEQUENCE_NUMBER", seq_ge(seq, pos_col))
        .when(typ == "AFTER_SEQUENCE_NUMBER", seq_gt(seq, pos_col))
        .when(typ.isin(*TIME_TYPES), time_ok)
        .otherwise(F.lit(False))
    )
    out = recs.filter(F.coalesce(keep, F.lit(False)))
    return out.select(*records.columns, *[k for k in extra_keys if k not in records.columns])


def select_from(
    records: DataFrame, iterator_type: str, position: str | None = None, now: dt.datetime | str | None = None
) -> DataFrame:
    """The records one position selects in every shard."""
    return select_from_positions(records, None, iterator_type, position, now)


def ended_shards(positions: DataFrame) -> DataFrame:
    return upper_types(positions).filter(F.col("iteratorType") == "SHARD_END").select(*SHARD_KEY).distinct()


def skip_ended(records: DataFrame, positions: DataFrame) -> DataFrame:
    """Drop records of shards whose position is SHARD_END; untracked shards stay."""
    return join_small(records, ended_shards(positions), SHARD_KEY, "left_anti")


POSITION_SCHEMA = T.StructType(
    [
        T.StructField("streamName", T.StringType()),
        T.StructField("shardId", T.StringType()),
        T.StructField("iteratorType", T.StringType()),
        T.StructField("iteratorPosition", T.StringType()),
    ]
)

__all__ = [
    "POSITION_SCHEMA",
    "PositionError",
    "ended_shards",
    "normalize_type",
    "require_stream_name",
    "select_from",
    "select_from_positions",
    "skip_ended",
    "upper_types",
    "validate_positions",
    "seq_key",
]
