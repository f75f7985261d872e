"""Ordering helpers: sequence numbers, UTC calendar buckets and skew-safe ranks.

Sequence numbers are decimal strings longer than any Spark number type, so
they are ordered by (length, string). That is numeric order for digit strings
without leading zeros; plain string order would put '9' after '10'.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def seq_key(c: str | Column) -> Column:
    """A comparable key for a sequence number: struct(length, string)."""
    c = col_of(c)
    return F.struct(F.length(c).alias("len"), c.alias("seq"))


def seq_sort(c: str | Column) -> list[Column]:
    """Sort expressions that order sequence numbers numerically."""
    c = col_of(c)
    return [F.length(c), c]


def seq_lt(a: str | Column, b: str | Column) -> Column:
    a, b = col_of(a), col_of(b)
    return (F.length(a) < F.length(b)) | ((F.length(a) == F.length(b)) & (a < b))


def seq_le(a: str | Column, b: str | Column) -> Column:
    a, b = col_of(a), col_of(b)
    return (F.length(a) < F.length(b)) | ((F.length(a) == F.length(b)) & (a <= b))


def seq_gt(a: str | Column, b: str | Column) -> Column:
    return seq_lt(b, a)


def seq_ge(a: str | Column, b: str | Column) -> Column:
    return seq_le(b, a)


def seq_max(c: str | Column) -> Column:
    """Aggregate: the numerically greatest sequence number."""
    return F.max(seq_key(c))["seq"]


def seq_min(c: str | Column) -> Column:
    """Aggregate: the numerically smallest sequence number."""
    return F.min(seq_key(c))["seq"]


_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col_of(ts)) / _MICROS_PER_DAY).cast("int"))


def utc_hour(ts: str | Column) -> Column:
    """A timestamp truncated to its UTC hour."""
    micros = F.unix_micros(col_of(ts))
    return F.timestamp_micros(F.floor(micros / _MICROS_PER_HOUR) * _MICROS_PER_HOUR)


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on keys that may hold nulls, treating null as a value."""
    r = right
    renamed = {k: f"__r_{k}" for k in keys}
    for k, v in renamed.items():
        r = r.withColumnRenamed(k, v)
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[renamed[k]])
        cond = c if cond is None else cond & c
    out = left.join(r, cond, how)
    if how in ("left_semi", "left_anti"):
        return out
    return out.drop(*renamed.values())


def materialize_slices(df: DataFrame) -> DataFrame:
    """Compute slice ids once and keep them in the shared checkpoint folder.

    The slices are read twice (for the per-slice table and for the rows).
    Recomputing them would re-sample the range bounds, so the two reads could
    disagree on which slice a row fell in; a reliable checkpoint fixes the
    assignment and also survives the loss of an executor.
    """
    from shardstream.session import work_root

    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def rank_within(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column],
    rank_col: str = "rank",
    num_partitions: int | None = None,
) -> DataFrame:
    """Number each row 1, 2, ... within its group, in the given order.

    A plain ``row_number`` window sends a whole group to one task, so a hot
    shard or key holding a third of the rows would sit in a single task. Here
    the rows are range-partitioned on (group, order): Spark samples the key
    distribution, so a large group is split over many tasks. Each task numbers
    its sorted rows locally; a small table of per-(partition, group) counts then
    gives every slice its offset. Order ties must be broken by the caller if
    the rank has to be reproducible.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(g) for g in group_cols] + list(order_cols)
    ordered = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("__pid", F.spark_partition_id())
        .withColumn("__mid", F.monotonically_increasing_id())
    )
    ordered = materialize_slices(ordered)
    slices = ordered.groupBy("__pid", *group_cols).agg(
        F.min("__mid").alias("__first"), F.count(F.lit(1)).alias("__n")
    )
    before = Window.partitionBy(*group_cols).orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("__before", F.coalesce(F.sum("__n").over(before), F.lit(0))).drop("__n")
    out = null_safe_join(ordered, slices, ["__pid", *group_cols])
    return out.withColumn(rank_col, F.col("__before") + F.col("__mid") - F.col("__first") + 1).drop(
        "__pid", "__mid", "__first", "__before"
    )


def _before(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column],
    value_col: str,
    out_col: str,
    num_partitions: int | None,
    total: Column,
    scan: Callable[[str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    """Add what ``scan`` makes of ``value_col`` over the earlier rows of the same group.

    A running value over a whole group would need the group in one task.
    Instead the rows are range-partitioned on (group, order) into slices; each
    slice computes its own running value, and a small table of slice totals,
    scanned per group, supplies what came before the slice.
    """
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(g) for g in group_cols] + list(order_cols)
    base = materialize_slices(df.repartitionByRange(n, *keys).withColumn("__pid", F.spark_partition_id()))
    local = Window.partitionBy("__pid", *group_cols).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    sliced = base.withColumn("__local", scan(value_col).over(local))
    tops = base.groupBy("__pid", *group_cols).agg(total.alias("__top"))
    earlier = Window.partitionBy(*group_cols).orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    tops = tops.withColumn("__prior", scan("__top").over(earlier)).drop("__top")
    out = null_safe_join(sliced, tops, ["__pid", *group_cols])
    return out.withColumn(out_col, combine(F.col("__local"), F.col("__prior"))).drop("__pid", "__local", "__prior")


def max_before(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column],
    value_col: str,
    out_col: str = "max_before",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add the greatest non-null ``value_col`` among earlier rows of the same group."""
    return _before(df, group_cols, order_cols, value_col, out_col, num_partitions, F.max(value_col), F.max, F.greatest)


def sum_before(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column],
    value_col: str,
    out_col: str = "sum_before",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add the sum of ``value_col`` over the earlier rows of the same group; 0 for the first."""
    add = lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))
    return _before(df, group_cols, order_cols, value_col, out_col, num_partitions, F.sum(value_col), F.sum, add)


def last_before(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column],
    value_col: str,
    out_col: str = "last_before",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add the previous row's ``value_col``, which holds no nulls; null for the first row of a group."""
    scan = lambda c: F.last(c, ignorenulls=True)
    last = F.max_by(value_col, F.struct(*order_cols))
    return _before(df, group_cols, order_cols, value_col, out_col, num_partitions, last, scan, F.coalesce)


def latest_before(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column],
    value_col: str,
    n: int,
    out_col: str = "latest_before",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``value_col`` of the ``n`` rows before, oldest first, in the same group; fewer at its start.

    ``value_col`` holds no nulls, and the order no ties. Rows are range-partitioned
    into slices; the last values of earlier slices fill up a slice's first rows.
    """
    parts = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(g) for g in group_cols] + list(order_cols)
    base = materialize_slices(df.repartitionByRange(parts, *keys).withColumn("__pid", F.spark_partition_id()))
    local = Window.partitionBy("__pid", *group_cols).orderBy(*order_cols)
    values = F.collect_list(value_col)
    sliced = base.withColumn("__local", values.over(local.rowsBetween(-n, -1)))
    ends = base.select("__pid", *group_cols, values.over(local.rowsBetween(1 - n, 0)).alias("__end"), F.lead(F.lit(1)).over(local).alias("__more"))
    earlier = Window.partitionBy(*group_cols).orderBy("__pid").rowsBetween(-n, -1)
    ends = ends.where("__more IS NULL").select("__pid", *group_cols, F.flatten(F.collect_list("__end").over(earlier)).alias("__prior"))
    out = null_safe_join(sliced, ends, ["__pid", *group_cols]).withColumn(out_col, F.concat("__prior", "__local"))
    skip = F.greatest(F.size(out_col) - n, F.lit(0))
    return out.withColumn(out_col, F.slice(out_col, skip + 1, F.lit(n))).drop("__pid", "__local", "__prior")
