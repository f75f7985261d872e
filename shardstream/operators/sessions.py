"""Activity sessions per key: maximal runs whose consecutive times differ by less than a gap.

Ordering a key's rows with a window would put a hot key, which may hold a
third of the rows, in one task. Here rows are range-partitioned on (key,
time) into slices and materialized once. Inside a slice each row finds the
time before it with a window over (slice, key), which is bounded by the
slice. A small table of per-slice first and last times links a slice's first
row to the previous slice of the same key and numbers sessions across
slices. The sessions are then partial aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shardstream.functions.order import materialize_slices, null_safe_join


def sessions(
    rows: DataFrame,
    key: str,
    time: str,
    gap_seconds: int,
    num_partitions: int | None = None,
) -> DataFrame:
    """One row per session: key, session_start, session_end (last time + gap), records.

    ``rows`` must have non-null ``key`` and ``time`` (a timestamp).
    """
    spark = rows.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    gap_us = gap_seconds * 1_000_000
    sliced = materialize_slices(
        rows.select(key, F.col(time).alias("__t"))
        .repartitionByRange(n, F.col(key), F.col("__t"))
        .withColumn("__pid", F.spark_partition_id())
        # A unique id fixed with the slices: equal times then sort the same way
        # in every window below.
        .withColumn("__rid", F.monotonically_increasing_id())
    )
    t = F.unix_micros(F.col("__t"))
    local = Window.partitionBy("__pid", key).orderBy("__t", "__rid")
    marked = sliced.withColumn("__prev", F.lag("__t").over(local))
    edges = sliced.groupBy("__pid", key).agg(F.max("__t").alias("__last"))
    earlier = Window.partitionBy(key).orderBy("__pid")
    edges = edges.withColumn("__before", F.lag("__last").over(earlier)).drop("__last")
    marked = null_safe_join(marked, edges, ["__pid", key])
    prev = F.coalesce(F.col("__prev"), F.col("__before"))
    new = F.when(prev.isNull() | ((t - F.unix_micros(prev)) >= gap_us), 1).otherwise(0)
    marked = marked.withColumn("__new", new)
    running = Window.partitionBy("__pid", key).orderBy("__t", "__rid").rowsBetween(Window.unboundedPreceding, 0)
    marked = marked.withColumn("__local_sid", F.sum("__new").over(running))
    counts = marked.groupBy("__pid", key).agg(F.sum("__new").alias("__n"))
    counts = counts.withColumn(
        "__offset",
        F.coalesce(F.sum("__n").over(earlier.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).drop("__n")
    numbered = null_safe_join(marked, counts, ["__pid", key]).withColumn(
        "__sid", F.col("__offset") + F.col("__local_sid")
    )
    gap = F.expr(f"INTERVAL {gap_seconds} SECONDS")
    return numbered.groupBy(key, "__sid").agg(
        F.min("__t").alias("session_start"),
        (F.max("__t") + gap).alias("session_end"),
        F.count(F.lit(1)).alias("records"),
    ).drop("__sid")
