"""Skew-safe ranks and running maxima against a single-task brute force."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from shardstream.functions.order import max_before, rank_within, seq_sort


def _data(spark, n=3000):
    rnd = random.Random(7)
    rows = []
    for i in range(n):
        group = "hot" if rnd.random() < 0.4 else f"g{rnd.randrange(20)}"
        seq = str(rnd.randrange(1, 10**rnd.randrange(1, 12)))
        rows.append((group, seq, i, rnd.choice([None, rnd.randrange(10_000)])))
    return spark.createDataFrame(rows, "g string, seq string, id int, v int")


def test_rank_within_matches_row_number(spark):
    df = _data(spark)
    order = [*seq_sort("seq"), F.col("id")]
    got = rank_within(df, ["g"], order, "r", num_partitions=7).select("id", "r")
    want = df.withColumn("r", F.row_number().over(Window.partitionBy("g").orderBy(*order))).select("id", "r")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_max_before_matches_window(spark):
    df = _data(spark)
    order = [*seq_sort("seq"), F.col("id")]
    got = max_before(df, ["g"], order, "v", "m", num_partitions=5).select("id", "m")
    w = Window.partitionBy("g").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    want = df.withColumn("m", F.max("v").over(w)).select("id", "m")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_hot_group_is_split_across_tasks(spark):
    # A made-up log where one key holds a third of the rows.
    rows = [("hot" if i % 3 == 0 else f"k{i % 50}", f"{i:08d}", i) for i in range(6000)]
    df = spark.createDataFrame(rows, "g string, seq string, id int")
    keys = [F.col("g"), *seq_sort("seq")]
    spread = (
        df.repartitionByRange(8, *keys)
        .withColumn("pid", F.spark_partition_id())
        .filter("g = 'hot'")
        .select("pid")
        .distinct()
        .count()
    )
    assert spread >= 3
    ranked = rank_within(df, ["g"], seq_sort("seq"), "r", num_partitions=8).filter("g = 'hot'")
    assert sorted(r.r for r in ranked.collect()) == list(range(1, 2001))


def test_sessions_match_plain_window(spark):
    import datetime as dt

    from shardstream.operators.sessions import sessions

    rnd = random.Random(9)
    base = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    rows = []
    for i in range(4000):
        key = "hot" if rnd.random() < 0.35 else f"k{rnd.randrange(30)}"
        rows.append((key, base + dt.timedelta(minutes=rnd.randrange(0, 60 * 24 * 3))))
    df = spark.createDataFrame(rows, "k string, t timestamp")
    got = sessions(df, "k", "t", 1800, num_partitions=9)
    w = Window.partitionBy("k").orderBy("t")
    gap = F.unix_micros("t") - F.unix_micros(F.lag("t").over(w))
    marked = df.withColumn("n", F.when(gap.isNull() | (gap >= 1_800_000_000), 1).otherwise(0))
    marked = marked.withColumn("sid", F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    want = marked.groupBy("k", "sid").agg(
        F.min("t").alias("session_start"),
        (F.max("t") + F.expr("INTERVAL 1800 SECONDS")).alias("session_end"),
        F.count(F.lit(1)).alias("records"),
    ).drop("sid")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.select(*got.columns).collect()))
