"""Shard lineage: ancestors, generations and checks of splits, merges and coverage.

A shard names up to two parents: one after a split, two after a merge.
Links to shards that are no longer listed are ignored. The walks are
iterated joins over the listing that run to a fixed point, so they follow
any lineage depth; the listing grows with the number of shards, not with
the data, and lineage is cut every few rounds so deep histories stay cheap
to plan.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shardstream.functions.order import seq_gt
from shardstream.session import ship_package, work_root

SHARD_KEY = ["streamName", "shardId"]
_CUT_EVERY = 8


def cut_lineage(df: DataFrame, round_no: int) -> DataFrame:
    """Checkpoint an iterated DataFrame every few rounds into the shared checkpoint folder."""
    if round_no % _CUT_EVERY == 0:
        work_root(df.sparkSession)
        return df.checkpoint(eager=True)
    return df


def materialize_small(df: DataFrame) -> DataFrame:
    """Compute a small derived table once and keep it in the shared checkpoint folder.

    Listings, positions and lineage tables are read by several later steps;
    without this each step would recompute the joins that built them.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def parent_links(listing: DataFrame) -> DataFrame:
    """(streamName, shardId, parentId) for each link to a listed parent."""
    links = listing.select(*SHARD_KEY, F.col("parentShardId").alias("parentId")).unionByName(
        listing.select(*SHARD_KEY, F.col("adjacentParentShardId").alias("parentId"))
    )
    listed = listing.select("streamName", F.col("shardId").alias("parentId")).distinct()
    return links.filter(F.col("parentId").isNotNull()).join(listed, ["streamName", "parentId"], "left_semi").distinct()


def ancestors(listing: DataFrame) -> DataFrame:
    """(streamName, shardId, ancestorId, depth): every listed ancestor and its shortest distance.

    A breadth-first walk: each round extends the newest pairs by one link and
    keeps only pairs not seen before, so depth is the smallest link count and
    the loop ends when a round adds nothing.
    """
    links = parent_links(listing).cache()
    frontier = links.select(*SHARD_KEY, F.col("parentId").alias("ancestorId"), F.lit(1).alias("depth"))
    found = frontier
    depth = 1
    while frontier.limit(1).count() > 0:
        depth += 1
        step = (
            frontier.alias("f")
            .join(links.alias("l"), (F.col("f.streamName") == F.col("l.streamName")) & (F.col("f.ancestorId") == F.col("l.shardId")))
            .select(
                F.col("f.streamName").alias("streamName"),
                F.col("f.shardId").alias("shardId"),
                F.col("l.parentId").alias("ancestorId"),
                F.lit(depth).alias("depth"),
            )
            .distinct()
        )
        frontier = step.join(found, ["streamName", "shardId", "ancestorId"], "left_anti")
        frontier = cut_lineage(frontier, depth)
        found = cut_lineage(found.unionByName(frontier), depth)
    links.unpersist()
    return materialize_small(found)


def generations(listing: DataFrame) -> DataFrame:
    """(streamName, shardId, generation, is_open, parents) for every listed shard.

    generation is the number of links on the longest chain of listed
    ancestors: 0 without a listed parent, else one more than the largest
    parent generation. Rounds of relaxation run until nothing changes; a
    round can only raise a generation, and the longest chain bounds them.
    """
    shards = listing.select(*SHARD_KEY, F.col("endingSequenceNumber").isNull().alias("is_open")).distinct()
    links = parent_links(listing).cache()
    parents = links.groupBy(*SHARD_KEY).agg(F.count(F.lit(1)).cast("int").alias("parents"))
    gen = shards.select(*SHARD_KEY, F.lit(0).alias("generation"))
    rounds = 0
    while True:
        rounds += 1
        via_parent = (
            links.join(gen.withColumnRenamed("shardId", "parentId"), ["streamName", "parentId"])
            .groupBy(*SHARD_KEY)
            .agg((F.max("generation") + 1).alias("g"))
        )
        nxt = (
            gen.join(via_parent, SHARD_KEY, "left")
            .select(*SHARD_KEY, F.greatest(F.col("generation"), F.coalesce(F.col("g"), F.lit(0))).alias("generation"))
        )
        nxt = cut_lineage(nxt, rounds)
        changed = nxt.join(gen.withColumnRenamed("generation", "old"), SHARD_KEY).filter(
            F.col("generation") != F.col("old")
        )
        if changed.limit(1).count() == 0:
            break
        gen = nxt
    out = (
        shards.join(gen, SHARD_KEY)
        .join(parents, SHARD_KEY, "left")
        .select(
            *SHARD_KEY,
            F.col("generation").cast("int").alias("generation"),
            "is_open",
            F.coalesce(F.col("parents"), F.lit(0)).cast("int").alias("parents"),
        )
    )
    out = materialize_small(out)
    links.unpersist()
    return out


# ---------------------------------------------------------------------------
# Checks over one stream's listing. Hash keys are 128-bit integers, which
# Spark cannot add or compare as numbers, so each stream's listing (one row
# per shard) is checked in a grouped pandas function.

_COVERAGE_SCHEMA = T.StructType(
    [
        T.StructField("streamName", T.StringType()),
        T.StructField("open_shards", T.LongType()),
        T.StructField("gaps", T.LongType()),
        T.StructField("overlaps", T.LongType()),
        T.StructField("is_complete", T.BooleanType()),
    ]
)

_TOP = (1 << 128) - 1


def _coverage(pdf: pd.DataFrame) -> pd.DataFrame:
    stream = pdf["streamName"].iloc[0]
    live = pdf[pdf["endingSequenceNumber"].isna()]
    ranges = sorted((int(a), int(b)) for a, b in zip(live["startingHashKey"], live["endingHashKey"]))
    gaps = overlaps = 0
    if ranges:
        if ranges[0][0] > 0:
            gaps += 1
        if ranges[-1][1] < _TOP:
            gaps += 1
        for (_, prev_end), (start, _) in zip(ranges, ranges[1:]):
            if start > prev_end + 1:
                gaps += 1
            if start <= prev_end:
                overlaps += 1
    return pd.DataFrame(
        [
            {
                "streamName": stream,
                "open_shards": len(ranges),
                "gaps": gaps,
                "overlaps": overlaps,
                "is_complete": bool(ranges) and gaps == 0 and overlaps == 0,
            }
        ]
    )


def coverage(listing: DataFrame) -> DataFrame:
    """Per stream: open shards and whether they tile [0, 2^128 - 1] without gap or overlap."""
    ship_package(listing.sparkSession)
    cols = ["streamName", "startingHashKey", "endingHashKey", "endingSequenceNumber"]
    return listing.select(*cols).groupBy("streamName").applyInPandas(_coverage, _COVERAGE_SCHEMA)


_RESHARD_SCHEMA = T.StructType(
    [
        T.StructField("streamName", T.StringType()),
        T.StructField("shardId", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("range_ok", T.BooleanType()),
    ]
)


def _tiles(ranges: list[tuple[int, int]], lo: int, hi: int) -> bool:
    if not ranges:
        return False
    ranges = sorted(ranges)
    if ranges[0][0] != lo or ranges[-1][1] != hi:
        return False
    return all(nxt[0] == prev[1] + 1 for prev, nxt in zip(ranges, ranges[1:]))


def _reshard_ranges(pdf: pd.DataFrame) -> pd.DataFrame:
    stream = pdf["streamName"].iloc[0]
    rng = {s: (int(a), int(b)) for s, a, b in zip(pdf["shardId"], pdf["startingHashKey"], pdf["endingHashKey"])}
    children: dict[str, list[str]] = {}
    for s, p, q in zip(pdf["shardId"], pdf["parentShardId"], pdf["adjacentParentShardId"]):
        for parent in {p, q}:
            if isinstance(parent, str) and parent in rng:
                children.setdefault(parent, []).append(s)
    out = []
    for s, p, q in zip(pdf["shardId"], pdf["parentShardId"], pdf["adjacentParentShardId"]):
        listed = [x for x in (p, q) if isinstance(x, str) and x in rng]
        if not listed:
            continue
        if len(listed) == 2:
            a, b = rng[listed[0]], rng[listed[1]]
            lo, hi = rng[s]
            adjacent = a[1] + 1 == b[0] or b[1] + 1 == a[0]
            ok = adjacent and min(a[0], b[0]) == lo and max(a[1], b[1]) == hi
            out.append({"streamName": stream, "shardId": s, "kind": "merge", "range_ok": bool(ok)})
        else:
            parent = listed[0]
            lo, hi = rng[parent]
            ok = _tiles([rng[c] for c in children.get(parent, [])], lo, hi)
            out.append({"streamName": stream, "shardId": s, "kind": "split", "range_ok": bool(ok)})
    return pd.DataFrame(out, columns=_RESHARD_SCHEMA.names)


def reshard_checks(listing: DataFrame) -> DataFrame:
    """Per child shard: split or merge, whether the ranges tile, and whether sequence numbers follow."""
    ship_package(listing.sparkSession)
    ranges = listing.groupBy("streamName").applyInPandas(_reshard_ranges, _RESHARD_SCHEMA)
    links = parent_links(listing)
    par = listing.select(
        "streamName",
        F.col("shardId").alias("parentId"),
        F.col("endingSequenceNumber").alias("p_end"),
    )
    child = listing.select(*SHARD_KEY, F.col("startingSequenceNumber").alias("c_start"))
    seq = (
        links.join(par, ["streamName", "parentId"])
        .join(child, SHARD_KEY)
        .groupBy(*SHARD_KEY)
        .agg(F.bool_and(F.col("p_end").isNotNull() & F.coalesce(seq_gt("c_start", "p_end"), F.lit(False))).alias("sequence_ok"))
    )
    return ranges.join(seq, SHARD_KEY, "left").select(
        *SHARD_KEY, "kind", "range_ok", F.coalesce(F.col("sequence_ok"), F.lit(False)).alias("sequence_ok")
    )
