"""Consumer progress: lost shards, reconciled positions, capped reads and next positions.

A consumer tracks one position per shard. Between runs shards split, merge
and expire. These operators reconcile stored positions with the current
listing, cut each shard's unread records into capped batches of whole pages,
and compute the positions a run leaves behind. All of them are joins and
aggregates over per-shard tables plus one skew-safe ranking of records.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shardstream.functions.order import rank_within, seq_max, seq_sort
from shardstream.operators.greedy import capped_batches
from shardstream.operators.joins import join_small
from shardstream.operators.lineage import cut_lineage, materialize_small, parent_links
from shardstream.operators.positions import SHARD_KEY, select_from_positions, upper_types
from shardstream.operators.unpack import PHYSICAL_KEY, distinct_kinds


class DataLossError(RuntimeError):
    """Tracked shards have disappeared from the listing."""


def lost_shards(positions: DataFrame, listing: DataFrame) -> DataFrame:
    """Tracked positions whose shard is no longer listed.

    SHARD_END positions are exempt (finished shards may expire), and a stream
    with no listed shards at all is skipped: an empty listing keeps the old
    positions and is not data loss.
    """
    pos = upper_types(positions)
    listed_streams = listing.select("streamName").distinct()
    return (
        pos.filter(F.col("iteratorType") != "SHARD_END")
        .join(listed_streams, "streamName", "left_semi")
        .join(listing.select(*SHARD_KEY).distinct(), SHARD_KEY, "left_anti")
    )


def check_data_loss(lost: DataFrame, fail_on_data_loss: bool = True) -> DataFrame:
    """Raise when shards are lost and ``fail_on_data_loss``; otherwise return them as a report."""
    if fail_on_data_loss:
        names = [f"{r.streamName}/{r.shardId}" for r in lost.select(*SHARD_KEY).distinct().collect()]
        if names:
            raise DataLossError(
                "tracked shards are missing from the listing (set failOnDataLoss=false to skip them): "
                + ", ".join(sorted(names))
            )
    return lost


def sync_positions(
    positions: DataFrame,
    listing: DataFrame,
    initial_type: str = "TRIM_HORIZON",
    initial_position: str = "",
    fail_on_data_loss: bool = False,
) -> DataFrame:
    """Reconcile each consumer's positions with the current listing.

    Per consumer and stream: (1) tracked positions of listed shards, type
    upper-cased; (2) listed open shards it does not track; (3) their listed
    ancestors, walking both parent links upward and stopping at tracked
    shards. Additions start at the initial position. Lost shards are dropped
    (or fail the job with ``fail_on_data_loss``). A stream with no listed
    shards keeps its positions as they are.
    """
    pos = upper_types(positions)
    check_data_loss(lost_shards(pos, listing), fail_on_data_loss)
    listed = listing.select(*SHARD_KEY).distinct()
    listed_streams = listing.select("streamName").distinct()
    keep = pos.join(listed, SHARD_KEY, "left_semi")
    unlisted_streams = pos.join(listed_streams, "streamName", "left_anti")
    consumers = pos.select("consumer", "streamName").distinct()
    tracked = pos.select("consumer", *SHARD_KEY)

    open_shards = listing.filter(F.col("endingSequenceNumber").isNull()).select(*SHARD_KEY)
    fresh = consumers.join(open_shards, "streamName").join(tracked, ["consumer", *SHARD_KEY], "left_anti")
    links = parent_links(listing).cache()
    added = fresh
    frontier = fresh
    rounds = 0
    while frontier.limit(1).count() > 0:
        rounds += 1
        up = (
            frontier.join(links, SHARD_KEY)
            .select("consumer", "streamName", F.col("parentId").alias("shardId"))
            .distinct()
            .join(tracked, ["consumer", *SHARD_KEY], "left_anti")
            .join(added, ["consumer", *SHARD_KEY], "left_anti")
        )
        up = cut_lineage(up, rounds)
        added = cut_lineage(added.unionByName(up), rounds)
        frontier = up
    links.unpersist()
    additions = added.select(
        "consumer",
        *SHARD_KEY,
        F.lit(initial_type).alias("iteratorType"),
        F.lit(initial_position).alias("iteratorPosition"),
    )
    cols = ["consumer", *SHARD_KEY, "iteratorType", "iteratorPosition"]
    out = keep.select(*cols).unionByName(additions.select(*cols)).unionByName(unlisted_streams.select(*cols))
    return materialize_small(out)


def user_row_counts(records: DataFrame) -> DataFrame:
    """Physical key plus how many user records each distinct physical record yields.

    Repeated deliveries may be present; they are dropped after labelling.
    """
    return distinct_kinds(records).select(*PHYSICAL_KEY, "user_rows")


def paged(records: DataFrame, page_size: int) -> DataFrame:
    """Distinct physical records numbered per shard in sequence order and cut into pages.

    Adds ``rank`` (1-based) and ``page`` (0-based) and ``user_rows``. The
    ranking is range-partitioned, so a hot shard is spread over many tasks.
    """
    counts = user_row_counts(records)
    ranked = rank_within(counts, SHARD_KEY, seq_sort("sequenceNumber"))
    return ranked.withColumn("page", F.floor((F.col("rank") - 1) / page_size).cast("int"))


def page_prefix(records: DataFrame, page_size: int, max_records: int) -> DataFrame:
    """Physical keys of each shard's first whole pages, up to a soft user-record cap.

    Page 0 is always taken; page k is taken while the user records of pages
    0..k-1 number at most ``max_records``. Output: physical key, page, user_rows.
    """
    pages = paged(records, page_size)
    per_page = pages.groupBy(*SHARD_KEY, "page").agg(F.sum("user_rows").alias("users"))
    w = Window.partitionBy(*SHARD_KEY).orderBy("page").rowsBetween(Window.unboundedPreceding, -1)
    taken = per_page.withColumn("before", F.coalesce(F.sum("users").over(w), F.lit(0))).filter(
        F.col("before") <= max_records
    )
    return pages.join(taken.select(*SHARD_KEY, "page"), [*SHARD_KEY, "page"], "left_semi").select(
        *PHYSICAL_KEY, "page", "user_rows"
    )


def batches_of_pages(records: DataFrame, page_size: int, max_records: int) -> DataFrame:
    """Assign every distinct physical record a (page, batch) for repeated capped reads.

    Each batch takes whole pages from where the last one stopped while the
    user records already taken in that batch number at most ``max_records``.
    The cut runs on the page table (``page_size`` times smaller than the
    records) in parallel chunks, so a hot shard is not one task.
    Output: physical key, page, batch, user_rows.
    """
    pages = paged(records, page_size)
    per_page = pages.groupBy(*SHARD_KEY, "page").agg(F.sum("user_rows").alias("users"))
    seg = capped_batches(per_page, SHARD_KEY, "page", "users", max_records).select(*SHARD_KEY, "page", "batch")
    return pages.join(seg, [*SHARD_KEY, "page"]).select(*PHYSICAL_KEY, "page", "batch", "user_rows")


def next_positions(
    positions: DataFrame, read: DataFrame, listing: DataFrame, extra_keys: tuple[str, ...] = ("consumer",)
) -> DataFrame:
    """Positions after a full read of ``read`` (the physical records read).

    SHARD_END with '' for shards closed in the listing (a full read drains
    them); AFTER_SEQUENCE_NUMBER of the greatest sequence number read for open
    shards that read something; otherwise unchanged.
    """
    keys = [*extra_keys, *SHARD_KEY]
    pos = upper_types(positions)
    last = read.groupBy(*keys).agg(seq_max("sequenceNumber").alias("__last"))
    closed = listing.filter(F.col("endingSequenceNumber").isNotNull()).select(*SHARD_KEY).withColumn(
        "__closed", F.lit(True)
    )
    j = join_small(pos, closed, SHARD_KEY, "left").join(last, keys, "left")
    ended = (F.col("iteratorType") == "SHARD_END") | F.col("__closed").isNotNull()
    return j.select(
        *keys,
        F.when(ended, F.lit("SHARD_END"))
        .when(F.col("__last").isNotNull(), F.lit("AFTER_SEQUENCE_NUMBER"))
        .otherwise(F.col("iteratorType"))
        .alias("iteratorType"),
        F.when(ended, F.lit(""))
        .when(F.col("__last").isNotNull(), F.col("__last"))
        .otherwise(F.col("iteratorPosition"))
        .alias("iteratorPosition"),
    )


def read_positions(
    records: DataFrame,
    positions: DataFrame,
    now: dt.datetime | None = None,
    extra_keys: tuple[str, ...] = ("consumer",),
) -> DataFrame:
    """The records each tracked shard's position selects; untracked shards read nothing."""
    tracked = positions.select(*SHARD_KEY).distinct()
    recs = join_small(records, tracked, SHARD_KEY, "left_semi")
    return select_from_positions(recs, positions, "SHARD_END", None, now, extra_keys)
