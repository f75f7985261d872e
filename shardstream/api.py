"""One front door: the library's verbs over DataFrames of records, positions and listings.

Records have the columns of the ``stream_records`` table (the five source
columns plus ``shardId``); positions have streamName, shardId, iteratorType
and iteratorPosition (plus consumer, optionally); a listing has the columns
of ``shard_listing``. Every function returns a DataFrame and runs on Spark.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardstream.operators import lineage, offsets, progress
from shardstream.operators.backlog import shard_report
from shardstream.operators.joins import join_small
from shardstream.operators.pack import pack
from shardstream.operators.positions import SHARD_KEY, select_from, select_from_positions, skip_ended
from shardstream.operators.projection import to_sink_rows, to_source_rows
from shardstream.operators.routing import route, with_hash_key
from shardstream.operators.unpack import PHYSICAL_KEY, USER_KEY, classify, unpack
from shardstream.sources import checkpoint_files, tables
from shardstream.streaming.sink import write_stream
from shardstream.streaming.source import lower_options, read_stream, start_positions

__all__ = [
    "advance",
    "ancestors",
    "backlog",
    "from_offsets",
    "from_position",
    "from_positions",
    "limit_per_shard",
    "lost_shards",
    "pack",
    "read",
    "read_commits",
    "read_stream",
    "route",
    "skip_ended",
    "sync_positions",
    "to_offsets",
    "to_sink_rows",
    "to_source_rows",
    "unpack",
    "with_frame_kind",
    "with_generation",
    "with_hash_key",
    "write_stream",
]


def read(spark: SparkSession, folder: str, options: dict[str, str], now: dt.datetime | None = None) -> DataFrame:
    """A bounded read of one stream of the log in ``folder``, in the five source columns.

    Options as for ``read_stream`` (names ignore case): streamName,
    startingPosition (latest, trim_horizon, earliest or an offset document),
    aggregationEnabled and failOnDataLoss. ``latest`` starts at ``now`` (default: the
    current time).
    """
    opts = lower_options(options)
    name = opts.get("streamname")
    if name is None or not str(name).strip():
        raise ValueError("a stream name is required: set the 'streamName' option to a non-empty value")
    start = str(opts.get("startingposition", "latest")).strip()
    now = now or dt.datetime.now(dt.timezone.utc)
    recs = tables.records(spark, folder).filter(F.col("streamName") == name)
    if start.startswith("{"):
        rows = start_positions(spark, folder, opts, name)
        pos = spark.createDataFrame(rows, "streamName string, shardId string, iteratorType string, iteratorPosition string")
        picked = select_from_positions(recs, pos, "LATEST", None, now)
    else:
        picked = select_from(recs, start, None, now)
    if str(opts.get("aggregationenabled", "true")).lower() == "true":
        picked = unpack(picked)
    return to_source_rows(picked)


def from_position(records: DataFrame, iterator_type: str, position: str | None = None, now=None) -> DataFrame:
    """Records every shard's position of one kind selects (see ``operators.positions``)."""
    return select_from(records, iterator_type, position, now)


def from_positions(records: DataFrame, positions: DataFrame, default: str = "latest", now=None) -> DataFrame:
    """Records each shard's own position selects; unnamed shards use ``default``."""
    return select_from_positions(records, positions, default, None, now)


def ancestors(listing: DataFrame) -> DataFrame:
    return lineage.ancestors(listing)


def with_generation(records: DataFrame, listing: DataFrame) -> DataFrame:
    """Tag rows with their shard's generation, for per-key order across reshards."""
    gens = lineage.generations(listing).select(*SHARD_KEY, "generation")
    return join_small(records, gens, SHARD_KEY, "left")


def lost_shards(positions: DataFrame, listing: DataFrame, fail_on_data_loss: bool = True) -> DataFrame:
    return progress.check_data_loss(progress.lost_shards(positions, listing), fail_on_data_loss)


def sync_positions(positions: DataFrame, listing: DataFrame, initial: str = "TRIM_HORIZON") -> DataFrame:
    if "consumer" not in positions.columns:
        positions = positions.withColumn("consumer", F.lit(""))
    return progress.sync_positions(positions, listing, initial_type=initial)


def advance(read_records: DataFrame, positions: DataFrame, listing: DataFrame) -> DataFrame:
    """Positions after a full read of ``read_records`` (SHARD_END, AFTER_SEQUENCE_NUMBER or unchanged)."""
    keys = ("consumer",) if "consumer" in positions.columns else ()
    return progress.next_positions(positions, read_records, listing, extra_keys=keys)


def backlog(records: DataFrame, positions: DataFrame, listing: DataFrame, now=None) -> DataFrame:
    """Per tracked, listed shard: open or closed, unread records and arrivals, whether new data exists."""
    owner = ["consumer"] if "consumer" in positions.columns else []
    return shard_report(records, positions, listing, owner, now)


def limit_per_shard(records: DataFrame, max_records: int, page_size: int) -> DataFrame:
    """A prefix of each shard in whole pages of physical records, under a soft user-record cap.

    Returns the user records of the taken pages, each physical record once, with ``page``.
    """
    taken = progress.page_prefix(records, page_size, max_records).select(*PHYSICAL_KEY, "page")
    rows = unpack(records.join(taken.select(*PHYSICAL_KEY), PHYSICAL_KEY, "left_semi")).dropDuplicates(USER_KEY)
    return rows.join(taken, PHYSICAL_KEY)


def with_frame_kind(records: DataFrame) -> DataFrame:
    """Each record's kind (null, plain, corrupt, frame, unparsable) and entry count."""
    return classify(records)


def to_offsets(positions: DataFrame, batch_id: str = "0") -> DataFrame:
    """One offset document per consumer (or stream) of the positions."""
    return offsets.positions_document(positions, F.lit(batch_id))


def from_offsets(docs: DataFrame, key: list[str] | None = None) -> DataFrame:
    """Well-formed offset documents (column ``doc``) as one position row per shard."""
    return offsets.positions_from_docs(docs, key or [c for c in docs.columns if c != "doc"])


def read_commits(spark: SparkSession, checkpoint: str) -> DataFrame:
    """A checkpoint folder's per-shard commit files as end-of-batch positions."""
    commits = offsets.parse_commit_files(checkpoint_files.read_commit_dir(spark, checkpoint))
    return commits.filter("parsed").drop("parsed", "path")
