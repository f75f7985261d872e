"""Jobs that track consumers across reshards: lineage, reconciliation, capped reads.

The bundled consumers of the log are fixed here: each job names the consumer
or stream it serves and its page size, cap and start time. Jobs that must
leave state behind (next positions, offset documents, rows read) write it
under the session's work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardstream.functions.order import seq_max
from shardstream.operators import lineage, progress
from shardstream.operators.backlog import shard_report
from shardstream.operators.joins import bounded, join_small
from shardstream.operators.offsets import positions_document
from shardstream.operators.positions import SHARD_KEY
from shardstream.operators.unpack import PHYSICAL_KEY, USER_KEY, unpack
from shardstream.plans.reads import PINNED_NOW
from shardstream.schema import USER_COLUMNS
from shardstream.session import run_dir
from shardstream.sources import tables

PAGE_SIZE = 250
MAX_USER_RECORDS = 999


# Expected result in SQL (DuckDB): parent links between listed shards, walked recursively.
_LISTED_LINKS_SQL = """
links AS (
  SELECT streamName, shardId, parentShardId AS p FROM shard_listing WHERE parentShardId IS NOT NULL
  UNION
  SELECT streamName, shardId, adjacentParentShardId FROM shard_listing WHERE adjacentParentShardId IS NOT NULL
), ll AS (
  SELECT links.* FROM links JOIN shard_listing l ON l.streamName = links.streamName AND l.shardId = links.p
), walk(streamName, shardId, ancestorId, depth) AS (
  SELECT streamName, shardId, p, 1 FROM ll
  UNION
  SELECT w.streamName, w.shardId, ll.p, w.depth + 1
  FROM walk w JOIN ll ON ll.streamName = w.streamName AND ll.shardId = w.ancestorId
)
"""

# Expected result in SQL: every listed ancestor of every listed shard, with its shortest distance.
SHARD_ANCESTRY_SQL = (
    "WITH RECURSIVE "
    + _LISTED_LINKS_SQL
    + """
SELECT streamName, shardId, ancestorId, CAST(min(depth) AS INTEGER) AS depth FROM walk GROUP BY ALL
"""
)

# Expected result in SQL: each listed shard's generation (longest chain of listed ancestors).
SHARD_GENERATION_SQL = (
    "WITH RECURSIVE "
    + _LISTED_LINKS_SQL
    + """, g AS (
  SELECT streamName, shardId, max(depth) AS generation FROM walk GROUP BY ALL
), p AS (
  SELECT streamName, shardId, count(*) AS parents FROM ll GROUP BY ALL
)
SELECT l.streamName, l.shardId, CAST(coalesce(g.generation, 0) AS INTEGER) AS generation,
       l.endingSequenceNumber IS NULL AS is_open, CAST(coalesce(p.parents, 0) AS INTEGER) AS parents
FROM shard_listing l
LEFT JOIN g ON g.streamName = l.streamName AND g.shardId = l.shardId
LEFT JOIN p ON p.streamName = l.streamName AND p.shardId = l.shardId
"""
)

# Expected result in SQL: tracked, unfinished positions whose shard has left a non-empty listing.
LOST_SHARDS_SQL = """
SELECT p.consumer, p.streamName, p.shardId, upper(p.iteratorType) AS iteratorType, p.iteratorPosition
FROM shard_positions p
WHERE upper(p.iteratorType) <> 'SHARD_END'
  AND p.streamName IN (SELECT streamName FROM shard_listing)
  AND NOT EXISTS (SELECT 1 FROM shard_listing l WHERE l.streamName = p.streamName AND l.shardId = p.shardId)
"""

# Expected result in SQL: whether each stream's open shards tile [0, 2^128 - 1].
SHARD_COVERAGE_SQL = """
WITH o AS (
  SELECT streamName, CAST(startingHashKey AS UHUGEINT) AS lo, CAST(endingHashKey AS UHUGEINT) AS hi
  FROM shard_listing WHERE endingSequenceNumber IS NULL
), s AS (
  SELECT DISTINCT streamName FROM shard_listing
), w AS (
  SELECT *, lag(hi) OVER (PARTITION BY streamName ORDER BY lo) AS prev_hi,
         row_number() OVER (PARTITION BY streamName ORDER BY lo) AS rn,
         count(*) OVER (PARTITION BY streamName) AS n
  FROM o
), a AS (
  SELECT streamName, count(*) AS open_shards,
         sum(CASE WHEN prev_hi IS NOT NULL AND lo > prev_hi AND lo - prev_hi > 1 THEN 1 ELSE 0 END)
         + max(CASE WHEN rn = 1 AND lo > 0 THEN 1 ELSE 0 END)
         + max(CASE WHEN rn = n AND hi < CAST('340282366920938463463374607431768211455' AS UHUGEINT) THEN 1 ELSE 0 END)
           AS gaps,
         sum(CASE WHEN prev_hi IS NOT NULL AND lo <= prev_hi THEN 1 ELSE 0 END) AS "overlaps"
  FROM w GROUP BY streamName
)
SELECT s.streamName,
       CAST(coalesce(open_shards, 0) AS BIGINT) AS open_shards,
       CAST(coalesce(gaps, 0) AS BIGINT) AS gaps,
       CAST(coalesce(a."overlaps", 0) AS BIGINT) AS "overlaps",
       coalesce(open_shards, 0) > 0 AND coalesce(gaps, 0) = 0 AND coalesce(a."overlaps", 0) = 0 AS is_complete
FROM s LEFT JOIN a ON a.streamName = s.streamName
"""


# Expected result in SQL (DuckDB): every consumer's positions reconciled with the listing.
SYNC_POSITIONS_SQL = r"""
WITH RECURSIVE pos AS (
  SELECT consumer, streamName, shardId, upper(iteratorType) AS iteratorType, iteratorPosition FROM shard_positions
), links AS (
  SELECT l.streamName, l.shardId, p.shardId AS parent
  FROM shard_listing l
  JOIN shard_listing p ON p.streamName = l.streamName
   AND (p.shardId = l.parentShardId OR p.shardId = l.adjacentParentShardId)
), fresh AS (
  SELECT c.consumer, o.streamName, o.shardId
  FROM (SELECT DISTINCT consumer, streamName FROM pos) c
  JOIN shard_listing o ON o.streamName = c.streamName AND o.endingSequenceNumber IS NULL
  WHERE NOT EXISTS (SELECT 1 FROM pos t WHERE t.consumer = c.consumer AND t.streamName = o.streamName AND t.shardId = o.shardId)
), walk(consumer, streamName, shardId) AS (
  SELECT consumer, streamName, shardId FROM fresh
  UNION
  SELECT w.consumer, w.streamName, k.parent
  FROM walk w JOIN links k ON k.streamName = w.streamName AND k.shardId = w.shardId
  WHERE NOT EXISTS (SELECT 1 FROM pos t WHERE t.consumer = w.consumer AND t.streamName = w.streamName AND t.shardId = k.parent)
)
SELECT consumer, streamName, shardId, iteratorType, iteratorPosition FROM pos
WHERE EXISTS (SELECT 1 FROM shard_listing l WHERE l.streamName = pos.streamName AND l.shardId = pos.shardId)
   OR NOT EXISTS (SELECT 1 FROM shard_listing l WHERE l.streamName = pos.streamName)
UNION ALL
SELECT consumer, streamName, shardId, 'TRIM_HORIZON', '' FROM walk
"""

# Expected result in SQL: cp-telemetry-lagging's positions after a full read (LATEST = 2026-03-20 00:00 UTC).
NEXT_POSITIONS_SQL = "WITH sync AS (" + SYNC_POSITIONS_SQL + ")" + r""", s0 AS (
  SELECT * FROM sync WHERE consumer = 'cp-telemetry-lagging'
), d AS (
  SELECT DISTINCT streamName, shardId, sequenceNumber, approximateArrivalTimestamp AS a FROM stream_records
), j AS (
  SELECT s0.consumer, s0.iteratorType AS t, s0.iteratorPosition AS v, d.*,
         CASE WHEN s0.iteratorType = 'LATEST' THEN 1773964800000
              WHEN s0.iteratorType = 'AT_TIMESTAMP' THEN TRY_CAST(s0.iteratorPosition AS BIGINT) END AS ms
  FROM s0 JOIN d ON d.streamName = s0.streamName AND d.shardId = s0.shardId
), st AS (
  SELECT streamName, shardId, arg_min(sequenceNumber, (length(sequenceNumber), sequenceNumber)) AS first_seq
  FROM j WHERE ms IS NOT NULL AND epoch_ms(a) >= ms GROUP BY streamName, shardId
), sel AS (
  SELECT j.* FROM j LEFT JOIN st ON st.streamName = j.streamName AND st.shardId = j.shardId
  WHERE j.t = 'TRIM_HORIZON'
     OR (j.t = 'AT_SEQUENCE_NUMBER' AND NOT (length(j.sequenceNumber) < length(j.v) OR (length(j.sequenceNumber) = length(j.v) AND j.sequenceNumber < j.v)))
     OR (j.t = 'AFTER_SEQUENCE_NUMBER' AND (length(j.v) < length(j.sequenceNumber) OR (length(j.v) = length(j.sequenceNumber) AND j.v < j.sequenceNumber)))
     OR (j.t IN ('LATEST', 'AT_TIMESTAMP') AND st.first_seq IS NOT NULL AND NOT (length(j.sequenceNumber) < length(st.first_seq) OR (length(j.sequenceNumber) = length(st.first_seq) AND j.sequenceNumber < st.first_seq)))
), last AS (
  SELECT streamName, shardId, arg_max(sequenceNumber, (length(sequenceNumber), sequenceNumber)) AS last_seq
  FROM sel GROUP BY streamName, shardId
)
SELECT s0.consumer, s0.streamName, s0.shardId,
       CASE WHEN s0.iteratorType = 'SHARD_END' OR l.endingSequenceNumber IS NOT NULL THEN 'SHARD_END'
            WHEN last.last_seq IS NOT NULL THEN 'AFTER_SEQUENCE_NUMBER' ELSE s0.iteratorType END AS iteratorType,
       CASE WHEN s0.iteratorType = 'SHARD_END' OR l.endingSequenceNumber IS NOT NULL THEN ''
            WHEN last.last_seq IS NOT NULL THEN last.last_seq ELSE s0.iteratorPosition END AS iteratorPosition
FROM s0
LEFT JOIN shard_listing l ON l.streamName = s0.streamName AND l.shardId = s0.shardId
LEFT JOIN last ON last.streamName = s0.streamName AND last.shardId = s0.shardId
"""


def shard_ancestry(spark: SparkSession, folder: str) -> DataFrame:
    """Every listed ancestor of every listed shard, with its shortest distance."""
    return lineage.ancestors(tables.listing(spark, folder)).select(
        *SHARD_KEY, "ancestorId", F.col("depth").cast("int").alias("depth")
    )


def shard_generation(spark: SparkSession, folder: str) -> DataFrame:
    """A generation per listed shard: the longest chain of listed ancestors."""
    return lineage.generations(tables.listing(spark, folder))


def shard_coverage_check(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each stream's open shards tile the whole hash space."""
    return lineage.coverage(tables.listing(spark, folder))


# Expected result in SQL (DuckDB): split and merge checks with 128-bit hash keys.
RESHARD_CHECKS_SQL = r"""
WITH l AS (
  SELECT streamName, shardId, parentShardId AS p1, adjacentParentShardId AS p2,
         CAST(startingHashKey AS UHUGEINT) AS lo, CAST(endingHashKey AS UHUGEINT) AS hi,
         startingSequenceNumber AS s0, endingSequenceNumber AS s1
  FROM shard_listing
), links AS (
  SELECT c.streamName, c.shardId, p.shardId AS parent, p.lo AS plo, p.hi AS phi, p.s1 AS pend, c.s0 AS cstart,
         c.lo AS clo, c.hi AS chi
  FROM l c JOIN l p ON p.streamName = c.streamName AND (p.shardId = c.p1 OR p.shardId = c.p2)
), kids AS (
  SELECT p.streamName, p.shardId AS parent, c.lo, c.hi,
         lag(c.hi) OVER (PARTITION BY p.streamName, p.shardId ORDER BY c.lo) AS prev_hi
  FROM l p JOIN l c ON c.streamName = p.streamName AND (c.p1 = p.shardId OR c.p2 = p.shardId)
), tiles AS (
  SELECT k.streamName, k.parent,
         min(k.lo) = any_value(p.lo) AND max(k.hi) = any_value(p.hi)
         AND bool_and(k.prev_hi IS NULL OR (k.lo > k.prev_hi AND k.lo - k.prev_hi = 1)) AS ok
  FROM kids k JOIN l p ON p.streamName = k.streamName AND p.shardId = k.parent
  GROUP BY k.streamName, k.parent
), per_child AS (
  SELECT streamName, shardId, count(*) AS n, min(parent) AS first_parent,
         min(plo) AS lo_min, max(phi) AS hi_max, any_value(clo) AS clo, any_value(chi) AS chi,
         bool_and(pend IS NOT NULL AND (length(pend) < length(cstart) OR (length(pend) = length(cstart) AND pend < cstart))) AS sequence_ok
  FROM links GROUP BY streamName, shardId
), merges AS (
  SELECT a.streamName, a.shardId,
         bool_or((a.phi < b.plo AND b.plo - a.phi = 1) OR (b.phi < a.plo AND a.plo - b.phi = 1)) AS adjacent
  FROM links a JOIN links b ON a.streamName = b.streamName AND a.shardId = b.shardId AND a.parent < b.parent
  GROUP BY a.streamName, a.shardId
)
SELECT c.streamName, c.shardId, CASE WHEN c.n = 2 THEN 'merge' ELSE 'split' END AS kind,
       CASE WHEN c.n = 2 THEN coalesce(m.adjacent, false) AND c.lo_min = c.clo AND c.hi_max = c.chi
            ELSE coalesce(t.ok, false) END AS range_ok,
       coalesce(c.sequence_ok, false) AS sequence_ok
FROM per_child c
LEFT JOIN merges m ON m.streamName = c.streamName AND m.shardId = c.shardId
LEFT JOIN tiles t ON t.streamName = c.streamName AND t.parent = c.first_parent
"""


def reshard_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Range and sequence checks of every split and merge in the listing."""
    return lineage.reshard_checks(tables.listing(spark, folder))


def lost_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Tracked shards missing from the listing, reported (failOnDataLoss false)."""
    lost = progress.lost_shards(tables.positions(spark, folder), tables.listing(spark, folder))
    return progress.check_data_loss(lost, fail_on_data_loss=False).select(
        "consumer", *SHARD_KEY, "iteratorType", "iteratorPosition"
    )


def sync_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Every consumer's positions reconciled with the listing; additions at TRIM_HORIZON."""
    return progress.sync_positions(tables.positions(spark, folder), tables.listing(spark, folder))


def consumer_positions(spark: SparkSession, folder: str, consumer: str, fail_on_data_loss: bool = False) -> DataFrame:
    pos = tables.positions(spark, folder).filter(F.col("consumer") == consumer)
    return progress.sync_positions(pos, tables.listing(spark, folder), fail_on_data_loss=fail_on_data_loss)


def consumer_records(spark: SparkSession, folder: str, positions: DataFrame) -> DataFrame:
    """Physical records of the streams ``positions`` cover, repeated deliveries included.

    Jobs drop the copies after projecting to the columns they need, so payloads
    are shuffled only for rows that are returned.
    """
    streams = positions.select("streamName").distinct()
    return join_small(tables.records(spark, folder), streams, ["streamName"], "left_semi")


def reshard_read(spark: SparkSession, folder: str) -> DataFrame:
    """cp-telemetry-lagging read across splits and merges, tagged with shard generation.

    Repeated input rows repeat their output, so the records are not de-duplicated.
    """
    pos = consumer_positions(spark, folder, "cp-telemetry-lagging")
    streams = pos.select("streamName").distinct()
    recs = join_small(tables.records(spark, folder), streams, ["streamName"], "left_semi")
    read = progress.read_positions(recs, pos.drop("consumer"), PINNED_NOW, extra_keys=())
    gens = lineage.generations(tables.listing(spark, folder)).select(*SHARD_KEY, "generation")
    return join_small(unpack(read), gens, SHARD_KEY, "left")


def next_positions(spark: SparkSession, folder: str) -> DataFrame:
    """cp-telemetry-lagging's positions after a full read; written as a table and returned."""
    pos = consumer_positions(spark, folder, "cp-telemetry-lagging")
    read = progress.read_positions(consumer_records(spark, folder, pos), pos, PINNED_NOW)
    nxt = progress.next_positions(pos, read, tables.listing(spark, folder))
    out = run_dir(spark, "next_positions")
    nxt.select("consumer", *SHARD_KEY, "iteratorType", "iteratorPosition").write.parquet(out)
    return spark.read.parquet(out)


# Expected result in SQL (DuckDB): unread records per consumer and listed shard (LATEST = 2026-03-20 00:00 UTC).
SHARD_BACKLOG_SQL = r"""
WITH d AS (
  SELECT DISTINCT streamName, shardId, sequenceNumber, approximateArrivalTimestamp AS a FROM stream_records
), pl AS (
  SELECT p.consumer, p.streamName, p.shardId, upper(p.iteratorType) AS t, p.iteratorPosition AS v
  FROM shard_positions p
  WHERE EXISTS (SELECT 1 FROM shard_listing l WHERE l.streamName = p.streamName AND l.shardId = p.shardId)
), j AS (
  SELECT pl.consumer, pl.t, pl.v, d.*,
         CASE WHEN pl.t = 'LATEST' THEN 1773964800000
              WHEN pl.t = 'AT_TIMESTAMP' THEN TRY_CAST(pl.v AS BIGINT) END AS ms
  FROM pl JOIN d ON d.streamName = pl.streamName AND d.shardId = pl.shardId
), s AS (
  SELECT consumer, streamName, shardId, arg_min(sequenceNumber, (length(sequenceNumber), sequenceNumber)) AS s0
  FROM j WHERE ms IS NOT NULL AND epoch_ms(a) >= ms GROUP BY consumer, streamName, shardId
), sel AS (
  SELECT j.* FROM j LEFT JOIN s ON s.consumer = j.consumer AND s.streamName = j.streamName AND s.shardId = j.shardId
  WHERE j.t = 'TRIM_HORIZON'
     OR (j.t = 'AT_SEQUENCE_NUMBER' AND NOT (length(j.sequenceNumber) < length(j.v) OR (length(j.sequenceNumber) = length(j.v) AND j.sequenceNumber < j.v)))
     OR (j.t = 'AFTER_SEQUENCE_NUMBER' AND (length(j.v) < length(j.sequenceNumber) OR (length(j.v) = length(j.sequenceNumber) AND j.v < j.sequenceNumber)))
     OR (j.t IN ('LATEST', 'AT_TIMESTAMP') AND s.s0 IS NOT NULL AND NOT (length(j.sequenceNumber) < length(s.s0) OR (length(j.sequenceNumber) = length(s.s0) AND j.sequenceNumber < s.s0)))
), u AS (
  SELECT consumer, streamName, shardId, count(*) AS n, min(a) AS oldest FROM sel GROUP BY consumer, streamName, shardId
), tip AS (
  SELECT streamName, shardId, max(a) AS tip FROM d GROUP BY streamName, shardId
)
SELECT pl.consumer, pl.streamName, pl.shardId, l.endingSequenceNumber IS NULL AS is_open,
       CAST(coalesce(u.n, 0) AS BIGINT) AS unread_records, u.oldest AS oldest_unread_arrival,
       tip.tip AS tip_arrival, coalesce(u.n, 0) > 0 AS has_new_data
FROM pl
JOIN shard_listing l ON l.streamName = pl.streamName AND l.shardId = pl.shardId
LEFT JOIN u ON u.consumer = pl.consumer AND u.streamName = pl.streamName AND u.shardId = pl.shardId
LEFT JOIN tip ON tip.streamName = pl.streamName AND tip.shardId = pl.shardId
"""


def shard_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Per consumer and listed tracked shard: unread records, oldest unread and tip arrival."""
    pos = tables.positions(spark, folder)
    return shard_report(consumer_records(spark, folder, pos), pos, tables.listing(spark, folder), ["consumer"], PINNED_NOW)


def fetch_limit(spark: SparkSession, folder: str) -> DataFrame:
    """telemetry-ingest from TRIM_HORIZON: whole pages of 250 records under a soft cap of 999 user records."""
    recs = tables.records(spark, folder).filter(F.col("streamName") == "telemetry-ingest")
    # The first pages of each shard: about cap + page size records per shard.
    taken = bounded(progress.page_prefix(recs, PAGE_SIZE, MAX_USER_RECORDS).select(*PHYSICAL_KEY, "page"), materialize=True)
    picked = recs.join(taken, PHYSICAL_KEY)
    rows = unpack(picked.drop("page")).dropDuplicates(USER_KEY)
    return rows.join(taken, PHYSICAL_KEY).select(*USER_COLUMNS, "page")


def _batched(spark: SparkSession, folder: str, consumer: str):
    pos = consumer_positions(spark, folder, consumer)
    read = progress.read_positions(consumer_records(spark, folder, pos), pos.drop("consumer"), PINNED_NOW, ())
    return pos, read, progress.batches_of_pages(read, PAGE_SIZE, MAX_USER_RECORDS)


def drain_in_limited_batches(spark: SparkSession, folder: str) -> DataFrame:
    """cp-telemetry-lagging drained in capped batches: what each batch read per shard."""
    _, _, batched = _batched(spark, folder, "cp-telemetry-lagging")
    return batched.groupBy(F.col("batch").cast("int").alias("batch"), *SHARD_KEY).agg(
        F.count(F.lit(1)).alias("physical_records"), F.sum("user_rows").cast("bigint").alias("user_records")
    )


def run_capped_batch(spark: SparkSession, folder: str, positions: DataFrame, out: str) -> DataFrame:
    """Read one capped batch from ``positions`` (consumer, stream, shard, type,
    position) and store what a scheduled consumer keeps between runs.

    Writes ``out/rows`` (the user records read, each physical record once),
    ``out/next_positions`` and ``out/offset_document``; returns the rows.
    Running it again from ``out/next_positions`` continues where it stopped.
    """
    listing = tables.listing(spark, folder)
    read = progress.read_positions(consumer_records(spark, folder, positions), positions, PINNED_NOW)
    batched = progress.batches_of_pages(read.drop("consumer"), PAGE_SIZE, MAX_USER_RECORDS)
    first = batched.filter(F.col("batch") == 0).select(*PHYSICAL_KEY)
    taken = read.join(first, PHYSICAL_KEY, "left_semi")
    unpack(taken.drop("consumer")).dropDuplicates(USER_KEY).write.parquet(f"{out}/rows")
    last = taken.groupBy(*SHARD_KEY).agg(seq_max("sequenceNumber").alias("__last"))
    remaining = (
        read.join(first, PHYSICAL_KEY, "left_anti").select(*SHARD_KEY).distinct().withColumn("__more", F.lit(True))
    )
    closed = listing.filter(F.col("endingSequenceNumber").isNotNull()).select(*SHARD_KEY).withColumn(
        "__closed", F.lit(True)
    )
    nxt = positions.join(last, SHARD_KEY, "left").join(remaining, SHARD_KEY, "left").join(closed, SHARD_KEY, "left")
    done = (F.upper(F.col("iteratorType")) == "SHARD_END") | (F.col("__closed").isNotNull() & F.col("__more").isNull())
    nxt = nxt.select(
        "consumer",
        *SHARD_KEY,
        F.when(done, F.lit("SHARD_END"))
        .when(F.col("__last").isNotNull(), F.lit("AFTER_SEQUENCE_NUMBER"))
        .otherwise(F.upper(F.col("iteratorType")))
        .alias("iteratorType"),
        F.when(done, F.lit(""))
        .when(F.col("__last").isNotNull(), F.col("__last"))
        .otherwise(F.col("iteratorPosition"))
        .alias("iteratorPosition"),
    )
    nxt.write.parquet(f"{out}/next_positions")
    stored = spark.read.parquet(f"{out}/next_positions")
    positions_document(stored, batch_id=F.lit("0")).write.parquet(f"{out}/offset_document")
    return spark.read.parquet(f"{out}/rows")


def incremental_batch_read(spark: SparkSession, folder: str) -> DataFrame:
    """One scheduled run for cp-checkout-audit: report lost shards, reconcile its
    positions, read one capped batch, store the rows, the next positions and an
    offset document; return the rows read."""
    consumer = "cp-checkout-audit"
    raw = tables.positions(spark, folder).filter(F.col("consumer") == consumer)
    out = run_dir(spark, "incremental_batch_read")
    progress.lost_shards(raw, tables.listing(spark, folder)).write.parquet(f"{out}/lost_shards")
    pos = consumer_positions(spark, folder, consumer)
    return run_capped_batch(spark, folder, pos, out)
