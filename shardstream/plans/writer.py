"""Batch jobs over the writer's input: projection, refusals, routing and shard load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shardstream.operators.projection import to_sink_rows, with_refusal
from shardstream.operators.routing import open_shard_ranges, route
from shardstream.session import run_dir
from shardstream.sources import tables


# Expected result in SQL (DuckDB): writer input as a key and payload.
SINK_ROWS_PROJECTED_SQL = "SELECT partitionKey, data FROM sink_rows"

# Expected result in SQL: writer rows the service would refuse, with the first rule each breaks.
REFUSED_SINK_ROWS_SQL = """
SELECT * FROM (
  SELECT rowId, batchId, streamName, CASE
    WHEN partitionKey IS NULL THEN 'null_key'
    WHEN partitionKey = '' THEN 'empty_key'
    WHEN length(partitionKey) > 256 THEN 'key_too_long'
    WHEN data IS NULL THEN 'null_data'
    WHEN octet_length(data) > 1048576 THEN 'data_too_large'
    WHEN explicitHashKey IS NOT NULL AND NOT (
      regexp_full_match(explicitHashKey, '[0-9]+') AND TRY_CAST(explicitHashKey AS UHUGEINT) IS NOT NULL
    ) THEN 'bad_explicit_hash_key'
  END AS reason
  FROM sink_rows
) WHERE reason IS NOT NULL
"""


# Expected results in SQL (DuckDB). Shared part: valid writer rows with their
# hash key (fixed-width hex) and the open shard whose range holds it.
_ROUTED_SQL = r"""
WITH v AS (
  SELECT * FROM sink_rows
  WHERE partitionKey IS NOT NULL AND partitionKey <> '' AND length(partitionKey) <= 256
    AND data IS NOT NULL AND octet_length(data) <= 1048576
    AND (explicitHashKey IS NULL OR (regexp_full_match(explicitHashKey, '[0-9]+')
         AND TRY_CAST(explicitHashKey AS UHUGEINT) IS NOT NULL))
), k AS (
  SELECT *, CASE WHEN explicitHashKey IS NOT NULL
                 THEN lower(lpad(to_hex(CAST(explicitHashKey AS UHUGEINT)), 32, '0'))
                 ELSE md5(partitionKey) END AS hash_key
  FROM v
), o AS (
  SELECT streamName, shardId,
         lower(lpad(to_hex(CAST(startingHashKey AS UHUGEINT)), 32, '0')) AS lo,
         lower(lpad(to_hex(CAST(endingHashKey AS UHUGEINT)), 32, '0')) AS hi
  FROM shard_listing WHERE endingSequenceNumber IS NULL
), r AS (
  SELECT k.*, o.shardId FROM k JOIN o ON o.streamName = k.streamName AND k.hash_key BETWEEN o.lo AND o.hi
)
"""

# Expected result in SQL: each valid writer row with its hash key and shard.
ROUTED_ROWS_SQL = _ROUTED_SQL + "SELECT rowId, batchId, streamName, partitionKey, hash_key, shardId FROM r"

# Expected result in SQL: how routed rows spread over each stream's open shards.
OPEN_SHARD_LOAD_SQL = _ROUTED_SQL + r""", s AS (
  SELECT o.streamName, o.shardId FROM o WHERE o.streamName IN (SELECT streamName FROM sink_rows)
), pk AS (
  SELECT streamName, shardId, partitionKey, count(*) AS n, sum(octet_length(data)) AS b FROM r GROUP BY ALL
), ps AS (
  SELECT streamName, shardId, sum(n) AS rows_, sum(b) AS bytes_, count(*) AS keys_ FROM pk GROUP BY ALL
), top AS (
  SELECT streamName, shardId, partitionKey AS top_key FROM (
    SELECT *, row_number() OVER (PARTITION BY streamName, shardId ORDER BY n DESC, encode(partitionKey)) AS rn FROM pk
  ) WHERE rn = 1
)
SELECT s.streamName, s.shardId,
       CAST(coalesce(ps.rows_, 0) AS BIGINT) AS "rows",
       CAST(coalesce(ps.bytes_, 0) AS BIGINT) AS bytes,
       CAST(coalesce(ps.keys_, 0) AS BIGINT) AS distinct_keys,
       CASE WHEN sum(coalesce(ps.rows_, 0)) OVER (PARTITION BY s.streamName) = 0 THEN NULL
            ELSE coalesce(ps.rows_, 0) / sum(coalesce(ps.rows_, 0)) OVER (PARTITION BY s.streamName) END AS share,
       top.top_key
FROM s LEFT JOIN ps ON ps.streamName = s.streamName AND ps.shardId = s.shardId
LEFT JOIN top ON top.streamName = s.streamName AND top.shardId = s.shardId
"""


def sink_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Writer input shaped to a string partitionKey and binary data; bad schemas fail first."""
    return to_sink_rows(tables.sink_rows(spark, folder))


def refused_rows(rows: DataFrame) -> DataFrame:
    return with_refusal(rows).filter(F.col("reason").isNotNull()).select("rowId", "batchId", "streamName", "reason")


def valid_rows(rows: DataFrame) -> DataFrame:
    return with_refusal(rows).filter(F.col("reason").isNull()).drop("reason")


def sink_row_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Write the rows the service would refuse to a quarantine table and return it."""
    out = run_dir(spark, "sink_row_validation")
    refused_rows(tables.sink_rows(spark, folder)).write.parquet(out)
    return spark.read.parquet(out)


def routed_rows(spark: SparkSession, folder: str) -> DataFrame:
    rows = valid_rows(tables.sink_rows(spark, folder))
    return route(rows, tables.listing(spark, folder))


def route_to_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid writer row with its hash key and the open shard that holds it."""
    return routed_rows(spark, folder).select("rowId", "batchId", "streamName", "partitionKey", "hash_key", "shardId")


def shard_load(routed: DataFrame, listing: DataFrame, streams: DataFrame) -> DataFrame:
    """Per open shard of the given streams: rows, bytes, distinct keys, share and top key."""
    per_key = routed.groupBy("streamName", "shardId", "partitionKey").agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(F.octet_length("data")), F.lit(0)).alias("b")
    )
    per_shard = per_key.groupBy("streamName", "shardId").agg(
        F.sum("n").alias("rows"),
        F.sum("b").alias("bytes"),
        F.count(F.lit(1)).alias("distinct_keys"),
        F.min_by("partitionKey", F.struct(-F.col("n"), F.col("partitionKey").cast("binary"))).alias("top_key"),
    )
    shards = open_shard_ranges(listing).select(F.col("__stream").alias("streamName"), "shardId")
    shards = shards.join(streams, "streamName", "left_semi")
    out = shards.join(per_shard, ["streamName", "shardId"], "left")
    rows = F.coalesce(F.col("rows"), F.lit(0)).cast("bigint")
    total = F.sum(rows).over(Window.partitionBy("streamName"))
    return out.select(
        "streamName",
        "shardId",
        rows.alias("rows"),
        F.coalesce(F.col("bytes"), F.lit(0)).cast("bigint").alias("bytes"),
        F.coalesce(F.col("distinct_keys"), F.lit(0)).cast("bigint").alias("distinct_keys"),
        F.try_divide(rows, total).alias("share"),
        "top_key",
    )


def open_shard_load(spark: SparkSession, folder: str) -> DataFrame:
    """How the writer's routed rows spread over each stream's open shards."""
    sink = tables.sink_rows(spark, folder)
    streams = sink.select("streamName").distinct()
    return shard_load(routed_rows(spark, folder), tables.listing(spark, folder), streams)
