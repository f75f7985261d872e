"""Data-quality jobs over the record log: replays, rule checks, ordering and encodings.

Every job works on distinct physical records where the question is about
records rather than deliveries. De-duplication shuffles on the full record
key (stream, shard, sequence number), which spreads a hot shard or key over
all tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardstream.functions import frames as fr
from shardstream.functions.hashkey import effective_key, hex_of_decimal, md5_key
from shardstream.functions.order import max_before, seq_gt, seq_lt, seq_sort
from shardstream.operators.offsets import parse_one_json
from shardstream.operators.joins import join_small
from shardstream.operators.positions import SHARD_KEY
from shardstream.operators.unpack import (
    PHYSICAL_KEY,
    USER_KEY,
    distinct_kinds,
    distinct_records,
    distinct_user_rows,
    unpack,
)
from shardstream.session import run_dir
from shardstream.sources import tables

RECORD_COLUMNS = ["data", "streamName", "partitionKey", "sequenceNumber", "approximateArrivalTimestamp", "shardId"]


# Expected result in SQL (DuckDB, tables registered as views): each physical record once.
DEDUPED_RECORDS_SQL = """
SELECT DISTINCT data, streamName, partitionKey, sequenceNumber, approximateArrivalTimestamp, shardId
FROM stream_records
"""

# Expected result in SQL: per shard, rows, distinct records, repeated rows and the most copies.
REPLAY_REPORT_SQL = """
WITH c AS (
  SELECT streamName, shardId, sequenceNumber, count(*) AS copies
  FROM stream_records GROUP BY streamName, shardId, sequenceNumber
)
SELECT streamName, shardId,
       CAST(sum(copies) AS BIGINT) AS physical_rows,
       CAST(count(*) AS BIGINT) AS distinct_records,
       CAST(sum(copies) - count(*) AS BIGINT) AS repeated_rows,
       CAST(max(copies) AS INTEGER) AS max_copies
FROM c GROUP BY streamName, shardId
"""

# Expected result in SQL: distinct records that break a log rule, with the first rule broken.
INVALID_RECORDS_SQL = """
WITH d AS (
  SELECT DISTINCT ON (streamName, shardId, sequenceNumber) * FROM stream_records
), j AS (
  SELECT d.*, l.startingSequenceNumber AS s0, l.endingSequenceNumber AS s1, l.streamName IS NOT NULL AS listed
  FROM d LEFT JOIN shard_listing l ON l.streamName = d.streamName AND l.shardId = d.shardId
), r AS (
  SELECT streamName, shardId, sequenceNumber, CASE
    WHEN NOT regexp_full_match(sequenceNumber, '[0-9]+')
         OR (length(sequenceNumber) > 1 AND sequenceNumber LIKE '0%') THEN 'bad_sequence'
    WHEN NOT listed THEN 'unlisted_shard'
    WHEN length(sequenceNumber) < length(s0)
         OR (length(sequenceNumber) = length(s0) AND sequenceNumber < s0) THEN 'before_shard_start'
    WHEN s1 IS NOT NULL AND (length(sequenceNumber) > length(s1)
         OR (length(sequenceNumber) = length(s1) AND sequenceNumber > s1)) THEN 'after_shard_end'
    WHEN partitionKey IS NULL THEN 'null_key'
    WHEN data IS NULL THEN 'null_data'
    WHEN approximateArrivalTimestamp IS NULL THEN 'null_arrival'
  END AS reason
  FROM j
)
SELECT * FROM r WHERE reason IS NOT NULL
"""


def dedupe_replayed_records(spark: SparkSession, folder: str) -> DataFrame:
    """Each physical record once; repeated deliveries removed."""
    return distinct_records(tables.records(spark, folder)).select(*RECORD_COLUMNS)


def replay_report(records: DataFrame) -> DataFrame:
    per_record = records.groupBy(*PHYSICAL_KEY).agg(F.count(F.lit(1)).alias("copies"))
    return per_record.groupBy(*SHARD_KEY).agg(
        F.sum("copies").cast("bigint").alias("physical_rows"),
        F.count(F.lit(1)).alias("distinct_records"),
        (F.sum("copies") - F.count(F.lit(1))).cast("bigint").alias("repeated_rows"),
        F.max("copies").cast("int").alias("max_copies"),
    )


def replay_duplicates_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per shard: rows, distinct records, repeated rows and the most copies of one record."""
    return replay_report(tables.records(spark, folder))


def invalid_records(records: DataFrame, listing: DataFrame) -> DataFrame:
    """Distinct records that break a log rule, with the first rule broken."""
    recs = records.select(
        *PHYSICAL_KEY,
        F.col("partitionKey").isNull().alias("__no_key"),
        F.col("data").isNull().alias("__no_data"),
        F.col("approximateArrivalTimestamp").isNull().alias("__no_arrival"),
    ).dropDuplicates(PHYSICAL_KEY)
    bounds = listing.select(
        *SHARD_KEY,
        F.col("startingSequenceNumber").alias("__start"),
        F.col("endingSequenceNumber").alias("__end"),
        F.lit(True).alias("__listed"),
    ).dropDuplicates(SHARD_KEY)
    j = join_small(recs, bounds, SHARD_KEY, "left")
    seq = F.col("sequenceNumber")
    bad_seq = ~seq.rlike(r"^[0-9]+\z") | ((F.length(seq) > 1) & seq.startswith("0"))
    reason = (
        F.when(bad_seq, F.lit("bad_sequence"))
        .when(F.col("__listed").isNull(), F.lit("unlisted_shard"))
        .when(seq_lt(seq, F.col("__start")), F.lit("before_shard_start"))
        .when(F.col("__end").isNotNull() & seq_gt(seq, F.col("__end")), F.lit("after_shard_end"))
        .when(F.col("__no_key"), F.lit("null_key"))
        .when(F.col("__no_data"), F.lit("null_data"))
        .when(F.col("__no_arrival"), F.lit("null_arrival"))
    )
    return j.select(*PHYSICAL_KEY, reason.alias("reason")).filter(F.col("reason").isNotNull())


def validate_records(spark: SparkSession, folder: str) -> DataFrame:
    """Write records that break a log rule to a quarantine table and return it."""
    out = run_dir(spark, "validate_records")
    invalid_records(tables.records(spark, folder), tables.listing(spark, folder)).write.parquet(out)
    return spark.read.parquet(out)


def late_arrivals(records: DataFrame) -> DataFrame:
    """Records whose arrival is earlier than some earlier record's in the same shard."""
    recs = records.select(*PHYSICAL_KEY, "approximateArrivalTimestamp").dropDuplicates(PHYSICAL_KEY)
    marked = max_before(recs, SHARD_KEY, seq_sort("sequenceNumber"), "approximateArrivalTimestamp", "__prev")
    arrival = F.col("approximateArrivalTimestamp")
    late = marked.filter(arrival.isNotNull() & (F.col("__prev") > arrival))
    lateness = F.floor((F.unix_micros(F.col("__prev")) - F.unix_micros(arrival)) / 1000).cast("bigint")
    return late.select(*PHYSICAL_KEY, "approximateArrivalTimestamp", lateness.alias("lateness_ms"))


# Expected result in SQL (DuckDB): records that arrived before an earlier record in their shard.
LATE_ARRIVALS_SQL = r"""
WITH d AS (
  SELECT DISTINCT streamName, shardId, sequenceNumber, approximateArrivalTimestamp AS a FROM stream_records
), w AS (
  SELECT *, max(a) OVER (PARTITION BY streamName, shardId ORDER BY length(sequenceNumber), sequenceNumber
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pm
  FROM d
)
SELECT streamName, shardId, sequenceNumber, a AS approximateArrivalTimestamp,
       CAST(floor((epoch_us(pm) - epoch_us(a)) / 1000) AS BIGINT) AS lateness_ms
FROM w WHERE a IS NOT NULL AND pm > a
"""


def out_of_order_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Records that arrived earlier than an earlier record of their shard, and by how much."""
    return late_arrivals(tables.records(spark, folder))


_JSON_OBJECT_TEXT = r"^[ \t\n\r]*\{[\s\S]*\}[ \t\n\r]*$"


def encoding_flags(user_rows: DataFrame) -> DataFrame:
    """Per user record: whether its payload is null, empty, valid UTF-8 and a JSON object."""
    d = F.col("data")
    text = d.cast("string")
    valid = F.is_valid_utf8(text)
    non_empty = d.isNotNull() & (F.octet_length(d) > 0)
    is_json = (
        non_empty
        & valid
        & text.rlike(_JSON_OBJECT_TEXT)
        & F.coalesce(F.schema_of_variant(parse_one_json(text)).startswith("OBJECT"), F.lit(False))
    )
    return user_rows.select(
        *USER_KEY,
        d.isNull().alias("is_null"),
        (d.isNotNull() & (F.octet_length(d) == 0)).alias("is_empty"),
        (non_empty & ~valid).alias("is_invalid"),
        (non_empty & valid).alias("is_valid"),
        is_json.alias("is_json"),
    )


def encoding_counts(flags: DataFrame) -> DataFrame:
    """Per stream: null, empty, invalid UTF-8, valid UTF-8 and JSON-object payloads."""
    return flags.groupBy("streamName").agg(
        F.count(F.lit(1)).alias("user_records"),
        F.count(F.when(F.col("is_null"), 1)).alias("null_payloads"),
        F.count(F.when(F.col("is_empty"), 1)).alias("empty_payloads"),
        F.count(F.when(F.col("is_invalid"), 1)).alias("invalid_utf8"),
        F.count(F.when(F.col("is_valid"), 1)).alias("valid_utf8"),
        F.count(F.when(F.col("is_json"), 1)).alias("json_objects"),
    )


def payload_encoding_check(spark: SparkSession, folder: str) -> DataFrame:
    """Payload encodings per stream; flags are computed before copies are dropped."""
    flags = encoding_flags(unpack(tables.records(spark, folder))).dropDuplicates(USER_KEY)
    return encoding_counts(flags)


def _bounds(listing: DataFrame) -> DataFrame:
    return listing.select(
        *SHARD_KEY,
        hex_of_decimal("startingHashKey").alias("__lo"),
        hex_of_decimal("endingHashKey").alias("__hi"),
    ).dropDuplicates(SHARD_KEY)


def hash_keys(user_rows: DataFrame, listing: DataFrame) -> DataFrame:
    """Each user record's routing key in hex and whether its shard's range holds it."""
    rows = user_rows.withColumn("hash_key", effective_key("partitionKey", "explicitHashKey"))
    j = join_small(rows, _bounds(listing), SHARD_KEY, "left")
    h = F.col("hash_key")
    in_range = F.when(h.isNotNull(), (h >= F.col("__lo")) & (h <= F.col("__hi")))
    return j.withColumn("in_shard_range", in_range).drop("__lo", "__hi")


def effective_hash_key(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct user record with its routing hash key and shard-range check."""
    rows = distinct_user_rows(tables.records(spark, folder), ["partitionKey", "explicitHashKey"])
    keyed = hash_keys(rows, tables.listing(spark, folder))
    return keyed.select(
        *PHYSICAL_KEY, "subSequenceNumber", "partitionKey", "explicitHashKey", "hash_key", "in_shard_range"
    )


def misrouting(records: DataFrame, listing: DataFrame) -> DataFrame:
    """Per shard: plain records and frame entries whose hash key is outside its range."""
    shards = records.select(*SHARD_KEY).distinct()
    d = F.col("data")
    plain = records.filter(d.isNotNull() & ~F.coalesce(fr.looks_packed(d), F.lit(False)))
    plain = plain.filter(F.col("partitionKey").isNotNull()).select(*PHYSICAL_KEY, "partitionKey")
    plain = plain.dropDuplicates(PHYSICAL_KEY).withColumn("__h", md5_key("partitionKey"))
    plain = join_small(plain, _bounds(listing), SHARD_KEY, "left")
    outside = (F.col("__h") < F.col("__lo")) | (F.col("__h") > F.col("__hi"))
    plain_out = plain.groupBy(*SHARD_KEY).agg(F.count(F.when(outside, 1)).alias("plain_outside"))
    kinds = distinct_kinds(records, listing).filter(F.col("kind") == "frame")
    frames_out = kinds.groupBy(*SHARD_KEY).agg(
        F.count(F.when(F.col("range_drop"), 1)).alias("frames_dropped"),
        F.coalesce(F.sum("entries_outside"), F.lit(0)).cast("bigint").alias("entries_outside"),
    )
    return (
        shards.join(plain_out, SHARD_KEY, "left")
        .join(frames_out, SHARD_KEY, "left")
        .select(
            *SHARD_KEY,
            F.coalesce(F.col("plain_outside"), F.lit(0)).cast("bigint").alias("plain_outside"),
            F.coalesce(F.col("frames_dropped"), F.lit(0)).cast("bigint").alias("frames_dropped"),
            F.coalesce(F.col("entries_outside"), F.lit(0)).cast("bigint").alias("entries_outside"),
        )
    )


def misrouted_records(spark: SparkSession, folder: str) -> DataFrame:
    """Per shard: plain records and frame entries whose hash key lies outside its range."""
    return misrouting(tables.records(spark, folder), tables.listing(spark, folder))
