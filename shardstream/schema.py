"""Fixed schemas of the record log and its side tables.

The source schema is fixed: five nullable columns in a fixed order. A user
record adds its shard, its index inside a packed frame and the explicit hash
key the producer may have set.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The five columns a stream source emits, in this order.
SOURCE_COLUMNS = ["data", "streamName", "partitionKey", "sequenceNumber", "approximateArrivalTimestamp"]

SOURCE_SCHEMA = T.StructType(
    [
        T.StructField("data", T.BinaryType(), True),
        T.StructField("streamName", T.StringType(), True),
        T.StructField("partitionKey", T.StringType(), True),
        T.StructField("sequenceNumber", T.StringType(), True),
        T.StructField("approximateArrivalTimestamp", T.TimestampType(), True),
    ]
)

# Physical records as stored: the source columns plus the shard they came from.
RECORDS_SCHEMA = T.StructType(SOURCE_SCHEMA.fields + [T.StructField("shardId", T.StringType(), True)])

# One row per user record after frames are expanded.
USER_COLUMNS = [
    "streamName",
    "shardId",
    "partitionKey",
    "sequenceNumber",
    "subSequenceNumber",
    "explicitHashKey",
    "approximateArrivalTimestamp",
    "data",
]

USER_SCHEMA = T.StructType(
    [
        T.StructField("streamName", T.StringType(), True),
        T.StructField("shardId", T.StringType(), True),
        T.StructField("partitionKey", T.StringType(), True),
        T.StructField("sequenceNumber", T.StringType(), True),
        T.StructField("subSequenceNumber", T.IntegerType(), True),
        T.StructField("explicitHashKey", T.StringType(), True),
        T.StructField("approximateArrivalTimestamp", T.TimestampType(), True),
        T.StructField("data", T.BinaryType(), True),
    ]
)

LISTING_COLUMNS = [
    "streamName",
    "shardId",
    "parentShardId",
    "adjacentParentShardId",
    "startingHashKey",
    "endingHashKey",
    "startingSequenceNumber",
    "endingSequenceNumber",
]

POSITION_COLUMNS = ["streamName", "shardId", "iteratorType", "iteratorPosition"]

# Writer input: the row id and micro-batch it belongs to, the target stream and the payload.
SINK_SCHEMA = T.StructType(
    [
        T.StructField("rowId", T.LongType(), True),
        T.StructField("batchId", T.LongType(), True),
        T.StructField("streamName", T.StringType(), True),
        T.StructField("partitionKey", T.StringType(), True),
        T.StructField("data", T.BinaryType(), True),
        T.StructField("explicitHashKey", T.StringType(), True),
    ]
)

# The six iterator types a position can name.
ITERATOR_TYPES = [
    "TRIM_HORIZON",
    "LATEST",
    "AT_TIMESTAMP",
    "AT_SEQUENCE_NUMBER",
    "AFTER_SEQUENCE_NUMBER",
    "SHARD_END",
]
