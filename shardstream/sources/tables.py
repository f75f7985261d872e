"""Reading the log's tables from a folder of Parquet files.

Each table is ``<folder>/<name>.parquet``. Batch reads go through
``spark.read.parquet``, so filters on stream, shard and time reach the scan
and only the selected columns are read. Stream reads watch the folder with a
fixed schema and a file-name filter for the one table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shardstream.schema import RECORDS_SCHEMA, SINK_SCHEMA

RECORDS = "stream_records"
LISTING = "shard_listing"
POSITIONS = "shard_positions"
OFFSET_DOCS = "offset_docs"
COMMIT_FILES = "commit_files"
SINK_ROWS = "sink_rows"
SINK_DELIVERIES = "sink_deliveries"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def records(spark: SparkSession, folder: str) -> DataFrame:
    """Physical records: data, streamName, partitionKey, sequenceNumber, approximateArrivalTimestamp, shardId."""
    return read_table(spark, folder, RECORDS)


def listing(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, LISTING)


def positions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, POSITIONS)


def offset_docs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, OFFSET_DOCS)


def commit_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, COMMIT_FILES)


def sink_rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, SINK_ROWS)


def stream_table(
    spark: SparkSession, folder: str, name: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read one table of ``folder`` as a stream of its files, with a fixed schema.

    The table is one file or a folder of part files. Files added later become new
    micro-batches: part files in the table's folder, or files beside a
    single-file table whose names begin with the table's.
    """
    path = table_path(folder, name)
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not store.exists(place):
        raise FileNotFoundError(f"no table {name} in {folder}")
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if store.getFileStatus(place).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}*.parquet").parquet(folder)


def stream_records(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return stream_table(spark, folder, RECORDS, RECORDS_SCHEMA, max_files_per_trigger)


def stream_sink_rows(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return stream_table(spark, folder, SINK_ROWS, SINK_SCHEMA, max_files_per_trigger)


def stream_sink_deliveries(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    schema = T.StructType([*SINK_SCHEMA.fields, T.StructField("delivery", T.LongType())])
    return stream_table(spark, folder, SINK_DELIVERIES, schema, max_files_per_trigger)
