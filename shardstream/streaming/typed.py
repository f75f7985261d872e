"""Turn a stream's records into typed tables, each record once.

Every micro-batch leaves out the records that earlier ones have read, which a
small table of record keys by arrival date tells: no record is too late to
count, and none counts twice. A micro-batch that runs again after a stop
replaces what it wrote before.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardstream.functions.order import utc_date
from shardstream.operators.unpack import PHYSICAL_KEY, unpack
from shardstream.streaming.ingest import WRITTEN_BY, not_held, replace_own
from shardstream.streaming.source import _hadoop_fs

_READ = f"streamName string, shardId string, sequenceNumber string, arrival_date date, {WRITTEN_BY} string"


def stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The columns in ``schema`` of a table that a stream writes; without rows if nothing was written yet."""
    place, fs = _hadoop_fs(spark, path)
    empty = spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*empty.columns) if fs.exists(place) else empty


def write_typed(
    records: DataFrame,
    parse: Callable[[DataFrame], DataFrame],
    tables: dict[str, Callable[[DataFrame], DataFrame]],
    base: str,
    checkpoint: str,
):
    """A streaming writer of typed tables, one folder below ``base`` for each.

    ``parse`` adds columns to the user records that ``records``, a stream of
    physical ones, unpack to. Each of ``tables`` then makes the rows of one table
    from them. The caller picks the trigger and starts the writer.
    """
    writer = f"{zlib.crc32(checkpoint.encode()):010d}"

    def run(batch: DataFrame, batch_id: int) -> None:
        own = F.lit(f"{writer}-{batch_id}")
        seen = f"{base}/records_read"
        new = not_held(batch, stored(batch.sparkSession, seen, _READ), own)
        rows = parse(unpack(new)).persist()
        try:
            for name, make in tables.items():
                replace_own(make(rows).withColumn(WRITTEN_BY, own), f"{base}/{name}", WRITTEN_BY)
            keys = rows.select(*PHYSICAL_KEY, utc_date("approximateArrivalTimestamp").alias("arrival_date")).distinct()
            replace_own(keys.withColumn(WRITTEN_BY, own), seen, "arrival_date", WRITTEN_BY)
        finally:
            rows.unpersist()

    return records.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
