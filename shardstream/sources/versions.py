"""Tables kept as numbered versions, so that a rewrite never disturbs readers.

A table is a folder of versions ``v=<n>``. The newest one that was written in
full counts; what a stopped run left half-written is passed over. Nothing is
deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _versions(spark: SparkSession, table: str) -> dict[int, bool]:
    """Each version's number, and whether it was written in full."""
    path = spark._jvm.org.apache.hadoop.fs.Path(table)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return {}
    folders = [status.getPath() for status in fs.listStatus(path)]
    return {int(f.getName()[2:]): fs.exists(f.suffix("/_SUCCESS")) for f in folders if f.getName().startswith("v=") and f.getName()[2:].isdigit()}


def newest(spark: SparkSession, table: str) -> str | None:
    """The path of the newest complete version; None if there is none."""
    complete = [n for n, done in _versions(spark, table).items() if done]
    return f"{table}/v={max(complete)}" if complete else None


def write_next(rows: DataFrame, table: str) -> str:
    """Write ``rows`` as the table's whole new content, also if there are none; return the version's path."""
    path = f"{table}/v={max(_versions(rows.sparkSession, table), default=-1) + 1}"
    rows.write.parquet(path)
    return path
