"""Reading a streaming query's checkpoint folder as tables.

A checkpoint keeps, per micro-batch, an offset file ``offsets/<batchId>``
(a version line, a metadata line, then one line per source with that
source's offset, here the per-shard positions) and, for this log's sources,
per-shard commit files ``sources/0/shard-commit/<batchId>/<shardId>``.
These readers load them with Spark's text source, one row per file, so a
folder with many batches is read in parallel; the result has the layout of
the ``commit_files`` and ``offset_docs`` tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_commit_dir(spark: SparkSession, checkpoint: str) -> DataFrame:
    """(path, content, length, modifiedAt), one row per file under ``sources/*/shard-commit``."""
    root = checkpoint.rstrip("/")
    files = (
        spark.read.format("text")
        .option("wholetext", "true")
        .option("recursiveFileLookup", "true")
        .load(f"{root}/sources/*/shard-commit")
        .select(
            F.col("_metadata.file_path").alias("path"),
            F.col("value").alias("content"),
            F.col("_metadata.file_size").alias("length"),
            F.col("_metadata.file_modification_time").alias("modifiedAt"),
        )
    )
    # Paths are reported as URIs; keep the checkpoint's own spelling of the root.
    rest = F.substring_index(F.col("path"), "/sources/", -1)
    return files.withColumn("path", F.concat(F.lit(root + "/sources/"), rest))


def read_offset_dir(spark: SparkSession, checkpoint: str) -> DataFrame:
    """(checkpoint, batchId, doc, writtenAt), one row per ``offsets/<batchId>`` file.

    ``doc`` is the file's last line: the offset of the query's (single) source.
    """
    root = checkpoint.rstrip("/")
    files = spark.read.format("text").option("wholetext", "true").load(f"{root}/offsets")
    name = F.substring_index(F.col("_metadata.file_path"), "/", -1)
    lines = F.split(F.regexp_replace(F.col("value"), r"\n+$", ""), "\n")
    return files.filter(name.rlike(r"^[0-9]+$")).select(
        F.lit(root).alias("checkpoint"),
        name.cast("bigint").alias("batchId"),
        F.element_at(lines, -1).alias("doc"),
        F.col("_metadata.file_modification_time").alias("writtenAt"),
    )
