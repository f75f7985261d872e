"""Count tokens per document in flat token files that have no index.

A flat file is nothing but ids, each document closed by a separator id. Files
are read in blocks, in parallel. Each block finds its separators with one
vector comparison; a document that began in an earlier block is completed by a
prefix scan over one small row per block: the last separator before the block
tells how much of the document came before it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shardstream.session import ship_package

BLOCK_BYTES = 8 << 20

BLOCKS = "file string, block long, ends array<bigint>, size long"


def _read(path: str, offset: int, length: int) -> bytes:
    """A byte range of a file in any store that Arrow reaches."""
    from pyarrow import fs

    if path.startswith("file:"):
        path = "file:///" + path[5:].lstrip("/")
    store, name = fs.FileSystem.from_uri(path)
    with store.open_input_file(name) as f:
        return f.read_at(length, offset)


def count_tokens(
    spark: SparkSession, path: str, separator: int, id_type: str = "<u2", block_bytes: int = BLOCK_BYTES, read=_read
) -> DataFrame:
    """Documents of the flat token files at ``path``, in file order.

    Returns ``file``, ``document`` (from 0 in each file) and ``n_tokens`` (with
    the separator). Ids after a file's last separator form an unfinished
    document, which is returned too, with ``finished`` false. Empty files have
    no documents. ``read`` fetches a byte range, for stores with their own client.
    """
    ship_package(spark)
    width = np.dtype(id_type).itemsize
    step = block_bytes // width * width

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                start = row["block"] * step
                size = min(step, row["length"] - start) // width
                ids = np.frombuffer(read(row["file"], start, size * width), id_type)
                ends = np.flatnonzero(ids == separator) + 1 + row["block"] * (step // width)
                columns = [pa.array([row["file"]]), pa.array([row["block"]]), pa.array([ends]), pa.array([size])]
                yield pa.RecordBatch.from_arrays(columns, ["file", "block", "ends", "size"])

    files = spark.read.format("binaryFile").load(path).select(F.col("path").alias("file"), "length").where(f"length >= {width}")
    blocks = files.select("file", "length", F.explode(F.sequence(F.lit(0), F.floor((F.col("length") - 1) / step))).alias("block"))
    found = blocks.repartition("file", "block").mapInArrow(run, BLOCKS).checkpoint()
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    rows = found.select("file", "block", F.size("ends").alias("n"), F.try_element_at("ends", F.lit(-1)).alias("last"))
    carried = rows.select(
        "file", "block",
        F.coalesce(F.max("last").over(before), F.lit(0)).alias("from"),
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"),
    )
    documents = (
        found.join(carried, ["file", "block"])
        .select("file", "from", "earlier", "ends", F.posexplode("ends").alias("i", "end"))
        .select(
            "file",
            (F.col("earlier") + F.col("i")).alias("document"),
            (F.col("end") - F.when(F.col("i") == 0, F.col("from")).otherwise(F.expr("ends[i - 1]"))).alias("n_tokens"),
            F.lit(True).alias("finished"),
        )
    )
    totals = found.groupBy("file").agg(
        F.sum("size").alias("size"), F.sum(F.size("ends")).alias("document"), F.coalesce(F.max(F.try_element_at("ends", F.lit(-1))), F.lit(0)).alias("last")
    )
    rest = totals.where("size > last").select("file", "document", (F.col("size") - F.col("last")).alias("n_tokens"), F.lit(False).alias("finished"))
    return documents.unionByName(rest)
