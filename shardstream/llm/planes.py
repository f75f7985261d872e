"""Token ids on disk as bit or byte planes, in chunks with an index.

A chunk holds a fixed number of ids. Its ids are transposed: plane k holds bit
(or byte) k of every id. High planes are nearly constant, so each compresses
far better alone than mixed with the noisy low ones. Chunks are rows of a
Parquet table, so any store that Spark reaches will do, a failed task leaves
nothing behind, and a reader can fetch single chunks by the index.

Layout of a token folder:

* ``chunks``: ``part, chunk, first, n_ids, planes, docs``; ``first`` counts
  the ids before the chunk in its part, ``docs`` lists the documents with ids
  in the chunk (id, first token in the part, tokens).
* ``index``: a row per chunk with its first id's place in the whole corpus.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shardstream.llm import words
from shardstream.llm.tokens import encoder, tokenizer_file
from shardstream.operators.joins import bounded
from shardstream.session import run_dir, ship_package

CHUNK_IDS = 1 << 16
LEVEL = 3
END_ID = 1

_DOCS = "array<struct<doc_id: bigint, start: bigint, n_tokens: bigint>>"
CHUNKS = f"part int, chunk int, first long, n_ids int, planes array<binary>, docs {_DOCS}"
PIECES = "doc_id long, part int, start long, n_tokens long, at long, crc long, ids binary"


def to_planes(ids: np.ndarray, unit: str = "byte") -> list[bytes]:
    """Transpose ids into as many planes as the largest needs, lowest first."""
    if unit == "byte":
        table = ids.astype("<u4").view(np.uint8).reshape(-1, 4)
        count = max(1, (int(ids.max(initial=0)).bit_length() + 7) // 8)
        return [np.ascontiguousarray(table[:, k]).tobytes() for k in range(count)]
    count = max(1, int(ids.max(initial=0)).bit_length())
    return [np.packbits((ids >> np.uint32(k)).astype(np.uint8) & 1).tobytes() for k in range(count)]


def from_planes(planes: list[bytes], n: int, unit: str = "byte") -> np.ndarray:
    """The inverse of :func:`to_planes`."""
    ids = np.zeros(n, np.uint32)
    for k, plane in enumerate(planes):
        raw = np.frombuffer(plane, np.uint8)
        if unit == "byte":
            ids |= raw.astype(np.uint32) << np.uint32(8 * k)
        else:
            ids |= np.unpackbits(raw, count=n).astype(np.uint32) << np.uint32(k)
    return ids


class _ChunkWriter:
    """Cuts one task's ids into chunks."""

    def __init__(self, part: int, size: int, unit: str) -> None:
        import zstandard

        self.compress = zstandard.ZstdCompressor(level=LEVEL).compress
        self.part, self.size, self.unit = part, size, unit
        self.waiting: list[np.ndarray] = []
        self.docs: list[dict] = []
        self.n_waiting = self.first = self.chunk = 0

    def add(self, ids: np.ndarray, doc_ids: list[int | None], offsets: np.ndarray) -> None:
        base = self.first + self.n_waiting
        bounds = offsets.tolist()
        self.docs += [
            {"doc_id": d, "start": base + a, "n_tokens": b - a} for d, a, b in zip(doc_ids, bounds, bounds[1:], strict=False)
        ]
        self.waiting.append(ids)
        self.n_waiting += len(ids)

    def chunks(self, last: bool) -> Iterator[pa.RecordBatch]:
        ids = np.concatenate(self.waiting) if self.waiting else np.zeros(0, np.uint32)
        rows, at, doc = [], 0, 0
        while len(ids) - at >= self.size or last and at < len(ids):
            block = ids[at : at + self.size]
            stop = self.first + len(block)
            end = doc
            while end < len(self.docs) and self.docs[end]["start"] < stop:
                end += 1
            planes = [self.compress(p) for p in to_planes(block, self.unit)]
            rows.append((self.part, self.chunk, self.first, len(block), planes, self.docs[doc:end]))
            tail = self.docs[end - 1]
            doc = end - 1 if tail["start"] + tail["n_tokens"] > stop else end
            at, self.first, self.chunk = at + len(block), stop, self.chunk + 1
        self.waiting, self.n_waiting, self.docs = [ids[at:]], len(ids) - at, self.docs[doc:]
        if rows:
            yield _batch(rows, _CHUNK_TYPES)


_CHUNK_TYPES = pa.schema(
    [("part", pa.int32()), ("chunk", pa.int32()), ("first", pa.int64()), ("n_ids", pa.int32()), ("planes", pa.list_(pa.binary()))]
    + [("docs", pa.list_(pa.struct([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64())])))]
)
_PIECE_TYPES = pa.schema(
    [("doc_id", pa.int64()), ("part", pa.int32()), ("start", pa.int64()), ("n_tokens", pa.int64())]
    + [("at", pa.int64()), ("crc", pa.int64()), ("ids", pa.binary())]
)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[] for _ in schema]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def write_tokens(
    docs: DataFrame, tokenizer: str, path: str, end_id: int = END_ID, chunk_ids: int = CHUNK_IDS, unit: str = "byte"
) -> None:
    """Encode ``docs`` (``doc_id``, ``text``) and write their ids to the new folder ``path``.

    Ids stand in ascending ``doc_id`` order, null ids first and equal ids in a
    fixed order of their texts; a null or empty text is its ``end_id`` alone.
    """
    spark = docs.sparkSession
    ship_package(spark)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        writer = _ChunkWriter(TaskContext.get().partitionId(), chunk_ids, unit)
        for batch in batches:
            for part in words.slices(batch, "text"):
                ids, offsets = encoder(tokenizer).encode(part.column("text"), end_id)
                writer.add(ids, part.column("doc_id").to_pylist(), offsets)
                yield from writer.chunks(last=False)
        yield from writer.chunks(last=True)

    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    ordered.mapInArrow(run, CHUNKS).write.parquet(f"{path}/chunks")
    chunks = spark.read.parquet(f"{path}/chunks")
    index = chunks.join(_part_starts(chunks), "part").select(
        "part", "chunk", (F.col("part_start") + F.col("first")).alias("start"), "n_ids"
    )
    index.write.parquet(f"{path}/index")


def _part_starts(chunks: DataFrame) -> DataFrame:
    """The ids before each part: a running sum over one row per part."""
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = chunks.groupBy("part").agg(F.sum("n_ids").alias("n"))
    return bounded(parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("part_start")))


def read_documents(spark: SparkSession, path: str, unit: str = "byte") -> DataFrame:
    """Read a token folder back: ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` per document.

    A document inside one chunk is summed where it is read. Only the pieces of
    documents that cross chunks are brought together.
    """
    ship_package(spark)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        expand = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                first, n = row["first"], row["n_ids"]
                data = from_planes([expand(p) for p in row["planes"]], n, unit).astype("<u4")
                out = []
                for d in row["docs"]:
                    a, b = d["start"], d["start"] + d["n_tokens"]
                    piece = data[max(a - first, 0) : b - first].tobytes()
                    whole = a >= first and b <= first + n
                    crc, ids = (zlib.crc32(piece), None) if whole else (None, piece)
                    out.append((d["doc_id"], row["part"], a, d["n_tokens"], max(a, first), crc, ids))
                yield _batch(out, _PIECE_TYPES)

    chunks = spark.read.parquet(f"{path}/chunks")
    pieces = chunks.select("part", "first", "n_ids", "planes", "docs").mapInArrow(run, PIECES)
    joined = F.expr("crc32(listagg(ids) WITHIN GROUP (ORDER BY at))")
    docs = pieces.groupBy("doc_id", "part", "start", "n_tokens").agg(F.coalesce(F.max("crc"), joined).alias("ids_crc32"))
    return docs.join(_part_starts(chunks), "part").select(
        "doc_id", (F.col("part_start") + F.col("start")).alias("start"), "n_tokens", "ids_crc32"
    )


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token planes, read them back and give each document's place and checksum."""
    path = run_dir(spark, "token_planes")
    write_tokens(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer_file("word_bpe_49k.json"), path)
    return read_documents(spark, path)
