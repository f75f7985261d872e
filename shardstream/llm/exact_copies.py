"""Exact copies, looked up in a minimal perfect hash over the texts seen before.

Texts are reduced to digests of 32 bytes. The digests of earlier batches are
dealt into buckets by their first bytes, and each bucket is a row with a minimal
perfect hash: a cascade of bit arrays that gives every digest a slot of its
own, with no slot left over. A slot holds the whole digest, the place of the row
that stays, and the number of copies so far. A new batch is first grouped by
digest; then each digest looks into its slot. Comparing all 32 bytes tells
copies of earlier texts from new ones, which form groups of their own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shardstream.functions.order import materialize_slices
from shardstream.llm import words
from shardstream.session import ship_package

# Digests in one bucket of the index, about 60 bytes each.
BUCKET = 50_000
# Bits per digest and level; more make fewer levels.
ROOM = 2
# A group with more than 1/HOT of all documents is hot, so there are fewer than HOT of them.
HOT = 10_000
# Stands for a null doc_id.
NO_ID = -(2**63)

_SPACE = b" \t\n\x0b\x0c\r"
_PRINTS = "doc_id long, n_chars long, digest binary"
_GROUP = "digest binary, n_chars long, doc_id long, row long, n long"
_INDEX = "bucket long, levels array<binary>, slots binary"
# What a slot holds.
_SLOT = np.dtype([("digest", "V32"), ("n_chars", "<i8"), ("doc_id", "<i8"), ("row", "<i8"), ("n", "<i8")])


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in words.slices(batch, "text"):
            text = pc.fill_null(part.column("text"), "")
            digests = [hashlib.sha256(t.translate(None, _SPACE)).digest() for t in text.cast(pa.binary()).to_pylist()]
            columns = [part.column("doc_id"), pc.utf8_length(text).cast(pa.int64()), pa.array(digests, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_chars", "digest"])


def _places(digests: np.ndarray, level: int, size: int) -> np.ndarray:
    """Where digests fall in the bit array of a level."""
    key = np.ascontiguousarray(digests).view("<u8").reshape(-1, 4)
    return (words.mix(key[:, 1] + np.uint64(level) * key[:, 2]) % np.uint64(size)).astype(np.int64)


def build_hash(digests: np.ndarray) -> list[np.ndarray]:
    """A minimal perfect hash: per level, the places that exactly one of the digests left over falls on."""
    levels = []
    while len(digests):
        size = max(64, ROOM * len(digests))
        at = _places(digests, len(levels), size)
        alone = np.bincount(at, minlength=size) == 1
        levels.append(alone)
        digests = digests[~alone[at]]
    return levels


def slots_of(digests: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
    """Each digest's slot; one that was not in the hash gets some slot, or -1."""
    slot, left, before = np.full(len(digests), -1), np.arange(len(digests)), 0
    for level, bits in enumerate(levels):
        at = _places(digests[left], level, len(bits))
        found = bits[at]
        slot[left[found]] = before + np.cumsum(bits)[at[found]] - 1
        left, before = left[~found], before + int(bits.sum())
    return slot


def _records(table: pa.Table) -> np.ndarray:
    rows = np.zeros(table.num_rows, _SLOT)
    rows["digest"] = np.frombuffer(b"".join(table.column("digest").to_pylist()), "V32")
    for name in ("n_chars", "doc_id", "row", "n"):
        rows[name] = table.column(name).to_numpy()
    return rows


def _table(rows: np.ndarray) -> pa.Table:
    columns = {"digest": pa.array(rows["digest"].tolist(), pa.binary())}
    return pa.table(columns | {name: pa.array(rows[name]) for name in ("n_chars", "doc_id", "row", "n")})


def _build(table: pa.Table) -> pa.Table:
    rows = _records(table)
    levels = build_hash(rows["digest"])
    slots = np.zeros_like(rows)
    slots[slots_of(rows["digest"], levels)] = rows
    packed = [np.packbits(bits).tobytes() for bits in levels]
    sized = [len(bits).to_bytes(8, "little") + p for bits, p in zip(levels, packed, strict=True)]
    return pa.table({"bucket": table.column("bucket")[:1], "levels": pa.array([sized], pa.list_(pa.binary())), "slots": pa.array([slots.tobytes()], pa.binary())})


def _unpacked(level: bytes) -> np.ndarray:
    return np.unpackbits(np.frombuffer(level, np.uint8, offset=8), count=int.from_bytes(level[:8], "little")).astype(bool)


def _look_up(new: pa.Table, index: pa.Table) -> pa.Table:
    """The groups of a new batch that repeat an earlier text, as they stand in its slot."""
    rows = _records(new)
    if not index.num_rows or not len(rows):
        return _table(rows[:0])
    slots = np.frombuffer(index.column("slots")[0].as_py(), _SLOT)
    at = slots_of(rows["digest"], [_unpacked(level) for level in index.column("levels")[0].as_py()])
    known = at >= 0
    known[known] = slots["digest"][at[known]] == rows["digest"][known]
    return _table(slots[at[known]])


def _buckets(groups: DataFrame, buckets: int) -> DataFrame:
    return groups.withColumn("bucket", F.conv(F.hex(F.substring("digest", 1, 7)), 16, 10).cast("long") % buckets)


def _merged(rows: DataFrame, n: Column) -> DataFrame:
    """One row per text: the copy with the most characters, then the smallest id, and the number of copies."""
    best = F.max(F.struct("n_chars", (-1 - F.col("doc_id")).alias("doc_id"), (-F.col("row")).alias("row"))).alias("best")
    best_row = ["digest", "best.n_chars", (-1 - F.col("best.doc_id")).alias("doc_id"), (-F.col("best.row")).alias("row"), "n"]
    return rows.groupBy("digest").agg(best, n.alias("n")).select(*best_row)


def fingerprints(docs: DataFrame) -> DataFrame:
    """A digest of each text without its ASCII white space, its length, and a number for the row."""
    ship_package(docs.sparkSession)
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id")
    prints = docs.select(doc_id, F.col("text").cast("string").alias("text")).mapInArrow(_fingerprints, _PRINTS)
    return materialize_slices(prints.withColumn("row", F.monotonically_increasing_id()))


def build_index(groups: DataFrame, bucket: int = BUCKET) -> DataFrame:
    """The index of all texts seen: a row per bucket of about ``bucket`` digests."""
    buckets = max(1, -(-groups.count() // bucket))
    dealt = _buckets(groups, buckets).groupBy("bucket").applyInArrow(_build, _INDEX)
    return materialize_slices(dealt.withColumn("buckets", F.lit(buckets)))


def absorb(prints: DataFrame, index: DataFrame) -> DataFrame:
    """The groups of a new batch, joined with those of the index that it repeats.

    Each has its ``digest``, the row that stays (``n_chars``, ``doc_id``, ``row``)
    and its number of copies ``n``. Groups that the batch doesn't touch are left out.
    """
    new = materialize_slices(_merged(prints, F.count(F.lit(1))))
    first = index.select("buckets").first()
    if first is None:
        return new
    parts = max(1, -(-new.count() // (BUCKET * first.buckets)))  # a batch that outgrows the index meets each bucket in parts
    part = F.pmod(F.xxhash64("digest"), F.lit(parts)).alias("part")
    parted = index.select("*", F.explode(F.expr(f"sequence(0L, {parts - 1}L)")).alias("part"))
    sides = [_buckets(new, first.buckets).select("*", part).groupBy("bucket", "part"), parted.groupBy("bucket", "part")]
    repeated = sides[0].cogroup(sides[1]).applyInArrow(_look_up, _GROUP)
    return materialize_slices(_merged(new.unionByName(repeated), F.sum("n")))


def _assigned(prints: DataFrame, groups: DataFrame) -> DataFrame:
    """Give every document its group. The few hot groups are broadcast, so none of them fills a task."""
    hot = F.col("n") * HOT > prints.count()
    keep = groups.select("digest", F.col("doc_id").alias("keep_id"), F.col("row").alias("keep_row"), "n")
    large = F.broadcast(keep.where(hot))
    return prints.join(large, "digest").unionByName(prints.join(large, "digest", "left_anti").join(keep.where(~hot), "digest"))


def exact_copies(docs: DataFrame, batches: int = 2) -> DataFrame:
    """Group ``docs`` (``doc_id``, ``text``) that are equal without their ASCII white space.

    Documents come in ``batches`` by ``doc_id``: the index of the earlier ones
    is built first, and each batch is looked up in it. Of equal texts, the row with
    the most code points stays, then the smallest ``doc_id``. Returns every row:
    ``doc_id``, ``keep_id`` (of the row that stays), ``group_size``, ``kept`` and
    ``text_sha256``. Null and empty texts and white space alone are equal. A null
    ``doc_id`` is the least. Of repeated rows, one is kept.
    """
    prints = fingerprints(docs)
    ends = prints.where(F.col("doc_id") > NO_ID).agg(F.min("doc_id"), F.max("doc_id")).first()
    low, high = (ends[0] or 0), (ends[1] or 0)
    batch = F.greatest(F.lit(0), F.floor((F.col("doc_id") - F.lit(float(low))) / (high - low + 1) * batches))
    groups = materialize_slices(_merged(prints.where(batch == 0), F.count(F.lit(1))))
    for k in range(1, batches):
        touched = absorb(prints.where(batch == k), build_index(groups))
        groups = materialize_slices(groups.join(touched, "digest", "left_anti").unionByName(touched))
    return _assigned(prints, groups).select(
        F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"),
        F.nullif("keep_id", F.lit(NO_ID)).alias("keep_id"),
        F.col("n").alias("group_size"),
        (F.col("row") == F.col("keep_row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of exact copies and the one that stays."""
    return exact_copies(spark.read.parquet(f"{folder}/documents.parquet"))
