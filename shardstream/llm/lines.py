"""Drop lines that many documents share, keeping them in one document.

Long lines are reduced to hashes, range-partitioned by hash and document, and
sorted by hash, document and position. A partition is then read once, in order:
the first document of a hash keeps its lines, and the others lose theirs as soon
as enough documents have shown the hash. A line found in a third of the corpus
spreads over many partitions; a row per partition tells the next ones how many
documents came before. Texts take no part: what comes back per document is a
compressed bitmap of the lines to keep.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shardstream.functions.order import materialize_slices
from shardstream.session import ship_package

MIN_LENGTH = 40
MIN_DOCUMENTS = 5

_SPACE = " \t\n\x0b\x0c\r"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Stands for a null doc_id while lines are sorted.
NO_ID = -(2**63)
_KEYS = ["h1", "h2", "doc_id", "row"]


def line_key(line: Column) -> Column:
    """A line without white space at its ends, A to Z in lower case."""
    return F.translate(F.btrim(line, F.lit(_SPACE)), _UPPER, _LOWER)


def _hashed_lines(docs: DataFrame, min_length: int) -> DataFrame:
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id")
    lines = docs.select(doc_id, F.xxhash64("text").alias("row"), F.posexplode(F.split("text", "\n", -1)).alias("at", "line"))
    lines = lines.where(F.length("line") >= min_length).select("doc_id", "row", "at", line_key(F.col("line")).alias("key"))
    return lines.where(F.length("key") >= min_length).select(
        F.xxhash64("key").alias("h1"), F.xxhash64(F.lit("second"), "key").alias("h2"), "doc_id", "row", "at"
    )


@dataclass
class _Edge:
    """How a partition begins and ends: its first and last hash, and their numbers of documents."""

    first: tuple[int, int]
    n_first: int
    last: tuple[int, int]
    n_last: int
    one: bool  # the whole partition is one hash


def _changes(*columns: np.ndarray) -> np.ndarray:
    """True where any column differs from the row before; True in the first row."""
    out = np.ones(len(columns[0]), dtype=bool)
    if len(out):
        out[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return out


def _columns(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
    return {c: batch.column(c).to_numpy(zero_copy_only=False) for c in (*_KEYS, "at")}


def _edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row about a partition's ends."""
    from pyspark import TaskContext

    first = last = None
    n_first = n_last = 0
    previous = None
    for batch in batches:
        if not batch.num_rows:
            continue
        c = _columns(batch)
        new_doc = _changes(*(c[k] for k in _KEYS))
        new_doc[0] = previous != tuple(int(c[k][0]) for k in _KEYS)
        head, tail = ((int(c["h1"][i]), int(c["h2"][i])) for i in (0, -1))
        first = first or head
        if first == tail or first == head:
            n_first += int(new_doc[(c["h1"] == first[0]) & (c["h2"] == first[1])].sum())
        own = int(new_doc[(c["h1"] == tail[0]) & (c["h2"] == tail[1])].sum())
        n_last = n_last + own if last == tail else own
        last, previous = tail, tuple(int(c[k][-1]) for k in _KEYS)
    if first:
        row = [TaskContext.get().partitionId(), *first, n_first, *last, n_last]
        yield pa.RecordBatch.from_arrays([pa.array([v], pa.int64()) for v in row], ["part", "f1", "f2", "n_first", "l1", "l2", "n_last"])


def _surroundings(rows: list) -> dict[int, tuple[int, int]]:
    """Per partition: documents before it with its first hash, and after it with its last."""
    rows = sorted(rows, key=lambda r: r.part)
    edges = [_Edge((r.f1, r.f2), r.n_first, (r.l1, r.l2), r.n_last, (r.f1, r.f2) == (r.l1, r.l2)) for r in rows]
    before, after = [0] * len(edges), [0] * len(edges)
    for i in range(1, len(edges)):
        p = edges[i - 1]
        if p.last == edges[i].first:
            before[i] = p.n_last + (before[i - 1] if p.one else 0)
    for i in reversed(range(len(edges) - 1)):
        p = edges[i + 1]
        if p.first == edges[i].last:
            after[i] = p.n_first + (after[i + 1] if p.one else 0)
    return {r.part: (b, a) for r, b, a in zip(rows, before, after, strict=True)}


def _dropped(surroundings: dict[int, tuple[int, int]], min_documents: int):
    """Read a sorted partition and yield the lines to drop."""

    def rows(c: dict[str, np.ndarray], drop: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c[k][drop]) for k in ("doc_id", "row", "at")], ["doc_id", "row", "at"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        before, after = surroundings.get(TaskContext.get().partitionId(), (0, 0))
        # Documents seen of the hash that the next rows may continue. Rows wait only until it is decided.
        seen, waiting, previous = before, None, None
        for batch in batches:
            if not batch.num_rows:
                continue
            c = _columns(batch)
            if previous and previous[:2] != (int(c["h1"][0]), int(c["h2"][0])) and waiting is None:
                seen = 0
            if waiting:
                c = {k: np.concatenate([waiting[k], c[k]]) for k in c}
            new_hash, new_doc = _changes(c["h1"], c["h2"]), _changes(*(c[k] for k in _KEYS))
            if waiting is None and previous == tuple(int(c[k][0]) for k in _KEYS):
                new_doc[0] = False
            run_of = np.cumsum(new_hash) - 1
            starts = np.flatnonzero(new_hash)
            nth = np.cumsum(new_doc)
            nth = nth - (nth[starts] - new_doc[starts])[run_of]  # 1 for a hash's first document here
            nth[run_of == 0] += seen
            total = nth[np.append(starts[1:], len(nth)) - 1]
            open_run = run_of == run_of[-1]
            decided = total[-1] >= min_documents
            drop = (nth > 1) & (total[run_of] >= min_documents) & (decided | ~open_run)
            yield rows(c, drop)
            previous = tuple(int(c[k][-1]) for k in _KEYS)
            if decided:
                waiting, seen = None, int(total[-1])
            else:
                waiting, seen = {k: v[open_run] for k, v in c.items()}, seen if run_of[-1] == 0 else 0
        if waiting:
            new_doc = _changes(*(waiting[k] for k in _KEYS))
            nth = np.cumsum(new_doc) + seen
            yield rows(waiting, (nth > 1) & (nth[-1] + after >= min_documents))

    return run


def pack_bitmap(dropped: np.ndarray) -> bytes:
    """A compressed bit per line, 1 to keep it, up to the last dropped line."""
    keep = np.ones(-(-(int(dropped.max()) + 1) // 8) * 8, dtype=bool)
    keep[dropped] = False
    return zlib.compress(np.packbits(keep).tobytes())


def unpack_bitmap(bitmap: bytes, lines: int) -> np.ndarray:
    """For each of a text's lines, whether to keep it."""
    keep = np.ones(lines, dtype=bool)
    bits = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8))[:lines]
    keep[: len(bits)] = bits
    return keep


def _bitmaps(dropped: pd.Series) -> pd.Series:
    return dropped.map(pack_bitmap)


def _kept_text(text: pd.Series, bitmap: pd.Series) -> pd.Series:
    def kept(t: str | None, b: bytes | None) -> str | None:
        if b is None:
            return None
        lines = t.split("\n")
        return "\n".join(line for line, keep in zip(lines, unpack_bitmap(b, len(lines)), strict=True) if keep)

    return pd.Series([kept(t, b) for t, b in zip(text, bitmap, strict=True)], dtype=object)


def shared_lines(docs: DataFrame, min_length: int = MIN_LENGTH, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Which lines of ``docs`` (``doc_id``, ``text``) to keep, for documents that lose any.

    Lines are equal when they are alike without white space at the ends and with
    A to Z in lower case. One of at least ``min_length`` code points found in at
    least ``min_documents`` documents stays only in the largest ``doc_id``.
    Returns ``doc_id``, ``row`` (a hash of the text, which tells apart rows that
    share a ``doc_id``), ``n_dropped`` and the bitmap ``keep``. Exact repeats of
    a row count as one document; a null ``doc_id`` is the least; null and empty
    texts have no long lines.
    """
    ship_package(docs.sparkSession)
    lines = materialize_slices(_hashed_lines(docs, min_length))  # range partitioning reads them twice
    order = [F.col("h1"), F.col("h2"), F.col("doc_id").desc(), F.col("row").desc()]
    ordered = materialize_slices(lines.repartitionByRange(*order).sortWithinPartitions(*order, "at"))
    edges = ordered.mapInArrow(_edges, "part long, f1 long, f2 long, n_first long, l1 long, l2 long, n_last long")
    surroundings = _surroundings(edges.collect())  # one row per partition
    dropped = ordered.mapInArrow(_dropped(surroundings, min_documents), "doc_id long, row long, at int")
    found = dropped.groupBy("doc_id", "row").agg(F.collect_set("at").alias("at"))
    keep = F.pandas_udf(_bitmaps, "binary")
    return found.select(F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "row", F.size("at").cast("long").alias("n_dropped"), keep("at").alias("keep"))


def drop_shared_lines(docs: DataFrame, min_length: int = MIN_LENGTH, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``docs`` without the lines that :func:`shared_lines` drops; other columns stay.

    Adds ``n_lines`` (before dropping) and ``n_dropped``, replacing columns of
    these names. A null text stays null and counts as one empty line.
    """
    found = shared_lines(docs, min_length, min_documents).select(
        F.col("doc_id").alias("__doc"), F.col("row").alias("__row"), F.col("n_dropped").alias("__n"), F.col("keep").alias("__keep")
    )
    out = docs.join(found, F.col("doc_id").eqNullSafe(F.col("__doc")) & (F.xxhash64("text") == F.col("__row")), "left")
    text = F.coalesce(F.col("text"), F.lit(""))
    kept = F.pandas_udf(_kept_text, "string")(F.when(F.col("__keep").isNotNull(), F.col("text")), "__keep")
    return out.withColumns(
        {
            "n_lines": (F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit(""))) + 1).cast("long"),
            "n_dropped": F.coalesce("__n", F.lit(0).cast("long")),
            "text": F.coalesce(kept, "text"),
        }
    ).drop("__doc", "__row", "__n", "__keep")


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without shared lines: how many went, and a digest of the rest."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    digest = F.sha2(F.coalesce(F.col("text"), F.lit("")).cast("binary"), 256)
    return drop_shared_lines(docs).select("doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256"))
