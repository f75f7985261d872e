"""Remove passages that repeat an earlier document, by looking up every window of 13 words.

A word is repeated if it lies in 13 consecutive words that also stand in a
document with a smaller id. Windows are split into blocks by hash, so every
window of a document meets the one block that could hold it, and no pair of
documents is ever formed. Matched windows that begin at neighbouring words are
merged into one factor. These windows may come from different documents, so a
factor as a whole need not stand in any of them; each of its windows does.

Windows travel packed: a batch of texts sends each distinct window once, to its
block, so a passage in a third of all documents arrives once per batch. Blocks
are sorted by Spark, which spills to disk, and read once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardstream.llm import words
from shardstream.session import ship_package

WINDOW = 13
# Bytes of text whose windows are packed together; the more, the fewer rows.
PACK_BYTES = 4 << 20

# Stands for a null doc_id: the smallest, so the first to hold any passage.
NO_ID = -(2**63)
_SECOND = np.uint64(0xA0761D6478BD642F)

_PACKED = "target int, known boolean, hashes binary, places binary, first binary, doc_id array<bigint>, row array<bigint>"
_TYPES = [pa.int32(), pa.bool_(), pa.binary(), pa.binary(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int64())]


def _pack(target: int, place: np.ndarray, doc_id: np.ndarray, row: np.ndarray, hashes: np.ndarray | None = None) -> tuple:
    """Windows, sorted by document and place, as one row: each document once, and the gaps between places.

    Gaps are stored as byte planes. All but the first plane are nearly zero, so the shuffle's compression removes them.
    """
    new = np.ones(len(place), dtype=bool)
    new[1:] = (doc_id[1:] != doc_id[:-1]) | (row[1:] != row[:-1])
    first = np.flatnonzero(new)
    gaps = np.diff(place, prepend=0)
    gaps[first] = place[first]
    planes = np.ascontiguousarray(gaps.astype("<u4").view(np.uint8).reshape(-1, 4).T)
    packed = b"" if hashes is None else hashes.tobytes()
    return target, hashes is None, packed, planes.tobytes(), first.astype("<u4").tobytes(), doc_id[first], row[first]


def _packed(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[] for _ in _TYPES]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _TYPES, strict=True)], [c.split()[0] for c in _PACKED.split(", ")])


def _unpack(r: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The places, document ids and row hashes of a packed row."""
    planes = np.frombuffer(r["places"], np.uint8).reshape(4, -1)
    gaps = np.ascontiguousarray(planes.T).view("<u4").ravel().astype(np.int64)
    first = np.frombuffer(r["first"], "<u4").astype(np.int64)
    sizes = np.diff(np.append(first, len(gaps)))
    total = np.cumsum(gaps)
    place = total - np.repeat(total[first] - gaps[first], sizes)
    return place, np.repeat(np.array(r["doc_id"], np.int64), sizes), np.repeat(np.array(r["row"], np.int64), sizes)


def _windows(window: int, blocks: int):
    """Send each distinct window of a batch to its block; repeats within the batch are known at once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch, "text", PACK_BYTES):
                found = words.split(part.column("text"))
                hashes = words.hashes(found)
                key = words.windows(hashes, window)
                at = np.flatnonzero(words.window_starts(found, window)[: len(key)])
                if not len(at):
                    continue
                key, text = key[at], np.searchsorted(found.first, at, side="right") - 1
                # A block is chosen by a second hash, so two windows meet only if both hashes agree.
                block = words.windows(words.mix(hashes ^ _SECOND), window)[at] % np.uint64(blocks)
                ids, rows = (part.column(c).to_numpy(zero_copy_only=False) for c in ("doc_id", "row"))
                place = at - found.first[text]
                order = np.lexsort((place, rows[text], ids[text], key))
                same = key[order][1:] == key[order][:-1]
                head = np.concatenate([[True], ~same])
                holder = ids[text[order[head]]][np.cumsum(head) - 1]
                later = np.zeros(len(at), bool)
                later[order] = ids[text[order]] > holder
                leads = np.zeros(len(at), bool)
                # Windows of the smallest document go on; other places of it are settled with the first.
                leads[order] = ids[text[order]] == holder
                out = []
                own_id, own_row = ids[text], rows[text]
                by_document = np.lexsort((place, own_row, own_id))
                if later.any():
                    own = by_document[later[by_document]]
                    out.append(_pack(int(key[0] % np.uint64(blocks)), place[own], own_id[own], own_row[own]))
                leading = by_document[leads[by_document]]
                by_block = leading[np.argsort(block[leading], kind="stable")]
                bounds = np.searchsorted(block[by_block], np.arange(blocks + 1, dtype=np.uint64))
                for b in np.flatnonzero(np.diff(bounds)).tolist():
                    own = by_block[bounds[b] : bounds[b + 1]]
                    out.append(_pack(b, place[own], own_id[own], own_row[own], key[own]))
                yield _packed(out)

    return run


def _single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per window, for Spark to sort. Known repeats have no hash."""
    for batch in batches:
        for r in batch.to_pylist():
            place, doc_id, row = _unpack(r)
            keys = pa.nulls(len(place), pa.int64()) if r["known"] else pa.array(np.frombuffer(r["hashes"], np.int64))
            yield pa.RecordBatch.from_arrays([keys, pa.array(doc_id), pa.array(row), pa.array(place.astype(np.int32))], ["key", "doc_id", "row", "place"])


def _matches(targets: int):
    """Read a sorted block once: a window is matched unless its document is the first to hold it.

    Matches go on packed, by the partition that gathers their document.
    """

    def flush(waiting: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        doc_id, row, place = (np.concatenate(c) for c in zip(*waiting, strict=True))
        target = words.mix(doc_id.view(np.uint64)) % np.uint64(targets)
        order = np.lexsort((place, row, doc_id, target))
        doc_id, row, place, target = doc_id[order], row[order], place[order].astype(np.int64), target[order]
        bounds = np.searchsorted(target, np.arange(targets + 1, dtype=np.uint64))
        spans = [(t, slice(bounds[t], bounds[t + 1])) for t in np.flatnonzero(np.diff(bounds)).tolist()]
        return _packed([_pack(t, place[own], doc_id[own], row[own]) for t, own in spans])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, holder, waiting, n_waiting = None, 0, [], 0
        for batch in batches:
            if not batch.num_rows:
                continue
            known = batch.column("key").is_null().to_numpy(zero_copy_only=False)
            key = batch.column("key").fill_null(0).to_numpy(zero_copy_only=False)
            doc_id, row, place = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("doc_id", "row", "place"))
            new = np.ones(len(key), dtype=bool)
            new[1:] = (key[1:] != key[:-1]) | (known[1:] != known[:-1])
            new[0] = last != (key[0], known[0])
            holders = np.concatenate([[holder], doc_id[new]])
            matched = known | (doc_id > holders[np.cumsum(new)])
            last, holder = (key[-1], known[-1]), holders[-1]
            waiting.append((doc_id[matched], row[matched], place[matched]))
            n_waiting += len(waiting[-1][0])
            if n_waiting > 1_000_000:
                yield flush(waiting)
                waiting, n_waiting = [], 0
        if n_waiting:
            yield flush(waiting)

    return run


def _documents(window: int):
    """Gather a partition's matches and merge each document's into factors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [_unpack(r) for batch in batches for r in batch.to_pylist()]
        if not parts:
            return
        place, doc_id, row = (np.concatenate(c) for c in zip(*parts, strict=True))
        order = np.lexsort((place, row, doc_id))
        place, doc_id, row = place[order], doc_id[order], row[order]
        new = np.ones(len(place), dtype=bool)
        new[1:] = (doc_id[1:] != doc_id[:-1]) | (row[1:] != row[:-1])
        first = np.flatnonzero(new)
        for i in range(0, len(first), 10_000):
            bounds = np.append(first, len(place))[i : i + 10_001].tolist()
            found = [np.array(factors(place[a:b], window)).ravel() for a, b in zip(bounds, bounds[1:], strict=False)]
            own = first[i : i + 10_000]
            yield pa.RecordBatch.from_arrays([pa.array(doc_id[own]), pa.array(row[own]), pa.array(found, pa.list_(pa.int64()))], ["doc_id", "row", "factors"])

    return run


def factors(places: np.ndarray, window: int = WINDOW) -> list[tuple[int, int]]:
    """Runs of matched windows, from their first words: (first word, end), each at least ``window`` long."""
    places = np.unique(places)
    if not len(places):
        return []
    breaks = np.flatnonzero(np.diff(places) > 1)
    starts = places[np.concatenate([[0], breaks + 1])]
    ends = places[np.append(breaks, len(places) - 1)] + window
    return list(zip(starts.tolist(), ends.tolist(), strict=True))


def _removal():
    """The words that stay, joined by one space, and how many there were and went."""

    def cut(text: bytes, spans: list[int] | None) -> tuple[int, int, str]:
        kept = text.split()  # at ASCII white space, as in words.SPACED
        n = rest = len(kept)
        for start, end in zip(reversed(spans[::2]), reversed(spans[1::2]), strict=True) if spans else ():
            del kept[start : min(end, rest)]  # factors may overlap
            rest = start
        return n, n - len(kept), b" ".join(kept).decode()

    def run(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = pa.RecordBatch.from_arrays([texts, spans], ["text", "factors"])
        out = []
        for part in words.slices(rows, "text"):
            found = [cut(t, p) for t, p in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True)]
            out.append(pa.StructArray.from_arrays([pa.array([f[k] for f in found]) for k in range(3)], ["n_words", "n_removed", "kept"]))
        return pa.concat_arrays(out)

    return F.arrow_udf(run, "n_words long, n_removed long, kept string")


def repeated_factors(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document of ``docs`` (``doc_id``, ``text``), the factors that earlier documents hold.

    Returns ``doc_id``, ``row`` (a hash of the text, which tells apart rows that
    share an id) and ``factors``: first word, end, first word, end and so on.
    """
    spark = docs.sparkSession
    ship_package(spark)
    blocks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), F.xxhash64("text").alias("row"), "text")
    indexed = rows.mapInArrow(_windows(window, blocks), _PACKED).repartitionById(blocks, F.col("target"))
    single = indexed.mapInArrow(_single, "key long, doc_id long, row long, place int").sortWithinPartitions("key", "doc_id")
    matches = single.mapInArrow(_matches(blocks), _PACKED).repartitionById(blocks, F.col("target"))
    return matches.mapInArrow(_documents(window), "doc_id long, row long, factors array<bigint>")


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` with ``kept``, ``n_words`` and ``n_removed``, replacing columns of these names.

    A word goes if it lies in ``window`` consecutive words that also stand in a
    document with a smaller ``doc_id``, judged on the texts as given. ``kept``
    joins the other words by one space. Null and empty texts have no words. A
    null ``doc_id`` is the smallest. Rows with equal ids never remove each
    other's words.
    """
    found = repeated_factors(docs, window).select(F.col("doc_id").alias("__doc"), F.col("row").alias("__row"), F.col("factors").alias("__factors"))
    same = (F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)) == F.col("__doc")) & (F.xxhash64("text") == F.col("__row"))
    text = F.coalesce("text", F.lit("")).cast("binary")
    out = docs.join(found, same, "left").withColumn("__out", _removal()(text, "__factors"))
    return out.withColumns({c: F.col(f"__out.{c}") for c in ("n_words", "n_removed", "kept")}).drop("__doc", "__row", "__factors", "__out")


def unrepeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without passages of earlier ones: word counts and a digest of the rest."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return remove_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
