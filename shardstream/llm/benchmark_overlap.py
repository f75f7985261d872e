"""Find benchmark passages in documents by a prefix-filtered set join.

A benchmark item is cut into windows of 13 words; an item of fewer words is one
window. A document is hit where it holds a whole window. Words are ordered by
how rare they are in the corpus. Since all of a window's words must occur, its
rarest word alone is the prefix that has to match, so only the places of rare
words are looked at. The word's position in the window then fixes where the
window would start and end (both must lie in the document), and the words there
are compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shardstream.functions.order import materialize_slices
from shardstream.llm import words
from shardstream.operators.joins import join_small
from shardstream.session import ship_package

WINDOW = 13
# A document is contaminated when at least one word in 20 is hit.
WORDS_PER_HIT = 20
# Windows sent to every executor at once, 120 bytes each; more items are searched for in further blocks.
MAX_WINDOWS = 200_000

LETTERS_AND_DIGITS = words.byte_class([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20


class _Lookup:
    """Membership of 64-bit hashes in a small set; a bit table rejects most at once."""

    def __init__(self, keys: np.ndarray) -> None:
        self.keys = np.unique(keys)
        self.table = np.zeros(1 << 20, dtype=bool)
        self.table[self._slot(self.keys)] = True

    @staticmethod
    def _slot(hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(44)).astype(np.int64)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The positions of members, and each one's index in ``keys``."""
        at = np.flatnonzero(self.table[self._slot(hashes)])
        if not len(at) or not len(self.keys):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        key = np.minimum(np.searchsorted(self.keys, hashes[at]), len(self.keys) - 1)
        same = self.keys[key] == hashes[at]
        return at[same], key[same]


def _split(texts: pa.Array) -> tuple[words.Words, np.ndarray]:
    found = words.split(texts, LETTERS_AND_DIGITS, LOWER)
    return found, words.hashes(found)


def _item_windows(items: DataFrame, window: int) -> DataFrame:
    """Each item's windows as arrays of word hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, hashes = _split(batch.column("text"))
            ids, out = batch.column("item_id").to_pylist(), []
            for item, first, n in zip(ids, found.first.tolist(), found.counts.tolist(), strict=False):
                size = min(n, window)
                out += [(item, hashes[first + k : first + k + size].view(np.int64)) for k in range(n - size + 1) if size]
            yield pa.RecordBatch.from_arrays(
                [pa.array([x[0] for x in out], pa.string()), pa.array([x[1] for x in out], pa.list_(pa.int64()))], ["item_id", "hashes"]
            )

    return items.mapInArrow(run, "item_id string, hashes array<long>")


def _rarity(docs: DataFrame, vocabulary: np.ndarray) -> dict[int, int]:
    """How often each word of ``vocabulary`` occurs in the corpus."""
    shared = docs.sparkSession.sparkContext.broadcast(_Lookup(vocabulary))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup = shared.value
        counts = np.zeros(len(lookup.keys), np.int64)
        for batch in batches:
            for part in words.slices(batch, "text"):
                counts += np.bincount(lookup.find(_split(part.column("text"))[1])[1], minlength=len(counts))
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(lookup.keys[seen].view(np.int64)), pa.array(counts[seen])], ["word", "n"])

    counted = docs.select("text").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {r.word & 0xFFFFFFFFFFFFFFFF: r.n for r in counted.collect()}  # bounded by the vocabulary


class _Index:
    """The windows of a block of items, keyed by their rarest word."""

    def __init__(self, rows: list, counts: dict[int, int], window: int) -> None:
        self.items = [r.item_id for r in rows]
        self.sizes = np.array([len(r.hashes) for r in rows], np.int64)
        self.words = np.zeros((len(rows), window), np.uint64)
        for i, r in enumerate(rows):
            self.words[i, : len(r.hashes)] = np.array(r.hashes, np.int64).view(np.uint64)
        rare = [min(range(len(w)), key=lambda k, w=w: (counts.get(w[k], 0), w[k])) for w in (self.words[i, :n].tolist() for i, n in enumerate(self.sizes))]
        self.place = np.array(rare, np.int64)
        prefix = self.words[np.arange(len(rows)), self.place]
        self.lookup = _Lookup(prefix)
        self.order = np.argsort(prefix, kind="stable")
        self.first = np.searchsorted(prefix[self.order], self.lookup.keys)
        self.count = np.diff(np.append(self.first, len(rows)))

    def match(self, found: words.Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where windows occur: the index of the first word, and the window."""
        at, key = self.lookup.find(hashes)
        fan = self.count[key]
        nth = np.arange(int(fan.sum())) - np.repeat(np.cumsum(fan) - fan, fan)
        window = self.order[np.repeat(self.first[key], fan) + nth]
        at = np.repeat(at, fan)
        text = np.searchsorted(found.first, at, side="right") - 1
        start = at - self.place[window]
        fits = (start >= found.first[text]) & (start + self.sizes[window] <= found.first[text + 1])
        start, window = start[fits], window[fits]
        for k in range(self.words.shape[1]):
            same = (k >= self.sizes[window]) | (hashes[np.minimum(start + k, len(hashes) - 1)] == self.words[window, k])
            start, window = start[same], window[same]
        return start, window


HITS = "n_words long, hits array<long>, items array<string>"


def _scan(shared: Broadcast[_Index]):
    """For each text, its number of words, the words hit and the items that hit them."""

    def part_hits(texts: pa.Array) -> pa.StructArray:
        index = shared.value
        found, hashes = _split(texts)
        start, window = index.match(found, hashes)
        hits, items = [[] for _ in texts], [[] for _ in texts]
        text = np.searchsorted(found.first, start, side="right") - 1
        for t in np.unique(text).tolist():
            own = text == t
            s, n = start[own], index.sizes[window[own]]
            covered = np.repeat(s - np.cumsum(n) + n, n) + np.arange(int(n.sum()))
            hits[t] = np.unique(covered) - found.first[t]
            items[t] = sorted({index.items[i] for i in np.unique(window[own])} - {None})
        arrays = [pa.array(found.counts), pa.array(hits, pa.list_(pa.int64())), pa.array(items, pa.list_(pa.string()))]
        return pa.StructArray.from_arrays(arrays, ["n_words", "hits", "items"])

    def run(texts: pa.Array) -> pa.Array:
        whole = pa.RecordBatch.from_arrays([texts], ["text"])
        return pa.concat_arrays([part_hits(p.column("text")) for p in words.slices(whole, "text")] or [part_hits(texts)])

    return F.arrow_udf(run, HITS)


def _judged(n_words: Column, hits: Column, items: Column) -> Column:
    contaminated = (F.size(hits) > 0) & (F.size(hits) * WORDS_PER_HIT >= n_words)
    return F.struct(n_words.alias("n_words"), hits.alias("hits"), items.alias("items"), contaminated.alias("contaminated"))


def with_overlap(docs: DataFrame, items: DataFrame, name: str = "overlap", window: int = WINDOW, max_windows: int = MAX_WINDOWS) -> DataFrame:
    """``docs`` (``text``) with a column on the words that lie in windows of ``items`` (``item_id``, ``text``).

    It holds ``n_words``, ``hits`` (word numbers from 0), ``items`` (their ids as
    strings, sorted) and ``contaminated``. Null texts have no words; items
    without words match nothing; those without an id hit words but aren't listed;
    repeated items count once.

    About ``max_windows`` windows are held at once by the driver and each executor.
    More of them are searched for block by block, and the hits of each block are
    stored before the next one is sent out.
    """
    sc = docs.sparkSession.sparkContext
    ship_package(docs.sparkSession)
    text = F.col("text").cast("string")
    items = items.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text"))
    windows = _item_windows(items, window).distinct()
    blocks = max(1, -(-windows.count() // max_windows))

    def send(block: int) -> Broadcast[_Index]:
        rows = windows.where(F.pmod(F.xxhash64("item_id", "hashes"), F.lit(blocks)) == block).collect()  # about max_windows at most
        vocabulary = np.array(sorted({h for r in rows for h in r.hashes}), np.int64).view(np.uint64)
        return sc.broadcast(_Index(rows, _rarity(docs.select(text.alias("text")), vocabulary) if rows else {}, window))

    if blocks == 1:
        found = _scan(send(0))(text)
        return docs.withColumn(name, _judged(found["n_words"], found["hits"], found["items"]))

    digest, parts = F.sha2(text.cast("binary"), 256), []
    for block in range(blocks):
        shared = send(block)
        # Not deterministic for the optimizer, which would else search once for the filter and once for the result.
        found = docs.select(digest.alias("__digest"), _scan(shared).asNondeterministic()(text).alias("found")).where(F.size("found.hits") > 0)
        parts.append(materialize_slices(found.dropDuplicates(["__digest"])))
        shared.unpersist()
    every = lambda field: F.array_sort(F.array_distinct(F.flatten(F.collect_list(f"found.{field}")))).alias(f"__{field}")
    hits = reduce(DataFrame.unionByName, parts).groupBy("__digest").agg(every("hits"), every("items"))
    none = _scan(sc.broadcast(_Index([], {}, window)))(text)
    joined = join_small(docs.withColumns({"__digest": digest, "__none": none}), hits, ["__digest"], "left")
    either = lambda field: F.coalesce(f"__{field}", F.col("__none")[field])
    return joined.withColumn(name, _judged(F.col("__none")["n_words"], either("hits"), either("items"))).select(*docs.columns, name)


def clean_documents(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that are not contaminated, with their columns unchanged."""
    return with_overlap(docs, items, "__overlap").where("NOT __overlap.contaminated").select(*docs.columns)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is benchmark text, and from which items."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = with_overlap(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select("doc_id", "overlap.*").select(
        "doc_id", "n_words",
        F.size("hits").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        "contaminated",
    )
