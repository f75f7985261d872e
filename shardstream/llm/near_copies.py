"""Join documents with a Jaccard similarity of 0.8 or more, by an LSH forest of MinHash signatures.

Texts are sets of five-word shingles; texts with equal sets are one class from
the start. Every class has a signature of minimum hashes, split into the labels
of several trees. A tree is the sorted order of its labels, which is a trie:
texts that share a prefix stand together, and the longer the prefix, the closer.
The shortest prefix that counts is found from the wanted recall: it is shortened
until a pair at the least similarity shares it in some tree often enough.

All texts that share a prefix are compared. In groups of up to 32 this is done
by their signatures first, and the likely pairs are then verified on the whole
texts. Larger groups, joined where they share texts, are crowds: most of their
pairs may be links, too many to be rows. A crowd is dealt into parts, and each
two parts meet in one task. It counts every pair's common shingles at once, and
returns only each text's number of links and what it is connected to.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardstream.functions.order import materialize_slices
from shardstream.llm import words
from shardstream.llm.components import components
from shardstream.operators.joins import bounded
from shardstream.session import ship_package

SHINGLE = 5
SIMILARITY = 0.8
RECALL = 0.999
TREES, DEPTH = 12, 8
# Texts that share a prefix with more others than this are compared as a crowd.
RUN = 32
# A crowd is dealt into parts of about so many texts and shingles; one task holds two parts.
PART_TEXTS, PART_SHINGLES = 2000, 4_000_000
# Shingles that are counted in one matrix product.
COLUMNS = 4096
# Signatures may understate a pair's similarity by this many standard deviations.
SLACK = 4.0

# Keys of wanted texts that are broadcast, so that only those texts are moved; about 50 MB.
MAX_KEYS = 2_000_000

# Stands for a null doc_id.
NO_ID = -(2**63)
_PRINTS = "doc_id long, row long, node long, n_shingles long, labels binary, marks binary"


def shortest_prefix(similarity: float = SIMILARITY, recall: float = RECALL, trees: int = TREES, depth: int = DEPTH) -> int:
    """The longest prefix that still gives the recall: start with whole labels and shorten."""
    prefix = depth
    while prefix > 1 and 1 - (1 - similarity**prefix) ** trees < recall:
        prefix -= 1
    return prefix


def _shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text, sorted, and each text's offset. A shorter text is one shingle."""
    found = words.split(texts)
    hashes = words.hashes(found)
    key = words.windows(hashes, size)
    at = np.flatnonzero(words.window_starts(found, size)[: len(key)])
    key, text = key[at], np.searchsorted(found.first, at, side="right") - 1
    for n in range(1, size):
        short = np.flatnonzero(found.counts == n)
        if len(short):
            one = words.windows(hashes, n)[found.first[short]]
            key, text = np.concatenate([key, words.mix(one + np.uint64(n))]), np.concatenate([text, short])
    order = np.lexsort((key, text))
    key, text = key[order], text[order]
    new = np.ones(len(key), dtype=bool)
    new[1:] = (key[1:] != key[:-1]) | (text[1:] != text[:-1])
    return key[new], np.searchsorted(text[new], np.arange(len(texts) + 1))


def _fingerprints(size: int, values: int):
    draw = np.random.default_rng(20)
    factors = draw.integers(0, 2**63, values, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    shifts = draw.integers(0, 2**63, values, dtype=np.uint64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch, "text"):
                key, offsets = _shingles(part.column("text"), size)
                counts = np.diff(offsets)
                full = np.flatnonzero(counts)
                node = np.zeros(len(counts), np.uint64)
                signature = np.zeros((len(counts), values), np.uint16)
                if len(full):
                    starts = offsets[full]
                    node[full] = words.mix(np.add.reduceat(words.mix(key ^ np.uint64(7)), starts) + counts[full].astype(np.uint64))
                    for k in range(values):
                        least = np.minimum.reduceat((key ^ shifts[k]) * factors[k], starts)
                        signature[full, k] = (words.mix(least) >> np.uint64(48)).astype(np.uint16)
                # Labels sort as bytes; one byte of each value is enough to estimate similarity.
                packed = [pa.array([s.tobytes() for s in signature.astype(t)], pa.binary()) for t in (">u2", np.uint8)]
                columns = [part.column("doc_id"), part.column("row"), pa.array(node.view(np.int64)), pa.array(counts), *packed]
                yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in _PRINTS.split(", ")])

    return run


def _neighbours(least: float):
    """Read groups of texts that share a prefix and yield the likely pairs, with the group they were found in."""

    def pairs(nodes: np.ndarray, crowds: np.ndarray, marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        a, b = np.triu_indices(len(nodes), 1)
        close = ((marks[a] == marks[b]).mean(axis=1) >= least) & (crowds[a] != crowds[b])
        return nodes[a[close]], nodes[b[close]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        tile = TaskContext.get().partitionId() << 40
        held = None
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = [
                np.array(batch.column("label").to_pylist(), object),
                batch.column("tree").to_numpy(),
                batch.column("node").to_numpy(),
                batch.column("crowd").to_numpy(),
                np.frombuffer(b"".join(batch.column("marks").to_pylist()), np.uint8).reshape(batch.num_rows, -1),
            ]
            if held:
                rows = [np.concatenate([h, r]) for h, r in zip(held, rows, strict=True)]
            label, tree = rows[:2]
            new = np.ones(len(tree), dtype=bool)
            new[1:] = (label[1:] != label[:-1]) | (tree[1:] != tree[:-1])
            bounds = np.append(np.flatnonzero(new), len(tree))
            out = []
            for i in np.flatnonzero(np.diff(bounds[:-1]) > 1).tolist():
                tile += 1
                out.append((tile, *pairs(*(r[bounds[i] : bounds[i + 1]] for r in rows[2:]))))
            held = [r[bounds[-2] :] for r in rows]  # the last group may go on in the next batch
            yield _pairs(out)
        if held:
            yield _pairs([(tile + 1, *pairs(*held[2:]))])

    return run


def _pairs(found: list[tuple[int, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    found = [f for f in found if len(f[1])]
    a = np.concatenate([np.zeros(0, np.int64), *(f[1] for f in found)])
    b = np.concatenate([np.zeros(0, np.int64), *(f[2] for f in found)])
    tile = np.repeat(np.array([f[0] for f in found], np.int64), [len(f[1]) for f in found])
    return pa.RecordBatch.from_arrays([pa.array(tile), pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["tile", "a", "b"])


def _verify(size: int, similarity: float):
    """Texts arrive by group, each with the smaller nodes it may be similar to."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile, sets = None, {}
        for batch in batches:
            for part in words.slices(batch, "text"):
                key, offsets = _shingles(part.column("text"), size)
                out = []
                columns = (part.column(c).to_pylist() for c in ("tile", "node", "partners"))
                for i, (t, node, partners) in enumerate(zip(*columns, strict=True)):
                    if t != tile:
                        tile, sets = t, {}
                    own = sets[node] = key[offsets[i] : offsets[i + 1]].copy()
                    for p in partners:
                        shared = len(np.intersect1d(own, sets[p], assume_unique=True))
                        if shared >= similarity * (len(own) + len(sets[p]) - shared):
                            out.append((p, node))
                yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in out], pa.int64()) for k in (0, 1)], ["a", "b"])

    return run


def _common(key: np.ndarray, text: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many shingles each text of ``left`` has in common with each of ``right``."""
    _, column, times = np.unique(key, return_inverse=True, return_counts=True)
    order = np.argsort(column, kind="stable")
    order = order[times[column[order]] > 1]
    text, column = text[order], column[order]
    column = np.cumsum(np.diff(column, prepend=column[:1]) > 0)
    common = np.zeros((len(left), len(right)), np.float64)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        i, j = np.searchsorted(column, (start, start + COLUMNS))
        holds = np.zeros((int(max(left[-1], right[-1])) + 1, COLUMNS), np.float32)
        holds[text[i:j], column[i:j] - start] = 1
        common += holds[left] @ holds[right].T
    return common


def _connected(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the first row it is connected to."""
    first = np.full(len(linked), -1)
    for i in range(len(linked)):
        new = np.flatnonzero(first[i : i + 1] < 0) + i
        while len(new):
            first[new] = i
            new = np.flatnonzero(linked[new].any(axis=0) & (first < 0))
    return first


def _meet(size: int, similarity: float):
    """Compare two parts of a crowd, or one part with itself."""

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("part")
        keys, counts = [], []
        for batch in table.select(["text"]).to_batches():
            for some in words.slices(batch, "text"):
                key, offsets = _shingles(some.column("text"), size)
                keys.append(key)
                counts.append(np.diff(offsets))
        counts = np.concatenate(counts)
        node, copies, part = (table.column(c).to_numpy() for c in ("node", "copies", "part"))
        every, own = np.arange(len(node)), bool(table.column("own")[0].as_py())
        left, right = (every, every) if own else (every[part == part[0]], every[part != part[0]])
        linked = np.zeros((len(node), len(node)), dtype=bool)
        if len(right):
            common = _common(np.concatenate(keys), np.repeat(every, counts), left, right)
            close = common >= similarity * (counts[left][:, None] + counts[right] - common)
            linked[left[0] : left[-1] + 1, right[0] : right[-1] + 1] = close
            linked |= linked.T
            np.fill_diagonal(linked, False)
        found = np.flatnonzero(linked.any(axis=1))
        n = np.array([copies[linked[i]].sum() for i in found], np.int64)
        return pa.table({"a": node[_connected(linked)[found]], "b": node[found], "linked": n})

    return run


def _texts(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Join the documents that ``wanted`` names by ``doc_id`` and ``row``; the others stay where they are."""
    keys = bounded(materialize_slices(wanted.select(F.xxhash64("doc_id", "row").alias("key")).distinct()), MAX_KEYS)
    return docs.join(keys, F.xxhash64("doc_id", "row") == F.col("key"), "left_semi").join(wanted, ["doc_id", "row"])


def _crowds(trees: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The prefixes that more than ``RUN`` classes share, and the crowd of each class that has one."""
    shared = trees.groupBy("tree", "label").agg(F.count(F.lit(1)).alias("n"), F.min("node").alias("least"))
    shared = bounded(materialize_slices(shared.where(F.col("n") > RUN).drop("n")))
    crowds = components(trees.join(shared, ["tree", "label"]).select(F.col("least").alias("a"), F.col("node").alias("b")))
    return shared, materialize_slices(crowds.withColumnRenamed("root", "crowd"))


def _crowd_links(docs: DataFrame, classes: DataFrame, crowds: DataFrame, similarity: float) -> DataFrame:
    """For classes ``b`` in crowds: a class ``a`` they are connected to, and how many documents are ``linked``, by task."""
    members = classes.join(crowds, "node").select("crowd", "node", "doc_id", "row", "copies", "n_shingles")
    parts = F.ceil(F.greatest(F.count(F.lit(1)) / PART_TEXTS, F.sum("n_shingles") / PART_SHINGLES)).cast("int")
    members = members.join(bounded(members.groupBy("crowd").agg(parts.alias("parts"))), "crowd")
    texts = _texts(docs, members).dropDuplicates(["node"])
    part = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    dealt = texts.select("crowd", "node", "copies", "text", part.alias("part"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
    task = [F.least("part", "other").alias("one"), F.greatest("part", "other").alias("two")]
    dealt = dealt.select("crowd", *task, "part", (F.col("part") == F.col("other")).alias("own"), "node", "copies", "text")
    return materialize_slices(dealt.groupBy("crowd", "one", "two").applyInArrow(_meet(SHINGLE, similarity), "a long, b long, linked long"))


def _links(docs: DataFrame, classes: DataFrame, similarity: float, recall: float) -> DataFrame:
    """Connections ``a``, ``b`` between classes, and the number of documents ``linked`` to ``b`` by each."""
    least = similarity - SLACK * (similarity * (1 - similarity) / (TREES * DEPTH)) ** 0.5
    tree = F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree")
    label = F.expr(f"substring(labels, tree * {2 * DEPTH} + 1, {2 * shortest_prefix(similarity, recall)})").alias("label")
    shared, crowds = _crowds(classes.select(tree, "node", "labels").select("tree", label, "node"))
    # Pairs of one crowd are compared there, whatever else they share.
    known = classes.join(bounded(crowds), "node", "left").select(tree, "node", F.coalesce("crowd", "node").alias("crowd"), "labels", "marks")
    groups = known.select("tree", label, "node", "crowd", "marks").join(shared, ["tree", "label"], "left_anti").repartition("tree", "label")
    likely = groups.sortWithinPartitions("tree", "label", "node").mapInArrow(_neighbours(least), "tile long, a long, b long")
    pairs = materialize_slices(likely.groupBy("a", "b").agg(F.min("tile").alias("tile")))
    # Each text goes once to every group it has pairs in; the larger node of a pair is compared there.
    larger = pairs.select("tile", F.col("b").alias("node"), F.col("a").alias("partner"))
    smaller = pairs.select("tile", F.col("a").alias("node"), F.lit(None).cast("long").alias("partner"))
    needed = larger.unionByName(smaller).groupBy("tile", "node").agg(F.collect_list("partner").alias("partners"))
    texts = _texts(docs, needed.join(classes.select("node", "doc_id", "row"), "node"))
    together = texts.select("tile", "node", "partners", "text").repartition("tile").sortWithinPartitions("tile", "node")
    links = materialize_slices(together.mapInArrow(_verify(SHINGLE, similarity), "a long, b long").distinct())
    ends = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    counted = ends.join(classes.select(F.col("node").alias("a"), F.col("copies").alias("linked")), "a")
    return counted.select("a", "b", "linked").unionByName(_crowd_links(docs, classes, crowds, similarity))


def near_copies(docs: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """Group ``docs`` (``doc_id``, ``text``) by similarity.

    Returns ``doc_id``, ``row`` (a hash of the text), ``class_id`` (the smallest
    ``doc_id`` that chains of links reach), ``first`` (whether this row stands for
    its class) and ``n_links``: the other documents with an equal set of shingles
    or a verified link to it. Texts of fewer than five words are one shingle;
    null and empty texts are linked to nothing. A null ``doc_id`` comes first and
    stays null. Repeated rows are copies of each other, and each is marked
    ``first`` if one is.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), F.xxhash64("text").alias("row"), F.col("text").cast("string").alias("text")
    )
    prints = materialize_slices(docs.mapInArrow(_fingerprints(SHINGLE, TREES * DEPTH), _PRINTS))
    best = F.min(F.struct("doc_id", "row", "n_shingles", "labels", "marks")).alias("best")
    classes = prints.where("n_shingles > 0").groupBy("node").agg(best, F.count(F.lit(1)).alias("copies")).select("node", "copies", "best.*")
    classes = materialize_slices(classes)
    links = _links(docs, classes, similarity, recall)

    degrees = links.groupBy(F.col("b").alias("node")).agg(F.sum("linked").alias("linked"))
    members = classes.select("node", "copies", "doc_id", "row").join(components(links), "node", "left").join(degrees, "node", "left")
    members = members.withColumn("root", F.coalesce("root", "node"))
    heads = members.groupBy("root").agg(F.min(F.struct("doc_id", "row")).alias("head"))
    result = members.join(heads, "root").select("node", "head", (F.col("copies") - 1 + F.coalesce("linked", F.lit(0))).alias("n_links"))
    own = F.struct("doc_id", "row")
    head = F.coalesce("head", own)
    return (
        prints.withColumn("node", F.when(F.col("n_shingles") > 0, F.col("node")))
        .join(result, "node", "left")
        .select(
            F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"),
            "row",
            F.nullif(head["doc_id"], F.lit(NO_ID)).alias("class_id"),
            (head == own).alias("first"),
            F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
        )
    )


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of near copies, the one with the smallest ``doc_id``.

    Null and empty texts are copies of nothing, so they all stay; of repeated rows one does.
    """
    rows = near_copies(docs).groupBy(F.col("doc_id").alias("__doc"), F.col("row").alias("__row"))
    rows = rows.agg(F.min("first").alias("__first"), F.count(F.lit(1)).alias("n"))
    # Only documents that go, and those that are repeated, are looked up.
    found = bounded(materialize_slices(rows.where("NOT __first OR n > 1").drop("n")), MAX_KEYS)
    same = F.col("doc_id").eqNullSafe(F.col("__doc")) & (F.xxhash64("text") == F.col("__row"))
    marked = docs.join(found, same, "left").where("__first IS NULL OR __first")
    alone = F.col("__first").isNull() | (F.coalesce(F.length("text"), F.lit(0)) == 0)
    return marked.where(alone).unionByName(marked.where(~alone).dropDuplicates(["__doc", "__row"])).select(*docs.columns)


def near_copy_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's class of near copies and its number of links."""
    return near_copies(spark.read.parquet(f"{folder}/documents.parquet")).select("doc_id", "class_id", "n_links")
