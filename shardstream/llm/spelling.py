"""Spelling variants: words one edit apart, found in FM-indexes of the vocabulary.

A word one edit away agrees with the searched word on its first half or on its
second half. So each half is matched exactly, and the search goes on through the
other half allowing one error. The words are reversed to go from the second half
to the first, so one index and one search serve both directions.

An index holds the words of a block, each between delimiters. What matches so
far is an interval of suffix ranks; a further letter narrows it by two look-ups
in the ranks of the Burrows-Wheeler transform. All words of a block are searched
at once, letter by letter. Words that share their first three letters are in
the same block. Letters that many words begin with give several blocks, and the
words that begin with them are searched in each.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardstream.functions.order import materialize_slices
from shardstream.session import ship_package

MIN_LENGTH = 6
MIN_COUNT = 5
# How many times as frequent as a word its form is.
RATIO = 5
# Words agree on at least this many letters at one end.
SHARED = MIN_LENGTH // 2
# Words of an index, and words searched at once.
BLOCK, TOGETHER = 20_000, 2_000

_NEAR = "word string, n_near long, n long, form string"


def _codes(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The code points of all words, and where each word starts; one more entry closes the last."""
    points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").astype(np.int64)
    return points, np.concatenate([[0], np.cumsum([len(w) for w in words])]).astype(np.int64)


def _suffix_order(text: np.ndarray) -> np.ndarray:
    """The rotations of ``text`` in order, by sorting prefixes of doubled length."""
    n = len(text)
    rank = np.unique(text, return_inverse=True)[1].astype(np.int64)
    width = 1
    while True:
        key = rank * n + np.roll(rank, -width)
        order = np.argsort(key, kind="stable")
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(np.diff(key[order], prepend=key[order[0]]) != 0)
        width *= 2
        if rank[order[-1]] == n - 1 or width >= n:
            return order


class Index:
    """An FM-index of distinct words that is searched from their first letters on."""

    def __init__(self, words: list[str]) -> None:
        # Letters are numbered from 1; 0 is the delimiter. Backward search reads a reversed word forwards.
        points, starts = _codes(words)
        self.letters = np.unique(points)
        text = np.zeros(len(points) + len(words), np.int64)
        text[np.arange(len(points)) + np.repeat(np.arange(len(words)), np.diff(starts)) + 1] = np.searchsorted(self.letters, points) + 1
        text = text[::-1]
        order = _suffix_order(text)
        self.size = len(text)
        self.ranks = np.sort(text[order - 1] * self.size + np.arange(self.size))
        delimiters = order[: len(words)]
        # Reversed words stand last to first, and the first delimiter closes the last word.
        self.word = (len(words) - 2 - np.searchsorted(np.flatnonzero(text == 0), delimiters)) % len(words)

    def narrow(self, low: np.ndarray, high: np.ndarray, letter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Intervals after one more letter; a letter of -1 gives none."""
        low, high = (np.searchsorted(self.ranks, letter * self.size + edge) for edge in (low, high))
        return low, np.where(letter < 0, low, high)

    def search(self, words: list[str], exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a searched word and an indexed one that differ by one edit after the first ``exact`` letters."""
        points, starts = _codes(words)
        length = np.diff(starts)
        at = np.searchsorted(self.letters, points)
        known = self.letters[np.minimum(at, len(self.letters) - 1)] == points
        codes = np.append(np.where(known, at + 1, -1), 0)
        none, zero = np.zeros(0, np.int64), np.zeros(len(words), np.int64)
        # Searches without and with an error so far: word, number of its letters read, and interval.
        right = [np.arange(len(words)), zero, *self.narrow(zero, zero + self.size, zero)]
        wrong, found = [none] * 4, [(none, none)]
        alphabet = np.arange(1, len(self.letters) + 1)

        def letter(word: np.ndarray, i: np.ndarray) -> np.ndarray:
            return np.where(i < length[word], codes[np.minimum(starts[word] + i, len(codes) - 1)], 0)

        while len(right[0]) or len(wrong[0]):
            word, i, low, high = right
            free = i >= exact[word]
            w, j, lo, hi = (x[free] for x in right)
            inside = j < length[w]
            made = [(w[inside], j[inside] + 1, lo[inside], hi[inside])]  # a letter left out
            every = [np.repeat(x, len(alphabet)) for x in (w, j, lo, hi)]
            other = np.tile(alphabet, len(w))
            edges = self.narrow(every[2], every[3], other)
            hit = edges[1] > edges[0]
            w, j, lo, hi, other = every[0][hit], every[1][hit], edges[0][hit], edges[1][hit], other[hit]
            made.append((w, j, lo, hi))  # a letter put in
            replaced = (j < length[w]) & (other != letter(w, j))
            made.append((w[replaced], j[replaced] + 1, lo[replaced], hi[replaced]))
            going = i < length[word]
            right = self._step([x[going] for x in right], letter)
            wrong = [np.concatenate(x) for x in zip(self._step(wrong, letter), *made, strict=True)]
            closed = wrong[1] > length[wrong[0]]  # the delimiter after the word was read too
            found.append((wrong[0][closed], self.word[wrong[2][closed]]))
            wrong = [x[~closed] for x in wrong]
        searched, hits = np.divmod(np.unique(np.concatenate([a * len(self.word) + b for a, b in found])), len(self.word))
        return searched, hits

    def _step(self, rows: list[np.ndarray], letter) -> list[np.ndarray]:
        """Read each word's own next letter, or the delimiter after its last."""
        word, i, low, high = rows
        low, high = self.narrow(low, high, letter(word, i))
        hit = high > low
        return [word[hit], i[hit] + 1, low[hit], high[hit]]


def _search(table: pa.Table) -> pa.Table:
    """Search all words of a block in the index of those that belong there; one row per word with near ones."""
    table = table.sort_by("word")
    held = table.filter(table.column("held"))
    known, n = held.column("word").to_pylist(), held.column("n").to_numpy()
    backward = bool(table.column("backward")[0].as_py())
    words, out = table.column("word").to_pylist(), []
    index = Index([w[::-1] for w in known] if backward else known) if known else None
    for start in range(0, len(words) if known else 0, TOGETHER):
        some = words[start : start + TOGETHER]
        half = np.array([len(w) // 2 for w in some])
        if backward:
            a, b = index.search([w[::-1] for w in some], np.array([len(w) for w in some]) - half)
            # Words that agree on the first half too are found from there.
            new = np.array([some[i][: half[i]] != known[j][: half[i]] for i, j in zip(a.tolist(), b.tolist(), strict=True)], bool)
            a, b = a[new], b[new]
        else:
            a, b = index.search(some, half)
        order = np.lexsort((b, -n[b], a))
        word, first, count = np.unique(a[order], return_index=True, return_counts=True)
        best = b[order][first]
        out.append(pa.table({"word": [some[i] for i in word], "n_near": count.astype(np.int64), "n": n[best], "form": [known[j] for j in best]}))
    types = pa.schema([("word", pa.string()), ("n_near", pa.int64()), ("n", pa.int64()), ("form", pa.string())])
    return pa.concat_tables([t.cast(types) for t in out]) if out else types.empty_table()


def near_words(vocabulary: DataFrame) -> DataFrame:
    """For each word of ``vocabulary`` (``word``, ``n``) with near ones: ``n_near``, and the most frequent as ``best``."""
    ship_package(vocabulary.sparkSession)
    both = vocabulary.select("word", "n", F.explode(F.array(F.lit(False), F.lit(True))).alias("backward"))
    both = both.withColumn("end", F.when(F.col("backward"), F.right("word", F.lit(SHARED))).otherwise(F.left("word", F.lit(SHARED))))
    ends = both.groupBy("backward", "end").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("parts"))
    blocks = -(-vocabulary.count() // BLOCK)
    dealt = both.join(ends, ["backward", "end"]).select(
        "word",
        "n",
        "backward",
        F.pmod(F.xxhash64("end"), F.lit(max(1, blocks))).alias("block"),
        F.pmod(F.xxhash64("word"), F.col("parts")).alias("own"),
        F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"),
    )
    dealt = dealt.withColumn("held", F.col("own") == F.col("part")).drop("own")
    found = dealt.groupBy("backward", "block", "part").applyInArrow(_search, _NEAR)
    best = F.min(F.struct((-F.col("n")).alias("less"), "form"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))


def _roots(links: DataFrame) -> DataFrame:
    """Follow ``form`` from each ``word`` to the last one, doubling the distance each time."""
    links = materialize_slices(links.select("word", F.col("form").alias("root")))
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = materialize_slices(links.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"))
        links = moved.drop("next")
        if not moved.where("next IS NOT NULL").limit(1).count():
            return links


def words_of(docs: DataFrame) -> DataFrame:
    """Every run of Latin letters in the texts, with A to Z in lower case, beside its ``doc_id``."""
    text = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return docs.select("doc_id", F.explode(F.regexp_extract_all(text, F.lit("[a-z\u00C0-\u00FF]+"), F.lit(0))).alias("word"))


def spelling_variants(words: DataFrame, min_count: int = MIN_COUNT, ratio: int = RATIO) -> DataFrame:
    """Group the spellings of ``words`` (a row per occurrence, ``word``).

    Distinct words of at least six letters and ``min_count`` occurrences (``n``)
    are compared; two are near if one letter put in, left out or replaced turns
    one into the other. The ``form`` of a word is its most frequent near word (of
    equal ones, the first in code-point order) if that is at least ``ratio`` times
    as frequent, and ``root`` is where forms lead in the end. Returns ``word, form,
    root, n, n_near, form_n``. Nulls are no words; an empty table gives no rows.
    """
    counted = words.where(F.length("word") >= MIN_LENGTH).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    vocabulary = materialize_slices(counted.where(F.col("n") >= min_count))
    better = -F.col("best.less") >= ratio * F.col("n")
    variants = vocabulary.join(near_words(vocabulary), "word", "left").select(
        "word",
        F.when(better, F.col("best.form")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(better, -F.col("best.less")).alias("form_n"),
    )
    variants = materialize_slices(variants)
    roots = _roots(variants.where("form IS NOT NULL"))
    return variants.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
