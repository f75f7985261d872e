"""Pack documents into training sequences of several context sizes with almost no padding.

Each document's ids (plus an end id) go to the smallest tier whose sequence
holds them; longer ones first fill whole sequences of the longest tier. Then
each tier is packed: a document opens a sequence, and the gap behind it is
filled from shorter tiers, largest fitting document first. A document that is
cut to close a gap goes on in a later sequence. So every sequence is exactly
full, except the last ones of a task.

Documents stay in the partition they were read in: nothing is shuffled, a hot
source or a very long document costs no more than its length, and a lost task
gives the same sequences again.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardstream.llm import words
from shardstream.llm.tokens import encoder, tokenizer_file
from shardstream.session import ship_package

TIERS = (512, 1024, 2048)
# Sequences of the longest tier in a step group; shorter tiers hold as many tokens a step.
STEP_SEQUENCES = 8
END_ID = 1

PIECES = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, "
    "sequence_id long, offset long, tier int, step long"
)


class Packer:
    """Packs the documents of one task. A piece is (doc, start, stop); a document is its row number."""

    def __init__(self, tiers: Sequence[int], step_sequences: int, task: int) -> None:
        self.tiers = sorted(tiers)
        self.step_tokens = self.tiers[-1] * step_sequences
        self.pools: list[list[tuple[int, int, int, int]]] = [[] for _ in self.tiers]  # (length, doc, start, stop)
        self.next_id = task << 33
        self.next_step = task << 33
        self.steps = [(0, 0)] * len(self.tiers)  # per tier: the open step and the tokens still free in it
        self.out: list[tuple] = []

    def add(self, doc: int, length: int) -> None:
        """Take a document: whole sequences at once, the rest into its tier's pool."""
        longest = self.tiers[-1]
        start = 0
        while length - start >= longest:
            self._emit(len(self.tiers) - 1, [(longest, doc, start, start + longest)])
            start += longest
        if start < length:
            self._wait(doc, start, length)

    def _wait(self, doc: int, start: int, stop: int) -> None:
        insort(self.pools[bisect_left(self.tiers, stop - start)], (stop - start, doc, start, stop))

    def _take(self, tier: int, gap: int) -> tuple[int, int, int, int] | None:
        """The longest waiting piece of this tier or a shorter one that fits; else one to be cut."""
        for pool in reversed(self.pools[: tier + 1]):
            at = bisect_left(pool, (gap + 1,))
            if at:
                return pool.pop(at - 1)
        for pool in self.pools[: tier + 1]:
            if pool:
                return pool.pop(0)
        return None

    def pack(self, last: bool) -> None:
        """Close every sequence that the waiting pieces can fill; with ``last``, all of them."""
        for tier in reversed(range(len(self.tiers))):
            size = self.tiers[tier]
            while self.pools[tier]:
                waiting = sum(x[0] for pool in self.pools[: tier + 1] for x in pool) if self._few(tier) else size
                if waiting < size and not last:
                    break
                if waiting < size and tier:  # shorter sequences leave less to pad
                    if self._shrink(tier):
                        continue
                self._fill(tier)

    def _few(self, tier: int) -> bool:
        return sum(map(len, self.pools[: tier + 1])) <= self.tiers[tier]

    def _shrink(self, tier: int) -> bool:
        """Cut a last piece down to the next shorter tier."""
        length, doc, start, stop = self.pools[tier].pop()
        cut = start + self.tiers[tier - 1]
        self._emit(tier - 1, [(self.tiers[tier - 1], doc, start, cut)])
        self._wait(doc, cut, stop)
        return True

    def _fill(self, tier: int) -> None:
        gap, pieces = self.tiers[tier], []
        piece = self.pools[tier].pop()
        while piece:
            length, doc, start, stop = piece
            if length > gap:
                self._wait(doc, start + gap, stop)
                length, stop = gap, start + gap
            pieces.append((length, doc, start, stop))
            gap -= length
            piece = self._take(tier, gap) if gap else None
        self._emit(tier, pieces)

    def _emit(self, tier: int, pieces: list[tuple[int, int, int, int]]) -> None:
        step, free = self.steps[tier]
        if free < self.tiers[tier]:
            step, free = self.next_step, self.step_tokens
            self.next_step += 1
        self.steps[tier] = (step, free - self.tiers[tier])
        offset = 0
        for length, doc, start, stop in pieces:
            self.out.append((doc, start, stop, self.next_id, offset, self.tiers[tier], step))
            offset += length
        self.next_id += 1


def _rows(packer: Packer, held: dict[int, tuple[int | None, np.ndarray]]) -> pa.RecordBatch:
    """The packed pieces as rows; documents with nothing left to pack are let go."""
    out, packer.out = packer.out, []
    docs = [held[p[0]] for p in out]
    columns = [
        pa.array([d[0] for d in docs], pa.int64()),
        pa.array([p[1] for p in out], pa.int64()),
        pa.array([p[2] - p[1] for p in out], pa.int64()),
        pa.array([d[1][p[1] : p[2]].tobytes() for p, d in zip(out, docs, strict=True)], pa.binary()),
        pa.array([len(d[1]) for d in docs], pa.int64()),
        *(pa.array([p[k] for p in out], t) for k, t in ((3, pa.int64()), (4, pa.int64()), (5, pa.int32()), (6, pa.int64()))),
    ]
    waiting = {x[1] for pool in packer.pools for x in pool}
    for doc in [d for d in held if d not in waiting]:
        del held[doc]
    names = [c.split()[0] for c in PIECES.split(", ")]
    return pa.RecordBatch.from_arrays(columns, names)


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    end_id: int = END_ID,
    tiers: Sequence[int] = TIERS,
    step_sequences: int = STEP_SEQUENCES,
) -> DataFrame:
    """Pack ``docs`` (``doc_id``, ``text``) into sequences of the sizes in ``tiers``.

    Returns a row per piece: ``doc_id``, ``start`` (the document's ids before
    it), ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``,
    ``sequence_id``, ``offset`` in the sequence, the ``tier`` (sequence length)
    and the ``step`` group, whose sequences are equally long and hold as many
    tokens as any other group's. A null or empty text is its end id alone. Rows
    are packed as they come: repeated rows repeat, a null ``doc_id`` stays null,
    other columns are ignored, an empty table gives no pieces.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        packer = Packer(tiers, step_sequences, TaskContext.get().partitionId())
        held: dict[int, tuple[int | None, np.ndarray]] = {}
        n = 0
        for batch in batches:
            for part in words.slices(batch, "text"):
                ids, offsets = encoder(tokenizer).encode(part.column("text"), end_id)
                for i, doc_id in enumerate(part.column("doc_id").to_pylist()):
                    held[n] = (doc_id, ids[offsets[i] : offsets[i + 1]].copy())
                    packer.add(n, len(held[n][1]))
                    n += 1
                packer.pack(last=False)
                yield _rows(packer, held)
        packer.pack(last=True)
        yield _rows(packer, held)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(run, PIECES)


def with_digest(pieces: DataFrame) -> DataFrame:
    """Replace each piece's ids by their CRC-32."""
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
        "doc_tokens", "sequence_id", "offset", "tier", "step",
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the corpus packed into sequences of 512, 1,024 and 2,048 tokens."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return with_digest(pack_documents(docs, tokenizer_file("byte_bpe_50k.json")))
