"""Words of whole texts as arrays: byte spans, 64-bit hashes and hashes of word windows.

Texts arrive in Arrow batches. Splitting and hashing work on the batch's UTF-8
buffer with numpy, so no Python string is made per word. Word classes are sets
of bytes; every byte of a non-ASCII character is 0x80 or more, so a class of
ASCII code points plus "everything else" is exact on UTF-8.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text handled at once; a longer text is handled alone.
SLICE_BYTES = 4 << 20

_U = np.uint64
_MULTIPLIER = _U(0x9E3779B97F4A7C15)
_WINDOW_MULTIPLIER = _U(0xD6E8FEB86659FD93)
# A word longer than this is hashed by hashlib instead of in 8-byte rounds.
_LONG_WORD = 256


def byte_class(excluded: Iterable[int]) -> np.ndarray:
    """A 256-entry table that is True for the bytes of words."""
    table = np.ones(256, dtype=bool)
    table[list(excluded)] = False
    return table


# Words are runs of anything but the six ASCII white-space characters.
SPACED = byte_class([0x20, *range(0x09, 0x0E)])


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    h = (h ^ (h >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> _U(27))) * _U(0x94D049BB133111EB)
    return h ^ (h >> _U(31))


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds about ``max_bytes`` of ``column``, one row at least."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


@dataclass
class Words:
    """The words of some texts, in order; word i spans ``data[starts[i]:ends[i]]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray  # per text: index of its first word; one more entry closes the last text

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of(self) -> np.ndarray:
        """For each word, the index of its text."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes in one array, and each text's offset there. Null counts as empty."""
    texts = pc.fill_null(texts, "")
    wide = pa.types.is_large_string(texts.type)
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64 if wide else np.int32)
    offsets = offsets[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, dtype=np.uint8) if buffer is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def split(texts: pa.Array, word_bytes: np.ndarray = SPACED, recode: np.ndarray | None = None) -> Words:
    """Find the words of every text. ``recode`` maps bytes first, for example to lower case."""
    data, offsets = utf8(texts)
    if recode is not None:
        data = recode[data]
    inside = np.zeros(len(data) + 1, dtype=bool)
    np.take(word_bytes, data, out=inside[:-1])
    begins = inside[:-1].copy()
    begins[1:] &= ~inside[:-2]
    stops = inside[:-1] & ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]  # a word never runs on into the next text
    begins[edges] = inside[edges]
    stops[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(begins)
    return Words(data, starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, offsets))


def hashes(words: Words) -> np.ndarray:
    """A 64-bit hash of each word's bytes."""
    lengths = words.ends - words.starts
    padded = np.concatenate([words.data, np.zeros(8, np.uint8)])
    chunks = np.ndarray(shape=(len(words.data) + 1,), dtype="<u8", buffer=padded, strides=(1,))
    out = mix(lengths.astype(np.uint64) * _MULTIPLIER)
    short = np.flatnonzero(lengths <= _LONG_WORD)
    at, left = words.starts[short], lengths[short]
    while len(short):
        value = chunks[at]
        tail = left < 8
        value[tail] &= (_U(1) << (left[tail].astype(np.uint64) * _U(8))) - _U(1)
        out[short] = mix(out[short] ^ value) * _MULTIPLIER
        more = left > 8
        short, at, left = short[more], at[more] + 8, left[more] - 8
    for i in np.flatnonzero(lengths > _LONG_WORD):
        digest = hashlib.blake2b(words.data[words.starts[i] : words.ends[i]].tobytes(), digest_size=8).digest()
        out[i] = _U(int.from_bytes(digest, "little"))
    return out


def windows(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` consecutive words; the caller drops runs that cross texts."""
    n = len(word_hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out, done, power, width = None, 0, word_hashes, 1
    while True:
        if size & width:
            part = power[done : done + n]
            out = part.copy() if out is None else mix(out * _WINDOW_MULTIPLIER + part)
            done += width
        width *= 2
        if width > size:
            return out
        power = mix(power[: len(power) - width // 2] * _WINDOW_MULTIPLIER + power[width // 2 :])


def window_starts(words: Words, size: int) -> np.ndarray:
    """For each word, whether ``size`` words of the same text begin there."""
    room = np.repeat(words.first[1:], words.counts) - np.arange(len(words.starts))
    return room >= size
