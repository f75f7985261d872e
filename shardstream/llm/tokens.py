"""Token ids of whole texts, encoding each distinct piece between spaces once.

Encoding is the dear part of any token job, and most words of a corpus repeat.
A piece that follows a space is encoded with that space, which gives the ids
the whole text would get: tokenizers of this kind start a new word at every
change from text to a space. Only texts with three or more white-space
characters in a row need their neighbours, so they are encoded whole.

Other tokenizers drop white space and case. Their texts are also cut where a
letter or digit is followed by punctuation, and pieces differ only by letters.
Texts that hold the string of a special token are encoded whole in either case.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shardstream.llm import words

# Distinct pieces kept per Python worker, about 150 bytes each; the store starts afresh beyond it.
MAX_PIECES = 1_000_000
_LETTERS = np.zeros(256, dtype=bool)
_LETTERS[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B)]] = True
_PUNCTUATION = words.SPACED & ~_LETTERS
_PUNCTUATION[[*range(0x21), *range(0x7F, 256)]] = False
_SPACE_RUN = r"[\s\x{1c}-\x{1f}\x{85}\p{Z}]{3}"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file; the folder defaults to TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class _Store:
    """Pieces seen so far and their ids, back to back in one array."""

    def __init__(self) -> None:
        self.number: dict[str, int] = {}
        self.ids = np.zeros(1 << 16, np.uint32)
        self.starts = np.zeros(1 << 14, np.int64)
        self.used = 0

    def add(self, pieces: list[str], encoded: list[list[int]]) -> None:
        n, known = len(pieces), len(self.number)
        lengths = np.fromiter(map(len, encoded), np.int64, n)
        total = int(lengths.sum())
        while self.used + total > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        while known + n + 1 > len(self.starts):
            self.starts = np.concatenate([self.starts, np.zeros_like(self.starts)])
        self.ids[self.used : self.used + total] = np.fromiter((i for e in encoded for i in e), np.uint32, total)
        self.starts[known + 1 : known + n + 1] = self.used + np.cumsum(lengths)
        self.used += total
        self.number.update(zip(pieces, range(known, known + n), strict=True))


def _cut(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Pieces without white space, and the number of pieces up to the end of each text."""
    data, offsets = words.utf8(texts)
    inside = words.SPACED[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | (_LETTERS[data[:-1]] & _PUNCTUATION[data[1:]])
    edges = offsets[:-1][np.diff(offsets) > 0]
    begins[edges] = inside[edges]
    # A letter keeps its case before a character that might be joined to it.
    upper = (data >= 0x41) & (data <= 0x5A)
    upper[:-1] &= data[1:] < 0x80
    starts = np.flatnonzero(begins[inside])
    bounds = np.append(starts, np.count_nonzero(inside)).astype(np.int32)
    pieces = pa.StringArray.from_buffers(len(starts), pa.py_buffer(bounds), pa.py_buffer((data + upper * np.uint8(32))[inside]))
    return pieces, np.searchsorted(np.flatnonzero(begins), offsets[1:])


class Encoder:
    """Encodes Arrow string arrays with a ``tokenizers`` file.

    Strings of special tokens in a text become their ids, as the library has it,
    or with ``plain`` ordinary text.
    """

    def __init__(self, path: str, plain: bool = False, max_pieces: int = MAX_PIECES) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = plain
        special = [] if plain else self.tokenizer.get_added_tokens_decoder().values()
        self.special = [token.content.lower() for token in special]
        apart, joined = self._encode(["Ab", "cd", "!", "ab Cd!"])[:3], self._encode(["ab Cd!"])[0]
        self.drops_space = sum(apart, []) == joined
        self.max_pieces = max_pieces
        self.first, self.later = _Store(), _Store()

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _look_up(self, pieces: pa.Array, store: _Store, prefix: str) -> np.ndarray:
        coded = pieces.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        new = [p for p in distinct if p not in store.number]
        for i in range(0, len(new), 10_000):
            part = new[i : i + 10_000]
            store.add(part, self._encode([prefix + p for p in part]))
        numbers = np.fromiter(map(store.number.__getitem__, distinct), np.int64, len(distinct))
        return numbers[coded.indices.to_numpy(zero_copy_only=False)]

    def encode(self, texts: pa.Array, end_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """All ids in one array, and each text's offset there (one more closes the last).

        ``end_id`` is appended to every text. Null counts as an empty text.
        """
        texts = pc.fill_null(texts, "")
        n = len(texts)
        whole = np.zeros(n, dtype=bool) if self.drops_space else pc.match_substring_regex(texts, _SPACE_RUN).to_numpy(zero_copy_only=False)
        lower = pc.ascii_lower(texts) if self.special else texts
        for token in self.special:
            whole = whole | pc.match_substring(lower, token).to_numpy(zero_copy_only=False)
        whole = np.flatnonzero(whole)
        if len(whole):
            rest = pc.if_else(pa.array(np.isin(np.arange(n), whole)), "", texts)
        else:
            rest = texts
        if max(len(self.later.number), len(self.first.number)) > self.max_pieces:
            self.first, self.later = _Store(), _Store()
        if self.drops_space:
            flat, ends = _cut(rest)
            is_head = np.ones(len(flat), dtype=bool)
        else:
            pieces = pc.split_pattern(rest, " ")
            ends = np.cumsum(pc.list_value_length(pieces).to_numpy(zero_copy_only=False), dtype=np.int64)
            flat = pieces.flatten()
            is_head = np.zeros(len(flat), dtype=bool)
            is_head[np.concatenate([[0], ends[:-1]]) if n else ends] = True
        begin, length = np.zeros(len(flat), np.int64), np.zeros(len(flat), np.int64)
        tables = []
        shift = 0
        for store, prefix, mask in ((self.first, "", is_head), (self.later, " ", ~is_head)):
            number = self._look_up(flat.filter(pa.array(mask)), store, prefix)
            begin[mask] = store.starts[number] + shift
            length[mask] = store.starts[number + 1] - store.starts[number]
            tables.append(store)
            shift += store.used
        stop = np.cumsum(length)
        total = int(stop[-1]) if len(stop) else 0
        at = np.repeat(begin - (stop - length), length) + np.arange(total)
        in_first = at < tables[0].used
        ids = np.empty(total, np.uint32)
        ids[in_first] = tables[0].ids[at[in_first]]
        ids[~in_first] = tables[1].ids[at[~in_first] - tables[0].used]
        offsets = np.concatenate([[0], np.concatenate([[0], stop])[ends]]) if n else np.zeros(1, np.int64)
        if len(whole) or end_id is not None:
            ids, offsets = self._complete(texts, whole, ids, offsets, end_id)
        return ids, offsets

    def _complete(self, texts, whole, ids, offsets, end_id):
        """Put in the texts that were encoded whole, and the end ids."""
        n, tail = len(texts), int(end_id is not None)
        lengths = np.diff(offsets)
        encoded = dict(zip(whole.tolist(), self._encode(texts.take(pa.array(whole)).to_pylist()), strict=True))
        sizes = lengths + tail
        for i, e in encoded.items():
            sizes[i] = len(e) + tail
        new_offsets = np.concatenate([[0], np.cumsum(sizes)])
        out = np.full(int(new_offsets[-1]), end_id or 0, np.uint32)
        out[np.repeat(new_offsets[:-1] - offsets[:-1], lengths) + np.arange(len(ids))] = ids
        for i, e in encoded.items():
            out[new_offsets[i] : new_offsets[i] + len(e)] = e
        assert len(new_offsets) == n + 1
        return out, new_offsets


@lru_cache(maxsize=2)
def encoder(path: str, plain: bool = False) -> Encoder:
    """This Python worker's encoder for a file; what it has encoded serves later tasks too."""
    return Encoder(path, plain)
