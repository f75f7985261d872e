"""Ids equal those that the tokenizers library gives for whole texts."""

from __future__ import annotations

from functools import lru_cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shardstream.llm.tokens import encoder, tokenizer_file

FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
PARTS = ["<|endoftext|>", "<|ENDOFTEXT|>", "<|startoftext|>", " ", "  ", "\n", "\t ", "don't", "DON'T", "'s", "...'ll", "J̌", "ǰ", "Å", "É", "İ", "Σ"]
PARTS += ["word", "Word,", "(x)", "12.5", "…", "\x1c", " ", " ", "_a", "漢字", "🙂", "#", "'"]
load = lru_cache(Tokenizer.from_file)
text = st.one_of(st.lists(st.sampled_from(PARTS), max_size=9).map("".join), st.text(max_size=12))


@pytest.mark.parametrize("plain", [False, True])
@pytest.mark.parametrize("file", FILES)
@settings(max_examples=100, deadline=None)
@given(texts=st.lists(st.one_of(st.none(), text), max_size=6))
def test_ids_are_those_of_whole_texts(file, plain, texts):
    path = tokenizer_file(file)
    library = load(path)
    library.encode_special_tokens = plain
    ids, offsets = encoder(path, plain).encode(pa.array(texts, pa.string()), 1)
    got = [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:], strict=False)]
    assert got == [library.encode(t or "", add_special_tokens=False).ids + [1] for t in texts]
