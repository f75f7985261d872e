"""Packed sequences hold every token once, in full sequences."""

from __future__ import annotations

import random

import numpy as np
from tokenizers import Tokenizer

from shardstream.llm.packing import Packer, pack_documents, packed_sequences
from shardstream.llm.tokens import tokenizer_file

FILE = "byte_bpe_50k.json"


def test_packer_covers_documents_and_fills_sequences():
    random.seed(3)
    lengths = [random.choice([1, 5, 300, 511, 512, 700, 1025, 2048, 9000]) for _ in range(500)]
    packer = Packer((512, 1024, 2048), 8, task=2)
    for doc, n in enumerate(lengths):
        packer.add(doc, n)
        if doc % 50 == 0:
            packer.pack(last=False)
    packer.pack(last=True)
    covered = {d: [] for d in range(len(lengths))}
    sequences, steps = {}, {}
    for doc, start, stop, sequence, offset, tier, step in packer.out:
        covered[doc].append((start, stop))
        sequences.setdefault((sequence, tier), []).append((offset, stop - start))
        steps.setdefault(step, set()).add((sequence, tier))
    for doc, n in enumerate(lengths):
        spans = sorted(covered[doc])
        assert [s[0] for s in spans] == [0, *[s[1] for s in spans[:-1]]] and spans[-1][1] == n
    short = 0
    for (_, tier), pieces in sequences.items():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= tier
        short += at < tier
    assert short <= 1
    for members in steps.values():
        assert len({tier for _, tier in members}) == 1
        assert sum(tier for _, tier in members) <= 8 * 2048


def test_pieces_hold_the_tokenizers_ids(spark):
    rows = [(1, "one two  three"), (2, None), (3, ""), (None, "no id"), (1, "one two  three"), (4, "long " * 5000), (5, "   x")]
    df = spark.createDataFrame([(i, t, 7) for i, t in rows], "doc_id int, text string, length int")
    path = tokenizer_file(FILE)
    got = {}
    for r in pack_documents(df, path).collect():
        assert len(r.ids) == 4 * r.length
        got.setdefault((r.doc_id, r.doc_tokens), []).append((r.start, np.frombuffer(r.ids, "<u4").tolist()))
    plain = Tokenizer.from_file(path)
    for doc_id, text in rows:
        expected = plain.encode(text or "", add_special_tokens=False).ids + [1]
        pieces = sorted(got[doc_id, len(expected)])
        copies = sum(r == (doc_id, text) for r in rows) if text else 1
        assert sum(len(p[1]) for p in pieces) == copies * len(expected)
        if copies == 1:
            if (doc_id, text) == (2, None) or text == "":
                assert [p[1] for p in pieces] == [[1]]
            else:
                assert [i for p in pieces for i in p[1]] == expected
    assert pack_documents(df.limit(0), path).count() == 0


def test_corpus_has_little_padding(spark, small_dir):
    rows = packed_sequences(spark, small_dir).collect()
    used = {}
    for r in rows:
        used[r.sequence_id] = used.get(r.sequence_id, 0) + r.length
    full = sum(n if n & (n - 1) == 0 else 2048 for n in used.values())
    assert sum(used.values()) > 0.98 * full
