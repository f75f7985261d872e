"""Token folders give back exactly the ids that were written."""

from __future__ import annotations

import zlib

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shardstream.llm.planes import from_planes, read_documents, to_planes, write_tokens
from shardstream.llm.tokens import tokenizer_file
from shardstream.session import run_dir


@given(st.lists(st.integers(0, 2**32 - 1), max_size=70), st.sampled_from(["bit", "byte"]))
def test_planes_round_trip(ids, unit):
    ids = np.array(ids, np.uint32)
    assert from_planes(to_planes(ids, unit), len(ids), unit).tolist() == ids.tolist()


@pytest.mark.parametrize("unit", ["bit", "byte"])
def test_documents_read_back(spark, unit):
    rows = [(5, "five words are in here"), (2, None), (9, ""), (None, "without an id"), (1, "Long text, " * 300), (7, "É a  b   c")]
    rows += [(i, f"row {i}") for i in range(20, 60)] + [(5, "five words are in here")]
    path = run_dir(spark, "planes_test")
    df = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, part int")
    file = tokenizer_file("word_bpe_49k.json")
    write_tokens(df, file, path, chunk_ids=64, unit=unit)
    plain = Tokenizer.from_file(file)
    expected, start = [], 0
    for doc_id, text in sorted(rows, key=lambda r: -1 if r[0] is None else r[0]):
        ids = np.array(plain.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    got = [tuple(r) for r in read_documents(spark, path, unit).orderBy("start").collect()]
    assert got == expected
    index = spark.read.parquet(f"{path}/index").orderBy("start").collect()
    assert sum(r.n_ids for r in index) == start and index[0].start == 0


def test_empty_table(spark):
    path = run_dir(spark, "planes_test")
    write_tokens(spark.createDataFrame([], "doc_id long, text string"), tokenizer_file("word_bpe_49k.json"), path)
    assert read_documents(spark, path).count() == 0
