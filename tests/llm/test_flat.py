"""Documents of flat token files are counted across blocks."""

from __future__ import annotations

import random

import numpy as np

from shardstream.llm.flat import count_tokens


def test_documents_across_blocks(spark, tmp_path):
    random.seed(5)
    files = {
        "a.bin": [random.choice([1, 2, 7, 40, 400]) for _ in range(200)],
        "b.bin": [3000],
        "c.bin": [],
        "d.bin": [1] * 50,
    }
    expected = []
    for name, lengths in files.items():
        ids = [i for n in lengths for i in [random.randrange(9) for _ in range(n - 1)] + [9]]
        if name == "a.bin":
            ids += [3, 3]  # the last document was cut short
        np.array(ids, "<u2").tofile(tmp_path / name)
        expected += [(name, k, n, True) for k, n in enumerate(lengths)]
    expected.append(("a.bin", 200, 2, False))
    got = count_tokens(spark, str(tmp_path), separator=9, block_bytes=101).collect()
    assert sorted((r.file.rsplit("/", 1)[1], r.document, r.n_tokens, r.finished) for r in got) == sorted(expected)
