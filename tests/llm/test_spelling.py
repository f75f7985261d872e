"""Near words and their forms against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from shardstream.llm import spelling


def near(a, b):
    """Whether one letter put in, left out or replaced turns ``a`` into ``b``."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    if len(a) > len(b):
        a, b = b, a
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


@given(st.sets(st.text("abé", min_size=1, max_size=7), min_size=1, max_size=25), st.lists(st.text("abéx", min_size=1, max_size=7), max_size=9), st.integers(0, 4))
def test_search_finds_all_words_with_one_edit_after_the_exact_part(words, searched, exact):
    words, searched = sorted(words), sorted(set(searched) | words)
    exact = np.array([min(exact, len(w)) for w in searched], np.int64)
    a, b = spelling.Index(words).search(searched, exact)
    want = {
        (i, j) for i, w in enumerate(searched) for j, v in enumerate(words) if v[: exact[i]] == w[: exact[i]] and near(w[exact[i] :], v[exact[i] :])
    }
    assert set(zip(a.tolist(), b.tolist(), strict=True)) == want and len(a) == len(want)


def expected(counts):
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    rows = {}
    for w, n in words.items():
        others = sorted((-m, v) for v, m in words.items() if near(w, v))
        form = others[0] if others and -others[0][0] >= 5 * n else None
        rows[w] = (form and form[1], n, len(others), form and -form[0])
    def root(w):
        return root(rows[w][0]) if rows[w][0] else w
    return sorted((w, str(f), root(w), n, m, str(k)) for w, (f, n, m, k) in rows.items())


@pytest.mark.parametrize("block", [7, 20_000])
def test_matches_all_pairs(spark, block, monkeypatch):
    monkeypatch.setattr(spelling, "BLOCK", block)
    random.seed(3)
    counts = {"letter": 900, "lettre": 30, "lettor": 150, "lettors": 20, "letors": 5, "lettér": 5, "short": 50, "rare words": 4, "x" * 3000: 5, "x" * 2999: 25}
    for _ in range(150):
        word = list(random.choice(["letter", "prefixed", "préfixes", "aaaaaaa"]))
        for _ in range(random.choice([1, 1, 2])):
            word[random.randrange(len(word))] = random.choice("abxé")
        counts.setdefault("".join(word), random.choice([4, 5, 6, 40]))
    words = spark.createDataFrame([(w, 1, n) for w, n in counts.items()], "word string, n int, times int")
    words = words.selectExpr("word", "n", "explode(sequence(1, times)) form").unionByName(spark.createDataFrame([(None, 1, 1)], "word string, n int, form int"))
    got = sorted((r.word, str(r.form), r.root, r.n, r.n_near, str(r.form_n)) for r in spelling.spelling_variants(words).collect())
    assert got == expected(counts)
    assert spelling.spelling_variants(words.limit(0)).count() == 0


def test_words_of_texts(spark):
    docs = spark.createDataFrame([(1, "Été d'hiver, ABC_déf 3ème\nœuf"), (2, None), (3, "")], "doc_id long, text string")
    assert [r.word for r in spelling.words_of(docs).collect()] == ["Été", "d", "hiver", "abc", "déf", "ème", "uf"]
