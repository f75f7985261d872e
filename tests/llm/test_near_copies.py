"""Near copies against all pairs, and components of made-up graphs."""

from __future__ import annotations

import random
import re

import pytest

from shardstream.llm.components import components
from shardstream.llm.near_copies import keep_one_of_each, near_copies, near_copy_classes, shortest_prefix


def shingles(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def expected(docs):
    """Class and number of links of each document, by comparing all pairs."""
    sets = [shingles(t) for _, t in docs]
    ids = [-1 if i is None else i for i, _ in docs]
    parent, links = list(range(len(docs))), [0] * len(docs)

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i in range(len(docs)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and both >= 0.8 * (len(sets[i]) + len(sets[j]) - both):
                links[i] += 1
                links[j] += 1
                a, b = root(i), root(j)
                if a != b:
                    parent[a] = b
    least = {}
    for i, x in enumerate(ids):
        least[root(i)] = min(x, least.get(root(i), x))
    return sorted((x, least[root(i)], links[i]) for i, x in enumerate(ids))


def edited(words, n):
    words = list(words)
    for _ in range(n):
        words[random.randrange(len(words))] = f"new{random.randrange(10**6)}"
    return " ".join(words)


def made_up(seed=3):
    random.seed(seed)
    docs = []
    for group in range(40):
        base = [f"w{random.randrange(5000)}" for _ in range(random.choice([3, 8, 60, 300]))]
        docs += [(len(docs) + k, edited(base, random.choice([0, 0, 1, 2, 9]))) for k in range(random.choice([1, 2, 5]))]
    return docs


def test_matches_all_pairs(spark):
    docs = made_up()
    docs += [(1000, None), (1001, ""), (1002, " \n"), docs[5], (None, docs[6][1]), (docs[7][0], "another text"), (1003, docs[8][1].replace(" ", "\n"))]
    df = spark.createDataFrame([(*d, 5, "x") for d in docs], "doc_id long, text string, row int, node string")
    got = sorted((r.doc_id if r.doc_id is not None else -1, r.class_id if r.class_id is not None else -1, r.n_links) for r in near_copies(df).collect())
    assert got == expected(docs)
    kept = keep_one_of_each(df)
    assert kept.columns == df.columns
    heads = near_copies(df).where("first").distinct().collect()
    number = lambda rows: sorted(-1 if r.doc_id is None else r.doc_id for r in rows)
    assert number(kept.collect()) == number(heads)
    assert near_copies(df.limit(0)).count() == 0


def test_large_group_is_one_class(spark):
    random.seed(5)
    base = [f"w{random.randrange(5000)}" for _ in range(300)]
    docs = [(i, edited(base, 4)) for i in range(400)] + [(1000 + i, edited([f"v{i}-{k}" for k in range(200)], 1)) for i in range(50)]
    rows = near_copies(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r.class_id for r in rows if r.doc_id < 1000} == {0}
    assert all((r.class_id, r.n_links) == (r.doc_id, 0) for r in rows if r.doc_id >= 1000)


def test_crowds_match_all_pairs(spark, monkeypatch):
    """Every text of a large group counts all its links, and pairs among texts just below the threshold are found."""
    monkeypatch.setattr("shardstream.llm.near_copies.PART_TEXTS", 150)
    random.seed(8)
    base = [f"w{random.randrange(5000)}" for _ in range(300)]
    docs = [(i, edited(base, 3)) for i in range(500)]
    docs += [(500 + i, docs[i][1]) for i in range(20)]
    page = [f"p{i}" for i in range(200)]
    for i in range(0, 400, 2):  # pages of one template, 0.7 alike; each two have more in common
        own = [*page, *(f"own{i}-{k}" for k in range(40))]
        docs += [(1000 + i, " ".join(own)), (1001 + i, " ".join([*own[:-15], *(f"new{i}-{k}" for k in range(15))]))]
    rows = near_copies(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.class_id, r.n_links) for r in rows) == expected(docs)
    assert len({r.class_id for r in rows}) == 201


def test_prefix_is_shortened_for_recall():
    assert shortest_prefix(0.8, 0.9, 12, 8) > shortest_prefix(0.8, 0.999, 12, 8) >= 3
    assert shortest_prefix(0.8, 0.999999, 12, 8) < 3


@pytest.mark.parametrize("shape", ["path", "random"])
def test_components(spark, shape):
    random.seed(1)
    if shape == "path":
        order = random.sample(range(60), 60)
        links = list(zip(order, order[1:]))
    else:
        links = [(random.randrange(80), random.randrange(80)) for _ in range(60)] + [(3, 3)]
    group = {x: {x} for pair in links for x in pair if pair[0] != pair[1]}
    for a, b in links:
        if a != b and group[a] is not group[b]:
            group[a] |= group[b]
            for x in group[b]:
                group[x] = group[a]
    got = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {x: min(g) for x, g in group.items()}


def test_corpus(spark, small_dir):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()]
    assert sorted(tuple(r) for r in near_copy_classes(spark, small_dir).collect()) == expected(docs)
