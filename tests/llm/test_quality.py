"""Quality counts against plain Python, and outliers among made-up documents."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from shardstream.llm.quality import fit, judge, keep_good, quality_rules, with_statistics
from shardstream.operators.joins import bounded


def counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated), failed
    )


COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]


def test_counts(spark):
    random.seed(1)
    texts = [None, "", " ", "a", "a b", "a a a a", "\n\n x\n x\n\tx", "\x0b a\x0cb\r\nc d 😀# <é>", "a b c a b c d b c d"]
    texts += [random.choice([" ", "\n", ""]).join(random.choice(["a", "b ", "c\n", "É|", " d"]) for _ in range(n)) for n in range(0, 300, 7)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    got = {r.i: tuple(r[c] for c in COUNTS) for r in with_statistics(df).collect()}
    assert got == {i: counts(t) for i, t in enumerate(texts)}


def test_junk_is_rejected_and_clean_documents_stay(spark):
    random.seed(6)
    word = lambda: "".join(random.choice("abcdefghij") for _ in range(random.randint(1, 9)))
    rows = []
    for i in range(900):
        words = [word() for _ in range(random.randint(60, 900))]
        junk = i % 10 == 0
        text = " | ".join(words) if junk else " ".join(words)
        rows.append((i, text, "en", random.choice(["hot", "hot", "b", None]), junk, 0.5))
    rows += [(1000, None, None, None, True, 0.0), (1001, "", "en", "b", True, 0.0)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, junk boolean, distance double")
    kept = keep_good(df)
    assert kept.columns == df.columns
    assert {r.doc_id for r in kept.collect()} == {r[0] for r in rows if not r[4]}
    assert keep_good(df.limit(0)).count() == 0


def test_few_documents_of_rare_languages_are_judged(spark):
    random.seed(12)
    say = lambda between: between.join("".join(random.choice("abcdefghij") for _ in range(random.randint(1, 9))) for _ in range(300))
    rows = [(i, say(" "), "en", "a") for i in range(300)] + [(1000 + i, say(" "), f"rare{i}", "b") for i in range(9)] + [(2000, say(" | "), "rare1", "b")]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    assert {r.doc_id for r in keep_good(df).collect()} == {r[0] for r in rows} - {2000}


def test_estimates_ignore_the_outliers(spark):
    random.seed(9)
    rows = [(random.gauss(5, 1) if i % 5 else 50.0, "en", "s") for i in range(2000)]
    df = spark.createDataFrame(rows, "x_length double, lang string, source string").withColumns(
        {x: F.randn(3) * 0 for x in ("x_word", "x_symbols", "x_lines", "x_repeats", "x_capitals")}
    ).withColumn("base_failed", F.lit(False))
    found = fit(df).first()
    assert abs(found.m_0 - 5) < 0.2 and 0.5 < found.r_0_0 < 1.0
    judged = judge(df.withColumn("far", F.col("x_length") > 40), bounded(fit(df)))
    assert judged.where("kept = far").count() == 0


def test_corpus(spark, small_dir):
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    rows = quality_rules(spark, small_dir).collect()
    assert {r.doc_id: tuple(r[c] for c in COUNTS) for r in rows} == {i: counts(t) for i, t in docs.items()}
    assert not any(r.kept and r.base_failed for r in rows)
