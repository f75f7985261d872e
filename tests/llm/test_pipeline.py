"""All stages of the corpus pipeline, on a whole folder and on an empty table."""

from __future__ import annotations

import corpus_pipeline
from shardstream.llm.benchmark_overlap import with_overlap
from shardstream.llm.secrets import candidates


def test_stages_keep_columns_and_pack_what_is_left(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:2]:
        assert stage(spark, docs, small_dir).columns == docs.columns, name
    packed = corpus_pipeline.run(spark, small_dir)
    assert 0 < packed.select("doc_id").distinct().count() < docs.count()


def test_empty_table(spark, small_dir, tmp_path):
    spark.read.parquet(f"{small_dir}/documents.parquet").limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{small_dir}/benchmark.parquet").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_items_without_an_id_hit_words(spark):
    docs = spark.createDataFrame([(1, "one two three")], "doc_id long, text string")
    items = spark.createDataFrame([(None, "Two"), ("b", "three")], "item_id string, text string")
    found = with_overlap(docs, items).first().overlap
    assert (found.hits, found["items"]) == ([1, 2], ["b"])


def test_candidates_beside_known_spans():
    """The strings are made up for this test."""
    text = "a8Fk29dLq0Zx7Rb3Vn5Tm1Wc " * 3
    assert [c[:2] for c in candidates(text, [(20, 0, 30), (3, 1, 5)])] == [(50, 74)]
