"""From raw documents to packed training sequences, one stored stage after another.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame. It is written
as Parquet, and the next stage reads that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shardstream.llm.benchmark_overlap import clean_documents
from shardstream.llm.lines import drop_shared_lines
from shardstream.llm.near_copies import keep_one_of_each
from shardstream.llm.packing import pack_documents, with_digest
from shardstream.llm.quality import keep_good
from shardstream.llm.tokens import tokenizer_file
from shardstream.session import run_dir


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Reject documents that are too short, too repetitive or outliers of their language and source."""
    return keep_good(docs)


def lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop long lines that many documents share."""
    return drop_shared_lines(docs).select(*docs.columns)


def copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return keep_one_of_each(docs)


def benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that hold benchmark passages."""
    return clean_documents(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return with_digest(pack_documents(docs, tokenizer_file("byte_bpe_50k.json")))


STAGES = [("quality", quality), ("lines", lines), ("copies", copies), ("benchmark", benchmark), ("packing", packing)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    path = run_dir(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{path}/{name}")
        docs = spark.read.parquet(f"{path}/{name}")
    return docs
