"""Ready-made runs of the corpus operators over the tables in a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shoptally.llm import (bpe, exact, main_text, mixing, near, quality, ranked_search, secret_scan, sharding, site_lines,
                           token_files)


def tokenizer_file(name: str) -> str:
    """A tokenizer's file in the folder that TOKENIZER_DIR names."""
    return f"file://{os.path.join(os.environ['TOKENIZER_DIR'], name)}"


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    return quality.judge_quality(table(spark, root, "documents"), table(spark, root, "labels"))


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    return exact.exact_copies(table(spark, root, "documents"))


def pages_without_site_lines(spark: SparkSession, root: str) -> DataFrame:
    return site_lines.drop_site_lines(table(spark, root, "pages"))


def token_files_index(spark: SparkSession, root: str) -> DataFrame:
    return token_files.encode_to_files(table(spark, root, "documents"), tokenizer_file("word_bpe_49k.json"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    return mixing.mix(table(spark, root, "documents")).drop("copies")


def shard_plan(spark: SparkSession, root: str) -> DataFrame:
    return sharding.shard_plan(table(spark, root, "documents"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return near.near_duplicates(table(spark, root, "documents"))


def secrets(spark: SparkSession, root: str) -> DataFrame:
    return secret_scan.secret_report(table(spark, root, "documents"))


def byte_tokens(spark: SparkSession, root: str) -> DataFrame:
    return bpe.token_digests(table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))


def article_texts(spark: SparkSession, root: str) -> DataFrame:
    return main_text.main_texts(table(spark, root, "pages"))


def benchmark_search(spark: SparkSession, root: str) -> DataFrame:
    return ranked_search.ranked_documents(table(spark, root, "documents"), table(spark, root, "benchmark"))
