"""Each job of this package over the whole of its table, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from .byte_pairs import token_digests
from .contamination import benchmark_leaks
from .hilbert_shards import document_shards
from .importance import resample_towards
from .personal_data import personal_data_spans
from .phrases import collocations
from .recursive_pairs import rank_token_digests
from .shingle_join import near_duplicate_groups
from .token_files import token_file_digests
from .toxicity import document_toxicity
from .url_rules import judge_urls, rule_table
from .vector_search import nearest_vectors


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A tokenizer's file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicate_groups(_table(spark, tables_dir, "documents"))


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every document in 24 training shards."""
    return document_shards(_table(spark, tables_dir, "documents"))


def document_token_files(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token files of all documents, described as they are read back."""
    return token_file_digests(_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json", tokenizer_dir))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict of the site rules on every crawled page."""
    return judge_urls(_table(spark, tables_dir, "pages"), rule_table(spark))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    return document_toxicity(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Byte-pair tokens of every document, with the round trip's digest."""
    return token_digests(_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json", tokenizer_dir))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    return nearest_vectors(_table(spark, tables_dir, "embeddings"))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data_spans(_table(spark, tables_dir, "documents"))


def leaked_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold benchmark texts."""
    return benchmark_leaks(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def documents_like_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quarter of the documents, drawn by how much they read like the benchmark texts."""
    return resample_towards(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def document_rank_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document by a rank file, with the decoded text's digest."""
    return rank_token_digests(_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_dir))


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language."""
    return collocations(_table(spark, tables_dir, "documents"))
