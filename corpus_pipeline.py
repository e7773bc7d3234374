"""Clean a document collection for training and encode it, stage by stage.

Each stage reads what the one before it wrote. Toxic documents, further copies of near duplicates and
documents with benchmark passages are dropped; personal data is masked; the rest is encoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercata.llm.byte_pairs import encode_texts
from mercata.llm.contamination import benchmark_leaks
from mercata.llm.personal_data import mask_personal_data
from mercata.llm.queries import tokenizer_file
from mercata.llm.shingle_join import near_duplicate_groups
from mercata.llm.toxicity import learn_toxicity, score_toxicity
from mercata.session import stored

TOXIC_SCORE = 0.3


def _without(docs: DataFrame, dropped: DataFrame, name: str) -> DataFrame:
    """Documents whose id is not in ``dropped``; rows without an id stay."""
    return docs.join(stored(dropped.select("doc_id").distinct(), name), "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that a model of the labelled ones does not find toxic."""
    model = learn_toxicity(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return score_toxicity(docs, model).where(F.col("score") < TOXIC_SCORE).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group."""
    return _without(docs, near_duplicate_groups(docs).where("component_id < doc_id"), "near-duplicates")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without a benchmark text or its close paraphrase."""
    return _without(docs, benchmark_leaks(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet")), "benchmark-leaks")


def mask_private(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents with personal data masked and ``n_chars`` counted anew."""
    return mask_personal_data(docs).withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Byte-pair token ids of every document."""
    return encode_texts(docs, tokenizer_file("byte_bpe_50k.json")).select(
        "doc_id", "token_ids", F.size("token_ids").alias("n_tokens"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", mask_private),
    ("encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run all stages over ``documents``; each result is written and read again."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
