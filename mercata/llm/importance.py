"""Draw documents that read like a target collection, by the weight of their words and word pairs.

Every run of one or two words falls into one of a fixed number of buckets. A bucket's gain says how much
more often the target uses it than the documents do; a document weighs the mean gain of its runs. Noise
that depends on the document alone turns the highest scores into a weighted sample without replacement.
"""

from __future__ import annotations

from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.ranking import sequence_ids
from ..session import stored
from .words import text_slices

#: Runs of ASCII digits, lower-case letters and all signs beyond ASCII.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@lru_cache(maxsize=1)
def _splitter():
    from tokenizers import Regex
    from tokenizers.pre_tokenizers import Split

    return Split(Regex(WORD_PATTERN), behavior="removed", invert=True)


def word_offsets(text: str) -> tuple[str, list[tuple[int, int]]]:
    """The text with A-Z in lower case, and the first and last offset of each of its words."""
    lowered = text.encode().lower().decode()
    return lowered, [span for _, span in _splitter().pre_tokenize_str(lowered)]


def run_buckets(text: str, buckets: int) -> tuple[int, np.ndarray]:
    """Number of words, and the bucket of every run of one or two consecutive words.

    A window of two offset pairs goes over the text; a run's checksum continues that of its first word.
    """
    lowered, offsets = word_offsets(text)
    words = [lowered[a:b].encode() for a, b in offsets]
    single = list(map(crc32, words))
    double = list(map(crc32, [b" " + word for word in words[1:]], single))
    return len(words), np.array(single + double, np.uint32) % np.uint32(buckets)


def _runs(buckets: int):
    def run(batches):
        for part in text_slices(batches, "text"):
            found = [run_buckets(text or "", buckets) for text in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id"), pa.array([n for n, _ in found], pa.int64()),
                pa.array([runs.astype("<u4").tobytes() for _, runs in found], pa.binary())], ["doc_id", "n_words", "runs"])

    return run


def document_runs(docs: DataFrame, buckets: int) -> DataFrame:
    """Words and bucketed runs of every whole text, as little-endian unsigned 32-bit numbers."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string").alias("text")) \
        .mapInArrow(_runs(buckets), f"doc_id {kind}, n_words bigint, runs binary")


def bucket_counts(runs: DataFrame, buckets: int) -> np.ndarray:
    """How often each bucket occurs. Tasks send one histogram each into a sum per bucket."""

    def histogram(batches):
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for row in batch.column(0):
                counts += np.bincount(np.frombuffer(row.as_buffer(), "<u4"), minlength=buckets)
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found])], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for bucket, n in runs.select("runs").mapInArrow(histogram, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandfold log ratio of each bucket's smoothed shares in target and source, rounded down."""
    buckets = len(source)
    s, t = source.astype(float), target.astype(float)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + buckets) / ((s + 1) * (t.sum() + buckets)))).astype(np.int64)


def _weights(gains: np.ndarray):
    def run(batches):
        for batch in batches:
            rows = [np.frombuffer(row.as_buffer(), "<u4") for row in batch.column("runs")]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), batch.column("n_words"), pa.array([len(r) for r in rows], pa.int64()),
                pa.array([int(gains[r].sum()) // len(r) if len(r) else 0 for r in rows], pa.int64())],
                ["doc_id", "n_words", "n_features", "weight"])

    return run


def resample_towards(docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20,
                     buckets: int = 10_000, seed: int = 7) -> DataFrame:
    """Weight, score and place in the draw of every document.

    Takes ``doc_id`` and ``text`` of ``docs`` and ``text`` of ``target``. Of the documents with at least
    ``min_words`` words, ``percent`` in a hundred are drawn, highest score first, ties to the smaller id;
    ``rank`` is null for all others. A null or empty text has weight 0. Repeated rows each count and get
    a row each; a missing id is scored like an empty one and comes last among ties. With an empty target,
    common buckets lose weight. Only the gains, one number per bucket, pass through the driver.
    """
    runs = stored(document_runs(docs, buckets), "word-runs")
    wanted = document_runs(target.select(F.lit(0).alias("doc_id"), "text"), buckets)
    gains = bucket_gains(bucket_counts(runs, buckets), bucket_counts(wanted, buckets))
    kind = runs.schema["doc_id"].dataType.simpleString()
    weighed = runs.mapInArrow(_weights(gains), f"doc_id {kind}, n_words bigint, n_features bigint, weight bigint")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    scored = stored(weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(share)))), "importance")
    fit = scored.where(F.col("n_words") >= min_words)
    drawn = percent * fit.count() // 100
    ranked = sequence_ids(fit, [F.desc("score"), F.asc_nulls_last("doc_id")], 0, "place") \
        .withColumn("rank", F.when(F.col("place") <= drawn, F.col("place")))
    others = scored.where(F.col("n_words") < min_words).withColumn("rank", F.lit(None).cast("bigint"))
    columns = ["doc_id", "n_features", "weight", "score", "rank"]
    return ranked.select(columns).unionByName(others.select(columns))
