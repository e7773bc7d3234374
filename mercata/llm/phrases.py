"""Phrases whose words keep company, counted by dynamic itemset counting.

The texts lie in a few shards that are scanned in turn, again and again. Single words are counted from the
first scan. A longer phrase joins the count at the next scan once both of its parts, all words but the last
and all but the first, have been seen often enough, and leaves it after one full cycle. So phrases of all
lengths are counted side by side, and rare ones are never counted.
"""

from __future__ import annotations

from zlib import compress, crc32, decompress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..session import scratch_dir
from .words import text_slices

PIECE_ENDS = r"[.,;:!?\n\v\f\r]"
#: The set of phrases seen often enough is sent to the tasks as a bitmap of checksums. A phrase that only
#: shares its checksum with such a one is counted needlessly; results do not change.
_FILTER_BITS = 26
_BLOCK_BITS = 15


def _has(seen: np.ndarray, phrases: pa.Array) -> np.ndarray:
    """Which phrases' checksums are in a bitmap."""
    at = np.fromiter(map(crc32, phrases.cast(pa.binary()).to_pylist()), np.int64, len(phrases)) & (8 * len(seen) - 1)
    return (seen[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)


def _words(part: pa.RecordBatch) -> tuple[pa.Array, pa.Array, np.ndarray]:
    """The words of some texts, and the language and piece that each is in."""
    def split(rows):
        return rows.flatten(), np.repeat(np.arange(len(rows)), pc.list_value_length(rows).to_numpy(zero_copy_only=False))

    lowered = pc.ascii_lower(part.column("text").cast(pa.large_string()).fill_null(""))
    pieces, text = split(pc.split_pattern_regex(pc.replace_substring(lowered, "\t", " "), PIECE_ENDS))
    words, piece = split(pc.split_pattern(pieces, " "))
    real = pc.not_equal(words, "")
    words, piece = words.filter(real), piece[real.to_numpy(zero_copy_only=False)]
    lang = part.column("lang").cast(pa.large_string())
    return words, lang.take(pa.array(text[piece])), piece


def _count(seen: bytes | None, done: bytes | None, first_cycle: bool, longest: int):
    """Count the active phrases of one shard.

    A phrase is active when both parts are in ``seen`` and not both in ``done``, the bitmap one cycle ago.
    Bitmaps travel compressed, since most hold few phrases.
    """
    def bits(packed):
        return None if packed is None else np.frombuffer(decompress(packed), np.uint8)

    def rows(keys, counts, length):
        return pa.RecordBatch.from_arrays([keys.cast(pa.string()), pa.array(np.full(len(keys), length, np.int32)),
                                           pa.array(counts.astype(np.int64))], ["phrase", "n_words", "n"])

    def run(batches):
        often, finished = bits(seen), bits(done)
        for part in text_slices(batches, "text"):
            words, langs, piece = _words(part)
            if first_cycle:
                all_words = langs.dictionary_encode()
                yield rows(all_words.dictionary, np.bincount(all_words.indices.to_numpy()), 0)
            keys = pc.binary_join_element_wise(langs, words, pa.scalar("", words.type))
            # where phrases of the present length start, and their text
            start = np.arange(len(words))
            for length in range(1, longest + 1):
                coded = keys.dictionary_encode()
                codes, phrases = coded.indices.to_numpy(), coded.dictionary
                if length == 1:
                    active = np.full(len(codes), first_cycle)
                counts = np.bincount(codes[active], minlength=len(phrases))
                found = np.flatnonzero(counts)
                if len(found):
                    yield rows(phrases.take(pa.array(found)), counts[found], length)
                if often is None or length == longest or not len(codes):
                    break
                now, old = np.zeros(len(words) + 1, bool), np.zeros(len(words) + 1, bool)
                now[start] = _has(often, phrases)[codes]
                if finished is not None:
                    # a phrase that is still being counted was no part a cycle ago, even if its checksum was there
                    old[start] = _has(finished, phrases)[codes] & ~active
                # both parts often enough, and the last word in the same piece
                last = start + length
                grows = now[start] & now[start + 1] & (piece[np.minimum(last, len(piece) - 1)] == piece[start]) & (last < len(piece))
                keys = pc.binary_join_element_wise(keys.filter(pa.array(grows)), words.take(pa.array(last[grows])), pa.scalar(" ", words.type))
                start = start[grows]
                active = ~(old[start] & old[start + 1])

    return run


def _bitmap(frequent: DataFrame) -> bytes:
    """Checksums of all phrases in a bitmap of fixed size, put together on the cluster."""
    at = F.crc32(F.col("phrase").cast("binary")).bitwiseAND(F.lit((1 << _FILTER_BITS) - 1))
    blocks = frequent.groupBy(F.shiftright(at, _BLOCK_BITS).alias("block")) \
        .agg(F.bitmap_construct_agg(at.bitwiseAND(F.lit((1 << _BLOCK_BITS) - 1))).alias("bits"))
    out = np.zeros(1 << (_FILTER_BITS - 3), np.uint8)
    size = 1 << (_BLOCK_BITS - 3)
    for block, bits in blocks.collect():
        out[block * size:(block + 1) * size] = np.frombuffer(bits, np.uint8)
    return compress(out, 1)


def phrase_counts(docs: DataFrame, min_count: int, longest: int = 5, shards: int = 2) -> DataFrame:
    """``phrase`` (behind its language and a tab), ``n_words`` and ``n``.

    Holds every phrase of up to ``longest`` words that occurs ``min_count`` times, with its exact count. A
    phrase without words counts all words of its language.
    """
    spark = docs.sparkSession
    path = scratch_dir(spark, "phrases")
    docs.select(F.concat(F.coalesce(F.col("lang").cast("string"), F.lit("und")), F.lit("\t")).alias("lang"),
                F.col("text").cast("string").alias("text"),
                (F.monotonically_increasing_id() % shards).alias("shard")) \
        .write.partitionBy("shard").parquet(f"{path}/texts")
    texts = spark.read.schema("lang string, text string, shard int").parquet(f"{path}/texts")
    columns = "phrase string, n_words int, n bigint, since int"
    counts = spark.createDataFrame([], columns)
    frequent = (F.col("n_words") == 0) | (F.col("n") >= min_count)
    seen: list[bytes] = []
    while True:
        step = len(seen)
        now, done = seen[-1] if seen else None, seen[step - 1 - shards] if step > shards else None
        if step > shards and now == done:
            return counts.where(frequent).select("phrase", "n_words", "n")
        texts.where(F.col("shard") == step % shards).select("lang", "text") \
            .mapInArrow(_count(now, done, step < shards, longest), "phrase string, n_words int, n bigint") \
            .withColumn("since", F.lit(step)).unionByName(counts) \
            .groupBy("phrase", "n_words").agg(F.sum("n").alias("n"), F.min("since").alias("since")) \
            .where(frequent | (F.col("since") + shards - 1 > step)) \
            .write.parquet(f"{path}/counts-{step}")  # without the rare phrases that have had their cycle
        counts = spark.read.schema(columns).parquet(f"{path}/counts-{step}")
        seen.append(_bitmap(counts.where((F.col("n") >= min_count) & (F.col("n_words") < longest))))


def _part(first, size):
    """The key of some of a phrase's words."""
    return F.concat("lang", F.lit("\t"), F.array_join(F.slice("words", first, size), " "))


def collocations(docs: DataFrame, min_count: int = 100, longest: int = 5, top: int = 2000, absorbed_percent: int = 100) -> DataFrame:
    """The phrases of each language that bind their words most, with the counts behind their score.

    Takes ``text`` and ``lang``; a null language is ``und`` and a null text is empty. Repeated rows count
    each time. Phrases lie between punctuation marks and line ends, have 2 to ``longest`` words and occur at
    least ``min_count`` times. Of all cuts into two parts, the one that explains the phrase best counts. A
    phrase is left out if a longer one holds it in ``absorbed_percent`` of its occurrences. Without such
    phrases the result is empty.
    """
    counts = phrase_counts(docs, min_count, longest)
    name = F.substring_index("phrase", "\t", -1)
    split = counts.select(F.col("phrase").alias("key"), "n_words", "n", name.alias("phrase"),
                          F.expr("left(phrase, length(phrase) - length(substring_index(phrase, '\t', -1)) - 1)").alias("lang"))
    n_words = split.where("n_words = 0").select("lang", F.col("n").alias("total"))
    frequent = split.where("n_words > 0").select("key", F.col("n").alias("a"), "n_words", "phrase", "lang")
    longer = frequent.where("n_words > 1").withColumn("words", F.split("phrase", " "))

    cuts = longer.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("n_words") - 1))) \
        .withColumns({"first": _part(F.lit(1), F.col("k")), "rest": _part(F.col("k") + 1, F.col("n_words") - F.col("k"))})
    exact = {c: F.col(c).cast("decimal(18,0)") for c in ("a", "total", "l", "r")}
    scored = cuts.join(frequent.select(F.col("key").alias("first"), F.col("a").alias("l")), "first") \
        .join(frequent.select(F.col("key").alias("rest"), F.col("a").alias("r")), "rest").join(n_words, "lang") \
        .withColumns({f"{c}_": v for c, v in exact.items()}) \
        .withColumn("score", F.expr("(a_ * total_ * 1000bd) div (l_ * r_)")) \
        .groupBy("key", "lang", "phrase", "a", F.col("total").alias("n")) \
        .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("key", "lang", "phrase", "a", "n", "cut.*")

    inner = longer.where("n_words > 2").withColumn("size", F.explode(F.sequence(F.lit(2), F.col("n_words") - 1))) \
        .withColumn("at", F.explode(F.sequence(F.lit(1), F.col("n_words") - F.col("size") + 1))) \
        .groupBy(_part(F.col("at"), F.col("size")).alias("key")).agg(F.max("a").alias("around"))
    kept = scored.join(inner, "key", "left").where(
        F.col("around").isNull() | (100 * F.col("around") < absorbed_percent * F.col("a")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top) \
        .select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")
