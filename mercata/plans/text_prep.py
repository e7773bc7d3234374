"""Message text preparation: cleaning, tokens, stop words, base forms and TF-IDF.

Everything here is built from Column expressions, joins and grouped aggregates, so it runs inside
the JVM and scales with the number of messages. TF-IDF is kept as a long table
``(doc, term, weight)`` - never a dense documents x terms matrix.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.lemma import lemmatize, verb_lexicon
from ..functions.text import WHITE_SPACE, clean_text, min_length, remove_stop_words, tokenize
from ..operators.sampling import undersample_majority as undersample
from ..session import stored
from ..sources.tables import read_table

#: Messages that one task splits into words, a few seconds' work.
MESSAGES_PER_TASK = 20_000


def normalize_message_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message cleaned to lower-case ASCII letters and split into words."""
    m = read_table(spark, tables_dir, "messages").select("msg_id", clean_text("text").alias("clean_text"))
    return m.withColumn("tokens", tokenize("clean_text"))


NORMALIZE_MESSAGE_TEXT_SQL = f"""
SELECT msg_id, clean_text,
       list_filter(regexp_split_to_array(clean_text, '[{WHITE_SPACE}]+'), lambda t: t <> '') AS tokens
FROM (SELECT msg_id, lower(regexp_replace(text, '[^A-Za-z{WHITE_SPACE}]', '', 'g')) AS clean_text FROM messages)"""


def prepared_messages(spark: SparkSession, tables_dir: str, lexicon: DataFrame | None = None, channel: str | None = None) -> DataFrame:
    """All messages, or those of one channel, with ``tokens``: cleaned words without English stop words, in base form.

    ``lexicon`` is a table ``(form, base)``; without one, verbs are also learnt from the messages of all channels.
    Texts are split into words once, in as many tasks as their number asks for, however few files hold them.
    """
    m = read_table(spark, tables_dir, "messages")
    m = stored(m.repartition(m.count() // MESSAGES_PER_TASK + 1).withColumn("_words", tokenize(clean_text("text"))), "message-words")
    if lexicon is None:
        words = stored(m.select(F.explode("_words").alias("word")).distinct(), "vocabulary")
        lexicon = stored(verb_lexicon(spark, words), "lexicon")
    if channel is not None:
        m = m.where(F.col("channel") == channel)
    return lemmatize(m.withColumn("tokens", remove_stop_words("_words")).drop("_words"), "tokens", lexicon)


def message_preprocess_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full text preparation of every message: tokens after stop words and base forms, and their text."""
    return prepared_messages(spark, tables_dir).select("msg_id", "channel", "tokens", F.array_join("tokens", " ").alias("prepared_text"))


def tfidf_fit(docs: DataFrame, doc_key: str, tokens: str) -> DataFrame:
    """Smoothed inverse document frequency per term: ``ln((1 + n) / (1 + df)) + 1``."""
    n = docs.agg(F.count(F.lit(1)).alias("_n_docs"))
    df = docs.select(doc_key, F.explode(F.array_distinct(tokens)).alias("term")) \
        .groupBy("term").agg(F.count(F.lit(1)).alias("_df"))
    return df.crossJoin(F.broadcast(n)).select(
        "term", (F.log((F.lit(1.0) + F.col("_n_docs")) / (F.lit(1.0) + F.col("_df"))) + F.lit(1.0)).alias("idf"))


def tfidf_transform(docs: DataFrame, doc_key: str, tokens: str, idf: DataFrame) -> DataFrame:
    """Unit-length TF-IDF rows ``(doc_key, term, weight)``; terms without an IDF are ignored."""
    tf = docs.select(doc_key, F.explode(tokens).alias("term")).groupBy(doc_key, "term") \
        .agg(F.count(F.lit(1)).alias("_tf"))
    raw = tf.join(idf, "term").select(doc_key, "term", (F.col("_tf") * F.col("idf")).alias("_w"))
    norm = F.sqrt(F.sum(F.col("_w") * F.col("_w")).over(Window.partitionBy(doc_key)))
    return raw.select(doc_key, "term", (F.col("_w") / norm).alias("weight"))


def sms_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = read_table(spark, tables_dir, "messages").where(F.col("channel") == "sms")
    return m.select("msg_id", min_length(tokenize(clean_text("text")), 2).alias("terms"))


def message_tfidf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """TF-IDF weights of the terms (2+ letters) of SMS messages, unit length per message."""
    docs = sms_documents(spark, tables_dir)
    return tfidf_transform(docs, "msg_id", "terms", tfidf_fit(docs, "msg_id", "terms"))


MESSAGE_TFIDF_SQL = f"""
WITH docs AS (
    SELECT msg_id, list_filter(regexp_split_to_array(lower(regexp_replace(text, '[^A-Za-z{WHITE_SPACE}]', '', 'g')),
                                                      '[{WHITE_SPACE}]+'), lambda t: length(t) >= 2) AS terms
    FROM messages WHERE channel = 'sms'),
n AS (SELECT count(*) AS n FROM docs),
tf AS (SELECT msg_id, term, count(*) AS c FROM (SELECT msg_id, unnest(terms) AS term FROM docs) GROUP BY msg_id, term),
df AS (SELECT term, count(*) AS d FROM tf GROUP BY term),
w AS (SELECT tf.msg_id, tf.term, tf.c * (ln((1.0 + n.n) / (1.0 + df.d)) + 1.0) AS w FROM tf JOIN df USING (term), n)
SELECT msg_id, term, w / sqrt(sum(w * w) OVER (PARTITION BY msg_id)) AS weight FROM w"""


def undersample_majority(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Labelled tweets with the majority class sampled down to the minority class size."""
    tweets = read_table(spark, tables_dir, "messages") \
        .where((F.col("channel") == "tweet") & F.col("target").isNotNull()).select("msg_id", "target")
    return undersample(tweets, "target", "msg_id", seed)


#: Scripts told apart; an equal number of letters counts for the earlier one.
SCRIPTS = ("Latin", "Cyrillic", "Greek", "Arabic", "Hebrew", "Devanagari", "Han", "Hiragana", "Katakana", "Hangul", "Thai")


def message_language_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of messages per channel and main script, and the share of letters that are not A-Z.

    Text preparation keeps only A-Z, so the last figure tells what it loses.
    """
    both = reduce(DataFrame.unionByName, [read_table(spark, tables_dir, t).select("channel", "text")
                                          for t in ("messages", "foreign_messages")])

    def left(text: str, others: str):
        return F.length(F.regexp_replace(text, others, "")).cast("bigint")

    counted = both.withColumn("letters", F.coalesce(F.regexp_replace("text", r"\P{L}+", ""), F.lit(""))) \
        .withColumn("n", F.length("letters").cast("bigint")) \
        .withColumn("held", F.array(*[left("letters", rf"\P{{Is{s}}}+") for s in SCRIPTS])) \
        .withColumn("held", F.concat("held", F.array(F.col("n") - F.aggregate("held", F.lit(0).cast("bigint"), lambda a, x: a + x))))
    names = F.array(*[F.lit(s) for s in (*SCRIPTS, "Other")])
    script = F.when(F.col("n") == 0, "None").otherwise(F.element_at(names, F.array_position("held", F.array_max("held")).cast("int")))
    found = counted.groupBy("channel", script.alias("script")).agg(
        F.count(F.lit(1)).alias("n_messages"), F.sum("n").alias("n"), F.sum(left("letters", "[A-Za-z]+")).alias("lost"))
    channels = found.groupBy("channel").agg(F.sum("n_messages").alias("of_channel"))
    return found.join(channels, "channel").select(
        "channel", "script", "n_messages", (F.col("n_messages") / F.col("of_channel")).alias("share"),
        F.when(F.col("n") > 0, F.col("lost") / F.col("n")).alias("lost_share"))
