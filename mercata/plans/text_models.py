"""Text classifiers: an SMS spam vote of five naive Bayes models, and disaster-tweet scoring.

Both prepare text the same way (clean, tokenise, drop stop words, base forms, keep terms of
two or more letters) and weigh terms by TF-IDF fitted on training rows only. The naive Bayes
models are tables (:mod:`mercata.operators.naive_bayes`); the forest is MLlib's, on sparse vectors.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import min_length
from ..operators import metrics
from ..operators.naive_bayes import fit_gaussian, predict_gaussian
from ..operators.sampling import first_per_class, train_test_split, undersample_majority
from ..operators.vectorize import fit_tfidf, transform
from ..session import scratch_dir, stored
from ..sources.csv_io import csv_sink
from ..sources.tables import read_table
from .text_prep import MESSAGES_PER_TASK, prepared_messages, tfidf_fit, tfidf_transform

MEMBERS = 5


def message_terms(spark: SparkSession, tables_dir: str, channel: str) -> DataFrame:
    """Messages of a channel with the ``terms`` that the models weigh."""
    return prepared_messages(spark, tables_dir, channel=channel).withColumn("terms", min_length("tokens", 2))


def spam_votes(spark: SparkSession, tables_dir: str, test_share: float = 0.2) -> DataFrame:
    """``model, msg_id, label, prediction`` of five Gaussian naive Bayes models and of their majority vote.

    Ham is 1 and spam 0. Test rows are the first ``ceil(test_share)`` of each class by ``msg_id``. The
    remaining ham, in ``msg_id`` order, is cut into five consecutive shards of ``floor(h / 5)`` rows; each
    shard with all remaining spam trains one member. The vote is ham when at least three members say so.
    """
    sms = message_terms(spark, tables_dir, "sms").where(F.col("category").isin("ham", "spam")) \
        .withColumn("label", F.when(F.col("category") == "ham", 1).otherwise(0))
    ranked = stored(first_per_class(sms.select("msg_id", "label", "terms"), "label", "msg_id", test_share)
                    .withColumn("is_test", F.col("_pos") <= F.col("_cut")), "sms")
    train, test = ranked.where(~F.col("is_test")), ranked.where("is_test")
    shard_size = train.where("label = 1").count() // MEMBERS
    shard = F.floor((F.col("_pos") - F.col("_cut") - 1) / F.lit(max(shard_size, 1))).cast("int")
    weights = stored(tfidf_transform(ranked, "msg_id", "terms", tfidf_fit(train, "msg_id", "terms"))
                     .withColumnRenamed("msg_id", "id"), "sms-weights")
    model = fit_gaussian(train.select(F.col("msg_id").alias("id"), F.when(F.col("label") == 1, shard).alias("shard"), "label"),
                         weights, MEMBERS)
    found = predict_gaussian(model, test.select(F.col("msg_id").alias("id")), weights)
    members = stored(found.join(test.select(F.col("msg_id").alias("id"), "label"), "id").select(
        F.concat(F.lit("member"), F.col("member") + 1).alias("model"), F.col("id").alias("msg_id"), "label", "prediction"), "sms-members")
    vote = members.groupBy("msg_id", "label").agg((F.sum("prediction") * 2 > MEMBERS).cast("int").alias("prediction"))
    return members.unionByName(vote.withColumn("model", F.lit("vote")))


def spam_report(votes: DataFrame) -> DataFrame:
    """Precision, recall, F1 and support per model and class, with accuracy and averages."""
    return metrics.classification_report(votes, ["model"], {0: "spam", 1: "ham"})


def sms_spam_vote_ensemble(spark: SparkSession, tables_dir: str, test_share: float = 0.2,
                           out_dir: str | None = None) -> DataFrame:
    """Classify SMS as ham (1) or spam (0) by the majority vote of :func:`spam_votes`.

    Writes the :func:`spam_report` of every member and of the vote to ``<out>/report``.
    """
    out = out_dir or scratch_dir(spark, "sms-vote")
    votes = spam_votes(spark, tables_dir, test_share)
    spam_report(votes).write.mode("overwrite").parquet(os.path.join(out, "report"))
    return votes.where("model = 'vote'").select("msg_id", "label", "prediction")


def sms_spam_classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well each of the five spam models, and their vote, tells ham from spam."""
    return spam_report(spam_votes(spark, tables_dir))


def tweet_disaster_scoring(spark: SparkSession, tables_dir: str, seed: int = 42, trees: int = 100,
                           out_dir: str | None = None) -> DataFrame:
    """Train on labelled tweets and predict a target for every unlabelled tweet.

    The majority class is sampled down to the minority size; a naive Bayes model and a
    random forest are compared on a seeded 80/20 split (accuracy and confusion matrix in
    ``<out>/holdout``), and the forest scores the unlabelled tweets, also written as CSV
    with a header to ``<out>/predictions``.
    """
    out = out_dir or scratch_dir(spark, "tweet-scoring")
    tweets = stored(message_terms(spark, tables_dir, "tweet").select("msg_id", "target", "terms"), "tweets")
    labelled = tweets.where(F.col("target").isNotNull())
    balanced = undersample_majority(labelled.select("msg_id", "target"), "target", "msg_id", seed)
    split = stored(train_test_split(stored(balanced, "tweets-balanced"), "msg_id", 0.2, seed)
                   .join(labelled.select("msg_id", "terms"), "msg_id").withColumn("label", F.col("target").cast("double")), "tweets-split")
    train = split.where(~F.col("is_test"))
    model = fit_tfidf(train, "terms")
    # every level of the forest reads all vectors, so they are dealt to tasks by their number
    vec = transform(model, split).repartition(split.count() // MESSAGES_PER_TASK + 1).persist(StorageLevel.MEMORY_AND_DISK)
    vtrain, vtest = vec.where(~F.col("is_test")), vec.where(F.col("is_test"))
    weights = stored(tfidf_transform(split, "msg_id", "terms", tfidf_fit(train, "msg_id", "terms"))
                     .withColumnRenamed("msg_id", "id"), "tweet-weights")
    ids = split.select(F.col("msg_id").alias("id"), "is_test", F.col("target").alias("label"))
    bayes = predict_gaussian(fit_gaussian(ids.where(~F.col("is_test")).withColumn("shard", F.lit(None).cast("int")), weights),
                             ids.where("is_test"), weights)
    forest = RandomForestClassifier(numTrees=trees, featureSubsetStrategy="sqrt", maxDepth=12, seed=seed,
                                    featuresCol="features", labelCol="label").fit(vtrain)
    holdout = bayes.join(ids, "id").select(F.lit("naive_bayes").alias("model"), F.col("id").alias("msg_id"),
                                           F.col("label").cast("double").alias("label"), F.col("prediction").cast("double").alias("prediction")) \
        .unionByName(forest.transform(vtest).select(F.lit("forest").alias("model"), "msg_id", "label", "prediction"))
    holdout = holdout.persist(StorageLevel.MEMORY_AND_DISK)
    metrics.binary_scores(holdout, ["model"]).write.mode("overwrite").parquet(os.path.join(out, "holdout", "scores"))
    metrics.confusion_matrix(holdout, ["model"], [0, 1]).write.mode("overwrite") \
        .parquet(os.path.join(out, "holdout", "confusion"))
    unlabelled = transform(model, tweets.where(F.col("target").isNull()))
    scored = forest.transform(unlabelled).select("msg_id", F.col("prediction").cast("int").alias("target"))
    path = os.path.join(out, "predictions")
    csv_sink(scored, path)
    return spark.read.schema("msg_id bigint, target int").option("header", "true").csv(path)


def holdout_accuracy(spark: SparkSession, out_dir: str) -> dict[str, float]:
    """Accuracy per model recorded by :func:`tweet_disaster_scoring` under ``out_dir``."""
    rows = spark.read.parquet(os.path.join(out_dir, "holdout", "scores")).collect()
    return {r["model"]: r["accuracy"] for r in rows}
