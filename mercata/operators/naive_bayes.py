"""Gaussian naive Bayes over sparse term weights, with the model kept as tables.

A term that a document lacks counts as weight 0, as in a dense matrix, but no such matrix and no vocabulary
is built: a class needs the sums and sums of squares of the weights it has, and the number of terms it has
none of. Several members that share some of their training rows are fitted in one pass.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stored

#: Share of the largest term variance that is added to every variance.
SMOOTHING = 1e-9


@dataclass(frozen=True)
class GaussianTables:
    """``terms``: ``member, label, term, mean, variance``; ``classes``: ``member, label, base, least``.

    ``base`` is the log probability of a document without terms, ``least`` the variance of terms that a
    class never holds.
    """

    terms: DataFrame
    classes: DataFrame


def fit_gaussian(documents: DataFrame, weights: DataFrame, members: int = 1) -> GaussianTables:
    """Fit ``members`` models on ``documents`` (``id, shard, label``) and their ``weights`` (``id, term, weight``).

    Documents of shard 0, 1, ... train that member alone; those with a null shard train all. Documents of
    other shards only add their terms to the vocabulary.
    """
    def dealt(rows: DataFrame) -> DataFrame:
        every = F.sequence(F.lit(0), F.lit(members - 1))
        return rows.withColumn("member", F.explode(F.when(F.col("shard").isNull(), every).otherwise(F.array("shard")))) \
            .where(F.col("member").between(0, members - 1)).drop("shard")

    sums = stored(documents.join(weights, "id").groupBy("shard", "label", "term").agg(
        F.sum("weight").alias("s"), F.sum(F.col("weight") ** 2).alias("s2")), "naive-bayes-sums")
    vocabulary = sums.agg(F.count_distinct("term").alias("n_terms"))
    per_class = dealt(sums).groupBy("member", "label", "term").agg(F.sum("s").alias("s"), F.sum("s2").alias("s2"))
    sizes = dealt(documents.groupBy("shard", "label").agg(F.count(F.lit(1)).alias("n"))) \
        .groupBy("member", "label").agg(F.sum("n").alias("n"))
    totals = sizes.groupBy("member").agg(F.sum("n").alias("of"))
    widest = per_class.groupBy("member", "term").agg(F.sum("s").alias("s"), F.sum("s2").alias("s2")).join(F.broadcast(totals), "member") \
        .groupBy("member").agg((SMOOTHING * F.max(F.col("s2") / F.col("of") - (F.col("s") / F.col("of")) ** 2)).alias("least"))
    # one row per member and class
    classes = sizes.join(totals, "member").join(widest, "member", "left") \
        .withColumn("least", F.greatest(F.coalesce("least", F.lit(0.0)), F.lit(1e-300)))
    terms = per_class.join(F.broadcast(classes.select("member", "label", "n", "least")), ["member", "label"]) \
        .withColumn("mean", F.col("s") / F.col("n")) \
        .withColumn("variance", F.greatest(F.col("s2") / F.col("n") - F.col("mean") ** 2, F.lit(0.0)) + F.col("least")) \
        .select("member", "label", "term", "mean", "variance")
    terms = stored(terms, "naive-bayes-terms")

    def log_density(variance):
        return -0.5 * F.log(2 * math.pi * variance)

    empty = terms.groupBy("member", "label").agg(
        F.count(F.lit(1)).alias("known"), F.sum(log_density(F.col("variance")) - F.col("mean") ** 2 / (2 * F.col("variance"))).alias("density"))
    base = F.log(F.col("n") / F.col("of")) + F.coalesce("density", F.lit(0.0)) \
        + (F.col("n_terms") - F.coalesce("known", F.lit(0))) * log_density(F.col("least"))
    classes = classes.join(empty, ["member", "label"], "left").crossJoin(F.broadcast(vocabulary)) \
        .select("member", "label", base.alias("base"), "least")
    return GaussianTables(terms, stored(classes, "naive-bayes-classes"))


def predict_gaussian(model: GaussianTables, documents: DataFrame, weights: DataFrame) -> DataFrame:
    """``member, id, prediction`` for every row of ``documents`` (``id``); a tie gives the smaller label.

    ``weights`` holds terms of the fitted vocabulary only. A document without terms gets a prediction too.
    """
    # one row per member and class
    classes = model.classes.orderBy("member", "label").collect()
    if not classes:
        return documents.select(F.lit(0).alias("member"), "id", F.lit(0).alias("prediction")).limit(0)
    # each weight meets its term once, whatever the number of classes
    terms = model.terms.groupBy("term").agg(*[F.max(F.when((F.col("member") == c.member) & (F.col("label") == c.label), F.struct("mean", "variance")))
                                              .alias(f"c{k}") for k, c in enumerate(classes)])

    def change(k: int):
        mean, variance = F.coalesce(F.col(f"c{k}.mean"), F.lit(0.0)), F.coalesce(F.col(f"c{k}.variance"), F.lit(classes[k].least))
        return (mean ** 2 - (F.col("weight") - mean) ** 2) / (2 * variance)

    sums = documents.select("id").join(weights, "id", "left").join(terms, "term", "left").groupBy("id") \
        .agg(*[F.coalesce(F.sum(change(k)), F.lit(0.0)).alias(f"s{k}") for k in range(len(classes))])
    best = {m: F.array_max(F.array(*[F.struct((F.lit(c.base) + F.col(f"s{k}")).alias("score"), F.lit(-c.label).alias("order"))
                                     for k, c in enumerate(classes) if c.member == m])) for m in dict.fromkeys(c.member for c in classes)}
    return sums.select("id", F.inline(F.array(*[F.struct(F.lit(m).alias("member"), (-b["order"]).cast("int").alias("prediction"))
                                                for m, b in best.items()]))).select("member", "id", "prediction")
