"""Customer segmentation on spend features: k-means segments, the choice of k, and a
2-D projection for plotting.

Points are each buying customer's ``total_spend``, ``avg_spend`` and ``n_tx``, min-max
scaled over those customers (a constant feature gives 0). They are written once in partitions of
even size and persisted, since every k-means pass and score reads them again.
"""

from __future__ import annotations

import os
from functools import partial

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import clustering as cl
from ..operators import features as fe
from ..session import in_parallel, scratch_dir, stored
from ..sources.tables import Marketplace
from .transactions import spend_features

SPEND = ["total_spend", "avg_spend", "n_tx"]


def scaled_spend_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``customer_id``, the unscaled spend features and ``features`` (their min-max scaled array)."""
    base = spend_features(Marketplace.read(spark, tables_dir))
    stats = fe.min_max_stats(base, SPEND)
    scaled = fe.min_max_scaled(SPEND)
    j = base.crossJoin(F.broadcast(stats))
    return j.select("customer_id", *SPEND, F.array(*scaled).alias("features"))


def _kept_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`scaled_spend_points` for many passes: as many partitions as their size asks for, not one per shuffle partition."""
    points = scaled_spend_points(spark, tables_dir).hint("rebalance")
    return stored(points, "spend-points").persist(StorageLevel.MEMORY_AND_DISK)


def customer_kmeans_k8(spark: SparkSession, tables_dir: str, k: int = 8, seed: int = 42) -> DataFrame:
    """Eight k-means segments, numbered by ascending centroid of scaled total spend."""
    points = _kept_points(spark, tables_dir)
    centers, labelled = cl.kmeans(points, "features", k, seed)
    out, _ = cl.renumber(labelled, centers, by_dim=0)
    return out.select("customer_id", "segment")


def segment_profiles(segments: DataFrame) -> DataFrame:
    """Per segment: mean of the unscaled features and the number of customers."""
    return segments.groupBy("segment").agg(*[F.avg(F.col(c).cast("double")).alias(f"mean_{c}") for c in SPEND],
                                           F.count(F.lit(1)).alias("size"))


def customer_segmentation(spark: SparkSession, tables_dir: str, ks=range(2, 11), seed: int = 42,
                          out_dir: str | None = None) -> DataFrame:
    """Choose k in ``ks`` by the lowest Davies-Bouldin index and assign k-means segments.

    Writes ``<out>/scores`` (Davies-Bouldin and silhouette for every k) and
    ``<out>/profiles`` (mean unscaled features and size per segment).
    """
    out = out_dir or scratch_dir(spark, "customer-segmentation")
    points = _kept_points(spark, tables_dir)

    def tried(k: int):
        centers, labelled = cl.kmeans(points, "features", k, seed)
        db = cl.davies_bouldin(labelled, "features", "cluster", centers)
        return (centers, labelled), (k, db, cl.silhouette(labelled, "features", "cluster") if len(centers) > 1 else float("nan"))

    ks = list(ks)
    found = in_parallel([partial(tried, k) for k in ks])
    results, scores = {k: result for k, (result, _) in zip(ks, found)}, [score for _, score in found]
    chosen = cl.best_k([(k, db) for k, db, _ in scores])
    spark.createDataFrame(scores, "k int, davies_bouldin double, silhouette double") \
        .coalesce(1).write.mode("overwrite").parquet(os.path.join(out, "scores"))
    centers, labelled = results[chosen]
    segs, _ = cl.renumber(labelled, centers, by_dim=0)
    segs = segs.select("customer_id", *SPEND, F.lit(chosen).cast("int").alias("k"), "segment")
    segment_profiles(segs).write.mode("overwrite").parquet(os.path.join(out, "profiles"))
    return segs


def customer_pca_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scaled spend points projected on their two leading principal components."""
    points = scaled_spend_points(spark, tables_dir)
    return cl.pca_project(points, "features", len(SPEND), 2).select("customer_id", "pc1", "pc2")
