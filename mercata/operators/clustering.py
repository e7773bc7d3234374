"""Clustering on DataFrames of ``array<double>`` points: k-means, cluster scores and PCA.

Only bounded model state reaches the driver: k centroids, k per-cluster statistics, a d x d
covariance. Every pass over the points is a Spark job (an assignment expression built from
the centroids as literals, followed by a grouped aggregate), so the work scales with the
data while the driver loop stays small.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .neighbours import squared_distances


def _sq_dist(points: Column, center: list[float]) -> Column:
    return sum(((points[i] - F.lit(float(c))) ** 2 for i, c in enumerate(center)), F.lit(0.0))


def assign(points: Column, centers: list[list[float]]) -> Column:
    """Index of the nearest centre (squared Euclidean; ties to the lower index)."""
    d = F.array(*[_sq_dist(points, c) for c in centers])
    return (F.array_position(d, F.array_min(d)) - 1).cast("int")


def _step(df: DataFrame, features: str, centers: list[list[float]]) -> tuple[dict[int, list[float]], float]:
    """Mean of each cluster's members, and the sum of squared distances to the nearest centre."""
    dim = len(centers[0])
    d = F.array(*[_sq_dist(F.col(features), c) for c in centers])
    rows = df.withColumn("_far", F.array_min(d)).withColumn("_cluster", assign(F.col(features), centers)).groupBy("_cluster") \
        .agg(F.sum("_far").alias("cost"), *[F.avg(F.col(features)[i]).alias(f"c{i}") for i in range(dim)]).collect()
    return {r["_cluster"]: [r[f"c{i}"] for i in range(dim)] for r in rows}, math.fsum(r["cost"] for r in rows)


def _farthest(df: DataFrame, features: str, centers: list[list[float]]) -> list[float] | None:
    """The point farthest from all centres, if one is apart from them; ties go to the smaller point."""
    far = F.array_min(F.array(*[_sq_dist(F.col(features), c) for c in centers]))
    best = df.agg(F.max(F.struct(far.alias("far"), F.transform(features, lambda x: -x).alias("point"))).alias("best")).first()["best"]
    return [-x for x in best["point"]] if best is not None and best["far"] > 0 else None


def kmeans(df: DataFrame, features: str, k: int, seed: int = 42, max_iter: int = 100) -> tuple[list[list[float]], DataFrame]:
    """Euclidean k-means: MLlib's k-means|| fit, then Lloyd steps until they gain nothing.

    Returns the centres and ``df`` with a ``cluster`` column. At the end every point is nearest its own
    centre and every centre is the mean of its members. A cluster that is empty, or that the fit did not
    give, starts anew at the point farthest from all centres, so with ``k`` different points all ``k``
    clusters have members.
    """
    vec = df.select(array_to_vector(features).alias("_v"))
    model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=1e-9, featuresCol="_v").fit(vec)
    centers = [list(map(float, c)) for c in model.clusterCenters()]
    before = math.inf
    while True:
        means, cost = _step(df, features, centers)
        filled = [means[i] for i in sorted(means)]
        if len(filled) < k and (new := _farthest(df, features, filled)) is not None:
            centers, before = [*filled, new], math.inf
            continue
        # costs fall with every step but for rounding
        if filled == centers or cost >= before * (1 - 1e-13):
            break
        centers, before = filled, cost
    return filled, df.withColumn("cluster", assign(F.col(features), filled))


def renumber(df: DataFrame, centers: list[list[float]], by_dim: int = 0, cluster: str = "cluster",
             out: str = "segment") -> tuple[DataFrame, list[list[float]]]:
    """Number clusters 0..k-1 by ascending centre coordinate ``by_dim`` (ties by old index)."""
    order = sorted(range(len(centers)), key=lambda i: (centers[i][by_dim], i))
    mapping = F.create_map(*[x for new, old in enumerate(order) for x in (F.lit(old), F.lit(new))])
    return df.withColumn(out, F.element_at(mapping, F.col(cluster)).cast("int")), [centers[i] for i in order]


def davies_bouldin(df: DataFrame, features: str, cluster: str, centers: list[list[float]]) -> float:
    """Mean over clusters of the worst ``(s_i + s_j) / d(c_i, c_j)``; ``s`` = mean distance to centre."""
    k = len(centers)
    own = F.element_at(F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in centers]), F.col(cluster) + 1)
    dist = F.sqrt(F.aggregate(F.zip_with(F.col(features), own, lambda a, b: (a - b) * (a - b)),
                              F.lit(0.0), lambda acc, x: acc + x))
    spread = {r[cluster]: r["s"] for r in df.groupBy(cluster).agg(F.avg(dist).alias("s")).collect()}
    c = np.array(centers)
    worst = []
    for i in range(k):
        ratios = [(spread.get(i, 0.0) + spread.get(j, 0.0)) / np.linalg.norm(c[i] - c[j])
                  for j in range(k) if j != i and np.linalg.norm(c[i] - c[j]) > 0]
        worst.append(max(ratios) if ratios else 0.0)
    return float(np.mean(worst))


def silhouette(df: DataFrame, features: str, cluster: str, sample: int = 1_000, seed: int = 42) -> float:
    """Mean silhouette by plain Euclidean distance.

    The mean is taken over ``sample`` points, chosen by a hash of their features, or over all points of a
    smaller table. Each is compared with every point, block by block where the points lie. A point alone in its
    cluster counts 0.
    """
    chosen = df.select(F.col(features).alias("v"), F.col(cluster).alias("c")) \
        .orderBy(F.xxhash64(F.lit(seed), "v"), "v", "c").limit(sample).collect()
    if not chosen:
        return float("nan")
    points = np.array([r.v for r in chosen], float)

    def distances(batches):
        for pdf in batches:
            for name, rows in pdf.groupby("c"):
                total = np.zeros(len(points))
                for a in range(0, len(rows), 1_000):
                    total += np.sqrt(squared_distances(points, np.vstack(rows["v"].iloc[a:a + 1_000].to_numpy()))).sum(axis=1)
                yield pd.DataFrame({"point": np.arange(len(points)), "c": int(name), "far": total, "n": len(rows)})

    sums = df.select(F.col(features).alias("v"), F.col(cluster).cast("int").alias("c")) \
        .mapInPandas(distances, "point int, c int, far double, n bigint") \
        .groupBy("point", "c").agg(F.sum("far").alias("far"), F.sum("n").alias("n")).toPandas()
    far, n = (sums.pivot(index="point", columns="c", values=v) for v in ("far", "n"))
    own = np.array([list(far.columns).index(r.c) for r in chosen])
    rows = np.arange(len(points))
    size, others = n.to_numpy()[rows, own], (far / n).to_numpy()
    within = far.to_numpy()[rows, own] / np.maximum(size - 1, 1)
    others[rows, own] = np.inf
    nearest = others.min(axis=1)
    widest = np.maximum(within, nearest)
    value = np.where((size > 1) & np.isfinite(nearest) & (widest > 0), (nearest - within) / np.where(widest > 0, widest, 1), 0)
    return float(value.mean())


def pca_project(df: DataFrame, features: str, dim: int, k: int = 2) -> DataFrame:
    """Centre the points and project them on the ``k`` leading eigenvectors of their population
    covariance; each component's sign makes its largest-magnitude loading positive.

    One aggregate pass gathers the means and the d x d second moments.
    """
    x = F.col(features)
    aggs = [F.count(F.lit(1)).alias("n")] + [F.sum(x[i]).alias(f"s{i}") for i in range(dim)] + \
        [F.sum(x[i] * x[j]).alias(f"p{i}_{j}") for i in range(dim) for j in range(i, dim)]
    r = df.agg(*aggs).first()
    n = r["n"]
    mean = np.array([r[f"s{i}"] / n for i in range(dim)])
    cov = np.zeros((dim, dim))
    for i in range(dim):
        for j in range(i, dim):
            cov[i, j] = cov[j, i] = r[f"p{i}_{j}"] / n - mean[i] * mean[j]
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1][:k]
    comps = []
    for idx in order:
        v = vecs[:, idx]
        if v[np.argmax(np.abs(v))] < 0:
            v = -v
        comps.append(v)
    cols = []
    for m, v in enumerate(comps):
        proj = sum(((x[i] - F.lit(float(mean[i]))) * F.lit(float(v[i])) for i in range(dim)), F.lit(0.0))
        cols.append(proj.alias(f"pc{m + 1}"))
    return df.select("*", *cols)


def best_k(scores: list[tuple[int, float]]) -> int:
    """The k with the lowest index value; the smallest k on ties."""
    return min(scores, key=lambda kv: (kv[1] if not math.isnan(kv[1]) else math.inf, kv[0]))[0]
