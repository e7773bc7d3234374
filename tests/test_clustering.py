"""Filled clusters, plain silhouettes and exact quartiles. All points are made up for the test."""

import numpy as np
import pytest
from mercata.operators.clustering import kmeans, silhouette


def table(spark, x, c):
    return spark.createDataFrame([(v.tolist(), int(k)) for v, k in zip(x, c)], "v array<double>, c int")


def test_all_clusters_have_members_beside_a_very_common_point(spark):
    x = np.vstack([np.zeros((400, 2)), [[0.1, 0], [0.1, 0.1], [0.2, 0], [5, 5], [5, 5.1], [9, 0], [9, 0.2]]])
    df = table(spark, x, np.zeros(len(x))).repartition(3)
    for k in (3, 8):
        centers, found = kmeans(df, "v", k)
        rows = found.toPandas()
        assert sorted(rows["cluster"].unique()) == list(range(k)) and len(centers) == k
        for j, part in rows.groupby("cluster"):
            assert np.allclose(np.vstack(part["v"]).mean(axis=0), centers[j])
    assert len(kmeans(df, "v", 12)[0]) == 8


@pytest.mark.parametrize("sample", [1000, 40])
def test_silhouette_is_plain_euclidean(spark, sample):
    rng = np.random.default_rng(2)
    x = np.vstack([rng.normal(0, 1, (60, 3)), rng.normal(3, 2, (50, 3)), [[50, 50, 50]]])
    c = np.r_[np.zeros(60), np.ones(50), 2].astype(int)
    far = np.sqrt(((x[:, None] - x) ** 2).sum(axis=2))
    values = []
    for i in range(len(x)):
        mean = [far[i, c == k].sum() / max(1, (c == k).sum() - (k == c[i])) for k in range(3)]
        a, b = mean[c[i]], min(m for k, m in enumerate(mean) if k != c[i])
        values.append((b - a) / max(a, b) if c[i] != 2 else 0)
    found = silhouette(table(spark, x, c).repartition(4), "v", "c", sample)
    assert found == pytest.approx(np.mean(values), abs=1e-9 if sample > len(x) else 0.1)
