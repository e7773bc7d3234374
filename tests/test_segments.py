"""Laws of the segmentation jobs: nearest-centroid assignment, centroids as member means,
consistent k, and uncorrelated principal components (checked against NumPy)."""

import numpy as np

from mercata.plans import segments


def _check_fixed_point(points, labels):
    ks = sorted(set(labels))
    cents = {k: points[labels == k].mean(axis=0) for k in ks}
    c = np.array([cents[k] for k in ks])
    d = ((points[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
    nearest = np.array(ks)[d.argmin(axis=1)]
    own = d[np.arange(len(points)), [ks.index(x) for x in labels]]
    assert np.all((nearest == labels) | np.isclose(own, d.min(axis=1)))


def _points(spark, sf001):
    p = segments.scaled_spend_points(spark, sf001).toPandas().set_index("customer_id")
    return p


def test_kmeans_k8_laws(spark, sf001):
    pts = _points(spark, sf001)
    seg = segments.customer_kmeans_k8(spark, sf001).toPandas().set_index("customer_id")
    assert set(seg.index) == set(pts.index)
    x = np.array(pts.loc[seg.index, "features"].tolist())
    labels = seg["segment"].to_numpy()
    assert sorted(set(labels)) == list(range(8))
    _check_fixed_point(x, labels)
    means = [x[labels == k, 0].mean() for k in range(8)]
    assert means == sorted(means)


def test_segmentation_laws(spark, sf001, tmp_path):
    seg = segments.customer_segmentation(spark, sf001, out_dir=str(tmp_path)).toPandas().set_index("customer_id")
    pts = _points(spark, sf001)
    assert seg["k"].nunique() == 1 and 2 <= seg["k"].iloc[0] <= 10
    x = np.array(pts.loc[seg.index, "features"].tolist())
    _check_fixed_point(x, seg["segment"].to_numpy())
    scores = spark.read.parquet(str(tmp_path / "scores")).toPandas()
    assert sorted(scores["k"]) == list(range(2, 11))
    best = scores.sort_values(["davies_bouldin", "k"]).iloc[0]["k"]
    assert best == seg["k"].iloc[0]


def test_pca_laws(spark, sf001):
    pc = segments.customer_pca_projection(spark, sf001).toPandas().set_index("customer_id")
    pts = _points(spark, sf001).loc[pc.index]
    x = np.array(pts["features"].tolist())
    xc = x - x.mean(axis=0)
    vals, vecs = np.linalg.eigh(np.cov(xc.T, bias=True))
    v1 = vecs[:, -1] * np.sign(vecs[np.argmax(np.abs(vecs[:, -1])), -1])
    assert np.allclose(pc["pc1"].to_numpy(), xc @ v1, atol=1e-9)
    assert abs(pc["pc1"].mean()) < 1e-9 and abs(pc["pc2"].mean()) < 1e-9
    assert abs(np.corrcoef(pc["pc1"], pc["pc2"])[0, 1]) < 1e-6
    assert pc["pc1"].var() >= pc["pc2"].var()
