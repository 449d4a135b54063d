"""Scaling, components and clustering checked with NumPy."""

import numpy as np
import pytest

from ridgeline.plans import tracks
from tests.compare import data_root


def scaled_numpy(x):
    sd = x.std(0)
    z = (x - x.mean(0)) / np.where(sd == 0, 1, sd)
    z[:, sd == 0] = 0
    return z


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_clustering_job_laws(spark, scale):
    out = tracks.tracks_clustering(spark, data_root(scale)).toPandas()
    x = out[tracks.FEATURE_COLUMNS].to_numpy(float)
    z = scaled_numpy(x)
    labels = out["cluster"].to_numpy()
    assert sorted(set(labels)) == [0, 1, 2]
    means = np.array([z[labels == c].mean(0) for c in range(3)])
    dist = ((z[:, None, :] - means[None]) ** 2).sum(2)
    assert (dist[np.arange(len(z)), labels] <= dist.min(1) + 1e-9).all()
    firsts = [out["id"][labels == c].min() for c in range(3)]
    assert firsts == sorted(firsts)
    values, vectors = np.linalg.eigh(np.cov(z.T, bias=True))
    axes = vectors[:, np.argsort(values)[::-1][:2]]
    for j in range(2):
        if axes[np.argmax(abs(axes[:, j])), j] < 0:
            axes[:, j] *= -1
    assert np.abs(z @ axes - out[["PCA1", "PCA2"]].to_numpy()).max() < 1e-9


def test_standardize_and_elbow(spark):
    root = data_root("sf0.001")
    scaled = tracks.track_feature_standardize(spark, root).toPandas()
    z = scaled[tracks.FEATURE_COLUMNS].to_numpy(float)
    assert np.allclose(z.mean(0), 0, atol=1e-9)
    assert all(abs(s - 1) < 1e-9 or s < 1e-12 for s in z.std(0))
    costs = dict(tracks.track_kmeans_elbow(spark, root).collect())
    assert sorted(costs) == list(range(1, 11))
    assert abs(costs[1] - len(z) * int((z.std(0) > 1e-12).sum())) < 1e-6


def test_cluster_points_are_the_distinct_projections(spark):
    root = data_root("sf0.001")
    points = tracks.track_cluster_points(spark, root).toPandas()
    pca = tracks.track_feature_pca(spark, root).toPandas()
    assert set(points["cluster"]) == {0, 1, 2}
    assert len(points) == len(points.drop_duplicates())
    got = sorted(map(tuple, points[["PCA1", "PCA2"]].round(9).drop_duplicates().to_numpy()))
    want = sorted(map(tuple, pca[["PCA1", "PCA2"]].round(9).drop_duplicates().to_numpy()))
    assert got == want
