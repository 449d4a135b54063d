"""The nearest-neighbour join against all distances, on made-up points and on the tracks."""

import numpy as np
import pytest

from ridgeline.operators.neighbours import nearest_rows
from ridgeline.plans.tracks import FEATURE_COLUMNS, SIMILAR, scaled_features, track_similar
from tests.compare import data_root


def recall(found, points, k):
    """Share of all rows no farther than the exact ``k``-th distance; checks that each key has its full, true and ordered rows."""
    keys = list(points)
    place = {i: n for n, i in enumerate(keys)}
    x = np.array([points[i] for i in keys])
    rows = {i: [] for i in keys}
    for i, rank, neighbor, distance in found:
        rows[i].append((rank, neighbor, distance))
    good = 0
    for i, near in rows.items():
        near.sort()
        exact = np.sqrt(((x - x[place[i]]) ** 2).sum(axis=1))
        assert [r for r, _, _ in near] == list(range(1, min(k, len(keys) - 1) + 1))
        assert len({n for _, n, _ in near} | {i}) == len(near) + 1
        assert np.allclose([d for _, _, d in near], [exact[place[n]] for _, n, _ in near], atol=1e-9)
        assert all(a[2] <= b[2] for a, b in zip(near, near[1:]))
        exact[place[i]] = -1
        last = np.sort(exact)[len(near)]
        good += sum(d <= last + 1e-9 for _, _, d in near)
    return good / max(len(found), 1)


@pytest.mark.parametrize("n, same", [(0, 0), (1, 0), (4, 0), (9, 9), (700, 0), (900, 400)])
def test_made_up_points(spark, n, same):
    """None, few and many points, of which ``same`` lie at one place; exact without slack."""
    rng = np.random.default_rng(n)
    x = rng.normal(size=(n, 3)) ** 3
    x[:same] = 0.5
    points = {f"p{k}": tuple(map(float, v)) for k, v in enumerate(x)}
    rows = spark.createDataFrame([(i, *v) for i, v in points.items()], "name string, a double, b double, c double")
    found = [tuple(r) for r in nearest_rows(rows, "name", ["a", "b", "c"], 5, slack=0).collect()]
    assert recall(found, points, 5) == 1 or n < 2


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_similar_tracks(spark, folder):
    points = {}
    for r in scaled_features(spark, data_root(folder)).collect():
        row = tuple(r[c] for c in FEATURE_COLUMNS)
        points[r.id] = min(points.get(r.id, row), row)
    found = [tuple(r) for r in track_similar(spark, data_root(folder)).collect()]
    assert recall(found, points, SIMILAR) > 0.99
