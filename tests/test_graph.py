"""Random-walk scores against the solution of the walk's equations."""

import numpy as np
import pytest

from ridgeline.operators.graph import chains, walk_scores
from ridgeline.plans.edits import edit_events, edits_related_pages
from tests.compare import data_root


def solved(links, starts):
    """Exact score of every node on the left."""
    left, right = (sorted({x[k] for x in links}) for k in (0, 1))
    a = np.zeros((len(left), len(right)))
    for x, y in links:
        a[left.index(x), right.index(y)] = 1
    step = (a / a.sum(1, keepdims=True)) @ (a / a.sum(0)).T
    start = np.array([x in starts for x in left]) / len(starts)
    return dict(zip(left, 0.5 * np.linalg.solve((np.eye(len(left)) - 0.5 * step).T, start)))


def same(found, exact):
    assert abs(sum(found.values()) - 1) < 1e-9
    for node, score in exact.items():
        assert abs(found.get(node, 0) - score) <= max(1e-3 * score, 1e-9)


@pytest.mark.parametrize("kind", ["chain", "random", "one", "apart"])
def test_made_up_graphs(spark, kind):
    rng = np.random.default_rng(1)
    links = {
        "chain": [(k, j) for k in range(40) for j in (k, k + 1)],
        "random": list({(int(a), int(b)) for a, b in zip(rng.integers(0, 60, 300) ** 2 // 60, rng.integers(0, 40, 300))}),
        "one": [(1, 1)],
        "apart": [(1, 1), (2, 1), (3, 2)],
    }[kind]
    starts = sorted({a for a, _ in links})[:2]
    scores = walk_scores(spark.createDataFrame(links, "a long, b long"), spark.createDataFrame([(a,) for a in starts], "a long"))
    same({r.a: r.score for r in scores.collect()}, solved(links, starts))


def test_related_pages(spark):
    root = data_root("sf0.001")
    edits = [r for r in edit_events(spark, root).where("_valid and not isRobot").collect() if None not in (r.channel, r.page, r.user)]
    links = {((r.channel, r.page), r.user) for r in edits}
    starts = {(r.channel, r.page) for r in edits if r.countryName == "United States"}
    found = {(r.channel, r.page): r.score for r in edits_related_pages(spark, root).collect()}
    assert found.keys() == {p for p, _ in links}
    same(found, solved(sorted(links), starts))


def test_chains(spark):
    """Made-up chains: a long one, one that joins it, one that ends in a circle, a circle alone, and single nodes."""
    links = {k: k + 1 for k in range(99)} | {200: 50, 300: 301, 301: 302, 302: 301, 400: 401, 401: 400, 99: None, 500: None}
    rows = spark.createDataFrame(list(links.items()), "node long, next long")
    starts = {0, 200, 300, 500}
    found = chains(rows, spark.createDataFrame([(k,) for k in starts], "node long")).collect()
    expected = [(0, k) for k in range(100)] + [(200, 200)] + [(200, k) for k in range(50, 100)] + [(300, k) for k in (300, 301, 302)] + [(500, 500)]
    assert sorted(map(tuple, found)) == sorted(expected)
