"""Frequent paths against a search of every group, on made-up steps and on the access log."""

import random
from collections import Counter, defaultdict
from itertools import product

import pytest

from ridgeline.operators.sequences import frequent_paths
from ridgeline.plans.access_logs import access_log_click_paths, access_log_parse
from tests.compare import data_root


def expected(groups, share, longest):
    """Counts of all paths, grown from the frequent ones, by plain matching in each group's (time, item) steps."""
    groups = [sorted(set(g)) for g in groups if len({t for t, _ in g}) > 1]

    def contains(steps, path):
        at = float("-inf")
        for item in path:
            at = min((t for t, x in steps if x == item and t > at), default=None)
            if at is None:
                return False
        return True

    items = Counter(x for g in groups for x in {x for _, x in g})
    items = [x for x, n in items.items() if n >= share * len(groups)]
    paths, found = [(x,) for x in items], {}
    for _ in range(longest - 1):
        counts = {(*p, x): sum(contains(g, (*p, x)) for g in groups) for p, x in product(paths, items)}
        paths = [p for p, n in counts.items() if n >= share * len(groups) and n]
        found |= {(" ".join(p), len(p)): counts[p] for p in paths}
    return found


@pytest.mark.parametrize("seed", range(2))
def test_made_up_steps(spark, seed):
    """Repeated steps, steps of the same second, and a group that is far longer than the others."""
    rng = random.Random(seed)
    groups = [[(rng.randint(0, 9) * 1000, rng.choice("abcdef")) for _ in range(rng.randint(1, 7))] for _ in range(80)]
    groups.append([(rng.randint(0, 10**6), rng.choice("abcdefgh")) for _ in range(2000)])
    rows = [(k, t, x) for k, g in enumerate(groups) for t, x in g * 2]
    found = frequent_paths(spark.createDataFrame(rows, "group long, time long, item string"), 0.1, 4).collect()
    assert {(r.path, r.length): r.groups for r in found} == expected(groups, 0.1, 4)


def test_click_paths(spark):
    root = data_root("odd")
    hosts = defaultdict(list)
    for r in access_log_parse(spark, root).where("host is not null and time is not null").collect():
        hosts[r.host].append((int(r.time.timestamp()), r.path))
    visits = []
    for steps in hosts.values():
        before = None
        for time, path in sorted(steps, key=lambda x: x[0]):
            if before is None or time - before > 1800:
                visits.append([])
            before = time
            if path is not None:
                visits[-1].append((time, path))
    found = {(r.pages, r.length): r.visits for r in access_log_click_paths(spark, root).collect()}
    assert found == expected(visits, 0.02, 5)
