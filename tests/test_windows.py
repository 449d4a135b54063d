"""Skew-safe window operators against brute force on rows built here."""

import random

from ridgeline.operators.windows import dense_index, first_n_per_group, rank_family


def brute_ranks(rows):
    """rank, dense rank, cume_dist, percent rank per group; value descending, nulls last."""
    out = {}
    groups = {}
    for rid, g, v in rows:
        groups.setdefault(g, []).append((rid, v))
    def key(v):
        return (v is None, -(v or 0))

    for g, items in groups.items():
        n = len(items)
        for rid, v in items:
            before = sum(1 for _, w in items if key(w) < key(v))
            ties = sum(1 for _, w in items if key(w) == key(v))
            distinct_before = len({key(w) for _, w in items if key(w) < key(v)})
            out[rid] = (before + 1, distinct_before + 1, (before + ties) / n, before / (n - 1) if n > 1 else 0.0)
    return out


def test_rank_family_matches_brute_force_with_skew_ties_and_nulls(spark):
    rng = random.Random(7)
    rows = []
    for rid in range(600):
        # One hot group holds most rows; values repeat and some are null.
        g = "hot" if rid % 3 else rng.choice(["a", "b", None])
        v = None if rid % 17 == 0 else rng.randint(0, 40)
        rows.append((rid, g, v))
    rows.append((1000, "single", 5))
    df = spark.createDataFrame(rows, "rid int, g string, v int")
    got = {r.rid: (r.rnk, r.dense_rnk, r.cume_dist, r.pct_rank) for r in rank_family(df, ["g"], "v", True, 5).collect()}
    want = brute_ranks(rows)
    assert got.keys() == want.keys()
    for rid, w in want.items():
        g = got[rid]
        assert g[:2] == w[:2], rid
        assert abs(g[2] - w[2]) < 1e-12 and abs(g[3] - w[3]) < 1e-12, rid


def test_dense_index_is_code_point_ordered_without_gaps(spark):
    names = ["b", "B", "é", "a", "b", None, "a", "Z", "zz"]
    df = spark.createDataFrame([(n,) for n in names], "artist string")
    got = {r.artist: r.artist_id for r in dense_index(df, "artist", "artist_id", 3).collect()}
    assert got == {v: i for i, v in enumerate(sorted({n for n in names if n is not None}))}


def test_first_n_per_group_plans_a_partial_limit(spark):
    df = spark.createDataFrame([(i, "t" if i % 4 else "u") for i in range(200)], "id int, t string")
    out = first_n_per_group(df, ["t"], "id", 9)
    assert sorted(r.id for r in out.where("t = 'u'").collect()) == list(range(0, 36, 4))
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_smallest_rows_matches_sorting(spark):
    from ridgeline.operators.aggregates import smallest_rows

    rng = random.Random(3)
    # Unique offsets with a dense run and a far outlier, so refinement is needed.
    values = rng.sample(range(0, 5000), 800) + [10**12, 10**12 + 5]
    df = spark.createDataFrame([(v,) for v in values], "o long")
    for n in [0, 1, 37, 800, 802, 900]:
        got = sorted(r.o for r in smallest_rows(df, "o", n, buckets=8, exact_limit=20).collect())
        assert got == sorted(values)[:n], n
