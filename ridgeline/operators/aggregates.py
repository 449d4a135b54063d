"""Grouped counts and sums, grouping sets, rollups and cubes.

Every aggregation here is a plain ``groupBy``/``groupingSets`` so Spark plans a
partial aggregate before the shuffle: only one row per group and map task
crosses the network, however skewed the keys are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_rows(df: DataFrame, name: str = "count") -> DataFrame:
    """One row holding the number of rows of ``df``."""
    return df.agg(F.count(F.lit(1)).alias(name))


def count_by(df: DataFrame, keys: str | Sequence[str], name: str = "count") -> DataFrame:
    """One row per distinct key value (nulls form their own group) with its row count."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def null_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row holding, per column, the number of rows where it is null."""
    return df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])


def null_counts_exprs(columns: Sequence[str], suffix: str = "") -> list[Column]:
    """Null-count aggregate expressions, usable with ``DataFrame.observe``."""
    return [F.count_if(F.col(c).isNull()).alias(c + suffix) for c in columns]


def grouping_sets_agg(
    df: DataFrame,
    keys: Sequence[str],
    sets: Sequence[Sequence[str]],
    aggs: Sequence[Column],
    with_id: bool = True,
) -> DataFrame:
    """Aggregate over explicit grouping sets in one pass.

    ``grouping_id`` has one bit per key in ``keys``, the first key the highest
    bit, set when that key is rolled up in the row.
    """
    set_cols = [[F.col(k) for k in s] for s in sets]
    extra = [F.grouping_id(*[F.col(k) for k in keys]).cast("bigint").alias("grouping_id")] if with_id else []
    out = df.groupingSets(set_cols, *[F.col(k) for k in keys]).agg(*extra, *aggs)
    lead = ["grouping_id"] if with_id else []
    return out.select(*lead, *keys, *[a for a in out.columns if a not in keys and a not in lead])


def rollup_sets(keys: Sequence[str]) -> list[list[str]]:
    """The grouping sets of ``ROLLUP(keys)``: every prefix, longest first."""
    return [list(keys[:i]) for i in range(len(keys), -1, -1)]


def cube_sets(keys: Sequence[str]) -> list[list[str]]:
    """The grouping sets of ``CUBE(keys)``: every subset, in grouping-id order."""
    n = len(keys)
    sets = []
    for gid in range(2**n):
        sets.append([k for i, k in enumerate(keys) if not (gid >> (n - 1 - i)) & 1])
    return sets


def rollup_agg(df: DataFrame, keys: Sequence[str], aggs: Sequence[Column]) -> DataFrame:
    """Subtotals over every prefix of ``keys``, labelled with ``grouping_id``."""
    out = df.rollup(*keys).agg(F.grouping_id(*keys).cast("bigint").alias("grouping_id"), *aggs)
    return out.select("grouping_id", *keys, *[c for c in out.columns if c not in keys and c != "grouping_id"])


def cube_agg(df: DataFrame, keys: Sequence[str], aggs: Sequence[Column]) -> DataFrame:
    """Totals over every subset of ``keys``, labelled with ``grouping_id``."""
    out = df.cube(*keys).agg(F.grouping_id(*keys).cast("bigint").alias("grouping_id"), *aggs)
    return out.select("grouping_id", *keys, *[c for c in out.columns if c not in keys and c != "grouping_id"])


def filtered_counts(
    df: DataFrame,
    predicate: Column | str | None,
    key: str,
    limit: int | None = None,
    name: str = "count",
) -> DataFrame:
    """Filter, count per key and sort by key (nulls first); optionally keep the first ``limit`` groups."""
    if predicate is not None:
        df = df.where(predicate)
    out = count_by(df, key, name).orderBy(F.col(key).asc_nulls_first())
    return out.limit(limit) if limit is not None else out


def top_k_by_count(counts: DataFrame, key: str, k: int, count_col: str = "count") -> DataFrame:
    """The ``k`` groups with the highest counts; ties go to the smaller key."""
    return counts.orderBy(F.col(count_col).desc(), F.col(key).asc()).limit(k)


def first_k_groups(counts: DataFrame, key: str, k: int) -> DataFrame:
    """The ``k`` groups with the smallest keys (nulls first)."""
    return counts.orderBy(F.col(key).asc_nulls_first()).limit(k)


def smallest_rows(df: DataFrame, column: str, n: int, buckets: int = 4096, exact_limit: int = 1_000_000) -> DataFrame:
    """The ``n`` rows with the smallest values of an integer ``column`` (unique values).

    An ordered limit merges every task's local top-n in a single task, which
    does not scale with the number of input partitions. Here the value range
    is cut into ``buckets`` equal integer ranges and counted with one
    aggregation; the bucket where the running count reaches ``n`` is refined
    the same way until it holds at most ``exact_limit`` rows. The answer is
    every row below that bucket plus the first rows of that bucket, found
    with an ordered limit over at most ``exact_limit`` rows. Only bucket
    counts (at most ``buckets`` rows per step) reach the driver.
    """
    c = F.col(column)
    bounds = df.agg(F.min(c).alias("lo"), F.max(c).alias("hi")).first()
    if bounds["lo"] is None or n <= 0:
        return df.where(F.lit(False))
    lo, hi, need = int(bounds["lo"]), int(bounds["hi"]), n
    while True:
        width = max(1, -(-(hi - lo + 1) // buckets))
        bucket = F.expr(f"(`{column}` - ({lo})) div {width}")
        counts = (
            df.where(c.between(lo, hi)).groupBy(bucket.alias("b")).agg(F.count(F.lit(1)).alias("c")).orderBy("b").collect()
        )
        seen = 0
        crossing = None
        for row in counts:
            if seen + row["c"] >= need:
                crossing = row
                break
            seen += row["c"]
        if crossing is None:
            return df.where(c <= hi)
        need -= seen
        b_lo = lo + crossing["b"] * width
        b_hi = min(hi, b_lo + width - 1)
        if crossing["c"] <= exact_limit or width == 1:
            below = df.where(c < b_lo)
            edge = df.where(c.between(b_lo, b_hi)).orderBy(c).limit(need)
            return below.unionByName(edge)
        lo, hi = b_lo, b_hi
