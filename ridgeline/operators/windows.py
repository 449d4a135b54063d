"""Window-style operators that stay distributed under skewed partition keys.

A ``Window.partitionBy(key)`` sends every row of a key to one task. With few
keys (card types, income bands) one key can hold a large share of all rows,
so the operators here avoid unbounded per-key windows:

* top-n per group filters on ``row_number() <= n``; Spark plans a partial
  ``WindowGroupLimit`` before the shuffle, so at most ``n`` rows per key and
  map task are moved;
* ranks over whole groups are computed from counts per (key, value): the
  counts are range-partitioned by (key, value), prefix sums are taken inside
  each range partition, and the totals of earlier partitions are added as
  offsets. No task ever holds more than one range partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridgeline.session import ensure_checkpoint_dir


def _order(col: str, descending: bool) -> Column:
    return F.col(col).desc_nulls_last() if descending else F.col(col).asc_nulls_first()


def first_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: str, n: int, number_col: str = "serial_no"
) -> DataFrame:
    """Rows numbered 1, 2, ... per group in ``order_by`` order; keeps numbers up to ``n``.

    ``order_by`` must order rows uniquely within a group, so the choice is
    deterministic.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order_by).asc())
    numbered = df.withColumn(number_col, F.row_number().over(w))
    return numbered.where(F.col(number_col) <= n)


def ntile_buckets(df: DataFrame, keys: Sequence[str], order_by: str, n: int, bucket_col: str = "groups") -> DataFrame:
    """Split each group, in ``order_by`` order, into ``n`` consecutive even buckets.

    Bucket sizes differ by at most one, larger buckets first. Use on groups of
    bounded size, such as the output of ``first_n_per_group``.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order_by).asc())
    return df.withColumn(bucket_col, F.ntile(n).over(w))


def range_partition_ids(df: DataFrame, order: Sequence[Column], partitions: int | None = None) -> DataFrame:
    """Range-partition ``df`` by ``order``, tag rows with their partition id, and checkpoint.

    Equal sort keys always land in the same partition, and partition ids
    follow the sort order. Without an explicit ``partitions`` the count is
    left to adaptive execution, which merges small neighbouring ranges. The
    checkpoint pins the partitioning so the ids are stable across the
    actions that read them.
    """
    ensure_checkpoint_dir(df.sparkSession)
    ranged = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    return ranged.withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True)


def rank_family(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    descending: bool = False,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``rnk``, ``dense_rnk``, ``cume_dist`` and ``pct_rank`` per group of ``keys``.

    Ordering is by ``order_by`` (descending puts nulls last, ascending first);
    ties share values. Semantics equal SQL's ``rank``, ``dense_rank``,
    ``cume_dist`` and ``percent_rank`` over ``PARTITION BY keys ORDER BY
    order_by``, but no group is ever gathered into a single task.
    """
    keys = list(keys)
    v = order_by
    counts = df.groupBy(*keys, v).agg(F.count(F.lit(1)).alias("_c"))
    ranged = range_partition_ids(counts, [*(F.col(k).asc_nulls_first() for k in keys), _order(v, descending)], partitions)

    # Totals of each (partition, key) slice, then offsets from earlier slices of the same key.
    slices = ranged.groupBy("_pid", *keys).agg(F.sum("_c").alias("_sc"), F.count(F.lit(1)).alias("_sd"))
    earlier = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*keys)
    offsets = slices.select(
        "_pid",
        *keys,
        F.coalesce(F.sum("_sc").over(earlier), F.lit(0)).alias("_off_c"),
        F.coalesce(F.sum("_sd").over(earlier), F.lit(0)).alias("_off_d"),
        F.sum("_sc").over(whole).alias("_n"),
    )

    # Prefix sums inside each slice; a slice never spans more than one range partition.
    local = Window.partitionBy("_pid", *keys).orderBy(_order(v, descending))
    local_prior = local.rowsBetween(Window.unboundedPreceding, -1)
    within = ranged.select(
        "_pid",
        *keys,
        v,
        "_c",
        F.coalesce(F.sum("_c").over(local_prior), F.lit(0)).alias("_before"),
        (F.row_number().over(local) - 1).alias("_distinct_before"),
    )
    join_on = [within["_pid"] == offsets["_pid"], *[within[k].eqNullSafe(offsets[k]) for k in keys]]
    ranks = within.join(offsets, join_on, "inner").select(
        *[within[k] for k in keys],
        within[v],
        (F.col("_off_c") + F.col("_before") + 1).cast("int").alias("rnk"),
        (F.col("_off_d") + F.col("_distinct_before") + 1).cast("int").alias("dense_rnk"),
        ((F.col("_off_c") + F.col("_before") + F.col("_c")) / F.col("_n")).alias("cume_dist"),
        F.when(F.col("_n") > 1, (F.col("_off_c") + F.col("_before")) / (F.col("_n") - 1))
        .otherwise(F.lit(0.0))
        .alias("pct_rank"),
    )
    back = [df[k].eqNullSafe(ranks[k]) for k in keys] + [df[v].eqNullSafe(ranks[v])]
    return df.join(ranks, back, "inner").select(
        *[df[c] for c in df.columns], "rnk", "dense_rnk", "cume_dist", "pct_rank"
    )


def dense_index(values: DataFrame, column: str, index_col: str, partitions: int | None = None) -> DataFrame:
    """Number the distinct non-null values of ``column`` 0, 1, ... in ascending order.

    String order is code-point order. The distinct values are range-partitioned
    and numbered inside each partition; each partition's offset is the count
    of all earlier partitions, so the ids are dense without a global window.
    """
    distinct = values.select(column).where(F.col(column).isNotNull()).distinct()
    ranged = range_partition_ids(distinct, [F.col(column).asc()], partitions)
    sizes = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"))
    earlier = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    # One row per range partition: the offset table is bounded by the partition count.
    offsets = sizes.select("_pid", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_offset"))
    local = Window.partitionBy("_pid").orderBy(F.col(column).asc())
    numbered = ranged.withColumn("_local", F.row_number().over(local) - 1)
    return numbered.join(F.broadcast(offsets), "_pid").select(
        column, (F.col("_offset") + F.col("_local")).cast("int").alias(index_col)
    )
