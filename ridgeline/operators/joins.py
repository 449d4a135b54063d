"""Join helpers.

Small dimension tables (lookups, per-batch customer names) are broadcast only
after their size has been measured against an explicit bound; above the bound
the join is left to Spark's planner, which shuffles both sides and lets
adaptive execution split skewed partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Largest number of rows a lookup may have and still be broadcast to every task.
BROADCAST_MAX_ROWS = 1_000_000
# Largest size of such a lookup, as the bytes of its rows in JSON.
BROADCAST_MAX_BYTES = 256 << 20


def is_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, max_bytes: int = BROADCAST_MAX_BYTES) -> bool:
    """True when ``df`` holds at most ``max_rows`` rows and ``max_bytes`` bytes.

    Counting stops early: only ``max_rows + 1`` rows are ever requested, and
    bytes are added up only when there are few enough rows.
    """
    if df.limit(max_rows + 1).count() > max_rows:
        return False
    size = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
    return (size or 0) <= max_bytes


def join_checked(
    df: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str] | Column,
    how: str = "inner",
    max_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Join ``df`` to ``lookup``, broadcasting the lookup only when it is small."""
    side = F.broadcast(lookup) if is_small(lookup, max_rows) else lookup
    return df.join(side, on, how)



def join_as_of(events: DataFrame, states: DataFrame, key: str, at: str, since: str) -> DataFrame:
    """``events`` with the columns of the state that was valid for each; with nulls where there was none yet.

    That is the row of ``states`` with the event's ``key`` and the greatest
    ``since`` not above the event's ``at``; of several such the greatest row.
    Only the different times of a key are put in order, among its states. The
    events, of which one key may have very many, then meet them by equality.
    """
    rest = [c for c in states.columns if c != key]
    known = states.groupBy(key, F.col(since).alias(at)).agg(F.max(F.struct(*rest)).alias("_state"))
    times = events.select(key, at).dropna().distinct().withColumn("_asked", F.lit(True))
    so_far = Window.partitionBy(key).orderBy(at, F.col("_asked").asc_nulls_first())
    both = times.unionByName(known, allowMissingColumns=True)
    valid = both.withColumn("_state", F.last("_state", ignorenulls=True).over(so_far)).where("_asked").drop("_asked")
    return events.join(valid, [key, at], "left").select(*events.columns, *(F.col(f"_state.{c}") for c in rest))
