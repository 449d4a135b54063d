"""Counts per hour compared with the same hour on the days around."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOURS = 24


def median(values: Column) -> Column:
    """The middle value of an array, or the mean of the middle two; null for an empty one."""
    ordered = F.array_sort(values)
    low, high = (F.floor((F.size(values) - k) / 2).cast("int") for k in (1, 0))
    return F.when(F.size(values) > 0, (F.get(ordered, low) + F.get(ordered, high)) / 2)


def seasonal_baseline(counts: DataFrame, days: int, times: float) -> DataFrame:
    """Hours with unusually many or few events, given the ``hour`` (its number) and ``count`` of those that have any.

    An hour is compared with the same hour of day on the ``days`` days before and
    after, from the first hour to the last. ``expected`` is their median and
    ``spread`` the median distance from it; an hour is ``unusual`` if it is more than
    ``times`` the spread away, which counts as 1 at least. Hours without events
    count as 0, and are returned where an hour that they are compared with has some.
    Only hours with events are read: each is sent to the hours that it is compared
    with, which lack as many zeros as they get fewer values than they should.
    """
    first, last = counts.agg(F.min("hour"), F.max("hour")).first()
    if first is None:
        first = last = 0
    around = F.explode(F.sequence(F.lit(-days), F.lit(days))).alias("_day")
    sent = counts.select(around, "hour", "count").withColumn("hour", F.col("hour") + F.col("_day") * HOURS)
    sent = sent.where(F.col("hour").between(first, last))
    own = F.col("_day") == 0
    met = sent.groupBy("hour").agg(
        F.coalesce(F.max(F.when(own, F.col("count"))), F.lit(0)).alias("count"), F.collect_list(F.when(~own, F.col("count"))).alias("_others")
    )
    before, after = (F.least(F.lit(days), F.floor(gap / HOURS)) for gap in (F.col("hour") - first, last - F.col("hour")))
    zeros = F.array_repeat(F.lit(0).cast("long"), (before + after - F.size("_others")).cast("int"))
    filled = met.withColumn("_others", F.concat("_others", zeros))
    based = filled.withColumn("expected", median(F.col("_others")))
    based = based.withColumn("spread", median(F.transform("_others", lambda n: F.abs(n - F.col("expected")))))
    far = F.abs(F.col("count") - F.col("expected")) > times * F.greatest("spread", F.lit(1.0))
    return based.select("hour", "count", "expected", "spread", F.coalesce(far, F.lit(False)).alias("unusual"))
