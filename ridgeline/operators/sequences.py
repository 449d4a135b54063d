"""Frequent paths: items that many groups have in the same order, with others possibly between."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeline.operators.joins import join_checked
from ridgeline.session import run_dir

_SPAN = 3600


def _stored(rows: DataFrame, name: str) -> DataFrame:
    path = run_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def frequent_paths(steps: DataFrame, share: float, longest: int) -> DataFrame:
    """Paths of 2 to ``longest`` items that at least ``share`` of the groups contain, with their number (``groups``).

    ``steps`` have ``group``, ``time`` (a whole number) and ``item`` (text without spaces). A group contains a
    path if it has its items in this order, each at a later time than the one
    before. Only groups with steps at different times count. ``path`` joins the items by spaces.

    Paths grow by one item at a time. A group needs to be known only by the earliest
    time at which it completes a path, and only paths that are frequent grow. The next
    step with an item is looked up among all steps of the same hour, and for later
    hours among the first ones of each, so a very long group is never searched whole.
    """
    steps = steps.select("group", "time", "item").distinct()
    several = steps.groupBy("group").agg((F.min("time") < F.max("time")).alias("_several")).where("_several").select("group")
    steps = _stored(steps.join(several, "group"), "path-steps")
    least = share * steps.select("group").distinct().count()

    def frequent(found: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
        """Stored (``group``, ``path``, ``last``, ``at``) rows of frequent paths, and the number of groups of each."""
        found = _stored(found, name)
        counts = _stored(found.groupBy("path").agg(F.count(F.lit(1)).alias("groups")).where(F.col("groups") >= least), f"{name}-counts")
        return join_checked(found, counts.select("path"), "path", "left_semi"), counts

    first = steps.groupBy("group", F.col("item").alias("path")).agg(F.min("time").alias("at"))
    paths, counts = frequent(first.withColumn("last", F.col("path")), "paths-1")
    hour = F.floor(F.col("time") / _SPAN)
    steps = _stored(join_checked(steps, counts.select(F.col("path").alias("item")), "item").withColumn("hour", hour), "path-items")
    firsts = steps.groupBy("group", "item", "hour").agg(F.min("time").alias("time"))
    levels, pairs = [], None
    for length in range(2, longest + 1):
        paths = paths.withColumn("hour", F.floor(F.col("at") / _SPAN))
        soon = paths.join(steps, ["group", "hour"]).where("time > at").select("group", "path", "last", "item", "time")
        later = paths.withColumnRenamed("hour", "_hour").join(firsts, "group").where("hour > _hour").select("group", "path", "last", "item", "time")
        longer = soon.unionByName(later)
        if pairs is not None:
            longer = join_checked(longer, pairs, ["last", "item"], "left_semi")
        longer = longer.groupBy("group", "path", "item").agg(F.min("time").alias("at"))
        grown = longer.select("group", F.concat_ws(" ", "path", "item").alias("path"), F.col("item").alias("last"), "at")
        paths, counts = frequent(grown, f"paths-{length}")
        levels.append(counts.select("path", F.lit(length).alias("length"), "groups"))
        if pairs is None:
            # A path can only be frequent if each two items in a row are.
            pairs = counts.select(F.split_part("path", F.lit(" "), F.lit(1)).alias("last"), F.split_part("path", F.lit(" "), F.lit(2)).alias("item"))
    return reduce(DataFrame.unionByName, levels)
