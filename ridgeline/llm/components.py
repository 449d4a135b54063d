"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeline.session import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``set_id`` and ``label`` of every node of the links (``a``, ``b``); the label is the component's least node.

    Alternates two steps until nothing changes: every node points its larger
    neighbours, then its smaller ones, to the least node around it. Each round
    at least halves the paths, so a few rounds do; no node's neighbours are
    ever gathered in one place.
    """
    ensure_checkpoint_dir(links.sparkSession)
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u > v").distinct()
    state = None
    while True:
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        edges = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = edges.groupBy("u").agg(F.min("v").alias("m"))
        pointed = edges.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u > v")
        edges = pointed.union(least.toDF("u", "v")).distinct().checkpoint()
        now = edges.agg(F.count("u"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == state:
            break
        state = now
    roots = edges.select(F.col("v").alias("set_id"), F.col("v").alias("label")).distinct()
    return edges.select(F.col("u").alias("set_id"), F.col("v").alias("label")).union(roots)
