"""Graphs as tables of links: closeness through shared neighbours, and chains of nodes that name the next one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeline.session import ensure_checkpoint_dir

#: A walker stops with this chance before every step.
STOP = 0.5
#: Scores are right to this part of themselves, or to ``LEAST``.
TOLERANCE = 5e-4
LEAST = 5e-10
#: Steps of the walk between two looks at the scores.
STEPS = 3


def walk_scores(links: DataFrame, starts: DataFrame) -> DataFrame:
    """The chance (``score``) that a random walk ends at each node ``a`` that it can reach.

    ``links`` are different pairs (``a``, ``b``); ``starts`` are different ``a``, each equally likely. The
    walker stops with chance ``STOP``, or goes on to any ``b`` linked to its node and
    from there to any ``a`` linked to that. No node's links are ever gathered: every
    step joins chances to links and adds them up, before the shuffle as far as possible.

    After each step the rest of the walk is taken to stay as it is now spread. If no
    chance changed by more than a part ``e`` in the last step, none will by more in a
    later one, so that the scores are wrong by at most ``e`` times the rest's part of them.
    """
    ensure_checkpoint_dir(links.sparkSession)
    degrees = [links.groupBy(side).agg(F.count(F.lit(1)).alias(f"_{side}")) for side in ("a", "b")]
    links = links.join(degrees[0], "a").join(degrees[1], "b").checkpoint()
    count = starts.count()
    state = starts.select("a", F.lit(1 / max(count, 1)).alias("now"), F.lit(STOP / max(count, 1)).alias("score")).checkpoint()
    going = 1 - STOP
    while count:
        for _ in range(STEPS):
            there = state.join(links, "a").groupBy("b").agg(F.sum(F.col("now") / F.col("_a")).alias("_there"))
            back = there.join(links, "b").groupBy("a").agg(F.sum(F.col("_there") / F.col("_b")).alias("_next"))
            # A walker can come back to where it was, so no node is ever lost.
            state = back.join(state, "a", "left").select(
                "a",
                F.col("_next").alias("now"),
                (F.coalesce("score", F.lit(0.0)) + going * STOP * F.col("_next")).alias("score"),
                F.coalesce(F.abs(F.col("_next") - F.col("now")) / F.col("now"), F.lit(float("inf"))).alias("_change"),
            )
            going *= 1 - STOP
        state = state.checkpoint()
        change, rest = state.agg(F.max("_change"), F.max(going * F.col("now") / F.col("score"))).first()
        if change * min(rest, 1) <= TOLERANCE or going <= LEAST:
            break
    return state.select("a", (F.col("score") + going * F.col("now")).alias("score"))


def chains(links: DataFrame, starts: DataFrame) -> DataFrame:
    """All nodes that can be reached from each start, itself included, as different (``start``, ``node``).

    ``links`` name at most one ``next`` for each ``node``; ``starts`` are different ``node``. The
    links double in length from pass to pass, so a chain of n nodes takes log2(n) passes.
    """
    ensure_checkpoint_dir(links.sparkSession)
    found = starts.select(F.col("node").alias("start"), "node").checkpoint()
    links, count = links.select("node", "next").where("next is not null").checkpoint(), found.count()
    while True:
        further = found.join(links, "node").select("start", F.col("next").alias("node"))
        found = found.union(further).distinct().checkpoint()
        before, count = count, found.count()
        if count == before:
            return found
        onward = links.select(F.col("node").alias("next"), F.col("next").alias("_next"))
        links = links.join(onward, "next").select("node", F.col("_next").alias("next")).checkpoint()
