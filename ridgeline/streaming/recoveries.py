"""Not-found responses and the success that came after, found while log messages stream in.

A request that failed as not found is recovered by the next successful one of the
same host and URL, within ``WITHIN`` seconds. Either message may arrive first. The
state of a host and URL holds the times of both kinds and lets go of what arrived
more than ``KEPT`` seconds ago, so it stays bounded. An answer is stored when
a failure arrives, and again when an earlier success is found; the last one counts.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ridgeline.functions.logs import response_is
from ridgeline.plans.weblogs import WEBLOG_TOPIC, split_messages
from ridgeline.sinks.stores import KeyedStore
from ridgeline.streaming.sources import run_to_completion, topic_messages

#: Longest time, in seconds, from a failure to the success that recovers it.
WITHIN = 86_400
#: Seconds after its arrival for which a message can still be matched: that time and as much for delays.
KEPT = 2 * WITHIN

_KEYS = ["host", "url", "time"]


def outcomes(stream: DataFrame) -> DataFrame:
    """Requests with an integer time that were not found (``missed``) or succeeded (``found``)."""
    rows = split_messages(topic_messages(stream, WEBLOG_TOPIC))
    code = F.col("response").try_cast("int")
    found = code.between(200, 299) | (code == 304)
    time = F.col("time").try_cast("bigint").alias("time")
    rows = rows.select("host", "url", time, response_is(F.col("response"), 404).cast("long").alias("missed"), F.coalesce(found, F.lit(False)).alias("found"))
    return rows.where("time is not null and (missed > 0 or found)")


def _added(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Requests of the same host, URL and second added up, so that hot ones are few."""
    for rows in frames:
        yield rows.groupby(_KEYS, as_index=False).agg(missed=("missed", "sum"), found=("found", "any"))


def _next(times: list[int], time: int) -> int | None:
    at = bisect_right(times, time)
    return times[at] if at < len(times) and times[at] <= time + WITHIN else None


def _follow(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Take new failures and successes of a host and URL into the state; return the failures whose answer changed."""
    if state.hasTimedOut:
        state.remove()
        return
    times, counts, missed_seen, found, found_seen = state.get if state.exists else ([],) * 5
    missed = {t: [n, seen] for t, n, seen in zip(times, counts, missed_seen)}
    good = dict(zip(found, found_seen))
    before, changed, now = sorted(good), set(), 0
    for rows in frames:
        for time, n, ok, seen in zip(rows["time"], rows["missed"], rows["found"], rows["seen"]):
            time, now = int(time), int(seen.timestamp())
            if n:
                missed[time] = [missed.get(time, [0])[0] + int(n), now]
                changed.add(time)
            if ok:
                good[time] = now
    after = sorted(good)
    changed |= {t for t in missed if _next(before, t) != _next(after, t)}
    missed_now = {t: v for t, v in missed.items() if v[1] > now - KEPT}
    good = {t: seen for t, seen in good.items() if seen > now - KEPT}
    state.update((list(missed_now), [n for n, _ in missed_now.values()], [s for _, s in missed_now.values()], list(good), list(good.values())))
    state.setTimeoutTimestamp((now + KEPT) * 1000)
    if changed:
        answers = [(*key, t, missed[t][0], _next(after, t)) for t in sorted(changed)]
        out = [(*a[:4], a[4] is not None, a[4] or 0) for a in answers]
        yield pd.DataFrame(out, columns=[*_KEYS, "requests", "recovered", "recovered_at"])


def keep_recoveries_current(stream: DataFrame, store: KeyedStore, checkpoint: str, trigger: dict):
    """Start the job; each trigger puts new and changed answers into ``store``."""
    # The clock is the time of arrival, so the state takes every message, however old.
    rows = outcomes(stream).mapInPandas(_added, "host string, url string, time long, missed long, found boolean")
    rows = rows.withColumn("seen", F.current_timestamp()).withWatermark("seen", "0 seconds")
    answers = rows.groupBy("host", "url").applyInPandasWithState(
        _follow,
        "host string, url string, time long, requests long, recovered boolean, recovered_at long",
        "missed array<long>, counts array<long>, missed_seen array<long>, found array<long>, found_seen array<long>",
        "update",
        GroupStateTimeout.EventTimeTimeout,
    )
    return (
        answers.writeStream.outputMode("update")
        .foreachBatch(lambda batch, epoch_id: store.upsert(batch, epoch_id))
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


def recovery_store(base: str) -> KeyedStore:
    """The store of a job that runs into ``base``."""
    return KeyedStore(base + "/recoveries", _KEYS)


def read_recoveries(spark: SparkSession, store: KeyedStore) -> DataFrame:
    """One row per not-found request, with the time of the success that recovered it, if any."""
    each = F.explode(F.array_repeat(F.when(F.col("recovered"), F.col("recovered_at")), F.col("requests").cast("int")))
    return store.read(spark).select(*_KEYS, each.alias("recovered_at"))


def run_recoveries(spark: SparkSession, stream: DataFrame, base: str, trigger: dict | None = None) -> KeyedStore:
    """Run the job into ``base`` until the available input is drained."""
    store = recovery_store(base)
    run_to_completion(keep_recoveries_current(stream, store, base + "/_checkpoint_recoveries", trigger or {"availableNow": True}))
    return store
