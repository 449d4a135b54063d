"""Batch cleaning of web server access logs.

Raw Common Log Format lines are parsed, audited for nulls, missing sizes are
filled with 0 and the cleaned rows are stored with a UTC time. The audits are
collected with ``DataFrame.observe`` while the table is written, so they cost
no extra pass over the data.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from ridgeline.functions.logs import ACCESS_FIELDS, parse_access_log
from ridgeline.operators.cleaning import fill_nulls, rows_with_nulls
from ridgeline.operators.aggregates import null_counts_exprs, null_profile
from ridgeline.operators.sequences import frequent_paths
from ridgeline.operators.series import seasonal_baseline
from ridgeline.session import configure, read_table, run_dir

log = logging.getLogger(__name__)


def access_log_parse(spark: SparkSession, root: str) -> DataFrame:
    """Parsed access log lines: host, path, status, content_size, time."""
    configure(spark)
    return parse_access_log(read_table(spark, root, "access_lines"))


def access_log_null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Number of null values in each parsed field."""
    return null_profile(access_log_parse(spark, root), ACCESS_FIELDS)


def access_log_null_rows(spark: SparkSession, root: str) -> DataFrame:
    """Lines whose parse left any field null, with the parsed fields."""
    configure(spark)
    parsed = parse_access_log(read_table(spark, root, "access_lines"), keep_value=True)
    return rows_with_nulls(parsed, ACCESS_FIELDS)


def clean_access_log(parsed: DataFrame, path: str) -> dict:
    """Fill missing sizes with 0, store the cleaned rows and return the audits.

    The returned dict holds the null count of each column before and after the
    fill and the number of parsed rows, all gathered during the single write.
    """
    before = Observation("before_fill")
    after = Observation("after_fill")
    audited = parsed.observe(before, F.count(F.lit(1)).alias("rows"), *null_counts_exprs(ACCESS_FIELDS))
    cleaned = fill_nulls(audited, {"content_size": 0}).observe(after, *null_counts_exprs(ACCESS_FIELDS))
    cleaned.select(*ACCESS_FIELDS).write.mode("overwrite").parquet(path)
    return {"before": before.get, "after": after.get}


def access_log_clean(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned access log table (sizes filled with 0), stored and read back."""
    configure(spark)
    path = run_dir(spark, "access_log_clean") + "/cleaned"
    audits = clean_access_log(access_log_parse(spark, root), path)
    log.info("access log audit before fill: %s; after fill: %s", audits["before"], audits["after"])
    return spark.read.parquet(path)


# Silence, in seconds, after which a host's next request starts another visit.
VISIT_GAP = 1800


def _joined_visits(parts: DataFrame, keys: list[str]) -> DataFrame:
    """Join parts of visits (``started``, ``ended`` and sums) of the same ``keys`` that lie within the gap."""
    in_order = Window.partitionBy(*keys).orderBy("started")
    silence = F.unix_seconds("started") - F.unix_seconds(F.lag("ended").over(in_order))
    numbered = parts.withColumn("_new", (F.coalesce(silence, F.lit(VISIT_GAP + 1)) > VISIT_GAP).cast("long"))
    return (
        numbered.withColumn("_visit", F.sum("_new").over(in_order))
        .groupBy(*keys, "_visit")
        .agg(F.min("started").alias("started"), F.max("ended").alias("ended"),
             *(F.sum(c).alias(c) for c in ("requests", "errors", "bytes")))
        .drop("_visit")
    )


def host_visits(parsed: DataFrame) -> DataFrame:
    """Requests of each host grouped into visits, which lie more than ``VISIT_GAP`` seconds apart.

    Requests are first added up per second, then joined within each day, and
    only the visits of the days are joined per host. So one task holds at most
    a day's seconds or 48 visits a day of a host, however busy it is. Requests
    without a host or time are left out.
    """
    seconds = (
        parsed.where("host is not null and time is not null")
        .groupBy("host", F.col("time").alias("started"))
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count_if(F.col("status") >= 400).alias("errors"),
            F.sum(F.coalesce("content_size", F.lit(0))).alias("bytes"),
        )
    )
    seconds = seconds.withColumn("ended", F.col("started")).withColumn("_day", F.to_date("started"))
    visits = _joined_visits(_joined_visits(seconds, ["host", "_day"]), ["host"])
    return visits.select("host", "started", "ended", "requests", "errors", "bytes")


def access_log_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Visits of each host in the access log, with their requests, errors and bytes."""
    return host_visits(access_log_parse(spark, root))


# Click paths are returned if so large a part of the visits contain them, up to so many pages.
SHARED_BY = 0.02
LONGEST_PATH = 5


def visit_clicks(parsed: DataFrame) -> DataFrame:
    """The requests for a page (``item``) with the visit (``group``) that they belong to and their ``time`` in seconds."""
    path = run_dir(parsed.sparkSession, "visit_clicks")
    visits = host_visits(parsed).select("host", F.unix_seconds("started").alias("started"), F.unix_seconds("ended").alias("ended"))
    visits.withColumn("group", F.monotonically_increasing_id()).write.parquet(path)
    # A click meets the visits of its hour, not all of a host's.
    hours = F.explode(F.sequence(F.floor(F.col("started") / 3600), F.floor(F.col("ended") / 3600))).alias("hour")
    visits = parsed.sparkSession.read.parquet(path).select("*", hours)
    clicks = parsed.where("path is not null").select("host", F.unix_seconds("time").alias("time"), F.col("path").alias("item")).distinct()
    met = clicks.withColumn("hour", F.floor(F.col("time") / 3600)).join(visits, ["host", "hour"])
    return met.where("time between started and ended").select("group", "time", "item")


def access_log_click_paths(spark: SparkSession, root: str) -> DataFrame:
    """Pages that many visits request one after the other, with the number of these visits."""
    paths = frequent_paths(visit_clicks(access_log_parse(spark, root)), SHARED_BY, LONGEST_PATH)
    return paths.select(F.col("path").alias("pages"), "length", F.col("groups").alias("visits"))


# An hour is compared with the same one on so many days before and after, and
# is unusual at more than so many times their usual distance from the median.
BASELINE_DAYS = 14
UNUSUAL = 5


def unusual_hours(parsed: DataFrame) -> DataFrame:
    """Requests per hour, silent hours included, with what is usual for the hour and whether they differ from it."""
    number = F.floor(F.unix_seconds("time") / 3600).alias("hour")
    counts = parsed.where("time is not null").groupBy(number).agg(F.count(F.lit(1)).alias("count"))
    hours = seasonal_baseline(counts, BASELINE_DAYS, UNUSUAL).withColumnRenamed("count", "requests")
    return hours.withColumn("hour", F.timestamp_seconds(F.col("hour") * 3600))


def access_log_unusual_hours(spark: SparkSession, root: str) -> DataFrame:
    """Hours of the access log with their requests, compared with the same hour on the days around."""
    return unusual_hours(access_log_parse(spark, root))


_PARSE_SELECT = r"""
SELECT {value}
  CASE WHEN regexp_matches(value, '^(\S+)\s') THEN regexp_extract(value, '^(\S+)\s', 1) END AS host,
  CASE WHEN regexp_matches(value, '"\S+\s+(\S+)\s+HTTP[^"]*"')
       THEN regexp_extract(value, '"\S+\s+(\S+)\s+HTTP[^"]*"', 1) END AS path,
  TRY_CAST(CASE WHEN regexp_matches(value, '"\s+([^"\s]+)[^"]*\z')
       THEN regexp_extract(value, '"\s+([^"\s]+)[^"]*\z', 1) END AS INTEGER) AS status,
  TRY_CAST(CASE WHEN regexp_matches(value, '\s(\d+)\z')
       THEN regexp_extract(value, '\s(\d+)\z', 1) END AS INTEGER) AS content_size,
  try_strptime(CASE WHEN regexp_matches(value, '\[(\d{{2}}/[A-Za-z]{{3}}/\d{{4}}:\d{{2}}:\d{{2}}:\d{{2}} -\d{{4}})\]')
       THEN regexp_extract(value, '\[(\d{{2}}/[A-Za-z]{{3}}/\d{{4}}:\d{{2}}:\d{{2}}:\d{{2}} -\d{{4}})\]', 1) END,
       '%d/%b/%Y:%H:%M:%S %z') AS time
FROM access_lines
"""

ACCESS_LOG_PARSE_SQL = _PARSE_SELECT.format(value="")

ACCESS_LOG_NULL_ROWS_SQL = (
    "SELECT * FROM (" + _PARSE_SELECT.format(value="value,") + ") "
    "WHERE host IS NULL OR path IS NULL OR status IS NULL OR content_size IS NULL OR time IS NULL"
)

ACCESS_LOG_NULL_PROFILE_SQL = (
    "SELECT count(*) FILTER (WHERE host IS NULL) AS host, count(*) FILTER (WHERE path IS NULL) AS path, "
    "count(*) FILTER (WHERE status IS NULL) AS status, count(*) FILTER (WHERE content_size IS NULL) AS content_size, "
    "count(*) FILTER (WHERE time IS NULL) AS time FROM (" + ACCESS_LOG_PARSE_SQL + ")"
)

ACCESS_LOG_CLEAN_SQL = (
    "SELECT host, path, status, coalesce(content_size, 0) AS content_size, time FROM (" + ACCESS_LOG_PARSE_SQL + ")"
)

ACCESS_LOG_SESSIONS_SQL = (
    "WITH p AS (SELECT * FROM (" + ACCESS_LOG_PARSE_SQL + ") WHERE host IS NOT NULL AND time IS NOT NULL), "
    "n AS (SELECT *, coalesce(epoch(time) - epoch(lag(time) OVER (PARTITION BY host ORDER BY time)) > 1800, true) AS new FROM p), "
    "v AS (SELECT *, count(*) FILTER (WHERE new) OVER (PARTITION BY host ORDER BY time) AS visit FROM n) "
    "SELECT host, min(time) AS started, max(time) AS ended, count(*) AS requests, "
    "count(*) FILTER (WHERE status >= 400) AS errors, CAST(sum(coalesce(content_size, 0)) AS BIGINT) AS bytes "
    "FROM v GROUP BY host, visit"
)

ACCESS_LOG_UNUSUAL_HOURS_SQL = (
    "WITH c AS (SELECT CAST(floor(epoch(time) / 3600) AS BIGINT) AS h, count(*) AS n FROM (" + ACCESS_LOG_PARSE_SQL + ") WHERE time IS NOT NULL GROUP BY 1), "
    "s AS (SELECT r.h, coalesce(n, 0) AS n FROM (SELECT unnest(generate_series(min(h), max(h))) AS h FROM c) r LEFT JOIN c USING (h)), "
    "o AS (SELECT a.h, b.n FROM s a JOIN s b ON b.h <> a.h AND (b.h - a.h) % 24 = 0 AND abs(b.h - a.h) <= 336), "
    "e AS (SELECT h, median(n) AS expected, max(n) AS most FROM o GROUP BY h), "
    "d AS (SELECT h, median(abs(n - expected)) AS spread FROM o JOIN e USING (h) GROUP BY h) "
    "SELECT to_timestamp(h * 3600) AS hour, n AS requests, CAST(expected AS DOUBLE) AS expected, CAST(spread AS DOUBLE) AS spread, "
    "coalesce(abs(n - expected) > 5 * greatest(spread, 1), false) AS unusual "
    "FROM s LEFT JOIN e USING (h) LEFT JOIN d USING (h) WHERE n > 0 OR most > 0"
)
