"""Web log messages from a topic: splitting and the dashboard's counts.

Each ``weblogs`` message holds ``seq,host,epoch_seconds,method,url,response,bytes``.
The batch queries here read the topic's stored messages; the streaming jobs
that keep the hot and cold stores and the live counts are in
``ridgeline.streaming``. Time buckets are formatted epoch seconds in UTC, so
late or disordered messages always count in the bucket of their own time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.functions.logs import EPOCH_SECONDS, epoch_bucket, message_text, response_is, split_log_message, url_extension
from ridgeline.operators.aggregates import count_by, filtered_counts, first_k_groups, smallest_rows, top_k_by_count
from ridgeline.session import configure, read_table, run_dir
from ridgeline.sinks.tables import insert_append

WEBLOG_TOPIC = "weblogs"

# The dashboard's cold-query cap: only this many stored rows are counted.
COLD_QUERY_CAP = 80_000

HOUR_PATTERN = "yyyy-MM-dd HH"
DAY_PATTERN = "yyyy-MM-dd"
HOUR_OF_DAY_PATTERN = "HH"


def split_messages(messages: DataFrame, keep=()) -> DataFrame:
    """Split message values into the six text fields plus the URL extension."""
    split = messages.select(*keep, *split_log_message(message_text(F.col("value"))))
    return split.withColumn("extension", url_extension(F.col("url")))


def weblog_messages(spark: SparkSession, root: str) -> DataFrame:
    """The topic's web log messages (offset, publish time and value)."""
    configure(spark)
    topic = read_table(spark, root, "topic_messages")
    return topic.where(F.col("topic") == WEBLOG_TOPIC).select("msg_offset", "publish_time", "value")


def weblog_rows(spark: SparkSession, root: str, keep=()) -> DataFrame:
    """Split web log rows: host, time, method, url, response, bytes, extension."""
    return split_messages(weblog_messages(spark, root), keep)


def weblog_message_split(spark: SparkSession, root: str) -> DataFrame:
    """The six message fields as written, plus the URL extension."""
    return weblog_rows(spark, root)


def weblog_response_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per response text, sorted by response with nulls first."""
    return filtered_counts(weblog_rows(spark, root), None, "response")


def weblog_404_host_counts(spark: SparkSession, root: str) -> DataFrame:
    """Not-found responses per host, sorted by host."""
    rows = weblog_rows(spark, root)
    return filtered_counts(rows, response_is(F.col("response"), 404), "host")


def weblog_first_five_paths(spark: SparkSession, root: str) -> DataFrame:
    """The five URL groups with the smallest URLs and their row counts."""
    return first_k_groups(count_by(weblog_rows(spark, root), "url"), "url", 5)


def weblog_top_paths(spark: SparkSession, root: str) -> DataFrame:
    """The five most requested URLs; ties go to the smaller URL."""
    rows = weblog_rows(spark, root).where(F.col("url").isNotNull())
    return top_k_by_count(count_by(rows, "url"), "url", 5)


def bucket_counts(rows: DataFrame, pattern: str, name: str, status: int | None = None) -> DataFrame:
    """Rows per formatted epoch-time bucket, optionally of one response code only."""
    if status is not None:
        rows = rows.where(response_is(F.col("response"), status))
    return count_by(rows.select(epoch_bucket(F.col("time"), pattern).alias(name)), name)


def weblog_hourly_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per calendar hour of the message time (UTC)."""
    return bucket_counts(weblog_rows(spark, root), HOUR_PATTERN, "hour")


def weblog_daily_404_counts(spark: SparkSession, root: str) -> DataFrame:
    """Not-found rows per calendar day (UTC)."""
    return bucket_counts(weblog_rows(spark, root), DAY_PATTERN, "day", status=404)


def weblog_hour_of_day_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per hour of day; the same hour of different days shares a bucket."""
    return bucket_counts(weblog_rows(spark, root), HOUR_OF_DAY_PATTERN, "hour_of_day")


def weblog_extension_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per URL extension."""
    return count_by(weblog_rows(spark, root), "extension")


def weblog_capped_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per response over only the first 80,000 messages by offset.

    The first rows are found by counting offset ranges (see
    ``smallest_rows``), so no single task merges every task's candidates.
    """
    rows = weblog_rows(spark, root, keep=("msg_offset",))
    return count_by(smallest_rows(rows, "msg_offset", COLD_QUERY_CAP), "response")


def weblog_unique_hosts_approx(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct hosts per day (HyperLogLog++, 1% relative error)."""
    rows = weblog_rows(spark, root).select(epoch_bucket(F.col("time"), DAY_PATTERN).alias("day"), "host")
    return (
        rows.where(F.col("day").isNotNull())
        .groupBy("day")
        .agg(F.approx_count_distinct("host", 0.01).alias("approx_hosts"))
    )


# Size of a summary of hosts (2**14 registers): its estimates have a standard error of 0.8%.
SUMMARY_BITS = 14


def write_host_summaries(rows: DataFrame, path: str) -> None:
    """Add a summary of the hosts of each hour to those at ``path``, which stand in for the messages from then on.

    An hour may have several, from different deliveries; they count as one.
    """
    seconds = F.col("time").try_cast("bigint")
    hour = F.floor(F.when(seconds.between(*EPOCH_SECONDS), seconds) / 3600).alias("hour")
    hosts = rows.select(hour, "host").dropna().groupBy("hour").agg(F.hll_sketch_agg("host", SUMMARY_BITS).alias("hosts"))
    insert_append(hosts, path)


def hosts_between(summaries: DataFrame, first: int, last: int) -> DataFrame:
    """Estimated number of different hosts from the hour ``first`` to ``last`` (hours since 1970), both included."""
    merged = summaries.where(F.col("hour").between(first, last)).agg(F.hll_union_agg("hosts").alias("hosts"))
    return merged.select(F.coalesce(F.hll_sketch_estimate("hosts"), F.lit(0)).cast("long").alias("hosts"))


def _spans(summaries: DataFrame, step: int, parts: int) -> DataFrame:
    """For each hour, the merged summaries of ``parts`` hours, ``step`` apart, of which it is the last."""
    later = F.explode(F.sequence(F.lit(0), F.lit(step * (parts - 1)), F.lit(step))).alias("_later")
    sent = summaries.select("hour", "hosts", later).withColumn("hour", F.col("hour") + F.col("_later"))
    return sent.groupBy("hour").agg(F.hll_union_agg("hosts").alias("hosts"))


def rolling_hosts(summaries: DataFrame) -> DataFrame:
    """For every hour with hosts, the estimated number in the 24 and the 168 hours that end with it.

    A week is merged from seven days, so a summary is copied 31 times, not 168.
    """
    days = _spans(summaries, 1, 24)
    weeks = _spans(days, 24, 7)
    hour = F.date_format(F.timestamp_seconds(F.col("hour") * 3600), HOUR_PATTERN).alias("hour")
    sizes = [F.hll_sketch_estimate(f"{name}.hosts").cast("long").alias(f"hosts_{name}") for name in ("day", "week")]
    found = summaries.select("hour").distinct().join(days.alias("day"), "hour").join(weeks.alias("week"), "hour")
    return found.select(hour, *sizes)


def weblog_rolling_hosts(spark: SparkSession, root: str) -> DataFrame:
    """Estimated hosts of the last day and week at every hour, from stored summaries of the hours."""
    path = run_dir(spark, "weblog_rolling_hosts") + "/hosts"
    write_host_summaries(weblog_rows(spark, root), path)
    return rolling_hosts(spark.read.parquet(path))


WEBLOG_ROWS_CTE = r"""
WITH w AS (
  SELECT msg_offset, string_split(decode(value), ',') AS p FROM topic_messages WHERE topic = 'weblogs'
), r AS (
  SELECT msg_offset, p[2] AS host, p[3] AS time, p[4] AS method, p[5] AS url, p[6] AS response, p[7] AS bytes,
         coalesce(string_split(p[5], '.')[2], 'None') AS extension,
         make_timestamp(CASE WHEN regexp_matches(p[3], '^\s*[+-]?\d+\s*$')
                             THEN TRY_CAST(p[3] AS BIGINT) END * 1000000) AS ts,
         CASE WHEN regexp_matches(p[6], '^\s*[+-]?\d+\s*$') THEN TRY_CAST(p[6] AS INTEGER) END = 404 AS is404
  FROM w
)
"""

WEBLOG_MESSAGE_SPLIT_SQL = WEBLOG_ROWS_CTE + "SELECT host, time, method, url, response, bytes, extension FROM r"
WEBLOG_RESPONSE_COUNTS_SQL = WEBLOG_ROWS_CTE + "SELECT response, count(*) AS count FROM r GROUP BY 1"
WEBLOG_404_HOST_COUNTS_SQL = WEBLOG_ROWS_CTE + "SELECT host, count(*) AS count FROM r WHERE is404 GROUP BY 1"
WEBLOG_FIRST_FIVE_PATHS_SQL = (
    WEBLOG_ROWS_CTE + "SELECT url, count(*) AS count FROM r GROUP BY 1 ORDER BY url ASC NULLS FIRST LIMIT 5"
)
WEBLOG_TOP_PATHS_SQL = (
    WEBLOG_ROWS_CTE
    + "SELECT url, count(*) AS count FROM r WHERE url IS NOT NULL GROUP BY 1 ORDER BY count DESC, url ASC LIMIT 5"
)
WEBLOG_HOURLY_COUNTS_SQL = WEBLOG_ROWS_CTE + "SELECT strftime(ts, '%Y-%m-%d %H') AS hour, count(*) AS count FROM r GROUP BY 1"
WEBLOG_DAILY_404_COUNTS_SQL = (
    WEBLOG_ROWS_CTE + "SELECT strftime(ts, '%Y-%m-%d') AS day, count(*) AS count FROM r WHERE is404 GROUP BY 1"
)
WEBLOG_HOUR_OF_DAY_COUNTS_SQL = (
    WEBLOG_ROWS_CTE + "SELECT strftime(ts, '%H') AS hour_of_day, count(*) AS count FROM r GROUP BY 1"
)
WEBLOG_EXTENSION_COUNTS_SQL = WEBLOG_ROWS_CTE + "SELECT extension, count(*) AS count FROM r GROUP BY 1"
WEBLOG_CAPPED_COUNTS_SQL = (
    WEBLOG_ROWS_CTE
    + "SELECT response, count(*) AS count FROM (SELECT * FROM r ORDER BY msg_offset LIMIT 80000) GROUP BY 1"
)
