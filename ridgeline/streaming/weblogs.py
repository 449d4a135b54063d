"""Web log streaming jobs: fan-out to a hot keyed store and a cold CSV store,
and live per-hour, per-response counts.

Both jobs read the topic from its earliest offset and checkpoint their
progress. The fan-out writes each micro-batch to the hot store first and the
cold store second, each into the micro-batch's own epoch folder, so a
replayed micro-batch replaces its earlier output instead of duplicating it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ridgeline.functions.logs import MESSAGE_FIELDS, epoch_bucket, stamp_ingest
from ridgeline.plans.weblogs import DAY_PATTERN, HOUR_PATTERN, WEBLOG_TOPIC, split_messages
from ridgeline.sinks.stores import KeyedStore, read_epochs, write_epoch
from ridgeline.streaming.sources import run_to_completion, topic_messages

# Columns of a stored web log row, in the cold store's column order.
STORED_SCHEMA = StructType(
    [StructField(n, StringType()) for n in MESSAGE_FIELDS]
    + [StructField("time_added", LongType()), StructField("extension", StringType())]
)
# The cold store read back by position with only the six message fields.
COLD_READ_SCHEMA = StructType([StructField(n, StringType()) for n in MESSAGE_FIELDS])

# The cold store keeps text exactly: spaces, quotes and line breaks. Rows end in a record separator.
COLD_TEXT = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "escape": '"', "lineSep": "\u001e"}

# Key of the hot serving store: one row per request.
HOT_KEYS = ["host", "time", "method", "url"]


# Where a message stands in its topic: columns of a stored topic, those of a broker, or else its text.
ORDERS = (["msg_offset"], ["timestamp", "partition", "offset"], ["value"])


def stored_rows(stream: DataFrame) -> DataFrame:
    """Split web log messages plus their ingest time, in stored column order, and their ``order`` in the topic."""
    order = next(names for names in ORDERS if set(names) <= set(stream.columns))
    messages = topic_messages(stream, WEBLOG_TOPIC).withColumn("order", F.struct(*order))
    rows = split_messages(messages, keep=["order"])
    return rows.select(*MESSAGE_FIELDS, stamp_ingest().alias("time_added"), "extension", "order")


def fan_out(stream: DataFrame, hot: KeyedStore, cold_path: str, checkpoint: str, trigger: dict):
    """Start the fan-out query: every micro-batch goes to the hot store, then the cold store."""

    def write_batch(batch: DataFrame, epoch_id: int) -> None:
        """Write one micro-batch to the hot store, then the cold store."""
        batch.persist()
        try:
            hot.upsert(batch, epoch_id)
            write_epoch(batch.drop("order"), cold_path, epoch_id, "csv", COLD_TEXT)
        finally:
            batch.unpersist()

    return (
        stored_rows(stream)
        .writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


def read_cold_store(spark: SparkSession, cold_path: str, schema: StructType = COLD_READ_SCHEMA) -> DataFrame:
    """Read the headerless cold CSV store by position, as a dashboard reads it.

    Columns beyond ``schema`` are dropped, spaces around a value too, and an empty value reads as null.
    """
    rows = read_epochs(spark, cold_path, "csv", schema=schema, options=COLD_TEXT | {"mode": "PERMISSIVE"})
    return rows.select(*(F.nullif(F.trim(c), F.lit("")).alias(c) for c in rows.columns))


# Marks nulls when reading the cold store back exactly: no stored value equals it,
# so unquoted empty fields (written nulls) stay null and quoted empty fields
# (written empty strings) stay empty strings.
_NO_NULL_TEXT = "\u0000"


def read_stored_rows(spark: SparkSession, cold_path: str) -> DataFrame:
    """Read every stored column of the cold store, keeping empty strings apart from nulls."""
    return read_epochs(spark, cold_path, "csv", schema=STORED_SCHEMA, options=COLD_TEXT | {"nullValue": _NO_NULL_TEXT})


def hourly_response_counts(stream: DataFrame) -> DataFrame:
    """Streaming counts per (hour, response); no watermark, so late rows still count."""
    rows = split_messages(topic_messages(stream, WEBLOG_TOPIC))
    hour = epoch_bucket(F.col("time"), HOUR_PATTERN).alias("hour")
    return rows.select(hour, "response").groupBy("hour", "response").agg(F.count(F.lit(1)).alias("count"))


def daily_host_estimates(stream: DataFrame) -> DataFrame:
    """Streaming estimate of distinct non-null hosts per day (HyperLogLog++, 1% error)."""
    rows = split_messages(topic_messages(stream, WEBLOG_TOPIC))
    day = epoch_bucket(F.col("time"), DAY_PATTERN).alias("day")
    return (
        rows.select(day, "host")
        .where(F.col("day").isNotNull())
        .groupBy("day")
        .agg(F.approx_count_distinct("host", 0.01).alias("approx_hosts"))
    )


def keep_current(aggregated: DataFrame, store: KeyedStore, checkpoint: str, trigger: dict):
    """Start a streaming aggregation; each trigger upserts the changed groups into ``store``.

    State lives in the checkpoint, so a restart neither loses nor re-counts
    messages, and there is no watermark: late messages still update their
    group.
    """
    return (
        aggregated.writeStream.outputMode("update")
        .foreachBatch(lambda batch, epoch_id: store.upsert(batch, epoch_id))
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


# URLs that a summary keeps count of. A URL is found, and counted right to that part,
# if it has more than about 4 in TRACKED_URLS of all requests, however many URLs there are.
TRACKED_URLS = 16_384


def keep_top_urls(stream: DataFrame, path: str, checkpoint: str, trigger: dict | None = None):
    """Start the job that keeps the most requested URLs: every micro-batch adds a summary of bounded size."""
    urls = split_messages(topic_messages(stream, WEBLOG_TOPIC)).select("url").where("url is not null")
    summary = F.call_function("approx_top_k_accumulate", "url", F.lit(TRACKED_URLS)).alias("urls")
    return (
        urls.writeStream.foreachBatch(lambda batch, epoch_id: write_epoch(batch.agg(summary), path, epoch_id))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or REFRESH))
        .start()
    )


def top_urls(spark: SparkSession, path: str, n: int) -> DataFrame:
    """The ``n`` most requested URLs so far and their ``count``, from the summaries alone; ties go to the smaller URL."""
    merged = read_epochs(spark, path).agg(F.call_function("approx_top_k_combine", "urls", F.lit(TRACKED_URLS)).alias("urls"))
    found = merged.select(F.inline(F.call_function("approx_top_k_estimate", "urls", F.lit(TRACKED_URLS))).alias("url", "count"))
    return found.orderBy(F.desc("count"), "url").limit(n)


# How often a deployed live-count job renews its counts.
REFRESH = {"processingTime": "60 seconds"}


def keep_counts_current(stream: DataFrame, store: KeyedStore, checkpoint: str, trigger: dict | None = None):
    """Start the live-count query; each trigger (every 60 seconds by default) upserts the changed counts into ``store``."""
    return keep_current(hourly_response_counts(stream), store, checkpoint, trigger or REFRESH)


def hot_store(base: str) -> KeyedStore:
    """The hot store of a fan-out into ``base``."""
    return KeyedStore(base + "/hot", HOT_KEYS, order="order")


def run_fan_out(spark: SparkSession, stream: DataFrame, base: str, trigger: dict | None = None) -> dict:
    """Run the fan-out into ``base`` until the available input is drained; returns the store paths."""
    hot = hot_store(base)
    query = fan_out(stream, hot, base + "/cold", base + "/_checkpoint_fanout", trigger or {"availableNow": True})
    run_to_completion(query)
    return {"hot": hot, "cold": base + "/cold"}


def run_host_estimates(spark: SparkSession, stream: DataFrame, base: str, trigger: dict | None = None) -> KeyedStore:
    """Run the distinct-host estimates into ``base`` until the input is drained."""
    store = KeyedStore(base + "/daily_hosts", ["day"])
    query = keep_current(daily_host_estimates(stream), store, base + "/_checkpoint_hosts", trigger or {"availableNow": True})
    run_to_completion(query)
    return store


def run_live_counts(spark: SparkSession, stream: DataFrame, base: str, trigger: dict | None = None) -> KeyedStore:
    """Run the live counts into ``base`` until the input is drained."""
    store = KeyedStore(base + "/live_counts", ["hour", "response"])
    query = keep_counts_current(stream, store, base + "/_checkpoint_counts", trigger or {"availableNow": True})
    run_to_completion(query)
    return store
