"""Landed-file ingestion: each file that lands under ``incoming/<batch_id>/`` is
taken exactly once into raw tables partitioned by its batch.

The landing folder is read with the streaming file source and an
``availableNow`` trigger: the source's checkpoint remembers which files were
already taken, so a rerun or a restart after a stop reads only new files, and
the file sink's commit log means readers never see a half-written batch.
Files are left in place; nothing is moved or deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.plans.orders import (
    CUSTOMER_FIELDS,
    ORDER_FIELDS,
    TOTALS_COLUMNS,
    order_totals,
    parse_customers,
    parse_orders,
    raw_ddl,
    tag_landed,
    write_batch_totals,
)
from ridgeline.streaming.sources import run_to_completion


def landed_lines(spark: SparkSession, landing: str) -> DataFrame:
    """Every line of every file under ``landing``, with the file's path."""
    lines = spark.readStream.format("text").option("recursiveFileLookup", "true").load(landing)
    return lines.select(F.col("_metadata.file_path").alias("path"), "value")


def _sink(df: DataFrame, path: str, checkpoint: str, trigger: dict):
    return (
        df.writeStream.format("parquet")
        .partitionBy("batch_id")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


def ingest_landed_files(spark: SparkSession, landing: str, out: str, trigger: dict | None = None) -> dict:
    """Ingest the new files of a landing folder; see ``ingest_lines``."""
    return ingest_lines(landed_lines(spark, landing), out, trigger)


def ingest_lines(lines: DataFrame, out: str, trigger: dict | None = None) -> dict:
    """Ingest a stream of landed lines (``path``, ``value``) into ``out/orders_raw`` and ``out/customer_raw``.

    Lines keep their fields by position (quoted commas stay in one field);
    empty lines are skipped. Returns the two table locations.
    """
    trigger = trigger or {"availableNow": True}
    tagged = tag_landed(lines)
    orders_path, customers_path = out + "/orders_raw", out + "/customer_raw"
    queries = [
        _sink(parse_orders(tagged), orders_path, out + "/_checkpoints/orders_raw", trigger),
        _sink(parse_customers(tagged), customers_path, out + "/_checkpoints/customer_raw", trigger),
    ]
    for q in queries:
        run_to_completion(q)
    return {"orders": orders_path, "customers": customers_path}


def orders_flow(spark: SparkSession, landing: str, out: str, batches: list[str] | None = None) -> str:
    """The whole orders flow: ingest new landed files, then total finished orders per batch.

    Totals are computed from the raw tables for ``batches`` (every batch
    present when not given) and replace those batches' partitions of
    ``out/totals``, so rerunning a batch never adds to its totals. Returns the
    totals location.
    """
    return total_batches(spark, ingest_landed_files(spark, landing, out), out, batches)


def total_batches(spark: SparkSession, tables: dict, out: str, batches: list[str] | None = None) -> str:
    """Total the raw tables' finished orders per batch into ``out/totals``; see ``orders_flow``."""
    orders = spark.read.schema(raw_ddl(ORDER_FIELDS)).parquet(tables["orders"])
    customers = spark.read.schema(raw_ddl(CUSTOMER_FIELDS)).parquet(tables["customers"])
    if batches is not None:
        orders = orders.where(F.col("batch_id").isin(batches))
        customers = customers.where(F.col("batch_id").isin(batches))
    totals = order_totals(orders, customers, ["batch_id"])
    path = out + "/totals"
    write_batch_totals(totals.select(*TOTALS_COLUMNS), path, batches)
    return path
