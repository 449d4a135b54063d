"""The orders flow over the ``landed_files`` table, which lists the lines of all landed files.

The table is streamed, so its checkpoint remembers which of its files were
taken and a rerun adds no rows. For a folder of real files see
``ridgeline.streaming.ingest``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridgeline.plans.orders import CUSTOMER_FIELDS, ORDER_FIELDS, TOTALS_DDL, raw_ddl
from ridgeline.session import configure, run_dir, table_path
from ridgeline.streaming.ingest import ingest_lines, total_batches
from ridgeline.streaming.sources import topic_stream


def ingest_table(spark: SparkSession, root: str, out: str) -> dict:
    """Take every landed line into the raw tables under ``out`` once."""
    configure(spark)
    return ingest_lines(topic_stream(spark, "parquet", path=table_path(root, "landed_files")), out)


def orders_ingest_batches(spark: SparkSession, root: str) -> DataFrame:
    """The raw orders table after every landed file was taken."""
    tables = ingest_table(spark, root, run_dir(spark, "orders_ingest_batches"))
    return spark.read.schema(raw_ddl(ORDER_FIELDS)).parquet(tables["orders"])


def orders_raw_customers(spark: SparkSession, root: str) -> DataFrame:
    """The raw customer table after every landed file was taken."""
    tables = ingest_table(spark, root, run_dir(spark, "orders_raw_customers"))
    return spark.read.schema(raw_ddl(CUSTOMER_FIELDS)).parquet(tables["customers"])


def orders_flow_totals(spark: SparkSession, root: str) -> DataFrame:
    """Finished-order totals per batch, from the raw tables of the whole flow."""
    out = run_dir(spark, "orders_flow_totals")
    return spark.read.schema(TOTALS_DDL).parquet(total_batches(spark, ingest_table(spark, root, out), out))


ORDERS_INGEST_BATCHES_SQL = r"""
WITH l AS (
  SELECT regexp_extract(path, 'incoming/([^/]+)/', 1) AS batch_id, value, string_split(value, ',') AS f,
         regexp_extract(value, '^(?:[^,]*,){8}(.*)$', 1) AS tail
  FROM landed_files
  WHERE trim(value) <> '' AND regexp_extract(path, '([^/]*)$', 1) LIKE 'orders%'
)
SELECT TRY_CAST(f[1] AS BIGINT) AS o_orderkey, TRY_CAST(f[2] AS BIGINT) AS o_custkey, f[3] AS o_orderstatus,
       TRY_CAST(f[4] AS DECIMAL(12,2)) AS o_totalprice, TRY_CAST(f[5] AS DATE) AS o_orderdate,
       f[6] AS o_orderpriority, f[7] AS o_clerk, TRY_CAST(f[8] AS INTEGER) AS o_shippriority,
       CASE WHEN tail LIKE '"%"' THEN replace(substr(tail, 2, length(tail) - 2), '""', '"')
            ELSE nullif(tail, '') END AS o_comment,
       batch_id
FROM l
"""
