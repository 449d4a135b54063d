"""Parallel import from a SQL database and typed table writes back to one.

``read_jdbc_split`` mirrors a split-by import: the bounds of the split column
are queried first, then Spark reads ``partitions`` key ranges in parallel,
one connection per range. ``write_jdbc_typed`` creates the target table with
the given column types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc_split(
    spark: SparkSession,
    url: str,
    query: str,
    split_by: str,
    partitions: int = 4,
    properties: dict | None = None,
) -> DataFrame:
    """Read ``query`` in ``partitions`` parallel ranges of ``split_by``."""
    props = dict(properties or {})
    bounds = spark.read.jdbc(
        url, f"(SELECT MIN({split_by}) AS lo, MAX({split_by}) AS hi FROM ({query}) b) bounds", properties=props
    ).first()
    if bounds is None or bounds["lo"] is None:
        return spark.read.jdbc(url, f"({query}) q", properties=props)
    return spark.read.jdbc(
        url,
        f"({query}) q",
        column=split_by,
        lowerBound=int(bounds["lo"]),
        upperBound=int(bounds["hi"]) + 1,
        numPartitions=partitions,
        properties=props,
    )


def write_jdbc_typed(df: DataFrame, url: str, table: str, column_types: str, properties: dict | None = None) -> None:
    """Replace ``table`` with ``df``, declaring column types like ``"name VARCHAR(250), tempo FLOAT"``."""
    (
        df.write.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("createTableColumnTypes", column_types)
        .options(**(properties or {}))
        .mode("overwrite")
        .save()
    )
