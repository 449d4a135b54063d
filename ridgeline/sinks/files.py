"""File sinks: Parquet and CSV datasets, whole or per partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


# Rows of an exported CSV file, at most.
CSV_FILE_ROWS = 1_000_000


def parquet_overwrite(df: DataFrame, path: str) -> None:
    """Replace the Parquet dataset at ``path`` with ``df``."""
    df.write.mode("overwrite").parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replace only the partitions present in ``df``; others stay as they are."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )



def csv_with_header(df: DataFrame, path: str) -> None:
    """Export as CSV with a header row and no index column, replacing ``path``.

    Text is kept exactly. Values may hold line breaks, so a file is read by one
    task; files are therefore kept to ``CSV_FILE_ROWS``.
    """
    (
        df.write.mode("overwrite")
        .options(header=True, escape='"', quoteAll=True, lineSep="\n", maxRecordsPerFile=CSV_FILE_ROWS)
        .options(ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
        .csv(path)
    )
