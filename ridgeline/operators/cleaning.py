"""Row cleaning: null audits and fills.

Plain projections, renames and sorts are written directly with ``select``,
``alias``, ``drop`` and ``orderBy``; the helpers here carry rules of their own.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def any_null(columns: Sequence[str]) -> Column:
    """True when any of ``columns`` is null."""
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.col(c).isNull()
    return cond


def rows_with_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows holding a null in any of ``columns`` (for inspection)."""
    return df.where(any_null(columns))


def fill_nulls(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace nulls per column with the given defaults; other columns are unchanged."""
    return df.fillna(dict(defaults))
