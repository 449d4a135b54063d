"""Sources and sinks: write rows built here, read them back and compare."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from ridgeline.operators.aggregates import cube_agg, cube_sets, grouping_sets_agg, rollup_agg, rollup_sets
from ridgeline.operators.cleaning import fill_nulls, rows_with_nulls


def scratch(name):
    return os.path.join(tempfile.mkdtemp(prefix="io-"), name)


def test_cleaning_helpers(spark):
    df = spark.createDataFrame([("a", None, "1"), ("a", None, "1"), ("b", 3, "x")], "k string, n int, t string")
    assert rows_with_nulls(df, ["n"]).count() == 2
    assert fill_nulls(df, {"n": 0}).where("n IS NULL").count() == 0


def test_rollup_and_cube_equal_their_explicit_sets(spark):
    rows = [("a", "x", 1), ("a", "y", 2), ("b", "x", None), (None, "x", 4), ("b", None, 5)]
    df = spark.createDataFrame(rows, "p string, q string, m int")
    total = [F.sum("m").alias("s")]
    for keys in (["p", "q"], ["q", "p"]):
        rolled = rollup_agg(df, keys, total)
        spelt = grouping_sets_agg(df, keys, rollup_sets(keys), total)
        assert sorted(map(tuple, rolled.collect()), key=repr) == sorted(map(tuple, spelt.collect()), key=repr)
        cubed = cube_agg(df, keys, total)
        spelt = grouping_sets_agg(df, keys, cube_sets(keys), total)
        assert sorted(map(tuple, cubed.collect()), key=repr) == sorted(map(tuple, spelt.collect()), key=repr)


def test_checked_join_broadcasts_only_small_lookups(spark):
    from ridgeline.operators.joins import join_checked

    df = spark.createDataFrame([(i % 5, i) for i in range(50)], "code int, n int")
    lookup = spark.createDataFrame([(i, f"name{i}") for i in range(5)], "code int, name string")
    small = join_checked(df, lookup, "code", "left", max_rows=10)
    large = join_checked(df, lookup, "code", "left", max_rows=3)
    assert "broadcast" in small._jdf.queryExecution().analyzed().toString().lower()
    assert "broadcast" not in large._jdf.queryExecution().analyzed().toString().lower()
    assert sorted(map(tuple, small.collect())) == sorted(map(tuple, large.collect()))


def test_lookups_are_small_in_rows_and_bytes(spark):
    from ridgeline.operators.joins import is_small

    lookup = spark.createDataFrame([("a", "x" * 500), ("b", None)], "code string, name string")
    assert is_small(lookup, max_rows=2) and is_small(lookup.where("false"))
    assert not is_small(lookup, max_rows=1) and not is_small(lookup, max_bytes=400)
