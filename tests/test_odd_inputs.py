"""Inputs that real feeds hold now and then. All rows are made up for these tests."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from ridgeline.functions.logs import epoch_bucket
from ridgeline.functions.xml import shred_xml
from ridgeline.operators.ml import standardize
from ridgeline.plans.order_streams import ingest_table
from ridgeline.plans.weblogs import HOUR_PATTERN
from tests.compare import data_root


def rows(spark, values):
    return spark.createDataFrame([(v,) for v in values], "value string")


def test_times_beyond_the_calendar_have_no_bucket(spark):
    found = rows(spark, ["0", "99999999999999999", "253402300799", "-99999999999999", "x"])
    assert [r[0] for r in found.select(epoch_bucket(F.col("value"), HOUR_PATTERN)).collect()] == ["1970-01-01 00", None, "9999-12-31 23", None, None]


def test_xml_keeps_character_data_and_has_one_root(spark):
    documents = ["<s><A><![CDATA[a<b:c]]></A></s>", "<x:s xmlns:x='u'><x:A> 1 </x:A></x:s>\n", "<s><A>1</A></s><s><A>2</A></s>", "<s><A>1</A></s> junk", "<s><A>1</A>"]
    found = rows(spark, documents).select(shred_xml(F.col("value"), ["A"])["A"]).collect()
    assert [r[0] for r in found] == ["a<b:c", " 1 ", None, None, None]


def test_xml_with_much_around_the_root(spark):
    around = [" " * 100_000, "<!-- a -->" * 10_000, " <?a b?>\n" * 10_000]
    documents = [x for a in around for x in (a + "<s><A>1</A></s>", "<s><A>1</A></s>" + a, a + "<s><A>1</A></s>" + a, a + "<s><A>1</A></s>" + a + "junk")]
    found = rows(spark, documents).select(shred_xml(F.col("value"), ["A"])["A"]).collect()
    assert [r[0] for r in found] == ["1", "1", "1", None] * 3


@pytest.mark.parametrize("partitions", [1, 3, 7])
def test_constant_columns_scale_to_zero(spark, partitions):
    data = spark.range(100).select(F.lit(0.1).alias("a"), F.lit(0.7).alias("b")).repartition(partitions)
    assert {tuple(r) for r in standardize(data, ["a", "b"]).collect()} == {(0.0, 0.0)}


def topic(spark, files):
    """Web log messages with odd text and, for one request, two responses."""
    values = ["1, h ,100,GET,/a b ,200,5", '2,h,100,GET,"q"\\,404,-', "3,h,100,GET,/two\nlines,200,1", "4,k,7,GET,/x,404,1", "5,k,7,GET,/x,200,1", "6,,,,,,"]
    data = spark.createDataFrame([(k, "weblogs", v) for k, v in enumerate(values)], "msg_offset long, topic string, value string")
    data = data.select("msg_offset", "topic", F.timestamp_seconds("msg_offset").alias("publish_time"), F.col("value").cast("binary").alias("value"))
    folder = tempfile.mkdtemp(prefix="topic-")
    data.repartition(files, "msg_offset").write.mode("overwrite").parquet(f"{folder}/topic_messages.parquet")
    return folder


def test_landed_table_is_taken_once(spark):
    out = tempfile.mkdtemp(prefix="landed-")
    count = lambda: spark.read.parquet(ingest_table(spark, data_root("sf0.001"), out)["orders"]).count()
    assert count() == count() > 0
