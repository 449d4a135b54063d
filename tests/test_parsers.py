"""Column parsers on small rows built here, odd rows included."""

import datetime as dt

from pyspark.sql import functions as F

from ridgeline.functions.logs import parse_access_log, split_log_message, url_extension
from ridgeline.functions.xml import shred_xml
from ridgeline.plans.edits import EDIT_FIELDS, parse_json_lines


def test_access_log_fields(spark):
    lines = [
        ('h1.example.com - - [01/Mar/2024:10:00:00 -0400] "GET /a.html HTTP/1.0" 200 512',),
        ('10.0.0.1 - - [01/Mar/2024:10:00:00 +0530] "POST /b HTTP/1.1" 404 -',),
        ('h2 - - [01/Mar/2024:10:00:00 -0700] "GET /nohttp" 304 12',),
        ("junk",),
        ("",),
        ("h3 - - [01/Mar/2024:",),
    ]
    rows = parse_access_log(spark.createDataFrame(lines, "value string")).collect()
    assert rows[0].host == "h1.example.com" and rows[0].path == "/a.html"
    assert rows[0].status == 200 and rows[0].content_size == 512
    assert rows[0].time == dt.datetime(2024, 3, 1, 14, 0)
    # A plus-sign offset is not recognised, and "-" is no size.
    assert rows[1].time is None and rows[1].content_size is None and rows[1].status == 404
    # Without a protocol token there is no path.
    assert rows[2].path is None and rows[2].status == 304 and rows[2].content_size == 12
    # Junk, empty and cut lines give nulls, never errors or empty strings.
    assert rows[3].host is None and rows[3].status is None
    assert all(v is None for v in rows[4])
    assert rows[5].host == "h3" and rows[5].time is None and rows[5].path is None


def test_message_split_and_extension(spark):
    values = [
        ("0,h,1709252439,GET,/a.tar.gz,200,10",),
        ("0,h,1,GET,/v1.2/x,404,-",),
        ("0,h,1,GET,/a.,200,1",),
        ("0,h,1,GET,/plain,200,1",),
        ("0,h,1,GET,/p,utm=a,b,200,1",),
        ("a,b",),
        (None,),
    ]
    df = spark.createDataFrame(values, "value string")
    out = df.select(*split_log_message(F.col("value"))).withColumn("ext", url_extension(F.col("url"))).collect()
    assert [r.ext for r in out] == ["tar", "2/x", "", "None", "None", "None", "None"]
    assert (out[4].response, out[4].bytes) == ("utm=a", "b")  # a comma in the URL shifts later fields
    assert out[5].host == "b" and out[5].time is None
    assert all(v is None for v in list(out[6])[:6])


def test_json_lines_validity(spark):
    lines = [
        ('{"channel": "#en", "isRobot": false, "countryName": "United States", "added": 5}',),
        ('{"channel": "#en", "isRobot": fa',),
        ("[1, 2]",),
        ("5",),
        ('{"channel": "caf\\u00e9"}',),
        ('{"channel": "#de", "isRobot": "no", "added": 3}',),
    ]
    rows = parse_json_lines(spark.createDataFrame(lines, "value string"), EDIT_FIELDS).collect()
    assert [r._valid for r in rows] == [True, False, False, False, True, True]
    assert rows[0].added == 5 and rows[4].channel == "café"
    # A value of the wrong type is null on its own; the object stays valid.
    assert (rows[5].channel, rows[5].isRobot, rows[5].added) == ("#de", None, 3)


def test_xml_shred_keeps_spaces_and_survives_bad_documents(spark):
    docs = [
        ('<S xmlns="urn:x"><A>1.50</A><B>Bachelors </B></S>',),
        ('<p:S xmlns:p="urn:x"><p:A>2</p:A><p:B> x</p:B></p:S>',),
        ("<S><A>1</A><B>cut",),
        (None,),
        ("<S><A>3</A></S>",),
    ]
    df = spark.createDataFrame(docs, "d string")
    rows = df.select(shred_xml(F.col("d"), ["A", "B"]).alias("x")).select("x.*").collect()
    assert tuple(rows[0]) == ("1.50", "Bachelors ")
    assert tuple(rows[1]) == ("2", " x")
    assert tuple(rows[2]) == (None, None)
    assert tuple(rows[3]) == (None, None)
    assert tuple(rows[4]) == ("3", None)


def test_ingest_stamps(spark):
    from ridgeline.functions.logs import stamp_ingest

    df = spark.createDataFrame([(dt.datetime(2024, 1, 2, 3, 4, 5),)], "t timestamp")
    row = df.select(stamp_ingest(F.col("t")).alias("s")).first()
    assert row.s == 1704164645
