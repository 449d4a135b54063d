"""Landed files over several deliveries, customer versions, import rejects and the exact CSV trip."""

import tempfile

from ridgeline.operators.joins import join_as_of
from ridgeline.plans import demographics, order_streams, tracks
from tests.compare import data_root, diff, duck, norm_rows, spark_rows


def test_states_valid_at_a_time(spark):
    """Made-up times: before, at and after states; two states of one time; no key; repeated events."""
    states = [("a", 3, "x"), ("a", 3, "y"), ("a", 7, None), ("b", 1, "z")]
    events = [("a", 2), ("a", 3), ("a", 6), ("a", 6), ("a", 7), ("a", 99), ("b", 0), ("c", 5), (None, 5), ("b", None)]
    found = join_as_of(
        spark.createDataFrame(events, "k string, at int"), spark.createDataFrame(states, "k string, since int, v string"), "k", "at", "since"
    )
    valid = {("a", 3): (3, "y"), ("a", 6): (3, "y"), ("a", 7): (7, None), ("a", 99): (7, None)}
    assert norm_rows(spark_rows(found)) == norm_rows([(*e, *valid.get(e, (None, None))) for e in events])


def test_raw_customers_are_all_customer_lines(spark):
    root = data_root("sf0.001")
    lines = "SELECT count(*) FROM landed_files WHERE trim(value) <> '' AND regexp_extract(path, '([^/]*)$', 1) LIKE 'customer%'"
    assert order_streams.orders_raw_customers(spark, root).count() == duck(root).execute(lines).fetchone()[0]


def test_reasons_of_rejected_surveys(spark):
    # Surveys made up for the test, some of them damaged on purpose.
    docs = {
        2: None, 3: "<S><TotalChildren>3</TotalChildren>", 4: "<S><TotalChildren>300</TotalChildren></S>",
        5: "<S><TotalChildren>3</TotalChildren></S>", 6: "<S></S> more", 7: "<S/>", 8: "<S><BirthDate></BirthDate></S>", 9: "<S></S>", 10: "<S><a></S>",
    }
    accounts = spark.createDataFrame([(k,) for k in range(1, 11) if k != 9], "customerid long")
    surveys = spark.createDataFrame(list(docs.items()), "customerid long, demographics string")
    found = {r.customerid: r.reason for r in demographics.import_rejects(accounts, surveys).collect()}
    assert found == {
        1: "no_survey", 2: "no_document", 3: "malformed", 4: "bad_value", 6: "malformed", 8: "bad_value", 9: "no_customer", 10: "malformed",
    }


def test_csv_trip_keeps_text(spark):
    texts = ["007", " a ", 'q"x",\\', "l\nm", "r\r\nn", "c\rd", "\\", '"', "É\t", "None", "NaN", "#x", None]
    rows = spark.createDataFrame([(x, 0.1) for x in texts] + [("", float("nan"))], "a string, b double")
    found = tracks.reloaded(rows, tempfile.mkdtemp(prefix="csv-") + "/out")
    assert norm_rows(spark_rows(found)) == norm_rows([(x, 0.1) for x in texts] + [(None, None)])
