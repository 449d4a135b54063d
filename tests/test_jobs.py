"""Whole jobs: reruns, audits and staging tables."""

import os
import tempfile

from ridgeline.plans import access_logs, demographics
from ridgeline.session import read_table
from tests.compare import data_root


def test_clean_access_log_audits(spark):
    root = data_root("sf0.001")
    path = os.path.join(tempfile.mkdtemp(prefix="clean-"), "cleaned")
    parsed = access_logs.access_log_parse(spark, root)
    audits = access_logs.clean_access_log(parsed, path)
    lines = read_table(spark, root, "access_lines").count()
    assert audits["before"]["rows"] == lines
    assert audits["before"]["content_size"] > 0
    assert audits["after"]["content_size"] == 0
    assert audits["after"]["host"] == audits["before"]["host"]
    assert spark.read.parquet(path).where("content_size IS NULL").count() == 0


def test_import_drops_its_staging_table(spark):
    root = data_root("sf0.001")
    base = tempfile.mkdtemp(prefix="import-")
    typed = demographics.import_demographics(spark, demographics.joined_rows(spark, root), base, "survey_text_test")
    assert not spark.catalog.tableExists("survey_text_test")
    staged = spark.read.csv(os.path.join(base, "customer_survey_text"))
    assert staged.rdd.getNumPartitions() >= 1
    assert len([f for f in os.listdir(os.path.join(base, "customer_survey_text")) if f.startswith("part-")]) <= 4
    assert spark.read.parquet(typed).count() == demographics.joined_rows(spark, root).count()


def test_command_line_runner_writes_a_query(spark):
    from ridgeline.__main__ import main

    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "top_paths")
    main(["weblogs.weblog_top_paths", data_root("sf0.001"), "--out", out])
    assert spark.read.parquet(out).count() == 5


def test_reports_from_one_typed_table(spark):
    root = data_root("sf0.001")
    folder = tempfile.mkdtemp(prefix="reports-")
    typed = demographics.survey_rows(spark, root)
    demographics.write_reports(typed, folder)
    for name in ["survey_gender_counts", "survey_ytd_cube_income_education", "survey_ytd_share_per_customer"]:
        written = spark.read.parquet(os.path.join(folder, name))
        direct = getattr(demographics, name)(spark, root)
        assert sorted(map(tuple, written.collect()), key=repr) == sorted(map(tuple, direct.collect()), key=repr)


def test_session_clone_keeps_settings(spark):
    from ridgeline.session import shared_dir, with_shuffle_partitions

    clone = with_shuffle_partitions(spark, 3)
    assert clone.conf.get("spark.sql.shuffle.partitions") == "3"
    assert clone.conf.get("spark.sql.session.timeZone") == "UTC"
    assert shared_dir(clone) == shared_dir(spark)
    assert spark.conf.get("spark.sql.shuffle.partitions") != "3"
