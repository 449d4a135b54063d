"""Physical plans stay JVM-side and avoid unpartitioned windows."""

import pytest

from ridgeline.plans import access_logs, cards, demographics, edits, tracks, weblogs
from tests.compare import data_root

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")

QUERIES = [
    (access_logs, "access_log_parse"),
    (weblogs, "weblog_hourly_counts"),
    (weblogs, "weblog_top_paths"),
    (edits, "edits_row_counts"),
    (cards, "cards_sample_buckets"),
    (demographics, "survey_ytd_cube_income_education_marital"),
    (demographics, "survey_ytd_share_marital_gender_income"),
    (tracks, "tracks_collect"),
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,name", QUERIES, ids=[n for _, n in QUERIES])
def test_no_python_in_plan(spark, module, name):
    plan = plan_text(getattr(module, name)(spark, data_root("sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES)


def test_shares_use_no_window(spark):
    df = demographics.survey_ytd_share_per_customer(spark, data_root("sf0.001"))
    assert "Window" not in plan_text(df)


def test_topic_filter_and_pruning_reach_the_scan(spark):
    plan = plan_text(weblogs.weblog_hourly_counts(spark, data_root("sf0.001")))
    assert "EqualTo(topic,weblogs)" in plan
    assert "ReadSchema: struct<topic:string,value:binary>" in plan
