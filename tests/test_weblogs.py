"""Web log estimates and stores checked against exact computations."""

import pytest
from pyspark.sql import functions as F

from ridgeline.plans import weblogs
from tests.compare import data_root


def exact_hosts(spark, root):
    rows = weblogs.weblog_rows(spark, root)
    day = F.date_format(F.timestamp_seconds(F.col("time").try_cast("bigint")), "yyyy-MM-dd")
    counted = rows.select(day.alias("day"), "host").where("day IS NOT NULL").groupBy("day")
    return {r.day: r.n for r in counted.agg(F.count_distinct("host").alias("n")).collect()}


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_hosts_of_any_range_of_hours(spark, scale, tmp_path):
    """Summaries written in two deliveries answer for the last day and week of every hour, and for other ranges."""
    rows = weblogs.weblog_rows(spark, data_root(scale))
    for part in range(2):
        weblogs.write_host_summaries(rows.where(F.crc32(F.col("url").cast("binary")) % 2 == part), f"{tmp_path}/hosts")
    summaries = spark.read.parquet(f"{tmp_path}/hosts")
    hour = F.floor(F.col("time").try_cast("bigint") / 3600).alias("hour")
    seen = rows.where("url is not null").select(hour, "host").dropna().distinct().toPandas()

    def check(found, first, last):
        exact = seen[seen["hour"].between(first, last)]["host"].nunique()
        assert abs(found - exact) <= 0.06 * exact

    for row in weblogs.rolling_hosts(summaries).withColumn("at", F.unix_timestamp("hour", "yyyy-MM-dd HH") / 3600).collect():
        check(row.hosts_day, row["at"] - 23, row["at"])
        check(row.hosts_week, row["at"] - 167, row["at"])
    first = int(seen["hour"].min())
    for length in (0, 5, 50, 500):
        check(weblogs.hosts_between(summaries, first + 3, first + 3 + length).first().hosts, first + 3, first + 3 + length)
    assert {r.hour for r in weblogs.weblog_rolling_hosts(spark, data_root(scale)).collect()} == {
        r.hour for r in weblogs.weblog_hourly_counts(spark, data_root(scale)).collect() if r.hour
    }
