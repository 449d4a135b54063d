"""The seasonal baseline on made-up hours: a planted peak and a silent hour."""

from ridgeline.operators.series import seasonal_baseline


def test_peaks_and_silence_are_found(spark):
    hours = {h: 100 + h % 3 for h in range(20 * 24) if h % 24 > 5}
    hours[250] = 400
    del hours[300]
    rows = seasonal_baseline(spark.createDataFrame(list(hours.items()), "hour long, count long"), 14, 5).collect()
    assert {r.hour for r in rows if r.unusual} == {250, 300}
    assert {r.hour for r in rows} == {h for h in range(6, 480) if h % 24 > 5}


def test_short_and_empty_logs(spark):
    one = spark.createDataFrame([(5, 7)], "hour long, count long")
    assert [tuple(r) for r in seasonal_baseline(one, 14, 5).collect()] == [(5, 7, None, None, False)]
    assert seasonal_baseline(one.where("false"), 14, 5).count() == 0
