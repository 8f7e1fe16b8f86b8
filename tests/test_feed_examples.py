"""Small worked examples of feeds whose results can be checked by hand; all values are made up."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from stressline.plans import indicators as I

T0 = datetime(2024, 1, 1)


def test_growth_without_an_estimates_column(spark):
    rows = [(m, "Alpha", "All industries [T1]", "Seasonally adjusted", "Chained dollars", v, None, None, T0) for m, v in (("2020-01", "100"), ("2020-02", "110"), ("2020-03", ".."), ("2020-03\n", "5"))]
    table = spark.createDataFrame(rows, "ref_date string, geo string, naics string, seasonal_adjustment string, prices string, value string, status string, symbol string, released_at timestamp")
    (row,) = I.gdp_growth_mom(table).collect()
    assert (row.geo, row.date) == ("Alpha", date(2020, 2, 1)) and row.real_gdp_growth_mom_pct == pytest.approx(10)


def test_yield_slope_takes_one_day_and_starts_on_time(spark):
    series = (I.YIELD_10Y, I.YIELD_2Y)
    values = [("2019-12-30", "3", "1"), ("2020-01-30", "4", "1.5"), ("2020-01-31", "9", "Bank holiday")]
    rows = [("A", day, s, v, T0) for day, *pair in values for s, v in zip(series, pair)]
    table = spark.createDataFrame(rows, "market string, obs_date string, series_id string, value string, loaded_at timestamp")
    slopes = lambda **options: [(r.date, r.yield_curve_slope_10y_2y_pct) for r in I.yield_slope_monthly(table, **options).orderBy("date").collect()]
    assert slopes() == [(date(2019, 12, 1), 2.0), (date(2020, 1, 1), 2.5)]
    assert slopes(start="2020-01-01") == [(date(2020, 1, 1), 2.5)]
