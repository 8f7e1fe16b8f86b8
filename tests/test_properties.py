"""Laws the index must obey, checked on the landed test tables and on small built inputs."""

from __future__ import annotations

import math
import random
from datetime import date, datetime

from pyspark.sql import functions as F

from stressline import jobs
from stressline.functions import is_monthly_period, parse_day, parse_month, parse_number
from stressline.operators.stats import lead_lag
from stressline.operators.versions import current_versions, row_digest
from stressline.plans import composite as C
from stressline.plans import indicators
from tests.conftest import data_dir


def _months(n, start=(2000, 1)):
    y, m = start
    out = []
    for _ in range(n):
        out.append(date(y, m, 1))
        m += 1
        if m == 13:
            y, m = y + 1, 1
    return out


def test_parsing_edge_cases(spark):
    texts = ["12", " 12.5 ", "-.5", "+3.", "1e5", "NaN", "inf", "..", "x", "", None, "1,5", "0"]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(parse_number("t")).collect()]
    assert got == [12.0, 12.5, -0.5, 3.0, None, None, None, None, None, None, None, None, 0.0]
    periods = ["2003-07", "2003-7", "2003/07", " 2003-07", "2003-13", "2003-00", "", None]
    rows = spark.createDataFrame([(p,) for p in periods], "p string").select(parse_month("p"), is_monthly_period("p")).collect()
    assert [r[0] for r in rows] == [date(2003, 7, 1)] + [None] * 7
    assert [r[1] for r in rows] == [True] + [False] * 7
    days = ["2024-02-29", "2023-02-29", "2024-1-05", "2024-01-05 ", None]
    got = [r[0] for r in spark.createDataFrame([(d,) for d in days], "d string").select(parse_day("d")).collect()]
    assert got == [date(2024, 2, 29), None, None, None, None]


def test_zscores_have_mean_zero_and_unit_sd(spark):
    z = jobs.panel_zscores(spark, data_dir("sf0.01"))
    for c in C.ZCOLS:
        stats = z.groupBy("geo_id").agg(F.avg(c).alias("m"), F.stddev_pop(c).alias("s"), F.count(c).alias("n")).collect()
        for r in stats:
            if r["n"] > 1 and r["s"] is not None:
                assert abs(r["m"]) < 1e-9 and abs(r["s"] - 1) < 1e-9


def test_positive_rescaling_leaves_the_index_unchanged(spark):
    panel = jobs.indicator_panel(spark, data_dir("sf0.01")).cache()
    base = C.overall_stress_index(C.stress_frame(panel))
    scaled = panel.withColumn("policy_rate_pct", F.col("policy_rate_pct") * 3.7).withColumn("vix_monthly", F.col("vix_monthly") * 0.2)
    other = C.overall_stress_index(C.stress_frame(scaled))
    a = {(r["geo_id"], r["date"]): r["overall_stress_index"] for r in base.collect()}
    b = {(r["geo_id"], r["date"]): r["overall_stress_index"] for r in other.collect()}
    assert a.keys() == b.keys() and len(a) > 0
    assert all(math.isclose(a[k], b[k], abs_tol=1e-9) for k in a)


def test_a_run_over_all_geos_equals_separate_runs_and_ignores_partitioning(spark):
    panel = jobs.indicator_panel(spark, data_dir("sf0.01")).cache()
    full = {(r["geo_id"], r["date"]): r["overall_stress_index"] for r in C.overall_stress_index(C.stress_frame(panel)).collect()}
    geos = sorted({g for g, _ in full})
    for g in geos[:3]:
        one = C.overall_stress_index(C.stress_frame(panel.where(F.col("geo_id") == g).repartition(3)))
        part = {(r["geo_id"], r["date"]): r["overall_stress_index"] for r in one.collect()}
        assert part == {k: v for k, v in full.items() if k[0] == g}


def test_a_delayed_copy_peaks_at_its_delay(spark):
    rng = random.Random(1)
    rows = []
    for key, k in (("a", 3), ("b", -5), ("c", 0)):
        xs = [rng.gauss(0, 1) for _ in range(120)]
        for i, d in enumerate(_months(120)):
            j = i - k  # y at row i is x at row i - k, so x[i] pairs with y[i + k]
            rows.append((key, d, xs[i], xs[j] if 0 <= j < 120 else rng.gauss(0, 1)))
    df = spark.createDataFrame(rows, "key string, date date, x double, y double")
    prof = lead_lag(df, ["key"], "x", "y", 24)
    assert prof.count() == 3 * 49
    best = {r["key"]: r["lag_months"] for r in prof.groupBy("key").agg(F.max_by("lag_months", "correlation").alias("lag_months")).collect()}
    assert best == {"a": 3, "b": -5, "c": 0}


def test_lead_lag_gives_49_rows_with_nulls_for_short_histories(spark):
    df = spark.createDataFrame([("s", date(2000, 1, 1), 1.0, 2.0), ("s", date(2000, 2, 1), 2.0, 2.0)], "key string, date date, x double, y double")
    prof = {r["lag_months"]: r["correlation"] for r in lead_lag(df, ["key"], "x", "y", 24).collect()}
    assert len(prof) == 49 and all(v is None for v in prof.values())


def test_flat_indicator_empties_its_block(spark):
    panel = jobs.indicator_panel(spark, data_dir("sf0.01"))
    flat = panel.withColumn("policy_rate_pct", F.lit(2.5))
    frame = C.stress_frame(flat)
    assert C.financial_stress_index(frame).count() == 0
    assert C.overall_stress_index(frame).count() == 0
    assert C.macro_stress_index(frame).count() > 0
    report = C.flat_series_report(C.panel_moments(flat)).collect()
    assert {(r["stress_column"], r["block"]) for r in report} == {("policy_stress", "financial")}


def test_missing_indicators_strict_mode_fails(spark):
    import pytest

    from stressline.plans import diagnostics as D

    series = jobs.indicator_series(spark, data_dir("sf0.01"))
    geo = jobs._t(spark, data_dir("sf0.01")).geo_units
    assert D.missing_indicators(geo, series).count() > 0
    with pytest.raises(D.MissingIndicatorError):
        D.missing_indicators(geo, series, strict=True)


def test_identifying_digests_tell_missing_from_text_and_columns_apart(spark):
    rows = [(None, "a"), ("a", None), ("null", "a"), ("", "a"), ("a", ""), ("a", "a"), ("a", "a")]
    digests = [r[0] for r in spark.createDataFrame(rows, "x string, y string").select(row_digest(["x", "y"])).collect()]
    assert len(set(digests)) == 6 and digests[-1] == digests[-2]


def test_current_version_keeps_time_number_and_texts(spark):
    rows = [
        ("a", "1.5", None, "2020-01-01 00:00:00.000001"), ("a", " 2", "A", "2020-01-01 00:00:00.000001"), ("a", "9", "A", "2019-01-01 00:00:00"),
        ("b", None, "B", "2020-01-01 00:00:00"), ("b", "x", "A", "2020-01-01 00:00:00"), ("b", "x", None, "2020-01-01 00:00:00"),
        ("c", "0", None, "2020-01-01 00:00:00"), ("c", "..", None, "2020-01-01 00:00:00"),
    ]
    df = spark.createDataFrame(rows, "k string, value string, status string, t string").withColumn("released_at", F.to_timestamp("t"))
    found = current_versions(df, ["k"], "released_at", "value", "status").orderBy("k").collect()
    assert [(r["value"], r["status"], r["number"], r["t"]) for r in found] == [
        (" 2", "A", 2.0, rows[1][3]), ("x", None, None, rows[5][3]), ("0", None, 0.0, rows[6][3]),
    ]
    assert found[0]["released_at"].microsecond == 1


def test_price_changes_move_each_month_once(spark):
    columns = "ref_date geo products_and_product_groups uom vector value status symbol released_at".split()
    row = ("2020-01", "a", "All-items", "2002=100", "v1", "1.0", None, None, datetime(2020, 2, 1))
    prices = spark.createDataFrame([row], ", ".join(f"{c} {'timestamp' if c == 'released_at' else 'string'}" for c in columns))
    plan = indicators.price_yoy_all_series(prices)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2
