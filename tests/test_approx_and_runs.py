"""Approximate queries stay within their bounds; runs write complete, rerunnable outputs."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from stressline import jobs
from stressline.plans import runs
from tests.conftest import data_dir, duck_for


def test_cardinality_is_within_five_percent_and_exact_when_small(spark):
    folder = data_dir("sf0.01")
    got = {(r["table_name"], r["column_name"]): (r["rows"], r["approx_distinct"]) for r in jobs.dimension_cardinality_approx(spark, folder).collect()}
    con = duck_for(folder)
    for (table, column), (rows, approx) in got.items():
        exact_rows, exact = con.execute(f'SELECT count("{column}"), count(DISTINCT "{column}") FROM {table}').fetchone()
        assert rows == exact_rows
        if exact < 100:
            assert approx == exact, (table, column, approx, exact)
        else:
            assert abs(approx - exact) <= 0.05 * exact, (table, column, approx, exact)


def test_quartiles_are_values_within_the_rank_bound(spark):
    folder = data_dir("sf0.1")
    overall = jobs.overall_stress_index(spark, folder).select("date", "overall_stress_index").cache()
    q = {r["date"]: r for r in jobs.stress_quantiles_approx(spark, folder).collect()}
    values = {}
    for r in overall.collect():
        values.setdefault(r["date"], []).append(r["overall_stress_index"])
    assert q.keys() == values.keys()
    for d, vs in values.items():
        vs.sort()
        n = len(vs)
        assert q[d]["geos"] == n
        for name, p in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75)):
            v = q[d][name]
            ranks = [i + 1 for i, x in enumerate(vs) if x == v]
            assert ranks, (d, name)
            assert any(abs(rk - p * n) <= 0.01 * n + 1 for rk in ranks), (d, name, ranks, n)


def test_rank_by_month_keeps_boundary_ties(spark):
    df = spark.createDataFrame(
        [(1, "2020-01-01", float(v)) for v in []] or [(g, "2020-01-01", 1.0 if g > 8 else float(g)) for g in range(1, 13)],
        "geo_id bigint, date string, overall_stress_index double",
    ).withColumn("date", F.to_date("date"))
    from stressline.plans import composite as C

    ranks = {r["geo_id"]: r["rank"] for r in C.stress_rank_by_month(df).collect()}
    # geo 8 is the largest (8.0) ... values 1.0 are shared by geos 1, 9, 10, 11, 12
    assert ranks[8] == 1 and len(ranks) == 12 and ranks[1] == 8


def test_monthly_run_writes_every_output_and_rerun_overwrites(spark):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    folder = data_dir("sf0.01")
    first = {r["output"]: r["rows"] for r in runs.stress_index_run(spark, folder, out).collect()}
    assert set(first) == {
        "cpi_inflation_yoy", "unemployment_rate_sa", "gdp_growth_mom", "consumer_confidence_monthly", "policy_rate_monthly",
        "yield_slope_monthly", "volatility_monthly_avg", "indicator_panel", "stress_index_long"}
    assert first["indicator_panel"] == jobs.indicator_panel(spark, folder).count()
    assert first["stress_index_long"] == jobs.stress_index_long(spark, folder).count()
    for name, n in first.items():
        back = spark.read.option("header", True).csv(os.path.join(out, name))
        assert back.count() == n
    second = {r["output"]: r["rows"] for r in runs.stress_index_run(spark, folder, out).collect()}
    assert second == first
    assert spark.read.option("header", True).csv(os.path.join(out, "indicator_panel")).count() == first["indicator_panel"]


def test_refresh_matches_the_index_and_rerun_changes_nothing(spark):
    state = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    folder = data_dir("sf0.01")
    expected = jobs.overall_stress_index(spark, folder)
    stored = runs.stress_index_refresh(spark, folder, state)
    assert stored.count() == expected.count()
    assert stored.select(*expected.columns).exceptAll(expected).count() == 0
    table = os.path.join(state, "overall_stress_index")
    before = sorted(os.path.join(d, f) for d, _, fs in os.walk(table) for f in fs if f.endswith(".parquet"))
    again = runs.stress_index_refresh(spark, folder, state)
    after = sorted(os.path.join(d, f) for d, _, fs in os.walk(table) for f in fs if f.endswith(".parquet"))
    assert before == after
    assert again.count() == expected.count()


def test_refresh_replaces_changed_geos_and_drops_vanished_ones(spark):
    """Refresh against one folder, then against a smaller one: vanished geos lose their rows."""
    state = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    runs.stress_index_refresh(spark, data_dir("sf0.01"), state)
    smaller = jobs.overall_stress_index(spark, data_dir("sf0.001"))
    stored = runs.stress_index_refresh(spark, data_dir("sf0.001"), state)
    assert stored.count() == smaller.count()
    assert stored.select(*smaller.columns).exceptAll(smaller).count() == 0


def test_unknown_volatility_method_is_rejected(spark):
    import pytest

    from stressline.plans import indicators as I

    market = spark.read.parquet(os.path.join(data_dir("sf0.001"), "market_daily_obs.parquet"))
    with pytest.raises(ValueError):
        I.volatility_monthly(market, "median")


def test_a_failing_indicator_fails_the_run_before_the_panel(spark):
    """A labour table without any seasonally adjusted label cannot give the unemployment rate."""
    import shutil

    import pyarrow.compute as pc
    import pyarrow.parquet as pq
    import pytest

    from stressline.operators.selection import MissingColumnError

    landed = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = data_dir("sf0.001")
    for name in os.listdir(src):
        if name != "labour_force_obs.parquet":
            shutil.copy(os.path.join(src, name), os.path.join(landed, name))
    labour = pq.read_table(os.path.join(src, "labour_force_obs.parquet"))
    for col in ("data_type", "statistics"):
        i = labour.schema.get_field_index(col)
        labour = labour.set_column(i, col, pc.replace_substring(labour[col], "Seasonally adjusted", "Adjusted"))
    pq.write_table(labour, os.path.join(landed, "labour_force_obs.parquet"))
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with pytest.raises(MissingColumnError):
        runs.stress_index_run(spark, landed, out)
    assert not os.path.exists(os.path.join(out, "indicator_panel"))


def test_index_tables_are_written_and_read_back(spark, tmp_path):
    folder = data_dir("sf0.001")
    runs.write_index_tables(spark, folder, str(tmp_path))
    rows = {p.name: spark.read.csv(str(p), header=True).count() for p in tmp_path.iterdir()}
    assert rows == {
        "macro_stress_index": jobs.macro_stress_index(spark, folder).count(),
        "financial_stress_index": jobs.financial_stress_index(spark, folder).count(),
        "overall_stress_index": jobs.overall_stress_index(spark, folder).count(),
        "stress_lead_lag": jobs.stress_lead_lag(spark, folder).count(),
        "observation_quarantine": jobs.observation_quarantine(spark, folder).count(),
        "unusable_unemployment_geos": rows["unusable_unemployment_geos"],
    }
