"""The index in real time, against runs over the rows known at each moment."""

from __future__ import annotations

from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from stressline import jobs
from stressline.operators.vintages import change_by_rows
from stressline.plans import composite as C
from stressline.plans import indicators as I
from stressline.plans import realtime as R
from stressline.plans.histories import panel_histories
from stressline.sources.tables import OBSERVATION_TABLES, LandedTables
from tests.conftest import assert_same_rows, data_dir, rows_of


def known_before(tables, moment, inclusive=False):
    """The tables with only the rows published before a moment."""
    kept = {"geo_units": tables.geo_units}
    for name in OBSERVATION_TABLES:
        published = F.col("loaded_at" if name == "market_daily_obs" else "released_at")
        until = F.lit(moment).cast("timestamp")
        kept[name] = getattr(tables, name).where(published <= until if inclusive else published < until)
    return SimpleNamespace(**kept)


def panel(tables):
    return C.indicator_panel(tables.geo_units, *I.panel_series(tables))


@pytest.fixture(scope="module")
def vintages(spark):
    return jobs.indicator_vintage_panel(spark, data_dir("sf0.001")).checkpoint()


def test_every_vintage_is_the_panel_of_its_time(spark, vintages):
    tables = LandedTables(spark, data_dir("sf0.001"))
    last = vintages.agg(F.max("vintage_month")).first()[0]
    for month, following in (("2025-03-01", "2025-04-01"), ("2026-01-01", "2026-02-01"), (str(last), "2100-01-01")):
        found = vintages.where(F.col("vintage_month") == F.lit(month).cast("date")).drop("vintage_month").collect()
        assert found
        assert_same_rows(rows_of(found), rows_of(panel(known_before(tables, following)).collect()))


def test_realtime_index_ends_at_the_final_one(spark, vintages):
    index = R.realtime_stress_index(vintages, jobs.overall_stress_index(spark, data_dir("sf0.001"))).toPandas()
    assert not index.duplicated(["vintage_month", "geo_id"]).any()
    newest = index[index.vintage_month == index.vintage_month.max()]
    assert len(newest) and np.allclose(newest.realtime_index.astype(float), newest.final_index.astype(float), atol=1e-9)
    months = vintages.groupBy("vintage_month", "geo_id").count().where("count >= 12").count()
    assert len(index) <= months


def test_past_and_present_index_read_the_tables_once(spark, vintages, capsys):
    index = jobs.realtime_stress_index(spark, data_dir("sf0.001"))
    expected = R.realtime_stress_index(vintages, jobs.overall_stress_index(spark, data_dir("sf0.001")))
    assert_same_rows(rows_of(index.collect()), rows_of(expected.collect()))
    index.explain()
    plan = capsys.readouterr().out.split("Initial Plan")[0]
    assert plan.count("FlatMapGroupsInArrow") == len(OBSERVATION_TABLES)
    assert plan.count("FileScan") == len(OBSERVATION_TABLES) + 2  # geographies by name and by code


def test_report_of_two_moments(spark):
    tables = LandedTables(spark, data_dir("sf0.001"))
    before, after = "2025-09-10 12:00:00", "2026-07-01 00:00:00"
    report = R.stress_index_diff_report(tables, before, after).collect()
    old, new = ({(r.geo_id, r.date): r for r in panel(known_before(tables, m, True)).collect()} for m in (before, after))
    expected = []
    for key in old.keys() | new.keys():
        for c in C.PANEL_COLUMNS:
            a, b = (p[key][c] if key in p else None for p in (old, new))
            change = "added" if key not in old else "removed" if key not in new else None
            if change or (a is None) != (b is None) or (a is not None and abs(a - b) > 1e-9):
                expected.append((*key, c, change or "changed", a, b))
    assert "added" in {r.change for r in report}
    assert_same_rows(rows_of(report), rows_of(expected))
    swapped = R.stress_index_diff_report(tables, after, before).groupBy("change").count().collect()
    names = {"added": "removed", "removed": "added", "changed": "changed"}
    assert {names[r[0]]: r[1] for r in swapped} == {c: sum(r.change == c for r in report) for c in {r.change for r in report}}
    assert R.stress_index_diff_report(tables, after, after).count() == 0


def test_skill_equals_a_count_of_pairs(spark):
    random = np.random.default_rng(3)
    months = [f"{y}-{m:02d}-01" for y in range(1999, 2011) for m in range(1, 13)]
    rows = [(g, m, float(random.integers(6)) / 3, float(random.integers(40))) for g in (1, 2) for m in months if random.random() < 0.8]
    rows += [(3, "2010-12-01", 1.0, None), (4, "2010-12-01", 1.0, 2.0)]
    signals = spark.createDataFrame(rows, "geo_id bigint, m string, realtime_index double, final_index double")
    found = R.early_warning_skill(signals.withColumn("vintage_month", F.col("m").cast("date"))).collect()
    assert sorted({r.geo_id for r in found}) == [1, 2, 4] and len(found) == 75
    number = lambda m: int(m[:4]) * 12 + int(m[5:7])
    spans = [(number(a), number(b)) for a, b in C.RECESSION_SPANS]
    for r in found:
        own = [(number(m) + r.horizon_months, x, y) for g, m, x, y in rows if g == r.geo_id and y is not None]
        own = [s for s in own if s[0] <= number("2010-12-01")]
        yes = [s for s in own if any(a <= s[0] <= b for a, b in spans)]
        no = [s for s in own if s not in yes]
        assert (r.positives, r.negatives) == (len(yes), len(no))
        for k, auc in ((1, r.realtime_auc), (2, r.final_auc)):
            pairs = [(p[k] > n[k]) + 0.5 * (p[k] == n[k]) for p in yes for n in no]
            assert auc == pytest.approx(sum(pairs) / len(pairs)) if pairs else auc is None


def test_values_are_kept_by_spans_of_moments(spark):
    """A value that holds for many moments is one row until the panel is returned."""
    tables = LandedTables(spark, data_dir("sf0.001"))
    for series in panel_histories(tables, R.monthly_vintages(tables)):
        entity, *_ = series.columns
        rows, moments, keys = series.agg(F.count("*"), F.sum(F.col("until") - F.col("since")), F.count_distinct(entity, "date")).first()
        assert 0 < keys <= rows < moments / 5


def test_newest_index_is_found_without_sorting_histories(spark, vintages, capsys):
    R.realtime_stress_index(vintages, jobs.overall_stress_index(spark, data_dir("sf0.001")).localCheckpoint()).explain()
    plan = capsys.readouterr().out
    assert "HashAggregate" in plan and "Window" not in plan and "SortAggregate" not in plan


def test_changes_skip_months_without_a_value():
    nan = float("nan")
    table = np.array([[1.0, nan, 0.0], [nan, 2.0, 1.0], [2.0, 3.0, nan], [4.0, nan, 2.0]])
    expected = np.array([[nan, nan, nan], [nan, nan, nan], [100.0, 50.0, nan], [100.0, nan, 100.0]])
    assert np.array_equal(change_by_rows(table, 1), expected, equal_nan=True)
    assert np.isnan(change_by_rows(table, 12)).all()


def test_rows_are_moved_once_for_a_series(spark, capsys):
    tables = LandedTables(spark, data_dir("sf0.001"))
    for series in (I.gdp_growth_mom(tables.gdp_industry_obs), I.policy_rate_monthly(tables.market_daily_obs)):
        series.explain()
        assert capsys.readouterr().out.count("Exchange") == 1
