"""Regional downturns, the index around them, the newest months and why the index changed, against plain Python."""

from __future__ import annotations

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from stressline import jobs
from stressline.plans import composite as C
from stressline.plans import outlook as O
from stressline.plans import realtime as R
from stressline.sources.tables import LandedTables
from tests.conftest import assert_same_rows, data_dir, rows_of


def month(n: int) -> date:
    return date(2000 + n // 12, n % 12 + 1, 1)


def downturns_of(rates: list[tuple[date, float]]) -> list[tuple]:
    means = [None, None] + [sum(r for _, r in rates[i - 2 : i + 1]) / 3 for i in range(2, len(rates))]
    rises = [None] * 14 + [round(means[i] - min(means[i - 12 : i]), 6) for i in range(14, len(rates))]
    found, run = [], []
    for i, rise in enumerate([*rises, None]):
        if rise is not None and rise >= 0.5:
            run.append(i)
        elif run:
            peak = max(run, key=lambda k: (rises[k], -k))
            found.append((rates[run[0]][0], rates[run[-1]][0], len(run), rises[peak], rates[peak][0], run[0] > 14))
            run = []
    return found


def test_downturns_equal_a_plain_loop(spark):
    random = np.random.default_rng(5)
    rates = {}
    for k, geo in enumerate(("rising from the start", "walk", "another walk", "short", "flat")):
        n = 14 if geo == "short" else 120
        steps = np.zeros(n) if geo == "flat" else np.full(n, 0.1) if k == 0 else random.choice([-0.2, 0.0, 0.2], n)
        dates = [month(i) for i in range(140) if i % 7 or geo != "walk"][:n]  # one place lacks months
        rates[geo] = list(zip(dates, (6 + np.cumsum(steps)).round(1).tolist()))
    table = lambda shift: spark.createDataFrame(
        [(g, d, r + shift) for g, rows in rates.items() for d, r in rows], "geo string, date date, unemployment_rate_sa_pct double"
    )
    found = O.regional_downturns(table(0.0))
    expected = [(g, *run) for g, rows in rates.items() for run in downturns_of(rows)]
    assert {e[0] for e in expected} == {"rising from the start", "walk", "another walk"} and {e[-1] for e in expected} == {True, False}
    assert_same_rows(rows_of(found.collect()), rows_of(expected))
    assert_same_rows(rows_of(O.regional_downturns(table(3.0)).collect()), rows_of(expected))


def test_course_around_downturns(spark):
    downturns = spark.createDataFrame(
        [("a", month(30), True), ("a", month(40), True), ("b", month(30), True), ("a", month(50), False), ("nowhere", month(30), True)],
        "geo string, start_date date, start_known boolean",
    )
    places = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "geo_id bigint, geo_name string")
    values = {(1, n): float(n % 5 - 2) for n in range(10, 60) if n != 33}
    index = spark.createDataFrame([(g, month(n), v) for (g, n), v in values.items()], "geo_id bigint, date date, overall_stress_index double")
    found = {r.month_offset: r for r in O.stress_around_downturns(downturns, places, index).collect()}
    assert sorted(found) == list(range(-24, 25))
    for k, r in found.items():
        own = [values[1, s + k] for s in (30, 40) if (1, s + k) in values]
        assert r.events == len(own)
        assert r.mean_index == (pytest.approx(sum(own) / len(own)) if own else None)
        assert r.positive_share == (pytest.approx(sum(v > 0 for v in own) / len(own)) if own else None)


def test_nowcast_carries_the_last_known_values(spark):
    random = np.random.default_rng(9)
    ends = {1: [20, 22, 20, 25, 19, 23, 22], 2: [20] * 7, 3: [12, 12, 12, 12, 12, 12, 16]}  # last month of each indicator
    values = {(g, k, n): float(random.normal()) for g, last in ends.items() for k, e in enumerate(last) for n in range(e + 1)}
    for n in (13, 14, 15):  # months in which nothing was published
        del values[3, 6, n]
    values[1, 3, 24] = None
    series = [
        spark.createDataFrame([(g, month(n), v) for (g, i, n), v in values.items() if i == k], f"geo_id bigint, date date, {c} double")
        for k, c in enumerate(C.PANEL_COLUMNS)
    ]
    panel = series[0]
    for s in series[1:]:
        panel = panel.join(s, ["geo_id", "date"])
    found = {(r.geo_id, r.date): r for r in O.stress_index_nowcast(C.stress_frame(panel), series).collect()}
    expected = {(1, month(n)) for n in range(20, 26)} | {(3, month(n)) for n in range(13, 17)}
    assert set(found) == expected
    for g, first in ((1, 20), (3, 13)):
        for n in range(first, max(ends[g]) + 1):
            z, carried = [], 0
            for k, i in enumerate(C.INDICATORS):
                history = np.array([values[g, k, m] for m in range(first)]) * i.sign
                at = max(m for m in range(n + 1) if values.get((g, k, m)) is not None)
                carried += at < n
                z.append((i.sign * values[g, k, at] - history.mean()) / history.std())
            row = found[g, month(n)]
            assert row.carried == carried >= 1
            assert row.macro_stress_index == pytest.approx(np.mean(z[:4]))
            assert row.financial_stress_index == pytest.approx(np.mean(z[4:]))
            assert row.overall_stress_index == pytest.approx(0.6 * np.mean(z[:4]) + 0.4 * np.mean(z[4:]))


def test_effects_add_up_to_the_change(spark):
    tables, before, after = LandedTables(spark, data_dir("sf0.001")), "2025-07-01 00:00:00", "2026-07-01 00:00:00"
    found = jobs.stress_change_attribution(spark, data_dir("sf0.001"), before, after).toPandas()
    assert len(found) and set(found.stress_column) == set(C.STRESS_COLUMNS)
    sums = found.groupby(["geo_id", "date"]).agg(n=("index_change", "size"), data=("data_effect", "sum"), scale=("rescaling_effect", "sum"), change=("index_change", "first"))
    assert (sums.n == 7).all() and np.allclose(sums.data + sums.scale, sums.change, atol=1e-9) and sums.change.abs().max() > 0
    # A month whose indicators did not change has no data effect.
    changed = R.stress_index_diff_report(tables, before, after).where("change = 'changed'").select("geo_id", "date").distinct()
    keys = {(r.geo_id, r.date) for r in changed.collect()}
    assert {k for k, rows in found.groupby(["geo_id", "date"]) if (rows.data_effect.abs() > 1e-8).any()} <= keys
    same = R.stress_change_attribution(tables, after, after)
    assert same.where(F.abs("data_effect") + F.abs("rescaling_effect") + F.abs("index_change") > 1e-9).count() == 0
