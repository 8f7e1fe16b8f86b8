"""Data-driven weights against numpy, and seasonal adjustment of a series with a known season."""

from __future__ import annotations

from datetime import date

import numpy as np
import pytest

from stressline import jobs
from stressline.operators.timeseries import without_season
from stressline.plans import weights as W
from stressline.plans.composite import ZCOLS
from tests.conftest import data_dir


def month(n: int) -> date:
    return date(2000 + n // 12, n % 12 + 1, 1)


def test_weights_equal_principal_components(spark):
    random = np.random.default_rng(3)
    rows, expected = [], {}
    for geo, n in ((1, 60), (2, 2), (3, 1), (4, 5)):
        z = np.ones((n, 7)) if geo == 4 else random.normal(size=(n, 7)) @ random.normal(size=(7, 7))
        overall = z[:, :4].mean(axis=1) * 0.6 + z[:, 4:].mean(axis=1) * 0.4
        rows += [(geo, month(i), *map(float, z[i]), float(overall[i])) for i in range(n)]
        if geo < 3:
            centred = z - z.mean(axis=0)
            _, sizes, directions = np.linalg.svd(centred)
            score = centred @ directions[0]
            score *= np.sign(score @ (overall - overall.mean()))
            expected[geo] = score / score.std(), sizes[0] ** 2 / (sizes**2).sum()
    overall = spark.createDataFrame(rows, f"geo_id bigint, date date, {', '.join(f'{c} double' for c in ZCOLS)}, overall_stress_index double")
    weights = W.data_weights(overall)
    for row in weights.collect():
        assert sum(row[c] ** 2 for c in ZCOLS) == pytest.approx(1)
    found = W.data_weighted_stress_index(overall, weights).orderBy("geo_id", "date").toPandas()
    assert sorted(found.geo_id.unique()) == [1, 2]
    for geo, (index, share) in expected.items():
        own = found[found.geo_id == geo]
        assert own.weighted_index.to_numpy() == pytest.approx(index) and own.explained_share.to_numpy() == pytest.approx(share)
    assert W.data_weights(overall.limit(0)).count() == 0


def test_written_weights_and_the_scale_of_the_index(spark, tmp_path):
    found = jobs.data_weighted_stress_index(spark, data_dir("sf0.01"), str(tmp_path)).toPandas()
    by_geo = found.groupby("geo_id").weighted_index
    assert len(found) and by_geo.mean().abs().max() < 1e-9 and (by_geo.std(ddof=0) - 1).abs().max() < 1e-9
    assert spark.read.parquet(str(tmp_path)).count() == found.geo_id.nunique()


def test_a_known_season_is_removed(spark):
    season = [3.0, 1.0, 0.0, -2.0, -1.0, 0.0, 2.0, 1.0, 0.0, -1.0, -1.0, -2.0]
    whole = [("whole", None, month(i), 10 + 0.5 * i + season[i % 12]) for i in range(40)]
    gap = [("gap", "x", month(i), 1.0 + season[i % 12]) for i in range(48) if i != 20]
    short = [("short", "x", month(i), 1.0) for i in range(23)]  # a trend for eleven months only
    rows = spark.createDataFrame(whole + gap + short, "name string, kind string, date date, value double")
    found = without_season(rows, ["name", "kind"], "value").orderBy("name", "date").collect()
    assert {r.name for r in found} == {"whole", "gap"} and len(found) == 87
    for r in found:
        assert r.seasonal_factor == pytest.approx(season[r.date.month - 1])
        assert r.adjusted_value == pytest.approx(r.value - season[r.date.month - 1])
