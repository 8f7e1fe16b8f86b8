"""What downloads add to the observation history. All rows are invented for the test."""

from __future__ import annotations

from datetime import datetime

import pytest

from stressline import jobs
from stressline.plans.landing import CHANGE_COLUMNS, land_new_observations, new_observations
from stressline.plans.revisions import current_table
from stressline.sources.feeds import TABLE_COLUMNS
from stressline.sources.tables import ADDED_DIR
from tests.conftest import data_dir

OLD, NOW = datetime(2020, 1, 1), datetime(2021, 1, 1)
COLUMNS = TABLE_COLUMNS["price_index_obs"]
SCHEMA = ", ".join(f"{c} {'timestamp' if c == 'released_at' else 'string'}" for c in COLUMNS)


def price(period, value, at, geo="Alpha", **others):
    row = {"ref_date": period, "geo": geo, "products_and_product_groups": "All-items", "uom": "2002=100", "value": value, "released_at": at}
    return tuple((row | others).get(c) for c in COLUMNS)


@pytest.fixture
def tables(spark):
    landed = [
        price("2020-01", "1", OLD, vector="v1", status="E", decimals="1"), price("2020-02", " 2.0", OLD, vector="v1"), price("2020-03", "3", NOW, vector="v1"),
        price("2020-04", "..", OLD, vector="v1", terminated="t"), price("2020-05", "5", OLD), price("2020-01", "1", OLD, geo=None), price("2020-01", "7", OLD, geo="Beta"),
    ]
    downloads = [
        price("2020-01", "1.5", NOW), price("2020-01", "1.1", NOW), price("2020-01", "9", OLD), price("2020-02", "2", NOW), price("2020-03", "4", NOW),
        price(" 2020-04 ", "x", NOW), price("2020-05", "x", NOW), price("2020-06 ", "6", NOW), price("", "6", NOW), price(None, "6", NOW),
        price("2020-01", "1", NOW, geo=None), price("2020-02", None, NOW, geo=None), price("2020-01", "8", NOW, geo="Gamma"),
    ]
    lacking = [["dguid", "vector", "decimals"]] * len(downloads)
    downloads = spark.createDataFrame([(*row, names) for row, names in zip(downloads, lacking)], f"{SCHEMA}, lacking array<string>")
    return downloads, spark.createDataFrame(landed, SCHEMA)


def test_new_and_revised_observations(spark, tables, tmp_path):
    downloads, landed = tables
    found = new_observations("price_index_obs", downloads, landed).collect()
    changes = {(r.entity, r.period): (r.change, r.value_text, r.number, r.previous_number, r.published) for r in found}
    assert changes == {
        ("Alpha", "2020-01"): ("revised", "1.5", 1.5, 1.0, NOW), ("Alpha", "2020-05"): ("revised", "x", None, 5.0, NOW),
        ("Alpha", "2020-06"): ("new", "6", 6.0, None, NOW), (None, "2020-02"): ("new", None, None, None, NOW), ("Gamma", "2020-01"): ("new", "8", 8.0, None, NOW),
    }
    assert len(found) == len(changes) and {(r.table_name, r.series) for r in found} == {("price_index_obs", "All-items|2002=100")}
    rows = {(r.entity, r.period): r.row for r in found}
    assert (rows["Alpha", "2020-01"].vector, rows["Alpha", "2020-01"].decimals, rows["Alpha", "2020-01"].status) == ("v1", "1", None)
    assert rows["Alpha", "2020-06"].ref_date == "2020-06" and rows["Gamma", "2020-01"].vector is None

    added = spark.createDataFrame([r.row for r in found], landed.schema)
    both = landed.unionByName(added)
    assert new_observations("price_index_obs", downloads, both).isEmpty()
    current = [r.value for r in current_table("price_index_obs", both).where("geo = 'Alpha' and ref_date = '2020-01'").collect()]
    assert current == ["1.5"]

    for _ in range(2):  # the second run adds nothing
        changes = land_new_observations(spark, {"price_index_obs": downloads}, {"price_index_obs": landed}, str(tmp_path))
        assert changes.columns == list(CHANGE_COLUMNS) and changes.count() == 5
        assert sorted(map(str, spark.read.parquet(str(tmp_path / "price_index_obs.parquet")).collect())) == sorted(map(str, added.collect()))
    assert new_observations("price_index_obs", downloads.limit(0), landed).isEmpty()
    assert new_observations("price_index_obs", downloads, landed.limit(0)).count() == 9


def test_jobs_read_added_rows_where_the_session_names_them(spark, tmp_path):
    folder = data_dir("sf0.01")
    before = jobs.market_daily_upsert(spark, folder).count()
    found = jobs.land_new_observations(spark, folder, str(tmp_path)).toPandas()
    new = found[(found.table_name == "market_daily_obs") & (found.change == "new")]
    assert len(found) and not found.duplicated(["table_name", "entity", "series", "period"]).any()
    spark.conf.set(ADDED_DIR, str(tmp_path))
    try:
        assert jobs.land_new_observations(spark, folder, str(tmp_path)).isEmpty()
        assert jobs.market_daily_upsert(spark, folder).count() == before + len(new)
        assert jobs.overall_stress_index(spark, folder).count() > 0
    finally:
        spark.conf.unset(ADDED_DIR)
