"""Downloads in the landed tables' layouts, their comparison with landed rows, and the index made from them.

All payloads are invented for the test.
"""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from stressline import jobs
from stressline.plans import runs
from stressline.sources import feeds
from stressline.sources.payloads import ingest_landed_payloads
from stressline.sources.tables import OBSERVATION_TABLES, LandedTables
from tests.conftest import data_dir
from tests.test_payloads import SCHEMA, T0, _row

DOWNLOADS = {
    "14100287/A": "REF_DATE,GEO,Sex,Gender,Age group,VALUE\n2020-01, Alpha,Males,other,15 years,5.5\n2020-01, Alpha,Males,other,15 years,5.5\n,Beta,,,,\n",
    "18100004/A": "REF_DATE,GEO,Products and product groups,UOM,TERMINATED,VALUE\n2020-01,Alpha,All-items,2002=100,,100\n",
    "MEI_CLI/A": "REF_AREA,FREQ,TIME,Value,Observation value\nA,M,2020-01,99,1\n",
    "36100434/A": "REF_DATE,GEO,North American Industry Classification System (NAICS),Seasonal adjustment,Prices,VALUE\n2020-01,Alpha,All,S,C,7\n",
    "36100434/B": "REF_DATE,GEO,Seasonal adjustment,Prices,VALUE\n2020-01,Beta,S,C,7\n",  # without its industry column
    "bond_yields_benchmark/A": 'x\nOBSERVATIONS\nBD.CDN.2YR.DQ.YLD,date,BD.CDN.10YR.DQ.YLD\n1.5,2020-01-02,\n',
    "ATABLE_POLICY_INSTRUMENT/A/x": "date,V39079,V39079\n2020-01-02,5,6\n",
    "VIXCLS/A": "whatever,header\n2020-01-02,13\n",
}


@pytest.fixture(scope="module")
def observations(spark):
    rows = [_row(i, name, 1, 200, "text/csv", text.encode()) for i, (name, text) in enumerate(DOWNLOADS.items(), 1)]
    report, parsed = ingest_landed_payloads(spark.createDataFrame(rows, SCHEMA))
    assert {r.dataset: r.error for r in report.collect() if r.error} == {"36100434/B": "missing_column"}
    return feeds.feed_observations(parsed)


def test_downloads_in_landed_layouts(observations):
    found = feeds.long_observations(observations, "dataset", "row_no").collect()
    labour = ("14100287/A", "labour_force_obs", " Alpha", "|Males|15 years|||", "2020-01", "5.5")
    assert Counter((r.dataset, r.table_name, r.entity, r.series, r.period_text, r.value_text) for r in found) == Counter([
        labour, labour, ("14100287/A", "labour_force_obs", "Beta", "|||||", None, None),
        ("18100004/A", "price_index_obs", "Alpha", "All-items|2002=100", "2020-01", "100"),
        ("MEI_CLI/A", "sdmx_obs", "A", "M|||||||", "2020-01", "99"),
        ("36100434/A", "gdp_industry_obs", "Alpha", "S|C|All|", "2020-01", "7"),
        ("bond_yields_benchmark/A", "market_daily_obs", "A", "BD.CDN.2YR.DQ.YLD", "2020-01-02", "1.5"),
        ("bond_yields_benchmark/A", "market_daily_obs", "A", "BD.CDN.10YR.DQ.YLD", "2020-01-02", None),
        ("ATABLE_POLICY_INSTRUMENT/A/x", "market_daily_obs", "A/x", "V39079", "2020-01-02", "5"),
        ("VIXCLS/A", "market_daily_obs", "A", "VIXCLS", "2020-01-02", "13"),
    ])
    assert {r.published for r in found} == {T0} and {r.row_no for r in found if r.table_name == "labour_force_obs"} == {1, 2, 3}


def test_written_observations_have_the_landed_columns(spark, tmp_path):
    folder = data_dir("sf0.001")
    jobs.parsed_feed_to_observations(spark, folder, str(tmp_path))
    for name in OBSERVATION_TABLES:
        written = spark.read.parquet(str(tmp_path / f"{name}.parquet"))
        landed = getattr(LandedTables(spark, folder), name)
        assert [(f.name, f.dataType) for f in written.schema] == [(f.name, f.dataType) for f in landed.schema]


def test_reconciliation_of_a_series_with_gaps_on_both_sides(spark):
    schema = "table_name string, entity string, series string, period_text string, value_text string, day int"
    long = lambda rows: spark.createDataFrame(rows, schema).withColumn("published", F.timestamp_seconds("day")).drop("day")
    own = [("t", "e", "s", p, v, 9) for p, v in ((" 2020-02", "1"), ("2020-02", "2"), ("2020-03", "x"), ("2020-05", "5.0"), ("2020-07", "7"), ("", "1"), (None, "1"))]
    own += [("t", "e", "only here", "2020-01", "1", 9), ("t", "e", "no period", " ", "1", 9)]
    landed = [("t", "e", "s", p, v, d) for p, v, d in (
        ("2020-01", "1", 1), ("2020-02", "9", 1), ("2020-02", "2.0 ", 2), ("2020-03", None, 1), ("2020-04", "4", 1), ("2020-05", "6", 1),
        ("2020-05", "6", 1), ("2020-06", "..", 1), ("2020-08", "8", 1))]
    landed += [("t", "E", "s", "2020-04", "1", 1), ("t", "e", "S", "2020-04", "1", 1)]
    found = feeds.feed_reconciliation(long(own).withColumn("dataset", F.lit("d")), long(landed)).collect()
    assert sorted(map(tuple, found)) == [
        ("d", "t", "no period", 0, 0, 0, 0), ("d", "t", "only here", 0, 0, 1, 0), ("d", "t", "s", 2, 1, 1, 2),
    ]


def test_one_broken_download_changes_one_geography(spark, tmp_path):
    tables = LandedTables(spark, data_dir("sf0.1"))
    payloads = tables.landed_payloads
    whole = runs.index_from_downloads(tables.geo_units, payloads, str(tmp_path)).toPandas()
    indices = whole[whole.series == "overall_stress_index"]
    assert whole.series.nunique() == 10 and len(indices)
    written = spark.read.csv(str(tmp_path / "overall_stress_index"), header=True)
    assert written.count() == len(indices)
    geo = int(indices.geo_id.min())
    code = tables.geo_units.where(F.col("geo_id") == geo).first().geo_code
    broken = payloads.withColumn("content", F.when(F.col("dataset") == f"MEI_CLI/{code}", F.lit(b"PK broken")).otherwise(F.col("content")))
    found = runs.index_from_downloads(tables.geo_units, broken, str(tmp_path)).toPandas()
    gone = (whole.geo_id == geo) & whole.series.isin(["consumer_confidence_index", "macro_stress_index", "financial_stress_index", "overall_stress_index"])
    order = ["geo_id", "series", "date"]
    left = whole[~gone].sort_values(order, ignore_index=True)
    assert left.equals(found.sort_values(order, ignore_index=True))
    assert os.path.exists(tmp_path / "failures")
    assert f"MEI_CLI/{code}" in {r.dataset for r in spark.read.parquet(str(tmp_path / "failures")).collect()}
