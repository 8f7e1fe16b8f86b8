"""CSV round trips through Spark's reader and writer, and the selection operators on built rows."""

from __future__ import annotations

import os
import tempfile
from datetime import date

import pytest
from pyspark.sql import functions as F

from stressline.operators.selection import (
    MissingColumnError,
    conform_columns,
    filter_since,
    find_column_by_content,
    first_nonempty_tier,
    latest_variant,
    pick_labels,
)
from stressline.sources.files import DEFAULT_NA_TOKENS, scan_csv, scan_positional_csv, write_csv
from stressline.sources.tables import read_table
from tests.conftest import data_dir


def test_csv_round_trip_keeps_text_and_reads_missing_tokens_as_null(spark):
    src = read_table(spark, data_dir("sf0.01"), "sdmx_obs").drop("released_at")
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "sdmx")
    write_csv(src, out, ["ref_area", "time_period"])
    back = scan_csv(spark, out)
    expected = src.select(*[F.when(~F.col(c).isin(list(DEFAULT_NA_TOKENS)), F.col(c)).alias(c) for c in src.columns])
    assert back.columns == src.columns
    assert back.count() == src.count()
    assert back.exceptAll(expected).count() == 0 and expected.exceptAll(back).count() == 0


def test_positional_scan_renames_by_position(spark):
    market = read_table(spark, data_dir("sf0.01"), "market_daily_obs")
    two = market.where(F.col("series_id") == "VIXCLS").select(F.col("obs_date").alias("DATE"), F.col("value").alias("VIXCLS"))
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "vix")
    write_csv(two, out)
    back = scan_positional_csv(spark, out, ["date", "close"])
    assert back.columns == ["date", "close"] and back.count() == two.count()
    with pytest.raises(ValueError):
        scan_positional_csv(spark, out, ["only_one"])


def test_conform_columns_takes_the_first_present_alias(spark):
    df = spark.createDataFrame([("2020-01", "5", None)], "TIME string, Value string, OBS_VALUE string")
    out = conform_columns(df, {"time": ["TIME_PERIOD", "TIME"], "value": ["OBS_VALUE", "Value"]}, required=["time", "value"])
    # OBS_VALUE is present (even though empty), so it wins over Value.
    assert out.collect()[0].asDict() == {"time": "2020-01", "value": None}
    with pytest.raises(MissingColumnError):
        conform_columns(df, {"sex": ["Sex", "Gender"]}, required=["sex"])


def test_find_column_by_content_is_case_sensitive(spark):
    df = spark.createDataFrame([("seasonally adjusted", "Not Seasonally adjusted")], "statistics string, data_type string")
    assert find_column_by_content(df, ["seasonal_adjustment", "statistics", "data_type"], "Seasonally adjusted") == "data_type"
    with pytest.raises(MissingColumnError):
        find_column_by_content(df, ["statistics"], "Seasonally adjusted")


def test_first_nonempty_tier_resolves_per_entity(spark):
    rows = [("a", 1, True, True), ("a", 2, False, True), ("b", 3, False, True), ("b", 4, False, False), ("c", 5, False, False)]
    df = spark.createDataFrame(rows, "k string, id int, t1 boolean, t2 boolean")
    got = sorted((r["k"], r["id"], r["tier"]) for r in first_nonempty_tier(df, ["k"], [F.col("t1"), F.col("t2")]).collect())
    assert got == [("a", 1, 1), ("b", 3, 2)]


def test_pick_labels_prefers_then_counts_then_breaks_ties_by_text(spark):
    rows = [("g1", "Both sexes"), ("g1", "Total - Gender"), ("g2", "Total - Gender"), ("g2", "Total"), ("g2", "Total"),
            ("g3", "B"), ("g3", "A"), ("g4", "Men+"), ("g5", None)]
    df = spark.createDataFrame(rows, "geo string, gender string")
    got = {r["geo"]: (r["label"], r["rule"]) for r in pick_labels(df, ["geo"], [("gender", ["Both sexes"], r"Total|A|B")]).collect()}
    assert got == {"g1": ("Both sexes", "preferred"), "g2": ("Total", "pattern"), "g3": ("A", "pattern"), "g4": (None, None), "g5": (None, None)}


def test_latest_variant_and_since(spark):
    rows = [("x", "2002=100", date(2020, 1, 1)), ("x", "1992=100", date(2020, 1, 1)), ("x", "2012=100", date(2019, 1, 1)), ("y", "b", date(2001, 1, 1))]
    df = spark.createDataFrame(rows, "geo string, uom string, date date")
    got = {r["geo"]: (r["uom"], r["latest_date"], r["variants"]) for r in latest_variant(df, ["geo"], "uom").collect()}
    assert got == {"x": ("1992=100", date(2020, 1, 1), 3), "y": ("b", date(2001, 1, 1), 1)}
    assert filter_since(df, "2019-06-01").count() == 2
