"""Whole runs that write outputs: the monthly run and the stored-index refresh.

The monthly run writes every indicator series, the aligned panel and the long export as CSV
tables with headers under one folder. Each indicator is materialised once with
``checkpoint()`` (under the session's checkpoint folder), counted, written, and then feeds
the panel, so no raw table is scanned twice and lineage stays short.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stressline.operators.selection import MissingColumnError
from stressline.operators.timeseries import align_series, series_order, to_long
from stressline.plans import composite as C
from stressline.plans import indicators as I
from stressline.plans.diagnostics import observation_quarantine
from stressline.sources.feeds import TABLE_COLUMNS, feed_observations
from stressline.sources.files import write_csv
from stressline.sources.payloads import ingest_landed_payloads
from stressline.sources.tables import OBSERVATION_TABLES, LandedTables
from stressline.streaming.store import PARTITION, merge_partitions, read_live, state_root

# Confidence and central-bank downloads count from this day on.
HISTORY_START = "1990-01-01"
# Entity column of each indicator series, for ordering its file.
SERIES_ENTITY = {
    "cpi_inflation_yoy": "geo",
    "unemployment_rate_sa": "geo",
    "gdp_growth_mom": "geo",
    "consumer_confidence_monthly": "ref_area",
    "policy_rate_monthly": "market",
    "yield_slope_monthly": "market",
    "volatility_monthly_avg": "market",
}


def stress_index_run(spark: SparkSession, tables_dir: str, out_dir: str, strict: bool = False) -> DataFrame:
    """Runs the seven indicators, the panel and the long export, writing each under ``out_dir``.

    Returns ``(output, rows)``. Any indicator that cannot be built fails the run before the
    panel is written; with ``strict`` an indicator without rows fails it too.
    """
    t = LandedTables(spark, tables_dir)
    series = {
        "cpi_inflation_yoy": lambda: I.cpi_inflation_yoy(t.price_index_obs),
        "unemployment_rate_sa": lambda: I.unemployment_rate_sa(t.labour_force_obs),
        "gdp_growth_mom": lambda: I.gdp_growth_mom(t.gdp_industry_obs),
        "consumer_confidence_monthly": lambda: I.consumer_confidence_monthly(t.sdmx_obs),
        "policy_rate_monthly": lambda: I.policy_rate_monthly(t.market_daily_obs),
        "yield_slope_monthly": lambda: I.yield_slope_monthly(t.market_daily_obs),
        "volatility_monthly_avg": lambda: I.volatility_monthly(t.market_daily_obs, "avg"),
    }
    built: dict[str, DataFrame] = {}
    counts: list[tuple[str, int]] = []
    for name, build in series.items():
        df = build().checkpoint()
        n = df.count()
        if strict and n == 0:
            raise ValueError(f"indicator {name} produced no rows")
        built[name] = df
        counts.append((name, n))
    for name, df in built.items():
        write_csv(df, os.path.join(out_dir, name), [SERIES_ENTITY[name], "date"])
    panel = C.indicator_panel(t.geo_units, *built.values()).checkpoint()
    counts.append(("indicator_panel", panel.count()))
    write_csv(panel, os.path.join(out_dir, "indicator_panel"), ["geo_id", "date"])
    long = C.stress_index_long(C.stress_frame(panel)).checkpoint()
    counts.append(("stress_index_long", long.count()))
    write_csv(long, os.path.join(out_dir, "stress_index_long"), ["geo_id", series_order("series", C.INDEX_SERIES), "date"])
    return spark.createDataFrame(counts, "output string, rows bigint")


def index_from_downloads(geo_units: DataFrame, payloads: DataFrame, out_dir: str) -> DataFrame:
    """From raw downloads to the index: (geo_id, date, series, value) with every month of the seven indicators and the
    three indices.

    Each dataset's first usable download is parsed into the layout of its landed table, and the same builders as for
    landed tables make the indicators. A dataset that failed only leaves out its own indicator, and with it that
    geography's indices. Under ``out_dir`` this writes the observations, each indicator series, the panel and the
    indices (the last three as CSV) and the datasets that failed, replacing those of earlier runs.

    GDP files without an estimates column hold basic-price estimates only. Confidence and central-bank series count
    from ``HISTORY_START``.
    """
    report, parsed = ingest_landed_payloads(payloads)
    report = report.checkpoint()
    report.where(F.col("error").isNotNull()).write.mode("overwrite").parquet(os.path.join(out_dir, "failures"))
    found = write_observations(feed_observations(parsed), os.path.join(out_dir, "observations"))
    gdp = found["gdp_industry_obs"].withColumn("estimates", F.when(~F.col("has_estimates"), F.lit(I.BASIC_PRICES)).otherwise(F.col("estimates")))
    labour, market = found["labour_force_obs"], found["market_daily_obs"]
    try:
        rates = I.unemployment_rate_sa(labour)
    except MissingColumnError:  # no download says which rows are seasonally adjusted
        rates = labour.limit(0).selectExpr("geo", "cast(null as date) as date", "cast(null as double) as unemployment_rate_sa_pct")
    series = {
        "cpi_inflation_yoy": I.cpi_inflation_yoy(found["price_index_obs"]),
        "unemployment_rate_sa": rates,
        "gdp_growth_mom": I.gdp_growth_mom(gdp.drop("has_estimates")),
        "consumer_confidence_monthly": I.consumer_confidence_monthly(found["sdmx_obs"], HISTORY_START),
        "policy_rate_monthly": I.policy_rate_monthly(market, HISTORY_START),
        "yield_slope_monthly": I.yield_slope_monthly(market, HISTORY_START),
        "volatility_monthly_avg": I.volatility_monthly(market),
    }
    matched = {name: C.matched_series(geo_units, s).checkpoint() for name, s in series.items()}
    for name, table in matched.items():
        write_csv(table, os.path.join(out_dir, name), ["geo_id", "date"])
    panel = align_series(list(matched.values()), ["geo_id"]).select("geo_id", "date", *C.PANEL_COLUMNS).checkpoint()
    indices = C.overall_stress_index(C.stress_frame(panel)).checkpoint()
    write_csv(panel, os.path.join(out_dir, "indicator_panel"), ["geo_id", "date"])
    write_csv(indices, os.path.join(out_dir, "overall_stress_index"), ["geo_id", "date"])
    rows = C.stress_index_long(indices)
    for table in matched.values():
        rows = rows.unionByName(to_long(table, ["geo_id", "date"], [c for c in C.PANEL_COLUMNS if c in table.columns]))
    return rows


def write_observations(tables: dict[str, DataFrame], out_dir: str) -> dict[str, DataFrame]:
    """Writes each table's rows under its name with exactly the columns of the landed one, and returns all columns.

    The rows are derived once; the written tables and what is returned read the same stored rows.
    """
    stored = {name: rows.checkpoint() for name, rows in tables.items()}
    for name, rows in stored.items():
        rows.select(*TABLE_COLUMNS[name]).write.mode("overwrite").parquet(os.path.join(out_dir, f"{name}.parquet"))
    return {name: rows.drop("dataset", "row_no") for name, rows in stored.items()}


def write_index_tables(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Writes as CSV what a review of the index needs: the macro, financial and overall indices, the lead-lag
    profile, the quarantined rows and the places without a usable unemployment series."""
    t = LandedTables(spark, tables_dir)
    rates = I.unemployment_rate_sa(t.labour_force_obs).checkpoint()
    panel = C.indicator_panel(t.geo_units, *I.panel_series(t))
    frame = C.stress_frame(panel).checkpoint()
    outputs = {
        "macro_stress_index": (C.macro_stress_index(frame), ["geo_id", "date"]),
        "financial_stress_index": (C.financial_stress_index(frame), ["geo_id", "date"]),
        "overall_stress_index": (C.overall_stress_index(frame), ["geo_id", "date"]),
        "stress_lead_lag": (C.stress_lead_lag(frame), ["geo_id", "lag_months"]),
        "observation_quarantine": (observation_quarantine({n: getattr(t, n) for n in OBSERVATION_TABLES}), ["table_name", "entity"]),
        "unusable_unemployment_geos": (I.unusable_unemployment_geos(t.labour_force_obs, rates), ["geo"]),
    }
    for name, (table, order) in outputs.items():
        write_csv(table, os.path.join(out_dir, name), order)


def _fingerprints(df: DataFrame) -> DataFrame:
    cols = [c for c in df.columns if c != "geo_id"]
    return df.groupBy("geo_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(F.xxhash64(*[F.col(c) for c in cols]).cast("decimal(38,0)")).alias("_h")
    )


def stress_index_refresh(
    spark: SparkSession, tables_dir: str, state_dir: str | None = None, buckets: int = 64
) -> DataFrame:
    """Brings the stored overall index up to date with everything landed so far.

    Geographies are compared by a fingerprint of their index rows; only the buckets of
    geographies that changed, appeared or disappeared are rewritten. Returns the stored table.
    """
    root = state_dir or state_root(spark, "stress_index")
    table_path = os.path.join(root, "overall_stress_index")
    t = LandedTables(spark, tables_dir)
    panel = C.indicator_panel(t.geo_units, *I.panel_series(t))
    fresh = C.overall_stress_index(C.stress_frame(panel)).checkpoint()
    stored = read_live(spark, table_path)
    bucket = F.format_string("b%05d", F.pmod(F.col("geo_id"), F.lit(buckets)))
    new_fp = _fingerprints(fresh)
    if stored is None:
        changed = new_fp.select("geo_id")
    else:
        old_fp = _fingerprints(stored.select(*fresh.columns))
        changed = (
            new_fp.join(old_fp.withColumnsRenamed({"_n": "_n0", "_h": "_h0"}), "geo_id", "full")
            .where(~F.col("_n").eqNullSafe(F.col("_n0")) | ~F.col("_h").eqNullSafe(F.col("_h0")))
            .select("geo_id")
        )
    touched = changed.select(bucket.alias(PARTITION)).distinct()

    def rebuild(kept: DataFrame | None) -> DataFrame:
        """New rows of changed geographies; the others keep their stored rows."""
        rows = fresh.join(changed, "geo_id", "left_semi").withColumn(PARTITION, bucket)
        return rows if kept is None else rows.unionByName(kept.join(changed, "geo_id", "left_anti"))

    if touched.limit(1).count() > 0:
        merge_partitions(
            spark,
            table_path,
            os.path.join(root, "staging", uuid.uuid4().hex),
            touched,
            rebuild,
        )
    return read_live(spark, table_path)
