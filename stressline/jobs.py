"""Ready-made jobs: each takes a Spark session and the folder of landed tables and returns
the result as a DataFrame (nothing is collected). They are the entry points a scheduler or
a notebook calls; the DataFrame-level builders live in ``stressline.plans``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stressline.plans import composite as C
from stressline.plans import indicators as I
from stressline.plans import outlook as O
from stressline.plans import realtime as R
from stressline.sources import feeds
from stressline.sources.tables import LandedTables


def _t(spark: SparkSession, tables_dir: str) -> LandedTables:
    return LandedTables(spark, tables_dir)


# --------------------------------------------------------------------------- indicators


def cpi_inflation_yoy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.cpi_inflation_yoy(_t(spark, tables_dir).price_index_obs)


def unemployment_rate_sa(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.unemployment_rate_sa(_t(spark, tables_dir).labour_force_obs)


def gdp_growth_mom(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.gdp_growth_mom(_t(spark, tables_dir).gdp_industry_obs)


def consumer_confidence_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.consumer_confidence_monthly(_t(spark, tables_dir).sdmx_obs)


def policy_rate_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.policy_rate_monthly(_t(spark, tables_dir).market_daily_obs)


def yield_slope_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.yield_slope_monthly(_t(spark, tables_dir).market_daily_obs)


def volatility_monthly_avg(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.volatility_monthly(_t(spark, tables_dir).market_daily_obs, "avg")


def volatility_monthly_eom(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.volatility_monthly(_t(spark, tables_dir).market_daily_obs, "eom")


def daily_to_monthly_last(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.daily_to_monthly_last(_t(spark, tables_dir).market_daily_obs)


def daily_to_monthly_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.daily_to_monthly_mean(_t(spark, tables_dir).market_daily_obs)


def price_yoy_all_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.price_yoy_all_series(_t(spark, tables_dir).price_index_obs)


def labour_force_seasonal_adjustment(spark: SparkSession, tables_dir: str) -> DataFrame:
    from stressline.plans import adjustment

    return adjustment.labour_force_seasonal_adjustment(_t(spark, tables_dir).labour_force_obs)


def cpi_base_choice(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.cpi_base_choice(_t(spark, tables_dir).price_index_obs)


def unemployment_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.unemployment_labels(_t(spark, tables_dir).labour_force_obs)


def seasonal_column_probe(spark: SparkSession, tables_dir: str) -> DataFrame:
    col = I.seasonal_column_probe(_t(spark, tables_dir).labour_force_obs)
    return spark.createDataFrame([(col,)], "seasonal_column string")


# --------------------------------------------------------------------------- panel and indices


def indicator_series(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The seven indicator series, keyed by their query names."""
    t = _t(spark, tables_dir)
    return {
        "cpi_inflation_yoy": I.cpi_inflation_yoy(t.price_index_obs),
        "unemployment_rate_sa": I.unemployment_rate_sa(t.labour_force_obs),
        "gdp_growth_mom": I.gdp_growth_mom(t.gdp_industry_obs),
        "consumer_confidence_monthly": I.consumer_confidence_monthly(t.sdmx_obs),
        "policy_rate_monthly": I.policy_rate_monthly(t.market_daily_obs),
        "yield_slope_monthly": I.yield_slope_monthly(t.market_daily_obs),
        "volatility_monthly_avg": I.volatility_monthly(t.market_daily_obs, "avg"),
    }


def indicator_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return C.indicator_panel(t.geo_units, *I.panel_series(t))


def _frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.stress_frame(indicator_panel(spark, tables_dir))


def panel_zscores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.panel_zscores(indicator_panel(spark, tables_dir)).select("geo_id", "date", *C.ZCOLS)


def panel_moments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.panel_moments(indicator_panel(spark, tables_dir))


def macro_stress_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.macro_stress_index(_frame(spark, tables_dir))


def financial_stress_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.financial_stress_index(_frame(spark, tables_dir))


def overall_stress_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.overall_stress_index(_frame(spark, tables_dir))


def stress_lead_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.stress_lead_lag(_frame(spark, tables_dir))


def stress_peak_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.stress_peak_lag(stress_lead_lag(spark, tables_dir))


def stress_index_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.stress_index_long(_frame(spark, tables_dir))


def indicator_panel_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.indicator_panel_long(indicator_panel(spark, tables_dir))


def macro_contributions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.macro_contributions(_frame(spark, tables_dir))


def recession_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.recession_flags(_frame(spark, tables_dir))


def recession_stress_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.recession_stress_summary(_frame(spark, tables_dir))


def indicator_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.indicator_correlations(indicator_panel(spark, tables_dir))


def flat_series_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.flat_series_report(panel_moments(spark, tables_dir))


def index_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.index_row_counts(_frame(spark, tables_dir))


def stress_rank_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.stress_rank_by_month(overall_stress_index(spark, tables_dir))


def stress_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.stress_quantiles_approx(overall_stress_index(spark, tables_dir))


def parent_geo_stress(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.parent_geo_stress(overall_stress_index(spark, tables_dir), _t(spark, tables_dir).geo_units)


# --------------------------------------------------------------------------- the index in real time


def indicator_vintage_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The indicator panel as it stood at the end of each month in which rows landed."""
    return R.indicator_vintage_panel(_t(spark, tables_dir))


def realtime_stress_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vintage's newest value of the overall index, beside today's value for the same month."""
    return R.landed_realtime_index(_t(spark, tables_dir))


def early_warning_skill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well the index tells months ahead of a recession from others, in real time and with hindsight."""
    return R.early_warning_skill(realtime_stress_index(spark, tables_dir).checkpoint())


def stress_index_diff_report(
    spark: SparkSession, tables_dir: str, before: str = "2023-07-01 00:00:00", after: str = "2026-07-01 00:00:00"
) -> DataFrame:
    """Which indicator months changed between two moments, to explain a refresh of the stored index."""
    return R.stress_index_diff_report(_t(spark, tables_dir), before, after)


def stress_change_attribution(
    spark: SparkSession, tables_dir: str, before: str = "2025-07-01 00:00:00", after: str = "2026-07-01 00:00:00"
) -> DataFrame:
    """Each month's change of the index between two moments, split into revised data and rescaling per indicator."""
    return R.stress_change_attribution(_t(spark, tables_dir), before, after)


# --------------------------------------------------------------------------- regional downturns and the newest months


def regional_downturns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The downturns of every geography, dated by its own unemployment rate."""
    return O.regional_downturns(unemployment_rate_sa(spark, tables_dir))


def stress_around_downturns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The average course of the index from 24 months before to 24 months after the start of a regional downturn."""
    geo_units = _t(spark, tables_dir).geo_units
    return O.stress_around_downturns(regional_downturns(spark, tables_dir), geo_units, overall_stress_index(spark, tables_dir))


def stress_index_nowcast(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The index for the months that some feeds have not reached yet. It is also written as a table of its own, under
    ``out_dir`` (default: under the session's checkpoint folder), apart from the final index."""
    geo_units = _t(spark, tables_dir).geo_units
    series = [C.matched_series(geo_units, s) for s in indicator_series(spark, tables_dir).values()]
    nowcast = O.stress_index_nowcast(_frame(spark, tables_dir), series).checkpoint()
    nowcast.write.mode("overwrite").parquet(out_dir or _state_for(spark, "stress_index_nowcast", tables_dir))
    return nowcast


def data_weighted_stress_index(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The index with weights learned from each geography's data. The weights are written as a table under ``out_dir``
    (default: under the session's checkpoint folder)."""
    from stressline.plans import weights as W

    overall = overall_stress_index(spark, tables_dir).checkpoint()
    weights = W.data_weights(overall).checkpoint()
    weights.write.mode("overwrite").parquet(out_dir or _state_for(spark, "data_weights", tables_dir))
    return W.data_weighted_stress_index(overall, weights)


# --------------------------------------------------------------------------- stand-in regional index


def _standin_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    from stressline.plans import standin as S

    t = _t(spark, tables_dir)
    panel = S.standin_panel(t.lineitem, t.orders, t.customer, t.supplier, t.nation, t.region)
    return S.standin_stress_frame(panel)


def standin_region_stress_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    from stressline.plans import standin as S

    return S.standin_region_stress_index(_standin_frame(spark, tables_dir))


def standin_region_lead_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    from stressline.plans import standin as S

    return S.standin_region_lead_lag(_standin_frame(spark, tables_dir))


# --------------------------------------------------------------------------- releases and revisions


def _upsert(table: str):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        from stressline.streaming.jobs import stream_upsert

        return stream_upsert(spark, tables_dir, table)

    job.__name__ = f"{table}_upsert"
    job.__doc__ = f"""Merges what has landed in {table} since the last run into its stored table of current versions,
    and returns that table. The state lies under the session's checkpoint folder."""
    return job


price_index_upsert = _upsert("price_index_obs")
labour_force_upsert = _upsert("labour_force_obs")
gdp_industry_upsert = _upsert("gdp_industry_obs")
sdmx_upsert = _upsert("sdmx_obs")
market_daily_upsert = _upsert("market_daily_obs")


def cpi_revision_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    from stressline.plans import revisions

    return revisions.cpi_revision_history(_t(spark, tables_dir).price_index_obs)


def cpi_inflation_as_of(spark: SparkSession, tables_dir: str, as_of: str = "2015-01-01 00:00:00") -> DataFrame:
    return I.cpi_inflation_yoy(_t(spark, tables_dir).price_index_obs, as_of=as_of)


def release_composition(spark: SparkSession, tables_dir: str) -> DataFrame:
    from stressline.plans import revisions

    t = _t(spark, tables_dir)
    return revisions.release_composition({n: getattr(t, n) for n in revisions.STATISTICAL_TABLES})


# --------------------------------------------------------------------------- diagnostics


def _observation_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    from stressline.sources.tables import OBSERVATION_TABLES

    t = _t(spark, tables_dir)
    return {n: getattr(t, n) for n in OBSERVATION_TABLES}


def dimension_label_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    from stressline.plans import diagnostics as D

    return D.dimension_label_profile(_observation_tables(spark, tables_dir))


def dimension_cardinality_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    from stressline.plans import diagnostics as D

    return D.dimension_cardinality_approx(_observation_tables(spark, tables_dir))


def unmatched_geo_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    from stressline.plans import diagnostics as D

    return D.unmatched_geo_labels(_observation_tables(spark, tables_dir), _t(spark, tables_dir).geo_units)


def observation_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    from stressline.plans import diagnostics as D

    return D.observation_quarantine(_observation_tables(spark, tables_dir))


def duplicate_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    from stressline.plans import diagnostics as D

    t = _t(spark, tables_dir)
    return D.duplicate_periods(t.price_index_obs, t.labour_force_obs, t.gdp_industry_obs, t.sdmx_obs)


def missing_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    from stressline.plans import diagnostics as D

    return D.missing_indicators(_t(spark, tables_dir).geo_units, indicator_series(spark, tables_dir))


def indicator_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    from stressline.plans import diagnostics as D

    return D.indicator_coverage(indicator_series(spark, tables_dir))


def confidence_filter_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    from stressline.plans import diagnostics as D

    return D.confidence_filter_funnel(_t(spark, tables_dir).sdmx_obs)


# --------------------------------------------------------------------------- landed payloads


def payload_kinds(spark: SparkSession, tables_dir: str) -> DataFrame:
    from stressline.sources import payloads as P

    return P.payload_kinds(_t(spark, tables_dir).landed_payloads)


def envelope_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    from stressline.sources import payloads as P

    return P.envelope_links(_t(spark, tables_dir).landed_payloads)


def chosen_attempts(spark: SparkSession, tables_dir: str) -> DataFrame:
    from stressline.sources import payloads as P

    return P.chosen_attempts(_t(spark, tables_dir).landed_payloads)


def zip_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    from stressline.sources import payloads as P

    return P.zip_members(_t(spark, tables_dir).landed_payloads)


def zip_csv_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    from stressline.sources import payloads as P

    return P.zip_csv_cells(_t(spark, tables_dir).landed_payloads)


def sectioned_csv_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    from stressline.sources import payloads as P

    return P.sectioned_csv_cells(_t(spark, tables_dir).landed_payloads)


def positional_csv_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    from stressline.sources import payloads as P

    return P.positional_csv_rows(_t(spark, tables_dir).landed_payloads)


def csv_column_conform(spark: SparkSession, tables_dir: str) -> DataFrame:
    from stressline.sources import payloads as P

    return P.csv_column_conform(_t(spark, tables_dir).landed_payloads)


def ingest_landed_payloads(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parses each dataset's chosen download, writes the per-feed tables and the failure report
    under ``out_dir`` (default: under the session's checkpoint folder) and returns the report."""
    from stressline.sources import payloads as P

    report, parsed = P.ingest_landed_payloads(_t(spark, tables_dir).landed_payloads)
    report = report.checkpoint()
    P.write_parsed_tables(parsed, report, out_dir or _state_for(spark, "ingest_landed_payloads", tables_dir))
    return report


def parsed_feed_to_observations(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parsed downloads as long observations. Their rows are also written in the landed tables' own layouts, under
    ``out_dir`` (default: under the session's checkpoint folder); the landed tables stay as they are."""
    from stressline.plans.runs import write_observations

    tables = _feed_observations(spark, tables_dir)
    write_observations(tables, out_dir or _state_for(spark, "feed_observations", tables_dir))
    return feeds.long_observations(tables, "dataset", "row_no")


def _feed_observations(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    from stressline.sources import payloads as P

    _, parsed = P.ingest_landed_payloads(_t(spark, tables_dir).landed_payloads)
    return feeds.feed_observations(parsed)


def feed_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per download and series, how many periods agree with the landed tables, differ or are missing on a side."""
    downloads = feeds.long_observations(_feed_observations(spark, tables_dir), "dataset")
    return feeds.feed_reconciliation(downloads, feeds.long_observations(_observation_tables(spark, tables_dir)))


def land_new_observations(spark: SparkSession, tables_dir: str, added_dir: str | None = None) -> DataFrame:
    """The observations that downloads add to the landed history. Their rows are stored under ``added_dir`` (default:
    under the session's checkpoint folder); sessions that name it in ``stressline.added.dir`` read them in every job."""
    from stressline.plans import landing
    from stressline.sources import payloads as P

    _, parsed = P.ingest_landed_payloads(_t(spark, tables_dir).landed_payloads)
    downloads = feeds.feed_observations(parsed.checkpoint(), with_lacking=True)
    landed = _observation_tables(spark, tables_dir)
    return landing.land_new_observations(spark, downloads, landed, added_dir or _state_for(spark, "added_observations", tables_dir))


# --------------------------------------------------------------------------- runs and streams


def _state_for(spark: SparkSession, name: str, tables_dir: str) -> str:
    import hashlib
    import os

    from stressline.streaming.store import state_root

    return os.path.join(state_root(spark, name), hashlib.sha1(os.path.abspath(tables_dir).encode()).hexdigest()[:12])


def stress_index_run(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The monthly run; outputs go to ``out_dir`` (default: under the session's checkpoint folder)."""
    from stressline.plans import runs

    return runs.stress_index_run(spark, tables_dir, out_dir or _state_for(spark, "stress_index_run", tables_dir))


def index_from_downloads(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """From raw downloads to the index; outputs go to ``out_dir`` (default: under the session's checkpoint folder)."""
    from stressline.plans import runs

    t = _t(spark, tables_dir)
    return runs.index_from_downloads(t.geo_units, t.landed_payloads, out_dir or _state_for(spark, "index_from_downloads", tables_dir))


def stress_index_refresh(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    from stressline.plans import runs

    return runs.stress_index_refresh(spark, tables_dir, state_dir or _state_for(spark, "stress_index_refresh", tables_dir))


def stream_price_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    from stressline.streaming import jobs as S

    return S.stream_price_upsert(spark, tables_dir)


def stream_market_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    from stressline.streaming import jobs as S

    return S.stream_market_monthly(spark, tables_dir)


def stream_payload_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    from stressline.streaming import jobs as S

    return S.stream_payload_ingest(spark, tables_dir)


def latest_stress_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest index month per geography with its change since the previous index month."""
    return C.latest_stress_snapshot(_frame(spark, tables_dir))
