"""The seven monthly indicators, built from landed observation tables.

Each builder takes the landed table as a DataFrame and returns ``(entity, date, value)``
rows for every entity at once. Filters on identifying columns run before the current-version
shuffle (they are constant within a version group, so filtering early never changes which
version wins) and reach the Parquet scan as pushed filters where they are plain predicates.

``versions`` chooses the rows that count: the current ones, or those of many past moments at once, which then carry the
span of moments they hold for (see ``stressline.plans.histories``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stressline.functions import contains_ci, is_monthly_period, month_floor, parse_day, parse_month
from stressline.functions.scalars import MONTH_PATTERN, spread
from stressline.operators.selection import (
    carries_labels,
    filter_equals,
    filter_since,
    find_column_by_content,
    first_nonempty_tier,
    labels_wide,
    latest_variant,
    missing_series,
    pick_labels,
)
from stressline.operators.timeseries import (
    collapse_duplicates,
    densify_months,
    monthly_last,
    monthly_mean,
    pct_change,
)
from stressline.operators.versions import current_values, current_versions, identifying_columns
from stressline.operators.vintages import SPAN

# Columns a statistical-table release may revise; every other column identifies the observation.
STATISTICAL_REVISABLE = ("value", "status", "symbol", "released_at")
SDMX_REVISABLE = ("obs_value", "obs_status", "released_at")

# Confidence series codes of the coded extract (besides the reference area).
CONFIDENCE_CODES = {
    "freq": "M",
    "measure": "LOCOSP",
    "unit_measure": "IX",
    "activity": "_Z",
    "adjustment": "NOR",
    "transformation": "IX",
    "time_horiz": "_Z",
    "methodology": "H",
}

# Market series identifiers.
POLICY_MONTH_END = "STATIC_ATABLE_V39079"
POLICY_DAILY = "V39079"
YIELD_10Y = "BD.CDN.10YR.DQ.YLD"
YIELD_2Y = "BD.CDN.2YR.DQ.YLD"
VOLATILITY = "VIXCLS"
# Every series the market indicators read.
INDICATOR_MARKET_SERIES = (POLICY_MONTH_END, POLICY_DAILY, YIELD_10Y, YIELD_2Y, VOLATILITY)

# Headline unemployment label rules: (column, preferred labels in order, fallback pattern).
UNEMPLOYMENT_LABEL_RULES = (
    ("gender", ("Both sexes",), r"\bBoth sexes\b|Total"),
    ("age_group", ("15 years and over",), "15 years"),
    ("statistics", ("Estimate", "Value"), r"\bEstimate\b|Value"),
    ("data_type", ("Unemployment rate",), "Unemployment rate"),
    ("uom", (), "Percent|%"),
)
# The estimates that the growth series is made of.
BASIC_PRICES = "Gross domestic product at basic prices"
SEASONAL_CANDIDATES = ("seasonal_adjustment", "statistics", "data_type")


def _with_span(df: DataFrame, *columns: str | Column) -> DataFrame:
    """The columns, and the span of moments if the rows have one."""
    return df.select(*columns, *[c for c in SPAN if c in df.columns])


def statistical_current(df: DataFrame, prefilter=None, versions=current_versions) -> DataFrame:
    """Current versions of a statistical table, with ``number`` and ``date`` (NULL if malformed)."""
    if prefilter is not None:
        df = df.where(prefilter)
    cur = versions(df, identifying_columns(df, STATISTICAL_REVISABLE), "released_at", "value", "status")
    return cur.withColumn("date", parse_month("ref_date"))


# --------------------------------------------------------------------------- inflation


def cpi_eligible(price_obs: DataFrame, versions=current_values("geo", "ref_date", "uom")) -> DataFrame:
    pre = (
        (F.col("products_and_product_groups") == "All-items")
        & F.col("uom").contains("=100")
        & F.col("terminated").isNull()
        & F.col("ref_date").rlike(MONTH_PATTERN)
    )
    return statistical_current(price_obs, pre, versions).where(F.col("number").isNotNull())


def cpi_base_choice(price_obs: DataFrame) -> DataFrame:
    """Per geo, the active all-items index base with the most recent data (ties: smallest text)."""
    elig = cpi_eligible(price_obs)
    return latest_variant(elig, ["geo"], "uom").select(
        "geo", "uom", "latest_date", F.col("variants").alias("bases")
    )


def cpi_feed_rows(price_obs: DataFrame) -> DataFrame:
    """Rows of each geo's chosen base, before a repeated month is collapsed."""
    elig = cpi_eligible(price_obs)
    base = latest_variant(elig, ["geo"], "uom").select("geo", "uom")
    return elig.join(base, ["geo", "uom"], "left_semi").select("geo", "date", "number")


def cpi_inflation_yoy(price_obs: DataFrame, as_of=None) -> DataFrame:
    """Year-on-year inflation of the active all-items index on the base with the latest data.

    ``as_of`` (a timestamp) restricts the input to releases known at that moment.
    """
    if as_of is not None:
        price_obs = price_obs.where(F.col("released_at") <= F.lit(as_of).cast("timestamp"))
    monthly = collapse_duplicates(cpi_feed_rows(price_obs), ["geo"], "number")
    return pct_change(monthly, ["geo"], "number", 12, "cpi_inflation_yoy_pct").select(
        "geo", "date", "cpi_inflation_yoy_pct"
    )


def price_yoy_all_series(price_obs: DataFrame) -> DataFrame:
    """Year-on-year change of every price series ``(geo, product, uom)``, terminated ones included."""
    cur = statistical_current(price_obs, F.col("ref_date").rlike(MONTH_PATTERN)).where(F.col("number").isNotNull())
    keys = ["geo", "products_and_product_groups", "uom"]
    series = cur.select(*keys, "date", "number").repartition(*keys)  # moved once, for the months and for their changes
    return pct_change(collapse_duplicates(series, keys, "number"), keys, "number", 12, "yoy_pct").select(*keys, "date", "yoy_pct")


# --------------------------------------------------------------------------- unemployment


def seasonal_column_probe(labour_obs: DataFrame) -> str:
    """Which labour-force column carries seasonal adjustment, found by its content."""
    return find_column_by_content(labour_obs, SEASONAL_CANDIDATES, "Seasonally adjusted")


def unemployment_columns(labour_obs: DataFrame) -> list[str]:
    """The columns that tell the headline series from others."""
    labels = [c for c, _, _ in UNEMPLOYMENT_LABEL_RULES]
    return list(dict.fromkeys(["ref_date", *labels, *[c for c in SEASONAL_CANDIDATES if c in labour_obs.columns]]))


def unemployment_current(labour_obs: DataFrame, versions=None) -> DataFrame:
    versions = versions or current_values("geo", *unemployment_columns(labour_obs))
    return statistical_current(labour_obs, contains_ci("labour_force_characteristics", "Unemployment rate"), versions)


def unemployment_labels(labour_obs: DataFrame) -> DataFrame:
    """Per geo, the labels identifying the headline seasonally adjusted unemployment series."""
    seasonal = seasonal_column_probe(labour_obs)
    return _headline_labels(unemployment_current(labour_obs).withColumn("seasonal", F.col(seasonal)))


def _headline_labels(current: DataFrame) -> DataFrame:
    return pick_labels(current.where(contains_ci("seasonal", "Seasonally adjusted")), ["geo"], UNEMPLOYMENT_LABEL_RULES)


def _unemployment_tiers(labour_obs: DataFrame) -> DataFrame:
    cur = unemployment_current(labour_obs).withColumn("seasonal", F.col(seasonal_column_probe(labour_obs)))
    cols = [c for c, _, _ in UNEMPLOYMENT_LABEL_RULES]
    rows = cur.join(labels_wide(_headline_labels(cur), ["geo"], cols), "geo", "left")
    ok = carries_labels(cols) & F.col("date").isNotNull() & F.col("number").isNotNull()
    return rows.select(
        "geo",
        "date",
        "number",
        (ok & contains_ci("seasonal", "Seasonally adjusted")).alias("t1"),
        (ok & contains_ci("age_group", "15 years")).alias("t2"),
    ).where(F.col("t1") | F.col("t2"))


def unemployment_feed_rows(labour_obs: DataFrame) -> DataFrame:
    """Rows of each geo's used tier, before a repeated month is collapsed."""
    tiers = _unemployment_tiers(labour_obs)
    return first_nonempty_tier(tiers, ["geo"], [F.col("t1"), F.col("t2")]).select("geo", "date", "number", "tier")


def unemployment_rate_sa(labour_obs: DataFrame) -> DataFrame:
    """Headline seasonally adjusted unemployment rate with label discovery and a fallback tier."""
    tiers = _unemployment_tiers(labour_obs)
    monthly = tiers.groupBy("geo", "date").agg(
        F.max(F.when(F.col("t1"), F.col("number"))).alias("n1"),
        F.max(F.when(F.col("t2"), F.col("number"))).alias("n2"),
    )
    has_t1 = F.max(F.col("n1").isNotNull()).over(Window.partitionBy("geo"))
    return (
        monthly.withColumn("_has1", has_t1)
        .select(
            "geo",
            "date",
            F.when(F.col("_has1"), F.col("n1")).otherwise(F.col("n2")).alias("unemployment_rate_sa_pct"),
            F.when(F.col("_has1"), 1).otherwise(2).cast("int").alias("tier"),
        )
        .where(F.col("unemployment_rate_sa_pct").isNotNull())
    )


def unusable_unemployment_geos(labour_obs: DataFrame, rates: DataFrame) -> DataFrame:
    """Geos of the labour table for which no tier gave a row."""
    return missing_series(labour_obs.select("geo").distinct(), rates.select("geo").distinct(), ["geo"])


# --------------------------------------------------------------------------- growth


def gdp_feed_rows(gdp_obs: DataFrame, versions=current_values("geo", "ref_date")) -> DataFrame:
    """Eligible all-industries, seasonally adjusted, chained-dollar rows before collapsing.

    Vintages without an ``estimates`` column hold basic-price estimates only, so nothing is filtered there.
    """
    pre = (
        contains_ci("naics", "All industries")
        & contains_ci("seasonal_adjustment", "Seasonally adjusted")
        & contains_ci("prices", "Chained")
        & F.col("ref_date").rlike(MONTH_PATTERN)
    )
    if "estimates" in gdp_obs.columns:
        pre = pre & contains_ci("estimates", BASIC_PRICES)
    return _with_span(statistical_current(gdp_obs, pre, versions).where(F.col("number").isNotNull()), "geo", "date", "number")


def gdp_growth_mom(gdp_obs: DataFrame) -> DataFrame:
    """Month-on-month real GDP growth (previous row, not necessarily the previous month)."""
    monthly = collapse_duplicates(gdp_feed_rows(gdp_obs), ["geo"], "number")
    return pct_change(monthly, ["geo"], "number", 1, "real_gdp_growth_mom_pct").select(
        "geo", "date", "real_gdp_growth_mom_pct"
    )


# --------------------------------------------------------------------------- confidence


def sdmx_current(sdmx_obs: DataFrame, prefilter=None, versions=current_versions) -> DataFrame:
    """Current versions of the coded extract; periods are compared trimmed."""
    df = sdmx_obs.withColumn("time_period", F.trim("time_period"))
    if prefilter is not None:
        df = df.where(prefilter)
    group = [c for c in df.columns if c not in SDMX_REVISABLE]
    return versions(df, group, "released_at", "obs_value", "obs_status")


def confidence_feed_rows(sdmx_obs: DataFrame, versions=current_values("ref_area", "time_period")) -> DataFrame:
    """Filtered monthly confidence rows with a number, before collapsing repeated months."""
    pre = filter_equals(CONFIDENCE_CODES) & is_monthly_period("time_period")
    cur = sdmx_current(sdmx_obs, pre, versions)
    return _with_span(cur.where(F.col("number").isNotNull()), "ref_area", parse_month("time_period").alias("date"), "number")


def consumer_confidence_monthly(sdmx_obs: DataFrame, start: str | None = None) -> DataFrame:
    """Monthly consumer confidence per reference area after the nine code filters, from ``start`` on."""
    rows = confidence_feed_rows(sdmx_obs)
    rows = filter_since(rows, start) if start else rows
    return collapse_duplicates(rows, ["ref_area"], "number").withColumnRenamed(
        "number", "consumer_confidence_index"
    )


# --------------------------------------------------------------------------- market feeds


def market_current(market_obs: DataFrame, series=None, start: str | None = None, versions=current_versions) -> DataFrame:
    """Current rows per ``(market, series_id, obs_date)`` with ``day`` and ``number``, from ``start`` on.

    Rows whose ``obs_date`` is not a valid ``YYYY-MM-DD`` day are ignored.
    """
    df = market_obs
    if series is not None:
        df = df.where(F.col("series_id").isin(list(series)))
    df = df.withColumn("day", parse_day("obs_date")).where(F.col("day").isNotNull())
    df = filter_since(df, start, "day") if start else df
    return versions(df, ["market", "series_id", "obs_date"], "loaded_at", "value")


def market_months(market_obs: DataFrame, start: str | None = None, versions=current_values("market", "series_id", "day")) -> DataFrame:
    """One row per market and month with what each market indicator takes from the month's days.

    The five daily series are read once. Policy rates and the volatility's last close are those of the latest day with
    a number, the yield slope that of the latest day with both yields, and the volatility's mean is summed in
    order of days, so it has the same last bits however the rows are spread over tasks.
    """
    cur = market_current(market_obs, INDICATOR_MARKET_SERIES, start, versions)
    number_of = lambda series: F.max(F.when(F.col("series_id") == series, F.col("number")))
    days = cur.groupBy("market", "day").agg(
        F.max(F.col("series_id") == POLICY_MONTH_END).alias("month_end_series"),
        number_of(POLICY_MONTH_END).alias("policy_month_end"),
        number_of(POLICY_DAILY).alias("policy_daily"),
        number_of(YIELD_10Y).alias("y10"),
        number_of(YIELD_2Y).alias("y2"),
        number_of(VOLATILITY).alias("close"),
    ).withColumn("slope", spread("y10", "y2"))
    last = lambda value: F.max_by(value, F.when(F.col(value).isNotNull(), F.col("day")))
    closes = F.array_sort(F.collect_list(F.when(F.col("close").isNotNull(), F.struct("day", "close"))))
    months = days.groupBy("market", month_floor("day").alias("date")).agg(
        F.max("month_end_series").alias("month_end_series"),
        last("policy_month_end").alias("policy_month_end"),
        last("policy_daily").alias("policy_daily"),
        last("slope").alias("yield_curve_slope_10y_2y_pct"),
        last("close").alias("last_close"),
        closes.alias("_closes"),
    )
    total = F.aggregate("_closes", F.lit(0.0), lambda so_far, c: so_far + c["close"])
    return months.withColumn("mean_close", F.try_divide(total, F.size("_closes"))).drop("_closes")


def _policy_source() -> Column:
    """Whether a market has the month-end policy series; markets without it use the daily one."""
    return F.max("month_end_series").over(Window.partitionBy("market"))


def policy_rate_monthly(market_obs: DataFrame, start: str | None = None) -> DataFrame:
    """Each market's month-end policy rate, preferring the month-end series over the daily one."""
    months = market_months(market_obs, start).withColumn("_month_end", _policy_source())
    return months.select(
        "market",
        "date",
        F.when(F.col("_month_end"), F.col("policy_month_end")).otherwise(F.col("policy_daily")).alias("policy_rate_pct"),
        F.when(F.col("_month_end"), F.lit(POLICY_MONTH_END)).otherwise(F.lit(POLICY_DAILY)).alias("source_series"),
    ).where(F.col("policy_rate_pct").isNotNull())


def yield_slope_monthly(market_obs: DataFrame, start: str | None = None) -> DataFrame:
    """10-year minus 2-year benchmark yield on each month's latest day that has both."""
    slope = "yield_curve_slope_10y_2y_pct"
    return market_months(market_obs, start).select("market", "date", slope).where(F.col(slope).isNotNull())


VOLATILITY_METHODS = {"avg": "mean_close", "eom": "last_close"}


def volatility_monthly(market_obs: DataFrame, how: str = "avg") -> DataFrame:
    """Monthly volatility index per market: the mean of daily closes (``avg``) or the last close
    (``eom``). Empty months inside a market's span stay as rows with NULL."""
    if how not in VOLATILITY_METHODS:
        raise ValueError(f"unknown method {how!r}; expected one of {tuple(VOLATILITY_METHODS)}")
    monthly = market_months(market_obs).select("market", "date", F.col(VOLATILITY_METHODS[how]).alias("vix_monthly"))
    return densify_months(monthly.where(F.col("vix_monthly").isNotNull()), ["market"]).select("market", "date", "vix_monthly")


def market_indicators(months: DataFrame) -> DataFrame:
    """Policy rate, yield slope and mean volatility of each market on the months that have all three.

    A month without closes has a volatility of NULL if it lies between the market's first and last one with any.
    """
    market = Window.partitionBy("market")
    with_close = F.when(F.col("mean_close").isNotNull(), F.col("date"))
    rows = months.withColumns({"_month_end": _policy_source(), "_from": F.min(with_close).over(market), "_to": F.max(with_close).over(market)})
    return rows.select(
        "market", "date",
        F.when(F.col("_month_end"), F.col("policy_month_end")).otherwise(F.col("policy_daily")).alias("policy_rate_pct"),
        "yield_curve_slope_10y_2y_pct", F.col("mean_close").alias("vix_monthly"), "_from", "_to",
    ).where("policy_rate_pct is not null and yield_curve_slope_10y_2y_pct is not null and date between _from and _to").drop("_from", "_to")


def panel_series(tables) -> list[DataFrame]:
    """The series that the indicator panel aligns, from the five observation tables; each table is read for its
    values once."""
    return [
        cpi_inflation_yoy(tables.price_index_obs),
        unemployment_rate_sa(tables.labour_force_obs),
        gdp_growth_mom(tables.gdp_industry_obs),
        consumer_confidence_monthly(tables.sdmx_obs),
        market_indicators(market_months(tables.market_daily_obs)),
    ]


def daily_to_monthly_last(market_obs: DataFrame) -> DataFrame:
    """Month-end value of every daily series: the month's latest day with a number."""
    cur = market_current(market_obs).where(F.col("number").isNotNull())
    monthly = monthly_last(cur, ["market", "series_id"], "day", ["number"], keep_day="last_obs_date")
    return monthly.select("market", "series_id", "date", "last_obs_date", F.col("number").alias("value"))


def daily_to_monthly_mean(market_obs: DataFrame) -> DataFrame:
    """Monthly mean of every daily series, with a NULL row (0 days) for empty months in its span."""
    cur = market_current(market_obs).where(F.col("number").isNotNull())
    monthly = monthly_mean(cur, ["market", "series_id"], "day", "number", count_as="days")
    return densify_months(monthly, ["market", "series_id"], fill={"days": 0}).select(
        "market", "series_id", "date", F.col("number").alias("value"), "days"
    )
