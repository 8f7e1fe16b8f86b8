"""Diagnostics for the people who maintain series filters and chase short panels:
label profiles, cardinalities, unmatched place labels, quarantined rows, duplicate
periods, missing indicators, coverage gaps and the confidence filter funnel.

Each report is one aggregation per landed table (all profiled columns in a single pass),
unpivoted afterwards, so adding a column never adds a scan.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stressline.functions import is_monthly_period, parse_day, parse_number
from stressline.functions.scalars import DECIMAL_PATTERN
from stressline.operators.versions import row_digest
from stressline.plans import indicators as I

# Dimension columns profiled per table, and the column naming the place.
PROFILED_COLUMNS = {
    "price_index_obs": ("products_and_product_groups", "uom", "status", "terminated"),
    "labour_force_obs": ("labour_force_characteristics", "gender", "age_group", "statistics", "data_type", "uom"),
    "gdp_industry_obs": ("seasonal_adjustment", "prices", "naics", "estimates"),
    "sdmx_obs": ("freq", "measure", "unit_measure", "activity", "adjustment", "transformation", "time_horiz", "methodology"),
}
PLACE_COLUMN = {
    "price_index_obs": "geo",
    "labour_force_obs": "geo",
    "gdp_industry_obs": "geo",
    "sdmx_obs": "ref_area",
    "market_daily_obs": "market",
}
# Identifier columns whose cardinality is reported besides the profiled dimensions.
IDENTIFIER_COLUMNS = {
    "price_index_obs": ("geo", "vector"),
    "labour_force_obs": ("geo", "vector"),
    "gdp_industry_obs": ("geo", "vector"),
    "sdmx_obs": ("ref_area",),
    "market_daily_obs": ("market", "series_id"),
}
# Value texts that providers use to mark a missing observation, per table.
MISSING_MARKS = {
    "price_index_obs": ("", "..", "...", "x", "F"),
    "labour_force_obs": ("", "..", "...", "x", "F"),
    "gdp_industry_obs": ("", "..", "...", "x", "F"),
    "sdmx_obs": ("", "NaN"),
    "market_daily_obs": ("", ".", "Bank holiday"),
}
# Period and value columns, and publication time, per table.
PERIOD_VALUE = {
    "price_index_obs": ("ref_date", "value", "released_at"),
    "labour_force_obs": ("ref_date", "value", "released_at"),
    "gdp_industry_obs": ("ref_date", "value", "released_at"),
    "sdmx_obs": ("time_period", "obs_value", "released_at"),
    "market_daily_obs": ("obs_date", "value", "loaded_at"),
}
# Trims Unicode white space (including no-break spaces) from both ends.
UNICODE_TRIM = r"(?U)^\s+|\s+$"
SDMX_PERIOD = r"^[0-9]{4}(-(0[1-9]|1[0-2])|-Q[1-4])?\z"


def _union(parts):
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dimension_label_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Every label of every profiled column with its row count and number of places."""
    parts = []
    for name, cols in PROFILED_COLUMNS.items():
        df = tables[name]
        place = PLACE_COLUMN[name]
        long = df.select(
            F.col(place).alias("_place"),
            F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("label")) for c in cols])).alias("_e"),
        ).select("_place", "_e.column_name", "_e.label")
        per_place = long.groupBy("column_name", "label", "_place").agg(F.count(F.lit(1)).alias("_n"))
        parts.append(
            per_place.groupBy("column_name", "label")
            .agg(F.sum("_n").alias("rows"), F.count("_place").alias("places"))
            .withColumn("table_name", F.lit(name))
        )
    return _union(parts).select("table_name", "column_name", "label", "rows", "places")


def dimension_cardinality_approx(tables: Mapping[str, DataFrame], lg_config_k: int = 14) -> DataFrame:
    """Non-NULL count and distinct estimate of each dimension and identifier column.

    One pass per table computes fixed-size HyperLogLog sketches (``2**lg_config_k`` buckets, relative error
    about ``1.04 / 2**(lg_config_k / 2)``, 0.8% at the default), so memory does not grow with the data and
    partial sketches merge across tasks. A sketch stores its first few hundred values one by one, so small
    sets are counted exactly but for hash collisions.
    """
    parts = []
    for name in ("price_index_obs", "labour_force_obs", "gdp_industry_obs", "sdmx_obs", "market_daily_obs"):
        cols = list(PROFILED_COLUMNS.get(name, ())) + list(IDENTIFIER_COLUMNS[name])
        df = tables[name]
        wide = df.agg(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.count(c).alias("rows"),
                    F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_config_k)).alias("approx_distinct"),
                ).alias(f"_c{i}")
                for i, c in enumerate(cols)
            ]
        )
        sketch = wide.select(F.inline(F.array(*[F.col(f"_c{i}") for i in range(len(cols))]))).withColumn(
            "table_name", F.lit(name)
        )
        parts.append(sketch)
    return _union(parts).select("table_name", "column_name", "rows", F.col("approx_distinct").cast("long").alias("approx_distinct"))


def unmatched_geo_labels(tables: Mapping[str, DataFrame], geo_units: DataFrame) -> DataFrame:
    """Place labels and codes that match no geography exactly, with the nearest trimmed match."""
    parts = []
    for name, place in PLACE_COLUMN.items():
        ref = "geo_code" if place in ("ref_area", "market") else "geo_name"
        names = geo_units.select(F.col(ref).alias("label"))
        counts = tables[name].groupBy(F.col(place).alias("label")).agg(F.count(F.lit(1)).alias("rows"))
        unmatched = counts.join(names, "label", "left_anti")
        nearest = geo_units.select(F.col(ref).alias("nearest"))
        parts.append(
            unmatched.withColumn("_trimmed", F.regexp_replace("label", UNICODE_TRIM, ""))
            .join(nearest, F.col("_trimmed") == F.col("nearest"), "left")
            .select(F.lit(name).alias("table_name"), "label", "rows", "nearest")
        )
    return _union(parts)


# Repeats of one row that a task writes out at once.
CHUNK = 10_000


def observation_quarantine(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Landed rows that break a feed's format rules, one row per offending row and reason."""
    parts = []
    for name, (period, value, published) in PERIOD_VALUE.items():
        df = tables[name]
        place = PLACE_COLUMN[name]
        if name == "sdmx_obs":
            bad_period = ~F.coalesce(F.trim(F.col(period)).rlike(SDMX_PERIOD), F.lit(False))
        elif name == "market_daily_obs":
            bad_period = parse_day(period).isNull()
        else:
            bad_period = ~is_monthly_period(period)
        trimmed = F.trim(F.col(value))
        bad_value = ~(trimmed.rlike(DECIMAL_PATTERN) | trimmed.isin(*MISSING_MARKS[name]))
        padded = F.col(place) != F.regexp_replace(F.col(place), UNICODE_TRIM, "")
        reasons = F.filter(
            F.array(
                F.when(bad_period, F.lit("bad_period")),
                F.when(bad_value, F.lit("bad_value")),
                F.when(padded, F.lit("padded_label")),
            ),
            lambda r: r.isNotNull(),
        )
        base = F.struct(
            F.lit(name).alias("table_name"),
            F.col(place).alias("entity"),
            F.col(period).alias("period_text"),
            F.col(value).alias("value_text"),
            F.col(published).cast("timestamp").alias("published"),
        )
        rules = df.select(base.alias("_r"), F.explode(reasons).alias("reason")).select("_r.*", "reason")
        # Copies are counted before they move. A count is then expanded in chunks that are dealt over all tasks,
        # so even a row that fills a third of the table is written out by many.
        # Columns that the report doesn't show move as a digest.
        shown = [place, period, value, published]
        others = row_digest([c for c in df.columns if c not in shown]).alias("_others")
        copies = df.groupBy(*shown, others).agg(F.count(F.lit(1)).alias("_copies")).where("_copies > 1")
        chunks = copies.select(base.alias("_r"), F.col("_copies"), F.explode(F.expr(f"sequence(1L, _copies - 1, {CHUNK}L)")).alias("_from"))
        last = F.least(F.col("_from") + CHUNK, F.col("_copies")) - 1
        repeats = chunks.select("_r", "_from", last.alias("_to")).repartition("_r", "_from").select(
            "_r", F.explode(F.sequence("_from", "_to"))
        ).select("_r.*", F.lit("repeat").alias("reason"))
        parts += [rules, repeats]
    return _union(parts)


def duplicate_periods(price_obs: DataFrame, labour_obs: DataFrame, gdp_obs: DataFrame, sdmx_obs: DataFrame) -> DataFrame:
    """Months occurring more than once in the rows feeding each indicator, before collapsing."""
    feeds = {
        "cpi_inflation_yoy": I.cpi_feed_rows(price_obs).select(F.col("geo").alias("entity"), "date"),
        "unemployment_rate_sa": I.unemployment_feed_rows(labour_obs).select(F.col("geo").alias("entity"), "date"),
        "gdp_growth_mom": I.gdp_feed_rows(gdp_obs).select(F.col("geo").alias("entity"), "date"),
        "consumer_confidence_monthly": I.confidence_feed_rows(sdmx_obs).select(F.col("ref_area").alias("entity"), "date"),
    }
    parts = [
        f.groupBy("entity", "date").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).withColumn("indicator", F.lit(k))
        for k, f in feeds.items()
    ]
    return _union(parts).select("indicator", "entity", "date", "n")


# Entity column of each indicator query and the geo_units column it matches.
INDICATOR_ENTITIES = {
    "cpi_inflation_yoy": ("geo", "geo_name", "cpi_inflation_yoy_pct"),
    "unemployment_rate_sa": ("geo", "geo_name", "unemployment_rate_sa_pct"),
    "gdp_growth_mom": ("geo", "geo_name", "real_gdp_growth_mom_pct"),
    "consumer_confidence_monthly": ("ref_area", "geo_code", "consumer_confidence_index"),
    "policy_rate_monthly": ("market", "geo_code", "policy_rate_pct"),
    "yield_slope_monthly": ("market", "geo_code", "yield_curve_slope_10y_2y_pct"),
    "volatility_monthly_avg": ("market", "geo_code", "vix_monthly"),
}


class MissingIndicatorError(RuntimeError):
    """Strict mode: some geography has no rows for some indicator."""


def missing_indicators(geo_units: DataFrame, series: Mapping[str, DataFrame], strict: bool = False) -> DataFrame:
    """``(geo_id, indicator)`` for every geography an indicator produced no row for.

    With ``strict`` the call raises when any such row exists (checked with a one-row probe).
    """
    parts = []
    for name, (entity, ref, _) in INDICATOR_ENTITIES.items():
        present = series[name].select(F.col(entity).alias("_e")).distinct()
        parts.append(
            geo_units.select("geo_id", F.col(ref).alias("_e"))
            .join(present, "_e", "left_anti")
            .select("geo_id", F.lit(name).alias("indicator"))
        )
    out = _union(parts)
    if strict:
        first = out.limit(1).collect()
        if first:
            raise MissingIndicatorError(f"geography {first[0]['geo_id']} has no rows for {first[0]['indicator']}")
    return out


def indicator_coverage(series: Mapping[str, DataFrame]) -> DataFrame:
    """Span, row count and missing months of each indicator per entity."""
    parts = []
    for name, (entity, _, value) in INDICATOR_ENTITIES.items():
        parts.append(
            series[name]
            .where(F.col(value).isNotNull())
            .groupBy(F.col(entity).alias("entity"))
            .agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"), F.count(F.lit(1)).alias("rows"))
            .withColumn("indicator", F.lit(name))
        )
    out = _union(parts)
    span = F.months_between("last_date", "first_date").cast("long") + 1
    return out.select("indicator", "entity", "first_date", "last_date", "rows", (span - F.col("rows")).alias("missing_months"))


def confidence_filter_funnel(sdmx_obs: DataFrame) -> DataFrame:
    """Per reference area, rows surviving each confidence filter in turn (step 0 = all rows)."""
    steps = [("all", F.lit(True))]
    for c, v in I.CONFIDENCE_CODES.items():
        steps.append((c, F.col(c) == F.lit(v)))
    steps.append(("monthly_period", is_monthly_period(F.trim("time_period"))))
    steps.append(("number", parse_number("obs_value").isNotNull()))
    cum = F.lit(True)
    aggs = []
    for i, (label, cond) in enumerate(steps):
        cum = cum & F.coalesce(cond, F.lit(False))
        aggs.append(
            F.struct(F.lit(i).alias("step"), F.lit(label).alias("filter_name"), F.count(F.when(cum, 1)).alias("rows")).alias(f"_s{i}")
        )
    wide = sdmx_obs.groupBy("ref_area").agg(*aggs)
    return wide.select("ref_area", F.inline(F.array(*[F.col(f"_s{i}") for i in range(len(steps))])))
