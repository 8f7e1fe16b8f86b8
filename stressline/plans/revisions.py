"""Release history of the landed tables: current versions, revisions, repeats and
point-in-time views.

Landed tables only grow. These plans answer "what is the current value", "how did a value
change between releases", "what could have been known at a past moment" and "what did each
release add", all as aggregations that combine partially before shuffling, so massive
repeats of one row or one hot key never gather in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stressline.functions import month_floor, parse_number
from stressline.operators.versions import current_versions, row_digest
from stressline.plans.indicators import SDMX_REVISABLE, STATISTICAL_REVISABLE

# Identifying columns of each landed observation table (everything its releases never revise).
UPSERT_KEYS = {
    "price_index_obs": (
        "ref_date", "geo", "dguid", "products_and_product_groups", "uom", "uom_id", "scalar_factor",
        "scalar_id", "vector", "coordinate", "terminated", "decimals",
    ),
    "labour_force_obs": (
        "ref_date", "geo", "dguid", "labour_force_characteristics", "gender", "age_group", "statistics",
        "data_type", "uom", "scalar_factor", "vector", "terminated", "decimals",
    ),
    "gdp_industry_obs": (
        "ref_date", "geo", "dguid", "seasonal_adjustment", "prices", "naics", "estimates", "uom",
        "scalar_factor", "vector", "terminated", "decimals",
    ),
    "sdmx_obs": (
        "structure_id", "ref_area", "freq", "measure", "unit_measure", "activity", "adjustment",
        "transformation", "time_horiz", "methodology", "time_period", "unit_mult", "decimals",
    ),
    "market_daily_obs": ("market", "series_id", "obs_date"),
}
# Revisable columns and publication time of each table: (value, status, published).
VERSION_COLUMNS = {
    "price_index_obs": ("value", "status", "released_at"),
    "labour_force_obs": ("value", "status", "released_at"),
    "gdp_industry_obs": ("value", "status", "released_at"),
    "sdmx_obs": ("obs_value", "obs_status", "released_at"),
    "market_daily_obs": ("value", None, "loaded_at"),
}
STATISTICAL_TABLES = ("price_index_obs", "labour_force_obs", "gdp_industry_obs", "sdmx_obs")


def upsert_columns(table: str, df: DataFrame) -> list[str]:
    """Output column order of a table's current-version table."""
    keys = list(UPSERT_KEYS[table])
    value, status, published = VERSION_COLUMNS[table]
    rest = [c for c in df.columns if c not in set(keys)]
    return keys + rest


def current_table(table: str, df: DataFrame, mergeable: bool = False) -> DataFrame:
    """Current version of every observation of ``table``, with ``number`` and ``versions``.

    Market rows also get ``corrected`` (the observation held two distinct value texts), or with ``mergeable``
    the range of those texts, from which merged tables can tell it.
    """
    market = table == "market_daily_obs"
    keys = list(UPSERT_KEYS[table])
    value, status, published = VERSION_COLUMNS[table]
    ordered = df.select(*upsert_columns(table, df))
    return current_versions(
        ordered, keys, published, value, status, with_versions=True, with_corrected=market and not mergeable,
        with_texts=market and mergeable,
    )


def cpi_revision_history(price_obs: DataFrame) -> DataFrame:
    """Per ``(vector, ref_date)``: releases, first and latest release and how the number moved."""
    per_release = price_obs.groupBy("vector", "ref_date", "released_at").agg(
        F.max(parse_number("value")).alias("number")
    )
    return (
        per_release.groupBy("vector", "ref_date")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.min("released_at").alias("first_released_at"),
            F.max("released_at").alias("last_released_at"),
            F.min_by("number", "released_at").alias("first_number"),
            F.max_by("number", "released_at").alias("last_number"),
        )
        .withColumn("revision", F.col("last_number") - F.col("first_number"))
    )


def release_composition(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and release month: rows that were first publications, revisions or repeats.

    What identifies an observation is only compared, so it moves as a digest.
    """
    parts = []
    for name in STATISTICAL_TABLES:
        df = tables[name]
        revisable = SDMX_REVISABLE if name == "sdmx_obs" else STATISTICAL_REVISABLE
        group = [c for c in df.columns if c not in set(revisable)]
        revised = [c for c in df.columns if c not in set(group)]
        distinct_rows = df.groupBy(row_digest(group).alias("_observation"), *revised).agg(F.count(F.lit(1)).alias("_copies"))
        earliest = F.min("released_at").over(Window.partitionBy("_observation"))
        flagged = distinct_rows.withColumn("_first", (F.col("released_at") == earliest).cast("long"))
        parts.append(
            flagged.groupBy(month_floor("released_at").alias("release_month")).agg(
                F.sum("_first").alias("first_rows"),
                F.sum(1 - F.col("_first")).alias("revision_rows"),
                F.sum(F.col("_copies") - 1).alias("repeat_rows"),
            ).withColumn("table_name", F.lit(name))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "release_month", "first_rows", "revision_rows", "repeat_rows")
