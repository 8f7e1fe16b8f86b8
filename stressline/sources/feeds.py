"""Parsed downloads in the layout of the landed observation tables, and how the two compare.

Files of one feed differ in their headers from download to download; a landed table has fixed columns. Each column
is filled from the first of its names that the file's header has.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stressline.functions import parse_number
from stressline.sources.payloads import LOGICAL_COLUMNS, POSITIONAL_FEEDS, feed_of

# Landed table of each feed; every other feed holds daily market series.
TABLE_OF_FEED = {
    "18100004": "price_index_obs",
    "14100287": "labour_force_obs",
    "36100434": "gdp_industry_obs",
    "MEI_CLI": "sdmx_obs",
}
MARKET_TABLE = "market_daily_obs"
# Columns of the landed tables; all are text but the last one, the time of publication.
TABLE_COLUMNS = {
    "price_index_obs": (
        "ref_date", "geo", "dguid", "products_and_product_groups", "uom", "uom_id", "scalar_factor", "scalar_id",
        "vector", "coordinate", "value", "status", "symbol", "terminated", "decimals", "released_at",
    ),
    "labour_force_obs": (
        "ref_date", "geo", "dguid", "labour_force_characteristics", "gender", "age_group", "statistics", "data_type",
        "uom", "scalar_factor", "vector", "value", "status", "symbol", "terminated", "decimals", "released_at",
    ),
    "gdp_industry_obs": (
        "ref_date", "geo", "dguid", "seasonal_adjustment", "prices", "naics", "estimates", "uom", "scalar_factor",
        "vector", "value", "status", "symbol", "terminated", "decimals", "released_at",
    ),
    "sdmx_obs": (
        "structure_id", "ref_area", "freq", "measure", "unit_measure", "activity", "adjustment", "transformation",
        "time_horiz", "methodology", "time_period", "obs_value", "obs_status", "unit_mult", "decimals", "released_at",
    ),
    "market_daily_obs": ("market", "obs_date", "series_id", "value", "loaded_at"),
}
# The columns that name a series within an entity.
SERIES_COLUMNS = {
    "price_index_obs": ("products_and_product_groups", "uom"),
    "labour_force_obs": ("labour_force_characteristics", "gender", "age_group", "statistics", "data_type", "uom"),
    "gdp_industry_obs": ("seasonal_adjustment", "prices", "naics", "uom"),
    "sdmx_obs": ("freq", "measure", "unit_measure", "activity", "adjustment", "transformation", "time_horiz", "methodology"),
    "market_daily_obs": ("series_id",),
}
# Entity, period and value columns.
ROLES = {
    "price_index_obs": ("geo", "ref_date", "value"),
    "labour_force_obs": ("geo", "ref_date", "value"),
    "gdp_industry_obs": ("geo", "ref_date", "value"),
    "sdmx_obs": ("ref_area", "time_period", "obs_value"),
    "market_daily_obs": ("market", "obs_date", "value"),
}
# Landed columns whose header names are listed as the feed's logical columns.
DRIFTING_COLUMNS = {
    ("labour_force_obs", "gender"): ("14100287", "sex"),
    ("gdp_industry_obs", "naics"): ("36100434", "naics"),
    ("sdmx_obs", "time_period"): ("MEI_CLI", "time"),
    ("sdmx_obs", "obs_value"): ("MEI_CLI", "value"),
}


def header_names(table: str, column: str) -> tuple[str, ...]:
    """The header names that may serve a landed column, in order of preference."""
    if (table, column) in DRIFTING_COLUMNS:
        feed, logical = DRIFTING_COLUMNS[table, column]
        return LOGICAL_COLUMNS[feed][logical][0]
    return column.upper(), column.replace("_", " ").capitalize()


def field(names: tuple[str, ...]) -> Column:
    """A record's field under the first of ``names`` in its header; NULL if empty, or if none is there."""
    places = F.filter(F.transform(F.array(*map(F.lit, names)), lambda n: F.array_position("header", n)), lambda p: p > 0)
    return F.nullif(F.get("fields", F.get(places, 0).cast("int") - 1), F.lit(""))


def series_name(table: str) -> Column:
    """The columns that name a series within an entity as one text; NULL counts as empty."""
    return F.concat_ws("|", *[F.coalesce(F.col(c), F.lit("")) for c in SERIES_COLUMNS[table]])


def lacking_columns(table: str) -> Column:
    """The columns of a landed table for which a statistical file's header has no name."""
    absent = [F.when(~F.arrays_overlap("header", F.array(*map(F.lit, header_names(table, c)))), F.lit(c)) for c in TABLE_COLUMNS[table][:-1]]
    return F.array_compact(F.array(*absent))


def feed_observations(parsed: DataFrame, with_lacking: bool = False) -> dict[str, DataFrame]:
    """Parsed records as rows of the five landed tables, each led by ``dataset`` and ``row_no``.

    ``parsed`` holds the records of ``ingest_landed_payloads`` (dataset, fetched_at, row_no, header, fields). Absent
    columns are NULL. Market files give one row per record and series. GDP rows also tell in ``has_estimates``
    whether their file has that column at all. ``with_lacking`` adds ``lacking``, the landed columns that a row's file
    does not have. No text is trimmed or recased.
    """
    table_of = F.coalesce(F.try_element_at(F.create_map(*[F.lit(x) for pair in TABLE_OF_FEED.items() for x in pair]), feed_of()), F.lit(MARKET_TABLE))
    rows = parsed.withColumn("_table", table_of)
    found = {}
    for table in TABLE_OF_FEED.values():
        *columns, published = TABLE_COLUMNS[table]
        extra = [F.array_contains("header", header_names(table, "estimates")[1]).alias("has_estimates")] if table == "gdp_industry_obs" else []
        if with_lacking:
            extra.append(lacking_columns(table).alias("lacking"))
        found[table] = rows.where(F.col("_table") == table).select(
            "dataset", "row_no", *[field(header_names(table, c)).alias(c) for c in columns], F.col("fetched_at").alias(published), *extra
        )
    positional = feed_of().isin(*POSITIONAL_FEEDS)
    # A file read by position has one series, named like its feed. A name that a header repeats counts once.
    names = F.when(positional, F.array(F.lit(None), feed_of())).otherwise(F.col("header"))
    series = F.transform(names, lambda n, i: F.struct(n.alias("name"), i.alias("at"), F.array_position(names, n).alias("first")))
    wanted = F.filter(series, lambda s: s["name"].isNotNull() & (s["name"] != "date") & (s["first"] == s["at"] + 1))
    day = F.when(positional, F.nullif(F.get("fields", F.lit(0)), F.lit(""))).otherwise(field(("date",)))
    found[MARKET_TABLE] = (
        rows.where(F.col("_table") == MARKET_TABLE)
        .select("dataset", "row_no", "fetched_at", "fields", day.alias("obs_date"), F.explode(wanted).alias("s"))
        .select(
            "dataset", "row_no", F.expr("substr(dataset, instr(dataset, '/') + 1)").alias("market"), "obs_date", F.col("s.name").alias("series_id"),
            F.nullif(F.get("fields", F.col("s.at")), F.lit("")).alias("value"), F.col("fetched_at").alias("loaded_at"),
            *([F.array().cast("array<string>").alias("lacking")] if with_lacking else []),
        )
    )
    return found


def long_observations(tables: Mapping[str, DataFrame], *ids: str) -> DataFrame:
    """Rows of the landed layouts as (ids, table_name, entity, series, period_text, value_text, published)."""
    parts = []
    for table, rows in tables.items():
        entity, period, value = ROLES[table]
        parts.append(rows.select(
            *ids, F.lit(table).alias("table_name"), F.col(entity).alias("entity"), series_name(table).alias("series"),
            F.col(period).alias("period_text"), F.col(value).alias("value_text"), F.col(TABLE_COLUMNS[table][-1]).alias("published"),
        ))
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.unionByName(part)
    return whole


def feed_reconciliation(downloads: DataFrame, landed: DataFrame) -> DataFrame:
    """How each download's series compare with the landed observations, as numbers of periods.

    Both sides are long observations; ``downloads`` also has ``dataset``. A side's number for a period is the largest
    one among its rows, of landed rows only among those published last. ``landed_only`` counts periods between the
    download's first and last one. Rows without a period are ignored, but their series still has a row.
    """
    period = F.trim("period_text")
    series = ["table_name", "entity", "series"]
    numbered = lambda rows: rows.withColumns({"period": period, "number": parse_number("value_text")})
    keys = downloads.select("dataset", *series).distinct()
    ours = numbered(downloads).where("period <> ''").groupBy("dataset", *series, "period").agg(F.max("number").alias("number"))
    # NULL is the least number in a struct, so a missing value never hides one.
    newest = F.max(F.struct("published", "number"))["number"]
    wanted = numbered(landed).where("period <> ''").join(keys.select(*series).distinct(), series, "left_semi")
    theirs = wanted.groupBy(*series, "period").agg(newest.alias("number")).join(keys, series)
    sides = ours.withColumn("ours", F.lit(True)).unionByName(theirs.withColumn("ours", F.lit(False)))
    side = lambda flag: F.max(F.when(F.col("ours") == F.lit(flag), F.struct(F.lit(True).alias("there"), "number")))
    periods = sides.groupBy("dataset", *series, "period").agg(side(True).alias("a"), side(False).alias("b"))
    span = Window.partitionBy("dataset", *series)
    own = F.when(F.col("a").isNotNull(), F.col("period"))
    judged = periods.withColumns({"first": F.min(own).over(span), "last": F.max(own).over(span)})
    both = F.col("a").isNotNull() & F.col("b").isNotNull()
    same = F.col("a.number").eqNullSafe(F.col("b.number"))
    count = lambda condition: F.count(F.when(condition, 1))
    counts = judged.groupBy("dataset", *series).agg(
        count(both & same).alias("equal_periods"), count(both & ~same).alias("changed_periods"), count(F.col("b").isNull()).alias("download_only"),
        count(F.col("a").isNull() & F.col("period").between(F.col("first"), F.col("last"))).alias("landed_only"),
    )
    names = ["equal_periods", "changed_periods", "download_only", "landed_only"]
    nothing = keys.select("dataset", *series, *[F.lit(0).cast("bigint").alias(n) for n in names])
    return counts.unionByName(nothing).groupBy("dataset", "table_name", "series").agg(*[F.sum(n).alias(n) for n in names])
