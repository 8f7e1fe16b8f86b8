"""Landing the latest downloads: what they add to the observation history, as rows of the landed tables."""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stressline.functions import parse_number
from stressline.operators.versions import version_order_key
from stressline.plans.revisions import VERSION_COLUMNS
from stressline.sources.feeds import ROLES, SERIES_COLUMNS, TABLE_COLUMNS, series_name
from stressline.streaming.store import read_stored

CHANGE_COLUMNS = ("table_name", "entity", "series", "period", "change", "value_text", "number", "previous_number", "published")


def _latest(table: str, rows: DataFrame) -> DataFrame:
    """The row published last for each (series, period), ``series`` being (entity, series); rows without a period don't count."""
    entity, period, value = ROLES[table]
    published = TABLE_COLUMNS[table][-1]
    keyed = rows.select(
        # Structs are equal where their NULL fields are, so places without a name match too.
        F.struct(F.col(entity).alias("entity"), series_name(table).alias("series")).alias("series"), F.trim(period).alias("period"),
        F.struct(*rows.columns).alias("row"), parse_number(value).alias("number"), F.col(value).alias("value_text"), F.col(published).alias("published"),
    ).where("period <> ''")
    best = F.min_by(F.struct("row", "number", "value_text", "published"), version_order_key("published", "number", "value_text"))
    return keyed.groupBy("series", "period").agg(best.alias("best")).select("series", "period", "best.*")


def new_observations(table: str, downloads: DataFrame, landed: DataFrame) -> DataFrame:
    """What downloads add to a landed table: ``CHANGE_COLUMNS``, and in ``row`` the whole row to add.

    ``downloads`` has the table's columns and ``lacking``, the names of those that the file did not have. A period is
    ``new`` if the landed series lacks it, and ``revised`` if the download was published later with another number. A
    revised row keeps all that identifies its landed row, so it supersedes that one. A new row takes the columns that
    its file lacks from the latest landed row of its series.
    """
    _, period, value = ROLES[table]
    _, status, published = VERSION_COLUMNS[table]
    ours = _latest(table, downloads)
    relevant = landed.withColumn("_series", F.struct(F.col(ROLES[table][0]).alias("entity"), series_name(table).alias("series"))).join(
        ours.select(F.col("series").alias("_series")).distinct(), "_series", "left_semi"
    ).drop("_series")
    theirs = _latest(table, relevant).select("series", "period", F.col("row").alias("old"), F.col("number").alias("previous_number"), F.col("published").alias("_since"))
    latest = theirs.groupBy("series").agg(F.max_by("old", F.struct("period", "_since")).alias("like"))
    compared = ours.join(theirs, ["series", "period"], "left")
    revised = (F.col("published") > F.col("_since")) & ~F.col("number").eqNullSafe(F.col("previous_number"))
    change = F.when(F.col("_since").isNull(), "new").when(revised, "revised")
    changed = compared.withColumn("change", change).where("change is not null").join(latest, "series", "left")

    new = F.col("change") == "new"
    revisable = {value, status, "symbol", published}

    def column(name: str):
        own = F.col(f"row.{name}")
        if name in revisable:
            return own
        if name == period:
            return F.when(new, F.col("period")).otherwise(F.col(f"old.{name}"))
        filled = F.when(F.array_contains("row.lacking", name), F.col(f"like.{name}")).otherwise(own)
        return F.when(new, filled).otherwise(F.col(f"old.{name}"))

    row = F.struct(*[column(c).alias(c) for c in TABLE_COLUMNS[table]]).alias("row")
    return changed.withColumns({"table_name": F.lit(table), "entity": F.col("series.entity"), "_name": F.col("series.series")}).select(
        *[F.col("_name").alias("series") if c == "series" else F.col(c) for c in CHANGE_COLUMNS], row
    )


def land_new_observations(spark: SparkSession, downloads: Mapping[str, DataFrame], landed: Mapping[str, DataFrame], added_dir: str) -> DataFrame:
    """Adds what ``downloads`` bring to the history, and returns it as ``CHANGE_COLUMNS``.

    Rows are appended to ``<table>.parquet`` under ``added_dir``, in the layout of the landed tables, which stay as
    they are. Rows that an earlier run has added are not added again. ``stressline.sources.tables`` tells how jobs read
    both together.
    """
    whole = None
    for table, rows in downloads.items():
        found = new_observations(table, rows, landed[table]).checkpoint()
        path = os.path.join(added_dir, f"{table}.parquet")
        fresh, stored = found.select("row.*"), read_stored(spark, path)
        if stored is not None:
            fresh = fresh.subtract(stored).checkpoint()
        if stored is None or not fresh.isEmpty():
            fresh.write.mode("append").parquet(path)
        changes = found.select(*CHANGE_COLUMNS)
        whole = changes if whole is None else whole.unionByName(changes)
    return whole
