"""Reading the landed tables.

Each table is a Parquet dataset named ``<name>.parquet`` under one folder. Reads are lazy, so
Catalyst prunes columns and pushes filters into the scan of whatever a job touches.

Downloads can add observations to the history without a change to the landed tables: they are stored in a folder of
their own. Sessions that name that folder in ``stressline.added.dir`` read landed and added rows together, in every job.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

OBSERVATION_TABLES = ("price_index_obs", "labour_force_obs", "gdp_industry_obs", "sdmx_obs", "market_daily_obs")
ADDED_DIR = "stressline.added.dir"


def added_path(spark: SparkSession, name: str) -> str | None:
    """The folder of the rows added to an observation table, if this session reads them."""
    folder = spark.conf.get(ADDED_DIR, None)
    return os.path.join(folder, f"{name}.parquet") if folder and name in OBSERVATION_TABLES else None


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The landed table ``name`` under ``tables_dir``, with the rows added to it if the session names their folder."""
    landed = spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))
    added = added_path(spark, name)
    return landed.unionByName(spark.read.schema(landed.schema).parquet(added)) if added else landed


class LandedTables:
    """Lazy accessor for the landed tables of one folder: ``LandedTables(spark, d).price_index_obs``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.tables_dir, name)
