"""Seasonal adjustment of series that are published unadjusted only."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stressline.functions.scalars import MONTH_PATTERN
from stressline.operators.timeseries import collapse_duplicates, without_season
from stressline.plans.indicators import statistical_current

# The columns that name a labour force series, besides its kind of adjustment.
LABOUR_SERIES = ("geo", "labour_force_characteristics", "gender", "age_group", "statistics", "uom")


def labour_force_seasonal_adjustment(labour_obs: DataFrame) -> DataFrame:
    """Every unadjusted labour force series with its seasonal factors and adjusted values.

    Places that publish no adjusted figures can so be compared with those that do. Series without a trend in each of
    the twelve calendar months give no rows.
    """
    unadjusted = (labour_obs["data_type"] == "Unadjusted") & labour_obs["ref_date"].rlike(MONTH_PATTERN)
    current = statistical_current(labour_obs, unadjusted).where("number is not null").withColumnRenamed("number", "_number")
    current = current.drop("value").withColumnRenamed("_number", "value")
    return without_season(collapse_duplicates(current, LABOUR_SERIES, "value"), LABOUR_SERIES, "value")
