"""A regional stress index from stand-in indicators derived from order and line-item tables.

The values carry no economic meaning; they exercise every stage of the index on tables of
any size: daily and monthly downsampling, row-based percent changes, alignment, z-scores,
sub-indices, the blend and the lead-lag profile, keyed by region name.

Line items reach a region through their supplier, orders through their customer. The
dimension chains are joined first into small key-to-region maps, and facts are aggregated
to (region, day) or (region, month) with partial aggregation before any further work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stressline.functions import month_floor
from stressline.operators.timeseries import align_series, monthly_last, monthly_mean, pct_change
from stressline.plans import composite as C

# Order priorities counted as confident orders.
CONFIDENT_PRIORITIES = ("1-URGENT", "2-HIGH")


def _region_map(entity: DataFrame, key: str, nation_key: str, nation: DataFrame, region: DataFrame) -> DataFrame:
    # nation and region are fixed-size code tables (25 and 5 rows), so broadcasting them is bounded.
    geo = F.broadcast(
        nation.select("n_nationkey", "n_regionkey").join(
            F.broadcast(region.select("r_regionkey", "r_name")), F.col("n_regionkey") == F.col("r_regionkey")
        )
    )
    return entity.select(key, nation_key).join(geo, F.col(nation_key) == F.col("n_nationkey")).select(key, "r_name")


def standin_panel(
    lineitem: DataFrame,
    orders: DataFrame,
    customer: DataFrame,
    supplier: DataFrame,
    nation: DataFrame,
    region: DataFrame,
) -> DataFrame:
    """Seven stand-in monthly indicators per region, aligned on the months all seven have."""
    supp = _region_map(supplier, "s_suppkey", "s_nationkey", nation, region)
    cust = _region_map(customer, "c_custkey", "c_nationkey", nation, region)
    lines = (
        lineitem.select("l_suppkey", "l_shipdate", "l_extendedprice", "l_returnflag", "l_discount", "l_tax", "l_quantity")
        .join(supp, F.col("l_suppkey") == F.col("s_suppkey"))
        .withColumn("day", F.col("l_shipdate").cast("date"))
        .where(F.col("day").isNotNull())
    )
    ords = (
        orders.select("o_custkey", "o_orderdate", "o_totalprice", "o_orderpriority")
        .join(cust, F.col("o_custkey") == F.col("c_custkey"))
        .withColumn("day", F.col("o_orderdate").cast("date"))
        .where(F.col("day").isNotNull())
    )
    keys = ["r_name"]

    line_month = lines.groupBy("r_name", month_floor("day").alias("date")).agg(
        F.avg("l_extendedprice").alias("avg_price"),
        (F.lit(100.0) * F.avg(F.when(F.col("l_returnflag").isNotNull(), (F.col("l_returnflag") == "R").cast("double")))).alias(
            "unemployment_rate_sa_pct"
        ),
    )
    cpi = pct_change(line_month.where(F.col("avg_price").isNotNull()).select("r_name", "date", "avg_price"), keys, "avg_price", 12, "cpi_inflation_yoy_pct")
    unemp = line_month.where(F.col("unemployment_rate_sa_pct").isNotNull()).select("r_name", "date", "unemployment_rate_sa_pct")

    order_month = ords.groupBy("r_name", month_floor("day").alias("date")).agg(
        F.sum("o_totalprice").alias("total_price"),
        (
            F.lit(100.0)
            * F.avg(F.when(F.col("o_orderpriority").isNotNull(), F.col("o_orderpriority").isin(*CONFIDENT_PRIORITIES).cast("double")))
        ).alias("consumer_confidence_index"),
    )
    gdp = pct_change(order_month.where(F.col("total_price").isNotNull()).select("r_name", "date", "total_price"), keys, "total_price", 1, "real_gdp_growth_mom_pct")
    cci = order_month.where(F.col("consumer_confidence_index").isNotNull()).select("r_name", "date", "consumer_confidence_index")

    daily = lines.groupBy("r_name", "day").agg(
        (F.lit(100.0) * F.max("l_discount")).alias("policy_rate_pct"),
        # Only rows that have both legs count for either.
        (F.lit(100.0) * F.avg(F.when(F.col("l_discount").isNotNull(), F.col("l_tax"))) - F.lit(100.0) * F.avg(F.when(F.col("l_tax").isNotNull(), F.col("l_discount")))).alias("yield_curve_slope_10y_2y_pct"),
        F.max("l_quantity").cast("double").alias("max_qty"),
    )
    policy = monthly_last(daily, keys, "day", ["policy_rate_pct"])
    slope = monthly_last(daily, keys, "day", ["yield_curve_slope_10y_2y_pct"])
    vix = monthly_mean(daily, keys, "day", "max_qty").withColumnRenamed("max_qty", "vix_monthly")

    frames = [
        cpi.select("r_name", "date", "cpi_inflation_yoy_pct"),
        unemp,
        gdp.select("r_name", "date", "real_gdp_growth_mom_pct"),
        cci,
        policy,
        slope,
        vix,
    ]
    return align_series(frames, keys).select("r_name", "date", *C.PANEL_COLUMNS)


def standin_stress_frame(panel: DataFrame) -> DataFrame:
    """Z-scores and indices of the stand-in panel, scored per region exactly as the real index."""
    return C.stress_frame(panel.withColumnRenamed("r_name", "geo_id")).withColumnRenamed("geo_id", "r_name")


def standin_region_stress_index(frame: DataFrame) -> DataFrame:
    return frame.where(F.col("overall_stress_index").isNotNull()).select(
        "r_name", "date", "macro_stress_index", "financial_stress_index", "overall_stress_index"
    )


def standin_region_lead_lag(frame: DataFrame, max_lag: int = 24) -> DataFrame:
    return C.stress_lead_lag(frame, max_lag, keys=("r_name",))
