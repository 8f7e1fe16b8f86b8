"""Where the index meets each geography's own economy: regional downturns, the index around their start, and the
index of the newest months, which some feeds have not reached yet."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stressline.plans import composite as C

# A downturn is a rise of the smoothed unemployment rate by so many percentage points over its low of the last year.
DOWNTURN_RISE = 0.5
SMOOTHED_ROWS = 3
LOW_ROWS = 12
# Months before and after the start of a downturn.
OFFSETS = range(-24, 25)


def regional_downturns(rates: DataFrame, threshold: float = DOWNTURN_RISE) -> DataFrame:
    """Each geography's downturns, dated by its own unemployment rate (geo, date, unemployment_rate_sa_pct).

    The rate is averaged over three rows and compared with the lowest such mean of the twelve rows before. A
    downturn is an unbroken run of rows whose rise reaches ``threshold``. ``start_known`` is false for a run that
    begins with the first row that has a rise, as it may have begun earlier.
    """
    rows = Window.partitionBy("geo").orderBy("date")
    first = SMOOTHED_ROWS + LOW_ROWS  # the first row with a full year of means before it
    smoothed = rates.withColumn("_row", F.row_number().over(rows)).withColumn(
        "_mean", F.when(F.col("_row") >= SMOOTHED_ROWS, F.avg("unemployment_rate_sa_pct").over(rows.rowsBetween(1 - SMOOTHED_ROWS, 0)))
    )
    low = F.min("_mean").over(rows.rowsBetween(-LOW_ROWS, -1))
    judged = smoothed.withColumn("_rise", F.when(F.col("_row") >= first, F.round(F.col("_mean") - low, 6)))
    inside = F.coalesce(F.col("_rise") >= threshold, F.lit(False))
    # The rows outside downturns so far are the same number all through one run.
    runs = judged.withColumn("_run", F.count(F.when(~inside, 1)).over(rows)).where(inside)
    return runs.groupBy("geo", "_run").agg(
        F.min("date").alias("start_date"), F.max("date").alias("end_date"), F.count(F.lit(1)).alias("months"),
        F.max("_rise").alias("peak_rise"), F.min_by("date", F.struct(-F.col("_rise"), "date")).alias("peak_date"),
        (F.min("_row") > first).alias("start_known"),
    ).drop("_run")


def stress_around_downturns(downturns: DataFrame, geo_units: DataFrame, index: DataFrame) -> DataFrame:
    """The average course of the overall index around the start of downturns: one row for each of ``OFFSETS``.

    Downturns whose start is known count, each with the same weight, in the months for which their geography has
    an index. ``mean_index`` and ``positive_share`` are NULL at offsets without any.
    """
    places = geo_units.select("geo_id", F.col("geo_name").alias("geo"))
    months = downturns.where("start_known").join(places, "geo").select(
        "geo_id", "start_date", F.explode(F.lit(list(OFFSETS))).alias("month_offset")
    ).withColumn("date", F.add_months("start_date", F.col("month_offset")))
    values = months.join(index.select("geo_id", "date", "overall_stress_index"), ["geo_id", "date"])
    course = values.groupBy("month_offset").agg(
        F.count(F.lit(1)).alias("events"), F.avg("overall_stress_index").alias("mean_index"),
        F.avg((F.col("overall_stress_index") > 0).cast("double")).alias("positive_share"),
    )
    offsets = index.sparkSession.range(OFFSETS.start, OFFSETS.stop).select(F.col("id").cast("int").alias("month_offset"))
    return offsets.join(course, "month_offset", "left").fillna(0, ["events"])


def stress_index_nowcast(frame: DataFrame, series: Iterable[DataFrame]) -> DataFrame:
    """The three indices for the months after each geography's last overall index.

    ``frame`` is the stress frame of the panel; ``series`` are the indicator series by ``geo_id``. An indicator that
    is not published yet keeps its last known value, and ``carried`` counts these. Values are scaled with the mean and
    deviation of the panel, which the new months do not change. The last month is the newest one with any value.
    """
    scale = frame.groupBy("geo_id").agg(
        F.max(F.when(F.col("overall_stress_index").isNotNull(), F.col("date"))).alias("_last"),
        *[f(s).alias(f"_{name}_{s}") for s in C.STRESS_COLUMNS for name, f in (("mean", F.avg), ("sd", F.stddev_pop))],
    ).where(F.col("_last").isNotNull())
    known = None
    for one in series:
        columns = [F.col(c) if c in one.columns else F.lit(None).cast("double").alias(c) for c in C.PANEL_COLUMNS]
        rows = one.select("geo_id", "date", *columns).where(F.coalesce(*C.PANEL_COLUMNS).isNotNull())
        known = rows if known is None else known.unionByName(rows)
    values = known.groupBy("geo_id", "date").agg(*[F.max(c).alias(c) for c in C.PANEL_COLUMNS])
    # Months in which nothing was published have no row; each row covers those until the next one.
    by_date = Window.partitionBy("geo_id").orderBy("date")
    missing = sum((F.col(c).isNull().cast("int") for c in C.PANEL_COLUMNS), F.lit(0))
    held = values.select(
        "geo_id", "date", F.lead("date").over(by_date).alias("_next"), missing.alias("_missing"),
        *[F.last(c, ignorenulls=True).over(by_date).alias(c) for c in C.PANEL_COLUMNS],
    ).join(scale, "geo_id").where(F.coalesce("_next", F.add_months("date", 1)) > F.add_months("_last", 1))
    until = F.coalesce(F.add_months("_next", -1), F.col("date"))
    months = held.withColumn("_month", F.explode(F.sequence("date", until, F.expr("interval 1 month")))).where("_month > _last")
    scored = C.oriented(months).withColumns({f"z_{s}": (F.col(s) - F.col(f"_mean_{s}")) / F.col(f"_sd_{s}") for s in C.STRESS_COLUMNS})
    carried = F.when(F.col("_month") == F.col("date"), F.col("_missing")).otherwise(len(C.PANEL_COLUMNS)).cast("int")
    return C.with_indices(scored).select("geo_id", F.col("_month").alias("date"), *C.INDEX_SERIES, carried.alias("carried"))
