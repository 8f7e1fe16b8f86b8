"""Per-entity time-series operators: shifts, percent changes, monthly downsampling,
month densification, alignment joins and wide-to-long reshaping.

All windows are partitioned by the entity keys, so an entity's monthly history (a few
hundred rows) is the largest unit any task sees; no window ever runs on one partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stressline.functions import month_floor


def _window(keys: Sequence[str], order: str = "date"):
    w = Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))
    return w.orderBy(order)


def pct_change(
    df: DataFrame, keys: Sequence[str], value: str, periods: int, out: str, order: str = "date"
) -> DataFrame:
    """``100 * (x / x_shifted - 1)`` with the shift counted in rows, not months.

    Rows without a predecessor, or whose predecessor is 0, give no row.
    """
    prev = F.lag(value, periods).over(_window(keys, order))
    ratio = F.try_divide(F.col(value), prev)
    return df.withColumn(out, F.lit(100.0) * (ratio - F.lit(1.0))).where(F.col(out).isNotNull())


def collapse_duplicates(df: DataFrame, keys: Sequence[str], value: str, date: str = "date") -> DataFrame:
    """One row per ``(keys, date)``, keeping the highest value."""
    return df.groupBy(*keys, date).agg(F.max(value).alias(value))


def monthly_last(
    df: DataFrame, keys: Sequence[str], day: str, values: Sequence[str], keep_day: str | None = None
) -> DataFrame:
    """Per entity and calendar month, the values on the month's latest day where all are present.

    Incomplete rows are dropped first, so several values always come from the same day.
    """
    complete = df.dropna(subset=list(values))
    picked = complete.groupBy(*keys, month_floor(day).alias("date")).agg(
        F.max_by(F.struct(F.col(day).alias("_day"), *[F.col(v) for v in values]), F.struct(F.col(day), *[F.col(v) for v in values])).alias("_last")
    )
    cols = [*keys, "date"]
    if keep_day:
        cols.append(F.col("_last._day").alias(keep_day))
    return picked.select(*cols, *[F.col(f"_last.{v}").alias(v) for v in values])


def monthly_mean(df: DataFrame, keys: Sequence[str], day: str, value: str, count_as: str | None = None) -> DataFrame:
    """Per entity and calendar month, the mean of the present values (and their count).

    A month's few values are summed in ascending order, so the mean has the same last bits however rows are spread.
    """
    months = df.where(F.col(value).isNotNull()).groupBy(*keys, month_floor(day).alias("date")).agg(F.array_sort(F.collect_list(value)).alias("_v"))
    mean = F.aggregate("_v", F.lit(0.0), lambda total, v: total + v) / F.size("_v")
    counted = [F.size("_v").cast("bigint").alias(count_as)] if count_as else []
    return months.select(*keys, "date", mean.alias(value), *counted)


def without_season(df: DataFrame, keys: Sequence[str], value: str, date: str = "date") -> DataFrame:
    """Adds ``seasonal_factor`` and ``adjusted_value`` by classical additive decomposition of monthly series.

    ``df`` has one row per series and month. The trend is the mean of the twelve months centred on a month; it needs
    all 13 months around it. A calendar month's factor is its mean distance from the trend, less the mean of all twelve,
    so a series' factors add up to 0. Series that lack any calendar month's factor give no rows.
    """
    month = F.year(date) * 12 + F.month(date)
    rows = _window(keys, "_month")
    year = rows.rangeBetween(-6, 6)
    ends = (F.first(value).over(year) + F.last(value).over(year)) / 2
    trend = F.when(F.count(value).over(year) == 13, (F.sum(value).over(rows.rangeBetween(-5, 5)) + ends) / 12)
    apart = df.withColumn("_month", month).withColumn("_apart", F.col(value) - trend)
    whole = rows.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    raw = F.array(*[F.avg(F.when(F.month(date) == m, F.col("_apart"))).over(whole) for m in range(1, 13)])
    mean = F.aggregate("_raw", F.lit(0.0), lambda total, f: total + f) / 12
    factors = apart.withColumn("_raw", raw).withColumn("seasonal_factor", F.get("_raw", F.month(date) - 1) - mean)
    return factors.where(F.col("seasonal_factor").isNotNull()).select(
        *df.columns, "seasonal_factor", (F.col(value) - F.col("seasonal_factor")).alias("adjusted_value")
    )


def densify_months(df: DataFrame, keys: Sequence[str], fill: dict | None = None, date: str = "date") -> DataFrame:
    """Adds a row for every absent month between each entity's first and last month.

    Added rows carry NULL values, or the constants in ``fill``.
    """
    span = df.groupBy(*keys).agg(F.min(date).alias("_lo"), F.max(date).alias("_hi"))
    grid = span.select(*keys, F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 MONTH"))).alias(date))
    out = grid.join(df, [*keys, date], "left")
    if fill:
        out = out.fillna(fill)
    return out


def align_series(frames: Sequence[DataFrame], keys: Sequence[str], date: str = "date") -> DataFrame:
    """N-way inner equi-join on ``(keys, date)``; a NULL value still counts as present."""
    out = frames[0]
    for other in frames[1:]:
        out = out.join(other, [*keys, date], "inner")
    return out


def to_long(df: DataFrame, ids: Sequence[str], columns: Sequence[str], name: str = "series", value: str = "value") -> DataFrame:
    """Wide columns to ``(series, value)`` rows; NULL values are kept as rows."""
    return df.unpivot(list(ids), list(columns), name, value)


def series_order(column: str, names: Sequence[str]) -> Column:
    """Position of ``column`` in ``names`` (1-based), for ordering long exports."""
    return F.array_position(F.array(*[F.lit(n) for n in names]), F.col(column))


def tag_intervals(df: DataFrame, intervals: Sequence[tuple[str, str]], date: str = "date") -> DataFrame:
    """Flags rows whose date lies in one of the inclusive ``(start, end)`` spans.

    The spans are a short fixed list, so the test is a ``CASE`` expression evaluated inside the
    scan stage: no join, no shuffle, one output row per input row.
    """
    start = None
    for lo, hi in intervals:
        cond = F.col(date).between(F.lit(lo).cast("date"), F.lit(hi).cast("date"))
        start = (F.when(cond, F.lit(lo).cast("date")) if start is None else start.when(cond, F.lit(lo).cast("date")))
    return df.withColumn("span_start", start).withColumn("in_recession", F.col("span_start").isNotNull())
