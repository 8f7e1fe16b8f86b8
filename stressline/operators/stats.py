"""Statistics over entity histories: moments, z-scores, Pearson correlation, lead-lag
profiles and stacked component edges.

Moments are whole-history aggregates over a per-entity window (one frame spanning the
entity's rows in date order), so one exchange on the entity keys serves every column. Division uses ``try_divide`` so a flat series gives
NULL rather than an error or an infinity.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _entity_window(keys: Sequence[str]):
    return Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))


def zscore(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], prefix: str = "z_", order: str = "date"
) -> DataFrame:
    """``(x - mean) / population sd`` per entity over its whole history.

    NULL where ``x`` is NULL or the entity's column is flat (sd exactly 0). The moments are
    summed over the entity's rows in ``order``, so the result is the same to the last bit
    however the input is ordered or partitioned.
    """
    w = _entity_window(keys).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    out = df
    for c in columns:
        sd = F.stddev_pop(c).over(w)
        mean = F.avg(c).over(w)
        out = out.withColumn(prefix + c, F.when(sd != 0, F.try_divide(F.col(c) - mean, sd)))
    return out


def column_moments(df: DataFrame, keys: Sequence[str], columns: Sequence[str], name: str = "stress_column") -> DataFrame:
    """``(keys, column, n, mean, sd_pop)``: count, mean and population sd of each column's non-NULL values."""
    long = df.unpivot(list(keys), list(columns), name, "_x")
    return long.groupBy(*keys, name).agg(
        F.count("_x").alias("n"), F.avg("_x").alias("mean"), F.stddev_pop("_x").alias("sd_pop")
    )


def pearson(x: str | Column, y: str | Column) -> Column:
    """Pearson's coefficient over the complete ``(x, y)`` pairs of a group.

    NULL with fewer than two pairs or when either side has zero variance.
    """
    x = F.col(x) if isinstance(x, str) else x
    y = F.col(y) if isinstance(y, str) else y
    both = x.isNotNull() & y.isNotNull()
    xm, ym = F.when(both, x), F.when(both, y)
    sx, sy = F.stddev_pop(xm), F.stddev_pop(ym)
    return F.when((F.count(xm) >= 2) & (sx != 0) & (sy != 0), F.try_divide(F.covar_pop(xm, ym), sx * sy))


def lead_lag(
    df: DataFrame,
    keys: Sequence[str],
    x: str,
    y: str,
    max_lag: int = 24,
    order: str = "date",
    lag_name: str = "lag_months",
) -> DataFrame:
    """For each ``k`` in ``-max_lag..max_lag``, the correlation of ``x[i]`` with ``y[i+k]``.

    Positions are rows in ``order`` within each entity, not calendar months. Every entity gets
    exactly ``2 * max_lag + 1`` rows. All shifted copies of ``y`` come from one window, and the
    per-lag aggregation reuses that window's partitioning on the entity keys.
    """
    w = (Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))).orderBy(order)
    lags = list(range(-max_lag, max_lag + 1))
    shifted = df.select(
        *keys,
        F.col(x).alias("_x"),
        F.array(
            *[F.struct(F.lit(k).alias("k"), F.lead(y, k).over(w).alias("y")) for k in lags]
        ).alias("_ys"),
    )
    pairs = shifted.select(*keys, "_x", F.inline("_ys"))
    return pairs.groupBy(*keys, F.col("k").cast("int").alias(lag_name)).agg(pearson("_x", "y").alias("correlation"))


def stack_components(
    df: DataFrame,
    keys: Sequence[str],
    components: Sequence[tuple[str, str]],
    weight: float,
    order: str = "date",
) -> DataFrame:
    """Stacked-chart data for components ``(label, column)`` in the given order.

    One row per input row and component: the value, its lower and upper cumulative edge and
    ``weight * value / len(components)``. The edges are a running sum over the positions of
    the same row, computed with array functions inside the row, so no window is needed.
    """
    n = len(components)
    vals = F.array(*[F.col(c).cast("double") for _, c in components])
    rows = F.array(
        *[
            F.struct(
                F.lit(label).alias("component"),
                F.lit(i + 1).alias("position"),
                F.col(c).cast("double").alias("value"),
                F.aggregate(F.slice(vals, 1, i) if i else F.array().cast("array<double>"), F.lit(0.0), lambda acc, v: acc + v).alias("lower_edge"),
            )
            for i, (label, c) in enumerate(components)
        ]
    )
    out = df.select(*keys, order, F.inline(rows))
    return out.select(
        *keys,
        order,
        "component",
        "position",
        "value",
        "lower_edge",
        (F.col("lower_edge") + F.col("value")).alias("upper_edge"),
        (F.lit(weight) * F.col("value") / F.lit(float(n))).alias("weighted_contribution"),
    )
