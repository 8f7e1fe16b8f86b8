"""The stress index as it could have been known at the time, and how well it warns.

All vintages come from one plan: see ``stressline.operators.vintages``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stressline.operators.vintages import Vintages
from stressline.plans import composite as C
from stressline.plans.histories import panel_histories
from stressline.sources.tables import OBSERVATION_TABLES

# Months that a geography's panel needs before its index counts.
MIN_MONTHS = 12
# How far ahead a warning may look, in months.
HORIZONS = range(25)
# Index values are compared rounded, so that the last bits of a sum decide nothing.
DECIMALS = 9


def monthly_vintages(tables) -> Vintages:
    """The ends of all months in which any observation row was released or loaded."""
    times = {name: "loaded_at" if name == "market_daily_obs" else "released_at" for name in OBSERVATION_TABLES}
    return Vintages.monthly(getattr(tables, name).select(time) for name, time in times.items())


def vintage_panels(tables, vintages: Vintages) -> DataFrame:
    return C.vintage_panels(C.panel_spans(tables.geo_units, panel_histories(tables, vintages)), vintages)


def indicator_vintage_panel(tables) -> DataFrame:
    """The indicator panel as it stood at the end of each month in which rows landed: (vintage_month, geo_id, date, ...).

    Every vintage makes all choices of base, labels, tier and series from the rows known then, so later rows never
    change it, and the last vintage is the panel of today. The result has a whole history for each vintage.
    """
    panels = vintage_panels(tables, monthly_vintages(tables))
    return panels.withColumnRenamed("vintage", "vintage_month")


def realtime_stress_index(vintage_panel: DataFrame, final: DataFrame, min_months: int = MIN_MONTHS) -> DataFrame:
    """(vintage_month, geo_id, date, realtime_index, final_index): each vintage's newest index value.

    ``vintage_panel`` holds the panels of all vintages; means and deviations come from the vintage's own rows. Panels
    of fewer than ``min_months`` months have no index. ``final`` is today's overall index, whose value for the same
    month is ``final_index``, or NULL.
    """
    keys = ["vintage_month", "geo_id"]
    # Only the newest month's scores are needed, so one aggregation gives its values and the moments of the history.
    complete = F.lit(True)
    for c in C.STRESS_COLUMNS:
        complete = complete & F.col(c).isNotNull()
    complete = F.when(complete, F.col("date"))
    newest = C.oriented(vintage_panel).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_months"), F.max(complete).alias("date"),
        *[f(c).alias(f"_{name}_{c}") for c in C.STRESS_COLUMNS for name, f in (("mean", F.avg), ("sd", F.stddev_pop))],
        *[F.max_by(c, complete).alias(c) for c in C.STRESS_COLUMNS],
    )
    scores = {f"z_{c}": F.when(F.col(f"_sd_{c}") != 0, F.try_divide(F.col(c) - F.col(f"_mean_{c}"), F.col(f"_sd_{c}"))) for c in C.STRESS_COLUMNS}
    known = C.with_indices(newest.where(F.col("_months") >= min_months).withColumns(scores)).where("overall_stress_index is not null")
    known = known.select(*keys, "date", F.col("overall_stress_index").alias("realtime_index"))
    today = final.select("geo_id", "date", F.col("overall_stress_index").alias("final_index"))
    return known.join(today, ["geo_id", "date"], "left").select(*keys, "date", "realtime_index", "final_index")


def landed_realtime_index(tables) -> DataFrame:
    """``realtime_stress_index`` of the landed tables.

    Today's index comes from the rows that hold at the last moment, so the tables are read once for past and present.
    """
    vintages = monthly_vintages(tables)
    spans = C.panel_spans(tables.geo_units, panel_histories(tables, vintages))
    # Other rows get no values instead of being filtered out, so that both uses share the aligned panel.
    last = len(vintages.moments) - 1
    holds = (F.col("since") <= last) & (F.col("until") > last)
    today = spans.select("geo_id", "date", *[F.when(holds, F.col(c)).alias(c) for c in C.PANEL_COLUMNS])
    panels = C.vintage_panels(spans, vintages).withColumnRenamed("vintage", "vintage_month")
    return realtime_stress_index(panels, C.overall_stress_index(C.stress_frame(today)))


def _auc(index: str) -> Column:
    """The share of (positive, negative) pairs in which the positive has the larger value, ties counting half.

    The positives' ranks add up to that number of pairs and what the positives score among themselves, so no pair is
    ever listed. Ranks are doubled to keep them whole where tied values share the mean of theirs.
    """
    pairs = (F.col(f"_sum_{index}") - F.col("positives") * (F.col("positives") + 1)) / 2
    return F.try_divide(pairs, F.col("positives") * F.col("negatives"))


def early_warning_skill(signals: DataFrame, spans=C.RECESSION_SPANS) -> DataFrame:
    """Per geography and horizon, how well the index tells months before a recession from other months.

    ``signals`` are the rows of ``realtime_stress_index``. A signal counts for horizon h if the month h months after
    its vintage is no later than the latest vintage, and is positive if that month lies in one of ``spans``.
    ``realtime_auc`` uses the index known at the time, ``final_auc`` today's; both are NULL without signals of both
    kinds. Each geography with signals has a row for every horizon.
    """
    last = signals.agg(F.max("vintage_month").alias("_last"))  # one row
    rows = signals.where(F.col("final_index").isNotNull()).crossJoin(F.broadcast(last)).select(
        "geo_id", "vintage_month", "_last", F.explode(F.lit(list(HORIZONS))).alias("horizon_months"),
        *[F.round(c, DECIMALS).alias(c) for c in ("realtime_index", "final_index")],
    )
    target = F.add_months("vintage_month", F.col("horizon_months"))
    inside = F.lit(False)
    for first, end in spans:
        inside = inside | target.between(F.lit(first).cast("date"), F.lit(end).cast("date"))
    # Signals without a target yet stay as rows that count nowhere, so that no horizon goes missing.
    judged = rows.withColumn("positive", F.when(target <= F.col("_last"), inside))
    keys = ["geo_id", "horizon_months"]
    for index in ("realtime_index", "final_index"):
        counted = Window.partitionBy(*keys, F.col("positive").isNull())
        tied = Window.partitionBy(*keys, F.col("positive").isNull(), index)
        rank = 2 * F.rank().over(counted.orderBy(index)) + F.count(F.lit(1)).over(tied) - 1
        judged = judged.withColumn(f"_rank_{index}", rank)
    counts = judged.groupBy(*keys).agg(
        F.count(F.when(F.col("positive"), 1)).alias("positives"), F.count(F.when(~F.col("positive"), 1)).alias("negatives"),
        *[F.sum(F.when(F.col("positive"), F.col(f"_rank_{i}"))).alias(f"_sum_{i}") for i in ("realtime_index", "final_index")],
    )
    return counts.select(*keys, "positives", "negatives", _auc("realtime_index").alias("realtime_auc"), _auc("final_index").alias("final_auc"))


def stress_index_diff_report(tables, before: str, after: str) -> DataFrame:
    """(geo_id, date, indicator, change, before_value, after_value): how the panel changed between two moments.

    Both panels come from one plan over the rows published up to and including each timestamp. ``change`` is
    'added' or 'removed' for months that only one panel has, else 'changed'. Equal moments give no rows.
    """
    panels = vintage_panels(tables, Vintages.at([before, after]))
    of = lambda moment: panels["vintage"] == F.lit(moment).cast("timestamp")
    values = lambda moment: F.max(F.when(of(moment), F.struct(*C.PANEL_COLUMNS)))
    both = panels.groupBy("geo_id", "date").agg(values(before).alias("_b"), values(after).alias("_a"))
    rows = both.select("geo_id", "date", F.inline(F.array(*[
        F.struct(
            F.lit(c).alias("indicator"),
            F.when(F.col("_b").isNull(), "added").when(F.col("_a").isNull(), "removed").when(
                F.coalesce(F.abs(F.col(f"_b.{c}") - F.col(f"_a.{c}")) > 1e-9, F.col(f"_b.{c}").isNull() != F.col(f"_a.{c}").isNull()), "changed"
            ).alias("change"),
            F.col(f"_b.{c}").alias("before_value"), F.col(f"_a.{c}").alias("after_value"),
        )
        for c in C.PANEL_COLUMNS
    ])))
    return rows.where(F.col("change").isNotNull())


def stress_change_attribution(tables, before: str, after: str) -> DataFrame:
    """(geo_id, date, stress_column, data_effect, rescaling_effect, index_change): why the index of a month changed.

    ``data_effect`` is what the month's own revised value changed, on the old scale; ``rescaling_effect`` is what
    the new mean and deviation of the history did to the new value. Over the seven indicators both add up to
    ``index_change``. Only months with an overall index at both moments count; equal moments give zeros.
    """
    panels = vintage_panels(tables, Vintages.at([before, after]))
    keys = ["vintage", "geo_id"]
    history = Window.partitionBy(*keys).orderBy("date").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    moments = {f"_mean_{s}": F.avg(s).over(history) for s in C.STRESS_COLUMNS} | {f"_sd_{s}": F.stddev_pop(s).over(history) for s in C.STRESS_COLUMNS}
    frame = C.stress_frame(panels, keys).withColumns(moments).where(F.col("overall_stress_index").isNotNull())
    kept = ["overall_stress_index", *C.STRESS_COLUMNS, *C.ZCOLS, *moments]
    of = lambda moment: F.max(F.when(F.col("vintage") == F.lit(moment).cast("timestamp"), F.struct(*kept)))
    both = frame.groupBy("geo_id", "date").agg(of(before).alias("_b"), of(after).alias("_a")).where("_b is not null and _a is not null")

    def effects(i: C.Indicator) -> Column:
        old, new, s = F.col("_b"), F.col("_a"), i.stress
        weight = C.BLOCK_WEIGHTS[f"{i.block}_stress_index"] / len(C.MACRO if i.block == "macro" else C.FINANCIAL)
        on_old_scale = (new[s] - old[f"_mean_{s}"]) / old[f"_sd_{s}"]
        return F.struct(
            F.lit(s).alias("stress_column"),
            (weight * (new[s] - old[s]) / old[f"_sd_{s}"]).alias("data_effect"),
            (weight * (new[f"z_{s}"] - on_old_scale)).alias("rescaling_effect"),
            (new["overall_stress_index"] - old["overall_stress_index"]).alias("index_change"),
        )

    return both.select("geo_id", "date", F.inline(F.array(*[effects(i) for i in C.INDICATORS])))
