"""From seven indicators to the aligned panel, z-scores, sub-indices, the overall index and
its validation and export tables.

The index is data: ``INDICATORS`` lists each indicator's panel column, stress name, sign and
block, and ``BLOCK_WEIGHTS`` the blend. Every statistic is computed per ``geo_id`` with
windows partitioned by it, so a run over all geographies equals separate runs per geography.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stressline.functions import row_mean, weighted_blend
from stressline.operators.stats import column_moments, lead_lag, pearson, stack_components, zscore
from stressline.operators.timeseries import align_series, tag_intervals, to_long
from stressline.operators.vintages import SPAN, Vintages


@dataclass(frozen=True)
class Indicator:
    column: str  # raw panel column
    stress: str  # oriented column name
    sign: float  # +1 keeps the direction, -1 makes higher mean more stress
    block: str  # 'macro' or 'financial'
    label: str  # display name for stacked components


# The seven indicators in panel order: column, stress name, orientation sign, block, label.
INDICATORS = (
    Indicator("cpi_inflation_yoy_pct", "cpi_stress", 1.0, "macro", "Inflation"),
    Indicator("unemployment_rate_sa_pct", "unemp_stress", 1.0, "macro", "Unemployment"),
    Indicator("real_gdp_growth_mom_pct", "gdp_stress", -1.0, "macro", "GDP growth"),
    Indicator("consumer_confidence_index", "cci_stress", -1.0, "macro", "Confidence"),
    Indicator("policy_rate_pct", "policy_stress", 1.0, "financial", "Policy rate"),
    Indicator("yield_curve_slope_10y_2y_pct", "slope_stress", -1.0, "financial", "Yield slope"),
    Indicator("vix_monthly", "vix_stress", 1.0, "financial", "Volatility"),
)
PANEL_COLUMNS = tuple(i.column for i in INDICATORS)
STRESS_COLUMNS = tuple(i.stress for i in INDICATORS)
MACRO = tuple(i for i in INDICATORS if i.block == "macro")
FINANCIAL = tuple(i for i in INDICATORS if i.block == "financial")
# Blend of the two sub-indices into the overall index.
BLOCK_WEIGHTS = {"macro_stress_index": 0.6, "financial_stress_index": 0.4}
INDEX_SERIES = ("macro_stress_index", "financial_stress_index", "overall_stress_index")
# Recession spans, both ends inclusive.
RECESSION_SPANS = (
    ("2001-03-01", "2002-01-01"),
    ("2008-10-01", "2009-06-01"),
    ("2020-03-01", "2020-04-01"),
)
ZCOLS = tuple("z_" + s for s in STRESS_COLUMNS)
# Entity columns of the series, and the column of the geographies that each one matches.
ENTITY_LABELS = {"geo": "geo_name", "ref_area": "geo_code", "market": "geo_code"}


def matched_series(geo_units: DataFrame, series: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """A monthly series (entity, date, values) by ``geo_id``; entities that match no geography are left out.

    Statistical series (``geo``) match ``geo_name``; coded (``ref_area``) and market series match ``geo_code``.
    """
    entity = next(c for c in ENTITY_LABELS if c in series.columns)
    lookup = geo_units.select("geo_id", F.col(ENTITY_LABELS[entity]).alias("_e"))
    columns = [c for c in PANEL_COLUMNS if c in series.columns]
    return series.select(F.col(entity).alias("_e"), *extra, "date", *columns).join(lookup, "_e").drop("_e")


def indicator_panel(geo_units: DataFrame, *series: DataFrame) -> DataFrame:
    """The seven indicators side by side per ``geo_id`` on the months all seven have. A series may hold several."""
    return align_series([matched_series(geo_units, s) for s in series], ["geo_id"]).select("geo_id", "date", *PANEL_COLUMNS)


def panel_spans(geo_units: DataFrame, series: Sequence[DataFrame]) -> DataFrame:
    """The panel of every moment, from series with spans of moments: each row has the span that its values hold for.

    A geography's rows are in one task and in order of months, so its moments can be compared without moving them.
    """
    panel = None
    for s in series:
        other = matched_series(geo_units, s, SPAN)
        if panel is None:
            panel = other
            continue
        other = other.withColumnsRenamed({c: f"_{c}" for c in SPAN})
        both = {"since": F.greatest("since", "_since"), "until": F.least("until", "_until")}
        panel = panel.join(other, ["geo_id", "date"]).where("since < _until and _since < until").withColumns(both).drop("_since", "_until")
    # Few rows become very many once they are repeated for each moment, so the number of tasks is fixed beforehand.
    tasks = int(panel.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return panel.repartition(tasks, "geo_id").sortWithinPartitions("geo_id", "date")


def vintage_panels(spans: DataFrame, vintages: Vintages) -> DataFrame:
    """The rows of ``panel_spans`` once for every moment (``vintage``) that they hold for."""
    return vintages.every_moment(spans, "vintage").select("vintage", "geo_id", "date", *PANEL_COLUMNS)


def oriented(panel: DataFrame) -> DataFrame:
    """Adds the stress columns: each indicator times its sign."""
    return panel.withColumns({i.stress: F.lit(i.sign) * F.col(i.column) for i in INDICATORS})


def panel_zscores(panel: DataFrame, keys: Sequence[str] = ("geo_id",)) -> DataFrame:
    """All seven oriented z-scores per panel row, computed in one window per ``keys``."""
    return zscore(oriented(panel), keys, STRESS_COLUMNS)


def panel_moments(panel: DataFrame) -> DataFrame:
    """Count, mean and population sd of each oriented indicator per ``geo_id``."""
    return column_moments(oriented(panel).select("geo_id", *STRESS_COLUMNS), ["geo_id"], STRESS_COLUMNS)


def with_indices(scored: DataFrame) -> DataFrame:
    """Adds the three indices to rows with all z columns."""
    macro = [f"z_{i.stress}" for i in MACRO]
    fin = [f"z_{i.stress}" for i in FINANCIAL]
    all_macro = F.lit(True)
    for c in macro:
        all_macro = all_macro & F.col(c).isNotNull()
    all_fin = F.lit(True)
    for c in fin:
        all_fin = all_fin & F.col(c).isNotNull()
    return scored.withColumns(
        {
            "macro_stress_index": F.when(all_macro, row_mean(macro)),
            "financial_stress_index": F.when(all_fin, row_mean(fin)),
        }
    ).withColumn("overall_stress_index", weighted_blend(BLOCK_WEIGHTS))


def stress_frame(panel: DataFrame, keys: Sequence[str] = ("geo_id",)) -> DataFrame:
    """Panel rows with raw values, all z-scores and the three indices (NULL where undefined)."""
    return with_indices(panel_zscores(panel, keys))


def macro_stress_index(frame: DataFrame) -> DataFrame:
    macro = [f"z_{i.stress}" for i in MACRO]
    return frame.where(F.col("macro_stress_index").isNotNull()).select("geo_id", "date", *macro, "macro_stress_index")


def financial_stress_index(frame: DataFrame) -> DataFrame:
    fin = [f"z_{i.stress}" for i in FINANCIAL]
    return frame.where(F.col("financial_stress_index").isNotNull()).select(
        "geo_id", "date", *fin, "financial_stress_index"
    )


def overall_stress_index(frame: DataFrame) -> DataFrame:
    return frame.where(F.col("overall_stress_index").isNotNull()).select(
        "geo_id", "date", *ZCOLS, *INDEX_SERIES
    )


def stress_lead_lag(frame: DataFrame, max_lag: int = 24, keys=("geo_id",), y: str = "unemployment_rate_sa_pct") -> DataFrame:
    """Correlation of the overall index at row ``i`` with unemployment at row ``i + k``."""
    rows = frame.where(F.col("overall_stress_index").isNotNull())
    return lead_lag(rows, list(keys), "overall_stress_index", y, max_lag)


def stress_index_long(frame: DataFrame) -> DataFrame:
    """Macro, financial and overall indices as ``(geo_id, date, series, value)``."""
    return to_long(overall_stress_index(frame).select("geo_id", "date", *INDEX_SERIES), ["geo_id", "date"], INDEX_SERIES)


def indicator_panel_long(panel: DataFrame) -> DataFrame:
    """The raw panel as ``(geo_id, date, series, value)``, NULL values kept."""
    return to_long(panel, ["geo_id", "date"], PANEL_COLUMNS)


def macro_contributions(frame: DataFrame) -> DataFrame:
    """Stacked macro components with their edges and weighted contribution to the overall index."""
    rows = overall_stress_index(frame)
    comps = [(i.label, f"z_{i.stress}") for i in MACRO]
    return stack_components(rows, ["geo_id"], comps, BLOCK_WEIGHTS["macro_stress_index"])


def recession_flags(frame: DataFrame, spans=RECESSION_SPANS) -> DataFrame:
    rows = overall_stress_index(frame).select("geo_id", "date", "overall_stress_index")
    return tag_intervals(rows, spans).select("geo_id", "date", "overall_stress_index", "in_recession", "span_start")


def recession_stress_summary(frame: DataFrame, spans=RECESSION_SPANS) -> DataFrame:
    """Per geo and span: months inside, mean and max inside, peak date, and mean outside all spans."""
    flagged = recession_flags(frame, spans)
    per_geo = flagged.groupBy("geo_id").agg(
        F.avg(F.when(~F.col("in_recession"), F.col("overall_stress_index"))).alias("mean_out"),
        *[
            F.struct(
                F.count(F.when(F.col("span_start") == F.lit(lo).cast("date"), 1)).alias("months"),
                F.avg(F.when(F.col("span_start") == F.lit(lo).cast("date"), F.col("overall_stress_index"))).alias("mean_in"),
                F.max(F.when(F.col("span_start") == F.lit(lo).cast("date"), F.col("overall_stress_index"))).alias("max_in"),
                F.min_by(
                    F.col("date"),
                    F.when(
                        F.col("span_start") == F.lit(lo).cast("date"),
                        F.struct((-F.col("overall_stress_index")).alias("v"), F.col("date").alias("d")),
                    ),
                ).alias("peak_date"),
            ).alias(f"_s{k}")
            for k, (lo, _) in enumerate(spans)
        ],
    )
    spans_arr = F.array(
        *[F.struct(F.lit(lo).cast("date").alias("span_start"), F.col(f"_s{k}").alias("s")) for k, (lo, _) in enumerate(spans)]
    )
    return per_geo.select("geo_id", "mean_out", F.inline(spans_arr)).select(
        "geo_id", "span_start", "s.months", "s.mean_in", "s.max_in", "s.peak_date", "mean_out"
    )


def indicator_correlations(panel: DataFrame) -> DataFrame:
    """Pearson correlation of each of the 21 indicator pairs per ``geo_id`` over its panel rows."""
    pairs = [(a, b) for i, a in enumerate(PANEL_COLUMNS) for b in PANEL_COLUMNS[i + 1 :]]
    aggs = []
    for k, (a, b) in enumerate(pairs):
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        aggs.append(
            F.struct(
                F.lit(a).alias("indicator_a"),
                F.lit(b).alias("indicator_b"),
                F.count(F.when(both, 1)).alias("pairs"),
                pearson(a, b).alias("correlation"),
            ).alias(f"_p{k}")
        )
    wide = panel.groupBy("geo_id").agg(*aggs)
    return wide.select("geo_id", F.inline(F.array(*[F.col(f"_p{k}") for k in range(len(pairs))])))


def stress_peak_lag(profile: DataFrame, keys=("geo_id",)) -> DataFrame:
    """Per entity, the lag of the largest correlation (ties: smallest |lag|, then the negative one)."""
    best = profile.where(F.col("correlation").isNotNull()).groupBy(*keys).agg(
        F.min_by(
            F.struct("lag_months", "correlation"),
            F.struct(
                (-F.col("correlation")).alias("c"),
                F.abs("lag_months").alias("a"),
                F.col("lag_months").alias("l"),
            ),
        ).alias("_b")
    )
    return best.select(
        *keys,
        F.col("_b.lag_months").alias("peak_lag"),
        F.col("_b.correlation").alias("peak_correlation"),
        (F.col("_b.lag_months") > 0).alias("leads"),
    )


def flat_series_report(moments: DataFrame) -> DataFrame:
    """Entities whose oriented indicator is constant over the panel, with its block."""
    block = None
    for i in INDICATORS:
        cond = F.col("stress_column") == i.stress
        block = F.when(cond, F.lit(i.block)) if block is None else block.when(cond, F.lit(i.block))
    return moments.where((F.col("n") >= 1) & (F.col("sd_pop") == 0)).select("geo_id", "stress_column", block.alias("block"))


def index_row_counts(frame: DataFrame) -> DataFrame:
    """Per ``geo_id``, the rows surviving each stage from panel to overall index."""
    return frame.groupBy("geo_id").agg(
        F.count(F.lit(1)).alias("panel_rows"),
        F.count("macro_stress_index").alias("macro_rows"),
        F.count("financial_stress_index").alias("financial_rows"),
        F.count("overall_stress_index").alias("overall_rows"),
    )


def stress_rank_by_month(overall: DataFrame, top: int = 10, buckets: int = 64) -> DataFrame:
    """Each month's most stressed geographies; ties at the boundary are all kept.

    rank = 1 + the number of geographies with a strictly greater index that month. Ranking runs
    in two phases so no task holds a whole month: geographies are hashed into ``buckets`` per
    month and ranked there; only bucket ranks within ``top`` survive, and those are ranked per
    month. A geography with fewer than ``top`` greater values in its month has fewer in its
    bucket too, and everything greater than it also survives, so the final ranks are exact.
    """
    from pyspark.sql import Window

    rows = overall.select("date", "geo_id", "overall_stress_index").withColumn(
        "_b", F.pmod(F.xxhash64("geo_id"), F.lit(buckets))
    )
    local = Window.partitionBy("date", "_b").orderBy(F.col("overall_stress_index").desc())
    candidates = rows.withColumn("_r", F.rank().over(local)).where(F.col("_r") <= top)
    month = Window.partitionBy("date").orderBy(F.col("overall_stress_index").desc())
    return (
        candidates.withColumn("rank", F.rank().over(month).cast("int"))
        .where(F.col("rank") <= top)
        .select("date", "geo_id", "rank", "overall_stress_index")
    )


def stress_quantiles_approx(overall: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of the overall index across geographies per month.

    ``percentile_approx`` keeps a bounded sketch per month (relative rank error ``1/accuracy``),
    so memory does not grow with the number of geographies.
    """
    q = F.percentile_approx("overall_stress_index", [0.25, 0.5, 0.75], accuracy)
    return overall.groupBy("date").agg(F.count(F.lit(1)).alias("geos"), q.alias("_q")).select(
        "date", "geos", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75")
    )


def parent_geo_stress(overall: DataFrame, geo_units: DataFrame) -> DataFrame:
    """Mean overall index over child regions per parent geography and month."""
    return (
        overall.join(geo_units.select("geo_id", "parent_geo_id"), "geo_id")
        .where(F.col("parent_geo_id").isNotNull())
        .groupBy("parent_geo_id", "date")
        .agg(F.count(F.lit(1)).alias("children"), F.avg("overall_stress_index").alias("mean_overall"))
    )


def latest_stress_snapshot(frame: DataFrame) -> DataFrame:
    """Per ``geo_id``, the latest month of the overall index with the three indices and the
    change of the overall index since the geography's previous index month.

    One aggregation per geography over its index rows (``max_by`` on the date), so no window
    holds a geography's history beyond the two latest rows it keeps.
    """
    rows = overall_stress_index(frame).select("geo_id", "date", *INDEX_SERIES)
    last = rows.groupBy("geo_id").agg(
        F.max_by(F.struct("date", *INDEX_SERIES), "date").alias("_l"),
        F.max("date").alias("_d"),
    )
    prev = (
        rows.join(last.select("geo_id", "_d"), "geo_id")
        .where(F.col("date") < F.col("_d"))
        .groupBy("geo_id")
        .agg(F.max_by("overall_stress_index", "date").alias("_prev"))
    )
    return last.join(prev, "geo_id", "left").select(
        "geo_id",
        F.col("_l.date").alias("date"),
        *[F.col(f"_l.{c}").alias(c) for c in INDEX_SERIES],
        (F.col("_l.overall_stress_index") - F.col("_prev")).alias("overall_change"),
    )
