"""The series of the indicator panel at many past moments at once.

They follow the rules of ``stressline.plans.indicators`` at each moment, with the rows known then: every choice of base,
labels, tier and series is made anew. Each result has the span of moments that a value holds for.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stressline.functions import contains_ci, month_floor
from stressline.operators.vintages import Vintages, by_moment, change_by_rows, each_history, months_of
from stressline.plans import indicators as I

History = tuple[np.ndarray, np.ndarray, list[np.ndarray]]


def _numbers(rows: pa.Table, *columns: str) -> list[np.ndarray]:
    return [rows[c].to_numpy() for c in columns]


def _one_value(months: np.ndarray, values: np.ndarray) -> History:
    return months, ~np.isnan(values), [values]


def _codes(column: pa.ChunkedArray) -> tuple[list[str], np.ndarray]:
    """The distinct texts of a column in order, and the place of each row's text, -1 for NULL."""
    texts = column.to_pylist()
    distinct = sorted({t for t in texts if t is not None})
    place = {t: i for i, t in enumerate(distinct)}
    return distinct, np.array([place.get(t, -1) for t in texts])


def inflation(price_obs: DataFrame, vintages: Vintages) -> DataFrame:
    size = len(vintages.moments)

    def compute(rows: pa.Table) -> History:
        months, place = months_of(rows)
        since, until, number = _numbers(rows, "since", "until", "number")
        bases, base = _codes(rows["uom"])
        tables = np.stack([by_moment(*[x[base == b] for x in (place, since, until, number)], (len(months), size)) for b in range(len(bases))])
        known = ~np.isnan(tables)
        latest = np.where(known.any(axis=1), len(months) - np.argmax(known[:, ::-1], axis=1), 0)
        chosen = tables[latest.argmax(axis=0), :, np.arange(size)].T  # ties: the smallest text
        return _one_value(months, change_by_rows(chosen, 12))

    eligible = I.cpi_eligible(price_obs, vintages.versions("geo", "ref_date", "uom"))
    return each_history(eligible.drop("ref_date"), "geo", ["cpi_inflation_yoy_pct"], compute)


def _seasonal_columns(labour_obs: DataFrame, vintages: Vintages) -> tuple[list[str], np.ndarray]:
    """The columns that may carry seasonal adjustment, and the place of the one that does at each moment, found by what
    was known then, or -1. Only the first moment of each column reaches the driver."""
    present = [c for c in I.SEASONAL_CANDIDATES if c in labour_obs.columns]
    firsts = labour_obs.agg(*[
        F.min(F.when(F.col(c).contains("Seasonally adjusted"), vintages.first(F.col("released_at")))).alias(c) for c in present
    ]).first()
    used = np.full(len(vintages.moments), -1)
    for i, c in reversed(list(enumerate(present))):
        if firsts[c] is not None:
            used[firsts[c] :] = i
    return present, used


def unemployment(labour_obs: DataFrame, vintages: Vintages) -> DataFrame:
    size = len(vintages.moments)
    seasonal, used = _seasonal_columns(labour_obs, vintages)
    moments = np.arange(size)

    def label(values: list[str], code: np.ndarray, fits: np.ndarray, preferred: tuple[str, ...], held: np.ndarray) -> np.ndarray:
        """The place of the label chosen at each moment, -1 for none; see ``pick_labels``."""
        counts = np.stack([held[code == v].sum(axis=0) for v in range(len(values))]) if values else np.zeros((1, size), int)
        matching = np.zeros(len(counts), bool)
        matching[code[fits & (code >= 0)]] = True
        frequent = counts * matching[:, None]
        chosen = np.where(frequent.any(axis=0), frequent.argmax(axis=0), -1)  # ties: the smallest text
        for text in reversed(preferred):
            if text in values:
                chosen = np.where(counts[values.index(text)] > 0, values.index(text), chosen)
        return chosen

    def compute(rows: pa.Table) -> History:
        since, until, number = _numbers(rows, "since", "until", "number")
        held = (since[:, None] <= moments) & (moments < until[:, None]) & (used >= 0)
        adjusted = np.stack(_numbers(rows, *[f"_adjusted_{c}" for c in seasonal]), axis=1)[:, used] & held
        carries = held & ~np.isnan(number)[:, None]
        for c, preferred, _ in I.UNEMPLOYMENT_LABEL_RULES:
            values, code = _codes(rows[c])
            wanted = label(values, code, rows[f"_fits_{c}"].to_numpy(), preferred, adjusted)
            carries &= (wanted < 0) | (code[:, None] == wanted)
        some = rows["date"].is_valid().to_numpy() & carries.any(axis=1)
        months, place = months_of(rows.filter(pa.array(some)))
        tiers = [
            by_moment(place, since[some], until[some], np.where((carries & tier)[some], number[some, None], np.nan), (len(months), size))
            for tier in (adjusted, rows["_adult"].to_numpy()[:, None])
        ]
        return _one_value(months, np.where((~np.isnan(tiers[0])).any(axis=0), *tiers))

    current = I.unemployment_current(labour_obs, vintages.versions("geo", *I.unemployment_columns(labour_obs)))
    flags = {f"_fits_{c}": contains_ci(c, pattern) for c, _, pattern in I.UNEMPLOYMENT_LABEL_RULES}
    flags |= {f"_adjusted_{c}": contains_ci(c, "Seasonally adjusted") for c in seasonal} | {"_adult": contains_ci("age_group", "15 years")}
    return each_history(current.withColumns(flags).drop("ref_date"), "geo", ["unemployment_rate_sa_pct"], compute)


def growth(gdp_obs: DataFrame, vintages: Vintages) -> DataFrame:
    size = len(vintages.moments)

    def compute(rows: pa.Table) -> History:
        months, place = months_of(rows)
        return _one_value(months, change_by_rows(by_moment(place, *_numbers(rows, "since", "until", "number"), (len(months), size)), 1))

    return each_history(I.gdp_feed_rows(gdp_obs, vintages.versions("geo", "ref_date")), "geo", ["real_gdp_growth_mom_pct"], compute)


def confidence(sdmx_obs: DataFrame, vintages: Vintages) -> DataFrame:
    size = len(vintages.moments)

    def compute(rows: pa.Table) -> History:
        months, place = months_of(rows)
        return _one_value(months, by_moment(place, *_numbers(rows, "since", "until", "number"), (len(months), size)))

    rows = I.confidence_feed_rows(sdmx_obs, vintages.versions("ref_area", "time_period"))
    return each_history(rows, "ref_area", ["consumer_confidence_index"], compute)


def market(market_obs: DataFrame, vintages: Vintages) -> DataFrame:
    """Policy rate, yield slope and mean volatility on the months that have all three, see ``market_indicators``."""
    size = len(vintages.moments)
    inputs = ["month_end_series", "policy_month_end", "policy_daily", "yield_curve_slope_10y_2y_pct", "mean_close"]

    def compute(rows: pa.Table) -> History:
        months, place = months_of(rows)
        since, until = _numbers(rows, "since", "until")
        month_end, last, daily, slope, close = [by_moment(place, since, until, rows[c].to_numpy(), (len(months), size)) for c in inputs]
        policy = np.where((month_end == 1).any(axis=0), last, daily)
        closed = ~np.isnan(close)
        between = np.logical_or.accumulate(closed) & np.logical_or.accumulate(closed[::-1])[::-1]
        return months, ~np.isnan(policy) & ~np.isnan(slope) & between, [policy, slope, close]

    months = I.market_months(market_obs, versions=vintages.versions_within("market", month_floor("day"), "series_id", "day"))
    rows = months.select(F.col("market.name").alias("market"), "market.since", "market.until", "date", *[F.col(c).cast("double").alias(c) for c in inputs])
    return each_history(rows, "market", ["policy_rate_pct", "yield_curve_slope_10y_2y_pct", "vix_monthly"], compute)


def panel_histories(tables, vintages: Vintages) -> list[DataFrame]:
    """The series that the panel of every moment aligns, from the five observation tables."""
    return [
        inflation(tables.price_index_obs, vintages),
        unemployment(tables.labour_force_obs, vintages),
        growth(tables.gdp_industry_obs, vintages),
        confidence(tables.sdmx_obs, vintages),
        market(tables.market_daily_obs, vintages),
    ]
