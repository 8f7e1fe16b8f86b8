"""What was known when: the values of observations at many past moments, in one plan.

A version of an observation holds from the moment it was published until the next one. So each version is chosen once
and gets the span of moments in which it was the current one: ``since``, the number of the first, and ``until``, that
of the first without it. An entity's history is then one table of months by moments, from which whatever depends on the
rows known at a moment is computed for all moments at once. Results are spans again: few rows, since most values hold
for a long time. They become a row for every moment only at the very end.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stressline.functions import month_floor
from stressline.operators.versions import current_versions, row_digest

SPAN = ("since", "until")


class Vintages:
    """The moments at which a history is looked at.

    ``moments`` are SQL literals in ascending order, ``kind`` their type; ``first`` gives for a publication time the
    number of the first moment that knows of it, or NULL if none does.
    """

    def __init__(self, moments: Sequence[str], kind: str, first: Callable[[Column], Column]):
        self.moments = list(moments)
        self.kind = kind
        self.first = first

    @classmethod
    def monthly(cls, published: Iterable[DataFrame]) -> Vintages:
        """The end of every month in which any row of the given one-column tables was published, named by its first
        day. The list of months grows with the calendar, not with the data."""
        months = None
        for times in published:
            found = times.select(month_floor(times.columns[0]).alias("month")).where("month is not null").distinct()
            months = found if months is None else months.union(found)
        listed = sorted({r["month"] for r in months.distinct().collect()})
        numbers = [m.year * 12 + m.month for m in listed]
        places = np.searchsorted(numbers, np.arange(numbers[0], numbers[-1] + 1)) if numbers else []
        table = F.expr(f"cast(array({', '.join(map(str, places))}) as array<int>)")
        number = lambda time: F.year(time) * 12 + F.month(time) - F.lit(numbers[0] if numbers else 0)
        return cls([f"date'{m}'" for m in listed], "date", lambda time: F.get(table, number(time)))

    @classmethod
    def at(cls, times: Iterable[str]) -> Vintages:
        """Given timestamps; each knows the rows published up to and including it."""
        moments = [f"timestamp'{t}'" for t in sorted(set(times))]

        def first(published: Column) -> Column:
            number = F.lit(None).cast("int")
            for i, moment in reversed(list(enumerate(moments))):
                number = F.when(published <= F.expr(moment), F.lit(i)).otherwise(number)
            return number

        return cls(moments, "timestamp", first)

    def versions(self, entity: str, *kept: str):
        """A function like ``current_versions`` that gives the versions that were current at any moment, with their span.

        Of the identifying columns only ``entity`` and ``kept`` are returned; the others are compared by a digest. The
        rows are moved once, to the task that has their entity's history.
        """

        def choose(df: DataFrame, group_cols: Sequence[str], published: str, value: str, status: str | None = None) -> DataFrame:
            revised = [c for c in (published, value, status) if c]
            dated = df.select(entity, *kept, *revised, row_digest(group_cols).alias("_id"), self.first(F.col(published)).alias("since"))
            best = current_versions(dated.where("since is not null").repartition(entity), [entity, "_id", "since"], published, value, status)
            until = F.lead("since", 1, len(self.moments)).over(Window.partitionBy(entity, "_id").orderBy("since"))
            return best.withColumn("until", until).drop("_id", *revised)

        return choose

    def versions_within(self, entity: str, within: Column, *kept: str):
        """Like ``versions``, for rows that are later reduced to one for each entity and ``within``.

        They are handed only to the moments at which any of them changed. The moment becomes part of the entity, whose
        column turns into a struct of ``since``, ``until`` and ``name``, so whatever groups by it works for each moment.
        """

        def choose(*args: object) -> DataFrame:
            held = self.versions(entity, *kept)(*args)
            changes = F.array_sort(F.collect_set("since").over(Window.partitionBy(entity, within)))
            spans = F.transform("_changes", lambda m, i: F.struct(m.alias("since"), F.coalesce(F.get("_changes", i + 1), F.lit(len(self.moments))).alias("until")))
            at = F.filter(spans, lambda s: (s["since"] >= F.col("since")) & (s["since"] < F.col("until")))
            rows = held.withColumn("_changes", changes).withColumn("_at", F.explode(at))
            return rows.withColumn(entity, F.struct("_at.since", "_at.until", F.col(entity).alias("name"))).drop("_at", "_changes", *SPAN)

        return choose

    def every_moment(self, df: DataFrame, name: str) -> DataFrame:
        """Rows that hold for a span of moments, once for each of them, which the column ``name`` gives."""
        moments = F.expr(f"cast(array({', '.join(self.moments)}) as array<{self.kind}>)")
        held = F.slice(moments, F.col("since") + 1, F.col("until") - F.col("since"))
        return df.select(F.explode(held).alias(name), *[c for c in df.columns if c not in SPAN])


def each_history(df: DataFrame, entity: str, columns: Sequence[str], compute: Callable[[pa.Table], tuple[np.ndarray, np.ndarray, list[np.ndarray]]]) -> DataFrame:
    """(entity, date, since, until, columns): what ``compute`` makes of each entity's rows, by spans of moments.

    ``compute`` gives the months, in which of them and at which moments there is a row, and a table of months by moments
    for each of ``columns``, with NaN for NULL.
    """
    names = [entity, "date", *SPAN, *columns]

    def spans(rows: pa.Table) -> pa.Table:
        months, present, tables = compute(rows)
        size = present.shape[1]
        ends = np.ones(present.shape, bool)  # where a new span begins
        if size:
            ends[:, 1:] = present[:, 1:] != present[:, :-1]
        for t in tables:
            ends[:, 1:] |= t.view(np.int64)[:, 1:] != t.view(np.int64)[:, :-1]
        first = np.flatnonzero(ends)
        last = np.append(first[1:], present.size)[present.ravel()[first]]
        first = first[present.ravel()[first]]
        month = first // max(size, 1)
        values = [pa.array(t.ravel()[first], from_pandas=True) for t in tables]
        who = pa.array([rows[entity][0].as_py()] * len(first), pa.string())
        date = pa.array(months[month].astype(np.int32), pa.int32()).cast(pa.date32())
        return pa.Table.from_arrays([who, date, *[pa.array((e - month * size).astype(np.int32)) for e in (first, last)], *values], names)

    return df.groupBy(entity).applyInArrow(spans, f"{entity} string, date date, since int, until int, " + ", ".join(f"{c} double" for c in columns))


def months_of(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The distinct months of some rows in order, as days since 1970, and the place of each row's month."""
    return np.unique(rows["date"].cast(pa.int32()).to_numpy(), return_inverse=True)


def by_moment(place: np.ndarray, since: np.ndarray, until: np.ndarray, values: np.ndarray, shape: tuple[int, int]) -> np.ndarray:
    """A table of months by moments with the largest value that holds in each, NaN where there is none.

    ``values`` has one value for each row, or one for each row and moment.
    """
    table = np.full(shape, np.nan)
    for i, a, b, v in zip(place.tolist(), since.tolist(), until.tolist(), values):
        held = table[i, a:b]
        np.fmax(held, v[a:b] if values.ndim > 1 else v, out=held)
    return table


def change_by_rows(table: np.ndarray, periods: int) -> np.ndarray:
    """``pct_change`` at every moment: the months that have a value then are the rows."""
    order = np.argsort(np.isnan(table), axis=0, kind="stable")
    packed = np.take_along_axis(table, order, axis=0)
    change = np.full(table.shape, np.nan)
    before = packed[:-periods]
    with np.errstate(all="ignore"):
        change[periods:] = np.where(before != 0, 100.0 * (packed[periods:] / before - 1.0), np.nan)
    result = np.empty(table.shape)
    np.put_along_axis(result, order, change, axis=0)
    return result
