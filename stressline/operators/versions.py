"""Choosing the current version of observations that are landed again and again.

Every observation table is append-only: a later release or reload adds a row with the same
identifying columns and a newer publication time. The current version of a group is its
row with the latest publication time; ties go to the largest number (missing last), then
the smallest value text, then the smallest status text (NULL first).

The choice is one ``min`` over a struct that starts with the sort key, so Spark aggregates partially on the map side
before the shuffle on the group columns: repeats and revisions collapse before they cross
the network, and a group's rows never have to sit together in one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stressline.functions import parse_number


def version_order_key(
    published: str, number: str | Column, value: str | None = None, status: str | None = None
) -> Column:
    """Ascending sort key whose minimum is the current version of a group."""
    number = F.col(number) if isinstance(number, str) else number
    parts = [
        (-F.unix_micros(F.col(published).cast("timestamp"))).alias("p"),
        number.isNull().alias("n_missing"),
        (-F.coalesce(number, F.lit(0.0))).alias("n"),
    ]
    if value is not None:
        parts += [F.col(value).isNull().alias("v_missing"), F.coalesce(F.col(value), F.lit("")).alias("v")]
    if status is not None:
        parts += [F.col(status).isNotNull().alias("s_present"), F.coalesce(F.col(status), F.lit("")).alias("s")]
    return F.struct(*parts)


def newest_version(types: Mapping[str, str], published: str, value: str, status: str | None = None) -> Column:
    """Aggregate: the current version of a group, a struct of the columns in ``types`` (name to type, with ``number``).

    It is the minimum of one struct that starts with the sort key. Publication time and number are read back from
    the key, so that no column is moved twice.
    """
    moved_as_key = {"number", value, status} | ({published} if types[published] == "timestamp" else set())
    order = [
        (-F.unix_micros(F.col(published).cast("timestamp"))).alias("_published"),
        F.coalesce(-F.col("number"), F.lit(float("inf"))).alias("_number"),  # numbers are finite
        F.col(value).isNull().alias("_missing"),
        F.col(value),
        *([F.col(status)] if status else []),
    ]
    best = F.min(F.struct(*order, *[F.col(c) for c in types if c not in moved_as_key]))
    read = {"number": F.when(best["_number"] < float("inf"), -best["_number"])}
    if published in moved_as_key:
        read[published] = F.timestamp_micros(-best["_published"])
    return F.struct(*[read.get(c, best[c]).alias(c) for c in types])


def current_versions(
    df: DataFrame,
    group_cols: Sequence[str],
    published: str,
    value: str,
    status: str | None = None,
    with_versions: bool = False,
    with_corrected: bool = False,
    with_texts: bool = False,
) -> DataFrame:
    """One row per group of ``group_cols``: the current version, plus its parsed ``number``.

    Columns keep the input order, followed by ``number`` and, on request, ``versions`` (rows
    in the group, repeats included) and ``corrected`` (the group holds two distinct value texts).
    """
    carried = [c for c in df.columns if c not in set(group_cols)]
    keyed = df.withColumn("number", parse_number(value))
    types = {c: t for c, t in keyed.dtypes if c in {*carried, "number"}}
    aggs = [newest_version(types, published, value, status).alias("_cur")]
    if with_versions:
        aggs.append(F.count(F.lit(1)).alias("versions"))
    if with_corrected:
        aggs.append(F.coalesce(F.min(value) < F.max(value), F.lit(False)).alias("corrected"))
    if with_texts:  # what a later merge needs to tell whether the group was corrected
        aggs += [F.min(value).alias("least_text"), F.max(value).alias("greatest_text")]
    out = keyed.groupBy(*group_cols).agg(*aggs)
    extra = [c for c in ("versions", "corrected", "least_text", "greatest_text") if c in out.columns]
    return out.select(
        *[F.col(c) if c in group_cols else F.col(f"_cur.{c}").alias(c) for c in df.columns],
        F.col("_cur.number").alias("number"),
        *extra,
    )


def current_values(entity: str, *kept: str):
    """A function like ``current_versions`` that returns only ``entity`` and ``kept`` of the identifying columns, and the number.

    The other identifying columns are only compared, so they move as a digest. Rows are moved once, to the task that has
    their entity's history, where series can be built without moving them again.
    """

    def choose(df: DataFrame, group_cols: Sequence[str], published: str, value: str, status: str | None = None) -> DataFrame:
        revised = [c for c in (published, value, status) if c]
        rows = df.select(entity, *kept, *revised, row_digest(group_cols).alias("_id")).repartition(entity)
        return current_versions(rows, [entity, "_id"], published, value, status).drop("_id", *revised)

    return choose


def identifying_columns(df: DataFrame, revision_cols: Sequence[str] = ("value", "status", "symbol", "released_at")) -> list[str]:
    """Identifying columns of a statistical table: everything but the revisable ones."""
    skip = set(revision_cols)
    return [c for c in df.columns if c not in skip]


def row_digest(columns: Sequence[str]) -> Column:
    """16 bytes of SHA-256 that stand for the values of ``columns`` where they are only compared; NULL differs from any text."""
    return F.substring(F.unhex(F.sha2(F.to_json(F.struct(*columns)), 256)), 1, 16)
