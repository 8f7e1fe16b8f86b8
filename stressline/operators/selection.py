"""Choosing the right series in tables whose labels and schemas drift.

Every choice (a label, an index base, a fallback tier) is made per entity inside the plan
as an aggregate followed by a join, so one job serves any number of geographies and
different entities may resolve differently in the same run.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class MissingColumnError(ValueError):
    """A required column is absent from a landed table."""


def conform_columns(
    df: DataFrame, aliases: Mapping[str, Sequence[str]], required: Sequence[str] = ()
) -> DataFrame:
    """Projects and renames: each output takes the first alias present in the schema.

    A missing required output raises; a missing optional one is left out.
    """
    present = set(df.columns)
    picked = []
    for out, names in aliases.items():
        src = next((n for n in names if n in present), None)
        if src is None:
            if out in required:
                raise MissingColumnError(f"none of {list(names)} present for {out!r}")
            continue
        picked.append(F.col(f"`{src}`").alias(out))
    return df.select(*picked)


def filter_equals(labels: Mapping[str, str]) -> Column:
    """Conjunction of exact, case-sensitive equalities; NULL never matches."""
    cond = F.lit(True)
    for c, v in labels.items():
        cond = cond & F.coalesce(F.col(c) == F.lit(v), F.lit(False))
    return cond


def find_column_by_content(df: DataFrame, candidates: Sequence[str], needle: str) -> str:
    """First candidate column in which any row contains ``needle`` (case-sensitive).

    One aggregate pass over the table computes a flag per candidate; only that one row of
    booleans reaches the driver. Absent candidates are skipped; no match raises.
    """
    present = [c for c in candidates if c in df.columns]
    if not present:
        raise MissingColumnError(f"none of the columns {list(candidates)} exist")
    flags = df.agg(
        *[F.max(F.coalesce(F.col(c).contains(needle), F.lit(False))).alias(f"_f{i}") for i, c in enumerate(present)]
    ).first()
    for i, c in enumerate(present):
        if flags[f"_f{i}"]:
            return c
    raise MissingColumnError(f"no column among {present} contains {needle!r}")


def pick_labels(
    candidates: DataFrame,
    keys: Sequence[str],
    rules: Sequence[tuple[str, Sequence[str], str | None]],
) -> DataFrame:
    """Per entity and column, the label identifying a series, discovered from the data.

    ``rules`` lists ``(column, preferred, pattern)``. The label is the first preferred value
    that occurs exactly among the entity's candidate rows; else the most frequent non-NULL
    value in which ``pattern`` occurs ignoring case (ties: smallest value); else NULL.
    Returns ``(keys, column_name, label, rule)`` with a row per entity and column.

    Candidate rows are first counted per distinct label (partial aggregation), so only
    ``entities x columns x labels`` rows are shuffled, however large the table.
    """
    names = [c for c, _, _ in rules]
    long = candidates.select(
        *keys,
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("v")) for c in names])
        ).alias("_e"),
    ).select(*keys, "_e.column_name", "_e.v")
    counts = long.groupBy(*keys, "column_name", "v").agg(F.count(F.lit(1)).alias("cnt"))
    pref = None
    pat = None
    for c, preferred, pattern in rules:
        rank = None
        for i, p in enumerate(preferred):
            cond = (F.col("column_name") == c) & (F.col("v") == F.lit(p))
            rank = F.when(cond, F.lit(i)) if rank is None else rank.when(cond, F.lit(i))
        if rank is not None:
            pref = rank if pref is None else F.coalesce(pref, rank)
        if pattern is not None:
            m = (F.col("column_name") == c) & F.coalesce(F.col("v").rlike("(?i)" + pattern), F.lit(False))
            pat = F.when(m, F.lit(True)) if pat is None else pat.when(m, F.lit(True))
    pref = pref if pref is not None else F.lit(None).cast("int")
    pat = pat if pat is not None else F.lit(None).cast("boolean")
    scored = counts.withColumn("_pref", pref).withColumn("_pat", pat)
    chosen = scored.groupBy(*keys, "column_name").agg(
        F.min_by(F.col("v"), F.when(F.col("_pref").isNotNull(), F.col("_pref"))).alias("_by_pref"),
        F.min_by(
            F.col("v"),
            F.when(F.col("_pat") & F.col("v").isNotNull(), F.struct((-F.col("cnt")).alias("c"), F.col("v").alias("v"))),
        ).alias("_by_pat"),
    )
    return chosen.select(
        *keys,
        "column_name",
        F.coalesce("_by_pref", "_by_pat").alias("label"),
        F.when(F.col("_by_pref").isNotNull(), F.lit("preferred"))
        .when(F.col("_by_pat").isNotNull(), F.lit("pattern"))
        .alias("rule"),
    )


def labels_wide(labels: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Turns ``(keys, column_name, label)`` rows into one row per entity with ``label_<column>``."""
    return labels.groupBy(*keys).agg(
        *[F.max(F.when(F.col("column_name") == c, F.col("label"))).alias(f"label_{c}") for c in columns]
    )


def carries_labels(columns: Sequence[str]) -> Column:
    """Row carries every resolved label: ``label_<c> IS NULL OR c = label_<c>`` for each column."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & (F.col(f"label_{c}").isNull() | F.coalesce(F.col(c) == F.col(f"label_{c}"), F.lit(False)))
    return cond


def latest_variant(df: DataFrame, keys: Sequence[str], variant: str, date: str = "date") -> DataFrame:
    """Per entity, the variant (for example an index base) whose latest date is greatest.

    Ties go to the smallest variant text. Returns ``(keys, variant, latest_date, variants)``.
    """
    per_variant = df.groupBy(*keys, variant).agg(F.max(date).alias("_latest"))
    return per_variant.groupBy(*keys).agg(
        F.min_by(F.struct(F.col(variant), F.col("_latest")), F.struct((-F.unix_date("_latest")).alias("d"), F.col(variant).alias("v"))).alias("_c"),
        F.count(F.lit(1)).cast("int").alias("variants"),
    ).select(*keys, F.col(f"_c.{variant}").alias(variant), F.col("_c._latest").alias("latest_date"), "variants")


def missing_series(expected: DataFrame, found: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Entities of ``expected`` that have no row in ``found``."""
    return expected.join(found.select(*keys).distinct(), list(keys), "left_anti")


def duplicate_periods(df: DataFrame, keys: Sequence[str], date: str = "date") -> DataFrame:
    """Periods that occur more than once per entity, with their count ``n``."""
    return df.groupBy(*keys, date).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)


def filter_since(df: DataFrame, start: str, date: str = "date") -> DataFrame:
    """Rows on or after ``start`` (inclusive); a plain predicate, so it reaches the scan."""
    return df.where(F.col(date) >= F.lit(start).cast("date"))


def first_nonempty_tier(df: DataFrame, keys: Sequence[str], tiers: Sequence[Column], tier_name: str = "tier") -> DataFrame:
    """Per entity, the rows of the first tier (in priority order) that has any row.

    Tiers may overlap: a row is tagged with every tier it meets, the entity's best tier is an
    aggregate joined back, and rows of that tier are kept, tagged with its 1-based number.
    """
    flags = df.withColumns({f"_t{i}": F.coalesce(t, F.lit(False)) for i, t in enumerate(tiers)})
    first = None
    for i in range(len(tiers)):
        first = F.when(F.col(f"_t{i}"), F.lit(i + 1)) if first is None else first.when(F.col(f"_t{i}"), F.lit(i + 1))
    best = flags.where(first.isNotNull()).groupBy(*keys).agg(F.min(first).alias("_best"))
    chosen = None
    for i in range(len(tiers)):
        cond = (F.col("_best") == i + 1) & F.col(f"_t{i}")
        chosen = cond if chosen is None else chosen | cond
    return (
        flags.join(best, list(keys))
        .where(chosen)
        .withColumn(tier_name, F.col("_best").cast("int"))
        .drop("_best", *[f"_t{i}" for i in range(len(tiers))])
    )
