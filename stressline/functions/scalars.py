"""Scalar column functions.

Landed tables carry measures and periods as text exactly as providers publish them:
blank-padded numbers, missing marks such as ``..`` or ``x``, and malformed periods.
These helpers turn that text into typed columns without raising, so one bad row never
fails a job; it becomes NULL and is filtered where the indicator needs a value.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A finite decimal: optional sign, digits with an optional fraction (or a bare fraction).
# Exponents, NaN and infinities are not numbers here.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# A calendar month written exactly as YYYY-MM with month 01-12.
MONTH_PATTERN = r"^[0-9]{4}-(0[1-9]|1[0-2])\z"
# A calendar day written as YYYY-MM-DD (validity of the day is checked by parsing).
DAY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_number(c: str | Column) -> Column:
    """Text to double: the trimmed text when it is a finite decimal, else NULL."""
    t = F.trim(_col(c))
    number = F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))
    return F.when(F.abs(number) < float("inf"), number)  # hundreds of digits overflow


def is_monthly_period(c: str | Column) -> Column:
    """True when the text is exactly ``YYYY-MM`` (month 01-12); NULL text gives false."""
    return F.coalesce(_col(c).rlike(MONTH_PATTERN), F.lit(False))


def parse_month(c: str | Column, strict: bool = False) -> Column:
    """``YYYY-MM`` text to the first day of that month.

    Non-strict (the default) gives NULL for anything that is not exactly ``YYYY-MM``.
    Strict mode raises on malformed text, as a load that must not silently lose rows.
    """
    c = _col(c)
    if strict:
        return F.to_date(c, "yyyy-MM")
    return F.when(is_monthly_period(c), F.try_to_date(c, "yyyy-MM"))


def parse_day(c: str | Column, fmt: str = "yyyy-MM-dd") -> Column:
    """Daily date text to a date; anything that is not a valid ``YYYY-MM-DD`` day is NULL."""
    c = _col(c)
    if fmt == "yyyy-MM-dd":
        return F.when(c.rlike(DAY_PATTERN), F.try_to_date(c, fmt))
    return F.try_to_date(c, fmt)


def month_floor(c: str | Column) -> Column:
    """First day of the date's month, as a date."""
    return F.trunc(_col(c).cast("date"), "month")


def contains_ci(c: str | Column, pattern: str) -> Column:
    """Unanchored, case-insensitive regex search; NULL text never matches."""
    return F.coalesce(_col(c).rlike("(?i)" + pattern), F.lit(False))


def spread(long_leg: str | Column, short_leg: str | Column) -> Column:
    """Long leg minus short leg (percentage points for yields)."""
    return _col(long_leg) - _col(short_leg)


def row_mean(columns: Sequence[str | Column]) -> Column:
    """Equal-weight mean of the non-NULL values among ``columns``; NULL when all are NULL."""
    cols = [_col(c) for c in columns]
    total = sum((F.coalesce(c, F.lit(0.0)) for c in cols), F.lit(0.0))
    count = sum((c.isNotNull().cast("int") for c in cols), F.lit(0))
    return F.try_divide(total, count.cast("double"))


def weighted_blend(weights: Mapping[str, float]) -> Column:
    """Weighted sum of columns, not rescaled afterwards; NULL when any input is NULL."""
    terms = [F.lit(float(w)) * F.col(name) for name, w in weights.items()]
    out = terms[0]
    for t in terms[1:]:
        out = out + t
    return out
