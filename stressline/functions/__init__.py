"""Column-level helpers: parsing landed text into typed values and small row formulas.

Every helper returns a ``pyspark.sql.Column`` built from built-in functions, so it stays
inside whole-stage code generation and never leaves the JVM.
"""

from stressline.functions.scalars import (
    contains_ci,
    is_monthly_period,
    month_floor,
    parse_day,
    parse_month,
    parse_number,
    row_mean,
    spread,
    weighted_blend,
)

__all__ = [
    "contains_ci",
    "is_monthly_period",
    "month_floor",
    "parse_day",
    "parse_month",
    "parse_number",
    "row_mean",
    "spread",
    "weighted_blend",
]
