"""Reading and writing CSV files with Spark's own readers and writers.

Landed files are read with every column as text, so there is no inference pass and no value
is silently retyped; typing happens in the plans with the parsing helpers. Missing-value
tokens are configurable because Spark's reader takes a single ``nullValue``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Tokens that pandas-style readers treat as missing by default; empty fields are missing too.
DEFAULT_NA_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)


def scan_csv(
    spark: SparkSession, paths: str | Sequence[str], na_tokens: Sequence[str] = DEFAULT_NA_TOKENS
) -> DataFrame:
    """CSV files with a header, all columns as text; any of ``na_tokens`` reads as NULL.

    Files whose headers differ in order are rejected rather than read by position.
    """
    df = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("multiLine", True)
        .option("enforceSchema", False)
        .option("inferSchema", False)
        .csv(paths if isinstance(paths, str) else list(paths))
    )
    tokens = list(na_tokens)
    return df.select(*[F.when(~F.col(f"`{c}`").isin(tokens), F.col(f"`{c}`")).alias(c) for c in df.columns])


def scan_positional_csv(spark: SparkSession, paths: str | Sequence[str], names: Sequence[str]) -> DataFrame:
    """CSV files with a header whose names are ignored: columns are renamed by position.

    A file with a different number of columns is an error.
    """
    df = spark.read.option("header", True).option("inferSchema", False).csv(paths if isinstance(paths, str) else list(paths))
    if len(df.columns) != len(names):
        raise ValueError(f"expected {len(names)} columns, found {len(df.columns)}: {df.columns}")
    return df.toDF(*names)


def write_csv(df: DataFrame, path: str, order_by: Sequence = (), single_file: bool = False) -> None:
    """Overwrites ``path`` with a CSV table with a header and rows in ``order_by`` order.

    Values are written as they are, blanks included.

    ``single_file`` funnels the output through one task; use it only for small tables.
    """
    out = df.orderBy(*order_by) if order_by else df
    if single_file:
        out = out.coalesce(1)
    (
        out.write.mode("overwrite")
        .option("header", True)
        # Keep text exactly as it is: Spark's writer trims blanks around values by default.
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
