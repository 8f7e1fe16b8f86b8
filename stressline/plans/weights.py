"""An index whose weights come from each geography's own data, to test how far the fixed weights shape the index."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from stressline.plans.composite import ZCOLS

# Z-scores are about 1 in size; less variance than this is rounding.
LEAST_VARIANCE = 1e-12


@F.pandas_udf(ArrayType(DoubleType()))
def _first_component(covariances: pd.Series) -> pd.Series:
    """The unit vector of largest variance for each covariance matrix, given row by row."""
    n = len(ZCOLS)
    if covariances.empty:
        return pd.Series([], dtype=object)
    _, vectors = np.linalg.eigh(np.stack(covariances.to_numpy()).reshape(-1, n, n))
    return pd.Series(list(vectors[:, :, -1]))


def data_weights(overall: DataFrame) -> DataFrame:
    """Per ``geo_id``, the first principal component of its z-scores: (geo_id, the seven weights, mean, variance, explained_share).

    The weights' squares add up to 1; their sign gives the weighted sum a positive covariance with the overall index.
    ``mean`` and ``variance`` are those of the weighted sum. Geographies with one row or without variance are left out.
    Only the 7 x 7 covariances of a geography leave its rows, so a long history is never gathered.
    """
    pairs = [(a, b) for i, a in enumerate(ZCOLS) for b in ZCOLS[i:]]
    moments = overall.groupBy("geo_id").agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.covar_pop(a, b).alias(f"{a}*{b}") for a, b in pairs],
        *[F.covar_pop(a, "overall_stress_index").alias(f"{a}*overall") for a in ZCOLS],
        *[F.avg(a).alias(f"{a}*mean") for a in ZCOLS],
    )
    matrix = F.array(*[F.col(f"{a}*{b}" if (a, b) in pairs else f"{b}*{a}") for a in ZCOLS for b in ZCOLS])
    total = sum((F.col(f"{a}*{a}") for a in ZCOLS), F.lit(0.0))
    found = moments.where((F.col("_n") > 1) & (total > LEAST_VARIANCE)).withColumns({"_total": total, "_matrix": matrix})
    found = found.withColumn("_w", _first_component("_matrix"))
    weighted = lambda name: sum((F.col("_w")[i] * F.col(f"{a}*{name}") for i, a in enumerate(ZCOLS)), F.lit(0.0))
    found = found.withColumn("_sign", F.when(weighted("overall") < 0, -1.0).otherwise(1.0))
    variance = sum((F.col("_w")[i] * F.col("_w")[j] * F.col("_matrix")[i * len(ZCOLS) + j] for i in range(len(ZCOLS)) for j in range(len(ZCOLS))), F.lit(0.0))
    return found.select(
        "geo_id", *[(F.col("_sign") * F.col("_w")[i]).alias(a) for i, a in enumerate(ZCOLS)],
        (F.col("_sign") * weighted("mean")).alias("mean"), variance.alias("variance"), (variance / F.col("_total")).alias("explained_share"),
    )


def data_weighted_stress_index(overall: DataFrame, weights: DataFrame) -> DataFrame:
    """(geo_id, date, weighted_index, explained_share): the overall index's rows blended by ``data_weights``, with mean 0
    and population standard deviation 1 in each geography."""
    own = weights.select("geo_id", F.array(*ZCOLS).alias("_w"), "mean", "variance", "explained_share")
    weighted = sum((F.col("_w")[i] * F.col(a) for i, a in enumerate(ZCOLS)), F.lit(0.0))
    return overall.join(own, "geo_id").select(
        "geo_id", "date", ((weighted - F.col("mean")) / F.sqrt("variance")).alias("weighted_index"), "explained_share"
    )
