"""A mergeable quantile sketch for non-negative values, stored as counts in logarithmic bins.

Based on DDSketch (Masson, Rim and Lee, 2019). Estimates are within ``RELATIVE_ERROR`` of the true
quantile. Merging only sums counts, so results are independent of partitioning.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, count, lit, ln, when

RELATIVE_ERROR = 0.005

_GROWTH = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def build_sketch(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the value count ``n`` per group and ``bin``. Zeros go in the null bin."""
    bin_number = ceil(ln(value_col) / math.log(_GROWTH)).alias("bin")
    return (
        df.dropna(subset=value_col)
        .groupBy(*keys, bin_number)
        .agg(count("*").alias("n"))
    )


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches from finer-grained groups or multiple runs into one per ``keys`` group."""
    return sketches.groupBy(*keys, "bin").agg(F.sum("n").alias("n"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Return each group's size ``n`` and one column per named quantile."""
    window = Window.partitionBy(*keys)
    cumulative_fraction = F.sum("n").over(window.orderBy("bin")) / F.sum("n").over(
        window
    )
    bin_value = coalesce(2 * F.pow(lit(_GROWTH), "bin") / (1 + _GROWTH), lit(0.0))
    quantile_cols = [
        F.min(when(col("reached") >= quantile, bin_value)).alias(name)
        for name, quantile in quantiles.items()
    ]
    cdf = sketches.withColumn("reached", cumulative_fraction)
    return cdf.groupBy(*keys).agg(F.sum("n").alias("n"), *quantile_cols)
