"""Statistics of one signal held as an array column, evaluated in the JVM.

These are the per-row forms of the signal profile (mean, population variance, deviation,
range, exceedances, z-scores); they need no shuffle. The mean is computed in its own
projection before it is used inside a lambda, so it is not recomputed per element.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0).cast("double"), lambda acc, x: acc + x)


def array_mean(values: Column) -> Column:
    """Arithmetic mean; null for an empty array."""
    return F.try_divide(array_sum(values), F.size(values).cast("double"))


def squared_deviation_sum(values: Column, mean: Column) -> Column:
    return F.aggregate(values, F.lit(0.0).cast("double"),
                       lambda acc, x: acc + (x - mean) * (x - mean))


def with_array_stats(df: DataFrame, values: str, prefix: str = "") -> DataFrame:
    """Add ``n, mean, variance, sd, value_range`` of array column ``values``.

    Variance is the population variance (divisor n), computed in two passes: the mean first,
    then the sum of squared deviations from it.
    """
    mean = f"{prefix}mean"
    out = df.withColumn(f"{prefix}n", F.size(values).cast("long")).withColumn(
        mean, array_mean(F.col(values)))
    variance = F.try_divide(squared_deviation_sum(F.col(values), F.col(mean)),
                            F.col(f"{prefix}n").cast("double"))
    return (
        out.withColumn(f"{prefix}variance", variance)
        .withColumn(f"{prefix}sd", F.sqrt(f"{prefix}variance"))
        .withColumn(f"{prefix}value_range", F.array_max(values) - F.array_min(values))
    )


def exceedance_count(values: Column, threshold: Column) -> Column:
    """Number of elements whose absolute value is strictly above ``threshold``."""
    return F.size(F.filter(values, lambda x: F.abs(x) > threshold)).cast("long")


def zscores(values: Column, mean: Column, sd: Column) -> Column:
    """``(x - mean) / sd`` element by element, order kept; all null when sd is 0."""
    return F.transform(values, lambda x: F.try_divide(x - mean, sd))
