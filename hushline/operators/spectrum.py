"""Spectrum aggregates: per-frequency totals and means.

Totals are mergeable partial aggregates (sum and count): totals of disjoint slices add up to
the totals of the whole, which is what lets batch, streaming and incremental runs share them.
Spark computes them with a partial aggregate before the shuffle, so only one row per
(key, frequency) and task crosses the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def frequency_totals(readings: DataFrame, keys: Sequence[str] = ("stream_id",)) -> DataFrame:
    """``keys + (freq, total, n)``: sum of intensities and number of readings per exact freq."""
    return readings.groupBy(*keys, "freq").agg(
        F.sum("intensity").alias("total"), F.count(F.lit(1)).alias("n"))


def merge_totals(totals: DataFrame, keys: Sequence[str] = ("stream_id",)) -> DataFrame:
    """Combine partial totals of disjoint slices into totals of the whole."""
    return totals.groupBy(*keys, "freq").agg(
        F.sum("total").alias("total"), F.sum("n").alias("n"))


def mean_spectrum(totals: DataFrame, keys: Sequence[str] = ("stream_id",)) -> DataFrame:
    """``keys + (freq, mean_intensity, n, rank)`` where rank orders freq ascending per key.

    Ranking runs on the aggregated table (one row per distinct frequency of a key), which is
    bounded by the number of distinct frequencies, not by the number of readings.
    """
    by_freq = Window.partitionBy(*keys).orderBy("freq")
    return totals.select(
        *keys, "freq",
        (F.col("total") / F.col("n")).alias("mean_intensity"),
        "n",
        F.row_number().over(by_freq).cast("long").alias("rank"),
    )
