"""Training examples from keyed readings.

A sample tag names one 2,048-line chunk of a clip's spectrum text. Its readings, ordered by
frequency, form the example's intensity vector. Plans keep to one shuffle: readings are
parsed (dropping junk lines) before they move, hash-partitioned by sample, de-duplicated,
sized and collected within the same partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

N_BINS = 2048
SPLIT_SEED = 11


def sorted_intensities(freq: str = "freq", intensity: str = "intensity") -> Column:
    """Aggregate: intensities by ascending frequency, equal frequencies by intensity."""
    return F.transform(F.sort_array(F.collect_list(F.struct(freq, intensity))),
                       lambda r: r[intensity])


def exact_size_members(df: DataFrame, keys: Sequence[str], n: int) -> DataFrame:
    """Rows of the groups that hold exactly ``n`` rows, for skewed keys.

    Sizes come from a partial aggregate (one row per key and task crosses the network); only
    rows of exact-size groups pass a semi join, so a key holding a large share of the rows is
    counted and dropped, never buffered in one task (adaptive execution also splits a skewed
    join partition).
    """
    sizes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_group_n")).where(F.col("_group_n") == n)
    return df.join(sizes.select(*keys), list(keys), "left_semi")


def split_bucket(key: Column, seed: int = SPLIT_SEED) -> Column:
    """0..99 from the first 8 hex digits of md5('<seed>:' + key): stable per key and
    independent of partitioning, unlike ``randomSplit``."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") % 100).cast("int")


def split_part(bucket: Column, train: int = 80, validation: int = 10) -> Column:
    return (
        F.when(bucket < train, F.lit("train"))
        .when(bucket < train + validation, F.lit("validation"))
        .otherwise(F.lit("test"))
    )


def uniform_from_key(key: Column, salt: str) -> Column:
    """A deterministic value in [0, 1) per key, for reproducible subsampling."""
    digest = F.md5(F.concat(F.lit(salt), key))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / float(1 << 32)
