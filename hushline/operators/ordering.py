"""Positions of rows in a sort order, computed without sending a whole group to one task.

A plain ``row_number().over(Window.partitionBy(key).orderBy(...))`` sorts each key in a single
task, so one large key (a long file, a busy stream, a class with most of the rows) becomes one
straggler. Here the order is cut into buckets: rows are numbered within each bucket in
parallel, bucket sizes are counted, a running sum over the (small) table of bucket sizes gives
each bucket's offset, and the offset is joined back. The result equals the single-window
numbering exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ordered_positions(df: DataFrame, keys: Sequence[str], buckets: Sequence[tuple[str, Column]],
                      order: Sequence[str], name: str = "position") -> DataFrame:
    """Add ``name``: the 1-based position of each row within ``keys`` by ``order``.

    ``buckets`` are ``(column name, expression)`` pairs whose values are non-decreasing in
    ``order`` (for example ``line_no div 65536``); they split each key into ordered ranges.
    ``order`` must not tie within a key.
    """
    bucket_names = [b for b, _ in buckets]
    part = [*keys, *bucket_names]
    with_buckets = df
    for bucket_name, expr in buckets:
        with_buckets = with_buckets.withColumn(bucket_name, expr)
    with_buckets = with_buckets.repartition(*part)

    numbered = with_buckets.withColumn(
        "_rn", F.row_number().over(Window.partitionBy(*part).orderBy(*order)))
    sizes = with_buckets.groupBy(*part).agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(*keys).orderBy(*bucket_names).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = sizes.select(*part, F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    return (
        numbered.join(offsets, part)
        .withColumn(name, (F.col("_offset") + F.col("_rn")).cast("long"))
        .drop("_rn", "_offset", *bucket_names)
    )
