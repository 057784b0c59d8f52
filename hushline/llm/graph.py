"""Connected components of an edge table, and grouping of sorted Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def saved(df: DataFrame) -> DataFrame:
    """Cut the lineage with a copy in the shared folder of ``spark.checkpoint.dir``."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        folder = context.getConf().get("spark.checkpoint.dir")
        if not folder:
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(folder)
    return df.checkpoint()


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); a component is its smallest node.

    Alternates two contractions that turn each neighbourhood into a star around its smallest node,
    until nothing changes. Minima are pre-aggregated, so a node with very many neighbours is never
    gathered. An empty table gives an empty result.
    """
    now = saved(edges.where("a <> b").select(F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high")).distinct())
    mark = _mark(now)
    while mark[0]:
        both = now.unionByName(now.select(F.col("high").alias("low"), F.col("low").alias("high")))
        least = both.groupBy("low").agg(F.least("low", F.min("high")).alias("least"))
        wide = both.where("high > low").join(least, "low").select(F.col("least").alias("low"), "high")
        wide = wide.where("low < high").distinct()
        below = wide.groupBy("high").agg(F.min("low").alias("least"))
        narrow = wide.join(below, "high")
        now = saved(narrow.select(F.col("least").alias("low"), "high")
                    .unionByName(narrow.select(F.col("least").alias("low"), F.col("low").alias("high")))
                    .where("low < high").distinct())
        before, mark = mark, _mark(now)
        if before == mark:
            break
    return (now.select(F.col("high").alias("node"), F.col("low").alias("component"))
            .unionByName(now.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()))


def _mark(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("low", "high")), F.sum(F.xxhash64("high", "low") % 1000003)).first()
    return tuple(row)


def runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Stretches of equal integer ``keys`` of batches sorted by them, each as one table."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        values = np.stack([batch.column(k).to_numpy(zero_copy_only=False) for k in keys], 1)
        cuts = [0, *(np.flatnonzero((values[1:] != values[:-1]).any(1)) + 1).tolist(), batch.num_rows]
        for begin, end in zip(cuts, cuts[1:]):
            key = tuple(values[begin])
            if held and key != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(begin, end - begin))
            last = key
    if held:
        yield pa.Table.from_batches(held)
