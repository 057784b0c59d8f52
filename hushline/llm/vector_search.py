"""Exact nearest vectors by inner product, with an index in order of impact.

The index keeps the components (postings) of a block of vectors in segments by the size of their
value, rounded down to a power of two, largest first. A search adds up segment after segment, for many
queries at once. What the segments left can still add to a score is at most the product of two norms,
so the search stops as soon as few vectors can be among the best, which is proven by that bound, and
scores those exactly. The best of earlier blocks raise the bar for later ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hushline.llm.graph import saved

#: Vectors of an index block, and queries that are searched together.
BLOCK, TOGETHER = 8192, 512
#: Vectors and queries that one group of rows holds at most, about.
VECTORS, QUERIES = 1 << 17, 1 << 13
#: Vectors of the first block, which sets the bar.
FIRST = 1024
#: The search goes on with the next segment while more than this share of the vectors is possible.
POSSIBLE = 0.02


@dataclass
class Index:
    """A block of vectors: segments of postings by falling impact, and what they leave."""

    ids: np.ndarray
    values: np.ndarray
    segments: list[tuple[np.ndarray, np.ndarray, np.ndarray]]
    rest: list[np.ndarray]

    @classmethod
    def of(cls, ids: np.ndarray, values: np.ndarray) -> Index:
        impact = np.frexp(np.abs(values).astype(np.float64))[1]
        row, column = np.nonzero(values)
        order = np.argsort(-impact[row, column], kind="stable")
        row, column = row[order], column[order]
        level = impact[row, column]
        bounds = [0, *(np.flatnonzero(np.diff(level)) + 1).tolist(), len(level)]
        segments, rest = [], []
        left = (values.astype(np.float64) ** 2).sum(1)
        for begin, end in zip(bounds, bounds[1:]):
            own = row[begin:end], column[begin:end], values[row[begin:end], column[begin:end]]
            left = left - np.bincount(own[0], own[2].astype(np.float64) ** 2, len(ids))
            segments.append(own)
            rest.append(np.sqrt(np.maximum(left, 0)) * (1 + 1e-9))
        return cls(ids, values, segments, rest)


@dataclass
class Best:
    """The ``k`` best (score, id) found so far of some queries, in order."""

    k: int
    scores: np.ndarray
    ids: np.ndarray

    @classmethod
    def none(cls, k: int, queries: int) -> Best:
        return cls(k, np.full((queries, k), np.iinfo(np.int64).min), np.full((queries, k), np.iinfo(np.int64).max))

    def add(self, query: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Take in candidates that aren't known yet; ``query`` says which query each is for."""
        touched = np.unique(query)
        query = np.concatenate([np.repeat(touched, self.k), query])
        scores = np.concatenate([self.scores[touched].ravel(), scores])
        ids = np.concatenate([self.ids[touched].ravel(), ids])
        order = np.lexsort((ids, ~scores, query))
        first = np.searchsorted(query[order], touched)
        chosen = order[first[:, None] + np.arange(self.k)]
        self.scores[touched], self.ids[touched] = scores[chosen], ids[chosen]


def search(index: Index, ids: np.ndarray, queries: np.ndarray, best: Best) -> None:
    """Bring ``best`` up to date with the vectors of a block; a query's own id is no candidate."""
    bar, last = best.scores[:, -1], best.ids[:, -1]
    norms = np.sqrt((queries.astype(np.float64) ** 2).sum(1)) * (1 + 1e-9)
    exact = int(np.abs(index.values).max(initial=0)) * int(np.abs(queries).max(initial=0)) * queries.shape[1]
    kind = np.float32 if exact < 1 << 24 else np.float64 if exact < 1 << 53 else np.int64
    weights = queries.T.astype(kind)
    known = np.zeros((len(index.ids), len(ids)), kind)
    other = index.ids[:, None] != ids
    possible = other
    for k, (row, column, value) in enumerate(index.segments):
        postings = np.zeros(index.values.shape, kind)
        postings[row, column] = value
        known += postings @ weights
        if k + 1 < len(index.segments):
            possible = (known + np.outer(index.rest[k], norms) >= bar) & other
            if possible.sum() <= POSSIBLE * possible.size:
                vector, query = np.nonzero(possible)
                scores = np.concatenate([np.zeros(0, np.int64), *(
                    np.einsum("ij,ij->i", index.values[vector[i : i + 32768]], queries[query[i : i + 32768]]) for i in range(0, len(vector), 32768))])
                break
    else:  # nothing is left, so all scores are known
        vector, query = np.nonzero(((known > bar) | ((known == bar) & (index.ids[:, None] < last))) & other)
        scores = known[vector, query].astype(np.int64)
    best.add(query, scores, index.ids[vector])


def _matrix(column: pa.Array, width: int = 0) -> np.ndarray:
    """Lists of integers as rows, filled up with zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), max(width, int(sizes.max(initial=0)))), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = column.flatten().to_numpy()
    return out


def _searched(k: int):
    def search_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state: tuple[int, np.ndarray, np.ndarray, Best] | None = None
        held: list[tuple[np.ndarray, np.ndarray]] = []
        fresh: list[tuple[np.ndarray, np.ndarray]] = []
        size, most = 0, FIRST

        def joined(parts: list[tuple[np.ndarray, np.ndarray]], width: int = 0) -> tuple[np.ndarray, np.ndarray]:
            width = max([width, *(v.shape[1] for _, v in parts)])
            return np.concatenate([i for i, _ in parts]), np.concatenate([np.pad(v, ((0, 0), (0, width - v.shape[1]))) for _, v in parts])

        def flush() -> None:
            nonlocal size, most
            if fresh and state:
                _, query_ids, queries, best = state
                ids, values = joined(fresh, queries.shape[1])
                index = Index.of(ids, values[:, : queries.shape[1]])  # what a query lacks counts nothing
                for i in range(0, len(query_ids), TOGETHER):
                    part = slice(i, i + TOGETHER)
                    own = Best(k, best.scores[part], best.ids[part])
                    search(index, query_ids[part], queries[part], own)
            fresh.clear()
            size, most = 0, BLOCK

        def result() -> Iterator[pa.RecordBatch]:
            nonlocal state, most
            flush()
            if state:
                _, query_ids, _, best = state
                for i in range(0, len(query_ids), 4096):
                    found = np.nonzero(best.ids[i : i + 4096] != np.iinfo(np.int64).max)
                    yield pa.RecordBatch.from_arrays([pa.array(query_ids[i : i + 4096][found[0]]), pa.array(best.ids[i : i + 4096][found]),
                                                      pa.array(best.scores[i : i + 4096][found])], names=["query_id", "vec_id", "score"])
            state, most = None, FIRST

        now = -1
        for batch in batches:
            cells = batch.column(0).to_numpy()
            vectors = batch.column(1).to_numpy(zero_copy_only=False)
            cuts = [0, *(np.flatnonzero((np.diff(cells) != 0) | (np.diff(vectors.astype(np.int8)) != 0)) + 1).tolist(), len(cells)]
            for begin, end in zip(cuts, cuts[1:]):
                if begin == end:
                    continue
                if cells[begin] != now:
                    yield from result()
                    held.clear()
                    now = cells[begin]
                rows = batch.slice(begin, end - begin)
                own = rows.column(2).to_numpy(), _matrix(rows.column(3))
                if not vectors[begin]:
                    held.append(own)
                    continue
                if state is None:
                    if not held:
                        continue
                    ids, queries = joined(held)
                    state = (now, ids, queries, Best.none(k, len(ids)))
                for i in range(0, len(own[0]), FIRST):
                    fresh.append((own[0][i : i + FIRST], own[1][i : i + FIRST]))
                    size += len(fresh[-1][0])
                    if size >= most:
                        flush()
        yield from result()

    return search_groups


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query: query_id, rank, vec_id, score.

    Both tables have vec_id and ``values``, a list of integers whose inner products
    fit into 64 bits; missing components are 0.
    A vector with the query's id is not a candidate. Equal scores are ranked by vec_id. Rows without
    an id or values, or with a null among them, take no part; of rows that repeat an id, the one with
    the smallest values counts. Groups of queries meet groups of vectors, each of a limited size.
    """
    spark = vectors.sparkSession

    def once(rows: DataFrame) -> DataFrame:
        usable = rows.where("vec_id is not null and values is not null and not exists(values, v -> v is null)")
        return saved(usable.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min(F.col("values").cast("array<int>")).alias("values")))

    vectors, queries = once(vectors), once(queries)
    stripes = max(-(-vectors.count() // VECTORS), spark.sparkContext.defaultParallelism)
    groups = -(-queries.count() // QUERIES) or 1

    def dealt(rows: DataFrame, vector: bool) -> DataFrame:
        own, others = (stripes, groups) if vector else (groups, stripes)
        place = F.pmod(F.xxhash64("vec_id"), F.lit(own))
        copies = F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias("_other")
        rows = rows.select("vec_id", "values", place.alias("_own"), copies)
        cell = F.col("_own") * groups + F.col("_other") if vector else F.col("_other") * groups + F.col("_own")
        return rows.select(cell.cast("long").alias("cell"), F.lit(vector).alias("vector"), "vec_id", "values")

    cells = dealt(queries, False).unionByName(dealt(vectors, True))
    found = cells.repartition(stripes * groups, "cell").sortWithinPartitions("cell", "vector").mapInArrow(
        _searched(k), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
