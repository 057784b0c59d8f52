"""Python functions over columns whose rows are large."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DataType


def in_steps(work: Callable[..., pa.Array], kind: DataType, rows: int):
    """Arrow UDF of type ``kind`` that gives ``work`` at most ``rows`` rows at a time.

    Spark sends batches of many megabytes. Results that are larger than their input, and all that
    is held on the way to them, then need memory for a few rows instead of for a batch.

    It is marked as nondeterministic so that filters on its results aren't moved before it, which would
    run it twice, each time in a Python worker of its own.
    """
    def steps(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for begin in range(0, len(columns[0]), rows):
                yield work(*(column.slice(begin, rows) for column in columns))

    return arrow_udf(steps, kind).asNondeterministic()


def lists(values: np.ndarray | pa.Array, lengths: list[int]) -> pa.Array:
    """Arrays of the given lengths, cut from ``values`` in order."""
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *lengths]), pa.int32()), pa.array(values))


def matrix(arrays: pa.Array) -> np.ndarray:
    """Equally long arrays of numbers as the rows of a matrix."""
    return arrays.flatten().to_numpy(zero_copy_only=False).reshape(len(arrays), -1)
