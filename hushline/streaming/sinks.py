"""Exactly-once table sinks for ``foreachBatch``.

A ``BatchLog`` is a Parquet table with one folder per micro-batch (``batch=<id>``). A batch
writes only its own folder, in overwrite mode, so a batch replayed after a failure replaces
what its first attempt wrote and the checkpoint's offsets decide what counts: nothing is lost
or written twice. Readers see the union of all batches; for upsert tables, the row of the
highest batch per key wins (``latest``), which makes the log an upsert table without a
table format.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH = "batch"


def _fs(spark: SparkSession, location: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(location)
    return path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def names(spark: SparkSession, location: str) -> list[str]:
    """Names of what lies directly in a folder; none if there is no such folder."""
    path, fs = _fs(spark, location)
    return [s.getPath().getName() for s in fs.listStatus(path)] if fs.exists(path) else []


def exists(spark: SparkSession, location: str) -> bool:
    path, fs = _fs(spark, location)
    return bool(fs.exists(path))


def create_marker(spark: SparkSession, location: str) -> None:
    """Create an empty file."""
    path, fs = _fs(spark, location)
    fs.create(path).close()


def fingerprint(spark: SparkSession, location: str) -> str:
    """Size, number of files and time of the last change of a table; empty if there is none."""
    path, fs = _fs(spark, location)
    if not fs.exists(path):
        return ""
    content = fs.getContentSummary(path)
    return f"{content.getLength()}-{content.getFileCount()}-{fs.getFileStatus(path).getModificationTime()}"


class BatchLog:
    """A Parquet table written one micro-batch at a time."""

    def __init__(self, location: str, schema: T.StructType):
        self.location = location.rstrip("/")
        self.schema = schema

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.select(*[f.name for f in self.schema.fields]).write.mode("overwrite").parquet(
            f"{self.location}/{BATCH}={int(batch_id)}")

    def numbers(self, spark: SparkSession) -> list[int]:
        """The batches written so far, in order."""
        return sorted(int(n.partition("=")[2]) for n in names(spark, self.location) if n.startswith(f"{BATCH}="))

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """All rows (with the ``batch`` column), optionally only batches before ``before``.

        Batches that were merged are read from their merged copy. Which copy that is gets decided
        here, once, so a reader never sees a row twice or misses one while batches are merged.
        """
        numbers = [n for n in self.numbers(spark) if before is None or n < before]
        merged = self._merged(spark, before)
        if merged < 0:
            return self.only(spark, numbers)
        full = T.StructType([*self.schema.fields, T.StructField(BATCH, T.LongType())])
        return spark.read.schema(full).parquet(f"{self.location}-merged/upto={merged}").unionByName(
            self.only(spark, [n for n in numbers if n > merged]))

    def _merged(self, spark: SparkSession, before: int | None) -> int:
        """The last batch of the latest complete merged copy; -1 if there is none."""
        copies = [int(n.partition("=")[2]) for n in names(spark, f"{self.location}-merged") if n.startswith("upto=")]
        for last in sorted(copies, reverse=True):
            if (before is None or last < before) and exists(spark, f"{self.location}-merged/upto={last}/_SUCCESS"):
                return last
        return -1

    def merge(self, spark: SparkSession, upto: int, order: str) -> None:
        """Copy all batches up to ``upto`` into few files sorted by ``order``, whose statistics let readers skip most.

        The copy counts from the moment its success marker is there. Folders that it replaces are left
        for running readers; nothing lists them any more, and a retention rule can remove them later.
        """
        (self.read(spark, upto + 1).repartitionByRange(order).sortWithinPartitions(order)
         .write.mode("overwrite").parquet(f"{self.location}-merged/upto={upto}"))

    def only(self, spark: SparkSession, batches: int | Iterable[int]) -> DataFrame:
        """Rows of some batches (with the ``batch`` column), without a look at other folders.

        Batches before the first one have no rows.
        """
        chosen = [batches] if isinstance(batches, int) else sorted(set(batches))
        full = T.StructType([*self.schema.fields, T.StructField(BATCH, T.LongType())])
        paths = [f"{self.location}/{BATCH}={b}" for b in chosen if b >= 0]
        if not paths:
            return spark.createDataFrame([], full)
        return spark.read.schema(full).option("basePath", self.location).parquet(*paths)

    def latest(self, spark: SparkSession, keys: Sequence[str], before: int | None = None,
               columns: Sequence[str] | None = None, among: Column | None = None) -> DataFrame:
        """One row per key: the one written by the highest batch, optionally of those before
        ``before``. ``columns`` names the values to read besides the keys, ``among`` is a
        condition on the keys."""
        values = [c for c in columns or self.schema.names if c not in keys]
        rows = self.read(spark, before)
        rows = (rows if among is None else rows.where(among)).groupBy(*keys).agg(
            F.max_by(F.struct(*values), F.col(BATCH)).alias("_v"))
        return rows.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])

    def rows(self, spark: SparkSession) -> DataFrame:
        return self.read(spark).drop(BATCH)


class BatchWork:
    """Writes of one micro-batch that run beside each other, and results kept while it lasts.

    The batch only ends once all writes have, and fails if one does.
    """

    def __enter__(self) -> BatchWork:
        self.pool, self.writes, self.results = ThreadPoolExecutor(4), [], []
        return self

    def kept(self, df: DataFrame) -> DataFrame:
        self.results.append(df.persist(StorageLevel.MEMORY_AND_DISK))
        return self.results[-1]

    def start(self, write: Callable[[DataFrame, int], None], df: DataFrame, batch_id: int) -> None:
        self.writes.append(self.pool.submit(write, df, batch_id))

    def finish(self) -> None:
        while self.writes:
            self.writes.pop().result()

    def __exit__(self, kind, *_) -> None:
        try:
            if kind is None:
                self.finish()
        finally:
            self.pool.shutdown()
            for df in self.results:
                df.unpersist()


def run_until_caught_up(writer, checkpoint: str) -> None:
    """Start a query that processes everything available now, then stops."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
