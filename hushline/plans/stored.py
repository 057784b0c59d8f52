"""Jobs that store their result in the shared workspace, where a rerun replaces it.

Each returns the rows it stored. ``output`` says where the files are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hushline.outputs import Output
from hushline.plans import capture, corpus, training_text
from hushline.workspace import Workspace


def output(spark: SparkSession, tables_dir: str, name: str) -> Output:
    """The stored result of a job over these tables."""
    return Output(spark, Workspace.from_session(spark).for_source(tables_dir).path("outputs", name))


def scan_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The line table, stored by class folder."""
    rows = training_text.scan_lines(spark, tables_dir)
    folder = output(spark, tables_dir, "lines").publish(lambda to: training_text.store_line_table(spark, tables_dir, to))
    return spark.read.schema(rows.schema).parquet(folder).select(rows.columns)


def compact_training_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The labelled lines, stored as one text per class in ``text`` and as rows in ``rows``."""

    def write(folder: str) -> None:
        training_text.compact_training_text(spark, tables_dir).write.parquet(f"{folder}/rows")
        training_text.write_compact_training_text(spark.read.parquet(f"{folder}/rows"), f"{folder}/text")

    return spark.read.parquet(output(spark, tables_dir, "training_text").publish(write) + "/rows")


def corpus_spectra(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spectra of the labelled clips, stored as tagged text per class in ``spectra``, as rows in ``rows``, and
    with the clips that don't decode in ``rejects``."""

    def write(folder: str) -> None:
        corpus.corpus_spectra(spark, tables_dir).write.parquet(f"{folder}/rows")
        corpus.write_corpus_spectra(spark, tables_dir, folder, spark.read.parquet(f"{folder}/rows"))

    return spark.read.parquet(output(spark, tables_dir, "spectra").publish(write) + "/rows")


def frame_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reading groups that are no frame, stored beside the frames."""
    folder = output(spark, tables_dir, "frames").publish(lambda to: capture.write_frames(spark, tables_dir, to))
    return spark.read.parquet(f"{folder}/frame_rejects")


# Jobs of this module that take (spark, tables_dir) and return a DataFrame. They have the names of the jobs
# whose results they store.
JOBS = ("scan_lines", "compact_training_text", "corpus_spectra", "frame_rejects")
