"""Spectrum text files as a line table.

``read_text_lines`` reads many text files in parallel and numbers each file's lines in file
order. A split of a large file is read by its own task; Spark's file metadata gives each
split's byte offset and ``monotonically_increasing_id`` orders rows within a split, so the
line number is a position in ``(split offset, row id)`` order, computed without sorting a
whole file in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hushline.functions import paths
from hushline.operators.ordering import ordered_positions


def read_text_lines(spark: SparkSession, location: str | list[str]) -> DataFrame:
    """``path, line_no, line`` for every line of the text files under ``location``."""
    raw = spark.read.option("recursiveFileLookup", "true").text(location).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"),
        F.col("value").alias("line"),
    )
    return ordered_positions(raw, ["path"], [("_b", F.col("_block"))], ["_block", "_row"],
                             name="line_no").select("path", "line_no", "line")


def line_table(lines: DataFrame) -> DataFrame:
    """Add the class folder, file name and backup flag to ``path, line_no, line``."""
    path = F.col("path")
    return lines.select(
        "path", "line_no",
        paths.class_folder(path).alias("category"),
        paths.file_name(path).alias("file_name"),
        paths.is_backup(path).alias("is_backup"),
        "line",
    )


def write_line_table(table: DataFrame, location: str) -> None:
    """Store a line table as Parquet partitioned by class folder."""
    table.write.partitionBy("category").parquet(location)
