"""The project's input tables and their declared schemas.

Tables are Parquet, one dataset per name under a tables folder. Schemas are declared, not
inferred, so streaming reads and empty inputs behave the same as batch reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Live capture text, one row per received line.
SPECTRUM_LINES_SCHEMA = T.StructType([
    T.StructField("stream_id", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

# Labelled training text files, one row per line.
TAGGED_LINES_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

# Audio corpus as files.
WAV_FILES_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modification_time", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

# Labelling key presses.
ANNOTATIONS_SCHEMA = T.StructType([
    T.StructField("clip_id", T.StringType()),
    T.StructField("code", T.StringType()),
    T.StructField("pressed_at", T.TimestampType()),
])

SCHEMAS = {
    "spectrum_lines": SPECTRUM_LINES_SCHEMA,
    "tagged_lines": TAGGED_LINES_SCHEMA,
    "wav_files": WAV_FILES_SCHEMA,
    "annotations": ANNOTATIONS_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one project table with its declared schema (columns in declared order)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def stream_table(spark: SparkSession, tables_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one project table as an unbounded file source with its declared schema.

    New Parquet files dropped next to the table's files are picked up as they arrive; the
    table's own files form the first micro-batches.
    """
    return stream_parquet(spark, table_path(tables_dir, name), SCHEMAS[name], max_files_per_trigger)


def stream_parquet(spark: SparkSession, location: str, schema: T.StructType,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file source with a declared schema.

    ``location`` may be a folder of Parquet files or a single Parquet file; a single file is
    watched through its folder with a file-name filter.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(location)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(path) and fs.getFileStatus(path).isFile():
        return reader.option("pathGlobFilter", path.getName()).parquet(str(path.getParent()))
    return reader.parquet(location)
