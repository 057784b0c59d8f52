"""Batch jobs over labelled training text (the ``tagged_lines`` table).

Training text is each clip's spectrum output, cut every 2,048 raw lines, with each line
tagged by its chunk (``<clip>_freqsaa``, ``..ab``, ...). The class is the folder after
``supervised_samples/``. Backup copies under ``bkp/`` repeat lines and must count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hushline.functions import paths
from hushline.operators import examples as ex
from hushline.operators import readings
from hushline.operators.framing import chunk_suffix
from hushline.operators.ordering import ordered_positions
from hushline.sources.tables import read_table
from hushline.sources.text import line_table, write_line_table

N_BINS = ex.N_BINS
# Classes used for training and their labels: ads are the positive class.
LABELS = {"ad": 1.0, "game": 0.0}
# Width of a line-number bucket when positions are computed per file or per class.
POSITION_BUCKET = 1 << 16


def scan_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The line table: every line with its file, position, class folder and backup flag."""
    return line_table(read_table(spark, tables_dir, "tagged_lines"))


SCAN_LINES_SQL = r"""
SELECT path, line_no,
       CASE WHEN regexp_matches(path, 'supervised_samples/[^/]+')
            THEN regexp_extract(path, 'supervised_samples/([^/]+)', 1) END AS category,
       regexp_extract(path, '[^/]*$') AS file_name,
       list_contains(string_split(path, '/'), 'bkp') AS is_backup,
       line
FROM tagged_lines
"""


def ingest_keyed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed readings ``(path, line_no, sample_id, freq, intensity)``; copies are kept."""
    return readings.keyed_readings(read_table(spark, tables_dir, "tagged_lines"))


INGEST_KEYED_SQL = r"""
SELECT path, line_no,
       regexp_extract(line, '\A(\d+\.\d+)  (\d+\.\d+)  ([^\n\r\x{85}\x{2028}\x{2029}]*freqs[^\n\r\x{85}\x{2028}\x{2029}]*)\z', 3) AS sample_id,
       CAST(regexp_extract(line, '\A(\d+\.\d+)  (\d+\.\d+)  ', 1) AS DOUBLE) AS freq,
       CAST(regexp_extract(line, '\A(\d+\.\d+)  (\d+\.\d+)  ', 2) AS DOUBLE) AS intensity
FROM tagged_lines
WHERE regexp_matches(line, '\A(\d+\.\d+)  (\d+\.\d+)  ([^\n\r\x{85}\x{2028}\x{2029}]*freqs[^\n\r\x{85}\x{2028}\x{2029}]*)\z')
"""


def _keyed(lines: DataFrame, extra_keys: list[str]) -> DataFrame:
    """Keyed readings with their file name, line number and text."""
    return readings.keyed_readings(
        lines.select(*extra_keys, paths.file_name(F.col("path")).alias("file_name"), "line_no",
                     "line", F.col("line").alias("_line")))


def _distinct_keyed(lines: DataFrame, extra_keys: list[str]) -> DataFrame:
    """Keyed readings, one per ``(file_name, line_no, line)``.

    Parsing first drops junk lines before the shuffle. Copies are removed on the full copy
    key, which hashes evenly even when one sample tag holds a large share of the lines.
    """
    return _keyed(lines, extra_keys).dropDuplicates(
        [*extra_keys, "sample_id", "file_name", "line_no", "_line"]).drop("_line")


def assemble_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One vector per sample tag: its intensities by ascending frequency, any length.

    A tag names one 2,048-line chunk of one file, so a sample's group is bounded by the
    chunking that produced the text.
    """
    keyed = _distinct_keyed(read_table(spark, tables_dir, "tagged_lines"), [])
    return keyed.groupBy("sample_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("freq") == 0.0).cast("long").alias("n_zero"),
        ex.sorted_intensities().alias("intensities"),
    )


_KEYED_DISTINCT_CTE = r"""
k AS (
  SELECT DISTINCT regexp_extract(path, '[^/]*$') AS file_name, line_no, line,
         regexp_extract(path, 'supervised_samples/([^/]+)', 1) AS category
  FROM tagged_lines
  WHERE regexp_matches(line, '\A(\d+\.\d+)  (\d+\.\d+)  ([^\n\r\x{85}\x{2028}\x{2029}]*freqs[^\n\r\x{85}\x{2028}\x{2029}]*)\z')
),
kr AS (
  SELECT category, file_name, line_no,
         regexp_extract(line, '\A(\d+\.\d+)  (\d+\.\d+)  (.*)\z', 3) AS sample_id,
         CAST(regexp_extract(line, '\A(\d+\.\d+)  (\d+\.\d+)  ', 1) AS DOUBLE) AS freq,
         CAST(regexp_extract(line, '\A(\d+\.\d+)  (\d+\.\d+)  ', 2) AS DOUBLE) AS intensity
  FROM k
)"""

ASSEMBLE_VECTORS_SQL = r"""
WITH k AS (
  SELECT DISTINCT regexp_extract(path, '[^/]*$') AS file_name, line_no, line FROM tagged_lines
  WHERE regexp_matches(line, '\A(\d+\.\d+)  (\d+\.\d+)  ([^\n\r\x{85}\x{2028}\x{2029}]*freqs[^\n\r\x{85}\x{2028}\x{2029}]*)\z')
),
kr AS (
  SELECT regexp_extract(line, '\A(\d+\.\d+)  (\d+\.\d+)  (.*)\z', 3) AS sample_id,
         CAST(regexp_extract(line, '\A(\d+\.\d+)  (\d+\.\d+)  ', 1) AS DOUBLE) AS freq,
         CAST(regexp_extract(line, '\A(\d+\.\d+)  (\d+\.\d+)  ', 2) AS DOUBLE) AS intensity
  FROM k
)
SELECT sample_id, count(*) AS n, count(*) FILTER (WHERE freq = 0) AS n_zero,
       list(intensity ORDER BY freq, intensity) AS intensities
FROM kr GROUP BY sample_id
"""


def labelled_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training text lines of the ad and game folders, with the class folder."""
    lines = read_table(spark, tables_dir, "tagged_lines")
    category = paths.class_folder(F.col("path"))
    return lines.select("path", "line_no", "line", category.alias("category")).where(
        F.col("category").isin(*LABELS))


def label_of(category) -> F.Column:
    expr = F.lit(None).cast("double")
    for name, value in LABELS.items():
        expr = F.when(category == name, F.lit(value)).otherwise(expr)
    return expr


def training_examples(spark: SparkSession, tables_dir: str, n_bins: int = N_BINS) -> DataFrame:
    """Examples with the clip's file name kept for per-clip reports.

    Samples with any other number of readings than ``n_bins`` are dropped without being
    collected.
    """
    # Sizes and members both read the keyed readings; materialise them once.
    # A clip filed under both classes counts once, as an ad.
    keyed = _keyed(labelled_lines(spark, tables_dir), ["category"]).groupBy(
        "sample_id", "file_name", "line_no", "_line").agg(
        F.first("freq").alias("freq"), F.first("intensity").alias("intensity"),
        F.min("category").alias("category")).drop("_line").checkpoint()
    sized = ex.exact_size_members(keyed, ["sample_id"], n_bins)
    return sized.groupBy("sample_id").agg(
        F.max(label_of(F.col("category"))).alias("label"),
        ex.sorted_intensities().alias("intensities"),
        F.min("file_name").alias("file_name"),
    )


def training_set(spark: SparkSession, tables_dir: str, n_bins: int = N_BINS) -> DataFrame:
    """Examples: one ``n_bins``-wide intensity vector per sample, ad 1.0 and game 0.0."""
    return training_examples(spark, tables_dir, n_bins).select("sample_id", "label", "intensities")


TRAINING_SET_SQL = "WITH" + _KEYED_DISTINCT_CTE + r"""
SELECT sample_id, max(CASE category WHEN 'ad' THEN 1.0 WHEN 'game' THEN 0.0 END)::DOUBLE AS label,
       list(intensity ORDER BY freq, intensity) AS intensities
FROM kr WHERE category IN ('ad', 'game')
GROUP BY sample_id HAVING count(*) = 2048
"""


def class_counts(spark: SparkSession, tables_dir: str, n_bins: int = N_BINS) -> DataFrame:
    """Examples per class."""
    return training_set(spark, tables_dir, n_bins).groupBy("label").agg(
        F.count(F.lit(1)).alias("n"))


CLASS_COUNTS_SQL = "WITH" + _KEYED_DISTINCT_CTE + r""",
e AS (
  SELECT sample_id, max(CASE category WHEN 'ad' THEN 1.0 WHEN 'game' THEN 0.0 END)::DOUBLE AS label
  FROM kr WHERE category IN ('ad', 'game') GROUP BY sample_id HAVING count(*) = 2048
)
SELECT label, count(*) AS n FROM e GROUP BY label
"""


def with_split(examples: DataFrame, seed: int = ex.SPLIT_SEED) -> DataFrame:
    """Add ``bucket`` and ``part`` (train / validation / test, 80/10/10) by sample id."""
    bucket = ex.split_bucket(F.col("sample_id"), seed)
    return examples.withColumn("bucket", bucket).withColumn("part", ex.split_part(F.col("bucket")))


def split_dataset(spark: SparkSession, tables_dir: str, n_bins: int = N_BINS) -> DataFrame:
    """Each example's part, from a hash of its sample id (seed 11)."""
    return with_split(training_set(spark, tables_dir, n_bins)).select(
        "sample_id", "label", "bucket", "part")


SPLIT_DATASET_SQL = "WITH" + _KEYED_DISTINCT_CTE + r""",
e AS (
  SELECT sample_id, max(CASE category WHEN 'ad' THEN 1.0 WHEN 'game' THEN 0.0 END)::DOUBLE AS label
  FROM kr WHERE category IN ('ad', 'game') GROUP BY sample_id HAVING count(*) = 2048
),
b AS (
  SELECT sample_id, label,
         CAST(CAST(('0x' || substr(md5('11:' || sample_id), 1, 8)) AS UBIGINT) % 100 AS INTEGER) AS bucket
  FROM e
)
SELECT sample_id, label, bucket,
       CASE WHEN bucket < 80 THEN 'train' WHEN bucket < 90 THEN 'validation' ELSE 'test' END AS part
FROM b
"""


def class_mean_spectra(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean intensity per class and exact frequency over every keyed reading, ranked by freq."""
    keyed = _distinct_keyed(labelled_lines(spark, tables_dir), ["category"])
    totals = keyed.groupBy("category", "freq").agg(
        F.count(F.lit(1)).alias("n"), F.avg("intensity").alias("mean_intensity"))
    return totals.withColumn(
        "rank", F.row_number().over(Window.partitionBy("category").orderBy("freq")).cast("long"))


CLASS_MEAN_SPECTRA_SQL = "WITH" + _KEYED_DISTINCT_CTE + r"""
SELECT category, freq, count(*) AS n, avg(intensity) AS mean_intensity,
       row_number() OVER (PARTITION BY category ORDER BY freq) AS rank
FROM kr WHERE category IN ('ad', 'game') GROUP BY category, freq
"""


def frame_by_count(spark: SparkSession, tables_dir: str, n_bins: int = N_BINS) -> DataFrame:
    """Cut each file every ``n_bins`` raw lines and name each chunk as its lines are tagged.

    Positions come from per-bucket numbering plus bucket offsets, so a long file is not
    sorted in one task.
    """
    lines = read_table(spark, tables_dir, "tagged_lines").select("path", "line_no")
    positioned = ordered_positions(
        lines, ["path"], [("_b", F.expr(f"line_no div {POSITION_BUCKET}"))], ["line_no"])
    chunk = F.expr(f"(position - 1) div {int(n_bins)}")
    stem = paths.strip_suffix(paths.file_name(F.col("path")), "-labeled.txt")
    return positioned.select(
        "path", "line_no", chunk.alias("chunk"),
        F.concat(stem, chunk_suffix(chunk)).alias("chunk_name"))


FRAME_BY_COUNT_SQL = r"""
WITH p AS (
  SELECT path, line_no, row_number() OVER (PARTITION BY path ORDER BY line_no) AS position
  FROM tagged_lines
),
c AS (SELECT path, line_no, (position - 1) // 2048 AS chunk FROM p)
SELECT path, line_no, chunk,
       regexp_replace(regexp_extract(path, '[^/]*$'), '-labeled\.txt$', '')
         || chr(CAST(97 + chunk // 26 AS INTEGER)) || chr(CAST(97 + chunk % 26 AS INTEGER)) AS chunk_name
FROM c
"""


def compact_training_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ad and game lines once each (backups dropped), numbered per class by file and line."""
    lines = labelled_lines(spark, tables_dir).select(
        "category", paths.file_name(F.col("path")).alias("file_name"), "line_no", "line")
    distinct = lines.dropDuplicates(["category", "file_name", "line_no"])
    return ordered_positions(
        distinct, ["category"],
        [("_f", F.col("file_name")), ("_b", F.expr(f"line_no div {POSITION_BUCKET}"))],
        ["file_name", "line_no"],
    ).select("category", "file_name", "line_no", "line", "position")


COMPACT_TRAINING_TEXT_SQL = r"""
WITH l AS (
  SELECT DISTINCT ON (category, file_name, line_no) category, file_name, line_no, line
  FROM (SELECT regexp_extract(path, 'supervised_samples/([^/]+)', 1) AS category,
               regexp_extract(path, '[^/]*$') AS file_name, line_no, line FROM tagged_lines)
  WHERE category IN ('ad', 'game')
)
SELECT category, file_name, line_no, line,
       row_number() OVER (PARTITION BY category ORDER BY file_name, line_no) AS position
FROM l
"""


def write_compact_training_text(compacted: DataFrame, location: str) -> None:
    """Write one text output per class, lines in position order.

    Range partitioning on ``(category, position)`` keeps part files in line order, so the
    parts of a class folder read back in name order give the class's text without funnelling
    a class through one task.
    """
    (compacted.repartitionByRange("category", "position")
     .sortWithinPartitions("category", "position")
     .select("category", "line")
     .write.partitionBy("category").text(location))


def store_line_table(spark: SparkSession, tables_dir: str, location: str) -> None:
    """Store the line table as Parquet partitioned by class folder, so jobs that read one
    class prune the others at the scan."""
    write_line_table(scan_lines(spark, tables_dir), location)


# Jobs of this module that take (spark, tables_dir) and return a DataFrame.
JOBS = (
    "scan_lines",
    "ingest_keyed",
    "assemble_vectors",
    "training_set",
    "class_counts",
    "split_dataset",
    "class_mean_spectra",
    "frame_by_count",
    "compact_training_text",
)
