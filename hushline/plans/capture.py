"""Batch jobs over captured spectrum lines (the ``spectrum_lines`` table).

Each job takes a session and the folder holding the tables and returns a DataFrame. Jobs that
can be stated in SQL carry reference SQL (DuckDB dialect, over views named like the tables)
as a module constant; the test-suite compares the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hushline.functions import arrays, grammar
from hushline.operators import framing, readings, spectrum
from hushline.sources.tables import read_table

N_BINS = framing.N_BINS


def capture_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "spectrum_lines")


def distinct_capture_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return readings.distinct_lines(capture_lines(spark, tables_dir))


def _once(parsed: DataFrame) -> DataFrame:
    """Keep one parsed row per ``(stream_id, seq)``. Copies are identical, so parsing before
    de-duplicating gives the same rows while junk never reaches the shuffle and the shuffled
    columns are fixed-width."""
    return readings.distinct_lines(parsed)


# ----------------------------------------------------------------------------- parsing

def ingest_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings of capture lines that are exactly ``NUM  NUM``."""
    return _once(readings.strict_readings(capture_lines(spark, tables_dir)))


INGEST_STRICT_SQL = r"""
WITH d AS (SELECT DISTINCT stream_id, seq, ts, line FROM spectrum_lines)
SELECT stream_id, seq, ts,
       CAST(regexp_extract(line, '\A(\d+\.\d+)  (\d+\.\d+)\z', 1) AS DOUBLE) AS freq,
       CAST(regexp_extract(line, '\A(\d+\.\d+)  (\d+\.\d+)\z', 2) AS DOUBLE) AS intensity
FROM d WHERE regexp_matches(line, '\A(\d+\.\d+)  (\d+\.\d+)\z')
"""


def ingest_lenient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings from the leftmost ``NUM  NUM`` of each capture line."""
    return _once(readings.lenient_readings(capture_lines(spark, tables_dir)))


INGEST_LENIENT_SQL = r"""
WITH d AS (SELECT DISTINCT stream_id, seq, ts, line FROM spectrum_lines)
SELECT stream_id, seq, ts,
       CAST(regexp_extract(line, '(\d+\.\d+)  (\d+\.\d+)', 1) AS DOUBLE) AS freq,
       CAST(regexp_extract(line, '(\d+\.\d+)  (\d+\.\d+)', 2) AS DOUBLE) AS intensity
FROM d WHERE regexp_matches(line, '(\d+\.\d+)  (\d+\.\d+)')
"""


def ingest_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-field capture lines as signed/exponent numbers; non-numeric pairs are ``reject``."""
    return _once(readings.split_readings(capture_lines(spark, tables_dir)).drop("line"))


def split_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reject table of the split grammar: ``stream_id, seq, line``."""
    rows = readings.split_readings(capture_lines(spark, tables_dir))
    return _once(rows.where(F.col("status") == "reject").select("stream_id", "seq", "line"))


# DuckDB: tokens of the two-space split, then the same shape and number rules.
_SPLIT_CTE = r"""
d AS (SELECT DISTINCT stream_id, seq, ts, line FROM spectrum_lines),
t AS (SELECT stream_id, seq, ts, line, string_split(line, '  ') AS tok FROM d),
s AS (
  SELECT stream_id, seq, ts, line,
         regexp_replace(tok[1], '\A[\x00-\x20]+|[\x00-\x20]+\z', '', 'g') AS a,
         regexp_replace(tok[2], '\A[\x00-\x20]+|[\x00-\x20]+\z', '', 'g') AS b
  FROM t
  WHERE len(tok) >= 2 AND tok[2] <> '' AND len(list_filter(tok[3:], lambda x: x <> '')) = 0
),
r AS (
  SELECT stream_id, seq, ts, line,
         CASE WHEN regexp_matches(a, '\A[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z')
               AND regexp_matches(b, '\A[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z')
              THEN 'ok' ELSE 'reject' END AS status, a, b
  FROM s
)"""

INGEST_SPLIT_SQL = "WITH" + _SPLIT_CTE + r"""
SELECT stream_id, seq, ts, status,
       CASE WHEN status = 'ok' THEN CAST(a AS DOUBLE) END AS freq,
       CASE WHEN status = 'ok' THEN CAST(b AS DOUBLE) END AS intensity
FROM r
"""


def line_grammar_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stream, how many distinct lines each grammar accepts (one pass, no joins)."""
    line = F.col("line")
    split = grammar.split_reading(line)
    lenient = line.rlike(grammar.LENIENT_PATTERN)

    flags = capture_lines(spark, tables_dir).select(
        "stream_id", "seq",
        line.rlike(grammar.STRICT_PATTERN).alias("strict"),
        lenient.alias("lenient"),
        F.coalesce(split["status"] == "ok", F.lit(False)).alias("split_ok"),
        F.coalesce(split["status"] == "reject", F.lit(False)).alias("split_reject"),
        line.rlike(grammar.KEYED_PATTERN).alias("keyed"),
    )

    def count_if(name):
        return F.count_if(name).cast("long")

    return _once(flags).groupBy("stream_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        count_if("strict").alias("n_strict"),
        count_if("lenient").alias("n_lenient"),
        count_if("split_ok").alias("n_split"),
        count_if("split_reject").alias("n_split_rejects"),
        count_if(~F.col("lenient")).alias("n_unparsed"),
        count_if("keyed").alias("n_keyed"),
    )


LINE_GRAMMAR_COUNTS_SQL = "WITH" + _SPLIT_CTE + r""",
base AS (
  SELECT stream_id,
         count(*) AS n_lines,
         count(*) FILTER (WHERE regexp_matches(line, '\A(\d+\.\d+)  (\d+\.\d+)\z')) AS n_strict,
         count(*) FILTER (WHERE regexp_matches(line, '(\d+\.\d+)  (\d+\.\d+)')) AS n_lenient,
         count(*) FILTER (WHERE NOT regexp_matches(line, '(\d+\.\d+)  (\d+\.\d+)')) AS n_unparsed,
         count(*) FILTER (WHERE regexp_matches(line,
             '\A(\d+\.\d+)  (\d+\.\d+)  ([^\n\r\x{85}\x{2028}\x{2029}]*freqs[^\n\r\x{85}\x{2028}\x{2029}]*)\z')) AS n_keyed
  FROM d GROUP BY stream_id
),
sp AS (
  SELECT stream_id, count(*) FILTER (WHERE status = 'ok') AS n_split,
         count(*) FILTER (WHERE status = 'reject') AS n_split_rejects
  FROM r GROUP BY stream_id
)
SELECT base.stream_id, n_lines, n_strict, n_lenient,
       coalesce(n_split, 0) AS n_split, coalesce(n_split_rejects, 0) AS n_split_rejects,
       n_unparsed, n_keyed
FROM base LEFT JOIN sp USING (stream_id)
"""


# ----------------------------------------------------------------------------- spectra

def frequency_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stream and exact frequency: sum of intensities and number of readings."""
    ok = ingest_split(spark, tables_dir).where(F.col("status") == "ok")
    return spectrum.frequency_totals(ok)


FREQUENCY_TOTALS_SQL = "WITH" + _SPLIT_CTE + r"""
SELECT stream_id, CAST(a AS DOUBLE) AS freq, sum(CAST(b AS DOUBLE)) AS total, count(*) AS n
FROM r WHERE status = 'ok' GROUP BY 1, 2
"""


def mean_spectrum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stream: mean intensity at every frequency, ranked by ascending frequency."""
    return spectrum.mean_spectrum(frequency_totals(spark, tables_dir))


MEAN_SPECTRUM_SQL = "WITH" + _SPLIT_CTE + r""",
tot AS (
  SELECT stream_id, CAST(a AS DOUBLE) AS freq, sum(CAST(b AS DOUBLE)) AS total, count(*) AS n
  FROM r WHERE status = 'ok' GROUP BY 1, 2
)
SELECT stream_id, freq, total / n AS mean_intensity, n,
       row_number() OVER (PARTITION BY stream_id ORDER BY freq) AS rank
FROM tot
"""


# ----------------------------------------------------------------------------- framing

def capture_groups(spark: SparkSession, tables_dir: str,
                   bucket_width: int = framing.BUCKET_WIDTH) -> tuple[DataFrame, DataFrame]:
    """``(partial groups, group table)`` of the lenient readings of every stream; copies are
    dropped inside the framing shuffle.

    Frames, group sizes and closing markers all read the partial groups, and Catalyst prunes
    each reader's columns differently, so without materialising them the scan, parse and
    reading shuffle would run once per reader. They are written once with a reliable
    checkpoint in the shared folder, which also cuts the lineage a lost executor would replay.
    """
    parts = framing.partial_groups(framing.marker_groups(
        readings.lenient_readings(capture_lines(spark, tables_dir)), bucket_width)).checkpoint()
    return parts, framing.group_table(parts)


def frames_with_moments(spark: SparkSession, tables_dir: str, n_bins: int = N_BINS,
                        bucket_width: int = framing.BUCKET_WIDTH) -> DataFrame:
    """Frames plus the mean, population variance and range of their intensities."""
    parts, groups = capture_groups(spark, tables_dir, bucket_width)
    return framing.frames_from_groups(parts, groups, n_bins)


def frame_by_marker(spark: SparkSession, tables_dir: str, n_bins: int = N_BINS,
                    bucket_width: int = framing.BUCKET_WIDTH) -> DataFrame:
    """Complete frames of every stream, cut at 0 Hz markers, as intensity vectors."""
    return frames_with_moments(spark, tables_dir, n_bins, bucket_width).select(
        "frame_id", "stream_id", "start_seq", "end_seq", "ts", "intensities")


def frame_rejects(spark: SparkSession, tables_dir: str, n_bins: int = N_BINS,
                  bucket_width: int = framing.BUCKET_WIDTH) -> DataFrame:
    """Every reading group that did not become a frame, with its size and reason."""
    _, groups = capture_groups(spark, tables_dir, bucket_width)
    return framing.rejects_from_groups(groups, n_bins)


# DuckDB statement of marker framing: a running max finds each reading's opening marker.
MARKER_GROUPS_CTE = r"""
d AS (SELECT DISTINCT stream_id, seq, ts, line FROM spectrum_lines),
rd AS (
  SELECT stream_id, seq, ts,
         CAST(regexp_extract(line, '(\d+\.\d+)  (\d+\.\d+)', 1) AS DOUBLE) AS freq,
         CAST(regexp_extract(line, '(\d+\.\d+)  (\d+\.\d+)', 2) AS DOUBLE) AS intensity
  FROM d WHERE regexp_matches(line, '(\d+\.\d+)  (\d+\.\d+)')
),
m AS (
  SELECT *, freq = 0.0 AS is_marker,
         max(CASE WHEN freq = 0.0 THEN seq END) OVER (
           PARTITION BY stream_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
         ) AS prev_marker
  FROM rd
),
g AS (
  SELECT *, CASE WHEN is_marker THEN seq ELSE coalesce(prev_marker, -4611686018427387904) END AS grp,
         CASE WHEN is_marker THEN coalesce(prev_marker, -4611686018427387904) END AS closes
  FROM m
),
sizes AS (
  SELECT stream_id, grp, count(*) AS n, min(seq) AS start_seq, max(seq) AS end_seq
  FROM g GROUP BY 1, 2
),
groups AS (
  SELECT sizes.*, c.ts AS closing_ts, c.ts IS NOT NULL AS closed
  FROM sizes LEFT JOIN (SELECT stream_id, closes, ts FROM g WHERE is_marker) c
    ON c.stream_id = sizes.stream_id AND c.closes = sizes.grp
)"""

FRAME_BY_MARKER_SQL = "WITH" + MARKER_GROUPS_CTE + r"""
SELECT g.stream_id || '_freqs_' || CAST(groups.start_seq AS VARCHAR) AS frame_id,
       g.stream_id, groups.start_seq, groups.end_seq, groups.closing_ts AS ts,
       list(g.intensity ORDER BY g.freq, g.intensity) AS intensities
FROM g JOIN groups ON g.stream_id = groups.stream_id AND g.grp = groups.grp
WHERE groups.closed AND groups.n = 2048
GROUP BY ALL
"""

FRAME_REJECTS_SQL = "WITH" + MARKER_GROUPS_CTE + r"""
SELECT stream_id, start_seq, end_seq, n,
       CASE WHEN closed THEN 'size' ELSE 'open_tail' END AS reason,
       CASE WHEN closed THEN closing_ts END AS closing_ts
FROM groups WHERE NOT closed OR n <> 2048
"""


def stream_ingest_report(spark: SparkSession, tables_dir: str, n_bins: int = N_BINS,
                         bucket_width: int = framing.BUCKET_WIDTH) -> DataFrame:
    """Per stream: volume, redelivered rows, time range and framing outcome."""
    raw = read_table(spark, tables_dir, "spectrum_lines")
    volume = raw.groupBy("stream_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("seq").alias("n_distinct"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    parts, groups = capture_groups(spark, tables_dir, bucket_width)
    read_counts = parts.groupBy("stream_id").agg(
        F.sum("n").alias("n_readings"),
        F.count_if(F.col("marker_ts").isNotNull()).cast("long").alias("n_markers"),
    )
    outcome = groups.groupBy("stream_id").agg(
        F.count_if(F.col("closed") & (F.col("n") == n_bins)).cast("long").alias("n_frames"),
        F.count_if(F.col("closed") & (F.col("n") != n_bins)).cast("long").alias("n_rejected"),
        F.coalesce(F.sum(F.when(~F.col("closed"), F.col("n"))), F.lit(0)).cast("long").alias("open_readings"),
    )
    zero = F.lit(0).cast("long")
    return (
        volume.join(read_counts, "stream_id", "left").join(outcome, "stream_id", "left")
        .select(
            "stream_id", "n_rows", "n_distinct",
            (F.col("n_rows") - F.col("n_distinct")).alias("n_repeated"),
            "first_ts", "last_ts",
            *[F.coalesce(c, zero).alias(c) for c in
              ("n_readings", "n_markers", "n_frames", "n_rejected", "open_readings")],
        )
    )


STREAM_INGEST_REPORT_SQL = "WITH" + MARKER_GROUPS_CTE + r""",
vol AS (
  SELECT stream_id, count(*) AS n_rows, count(DISTINCT seq) AS n_distinct,
         min(ts) AS first_ts, max(ts) AS last_ts
  FROM spectrum_lines GROUP BY 1
),
rc AS (SELECT stream_id, count(*) AS n_readings, count(*) FILTER (WHERE is_marker) AS n_markers
       FROM g GROUP BY 1),
oc AS (SELECT stream_id,
              count(*) FILTER (WHERE closed AND n = 2048) AS n_frames,
              count(*) FILTER (WHERE closed AND n <> 2048) AS n_rejected,
              coalesce(sum(n) FILTER (WHERE NOT closed), 0) AS open_readings
       FROM groups GROUP BY 1)
SELECT vol.stream_id, n_rows, n_distinct, n_rows - n_distinct AS n_repeated, first_ts, last_ts,
       coalesce(n_readings, 0) AS n_readings, coalesce(n_markers, 0) AS n_markers,
       coalesce(n_frames, 0) AS n_frames, coalesce(n_rejected, 0) AS n_rejected,
       coalesce(open_readings, 0) AS open_readings
FROM vol LEFT JOIN rc USING (stream_id) LEFT JOIN oc USING (stream_id)
"""


# ----------------------------------------------------------------------------- frame profiles

def feature_table(spark: SparkSession, tables_dir: str, n_bins: int = N_BINS) -> DataFrame:
    """Frames in long form: one row per frame and bin position."""
    return frame_by_marker(spark, tables_dir, n_bins).select(
        "frame_id", F.posexplode("intensities").alias("bin", "intensity"))


FEATURE_TABLE_SQL = "WITH" + MARKER_GROUPS_CTE + r""",
fr AS (
  SELECT g.stream_id || '_freqs_' || CAST(groups.start_seq AS VARCHAR) AS frame_id,
         list(g.intensity ORDER BY g.freq, g.intensity) AS intensities
  FROM g JOIN groups ON g.stream_id = groups.stream_id AND g.grp = groups.grp
  WHERE groups.closed AND groups.n = 2048 GROUP BY ALL
)
SELECT frame_id, CAST(i - 1 AS INTEGER) AS bin, intensities[i] AS intensity
FROM fr, range(1, 2049) r(i)
"""


def frame_intensity_stats(spark: SparkSession, tables_dir: str, n_bins: int = N_BINS) -> DataFrame:
    """Per frame: mean, population variance, deviation and range of its intensities.

    The moments are merged from per-bucket partial moments during frame assembly, so the
    intensities are not scanned again.
    """
    frames = frames_with_moments(spark, tables_dir, n_bins)
    return frames.select("frame_id", "stream_id", "mean", "variance",
                         F.sqrt("variance").alias("sd"), "value_range")


FRAME_INTENSITY_STATS_SQL = "WITH" + MARKER_GROUPS_CTE + r"""
SELECT g.stream_id || '_freqs_' || CAST(groups.start_seq AS VARCHAR) AS frame_id, g.stream_id,
       avg(g.intensity) AS mean, var_pop(g.intensity) AS variance, stddev_pop(g.intensity) AS sd,
       max(g.intensity) - min(g.intensity) AS value_range
FROM g JOIN groups ON g.stream_id = groups.stream_id AND g.grp = groups.grp
WHERE groups.closed AND groups.n = 2048 GROUP BY ALL
"""


def frame_exceedances(spark: SparkSession, tables_dir: str, threshold: float = 3.0,
                      n_bins: int = N_BINS) -> DataFrame:
    """Per frame: intensities whose absolute value is strictly above ``threshold``."""
    t = F.lit(float(threshold))
    return frame_by_marker(spark, tables_dir, n_bins).select(
        "frame_id", t.alias("threshold"), arrays.exceedance_count(F.col("intensities"), t).alias("n_over"))


FRAME_EXCEEDANCES_SQL = "WITH" + MARKER_GROUPS_CTE + r"""
SELECT g.stream_id || '_freqs_' || CAST(groups.start_seq AS VARCHAR) AS frame_id,
       3.0::DOUBLE AS threshold, count(*) FILTER (WHERE abs(g.intensity) > 3.0) AS n_over
FROM g JOIN groups ON g.stream_id = groups.stream_id AND g.grp = groups.grp
WHERE groups.closed AND groups.n = 2048 GROUP BY ALL
"""


def frame_zscores(spark: SparkSession, tables_dir: str, n_bins: int = N_BINS) -> DataFrame:
    """Per frame: z-scores of its intensities within the frame, bin order kept."""
    frames = frames_with_moments(spark, tables_dir, n_bins)
    sd = F.sqrt("variance")
    return frames.select(
        "frame_id", arrays.zscores(F.col("intensities"), F.col("mean"), sd).alias("zscores"))


def write_frames(spark: SparkSession, tables_dir: str, location: str, n_bins: int = N_BINS,
                 bucket_width: int = framing.BUCKET_WIDTH) -> None:
    """Write the frame table and, beside it, the reject table of groups that are not frames.

    Both come from the same checkpointed partial groups, so the two outputs do not repeat the
    reading shuffle.
    """
    parts, groups = capture_groups(spark, tables_dir, bucket_width)
    framing.frames_from_groups(parts, groups, n_bins).select(
        "frame_id", "stream_id", "start_seq", "end_seq", "ts", "intensities",
    ).write.parquet(f"{location}/frames")
    framing.rejects_from_groups(groups, n_bins).write.parquet(f"{location}/frame_rejects")


FRAME_ZSCORES_SQL = "WITH" + MARKER_GROUPS_CTE + r""",
fg AS (
  SELECT g.stream_id, g.grp, g.freq, g.intensity, groups.start_seq
  FROM g JOIN groups ON g.stream_id = groups.stream_id AND g.grp = groups.grp
  WHERE groups.closed AND groups.n = 2048
),
st AS (SELECT stream_id, grp, avg(intensity) AS m, stddev_pop(intensity) AS s FROM fg GROUP BY 1, 2)
SELECT fg.stream_id || '_freqs_' || CAST(fg.start_seq AS VARCHAR) AS frame_id,
       list(CASE WHEN st.s = 0 THEN NULL ELSE (fg.intensity - st.m) / st.s END
            ORDER BY fg.freq, fg.intensity) AS zscores
FROM fg JOIN st ON fg.stream_id = st.stream_id AND fg.grp = st.grp
GROUP BY fg.stream_id, fg.start_seq
"""

SPLIT_REJECTS_SQL = "WITH" + _SPLIT_CTE + """
SELECT stream_id, seq, line FROM r WHERE status = 'reject'
"""


# Jobs of this module that take (spark, tables_dir) and return a DataFrame.
JOBS = (
    "ingest_strict",
    "ingest_lenient",
    "ingest_split",
    "split_rejects",
    "line_grammar_counts",
    "frequency_totals",
    "mean_spectrum",
    "frame_by_marker",
    "frame_rejects",
    "stream_ingest_report",
    "feature_table",
    "frame_intensity_stats",
    "frame_exceedances",
    "frame_zscores",
)
