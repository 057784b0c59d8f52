"""Jobs over the audio corpus catalogue and its labelling presses.

The catalogue needs only file paths and sizes, so it reads no audio bytes (Parquet column
pruning). Labels come from the press log; spectra for training and label suggestions are
computed from decoded audio.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hushline.functions import decisions, paths
from hushline.operators import annotations as ann
from hushline.operators import models as m
from hushline.operators import signal
from hushline.plans import audio as pa
from hushline.plans import models as pm
from hushline.sources import audio
from hushline.sources.tables import read_table

# Share of frames predicted ad at or above which a clip is suggested as an ad.
SUGGESTION_THRESHOLD = decisions.MUTE_THRESHOLD


def _catalog(files: DataFrame) -> DataFrame:
    path = F.col("path")
    kind = paths.corpus_kind(path)
    return files.select(
        "path", paths.clip_id(path).alias("clip_id"), kind.alias("kind"),
        F.when(kind == "supervised", paths.class_folder(path)).alias("category"),
        paths.is_backup(path).alias("is_backup"),
        F.col("length").alias("length_bytes"), "modification_time",
    )


def clip_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every audio file with clip id, folder kind, class folder and backup flag."""
    files = read_table(spark, tables_dir, "wav_files").select("path", "length", "modification_time")
    return _catalog(files)


_STRIP = r"regexp_replace(code, '\A[ \t\r\n]+|[ \t\r\n]+\z', '', 'g')"

CLIP_CATALOG_SQL = r"""
SELECT path, regexp_replace(regexp_extract(path, '[^/]*$'), '\.wav$', '') AS clip_id,
       CASE WHEN starts_with(path, '/corpus/raw/') THEN 'raw'
            WHEN starts_with(path, '/corpus/unsupervised/') THEN 'unsupervised'
            WHEN starts_with(path, '/corpus/supervised_samples/') THEN 'supervised'
            ELSE 'other' END AS kind,
       CASE WHEN starts_with(path, '/corpus/supervised_samples/')
             AND regexp_matches(path, 'supervised_samples/[^/]+')
            THEN regexp_extract(path, 'supervised_samples/([^/]+)', 1) END AS category,
       list_contains(string_split(path, '/'), 'bkp') AS is_backup,
       length AS length_bytes, modification_time
FROM wav_files
"""


def clips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clip files (everything not under the raw recordings folder): ``path, clip_id``."""
    files = read_table(spark, tables_dir, "wav_files").select("path")
    return files.where(~F.col("path").startswith(paths.RAW_PREFIX)).select(
        "path", paths.clip_id(F.col("path")).alias("clip_id"))


def labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ann.clip_labels(read_table(spark, tables_dir, "annotations"))


def apply_annotations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each clip file with the class of its latest valid press (null when none)."""
    return clips(spark, tables_dir).join(labels(spark, tables_dir), "clip_id", "left").select(
        "path", "clip_id", "category", "labelled_at")


VALID_PRESSES_CTE = rf"""
v AS (
  SELECT clip_id, {_STRIP} AS code, pressed_at FROM annotations
  WHERE {_STRIP} IN ('a', 'g', 'b', 'u')
),
w AS (
  SELECT clip_id, arg_min(code, (-epoch_us(pressed_at), code)) AS code, max(pressed_at) AS labelled_at,
         count(DISTINCT (code, pressed_at)) AS n_valid
  FROM v GROUP BY clip_id
),
lab AS (
  SELECT clip_id, code, labelled_at, n_valid,
         CASE code WHEN 'a' THEN 'ad' WHEN 'g' THEN 'game' WHEN 'b' THEN 'both' WHEN 'u' THEN 'unsure' END AS category
  FROM w
)"""

APPLY_ANNOTATIONS_SQL = "WITH" + VALID_PRESSES_CTE + r""",
c AS (
  SELECT path, regexp_replace(regexp_extract(path, '[^/]*$'), '\.wav$', '') AS clip_id
  FROM wav_files WHERE NOT starts_with(path, '/corpus/raw/')
)
SELECT c.path, c.clip_id, lab.category, lab.labelled_at FROM c LEFT JOIN lab USING (clip_id)
"""


def annotation_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sorted or unsorted clips (no backups) without a valid press, with press counts."""
    path = F.col("path")
    pending = clips(spark, tables_dir).where(
        (path.startswith(paths.UNSUPERVISED_PREFIX) | path.startswith(paths.SUPERVISED_PREFIX))
        & ~paths.is_backup(path))
    pending = pending.join(labels(spark, tables_dir).select("clip_id"), "clip_id", "left_anti")
    counts = ann.press_counts(read_table(spark, tables_dir, "annotations"))
    return pending.join(counts, "clip_id", "left").select(
        "path", "clip_id", F.coalesce("n_presses", F.lit(0)).cast("long").alias("n_presses"),
        "last_pressed_at")


ANNOTATION_BACKLOG_SQL = "WITH" + VALID_PRESSES_CTE + r""",
c AS (
  SELECT path, regexp_replace(regexp_extract(path, '[^/]*$'), '\.wav$', '') AS clip_id
  FROM wav_files
  WHERE (starts_with(path, '/corpus/unsupervised/') OR starts_with(path, '/corpus/supervised_samples/'))
    AND NOT list_contains(string_split(path, '/'), 'bkp')
),
pc AS (SELECT clip_id, count(*) AS n_presses, max(pressed_at) AS last_pressed_at
       FROM annotations GROUP BY clip_id)
SELECT c.path, c.clip_id, coalesce(pc.n_presses, 0) AS n_presses, pc.last_pressed_at
FROM c LEFT JOIN pc USING (clip_id)
WHERE c.clip_id NOT IN (SELECT clip_id FROM lab)
"""


def annotation_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clips given different valid classes over time, for a second listen."""
    return ann.conflicts(read_table(spark, tables_dir, "annotations")).select(
        "clip_id", "codes", "n_valid", "first_at", "last_at", "final_code")


ANNOTATION_CONFLICTS_SQL = "WITH" + VALID_PRESSES_CTE + r"""
SELECT v.clip_id, list_sort(list_distinct(list(v.code))) AS codes,
       count(DISTINCT (v.code, v.pressed_at)) AS n_valid,
       min(v.pressed_at) AS first_at, max(v.pressed_at) AS last_at, any_value(lab.code) AS final_code
FROM v JOIN lab USING (clip_id)
GROUP BY v.clip_id HAVING count(DISTINCT v.code) >= 2
"""


def corpus_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per folder kind and class: files, decodable files, backups, hours and labelled clips."""
    files = read_table(spark, tables_dir, "wav_files")
    headers = audio.wav_headers(files).select(
        "path", F.col("reason").isNull().alias("decodable"),
        F.when(F.col("reason").isNull(), F.try_divide("n_frames", "sample_rate")).alias("seconds"))
    labelled = apply_annotations(spark, tables_dir).select(
        "path", F.col("category").alias("label_category"))
    catalog = clip_catalog(spark, tables_dir)
    joined = catalog.join(headers, "path", "left").join(labelled, "path", "left")
    return joined.groupBy("kind", "category").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.count_if("is_backup").cast("long").alias("n_backup"),
        F.count_if(F.coalesce("decodable", F.lit(False))).cast("long").alias("n_decodable"),
        F.coalesce(F.sum("seconds"), F.lit(0.0)).alias("seconds"),
        F.count_if(F.col("label_category").isNotNull()).cast("long").alias("n_labelled"),
        F.count_if((F.col("kind") == "supervised") & F.col("label_category").isNotNull()
                   & (F.col("label_category") != F.col("category"))).cast("long").alias("n_mismatch"),
    )


# ----------------------------------------------------------------------------- spectra

def labelled_clip_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clip files labelled ad or game by their latest valid press, backups excluded."""
    return apply_annotations(spark, tables_dir).where(
        F.col("category").isin("ad", "game") & ~paths.is_backup(F.col("path"))).select(
        "path", "clip_id", "category")


def corpus_spectra(spark: SparkSession, tables_dir: str, frame_size: int = pa.SPECTRUM_FRAME,
                   n_bins: int = pa.SPECTRUM_BINS) -> DataFrame:
    """Per-frame power spectra of the ad and game clips, one row per clip, frame and bin.

    The labelled clips (a small table) select the files before any audio is decoded.
    """
    chosen = labelled_clip_files(spark, tables_dir)
    files = read_table(spark, tables_dir, "wav_files").join(chosen.select("path"), "path", "left_semi")
    mono = signal.downmix(audio.audio_blocks(files, pa.BLOCK_SAMPLES))
    spectra = signal.power_spectra(mono, frame_size, n_bins, pa.BLOCK_SAMPLES)
    return spectra.join(chosen, "path").select(
        "category", "clip_id", "frame", "sample_rate", F.posexplode("power").alias("bin", "intensity"),
    ).select("category", "clip_id", "frame", F.col("bin").cast("int").alias("bin"),
             (F.col("bin") * F.col("sample_rate") / frame_size).alias("freq"), "intensity")


def spectrum_tag(clip_id, frame) -> F.Column:
    """Sample tag of a frame: names the clip, contains ``freqs`` and is distinct per frame."""
    return F.format_string("%s_freqs%05d", clip_id, frame)


def write_corpus_spectra(spark: SparkSession, tables_dir: str, location: str, rows: DataFrame | None = None) -> None:
    """Write tagged spectrum text ``freq  intensity  tag`` per class folder, and the reject
    table of clip files that do not decode, to a new location. ``rows`` are spectra computed before."""
    rows = corpus_spectra(spark, tables_dir) if rows is None else rows
    lines = rows.select(
        "category", "clip_id", "frame", "bin",
        F.format_string("%.6f  %.6f  %s", "freq", "intensity",
                        spectrum_tag(F.col("clip_id"), F.col("frame"))).alias("line"))
    (lines.repartitionByRange("category", "clip_id", "frame", "bin")
     .sortWithinPartitions("category", "clip_id", "frame", "bin")
     .select("category", "line").write.partitionBy("category")
     .text(f"{location}/spectra"))
    chosen = labelled_clip_files(spark, tables_dir)
    files = read_table(spark, tables_dir, "wav_files").join(chosen.select("path"), "path", "left_semi")
    audio.decode_rejects(audio.wav_headers(files)).write.parquet(f"{location}/rejects")


def wav_clip_suggestions(spark: SparkSession, tables_dir: str,
                         threshold: float = SUGGESTION_THRESHOLD,
                         model_path: str | None = None) -> DataFrame:
    """Suggest a label for each backlog clip from its spectra, the saved model and the vote."""
    model = m.load_pipeline(model_path or pm.ad_model_path(spark, tables_dir))
    backlog = annotation_backlog(spark, tables_dir).select("path", "clip_id")
    files = read_table(spark, tables_dir, "wav_files").join(backlog.select("path"), "path", "left_semi")
    mono = signal.downmix(audio.audio_blocks(files, pa.BLOCK_SAMPLES))
    spectra = signal.power_spectra(mono, pa.SPECTRUM_FRAME, pa.SPECTRUM_BINS, pa.BLOCK_SAMPLES)
    scored = pm.score_vectors(model, spectra.select("path", "frame", "power"), "power")
    votes = scored.groupBy("path").agg(F.count(F.lit(1)).alias("n_frames"),
                                       F.sum("prediction").alias("n_ad"))
    ratio = decisions.safe_ratio(F.col("n_ad"), F.col("n_frames"))
    return backlog.join(votes, "path").select(
        "path", "clip_id", "n_frames", ratio.alias("ad_ratio"),
        F.when(ratio >= F.lit(threshold), F.lit("ad")).otherwise(F.lit("game")).alias("suggestion"))


# Jobs of this module that take (spark, tables_dir) and return a DataFrame.
JOBS = (
    "clip_catalog",
    "apply_annotations",
    "annotation_backlog",
    "annotation_conflicts",
    "corpus_inventory",
    "corpus_spectra",
    "wav_clip_suggestions",
)
