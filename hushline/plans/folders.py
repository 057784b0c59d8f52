"""Training the ad classifier straight from a corpus folder, with no table prepared first.

The corpus folder holds ``supervised_samples/<class>/*.wav`` (sorted clips) and
``supervised_samples/<class>/freqs/*`` (labelled spectrum text). Only files directly in these
folders count, so backups in subfolders are left out, and the folder alone decides the class.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hushline.functions import paths
from hushline.operators import examples as ex
from hushline.operators import readings, signal
from hushline.plans import models
from hushline.plans.audio import BLOCK_SAMPLES, SPECTRUM_BINS, SPECTRUM_FRAME
from hushline.plans.training_text import LABELS, N_BINS
from hushline.sources import audio
from hushline.streaming.sinks import exists

RESULT = "n_ad bigint, n_game bigint, n_train bigint, train_auc double, validation_auc double"


def class_folders(spark: SparkSession, corpus_dir: str, below: str = "") -> dict[str, str]:
    """Folder of each class that the corpus has; an error if it has none."""
    found = {name: f"{corpus_dir.rstrip('/')}/supervised_samples/{name}{below}" for name in LABELS}
    found = {name: folder for name, folder in found.items() if exists(spark, folder)}
    if not found:
        raise FileNotFoundError(f"no class folder under {corpus_dir}/supervised_samples")
    return found


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def _trained(spark: SparkSession, corpus_dir: str, examples: DataFrame, counts: tuple, names: str) -> DataFrame:
    p = models.prepare_examples(examples, models.source_workspace(spark, corpus_dir))
    try:
        r = models.fit_ad_model(spark, p)
        return spark.createDataFrame([(*counts, p.n_ad, p.n_game, p.n_train, r["train_auc"], r["validation_auc"])],
                                     f"{names}, {RESULT}")
    finally:
        p.release()


def train_from_text_folder(spark: SparkSession, corpus_dir: str, n_bins: int = N_BINS) -> DataFrame:
    """Train from labelled spectrum text files; one row with their counts and the AUCs."""
    folders = class_folders(spark, corpus_dir, "/freqs")
    n_files = sum(len(spark.read.text(folder).inputFiles()) for folder in folders.values())
    keyed = _union([readings.keyed_readings(spark.read.text(folder).select(
        F.lit(LABELS[name]).alias("label"), F.col("value").alias("line"))) for name, folder in folders.items()]).checkpoint()
    groups = ["label", "sample_id"]
    examples = ex.exact_size_members(keyed, groups, n_bins).groupBy(*groups).agg(
        ex.sorted_intensities().alias("intensities"))
    return _trained(spark, corpus_dir, examples, (n_files, keyed.count()), "n_files bigint, n_readings bigint")


def clip_files(spark: SparkSession, folder: str) -> DataFrame:
    """The WAV files directly in a folder: ``path, length, content``."""
    return spark.read.format("binaryFile").option("pathGlobFilter", "*.wav").load(folder).select("path", "length", "content")


def empty_clips(spark: SparkSession, folder: str) -> DataFrame:
    """``path, reason`` of clips without a byte: Spark lists such files, but reads no row of them."""
    files, name = clip_files(spark, folder), lambda path: F.substring_index(path, "/", -1).alias("name")
    listed = spark.createDataFrame([(f,) for f in files.inputFiles()], "file string").where(F.col("file").endswith(".wav"))
    return listed.select("file", name("file")).join(files.select(name("_metadata.file_path")), "name", "left_anti").select(
        F.url_decode(F.replace("file", F.lit("+"), F.lit("%2B"))).alias("path"), F.lit("empty").alias("reason"))


def clip_examples(files: DataFrame, name: str) -> DataFrame:
    """Every spectrum frame of the clips of class ``name`` as an example."""
    mono = signal.downmix(audio.audio_blocks(files, BLOCK_SAMPLES))
    return signal.power_spectra(mono, SPECTRUM_FRAME, SPECTRUM_BINS, BLOCK_SAMPLES).select(
        F.concat(F.lit(f"{name}/"), paths.clip_id(F.col("path")), F.lit("_freqs"), F.col("frame")).alias("sample_id"),
        F.lit(LABELS[name]).alias("label"), F.col("power").alias("intensities"))


def train_from_audio_folder(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Train from sorted WAV clips; one row with their counts and the AUCs.

    Every spectrum frame of a clip is an example. Clips that don't decode are appended to the
    ``clip_rejects`` table of the corpus's workspace, with the reason.
    """
    folders = class_folders(spark, corpus_dir)
    headers = _union([part for folder in folders.values() for part in (
        audio.wav_headers(clip_files(spark, folder)).select("path", "reason"), empty_clips(spark, folder))]).checkpoint()
    rejects = audio.decode_rejects(headers)
    rejects.withColumn("found_at", F.current_timestamp()).write.mode("append").parquet(
        models.source_workspace(spark, corpus_dir).table("clip_rejects"))
    n_rejected = rejects.count()
    examples = _union([clip_examples(clip_files(spark, folder), name) for name, folder in folders.items()])
    return _trained(spark, corpus_dir, examples, (headers.count() - n_rejected, n_rejected), "n_clips bigint, n_rejected bigint")


# Jobs of this module that take (spark, corpus_dir) and return a DataFrame.
JOBS = ("train_from_text_folder", "train_from_audio_folder")
