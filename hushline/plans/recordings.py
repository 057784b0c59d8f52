"""Recorded broadcasts with their ads muted.

A classifier is trained on the sorted clips of the corpus. With its scaler it is one linear function of a
spectrum, so tasks apply it while they hold a file, and audio is read once and never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hushline.functions import decisions, paths
from hushline.operators import models as m
from hushline.operators.signal import powers
from hushline.outputs import write_files
from hushline.plans import models, stored
from hushline.plans.audio import SPECTRUM_BINS, SPECTRUM_FRAME, wav_files
from hushline.plans.folders import clip_examples
from hushline.plans.training_text import LABELS
from hushline.sources import audio
from hushline.sources.tables import table_path
from hushline.streaming.sinks import fingerprint
from hushline.workspace import Workspace

WINDOW_SECONDS = 4
#: Frames whose spectra are computed at once.
FRAMES = 256

#: Weight of each spectrum bin, and what is added to their sum. A frame is an ad if the result is positive.
AdFunction = tuple[np.ndarray, float]
NO_ADS: AdFunction = (np.zeros(SPECTRUM_BINS), -1.0)


def ad_function(spark: SparkSession, tables_dir: str) -> AdFunction:
    """Train on every frame of the clips directly in the class folders, and save and log the model.

    Nothing is an ad if the training part lacks a class.
    """
    files = wav_files(spark, tables_dir)
    ads, games = (clip_examples(files.where(F.col("path").rlike(rf"^{paths.SUPERVISED_PREFIX}{name}/[^/]+\.wav\z")), name) for name in LABELS)
    examples = models.split_examples(ads.unionByName(games))
    if not m.has_both_classes(examples.where(F.col("part") == "train")):
        return NO_ADS
    location = table_path(tables_dir, "wav_files")
    p = models.scale_parts(examples, Workspace.from_session(spark).for_source(location, fingerprint(spark, location)))
    try:
        fitted = models.fit_ad_model(spark, p)["fitted"]
        deviation = np.array(p.scaler.std)
        return np.divide(fitted.coefficients.toArray(), deviation, out=np.zeros(len(deviation)), where=deviation > 0), fitted.intercept
    finally:
        p.release()


def muted(content: bytes, start: int, channels: int, rate: int, n_samples: int, function: AdFunction,
          threshold: float = decisions.MUTE_THRESHOLD) -> tuple[int, int, bytes]:
    """(windows, muted windows, the file with their samples set to 0) of a WAV file.

    Its samples begin at byte ``start``. A frame votes in the window that holds its first sample.
    """
    out = bytearray(content)
    samples = np.frombuffer(out, "<i2", n_samples * channels, start).reshape(-1, channels)
    size = WINDOW_SECONDS * rate or max(n_samples, 1)
    weights, constant = function
    ads = []
    for begin in range(0, n_samples, FRAMES * SPECTRUM_FRAME):
        mono = samples[begin : begin + FRAMES * SPECTRUM_FRAME].mean(axis=1)
        frames = np.pad(mono, (0, -len(mono) % SPECTRUM_FRAME)).reshape(-1, SPECTRUM_FRAME)
        ads.append(powers(frames, SPECTRUM_BINS) @ weights + constant > 0)
    n_windows = -(-n_samples // size)
    ad = np.concatenate([np.zeros(0, bool), *ads])
    window = np.arange(len(ad)) * SPECTRUM_FRAME // size
    n_frames, n_ads = np.bincount(window, minlength=n_windows), np.bincount(window, ad, minlength=n_windows)
    silent = np.flatnonzero((n_frames > 0) & (n_ads / np.maximum(n_frames, 1) >= threshold))
    for w in silent.tolist():
        samples[w * size : (w + 1) * size] = 0
    return n_windows, len(silent), bytes(out)


def mute_files(files: DataFrame, function: AdFunction) -> DataFrame:
    """``path, n_windows, n_muted, content`` of every file that decodes, with its ads muted."""
    columns = ["path", "content", "data_offset", "channels", "sample_rate", "n_frames"]

    def mute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                path, *file = (column[i].as_py() for column in batch.columns)
                yield pa.RecordBatch.from_pylist([dict(zip(("path", "n_windows", "n_muted", "content"), (path, *muted(*file, function))))])

    return audio.decodable_files(files).select(columns).mapInArrow(mute, "path string, n_windows long, n_muted long, content binary")


def mute_recordings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every audio file with the windows muted that a model of the sorted clips takes for ads.

    The files are stored in ``recordings`` below their own paths, as rows in ``rows``, and those that don't
    decode, with the reason, in ``rejects``.
    """
    files = wav_files(spark, tables_dir)
    function = ad_function(spark, tables_dir)

    def write(folder: str) -> None:
        mute_files(files, function).write.parquet(f"{folder}/rows")
        write_files(spark.read.parquet(f"{folder}/rows"), f"{folder}/recordings")
        audio.decode_rejects(audio.wav_headers(files)).write.parquet(f"{folder}/rejects")

    return spark.read.parquet(stored.output(spark, tables_dir, "muted").publish(write) + "/rows")


# Jobs of this module that take (spark, tables_dir) and return a DataFrame.
JOBS = ("mute_recordings",)
