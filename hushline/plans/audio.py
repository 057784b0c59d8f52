"""Batch jobs over the audio corpus (the ``wav_files`` table).

Files are decoded once into bounded blocks (see ``hushline.sources.audio``); every job below
is a DataFrame plan over those blocks. Signals are unscaled 16-bit sample values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hushline.functions import arrays, paths
from hushline.operators import signal
from hushline.sources import audio
from hushline.sources.tables import read_table

BLOCK_SAMPLES = audio.BLOCK_SAMPLES
# Frame size of the spectrum tool: 4,096 samples give 2,048 bins.
SPECTRUM_FRAME = 4096
SPECTRUM_BINS = 2048


def wav_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "wav_files")


def decoded_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audio.audio_blocks(wav_files(spark, tables_dir), BLOCK_SAMPLES)


def mono_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return signal.downmix(decoded_blocks(spark, tables_dir))


def scan_audio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decodable files as blocks of 65,536 samples per channel."""
    return audio.scan_audio_blocks(wav_files(spark, tables_dir), BLOCK_SAMPLES)


def scan_audio_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files that cannot be decoded, with the reason."""
    return audio.decode_rejects(audio.wav_headers(wav_files(spark, tables_dir)))


def audio_block_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per decoded block: sample count, mean, population variance, deviation and range."""
    blocks = scan_audio(spark, tables_dir).select("path", "channel", "start_sample", "samples")
    return arrays.with_array_stats(blocks, "samples").select(
        "path", "channel", "start_sample", "n", "mean", "variance", "sd", "value_range")


def audio_clipping_counts(spark: SparkSession, tables_dir: str,
                          threshold: float = 32000.0) -> DataFrame:
    """Per file and channel: samples, and samples whose magnitude exceeds ``threshold``."""
    t = F.lit(float(threshold))
    blocks = scan_audio(spark, tables_dir)
    return blocks.groupBy("path", "channel").agg(
        F.sum(F.size("samples")).cast("long").alias("n_samples"),
        F.sum(arrays.exceedance_count(F.col("samples"), t)).cast("long").alias("n_over"),
    ).select("path", "channel", t.alias("threshold"), "n_samples", "n_over")


def downmix_channels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mono signal of every decodable file: the sample-wise mean of its channels."""
    return mono_blocks(spark, tables_dir).select("path", "sample_rate", "start_sample", "samples")


def segment_clips(spark: SparkSession, tables_dir: str, seconds: int = 10) -> DataFrame:
    """Cut whole recordings into numbered clips of ``seconds``, keeping a short last clip."""
    blocks = scan_audio(spark, tables_dir).where(F.col("path").startswith(paths.RAW_PREFIX))
    return signal.segment_clips(blocks, seconds)


def apply_gain(spark: SparkSession, tables_dir: str, db: float = -10.0) -> DataFrame:
    """Every decoded block scaled by a gain of ``db`` decibels."""
    blocks = scan_audio(spark, tables_dir).select("path", "channel", "start_sample", "samples")
    return signal.apply_gain(blocks, db).select(
        "path", "channel", "start_sample", F.lit(float(db)).alias("db"), "samples")


def folder_of(path) -> F.Column:
    """Path up to its last ``/``."""
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


def mix_recordings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix the mono signals of each folder (per sample rate) into one by their mean."""
    mono = mono_blocks(spark, tables_dir).withColumn("folder", folder_of(F.col("path")))
    headers = audio.wav_headers(read_table(spark, tables_dir, "wav_files"))
    files = headers.where(F.col("reason").isNull()).withColumn("folder", folder_of(F.col("path")))
    return signal.mix_blocks(mono, ["folder"], files).select(
        "folder", "sample_rate", "n_files", "start_sample", "samples")


def power_spectrum(spark: SparkSession, tables_dir: str, frame_size: int = SPECTRUM_FRAME,
                   n_bins: int = SPECTRUM_BINS) -> DataFrame:
    """Per file: a 2,048-bin power spectrum of every disjoint 4,096-sample frame."""
    return signal.power_spectra(mono_blocks(spark, tables_dir), frame_size, n_bins, BLOCK_SAMPLES)


def stft_arrays(spark: SparkSession, tables_dir: str, frame_size: int = 1024,
                overlap: float = 0.5) -> DataFrame:
    shared = frame_size - 1
    mono = signal.downmix(audio.audio_blocks(wav_files(spark, tables_dir), BLOCK_SAMPLES, shared))
    return signal.stft_frames(mono, frame_size, overlap, BLOCK_SAMPLES, shared)


def stft(spark: SparkSession, tables_dir: str, frame_size: int = 1024,
         overlap: float = 0.5) -> DataFrame:
    """Short-time Fourier transform with Hann-windowed, overlapping frames; one row per bin."""
    frames = stft_arrays(spark, tables_dir, frame_size, overlap)
    return frames.select(
        "path", "frame",
        F.posexplode(F.arrays_zip("re", "im")).alias("bin", "z"),
    ).select("path", "frame", F.col("bin").cast("int").alias("bin"), "z.re", "z.im")


def rebinned(spark: SparkSession, tables_dir: str, frame_size: int, overlap: float,
             factor: float) -> DataFrame:
    frames = stft_arrays(spark, tables_dir, frame_size, overlap)
    return signal.rebin(frames, frame_size // 2 + 1, factor)


def rebin_spectrum(spark: SparkSession, tables_dir: str, factor: float = 20.0,
                   frame_size: int = 1024, overlap: float = 0.5) -> DataFrame:
    """STFT bins summed into log-spaced bands (complex sums)."""
    bands = rebinned(spark, tables_dir, frame_size, overlap, factor)
    return bands.select("path", "frame", F.explode("bands").alias("b")).select(
        "path", "frame", F.col("b.band").cast("int").alias("band"), "b.center_hz", "b.re", "b.im")


def spectrogram_db(spark: SparkSession, tables_dir: str, frame_size: int = 1024,
                   overlap: float = 0.5, factor: float = 1.0) -> DataFrame:
    """Spectrogram in decibels with time and frequency axes, one row per frame and band."""
    bands = rebinned(spark, tables_dir, frame_size, overlap, factor)
    time_s = ((F.col("frame") * F.col("n_samples") / F.col("n_frames") + frame_size / 2)
              / F.col("sample_rate"))
    return bands.select("path", "frame", time_s.alias("time_s"), F.explode("bands").alias("b")).select(
        "path", "frame", F.col("b.band").cast("int").alias("band"), "time_s", "b.center_hz",
        signal.decibels(F.col("b.re"), F.col("b.im")).alias("db"))


# Jobs of this module that take (spark, tables_dir) and return a DataFrame.
JOBS = (
    "scan_audio",
    "scan_audio_rejects",
    "audio_block_stats",
    "audio_clipping_counts",
    "downmix_channels",
    "segment_clips",
    "apply_gain",
    "mix_recordings",
    "power_spectrum",
    "stft",
    "rebin_spectrum",
    "spectrogram_db",
)
