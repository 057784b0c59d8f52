"""Signal processing over decoded audio blocks.

Inputs are block tables: one row per file (and channel) and block of consecutive samples,
``start_sample`` giving the block's first sample. Blocks bound the size of every row, so jobs
that need a different cut (10-second clips, FFT frames) send each block's slice to every
output unit it overlaps and regroup; results never depend on the block size. Array work stays
in the JVM (``transform``, ``zip_with``, ``slice``); only the FFT runs in NumPy, on
Arrow-batched frames.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hushline.functions import paths
from hushline.functions.batches import in_steps, lists, matrix


# ----------------------------------------------------------------------------- channels

def mono_samples(channels: Column, n_channels: Column) -> Column:
    """Mean of the channel arrays, sample by sample; a mono block is unchanged."""
    two = F.zip_with(channels.getItem(0), channels.getItem(1), lambda a, b: (a + b) / 2)
    many = F.transform(
        channels.getItem(0),
        lambda _, i: F.aggregate(channels, F.lit(0.0).cast("double"),
                                 lambda acc, ch: acc + ch[i]) / n_channels)
    return (F.when(n_channels == 1, channels.getItem(0))
            .when(n_channels == 2, two).otherwise(many))


def downmix(blocks: DataFrame) -> DataFrame:
    """``path, sample_rate, n_samples, start_sample, samples`` with the channel mean (no
    shuffle)."""
    return blocks.select("path", "sample_rate", "n_samples", "start_sample",
                         mono_samples(F.col("samples"), F.col("channels")).alias("samples"))


# ----------------------------------------------------------------------------- clips

def segment_clips(channel_blocks: DataFrame, seconds: int = 10) -> DataFrame:
    """Cut per-channel blocks into numbered clips of ``seconds * rate`` samples.

    Input: ``path, sample_rate, channel, start_sample, samples``. Each block contributes its
    slice to every clip it overlaps; slices are regrouped per clip and joined in order. A
    clip holds at most ``seconds * rate`` samples, which bounds every group.
    """
    clip_len = F.col("sample_rate").cast("long") * seconds
    n = F.size("samples").cast("long")
    first = F.expr("start_sample div (sample_rate * %d)" % seconds)
    last = F.expr("(start_sample + size(samples) - 1) div (sample_rate * %d)" % seconds)
    pieces = channel_blocks.select(
        "path", "sample_rate", "channel", "start_sample", "samples", n.alias("_n"),
        clip_len.alias("_len"), F.explode(F.sequence(first, last)).alias("_clip"))
    clip_start = F.col("_clip") * F.col("_len")
    lo = F.greatest(clip_start, F.col("start_sample"))
    hi = F.least(clip_start + F.col("_len"), F.col("start_sample") + F.col("_n"))
    pieces = pieces.select(
        "path", "channel", "_clip", clip_start.alias("_clip_start"), lo.alias("_lo"),
        F.slice("samples", (lo - F.col("start_sample") + 1).cast("int"), (hi - lo).cast("int")).alias("_piece"))
    clips = pieces.groupBy("path", "channel", "_clip", "_clip_start").agg(
        F.sort_array(F.collect_list(F.struct("_lo", "_piece"))).alias("_pieces"))
    samples = F.flatten(F.transform("_pieces", lambda p: p["_piece"]))
    clip_no = (F.col("_clip") + 1).cast("int")
    return clips.select(
        "path", "channel", clip_no.alias("clip_no"),
        F.format_string("%s_chunked%03d", paths.clip_id(F.col("path")), clip_no).alias("clip_id"),
        F.col("_clip_start").alias("start_sample"),
        F.size(samples).cast("long").alias("n_samples"),
        samples.alias("samples"),
    )


def gain_factor(db: float) -> float:
    """Amplitude factor of a gain in decibels: ``10 ** (db / 20)``."""
    return 10.0 ** (db / 20.0)


def apply_gain(blocks: DataFrame, db: float) -> DataFrame:
    """Multiply every sample by ``10 ** (db / 20)``; no rounding, no clipping."""
    factor = F.lit(gain_factor(db))
    return blocks.withColumn("samples", F.transform("samples", lambda x: x * factor))


def mix_blocks(mono: DataFrame, group_cols: list[str], files: DataFrame | None = None) -> DataFrame:
    """Sample-wise mean over the files of each group, shorter files contributing zeros.

    Input: ``path, sample_rate, start_sample, samples`` plus ``group_cols``; rates never mix.
    ``files`` (``path, sample_rate`` plus ``group_cols``) lists the files to divide by, which
    can include files without samples; by default those of ``mono``. Each task adds up the
    blocks that it has before the shuffle, so no task gathers all files of a group.
    """
    keys = [*group_cols, "sample_rate"]
    n_files = (mono if files is None else files).groupBy(*keys).agg(F.count_distinct("path").alias("n_files"))
    place = [*keys, "start_sample"]
    blocks = mono.select(*place, "samples")
    partial = blocks.mapInArrow(_block_sums, blocks.schema)
    total = partial.repartition(*place).sortWithinPartitions(*place).mapInArrow(_block_sums, blocks.schema)
    return total.join(n_files, keys).select(
        *keys, "n_files", "start_sample", F.transform("samples", lambda x: x / F.col("n_files")).alias("samples"))


# Blocks that a task adds up at a time.
HELD_BLOCKS = 64


def _block_sums(batches):
    """Sums of the sample arrays with equal other columns; rows of a key that are far apart in
    the input can give several sums, rows that follow each other give one."""
    held: dict[tuple, np.ndarray] = {}
    schema = None

    def out(keys):
        rows = [(*k, held.pop(k)) for k in keys]
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    for batch in batches:
        schema = batch.schema
        for i in range(batch.num_rows):
            *key, samples = (column[i] for column in batch.columns)
            key = tuple(k.as_py() for k in key)
            samples = samples.values.to_numpy(zero_copy_only=False)
            before = held.pop(key, np.zeros(0))
            total = np.zeros(max(len(before), len(samples)))
            total[:len(before)] = before
            total[:len(samples)] += samples
            held[key] = total
            if len(held) > HELD_BLOCKS:
                yield out(list(held)[:HELD_BLOCKS // 2])
    if held:
        yield out(list(held))


# ----------------------------------------------------------------------------- frames

def frames_from_blocks(mono: DataFrame, frame_size: int, hop: int, lead: int, n_frames: Column,
                       block_samples: int | None = None, overlap: int = 0) -> DataFrame:
    """Frames of ``frame_size`` samples taken every ``hop`` samples from a signal padded with
    ``lead`` zeros in front and zeros past its end.

    Input: ``path, sample_rate, n_samples, start_sample, samples``; output: ``path,
    sample_rate, n_samples, frame, samples``. When every frame ends in the block where it begins
    (blocks that hold ``overlap`` further samples, or disjoint frames whose size divides
    ``block_samples``) frames are cut inside each block with no shuffle; otherwise each block
    sends its slice to every frame it overlaps and frames are regrouped (at most
    ``frame_size / block + 2`` slices each).
    """
    N, H, lead = int(frame_size), int(hop), int(lead)
    base = mono.withColumn("_frames", n_frames)
    if block_samples and (overlap >= N - 1 or lead == 0 and H == N and block_samples % N == 0):
        begin = F.col("start_sample")
        first = F.when(begin == 0, 0).otherwise(F.ceil((begin + lead) / H)).cast("long")
        last = F.least(F.col("_frames"), F.ceil((begin + block_samples + lead) / H)).cast("long") - 1

        def cut(frame: Column) -> Column:
            at = (frame * H - lead - begin).cast("int")  # below 0 in the padding before the signal
            head = F.greatest(-at, F.lit(0))
            piece = F.slice("samples", F.greatest(at, F.lit(0)) + 1, N - head)
            return F.struct(frame.alias("frame"), F.concat(
                F.array_repeat(F.lit(0.0), head), piece,
                F.array_repeat(F.lit(0.0), N - head - F.size(piece))).alias("samples"))

        return base.where(first <= last).select(
            "path", "sample_rate", "n_samples", F.explode(F.transform(F.sequence(first, last), cut)).alias("f")).select(
            "path", "sample_rate", "n_samples", "f.frame", "f.samples")
    p0 = F.col("start_sample") + lead  # padded position of the block's first sample
    n = F.size("samples").cast("long")
    first = F.greatest(F.lit(0).cast("long"), F.ceil((p0 - N + 1) / H).cast("long"))
    last = F.least(F.col("_frames") - 1, F.floor((p0 + n - 1) / H).cast("long"))
    overlapped = F.when(first <= last, F.sequence(first, last)).otherwise(
        F.array().cast("array<bigint>"))
    pieces = base.select("path", "sample_rate", "n_samples", "samples", p0.alias("_p0"), n.alias("_n"),
                         F.explode(overlapped).alias("frame"))
    f0 = F.col("frame") * H
    lo = F.greatest(f0, F.col("_p0"))
    hi = F.least(f0 + N, F.col("_p0") + F.col("_n"))
    pieces = pieces.where(hi > lo).select(
        "path", "sample_rate", "n_samples", "frame", (lo - f0).alias("_off"),
        F.slice("samples", (lo - F.col("_p0") + 1).cast("int"), (hi - lo).cast("int")).alias("_piece"))
    grouped = pieces.groupBy("path", "sample_rate", "n_samples", "frame").agg(
        F.sort_array(F.collect_list(F.struct("_off", "_piece"))).alias("_pieces"))
    body = F.flatten(F.transform("_pieces", lambda p: p["_piece"]))
    head = F.array_repeat(F.lit(0.0), F.col("_pieces")[0]["_off"].cast("int"))
    framed = grouped.select("path", "sample_rate", "n_samples", "frame",
                            F.concat(head, body).alias("_s"))
    return framed.select(
        "path", "sample_rate", "n_samples", "frame",
        F.concat("_s", F.array_repeat(F.lit(0.0), (F.lit(N) - F.size("_s")).cast("int"))).alias("samples"))


def hann_window(n: int) -> np.ndarray:
    """Symmetric Hann window ``0.5 - 0.5 cos(2 pi k / (n - 1))``."""
    k = np.arange(n, dtype=np.float64)
    return 0.5 - 0.5 * np.cos(2.0 * np.pi * k / (n - 1)) if n > 1 else np.ones(1)


# Frames that are transformed at a time.
FRAMES_AT_ONCE = 256


def powers(frames: np.ndarray, n_bins: int) -> np.ndarray:
    """``re^2 + im^2`` of the unwindowed DFT of each row, for bins 0..n_bins-1."""
    spec = np.fft.rfft(frames, axis=1)[:, :n_bins]
    return spec.real ** 2 + spec.imag ** 2


def power_udf(n_bins: int):
    """Arrow UDF: frame -> its ``powers``."""
    def power(frames: pa.Array) -> pa.Array:
        found = powers(matrix(frames), n_bins)
        return lists(found.ravel(), [found.shape[1]] * len(found))
    return in_steps(power, T.ArrayType(T.DoubleType()), FRAMES_AT_ONCE)


STFT_SCHEMA = T.StructType([T.StructField("re", T.ArrayType(T.DoubleType())),
                            T.StructField("im", T.ArrayType(T.DoubleType()))])


def _complex(re: np.ndarray, im: np.ndarray) -> pa.Array:
    return pa.StructArray.from_arrays([lists(part.ravel(), [part.shape[1]] * len(part)) for part in (re, im)], ["re", "im"])


def stft_udf(frame_size: int):
    """Arrow UDF: frame -> struct(re, im) of its Hann-windowed DFT, bins 0..N/2."""
    window = hann_window(frame_size)

    def stft(frames: pa.Array) -> pa.Array:
        spec = np.fft.rfft(matrix(frames) * window, axis=1)
        return _complex(spec.real, spec.imag)
    return in_steps(stft, STFT_SCHEMA, FRAMES_AT_ONCE)


def power_spectra(mono: DataFrame, frame_size: int = 4096, n_bins: int = 2048,
                  block_samples: int | None = None) -> DataFrame:
    """``path, sample_rate, frame, power``: disjoint unwindowed frames from sample 0, the last
    zero-padded; ``power[k]`` is at ``k * rate / frame_size`` Hz."""
    n_frames = F.ceil(F.col("n_samples") / frame_size).cast("long")
    frames = frames_from_blocks(mono, frame_size, frame_size, 0, n_frames, block_samples)
    return frames.select("path", "frame", "sample_rate",
                         power_udf(n_bins)(F.col("samples")).alias("power"))


def stft_frame_count(n_samples: Column, frame_size: int, hop: int) -> Column:
    """``ceil((L - N) / hop) + 1`` frames for a signal padded to ``L = n + floor(N/2)``."""
    padded = n_samples + frame_size // 2
    return F.greatest(F.lit(0).cast("long"),
                      (F.ceil((padded - frame_size) / hop) + 1).cast("long"))


def stft_frames(mono: DataFrame, frame_size: int = 1024, overlap: float = 0.5,
                block_samples: int | None = None, overlap_samples: int = 0) -> DataFrame:
    """``path, sample_rate, n_samples, n_frames, frame, re, im`` (arrays of N/2 + 1 bins).

    Blocks that hold ``frame_size - 1`` further samples (``overlap_samples``) need no shuffle."""
    hop = frame_size - int(math.floor(overlap * frame_size))
    n_frames = stft_frame_count(F.col("n_samples"), frame_size, hop)
    frames = frames_from_blocks(mono, frame_size, hop, frame_size // 2, n_frames, block_samples,
                                overlap_samples)
    spec = stft_udf(frame_size)(F.col("samples"))
    return frames.select("path", "sample_rate", "n_samples",
                         stft_frame_count(F.col("n_samples"), frame_size, hop).alias("n_frames"),
                         "frame", spec["re"].alias("re"), spec["im"].alias("im"))


def log_bands(n_bins: int, factor: float) -> list[tuple[int, int, int, float]]:
    """``(band, first bin, bin count, mean bin index for the centre)`` of each band.

    Band starts are the distinct values of ``round((B-1) * (i/(B-1))**factor)`` with halves
    rounded to even; the last band's centre also counts bin index B.
    """
    b = n_bins
    starts = sorted({int(round((b - 1) * (i / (b - 1)) ** factor)) for i in range(b)}) if b > 1 else [0]
    bands = []
    for j, s in enumerate(starts):
        end = starts[j + 1] - 1 if j + 1 < len(starts) else b - 1
        ks = list(range(s, end + 1)) + ([b] if j + 1 == len(starts) else [])
        bands.append((j, s, end - s + 1, sum(ks) / len(ks)))
    return bands


def band_sums_udf(starts: list[int]):
    """Arrow UDF: (re, im) -> struct(re, im) of their sums over bands that begin at ``starts``."""
    def band_sums(re: pa.Array, im: pa.Array) -> pa.Array:
        return _complex(*(np.add.reduceat(matrix(part), starts, axis=1) for part in (re, im)))
    return in_steps(band_sums, STFT_SCHEMA, FRAMES_AT_ONCE)


def rebin(spectra: DataFrame, n_bins: int, factor: float = 20.0) -> DataFrame:
    """Sum complex bins into log-spaced bands, per frame.

    Input has ``re``/``im`` arrays of ``n_bins`` values and ``sample_rate``; output adds
    ``bands``: array of struct(band, center_hz, re, im). The band table comes from the rule in
    ``log_bands`` (at most ``n_bins`` entries, a parameter, not data).
    """
    table = log_bands(n_bins, factor)
    step = F.col("sample_rate").cast("double") / (2.0 * n_bins)
    centres = F.transform(F.lit([mean_k for *_, mean_k in table]), lambda k: k * step)
    sums = spectra.withColumn("_sums", band_sums_udf([start for _, start, *_ in table])("re", "im"))
    zipped = F.arrays_zip(F.lit([band for band, *_ in table]).alias("band"), centres.alias("center_hz"),
                          F.col("_sums.re").alias("re"), F.col("_sums.im").alias("im"))
    return sums.withColumn("bands", zipped).drop("_sums")


# Reference amplitude of the decibel scale.
DB_REFERENCE = 1e-5


def decibels(re: Column, im: Column) -> Column:
    """``20 log10(|re + i im| / 1e-5)``; null for a zero magnitude."""
    return F.lit(20.0) * F.log10(F.hypot(re, im) / DB_REFERENCE)
