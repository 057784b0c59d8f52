"""Decoding the WAV corpus into bounded blocks of samples.

Plan. A file row can be large, so Python never sees a whole file:

1. the JVM walks over the chunks of each RIFF file to its data chunk. A Python step for that
   would keep a further worker with its memory in every running task;
2. the JVM cuts the data chunk into byte ranges of ``BLOCK_SAMPLES`` frames with ``substring``
   and ``explode`` (no shuffle);
3. an Arrow UDF turns each bounded byte range into one array of doubles per channel with
   NumPy, a few ranges at a time.

Samples are the signed 16-bit values as doubles, unscaled. Files that cannot be decoded are
reported with a reason instead of failing the job: ``empty``, ``not_wav``,
``unsupported_format`` (not PCM format 1 at 16 bits, or no usable format chunk) and
``truncated`` (the data chunk holds fewer bytes than its header states, or the file ends before
its chunks).
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hushline.functions import paths
from hushline.functions.batches import in_steps, lists

# Samples per channel in one decoded block.
BLOCK_SAMPLES = 65536
# Chunk names as hexadecimal digits.
RIFF, WAVE, FMT, DATA = (name.hex().upper() for name in (b"RIFF", b"WAVE", b"fmt ", b"data"))
PCM_FORMAT = 1
SAMPLE_BITS = 16


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _number(content: Column, at: Column, width: int) -> Column:
    """The little-endian unsigned number in ``width`` bytes at a 0-based place."""
    return _with(F.hex(F.substring(content, (at + 1).cast("int"), F.lit(width))), lambda digits: F.conv(
        F.concat(*[F.substring(digits, 2 * i + 1, 2) for i in reversed(range(width))]), 16, 10).cast("long"))


def _tag(content: Column, at: Column) -> Column:
    return F.hex(F.substring(content, (at + 1).cast("int"), F.lit(4)))


def _data_chunk(content: Column, end: Column) -> Column:
    """Walk from chunk to chunk up to the data chunk, or to where the file ends too early.

    ``struct(found, at, fmt, done)``: whether ``at`` is the place of a data chunk, and the place of the
    last format chunk's body before it (0: none).
    """
    def state(found, at, fmt, done) -> Column:
        return F.struct(found.alias("found"), at.cast("long").alias("at"), fmt.cast("long").alias("fmt"), done.alias("done"))

    yes, no = F.lit(True), F.lit(False)

    def step(s: Column, _) -> Column:
        at, body = s["at"], s["at"] + 8

        def by_tag(tag: Column) -> Column:
            after = _with(_number(content, at + 4, 4), lambda size: state(
                no, body + size + size % 2, F.when(tag == FMT, body).otherwise(s["fmt"]), no))
            return (F.when(tag == DATA, state(yes, at, s["fmt"], yes))
                    .when((tag == FMT) & (body + 16 > end), state(no, at, s["fmt"], yes)).otherwise(after))

        return F.when(s["done"], s).when(body > end, state(no, at, s["fmt"], yes)).otherwise(_with(_tag(content, at), by_tag))

    # A chunk takes 8 bytes at least. Rounds of steps reach the end of any file without a long sequence.
    steps = F.sequence(F.lit(0), F.ceil(F.sqrt(end / 8)).cast("int"))
    return F.aggregate(steps, state(no, F.lit(12), F.lit(0), no),
                       lambda s, _: F.when(s["done"], s).otherwise(F.aggregate(steps, s, step)))


def wav_header(content: Column, length: Column) -> Column:
    """``struct(reason, channels, sample_rate, data_offset, data_bytes)`` of a WAV file of ``length``
    bytes; the reason is null when the file decodes."""
    def header(reason=None, channels=None, rate=None, offset=None, size=None) -> Column:
        fields = {"reason": (reason, "string"), "channels": (channels, "int"), "sample_rate": (rate, "int"),
                  "data_offset": (offset, "long"), "data_bytes": (size, "long")}
        return F.struct(*[(value if isinstance(value, Column) else F.lit(value)).try_cast(kind).alias(name)
                          for name, (value, kind) in fields.items()])

    def parsed(c: Column) -> Column:
        end = F.least(length, F.octet_length(c))

        def described(chunk: Column) -> Column:
            fmt, body = chunk["fmt"], chunk["at"] + 8
            channels, size = _number(c, fmt + 2, 2), _number(c, chunk["at"] + 4, 4)
            playable = (fmt > 0) & (_number(c, fmt, 2) == PCM_FORMAT) & (_number(c, fmt + 14, 2) == SAMPLE_BITS) & (channels > 0)
            return (F.when(~chunk["found"], header("truncated")).when(~playable, header("unsupported_format"))
                    .otherwise(header(F.when(body + size > end, "truncated"), channels, _number(c, fmt + 4, 4), body, size)))

        return (F.when(length == 0, header("empty"))
                .when((_tag(c, F.lit(0)) != RIFF) | (_tag(c, F.lit(8)) != WAVE), header("not_wav"))
                .otherwise(_with(_data_chunk(c, end), described)))

    return _with(F.coalesce(content, F.lit(b"")), parsed)


# Blocks that are decoded at a time: as doubles, they take four times their bytes.
DECODED_AT_ONCE = 4


def _decoded(raw: pa.Array, channels: pa.Array) -> pa.Array:
    parts, lengths, counts = [], [], channels.to_pylist()
    for blob, c in zip(raw, counts):
        frames = np.frombuffer(blob.as_buffer(), dtype="<i2").reshape(-1, c)
        parts.append(frames.T.ravel())
        lengths += [len(frames)] * c
    return lists(lists(np.concatenate(parts).astype(np.float64), lengths), counts)


def _with_header(wav_files: DataFrame, *keep: str) -> DataFrame:
    parsed = wav_files.select("path", "length", *keep, wav_header(F.col("content"), F.col("length")).alias("h"))
    return parsed.select(
        "path", "length", *keep, "h.reason", "h.channels", "h.sample_rate", "h.data_offset",
        "h.data_bytes",
        F.when(F.col("h.reason").isNull(),
               F.expr("h.data_bytes div (2 * h.channels)")).alias("n_frames"),
    )


def wav_headers(wav_files: DataFrame) -> DataFrame:
    """Per file: ``path, length, reason, channels, sample_rate, data_offset, data_bytes,
    n_frames`` (samples per channel; null when the file does not decode)."""
    return _with_header(wav_files)


def decodable_files(wav_files: DataFrame) -> DataFrame:
    """Files that decode: the columns of ``wav_headers`` with the file's ``content``."""
    return _with_header(wav_files, "content").where(F.col("reason").isNull())


def decode_rejects(headers: DataFrame) -> DataFrame:
    """The reject table: files that do not decode, with the reason."""
    return headers.where(F.col("reason").isNotNull()).select("path", "reason")


def audio_blocks(wav_files: DataFrame, block_samples: int = BLOCK_SAMPLES, overlap: int = 0) -> DataFrame:
    """Decoded blocks with all channels: ``path, sample_rate, channels, n_samples,
    start_sample, samples`` where ``samples[c]`` holds channel c+1 of the block and
    ``n_samples`` is the file's length in samples per channel. With ``overlap``, a block ends with
    the first ``overlap`` samples of what follows, so that windows which begin in it are whole.

    The file bytes stay in the JVM next to the parsed header (no join back to the corpus), and
    byte ranges are cut there so that Python receives at most one block per row.
    """
    headers = _with_header(wav_files, "content").where(
        F.col("reason").isNull() & (F.col("n_frames") > 0))
    b = int(block_samples)
    cut = (
        headers.select("path", "sample_rate", "channels", "data_offset", "n_frames", "content",
                F.explode(F.sequence(F.lit(0).cast("long"),
                                     F.expr(f"(n_frames - 1) div {b}"))).alias("block"))
        .select(
            "path", "sample_rate", "channels", F.col("n_frames").alias("n_samples"),
            (F.col("block") * b).alias("start_sample"),
            F.expr(f"substring(content, cast(data_offset + block * {b} * channels * 2 + 1 as int), "
                   f"cast(least({b + int(overlap)}, n_frames - block * {b}) * channels * 2 as int))").alias("raw"),
        )
    )
    decode = in_steps(_decoded, T.ArrayType(T.ArrayType(T.DoubleType())), DECODED_AT_ONCE)
    return cut.select("path", "sample_rate", "channels", "n_samples", "start_sample",
                      decode("raw", "channels").alias("samples"))


def scan_audio_blocks(wav_files: DataFrame, block_samples: int = BLOCK_SAMPLES) -> DataFrame:
    """One row per file, channel (1-based) and block: ``path, clip_id, sample_rate, channel,
    start_sample, samples``."""
    blocks = audio_blocks(wav_files, block_samples)
    return blocks.select(
        "path", paths.clip_id(F.col("path")).alias("clip_id"), "sample_rate", "start_sample",
        F.posexplode("samples").alias("pos", "channel_samples"),
    ).select("path", "clip_id", "sample_rate", (F.col("pos") + 1).cast("int").alias("channel"),
             "start_sample", F.col("channel_samples").alias("samples"))
