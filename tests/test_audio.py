"""WAV decoding and signal jobs, checked against NumPy brute force on invented audio."""

from __future__ import annotations

import datetime as dt
import struct

import numpy as np
import pyarrow
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hushline.functions.batches import in_steps
from hushline.operators import signal
from hushline.plans import audio as pa
from hushline.sources import audio
from hushline.sources.tables import read_table
from tables import new_tables_dir, wav_bytes, write_table

T0 = dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc)
RNG = np.random.default_rng(7)


def _riff(chunks: list[tuple[bytes, bytes]], declared: dict[bytes, int] | None = None) -> bytes:
    body = b"WAVE"
    for cid, data in chunks:
        size = (declared or {}).get(cid, len(data))
        body += cid + struct.pack("<I", size) + data + (b"\0" if len(data) % 2 else b"")
    return b"RIFF" + struct.pack("<I", len(body)) + body


def _fmt(tag=1, channels=1, rate=8000, bits=16) -> bytes:
    align = channels * bits // 8
    return struct.pack("<HHIIHH", tag, channels, rate, rate * align, align, bits)


MONO = RNG.integers(-32768, 32767, 20000)
STEREO = RNG.integers(-30000, 30000, (15000, 2))
LONG = RNG.integers(-2000, 2000, 8000 * 25)  # a 25 s recording at 8 kHz


@pytest.fixture(scope="module")
def wav_dir():
    """WAV files made up for the test, several deliberately broken."""
    d = new_tables_dir()
    pcm = np.asarray(MONO, "<i2").tobytes()
    files = {
        "/corpus/unsupervised/mono.wav": wav_bytes(MONO, 8000),
        "/corpus/unsupervised/stereo.wav": wav_bytes(STEREO, 16000),
        "/corpus/raw/long.wav": wav_bytes(LONG, 8000),
        # A LIST chunk of odd size before the data: the walk must skip it with its pad byte.
        "/corpus/unsupervised/list.wav": _riff([(b"fmt ", _fmt()), (b"LIST", b"INFOabc"), (b"data", pcm[:2000])]),
        "/corpus/unsupervised/eight_bit.wav": _riff([(b"fmt ", _fmt(bits=8)), (b"data", b"\x80" * 100)]),
        "/corpus/unsupervised/float.wav": _riff([(b"fmt ", _fmt(tag=3, bits=32)), (b"data", b"\0" * 400)]),
        "/corpus/unsupervised/truncated.wav": _riff([(b"fmt ", _fmt()), (b"data", pcm[:1000])], {b"data": 5000}),
        "/corpus/unsupervised/no_data.wav": _riff([(b"fmt ", _fmt())]),
        "/corpus/unsupervised/text.wav": b"this is not audio",
        "/corpus/unsupervised/empty.wav": b"",
        "/corpus/unsupervised/silent.wav": _riff([(b"fmt ", _fmt()), (b"data", b"")]),
    }
    write_table(d, "wav_files", [(p, T0, len(c), c) for p, c in files.items()])
    return d


def test_decode_reasons(spark, wav_dir):
    rejects = dict(pa.scan_audio_rejects(spark, wav_dir).collect())
    assert rejects == {
        "/corpus/unsupervised/eight_bit.wav": "unsupported_format",
        "/corpus/unsupervised/float.wav": "unsupported_format",
        "/corpus/unsupervised/truncated.wav": "truncated",
        "/corpus/unsupervised/no_data.wav": "truncated",
        "/corpus/unsupervised/text.wav": "not_wav",
        "/corpus/unsupervised/empty.wav": "empty",
    }


def test_header_walk_reaches_a_late_data_chunk(spark):
    """A made-up file with hundreds of chunks, one of them large, before its data."""
    late = _riff([(b"fmt ", _fmt(channels=2)), (b"LIST", b"x" * 99_999), *[(b"junk", b"")] * 500, (b"data", b"\1" * 8)])
    files = spark.createDataFrame([("late", len(late), late), ("cut", len(late) - 9, late[:-9])], "path string, length long, content binary")
    found = {r.path: r for r in audio.wav_headers(files).collect()}
    assert found["late"][2:] == (None, 2, 8000, len(late) - 8, 8, 2)
    assert found["cut"].reason == "truncated" and found["cut"].channels is None


def _channels(rows, path):
    out = {}
    for r in sorted((r for r in rows if r.path == path), key=lambda r: (r.channel, r.start_sample)):
        out.setdefault(r.channel, []).append(np.asarray(r.samples))
    return {c: np.concatenate(v) for c, v in out.items()}


@pytest.mark.parametrize("block", [1000, 4096, audio.BLOCK_SAMPLES])
def test_blocks_reassemble_every_channel(spark, wav_dir, block):
    rows = audio.scan_audio_blocks(read_table(spark, wav_dir, "wav_files"), block).collect()
    mono = _channels(rows, "/corpus/unsupervised/mono.wav")
    assert list(mono) == [1] and np.array_equal(mono[1], MONO)
    stereo = _channels(rows, "/corpus/unsupervised/stereo.wav")
    assert np.array_equal(stereo[1], STEREO[:, 0]) and np.array_equal(stereo[2], STEREO[:, 1])
    assert np.array_equal(_channels(rows, "/corpus/unsupervised/list.wav")[1], MONO[:1000])
    assert all(len(r.samples) <= block for r in rows)
    assert not [r for r in rows if r.path.endswith("silent.wav")]


def test_block_stats_and_clipping(spark, wav_dir):
    stats = {(r.path, r.channel, r.start_sample): r for r in pa.audio_block_stats(spark, wav_dir).collect()}
    r = stats[("/corpus/unsupervised/mono.wav", 1, 0)]
    assert r.n == 20000 and r.mean == pytest.approx(MONO.mean()) and r.variance == pytest.approx(MONO.var())
    assert r.value_range == MONO.max() - MONO.min()
    clip = {(r.path, r.channel): r for r in pa.audio_clipping_counts(spark, wav_dir, 20000).collect()}
    s2 = clip[("/corpus/unsupervised/stereo.wav", 2)]
    assert s2.n_samples == 15000 and s2.n_over == int((np.abs(STEREO[:, 1]) > 20000).sum())


def test_downmix_is_channel_mean(spark, wav_dir):
    rows = [r for r in pa.downmix_channels(spark, wav_dir).collect() if r.path.endswith("stereo.wav")]
    got = np.concatenate([r.samples for r in sorted(rows, key=lambda r: r.start_sample)])
    assert np.array_equal(got, (STEREO[:, 0] + STEREO[:, 1]) / 2)


@pytest.mark.parametrize("block", [3000, audio.BLOCK_SAMPLES])
def test_segments_rebuild_the_recording(spark, wav_dir, block):
    blocks = audio.scan_audio_blocks(read_table(spark, wav_dir, "wav_files"), block).where(
        F.col("path").startswith("/corpus/raw/"))
    clips = sorted(signal.segment_clips(blocks, 10).collect(), key=lambda r: r.clip_no)
    assert [(c.clip_no, c.clip_id, c.n_samples) for c in clips] == [
        (1, "long_chunked001", 80000), (2, "long_chunked002", 80000), (3, "long_chunked003", 40000)]
    assert np.array_equal(np.concatenate([c.samples for c in clips]), LONG)


def test_gains_add(spark, wav_dir):
    blocks = pa.scan_audio(spark, wav_dir).where(F.col("path").endswith("mono.wav"))
    twice = signal.apply_gain(signal.apply_gain(blocks, -4.0), -6.0).first().samples
    once = signal.apply_gain(blocks, -10.0).first().samples
    assert np.allclose(twice, once, rtol=1e-12)
    assert np.allclose(once, MONO * 10 ** (-0.5))


def test_mix_pads_short_files_with_zeros(spark):
    mono = spark.createDataFrame(
        [("/f/a.wav", 8, 5, 0, [1.0, 2.0, 3.0, 4.0, 5.0]), ("/f/b.wav", 8, 2, 0, [10.0, 20.0]),
         ("/f/c.wav", 16, 1, 0, [7.0])],
        "path string, sample_rate int, n_samples long, start_sample long, samples array<double>")
    rows = {(r.sample_rate): r for r in signal.mix_blocks(mono.withColumn("folder", F.lit("/f")), ["folder"]).collect()}
    assert rows[8].n_files == 2 and rows[8].samples == [5.5, 11.0, 1.5, 2.0, 2.5]
    assert rows[16].n_files == 1 and rows[16].samples == [7.0]


def test_chunk_headers_behind_a_long_chunk(spark):
    d = new_tables_dir()
    pcm = np.asarray(MONO, "<i2").tobytes()
    late = _riff([(b"fmt ", _fmt()), (b"LIST", b"x" * 70_000), (b"data", pcm)])
    write_table(d, "wav_files", [("/corpus/raw/late.wav", T0, len(late), late)])
    assert pa.scan_audio_rejects(spark, d).count() == 0
    rows = sorted(pa.scan_audio(spark, d).collect(), key=lambda r: r.start_sample)
    assert np.array_equal(np.concatenate([r.samples for r in rows]), MONO)


def test_mix_divides_by_files_without_samples_too(spark):
    d = new_tables_dir()
    files = {"/corpus/raw/a.wav": wav_bytes(MONO, 8000), "/corpus/raw/silent.wav": wav_bytes(MONO[:0], 8000)}
    write_table(d, "wav_files", [(p, T0, len(c), c) for p, c in files.items()])
    rows = pa.mix_recordings(spark, d).collect()
    assert {r.n_files for r in rows} == {2}
    assert np.array_equal(np.concatenate([r.samples for r in sorted(rows, key=lambda r: r.start_sample)]), MONO / 2)


def _mono_df(spark, x, rate, block, overlap=0):
    rows = [("/s.wav", rate, len(x), s, [float(v) for v in x[s:s + block + overlap]]) for s in range(0, len(x), block)]
    return spark.createDataFrame(rows, "path string, sample_rate int, n_samples long, start_sample long, "
                                       "samples array<double>")


def test_power_spectrum_known_values(spark):
    mono = _mono_df(spark, [1, 0, -1, 0, 1, 0, -1, 0], 8, 8)
    for block in (None, 8):
        row = signal.power_spectra(mono, frame_size=8, n_bins=4, block_samples=block).first()
        assert np.allclose(row.power, [0, 0, 16, 0], atol=1e-9)


def _direct_dft(frame, n_bins):
    n = np.arange(len(frame))
    return np.array([np.sum(frame * np.exp(-2j * np.pi * k * n / len(frame))) for k in range(n_bins)])


@pytest.mark.parametrize("block", [5, 17, 64])
def test_power_spectrum_matches_direct_dft(spark, block):
    x = RNG.normal(size=50) * 1000
    rows = sorted(signal.power_spectra(_mono_df(spark, x, 100, block), 16, 8, block).collect(),
                  key=lambda r: r.frame)
    assert len(rows) == 4
    padded = np.concatenate([x, np.zeros(14)])
    for r in rows:
        ref = np.abs(_direct_dft(padded[r.frame * 16:(r.frame + 1) * 16], 8)) ** 2
        assert np.allclose(r.power, ref, rtol=1e-9, atol=1e-9 * ref.max())


@pytest.mark.parametrize("overlap", [0, 15])
@pytest.mark.parametrize("block", [5, 7, 64])
def test_stft_frames_match_direct_dft(spark, block, overlap):
    x = RNG.normal(size=64) * 1000
    spectra = signal.stft_frames(_mono_df(spark, x, 16, block, overlap), 16, 0.5, block, overlap)
    assert ("Exchange" in spectra._jdf.queryExecution().executedPlan().toString()) == (overlap == 0)
    frames = sorted(spectra.collect(), key=lambda r: r.frame)
    assert len(frames) == 8 and all(len(f.re) == 9 for f in frames)
    padded = np.concatenate([np.zeros(8), x, np.zeros(16)])
    window = 0.5 - 0.5 * np.cos(2 * np.pi * np.arange(16) / 15)
    for f in frames:
        ref = _direct_dft(padded[f.frame * 8:f.frame * 8 + 16] * window, 9)
        scale = np.abs(ref).max()
        assert np.allclose(f.re, ref.real, atol=1e-9 * scale) and np.allclose(f.im, ref.imag, atol=1e-9 * scale)


def test_log_bands_known_values():
    bands = signal.log_bands(9, 2.0)
    assert [b[1] for b in bands] == [0, 1, 2, 3, 4, 6, 8]
    assert [b[3] * 18 / (2 * 9) for b in bands] == [0, 1, 2, 3, 4.5, 6.5, 8.5]


def test_rebin_preserves_complex_sum(spark):
    re, im = RNG.normal(size=9).tolist(), RNG.normal(size=9).tolist()
    df = spark.createDataFrame([("/s", 0, 18, re, im)], "path string, frame long, sample_rate int, "
                                                         "re array<double>, im array<double>")
    bands = signal.rebin(df, 9, 2.0).first().bands
    assert sum(b.re for b in bands) == pytest.approx(sum(re)) and sum(b.im for b in bands) == pytest.approx(sum(im))
    assert [b.center_hz for b in bands] == [0, 1, 2, 3, 4.5, 6.5, 8.5]


def test_decibels(spark):
    df = spark.createDataFrame([(1e-5, 0.0), (0.6, 0.8), (0.0, 0.0)], "re double, im double")
    got = [r[0] for r in df.select(signal.decibels(F.col("re"), F.col("im"))).collect()]
    assert got[0] == pytest.approx(0.0, abs=1e-9) and got[1] == pytest.approx(100.0) and got[2] is None


def test_spectrogram_axes(spark, wav_dir):
    rows = [r for r in pa.spectrogram_db(spark, wav_dir).collect() if r.path.endswith("mono.wav")]
    frames = sorted({r.frame for r in rows})
    n_frames = int(np.ceil((20000 + 512 - 1024) / 512)) + 1
    assert frames == list(range(n_frames))
    r = min(rows, key=lambda r: (r.frame, r.band))
    assert r.time_s == pytest.approx(512 / 8000)
    assert len({r.band for r in rows}) == len(signal.log_bands(513, 1.0)) == 513


def test_large_rows_reach_python_in_steps(spark):
    seen = in_steps(lambda x: pyarrow.array([len(x)] * len(x), pyarrow.int64()), T.LongType(), 4)
    rows = spark.range(0, 103, 1, 1).select(seen("id").alias("n")).collect()
    assert [r.n for r in rows] == [4] * 100 + [3] * 3


def test_spectra_do_not_depend_on_the_frames_of_a_step(spark, wav_dir, monkeypatch):
    whole = sorted(pa.rebin_spectrum(spark, wav_dir).where("frame < 20").collect())
    monkeypatch.setattr(signal, "FRAMES_AT_ONCE", 3)
    assert sorted(pa.rebin_spectrum(spark, wav_dir).where("frame < 20").collect()) == whole


@pytest.mark.parametrize("job,steps", [
    ("audio_block_stats", 1),
    ("stft", 2),
    ("scan_audio", 1),
    ("apply_gain", 1),
    ("downmix_channels", 1),
    ("power_spectrum", 2),
    ("mix_recordings", 3),
    ("spectrogram_db", 3),
])
def test_each_python_step_runs_once(spark, wav_dir, job, steps):
    """Headers take no step; decoding, transforms, bands and each sum of a mix take one."""
    plan = getattr(pa, job)(spark, wav_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") + plan.count("MapInArrow") == steps
