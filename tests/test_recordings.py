"""Recordings with their ads muted. All audio is made up for the tests."""

from __future__ import annotations

import datetime as dt
import io
import wave

import numpy as np

from hushline.plans import recordings, stored
from tables import new_tables_dir, wav_bytes, write_table

RATE = 8000
RANDOM = np.random.default_rng(7)


def sound(kind: str, seconds: float) -> np.ndarray:
    """A low tone for ads and a high one for games, with some noise."""
    time = np.arange(int(seconds * RATE))
    return 3000 * np.sin({"ad": 0.05, "game": 0.8}[kind] * time) + RANDOM.normal(0, 50, len(time))


def table(files: dict[str, bytes]) -> str:
    d = new_tables_dir()
    write_table(d, "wav_files", [(path, dt.datetime(2026, 1, 1), len(data), data) for path, data in files.items()])
    return d


def test_ads_are_muted_and_nothing_else(spark):
    mixed = np.concatenate([sound("game", 8), sound("ad", 8), sound("game", 6)])
    files = {f"/corpus/supervised_samples/{kind}/{kind}.wav": wav_bytes(sound(kind, 16), RATE) for kind in ("ad", "game")}
    files |= {"/corpus/raw/mono.wav": wav_bytes(mixed, RATE) + b"LIST\x04\x00\x00\x00tail",
              "/corpus/raw/../stereo.wav": wav_bytes(np.stack([mixed, mixed / 2], 1), RATE),
              "/corpus/raw/silent.wav": wav_bytes(np.zeros(0), RATE), "/corpus/raw/broken.wav": b"no audio"}
    d = table(files)
    rows = {r.path: r for r in recordings.mute_recordings(spark, d).collect()}
    assert set(rows) == set(files) - {"/corpus/raw/broken.wav"}
    for name, channels in (("mono", 1), ("../stereo", 2)):
        row, source = rows[f"/corpus/raw/{name}.wav"], files[f"/corpus/raw/{name}.wav"]
        assert (row.n_windows, row.n_muted) == (6, 2)
        begin, end = (44 + 2 * channels * RATE * s for s in (8, 16))
        assert row.content == source[:begin] + bytes(end - begin) + source[end:]
        assert wave.open(io.BytesIO(row.content)).getnframes() == len(mixed)
    assert rows["/corpus/supervised_samples/ad/ad.wav"].n_muted == 4
    for path in ("/corpus/supervised_samples/game/game.wav", "/corpus/raw/silent.wav"):
        assert rows[path].n_muted == 0 and rows[path].content == files[path]
    folder = stored.output(spark, d, "muted").current()
    written = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(f"{folder}/recordings")
    assert {bytes(r.content) for r in written.collect()} == {bytes(r.content) for r in rows.values()}
    assert [tuple(r) for r in spark.read.parquet(f"{folder}/rejects").collect()] == [("/corpus/raw/broken.wav", "not_wav")]


def test_nothing_is_muted_without_both_classes(spark):
    d = table({"/corpus/supervised_samples/ad/ad.wav": wav_bytes(sound("ad", 12), RATE)})
    assert [(r.n_windows, r.n_muted) for r in recordings.mute_recordings(spark, d).collect()] == [(3, 0)]
