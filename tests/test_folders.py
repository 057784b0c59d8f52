"""Training from corpus folders. All files are made up for the tests."""

from __future__ import annotations

import os

import numpy as np
import pytest

from hushline.plans import folders
from hushline.plans import models as pm
from tables import wav_bytes

BINS = 8


def put(root, path: str, data: bytes) -> None:
    target = root / "supervised_samples" / path
    os.makedirs(target.parent, exist_ok=True)
    target.write_bytes(data)


def test_text_folder_without_subfolders(spark, tmp_path):
    rng = np.random.default_rng(5)
    for name, level in (("ad", 5.0), ("game", 1.0)):
        for clip in range(2):
            lines = [f"{b}.000000  {level + rng.uniform():.6f}  {name}{clip}_freqs{chunk:02d}"
                     for chunk in range(20) for b in range(BINS)]
            text = ("\r\n" if clip else "\n").join([*lines, "no reading", "1.0  1.0  short_freqs"]).encode()
            put(tmp_path, f"{name}/freqs/{name}{clip}.txt", text)
            put(tmp_path, f"{name}/freqs/bkp/{name}{clip}.txt", text)
    put(tmp_path, "ad/freqs/nothing.txt", b"")
    row = folders.train_from_text_folder(spark, str(tmp_path), BINS).first()
    assert (row.n_files, row.n_readings, row.n_ad, row.n_game) == (5, 4 * (20 * BINS + 1), 40, 40)
    assert row.train_auc == 1.0


def test_audio_folder_reports_clips_that_do_not_decode(spark, tmp_path):
    rng = np.random.default_rng(6)
    time = np.arange(20 * 4096)
    for name, pitch in (("ad", 0.05), ("game", 0.8)):
        sound = 3000 * np.sin(pitch * time) + rng.normal(0, 50, len(time))
        put(tmp_path, f"{name}/clip.wav", wav_bytes(sound, 8000))
        put(tmp_path, f"{name}/old/clip.wav", wav_bytes(sound, 8000))
    put(tmp_path, "game/broken.wav", b"not audio")
    put(tmp_path, "ad/no sound+.wav", b"")
    put(tmp_path, "game/notes.txt", b"not a clip")
    row = folders.train_from_audio_folder(spark, str(tmp_path)).first()
    assert (row.n_clips, row.n_rejected, row.n_ad, row.n_game) == (2, 2, 20, 20)
    assert row.train_auc >= 0.9
    rejects = spark.read.parquet(pm.source_workspace(spark, str(tmp_path)).table("clip_rejects")).collect()
    assert sorted((r.path.rsplit("/", 1)[1], r.reason) for r in rejects) == [("broken.wav", "not_wav"), ("no sound+.wav", "empty")]


def test_folder_without_classes(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        folders.train_from_text_folder(spark, str(tmp_path))
