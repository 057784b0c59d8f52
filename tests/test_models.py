"""Classifier training, evaluation, saving and scoring.

End-to-end checks run on an invented training corpus (class-dependent spectra, a backup
copy, junk lines) with narrow frames, so that fits take seconds.
"""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from hushline.operators import models as m
from hushline.plans import models as pm
from hushline.plans import training_text
from tables import new_tables_dir, write_table

BINS = 16


def _scored(spark, pairs):
    rows = [(float(label), Vectors.dense([1 - s, s]), float(s > 0.5)) for label, s in pairs]
    return spark.createDataFrame(rows, ["label", "probability", "prediction"])


def test_area_under_roc_known_value(spark):
    df = _scored(spark, [(1, 0.9), (1, 0.5), (0, 0.5), (0, 0.1)])
    assert m.area_under_roc(df) == pytest.approx(0.875)


def test_area_under_roc_needs_both_classes(spark):
    assert m.area_under_roc(_scored(spark, [(1, 0.9), (1, 0.2)])) is None


def test_weighted_f1_known_value(spark):
    rows = [(1.0, 1.0), (1.0, 0.0), (0.0, 0.0), (0.0, 0.0), (0.0, 0.0)]
    df = spark.createDataFrame(rows, ["label", "prediction"])
    assert m.weighted_f1(df) == pytest.approx(0.780952, abs=1e-6)
    counts = {(r.label, r.prediction): r.n for r in m.confusion_counts(df).collect()}
    assert counts == {(1.0, 1.0): 1, (1.0, 0.0): 1, (0.0, 0.0): 3}


def test_scaler_divides_by_sample_deviation_without_centring(spark):
    df = m.with_features(spark.createDataFrame([([1.0, 7.0],), ([2.0, 7.0],), ([3.0, 7.0],)], "intensities array<double>"))
    fitted = m.scaler().fit(df)
    assert list(fitted.std) == [1.0, 0.0]
    out = [list(r[0]) for r in fitted.transform(df).select(m.SCALED).collect()]
    assert out == [[1.0, 0.0], [2.0, 0.0], [3.0, 0.0]]


def test_regularization_candidates():
    assert pm.regularization_candidates(False) == pytest.approx([10.0, 6.6667, 4.4444], abs=1e-4)
    full = pm.regularization_candidates()
    assert len(full) == 31 and full[-1] == pytest.approx(5.215e-5, rel=1e-3)


@pytest.fixture(scope="module")
def learnable():
    """Invented training text: 60 ad and 60 game chunks of BINS lines in 12 clip files; ads
    carry more energy in bins 8-15. One ad file has a backup copy and one game file a junk
    line in place of a reading (that chunk loses its exact size and is dropped)."""
    rng = np.random.default_rng(3)
    rows = []
    for cls in ("ad", "game"):
        for clip in range(6):
            name = f"c_{cls}{clip}_freqs-labeled.txt"
            lines = []
            for chunk in range(10):
                tag = f"c{clip % 3}_{cls}{clip}_freqs{chr(97 + chunk // 26)}{chr(97 + chunk % 26)}"
                for b in range(BINS):
                    x = rng.uniform(1.0, 2.0) + (0.6 if cls == "ad" and b >= 8 else 0.0)
                    lines.append(f"{b * 11.71875:.6f}  {x:.6f}  {tag}")
            if cls == "game" and clip == 0:
                lines[5] = "sox WARN: clipped samples"
            for folder in ([f"{cls}/freqs", f"{cls}/freqs/bkp"] if (cls, clip) == ("ad", 0) else [f"{cls}/freqs"]):
                path = f"/corpus/supervised_samples/{folder}/{name}"
                rows.extend((path, i + 1, line) for i, line in enumerate(lines))
    d = new_tables_dir()
    write_table(d, "tagged_lines", rows)
    return d


def test_training_set_counts(spark, learnable):
    counts = dict(training_text.class_counts(spark, learnable, BINS).collect())
    assert counts == {1.0: 60, 0.0: 59}


def test_split_is_stable_and_roughly_80_10_10(spark, learnable):
    parts = training_text.split_dataset(spark, learnable, BINS)
    again = training_text.split_dataset(spark, learnable, BINS).repartition(7)
    assert sorted(parts.collect()) == sorted(again.collect())
    shares = dict(parts.groupBy("part").count().collect())
    assert 75 <= shares["train"] <= 110 and shares.get("validation", 0) >= 5


def test_train_save_load_and_metrics_log(spark, learnable):
    row = pm.train_ad_model(spark, learnable, BINS).first()
    assert row.model == "logistic" and row.validation_auc >= 0.9
    ws = pm.source_workspace(spark, learnable)
    path = m.latest_model_path(spark, ws.models, "ad-model")
    assert path is not None
    metrics = spark.read.parquet(ws.metrics)
    assert metrics.where(F.col("model_path") == path).count() == 1
    names = [p.name for p in metrics.where(F.col("model_path") == path).first().params]
    assert names == sorted(names)


def test_roundtrip_predictions_agree(spark, learnable):
    rows = pm.model_roundtrip(spark, learnable, BINS).collect()
    assert rows and all(r.same for r in rows)


def test_logistic_grid_logs_each_point(spark, learnable):
    rows = pm.logistic_grid(spark, learnable, BINS).collect()
    assert [r.reg_param for r in rows] == pm.RECOMMENDED_REG_PARAMS
    assert all(r.validation_auc >= 0.9 for r in rows)


def test_learning_curve_subsets(spark, learnable):
    rows = pm.learning_curve(spark, learnable, BINS, fractions=[0.3, 1.0]).collect()
    n = rows[-1].n_train
    assert rows[-1].fraction == 1.0
    low = rows[0]
    assert abs(low.n_train - 0.3 * n) <= 3 * (n * 0.3 * 0.7) ** 0.5 + 1


def test_trees_and_perceptrons(spark, learnable):
    gbt = pm.train_gbt(spark, learnable, BINS, iterations=[10]).first()
    assert gbt.max_iter == 10 and gbt.validation_f1 >= 0.85
    mlp = pm.train_mlp(spark, learnable, BINS, hidden_layers=[[5]]).first()
    assert mlp.layers == f"{BINS},5,2" and mlp.train_f1 >= 0.85


def test_model_comparison(spark, learnable):
    rows = {r.model: r for r in pm.model_comparison(spark, learnable, BINS).collect()}
    assert set(rows) == {"logistic", "gbt", "mlp"}
    assert max(r.validation_auc for r in rows.values()) >= 0.9


def test_released_model_is_judged_on_the_test_part(spark, learnable):
    row = pm.release_model(spark, learnable, BINS).first()
    compared = {r.model: r for r in pm.model_comparison(spark, learnable, BINS).collect()}
    assert row.validation_auc == pytest.approx(max(r.validation_auc for r in compared.values()))
    assert compared[row.model].validation_auc == pytest.approx(row.validation_auc)
    parts = training_text.split_dataset(spark, learnable, BINS).where("part = 'test'")
    counts = dict(parts.groupBy("label").count().collect())
    assert (row.n_ad, row.n_game) == (counts.get(1.0, 0), counts.get(0.0, 0))
    assert row.missed_ads + row.false_ads <= 3
    assert "released-model" in pm.live_model_path(spark, learnable, BINS)
    assert "ad-model" in pm.ad_model_path(spark, learnable, BINS)


def test_best_kind_breaks_ties_in_order():
    rows = [{"model": "a", "auc": None, "f1": 1.0}, {"model": "b", "auc": 0.5, "f1": None}, {"model": "c", "auc": 0.5, "f1": 0.1}, {"model": "d", "auc": 0.5, "f1": 0.1}]
    assert [pm.best_kind(rows[:n])["model"] for n in (1, 2, 3, 4)] == ["a", "b", "c", "c"]


def test_one_class_releases_nothing(spark):
    """An invented corpus without games."""
    d = new_tables_dir()
    path = "/corpus/supervised_samples/ad/freqs/a_freqs-labeled.txt"
    write_table(d, "tagged_lines", [(path, i + 1, f"{i % BINS}.000000  {i}.000000  a_freqs{i // BINS:03}") for i in range(40 * BINS)])
    assert pm.release_model(spark, d, BINS).count() == 0
    assert [tuple(r) for r in pm.suspect_labels(spark, d, BINS).collect()] == [("a", 1.0, 40, None)]


def test_clips_in_the_wrong_folder_are_doubted(spark, learnable):
    right = {r.clip_id: r for r in pm.suspect_labels(spark, learnable, BINS).collect()}
    assert len(right) == 12 and sum(r.n_frames for r in right.values()) == 119
    assert sum(r.doubt < 0.5 for r in right.values()) >= 11
    moved = new_tables_dir()
    rows = [(r.path.replace("/game/", "/ad/") if "game3" in r.path else r.path, r.line_no, r.line)
            for r in spark.read.parquet(f"{learnable}/tagged_lines.parquet").collect()]
    write_table(moved, "tagged_lines", rows)
    wrong = {r.clip_id: r for r in pm.suspect_labels(spark, moved, BINS).collect()}
    assert wrong["c_game3"].label == 1.0
    assert wrong["c_game3"].doubt == pytest.approx(1 - right["c_game3"].doubt)


def test_regularization_sweep_rows(spark, learnable):
    rows = pm.regularization_sweep(spark, learnable, BINS, full=False).collect()
    n_train = training_text.split_dataset(spark, learnable, BINS).where("part = 'train'").count()
    assert [r.reg_param for r in rows] == pm.regularization_candidates(False)
    assert all(r.n_train == n_train and r.train_auc >= 0.9 and r.validation_auc >= 0.9 for r in rows)


def test_clip_decisions_follow_labels(spark, learnable):
    rows = pm.clip_decisions(spark, learnable, BINS).collect()
    ads = [r for r in rows if r.label == 1.0]
    games = [r for r in rows if r.label == 0.0]
    assert sum(r.action == "mute" for r in ads) >= 0.85 * len(ads)
    assert sum(r.action == "unmute" for r in games) >= 0.85 * len(games)


def test_errors_on_channels_left_out(spark, learnable):
    rows = pm.cross_channel_errors(spark, learnable, BINS).collect()
    assert sorted((r.channel, r.n_ad, r.n_game) for r in rows) == [("c0", 20, 19), ("c1", 20, 20), ("c2", 20, 20)]
    assert {r.n_train + r.n_ad + r.n_game for r in rows} == {119}
    assert all(r.missed_ads + r.false_ads <= 6 for r in rows)


def test_mute_threshold_errors(spark, learnable):
    pm.train_ad_model(spark, learnable, BINS)
    rows = pm.mute_threshold_errors(spark, learnable, BINS).collect()
    assert [r.threshold for r in rows] == [k / 10 for k in range(11)]
    assert rows[0].missed_ads == 0 and rows[0].false_mutes == rows[0].n_game
    assert [r.missed_ads for r in rows] == sorted(r.missed_ads for r in rows)
    assert [r.false_mutes for r in rows] == sorted((r.false_mutes for r in rows), reverse=True)


def test_scaled_features_have_unit_training_deviation(spark, learnable):
    rows = pm.scale_features(spark, learnable, BINS).where("part = 'train'").collect()
    x = np.array([r.scaled for r in rows])
    assert np.allclose(x.std(axis=0, ddof=1), 1.0)


def test_metrics_log_after_another_model_was_saved(spark, tmp_path, monkeypatch, learnable):
    fresh = pm.Workspace(str(tmp_path / "models"))
    monkeypatch.setattr(pm, "source_workspace", lambda *_: fresh)
    pm.model_roundtrip(spark, learnable, BINS)
    assert pm.metrics_log(spark, learnable, BINS).count() == 1
    assert "ad-model" in pm.ad_model_path(spark, learnable)
