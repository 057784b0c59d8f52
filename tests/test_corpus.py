"""Clip catalogue, labels from key presses, and the audio-to-spectra jobs."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from conftest import assert_matches_sql, duck_for
from hushline.plans import corpus, live
from tables import append_part, new_tables_dir, wav_bytes, write_table

T0 = dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc)


def _t(minutes: int) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


@pytest.fixture(scope="module")
def odd_corpus():
    """An invented corpus with dirty key presses: spaces and newlines around codes, upper
    case, unknown keys, nulls, repeated presses, ties at the same time, changed minds, and
    presses for clips without files."""
    d = new_tables_dir()
    tone = (1000 * np.sin(np.arange(8000) / 5.0)).astype(int)
    files = [
        ("/corpus/raw/rec1.wav", _t(0), wav_bytes(tone, 8000)),
        ("/corpus/unsupervised/u1.wav", _t(1), wav_bytes(tone, 8000)),
        ("/corpus/unsupervised/u2.wav", _t(2), wav_bytes(tone, 8000)),
        ("/corpus/unsupervised/u3.wav", _t(2), b""),
        ("/corpus/supervised_samples/ad/a1.wav", _t(3), wav_bytes(tone, 8000)),
        ("/corpus/supervised_samples/ad/bkp/a1.wav", _t(3), wav_bytes(tone, 8000)),
        ("/corpus/supervised_samples/game/g1.wav", _t(4), wav_bytes(np.stack([tone, -tone], 1), 8000)),
        ("/corpus/supervised_samples/both/b1.wav", _t(5), b"not a wav at all"),
        ("/elsewhere/x.wav", _t(6), wav_bytes(tone[:10], 8000)),
    ]
    write_table(d, "wav_files", [(p, t, len(c), c) for p, t, c in files])
    presses = [
        ("u1", " a\n", _t(10)), ("u1", "A", _t(11)), ("u1", None, _t(12)),
        ("u2", "x", _t(10)), ("u2", "", _t(11)), ("u2", "ga", _t(12)),
        ("a1", "a", _t(10)), ("a1", "a", _t(10)), ("a1", "g\t", _t(20)), ("a1", "b", _t(20)),
        ("g1", "g", _t(10)), ("g1", "á", _t(30)),
        ("ghost", "u", _t(10)),
        ("b1", "u ", _t(5)), ("b1", "a", _t(4)),
    ]
    write_table(d, "annotations", presses)
    return d


CASES = [
    ("clip_catalog", corpus.CLIP_CATALOG_SQL),
    ("apply_annotations", corpus.APPLY_ANNOTATIONS_SQL),
    ("annotation_backlog", corpus.ANNOTATION_BACKLOG_SQL),
    ("annotation_conflicts", corpus.ANNOTATION_CONFLICTS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_label_jobs_match_sql_on_odd_presses(spark, odd_corpus, name, sql):
    assert_matches_sql(getattr(corpus, name)(spark, odd_corpus), duck_for(odd_corpus), sql, 1)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_label_jobs_match_sql_on_tables(spark, sf001, duck001, name, sql):
    assert_matches_sql(getattr(corpus, name)(spark, sf001), duck001, sql, 1)


def test_latest_valid_press_wins(spark, odd_corpus):
    got = {r.clip_id: r.category for r in corpus.apply_annotations(spark, odd_corpus).collect()}
    # a1: 'g' and 'b' tie at the latest time; the smaller code wins.
    assert got["a1"] == "both"
    assert got["u1"] == "ad" and got["u2"] is None and got["g1"] == "game" and got["b1"] == "unsure"
    assert "ghost" not in got and "rec1" not in got


def test_backlog_and_labels_are_disjoint(spark, odd_corpus):
    backlog = {r.clip_id: r for r in corpus.annotation_backlog(spark, odd_corpus).collect()}
    assert set(backlog) == {"u2", "u3"}
    assert backlog["u2"].n_presses == 3 and backlog["u3"].n_presses == 0
    assert backlog["u3"].last_pressed_at is None


def test_conflicts_report_the_final_code(spark, odd_corpus):
    rows = {r.clip_id: r for r in corpus.annotation_conflicts(spark, odd_corpus).collect()}
    assert rows["a1"].codes == ["a", "b", "g"] and rows["a1"].final_code == "b"
    assert rows["a1"].n_valid == 3
    assert rows["b1"].codes == ["a", "u"] and rows["b1"].final_code == "u"


def test_streamed_label_table_equals_batch_labels(spark, odd_corpus):
    merged = {r.clip_id: (r.category, r.labelled_at, r.n_valid)
              for r in live.annotation_merge(spark, odd_corpus, max_files_per_trigger=1).collect()}
    batch = {r.clip_id: (r.category, r.labelled_at, r.n_valid)
             for r in corpus.labels(spark, odd_corpus).collect()}
    assert merged == batch and "ghost" in merged


def test_label_merge_survives_restart_and_replays(spark, odd_corpus):
    """Presses arriving in several files, with a restart between them and a file repeated."""
    d = new_tables_dir()
    first = [("c1", "g", _t(1)), ("c1", "a", _t(2))]
    second = [("c1", "a", _t(2)), ("c1", "u", _t(0)), ("c2", " b", _t(3))]
    append_part(d, "annotations", first, 0)
    out = live.fresh_tables(spark, "labels-test")
    before = {r.clip_id: r.category for r in live.annotation_merge(spark, d, out=out).collect()}
    assert before == {"c1": "ad"}
    append_part(d, "annotations", second, 1)
    append_part(d, "annotations", first, 2)
    again = {r.clip_id: (r.category, r.n_valid) for r in live.annotation_merge(spark, d, out=out).collect()}
    assert again == {"c1": ("ad", 3), "c2": ("both", 1)}


def test_inventory_counts(spark, odd_corpus):
    inv = {(r.kind, r.category): r for r in corpus.corpus_inventory(spark, odd_corpus).collect()}
    ad = inv[("supervised", "ad")]
    assert (ad.n_files, ad.n_backup, ad.n_decodable, ad.n_labelled, ad.n_mismatch) == (2, 1, 2, 2, 2)
    assert inv[("unsupervised", None)].n_decodable == 2
    assert inv[("raw", None)].seconds == pytest.approx(1.0)
    assert inv[("supervised", "both")].n_decodable == 0


def test_corpus_spectra_rows_and_text(spark, odd_corpus, tmp_path):
    rows = corpus.corpus_spectra(spark, odd_corpus).collect()
    # a1's final label is 'both'; u1 (unsorted) is labelled ad, g1 game.
    assert {(r.clip_id, r.category) for r in rows} == {("u1", "ad"), ("g1", "game")}
    assert len(rows) == 2 * 2 * 2048
    # g1's stereo channels cancel: its mono signal is silent, so every bin is 0.
    assert max(r.intensity for r in rows if r.clip_id == "g1") == 0.0
    assert max(r.intensity for r in rows if r.clip_id == "u1") > 0.0
    corpus.write_corpus_spectra(spark, odd_corpus, str(tmp_path))
    with pytest.raises(AnalysisException):  # an existing output is left alone
        corpus.write_corpus_spectra(spark, odd_corpus, str(tmp_path))
    text = spark.read.text(str(tmp_path / "spectra")).collect()
    assert len(text) == 2 * 2 * 2048
    from hushline.functions import grammar
    from pyspark.sql import functions as F
    keyed = spark.read.text(str(tmp_path / "spectra")).where(F.col("value").rlike(grammar.KEYED_PATTERN))
    assert keyed.count() == 2 * 2 * 2048
