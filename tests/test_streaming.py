"""Streaming jobs: equal to their batch forms however the input is cut, across restarts."""

from __future__ import annotations

import datetime as dt

import pytest

from conftest import assert_matches_sql, rows_match
from hushline.operators import framing, readings
from hushline.plans import capture, live
from hushline.sources.tables import read_table
from tables import append_part, new_tables_dir, write_table

T0 = dt.datetime(2026, 11, 4, 18, 0, 0, tzinfo=dt.timezone.utc)


def _rows(stream: str, freqs: dict[int, float], seconds_per_seq: float = 1.0, junk=()):
    """Capture lines made up for the test: one reading per seq, plus junk lines."""
    rows = [(stream, q, T0 + dt.timedelta(seconds=q * seconds_per_seq), f"{f:.6f}  {q + 0.5:.6f}")
            for q, f in freqs.items()]
    rows += [(stream, q, T0 + dt.timedelta(seconds=q * seconds_per_seq), "junk line") for q in junk]
    return sorted(rows, key=lambda r: r[1])


# Framing fixture with 3-reading frames: a reading before the first marker, a frame, junk, a
# short group, a long group, and an open tail.
FIXTURE = {0: 2, 1: 0, 2: 1, 3: 2, 5: 0, 6: 1, 7: 0, 8: 1, 9: 2, 10: 3, 11: 0, 12: 1, 13: 2}


def _batch_frames(spark, tables_dir, n_bins):
    lines = readings.distinct_lines(read_table(spark, tables_dir, "spectrum_lines"))
    frames, _ = framing.frames_by_marker(readings.lenient_readings(lines), n_bins)
    return frames.collect()


def _live_frames(spark, out):
    return live.live_frames(spark, out).drop("prediction", "probability").collect()


def _two_streams():
    a = _rows("a", FIXTURE, junk=[4])
    b = _rows("b", {q: [0, 1, 2][q % 3] for q in range(30)}, seconds_per_seq=0.5)
    merged = sorted(a + b, key=lambda r: (r[2], r[0]))
    return merged + [a[3], b[4]]  # two redelivered copies at the end


@pytest.mark.parametrize("parts", [1, 3, 7, 40])
def test_stream_frames_equal_batch_for_every_cut(spark, parts):
    d = new_tables_dir()
    write_table(d, "spectrum_lines", _two_streams(), parts=parts)
    out = live.fresh_tables(spark, "frames-cut")
    live.run_live(spark, d, out, None, n_bins=3, max_files_per_trigger=1)
    ok, why = rows_match(_live_frames(spark, out), _batch_frames(spark, d, 3), 1)
    assert ok, why
    rejects = sorted((r.stream_id, r.start_seq, r.n, r.reason) for r in live.frame_rejects(spark, out).collect())
    assert ("a", 0, 1, "size") in rejects and ("a", 7, 4, "size") in rejects


def test_restart_resumes_mid_frame(spark):
    d = new_tables_dir()
    rows = _two_streams()
    out = live.fresh_tables(spark, "frames-restart")
    for i, chunk in enumerate([rows[:9], rows[9:23], rows[23:]]):
        append_part(d, "spectrum_lines", chunk, i)
        live.run_live(spark, d, out, None, n_bins=3)
    ok, why = rows_match(_live_frames(spark, out), _batch_frames(spark, d, 3), 1)
    assert ok, why
    # The redelivered copies arrive after their stream moved on.
    assert {r.stream_id: r.n for r in out.late.rows(spark).collect()} == {"a": 1, "b": 1}


def test_copies_are_left_to_framing(spark):
    """Readings are written as they come, without a table of all keys; no copy reaches a frame or a count."""
    rows = _rows("s", {q: [0, 1, 2][q % 3] for q in range(12)})
    d = new_tables_dir()
    append_part(d, "spectrum_lines", rows[3:] * 2, 0)
    append_part(d, "spectrum_lines", rows[:3] * 2, 1)
    out = live.fresh_tables(spark, "copies")
    live.run_live(spark, d, out, None, n_bins=3, max_files_per_trigger=1)
    assert out.readings.rows(spark).count() == 2 * len(rows)
    ok, why = rows_match(_live_frames(spark, out), _batch_frames(spark, d, 3), 1)
    assert ok, why
    assert [(r.stream_id, r.n) for r in out.late.rows(spark).collect()] == [("s", 3)]


def test_late_readings_reach_their_frames(spark):
    rows = _rows("s", {q: [0, 1, 2][q % 3] for q in range(24)})
    # A whole frame, a marker and the stream's first readings arrive after later ones.
    late = [*rows[:4], *rows[6:9], rows[12]]
    d = new_tables_dir()
    for i, chunk in enumerate([[r for r in rows[:18] if r not in late], late[4:], rows[18:], late[:4]]):
        append_part(d, "spectrum_lines", chunk, i)
    out = live.fresh_tables(spark, "late")
    live.run_live(spark, d, out, None, n_bins=3, max_files_per_trigger=1)
    ok, why = rows_match(_live_frames(spark, out), _batch_frames(spark, d, 3), 1)
    assert ok, why
    assert len(_live_frames(spark, out)) == 7 and live.frame_rejects(spark, out).count() == 0
    assert sum(r.n for r in out.late.rows(spark).collect()) == len(late)


def test_frames_of_shuffled_table_equal_batch(spark, sf001):
    rows = read_table(spark, sf001, "spectrum_lines").orderBy("ts", "seq").toPandas()
    rows["ts"] = rows["ts"].dt.tz_localize("UTC")
    rows = list(rows.itertuples(index=False, name=None))
    d = new_tables_dir()
    write_table(d, "spectrum_lines", rows[::2] + rows[1::2], parts=8)
    out = live.fresh_tables(spark, "shuffled")
    live.run_live(spark, d, out, max_files_per_trigger=1)
    ok, why = rows_match(_live_frames(spark, out), capture.frame_by_marker(spark, sf001).collect(), 1)
    assert ok, why


@pytest.mark.parametrize("parts,chunk_rows", [(1, 1 << 18), (1, 2), (3, 2)])
def test_late_readings_are_counted_by_arrival(spark, parts, chunk_rows):
    rows = [("s", q, T0 + dt.timedelta(seconds=q), "1.000000  1.000000") for q in [1, 5, 3, 4, 6, 2, 5, 7]]
    d = new_tables_dir()
    write_table(d, "spectrum_lines", rows, parts=parts)
    assert [tuple(r) for r in live.late_readings(spark, d, chunk_rows).collect()] == [("s", 4)]


def test_line_table_is_exactly_once(spark):
    d = new_tables_dir()
    rows = _two_streams()
    out = live.fresh_tables(spark, "lines-once")
    append_part(d, "spectrum_lines", rows[:20], 0)
    live.stream_lines(spark, d, out=out)
    append_part(d, "spectrum_lines", rows[15:], 1)  # overlaps the first file: redelivery
    got = live.stream_lines(spark, d, out=out).collect()
    expected = readings.distinct_lines(read_table(spark, d, "spectrum_lines")).collect()
    ok, why = rows_match(got, expected, 2)
    assert ok, why


def test_window_counts_fill_empty_windows(spark):
    # Frames of 3 readings, one second per seq: frames close at seq 3, 6, 27 and 30.
    freqs = {**{q: [0, 1, 2][q % 3] for q in range(9)}, 27: 0, 28: 1, 29: 2, 30: 0}
    d = new_tables_dir()
    write_table(d, "spectrum_lines", _rows("w", freqs))
    out = live.fresh_tables(spark, "windows")
    live.run_live(spark, d, out, None, n_bins=3)
    counts = [(r.window_start - T0.replace(tzinfo=None)).seconds for r in
              live.filled_votes(live.window_votes(spark, out)).orderBy("window_start").collect()]
    assert counts == [0, 4, 8, 12, 16, 20, 24, 28]
    n = {(r.window_start - T0.replace(tzinfo=None)).seconds: r.n_frames
         for r in live.filled_votes(live.window_votes(spark, out)).collect()}
    assert n[0] == 1 and n[4] == 1 and n[8] == 0 and n[24] == 1 and n[28] == 1
    assert sum(n.values()) == 4


def test_mute_decisions_from_votes(spark):
    votes = spark.createDataFrame(
        [("s", T0, T0 + dt.timedelta(seconds=4), 10, 6), ("s", T0 + dt.timedelta(seconds=4), T0 + dt.timedelta(seconds=8), 10, 7),
         ("s", T0 + dt.timedelta(seconds=12), T0 + dt.timedelta(seconds=16), 4, 4)],
        live.VOTE_SCHEMA)
    got = [(r.n_frames, r.ad_ratio, r.action) for r in live.mute_decisions(votes).orderBy("window_start").collect()]
    assert got == [(10, 0.6, "unmute"), (10, 0.7, "mute"), (0, 0.0, "unmute"), (4, 1.0, "mute")]


SQL_CASES = [
    ("stream_lines", live.STREAM_LINES_SQL, 2),
    ("stream_frames", live.STREAM_FRAMES_SQL, 1),
    ("window_frame_counts", live.WINDOW_FRAME_COUNTS_SQL, 2),
    ("stream_frequency_totals", live.STREAM_FREQUENCY_TOTALS_SQL, 4),
    ("stream_mean_spectrum", live.STREAM_MEAN_SPECTRUM_SQL, 2),
    ("annotation_merge", live.ANNOTATION_MERGE_SQL, 1),
]


@pytest.mark.parametrize("name,sql,key_len", SQL_CASES, ids=[c[0] for c in SQL_CASES])
def test_streaming_jobs_match_sql(spark, sf001, duck001, name, sql, key_len):
    assert_matches_sql(getattr(live, name)(spark, sf001), duck001, sql, key_len, rel=1e-9)


def test_stream_score_equals_batch_score(spark, sf001):
    from hushline.plans import models as pm
    path = pm.ad_model_path(spark, sf001)
    ok, why = rows_match(live.stream_score(spark, sf001, model_path=path).collect(),
                         pm.batch_score_frames(spark, sf001, model_path=path).collect(), 1, 1e-12)
    assert ok, why


def test_frames_equal_batch_on_odd_tables(spark):
    import os
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    ok, why = rows_match(live.stream_frames(spark, odd).collect(), capture.frame_by_marker(spark, odd).collect(), 1)
    assert ok, why


def test_running_live_query_votes_as_files_arrive(spark):
    from hushline.operators import models as m
    from hushline.plans import models as pm
    d = new_tables_dir()
    # Invented 3-bin training text: ads are loud in the last bin.
    train = [(f"/corpus/supervised_samples/{c}/freqs/{c}{k}_freqs-labeled.txt", 3 * j + b + 1,
              f"{b:.6f}  {(5.0 if c == 'ad' and b == 2 else 1.0) + 0.01 * ((k * 7 + j * 3 + b) % 5):.6f}  {c}{k}_freqs{j}")
             for c in ("ad", "game") for k in range(4) for j in range(10) for b in range(3)]
    write_table(d, "tagged_lines", train)
    pm.train_ad_model(spark, d, n_bins=3)
    model_path = m.latest_model_path(spark, pm.source_workspace(spark, d).models, "ad-model")
    rows = _rows("s", {q: [0, 1, 2][q % 3] for q in range(20)})
    append_part(d, "spectrum_lines", rows[:10], 0)
    out = live.fresh_tables(spark, "running")
    query = live.start_live_decisions(spark, live.lines_source(spark, d), out, model_path,
                                      n_bins=3, trigger="1 second")
    try:
        query.processAllAvailable()
        append_part(d, "spectrum_lines", rows[10:], 1)
        query.processAllAvailable()
    finally:
        query.stop()
    decisions = live.mute_decisions(live.window_votes(spark, out)).collect()
    assert sum(r.n_frames for r in decisions) == 6
    assert {r.action for r in decisions} <= {"mute", "unmute"}


def test_window_spectrum_decisions_follow_spectra(spark, sf001):
    from hushline.plans import models as pm
    path = pm.ad_model_path(spark, sf001)
    decisions = {(r.stream_id, r.window_start): r for r in
                 live.live_mean_spectrum_decisions(spark, sf001, model_path=path).collect()}
    spectra = {(r.stream_id, r.window_start): r for r in live.stream_mean_spectrum(spark, sf001).collect()}
    assert set(decisions) == set(spectra)
    for key, d in decisions.items():
        assert (d.n_readings, d.n_freqs) == (spectra[key].n_readings, spectra[key].n_freqs)
        assert (d.prediction is not None) == (d.n_freqs == 2048)
        assert d.action == {1.0: "mute", 0.0: "unmute", None: None}[d.prediction]


def test_closed_windows_are_appended_once(spark):
    from hushline.operators import models as m
    from hushline.plans import models as pm
    d = new_tables_dir()
    # Invented 3-bin training text: ads are loud in the last bin.
    train = [(f"/corpus/supervised_samples/{c}/freqs/{c}{k}_freqs-labeled.txt", 3 * j + b + 1,
              f"{b:.6f}  {(5.0 if c == 'ad' and b == 2 else 1.0) + 0.01 * ((k * 7 + j * 3 + b) % 5):.6f}  {c}{k}_freqs{j}")
             for c in ("ad", "game") for k in range(4) for j in range(10) for b in range(3)]
    write_table(d, "tagged_lines", train)
    pm.train_ad_model(spark, d, n_bins=3)
    model_path = m.latest_model_path(spark, pm.source_workspace(spark, d).models, "ad-model")
    # A long gap leaves empty windows; one frame arrives after its window was decided.
    rows = _rows("s", {q: [0, 1, 2][q % 3] for q in [*range(30), *range(60, 90)]})
    late, rest = rows[9:12], rows[:9] + rows[12:]
    out = live.fresh_tables(spark, "closed")
    for i, chunk in enumerate([rest[:20], rest[20:40], late, rest[40:]]):
        append_part(d, "spectrum_lines", chunk, i)
        complete = live.live_mute_decisions(spark, d, n_bins=3, model_path=model_path, out=out).collect()
    decided = live.decision_table(spark, out).collect()
    latest = max(r[2] for r in rows).replace(tzinfo=None)
    assert sorted(decided) == sorted(r for r in complete if r.window_end + dt.timedelta(seconds=8) <= latest)
    assert any(r.n_frames == 0 for r in decided)
    # Only the windows that the late frame changed were appended again.
    assert 0 < out.decisions.rows(spark).count() - len(decided) <= 2


def test_live_rejects_equal_batch_closed_rejects(spark):
    d = new_tables_dir()
    write_table(d, "spectrum_lines", _two_streams(), parts=4)
    got = {(r.stream_id, r.start_seq, r.n) for r in live.stream_frame_rejects(spark, d, n_bins=3).collect()}
    lines = readings.distinct_lines(read_table(spark, d, "spectrum_lines"))
    _, rejects = framing.frames_by_marker(readings.lenient_readings(lines), 3)
    expected = {(r.stream_id, r.start_seq, r.n) for r in rejects.where("reason = 'size'").collect()}
    assert got == expected


@pytest.fixture
def fixed_model(monkeypatch):
    """A made-up model that takes every second frame for an ad, by its largest intensity."""
    from pyspark.sql import functions as F

    def score(model, df, values="intensities"):
        ad = (F.floor(F.array_max(values)) % 2).cast("double")
        return df.withColumn("prediction", ad).withColumn("probability", ad).drop(values)

    monkeypatch.setattr(live.pm, "score_vectors", score)
    return object()


def _run(spark, d, out, model, **kwargs):
    live.run_until_caught_up(live.live_writer(spark, live.lines_source(spark, d, 1), out, model, 3, **kwargs), out.checkpoint("live"))


def test_later_batches_read_no_more(spark, fixed_model, monkeypatch):
    from hushline.streaming.sinks import BatchLog
    read, only = [], BatchLog.only

    def recorded(self, spark, batches):
        read.append((self.location.rpartition("/")[2], [batches] if isinstance(batches, int) else sorted(batches)))
        return only(self, spark, batches)

    monkeypatch.setattr(BatchLog, "only", recorded)
    monkeypatch.setattr(BatchLog, "read", lambda *a, **k: pytest.fail("a batch in order read a whole table"))
    monkeypatch.setattr(live, "AT_HAND", "4 seconds")
    d = new_tables_dir()
    rows = _rows("s", {q: [0, 1, 2][q % 3] for q in range(100)})
    for i in range(7):
        append_part(d, "spectrum_lines", rows[10 * i : 10 * i + 10], i)
    out = live.fresh_tables(spark, "constant")
    _run(spark, d, out, fixed_model, delay="4 seconds")
    last = read[next(i for i, x in enumerate(read) if x == ("readings", [6])):]
    assert all(b >= 5 for _, batches in last for b in batches)
    # What is kept stays as small. Three batches hold ten whole frames, so batches 3 and 6 end alike.
    assert only(out.recent, spark, 6).count() == only(out.recent, spark, 3).count() < 10


def test_lines_later_than_what_is_at_hand(spark, fixed_model, monkeypatch):
    """Gaps, late frames and a late first marker, most of them long after their groups were put away."""
    monkeypatch.setattr(live, "AT_HAND", "4 seconds")
    rows = _rows("s", {q: [0, 1, 2][q % 3] for q in [*range(40), *range(90, 130)]})
    other = _rows("t", {q: [0, 1, 2][q % 3] for q in range(60, 130)})
    late = [rows[:7], rows[15:18], rows[21:22]]
    rest = [r for r in rows if not any(r in x for x in late)]
    parts = [rest[:20], late[2], rest[20:40] + other[:20], late[0], rest[40:] + other[20:40], late[1], other[40:]]
    d = new_tables_dir()
    for i, part in enumerate(parts):
        append_part(d, "spectrum_lines", part, i)
    out = live.fresh_tables(spark, "far-behind")
    _run(spark, d, out, fixed_model, delay="4 seconds")
    ok, why = rows_match(_live_frames(spark, out), _batch_frames(spark, d, 3), 1)
    assert ok, why
    complete = live.mute_decisions(live.window_votes(spark, out)).collect()
    latest = max(r[2] for r in rows).replace(tzinfo=None)
    assert sorted(live.decision_table(spark, out).collect()) == sorted(r for r in complete if r.window_end + dt.timedelta(seconds=4) <= latest)


def test_closed_windows_are_issued_again(spark, monkeypatch):
    d = new_tables_dir()
    rows = _rows("s", {q: q % 2 for q in range(40)})
    out = live.fresh_tables(spark, "totals")

    def run(part, index):
        append_part(d, "spectrum_lines", part, index)
        lines = live.lines_source(spark, d, 1)
        live.run_until_caught_up(live.window_totals_writer(spark, lines, out, delay="4 seconds"), out.checkpoint("totals"))
        first = [r.n for r in live.live_totals(spark, out).where(f"window_start = timestamp_seconds({int(T0.timestamp())})").collect()]
        return sum(first), out.closed_totals.rows(spark).count(), out.open_totals.only(spark, index).count()

    # Two frequencies for each window.
    assert run(rows[:1] + rows[3:6], 0) == (2, 0, 4)
    assert run(rows[6:20], 1) == (2, 6, 4)  # the windows up to 12 s are closed, the two after them open
    assert run(rows[1:3], 2) == (4, 8, 4)  # the first window again, whole
    assert run(rows[20:], 3)[0] == 4
    total = live.live_totals(spark, out)
    assert total.count() == total.dropDuplicates(["window_start", "freq"]).count() == 20
    assert sum(r.n for r in total.collect()) == 40


def test_readers_see_each_line_once_while_batches_merge(spark):
    d = new_tables_dir()
    rows = _two_streams()
    for i in range(5):
        append_part(d, "spectrum_lines", rows[7 * i : 7 * i + 9], i)  # overlaps: redelivery
    out = live.fresh_tables(spark, "merged")
    writer = live.line_table_writer(spark, live.lines_source(spark, d, 1), out, merge_every=2)
    live.run_until_caught_up(writer, out.checkpoint("lines"))
    before = out.lines.rows(spark)
    expected = readings.distinct_lines(read_table(spark, d, "spectrum_lines")).collect()
    out.lines.merge(spark, 4, "ts")
    for table in (before, out.lines.rows(spark)):
        ok, why = rows_match(table.collect(), expected, 2)
        assert ok, why
    assert len(out.lines.rows(spark).inputFiles()) < len(before.inputFiles()) + 1
    assert out.lines.read(spark, 3).where("batch > 2").count() == 0


def test_scores_need_no_second_look_at_frames(spark, fixed_model):
    """Frames are scored where they are found; groups that are no frames stay, without a score."""
    rows = [("s", 0, True, [0.5, 1.0, 2.0]), ("s", 3, False, None)]
    groups = spark.createDataFrame(rows, "stream_id string, group_seq long, is_frame boolean, intensities array<double>")
    scored = live.scored_groups(groups, "made-up model", 3)
    assert "Join" not in scored._jdf.queryExecution().executedPlan().toString()
    found = {r.group_seq: r for r in scored.collect()}
    assert found[0].prediction is not None and found[0].intensities == [0.5, 1.0, 2.0]
    assert (found[3].prediction, found[3].probability, found[3].intensities) == (None, None, None)
