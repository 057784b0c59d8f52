"""Property tests: distributed plans agree with plain statements of the rules on random input."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hushline.operators import framing, readings
from hushline.operators.ordering import ordered_positions
from hushline.sources.tables import SPECTRUM_LINES_SCHEMA
from hushline.streaming import stretches

T0 = dt.datetime(2026, 11, 4, 18, 0, 0)
SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])


def frames_by_rule(rows, n_bins):
    """Marker framing stated directly: one pass per stream in seq order."""
    frames, rejects = set(), set()
    for stream in {r[0] for r in rows}:
        seen = {}
        for s, q, f, x in rows:
            if s == stream:
                seen.setdefault(q, (f, x))
        group, closed_by = [], None
        for q in sorted(seen):
            f, x = seen[q]
            if f == 0.0:
                if group:
                    if len(group) == n_bins:
                        frames.add((f"{stream}_freqs_{group[0][0]}",
                                    tuple(v for _, _, v in sorted(group, key=lambda g: (g[1], g[2])))))
                    else:
                        rejects.add((stream, group[0][0], len(group), "size"))
                group = []
            group.append((q, f, x))
        if group:
            rejects.add((stream, group[0][0], len(group), "open_tail"))
    return frames, rejects


streams = st.lists(
    st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 60), st.sampled_from([0.0, 1.0, 2.0, 3.0]),
              st.integers(1, 5)),
    min_size=1, max_size=80)


@SETTINGS
@given(rows=streams, n_bins=st.integers(2, 4), width=st.sampled_from([1, 2, 5, 1 << 18]),
       parts=st.integers(1, 6))
def test_framing_matches_rule(spark, rows, n_bins, width, parts):
    # Copies of a key repeat the first row seen, as redelivered lines do.
    first = {}
    rows = [(s, q) + first.setdefault((s, q), (f, float(x))) for s, q, f, x in rows]
    lines = spark.createDataFrame(
        [(s, q, T0 + dt.timedelta(seconds=q), f"{f:.6f}  {x:.6f}") for s, q, f, x in rows],
        SPECTRUM_LINES_SCHEMA).repartition(parts)
    frames, rejects = framing.frames_by_marker(readings.lenient_readings(lines), n_bins, width)
    got_frames = {(r.frame_id, tuple(r.intensities)) for r in frames.collect()}
    got_rejects = {(r.stream_id, r.start_seq, r.n, r.reason) for r in rejects.collect()}
    assert (got_frames, got_rejects) == frames_by_rule(rows, n_bins)


@SETTINGS
@given(keys=st.lists(st.tuples(st.sampled_from(["x", "y", "z"]), st.integers(0, 500)),
                     min_size=1, max_size=120, unique=True),
       width=st.sampled_from([1, 7, 64, 1 << 16]))
def test_positions_match_ranks(spark, keys, width):
    df = spark.createDataFrame(keys, "k string, o long")
    got = {(r.k, r.o): r.position for r in ordered_positions(
        df, ["k"], [("_b", F.expr(f"o div {width}"))], ["o"]).collect()}
    expected = {}
    for k in {k for k, _ in keys}:
        for i, o in enumerate(sorted(o for kk, o in keys if kk == k)):
            expected[(k, o)] = i + 1
    assert got == expected


@settings(SETTINGS, max_examples=5)
@given(freqs=st.lists(st.sampled_from([0.0, 1.0, 2.0]), min_size=1, max_size=60),
       n_bins=st.integers(2, 4), data=st.data())
def test_stretches_are_independent_of_arrival_order(spark, freqs, n_bins, data):
    rows = data.draw(st.permutations([(q, f, float(q % 7)) for q, f in enumerate(freqs)]), label="arrival")
    cuts = sorted(data.draw(st.lists(st.integers(0, len(rows)), max_size=3), label="cuts"))
    columns = "stream_id string, seq long, ts timestamp, freq double, intensity double, batch long"
    groups = {}
    for lo, hi in zip([0, *cuts], [*cuts, len(rows)]):
        seen, new = (spark.createDataFrame([("a", q, T0 + dt.timedelta(seconds=q), f, x, lo) for q, f, x in part], columns)
                     for part in (rows[:lo], rows[lo:hi]))
        known = spark.createDataFrame([("a", g, r.n, r.start_seq, r.end_seq, r.batches) for g, r in groups.items()],
                                      "stream_id string, group_seq long, n long, start_seq long, end_seq long, batches array<long>")
        touched = stretches.touched_stretches(new, known, n_bins)
        parts = stretches.stretch_parts(new.unionByName(stretches.earlier_readings(touched, seen)), touched)
        found = stretches.stretch_groups(parts, touched, n_bins)
        groups |= {r.group_seq: r for r in found.collect()}
    got = {(f"a_freqs_{r.start_seq}", tuple(r.intensities)) for r in groups.values() if r.intensities}
    expected, _ = frames_by_rule([("a", q, f, x) for q, f, x in sorted(rows)], n_bins)
    assert got == expected
    assert sum(r.n for r in groups.values()) == len(rows)
