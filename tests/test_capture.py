"""Capture-line parsing, spectra and marker framing."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from conftest import assert_matches_sql
from hushline.functions import grammar
from hushline.operators import framing, readings, spectrum
from hushline.plans import capture
from hushline.sources.tables import SPECTRUM_LINES_SCHEMA

SQL_CASES = [
    ("ingest_strict", capture.INGEST_STRICT_SQL, 2),
    ("ingest_lenient", capture.INGEST_LENIENT_SQL, 2),
    ("ingest_split", capture.INGEST_SPLIT_SQL, 2),
    ("line_grammar_counts", capture.LINE_GRAMMAR_COUNTS_SQL, 1),
    ("frequency_totals", capture.FREQUENCY_TOTALS_SQL, 2),
    ("mean_spectrum", capture.MEAN_SPECTRUM_SQL, 2),
    ("frame_by_marker", capture.FRAME_BY_MARKER_SQL, 1),
    ("frame_rejects", capture.FRAME_REJECTS_SQL, 2),
    ("stream_ingest_report", capture.STREAM_INGEST_REPORT_SQL, 1),
    ("frame_intensity_stats", capture.FRAME_INTENSITY_STATS_SQL, 1),
    ("frame_exceedances", capture.FRAME_EXCEEDANCES_SQL, 1),
    ("feature_table", capture.FEATURE_TABLE_SQL, 2),
    ("frame_zscores", capture.FRAME_ZSCORES_SQL, 1),
    ("split_rejects", capture.SPLIT_REJECTS_SQL, 2),
]


@pytest.mark.parametrize("name,sql,key_len", SQL_CASES, ids=[c[0] for c in SQL_CASES])
def test_capture_jobs_match_sql(spark, sf001, duck001, name, sql, key_len):
    df = getattr(capture, name)(spark, sf001)
    assert_matches_sql(df, duck001, sql, key_len, rel=1e-9)


# The grammar truth table: (line, strict, lenient, split), None for no row. The lines are made
# up for the test, several deliberately damaged.
GRAMMAR_ROWS = [
    ("0.000000  3.250000", (0.0, 3.25), (0.0, 3.25), ("ok", 0.0, 3.25)),
    ("buffer underrun, 12 blocks", None, None, None),
    ("buffer underrun, 12 blocks    0.000000  3.250000", None, (0.0, 3.25), None),
    ("11.718750  0.500000  clip_freqsaa", None, (11.71875, 0.5), None),
    ("0.000 0.123", None, None, None),
    ("-1.5  2.0", None, (1.5, 2.0), ("ok", -1.5, 2.0)),
    ("1.0  -2.0", None, None, ("ok", 1.0, -2.0)),
    ("1.0  2.5e-3", None, (1.0, 2.5), ("ok", 1.0, 0.0025)),
    ("1  2", None, None, ("ok", 1.0, 2.0)),
    ("1.0  2.0  ", None, (1.0, 2.0), ("ok", 1.0, 2.0)),
    ("peak  level", None, None, ("reject", None, None)),
    ("1.0  2.0\r", None, (1.0, 2.0), ("ok", 1.0, 2.0)),
    ("1.0  2.0     ", None, (1.0, 2.0), None),
]


def test_grammar_truth_table(spark):
    df = spark.createDataFrame([(i, r[0]) for i, r in enumerate(GRAMMAR_ROWS)], "i int, line string")
    out = df.select(
        "i",
        grammar.strict_reading(F.col("line")).alias("s"),
        grammar.lenient_reading(F.col("line")).alias("l"),
        grammar.split_reading(F.col("line")).alias("p"),
    ).orderBy("i").collect()
    for row, (line, strict, lenient, split) in zip(out, GRAMMAR_ROWS):
        assert (tuple(row.s) if row.s else None) == strict, line
        assert (tuple(row.l) if row.l else None) == lenient, line
        assert (tuple(row.p) if row.p else None) == split, line


def test_keyed_grammar(spark):
    lines = [
        ("11.718750  0.500000  clip_freqsaa", ("clip_freqsaa", 11.71875, 0.5)),
        ("11.718750  0.500000  clip_aa", None),
        ("11.718750  0.500000  clip_FREQSaa", None),
        ("11.718750  0.500000  clip_freqs aa", None),
        ("11.718750  0.500000  clip_freqsaa\r", None),
    ]
    df = spark.createDataFrame([(i, l) for i, (l, _) in enumerate(lines)], "i int, line string")
    out = {r.i: r for r in readings.keyed_readings(df).collect()}
    for i, (_, expected) in enumerate(lines):
        got = (out[i].sample_id, out[i].freq, out[i].intensity) if i in out else None
        assert got == expected


def _lines(spark, rows):
    base = dt.datetime(2026, 11, 4, 18, 0, 0)
    data = [(s, q, base + dt.timedelta(seconds=q), l) for s, q, l in rows]
    return spark.createDataFrame(data, SPECTRUM_LINES_SCHEMA)


def _framing_fixture(spark, stream="s"):
    # seq 0: a reading before the first marker; 1-3 a frame of 3; 4 junk; 5-6 short;
    # 7-10 long; 11-13 an open tail.
    freqs = {0: 2, 1: 0, 2: 1, 3: 2, 5: 0, 6: 1, 7: 0, 8: 1, 9: 2, 10: 3, 11: 0, 12: 1, 13: 2}
    rows = [(stream, q, f"{f:.6f}  {q + 0.5:.6f}") for q, f in freqs.items()]
    rows.append((stream, 4, "junk line"))
    rows.append((stream, 2, f"{1:.6f}  {2.5:.6f}"))  # a redelivered copy
    return _lines(spark, rows)


@pytest.mark.parametrize("bucket_width", [1, 2, 3, 1 << 18])
def test_marker_framing_fixture(spark, bucket_width):
    lines = readings.distinct_lines(_framing_fixture(spark))
    frames, rejects = framing.frames_by_marker(readings.lenient_readings(lines), n_bins=3,
                                               bucket_width=bucket_width)
    got = frames.collect()
    assert [(r.frame_id, r.start_seq, r.end_seq, list(r.intensities)) for r in got] == [
        ("s_freqs_1", 1, 3, [1.5, 2.5, 3.5])]
    assert got[0].ts == dt.datetime(2026, 11, 4, 18, 0, 5)
    rej = sorted((r.start_seq, r.end_seq, r.n, r.reason, r.closing_ts is None) for r in rejects.collect())
    assert rej == [(0, 0, 1, "size", False), (5, 6, 2, "size", False), (7, 10, 4, "size", False),
                   (11, 13, 3, "open_tail", True)]


def test_frames_do_not_depend_on_partitioning(spark):
    lines = readings.distinct_lines(_framing_fixture(spark)).repartition(5)
    frames, rejects = framing.frames_by_marker(readings.lenient_readings(lines), n_bins=3, bucket_width=2)
    assert frames.count() == 1 and rejects.count() == 4


def test_stream_without_markers_is_one_open_tail(spark):
    rows = [("q", q, f"{q + 1:.6f}  1.000000") for q in range(50)]
    _, rejects = framing.frames_by_marker(readings.lenient_readings(_lines(spark, rows)), n_bins=3,
                                          bucket_width=4)
    assert [(r.n, r.reason) for r in rejects.collect()] == [(50, "open_tail")]


def test_totals_merge_over_slices(spark, sf001):
    ok = capture.ingest_split(spark, sf001).where("status = 'ok'")
    whole = spectrum.frequency_totals(ok)
    parts = spectrum.frequency_totals(ok.where("seq % 2 = 0")).unionByName(
        spectrum.frequency_totals(ok.where("seq % 2 = 1")))
    merged = spectrum.merge_totals(parts)
    diff = whole.join(merged, ["stream_id", "freq"], "full_outer").where(
        (whole.n != merged.n) | (F.abs(whole.total - merged.total) > 1e-6) | whole.n.isNull() | merged.n.isNull())
    assert diff.count() == 0


def test_array_statistics_known_values(spark):
    from hushline.functions import arrays
    df = spark.createDataFrame([([1.0, 2.0, 3.0, 4.0, 5.0],), ([5.0, 5.0, 5.0],)], "x array<double>")
    stats = arrays.with_array_stats(df, "x")
    rows = stats.select("mean", "variance", "sd", "value_range",
                        arrays.zscores(F.col("x"), F.col("mean"), F.col("sd")).alias("z"),
                        arrays.exceedance_count(F.col("x"), F.lit(3.0)).alias("over")).collect()
    first, constant = rows
    assert (first.mean, first.variance, first.value_range) == (3.0, 2.0, 4.0)
    assert abs(first.sd - 2 ** 0.5) < 1e-12
    assert first.z == [-1.414213562373095, -0.7071067811865475, 0.0, 0.7071067811865475, 1.414213562373095]
    assert first.over == 2
    assert constant.z == [None, None, None]
    ex = spark.createDataFrame([([-4.0, -5.0, -1.0, 1.0, 2.0, 3.0, 4.0, 5.0],)], "x array<double>")
    assert ex.select(arrays.exceedance_count(F.col("x"), F.lit(3.0))).first()[0] == 4


def test_frames_and_rejects_written_side_by_side(spark, sf001, tmp_path):
    capture.write_frames(spark, sf001, str(tmp_path))
    frames = spark.read.parquet(str(tmp_path / "frames"))
    rejects = spark.read.parquet(str(tmp_path / "frame_rejects"))
    assert frames.count() == capture.frame_by_marker(spark, sf001).count()
    assert rejects.count() == capture.frame_rejects(spark, sf001).count()


@pytest.mark.parametrize("bucket_width", [1, 3, 1 << 18])
def test_frame_moments_merge_exactly_across_buckets(spark, bucket_width):
    rows = [("c", q, f"{[0, 1, 2, 3][q % 4]:.6f}  0.100000") for q in range(9)]
    rows += [("v", q, f"{[0, 1, 2, 3, 4][q % 5]:.6f}  {q % 5 + 1:.6f}") for q in range(11)]
    parts, groups = framing.frame_parts(readings.lenient_readings(_lines(spark, rows)), bucket_width)
    frames = {r.frame_id: r for r in framing.frames_from_groups(parts, groups, 4).collect()}
    assert frames["c_freqs_0"].variance == 0.0 and frames["c_freqs_4"].variance == 0.0
    five = {r.frame_id: r for r in framing.frames_from_groups(parts, groups, 5).collect()}
    assert five["v_freqs_0"].mean == pytest.approx(3.0) and five["v_freqs_0"].variance == pytest.approx(2.0)
    assert five["v_freqs_0"].value_range == 4.0


def test_framing_holds_no_table_of_all_readings(spark):
    """Copies are found among neighbours; of copies that differ, the one that starts a frame is kept in any order of rows."""
    rows = [("s", q, f"{q % 2:.6f}  {q + 1:.6f}") for q in range(7)] + [("s", 4, "1.000000  9.000000")]
    found = []
    for order in (rows, rows[::-1]):
        lines = _lines(spark, order).coalesce(1)
        grouped = framing.marker_groups(readings.lenient_readings(lines), 3)
        plan = grouped._jdf.queryExecution().executedPlan().toString()
        assert not re.search(r"Aggregate\(keys=\[[^\]]*\bseq#", plan)
        found.append(sorted((r.seq, r.freq, r.group_seq) for r in grouped.collect()))
    assert found[0] == found[1] == [(q, float(q % 2), q - q % 2) for q in range(7)]


def _shuffled_bytes(plan) -> int:
    """Uncompressed bytes that the exchanges of an executed plan moved."""
    size = plan.metrics().get("dataSize") if "Exchange" in plan.nodeName() else None
    below = plan.children()
    return (size.get().value() if size is not None and size.isDefined() else 0) + sum(
        _shuffled_bytes(below.apply(i)) for i in range(below.size()))


def test_only_intensities_of_a_frame_move(spark):
    """A frame that lies in one bucket is whole there: its frequencies stay, and it isn't merged again."""
    n = 512
    rows = [("s", q, f"{q % n:.6f}  {q:.6f}") for q in range(20 * n + 1)]
    parts, groups = framing.frame_parts(readings.lenient_readings(_lines(spark, rows)))
    parts, groups = parts.localCheckpoint(), groups.localCheckpoint()
    changed = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in changed}
    try:
        for k, v in changed.items():
            spark.conf.set(k, v)
        frames = framing.frames_from_groups(parts, groups, n)
        found = {r.start_seq: r.intensities for r in frames.collect()}
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert found == {q: [float(x) for x in range(q, q + n)] for q in range(0, 20 * n, n)}
    assert 20 * n * 8 <= _shuffled_bytes(frames._jdf.queryExecution().executedPlan()) < 1.5 * 20 * n * 8
