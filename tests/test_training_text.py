"""Labelled training text: line table, keyed readings, examples, split and count framing."""

from __future__ import annotations

import os

import pytest

from conftest import assert_matches_sql, duck_for
from hushline.plans import training_text as tt
from hushline.sources.text import read_text_lines
from tables import new_tables_dir, write_table

CASES = [
    ("scan_lines", tt.SCAN_LINES_SQL, 2),
    ("ingest_keyed", tt.INGEST_KEYED_SQL, 2),
    ("assemble_vectors", tt.ASSEMBLE_VECTORS_SQL, 1),
    ("training_set", tt.TRAINING_SET_SQL, 1),
    ("class_counts", tt.CLASS_COUNTS_SQL, 1),
    ("split_dataset", tt.SPLIT_DATASET_SQL, 1),
    ("class_mean_spectra", tt.CLASS_MEAN_SPECTRA_SQL, 2),
    ("frame_by_count", tt.FRAME_BY_COUNT_SQL, 2),
    ("compact_training_text", tt.COMPACT_TRAINING_TEXT_SQL, 3),
]


@pytest.mark.parametrize("name,sql,key_len", CASES, ids=[c[0] for c in CASES])
def test_jobs_match_sql(spark, sf001, duck001, name, sql, key_len):
    assert_matches_sql(getattr(tt, name)(spark, sf001), duck001, sql, key_len)


@pytest.fixture(scope="module")
def odd_text():
    """Invented training text with odd lines: a warning line that shifts chunks, upper-case
    tags, a tag followed by a carriage return, a backup copy, a file outside the class folders,
    and a tiny class of four-line samples."""
    rows = []
    lines = ["sox WARN: something", *[f"{b * 1.5:.6f}  {b + 0.25:.6f}  clipA_freqsaa" for b in range(4)],
             "1.000000  2.000000  clipA_FREQSab", "1.000000  2.000000  clipA_freqsab\r",
             "3.000000  1.000000  clipA_freqsab", "0.000000  9.000000  clipA_freqsab"]
    for folder in ["ad/freqs", "ad/freqs/bkp"]:
        rows += [(f"/corpus/supervised_samples/{folder}/clipA_freqs-labeled.txt", i + 1, line)
                 for i, line in enumerate(lines)]
    rows += [(f"/corpus/supervised_samples/game/freqs/clipG_freqs-labeled.txt", i + 1,
              f"{b:.6f}  {5 - b:.6f}  clipG_freqsaa") for i, b in enumerate([3, 1, 0, 2])]
    rows += [("/corpus/other/x_freqs-labeled.txt", 1, "1.000000  1.000000  x_freqsaa")]
    d = new_tables_dir()
    write_table(d, "tagged_lines", rows)
    return d


@pytest.mark.parametrize("name,sql,key_len", CASES, ids=[c[0] for c in CASES])
def test_jobs_match_sql_on_odd_text(spark, odd_text, name, sql, key_len):
    df = getattr(tt, name)(spark, odd_text, 4) if name in ("training_set", "class_counts", "split_dataset") \
        else getattr(tt, name)(spark, odd_text)
    sql = sql.replace("count(*) = 2048", "count(*) = 4").replace("// 2048", "// 4")
    if name == "frame_by_count":
        df = tt.frame_by_count(spark, odd_text, 4)
    assert_matches_sql(df, duck_for(odd_text), sql, key_len)


def test_examples_of_odd_text(spark, odd_text):
    rows = {r.sample_id: r for r in tt.training_set(spark, odd_text, 4).collect()}
    # clipA_freqsaa counts once despite its backup copy; clipA_freqsab has only two keyed
    # readings (upper-case and carriage-return tags do not count) and is dropped.
    assert set(rows) == {"clipA_freqsaa", "clipG_freqsaa"}
    assert rows["clipA_freqsaa"].label == 1.0 and rows["clipG_freqsaa"].label == 0.0
    assert rows["clipG_freqsaa"].intensities == [5.0, 4.0, 3.0, 2.0]


def test_chunk_names(spark, odd_text):
    main = "/corpus/supervised_samples/ad/freqs/clipA_freqs-labeled.txt"
    rows = {(r.path, r.line_no): r.chunk_name for r in tt.frame_by_count(spark, odd_text, 4).collect()}
    assert rows[(main, 1)] == "clipA_freqsaa" and rows[(main, 5)] == "clipA_freqsab"
    assert rows[(main, 9)] == "clipA_freqsac"


def test_compacted_text_is_written_in_order(spark, odd_text, tmp_path):
    compacted = tt.compact_training_text(spark, odd_text)
    tt.write_compact_training_text(compacted, str(tmp_path / "text"))
    ad_dir = tmp_path / "text" / "category=ad"
    parts = sorted(p for p in os.listdir(ad_dir) if p.startswith("part-"))
    text = [line.rstrip("\n") for p in parts for line in open(ad_dir / p, encoding="utf-8")]
    expected = [r.line for r in compacted.where("category = 'ad'").orderBy("position").collect()]
    assert [t.rstrip("\r") for t in text] == [e.rstrip("\r") for e in expected]


def test_text_files_keep_line_order(spark, tmp_path):
    folder = tmp_path / "supervised_samples" / "ad" / "freqs"
    folder.mkdir(parents=True)
    content = [f"{i}.000000  1.000000  t_freqs{i // 3}" for i in range(5000)]
    (folder / "t_freqs-labeled.txt").write_text("\n".join(content) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        lines = read_text_lines(spark, str(tmp_path)).orderBy("line_no").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [r.line for r in lines] == content and [r.line_no for r in lines] == list(range(1, 5001))


def test_line_table_is_stored_by_class(spark, odd_text, tmp_path):
    tt.store_line_table(spark, odd_text, str(tmp_path / "lines"))
    stored = spark.read.parquet(str(tmp_path / "lines"))
    assert stored.where("category = 'ad'").count() == 18
    assert sorted(p for p in os.listdir(tmp_path / "lines") if p.startswith("category=")) == [
        "category=__HIVE_DEFAULT_PARTITION__", "category=ad", "category=game"]


def test_clip_in_both_class_folders_counts_once(spark):
    d = new_tables_dir()
    lines = [f"{k * 11.71875:.6f}  1.500000  c_freqsaa" for k in range(4)]
    write_table(d, "tagged_lines", [(f"/corpus/supervised_samples/{c}/freqs/c_freqs-labeled.txt", i + 1, line)
                                    for c in ("ad", "game") for i, line in enumerate(lines)])
    rows = tt.training_set(spark, d, n_bins=4).collect()
    assert [(r.sample_id, r.label, r.intensities) for r in rows] == [("c_freqsaa", 1.0, [1.5] * 4)]
