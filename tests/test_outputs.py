"""Stored results: a rerun replaces them in one step, also after a run that died."""

from __future__ import annotations

import pytest

from conftest import rows_match
from hushline.outputs import Output
from hushline.plans import corpus, models, stored, training_text
from tables import new_tables_dir, write_table


def test_reruns_replace_the_current_version(spark, tmp_path):
    output = Output(spark, str(tmp_path / "numbers"))
    assert output.current() is None
    for n in (3, 5):
        output.publish(lambda to: spark.range(n).write.parquet(to))
        assert spark.read.parquet(output.current()).count() == n

    def dies(to):
        spark.range(9).write.parquet(to)
        raise RuntimeError("lost")

    with pytest.raises(RuntimeError):
        output.publish(dies)
    assert spark.read.parquet(output.current()).count() == 5


@pytest.mark.parametrize("name, plain, key", [("scan_lines", training_text, 2), ("compact_training_text", training_text, 3), ("corpus_spectra", corpus, 4)])
def test_stored_jobs_run_twice(spark, sf0001, name, plain, key):
    expected = getattr(plain, name)(spark, sf0001).collect()
    for _ in range(2):
        rows = getattr(stored, name)(spark, sf0001)
        assert rows.columns == getattr(plain, name)(spark, sf0001).columns
        ok, why = rows_match(rows.collect(), expected, key)
        assert ok, why
    if name == "compact_training_text":
        text = spark.read.text(stored.output(spark, sf0001, "training_text").current() + "/text")
        assert text.count() == len(expected) and {r.category for r in text.select("category").distinct().collect()} <= {"ad", "game"}


def test_changed_training_text_begins_a_new_log(spark):
    d = new_tables_dir()
    line = ("/corpus/supervised_samples/ad/freqs/a_freqs-labeled.txt", 1, "0.000000  1.000000  a_freqsaa")
    write_table(d, "tagged_lines", [line])
    before = models.source_workspace(spark, d)
    assert models.source_workspace(spark, d) == before
    write_table(d, "tagged_lines", [line, (line[0], 2, "1.000000  1.000000  a_freqsaa")])
    assert models.source_workspace(spark, d) != before
