"""The command line runs a job over a tables folder and writes Parquet."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from hushline.__main__ import jobs, main


def test_every_job_is_listed_and_callable():
    listed = jobs()
    assert len(listed) == 75 and all(callable(f) for f in listed.values())


def test_runs_a_job(spark, sf001, tmp_path):
    assert main(["line_grammar_counts", sf001, str(tmp_path / "out")]) == 0
    assert spark.read.parquet(str(tmp_path / "out")).count() == 2
    with pytest.raises(AnalysisException):
        main(["line_grammar_counts", sf001, str(tmp_path / "out")])
