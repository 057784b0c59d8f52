"""Table sources and workspaces."""

from __future__ import annotations

from hushline.sources.tables import read_table
from hushline.workspace import Workspace


def test_workspace_of_a_source_is_stable():
    ws = Workspace("/shared/hushline")
    assert ws.for_source("s3://bucket/tables").root == ws.for_source("s3://bucket/tables/").root
    assert ws.for_source("s3://bucket/tables").root != ws.for_source("s3://bucket/other").root
    assert ws.for_source("/data/tables").root == ws.for_source("/data/tables/").root


def test_tables_are_read_without_a_shuffle(spark):
    import datetime as dt

    from tables import new_tables_dir, write_table
    t = dt.datetime(2026, 11, 4, tzinfo=dt.timezone.utc)
    rows = [("s", q, t, f"{q}.000000  1.000000") for q in range(400)]
    for parts in (1, 2 * spark.sparkContext.defaultParallelism):
        d = new_tables_dir()
        write_table(d, "spectrum_lines", rows, parts=parts)
        df = read_table(spark, d, "spectrum_lines")
        assert "Exchange" not in df._jdf.queryExecution().executedPlan().toString()
        assert df.count() == 400
