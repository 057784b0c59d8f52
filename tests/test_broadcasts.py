"""Ad breaks and drift of captured broadcasts."""

from __future__ import annotations

import datetime as dt

from conftest import assert_matches_sql
from hushline.plans import broadcasts

START = dt.datetime(2026, 11, 4)


def test_breaks_join_adjacent_muted_windows(spark):
    votes = [("a", 0, 4, 4), ("a", 1, 10, 7), ("a", 2, 10, 6), ("a", 3, 1, 1), ("a", 5, 2, 2), ("b", 4, 3, 0), ("c", 4, 1, 1)]
    at = lambda k: START + dt.timedelta(seconds=4 * k)
    rows = spark.createDataFrame([(s, at(k), at(k + 1), n, float(ad)) for s, k, n, ad in votes],
                                 "stream_id string, window_start timestamp, window_end timestamp, n_frames long, n_ad double")
    found = sorted(tuple(r) for r in broadcasts.breaks(rows, 0.7).collect())
    assert found == [("a", at(0), at(2), 2, 14, 11 / 14), ("a", at(3), at(4), 1, 1, 1.0),
                     ("a", at(5), at(6), 1, 2, 1.0), ("c", at(4), at(5), 1, 1, 1.0)]


def test_feed_drift_matches_sql(spark, sf001, duck001):
    assert_matches_sql(broadcasts.feed_drift(spark, sf001), duck001, broadcasts.FEED_DRIFT_SQL, 1)
