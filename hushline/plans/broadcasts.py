"""Review of past broadcasts: when they would have been muted, and how familiar they sound."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hushline.functions import decisions
from hushline.plans import capture, live, models, training_text

N_BINS = training_text.N_BINS


def ad_breaks(spark: SparkSession, tables_dir: str, n_bins: int = N_BINS,
              threshold: float = decisions.MUTE_THRESHOLD, model_path: str | None = None) -> DataFrame:
    """Runs of adjacent muted windows of each stream, by the votes of its frames."""
    frames = models.batch_score_frames(spark, tables_dir, n_bins, model_path)
    votes = frames.groupBy("stream_id", live.window_of()).agg(
        F.count(F.lit(1)).alias("n_frames"), F.sum("prediction").alias("n_ad"))
    return breaks(votes.select("stream_id", F.col("window.start").alias("window_start"),
                               F.col("window.end").alias("window_end"), "n_frames", "n_ad"), threshold)


def breaks(votes: DataFrame, threshold: float = decisions.MUTE_THRESHOLD) -> DataFrame:
    """Breaks from votes (``stream_id, window_start, window_end, n_frames, n_ad``).

    Windows are one row each, whatever they hold, so numbering a stream's muted ones is light.
    """
    ratio = decisions.safe_ratio(F.col("n_ad"), F.col("n_frames"))
    muted = votes.where(decisions.threshold_action(ratio, threshold) == "mute")
    before = F.lag("window_end").over(Window.partitionBy("stream_id").orderBy("window_start"))
    begins = muted.withColumn("begins", F.when(before.eqNullSafe(F.col("window_start")), 0).otherwise(1))
    number = F.sum("begins").over(Window.partitionBy("stream_id").orderBy("window_start"))
    return begins.withColumn("break", number).groupBy("stream_id", "break").agg(
        F.min("window_start").alias("break_start"), F.max("window_end").alias("break_end"),
        F.count(F.lit(1)).alias("n_windows"), F.sum("n_frames").alias("n_frames"),
        (F.sum("n_ad") / F.sum("n_frames")).alias("ad_ratio")).drop("break")


def feed_drift(spark: SparkSession, tables_dir: str, n_bins: int = N_BINS) -> DataFrame:
    """How far each stream's mean spectrum lies from the training examples.

    Bins are compared in deviations of the training examples; those that never vary there are
    left out. The training side is one row per bin, so it is broadcast.
    """
    bins = training_text.training_set(spark, tables_dir, n_bins).select(
        F.posexplode("intensities").alias("bin", "x")).groupBy("bin").agg(
        F.avg("x").alias("m"), F.stddev_samp("x").alias("s"), F.min("x").alias("lo"), F.max("x").alias("hi"))
    means = capture.frame_by_marker(spark, tables_dir, n_bins).select(
        "stream_id", F.posexplode("intensities").alias("bin", "x")).groupBy("stream_id", "bin").agg(
        F.avg("x").alias("x"), F.count(F.lit(1)).alias("n_frames"))
    shift = (F.col("x") - F.col("m")) / F.col("s")
    return means.join(F.broadcast(bins.where("lo < hi").select("bin", "m", "s")), "bin", "left").groupBy("stream_id").agg(
        F.max("n_frames").alias("n_frames"), F.sqrt(F.avg(shift * shift)).alias("drift"))


FEED_DRIFT_SQL = f"""
WITH frames AS ({capture.FRAME_BY_MARKER_SQL}), examples AS ({training_text.TRAINING_SET_SQL}),
e AS (SELECT unnest(range(2048)) AS bin, unnest(intensities) AS x FROM examples),
b AS (SELECT bin, avg(x) AS m, stddev_samp(x) AS s FROM e GROUP BY bin HAVING min(x) < max(x)),
f AS (SELECT stream_id, unnest(range(2048)) AS bin, unnest(intensities) AS x FROM frames),
means AS (SELECT stream_id, bin, avg(x) AS x, count(*) AS n FROM f GROUP BY ALL)
SELECT stream_id, max(n) AS n_frames, sqrt(avg(((x - m) / s) ** 2)) AS drift
FROM means LEFT JOIN b USING (bin) GROUP BY stream_id
"""


# Jobs of this module that take (spark, tables_dir) and return a DataFrame.
JOBS = (
    "ad_breaks",
    "feed_drift",
)
