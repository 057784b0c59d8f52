"""Framing of live readings: each batch cuts again only the stretch that it touches.

Readings may arrive in any order and however late. All of them are kept in a table, and so is
every marker group found so far (see ``hushline.operators.framing``), keyed by the marker that
opens it. A batch of readings can only change the groups between the markers around it, so per
stream:

1. the *stretch* runs from the last known marker at or before the batch's first reading to the
   first known marker after its last one;
2. the stretch's earlier readings are read again, joined by the new ones, and cut by the same
   operators that frame a whole table;
3. the groups found replace those of the same key. A group can shrink to nothing when a marker
   turns up before a stream's first one; it is then written with ``n = 0``.

A batch doesn't look at all groups. The *recent* ones of each stream, from some time before the latest
line to its end, are written anew by every batch, and each group names the batches that hold its
readings. Only streams with a reading from before their recent groups are looked up in the full table.

In-order batches read again only the open group. Once that group is too long to become a frame,
only its size and seq range are carried on, so a stream without markers costs no more per batch as
it grows.

Stretches are one row per stream and are broadcast: readings dealt out by stream would bring a busy
stream into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hushline.operators import framing

GROUP_KEYS = ("stream_id", "group_seq")


def streams_behind(new: DataFrame, recent: DataFrame) -> DataFrame:
    """Streams of ``new`` with a reading from before their ``recent`` groups."""
    edge = recent.groupBy("stream_id").agg(F.min("group_seq").alias("_edge"))
    first = new.groupBy("stream_id").agg(F.min("seq").alias("_lo"))
    return first.join(edge, "stream_id").where("_lo < _edge").select("stream_id")


def recent_groups(groups: DataFrame, since: Column) -> DataFrame:
    """The groups of each stream from its first one that is open or closed at ``since`` or later.

    A null ``since`` keeps all. The last group of a stream is open, so every stream keeps one.
    """
    current = ~F.col("closed") | F.coalesce(F.col("closing_ts") >= since, F.lit(True))
    edge = groups.where(current).groupBy("stream_id").agg(F.min("group_seq").alias("_edge"))
    return groups.join(edge, "stream_id").where(F.col("group_seq") >= F.col("_edge")).drop("_edge")


def batches_to_read(stretches: DataFrame, groups: DataFrame) -> list[int]:
    """Numbers of the batches that hold earlier readings of the stretches."""
    near = groups.join(stretches, "stream_id").where(
        (F.col("group_seq") >= F.col("opener")) & (F.col("to_seq").isNull() | (F.col("group_seq") <= F.col("to_seq")))
        & ~((F.col("group_seq") == F.col("opener")) & (F.col("kept_n") > 0)))
    return [r.batch for r in near.select(F.explode("batches").alias("batch")).distinct().collect()]


def touched_stretches(new: DataFrame, groups: DataFrame, n_bins: int) -> DataFrame:
    """One row per stream of ``new``: the stretch to cut again.

    ``groups`` holds the groups known so far. Columns: ``stream_id, opener`` (key of the stretch's
    first group), ``from_seq`` (first reading to read again), ``to_seq`` (the closing marker, null
    at the end of the stream) and ``kept_n, kept_start, kept_end,
    kept_batches``: what is carried on of the first group instead of its readings.
    """
    span = new.groupBy("stream_id").agg(F.min("seq").alias("_lo"), F.max("seq").alias("_hi"))
    around = span.join(groups, "stream_id", "left").groupBy("stream_id", "_lo").agg(
        F.max_by(F.struct("group_seq", "n", "start_seq", "end_seq", "batches"),
                 F.when(F.col("group_seq") <= F.col("_lo"), F.col("group_seq"))).alias("_g"),
        F.min(F.when(F.col("group_seq") > F.col("_hi"), F.col("group_seq"))).alias("to_seq"))
    opener = F.coalesce("_g.group_seq", F.lit(framing.BEFORE_FIRST_MARKER))
    carried = F.coalesce((F.col("_g.n") > n_bins) & (F.col("_g.end_seq") < F.col("_lo")), F.lit(False))
    return around.select(
        "stream_id", opener.alias("opener"), "to_seq",
        F.when(carried, F.col("_g.end_seq") + 1).otherwise(opener).alias("from_seq"),
        F.when(carried, F.col("_g.n")).otherwise(F.lit(0)).cast("long").alias("kept_n"),
        F.when(carried, F.col("_g.start_seq")).alias("kept_start"),
        F.when(carried, F.col("_g.end_seq")).alias("kept_end"),
        F.when(carried, F.col("_g.batches")).alias("kept_batches"))


def earlier_readings(stretches: DataFrame, readings: DataFrame) -> DataFrame:
    """The readings of the stretches among ``readings``."""
    return readings.join(F.broadcast(stretches.select("stream_id", "from_seq", "to_seq")), "stream_id").where(
        (F.col("seq") >= F.col("from_seq")) & (F.col("to_seq").isNull() | (F.col("seq") <= F.col("to_seq")))
    ).select(readings.columns)


def stretch_parts(readings: DataFrame, stretches: DataFrame) -> DataFrame:
    """Partial groups (``framing.partial_groups``) of all readings of the stretches, copies allowed.

    ``batches`` names the batches that the readings came with.
    """
    first = F.lit(framing.BEFORE_FIRST_MARKER)
    found = framing.partial_groups(framing.marker_groups(readings), F.collect_set("batch").alias("batches")).join(
        F.broadcast(stretches.select("stream_id", "opener")), "stream_id")
    # Readings before the first marker of the cut belong to the group that opens the stretch.
    return found.withColumn(
        "closes_seq", F.when(F.col("group_seq") == F.col("opener"), F.lit(None))
        .when(F.col("closes_seq") == first, F.col("opener")).otherwise(F.col("closes_seq"))
    ).withColumn("group_seq", F.when(F.col("group_seq") == first, F.col("opener")).otherwise(F.col("group_seq"))).drop("opener")


def stretch_groups(parts: DataFrame, stretches: DataFrame, n_bins: int) -> DataFrame:
    """Every group of the stretches, with ``intensities`` where the group is a frame.

    Columns: ``stream_id, group_seq, n, start_seq, end_seq, batches, closed, closing_ts, intensities``.
    """
    kept = stretches.select("stream_id", F.col("opener").alias("group_seq"), F.col("kept_n").alias("n"),
                            F.col("kept_start").alias("start_seq"), F.col("kept_end").alias("end_seq"), F.col("kept_batches").alias("batches"))
    groups = framing.group_table(parts.unionByName(kept, allowMissingColumns=True),
                                 F.array_distinct(F.flatten(F.collect_list("batches"))).alias("batches"))
    frames = framing.merged_frames(parts, groups, n_bins).select(*GROUP_KEYS, "intensities")
    # The closing marker was read only for its time: its own group is not part of the stretch.
    beyond = stretches.select("stream_id", F.col("to_seq").alias("group_seq"))
    return groups.join(beyond, list(GROUP_KEYS), "left_anti").join(frames, list(GROUP_KEYS), "left").select(
        *GROUP_KEYS, "n", "start_seq", "end_seq", "batches", "closed", "closing_ts", "intensities")
