"""Cutting reading streams into frames.

A spectrum tool prints one frame of ``n_bins`` readings per time step, each frame starting at
0 Hz. Per stream, in ``seq`` order, every 0 Hz reading (a *marker*) closes the group before it
and opens a new group starting with itself; readings before a stream's first marker form a
group that the first marker closes. A closed group of exactly ``n_bins`` readings is a frame;
other closed groups are rejected for their size, and the group after a stream's last marker is
an open tail.

Distributed plan. The obvious plan, a running window over ``Window.partitionBy(stream_id)``,
sorts a whole stream in one task, and one busy stream may hold a large share of all rows. Here
``seq`` is cut into fixed-width buckets instead, and readings move through the network once:

1. readings are hash-partitioned by ``(stream_id, bucket)``. In that one shuffle, redelivered
   copies are dropped and a running max finds the last marker before every reading;
2. a one-row-per-bucket summary carries the last marker of earlier buckets forward (a running
   max over a table ``bucket_width`` times smaller than the input, joined back by bucket);
3. still inside the bucket partitions, readings are aggregated into *partial groups*: the part
   of one group that falls in one bucket (bounded by the bucket width), with its size, seq
   range, sorted readings and moments;
4. only partial groups are matched by group. Group sizes are summed first, from columns without
   readings. A frame that lies in one bucket is whole there; one that spans buckets is merged from
   its parts. Readings of other groups, such as a stream that runs long without markers, never
   leave their bucket.

Frame statistics (mean, population variance, range) are merged from the parts' moments in the
same aggregation, so later per-element work such as z-scores reads them as plain columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

N_BINS = 2048
# Width of a seq bucket: bounds the rows sorted together in one window partition and the
# readings held by one partial group.
BUCKET_WIDTH = 1 << 18
# Group key of the readings before a stream's first marker. No marker can carry it: a marker
# at this seq would have no readings before it.
BEFORE_FIRST_MARKER = -(1 << 63)


def frame_start(freq) -> F.Column:
    """True for a reading that starts a frame: frequency exactly 0 Hz."""
    freq = F.col(freq) if isinstance(freq, str) else freq
    return freq == 0.0


def marker_groups(readings: DataFrame, bucket_width: int = BUCKET_WIDTH) -> DataFrame:
    """Tag readings with their marker group, partitioned by ``(stream_id, _bucket)``.

    Input: ``stream_id, seq, ts, freq, intensity``; rows repeating ``(stream_id, seq)`` are
    copies and count once. Output adds ``_bucket``, ``is_marker``, ``group_seq`` (seq of the
    opening marker, or ``BEFORE_FIRST_MARKER``) and, on markers, ``closes_seq``: the group the
    marker closes.
    """
    marker_seq = F.when(F.col("is_marker"), F.col("seq"))
    bucketed = readings.withColumn("_bucket", F.expr(f"seq div {int(bucket_width)}")).withColumn(
        "is_marker", frame_start("freq"))
    # Copies are neighbours in the order that the running max needs, so no table of all keys is held.
    copies = Window.partitionBy("stream_id", "_bucket", "seq").orderBy(F.desc("is_marker"), "ts", "freq", "intensity")
    base = (
        bucketed.repartition("stream_id", "_bucket")
        .withColumn("_copy", F.row_number().over(copies)).where("_copy = 1").drop("_copy")
    )
    earlier_in_bucket = Window.partitionBy("stream_id", "_bucket").orderBy("seq").rowsBetween(
        Window.unboundedPreceding, -1)
    local = base.withColumn("_prev_local", F.max(marker_seq).over(earlier_in_bucket))

    earlier_buckets = Window.partitionBy("stream_id").orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    # Of differing copies a marker is kept, so the last marker is the same with and without them.
    carried = (
        bucketed.groupBy("stream_id", "_bucket").agg(F.max(marker_seq).alias("_last"))
        .select("stream_id", "_bucket", F.max("_last").over(earlier_buckets).alias("_carried"))
    )
    previous = F.coalesce("_prev_local", "_carried", F.lit(BEFORE_FIRST_MARKER))
    return (
        local.join(carried, ["stream_id", "_bucket"], "left")
        .withColumn("group_seq", F.when(F.col("is_marker"), F.col("seq")).otherwise(previous))
        .withColumn("closes_seq", F.when(F.col("is_marker"), previous))
        .drop("_prev_local", "_carried")
    )


def partial_groups(grouped: DataFrame, *more: Column) -> DataFrame:
    """The part of every group inside each bucket, aggregated where the rows already are.

    ``more`` are further aggregates to compute on the way.

    Columns: ``stream_id, group_seq, n, start_seq, end_seq, closes_seq, marker_ts,
    readings`` (struct(freq, intensity) sorted), ``mean, m2, lo, hi`` (moments of intensity).
    A group has one marker (its opener), so ``closes_seq``/``marker_ts`` describe it when the
    part holds the opener.
    """
    return grouped.groupBy("stream_id", "_bucket", "group_seq").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("seq").alias("start_seq"),
        F.max("seq").alias("end_seq"),
        F.max("closes_seq").alias("closes_seq"),
        F.max(F.when(F.col("is_marker"), F.col("ts"))).alias("marker_ts"),
        F.sort_array(F.collect_list(F.struct("freq", "intensity"))).alias("readings"),
        F.avg("intensity").alias("mean"),
        (F.var_pop("intensity") * F.count(F.lit(1))).alias("m2"),
        F.min("intensity").alias("lo"),
        F.max("intensity").alias("hi"),
        *more,
    ).drop("_bucket")


def group_table(parts: DataFrame, *more: Column) -> DataFrame:
    """One row per non-empty group: size, seq range, and the closing marker's ts if closed.

    ``more`` are further aggregates over a group's parts.

    Columns: ``stream_id, group_seq, n, start_seq, end_seq, closed, closing_ts``.
    """
    sizes = parts.groupBy("stream_id", "group_seq").agg(
        F.sum("n").alias("n"), F.min("start_seq").alias("start_seq"), F.max("end_seq").alias("end_seq"), *more)
    closers = parts.where(F.col("marker_ts").isNotNull()).select(
        "stream_id", F.col("closes_seq").alias("group_seq"), F.col("marker_ts").alias("closing_ts"),
        F.lit(True).alias("closed"))
    return (
        sizes.join(closers, ["stream_id", "group_seq"], "left")
        .withColumn("closed", F.coalesce("closed", F.lit(False)))
    )


def merged_frames(parts: DataFrame, groups: DataFrame, n_bins: int = N_BINS) -> DataFrame:
    """The readings of closed groups of exactly ``n_bins``, by ``stream_id, group_seq``.

    Further columns: those of ``groups``, ``intensities`` ordered by ascending frequency, equal frequencies by
    ascending intensity, and their population moments ``mean, variance, value_range``.
    """
    key = ["stream_id", "group_seq"]
    complete = groups.where(F.col("closed") & (F.col("n") == n_bins)).drop("n", "closed")

    def values(readings: str, moments: Column, lo: Column, hi: Column) -> list[Column]:
        return [F.transform(readings, lambda r: r["intensity"]).alias("intensities"),
                moments.alias("_m"), lo.alias("_lo"), (hi - lo).alias("value_range")]

    # Most frames lie in one bucket and are whole there, so only their intensities move.
    whole = parts.where(F.col("n") == n_bins).select(
        *key, *values("readings", F.struct("n", "mean", "m2"), F.col("lo"), F.col("hi")))
    # Parts of other groups are dropped before their readings move.
    split = parts.where(F.col("n") < n_bins).join(complete.select(key), key, "left_semi").groupBy(key).agg(
        F.sort_array(F.flatten(F.collect_list("readings"))).alias("_readings"),
        F.collect_list(F.struct("n", "mean", "m2")).alias("_moments"),
        F.min("lo").alias("lo"), F.max("hi").alias("hi"))
    moments = F.aggregate(
        "_moments",
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(0.0).alias("mean"), F.lit(0.0).alias("m2")),
        _merge_moments)
    frames = whole.unionByName(split.select(*key, *values("_readings", moments, F.col("lo"), F.col("hi"))))
    # A constant frame (range 0) has exactly its value as mean and 0 variance, whatever
    # rounding the part means carry.
    constant = F.col("value_range") == 0.0
    return (frames.withColumn("mean", F.when(constant, F.col("_lo")).otherwise(F.col("_m.mean")))
            .withColumn("variance", F.when(constant, F.lit(0.0)).otherwise(F.col("_m.m2") / F.col("_m.n")))
            .drop("_m", "_lo").join(complete, key))


def frames_from_groups(parts: DataFrame, groups: DataFrame, n_bins: int = N_BINS) -> DataFrame:
    """Frames: closed groups of exactly ``n_bins`` readings, as intensity vectors (see ``merged_frames``).

    Columns: ``frame_id, stream_id, start_seq, end_seq, ts, intensities, mean, variance,
    value_range`` (population moments of the intensities).
    """
    return merged_frames(parts, groups, n_bins).select(
        F.concat(F.col("stream_id"), F.lit("_freqs_"), F.col("start_seq").cast("string")).alias("frame_id"),
        "stream_id", "start_seq", "end_seq", F.col("closing_ts").alias("ts"),
        "intensities", "mean", "variance", "value_range")


def _merge_moments(acc, part):
    """Pairwise merge of (count, mean, sum of squared deviations): exact for constant parts."""
    n = acc["n"] + part["n"]
    delta = part["mean"] - acc["mean"]
    return F.struct(
        n.alias("n"),
        (acc["mean"] + delta * (part["n"] / n)).alias("mean"),
        (acc["m2"] + part["m2"] + delta * delta * acc["n"] * (part["n"] / n)).alias("m2"),
    )


def rejects_from_groups(groups: DataFrame, n_bins: int = N_BINS) -> DataFrame:
    """Groups that are not frames: closed groups of another size (reason ``size``) and each
    stream's group after its last marker (reason ``open_tail``)."""
    return groups.where(~F.col("closed") | (F.col("n") != n_bins)).select(
        "stream_id", "start_seq", "end_seq", "n",
        F.when(F.col("closed"), F.lit("size")).otherwise(F.lit("open_tail")).alias("reason"),
        F.when(F.col("closed"), F.col("closing_ts")).alias("closing_ts"),
    )


def frame_parts(readings: DataFrame, bucket_width: int = BUCKET_WIDTH) -> tuple[DataFrame, DataFrame]:
    """``(partial groups, group table)`` of readings (copies allowed)."""
    parts = partial_groups(marker_groups(readings, bucket_width))
    return parts, group_table(parts)


def frames_by_marker(readings: DataFrame, n_bins: int = N_BINS,
                     bucket_width: int = BUCKET_WIDTH) -> tuple[DataFrame, DataFrame]:
    """``(frames, rejects)`` of readings; frames carry only the frame columns."""
    parts, groups = frame_parts(readings, bucket_width)
    frames = frames_from_groups(parts, groups, n_bins).select(
        "frame_id", "stream_id", "start_seq", "end_seq", "ts", "intensities")
    return frames, rejects_from_groups(groups, n_bins)


def chunk_suffix(chunk) -> F.Column:
    """Two-letter name of a 0-based chunk number: aa, ab, ..., az, ba, ... (as ``split``)."""
    chunk = F.col(chunk) if isinstance(chunk, str) else chunk
    return F.concat(
        F.char((F.floor(chunk / 26) + 97).cast("long")),
        F.char((chunk % 26 + 97).cast("long")),
    )
