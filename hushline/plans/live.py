"""Live jobs: capture lines read as a stream, framed, scored and voted per 4-second window.

Every job here is a checkpointed Structured Streaming query with ``foreachBatch`` sinks into
per-batch table logs (``hushline.streaming.sinks``), so a stopped query restarts where it
left off without losing or repeating rows. The job functions run the query over everything
available (``availableNow``) and return the resulting table, which is what a caller that
wants the final result over a table read as a stream needs; live deployments start the same
queries with a processing-time trigger instead (``start_live_decisions``).

No line is dropped as late: readings are framed again where late ones fall
(``hushline.streaming.stretches``), and votes and decisions follow the latest frames. Empty windows
between a stream's first and last window are filled in as ``unmute``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hushline.functions import codes, decisions, grammar
from hushline.operators import models as m
from hushline.operators import readings
from hushline.plans import capture, corpus
from hushline.plans import models as pm
from hushline.sources.tables import SPECTRUM_LINES_SCHEMA, stream_parquet, stream_table, table_path
from hushline.streaming import stretches
from hushline.streaming.sinks import BatchLog, BatchWork, exists, run_until_caught_up
from hushline.workspace import Workspace

N_BINS = 2048
WINDOW_SECONDS = 4
WINDOW = f"{WINDOW_SECONDS} seconds"
# Event time past a window's end after which its mute decision is appended.
DECISION_DELAY = "8 seconds"
# Event time past a window's end after which its totals leave the open windows.
TOTALS_DELAY = "1 minute"
# Lines tables merge their batch folders after so many batches.
MERGE_EVERY = 64
# Event time before a decision is due for which groups and decisions stay at hand. Later lines are looked up in the full tables.
AT_HAND = "10 minutes"

READING_SCHEMA = T.StructType([
    T.StructField("stream_id", T.StringType()), T.StructField("seq", T.LongType()),
    T.StructField("ts", T.TimestampType()), T.StructField("freq", T.DoubleType()),
    T.StructField("intensity", T.DoubleType()),
])
GROUP_SCHEMA = T.StructType([
    T.StructField("stream_id", T.StringType()), T.StructField("group_seq", T.LongType()),
    T.StructField("n", T.LongType()), T.StructField("start_seq", T.LongType()),
    T.StructField("end_seq", T.LongType()), T.StructField("closed", T.BooleanType()),
    T.StructField("closing_ts", T.TimestampType()), T.StructField("is_frame", T.BooleanType()),
    T.StructField("intensities", T.ArrayType(T.DoubleType())),
    T.StructField("prediction", T.DoubleType()), T.StructField("probability", T.DoubleType()),
    T.StructField("batches", T.ArrayType(T.LongType())),
])
RECENT_SCHEMA = T.StructType([f for f in GROUP_SCHEMA.fields if f.name not in ("intensities", "probability")])
SPAN_SCHEMA = T.StructType([
    T.StructField("stream_id", T.StringType()), T.StructField("first", T.TimestampType()), T.StructField("last", T.TimestampType()),
])
PROGRESS_SCHEMA = T.StructType([T.StructField("max_ts", T.TimestampType())])
LATE_SCHEMA = T.StructType([
    T.StructField("stream_id", T.StringType()), T.StructField("n", T.LongType()),
])
VOTE_SCHEMA = T.StructType([
    T.StructField("stream_id", T.StringType()), T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()), T.StructField("n_frames", T.LongType()),
    T.StructField("n_ad", T.LongType()),
])
DECISION_SCHEMA = T.StructType([
    T.StructField("stream_id", T.StringType()), T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()), T.StructField("n_frames", T.LongType()),
    T.StructField("ad_ratio", T.DoubleType()), T.StructField("action", T.StringType()),
])
LINE_TABLE_SCHEMA = SPECTRUM_LINES_SCHEMA
TOTALS_SCHEMA = T.StructType([
    T.StructField("stream_id", T.StringType()), T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()), T.StructField("freq", T.DoubleType()),
    T.StructField("total", T.DoubleType()), T.StructField("n", T.LongType()),
])
TOTALS_KEYS = ("stream_id", "window_start", "window_end", "freq")
SPECTRUM_DECISION_SCHEMA = T.StructType([
    T.StructField("stream_id", T.StringType()), T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()), T.StructField("n_readings", T.LongType()),
    T.StructField("n_freqs", T.LongType()), T.StructField("prediction", T.DoubleType()),
    T.StructField("action", T.StringType()),
])
LABEL_SCHEMA = T.StructType([
    T.StructField("clip_id", T.StringType()), T.StructField("code", T.StringType()),
    T.StructField("labelled_at", T.TimestampType()), T.StructField("n_valid", T.LongType()),
])


@dataclass(frozen=True)
class LiveTables:
    """Locations of one live deployment: checkpoints and output table logs."""

    root: str

    def log(self, name: str, schema: T.StructType) -> BatchLog:
        return BatchLog(f"{self.root}/tables/{name}", schema)

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"

    @property
    def readings(self) -> BatchLog:
        return self.log("readings", READING_SCHEMA)

    @property
    def groups(self) -> BatchLog:
        return self.log("marker_groups", GROUP_SCHEMA)

    @property
    def recent(self) -> BatchLog:
        """The recent groups of every stream, as each batch left them."""
        return self.log("recent_groups", RECENT_SCHEMA)

    @property
    def recent_decisions(self) -> BatchLog:
        return self.log("recent_decisions", DECISION_SCHEMA)

    @property
    def spans(self) -> BatchLog:
        """First and last window with a frame of every stream, as each batch left them."""
        return self.log("frame_spans", SPAN_SCHEMA)

    @property
    def late(self) -> BatchLog:
        return self.log("late_readings", LATE_SCHEMA)

    @property
    def progress(self) -> BatchLog:
        return self.log("progress", PROGRESS_SCHEMA)

    @property
    def decisions(self) -> BatchLog:
        return self.log("mute_decisions", DECISION_SCHEMA)

    @property
    def lines(self) -> BatchLog:
        return self.log("lines", LINE_TABLE_SCHEMA)

    @property
    def open_totals(self) -> BatchLog:
        """Totals of the windows that are open, as each batch left them."""
        return self.log("open_totals", TOTALS_SCHEMA)

    @property
    def closed_totals(self) -> BatchLog:
        """Totals of closed windows; a window that late readings change is written again, whole."""
        return self.log("closed_totals", TOTALS_SCHEMA)

    @property
    def totals_progress(self) -> BatchLog:
        return self.log("totals_progress", PROGRESS_SCHEMA)

    @property
    def spectrum_decisions(self) -> BatchLog:
        return self.log("spectrum_decisions", SPECTRUM_DECISION_SCHEMA)

    @property
    def labels(self) -> BatchLog:
        return self.log("clip_labels", LABEL_SCHEMA)


def fresh_tables(spark: SparkSession, name: str) -> LiveTables:
    """A new deployment folder in the shared workspace (one per run of a job)."""
    return LiveTables(Workspace.from_session(spark).run_folder(name))


def lines_source(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return stream_table(spark, tables_dir, "spectrum_lines", max_files_per_trigger)


# ----------------------------------------------------------------------------- lines

def line_table_writer(spark: SparkSession, lines: DataFrame, out: LiveTables, merge_every: int = MERGE_EVERY):
    """Append each batch's new distinct lines to the line table, dropping redelivered copies.

    A copy repeats its original exactly, ts included, so earlier batches are only probed in
    the batch's ts range. Batches are merged now and then into files sorted by ts, whose statistics
    are the index for that.
    """
    table = out.lines

    def handle(batch: DataFrame, batch_id: int) -> None:
        distinct = batch.dropDuplicates(["stream_id", "seq"]).persist(StorageLevel.MEMORY_AND_DISK)
        bounds = distinct.agg(F.min("ts").alias("lo"), F.max("ts").alias("hi")).first()
        if bounds.lo is not None and exists(spark, table.location):
            seen = table.read(spark, before=batch_id).where(
                F.col("ts").between(bounds.lo, bounds.hi)).select("stream_id", "seq")
            fresh = distinct.join(seen, ["stream_id", "seq"], "left_anti")
        else:
            fresh = distinct
        table.write(fresh, batch_id)
        distinct.unpersist()
        if batch_id % merge_every == merge_every - 1:
            table.merge(spark, batch_id, "ts")

    return lines.writeStream.foreachBatch(handle)


def stream_lines(spark: SparkSession, tables_dir: str, out: LiveTables | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Capture lines taken from a stream into a line table exactly once."""
    out = out or fresh_tables(spark, "stream_lines")
    run_until_caught_up(line_table_writer(spark, lines_source(spark, tables_dir, max_files_per_trigger), out),
                        out.checkpoint("lines"))
    return out.lines.rows(spark)


# ----------------------------------------------------------------------------- frames and votes

def window_of(ts: str = "ts"):
    return F.window(ts, WINDOW)


def scored_groups(groups: DataFrame, model, n_bins: int = N_BINS) -> DataFrame:
    """Groups with ``prediction`` and ``probability``, which are null without a model and for groups that are no frames.

    Those groups pass the model as silence, as scoring the frames by themselves would cut and merge all of them twice.
    """
    if model is None:
        nothing = F.lit(None).cast("double")
        return groups.withColumn("prediction", nothing).withColumn("probability", nothing)
    silence = F.array_repeat(F.lit(0.0), n_bins)
    scored = pm.score_vectors(model, groups.withColumn("_values", F.coalesce("intensities", silence)), "_values")
    return scored.withColumns({c: F.when(F.col("is_frame"), F.col(c)) for c in ("prediction", "probability")})


def live_writer(spark: SparkSession, lines: DataFrame, out: LiveTables, model=None, n_bins: int = N_BINS,
                delay: str = DECISION_DELAY, threshold: float = decisions.MUTE_THRESHOLD):
    """Keep readings and marker groups up to date with a stream of capture lines.

    ``lines`` is any streaming DataFrame with ``stream_id, seq, ts, line``. Each batch cuts again
    the stretches that it touches. With a model, the frames found are scored, and the decisions
    of windows that closed or changed are appended to the decision table.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        with BatchWork() as work:
            update(batch, batch_id, work)

    def update(batch: DataFrame, batch_id: int, work: BatchWork) -> None:
        reached = out.progress.only(spark, batch_id - 1).select("max_ts")
        work.start(out.progress.write, batch.select(F.col("ts").alias("max_ts")).unionByName(reached).agg(
            F.max("max_ts").alias("max_ts")), batch_id)
        # Framing drops copies where readings are sorted anyway, so they are written as they come, with no table of their keys.
        out.readings.write(readings.lenient_readings(batch), batch_id)
        new = out.readings.only(spark, batch_id)
        known = out.recent.only(spark, batch_id - 1).drop("batch")
        behind = [r.stream_id for r in stretches.streams_behind(new, known).collect()] if batch_id else []
        if behind:
            known = known.where(~F.col("stream_id").isin(behind)).unionByName(
                out.groups.latest(spark, stretches.GROUP_KEYS, batch_id, RECENT_SCHEMA.names, F.col("stream_id").isin(behind)).select(known.columns))
        touched = work.kept(stretches.touched_stretches(new, known, n_bins))
        seen = known.groupBy("stream_id").agg(F.max("end_seq").alias("last_seq"))
        work.start(out.late.write, new.join(F.broadcast(seen), "stream_id").where("seq <= last_seq").groupBy("stream_id").agg(
            F.count_distinct("seq").alias("n")), batch_id)
        earlier = stretches.earlier_readings(touched, out.readings.only(spark, stretches.batches_to_read(touched, known)))
        parts = work.kept(stretches.stretch_parts(new.unionByName(earlier), touched))
        found = stretches.stretch_groups(parts, touched, n_bins)
        found = scored_groups(found.withColumn("is_frame", F.col("intensities").isNotNull()), model, n_bins)
        out.groups.write(found, batch_id)
        found = out.groups.only(spark, batch_id).select(known.columns)
        since = (F.col("max_ts") - F.expr(f"INTERVAL {delay}") - F.expr(f"INTERVAL {AT_HAND}")).alias("since")
        since = reached.agg(F.max("max_ts").alias("max_ts")).select(since)
        others = known.join(found.select(*stretches.GROUP_KEYS), list(stretches.GROUP_KEYS), "left_anti")
        recent = work.kept(stretches.recent_groups(others.unionByName(found), since.scalar()))
        work.start(out.recent.write, recent, batch_id)
        if model is not None:
            append_decisions(spark, out, batch_id, work, known, found, recent, since, delay, threshold)

    return lines.writeStream.foreachBatch(handle)


def append_decisions(spark: SparkSession, out: LiveTables, batch_id: int, work: BatchWork, known: DataFrame, found: DataFrame,
                     recent: DataFrame, since: DataFrame, delay: str, threshold: float) -> None:
    """Append the decisions that a batch closed or changed.

    A window is closed once the latest ts received is ``delay`` past its end. A late line can
    change a decision, which is then appended again, or take its window away, which is
    appended with a null action.

    Windows from ``since`` on are voted on from the recent groups. The full tables are read for streams
    in which ``found`` changes groups ``known`` from before that, or whose frames go on or end there.
    """
    keys = ["stream_id", "window_start"]
    edge = window_start(F.coalesce(since.scalar(), F.lit(0).cast("timestamp"))) + F.expr(f"INTERVAL {WINDOW}")
    frames = recent.where("is_frame").withColumn("window_start", window_start(F.col("closing_ts")))
    frames = frames.where(F.col("window_start") >= edge)
    spans = out.spans.only(spark, batch_id - 1).drop("batch")
    now = frames.groupBy("stream_id").agg(F.min("window_start").alias("_lo"), F.max("window_start").alias("_hi"))
    both = work.kept(spans.join(now, "stream_id", "full").withColumn("_edge", edge))
    changed = found.select(*stretches.GROUP_KEYS).join(known, list(stretches.GROUP_KEYS)).select("stream_id", "is_frame", "closing_ts").unionByName(
        found.select("stream_id", "is_frame", "closing_ts")).where(F.col("is_frame") & (F.col("closing_ts") < edge)).select("stream_id")
    apart = both.where("_hi is null and last >= _edge or _hi is not null and last < _edge - interval 4 seconds").select("stream_id")
    whole = [r.stream_id for r in changed.unionByName(apart).distinct().collect()]

    rest = ~F.col("stream_id").isin(whole)
    spans = both.where(rest).select("stream_id", F.when(F.col("first") < F.col("_edge"), F.col("first")).otherwise(F.col("_lo")).alias("first"),
                                    F.coalesce("_hi", "last").alias("last"))
    grid = spans.where(F.col("last") >= edge).select("stream_id", F.greatest("first", edge).alias("lo"), F.col("last").alias("hi"))
    decided = decided_votes(_with_votes(filled_windows(grid), counted_votes(frames.where(rest))), threshold)
    before = out.recent_decisions.only(spark, batch_id - 1).drop("batch").where(rest & (F.col("window_start") >= edge))
    if whole:
        own = F.col("stream_id").isin(whole)
        votes = window_votes(spark, out, batch_id + 1, own)
        spans = spans.unionByName(votes.groupBy("stream_id").agg(F.min("window_start").alias("first"), F.max("window_start").alias("last")))
        decided = decided.unionByName(mute_decisions(votes, threshold))
        before = before.unionByName(out.decisions.latest(spark, keys, batch_id, among=own).select(before.columns))
    work.start(out.spans.write, spans, batch_id)
    work.finish()  # the progress of this batch is read next
    reached = out.progress.only(spark, batch_id).agg(F.max("max_ts").alias("max_ts"))
    closed = decided.where(F.col("window_end") + F.expr(f"INTERVAL {delay}") <= reached.scalar())
    values = [c for c in DECISION_SCHEMA.names if c not in keys]
    both = work.kept(closed.select(*keys, F.struct(*values).alias("_new")).join(
        before.select(*keys, F.struct(*values).alias("_old")), keys, "full"))
    new = both.where(~F.col("_new").eqNullSafe(F.col("_old"))
                     & (F.col("_new").isNotNull() | F.col("_old.action").isNotNull()))
    work.start(out.decisions.write, new.select(*keys, *[F.col(f"_new.{v}").alias(v) for v in values]), batch_id)
    work.start(out.recent_decisions.write, both.where(F.col("_new").isNotNull() & (F.col("window_start") >= edge)).select(
        *keys, *[F.col(f"_new.{v}").alias(v) for v in values]), batch_id)


def run_live(spark: SparkSession, tables_dir: str, out: LiveTables, model_path: str | None = None,
             n_bins: int = N_BINS, max_files_per_trigger: int | None = None, delay: str = DECISION_DELAY,
             threshold: float = decisions.MUTE_THRESHOLD) -> None:
    """Run the framing (and, with a model, scoring and deciding) query over what is available."""
    model = m.load_pipeline(model_path) if model_path else None
    lines = lines_source(spark, tables_dir, max_files_per_trigger)
    run_until_caught_up(live_writer(spark, lines, out, model, n_bins, delay, threshold), out.checkpoint("live"))


def live_frames(spark: SparkSession, out: LiveTables) -> DataFrame:
    """Frames found so far, each as its latest batch left it."""
    return out.groups.latest(spark, stretches.GROUP_KEYS).where("intensities is not null").select(
        F.concat("stream_id", F.lit("_freqs_"), F.col("start_seq").cast("string")).alias("frame_id"),
        "stream_id", "start_seq", "end_seq", F.col("closing_ts").alias("ts"), "intensities",
        "prediction", "probability")


def stream_frames(spark: SparkSession, tables_dir: str, n_bins: int = N_BINS,
                  out: LiveTables | None = None) -> DataFrame:
    """Complete frames of the live feed, framed as lines arrive, in any order."""
    out = out or fresh_tables(spark, "stream_frames")
    run_live(spark, tables_dir, out, None, n_bins)
    return live_frames(spark, out).drop("prediction", "probability")


def stream_score(spark: SparkSession, tables_dir: str, n_bins: int = N_BINS,
                 model_path: str | None = None, out: LiveTables | None = None) -> DataFrame:
    """Every live frame scored with the saved scaler and classifier as it completes."""
    out = out or fresh_tables(spark, "stream_score")
    run_live(spark, tables_dir, out, model_path or pm.ad_model_path(spark, tables_dir), n_bins)
    return live_frames(spark, out).select("frame_id", "stream_id", "ts", "prediction", "probability")


def window_start(ts: Column) -> Column:
    """Start of the window that holds a time; windows are aligned to the epoch."""
    return F.timestamp_seconds(F.floor(F.unix_micros(ts) / (WINDOW_SECONDS * 1_000_000)) * WINDOW_SECONDS)


def counted_votes(frames: DataFrame) -> DataFrame:
    """Frames and ad frames per ``stream_id`` and ``window_start``."""
    return frames.groupBy("stream_id", "window_start").agg(
        F.count(F.lit(1)).alias("n_frames"), F.sum("prediction").cast("long").alias("n_ad"))


def window_votes(spark: SparkSession, out: LiveTables, before: int | None = None, among: Column | None = None) -> DataFrame:
    """Frames and ad frames per stream and window, by the latest state of every group."""
    frames = out.groups.latest(spark, stretches.GROUP_KEYS, before, ["is_frame", "closing_ts", "prediction"], among)
    return counted_votes(frames.where("is_frame").withColumn("window_start", window_start(F.col("closing_ts")))).select(
        "stream_id", "window_start", (F.col("window_start") + F.expr(f"INTERVAL {WINDOW}")).alias("window_end"), "n_frames", "n_ad")


def filled_windows(spans: DataFrame) -> DataFrame:
    """Every window from ``lo`` to ``hi`` of each stream, in two steps, so that no long gap becomes one array."""
    step = F.expr("INTERVAL 1 day")
    days = spans.select("stream_id", "hi", F.explode(F.sequence("lo", "hi", step)).alias("_day"))
    last = F.least(F.col("hi"), F.col("_day") + step - F.expr(f"INTERVAL {WINDOW}"))
    return days.select("stream_id", F.explode(F.sequence("_day", last, F.expr(f"INTERVAL {WINDOW}"))).alias("window_start"))


def filled_votes(votes: DataFrame) -> DataFrame:
    """Summed votes per stream and window, with empty windows between a stream's first and
    last window added with zero frames."""
    summed = votes.groupBy("stream_id", "window_start").agg(F.sum("n_frames").alias("n_frames"), F.sum("n_ad").alias("n_ad"))
    span = summed.groupBy("stream_id").agg(F.min("window_start").alias("lo"), F.max("window_start").alias("hi"))
    return _with_votes(filled_windows(span), summed)


def _with_votes(windows: DataFrame, votes: DataFrame) -> DataFrame:
    return windows.join(votes, ["stream_id", "window_start"], "left").select(
        "stream_id", "window_start", (F.col("window_start") + F.expr(f"INTERVAL {WINDOW}")).alias("window_end"),
        F.coalesce("n_frames", F.lit(0)).cast("long").alias("n_frames"),
        F.coalesce("n_ad", F.lit(0)).cast("long").alias("n_ad"))


def window_frame_counts(spark: SparkSession, tables_dir: str, n_bins: int = N_BINS,
                        out: LiveTables | None = None) -> DataFrame:
    """Frames per live stream and 4-second window, empty windows included."""
    out = out or fresh_tables(spark, "window_frame_counts")
    run_live(spark, tables_dir, out, None, n_bins)
    return filled_votes(window_votes(spark, out)).drop("n_ad")


def decided_votes(filled: DataFrame, threshold: float) -> DataFrame:
    """The decision of each window by its votes."""
    ratio = decisions.safe_ratio(F.col("n_ad"), F.col("n_frames"))
    return filled.select("stream_id", "window_start", "window_end", "n_frames",
                         ratio.alias("ad_ratio"), decisions.threshold_action(ratio, threshold).alias("action"))


def mute_decisions(votes: DataFrame, threshold: float = decisions.MUTE_THRESHOLD) -> DataFrame:
    return decided_votes(filled_votes(votes), threshold)


def live_mute_decisions(spark: SparkSession, tables_dir: str, n_bins: int = N_BINS,
                        threshold: float = decisions.MUTE_THRESHOLD, model_path: str | None = None,
                        out: LiveTables | None = None, delay: str = DECISION_DELAY) -> DataFrame:
    """One mute decision per live stream and 4-second window from per-frame votes.

    Closed windows are also appended to the decision table; the returned result covers every
    window, including the ones still open at the end of the input.
    """
    out = out or fresh_tables(spark, "live_mute_decisions")
    run_live(spark, tables_dir, out, model_path or pm.ad_model_path(spark, tables_dir), n_bins,
             delay=delay, threshold=threshold)
    return mute_decisions(window_votes(spark, out), threshold)


def decision_table(spark: SparkSession, out: LiveTables) -> DataFrame:
    """The appended decisions, each as last corrected."""
    return out.decisions.latest(spark, ["stream_id", "window_start"]).where("action is not null").select(
        *DECISION_SCHEMA.names)


def closed_window_decisions(spark: SparkSession, tables_dir: str, n_bins: int = N_BINS,
                            model_path: str | None = None, out: LiveTables | None = None,
                            delay: str = "10 minutes") -> DataFrame:
    """Mute decisions of the windows that ended at least ``delay`` before the latest line."""
    out = out or fresh_tables(spark, "closed_window_decisions")
    run_live(spark, tables_dir, out, model_path or pm.ad_model_path(spark, tables_dir), n_bins, delay=delay)
    return decision_table(spark, out)


# ----------------------------------------------------------------------------- window spectra

def summed_totals(totals: DataFrame) -> DataFrame:
    """One row per stream, window and exact frequency from partial totals."""
    return totals.groupBy("stream_id", "window_start", "window_end", "freq").agg(
        F.sum("total").alias("total"), F.sum("n").alias("n"))


def live_totals(spark: SparkSession, out: LiveTables) -> DataFrame:
    """Totals of all windows so far, closed and open."""
    last = out.open_totals.numbers(spark)[-1:]
    closed = out.closed_totals.latest(spark, TOTALS_KEYS, None if not last else last[0] + 1)
    return closed.select(TOTALS_SCHEMA.names).unionByName(out.open_totals.only(spark, last).drop("batch"))


def window_totals_writer(spark: SparkSession, line_stream: DataFrame, out: LiveTables, model=None,
                         n_bins: int = N_BINS, delay: str = TOTALS_DELAY):
    """Per stream, window and exact frequency: sum and count of strict readings.

    A window closes once the latest line is ``delay`` past its end. Each batch adds to the totals of open
    windows, which are small, and moves those that close to the table of closed windows. Readings
    that come later are added there, and their windows are issued again. With a model, the windows
    touched by a batch are scored again from their mean spectrum.
    """

    def update(batch: DataFrame, batch_id: int, work: BatchWork) -> None:
        batch = work.kept(batch)
        reached = out.totals_progress.only(spark, batch_id - 1).select("max_ts")
        out.totals_progress.write(batch.select(F.col("ts").alias("max_ts")).unionByName(reached).agg(F.max("max_ts").alias("max_ts")), batch_id)

        def closed(by: DataFrame) -> Column:
            now = by.agg(F.max("max_ts").alias("max_ts")).scalar()
            return F.coalesce(F.col("window_end") + F.expr(f"INTERVAL {delay}") <= now, F.lit(False))

        new = work.kept(summed_totals(readings.strict_readings(batch).select(
            "stream_id", window_start(F.col("ts")).alias("window_start"),
            (window_start(F.col("ts")) + F.expr(f"INTERVAL {WINDOW}")).alias("window_end"),
            "freq", F.col("intensity").alias("total"), F.lit(1).cast("long").alias("n"))))
        windows = ["stream_id", "window_start"]
        touched = new.select(*windows, closed(reached).alias("_late")).distinct()
        parts = out.open_totals.only(spark, batch_id - 1).drop("batch").unionByName(new)
        bounds = touched.where("_late").agg(F.min("window_start").alias("lo"), F.max("window_start").alias("hi")).first()
        if bounds.lo is not None:
            earlier = out.closed_totals.latest(spark, TOTALS_KEYS, batch_id, among=F.col("window_start").between(bounds.lo, bounds.hi))
            parts = parts.unionByName(earlier.join(touched.where("_late"), windows, "left_semi").select(TOTALS_SCHEMA.names))
        totals = work.kept(summed_totals(parts))
        done = closed(out.totals_progress.only(spark, batch_id))
        out.open_totals.write(totals.where(~done), batch_id)
        work.start(out.closed_totals.write, totals.where(done), batch_id)
        if model is not None:
            scored = window_spectra(totals.join(touched, windows, "left_semi"))
            out.spectrum_decisions.write(score_window_spectra(model, scored, n_bins), batch_id)

    def handle(batch: DataFrame, batch_id: int) -> None:
        with BatchWork() as work:
            update(batch, batch_id, work)

    return line_stream.writeStream.foreachBatch(handle)


def run_window_totals(spark: SparkSession, tables_dir: str, out: LiveTables, model_path: str | None = None,
                      n_bins: int = N_BINS) -> None:
    """Stream lines into the de-duplicated line table, then window totals from that table."""
    run_until_caught_up(line_table_writer(spark, lines_source(spark, tables_dir), out), out.checkpoint("lines"))
    line_stream = stream_parquet(spark, out.lines.location, T.StructType(
        [*LINE_TABLE_SCHEMA.fields, T.StructField("batch", T.LongType())]))
    model = m.load_pipeline(model_path) if model_path else None
    run_until_caught_up(window_totals_writer(spark, line_stream, out, model, n_bins), out.checkpoint("totals"))


def stream_frequency_totals(spark: SparkSession, tables_dir: str, out: LiveTables | None = None) -> DataFrame:
    """Sum and count of readings per live stream, 4-second window and frequency."""
    out = out or fresh_tables(spark, "stream_frequency_totals")
    run_window_totals(spark, tables_dir, out)
    return live_totals(spark, out)


def window_spectra(totals: DataFrame) -> DataFrame:
    """Per stream and window: distinct frequencies ascending and their mean intensities."""
    spec = totals.groupBy("stream_id", "window_start", "window_end").agg(
        F.sort_array(F.collect_list(F.struct("freq", (F.col("total") / F.col("n")).alias("mean")))).alias("_s"),
        F.sum("n").alias("n_readings"))
    return spec.select("stream_id", "window_start", "window_end",
                       F.size("_s").cast("long").alias("n_freqs"), "n_readings",
                       F.transform("_s", lambda s: s["freq"]).alias("freqs"),
                       F.transform("_s", lambda s: s["mean"]).alias("means"))


def stream_mean_spectrum(spark: SparkSession, tables_dir: str, out: LiveTables | None = None) -> DataFrame:
    """Mean spectrum of each live stream for every 4-second window, by ascending frequency."""
    totals = stream_frequency_totals(spark, tables_dir, out)
    return window_spectra(totals).select("stream_id", "window_start", "window_end", "n_freqs",
                                         "n_readings", "freqs", "means")


def score_window_spectra(model, spectra: DataFrame, n_bins: int = N_BINS) -> DataFrame:
    """Score complete window spectra once each; incomplete ones get no prediction."""
    complete = spectra.where(F.col("n_freqs") == n_bins)
    scored = pm.score_vectors(model, complete.select("stream_id", "window_start", "means"), "means")
    joined = spectra.join(scored.select("stream_id", "window_start", "prediction"),
                          ["stream_id", "window_start"], "left")
    action = (F.when(F.col("prediction") == 1.0, F.lit("mute"))
              .when(F.col("prediction") == 0.0, F.lit("unmute")))
    return joined.select("stream_id", "window_start", "window_end", "n_readings", "n_freqs",
                         "prediction", action.alias("action"))


def live_mean_spectrum_decisions(spark: SparkSession, tables_dir: str, n_bins: int = N_BINS,
                                 model_path: str | None = None, out: LiveTables | None = None) -> DataFrame:
    """Average each stream's readings over a window into one spectrum and score it once."""
    out = out or fresh_tables(spark, "live_mean_spectrum_decisions")
    run_window_totals(spark, tables_dir, out, model_path or pm.ad_model_path(spark, tables_dir), n_bins)
    return out.spectrum_decisions.latest(spark, ["stream_id", "window_start"]).select(
        "stream_id", "window_start", "window_end", "n_readings", "n_freqs", "prediction", "action")


# ----------------------------------------------------------------------------- labels

def label_writer(presses: DataFrame, out: LiveTables):
    """Upsert the clip label table from a stream of presses: the latest valid press wins.

    Distinct valid ``(clip, code, time)`` presses are kept in state (labelling volume is
    human-sized), so repeated log lines and replays never double-count.
    """
    valid = presses.where(codes.is_valid(F.col("code"))).select(
        "clip_id", codes.stripped_code(F.col("code")).alias("code"), "pressed_at")
    order = codes.press_order(F.col("pressed_at"), F.col("code"))
    labels = valid.dropDuplicates(["clip_id", "code", "pressed_at"]).groupBy("clip_id").agg(
        F.min_by(F.struct("code", "pressed_at"), order).alias("w"), F.count(F.lit(1)).alias("n_valid"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        out.labels.write(batch.select("clip_id", F.col("w.code").alias("code"),
                                      F.col("w.pressed_at").alias("labelled_at"), "n_valid"), batch_id)

    return labels.writeStream.outputMode("update").foreachBatch(handle)


def annotation_merge(spark: SparkSession, tables_dir: str, out: LiveTables | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """The clip label table after merging every labelling press read as a stream."""
    out = out or fresh_tables(spark, "annotation_merge")
    presses = stream_table(spark, tables_dir, "annotations", max_files_per_trigger)
    run_until_caught_up(label_writer(presses, out), out.checkpoint("labels"))
    return out.labels.latest(spark, ["clip_id"]).select(
        "clip_id", codes.category(F.col("code")).alias("category"), "labelled_at", "n_valid")


def late_readings(spark: SparkSession, tables_dir: str, chunk_rows: int = 1 << 18) -> DataFrame:
    """Per stream, readings that arrived with a seq not above one received before, copies included.

    Rows arrive in file order, older files first. A running maximum inside each chunk of a file
    is completed by that of the chunks before, so no stream is sorted as a whole.
    """
    lines = spark.read.schema(SPECTRUM_LINES_SCHEMA).parquet(table_path(tables_dir, "spectrum_lines"))
    row = F.col("_metadata.row_index")
    arrived = lines.where(F.col("line").rlike(grammar.LENIENT_PATTERN)).select(
        "stream_id", "seq", row.alias("_row"), F.struct(
            F.col("_metadata.file_modification_time").alias("at"), F.col("_metadata.file_path").alias("file"),
            F.floor(row / chunk_rows).alias("part")).alias("_chunk"))
    before = (Window.unboundedPreceding, -1)
    chunks = arrived.groupBy("stream_id", "_chunk").agg(F.max("seq").alias("_max")).select(
        "stream_id", "_chunk",
        F.max("_max").over(Window.partitionBy("stream_id").orderBy("_chunk").rowsBetween(*before)).alias("_carried"))
    highest = F.max("seq").over(Window.partitionBy("stream_id", "_chunk").orderBy("_row").rowsBetween(*before))
    return arrived.withColumn("_highest", highest).join(chunks, ["stream_id", "_chunk"]).where(
        F.col("seq") <= F.greatest("_highest", "_carried")).groupBy("stream_id").agg(F.count(F.lit(1)).alias("n"))


def start_live_decisions(spark: SparkSession, lines: DataFrame, out: LiveTables, model_path: str,
                         n_bins: int = N_BINS, delay: str = DECISION_DELAY, trigger: str = WINDOW):
    """Start the live query on a streaming DataFrame of capture lines (``stream_id, seq, ts,
    line``), one micro-batch per ``trigger`` interval. Returns the running query, which appends
    decisions as windows close; ``decision_table`` reads them."""
    writer = live_writer(spark, lines, out, m.load_pipeline(model_path), n_bins, delay)
    return (writer.option("checkpointLocation", out.checkpoint("live"))
            .trigger(processingTime=trigger).start())


# ----------------------------------------------------------------------------- reference SQL
# DuckDB statements of the final result over a whole table read as a stream.

STREAM_LINES_SQL = "SELECT DISTINCT stream_id, seq, ts, line FROM spectrum_lines"

STREAM_FRAMES_SQL = capture.FRAME_BY_MARKER_SQL

_WINDOW_START = "make_timestamp(CAST(floor(epoch_us({ts}) / 4000000) AS BIGINT) * 4000000)"

WINDOW_FRAME_COUNTS_SQL = "WITH" + capture.MARKER_GROUPS_CTE + rf""",
w AS (SELECT stream_id, {_WINDOW_START.format(ts="closing_ts")} AS ws
      FROM groups WHERE closed AND n = 2048),
span AS (SELECT stream_id, min(ws) AS lo, max(ws) AS hi FROM w GROUP BY 1),
grid AS (SELECT stream_id, unnest(generate_series(lo, hi, INTERVAL 4 SECOND)) AS window_start FROM span)
SELECT grid.stream_id, grid.window_start, grid.window_start + INTERVAL 4 SECOND AS window_end,
       count(w.ws) AS n_frames
FROM grid LEFT JOIN w ON w.stream_id = grid.stream_id AND w.ws = grid.window_start
GROUP BY ALL
"""

_STRICT_WINDOWED_CTE = rf"""
d AS (SELECT DISTINCT stream_id, seq, ts, line FROM spectrum_lines),
r AS (
  SELECT stream_id, {_WINDOW_START.format(ts="ts")} AS window_start,
         CAST(regexp_extract(line, '\A(\d+\.\d+)  (\d+\.\d+)\z', 1) AS DOUBLE) AS freq,
         CAST(regexp_extract(line, '\A(\d+\.\d+)  (\d+\.\d+)\z', 2) AS DOUBLE) AS intensity
  FROM d WHERE regexp_matches(line, '\A(\d+\.\d+)  (\d+\.\d+)\z')
),
tot AS (
  SELECT stream_id, window_start, window_start + INTERVAL 4 SECOND AS window_end, freq,
         sum(intensity) AS total, count(*) AS n
  FROM r GROUP BY stream_id, window_start, freq
)"""

STREAM_FREQUENCY_TOTALS_SQL = "WITH" + _STRICT_WINDOWED_CTE + """
SELECT stream_id, window_start, window_end, freq, total, n FROM tot
"""

STREAM_MEAN_SPECTRUM_SQL = "WITH" + _STRICT_WINDOWED_CTE + """
SELECT stream_id, window_start, window_end, count(*) AS n_freqs, sum(n) AS n_readings,
       list(freq ORDER BY freq) AS freqs, list(total / n ORDER BY freq) AS means
FROM tot GROUP BY stream_id, window_start, window_end
"""

ANNOTATION_MERGE_SQL = "WITH" + corpus.VALID_PRESSES_CTE + """
SELECT clip_id, category, labelled_at, n_valid FROM lab
"""


def frame_rejects(spark: SparkSession, out: LiveTables) -> DataFrame:
    """Closed groups of the wrong size, each as its latest batch left it."""
    return out.groups.latest(spark, stretches.GROUP_KEYS, columns=[
        "start_seq", "end_seq", "n", "closed", "closing_ts", "is_frame"]).where("closed and n > 0 and not is_frame").select(
        "stream_id", "start_seq", "end_seq", "n", F.lit("size").alias("reason"), "closing_ts")


def stream_frame_rejects(spark: SparkSession, tables_dir: str, n_bins: int = N_BINS,
                         out: LiveTables | None = None) -> DataFrame:
    """Closed groups of the wrong size found by the live framer; open tails are not listed."""
    out = out or fresh_tables(spark, "stream_frame_rejects")
    run_live(spark, tables_dir, out, None, n_bins)
    return frame_rejects(spark, out)


# Jobs of this module that take (spark, tables_dir) and return a DataFrame.
JOBS = (
    "stream_lines",
    "stream_frames",
    "stream_score",
    "window_frame_counts",
    "live_mute_decisions",
    "closed_window_decisions",
    "stream_frequency_totals",
    "stream_mean_spectrum",
    "live_mean_spectrum_decisions",
    "annotation_merge",
    "late_readings",
    "stream_frame_rejects",
)
