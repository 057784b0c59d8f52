"""Capture lines to readings.

Capture lines are keyed by ``(stream_id, seq)``; redelivered copies of a line share that key
and are identical, so every job first keeps one row per key. Parsing is a projection and a
filter, evaluated inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hushline.functions import grammar

LINE_KEY = ["stream_id", "seq"]


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per ``(stream_id, seq)``; copies are identical, so any survivor will do."""
    return lines.dropDuplicates(LINE_KEY)


def _readings(lines: DataFrame, parsed) -> DataFrame:
    return (
        lines.select("stream_id", "seq", "ts", parsed(F.col("line")).alias("r"))
        .where(F.col("r").isNotNull())
        .select("stream_id", "seq", "ts", "r.freq", "r.intensity")
    )


def strict_readings(lines: DataFrame) -> DataFrame:
    """Readings of lines that are exactly ``NUM  NUM`` (input already de-duplicated)."""
    return _readings(lines, grammar.strict_reading)


def lenient_readings(lines: DataFrame) -> DataFrame:
    """Readings from the leftmost ``NUM  NUM`` of each line (input already de-duplicated)."""
    return _readings(lines, grammar.lenient_reading)


def split_readings(lines: DataFrame) -> DataFrame:
    """Split-grammar rows with ``status`` ok or reject (input already de-duplicated)."""
    return (
        lines.select("stream_id", "seq", "ts", "line", grammar.split_reading(F.col("line")).alias("r"))
        .where(F.col("r").isNotNull())
        .select("stream_id", "seq", "ts", "line", "r.status", "r.freq", "r.intensity")
    )


def keyed_readings(lines: DataFrame) -> DataFrame:
    """Keyed readings ``(sample_id, freq, intensity)`` of labelled training lines.

    Input columns other than ``line`` are carried through.
    """
    others = [c for c in lines.columns if c != "line"]
    return (
        lines.select(*others, grammar.keyed_reading(F.col("line")).alias("r"))
        .where(F.col("r").isNotNull())
        .select(*others, "r.sample_id", "r.freq", "r.intensity")
    )
