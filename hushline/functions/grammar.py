"""Grammars of spectrum text lines, as Spark column expressions.

A reading is a frequency and an intensity. Spectrum tools print them as two decimal numbers
separated by two spaces; labelled training text adds a third field naming the 2,048-line chunk
(the sample) the reading belongs to. Four grammars accept these lines with different
tolerance for damage:

* strict   -- the whole line is ``NUM  NUM``;
* keyed    -- the whole line is ``NUM  NUM  REST`` where REST contains ``freqs`` and no
  line break;
* lenient  -- the leftmost ``NUM  NUM`` anywhere in the line;
* split    -- split on two spaces; two tokens that are signed or exponent numbers.

``NUM`` is digits, a point, digits: no sign, no exponent. All matching runs in the JVM with
Java regular expressions (``\\A``/``\\z`` anchors, so a trailing carriage return never
matches an end anchor; ``.`` excludes every line-break character).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number without sign or exponent.
NUM = r"\d+\.\d+"
# Field separator of spectrum text.
SEPARATOR = "  "

STRICT_PATTERN = rf"\A({NUM}){SEPARATOR}({NUM})\z"
KEYED_PATTERN = rf"\A({NUM}){SEPARATOR}({NUM}){SEPARATOR}(.*freqs.*)\z"
LENIENT_PATTERN = rf"({NUM}){SEPARATOR}({NUM})"
# A token of the split grammar: optional sign, digits with optional point (or point and
# digits), optional exponent.
SPLIT_NUMBER_PATTERN = r"\A[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"
# Characters Java's String.trim removes: ASCII control characters and space.
TRIM_PATTERN = r"\A[\x00-\x20]+|[\x00-\x20]+\z"


def _pair(line: Column, pattern: str) -> Column:
    """struct(freq, intensity) of the first match of ``pattern``, or null.

    Group 1 is never empty in a match, so one extraction both tests and captures it; the
    second runs only on matching lines.
    """
    first = F.regexp_extract(line, pattern, 1)
    return F.when(
        first != "",
        F.struct(
            first.cast("double").alias("freq"),
            F.regexp_extract(line, pattern, 2).cast("double").alias("intensity"),
        ),
    )


def strict_reading(line: Column) -> Column:
    """Reading of a line that is exactly ``NUM  NUM``, else null."""
    return _pair(line, STRICT_PATTERN)


def lenient_reading(line: Column) -> Column:
    """Reading from the leftmost ``NUM  NUM`` anywhere in the line, else null.

    A leading minus or a trailing exponent is ignored: ``-1.5  2.0`` reads 1.5, 2.0 and
    ``1.0  2.5e-3`` reads 1.0, 2.5.
    """
    return _pair(line, LENIENT_PATTERN)


def keyed_reading(line: Column) -> Column:
    """struct(freq, intensity, sample_id) of a ``NUM  NUM  ...freqs...`` line, else null."""
    first = F.regexp_extract(line, KEYED_PATTERN, 1)
    return F.when(
        first != "",
        F.struct(
            first.cast("double").alias("freq"),
            F.regexp_extract(line, KEYED_PATTERN, 2).cast("double").alias("intensity"),
            F.regexp_extract(line, KEYED_PATTERN, 3).alias("sample_id"),
        ),
    )


def split_reading(line: Column) -> Column:
    """struct(status, freq, intensity) of the split grammar, or null for no row.

    The line is split at every two spaces and empty tokens at the end are dropped (as Java's
    ``String.split`` does). Lines left with other than two tokens give null. Two tokens give
    status ``ok`` with both numbers when each trimmed token is a number, else ``reject``.
    """
    tokens = F.split(line, SEPARATOR, -1)
    two_tokens = (
        (F.size(tokens) >= 2)
        & (tokens.getItem(1) != "")
        & (F.size(F.filter(tokens, lambda t, i: (i >= 2) & (t != ""))) == 0)
    )
    first = F.regexp_replace(tokens.getItem(0), TRIM_PATTERN, "")
    second = F.regexp_replace(tokens.getItem(1), TRIM_PATTERN, "")
    numeric = first.rlike(SPLIT_NUMBER_PATTERN) & second.rlike(SPLIT_NUMBER_PATTERN)
    return F.when(
        two_tokens,
        F.when(
            numeric,
            F.struct(
                F.lit("ok").alias("status"),
                first.try_cast("double").alias("freq"),
                second.try_cast("double").alias("intensity"),
            ),
        ).otherwise(
            F.struct(
                F.lit("reject").alias("status"),
                F.lit(None).cast("double").alias("freq"),
                F.lit(None).cast("double").alias("intensity"),
            )
        ),
    )
