"""Mute decisions as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Share of ad predictions at or above which a window is muted.
MUTE_THRESHOLD = 0.7


def safe_ratio(number: Column, divisor: Column) -> Column:
    """``number / divisor``, or 0.0 when the divisor is 0 (an empty vote unmutes)."""
    return F.when(divisor == 0, F.lit(0.0)).otherwise(number.cast("double") / divisor)


def threshold_action(ratio: Column, threshold: float = MUTE_THRESHOLD) -> Column:
    """``unmute`` below the threshold, otherwise ``mute``: equality mutes."""
    return F.when(ratio < F.lit(threshold), F.lit("unmute")).otherwise(F.lit("mute"))
