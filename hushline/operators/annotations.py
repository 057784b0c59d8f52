"""Clip labels from labelling key presses.

The latest valid press of a clip decides its class; among presses at the same latest time the
smallest code wins. All per-clip results are single aggregations with partial aggregation
(``min_by`` over a sort key), so a clip pressed many times never needs a window or a sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hushline.functions import codes


def valid_presses(annotations: DataFrame) -> DataFrame:
    """``clip_id, code, pressed_at`` of valid presses, codes stripped."""
    return annotations.where(codes.is_valid(F.col("code"))).select(
        "clip_id", codes.stripped_code(F.col("code")).alias("code"), "pressed_at")


def clip_labels(annotations: DataFrame) -> DataFrame:
    """One row per clip with a valid press: ``clip_id, code, category, labelled_at,
    n_valid`` (distinct valid ``(code, pressed_at)`` pairs)."""
    valid = valid_presses(annotations)
    order = codes.press_order(F.col("pressed_at"), F.col("code"))
    winner = valid.groupBy("clip_id").agg(
        F.min_by(F.struct("code", "pressed_at"), order).alias("w"),
        F.count_distinct("code", "pressed_at").alias("n_valid"),
    )
    return winner.select("clip_id", F.col("w.code").alias("code"),
                         codes.category(F.col("w.code")).alias("category"),
                         F.col("w.pressed_at").alias("labelled_at"), "n_valid")


def press_counts(annotations: DataFrame) -> DataFrame:
    """All presses per clip (any code, repeats included) and the latest press time."""
    return annotations.groupBy("clip_id").agg(
        F.count(F.lit(1)).alias("n_presses"), F.max("pressed_at").alias("last_pressed_at"))


def conflicts(annotations: DataFrame) -> DataFrame:
    """Clips whose valid presses carry at least two different codes."""
    valid = valid_presses(annotations)
    order = codes.press_order(F.col("pressed_at"), F.col("code"))
    per_clip = valid.groupBy("clip_id").agg(
        F.sort_array(F.collect_set("code")).alias("codes"),
        F.count_distinct("code", "pressed_at").alias("n_valid"),
        F.min("pressed_at").alias("first_at"),
        F.max("pressed_at").alias("last_at"),
        F.min_by("code", order).alias("final_code"),
    )
    return per_clip.where(F.size("codes") >= 2)
