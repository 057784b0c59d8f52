"""Labelling key presses as column expressions.

A person listens to a clip and presses one key: ``a`` ad, ``g`` game, ``b`` both, ``u``
unsure. The log is dirty; a press counts only when its code, stripped of surrounding spaces,
tabs and newlines, is exactly one of those four lower-case letters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Valid key codes and the class each one names.
CATEGORY_BY_CODE = {"a": "ad", "g": "game", "b": "both", "u": "unsure"}
STRIP_PATTERN = r"\A[ \t\r\n]+|[ \t\r\n]+\z"


def stripped_code(code: Column) -> Column:
    return F.regexp_replace(code, STRIP_PATTERN, "")


def is_valid(code: Column) -> Column:
    """True for a valid press; false for other keys and for null."""
    return F.coalesce(stripped_code(code).isin(*CATEGORY_BY_CODE), F.lit(False))


def category(code: Column) -> Column:
    """Class named by a stripped valid code."""
    expr = F.lit(None).cast("string")
    for key, name in CATEGORY_BY_CODE.items():
        expr = F.when(code == key, F.lit(name)).otherwise(expr)
    return expr


def press_order(pressed_at: Column, code: Column) -> Column:
    """Sort key whose minimum is the winning press: latest time, then smallest code."""
    return F.struct((-F.unix_micros(pressed_at)).alias("t"), code.alias("c"))
