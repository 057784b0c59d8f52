"""Corpus path conventions as column expressions.

The corpus keeps whole recordings under ``/corpus/raw/``, unsorted clips under
``/corpus/unsupervised/`` and sorted clips under ``/corpus/supervised_samples/<class>/``;
``bkp`` folders hold backup copies. Spectrum text of a clip lives under
``/corpus/supervised_samples/<class>/freqs/<clip>_freqs-labeled.txt``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RAW_PREFIX = "/corpus/raw/"
UNSUPERVISED_PREFIX = "/corpus/unsupervised/"
SUPERVISED_PREFIX = "/corpus/supervised_samples/"
BACKUP_SEGMENT = "bkp"
CLASS_PATTERN = r"supervised_samples/([^/]+)"


def file_name(path: Column) -> Column:
    """Last path segment."""
    return F.substring_index(path, "/", -1)


def strip_suffix(text: Column, suffix: str) -> Column:
    """``text`` without a final ``suffix`` (unchanged when it does not end with it)."""
    return F.when(
        text.endswith(suffix), text.substr(F.lit(1), F.length(text) - F.lit(len(suffix)))
    ).otherwise(text)


def class_folder(path: Column) -> Column:
    """The path segment right after ``supervised_samples/``, or null when there is none."""
    return F.when(path.rlike(CLASS_PATTERN), F.regexp_extract(path, CLASS_PATTERN, 1))


def is_backup(path: Column) -> Column:
    """True when some path segment equals ``bkp``."""
    return F.array_contains(F.split(path, "/"), BACKUP_SEGMENT)


def clip_id(path: Column) -> Column:
    """File name without a final ``.wav``."""
    return strip_suffix(file_name(path), ".wav")


def corpus_kind(path: Column) -> Column:
    """``raw``, ``unsupervised``, ``supervised`` or ``other`` by path prefix."""
    return (
        F.when(path.startswith(RAW_PREFIX), F.lit("raw"))
        .when(path.startswith(UNSUPERVISED_PREFIX), F.lit("unsupervised"))
        .when(path.startswith(SUPERVISED_PREFIX), F.lit("supervised"))
        .otherwise(F.lit("other"))
    )
