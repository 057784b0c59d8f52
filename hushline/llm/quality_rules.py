"""Quality rules kept as a ledger: each rule is evaluated once, policies are bit masks.

``measure`` reads every whole text once and returns counts. ``ledger`` turns them into one failure
bit per rule beside the measurements. A policy is a set of rules under a name and a version, so
changing which rules decide, or asking what one rule costs, never reads the texts again.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hushline.llm.text import LINE_END, WHITE_SPACE, mixed, slices, split_words, sums, windows

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
UPPER = (np.arange(256) >= 0x41) & (np.arange(256) <= 0x5A)
ASCII_LETTERS = UPPER | ((np.arange(256) >= 0x61) & (np.arange(256) <= 0x7A))
CHARACTERS = (np.arange(256) & 0xC0) != 0x80

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines",
            "n_upper", "n_letters", "n_exclamations", "n_shouted_words")

#: Rule names in bit order; only ever append, so that stored ledgers stay readable.
RULES = {
    "too_few_words": "n_words < 10",
    "repeated_windows": "100 * n_repeat_words > 20 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "duplicate_lines": "n_lines >= 4 and 10 * n_dup_lines > 3 * n_lines",
    "upper_case": "n_letters >= 20 and 10 * n_upper > 3 * n_letters",
    "exclamations": "10 * n_exclamations > n_words",
    "word_length": "word_chars < 2 * n_words or word_chars > 15 * n_words",
    "shouted_words": "5 * n_shouted_words > n_words",
}

POLICIES = {
    ("base", 1): ("too_few_words", "repeated_windows"),
    ("web", 1): ("too_few_words", "repeated_windows", "symbols", "duplicate_lines", "upper_case"),
    ("web", 2): tuple(RULES),
}


def measure(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",), text: str = "text") -> DataFrame:
    """One row per input row: the columns ``keep`` and the counts in ``MEASURES``.

    Null and empty texts have zeros. Every text is read whole; repeated rows give repeated rows.
    """
    chosen = docs.select(*keep, F.col(text).cast("string").alias("_text"))
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in chosen.schema.fields[:-1]),
                        *(f"{m} long" for m in MEASURES)])

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end, data, offsets in slices(batch.column(batch.num_columns - 1)):
                found = _counts(data, offsets)
                yield pa.RecordBatch.from_arrays(
                    [*(c.slice(begin, end - begin) for c in batch.columns[:-1]), *(pa.array(found[m], pa.int64()) for m in MEASURES)],
                    names=[*batch.schema.names[:-1], *MEASURES])

    return chosen.mapInArrow(counts, schema)


def _counts(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    words = split_words(data, offsets, lower=False)
    lines = split_words(data, offsets, LINE_END, lower=False)
    spoken = np.add.reduceat(~WHITE_SPACE[data], lines.starts, dtype=np.int64) > 0 if len(lines.starts) else np.zeros(0, bool)
    owner = lines.owner[spoken]
    by_line = np.bincount(owner, minlength=len(offsets) - 1)
    order = np.lexsort((lines.hashes[spoken], owner))
    line, text = lines.hashes[spoken][order], owner[order]
    again = (line[1:] == line[:-1]) & (text[1:] == text[:-1])
    upper, letters = UPPER[data], ASCII_LETTERS[data]
    per_word = np.stack([words.starts, words.ends], 1).ravel()
    word_upper, word_letters = sums(upper, per_word)[::2], sums(letters, per_word)[::2]
    return {
        "n_words": words.counts,
        "word_chars": words.per_text(CHARACTERS[data] & ~WHITE_SPACE[data]),
        "n_symbols": words.per_text(SYMBOLS[data]),
        "n_dup_lines": np.bincount(text[1:][again], minlength=len(offsets) - 1),
        "n_repeat_words": _repeated(words),
        "n_lines": by_line,
        "n_upper": words.per_text(upper),
        "n_letters": words.per_text(letters),
        "n_exclamations": words.per_text(data == 0x21),
        "n_shouted_words": sums((word_letters >= 2) & (word_upper == word_letters), words.first),
    }


def _repeated(words, size: int = 5) -> np.ndarray:
    """Words of each text that lie in a window of ``size`` words found twice or more in it."""
    at, value = windows(words, size)
    if not len(at):
        return np.zeros(len(words.first) - 1, np.int64)
    value = mixed(value + np.repeat(np.arange(len(words.first) - 1), words.counts)[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(value)
    same = value[order][1:] == value[order][:-1]
    again = np.zeros(len(at), bool)
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    change = np.zeros(len(words.hashes) + 1, np.int64)
    change[at[again]] += 1
    change[at[again] + size] -= 1
    return sums(np.cumsum(change)[:-1] > 0, words.first)


def ledger(measures: DataFrame) -> DataFrame:
    """Add ``failures``: bit i is set where the i-th rule of ``RULES`` fails."""
    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(F.lit(0)).cast("long") for i, rule in enumerate(RULES.values())]
    return measures.withColumn("failures", reduce(Column.bitwiseOR, bits))


def mask(policy: str, version: int) -> int:
    """The bits of a policy's rules."""
    return sum(1 << list(RULES).index(rule) for rule in POLICIES[policy, version])


def passes(policy: str, version: int) -> Column:
    """Whether a ledger row passes a policy."""
    return F.col("failures").bitwiseAND(F.lit(mask(policy, version))) == 0


def ablations(rows: DataFrame, policy: str, version: int) -> DataFrame:
    """For each rule of a policy: rows that fail it, and rows that only this rule rejects."""
    chosen = mask(policy, version)
    failed = F.col("failures").bitwiseAND(F.lit(chosen))
    sums_ = [F.struct(F.lit(rule).alias("rule"),
                      F.count_if(failed.bitwiseAND(F.lit(1 << i)) != 0).alias("n_failed"),
                      F.count_if(failed == (1 << i)).alias("n_only")) for i, rule in enumerate(RULES) if chosen >> i & 1]
    return rows.agg(F.array(*sums_).alias("r")).select(F.inline("r"))
