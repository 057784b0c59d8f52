"""Language identification by prediction by partial matching.

Each language has a context tree over bytes up to three bytes deep. A byte's probability comes from
the longest context in which it was seen; each longer context passes on its escape probability,
and bytes that it has seen are excluded from the shorter one. The statistics are frozen after
training, so the probabilities of all contexts are laid out in one table, and the code length of a
text under every language is a sum of table entries.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hushline.llm.text import slices

#: Symbols of the trees: white space, the most frequent other bytes, and one for all rare bytes.
SYMBOLS = 48
DEPTH = 3
#: Code lengths are kept in this part of a bit.
UNIT = 256

_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[0x41:0x5B] += 32
_FOLDED[0x30:0x3A] = 0x30
_FOLDED[[*range(0x09, 0x0E)]] = 0x20
_ASCII_LETTERS = np.isin(np.arange(256), list(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"))


def _codes(data: np.ndarray, offsets: np.ndarray, symbols: bytes) -> np.ndarray:
    """The number of each byte with the three before it; a text begins after white space."""
    own = np.frombuffer(data.tobytes().translate(symbols), np.uint8)
    codes = own.astype(np.int32)
    starts = offsets[:-1]
    for k in range(1, DEPTH + 1):
        before = np.zeros(len(own), np.int32)
        before[k:] = own[:-k]
        for j in range(k):
            at = starts + j
            before[at[at < offsets[1:]]] = 0
        codes += before * SYMBOLS**k
    return codes


class LanguageModel:
    """Context counts of each language, small enough to send to every task."""

    def __init__(self, languages: list[str], weights: list[float], symbols: bytes, counts: dict[int, tuple[np.ndarray, np.ndarray]]) -> None:
        self.languages, self.weights, self.symbols, self.counts = languages, weights, symbols, counts

    def table(self) -> np.ndarray:
        """Code lengths in 1/UNIT bit by context number and language."""
        out = np.zeros((SYMBOLS ** (DEPTH + 1), len(self.languages)), np.int16)
        for i in range(len(self.languages)):
            codes, n = self.counts.get(i, (np.zeros(0, np.int64), np.zeros(0)))
            longest = np.bincount(codes, n, SYMBOLS ** (DEPTH + 1)).astype(np.float32)
            probability = np.full(SYMBOLS, 1 / SYMBOLS, np.float32)
            for depth in range(DEPTH + 1):
                seen = longest.reshape(-1, SYMBOLS ** (depth + 1)).sum(0, dtype=np.float64).astype(np.float32).reshape(-1, SYMBOLS)
                probability = _escaped(seen, np.tile(probability.reshape(-1, SYMBOLS), (SYMBOLS if depth else 1, 1)))
            out[:, i] = np.minimum(-np.log2(probability) * UNIT, 32000).ravel()
        return out


def _escaped(seen: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Probabilities of each context (row) given those of the next shorter one."""
    total, kinds = seen.sum(1, keepdims=True), (seen > 0).sum(1, keepdims=True)
    left = np.where(seen > 0, 0, shorter).sum(1, keepdims=True)
    known = seen / np.maximum(total + np.where(left > 1e-9, kinds, 0), 1)
    escape = kinds / np.maximum(total + kinds, 1)
    return np.where(total == 0, shorter, np.where(seen > 0, known, escape * shorter / np.maximum(left, 1e-9)))


def train(docs: DataFrame, sample_rows: int = 1500) -> LanguageModel:
    """Learn from ``docs`` (doc_id, text, lang); rows without a lang are ignored.

    About ``sample_rows`` documents of each language, chosen by a hash of their id, are counted in
    tasks; the driver gets the context counts only.
    """
    known = docs.where("lang is not null and text is not null")
    sizes = {r[0]: r[1] for r in known.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], [], bytes(256), {})
    share = F.create_map(*(F.lit(x) for lang in languages for x in (lang, min(1.0, sample_rows / sizes[lang]))))
    chosen = known.where((F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20)) | F.col("doc_id").isNull())
    chosen = chosen.select(F.array_position(F.array(*map(F.lit, languages)), F.col("lang")).alias("language"), "text")

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(256, np.int64)
        for batch in batches:
            for _, _, data, _ in slices(batch.column(1)):
                total += np.bincount(_FOLDED[data], minlength=256)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(256)), pa.array(total)], names=["byte", "n"])

    counted = {r[0]: r[1] for r in chosen.mapInArrow(frequencies, "byte long, n long").groupBy("byte").sum("n").collect()}
    ranked = sorted((b for b in counted if b != 0x20 and counted[b]), key=lambda b: (-counted[b], b))[: SYMBOLS - 2]
    number = np.full(256, SYMBOLS - 1, np.uint8)
    number[[0x20, *ranked]] = np.arange(len(ranked) + 1)
    symbols = number[_FOLDED].tobytes()

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end, data, offsets in slices(batch.column(1)):
                language = batch.column(0).slice(begin, end - begin).to_numpy() - 1
                codes = np.repeat(language, np.diff(offsets)) * SYMBOLS ** (DEPTH + 1) + _codes(data, offsets, symbols)
                values, n = np.unique(codes, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(values), pa.array(n)], names=["code", "n"])

    rows = chosen.mapInArrow(contexts, "code long, n long").groupBy("code").agg(F.sum("n").alias("n")).toArrow()
    code, n = rows["code"].to_numpy(), rows["n"].to_numpy()
    owner = code // SYMBOLS ** (DEPTH + 1)
    counts = {i: (code[owner == i] % SYMBOLS ** (DEPTH + 1), n[owner == i]) for i in range(len(languages))}
    total = sum(sizes.values())
    return LanguageModel(languages, [float(-np.log2(sizes[x] / total)) for x in languages], symbols, counts)


@lru_cache(maxsize=1)
def _table(held) -> np.ndarray:
    return held.value.table()


def predict(docs: DataFrame, model: LanguageModel, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """(keep, lang_pred, score) of every row by its whole text.

    The language with the shortest code wins and ``score`` is its share of the probability. Null
    texts and texts without a letter are ``und`` with score 0, as is everything without languages.
    """
    chosen = docs.select(*keep, F.col("text").cast("string").alias("_text"))
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in chosen.schema.fields[:-1]), "lang_pred string", "score double"])
    held = docs.sparkSession.sparkContext.broadcast(model)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.num_columns - 1)
            for begin, end, data, offsets in slices(texts):
                written = _written(texts.slice(begin, end - begin), data, offsets)
                lang, share = _best(held, data, offsets, written)
                yield pa.RecordBatch.from_arrays(
                    [*(c.slice(begin, end - begin) for c in batch.columns[:-1]), lang, pa.array(share)],
                    names=[*batch.schema.names[:-1], "lang_pred", "score"])

    return chosen.mapInArrow(choose, schema)


def _written(texts: pa.Array, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Whether each text has a letter of any script."""
    total = np.append(0, np.cumsum(_ASCII_LETTERS[data]))[offsets]
    out = np.diff(total) > 0
    for i in np.flatnonzero(~out & (np.diff(offsets) > 0)).tolist():
        out[i] = any(c.isalpha() for c in texts[i].as_py())
    return out


def _best(held, data: np.ndarray, offsets: np.ndarray, written: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    model = held.value
    if not model.languages or not written.any():
        return pa.array(["und"] * len(written)), np.zeros(len(written))
    full = np.flatnonzero(np.diff(offsets))
    bits = np.zeros((len(written), len(model.languages)))
    bits[full] = np.add.reduceat(_table(held)[_codes(data, offsets, model.symbols)], offsets[full], axis=0, dtype=np.int64) / UNIT
    bits += model.weights
    best = bits.argmin(1)
    share = 1 / np.exp2(np.maximum(bits.min(1, keepdims=True) - bits, -1000)).sum(1)
    names = np.array(model.languages, object)[best]
    names[~written] = "und"
    return pa.array(names, pa.string()), np.where(written, share, 0.0)
