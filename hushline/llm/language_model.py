"""Text scores by a log-bilinear language model trained with noise-contrastive estimation.

Every word counts in the base probability of words, from exact counts over all training texts. The
neural model predicts the next word's class from the two before it: the most frequent words are
their own classes, all others share classes by their ending. A word's probability is that of its
class times its share of the class, so the result is a probability over all words.

For two context words the exponentials factorise, ``exp(a + b) = exp(a) * exp(b)``, so a single
matrix product gives the normaliser of every pair of context classes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hushline.llm.graph import saved
from hushline.llm.text import Words, slices, split_words

CLASSES = 1024
ENDINGS = 64
DIMENSIONS = 16
NOISE = 96
#: Words whose counts are sent to every task; the counts of rarer words are joined.
MOST_SENT = 1 << 20
END = np.uint64(1) << np.uint64(63)


def _keys(words: Words) -> np.ndarray:
    """A number for each word whose lowest bits are the class of its last two bytes."""
    last = words.data[words.ends - 1].astype(np.uint64)
    before = words.data[np.maximum(words.ends - 2, words.starts)].astype(np.uint64)
    return (words.hashes & np.uint64(2**63 - ENDINGS)) | (last * np.uint64(29) + before * np.uint64(37)) % np.uint64(ENDINGS)


def _with_ends(words: Words, values: np.ndarray, end) -> tuple[np.ndarray, np.ndarray]:
    """(values, bounds) with ``end`` after the words of each text."""
    return np.insert(values, words.first[1:], end), words.first + np.arange(len(words.first))


def count_words(texts: DataFrame) -> DataFrame:
    """(key, n) of every distinct word of ``texts`` (text), and of the end of a text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [_with_ends(w := split_words(data, offsets), _keys(w), END)[0] for _, _, data, offsets in slices(batch.column(0))]
            keys, n = np.unique(np.concatenate([*parts, np.zeros(0, np.uint64)]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n, pa.int64())], names=["key", "n"])

    return texts.select(F.col("text").cast("string")).mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


@dataclass
class Vocabulary:
    """Counts of frequent words, and the class of every word."""

    tokens: int
    distinct: int
    keys: np.ndarray  # sorted
    counts: np.ndarray
    classes: np.ndarray  # of the keys
    share: np.ndarray  # base probability of each class

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key in ``keys``, -1 for others."""
        first = _first(self)
        at = first[keys >> np.uint64(44)].astype(np.int64)
        moving = np.arange(len(keys))
        while len(moving):
            moving = moving[self.keys[np.minimum(at[moving], len(self.keys) - 1)] < keys[moving]]
            moving = moving[at[moving] < len(self.keys)]
            at[moving] += 1
        at = np.minimum(at, len(self.keys) - 1)
        return np.where(self.keys[at] == keys, at, -1)

    def classes_of(self, keys: np.ndarray, at: np.ndarray) -> np.ndarray:
        return np.where(at >= 0, self.classes[at], CLASSES - ENDINGS + (keys % np.uint64(ENDINGS)).astype(np.int64))


_TABLES: dict[int, np.ndarray] = {}


def _first(vocabulary: Vocabulary) -> np.ndarray:
    """For the top bits of a key, the first place that can have it."""
    if id(vocabulary) not in _TABLES:
        _TABLES.clear()
        _TABLES[id(vocabulary)] = np.searchsorted(vocabulary.keys, np.arange((1 << 20) + 1, dtype=np.uint64) << np.uint64(44)).astype(np.int32)
    return _TABLES[id(vocabulary)]


def vocabulary(counts: DataFrame, most_sent: int = MOST_SENT) -> Vocabulary:
    """Totals of all words, and the most frequent ones as far as ``most_sent`` allows."""
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    floor, held = 1 << 20, 0
    for n, words in sorted(counts.groupBy(F.least("n", F.lit(floor)).alias("n")).count().collect(), reverse=True):
        if held and held + words > most_sent:
            break
        floor, held = n, held + words
    sent = counts.where((F.col("n") >= floor) | (F.col("key") == int(END.view(np.int64)))).toArrow()
    keys, n = sent["key"].to_numpy().view(np.uint64), sent["n"].to_numpy()
    if END not in keys:
        keys, n = np.append(keys, END), np.append(n, 0)
    order = np.argsort(keys)
    keys, n = keys[order], n[order]
    classes = CLASSES - ENDINGS + (keys % np.uint64(ENDINGS)).astype(np.int64)
    own = np.lexsort((keys, -n))
    own = own[keys[own] != END][: CLASSES - ENDINGS - 1]
    classes[own] = np.arange(1, len(own) + 1)
    classes[keys == END] = 0
    space = total[0] + total[1] + 1
    share = np.zeros(CLASSES)
    share[0], share[1 : len(own) + 1] = n[keys == END][0] + 1, n[own] + 1
    ending = F.pmod(F.col("key"), F.lit(ENDINGS)).alias("ending")
    tail = np.ones(ENDINGS)  # one for a word never seen
    for row in counts.groupBy(ending).agg(F.sum(F.col("n") + 1).alias("n")).collect():
        tail[row["ending"]] += row["n"]
    np.subtract.at(tail, (keys[own] % np.uint64(ENDINGS)).astype(np.int64), n[own] + 1)
    tail[int(END % np.uint64(ENDINGS))] -= n[keys == END][0] + (n[keys == END][0] > 0)
    share[CLASSES - ENDINGS :] = np.maximum(tail, 1)
    return Vocabulary(total[0], total[1], keys, n, classes, np.maximum(share, 0.5) / space)


def _start(seed: int = 3) -> dict[str, np.ndarray]:
    random = np.random.Generator(np.random.PCG64(seed))
    return {k: random.normal(0, scale, (CLASSES, DIMENSIONS)).astype(np.float32) for k, scale in (("one", 0.3), ("two", 0.3), ("word", 0.05))}


class NoiseContrast:
    """Stochastic gradient steps that tell the next word from words drawn by their frequency."""

    def __init__(self, share: np.ndarray) -> None:
        self.noise = share / share.sum()
        self.log_noise = np.log(NOISE * self.noise).astype(np.float32)
        self.log_share = np.log(self.noise).astype(np.float32)
        self.weights = _start()
        self.bias = np.zeros(CLASSES, np.float32)
        self.seen = {k: np.full(CLASSES, 1e-2, np.float32) for k in (*self.weights, "bias")}
        self.random = np.random.Generator(np.random.PCG64(9))

    def _update(self, name: str, rows: np.ndarray, gradients: np.ndarray, rate: float) -> None:
        total = np.zeros((CLASSES, gradients.shape[1]), np.float32)
        order = np.argsort(rows, kind="stable")
        ordered = rows[order]
        first = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
        total[ordered[first]] = np.add.reduceat(gradients[order], first)
        self.seen[name] += (total**2).mean(1)
        total *= (rate / np.sqrt(self.seen[name]))[:, None]
        if name == "bias":
            self.bias += total[:, 0]
        else:
            self.weights[name] += total

    def learn(self, one: np.ndarray, two: np.ndarray, word: np.ndarray, rate: float = 0.08) -> None:
        w = self.weights
        context = w["one"][one] + w["two"][two]
        drawn = self.random.choice(CLASSES, NOISE, p=self.noise)
        # Scores are relative to the base share, so an untrained model is the base.
        true = (context * w["word"][word]).sum(1) + self.bias[word] + self.log_share[word] - self.log_noise[word]
        false = context @ w["word"][drawn].T + (self.bias + self.log_share - self.log_noise)[drawn]
        up = 1 / (1 + np.exp(true))
        down = -1 / (1 + np.exp(-false))
        back = up[:, None] * w["word"][word] + down @ w["word"][drawn]
        self._update("word", np.append(word, drawn), np.concatenate([up[:, None] * context, down.T @ context]), rate)
        self._update("bias", np.append(word, drawn), np.append(up, down.sum(0))[:, None], rate)
        self._update("one", one, back, rate)
        self._update("two", two, back, rate)


def _contexts(ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The classes one and two words before each; before a text there are ends."""
    one, two = np.zeros_like(ids), np.zeros_like(ids)
    one[1:], two[2:] = ids[:-1], ids[:-2]
    one[bounds[:-1]] = 0
    two[bounds[:-1]] = 0
    second = bounds[:-1] + 1
    two[second[second < bounds[1:]]] = 0
    return one, two


def train(texts: DataFrame, words: Vocabulary, batch: int = 4096) -> dict[str, np.ndarray]:
    """One pass over all ``texts``: every task trains from the same start, then weights are averaged."""
    held = texts.sparkSession.sparkContext.broadcast(words)
    columns = [f"w{i}" for i in range(3 * DIMENSIONS + 1)]

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, seen = NoiseContrast(held.value.share), 0
        for rows in batches:
            for _, _, data, offsets in slices(rows.column(0)):
                found = split_words(data, offsets)
                keys, bounds = _with_ends(found, _keys(found), END)
                ids = held.value.classes_of(keys, held.value.find(keys))
                one, two = _contexts(ids, bounds)
                for i in range(0, len(ids), batch):
                    model.learn(one[i : i + batch], two[i : i + batch], ids[i : i + batch])
                seen += len(ids)
        if seen:
            values = np.concatenate([*model.weights.values(), model.bias[:, None]], 1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(CLASSES)), pa.array(np.full(CLASSES, float(seen))), *(pa.array(v) for v in values.T.astype(np.float64))],
                names=["row", "seen", *columns])

    parts = texts.select(F.col("text").cast("string")).mapInArrow(learn, "row long, seen double, " + ", ".join(f"{c} double" for c in columns))
    mean = parts.groupBy("row").agg(*(F.expr(f"sum({c} * seen) / sum(seen)").alias(c) for c in columns)).toPandas().sort_values("row")
    if mean.empty:
        return {**_start(), "word": np.zeros((CLASSES, DIMENSIONS), np.float32), "bias": np.zeros(CLASSES, np.float32)}
    values = mean[columns].to_numpy(np.float32)
    return {k: values[:, i * DIMENSIONS : (i + 1) * DIMENSIONS] for i, k in enumerate(("one", "two", "word"))} | {"bias": values[:, -1]}


@lru_cache(maxsize=1)
def _gains(held_words, held_weights) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Log probabilities relative to the base: for each context word, and for each pair to subtract."""
    w, share = held_weights.value, held_words.value.share
    one = w["one"] @ w["word"].T + w["bias"]
    two = w["two"] @ w["word"].T
    total = (np.exp(one) * (share / share.sum())).astype(np.float32) @ np.exp(two).T
    return one, two, np.log(total) + np.float32(np.log(share.sum()))


def score(docs: DataFrame, counts: DataFrame, words: Vocabulary, weights: dict[str, np.ndarray], keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` with n_tokens, n_known, train_tokens, base_score and score of every text.

    Scores are log10 probabilities; null is an empty text, which has only an end. Rare words are
    looked up by a join with ``counts``.
    """
    context = docs.sparkSession.sparkContext
    held, model = context.broadcast(words), context.broadcast(weights)
    chosen = docs.select(*keep, F.col("text").cast("string").alias("_text"))
    extra = {"_row": pa.int64(), "n_tokens": pa.int64(), "n_known": pa.int64(), "base_score": pa.float64(), "gain": pa.float64(), "_rare": pa.list_(pa.int64())}
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in chosen.schema.fields[:-1]),
                        "_row long, n_tokens long, n_known long, base_score double, gain double, _rare array<long>"])
    space = np.log10(words.tokens + words.distinct + 1)

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 36
        one_table, two_table, total = _gains(held, model)
        for batch in batches:
            for begin, end, data, offsets in slices(batch.column(batch.num_columns - 1)):
                found = split_words(data, offsets)
                keys, bounds = _with_ends(found, _keys(found), END)
                at = held.value.find(keys)
                ids = held.value.classes_of(keys, at)
                one, two = _contexts(ids, bounds)
                gain = one_table[one, ids].astype(np.float64) + two_table[two, ids] - total[one, two]
                known = held.value.counts[at] * (at >= 0)
                rare = np.flatnonzero(at < 0)
                values = [np.arange(row, row + end - begin), np.diff(bounds), np.add.reduceat(known > 0, bounds[:-1], dtype=np.int64),
                          np.add.reduceat(np.log10(known + 1.0), bounds[:-1]) - np.diff(bounds) * space, np.add.reduceat(gain, bounds[:-1]) / np.log(10)]
                rares = pa.ListArray.from_arrays(pa.array(np.searchsorted(rare, bounds), pa.int32()), pa.array(keys[rare].view(np.int64)))
                row += end - begin
                yield pa.RecordBatch.from_arrays(
                    [*(c.slice(begin, end - begin) for c in batch.columns[:-1]), *(pa.array(v, t) for v, t in zip(values, extra.values())), rares],
                    names=[*batch.schema.names[:-1], *extra])

    rows = saved(chosen.mapInArrow(scores, schema))
    rare = rows.select("_row", F.explode("_rare").alias("key")).groupBy("key", "_row").agg(F.count("*").alias("times"))
    rare = rare.join(counts, "key").groupBy("_row").agg(F.sum("times").alias("more"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("raise"))
    out = rows.drop("_rare").join(rare, "_row", "left").na.fill(0, ["more", "raise"])
    return out.select(*keep, "n_tokens", (F.col("n_known") + F.col("more")).alias("n_known"), F.lit(words.tokens).cast("long").alias("train_tokens"),
                      (F.col("base_score") + F.col("raise")).alias("base_score"), (F.col("base_score") + F.col("raise") + F.col("gain")).alias("score"))
