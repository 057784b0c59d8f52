"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages. Every passage is encoded, a learned gate weighs the passages, and
the weighted mean is scored. Only document labels are needed to learn the weights, so one bad
passage in a long text can decide without being marked anywhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hushline.llm.text import slices, split_words, sums

PASSAGE_WORDS = 64
WORD_BINS = 64
HIDDEN, GATES = 24, 12

_BYTES = np.arange(256)
_CLASSES = [np.isin(_BYTES, list(group)) for group in (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b"!?", b".,;:", b"|", b"#*$%&", b"<>{}[]()=/\\_@", b"'\"-", b"\n")]
_CLASSES.append(_BYTES >= 0xC0)
FEATURES = len(_CLASSES) + 3 + WORD_BINS


def passages(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(bounds, features) of all passages of each text; a text without words has one of zeros."""
    words = split_words(data, offsets)
    counts = words.counts
    number = np.maximum(-(-counts // PASSAGE_WORDS), 1)
    bounds = np.append(0, np.cumsum(number))
    inner = np.arange(bounds[-1]) - np.repeat(bounds[:-1], number)
    first = np.append(np.repeat(words.first[:-1], number) + inner * PASSAGE_WORDS, len(words.hashes))
    size = np.diff(first)
    out = np.zeros((bounds[-1], FEATURES), np.float32)
    full = np.flatnonzero(size)
    if not len(full):
        return bounds, out
    begin, end = words.starts[first[full]], words.ends[first[full] + size[full] - 1]
    length = (end - begin).astype(np.float32)
    both = np.stack([begin, end], 1).ravel()
    for k, group in enumerate(_CLASSES):
        out[full, k] = 4 * np.sqrt(sums(group[data], both)[::2] / length)
    letters = (words.ends - words.starts).astype(np.float64)
    k = len(_CLASSES)
    out[full, k] = sums(letters, first)[full] / size[full] / 8
    out[full, k + 1] = sums(letters > 20, first)[full] / size[full] * 10
    out[full, k + 2] = size[full] / PASSAGE_WORDS
    owner = np.repeat(np.arange(len(size)), size)
    bins = np.bincount(owner * WORD_BINS + (words.hashes >> np.uint64(58)).astype(np.int64), minlength=len(size) * WORD_BINS)
    out[:, k + 3 :] = np.sqrt(bins.reshape(-1, WORD_BINS) / np.maximum(size, 1)[:, None])
    return bounds, out


class AttentionModel:
    """Passage encoder, gated attention and document score."""

    def __init__(self, seed: int = 5) -> None:
        random = np.random.Generator(np.random.PCG64(seed))
        shapes = {"encode": (FEATURES, HIDDEN), "encode_bias": (HIDDEN,), "gate": (HIDDEN, GATES), "open": (HIDDEN, GATES),
                  "weigh": (GATES,), "score": (HIDDEN,), "bias": (1,)}
        self.weights = {k: (random.normal(0, shape[0] ** -0.5, shape) if "bias" not in k else np.zeros(shape)).astype(np.float32)
                        for k, shape in shapes.items()}

    def _forward(self, bounds: np.ndarray, x: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        hidden = np.tanh(x @ w["encode"] + w["encode_bias"])
        gate, opened = np.tanh(hidden @ w["gate"]), 1 / (1 + np.exp(-(hidden @ w["open"])))
        owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        raw = (gate * opened) @ w["weigh"]
        raised = np.exp(raw - np.maximum.reduceat(raw, bounds[:-1])[owner])
        attention = raised / np.add.reduceat(raised, bounds[:-1])[owner]
        document = np.add.reduceat(attention[:, None] * hidden, bounds[:-1])
        score = 1 / (1 + np.exp(-np.clip(document @ w["score"] + w["bias"], -30, 30)))
        return {"hidden": hidden, "gate": gate, "opened": opened, "owner": owner, "attention": attention, "document": document, "score": score}

    def scores(self, bounds: np.ndarray, x: np.ndarray) -> np.ndarray:
        return self._forward(bounds, x)["score"].astype(np.float64)

    def _gradients(self, bounds: np.ndarray, x: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        w, f = self.weights, self._forward(bounds, x)
        error = (f["score"] - labels) / len(labels)
        passed = np.outer(error, w["score"])[f["owner"]]
        gain = (f["hidden"] * passed).sum(1)
        attention = f["attention"]
        raw = attention * (gain - np.add.reduceat(attention * gain, bounds[:-1])[f["owner"]])
        product = np.outer(raw, w["weigh"])
        gate = product * f["opened"] * (1 - f["gate"] ** 2)
        opened = product * f["gate"] * f["opened"] * (1 - f["opened"])
        hidden = (attention[:, None] * passed + gate @ w["gate"].T + opened @ w["open"].T) * (1 - f["hidden"] ** 2)
        return {"encode": x.T @ hidden, "encode_bias": hidden.sum(0), "gate": f["hidden"].T @ gate, "open": f["hidden"].T @ opened,
                "weigh": (f["gate"] * f["opened"]).T @ raw, "score": f["document"].T @ error, "bias": error.sum(keepdims=True)}

    def fit(self, bags: list[np.ndarray], labels: np.ndarray, steps: int = 900, batch: int = 256, rate: float = 0.01, decay: float = 1e-4) -> None:
        """Adam on mini-batches of documents."""
        random = np.random.Generator(np.random.PCG64(7))
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        spread = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, steps + 1):
            chosen = random.integers(0, len(bags), min(batch, len(bags)))
            x = np.concatenate([bags[i] for i in chosen])
            bounds = np.append(0, np.cumsum([len(bags[i]) for i in chosen]))
            for k, g in self._gradients(bounds, x, labels[chosen]).items():
                g = g + decay * self.weights[k]
                mean[k] = 0.9 * mean[k] + 0.1 * g
                spread[k] = 0.99 * spread[k] + 0.01 * g * g
                now = rate * (1 - step / (steps + 1))
                self.weights[k] -= (now * mean[k] / (1 - 0.9**step) / (np.sqrt(spread[k] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = 4000) -> AttentionModel | None:
    """Learn from ``docs`` (doc_id, text) and ``labels`` (doc_id, label of 0 or 1).

    At most ``sample_rows`` labelled documents, chosen by a hash of their id, are encoded in tasks
    and brought to the driver as passage features. Null labels are ignored and repeated ones
    averaged. Without labelled documents there is no model.
    """
    chosen = (labels.where("doc_id is not null and label is not null").groupBy("doc_id").agg(F.avg("label").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end, data, offsets in slices(batch.column(1)):
                bounds, x = passages(data, offsets)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(begin, end - begin), pa.array([x[i:j].tobytes() for i, j in zip(bounds, bounds[1:])], pa.binary())],
                    names=["label", "bag"])

    rows = docs.join(F.broadcast(chosen), "doc_id").select("label", "text").mapInArrow(encode, "label double, bag binary").collect()
    if not rows:
        return None
    rows.sort()
    model = AttentionModel()
    model.fit([np.frombuffer(r.bag, np.float32).reshape(-1, FEATURES) for r in rows], np.array([r.label for r in rows]))
    return model


def score(docs: DataFrame, model: AttentionModel | None, text: str = "text") -> DataFrame:
    """Add ``score``, from 0 to 1, to every row by its whole text; 0.5 without a model."""
    names = docs.columns
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields), "score double"])

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end, data, offsets in slices(batch.column(names.index(text))):
                found = model.scores(*passages(data, offsets)) if model else np.full(end - begin, 0.5)
                yield pa.RecordBatch.from_arrays([*(c.slice(begin, end - begin) for c in batch.columns), pa.array(found)], names=[*names, "score"])

    return docs.mapInArrow(scores, schema)
