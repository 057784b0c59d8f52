"""Find benchmark passages in documents with an FM-index over each shard of documents.

Every 13-word window of a benchmark item is a phrase. A shard's words become numbers, its stretches
that could hold a phrase are indexed, all phrases are searched backwards at once, and the located
occurrences are merged into spans of words to remove.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hushline.llm.fm_index import FMIndex
from hushline.llm.text import NOT_ALPHANUMERIC, slices, split_words

#: Text of a benchmark that is broadcast at a time. A larger benchmark takes several passes.
BLOCK_BYTES = 16 << 20
SHARD_BYTES = 2 << 20
_SEPARATOR, _FIRST_WORD = 1, 2


@dataclass
class Phrases:
    """Distinct windows of some benchmark items."""

    vocabulary: np.ndarray  # sorted word hashes; the i-th word has the number i + _FIRST_WORD
    known: np.ndarray  # for the top 20 bits of a hash, whether any word has them
    shortest: np.ndarray  # by word number: words in the shortest window that holds it
    words: np.ndarray
    lengths: np.ndarray
    item_bounds: np.ndarray  # window i belongs to items[item_bounds[i] : item_bounds[i + 1]]
    items: np.ndarray
    names: list[str]

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each word, 0 for words that no item has."""
        out = np.zeros(len(hashes), np.int64)
        maybe = np.flatnonzero(self.known[hashes >> np.uint64(44)])
        at = np.searchsorted(self.vocabulary, hashes[maybe])
        found = self.vocabulary[np.minimum(at, len(self.vocabulary) - 1)] == hashes[maybe]
        out[maybe[found]] = at[found] + _FIRST_WORD
        return out


def phrases(items: list[tuple[str, str]], window: int) -> Phrases | None:
    """The windows of (item_id, text) pairs; None if no item has a word."""
    raw = pa.array([text for _, text in items], pa.large_string())
    held: dict[tuple, set[int]] = {}
    for begin, end, data, offsets in slices(raw):
        words = split_words(data, offsets, NOT_ALPHANUMERIC)
        for i in range(end - begin):
            own = words.hashes[words.first[i] : words.first[i + 1]].tolist()
            for k in range(max(len(own) - window, 0) + 1 if own else 0):
                held.setdefault(tuple(own[k : k + window]), set()).add(begin + i)
    if not held:
        return None
    vocabulary = np.unique(np.array([w for phrase in held for w in phrase], np.uint64))
    known = np.zeros(1 << 20, bool)
    known[vocabulary >> np.uint64(44)] = True
    lengths = np.array([len(phrase) for phrase in held])
    words = np.zeros((len(held), window), np.int64)
    shortest = np.full(len(vocabulary) + _FIRST_WORD, window)
    for i, phrase in enumerate(held):
        own = np.searchsorted(vocabulary, np.array(phrase, np.uint64)) + _FIRST_WORD
        words[i, : len(phrase)] = own
        shortest[own] = np.minimum(shortest[own], len(phrase))
    bounds = np.append(0, np.cumsum([len(x) for x in held.values()]))
    return Phrases(vocabulary, known, shortest, words, lengths, bounds,
                   np.array([i for x in held.values() for i in sorted(x)]), [name for name, _ in items])


def _stretches(number: np.ndarray, owner: np.ndarray, shortest: np.ndarray) -> np.ndarray:
    """Words that can lie in an occurrence: the run of known words around them is long enough.

    A word that fails cuts its run, so this is repeated until nothing changes.
    """
    keep = np.flatnonzero(number)
    while len(keep):
        cut = np.append(True, (keep[1:] != keep[:-1] + 1) | (owner[keep[1:]] != owner[keep[:-1]]))
        begin = np.flatnonzero(cut)
        run = np.diff(np.append(begin, len(keep)))
        good = np.repeat(run, run) >= shortest[number[keep]]
        if good.all():
            break
        keep = keep[good]
    return keep


def _search(words, wanted: Phrases) -> tuple[np.ndarray, np.ndarray]:
    """(window number, first word) of every occurrence in the texts of ``words``."""
    number = wanted.numbers(words.hashes)
    owner = words.owner
    keep = _stretches(number, owner, wanted.shortest)
    if not len(keep):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    gap = np.flatnonzero((keep[1:] != keep[:-1] + 1) | (owner[keep[1:]] != owner[keep[:-1]])) + 1
    text = np.insert(number[keep], gap, _SEPARATOR)
    place = np.insert(keep, gap, -1)
    which, at = FMIndex(text).find(wanted.words, wanted.lengths)
    return which, place[at]


def _pass(docs: DataFrame, wanted: Phrases | None) -> DataFrame:
    """Add the occurrences of one block of items to ``starts``, ``lengths`` and ``items``."""
    held = docs.sparkSession.sparkContext.broadcast(wanted)
    schema, names = docs.schema, docs.columns

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end, data, offsets in slices(batch.column("_text"), SHARD_BYTES):
                part = batch.slice(begin, end - begin)
                columns = {n: part.column(n) for n in part.schema.names}
                columns |= _spans(split_words(data, offsets, NOT_ALPHANUMERIC), held.value, columns)
                yield pa.RecordBatch.from_arrays([columns[n] for n in names], names=names)

    return docs.mapInArrow(search, schema)


def _spans(words, wanted: Phrases | None, columns: dict) -> dict[str, pa.Array]:
    texts = len(words.first) - 1
    change = np.zeros(len(words.hashes) + 1, np.int64)
    for name, sign in (("starts", 0), ("lengths", 1)):
        values = columns["starts"].flatten().to_numpy()
        if len(values):
            owner = np.repeat(np.arange(texts), columns["starts"].value_lengths().to_numpy())
            at = words.first[owner] + values + sign * columns["lengths"].flatten().to_numpy()
            np.add.at(change, at, 1 - 2 * sign)
    items = columns["items"].to_pylist()
    if wanted is not None:
        which, at = _search(words, wanted)
        np.add.at(change, at, 1)
        np.add.at(change, at + wanted.lengths[which], -1)
        pairs = np.unique(np.stack([np.searchsorted(words.first, at, "right") - 1, which], 1), axis=0)
        for text, phrase in pairs.tolist():
            own = wanted.items[wanted.item_bounds[phrase] : wanted.item_bounds[phrase + 1]]
            items[text] = [*items[text], *(wanted.names[i] for i in own)]
    hit = np.cumsum(change)[:-1] > 0
    begins, stops = hit.copy(), hit.copy()
    begins[1:] &= ~hit[:-1]
    stops[:-1] &= ~hit[1:]
    edges = words.first[(words.first > 0) & (words.first < len(hit))]
    begins[edges], stops[edges - 1] = hit[edges], hit[edges - 1]
    begin = np.flatnonzero(begins)
    bounds = pa.array(np.searchsorted(begin, words.first), pa.int32())
    start = begin - words.first[np.searchsorted(words.first, begin, "right") - 1]
    return {
        "n_words": pa.array(words.counts, pa.int64()),
        "starts": pa.ListArray.from_arrays(bounds, pa.array(start, pa.int64())),
        "lengths": pa.ListArray.from_arrays(bounds, pa.array(np.flatnonzero(stops) + 1 - begin, pa.int64())),
        "items": pa.array([sorted(set(x)) for x in items], pa.list_(pa.string())),
    }


def _blocks(benchmark: DataFrame, window: int, size: int) -> Iterator[Phrases | None]:
    """The benchmark's phrases, for at most ``size`` bytes of text (or one item) at a time."""
    rows: list[tuple[str, str]] = []
    held = 0
    for row in benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string")).toLocalIterator():
        if row[0] is None or row[1] is None:
            continue
        if rows and held + len(row[1]) > size:
            yield phrases(rows, window)
            rows, held = [], 0
        rows.append((row[0], row[1]))
        held += len(row[1])
    yield phrases(rows, window)


def benchmark_spans(docs: DataFrame, benchmark: DataFrame, keep: tuple[str, ...] = ("doc_id",), window: int = 13,
                    block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Find every window of ``benchmark`` (item_id, text) in the whole texts of ``docs``.

    Returns, for every row, the columns ``keep``, ``n_words``, the merged spans of words inside an
    occurrence as ``starts`` (from 0) and ``lengths``, and the sorted ``items`` found. An item of
    fewer words is one window; items without an id or words are not searched. Null texts have no
    words.
    """
    empty = F.array().cast("array<long>")
    found = docs.select(*keep, F.col("text").cast("string").alias("_text"), F.lit(0).cast("long").alias("n_words"),
                        empty.alias("starts"), empty.alias("lengths"), F.array().cast("array<string>").alias("items"))
    for block in _blocks(benchmark, window, block_bytes):
        found = _pass(found, block)
    return found.drop("_text")


def contamination(found: DataFrame) -> DataFrame:
    """Add ``n_hit`` and ``contaminated``: at least a twentieth of the words lie in a span."""
    n_hit = F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)
    return found.withColumn("n_hit", n_hit).withColumn("contaminated", F.expr("n_hit > 0 and 20 * n_hit >= n_words"))
