"""Find fuzzy passages that documents share, by chaining matching seeds.

Seeds are short and long windows of words, chosen by their own hash so that edits nearby don't matter.
Occurrences of a seed are linked to its first one, never to each other. Short seeds find edited copies; a
long one leads to a document that shares a whole passage, where others hold only parts of it. For each pair
of documents, linked seeds that keep their order are chained under a gap cost with a Fenwick tree, and
each chain is aligned on the words of both texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hushline.llm.text import Words, slices, split_words, windows

SEED = 6
LONG_SEED = 26
#: One window in so many is a seed.
RATE = 7
#: Of so many windows in a row, one at least is a seed. 49 equal words therefore always hold a long one.
WINDOW = 24
#: Cost of each word between two seeds of a chain, on either side.
GAP = 0.04
#: Words that a passage can go on before its first seed and after its last.
MARGIN = 64
STEP = 64
#: Words that one edit changes at most, and the words that edits take from both texts.
EDIT = 4
EDITS = [sides for n in range(1, EDIT + 1) for sides in ((n, n), (n, n - 1), (n - 1, n))]


def _chosen(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(first word, hash) of the windows of ``size`` words that are seeds."""
    at, value = windows(words, size)
    owner = np.repeat(np.arange(len(words.first) - 1), words.counts)[at]
    seed = value < np.uint64((1 << 64) // RATE)
    before = np.append(0, np.cumsum(seed))
    last = max(len(at) - WINDOW + 1, 0)
    bare = np.flatnonzero((before[WINDOW:] == before[:last]) & (owner[WINDOW - 1 :] == owner[:last]))
    for i in range(0, len(bare), STEP * STEP):  # the smallest of each stretch without a seed
        begin = bare[i : i + STEP * STEP]
        seed[begin + value[begin[:, None] + np.arange(WINDOW)].argmin(1)] = True
    return at[seed], value[seed]


def _seeds(docs: DataFrame) -> DataFrame:
    """Seeds (key, doc, at), linked to the first of the same batch (other, other_at) if there is one.

    Only the first occurrence in a batch keeps the seed as its key, so that a passage found in very
    many documents is spread out.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            parts = []
            for begin, end, data, offsets in slices(batch.column(1)):
                words = split_words(data, offsets)
                for size in (SEED, LONG_SEED):
                    at, value = _chosen(words, size)
                    text = np.searchsorted(words.first, at, "right") - 1
                    parts.append((value, ids[begin:end][text], at - words.first[text]))
            if not parts:
                continue
            key, doc, at = (np.concatenate(x) for x in zip(*parts))
            order = np.lexsort((at, doc, key))
            key, doc, at = key[order], doc[order], at[order]
            new = np.append(True, key[1:] != key[:-1])[: len(key)]
            first = np.flatnonzero(new)[np.cumsum(new) - 1]
            kept = new | (doc != doc[first])  # repeats within one document are no links
            key = np.where(new, key, key ^ doc.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(key[kept]), pa.array(doc[kept]), pa.array(at[kept], pa.int32()),
                 pa.array(doc[first][kept], mask=new[kept]), pa.array(at[first][kept], pa.int32(), mask=new[kept])],
                names=["key", "doc", "at", "other", "other_at"])

    return docs.mapInArrow(find, "key long, doc long, at int, other long, other_at int")


def _words(docs: DataFrame) -> DataFrame:
    """Each document (doc) with one byte for each of its words (words)."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end, data, offsets in slices(batch.column(1)):
                words = split_words(data, offsets)
                byte = (words.hashes >> np.uint64(56)).astype(np.uint8)
                column = pa.Array.from_buffers(pa.binary(), end - begin, [None, pa.py_buffer(words.first.astype(np.int32)), pa.py_buffer(byte)])
                yield pa.RecordBatch.from_arrays([batch.column(0)[begin:end], column], names=["doc", "words"])

    return docs.mapInArrow(find, "doc long, words binary").groupBy("doc").agg(F.max("words").alias("words"))


def chains(x: list[int], y: list[int]) -> list[list[int]]:
    """Chains of matches (x, y), each with rising x and y, as numbers of matches.

    A chain scores the words of its seeds less ``GAP`` for each word between them. A Fenwick tree
    over y holds the best end before each place, for every match in order of x.
    """
    order = sorted(range(len(x)), key=lambda i: (x[i], -y[i]))
    rank = {v: i + 1 for i, v in enumerate(sorted(set(y)))}
    tree: list[tuple[float, int]] = [(0.0, -1)] * (len(rank) + 1)
    score, before, root = [0.0] * len(x), [-1] * len(x), list(range(len(x)))
    for i in order:
        best, at = (0.0, -1), rank[y[i]] - 1
        while at:
            best = max(best, tree[at])
            at &= at - 1
        score[i] = float(SEED)
        if best[1] >= 0:
            j = best[1]
            steps = x[i] - x[j] + y[i] - y[j]
            gain = score[j] - GAP * steps + min(SEED, steps / 2)
            if gain > 0 and score[j] > GAP * steps:
                score[i], before[i], root[i] = gain, j, root[j]
        end, at = (score[i] + GAP * (x[i] + y[i]), i), rank[y[i]]
        while at < len(tree):
            tree[at] = max(tree[at], end)
            at += at & -at
    ends: dict[int, int] = {}
    for i in order:
        if root[i] not in ends or score[i] > score[ends[root[i]]]:
            ends[root[i]] = i
    out = []
    for i in ends.values():
        chain = [i]
        while before[chain[-1]] >= 0:
            chain.append(before[chain[-1]])
        out.append(chain[::-1])
    return out


def agreeing(a: bytes, b: bytes, i: int, j: int) -> tuple[int, int, int]:
    """(end, other end, equal words) of the stretch from words i and j on that agrees but for small edits.

    Up to ``EDIT`` words may be replaced, with one more or less on a side, if two more than that are equal after them.
    """
    equal, end, other_end = 0, i, j
    while True:
        part, other = a[i : i + STEP], b[j : j + STEP]
        n = len(part) if part == other else next((n for n, (p, q) in enumerate(zip(part, other)) if p != q), min(len(part), len(other)))
        if n:
            i, j, equal = i + n, j + n, equal + n
            end, other_end = i, j
            if n == STEP:
                continue
        for k, m in EDITS:
            size = max(k, m) + 2
            part = a[i + k : i + k + size]
            if len(part) == size and part == b[j + m : j + m + size]:
                i, j = i + k, j + m
                break
        else:
            return end, other_end, equal


def aligned(a: bytes, b: bytes, matches: list[tuple[int, int]], similarity: float) -> list[tuple[int, int, int, int]]:
    """(start, end, other start, equal words) of the passages around ``matches`` (word of a, word of b).

    Each stretch that agrees is followed to both ends. Stretches are put together as long as
    ``similarity`` of the words between their ends are equal.
    """
    back_a, back_b = a[::-1], b[::-1]
    found: list[tuple[int, int, int, int]] = []
    done = other_done = 0
    for x, y in matches:
        if x < done or y < other_done or a[x : x + SEED] != b[y : y + SEED]:
            continue
        left, other_left, before = agreeing(back_a[: len(a) - done], back_b[: len(b) - other_done], len(a) - x, len(b) - y)
        start, other_start = len(a) - left, len(b) - other_left
        done, other_done, equal = agreeing(a, b, x, y)
        equal += before
        if found and found[-1][3] + equal >= similarity * (done - found[-1][0]):
            start, _, other_start, before = found.pop()
            equal += before
        found.append((start, done, other_start, equal))
    return found


def repeated_passages(docs: DataFrame, min_words: int = 50, similarity: float = 0.8) -> DataFrame:
    """Passages of ``docs`` (doc_id, text) that an earlier document has too.

    Returns (doc_id, start, n_words, first_doc_id, first_start, n_equal): ``n_words`` words from
    ``start`` on, of which ``n_equal`` are the same, in the same order, in the first document.
    A passage found in many documents has one row for each but the first. Rows without an id, and
    texts without words, have no passages. Rows that repeat an id are one document, of which one text is
    compared. Texts may have any length. As words are compared by one byte of their hash, one passage in about
    128 takes in an unequal word at an end.
    """
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    first = F.first(F.struct("doc", "at")).over(Window.partitionBy("key").orderBy("doc", "at"))
    linked = _seeds(docs).withColumn("known", first).select(
        "doc", "at", F.coalesce("other", "known.doc").alias("other"), F.coalesce("other_at", "known.at").alias("other_at"))
    pairs = linked.where("doc <> other").groupBy("doc", "other").agg(F.collect_set(F.struct("at", "other_at")).alias("seeds"))

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for doc, other, seeds in zip(*(c.to_pylist() for c in batch.columns)):
                x, y = [s["at"] for s in seeds], [s["other_at"] for s in seeds]
                found += [(doc, other, [x[i] for i in c], [y[i] for i in c]) for c in chains(x, y)]
            columns = list(zip(*found)) or [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int32())))],
                                             names=["doc", "other", "at", "other_at"])

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for doc, other, at, other_at, a, b in zip(*(c.to_pylist() for c in batch.columns)):
                skipped, other_skipped = max(at[0] - MARGIN, 0), max(other_at[0] - MARGIN, 0)
                matches = [(x - skipped, y - other_skipped) for x, y in zip(at, other_at)]
                found += [(doc, start + skipped, end - start, other, other_start + other_skipped, equal)
                          for start, end, other_start, equal in aligned(a, b, matches, similarity)
                          if end - start >= min_words and equal >= similarity * (end - start)]
            columns = list(zip(*found)) or [[]] * 6
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["doc_id", "start", "n_words", "first_doc_id", "first_start", "n_equal"])

    chained = pairs.mapInArrow(chain, "doc long, other long, at array<int>, other_at array<int>")
    words = _words(docs)
    both = chained.join(words, "doc").select("doc", "other", "at", "other_at", _around("at").alias("own_words"))
    # With a key of its own, this join deals the texts anew. Only then can adaptive execution split the links to
    # the first of very many copies.
    both = both.withColumn("key", F.bitwise_not("other")).join(words.select(F.bitwise_not("doc").alias("key"), "words"), "key").select(
        "doc", "other", "at", "other_at", "own_words", _around("other_at").alias("other_words"))
    return both.mapInArrow(align, "doc_id long, start long, n_words long, first_doc_id long, first_start long, n_equal long").distinct()


def _around(at: str) -> F.Column:
    """The bytes of ``words`` from ``MARGIN`` words before the first seed to as many after the last."""
    begin = F.greatest(F.element_at(at, 1) - MARGIN, F.lit(0))
    return F.substring("words", begin + 1, F.element_at(at, -1) + SEED + MARGIN - begin)
