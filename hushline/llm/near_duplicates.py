"""Near-duplicate documents: b-bit MinHash signatures joined under a Hamming distance.

A document is the set of its distinct word shingles. Its signature has one byte for each of
``chunks * CHUNK`` MinHash functions. By the pigeonhole principle, two signatures that differ in
fewer than ``2 * chunks`` places have a chunk with at most one difference, so a key for every chunk
with one place left out brings all such pairs together (more distant pairs mostly too). Pairs are
then confirmed on their full shingle sets.

No pair is ever emitted for its own sake. All members of a key's bucket go to the cluster of the
bucket's smallest member, where sets are compared in bounded blocks and only a spanning forest of
confirmed links leaves the task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hushline.llm.graph import components, runs, saved
from hushline.llm.text import MOST_TEXTS, mixed, slices, split_words, windows

CHUNK = 6
#: Members of a cluster that are compared with each other, or with as many others, in one group.
BLOCK = 2048
#: Chance at most that a pair just at the threshold shares no key.
MISSED = 1e-5
_ELEMENT = np.uint64(MOST_TEXTS.bit_length() - 1)


def chunks_for(similarity: float) -> int:
    """Chunks so that a pair of this similarity is missed with a chance below ``MISSED``."""
    near = similarity**CHUNK + CHUNK * (1 - similarity) * similarity ** (CHUNK - 1)
    return max(4, math.ceil(math.log(MISSED) / math.log(1 - near))) if near < 1 else 4


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(bounds, elements): the sorted distinct shingles of each text as 48-bit hashes.

    A text of fewer than ``size`` words is one shingle; without words it has none.
    """
    words = split_words(data, offsets)
    at, value = windows(words, size)
    owner = words.owner[at]
    for i in np.flatnonzero((words.counts > 0) & (words.counts < size)).tolist():
        whole = words.counts[i : i + 1].astype(np.uint64)
        for k in range(words.first[i], words.first[i + 1]):
            whole = mixed(whole + words.hashes[k : k + 1])
        owner, value = np.append(owner, i), np.append(value, whole)
    keyed = np.sort(owner.astype(np.uint64) << (np.uint64(64) - _ELEMENT) | value >> _ELEMENT)
    if len(keyed):
        keyed = keyed[np.append(True, keyed[1:] != keyed[:-1])]
    owner = (keyed >> (np.uint64(64) - _ELEMENT)).astype(np.int64)
    return np.searchsorted(owner, np.arange(len(offsets))), keyed & np.uint64((1 << 48) - 1)


def _class(bounds: np.ndarray, elements: np.ndarray) -> np.ndarray:
    """A 64-bit number for each set that depends on its elements only; 0 for empty sets."""
    out = np.zeros(len(bounds) - 1, np.uint64)
    full = np.flatnonzero(np.diff(bounds))
    if len(full):
        out[full] = mixed(np.add.reduceat(mixed(elements + np.uint64(77)), bounds[full]) + np.diff(bounds)[full].astype(np.uint64))
    return out.view(np.int64)


def _signatures(bounds: np.ndarray, elements: np.ndarray, length: int) -> np.ndarray:
    full = np.flatnonzero(np.diff(bounds))
    out = np.zeros((len(bounds) - 1, length), np.uint8)
    if len(full):
        low = (mixed(elements) >> np.uint64(32)).astype(np.uint32)
        factors = np.random.Generator(np.random.PCG64(11)).integers(1, 2**31, (length, 2), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
        for k, (factor, shift) in enumerate(factors):
            value = low * factor
            value ^= value >> np.uint32(15)
            value *= shift
            least = np.minimum.reduceat(value, bounds[full])
            out[full, k] = (least * np.uint32(2654435761)) >> np.uint32(24)
    return out


def fingerprints(docs: DataFrame, similarity: float, shingle: int = 5, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_shingles, node, signature) of every row; ``node`` is the same for equal sets."""
    length = chunks_for(similarity) * CHUNK

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end, data, offsets in slices(batch.column(1)):
                bounds, elements = shingle_sets(data, offsets, shingle)
                signature = _signatures(bounds, elements, length)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(begin, end - begin), pa.array(np.diff(bounds)), pa.array(_class(bounds, elements)),
                     pa.array([s.tobytes() for s in signature], pa.binary())],
                    names=["doc_id", "n_shingles", "node", "signature"])

    return docs.select(F.col(key).cast("long"), F.col(text).cast("string")).mapInArrow(
        make, "doc_id long, n_shingles long, node long, signature binary")


def _keys(nodes: DataFrame) -> DataFrame:
    """(key, node): for each chunk of the signature, its bytes without one of them."""

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in (batch.slice(i, 2000) for i in range(0, batch.num_rows, 2000)):
                rows = np.frombuffer(b"".join(piece.column(1).to_pylist()), np.uint8).reshape(piece.num_rows, -1)
                out = []
                for chunk in range(rows.shape[1] // CHUNK):
                    for left_out in range(CHUNK):
                        value = np.full(len(rows), chunk * CHUNK + left_out, np.uint64)
                        for k in range(CHUNK):
                            if k != left_out:
                                value = value << np.uint64(8) | rows[:, chunk * CHUNK + k]
                        out.append(mixed(value))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(out).view(np.int64)), pa.array(np.tile(piece.column(0).to_numpy(), len(out)))], names=["key", "node"])

    return nodes.select("node", "signature").mapInArrow(make, "key long, node long")


def _clusters(nodes: DataFrame) -> DataFrame:
    """(node, pivots): the smallest node of each bucket of two or more that a node is in."""
    keys = _keys(nodes)
    pivots = keys.groupBy("key").agg(F.min("node").alias("pivot"), F.count("*").alias("n")).where("n > 1").select("key", "pivot")
    return keys.join(pivots, "key").groupBy("node").agg(F.collect_set("pivot").alias("pivots"))


def _links(docs: DataFrame, nodes: DataFrame, similarity: Fraction, shingle: int, block: int) -> DataFrame:
    """Confirmed links (a, b) that span every component of similar documents."""
    clusters = saved(_clusters(nodes))
    sizes = clusters.select(F.explode("pivots").alias("pivot")).groupBy("pivot").count().where("count > 1")
    member = clusters.select("node", F.explode("pivots").alias("pivot")).join(sizes, "pivot")
    parts = F.ceil(F.col("count") / block).cast("int")
    own = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    member = member.withColumn("parts", parts).withColumn("own", own).select(
        "node", F.struct("pivot", "own", "parts").alias("place"))
    wanted = nodes.join(member.groupBy("node").agg(F.collect_list("place").alias("places")), "node").select("doc_id", "node", "places")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end, data, offsets in slices(batch.column(0)):
                bounds, elements = shingle_sets(data, offsets, shingle)
                raw = np.ascontiguousarray(elements.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6])
                same = _class(bounds, elements) == batch.column(1).slice(begin, end - begin).to_numpy()
                for i in np.flatnonzero(same).tolist():
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(1).slice(begin + i, 1), batch.column(2).slice(begin + i, 1),
                         pa.array([raw[bounds[i] : bounds[i + 1]].tobytes()], pa.binary())], names=["node", "places", "elements"])

    rows = docs.join(wanted, "doc_id").select("text", "node", "places").mapInArrow(
        sets, "node long, places array<struct<pivot: long, own: int, parts: int>>, elements binary")
    rows = rows.select("node", "elements", F.inline("places"))
    # Blocks i <= j of a cluster meet in the group (i, j).
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")
    rows = rows.select("pivot", "node", "elements", "own", other).select(
        "pivot", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "node", "elements")
    over, under = similarity.numerator, similarity.denominator

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple[int, int]] = []
        for group in runs(batches, ["pivot", "i", "j"]):
            found += _forest(group.column("node").to_numpy(), group.column("elements").to_pylist(), over, under)
            if len(found) > 10_000:
                yield _pairs(found)
                found = []
        yield _pairs(found)

    grouped = rows.repartition("pivot", "i", "j").sortWithinPartitions("pivot", "i", "j")
    return grouped.mapInArrow(confirm, "a long, b long")


def _pairs(found: list[tuple[int, int]]) -> pa.RecordBatch:
    values = np.array(found, np.int64).reshape(-1, 2)
    return pa.RecordBatch.from_arrays([pa.array(values[:, 0]), pa.array(values[:, 1])], names=["a", "b"])


def _forest(nodes: np.ndarray, raw: list[bytes], over: int, under: int) -> list[tuple[int, int]]:
    """Links that join all members with under * intersection >= over * union, without cycles.

    A set is looked up among all later members at once; members already joined are not compared.
    """
    nodes, first = np.unique(nodes, return_index=True)
    if len(nodes) < 2:
        return []
    sizes = np.array([len(raw[i]) // 6 for i in first])
    order = np.argsort(sizes, kind="stable")
    nodes, first, sizes = nodes[order], first[order], sizes[order]
    bytes_ = np.frombuffer(b"".join([raw[i] for i in first]), np.uint8).reshape(-1, 6)
    elements = np.zeros((len(bytes_), 8), np.uint8)
    elements[:, :6] = bytes_
    _, ids = np.unique(elements.view("<u8").ravel(), return_inverse=True)
    bounds = np.append(0, np.cumsum(sizes))
    marked = np.zeros(ids.max() + 1, bool)
    group = np.arange(len(nodes))
    links = []
    for i in range(len(nodes) - 1):
        # Sorted by size: later members that are too large can't be similar enough.
        last = np.searchsorted(sizes, sizes[i] * under // over, "right")
        if last <= i + 1 or (group[i + 1 : last] == group[i]).all():
            continue
        own = ids[bounds[i] : bounds[i + 1]]
        marked[own] = True
        common = np.add.reduceat(marked[ids[bounds[i + 1] : bounds[last]]], bounds[i + 1 : last] - bounds[i + 1], dtype=np.int64)
        marked[own] = False
        near = i + 1 + np.flatnonzero(under * common >= over * (sizes[i] + sizes[i + 1 : last] - common))
        for j in near.tolist():
            if group[j] != group[i]:
                group[group == group[j]] = group[i]
                links.append((int(nodes[i]), int(nodes[j])))
    return links


def near_duplicates(docs: DataFrame, similarity: str = "0.8", shingle: int = 5, block: int = BLOCK) -> DataFrame:
    """Group ``docs`` (doc_id, text) whose shingle sets have a Jaccard similarity of ``similarity``.

    Returns (doc_id, n_shingles, component_id, kept) for every row: the smallest doc_id that links
    lead to, and whether the row has it. Texts without words are linked with nothing. Rows that
    repeat a doc_id are one document with several texts. A null doc_id is never the smallest.
    """
    exact = Fraction(similarity)
    docs = docs.select("doc_id", "text")
    marks = saved(fingerprints(docs, float(exact), shingle))
    full = marks.where("n_shingles > 0")
    nodes = full.groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.first("signature").alias("signature"), F.count("*").alias("n"))
    joined = components(_links(docs, nodes, exact, shingle, block))
    least = nodes.join(joined, "node").groupBy("component").agg(F.min("doc_id").alias("least"))
    known = nodes.select("node", "doc_id", "n").join(joined.join(least, "component"), "node", "left").where("n > 1 or least is not null")
    known = known.select("node", F.coalesce("least", "doc_id").alias("component_id"))
    full = full.select("doc_id", "n_shingles", "node").join(known, "node", "left")
    empty = marks.where("n_shingles = 0").select("doc_id", "n_shingles", F.lit(None).cast("long").alias("component_id"))
    rows = full.select("doc_id", "n_shingles", "component_id").unionByName(empty)
    rows = rows.withColumn("component_id", F.coalesce("component_id", "doc_id"))
    return rows.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
