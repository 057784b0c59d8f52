"""Align the tokens of two tokenizers over a corpus, working on each distinct text once.

Documents are shuffled by their full text. Each distinct text is tokenised both ways and its tokens
are linked where their bytes overlap. How many documents hold a linked pair of tokens is counted with
the number of copies as weight, and the measures of a text go to all documents that have it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hushline.llm.graph import saved
from hushline.llm.segments import BytePairs, Numbered, gathered
from hushline.llm.text import sums

#: Characters of text that share one list of linked pairs.
BLOCK = 1 << 23


class Bytes:
    """The bytes of numbered strings, one after the other."""

    def __init__(self, strings: list[bytes]) -> None:
        self.data = np.frombuffer(b"".join(strings), np.uint8)
        self.first = np.append(0, np.cumsum([len(s) for s in strings], dtype=np.int64))
        self.sizes = np.diff(self.first)

    def of(self, numbers: np.ndarray) -> np.ndarray:
        return gathered(self.data, self.first, numbers)


class Pair:
    """Two tokenizers with the bytes of each of their tokens."""

    def __init__(self, first: bytes, second: bytes) -> None:
        from sentencepiece import SentencePieceProcessor

        self.a, self.b = BytePairs(first, special=False), SentencePieceProcessor(model_proto=second)
        self.a_bytes = Bytes([self.a.tokens.get(i, b"") for i in range(max(self.a.tokens) + 1)])
        self.b_bytes = Bytes([bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
                              for i in range(self.b.get_piece_size()) for piece in [self.b.id_to_piece(i)]])
        #: Each number as text, with room for what follows it.
        self.digits = Bytes([b"%d," % i for i in range(max(len(self.a_bytes.sizes), len(self.b_bytes.sizes)))])


@lru_cache(maxsize=1)
def _pair(first: bytes, second: bytes) -> Pair:
    return Pair(first, second)


def _listed(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of some lists, and where each list begins."""
    first = np.append(0, np.cumsum([len(x) for x in lists], dtype=np.int64))
    return np.fromiter(chain.from_iterable(lists), np.int64, int(first[-1])), first


def _right(ids: np.ndarray, first: np.ndarray, known: Bytes, segments: Bytes) -> np.ndarray:
    """Whether the tokens of each segment have exactly its bytes."""
    right = sums(known.sizes[ids], first) == segments.sizes
    chosen = np.flatnonzero(right)
    differs = known.of(gathered(ids, first, chosen)) != segments.of(chosen)
    return right & (np.bincount(np.repeat(chosen, segments.sizes[chosen]), differs, len(right)) == 0)


@dataclass
class Described:
    """What is known of numbered segments: ``links`` are pairs a << 32 | b, in the order of ``first``."""

    right: np.ndarray
    counts: np.ndarray
    links: np.ndarray
    first: np.ndarray
    groups: list[bytes]


def describe(pair: Pair, segments: list[str]) -> Described:
    """Align the tokens of segments, each of which begins with a space that the second tokenizer adds itself.

    Two tokens are linked if their bytes overlap. A group ends wherever both tokenizers end a token.
    """
    texts = Bytes([s.encode() for s in segments])
    a, a_first = _listed([pair.a.encode(s) for s in segments])
    b, b_first = _listed(pair.b.encode([s[1:] for s in segments], num_threads=1))
    right = _right(a, a_first, pair.a_bytes, texts) & _right(b, b_first, pair.b_bytes, texts)
    chosen = np.flatnonzero(right)
    a, b = gathered(a, a_first, chosen), gathered(b, b_first, chosen)
    n_a, n_b = np.where(right, np.diff(a_first), 0), np.where(right, np.diff(b_first), 0)
    a_first, b_first = np.append(0, np.cumsum(n_a)), np.append(0, np.cumsum(n_b))

    a_ends, b_ends = np.cumsum(pair.a_bytes.sizes[a]), np.cumsum(pair.b_bytes.sizes[b])
    low = np.searchsorted(b_ends, a_ends - pair.a_bytes.sizes[a], "right")
    high = np.searchsorted(b_ends, a_ends)
    overlaps = high - low + 1
    skipped = np.repeat(low - np.cumsum(overlaps) + overlaps, overlaps)
    links = np.repeat(a, overlaps) << 32 | b[skipped + np.arange(len(skipped))]

    a_last = b_ends[high] == a_ends if len(b) else np.zeros(0, bool)
    b_last = np.zeros(len(b), bool)
    b_last[high[a_last]] = True
    group = np.concatenate([2 * (np.cumsum(a_last) - a_last), 2 * (np.cumsum(b_last) - b_last) + 1])
    order = np.argsort(group, kind="stable")
    ids = np.concatenate([a, b])[order]
    written, ends = pair.digits.of(ids), np.cumsum(pair.digits.sizes[ids])
    after = np.concatenate([np.where(a_last, ord("|"), ord(",")), np.where(b_last, ord(";"), ord(","))])[order]
    written[ends - 1] = after
    length = sums(pair.digits.sizes[a], a_first) + sums(pair.digits.sizes[b], b_first)
    bounds, written = np.append(0, np.cumsum(length)).tolist(), written.tobytes()
    return Described(right, np.stack([n_a, n_b, sums(a_last, a_first)], 1), links, np.append(0, np.cumsum(sums(overlaps, a_first))),
                     [written[i:j] for i, j in zip(bounds, bounds[1:])])


def _block(pair: Pair, texts: list[str], copies: list[int], numbered: Numbered, parts: list[np.ndarray]) -> list[tuple]:
    """A row for each text with its segments, and one with the links of all segments and how many documents hold each pair."""
    known = describe(pair, list(numbered.numbers))
    pairs, place = np.unique(known.links, return_inverse=True)
    place = place.astype(np.min_scalar_type(len(pairs)))  # the fewest bytes that hold them
    documents = np.zeros(len(pairs), np.int64)
    rows = []
    for text, n, own in zip(texts, copies, parts):
        if not known.right[own].all():
            continue
        found = gathered(place, known.first, own)
        documents[np.unique(found)] += n
        digest = sha256()
        for i in range(0, len(own), 1 << 16):
            written = b"".join([known.groups[k] for k in own[i : i + (1 << 16)].tolist()])
            digest.update(written if i + (1 << 16) < len(own) else written[:-1])
        rows.append((sha256(text.encode()).digest(), *known.counts[own].sum(0).tolist(), len(found), digest.hexdigest(), own.astype("<i4").tobytes(), None, None, None))
    sizes = np.diff(known.first).astype("<i4")
    return [*rows, (*[None] * 6, place.tobytes(), sizes.tobytes(), pairs, documents)]


MEASURES = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"


def _texts(texts: DataFrame, first: bytes, second: bytes) -> DataFrame:
    """Aligned texts by block, as ``_block`` gives them."""
    held = texts.sparkSession.sparkContext.broadcast((first, second))
    schema = f"block long, key binary, {MEASURES}, numbers binary, sizes binary, pairs array<long>, documents array<int>"
    types = [pa.int64(), pa.binary(), *[pa.int64()] * 4, pa.string(), pa.binary(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int32())]
    names = [c.split()[0] for c in schema.split(", ")]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, block = _pair(*held.value), TaskContext.get().partitionId() << 32
        own: list[str] = []
        copies: list[int] = []
        parts: list[np.ndarray] = []
        numbered, size = Numbered(), 0

        def finished() -> Iterator[pa.RecordBatch]:
            rows = [(block, *row) for row in _block(pair, own, copies, numbered, parts)]
            for i in range(0, len(rows), 1024):
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows[i : i + 1024]), types)], names=names)

        for batch in batches:
            for text, n in zip(batch.column(0), batch.column(1)):
                own.append(text.as_py())
                copies.append(n.as_py())
                parts.append(numbered.add(" " + own[-1]))
                size += len(own[-1])
                if size >= BLOCK:
                    yield from finished()
                    own, copies, parts, numbered, size, block = [], [], [], Numbered(), 0, block + 1
        if own:
            yield from finished()

    return texts.mapInArrow(align, schema)


def _measured(key: tuple, rows: pa.Table, pairs: pa.Table) -> pa.Table:
    """The texts of a block with what the corpus-wide counts of its pairs say about their links."""
    count, best = np.zeros((2, pairs.num_rows), np.int64)
    place = pairs.column("place").to_numpy()
    count[place], best[place] = pairs.column("count").to_numpy(), pairs.column("best").to_numpy()
    links = rows.filter(pc.is_valid(rows.column("sizes")))
    texts = rows.filter(pc.is_valid(rows.column("key"))).drop_columns(["block", "sizes"])
    numbers, sizes = (links.column(c)[0].as_buffer() for c in ("numbers", "sizes"))
    first = np.append(0, np.cumsum(np.frombuffer(sizes, "<i4"), dtype=np.int64))
    place = np.frombuffer(numbers, f"<u{numbers.size // max(first[-1], 1) or 1}")
    of_segment = np.stack([sums(best[place], first), sums(count[place], first)], 1)
    totals = [of_segment[np.frombuffer(x.as_buffer(), "<i4")].sum(0) for x in texts.column("numbers")]
    n_best, count_sum = np.array(totals, np.int64).reshape(-1, 2).T
    return texts.drop_columns(["numbers"]).append_column("n_best", pa.array(n_best)).append_column("count_sum", pa.array(count_sum))


def aligned_pairs(blocks: DataFrame) -> DataFrame:
    """(a, b, count): in how many documents token a of the first tokenizer overlaps token b of the second."""
    held = blocks.where("pairs is not null").select(F.explode(F.arrays_zip("pairs", "documents")).alias("p"))
    return held.groupBy(F.col("p.pairs").alias("pair")).agg(F.sum("p.documents").alias("count")).select(
        F.shiftright("pair", 32).alias("a"), F.col("pair").bitwiseAND((1 << 32) - 1).alias("b"), "pair", "count")


def align_tokens(docs: DataFrame, first: bytes, second: bytes) -> DataFrame:
    """Token alignment measures of every row of ``docs`` (doc_id, text).

    ``first`` is the JSON file of a byte-level BPE, ``second`` the model file of a BPE with word-start
    marks. Returns doc_id, n_a and n_b (tokens), n_groups (stretches between places where both have a
    token end), n_links (pairs of tokens that overlap), n_best (links whose pair is in as many
    documents as any pair of its first token), count_sum (documents that hold a link's pair, over all
    links) and groups_sha256. Texts that are null, empty, or that either tokenizer can't give back
    byte by byte have zeros and an empty string. Repeated rows and ids each keep their row.
    """
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    texts = rows.where("text <> ''").groupBy("text").agg(F.count("*").alias("n"))
    blocks = saved(_texts(texts, first, second))
    counts = aligned_pairs(blocks)
    counts = counts.withColumn("best", (F.col("count") == F.max("count").over(Window.partitionBy("a"))).cast("long")).select("pair", "count", "best")
    places = blocks.where("pairs is not null").select(F.col("block").alias("of"), F.posexplode("pairs").alias("place", "pair")).join(counts, "pair").drop("pair")
    measures = blocks.drop("pairs", "documents").groupBy("block").cogroup(places.groupBy("of")).applyInArrow(
        _measured, f"key binary, {MEASURES}, n_best long, count_sum long")
    numbers = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    found = rows.select("doc_id", F.unhex(F.sha2("text", 256)).alias("key")).join(measures, "key", "left")
    return found.select("doc_id", *(F.coalesce(c, F.lit(0)).alias(c) for c in numbers), F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"))
