"""Words of whole text columns as NumPy arrays, without one Python object per word.

An Arrow string column is one byte buffer with offsets. Words are found by looking every byte up
in a 256-entry separator table, and each gets a 64-bit hash that is the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 18
#: Texts of a slice at most, so that their numbers fit into 16 bits.
MOST_TEXTS = 1 << 16
#: Words (or lines) of more bytes are hashed one by one.
LONG_WORD = 48

WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True

#: Everything below 0x80 but digits and lower-case letters.
NOT_ALPHANUMERIC = np.zeros(256, bool)
NOT_ALPHANUMERIC[:0x80] = True
NOT_ALPHANUMERIC[0x30:0x3A] = False
NOT_ALPHANUMERIC[0x61:0x7B] = False

LINE_END = np.zeros(256, bool)
LINE_END[0x0A] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
#: Keeps the first n bytes of a little-endian 64-bit piece.
_FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all their bits."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


@dataclass
class Words:
    """Words of several texts in order; text ``i`` owns words ``first[i]`` to ``first[i + 1]``."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def owner(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """Sums of a value of each byte over each text."""
        return sums(flags, self.offsets)


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between consecutive ``bounds``; 0 for empty stretches."""
    total = np.zeros(len(values) + 1, np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]


def slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, offsets) of stretches of whole texts of about ``size`` bytes.

    A longer text is a stretch of its own. Null is an empty text.
    """
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return
    _, places, values = column.buffers()
    offsets = np.frombuffer(places, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(values, np.uint8) if values and values.size else np.zeros(0, np.uint8)
    begin = 0
    while begin < len(column):
        end = int(np.searchsorted(offsets, offsets[begin] + size, "right")) - 1
        end = min(max(end, begin + 1), len(column), begin + MOST_TEXTS)
        yield begin, end, data[offsets[begin] : offsets[end]], offsets[begin : end + 1] - offsets[begin]
        begin = end


def split_words(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = WHITE_SPACE, lower: bool = True) -> Words:
    """Words of the texts in ``data``: longest runs of bytes that are not separators."""
    raw = data.tobytes()
    if lower:
        raw = raw.translate(LOWER.tobytes())
    raw += bytes(8)
    data = np.frombuffer(raw, np.uint8)[: len(data)]
    inside = np.frombuffer(raw.translate((~separators).tobytes()), bool)[: len(data)]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    begins[edges] = inside[edges]
    stops[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets), _hashes(raw, starts, ends - starts))


def _hashes(raw: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash words eight bytes at a time; ``raw`` has eight bytes more than its last word needs."""
    pieces = np.ndarray(len(raw) - 7, "<u8", raw, strides=(1,))
    value = lengths.astype(np.uint64)
    value = mixed(value + (pieces[starts] & _FIRST_BYTES[np.minimum(lengths, 8)]) * _MULTIPLIER)
    for i in np.flatnonzero(lengths > LONG_WORD).tolist():
        digest = blake2b(raw[starts[i] : starts[i] + lengths[i]], digest_size=8).digest()
        value[i] = int.from_bytes(digest, "little")
    longer = np.flatnonzero((lengths > 8) & (lengths <= LONG_WORD))
    done = 8
    while len(longer):
        piece = pieces[starts[longer] + done] & _FIRST_BYTES[np.minimum(lengths[longer] - done, 8)]
        value[longer] = mixed(value[longer] + piece * _MULTIPLIER)
        done += 8
        longer = longer[lengths[longer] > done]
    return value


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(first word, hash) of every window of ``size`` consecutive words within one text."""
    total = len(words.hashes) - size + 1
    if total <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    value = np.zeros(total, np.uint64)
    for k in range(size):
        value = value * _MULTIPLIER + words.hashes[k : k + total]
    last = np.repeat(words.first[1:], words.counts)[:total]
    at = np.flatnonzero(np.arange(total) + size <= last)
    return at, mixed(value[at])


def word_hash(word: str) -> int:
    """The hash that ``split_words`` gives to one word."""
    raw = np.frombuffer(word.encode(), np.uint8)
    return int(split_words(raw, np.array([0, len(raw)]), np.zeros(256, bool), lower=False).hashes[0])
