"""Rearrange texts so that a model learns to fill in their middle, and undo it.

Each text is cut at two places into prefix, middle and suffix, whose order changes. NumPy finds the
cuts of a whole batch in its UTF-8 bytes, and the parts are copied as they are, without a Python
string for each text. The inverse looks for the markers and copies the parts back. Only the columns
that this needs travel between Spark and Python.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StringType, StructType

from hushline.llm.text import slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: The order of the parts (0 prefix, 1 middle, 2 suffix) after their markers, by form.
ORDERS = {"psm": (0, 2, 1), "spm": (2, 0, 1)}
_MARKERS = (PREFIX.encode(), MIDDLE.encode(), SUFFIX.encode())
#: Bytes that are looked at at once for code points, so that a very long text needs little memory.
STEP = 1 << 20


def _column(parts: list[bytes | memoryview], offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(b"".join(parts))]).cast(pa.string())


def characters(data: np.ndarray) -> np.ndarray:
    """Where each code point of UTF-8 bytes starts."""
    steps = [begin + np.flatnonzero((data[begin : begin + STEP] & 0xC0) != 0x80) for begin in range(0, len(data), STEP)]
    return np.concatenate([np.zeros(0, np.int64), *steps])


def rearranged(data: np.ndarray, offsets: np.ndarray, low: np.ndarray, high: np.ndarray, orders: np.ndarray) -> pa.Array:
    """The texts in ``data`` cut at the bytes ``low`` and ``high`` and put in their order.

    ``orders`` has a row of part numbers for each text; -1 leaves the text plain.
    """
    raw, parts = memoryview(data), []
    bounds = np.stack([offsets[:-1], low, high, offsets[1:]], 1)
    for cuts, order in zip(bounds.tolist(), orders.tolist()):
        if order[0] < 0:
            parts.append(raw[cuts[0] : cuts[3]])
        else:
            for k in order:
                parts += _MARKERS[k], raw[cuts[k] : cuts[k + 1]]
    return _column(parts, np.append(0, np.cumsum(np.diff(offsets) + 9 * (orders[:, 0] >= 0))))


def restored(data: np.ndarray, offsets: np.ndarray, orders: np.ndarray) -> pa.Array:
    """The original texts of ``rearranged`` ones."""
    found, raw, parts = data.tobytes(), memoryview(data), []
    for begin, end, order in zip(offsets[:-1].tolist(), offsets[1:].tolist(), orders.tolist()):
        if order[0] < 0:
            parts.append(raw[begin:end])
            continue
        second = found.index(_MARKERS[order[1]], begin + 3, end)
        third = found.index(_MARKERS[order[2]], second + 3, end)
        where = dict(zip(order, (raw[begin + 3 : second], raw[second + 3 : third], raw[third + 3 : end])))
        parts += where[0], where[1], where[2]
    return _column(parts, np.append(0, np.cumsum(np.diff(offsets) - 9 * (orders[:, 0] >= 0))))


def _orders(forms: pa.Array) -> np.ndarray:
    return np.array([ORDERS.get(f, (-1, -1, -1)) for f in forms.to_pylist()], np.int64).reshape(-1, 3)


def cuts(docs: DataFrame, seed: int = 1, plain_percent: int = 10, spm_percent: int = 20, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``docs`` with n (code points), form, prefix_chars and middle_chars, by a hash of seed and id.

    A text without characters or with a marker in it stays plain, and so do ``plain_percent`` of the
    others. ``spm_percent`` of the rest begin with the suffix. Null texts are empty. Rows without an
    id share one hash, as do rows that repeat an id. Columns that have the new names are replaced.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit(""))), 256)
    h = [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)]
    content = F.coalesce(F.col(text).cast("string"), F.lit(""))
    n = F.char_length(content).cast("long")
    plain = (n == 0) | (h[2] % 100 >= 100 - plain_percent)
    for marker in (PREFIX, SUFFIX, MIDDLE):
        plain |= content.contains(marker)
    form = F.when(plain, "plain").when(h[3] % 100 < spm_percent, "spm").otherwise("psm")
    one, other = h[0] % (n + 1), h[1] % (n + 1)
    new = {"n": n, "form": form, "prefix_chars": F.when(~plain, F.least(one, other)), "middle_chars": F.when(~plain, F.abs(one - other))}
    return docs.select(*(c for c in docs.columns if c not in new), *(value.alias(name) for name, value in new.items()))


def _rearranged(content: pa.Array, forms: pa.Array, before: pa.Array, size: pa.Array) -> pa.Array:
    orders, texts = _orders(forms), [pa.array([], pa.string())]
    before, size = before.fill_null(0).to_numpy(), size.fill_null(0).to_numpy()
    for begin, end, data, offsets in slices(content):
        starts = np.append(characters(data), len(data))
        first = np.searchsorted(starts, offsets[:-1]) + before[begin:end]
        texts.append(rearranged(data, offsets, starts[first], starts[first + size[begin:end]], orders[begin:end]))
    return pa.concat_arrays(texts)


def _restored(content: pa.Array, forms: pa.Array) -> pa.Array:
    orders = _orders(forms)
    return pa.concat_arrays([pa.array([], pa.string()), *(restored(data, offsets, orders[begin:end]) for begin, end, data, offsets in slices(content))])


def _both(content: pa.Array, forms: pa.Array, before: pa.Array, size: pa.Array) -> pa.Array:
    output = _rearranged(content, forms, before, size)
    return pa.StructArray.from_arrays([output, _restored(output, forms)], ["output", "restored"])


_CUTS = ("form", "prefix_chars", "middle_chars")


def rearrange(docs: DataFrame, text: str = "text", name: str = "output") -> DataFrame:
    """``docs``, cut by ``cuts``, with the rearranged text as column ``name``, which is replaced."""
    return docs.drop(name).withColumn(name, arrow_udf(_rearranged, StringType())(F.col(text).cast("string"), *_CUTS))


def restore(docs: DataFrame, text: str = "output", name: str = "restored") -> DataFrame:
    """``docs`` with the original text as column ``name``, from the rearranged text and ``form``."""
    return docs.drop(name).withColumn(name, arrow_udf(_restored, StringType())(text, "form"))


def rearrange_and_restore(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the columns ``output`` of ``rearrange`` and ``restored`` of ``restore``.

    Both steps share one Python worker, so that every text travels to Python once.
    """
    kind = StructType().add("output", StringType()).add("restored", StringType())
    made = docs.drop("output", "restored").withColumn("_made", arrow_udf(_both, kind)(F.col(text).cast("string"), *_CUTS))
    return made.select(*(c for c in made.columns if c != "_made"), "_made.output", "_made.restored")
