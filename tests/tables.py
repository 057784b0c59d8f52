"""Write small invented tables in the project's layout, for tests with odd rows."""

from __future__ import annotations

import io
import os
import tempfile
import wave

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

ARROW_SCHEMAS = {
    "spectrum_lines": pa.schema([("stream_id", pa.string()), ("seq", pa.int64()),
                                 ("ts", pa.timestamp("us", tz="UTC")), ("line", pa.string())]),
    "tagged_lines": pa.schema([("path", pa.string()), ("line_no", pa.int64()), ("line", pa.string())]),
    "wav_files": pa.schema([("path", pa.string()), ("modification_time", pa.timestamp("us", tz="UTC")),
                            ("length", pa.int64()), ("content", pa.binary())]),
    "annotations": pa.schema([("clip_id", pa.string()), ("code", pa.string()),
                              ("pressed_at", pa.timestamp("us", tz="UTC"))]),
}


def new_tables_dir() -> str:
    return tempfile.mkdtemp(prefix="hushline-tables-")


def write_table(tables_dir: str, name: str, rows: list[tuple], parts: int = 1) -> str:
    """Write ``rows`` as ``<name>.parquet``: one file, or a folder of ``parts`` files."""
    schema = ARROW_SCHEMAS[name]
    columns = list(zip(*rows)) if rows else [[] for _ in schema]
    table = pa.table({f.name: pa.array(list(c), f.type) for f, c in zip(schema, columns)}, schema=schema)
    path = os.path.join(tables_dir, f"{name}.parquet")
    if parts == 1:
        pq.write_table(table, path)
    else:
        os.makedirs(path, exist_ok=True)
        bounds = np.linspace(0, len(table), parts + 1).astype(int)
        for i in range(parts):
            part = os.path.join(path, f"part-{i:05d}.parquet")
            pq.write_table(table.slice(bounds[i], bounds[i + 1] - bounds[i]), part)
            _arrive(part, i)
    return path


def _arrive(path: str, index: int) -> None:
    """Give the file a modification time that orders it as the ``index``-th arrival: file
    sources take new files oldest first."""
    stamp = 1_700_000_000 + 10 * index
    os.utime(path, (stamp, stamp))


def wav_bytes(samples: np.ndarray, rate: int) -> bytes:
    """A 16-bit PCM WAV file; ``samples`` is (frames,) or (frames, channels)."""
    x = np.asarray(samples, dtype="<i2")
    channels = 1 if x.ndim == 1 else x.shape[1]
    buf = io.BytesIO()
    with wave.open(buf, "wb") as w:
        w.setnchannels(channels)
        w.setsampwidth(2)
        w.setframerate(rate)
        w.writeframes(x.tobytes())
    return buf.getvalue()


def append_part(tables_dir: str, name: str, rows: list[tuple], index: int) -> str:
    """Add one Parquet file to the folder form of table ``name`` (as new data arrives)."""
    schema = ARROW_SCHEMAS[name]
    columns = list(zip(*rows)) if rows else [[] for _ in schema]
    table = pa.table({f.name: pa.array(list(c), f.type) for f, c in zip(schema, columns)}, schema=schema)
    folder = os.path.join(tables_dir, f"{name}.parquet")
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, f"part-{index:05d}.parquet")
    pq.write_table(table, path)
    _arrive(path, index)
    return path
