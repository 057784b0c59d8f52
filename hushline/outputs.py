"""Stored results that a rerun replaces in one step.

Each run writes a version of its own and then publishes it with an empty marker file, which is there or
isn't. Readers take the version published last. A run that dies before that leaves the old result current.
"""

from __future__ import annotations

import re
import time
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from hushline.streaming.sinks import create_marker, names


class Output:
    """A result under ``location``: versions, of which the one published last is current."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark, self.location = spark, location.rstrip("/")

    def publish(self, write: Callable[[str], None]) -> str:
        """Let ``write`` fill a new folder, make it current, and return it."""
        version = f"{time.time_ns():020}-{uuid.uuid4().hex[:8]}"
        folder = f"{self.location}/versions/{version}"
        write(folder)
        create_marker(self.spark, f"{self.location}/published/{version}")
        return folder

    def current(self) -> str | None:
        """The folder of the current version, or None before the first one."""
        published = names(self.spark, f"{self.location}/published")
        return f"{self.location}/versions/{max(published)}" if published else None


def write_files(files: DataFrame, folder: str) -> None:
    """Write each row of ``files`` (path, content) as a file of its own below ``folder``.

    Tasks write them, and a task that runs again writes the same files. Paths can't lead out of the folder.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target, base = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for path, content in zip(*batch.columns):
                inside = re.sub(r"(?<![^/])\.\.?(?![^/])", lambda dots: dots[0].replace(".", "%2E"), path.as_py().lstrip("/"))
                place = f"{base}/{inside}"
                target.create_dir(place.rsplit("/", 1)[0], recursive=True)
                with target.open_output_stream(place) as out:
                    out.write(content.as_buffer())
        yield from ()

    files.select("path", "content").mapInArrow(write, "done boolean").count()
