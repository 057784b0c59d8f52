"""Shared folders for models, metrics, sinks and streaming checkpoints.

Everything a job persists lives under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), so that any executor can read it and a lost executor loses
nothing. The folder is read from the session; the library never invents a local one.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, or an error when none is configured."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "hushline needs a shared folder: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a path every executor can reach")
    return root.rstrip("/")


@dataclass(frozen=True)
class Workspace:
    """Named sub-folders of one shared root.

    ``models`` holds saved scaler-and-classifier pipelines, ``metrics`` the append-only
    training log, ``tables`` written tables (sinks, line tables, rejects) and
    ``checkpoints`` the streaming query checkpoints.
    """

    root: str

    @classmethod
    def from_session(cls, spark: SparkSession, namespace: str = "hushline") -> "Workspace":
        return cls(f"{checkpoint_root(spark)}/{namespace}")

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    @property
    def models(self) -> str:
        return self.path("models")

    @property
    def metrics(self) -> str:
        return self.path("metrics")

    def table(self, name: str) -> str:
        return self.path("tables", name)

    def checkpoint(self, name: str) -> str:
        return self.path("checkpoints", name)

    def run_folder(self, name: str) -> str:
        """A fresh folder for one run of a job, so reruns never mix outputs."""
        return self.path("runs", f"{name}-{uuid.uuid4().hex[:12]}")

    def for_source(self, source: str, content: str = "") -> "Workspace":
        """A sub-workspace keyed by an input location, so models trained on different
        corpora never replace each other. ``content`` tells changed inputs at one location apart."""
        location = (source.rstrip("/") if "://" in source else os.path.abspath(source)) + content
        digest = hashlib.sha1(location.encode("utf-8")).hexdigest()[:12]
        return Workspace(self.path("sources", digest))
