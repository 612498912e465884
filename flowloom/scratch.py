"""Helpers for materialising intermediate results on shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from flowloom.sources.files import HadoopFolder

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

# Writer options for intermediate tables that are about as large as the input.
ZSTD_WRITE_OPTIONS = {"compression": "zstd"}


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local sessions fall back to a temporary directory."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    if not root:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors can reach"
            )
        root = tempfile.mkdtemp(prefix="flowloom-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def checkpoint_eagerly(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` eagerly. Intended for results that are reused and small relative to their input."""
    get_checkpoint_root(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def persisted(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block. Partitions lost with an executor are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


class ScratchDirectory:
    """A uniquely named directory on shared storage, scoped to a single run.

    This is the only place where the library deletes data. When used as a context manager, it is deleted on exit.
    """

    def __init__(self, spark: SparkSession, prefix: str) -> None:
        self._root = (
            HadoopFolder(spark, get_checkpoint_root(spark))
            / f"{prefix}-{uuid.uuid4().hex}"
        )

    def __enter__(self) -> ScratchDirectory:
        return self

    def __exit__(self, *_) -> None:
        self.discard()

    def path(self, name: str) -> str:
        """Return the path of the subdirectory ``name``."""
        return (self._root / name).path

    def keep(
        self, rows: DataFrame, name: str, options: Mapping | None = None
    ) -> DataFrame:
        """Write ``rows`` to Parquet and read them back. Unlike a checkpoint, the table has a known size and can be deleted.

        ``options`` are passed to the Parquet writer.
        """
        rows.write.options(**(options or {})).parquet(self.path(name))
        return rows.sparkSession.read.schema(rows.schema).parquet(self.path(name))

    def remove(self, path: str) -> None:
        """Recursively delete a subdirectory. Raises ``ValueError`` for any path not under the scratch directory."""
        if not path.startswith(f"{self._root.path}/") or ".." in path.removeprefix(
            self._root.path
        ).split("/"):
            raise ValueError(f"{path} is not in this run's workspace")
        fs, hadoop_path = HadoopFolder(self._root.spark, path).in_hadoop()
        fs.delete(hadoop_path, True)

    def discard(self) -> None:
        """Delete the entire scratch directory. Call this only after all reads from it have finished."""
        fs, root_path = self._root.in_hadoop()
        fs.delete(root_path, True)
