"""Path utilities for Hadoop-compatible file systems, and scratch storage shared across the cluster."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar
from copy import copy
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from hashmark.session import is_local

CHECKPOINT_DIR = "spark.checkpoint.dir"

_materialized: WeakKeyDictionary[DataFrame, Location] = WeakKeyDictionary()
_scope: ContextVar[list[Location]] = ContextVar("scratch_scope")


class Location:
    """A file or directory accessed with the session's Hadoop configuration. ``path`` is a fully qualified URI."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._file_system = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self.path: str = self._file_system.makeQualified(
            self._hadoop_path(path)
        ).toString()

    def __truediv__(self, name: str) -> Location:
        return self._at(f"{self.path.rstrip('/')}/{name}") if name else self

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def parent(self) -> Location:
        return self._at(self.path.rpartition("/")[0])

    def exists(self) -> bool:
        return self._file_system.exists(self._handle)

    def children(self) -> Iterator[Location]:
        """Yield directory entries, skipping those Spark treats as hidden. A missing directory yields nothing."""
        for status in (
            self._file_system.listStatus(self._handle) if self.exists() else ()
        ):
            name = status.getPath().getName()
            if not name.startswith(("_", ".")):
                yield self / name

    def has_data(self) -> bool:
        """Return whether this is a file, or a directory containing a non-hidden file at any depth."""
        return self._file_system.isFile(self._handle) or any(
            child.has_data() for child in self.children()
        )

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._file_system.getContentSummary(self._handle).getLength()

    def make_folder(self) -> None:
        self._file_system.mkdirs(self._handle)

    def move_to(self, target: Location) -> None:
        """Rename to ``target``, which must not exist."""
        destination = target._handle
        if self._file_system.exists(destination):
            raise FileExistsError(target.path)
        self._file_system.mkdirs(destination.getParent())
        if not self._file_system.rename(self._handle, destination):
            raise OSError(f"could not move {self.path} to {target.path}")

    def write_bytes(self, content: bytes) -> None:
        """Write a new file, failing if it already exists."""
        with closing(self._file_system.create(self._handle, False)) as stream:
            stream.write(bytearray(content))

    def read_bytes(self) -> bytes:
        with closing(self._file_system.open(self._handle)) as stream:
            return bytes(stream.readAllBytes())

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def read_text(self) -> str:
        return self.read_bytes().decode()

    def temporary_child(self, label: str) -> Location:
        """Create a unique subdirectory that is deleted when the application exits."""
        child = self / f"{label}-{uuid.uuid4().hex}"
        child.make_folder()
        self._file_system.deleteOnExit(child._handle)
        return child

    @property
    def _handle(self):
        return self._hadoop_path(self.path)

    def _at(self, path: str) -> Location:
        location = copy(self)
        location.path = path
        return location


def scratch_folder(spark: SparkSession, label: str) -> Location:
    """A new folder under ``spark.checkpoint.dir``, removed when the application ends.

    Only a local session may leave that setting out: a cluster needs a folder that every executor
    can reach and that outlives any one of them.
    """
    base_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    if not base_dir:
        if not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR} to a folder that all executors share"
            )
        base_dir = tempfile.gettempdir()
    return Location(spark, base_dir).temporary_child(f"hashmark-{label}")


def write_and_reload(rows: DataFrame, directory: Location) -> DataFrame:
    """Write ``rows`` to a new directory as Parquet and read them back."""
    rows.write.parquet(directory.path)
    return directory.spark.read.schema(rows.schema).parquet(directory.path)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to shared scratch storage and read them back, so they are computed only once.

    This truncates the lineage in a way that survives executor loss. Downstream steps also get column
    pruning and accurate size statistics, which Spark uses to decide whether a broadcast is safe.
    """
    scratch_dir = scratch_folder(rows.sparkSession, label)
    _scope.get([]).append(scratch_dir)
    materialized_df = write_and_reload(rows, scratch_dir / "rows")
    _materialized[materialized_df] = scratch_dir
    return materialized_df


def release(rows: DataFrame) -> None:
    """Delete the scratch directory backing ``rows``. Call this only once the data is no longer needed.

    This is a no-op for DataFrames that were not returned by ``materialize``.
    """
    scratch_dir = _materialized.pop(rows, None)
    if scratch_dir is not None:
        _delete_scratch(scratch_dir)


@contextmanager
def scratch_scope() -> Iterator[list[DataFrame]]:
    """On exit, delete data this thread materialized in the scope, except DataFrames added to the yielded list."""
    created_dirs: list[Location] = []
    results: list[DataFrame] = []
    token = _scope.set(created_dirs)
    try:
        yield results
    finally:
        _scope.reset(token)
        retained_dirs = [_materialized[df] for df in results if df in _materialized]
        for scratch_dir in created_dirs:
            if scratch_dir in retained_dirs:
                _scope.get([]).append(scratch_dir)
            else:
                _delete_scratch(scratch_dir)


def _delete_scratch(scratch_dir: Location) -> None:
    scratch_dir._file_system.delete(scratch_dir._handle, True)
