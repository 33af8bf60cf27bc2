"""File system helpers and scratch directories on storage shared by all executors."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial
from itertools import accumulate
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from fieldlake.session import run_concurrently

Key = TypeVar("Key")


class HadoopFiles:
    """Hadoop FileSystem wrapper for small-file operations that Spark's readers and writers do not provide."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(root).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last file name matching a glob pattern, or None if nothing matches."""
        statuses = self._system.globStatus(self._path(pattern))
        return statuses[len(statuses) - 1].getPath().getName() if statuses else None

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the files and directories matching a glob pattern."""
        return [
            status.getPath().getName()
            for status in self._system.globStatus(self._path(pattern)) or ()
        ]

    def paths_in(self, folder: str, pattern: str) -> list[str]:
        """Return the relative paths under `folder` matching a glob pattern, which may span several levels."""
        depth = pattern.count("/") + 1
        statuses = self._system.globStatus(self._path(f"{folder}/{pattern}")) or ()
        return [
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        ]

    def exists(self, path: str) -> bool:
        """Return whether the file or directory exists."""
        return self._system.exists(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the fully qualified URI, `scheme://authority/path`, which resolves the same way on every node."""
        uri = self._system.makeQualified(self._path(path)).toUri()
        return f"{uri.getScheme()}://{uri.getAuthority() or ''}{uri.getPath()}"

    def size(self, path: str) -> int:
        """Return the file size in bytes."""
        return self._system.getFileStatus(self._path(path)).getLen()

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a text file atomically. Raise `FileExistsError` rather than overwrite an existing file."""
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}.draft")
        target_path = self._path(path)
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._system.exists(target_path) or not self._system.rename(
            temp_path, target_path
        ):
            self._system.delete(temp_path, False)
            raise FileExistsError(path)


class ScratchFolders(HadoopFiles):
    """Tracks the scratch directories owned by one operation. The library never deletes any other directory."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self._made: list[str] = []

    def new(self, prefix: str) -> str:
        """Allocate and track a unique path made of `prefix` and a random suffix."""
        path = prefix + uuid.uuid4().hex
        self._made.append(path)
        return path

    def discard(self) -> None:
        """Delete all directories allocated by `new`."""
        for path in self._made:
            self._system.delete(self._path(path), True)

    def discard_among(self, paths: Sequence[str]) -> list[str]:
        """Delete the given paths that are at or under a directory allocated by `new`, and return the rest."""
        owned_paths, skipped_paths = set(self._made), []
        for path in paths:
            if owned_paths.isdisjoint(accumulate(path.split("/"), "{}/{}".format)):
                skipped_paths.append(path)
            else:
                self._system.delete(self._path(path), True)
        return skipped_paths


def is_local_session(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, where all tasks share one machine and one JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shared_root(spark: SparkSession) -> str:
    """The folder that `spark.checkpoint.dir` names. Only a local session may leave that unset."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir.rstrip("/")
    if not is_local_session(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="fieldlake-"))
    return sc.getCheckpointDir()


def qualified(spark: SparkSession, path: str) -> str:
    """Resolve a Spark path to a fully qualified URI, for code that opens files without Spark."""
    return HadoopFiles(spark, path).qualified(path)


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under `shared_root`."""
    return f"{shared_root(spark)}/fieldlake/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a new shared directory for intermediate tables, and delete it on exit."""
    root = shared_root(spark)
    scratch_dirs = ScratchFolders(spark, root)
    try:
        yield scratch_dirs.new(f"{root}/fieldlake/scratch-")
    finally:
        scratch_dirs.discard()


def write_and_reload(
    rows: DataFrame, path: str, options: Mapping[str, int] | None = None
) -> DataFrame:
    """Write a DataFrame to a new Parquet table with the given writer `options`, and read it back."""
    rows.write.options(**(options or {})).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(
    rows: DataFrame, folder: str | None = None, options: Mapping[str, int] | None = None
) -> DataFrame:
    """Materialize a DataFrame as Parquet under `folder` (default: `shared_root`), and read it back.

    Unlike caching, this survives executor loss. Unlike `checkpoint()`, it allows column pruning in
    downstream reads and gives the optimizer accurate size statistics.
    """
    return write_and_reload(
        rows,
        (
            f"{folder}/{uuid.uuid4().hex}"
            if folder
            else new_scratch_path(rows.sparkSession, "table")
        ),
        options,
    )


def materialize_all(
    spark: SparkSession, tables: Mapping[Key, DataFrame], folder: str
) -> dict[Key, DataFrame]:
    """Run `materialize` on several DataFrames concurrently."""
    return dict(
        zip(
            tables,
            run_concurrently(
                spark, *(partial(materialize, df, folder) for df in tables.values())
            ),
        )
    )


def materialize_derived(
    rows: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Materialize the result of a `transform` that scans its input several times.

    The input is materialized to a scratch directory, which is deleted once the result is written.
    """
    with scratch_folder(rows.sparkSession) as scratch_dir:
        return materialize(transform(materialize(rows, scratch_dir)))
