"""Directory listing, JSON I/O and atomic write helpers for any Hadoop file system.

Atomic writes rely on renaming, so like Structured Streaming checkpoints they require a file
system with atomic rename.
"""

import json
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _new_staging_path(path: str) -> str:
    """Return a unique sibling of `path`. The underscore prefix hides it from Spark's readers."""
    parent, separator, _ = path.rstrip("/").rpartition("/")
    return f"{parent}{separator}_pending-{uuid.uuid4().hex}"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def require_exists(spark: SparkSession, path: str) -> None:
    """Raise FileNotFoundError if the path does not exist."""
    if not exists(spark, path):
        raise FileNotFoundError(f"not found: {path}")


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a single file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def get_total_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of non-hidden entries, or [] if the directory is missing."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    # Concatenate in the JVM so that a long listing takes one Py4J call, not several per entry.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.listStatus(hadoop_path)
    )
    listing = spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\n")
    names = (path.rpartition("/")[2] for path in listing.splitlines())
    return sorted(name for name in names if not name.startswith(("_", ".")))


def require_no_path_overlap(spark: SparkSession, source: str, target: str) -> None:
    """Raise ValueError if overwriting `target` would delete the job's input at `source`."""

    def qualify_path(path: str) -> str:
        fs, hadoop_path = _get_fs_and_path(spark, path)
        return fs.makeQualified(hadoop_path).toString().rstrip("/") + "/"

    if qualify_path(source).startswith(qualify_path(target)):
        raise ValueError(f"writing to {target} would overwrite the input {source}")


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a small JSON document."""
    require_exists(spark, path)
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write a small JSON document atomically, so readers never see a partial write."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    _, staging_path = _get_fs_and_path(spark, _new_staging_path(path))
    stream = fs.create(staging_path)
    try:
        stream.write((json.dumps(document, indent=2) + "\n").encode())
    finally:
        stream.close()
    hadoop = spark._jvm.org.apache.hadoop.fs
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    file_context = hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf())
    file_context.rename(
        fs.makeQualified(staging_path), fs.makeQualified(hadoop_path), options
    )


def publish_once(
    spark: SparkSession, directory: str, write_fn: Callable[[str], None]
) -> bool:
    """Publish a directory atomically. Return False if it already exists.

    `write_fn` writes to a hidden staging directory, which is then renamed to the final path. A
    published directory is therefore always complete, and retrying after a crash is idempotent.
    """
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    if fs.exists(hadoop_path):
        return False
    staging_path = _new_staging_path(directory)
    write_fn(staging_path)
    if fs.exists(hadoop_path) or not fs.rename(
        _get_fs_and_path(spark, staging_path)[1], hadoop_path
    ):
        raise OSError(f"could not publish {directory}; is another job writing it?")
    return True


class FolderTracker:
    """Tracks the directories it creates, and only ever deletes those."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark, self._made = spark, set()

    def create(self, directory: str) -> str:
        """Create a directory that must not already exist, and return its path."""
        fs, hadoop_path = _get_fs_and_path(self._spark, directory)
        if fs.exists(hadoop_path):
            raise FileExistsError(directory)
        fs.mkdirs(hadoop_path)
        self._made.add(directory)
        return directory

    def remove_if_own(self, directory: str) -> None:
        """Delete the directory if this instance created it."""
        if directory in self._made:
            fs, hadoop_path = _get_fs_and_path(self._spark, directory)
            fs.delete(hadoop_path, True)
            self._made.remove(directory)


def make_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a temporary directory under `parent` that is deleted when the application exits."""
    temp_dir = f"{parent}/temporary-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, temp_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return temp_dir


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a temporary directory under `parent` that is deleted when the context exits."""
    temp_dir = make_temporary_folder(spark, parent)
    try:
        yield temp_dir
    finally:
        fs, hadoop_path = _get_fs_and_path(spark, temp_dir)
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)
