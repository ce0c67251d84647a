"""File utilities for any Hadoop-compatible file system that Spark can access."""

import re
from functools import lru_cache
from uuid import uuid4

from pyspark import SparkContext
from pyspark.sql import SparkSession


def join(folder: str, *names: str) -> str:
    """Append components to a path or URI."""
    return "/".join([str(folder).rstrip("/"), *names])


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path exists and is a file."""
    fs, hadoop_path = _locate(spark, path)
    return fs.isFile(hadoop_path)


def depth(spark: SparkSession, path: str) -> int:
    """Return the number of path components, counted from the file system root."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).depth()


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of all files under the path."""
    fs, hadoop_path = _locate(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """List the names of a directory's immediate children, in ascending order."""
    fs, hadoop_path = _locate(spark, folder)
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def find_max_name(spark: SparkSession, folder: str, pattern: str) -> str | None:
    """Return the lexicographically last name in a directory that matches a glob, or None."""
    matches = _glob_status(spark, join(escape_glob(folder), pattern))
    return matches[len(matches) - 1].getPath().getName() if matches else None


def find_names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Recursively list the relative paths under a directory whose basename matches a glob."""
    matches = []
    parent_glob = escape_glob(folder)
    base_depth = depth(spark, folder)
    while _glob_status(spark, join(parent_glob, "*")):
        for status in _glob_status(spark, join(parent_glob, pattern)):
            matches.append(
                "/".join(
                    status.getPath().toUri().getPath().split("/")[base_depth + 1 :]
                )
            )
        parent_glob = join(parent_glob, "*")
    return matches


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = _locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_file(spark: SparkSession, path: str, content: bytes) -> bool:
    """Create a small file atomically via rename. If it exists, leave it as is and return False."""
    fs, hadoop_path = _locate(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    created = not fs.exists(hadoop_path) and fs.rename(temp_path, hadoop_path)
    if not created:
        fs.delete(temp_path, False)
    return created


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. The target must not already exist."""
    (fs, source_path), (_, target_path) = _locate(spark, source), _locate(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"Could not move {source} to {target}")


def move_data_files(spark: SparkSession, source: str, target: str, label: str) -> None:
    """Recursively move Spark part files to another directory, adding a label to their names."""
    for name in list_names(spark, source):
        if not is_file(spark, join(source, name)):
            move_data_files(spark, join(source, name), join(target, name), label)
        elif name.startswith("part-"):
            # The new names sort by label, and after Spark's default part file names.
            labelled_name = name.replace("part-", f"part-v{label}-", 1)
            move(spark, join(source, name), join(target, labelled_name))


class OwnedPaths:
    """Tracks the paths created by this run, which are the only ones it may delete."""

    def __init__(self):
        self._paths: set[str] = set()

    def __contains__(self, path: str) -> bool:
        return path in self._paths

    def add(self, path: str) -> None:
        """Register a path and all of its contents as created by this run."""
        self._paths.add(path)

    def remove_if_own(self, spark: SparkSession, path: str) -> None:
        """Recursively delete the path only if this run created it."""
        if path in self._paths:
            self._paths.discard(path)
            fs, hadoop_path = _locate(spark, path)
            fs.delete(hadoop_path, True)


class TemporaryFolder:
    """A uniquely named temporary directory that is deleted on exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = join(parent, f"scratch-{uuid4().hex}")
        self._system, self._location = _locate(spark, self.path)
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the directory immediately."""
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)


def _glob_status(spark: SparkSession, pattern: str):
    fs, hadoop_path = _locate(spark, pattern)
    return fs.globStatus(hadoop_path) or []


def _locate(spark: SparkSession, path: str):
    path_class, hadoop_conf = _hadoop(spark.sparkContext)
    hadoop_path = path_class(str(path))
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


@lru_cache(maxsize=1)
def _hadoop(context: SparkContext):
    """Return the Hadoop ``Path`` class and configuration.

    Cached because resolving each segment of a class name costs a call into the JVM.
    """
    return context._jvm.org.apache.hadoop.fs.Path, context._jsc.hadoopConfiguration()
