"""Directory operations using the session's Hadoop filesystems (local, HDFS, object stores)."""

import re
import uuid

from pyspark.sql import SparkSession


def _get_filesystem_and_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including its scheme, so it resolves identically on every node."""
    filesystem, path = _get_filesystem_and_path(spark, location)
    return filesystem.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at the location."""
    filesystem, path = _get_filesystem_and_path(spark, location)
    return filesystem.exists(path)


def escape_glob(location: str) -> str:
    """Escape glob metacharacters so the location is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", location)


def glob_has_matches(spark: SparkSession, glob: str) -> bool:
    """Return whether any file or directory matches the glob."""
    filesystem, path = _get_filesystem_and_path(spark, glob)
    return bool(filesystem.globStatus(path))


def expand_glob(spark: SparkSession, glob: str) -> list[str]:
    """List the paths matching a glob. Spark's readers fail on unmatched globs and log an error even on a match."""
    filesystem, path = _get_filesystem_and_path(spark, glob)
    return [status.getPath().toString() for status in filesystem.globStatus(path) or []]


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of a directory's immediate children, or an empty list if it does not exist."""
    filesystem, path = _get_filesystem_and_path(spark, directory)
    if not filesystem.exists(path):
        return []
    return sorted(status.getPath().getName() for status in filesystem.listStatus(path))


def count_files(spark: SparkSession, location: str) -> int:
    """Count a directory's non-hidden entries, or return 1 for a file. Unlike a scan, this includes empty files."""
    filesystem, path = _get_filesystem_and_path(spark, location)
    _, entries_glob = _get_filesystem_and_path(spark, f"{escape_glob(location)}/[^_.]*")
    return 1 if filesystem.isFile(path) else len(filesystem.globStatus(entries_glob))


def touch(spark: SparkSession, location: str) -> None:
    """Create an empty marker file if it does not already exist."""
    filesystem, path = _get_filesystem_and_path(spark, location)
    filesystem.createNewFile(path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. Raise `FileExistsError` rather than overwrite an existing target."""
    filesystem, source_path = _get_filesystem_and_path(spark, source)
    _, target_path = _get_filesystem_and_path(spark, target)
    if filesystem.exists(target_path):
        raise FileExistsError(target)
    filesystem.mkdirs(target_path.getParent())
    if not filesystem.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


class TemporaryFolder:
    """A new, uniquely named directory in `parent`. `remove` or exiting a `with` block deletes only this directory."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self.location = f"{parent}/run-{uuid.uuid4().hex}"
        self._filesystem, self._path = _get_filesystem_and_path(spark, self.location)
        self._filesystem.mkdirs(self._path)

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._filesystem.delete(self._path, True)

    def __enter__(self) -> str:
        return self.location

    def __exit__(self, *_exc_info) -> None:
        self.remove()
