"""Hadoop file system operations that the DataFrame API does not provide."""

from __future__ import annotations

import re
from collections.abc import Collection, Iterable
from contextlib import closing
from urllib.parse import unquote

from pyspark.sql import SparkSession

# Spark's placeholder for a null value in a partition directory name.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def glob_literal(path: str) -> str:
    """Escape glob metacharacters so that `path` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class FileSystem:
    """Wrapper around the Hadoop file system for `root`: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(root).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def qualified(self, path: str) -> str:
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths that match `pattern`."""
        matches = self._fs.globStatus(self._path(pattern)) or ()
        return sorted(matches[i].getPath().toString() for i in range(len(matches)))

    def any_entry(self, directory: str) -> str | None:
        """Return any one entry in `directory` that is visible to Spark readers, without listing the rest."""
        if self.exists(directory):
            entries = self._fs.listStatusIterator(self._path(directory))
            while entries.hasNext():
                path = entries.next().getPath()
                if not path.getName().startswith(("_", ".")):
                    return path.toString()
        return None

    def labelled(
        self, directory: str, key: str, values: Collection | None = None
    ) -> dict[str | None, str]:
        """Map partition value strings to their `directory/key=value` paths, optionally filtered to `values`."""
        requested_values = (
            None
            if values is None
            else {None if value is None else str(value) for value in values}
        )
        if requested_values is not None and not requested_values:
            return {}
        # Spark escapes some characters in directory names, so use a wildcard for any that might be escaped.
        patterns = {
            re.sub(r"[^\w. -]", "*", value or "*")
            for value in requested_values or [None]
        }
        paths = self.glob(f"{glob_literal(directory)}/{key}={{{','.join(patterns)}}}")
        paths_by_value = {
            unquote(path.rpartition(f"/{key}=")[2]): path for path in paths
        }
        if NULL_PARTITION in paths_by_value:
            paths_by_value[None] = paths_by_value.pop(NULL_PARTITION)
        return {
            value: path
            for value, path in paths_by_value.items()
            if requested_values is None or value in requested_values
        }

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def touch(self, path: str) -> None:
        self._fs.createNewFile(self._path(path))

    def write_lines(self, path: str, lines: Iterable[str]) -> None:
        with closing(self._fs.create(self._path(path))) as stream:
            stream.write("\n".join(lines).encode())

    def read_lines(self, path: str) -> list[str]:
        with closing(self._fs.open(self._path(path))) as stream:
            return stream.readAllBytes().decode().split("\n")

    def move(self, path: str, destination: str) -> None:
        if not self._fs.rename(self._path(path), self._path(destination)):
            raise OSError(f"{path} could not be moved to {destination}")

    def remove(self, path: str) -> None:
        self._fs.delete(self._path(path), True)

    def remove_on_exit(self, path: str) -> None:
        self._fs.deleteOnExit(self._path(path))
