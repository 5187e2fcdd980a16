"""Folder operations and small-file I/O through Spark's Hadoop FileSystem API."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import closing
from itertools import count

from pyspark.sql import DataFrame, SparkSession

# File and folder names that Spark's readers ignore.
_HIDDEN_FILES_GLOB = "{_*,.*,*._COPYING_}"


class FileSystem:
    """Wrapper around the Hadoop file system for ``root``. Methods take full paths, not paths relative to ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())
        self.root: str = self._system.makeQualified(self._path(root)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def modified_at(self, path: str) -> float:
        """Return the modification time in seconds since the epoch."""
        return self._system.getFileStatus(self._path(path)).getModificationTime() / 1000

    def children(self, folder: str) -> list[str]:
        """List the non-hidden paths directly under ``folder``, or return an empty list if it does not exist."""
        statuses = (
            self._system.listStatus(self._path(folder)) if self.exists(folder) else []
        )
        names = sorted(status.getPath().getName() for status in statuses)
        return [f"{folder}/{name}" for name in names if not name.startswith(("_", "."))]

    def hidden(self) -> Iterator[str]:
        """Yield the URIs of hidden files and folders, which Spark's readers ignore, at any depth under the root."""
        escaped_root = re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", self.root)
        for depth in count():
            level_glob = escaped_root + "/*" * depth
            if not len(self._system.globStatus(self._path(f"{level_glob}/*")) or ()):
                return
            for status in self._system.globStatus(
                self._path(f"{level_glob}/{_HIDDEN_FILES_GLOB}")
            ):
                yield status.getPath().toUri().toString()

    def make_folder(self, folder: str) -> None:
        self._system.mkdirs(self._path(folder))

    def move(self, source: str, destination: str) -> None:
        """Rename a file or folder. The destination must not exist."""
        self.make_folder(destination.rpartition("/")[0])
        if self.exists(destination):
            raise FileExistsError(f"Could not move {source}: {destination} exists")
        if not self._system.rename(self._path(source), self._path(destination)):
            raise OSError(f"Could not move {source} to {destination}")

    def remove(self, path: str) -> None:
        self._system.delete(self._path(path), True)

    def read_text(self, path: str) -> str:
        with closing(self._system.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, path: str, text: str, overwrite: bool = False) -> None:
        self.write_bytes(path, text.encode(), overwrite)

    def write_bytes(self, path: str, content: bytes, overwrite: bool = False) -> None:
        with closing(self._system.create(self._path(path), overwrite)) as stream:
            stream.write(content)


def input_files(df: DataFrame) -> list[str]:
    """Return ``df.inputFiles()``, fetched in one Py4J call instead of several per file."""
    # The URIs are percent-encoded, so a space is a safe delimiter.
    joined_uris = df.sparkSession._jvm.org.apache.hadoop.util.StringUtils.join(
        " ", df._jdf.inputFiles()
    )
    return joined_uris.split(" ") if joined_uris else []


def input_file_sizes(df: DataFrame) -> Iterator[int]:
    """Lazily yield the size in bytes of each input file of ``df``, with one lookup per file."""
    jvm = df.sparkSession._jvm
    hadoop_conf = df.sparkSession._jsc.hadoopConfiguration()
    for uri in input_files(df):
        path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(uri))
        yield path.getFileSystem(hadoop_conf).getFileStatus(path).getLen()


def basename(path: str) -> str:
    return path.rpartition("/")[2]
