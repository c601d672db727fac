"""Directory operations using the session's Hadoop FileSystem, so any path can be a URI.

Handles only file names, header lines and small marker files. Data is always read and written by Spark tasks.
"""

import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import SparkSession

_MAX_CONCURRENT_CALLS = 16
_FIRST_READ_BYTES = 256


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Hadoop treats the path as a literal."""
    return re.sub(r"([\\{},\[\]*?])", r"\\\1", path)


def parallel_map(func: Callable, items: Iterable) -> list:
    """Apply `func` to each item in a thread pool, since calls to remote storage are I/O-bound."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_CALLS) as pool:
        return list(pool.map(func, items))


class Folder:
    """A directory on any Hadoop-compatible file system. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._jvm = spark.sparkContext._jvm
        self._new_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        root = self._new_path(str(path))
        self._fs = root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.path = self._fs.makeQualified(root).toString().rstrip("/")

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}" if name else self.path

    def _at(self, name: str):
        return self._new_path(self / name)

    def exists(self, name: str = "") -> bool:
        """Return whether a path exists. Defaults to this directory."""
        return self._fs.exists(self._at(name))

    def is_folder(self, name: str) -> bool:
        """Return whether an existing path is a directory."""
        return self._fs.getFileStatus(self._at(name)).isDirectory()

    def make(self, name: str = "") -> None:
        """Create a directory and any missing parents. Defaults to this directory."""
        self._fs.mkdirs(self._at(name))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        statuses = self._fs.globStatus(
            self._new_path(f"{escape_glob(self.path)}/{pattern}")
        )
        if not statuses:
            return []
        # Fetch all paths from the JVM as one string, "{first,second}", to avoid several Py4J calls per path.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined_paths = getattr(
            self._jvm, "org.apache.commons.lang3.ArrayUtils"
        ).toString(paths)
        return sorted(f",{joined_paths[1:-1]}".split(f",{self.path}/")[1:])

    def move(self, source: str, target: str) -> None:
        """Move a file or directory. Fails if the target already exists."""
        destination = self._at(target)
        if self._fs.exists(destination):
            raise FileExistsError(self / target)
        parent = destination.getParent()
        if not self._fs.exists(parent):
            self._fs.mkdirs(parent)
        if not self._fs.rename(self._at(source), destination):
            raise OSError(f"could not move {self / source} to {self / target}")

    def write_text(self, name: str, text: str = "") -> None:
        """Create a small text file atomically by writing a temporary file and renaming it."""
        temp_name = f".draft-{uuid.uuid4().hex}"
        stream = self._fs.create(self._at(temp_name))
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self.move(temp_name, name)

    def read_text(self, name: str) -> str:
        """Return the contents of a small text file."""
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def first_line(self, name: str) -> str | None:
        """Return the first line, including any BOM, without reading far past it. Return None for an empty file."""
        stream = self._fs.open(self._at(name))
        buffer = b""
        try:
            while not re.search(b"[\r\n]", buffer) and (
                chunk := stream.readNBytes(len(buffer) + _FIRST_READ_BYTES)
            ):
                buffer += chunk
        finally:
            stream.close()
        return buffer.splitlines()[0].decode(errors="replace") if buffer else None

    @contextmanager
    def staging_area(self) -> Iterator[str]:
        """Create a hidden staging directory, yield its name and delete it on success.

        The directory is kept on failure, since a later run may need its files for recovery.
        """
        name = f".staging-{uuid.uuid4().hex}"
        self.make(name)
        yield name
        self._fs.delete(self._at(name), True)
