"""Small-file I/O and directory listings on any file system that Spark supports."""

from collections.abc import Iterator
from contextlib import contextmanager
from copy import copy
from hashlib import sha256
from uuid import uuid4

from pyspark.sql import SparkSession


class Location:
    """A path on a Hadoop-compatible file system. For metadata only; Spark handles data I/O."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._jvm = spark._jvm
        self._make_path = self._jvm.org.apache.hadoop.fs.Path
        self._text = str(path).rstrip("/")
        self._path = self._make_path(self._text)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> "Location":
        return self._on_same_file_system(f"{self}/{name}")

    def _on_same_file_system(self, path: str) -> "Location":
        location = copy(self)
        location._text, location._path = path, self._make_path(path)
        return location

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        """Return whether this path is a file."""
        return self._files.isFile(self._path)

    def names(self) -> list[str]:
        """Return the directory's entry names, or an empty list if this is not a directory."""
        if not self._files.isDirectory(self._path):
            return []
        # Join the paths in the JVM to avoid one Py4J call per entry.
        entries = self._files.listStatus(self._path)
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(entries)
        listing = self._jvm.scala.Predef.genericWrapArray(paths).mkString("\n")
        return [path.rpartition("/")[2] for path in listing.splitlines()]

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._files.getContentSummary(self._path).getLength()

    def file_count(self) -> int:
        """Return the number of files under this directory, or 1 for a file."""
        return self._files.getContentSummary(self._path).getFileCount()

    def fingerprint(self) -> str:
        """Return a short hash of the qualified path, size and modification time."""
        modified_time = self._files.getFileStatus(self._path).getModificationTime()
        metadata = (
            f"{self._files.makeQualified(self._path)} {self.size()} {modified_time}"
        )
        return sha256(metadata.encode()).hexdigest()[:16]

    def read_text(self) -> str:
        """Read this file as UTF-8 text."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_empty(self) -> None:
        """Create an empty file, failing if it already exists."""
        self._files.create(self._path, False).close()

    def create_with(self, text: str) -> None:
        """Create a text file via a temporary file and rename, so readers see no partial write."""
        parent_dir, _, name = self._text.rpartition("/")
        temp_file = self._on_same_file_system(f"{parent_dir}/_{name}.{uuid4().hex}")
        stream = self._files.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._files.rename(temp_file._path, self._path):
            raise FileExistsError(self._text)

    @contextmanager
    def shared_append(self) -> Iterator[dict[str, str]]:
        """Yield Spark write options that allow concurrent appends to this directory.

        Hadoop's default committer shares one staging directory among all writers and deletes it
        when any of them finishes. These options give this write its own subdirectory and skip that
        cleanup. A failed writer still deletes the whole staging directory; the others detect this
        through a sentinel file and fail rather than silently lose rows.
        """
        attempt_id = str(uuid4().int % 2**31)
        staging_dir = self / f"_temporary/{attempt_id}"
        sentinel = self / f"_temporary/{attempt_id}.witness"
        sentinel.create_empty()
        yield {
            "mapreduce.job.application.attempt.id": attempt_id,
            "mapreduce.fileoutputcommitter.cleanup.skipped": "true",
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
        }
        if not self._files.delete(sentinel._path, False):
            raise OSError(f"Another writer's failure disturbed the write to {self}")
        self._files.delete(staging_dir._path, True)

    def make_temporary_folder(self, prefix: str) -> "Location":
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        temp_dir = self / f"{prefix}-{uuid4().hex}"
        self._files.mkdirs(temp_dir._path)
        self._files.deleteOnExit(temp_dir._path)
        return temp_dir
