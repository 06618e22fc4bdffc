"""Directory and marker file utilities for any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from itertools import accumulate

from pyspark.sql import DataFrameWriter, SparkSession


def append_parquet(writer: DataFrameWriter, path: str) -> None:
    """Append to a Parquet directory.

    Writes with the same attempt ID share a temporary directory, so each write uses a unique ID.
    Otherwise it would also commit files left behind by an earlier, interrupted write.
    """
    attempt_id = uuid.uuid4().int % 2**31
    writer.option("mapreduce.job.application.attempt.id", attempt_id).parquet(
        path, mode="append"
    )


class Location:
    """A file or directory, accessed through the session's Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme that non-Spark libraries need."""
        return self._system.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._system.exists(self._path)

    def make_folder(self) -> None:
        """Create the directory and its parents if the path does not exist."""
        if not self.exists():
            self._system.mkdirs(self._path)

    def names(self, hidden: bool = False) -> list[str]:
        """Return sorted entry names. Set `hidden` to include those Spark treats as hidden."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )
        return sorted(
            name for name in names if hidden or not name.startswith(("_", "."))
        )

    def holds_less_than(self, limit_bytes: int) -> bool:
        """Return whether the files matching this path or glob total less than `limit_bytes`."""
        matches = self._system.globStatus(self._path) or ()
        sizes = (
            self._system.getContentSummary(match.getPath()).getLength()
            for match in matches
        )
        return all(total < limit_bytes for total in accumulate(sizes))

    def read_text(self) -> str:
        """Read a small file as text."""
        with closing(self._system.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, text: str) -> None:
        """Atomically create a small text file."""
        temp_file = Location(self.spark, f"{self.path}.{uuid.uuid4().hex}.draft")
        with closing(self._system.create(temp_file._path, False)) as stream:
            stream.write(text.encode())
        temp_file.move_to(self)

    def move_to(self, target: "Location") -> None:
        """Rename to `target`, which must not exist."""
        if target.exists() or not self._system.rename(self._path, target._path):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def temporary_folder(self) -> "Location":
        """Create a temporary subdirectory that is deleted when the application exits."""
        temp_dir = self._new_folder()
        self._system.deleteOnExit(temp_dir._path)
        return temp_dir

    @contextmanager
    def work_folder(self) -> Iterator["Location"]:
        """Yield a new subdirectory that is deleted on success and kept if the block raises."""
        work_dir = self._new_folder()
        yield work_dir
        # Delete top-level files first, so a marker never refers to data that is already deleted.
        for status in self._system.listStatus(work_dir._path):
            if status.isFile():
                self._system.delete(status.getPath(), False)
        self._system.delete(work_dir._path, True)

    def _new_folder(self) -> "Location":
        subdir = self / f"airshed-{uuid.uuid4().hex}"
        subdir.make_folder()
        return subdir
