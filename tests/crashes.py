"""Fault injection that crashes a job after each of its writes in turn."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter


class Crash(Exception):
    """Raised to simulate an application crash."""


class Crashes:
    """Injects crashes, counting Parquet writes per directory to support concurrent jobs."""

    def __init__(self):
        self._writes_left: dict[str, int] = {}

    @contextmanager
    def installed(self) -> Iterator["Crashes"]:
        original_write = DataFrameWriter.parquet

        def write_then_crash(writer, path, *args, **kwargs):
            original_write(writer, path, *args, **kwargs)
            for output_dir in filter(path.startswith, list(self._writes_left)):
                self._writes_left[output_dir] -= 1
                if self._writes_left[output_dir] == 0:
                    raise Crash

        with patch.object(DataFrameWriter, "parquet", write_then_crash):
            yield self

    def run_through(self, job: Callable[[], object], output_dir: str = "/") -> None:
        """Retry `job` until it completes, crashing attempt n after n writes to `output_dir`."""
        attempts = next(
            n for n in count(1) if not self._killed_after(n, job, output_dir)
        )
        assert attempts > 1, "the job wrote nothing"

    def _killed_after(
        self, num_writes: int, job: Callable[[], object], output_dir: str
    ) -> bool:
        self._writes_left[output_dir] = num_writes
        try:
            job()
        except Crash:
            return True
        except StreamingQueryException as exc:
            if Crash.__name__ not in str(exc):
                raise
            return True
        finally:
            del self._writes_left[output_dir]
        return False
