"""Helpers for inspecting a job's task metrics and output files."""

import json
from collections.abc import Callable
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import SparkSession

from airshed.sources.store import Store


class JobMetrics(NamedTuple):
    rows_read: int
    rows_shuffled: int
    rows_written: int
    most_rows_shuffled_to_a_task: int
    bytes_shuffled: int
    most_rows_shuffled_by_a_task: int


def collect_job_metrics(spark: SparkSession, job: Callable[[], object]) -> JobMetrics:
    """Run `job` and aggregate the task metrics appended to the Spark event log while it runs."""
    [log_path] = Path(spark.conf.get("spark.eventLog.dir")).glob("local-*")

    def get_log_size() -> int:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return log_path.stat().st_size

    start_offset = get_log_size()
    job()
    with log_path.open("rb") as log_file:
        log_file.seek(start_offset)
        lines = log_file.read(get_log_size() - start_offset).split(b"\n")[:-1]
    tasks = [
        json.loads(line)["Task Metrics"] for line in lines if b'"Task Metrics"' in line
    ]
    shuffle_write_counts = [
        task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks
    ]
    return JobMetrics(
        sum(task["Input Metrics"]["Records Read"] for task in tasks),
        sum(shuffle_write_counts),
        sum(task["Output Metrics"]["Records Written"] for task in tasks),
        max(
            (task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks),
            default=0,
        ),
        sum(task["Shuffle Write Metrics"]["Shuffle Bytes Written"] for task in tasks),
        max(shuffle_write_counts, default=0),
    )


def list_data_files(store: Store, dir_pattern: str) -> set[Path]:
    return set(Path(store.root.path).glob(f"{dir_pattern}/*.parquet"))
