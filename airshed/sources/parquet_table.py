"""A plain Parquet table with idempotent writes that are safe to retry after a failure."""

import json
from collections.abc import Iterable, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from airshed.session import cached, create_local_dataframe
from airshed.sources.files import Location, append_parquet
from airshed.sources.layout import TableSpec

# Even single-bucket tables are partitioned. Spark replaces a partition only once the new files
# are complete, whereas it truncates an unpartitioned table before writing.
_BUCKET_COLUMN = "bucket"
_SPARK_STAGING_PREFIX = ".spark-staging-"

# Partition values (dates or bucket numbers) to select. None selects all partitions.
Partitions = Sequence[date | int] | None


class _PreRewriteSnapshot(NamedTuple):
    """The table's directory entries and each target partition's files before a rewrite."""

    entries: list[str]
    files: dict[str, list[str]]


class ParquetTable:
    """A single-writer table at `<root>/<name>`, readable by any Parquet reader.

    Do not mix `append_batch` with the other write methods on the same table. Writes are always
    per partition, and only to a directory that was created for this table.
    """

    def __init__(self, root: Location, spec: TableSpec):
        self.layout = spec
        self._spark = root.spark
        self._folder = root / spec.name
        self._schema_file = root / f"_schemas/{spec.name}"
        self._staging = root / f"_staging/{spec.name}"
        self._partition = spec.date_column or _BUCKET_COLUMN
        self._divided = bool(spec.date_column) or spec.buckets > 1

    def prepare(self) -> None:
        """Create the table if it does not exist, and recover any interrupted rewrite."""
        partitioning = self.layout.date_column or f"{self.layout.buckets} buckets"
        definition = f"{self.layout.ddl}\ndivided by {partitioning}\n"
        if not self._schema_file.exists():
            if self._folder.exists():
                raise FileExistsError(
                    f"{self._folder.path} was not created as a table by a job"
                )
            self._schema_file.write_text(definition)
        elif self._schema_file.read_text() != definition:
            raise ValueError(
                f"{self._folder.path} was created with other columns or partitions"
            )
        self._folder.make_folder()
        for name in self._staging.names():
            work_dir = self._staging / name
            if (work_dir / "before").exists() and not (work_dir / "settled").exists():
                self._recover(
                    _PreRewriteSnapshot(**json.loads((work_dir / "before").read_text()))
                )
                (work_dir / "settled").write_text("")

    def is_empty(self) -> bool:
        """Return whether the table has no files yet."""
        return not self._folder.names()

    def dates(self) -> list[date]:
        """Return the partition dates in ascending order."""
        return [
            date.fromisoformat(name.partition("=")[2]) for name in self._folder.names()
        ]

    def read(self, partitions: Partitions = None) -> DataFrame:
        """Read `partitions` without listing the files of any other partition."""
        if partitions is None:
            return self._read(self._folder, [""])
        existing_dirs = set(self._folder_names(partitions)) & set(self._folder.names())
        return self._read(self._folder, existing_dirs)

    def append_batch(self, df: DataFrame, batch_id: str) -> None:
        """Write a micro-batch to its own partitions, which are overwritten on replay."""
        batch_df = self._with_partition(df).withColumn("batch", F.lit(batch_id))
        self._swap_in(batch_df.write.partitionBy(self._partition, "batch"))

    def append_new(self, df: DataFrame) -> None:
        """Append rows whose key is not already in the table."""
        if self.is_empty():
            self._append(df)
            return
        with cached(self.layout.conform(df)) as df:
            join_keys = list(self.layout.key)
            # Semi-join first so Spark can broadcast a small batch and avoid shuffling the table.
            existing_df = self.read(self._partitions_of(df)).join(
                df, join_keys, "left_semi"
            )
            self._append(df.join(existing_df, join_keys, "left_anti"))

    def upsert(self, df: DataFrame, scope: DataFrame | None = None) -> None:
        """Insert `df`, replacing existing rows with matching keys.

        If `scope` is given, all existing rows that match it are deleted instead, including those
        with no replacement in `df`. `scope` must cover every row of `df` and include the column
        that determines the table's partitioning.
        """
        if self.is_empty():
            self._append(df)
            return
        with cached(self.layout.conform(df)) as df:
            if scope is None:
                merge_keys = (*self.layout.key, self.layout.date_column)
                scope = df.select(*[name for name in df.columns if name in merge_keys])
            affected_partitions = self._partitions_of(scope)
            unchanged_df = self.read(affected_partitions).join(
                scope, scope.columns, "left_anti"
            )
            self.replace(unchanged_df.unionByName(df), affected_partitions)

    def replace(self, df: DataFrame, partitions: Partitions = None) -> None:
        """Overwrite `partitions` with `df`, which may be derived from this table."""
        if self.is_empty():
            self._append(df)
        elif partitions is None:
            self._rewrite(df, self._folder.names())
        elif partitions:
            self._rewrite(df, self._folder_names(partitions))

    def _append(self, df: DataFrame) -> None:
        append_parquet(self._writer(df), self._folder.path)

    def _rewrite(self, df: DataFrame, partition_dirs: list[str]) -> None:
        """Overwrite partitions in one write. Spark stages all rows before replacing any of them."""
        snapshot = _PreRewriteSnapshot(
            self._folder.names(hidden=True), self._files_in(partition_dirs)
        )
        with self._staging.work_folder() as work_dir:
            (work_dir / "before").write_text(json.dumps(snapshot._asdict()))
            self._swap_in(self._writer(df))
            self._empty_those_passed_over(snapshot)

    def _recover(self, snapshot: _PreRewriteSnapshot) -> None:
        """Complete an interrupted rewrite if all its rows were staged; otherwise do nothing."""
        for name in set(self._folder.names(hidden=True)) - set(snapshot.entries):
            staging_dir = self._folder / name
            if (
                name.startswith(_SPARK_STAGING_PREFIX)
                and (staging_dir / "_SUCCESS").exists()
            ):
                self._swap_in(
                    self._writer(self._read(staging_dir, staging_dir.names()))
                )
        has_new_partition = not set(self._folder.names()) <= set(snapshot.entries)
        if has_new_partition or self._files_in(snapshot.files) != snapshot.files:
            self._empty_those_passed_over(snapshot)

    def _empty_those_passed_over(self, snapshot: _PreRewriteSnapshot) -> None:
        """Truncate target partitions that dynamic overwrite skipped because they got no rows."""
        for name, files in self._files_in(snapshot.files).items():
            if files and files == snapshot.files[name]:
                empty_df = create_local_dataframe(
                    self._spark, [], self.layout.ddl
                ).drop(self._partition)
                empty_df.write.parquet((self._folder / name).path, mode="overwrite")

    def _files_in(self, partition_dirs: Iterable[str]) -> dict[str, list[str]]:
        return {name: (self._folder / name).names() for name in partition_dirs}

    def _read(self, base_dir: Location, partition_dirs: Iterable[str]) -> DataFrame:
        reader = self._spark.read.schema(self.layout.ddl).option(
            "basePath", base_dir.path
        )
        paths = [f"{base_dir.path}/{name}" for name in sorted(partition_dirs)]
        return reader.parquet(*paths).select(*self.layout.columns)

    def _swap_in(self, writer: DataFrameWriter) -> None:
        dynamic_writer = writer.option("partitionOverwriteMode", "dynamic")
        dynamic_writer.parquet(self._folder.path, mode="overwrite")

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        """Build a partitioned writer. Rebalancing keeps file sizes even despite partition skew."""
        df = self._with_partition(df)
        if self._divided:
            df = df.hint("rebalance", self._partition)
        return df.write.partitionBy(self._partition)

    def _with_partition(self, df: DataFrame) -> DataFrame:
        return self.layout.conform(df).withColumn(
            self._partition, self._partition_value()
        )

    def _partition_value(self) -> Column:
        if not self._divided:
            return F.lit(0)
        if self.layout.date_column:
            return F.col(self.layout.date_column)
        return F.pmod(F.xxhash64(self.layout.key[0]), F.lit(self.layout.buckets))

    def _partitions_of(self, df: DataFrame) -> Partitions:
        """Collect the distinct partition values, bounded by the number of dates or buckets."""
        if not self._divided:
            return None
        return [
            row[0] for row in df.select(self._partition_value()).distinct().collect()
        ]

    def _folder_names(self, partitions: Partitions) -> list[str]:
        return [f"{self._partition}={value}" for value in partitions]
