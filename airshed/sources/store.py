"""Storage for output tables and streaming checkpoints."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from airshed.session import create_scratch_dir
from airshed.sources.files import Location
from airshed.sources.jdbc_table import Database, JdbcTable
from airshed.sources.layout import TableSpec
from airshed.sources.parquet_table import ParquetTable


class Store:
    """A root directory on shared storage, with an optional database for serving tables."""

    def __init__(
        self, spark: SparkSession, root: str, database: Database | None = None
    ):
        self.spark = spark
        self.root = Location(spark, root)
        self.database = database

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Store":
        """Create an empty store in the session's shared scratch directory."""
        return cls(spark, create_scratch_dir(spark))

    def table(
        self, spec: TableSpec, writer_name: str | None = None
    ) -> ParquetTable | JdbcTable:
        """Open or create a table for writing, registering `writer_name` as its owner if given."""
        if writer_name:
            self.claim(writer_name, spec)
        table = self._locate(spec)
        table.prepare()
        return table

    def read(self, spec: TableSpec) -> DataFrame:
        """Read a table without modifying the store."""
        return self._locate(spec).read()

    def claim(self, writer_name: str, *specs: TableSpec) -> None:
        """Register a writer as the permanent, exclusive owner of the given tables.

        Raises without registering any table if one already has a different owner. Two streams
        appending the same messages to a table would double-count them.
        """
        for spec in specs:
            owner = self.settled(f"writer_of_{spec.name}")
            if owner not in (None, writer_name):
                raise ValueError(
                    f"{spec.name} is kept by {owner}, so {writer_name} may not write it"
                )
        for spec in specs:
            self.settle(f"writer_of_{spec.name}", lambda: writer_name)

    def settled(self, key: str) -> str | None:
        """Return the value that `settle` persisted for `key`, or None if it is unset."""
        value_file = self.root / f"_settled/{key}"
        return value_file.read_text() if value_file.exists() else None

    def settle(self, key: str, compute_value: Callable[[], str]) -> str:
        """Return the write-once value for `key`, computing and persisting it on first use."""
        if self.settled(key) is None:
            (self.root / f"_settled/{key}").write_text(compute_value())
        return self.settled(key)

    def checkpoint_path(self, query_name: str) -> str:
        """Return the checkpoint location of the named streaming query."""
        return f"{self.root.path}/checkpoints/{query_name}"

    def has_run(self, query_name: str) -> bool:
        """Return whether the named streaming query has ever been started on this store."""
        return Location(self.spark, self.checkpoint_path(query_name)).exists()

    def _locate(self, spec: TableSpec) -> ParquetTable | JdbcTable:
        if spec.served and self.database:
            return JdbcTable(self.spark, self.database, spec)
        return ParquetTable(self.root, spec)
