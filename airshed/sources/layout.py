"""Schema, key and partitioning specification for output tables."""

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.sources.inputs import ddl


@dataclass(frozen=True)
class TableSpec:
    """Name, columns and key of a stored table.

    Parquet tables are partitioned by `date_column` or, if it is unset, into `buckets` partitions
    by a hash of the first key column. Updates rewrite only the affected partitions. `served`
    tables are written to the serving database, if the store has one. `max_lengths` sets the
    maximum length of string columns, in characters.
    """

    name: str
    columns: dict[str, str]
    key: tuple[str, ...]
    date_column: str | None = None
    buckets: int = 1
    served: bool = False
    max_lengths: dict[str, int] = field(default_factory=dict)

    @property
    def ddl(self) -> str:
        """The schema as a DDL string."""
        return ddl(self.columns)

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the declared columns, raising if any is missing or has the wrong type."""
        actual_types = dict(df.dtypes)
        mismatches = [
            f"{name} should be {expected_type} but is {actual_types.get(name, 'absent')}"
            for name, expected_type in self.columns.items()
            if actual_types.get(name) != expected_type
        ]
        if mismatches:
            raise ValueError(
                f"rows do not fit table {self.name}: {'; '.join(mismatches)}"
            )
        return df.select(*self.columns)

    def refusal(self) -> Column:
        """Return a column describing each row's first constraint violation, or null if valid."""
        return F.coalesce(
            *[F.when(F.isnull(name), f"{name} is null") for name in self.key],
            *[
                F.when(
                    F.char_length(name) > length,
                    f"{name} is over {length} characters long",
                )
                for name, length in self.max_lengths.items()
            ],
        )
