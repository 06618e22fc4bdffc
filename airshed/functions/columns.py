"""Helpers for naming and reshaping columns."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(column: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def unpivot_columns(
    label_col: str, names: Iterable, **builders: Callable[..., Column]
) -> Column:
    """Unpivot to one row per name, with the name in `label_col` and one column per builder."""
    structs = [
        F.struct(
            F.lit(name).alias(label_col),
            *[build(name).alias(column) for column, build in builders.items()],
        )
        for name in names
    ]
    return F.inline(F.array(*structs))
