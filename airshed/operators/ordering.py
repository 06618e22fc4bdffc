"""Row numbers and running aggregates over groups too large for one task.

A window over a whole table, or over a city that holds a third of it, runs in a single task. These
operators range-partition the rows into evenly sized slices instead. Each slice is processed
independently, then combined with a single aggregate of the preceding slices.
"""

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from airshed.session import cached, checkpoint_dataframe

SLICE = "slice"
POSITION = "position"


def with_sorted_slices(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Add `SLICE` and `POSITION` columns, both increasing in `order_by` order.

    `order_by` must start with any group keys. Ending it with a unique column lets ties be split
    across slices. Range boundaries are sampled, so the result is checkpointed to keep them stable.
    """
    with cached(df):
        sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
        slice_cols = {
            SLICE: F.spark_partition_id(),
            POSITION: F.monotonically_increasing_id(),
        }
        return checkpoint_dataframe(sorted_df.withColumns(slice_cols))


def with_row_number(
    sliced_df: DataFrame, output_col: str, per: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number within each group, or across the table if `per` is empty."""
    slice_stats = sliced_df.groupBy(*per, SLICE).agg(
        F.count("*").alias("size"), F.min(POSITION).alias("first")
    )
    if per:
        rows_before = F.coalesce(
            F.sum("size").over(_preceding_slices_window(per)), F.lit(0)
        )
        offsets = slice_stats.select(
            *per, SLICE, (rows_before - F.col("first")).alias("shift")
        )
        offset_df = sliced_df.join(offsets, [*per, SLICE])
    else:
        slice_stats = sorted(slice_stats.collect())
        rows_before = accumulate((row["size"] for row in slice_stats), initial=0)
        offsets = {
            row[SLICE]: count - row["first"]
            for row, count in zip(slice_stats, rows_before)
        }
        offset_df = sliced_df.withColumn("shift", _lookup_by_slice(offsets))
    return offset_df.withColumn(output_col, F.col(POSITION) + F.col("shift") + 1).drop(
        "shift"
    )


def with_preceding_max(
    sliced_df: DataFrame, output_col: str, value: Column, per: Sequence[str] = ()
) -> DataFrame:
    """Add the maximum of `value` over the group's preceding rows, or null if there are none.

    If `per` is empty, the whole table is one group and `value` must be numeric.
    """
    if per:
        return _with_running_aggregates(
            sliced_df, per, {output_col: value}, F.max, F.greatest
        )
    slice_maxima = sorted(sliced_df.groupBy(SLICE).agg(F.max(value)).collect())
    prefix_maxima, running_max = {}, None
    for slice_id, slice_max in slice_maxima:
        prefix_maxima[slice_id] = running_max
        if slice_max is not None and (running_max is None or slice_max > running_max):
            running_max = slice_max
    local_max = F.max(value).over(_preceding_rows_window(per))
    return sliced_df.withColumn(
        output_col, F.greatest(local_max, _lookup_by_slice(prefix_maxima))
    )


def with_preceding_sums(
    sliced_df: DataFrame, exprs: dict[str, Column], per: Sequence[str]
) -> DataFrame:
    """Add a column per entry in `exprs` with its sum over the group's preceding rows, or 0."""
    return _with_running_aggregates(
        sliced_df, per, exprs, F.sum, lambda a, b: F.coalesce(a + b, a, b, F.lit(0))
    )


def last_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key by `order_by`, using partial aggregation before the shuffle."""
    return _one_per_key(df, key_cols, order_by, F.max)


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key by `order_by`, using partial aggregation before the shuffle."""
    return _one_per_key(df, key_cols, order_by, F.min)


def _one_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[str],
    agg_fn: Callable[[Column], Column],
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in (*key_cols, *order_by)]
    deduped = df.groupBy(*key_cols).agg(
        agg_fn(F.struct(*order_by, *value_cols)).alias("picked")
    )
    return deduped.select(*key_cols, "picked.*").select(*df.columns)


def _with_running_aggregates(
    sliced_df: DataFrame,
    per: Sequence[str],
    exprs: dict[str, Column],
    agg_fn: Callable[[Column | str], Column],
    combine_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    prefix_cols = {name: f"carried_{name}" for name in exprs}
    prefix_aggs = (
        sliced_df.groupBy(*per, SLICE)
        .agg(*[agg_fn(expr).alias(prefix_cols[name]) for name, expr in exprs.items()])
        .withColumns(
            {
                col: agg_fn(col).over(_preceding_slices_window(per))
                for col in prefix_cols.values()
            }
        )
    )
    return (
        sliced_df.withColumns(
            {
                name: agg_fn(expr).over(_preceding_rows_window(per))
                for name, expr in exprs.items()
            }
        )
        .join(prefix_aggs, [*per, SLICE])
        .withColumns(
            {
                name: combine_fn(F.col(name), F.col(col))
                for name, col in prefix_cols.items()
            }
        )
        .drop(*prefix_cols.values())
    )


def _preceding_rows_window(per: Sequence[str]) -> WindowSpec:
    slice_window = Window.partitionBy(*per, SLICE).orderBy(POSITION)
    return slice_window.rowsBetween(Window.unboundedPreceding, -1)


def _preceding_slices_window(per: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*per)
        .orderBy(SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _lookup_by_slice(values: dict[int, object]) -> Column:
    """Look up a constant by slice ID. The array is bounded by the shuffle partition count."""
    lookup = [values.get(slice_id) for slice_id in range(max(values, default=0) + 1)]
    return F.get(F.lit(lookup), F.col(SLICE))
