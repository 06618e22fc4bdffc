"""Join a large, possibly skewed table to a lookup table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS_SETTING = "spark.airshed.maxBroadcastRows"

_DEFAULT_BROADCAST_ROWS = 250_000
_HOT_KEY_FRACTION = 1 / 10_000


def fits_broadcast(df: DataFrame, weight: Column | None = None) -> bool:
    """Check `df` against the session's broadcast row limit, counting rows by `weight` if given."""
    max_rows = df.sparkSession.conf.get(
        BROADCAST_ROWS_SETTING, str(_DEFAULT_BROADCAST_ROWS)
    )
    row_count = (
        df.count() if weight is None else df.agg(F.zeroifnull(F.sum(weight))).first()[0]
    )
    return row_count <= int(max_rows)


def skew_aware_join(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    busy_share: float = _HOT_KEY_FRACTION,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner or left join without shuffling all rows of a hot key to one task.

    `lookup` must have few rows per key and be cheap to re-read. It is counted, and broadcast if
    small enough. Otherwise it is shuffled, and broadcast only for hot keys: those with more than
    `busy_share` of the rows in `df`. There are at most 1 / `busy_share` hot keys. Pass a
    precomputed `count` of rows per key as `sizes` to avoid an extra shuffle of `df`.
    """
    spark, join_keys = df.sparkSession, list(join_keys)
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), join_keys, how)

    sizes = df.groupBy(*join_keys).count() if sizes is None else sizes
    hot_key_counts = sizes.filter(
        F.col("count") > sizes.agg(F.sum("count")).scalar() * busy_share
    )
    hot_keys = F.broadcast(
        spark.createDataFrame(hot_key_counts.select(*join_keys).toArrow())
    )
    # Use null-safe equality, since rows with null keys would also be shuffled to a single task.
    is_hot_key = [df[name].eqNullSafe(hot_keys[name]) for name in join_keys]
    hot_lookup = F.broadcast(lookup.join(hot_keys, join_keys, "left_semi"))
    hot_joined = df.join(hot_keys, is_hot_key, "left_semi").join(
        hot_lookup, join_keys, how
    )
    return hot_joined.unionByName(
        df.join(hot_keys, is_hot_key, "left_anti").join(lookup, join_keys, how)
    )
