"""Helpers for balancing work across tasks when partitioning by key and size leaves it skewed."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.operators.lookup import skew_aware_join
from airshed.session import get_shuffle_partition_count, written


def repartition_by_key(df: DataFrame, *key_cols: str) -> DataFrame:
    """Repartition by `key_cols` into the session's configured number of shuffle partitions.

    Adaptive query execution coalesces partitions by byte size, which leaves too few tasks when the
    rows are about to be exploded or used to fit a model. An explicit count prevents coalescing.
    """
    spark = df.sparkSession
    initial_count = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return df.repartition(
        int(initial_count or get_shuffle_partition_count(spark)), *key_cols
    )


def split_skewed_groups(
    df: DataFrame, max_rows: int, key_cols: Sequence[str] = ("city",)
) -> tuple[DataFrame, DataFrame | None]:
    """Split `df` into groups of at most `max_rows` rows and skewed groups (None if none exist)."""
    group_sizes = df.groupBy(*key_cols).agg(F.count("*").alias("crowd"))
    skewed_keys = written(group_sizes.filter(F.col("crowd") > max_rows))
    if skewed_keys.isEmpty():
        return df, None
    flagged_df = skew_aware_join(df, skewed_keys, key_cols, "left")
    is_small = F.isnull("crowd")
    return flagged_df.filter(is_small).drop("crowd"), flagged_df.filter(~is_small).drop(
        "crowd"
    )


def deduplicate_locally(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Keep the first row per key within each Arrow batch, without a shuffle.

    Streaming `dropDuplicates` has no map-side step and shuffles all of a key's rows to one task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = pa.table(batch.select(key_cols)).append_column(
                "row", [np.arange(len(batch))]
            )
            yield batch.take(
                keys.group_by(key_cols)
                .aggregate([("row", "min")])["row_min"]
                .to_numpy()
            )

    return df.mapInArrow(deduplicate_batches, df.schema)
