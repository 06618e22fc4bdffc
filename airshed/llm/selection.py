"""Apply deduplication decisions to documents, avoiding a shuffle of the text where possible."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.operators.lookup import fits_broadcast
from airshed.session import written


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialised numeric table if its row count allows."""
    return F.broadcast(keys) if fits_broadcast(keys) else keys


def remove_duplicates(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Deduplicate `docs` using the result of `find_exact_duplicates` or `find_near_duplicates`.

    At most one row is kept per `doc_id` and text, treating nulls as equal. All columns are kept.
    """
    key_counts = decisions.groupBy("doc_id", "text_hash").agg(
        F.count("*").alias("rows"), F.bool_or("kept").alias("kept")
    )
    duplicate_keys = written(key_counts.filter(~F.col("kept") | (F.col("rows") > 1)))
    keyed = docs.select(
        F.col("doc_id").alias("id"),
        F.xxhash64("text").alias("hash"),
        F.struct("*").alias("doc"),
    )
    join_condition = F.col("id").eqNullSafe(F.col("doc_id")) & (
        F.col("hash") == F.col("text_hash")
    )
    deduplicated = keyed.join(
        broadcast_if_small(duplicate_keys), join_condition, "left_anti"
    )
    retained_keys = duplicate_keys.filter("kept")
    if not retained_keys.isEmpty():
        duplicate_rows = keyed.join(
            broadcast_if_small(retained_keys), join_condition, "left_semi"
        )
        deduplicated = deduplicated.union(duplicate_rows.dropDuplicates(["id", "hash"]))
    return deduplicated.select("doc.*")
