"""Measure distribution drift between archived and live readings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.functions.columns import unpivot_columns
from airshed.model import MEASURES
from airshed.operators.lookup import skew_aware_join
from airshed.operators.ordering import with_sorted_slices, with_preceding_sums
from airshed.operators.totals import placed
from airshed.session import written

_KEY = ["city", "measure"]
_SIDES = ("archive", "live")


def distribution_drift(archive: DataFrame, live: DataFrame) -> DataFrame:
    """Compute drift per city and measure, along with each dataset's count and lower median.

    All results are exact. Readings are aggregated to counts per distinct value, and cumulative sums
    run over evenly sized slices to avoid sending a whole city to one task. `drift` is the
    Kolmogorov-Smirnov distance, or null if either dataset is empty.

    A task holds every distinct value it counts in memory, up to eight per reading. To limit memory
    use, readings are first rebalanced by city into bounded partitions, which also splits skewed
    cities, and measures are encoded as integer indices until the final step.
    """
    archive_readings, live_readings = (
        placed(df).select("city", *MEASURES, F.lit(side).alias("side"))
        for side, df in zip(_SIDES, (archive, live))
    )
    per_measure = unpivot_columns(
        "measure",
        range(len(MEASURES)),
        value=lambda index: F.col(MEASURES[index]).cast("double"),
    )
    value_counts = (
        archive_readings.union(live_readings)
        .hint("rebalance", "city", "side")
        .sortWithinPartitions("city")
        .select("city", "side", per_measure)
        .filter(F.isnotnull("value"))
        .groupBy(*_KEY, "value")
        .agg(*[F.count_if(F.col("side") == side).alias(side) for side in _SIDES])
    )
    sliced = with_sorted_slices(value_counts, *_KEY, "value")
    total_counts = written(
        sliced.groupBy(_KEY).agg(*[F.sum(s).alias(f"{s}_count") for s in _SIDES])
    )
    cumulative_counts = with_preceding_sums(
        sliced, {f"{side}_below": F.col(side) for side in _SIDES}, _KEY
    )
    ecdf = {
        s: F.try_divide(F.col(f"{s}_below") + F.col(s), F.col(f"{s}_count"))
        for s in _SIDES
    }
    medians = [
        F.min(F.when(ecdf[s] >= 0.5, F.col("value"))).alias(f"{s}_median")
        for s in _SIDES
    ]
    return (
        skew_aware_join(cumulative_counts, total_counts, _KEY)
        .groupBy(total_counts.columns)
        .agg(*medians, F.max(F.abs(ecdf["archive"] - ecdf["live"])).alias("drift"))
        .withColumn("measure", F.get(F.lit(list(MEASURES)), F.col("measure")))
    )
