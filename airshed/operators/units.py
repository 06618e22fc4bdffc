"""Detection of non-standard units and conversion to the network's standard units."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airshed.functions.clock import DAY, period_start
from airshed.model import PLAUSIBLE_RANGES
from airshed.operators.lookup import skew_aware_join
from airshed.operators.totals import named
from airshed.session import written

ZERO_CELSIUS_IN_KELVIN = 273.15

# Carbon monoxide exceeds this value in µg/m³ even in the cleanest air, but almost never does
# in mg/m³.
MIN_CO_MICROGRAMS = 20

# Inclusive upper bounds of levels 1 to 4 on the 0-500 AQI scale.
AQI_500_BREAKPOINTS = (50, 100, 150, 200)

# Join key for null timestamps; cannot collide with a real day start.
_NULL_DAY_SENTINEL = -1


def detect_nonstandard_units(readings: DataFrame) -> DataFrame:
    """Find the city-days that report co in mg/m³ or AQI on the 0-500 scale.

    A single value is ambiguous (3 is valid on both AQI scales), so units are inferred by a daily
    majority vote. This tolerates a few faulty values and adapts when the collector changes.
    Readings with a null timestamp use the majority across all of their city's values.
    """

    def compute_vote_margin(condition: Column) -> Column:
        return F.count_if(condition) - F.count_if(~condition)

    def has_majority(margin_column: str) -> Column:
        city_margin = F.sum(margin_column).over(Window.partitionBy("city"))
        return (
            F.when(F.col("day_start") == _NULL_DAY_SENTINEL, city_margin).otherwise(
                F.col(margin_column)
            )
            > 0
        )

    vote_margins = {
        "co_in_milligrams": compute_vote_margin(
            F.when(F.col("co") > 0, F.col("co")) < MIN_CO_MICROGRAMS
        ),
        "wide_index": compute_vote_margin(F.col("aqi") > max(PLAUSIBLE_RANGES["aqi"])),
    }
    return (
        _with_day_start(named(readings))
        .groupBy("city", "day_start")
        .agg(*[margin.alias(name) for name, margin in vote_margins.items()])
        .withColumns({name: has_majority(name) for name in vote_margins})
        .filter(F.col("co_in_milligrams") | F.col("wide_index"))
    )


def harmonise_units(readings: DataFrame) -> DataFrame:
    """Convert readings to °C, µg/m³ and AQI levels 1 to 5; `converted` lists the changed columns.

    Values that match no known unit are left unchanged for the quality report to flag.
    """
    celsius = F.col("temperature") - ZERO_CELSIUS_IN_KELVIN
    aqi_level = 1 + sum(
        (F.col("aqi") > upper_bound).cast("int") for upper_bound in AQI_500_BREAKPOINTS
    )
    conversions = {
        "temperature": F.when(
            celsius.between(*PLAUSIBLE_RANGES["temperature"]), celsius
        ),
        "aqi": F.when(F.col("wide_index") & F.col("aqi").between(0, 500), aqi_level),
        "co": F.when(
            F.col("co_in_milligrams") & (F.col("co") < MIN_CO_MICROGRAMS),
            F.col("co") * 1000,
        ),
    }
    converted_names = [
        F.when(value.isNotNull(), name) for name, value in conversions.items()
    ]
    detected_units = written(detect_nonstandard_units(readings))
    return (
        skew_aware_join(
            _with_day_start(readings), detected_units, ["city", "day_start"], "left"
        )
        .withColumn("converted", F.concat_ws(",", *converted_names))
        .withColumns(
            {name: F.coalesce(value, name) for name, value in conversions.items()}
        )
        .select(*readings.columns, "converted")
    )


def _with_day_start(readings: DataFrame) -> DataFrame:
    return readings.withColumn(
        "day_start", F.coalesce(period_start("ts", DAY), F.lit(_NULL_DAY_SENTINEL))
    )
