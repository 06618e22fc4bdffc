"""Detect persistent level shifts in a city's pollution.

Day-to-day weather affects pollution about as much as a new road or a plant closure, but it affects
all cities with similar weather alike. As in the homogenisation of climate records, each city is
therefore compared with its peers, and change point detection runs on the residual. Pollutants are
analysed separately because a new source or a sensor change may affect only one of them.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airshed.functions.clock import DAY, HOUR, hour_of_day, period_start
from airshed.functions.columns import unpivot_columns
from airshed.functions.stats import clamp
from airshed.learning.similarity import find_nearest_neighbours
from airshed.model import PLAUSIBLE_RANGES, POLLUTANTS
from airshed.operators.dates import collect_distinct_dates
from airshed.operators.lookup import skew_aware_join
from airshed.operators.partitioning import repartition_by_key
from airshed.operators.totals import placed
from airshed.session import written

_NUM_PEERS = 6
_MIN_NOISE = 0.01
_SERIES_KEY = ["city", "pollutant"]


def detect_level_shifts(
    readings: DataFrame,
    min_factor: float = 1.3,
    min_score: float = 8.0,
    large_factor: float = 2.0,
    min_days: int = 4,
    horizon_days: int = 14,
) -> DataFrame:
    """Return one row per shift: city, pollutant, shift_ts (hour), direction, change_factor, score.

    Compares windows of `min_days` to `horizon_days` before and after each candidate shift. The
    level must change by `min_factor` or its inverse and by `min_score` standard errors, and must
    not revert at the outer end of either window. Changes of at least `large_factor` need only half
    the score, because pollutants with few local sources, such as so2, have high daily variance.
    A transient episode is not a shift, but can push a borderline persistent change over these
    thresholds.
    """
    daily = written(_aggregate_by_day(_hourly_anomalies(readings)))
    decomposed = written(_decompose_anomalies(daily.drop("hours")))
    score_threshold = F.when(
        F.abs("step") >= math.log(large_factor), min_score / 2
    ).otherwise(min_score)
    change_points = _find_change_points(decomposed, min_days, horizon_days).filter(
        (F.col("score") >= score_threshold)
        & (F.abs("step") >= math.log(min_factor))
        & F.col("lasting")
    )
    return _with_shift_timestamp(change_points, daily, decomposed).select(
        *_SERIES_KEY,
        "shift_ts",
        F.when(F.col("step") > 0, "rise").otherwise("fall").alias("direction"),
        F.exp("step").alias("change_factor"),
        "score",
    )


def _pollutant_medians() -> list[Column]:
    return [F.median(name).alias(name) for name in POLLUTANTS]


def _hourly_anomalies(readings: DataFrame) -> DataFrame:
    """Return hourly deviations of log concentrations and temperature from their diurnal cycle."""
    log_means = [F.avg(F.ln(name)).alias(name) for name in POLLUTANTS]
    temperature = F.col("temperature")
    valid_temperature = F.when(
        temperature.between(*PLAUSIBLE_RANGES["temperature"]), temperature
    )
    hour_window = Window.partitionBy("city", hour_of_day("hour_start"))
    anomalies = {
        name: F.col(name) - F.avg(name).over(hour_window)
        for name in (*POLLUTANTS, "warmth")
    }
    return (
        placed(readings)
        .groupBy("city", period_start("ts", HOUR).alias("hour_start"))
        .agg(*log_means, F.avg(valid_temperature).alias("warmth"))
        # One row per city and hour bounds skew. The window and daily aggregation share this shuffle.
        .repartition("city")
        .withColumns({**anomalies, "day_start": period_start("hour_start", DAY)})
    )


def _aggregate_by_day(hourly: DataFrame) -> DataFrame:
    """Return median pollutant anomalies, mean temperature anomaly and `hours` per city and day."""
    return hourly.groupBy("city", "day_start").agg(
        *_pollutant_medians(),
        F.avg("warmth").alias("warmth"),
        F.collect_list(F.struct("hour_start", *POLLUTANTS)).alias("hours"),
    )


def _decompose_anomalies(daily: DataFrame) -> DataFrame:
    """Split daily anomalies into a `regional` component shared with peers and a `local` residual.

    The weather effect is the median across the peers' pollutants. Each pollutant's deviation from
    it is weighted by how closely cities track their peers for that pollutant, so pollutants of
    local origin get a low weight.
    """
    peers = find_nearest_neighbours(_build_weather_vectors(daily), _NUM_PEERS, reach=1)
    peer_medians = (
        peers.join(daily.withColumnRenamed("city", "similar_city"), "similar_city")
        .groupBy("city", "day_start")
        .agg(F.struct(*_pollutant_medians()).alias("peers"))
    )
    weather_effect = F.zeroifnull(
        _array_median(F.array(*[f"peers.{name}" for name in POLLUTANTS]))
    )
    per_pollutant = unpivot_columns(
        "pollutant",
        POLLUTANTS,
        anomaly=F.col,
        departure=lambda name: F.zeroifnull(F.col(f"peers.{name}") - F.col("weather")),
    )
    series = written(
        daily.join(peer_medians, ["city", "day_start"], "left")
        .withColumn("weather", weather_effect)
        .select("city", "day_start", "weather", per_pollutant)
        .filter(F.isnotnull("anomaly"))
    )
    regional_effect = F.col("weather") + F.col("following") * F.col("departure")
    return series.join(F.broadcast(_compute_peer_coupling(series)), "pollutant").select(
        *_SERIES_KEY,
        "day_start",
        regional_effect.alias("regional"),
        (F.col("anomaly") - regional_effect).alias("local"),
    )


def _compute_peer_coupling(series: DataFrame) -> DataFrame:
    """Return the regression slope of city on peer deviations per pollutant, clamped to [0, 1].

    Uses first differences because level shifts barely affect them.
    """
    series_window = Window.partitionBy(_SERIES_KEY).orderBy("day_start")
    levels = {"own": F.col("anomaly") - F.col("weather"), "theirs": F.col("departure")}
    differences = {
        name: level - F.lag(level).over(series_window) for name, level in levels.items()
    }
    slope = F.try_divide(
        F.sum(F.col("own") * F.col("theirs")), F.sum(F.pow("theirs", 2))
    )
    coupling = F.coalesce(clamp(slope, 0.0, 1.0), F.lit(1.0)).alias("following")
    return series.withColumns(differences).groupBy("pollutant").agg(coupling)


def _build_weather_vectors(daily: DataFrame) -> DataFrame:
    """Build a feature vector per city from daily temperature anomalies and pollution differences.

    A level shift affects only one day-over-day difference, so the city stays close to its peers.
    """
    previous_day_window = (
        Window.partitionBy("city").orderBy("day_start").rangeBetween(-DAY, -DAY)
    )
    differences = F.array(
        *[F.col(name) - F.avg(name).over(previous_day_window) for name in POLLUTANTS]
    )
    all_days = F.lit(collect_distinct_dates(daily, "day_start")).cast("array<bigint>")

    def build_unit_vector(name: str) -> Column:
        by_day = F.map_from_entries(F.collect_list(F.struct("day_start", name)))
        norm = F.sqrt(F.sum(F.pow(name, 2)))
        return F.transform(
            all_days, lambda day: F.zeroifnull(F.try_divide(by_day[day], norm))
        )

    return (
        daily.withColumn("changes", differences)
        .withColumn("change", _mean(F.array_compact("changes")))
        .groupBy("city")
        .agg(
            F.concat(build_unit_vector("warmth"), build_unit_vector("change")).alias(
                "vector"
            )
        )
    )


def _find_change_points(
    decomposed: DataFrame, min_days: int, horizon_days: int
) -> DataFrame:
    """Return the days whose two-sample t statistic, `score`, is the highest within the horizon."""
    series_window = Window.partitionBy(_SERIES_KEY).orderBy("day_start")
    windows = {
        "before": series_window.rowsBetween(-horizon_days, -1),
        "after": series_window.rowsBetween(0, horizon_days - 1),
    }
    sizes = [F.size(side) for side in windows]
    means = [_mean(F.col(side)) for side in windows]
    sum_of_squares = sum(F.size(side) * F.col(f"variance_{side}") for side in windows)
    pooled_stddev = F.greatest(
        F.sqrt(sum_of_squares / (sum(sizes) - 2)), F.lit(_MIN_NOISE)
    )
    step, midpoint = F.col("step"), F.col("middle")
    start_mean = _mean(F.slice("before", 1, min_days))
    end_mean = _mean(F.slice("after", -min_days, min_days))
    return (
        repartition_by_key(decomposed, *_SERIES_KEY)
        .withColumns(
            {side: F.collect_list("local").over(windows[side]) for side in windows}
        )
        .withColumns(
            {
                f"variance_{side}": F.var_pop("local").over(windows[side])
                for side in windows
            }
        )
        .filter(F.least(*sizes) >= min_days)
        .withColumns({"step": means[1] - means[0], "middle": sum(means) / 2})
        .withColumn(
            "score", F.abs(step) / (pooled_stddev * F.sqrt(1 / sizes[0] + 1 / sizes[1]))
        )
        .withColumn(
            "lasting",
            ((midpoint - start_mean) * step > 0) & ((end_mean - midpoint) * step > 0),
        )
        .withColumn(
            "best",
            F.max("score").over(series_window.rowsBetween(-horizon_days, horizon_days)),
        )
        .filter(F.col("score") == F.col("best"))
        .withColumnRenamed("day_start", "step_day")
        .select(*_SERIES_KEY, "step_day", "step", "middle", "score", "lasting")
    )


def _with_shift_timestamp(
    change_points: DataFrame, daily: DataFrame, decomposed: DataFrame
) -> DataFrame:
    """Add shift_ts, the hour near each change point that best separates the old and new levels."""
    nearby_days = F.sequence(
        F.col("step_day") - 2 * DAY, F.col("step_day") + DAY, F.lit(DAY)
    )
    anomaly = F.coalesce(
        *[F.when(F.col("pollutant") == name, F.col(name)) for name in POLLUTANTS]
    )
    shift_evidence = (anomaly - F.col("regional") - F.col("middle")) * F.col("step")
    reverse_time_window = Window.partitionBy(*_SERIES_KEY, "step_day").orderBy(
        F.desc("hour_start")
    )
    candidate_days = written(
        change_points.withColumn("day_start", F.explode(nearby_days)).join(
            decomposed, [*_SERIES_KEY, "day_start"]
        )
    )
    return (
        skew_aware_join(
            daily.select("city", "day_start", "hours"),
            candidate_days,
            ["city", "day_start"],
        )
        .select(*candidate_days.columns, F.inline("hours"))
        .filter(anomaly.isNotNull())
        .withColumn("evidence", F.sum(shift_evidence).over(reverse_time_window))
        .groupBy(*change_points.columns)
        .agg(F.max_by("hour_start", "evidence").alias("shift_ts"))
    )


def _mean(values: Column) -> Column:
    return F.try_divide(
        F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x), F.size(values)
    )


def _array_median(values: Column) -> Column:
    ordered = F.sort_array(F.array_compact(values))
    lower, upper = (
        F.get(ordered, F.shiftright(F.size(ordered) - offset, 1)) for offset in (1, 0)
    )
    return (lower + upper) / 2
