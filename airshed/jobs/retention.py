"""Limit the size of the statistics table by downsampling old rows to hourly aggregates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.functions.clock import HOUR, period_start, utc_date
from airshed.model import DASHBOARD_VALUES
from airshed.operators.dates import collect_distinct_dates
from airshed.operators.serving import filter_chartable
from airshed.operators.totals import sum_aggregates
from airshed.session import written
from airshed.sources.inputs import CITY_STATS
from airshed.sources.layout import TableSpec
from airshed.sources.store import Store

RAW_RETENTION_HOURS = 24

_COUNT_COLUMNS = {mean: mean.replace("_mean", "_count") for mean in DASHBOARD_VALUES}

RETAINED_STATS = TableSpec(
    "retained_stats",
    {
        "stat_id": "bigint",
        "city": "string",
        "stored_at": "timestamp",
        "tier": "string",
        "row_count": "bigint",
        **dict.fromkeys(_COUNT_COLUMNS, "double"),
        **dict.fromkeys(_COUNT_COLUMNS.values(), "bigint"),
        "stored_date": "date",
    },
    key=("stat_id",),
    date_column="stored_date",
)

UNKEYED_STATS = TableSpec("unplaced_stats", CITY_STATS.columns, key=("stat_id",))


def load_statistics(stats: DataFrame, store: Store) -> None:
    """Load `stats` into the raw tier, overwriting the dates it covers.

    The input should contain complete dates. Rows with a null city or timestamp are quarantined.
    """
    store.table(UNKEYED_STATS).append_new(
        stats.filter(F.isnull("city") | F.isnull("stored_at"))
    )
    raw_rows = filter_chartable(stats).withColumns(
        {
            "tier": F.lit("raw"),
            "row_count": F.lit(1).cast("bigint"),
            **{
                count: F.isnotnull(mean).cast("bigint")
                for mean, count in _COUNT_COLUMNS.items()
            },
            "stored_date": utc_date(F.unix_seconds("stored_at")),
        }
    )
    store.table(RETAINED_STATS).replace(
        raw_rows, collect_distinct_dates(raw_rows, "stored_date")
    )


def downsample_old_rows(store: Store, raw_hours: int = RAW_RETENTION_HOURS) -> None:
    """Roll up rows more than `raw_hours` before the latest hour into one row per city and hour.

    Each city's latest row is retained for the map. Rollups store the value count for each mean,
    which preserves weighted means and allows rows that expire later to be merged in. Only dates
    with raw rows to downsample are rewritten.
    """
    table = store.table(RETAINED_STATS)
    is_raw = F.col("tier") == "raw"
    hour_start = period_start(F.unix_seconds("stored_at"), HOUR)
    latest_key = F.max(F.struct("stored_at", "stat_id")).alias("last")
    latest_rows = written(
        table.read().filter(is_raw).groupBy("city").agg(latest_key).select("last.*")
    )
    latest_hour = latest_rows.agg(F.zeroifnull(F.max(hour_start))).first()[0]
    is_expired = F.col("stored_at") < F.timestamp_seconds(
        F.lit(latest_hour - raw_hours * HOUR)
    )
    to_downsample = (
        table.read()
        .filter(is_raw & is_expired)
        .join(latest_rows, "stat_id", "left_anti")
    )
    dates = collect_distinct_dates(to_downsample, "stored_date")

    rows = table.read(dates)
    expired = rows.filter(is_expired)
    retained = rows.filter(~is_expired).unionByName(
        expired.join(latest_rows, "stat_id", "left_semi")
    )
    rollups = (
        expired.join(latest_rows, "stat_id", "left_anti")
        .groupBy(
            "city", "stored_date", F.timestamp_seconds(hour_start).alias("stored_at")
        )
        .agg(
            F.max("stat_id").alias("stat_id"),
            F.lit("hourly").alias("tier"),
            *sum_aggregates(["row_count", *_COUNT_COLUMNS.values()]),
            *map(_weighted_mean, _COUNT_COLUMNS),
        )
    )
    table.replace(retained.unionByName(rollups), dates)


def _weighted_mean(mean: str) -> Column:
    """Return the count-weighted mean, passing a single value through to avoid rounding error."""
    weighted = F.try_divide(
        F.sum(F.col(mean) * F.col(_COUNT_COLUMNS[mean])), F.sum(_COUNT_COLUMNS[mean])
    )
    return F.when(F.count(mean) == 1, F.max(mean)).otherwise(weighted).alias(mean)
