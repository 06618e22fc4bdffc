"""Backfill the results table and incrementally update stored sliding averages."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.functions.clock import HOUR, period_start
from airshed.model import LIMITS, READING_KEY, READING_TYPES, WINDOW_KEY
from airshed.operators import totals, windows
from airshed.operators.dates import (
    collect_distinct_dates,
    filter_by_dates,
    with_reading_date,
    with_window_date,
)
from airshed.operators.messages import decode_valid_readings
from airshed.session import cached
from airshed.sources.layout import TableSpec
from airshed.sources.store import Store

RESULTS = TableSpec(
    "air_quality_results",
    {
        "city": "string",
        "window_start": "bigint",
        "window_end": "bigint",
        **dict.fromkeys(windows.INSIGHT_COLUMNS, "double"),
        "window_date": "date",
    },
    key=WINDOW_KEY,
    date_column="window_date",
    served=True,
    max_lengths={"city": 50},
)

REJECTED_RESULTS = TableSpec(
    "refused_results",
    {**RESULTS.columns, "reason": "string"},
    WINDOW_KEY,
    "window_date",
)

WINDOW_AVERAGES = TableSpec(
    "window_averages",
    {
        "city": "string",
        "window_start": "bigint",
        "reading_count": "bigint",
        **dict.fromkeys(windows.AVERAGE_COLUMNS, "double"),
        "outcome": "string",
        "window_date": "date",
    },
    key=WINDOW_KEY,
    date_column="window_date",
)

APPLIED_MESSAGES = TableSpec(
    "applied_messages",
    {"message_id": "bigint", **READING_TYPES, "reading_date": "date"},
    key=("message_id",),
    date_column="reading_date",
)


def load_results(
    readings: DataFrame, store: Store, limits: dict[str, float] = LIMITS
) -> None:
    """Backfill the results table. Rows that violate its schema are quarantined, never truncated."""
    insights = windows.with_city_insights(windows.sliding_averages(readings), limits)
    with cached(
        with_window_date(insights).withColumn("reason", RESULTS.refusal())
    ) as validated:
        store.table(RESULTS).upsert(validated.filter(F.isnull("reason")))
        store.table(REJECTED_RESULTS).upsert(validated.filter(F.isnotnull("reason")))


def load_window_averages(readings: DataFrame, store: Store) -> None:
    """Insert the archive's sliding averages into `WINDOW_AVERAGES`, skipping existing windows."""
    averages = windows.sliding_averages(readings).withColumn("outcome", F.lit("kept"))
    store.table(WINDOW_AVERAGES).append_new(with_window_date(averages))


def apply_messages(readings: DataFrame, messages: DataFrame, store: Store) -> None:
    """Update the stored averages with messages that are not in the archive.

    Each message is first recorded once in a ledger. Affected windows are then recomputed from the
    surrounding dates in the archive and ledger. Stored aggregates are never incremented, so
    neither a partial failure nor overlapping deliveries can double-count a message.

    The ledger is read back only if it already held messages for those dates. Otherwise it contains
    just the current batch for them, and every window that includes one of its messages is affected.
    """
    ledger = store.table(APPLIED_MESSAGES)
    ledger_dates = set(ledger.dates())
    with cached(with_reading_date(decode_valid_readings(messages))) as incoming:
        ledger.append_new(incoming)
        batch_dates = collect_distinct_dates(incoming, "reading_date")
        scan_dates = sorted(
            {day + timedelta(offset) for day in batch_dates for offset in (-1, 0, 1)}
        )
        overlap_dates = ledger_dates.intersection(scan_dates)
        # Only archived readings from the same dates as the messages can be duplicates of them.
        archived = filter_by_dates(readings, sorted(overlap_dates.union(batch_dates)))
        if overlap_dates:
            new_totals = _aggregate_new_hourly_totals(ledger.read(scan_dates), archived)
            new_totals = new_totals.unionByName(
                _get_affected_hours(incoming), allowMissingColumns=True
            )
        else:
            new_totals = _aggregate_new_hourly_totals(incoming, archived).withColumn(
                "touches", F.col("message_count")
            )
        affected_windows = _recompute_affected_windows(
            filter_by_dates(readings, scan_dates), new_totals
        )
        store.table(WINDOW_AVERAGES).upsert(with_window_date(affected_windows))


def _aggregate_new_hourly_totals(applied: DataFrame, archived: DataFrame) -> DataFrame:
    archived_keys = archived.select(*READING_KEY).distinct()
    # Pre-aggregate to avoid join skew, since all resends of a reading share one join key.
    return (
        applied.groupBy(*READING_KEY)
        .agg(*totals.total_aggregates())
        .join(archived_keys, list(READING_KEY), "left_anti")
        .groupBy("city", period_start("ts", HOUR).alias("hour_start"))
        .agg(*totals.sum_aggregates(totals.total_types()))
        .withColumn("message_count", F.col("reading_count"))
    )


def _get_affected_hours(incoming: DataFrame) -> DataFrame:
    return totals.hourly_totals(incoming, measures=()).toDF(
        "city", "hour_start", "touches"
    )


def _recompute_affected_windows(
    archived: DataFrame, new_totals: DataFrame
) -> DataFrame:
    hourly = totals.hourly_totals(archived).unionByName(
        new_totals, allowMissingColumns=True
    )
    has_only_messages = F.col("message_count") == F.col("reading_count")
    outcome = (
        F.when(has_only_messages, "inserted").otherwise("updated").alias("outcome")
    )
    return (
        totals.sliding_totals(hourly)
        .filter(F.isnotnull("touches") & F.isnotnull("message_count"))
        .select(*WINDOW_KEY, "reading_count", *totals.means_from_totals(), outcome)
    )
