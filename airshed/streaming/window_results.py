"""Stream processor for sliding-window averages with unbounded allowed lateness.

Unbounded state should not live on the executors. Each window's sums and counts are stored in a
date-partitioned table instead, and each batch rewrites only the affected partitions.

A city's correlations and threshold temperatures span all its windows, so one message changes them
for every window. They are therefore merged from per-date partial aggregates, stored once per city,
and joined to the windows at read time. The write volume per batch does not grow with history.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airshed.model import LIMITS, WINDOW_KEY
from airshed.operators import totals, windows
from airshed.operators.dates import collect_distinct_dates, with_window_date
from airshed.session import cached
from airshed.sources.layout import TableSpec
from airshed.sources.store import Store
from airshed.sources.topics import Topic
from airshed.streaming.runner import BatchWriter, start_consumer

LIVE_WINDOWS = TableSpec(
    "live_windows",
    {
        "city": "string",
        "window_start": "bigint",
        **totals.total_types(),
        **dict.fromkeys(windows.AVERAGE_COLUMNS, "double"),
        "last_batch": "string",
        "window_date": "date",
    },
    key=WINDOW_KEY,
    date_column="window_date",
)

LIVE_INSIGHT_PARTS = TableSpec(
    "live_insight_parts",
    {"city": "string", "window_date": "date", **windows.PARTIAL_INSIGHT_TYPES},
    key=("city", "window_date"),
    date_column="window_date",
)

LIVE_INSIGHTS = TableSpec(
    "live_insights",
    {"city": "string", **dict.fromkeys(windows.PARTIAL_INSIGHT_TYPES, "double")},
    key=("city",),
    served=True,
)

# Serving table for the `LIVE_WINDOWS` averages, written only if the store has a database.
LIVE_AVERAGES = TableSpec(
    "live_averages",
    {
        "city": "string",
        "window_start": "bigint",
        "window_end": "bigint",
        **dict.fromkeys(windows.AVERAGE_COLUMNS, "double"),
    },
    key=WINDOW_KEY,
    served=True,
)


def start_window_results(
    topic: Topic,
    store: Store,
    every_seconds: int | None = None,
    limits: dict[str, float] = LIMITS,
) -> StreamingQuery:
    """Maintain each city's windows, plus correlations and threshold temperatures across them."""
    name = "window_results"
    writers = [window_writer(store, name), make_results_writer(store, limits)]
    return start_consumer(name, topic, writers, store, every_seconds)


def live_results(store: Store) -> DataFrame:
    """Return each window's averages joined with its city's correlations and thresholds."""
    averages = windows.window_averages(store.read(LIVE_WINDOWS)).drop("reading_count")
    return averages.join(store.read(LIVE_INSIGHTS), "city")


def window_writer(store: Store, consumer: str) -> BatchWriter:
    """Return a batch writer that merges readings into `LIVE_WINDOWS`.

    Each window records the last batch that wrote it, making replays idempotent.
    """
    table = store.table(LIVE_WINDOWS, consumer)

    def with_means_and_batch_id(window_totals: DataFrame, batch_id: str) -> DataFrame:
        last_batch = F.lit(batch_id).alias("last_batch")
        return window_totals.select("*", *totals.means_from_totals(), last_batch)

    def write_batch(readings: DataFrame, batch_id: str) -> None:
        batch_totals = with_window_date(
            totals.sliding_totals(totals.hourly_totals(readings))
        )
        if table.is_empty():
            table.replace(with_means_and_batch_id(batch_totals, batch_id))
            return
        with cached(batch_totals):
            dates = collect_distinct_dates(batch_totals, "window_date")
            existing = table.read(dates)
            processed = existing.filter(F.col("last_batch") == batch_id)
            merged = (
                batch_totals.join(processed, list(WINDOW_KEY), "left_anti")
                .unionByName(existing.select(*batch_totals.columns))
                .groupBy(*WINDOW_KEY, "window_date")
                .agg(*totals.sum_aggregates(totals.total_types()))
            )
            table.replace(with_means_and_batch_id(merged, batch_id), dates)

    return write_batch


def make_results_writer(store: Store, limits: dict[str, float] = LIMITS) -> BatchWriter:
    """Return a batch writer that refreshes `LIVE_INSIGHTS`, reading only affected window partitions.

    It must run after `window_writer`. The partial aggregates depend on `limits`, so a store rejects
    limits that differ from those it was initialized with.
    """
    limits_text = ", ".join(f"{name}={float(limits[name])}" for name in sorted(limits))
    partials_table = store.table(
        LIVE_INSIGHT_PARTS, f"a consumer with the limits {limits_text}"
    )
    insights_table = store.table(LIVE_INSIGHTS)
    window_table = store.table(LIVE_WINDOWS)
    serving_table = store.table(LIVE_AVERAGES) if store.database else None

    def write_batch(readings: DataFrame, batch_id: str) -> None:
        affected_windows = totals.sliding_totals(
            totals.hourly_totals(readings, measures=())
        )
        if not (
            dates := collect_distinct_dates(
                with_window_date(affected_windows), "window_date"
            )
        ):
            return
        current_windows = window_table.read(dates)
        partials_table.replace(
            windows.compute_partial_insights(current_windows, "window_date", limits),
            dates,
        )
        city_partials = partials_table.read().join(
            readings.select("city").distinct(), "city", "left_semi"
        )
        insights_table.upsert(windows.merge_partial_insights(city_partials))
        if serving_table:
            serving_table.upsert(
                windows.window_averages(
                    current_windows.join(affected_windows, list(WINDOW_KEY), "semi")
                )
            )

    return write_batch
