"""Run an air-quality job, with its sources and targets as options."""

import argparse
import inspect
import logging
import pkgutil
import textwrap
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from importlib import import_module

from pyspark.sql.streaming import StreamingQuery

from airshed import plans
from airshed.jobs import (
    archive,
    dashboard,
    end_to_end,
    models,
    producer,
    quarantine,
    results,
    retention,
    validation,
)
from airshed.model import POLL_SECONDS, REFRESH_SECONDS
from airshed.settings import OPTIONS, Settings
from airshed.sources.inputs import CITY_STATS
from airshed.streaming import monitoring, sessions, statistics, windows
from airshed.streaming.all_consumers import start_all_consumers
from airshed.streaming.archive import start_archive, start_deduplication
from airshed.streaming.live_system import run_live_system
from airshed.streaming.producer import start_producer
from airshed.streaming.runner import start_early_readings, await_queries
from airshed.streaming.window_results import start_window_results


@dataclass(frozen=True)
class Command:
    """A job, its required `OPTIONS` groups, and its default interval in seconds if it repeats."""

    run: Callable[[Settings], None]
    needs: tuple[str, ...]
    every: int | None


COMMANDS: dict[str, Command] = {}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv` and run the selected command in the active Spark session or a new one."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("airshed").setLevel(logging.INFO)
    COMMANDS[options.command].run(Settings(options))


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per entry in `COMMANDS`."""
    parser = argparse.ArgumentParser(prog="airshed", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.run.__doc__, description=job.run.__doc__
        )
        for option_group in job.needs:
            for flag, kwargs in OPTIONS[option_group].items():
                subparser.add_argument(flag, **kwargs)
        if job.every is not None:
            trigger_group = subparser.add_mutually_exclusive_group()
            trigger_group.add_argument(
                "--once", action="store_true", help="catch up, then stop"
            )
            trigger_group.add_argument(
                "--every",
                type=int,
                default=job.every,
                help="seconds (default: %(default)s)",
            )
    return parser


def _register_command(
    name: str, *option_groups: str, every: int | None = None
) -> Callable:
    def register(handler: Callable[[Settings], None]) -> Callable[[Settings], None]:
        COMMANDS[name] = Command(handler, option_groups, every)
        return handler

    return register


def _register_consumer(name: str, *option_groups: str) -> Callable:
    return _register_command(name, "topic", "store", *option_groups, every=0)


def _run_with_early_reading_capture(given: Settings, query: StreamingQuery) -> None:
    """Await `query`. If it has a watermark, also capture the readings it drops as too early."""
    late_seconds = given.options.late_seconds
    name = given.options.command.replace("-", "_")
    capture_args = (name, given.topic, given.store, given.every_seconds, late_seconds)
    await_queries(
        query, *([] if late_seconds is None else [start_early_readings(*capture_args)])
    )


@_register_command("produce", "feeds", "topic", "store")
def _produce(given: Settings) -> None:
    """Publish one message per successful poll in the landed responses."""
    producer.publish_polls(*given.responses(), given.topic, given.store)


@_register_command("produce-live", "feeds", "topic", "store", every=POLL_SECONDS)
def _produce_live(given: Settings) -> None:
    """Join the air and weather streams and publish the resulting messages."""
    air, weather = given.responses(live=True)
    await_queries(
        start_producer(air, weather, given.topic, given.store, given.every_seconds)
    )


@_register_command(
    "feeds-to-results", "feeds", "topic", "store", "limits", every=POLL_SECONDS
)
def _feeds_to_results(given: Settings) -> None:
    """Run the live producer and the window results and statistics consumers concurrently."""
    air, weather = given.responses(live=True)
    run_live_system(
        air, weather, given.topic, given.store, given.every_seconds, given.limits
    )


@_register_consumer("archive")
def _archive(given: Settings) -> None:
    """Archive every valid message as a flattened reading."""
    await_queries(start_archive(given.topic, given.store, given.every_seconds))


@_register_consumer("deduplicate")
def _deduplicate(given: Settings) -> None:
    """Deduplicate readings resent by producers."""
    await_queries(start_deduplication(given.topic, given.store, given.every_seconds))


@_register_consumer("message-stats", "start")
def _message_stats(given: Settings) -> None:
    """Store one statistics row per message."""
    stream_args = (given.every_seconds, given.options.start == "newest")
    await_queries(
        statistics.start_message_statistics(given.topic, given.store, *stream_args)
    )


@_register_command("backfill-stats", "topic", "store")
def _backfill_stats(given: Settings) -> None:
    """Store the statistics rows that message-stats skipped by starting at the newest message."""
    statistics.backfill_statistics(given.topic, given.store)


@_register_consumer("hourly-stats", "lateness")
def _hourly_stats(given: Settings) -> None:
    """Maintain statistics per city and hour of arrival."""
    stream_args = (given.every_seconds, given.options.late_seconds)
    await_queries(
        statistics.start_hourly_statistics(given.topic, given.store, *stream_args)
    )


@_register_consumer("current-conditions", "cities")
def _current_conditions(given: Settings) -> None:
    """Maintain each city's latest reading for the map."""
    sources = (given.topic, given.cities())
    await_queries(
        statistics.start_current_conditions(*sources, given.store, given.every_seconds)
    )


@_register_consumer("window-results", "limits")
def _window_results(given: Settings) -> None:
    """Maintain sliding averages with correlations and threshold temperatures."""
    await_queries(
        start_window_results(
            given.topic, given.store, given.every_seconds, given.limits
        )
    )


@_register_consumer("sliding-averages", "lateness")
def _sliding_averages(given: Settings) -> None:
    """Maintain each city's 24-hour sliding averages."""
    stream_args = (given.every_seconds, given.options.late_seconds)
    query = windows.start_sliding_averages(given.topic, given.store, *stream_args)
    _run_with_early_reading_capture(given, query)


@_register_consumer("version-log", "lateness", "limits")
def _version_log(given: Settings) -> None:
    """Log a new version of every window affected by a micro-batch."""
    stream_args = (given.every_seconds, given.options.late_seconds)
    query = windows.start_version_log(
        given.topic, given.store, *stream_args, given.limits
    )
    _run_with_early_reading_capture(given, query)


@_register_consumer("closed-windows")
def _closed_windows(given: Settings) -> None:
    """Publish each 24-hour average once, when it is final."""
    await_queries(
        *windows.start_closed_windows(given.topic, given.store, given.every_seconds)
    )


@_register_consumer("all-consumers", "limits")
def _all_consumers(given: Settings) -> None:
    """Run the archive, statistics and window consumers together."""
    await_queries(
        start_all_consumers(given.topic, given.store, given.every_seconds, given.limits)
    )


@_register_consumer("alerts")
def _alerts(given: Settings) -> None:
    """Log when a city's air quality becomes poor and when it recovers."""
    await_queries(
        monitoring.start_alerts(given.topic, given.store, given.every_seconds)
    )


@_register_consumer("limit-breaches", "rules", "lateness")
def _limit_breaches(given: Settings) -> None:
    """Track each city's daily limit breaches."""
    stream_args = (given.every_seconds, given.options.late_seconds)
    query = monitoring.start_limit_breaches(
        given.topic, given.rules(), given.store, *stream_args
    )
    _run_with_early_reading_capture(given, query)


@_register_consumer("sessions")
def _sessions(given: Settings) -> None:
    """Track sessions of continuous reporting, and flag cities that stop reporting."""
    await_queries(
        sessions.start_reporting_sessions(given.topic, given.store, given.every_seconds)
    )


@_register_consumer("unusual-values", "readings")
def _unusual_values(given: Settings) -> None:
    """Flag live values far above the baselines computed from the archive."""
    monitoring.store_baselines(given.readings(), given.store)
    await_queries(
        monitoring.start_unusual_values(given.topic, given.store, given.every_seconds)
    )


@_register_command("dashboard", "stats", "cities", "store", every=REFRESH_SECONDS)
def _dashboard(given: Settings) -> None:
    """Rebuild the map, temperature series and pollutant panel tables."""
    while True:
        start_time = time.monotonic()
        if given.options.stats:
            stats = CITY_STATS.read_checked(given.spark, given.options.stats)
        else:
            stats = given.store.read(statistics.MESSAGE_STATISTICS)
        dashboard.refresh(stats, given.cities(), given.store)
        if given.every_seconds is None:
            return
        time.sleep(max(0.0, start_time + given.every_seconds - time.monotonic()))


@_register_command("feeds-to-dashboard", "feeds", "cities", "topic", "store")
def _feeds_to_dashboard(given: Settings) -> None:
    """Run the producer, statistics consumer and dashboard refresh end to end."""
    end_to_end.feeds_to_dashboard(
        *given.responses(), given.cities(), given.topic, given.store
    )


@_register_command("fold-stats", "retention", "store")
def _fold_stats(given: Settings) -> None:
    """Downsample old statistics rows to hourly summaries."""
    if given.options.stats:
        stats = CITY_STATS.read_checked(given.spark, given.options.stats)
        retention.load_statistics(stats, given.store)
    retention.downsample_old_rows(given.store, given.options.raw_hours)


@_register_command("daily-report", "readings", "cities", "store", "limits")
def _daily_report(given: Settings) -> None:
    """Clean the archive, and publish daily means with their limit compliance status."""
    validation.publish_daily_report(
        given.readings(), given.cities(), given.store, given.limits
    )


@_register_command("quarantine", "topic", "store")
def _quarantine(given: Settings) -> None:
    """Quarantine invalid messages with their rejection reasons."""
    quarantine.quarantine_messages(given.messages(), given.store)


@_register_command("load-results", "readings", "store", "limits")
def _load_results(given: Settings) -> None:
    """Backfill the results table from the archive."""
    results.load_results(given.readings(), given.store, given.limits)


@_register_command("load-averages", "readings", "store")
def _load_averages(given: Settings) -> None:
    """Store the archive's sliding averages, ready for update-averages."""
    results.load_window_averages(given.readings(), given.store)


@_register_command("update-averages", "readings", "topic", "store")
def _update_averages(given: Settings) -> None:
    """Incrementally update the stored sliding averages with new messages."""
    results.apply_messages(given.readings(), given.messages(), given.store)


@_register_command("load-current", "readings", "store")
def _load_current(given: Settings) -> None:
    """Store the archive's latest reading version per city and timestamp, ready for merge."""
    archive.load_current_readings(given.readings(), given.store)


@_register_command("merge", "topic", "store")
def _merge(given: Settings) -> None:
    """Merge new and revised messages into the current readings."""
    archive.merge_messages(given.messages(), given.store)


@_register_command("compact", "readings", "store")
def _compact(given: Settings) -> None:
    """Rewrite the archive without duplicate rows or superseded versions."""
    archive.compact_archive(given.readings(), given.store)


@_register_command("replay", "readings", "topic")
def _replay(given: Settings) -> None:
    """Republish archived readings as messages."""
    archive.replay_archive(given.readings(), given.topic)


@_register_command("rollup", "readings", "store")
def _rollup(given: Settings) -> None:
    """Store hourly, daily and weekly summaries."""
    archive.roll_up_history(given.readings(), given.store)


@_register_command("forecast", "readings", "store")
def _forecast(given: Settings) -> None:
    """Forecast PM2.5 for the next six hours, and evaluate the model on the most recent days."""
    models.forecast_particles(given.readings(), given.store)


@_register_command("risk", "readings", "store")
def _risk(given: Settings) -> None:
    """Estimate the probability that PM2.5 reaches its limit tomorrow, and evaluate the model."""
    models.estimate_risks(given.readings(), given.store)


@_register_command("impute", "readings", "store")
def _impute(given: Settings) -> None:
    """Impute missing AQI levels with a model trained on pollutant concentrations."""
    models.impute_levels(given.readings(), given.store)


@_register_command("query", "query")
def _query(given: Settings) -> None:
    """Run a built-in query over a directory of input tables."""
    queries = get_builtin_queries()
    if given.options.name not in queries:
        raise SystemExit(
            f"no query {given.options.name}; choose from {', '.join(sorted(queries))}"
        )
    result = queries[given.options.name](given.spark, given.options.data_dir)
    if given.options.output:
        result.write.parquet(given.options.output)
    else:
        result.show(truncate=False)


@_register_command("queries")
def _queries(given: Settings) -> None:
    """List the built-in queries and their descriptions."""
    entries = [
        f"{name}\n{textwrap.indent(inspect.getdoc(query), '    ')}"
        for name, query in sorted(get_builtin_queries().items())
    ]
    print("\n\n".join(entries))


def get_builtin_queries() -> dict[str, Callable]:
    """Return the public query functions in `airshed.plans`, keyed by name."""
    names = (
        info.name for info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    )
    return {
        name: function
        for module in (
            import_module(name) for name in names if not name.endswith("_sql")
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
