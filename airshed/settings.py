"""Command-line options and the sources and sinks they configure."""

import argparse
import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from airshed.jobs.retention import RAW_RETENTION_HOURS
from airshed.model import LIMITS
from airshed.session import build_session
from airshed.sources import inputs
from airshed.sources.jdbc_table import Database
from airshed.sources.store import Store
from airshed.sources.topics import FolderTopic, KafkaTopic, Topic

_KAFKA_PREFIX = "kafka://"
_CREDENTIAL_VARIABLES = {"user": "AIRSHED_DB_USER", "password": "AIRSHED_DB_PASSWORD"}


def _required_path_option(help_text: str) -> dict:
    return {"required": True, "metavar": "PATH", "help": help_text}


def _pairs(help_text: str) -> dict:
    return {
        "action": "append",
        "type": key_value,
        "metavar": "KEY=VALUE",
        "help": help_text,
    }


def key_value(text: str) -> tuple[str, str]:
    """Parse a KEY=VALUE argument."""
    key, value = text.split("=", 1)
    return key, value


def measure_limit(text: str) -> tuple[str, float]:
    """Parse a MEASURE=LEVEL argument and validate the measure name."""
    measure, level = key_value(text)
    if measure not in LIMITS:
        raise argparse.ArgumentTypeError(f"{measure} is not one of {', '.join(LIMITS)}")
    return measure, float(level)


# Argument definitions, grouped by the resource or setting that a command can require.
OPTIONS = {
    "store": {
        "--store": _required_path_option(
            "folder on shared storage for tables and stream checkpoints"
        ),
        "--jdbc-url": {
            "metavar": "URL",
            "help": "database that takes the served tables",
        },
        "--jdbc-option": _pairs("further JDBC connection property"),
    },
    "topic": {
        "--topic": _required_path_option(
            "folder of messages, or kafka://HOST:PORT/TOPIC"
        ),
        "--kafka-option": _pairs("further Kafka option, such as maxOffsetsPerTrigger"),
        "--files-per-batch": {
            "type": int,
            "metavar": "N",
            "help": "most files in a micro-batch",
        },
    },
    "feeds": {
        "--air": _required_path_option("landed responses of the air feed"),
        "--weather": _required_path_option("landed responses of the weather feed"),
    },
    "readings": {"--readings": _required_path_option("archive of flat readings")},
    "rules": {"--rules": _required_path_option("the user's limits on daily means")},
    "cities": {
        "--cities": {"metavar": "PATH", "help": "city list (default: the built-in one)"}
    },
    "stats": {
        "--stats": {
            "metavar": "PATH",
            "help": "statistics table (default: the store's)",
        }
    },
    "limits": {
        "--limit": {
            "action": "append",
            "type": measure_limit,
            "metavar": "MEASURE=LEVEL",
            "help": "limit of a measure, in place of the built-in one",
        }
    },
    "start": {
        "--start": {
            "choices": ("oldest", "newest"),
            "default": "oldest",
            "help": "message at which a new consumer starts (default: %(default)s)",
        }
    },
    "retention": {
        "--stats": {
            "metavar": "PATH",
            "help": "statistics rows to load first, in whole dates",
        },
        "--raw-hours": {
            "type": int,
            "default": RAW_RETENTION_HOURS,
            "metavar": "N",
            "help": "age from which rows are folded (default: %(default)s)",
        },
    },
    "lateness": {
        "--late-seconds": {
            "type": int,
            "metavar": "N",
            "help": "watermark (default: none)",
        }
    },
    "query": {
        "name": {"help": "a function in airshed.plans, such as city_window_insights"},
        "--data-dir": _required_path_option("folder that holds the input tables"),
        "--output": {
            "metavar": "PATH",
            "help": "new Parquet folder (default: print some rows)",
        },
    },
}


class Settings:
    """Parsed command-line options with lazily initialized resources."""

    def __init__(self, options: argparse.Namespace):
        self.options = options

    @cached_property
    def spark(self) -> SparkSession:
        """The active Spark session, or a new one if none exists."""
        return SparkSession.getActiveSession() or build_session(
            f"airshed {self.options.command}"
        )

    @property
    def every_seconds(self) -> int | None:
        """The interval between runs or micro-batches; None for a single run."""
        return None if self.options.once else self.options.every

    @property
    def limits(self) -> dict[str, float]:
        """The built-in limits, overridden by `--limit`."""
        return LIMITS | dict(self.options.limit or ())

    @cached_property
    def store(self) -> Store:
        """The configured table store.

        JDBC credentials come from environment variables to keep them out of process listings.
        """
        database = None
        if self.options.jdbc_url:
            credentials = {
                key: os.environ.get(env_var)
                for key, env_var in _CREDENTIAL_VARIABLES.items()
            }
            properties = {key: value for key, value in credentials.items() if value}
            properties.update(self.options.jdbc_option or ())
            database = Database(self.options.jdbc_url, properties)
        return Store(self.spark, self.options.store, database)

    @cached_property
    def topic(self) -> Topic:
        """The Kafka or file-based topic specified by `--topic`."""
        address = self.options.topic
        if not address.startswith(_KAFKA_PREFIX):
            return FolderTopic(address, self.options.files_per_batch)
        bootstrap_servers, _, topic_name = address.removeprefix(
            _KAFKA_PREFIX
        ).partition("/")
        return KafkaTopic(
            bootstrap_servers, topic_name, dict(self.options.kafka_option or ())
        )

    def messages(self) -> DataFrame:
        """Read the topic's current messages as a batch."""
        return self.topic.read(self.spark)

    def responses(self, live: bool = False) -> list[DataFrame]:
        """Read the air-quality and weather responses, as streaming DataFrames if `live`."""
        feeds = (inputs.AIR_RESPONSES, inputs.WEATHER_RESPONSES)
        paths = (self.options.air, self.options.weather)
        return [
            (
                feed.stream(self.spark, path, self.options.files_per_batch)
                if live
                else feed.read_checked(self.spark, path)
            )
            for feed, path in zip(feeds, paths)
        ]

    def readings(self) -> DataFrame:
        """Read the archived readings."""
        return inputs.READINGS.read_checked(self.spark, self.options.readings)

    def rules(self) -> DataFrame:
        """Read the user-defined limit rules."""
        return inputs.LIMIT_RULES.read_checked(self.spark, self.options.rules)

    def cities(self) -> DataFrame:
        """Read the city list from `--cities`, defaulting to the built-in list."""
        if self.options.cities:
            return inputs.CITIES.read_checked(self.spark, self.options.cities)
        return inputs.default_cities(self.spark)
