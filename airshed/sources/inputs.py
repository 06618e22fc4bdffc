"""Input table definitions and readers with explicit schemas."""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from airshed.model import DASHBOARD_VALUES, DEFAULT_CITIES, READING_TYPES
from airshed.session import create_local_dataframe
from airshed.sources.files import Location

_SMALLEST_SPLIT_BYTES = 4 * 2**20


def ddl(columns: dict[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())


@dataclass(frozen=True)
class InputTable:
    """An upstream table, stored as a single Parquet file or a directory of Parquet files.

    `holds_json` marks landing tables of raw JSON. Their files may be in nested directories, and
    their rows take far longer to parse than to read.
    """

    name: str
    columns: dict[str, str]
    holds_json: bool = False

    def path_in(self, data_dir: str) -> str:
        """Return the table's path under the input directory `data_dir`."""
        return f"{data_dir}/{self.name}.parquet"

    def load(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table from the input directory `data_dir`."""
        return self.read(spark, self.path_in(data_dir))

    def read(self, spark: SparkSession, path: str, files: str = "true") -> DataFrame:
        """Read the table at `path`. `files` is a SQL predicate on the `_metadata` column."""
        reader = spark.read.schema(ddl(self.columns)).option(
            "recursiveFileLookup", self.holds_json
        )
        return self._spread(
            reader.parquet(path).filter(files).select(*self.columns), path
        )

    def read_checked(self, spark: SparkSession, path: str) -> DataFrame:
        """Like `read`, but raise on missing columns, which would otherwise be read as nulls."""
        missing_columns = self.columns.keys() - spark.read.parquet(path).columns
        if missing_columns:
            raise ValueError(
                f"{path} is no table of {self.name}: it lacks {sorted(missing_columns)}"
            )
        return self.read(spark, path)

    def stream(
        self,
        spark: SparkSession,
        path: str,
        files_per_batch: int | None = None,
        files: str = "true",
    ) -> DataFrame:
        """Stream the files at `path` as they arrive, oldest first."""
        reader = spark.readStream.schema(ddl(self.columns)).option(
            "recursiveFileLookup", True
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file source requires a directory or a glob, so use a glob to support single files.
        glob_pattern = re.sub(r"([^/]+)/*$", r"{\1}", path)
        return self._spread(reader.parquet(glob_pattern).filter(files), path)

    def _spread(self, df: DataFrame, path: str) -> DataFrame:
        return repartition_if_underparallelized(df, path) if self.holds_json else df


def repartition_if_underparallelized(df: DataFrame, path: str) -> DataFrame:
    """Repartition CPU-heavy input too small to use most cores. Larger input is not shuffled."""
    spark = df.sparkSession
    parallelism = spark.sparkContext.defaultParallelism
    threshold_bytes = parallelism // 2 * _SMALLEST_SPLIT_BYTES
    if Location(spark, path).holds_less_than(threshold_bytes):
        return df.repartition(parallelism)
    return df


_RESPONSE_TYPES = {
    "poll_id": "bigint",
    "city": "string",
    "fetched_at": "timestamp",
    "http_status": "int",
    "body_text": "string",
}

READINGS = InputTable("readings", {"reading_id": "bigint", **READING_TYPES})
TOPIC_MESSAGES = InputTable(
    "topic_messages",
    {"message_id": "bigint", "received_at": "timestamp", "payload": "binary"},
    holds_json=True,
)
AIR_RESPONSES = InputTable("air_responses", _RESPONSE_TYPES, holds_json=True)
WEATHER_RESPONSES = InputTable("weather_responses", _RESPONSE_TYPES, holds_json=True)
CITY_STATS = InputTable(
    "city_stats",
    {
        "stat_id": "bigint",
        "city": "string",
        "stored_at": "timestamp",
        **dict.fromkeys(DASHBOARD_VALUES, "double"),
    },
)
CITIES = InputTable("cities", {"city": "string", "lat": "double", "lon": "double"})
LIMIT_RULES = InputTable(
    "limit_rules",
    {
        "rule_id": "bigint",
        "scheme": "string",
        "pollutant": "string",
        "threshold": "double",
    },
)


def default_cities(spark: SparkSession) -> DataFrame:
    """Return the built-in city list with the `CITIES` schema."""
    return create_local_dataframe(spark, DEFAULT_CITIES, ddl(CITIES.columns))
