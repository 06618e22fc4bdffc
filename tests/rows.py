"""Builders for synthetic test data."""

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from airshed.model import POLLUTANTS
from airshed.sources.inputs import READINGS, InputTable

# Monday 2024-01-01 00:00 UTC.
START_TS = 1_704_067_200

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def epoch_to_datetime(seconds: float) -> datetime:
    return datetime(1970, 1, 1, tzinfo=UTC) + timedelta(seconds=seconds)


def create_arrow_table(table: InputTable, rows: list[dict]) -> pa.Table:
    """Create an Arrow table with the input table's schema, filling missing fields with null."""
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in table.columns.items()}
    )
    return pa.Table.from_pylist(rows, schema)


def create_input_df(
    spark: SparkSession, table: InputTable, rows: list[dict]
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(table, rows))


def create_readings_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Create a readings DataFrame, defaulting `reading_id` to the row index."""
    return create_input_df(
        spark, READINGS, [{"reading_id": n, **row} for n, row in enumerate(rows)]
    )


def write_landing_file(table: pa.Table, landing_dir: Path) -> None:
    """Write a new Parquet file to a streaming source directory."""
    landing_dir.mkdir(exist_ok=True)
    pq.write_table(
        table, landing_dir / f"{len(list(landing_dir.iterdir())):04}.parquet"
    )


def air_quality(values: dict) -> dict:
    components = {name: values[name] for name in POLLUTANTS if name in values}
    return {"main": {"aqi": values.get("aqi")}, "components": components}


def payload(city: str | None, ts: int | None, **values) -> bytes:
    body = {"city": city, "timestamp": ts, "temperature": values.get("temperature")}
    return json.dumps({**body, "air_quality": air_quality(values)}).encode()


def message(message_id: int, city: str, ts: int, delay: float = 1, **values) -> dict:
    metadata = {"message_id": message_id, "received_at": epoch_to_datetime(ts + delay)}
    return {**metadata, "payload": payload(city, ts, **values)}


def response(
    poll_id: int, city: str, fetched_at: float, body, status: int | None = 200
) -> dict:
    body_text = json.dumps(body) if isinstance(body, dict) else body
    poll = {
        "poll_id": poll_id,
        "city": city,
        "fetched_at": epoch_to_datetime(fetched_at),
    }
    return {**poll, "http_status": status, "body_text": body_text}


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    selected_df = df.select(*columns or df.columns)
    return [tuple(row) for row in selected_df.orderBy(*selected_df.columns).collect()]
