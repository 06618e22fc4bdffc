"""Shared Spark session configuration for tests."""

from pyspark.sql import SparkSession

from airshed.operators.lookup import BROADCAST_ROWS_SETTING

# Disable partition coalescing and broadcast joins so small inputs execute like large ones.
LARGE_DATA_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    BROADCAST_ROWS_SETTING: "0",
}

FEW_STATE_PARTITIONS_CONF = {"spark.sql.shuffle.partitions": "2"}


def create_isolated_session(spark: SparkSession, conf: dict[str, str]) -> SparkSession:
    """Create a session on the same SparkContext whose config is isolated from other tests."""
    session = spark.newSession()
    for key, value in conf.items():
        session.conf.set(key, value)
    return session
