"""Message topics backed by Kafka or a directory of Parquet files.

With either backend, consumers read `message_id`, `received_at` and `payload`, and producers supply
an integer `key` and a binary `payload`.
"""

import json
from abc import ABC, abstractmethod
from contextlib import closing
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.sources.files import Location, append_parquet
from airshed.sources.inputs import TOPIC_MESSAGES

_PARTITION_BITS = 16
_BYTES_DESERIALIZER = "org.apache.kafka.common.serialization.ByteArrayDeserializer"

# Identifies a row's source file by its path hash, normalizing the slashes after the URI scheme.
_FILE_KEY_EXPR = "md5(regexp_replace(_metadata.file_path, ':/+', ':'))"


class Topic(ABC):
    """An append-only message log, written by producers and read by consumers."""

    @abstractmethod
    def read(self, spark: SparkSession) -> DataFrame:
        """Read the topic's current messages as a batch DataFrame."""

    @abstractmethod
    def stream(self, spark: SparkSession) -> DataFrame:
        """Read the topic as a streaming DataFrame."""

    @abstractmethod
    def publish(self, messages: DataFrame) -> None:
        """Append all of `messages`."""

    @abstractmethod
    def unpublished(self, messages: DataFrame) -> DataFrame:
        """Return the messages whose key is not already in the topic."""

    @abstractmethod
    def end(self, spark: SparkSession) -> str:
        """Return the position after the latest message, serialized as a string."""

    @abstractmethod
    def before(self, position: str) -> "Topic":
        """Return a view of the topic whose `read` stops at `position`."""

    @abstractmethod
    def after(self, position: str) -> "Topic":
        """Return a view of the topic whose `stream` starts at `position`."""

    def publish_new(self, messages: DataFrame) -> None:
        """Publish only messages with keys not already in the topic, so reruns are idempotent."""
        self.publish(self.unpublished(messages))


@dataclass(frozen=True)
class FolderTopic(Topic):
    """A topic backed by Parquet files. A message's ID is the key it was published with.

    A position is a set of files. The `files` predicate prunes other files without opening them.
    """

    path: str
    files_per_batch: int | None = None
    files: str = field(default="true", repr=False)

    def read(self, spark: SparkSession) -> DataFrame:
        return TOPIC_MESSAGES.read(spark, self.path, self.files)

    def stream(self, spark: SparkSession) -> DataFrame:
        return TOPIC_MESSAGES.stream(spark, self.path, self.files_per_batch, self.files)

    def end(self, spark: SparkSession) -> str:
        Location(spark, self.path).make_folder()
        files_df = spark.read.load(self.path, "binaryFile", recursiveFileLookup=True)
        file_keys = files_df.selectExpr(_FILE_KEY_EXPR).toArrow()[0].to_pylist()
        return ", ".join(f"'{key}'" for key in file_keys or [""])

    def before(self, position: str) -> "FolderTopic":
        return replace(self, files=f"{_FILE_KEY_EXPR} IN ({position})")

    def after(self, position: str) -> "FolderTopic":
        return replace(self, files=f"{_FILE_KEY_EXPR} NOT IN ({position})")

    def publish(self, messages: DataFrame) -> None:
        records = messages.select(
            F.col("key").alias("message_id"),
            F.current_timestamp().alias("received_at"),
            "payload",
        )
        append_parquet(records.write, self.path)

    def unpublished(self, messages: DataFrame) -> DataFrame:
        spark = messages.sparkSession
        if not Location(spark, self.path).names():
            return messages
        # Keys are mostly increasing, so a range filter lets the scan skip most files.
        min_key, max_key = messages.agg(F.min("key"), F.max("key")).first()
        keys = self.read(spark).select(F.col("message_id").alias("key"))
        return messages.join(
            keys.filter(F.col("key").between(min_key, max_key)), "key", "left_anti"
        )


@dataclass(frozen=True)
class KafkaTopic(Topic):
    """A Kafka topic. Requires Spark's Kafka connector, which receives `options`.

    Writes are not transactional, so a retried task can publish duplicates (at-least-once).
    """

    servers: str
    name: str
    options: dict[str, str] = field(default_factory=dict, repr=False)

    def read(self, spark: SparkSession) -> DataFrame:
        return from_kafka_records(self._load(spark.read))

    def stream(self, spark: SparkSession) -> DataFrame:
        reader = spark.readStream.option("startingOffsets", "earliest")
        return from_kafka_records(self._load(reader))

    def end(self, spark: SparkSession) -> str:
        """Fetch end offsets with the bundled Kafka client, as the connector has no API for this."""
        kafka = spark._jvm.org.apache.kafka
        options = self._connection().items()
        config = {
            key[len("kafka.") :]: value
            for key, value in options
            if key.startswith("kafka.")
        }
        config |= dict.fromkeys(
            ("key.deserializer", "value.deserializer"), _BYTES_DESERIALIZER
        )
        with closing(kafka.clients.consumer.KafkaConsumer(config)) as consumer:
            partition_ids = [
                info.partition() for info in consumer.partitionsFor(self.name)
            ]
            partitions = [
                kafka.common.TopicPartition(self.name, i) for i in partition_ids
            ]
            offsets = consumer.endOffsets(partitions)
            return json.dumps(
                {self.name: dict(zip(partition_ids, map(offsets.get, partitions)))}
            )

    def before(self, position: str) -> "KafkaTopic":
        return replace(self, options=self.options | {"endingOffsets": position})

    def after(self, position: str) -> "KafkaTopic":
        return replace(self, options=self.options | {"startingOffsets": position})

    def publish(self, messages: DataFrame) -> None:
        records = messages.select(
            F.col("key").cast("string"), F.col("payload").alias("value")
        )
        writer = records.write.format("kafka").options(
            topic=self.name, **self._connection()
        )
        writer.save(mode="append")

    def unpublished(self, messages: DataFrame) -> DataFrame:
        key = F.col("key").cast("string").try_cast("bigint").alias("key")
        keys = self._load(messages.sparkSession.read).select(key)
        return messages.join(keys, "key", "left_anti")

    def _load(self, reader) -> DataFrame:
        return (
            reader.format("kafka")
            .options(subscribe=self.name, **self._connection())
            .load()
        )

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages, deriving a replay-stable ID from offset and partition."""
    message_id = F.shiftleft("offset", _PARTITION_BITS) + F.col("partition")
    return records.select(
        message_id.alias("message_id"),
        F.col("timestamp").alias("received_at"),
        F.col("value").alias("payload"),
    )
