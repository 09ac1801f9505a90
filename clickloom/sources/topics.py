"""Streaming sources: Kafka topics and append-only Parquet folders."""

import json
import uuid
from collections.abc import Mapping
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.functions import ROW_INDEX_IN_PARTITION, extend, named_exprs
from clickloom.schemas import MESSAGES, Schema
from clickloom.sources.storage import Location, read_table_or_empty

DEFAULT_TOPIC = "user_actions"

# Snapshot of the latest offset per topic partition (and per file for folder-backed topics).
POSITIONS = Schema(topic_partition="bigint", file="string", start_after="bigint")

# The producer waits up to 100 ms to fill batches of 64 KiB.
_PRODUCER_OPTIONS = {"kafka.linger.ms": "100", "kafka.batch.size": "65536"}
_FILES_PER_BATCH = 8
_FILE = "_metadata.file_path"


class StreamSource(Protocol):
    """A source that can be read as a streaming DataFrame."""

    spark: SparkSession

    def stream(self) -> DataFrame: ...


class FolderSource:
    """A Parquet folder to which a producer appends files.

    ``batch_limit`` caps the rows per micro-batch by limiting both the records written per file
    and the files read per trigger.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: Schema,
        batch_limit: int | None = None,
    ):
        self.spark = spark
        self.location = location
        self.schema = schema
        self.batch_limit = batch_limit
        self._reading, self._writing = {}, {}
        if batch_limit:
            files_per_trigger = min(_FILES_PER_BATCH, batch_limit)
            self._reading = {"maxFilesPerTrigger": files_per_trigger}
            self._writing = {"maxRecordsPerFile": batch_limit // files_per_trigger}

    def append(self, df: DataFrame) -> None:
        self.schema.conform(df).write.options(**self._writing).mode("append").parquet(
            self.location
        )

    def read(self) -> DataFrame:
        return read_table_or_empty(self.spark, self.location, self.schema)

    def stream(self) -> DataFrame:
        Location(self.spark, self.location).make_folder()
        reader = self.spark.readStream.schema(self.schema.ddl).options(**self._reading)
        return reader.parquet(self.location, recursiveFileLookup=True)


class BatchIdSource(FolderSource):
    """An intermediate source between two queries. Batch writes are atomic and idempotent."""

    def _numbers(self) -> list[int]:
        return Location(self.spark, self.location).numbered("delivery")

    def _publish(self, df: DataFrame, delivery_id: int) -> None:
        target = Location(self.spark, f"{self.location}/delivery={delivery_id}")
        if not target.exists():
            staging = Location(self.spark, f"{self.location}.drafts/{uuid.uuid4().hex}")
            aligned_df = self.schema.empty(self.spark).unionByName(
                df, allowMissingColumns=True
            )
            self.schema.conform(aligned_df).write.parquet(staging.url)
            staging.move_to(target)

    def deliver(self, df: DataFrame, batch_id: int) -> None:
        """Publish a batch, filling missing columns with nulls."""
        self._publish(df, 2 * batch_id)

    def deliver_last(self, df: DataFrame) -> None:
        """Publish a trailing delivery after the latest batch, unless one already exists."""
        self._publish(df, max(self._numbers(), default=-2) | 1)

    def read_last(self, before: int) -> DataFrame:
        """Read the latest delivery preceding batch ID ``before``."""
        previous_id = next(
            (
                delivery_id
                for delivery_id in self._numbers()
                if delivery_id < 2 * before
            ),
            None,
        )
        return read_table_or_empty(
            self.spark, f"{self.location}/delivery={previous_id}", self.schema
        )

    def read(self) -> DataFrame:
        Location(self.spark, self.location).make_folder()
        return self.spark.read.schema(self.schema.ddl).parquet(
            self.location, recursiveFileLookup=True
        )


class FolderTopic(FolderSource):
    """A folder-backed message topic for environments without a broker."""

    def __init__(
        self, spark: SparkSession, location: str, batch_limit: int | None = None
    ):
        super().__init__(spark, location, MESSAGES, batch_limit)

    def last_arrival(self, after: str) -> DataFrame:
        """Return one row with the latest ``arrived_at``, which is null if nothing arrived at or after ``after``."""
        return (
            self.read()
            .where(f"arrived_at >= {after}")
            .selectExpr("max(arrived_at) AS arrived_at")
        )

    def positions(self) -> DataFrame:
        """Return the latest offset per partition and file as ``POSITIONS`` rows."""
        Location(self.spark, self.location).make_folder()
        messages_df = self.spark.read.schema(self.schema.ddl).parquet(
            self.location, recursiveFileLookup=True
        )
        return messages_df.groupBy("topic_partition", *named_exprs(file=_FILE)).agg(
            *named_exprs(start_after="max(msg_offset)")
        )

    def stream_after(self, positions_df: DataFrame) -> DataFrame:
        """Stream the topic without opening the files in ``positions_df``. The stream also keeps its own list of them."""
        backlog_files = positions_df.selectExpr("collect_set(file)").first()[0]
        return self.stream().where(~F.expr(_FILE).isin(backlog_files))

    def publish(self, payloads_df: DataFrame) -> None:
        """Append payloads. Each task acts as a topic partition, with offsets starting after the current maximum."""
        start_offset = (
            self.read().selectExpr("coalesce(max(msg_offset) + 1, 0)").first()[0]
        )
        metadata_columns = named_exprs(
            topic_partition="spark_partition_id()",
            msg_offset=f"{start_offset} + {ROW_INDEX_IN_PARTITION}",
            arrived_at="current_timestamp()",
        )
        self.append(payloads_df.select(*metadata_columns, "payload"))


class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector; ``options`` are passed through unchanged."""

    def __init__(
        self,
        spark: SparkSession,
        bootstrap_servers: str,
        topic_name: str = DEFAULT_TOPIC,
        batch_limit: int | None = None,
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.batch_limit = batch_limit
        common_options = {
            "kafka.bootstrap.servers": bootstrap_servers,
            **(options or {}),
        }
        limit_options = (
            {"maxOffsetsPerTrigger": str(batch_limit)} if batch_limit else {}
        )
        self.producer_options = {
            "topic": topic_name,
            **_PRODUCER_OPTIONS,
            **common_options,
        }
        self.consumer_options = {
            "subscribe": topic_name,
            "startingOffsets": "latest",
            **limit_options,
            **common_options,
        }
        self.backlog_options = {
            "subscribe": topic_name,
            **common_options,
            "startingOffsets": "earliest",
        }

    @staticmethod
    def as_messages(records_df: DataFrame) -> DataFrame:
        """Map Kafka record columns to the ``MESSAGES`` schema."""
        columns = named_exprs(
            topic_partition="partition",
            msg_offset="offset",
            arrived_at="timestamp",
            payload="value",
        )
        return MESSAGES.conform(records_df.select(*columns))

    def last_arrival(self, after: str) -> DataFrame:
        """Return one row with the current time as an upper bound on ``arrived_at``."""
        return self.spark.sql("SELECT current_timestamp() AS arrived_at")

    def positions(self) -> DataFrame:
        """Return the latest offset per partition as ``POSITIONS`` rows."""
        return extend(
            self.read()
            .groupBy("topic_partition")
            .agg(*named_exprs(start_after="max(msg_offset)")),
            file="NULL",
        )

    def options_after(self, positions_df: DataFrame) -> dict[str, str]:
        """Build consumer options that resume after the given offsets. Other partitions start at earliest (-2)."""
        next_offsets = dict(
            positions_df.selectExpr("topic_partition", "start_after + 1").collect()
        )
        offsets = {
            str(partition): next_offsets.get(partition, -2)
            for partition in range(max(next_offsets, default=-1) + 1)
        }
        starting_offsets = (
            json.dumps({self.consumer_options["subscribe"]: offsets})
            if offsets
            else "earliest"
        )
        return self.consumer_options | {"startingOffsets": starting_offsets}

    def stream_after(self, positions_df: DataFrame) -> DataFrame:
        return self.as_messages(
            self.spark.readStream.load(
                format="kafka", **self.options_after(positions_df)
            )
        )

    def publish(self, payloads_df: DataFrame) -> None:
        values_df = payloads_df.selectExpr("payload AS value")
        values_df.write.format("kafka").options(**self.producer_options).save()

    def read(self) -> DataFrame:
        return self.as_messages(
            self.spark.read.load(format="kafka", **self.backlog_options)
        )

    def stream(self) -> DataFrame:
        return self.as_messages(
            self.spark.readStream.load(format="kafka", **self.consumer_options)
        )


Topic = FolderTopic | KafkaTopic


def open_topic(
    spark: SparkSession,
    location: str,
    batch_limit: int | None = None,
    options: Mapping[str, str] | None = None,
) -> Topic:
    """Return a Kafka topic for ``kafka://host:port[,host:port]/topic``, otherwise a folder-backed topic."""
    if not location.startswith("kafka://"):
        return FolderTopic(spark, location, batch_limit)
    bootstrap_servers, _, topic_name = location.removeprefix("kafka://").partition("/")
    return KafkaTopic(
        spark, bootstrap_servers, topic_name or DEFAULT_TOPIC, batch_limit, options
    )
