"""Source and trigger configuration for the streaming camera feed."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    col,
    convert_timezone,
    lit,
    shiftleft,
    unix_micros,
)

from gantryflow.functions import clock
from gantryflow.session import SETTINGS_PREFIX, get_setting
from gantryflow.sources import folders
from gantryflow.sources.tables import SCHEMAS, table_path


@dataclass(frozen=True)
class Feed:
    """A message stream read from Kafka ``servers`` if set, or from Parquet files at ``path``.

    ``topics`` selects the topics to read; a file source reads all of them if it is empty.
    ``time_zone`` is the city's time zone, used to convert Kafka timestamps to local time.

    ``batch_limit`` caps the number of files or Kafka messages per micro-batch. If ``follow`` is
    set, a job keeps running; otherwise it stops after processing all available messages.
    """

    path: str | None = None
    servers: str | None = None
    topics: tuple[str, ...] = ()
    time_zone: str = "UTC"
    trigger_seconds: float = 5
    batch_limit: int | None = None
    follow: bool = False

    def __post_init__(self) -> None:
        if self.servers is None and self.path is None:
            raise ValueError(
                f"set {SETTINGS_PREFIX}feed.servers or {SETTINGS_PREFIX}feed.path"
            )
        if self.servers is not None and not self.topics:
            raise ValueError(f"a Kafka feed needs {SETTINGS_PREFIX}feed.topics")

    @classmethod
    def from_settings(cls, spark: SparkSession, data_dir: str) -> "Feed":
        """Build a feed from ``spark.gantryflow.feed.*``, defaulting to the one in ``data_dir``."""
        setting_parsers = {
            "path": ("path", str),
            "servers": ("servers", str),
            "topics": (
                "topics",
                lambda text: tuple(t.strip() for t in text.split(",") if t.strip()),
            ),
            "time_zone": ("timeZone", str),
            "trigger_seconds": ("triggerSeconds", float),
            "batch_limit": ("batchLimit", int),
            "follow": ("follow", lambda text: text.lower() == "true"),
        }
        overrides = {
            field: parse(text)
            for field, (name, parse) in setting_parsers.items()
            if (text := get_setting(spark, f"feed.{name}")) is not None
        }
        return cls(**{"path": table_path(data_dir, "passage_feed"), **overrides})

    def messages(self, spark: SparkSession) -> DataFrame:
        """Return a streaming DataFrame with message_id, topic, received_at and payload."""
        return (
            self._from_files(spark) if self.servers is None else self._from_kafka(spark)
        )

    def _from_files(self, spark: SparkSession) -> DataFrame:
        path = self.path
        if folders.is_file(spark, path):
            # The file source requires a directory or a glob, so wrap a single file in a glob.
            parent, sep, name = path.rpartition("/")
            path = f"{parent}{sep}{{{name}}}"
        reader = spark.readStream.schema(SCHEMAS["passage_feed"])
        if self.batch_limit is not None:
            reader = reader.option("maxFilesPerTrigger", self.batch_limit)
        messages = reader.parquet(path)
        return (
            messages.where(col("topic").isin(*self.topics)) if self.topics else messages
        )

    def _from_kafka(self, spark: SparkSession) -> DataFrame:
        reader = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", self.servers)
            .option("subscribe", ",".join(self.topics))
            .option("startingOffsets", "earliest")
        )
        if self.batch_limit is not None:
            reader = reader.option("maxOffsetsPerTrigger", self.batch_limit)
        return kafka_messages(reader.load(), self.topics, self.time_zone)


def kafka_messages(
    records: DataFrame, topics: tuple[str, ...], time_zone: str
) -> DataFrame:
    """Convert Kafka records to the feed message schema.

    The message ID packs the topic index (7 bits), the partition (12) and the offset (44), so it is
    unique and stable across replays.
    """
    topic_index = array_position(lit(list(topics)), col("topic")) - 1
    partition = col("partition").cast("long")
    local_time = convert_timezone(
        lit("UTC"), lit(time_zone), clock.from_micros(unix_micros("timestamp"))
    )
    message_id = shiftleft(topic_index, 56) + shiftleft(partition, 44) + col("offset")
    return records.select(
        message_id.alias("message_id"),
        "topic",
        local_time.alias("received_at"),
        col("value").cast("string").alias("payload"),
    )
