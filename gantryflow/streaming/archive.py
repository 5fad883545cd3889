"""Streaming jobs that decode and archive the feed and deduplicate its messages by payload."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, struct, when, xxhash64
from pyspark.sql.streaming import DataStreamWriter

from gantryflow.functions import clock
from gantryflow.functions.values import null_if_empty
from gantryflow.operators.readings import (
    reading_status,
    with_payload_fields,
    with_second,
    with_speed,
)
from gantryflow.sources.store import StoredTable
from gantryflow.sources.tables import PASSAGE_COLUMNS
from gantryflow.streaming.feed import Feed
from gantryflow.streaming.job import StreamingJob, SummarisingJob
from gantryflow.streaming.timing import arrival_second

DEDUP_WINDOW_SECONDS = 600

_DECODED_SCHEMA = (
    "message_id bigint, status string, action_date string, monitor_id string, camera_id string, "
    "car string, action_time timestamp_ntz, speed int, road_id string, area_id string"
)


def decode(messages: DataFrame) -> DataFrame:
    """Parse messages into typed fields and a ``status``. Malformed payloads get null fields."""
    is_record = col("is_record")
    parsed_df = with_payload_fields(messages).withColumns(
        {name: when(is_record, null_if_empty(name)) for name in PASSAGE_COLUMNS}
    )
    record_status = reading_status(col("second"), col("speed"))
    status = when(is_record, record_status).otherwise("bad_shape")
    return (
        with_speed(with_second(parsed_df))
        .withColumn("action_time", clock.timestamp("second"))
        .select("message_id", status.alias("status"), *PASSAGE_COLUMNS, "payload")
    )


class FeedArchive(StreamingJob):
    """Appends valid messages to ``readings``, partitioned by day, and others to ``quarantine``."""

    def outputs(self, messages: DataFrame) -> dict[str, DataStreamWriter]:
        decoded_df = decode(messages)
        is_valid = col("status") == "ok"
        valid_df = (
            decoded_df.where(is_valid)
            .drop("payload")
            .withColumn("day", col("action_time").cast("date"))
        )
        return {
            "readings": self._sink("readings", valid_df).partitionBy("day"),
            "quarantine": self._sink("quarantine", decoded_df.where(~is_valid)),
        }

    def result(self) -> DataFrame:
        readings, quarantine = (
            StoredTable(
                self.spark, f"{self.out_dir}/{name}", _DECODED_SCHEMA, ()
            ).read()
            for name in ("readings", "quarantine")
        )
        return readings.union(quarantine)

    def _sink(self, name: str, df: DataFrame) -> DataStreamWriter:
        return df.writeStream.format("parquet").option("path", f"{self.out_dir}/{name}")


class FeedDeduplicator(SummarisingJob):
    """Writes messages to ``deliveries`` unless their payload was seen in the previous ten minutes.

    Only a payload's first message in a period can qualify, so messages are aggregated to one row
    per payload and period, however often a heartbeat repeats. If a late message reveals that a
    stored message is a duplicate, the stored message is retracted.
    """

    name = "deliveries"
    summary_schema = (
        "payload string, opener struct<arrival: bigint, id: bigint>, last bigint"
    )
    published_schema = "message_id bigint, received_at timestamp_ntz, payload string"
    period, reach, patience, usual_span = clock.SLOT_SECONDS, 0, 0, DEDUP_WINDOW_SECONDS

    def summarise(self, messages: DataFrame) -> DataFrame:
        arrival = clock.to_micros("received_at")
        sort_key = struct(arrival.alias("arrival"), col("message_id").alias("id"))
        return messages.where(col("payload").isNotNull()).select(
            "payload", sort_key.alias("opener"), arrival.alias("last"), arrival_second()
        )

    def combine(self, summaries: DataFrame) -> DataFrame:
        groups = summaries.groupBy(_payload_hash().alias("hash"), "payload", "period")
        return groups.agg(
            F.min("opener").alias("opener"), F.max("last").alias("last")
        ).drop("hash")

    def derive(self, summaries: DataFrame) -> DataFrame:
        arrival = col("opener.arrival")
        payload_window = Window.partitionBy(_payload_hash(), "payload").orderBy(arrival)
        gap = arrival - lag("last").over(payload_window)
        return (
            summaries.withColumn(
                "is_copy", gap <= DEDUP_WINDOW_SECONDS * clock.MICROS_PER_SECOND
            )
            .where(~col("is_copy").eqNullSafe(True))
            .select(col("opener.id"), clock.from_micros(arrival), "payload")
            .toDF("message_id", "received_at", "payload")
            .withColumns(
                {
                    "begins": arrival_second() - DEDUP_WINDOW_SECONDS,
                    "ends": arrival_second(),
                }
            )
        )

    def wind_up(self) -> None:
        self.publish(patience=None)


def _payload_hash() -> Column:
    """Hash the payload for a fast leading sort key, since raw payloads share a date prefix."""
    return xxhash64("payload")


def stream_feed_archive(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Archive all available feed messages and return them, both valid and quarantined."""
    return FeedArchive(spark, Feed.from_settings(spark, data_dir), out_dir).run()


def stream_first_deliveries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return all available feed messages with duplicate deliveries removed."""
    return FeedDeduplicator(spark, Feed.from_settings(spark, data_dir), out_dir).run()
