"""Streaming alerts for registered cameras that have stopped sending messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, floor, lit

from gantryflow.functions import clock
from gantryflow.operators.intervals import find_inactivity_gaps
from gantryflow.operators.readings import parse_feed_records
from gantryflow.plans.health import CAMERA_KEYS, registered_cameras
from gantryflow.sources.tables import read_table
from gantryflow.streaming.feed import Feed
from gantryflow.streaming.job import SummarisingJob
from gantryflow.streaming.tables import Batch
from gantryflow.streaming.timing import arrival_second

SILENCE_SECONDS = 1800


class CameraSilence(SummarisingJob):
    """Detects cameras that send no messages for more than 30 minutes.

    An alert is written to ``silence_alerts`` as soon as the rest of the feed has advanced past that
    threshold, and is retracted if the camera's messages turn out to have only been delayed.
    """

    name = "silence_alerts"
    summary_schema = "monitor_id string, camera_id string, first bigint, last bigint"
    published_schema = "monitor_id string, camera_id string, silent_from timestamp_ntz"
    period = reach = SILENCE_SECONDS

    def __init__(
        self,
        spark: SparkSession,
        feed: Feed,
        registry: DataFrame,
        out_dir: str | None = None,
    ):
        super().__init__(spark, feed, out_dir)
        self._cameras = registered_cameras(registry).select(*CAMERA_KEYS)

    def summarise(self, messages: DataFrame) -> DataFrame:
        bound_cols = (
            clock.to_micros("received_at").alias(name) for name in ("first", "last")
        )
        return parse_feed_records(messages).select(
            *CAMERA_KEYS, *bound_cols, arrival_second()
        )

    def combine(self, summaries: DataFrame) -> DataFrame:
        grouped = summaries.groupBy(*CAMERA_KEYS, "period")
        return grouped.agg(F.min("first").alias("first"), F.max("last").alias("last"))

    def derive(self, summaries: DataFrame) -> DataFrame:
        """Find each camera's inactivity gaps, including those at the start and end of the feed."""
        feed_bound = explode(lit(self.arrivals()).cast("array<bigint>"))
        bounds = self._cameras.withColumn("first", feed_bound).withColumn(
            "last", col("first")
        )
        active_intervals = summaries.join(self._cameras, list(CAMERA_KEYS), "semi")
        intervals = active_intervals.withColumn("recovered", lit(True)).unionByName(
            bounds.withColumn("recovered", lit(False))
        )
        start_second = floor(col("since").cast("decimal(20)") / clock.MICROS_PER_SECOND)
        gaps = find_inactivity_gaps(
            intervals,
            CAMERA_KEYS,
            SILENCE_SECONDS * clock.MICROS_PER_SECOND,
            desc("recovered"),
        )
        return gaps.select(
            *CAMERA_KEYS,
            clock.from_micros("since").alias("silent_from"),
            clock.from_micros("until").alias("silent_until"),
            "recovered",
            start_second.alias("begins"),
            start_second.alias("ends"),
        )

    def take_in(self, messages: DataFrame, batch: Batch) -> None:
        if arrivals := self.arrivals():
            # Gaps from the last 30 minutes can cross the threshold just because time has advanced.
            self.outdate(arrivals[-1] // clock.MICROS_PER_SECOND - SILENCE_SECONDS)
        super().take_in(messages, batch)

    def result(self) -> DataFrame:
        return self.derive(self.summaries.read()).drop("begins", "ends")


def stream_camera_silence(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the camera silence job and return all inactivity gaps of registered cameras so far."""
    registry = read_table(spark, data_dir, "camera_registry")
    return CameraSilence(
        spark, Feed.from_settings(spark, data_dir), registry, out_dir
    ).run()
