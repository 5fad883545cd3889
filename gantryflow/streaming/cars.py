"""Per-car streaming jobs: last known location and trip sessionisation."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lag, lit, struct

from gantryflow.functions import clock
from gantryflow.operators.readings import parse_feed_records, sightings
from gantryflow.operators.tracks import TRIP_PAUSE_SECONDS
from gantryflow.streaming.feed import Feed
from gantryflow.streaming.job import MicroBatchJob, SummarisingJob, sum_columns
from gantryflow.streaming.tables import Batch
from gantryflow.streaming.timing import (
    MAX_LATE_SECONDS,
    filter_on_time_sightings,
    too_early,
)

_LAST_SEEN_SCHEMA = (
    "car string, last_time timestamp_ntz, message_id bigint, monitor_id string, camera_id string, "
    "first_time timestamp_ntz, readings bigint"
)


def _merge_last_seen(rows: DataFrame) -> DataFrame:
    latest_cols = ("last_time", "message_id", "monitor_id", "camera_id")
    return rows.groupBy("car", "period").agg(
        *(F.max(struct(*latest_cols))[name].alias(name) for name in latest_cols),
        F.min("first_time").alias("first_time"),
        *sum_columns("readings"),
    )


class CarLastSeen(MicroBatchJob):
    """Tracks each car's latest reading by event time, however late it arrives.

    Each micro-batch appends one row per car to ``last_seen``. ``result`` merges a car's rows on
    read; the stored rows are merged at each compaction and when the job ends.
    """

    def __init__(self, spark: SparkSession, feed: Feed, out_dir: str | None = None):
        super().__init__(spark, feed, out_dir)
        self._cars = self.live_table(
            "last_seen", _LAST_SEEN_SCHEMA, clock.SECONDS_PER_DAY, _merge_last_seen
        )

    def take_in(self, messages: DataFrame, batch: Batch) -> None:
        event_time = clock.timestamp("second")
        fixed_period = lit(0)
        readings = sightings(parse_feed_records(messages)).where(~too_early())
        summary_cols = {
            "first_time": event_time,
            "last_time": event_time,
            "readings": lit(1),
            "period": fixed_period,
        }
        self._cars.append(
            _merge_last_seen(readings.withColumns(summary_cols)), fixed_period, batch
        )

    def wind_up(self) -> None:
        self._cars.compact()

    def result(self) -> DataFrame:
        return self._cars.read()


def _trip_aggregates() -> list[Column]:
    return [
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        *sum_columns("readings"),
    ]


class CarTrips(SummarisingJob):
    """Sessionises readings and writes each trip to ``trips`` once the feed has advanced past it.

    A car's readings in the same 30-minute period belong to one trip, so they are aggregated into
    one summary. A delayed reading can still extend a published trip or merge two trips.
    """

    name = "trips"
    summary_schema = (
        "car string, first struct<second: bigint, monitor_id: string>, "
        "last struct<second: bigint, monitor_id: string>, readings bigint"
    )
    published_schema = (
        "car string, start_time timestamp_ntz, end_time timestamp_ntz, origin string, "
        "destination string, readings bigint"
    )
    period = reach = TRIP_PAUSE_SECONDS
    patience = TRIP_PAUSE_SECONDS + MAX_LATE_SECONDS
    usual_span = 2 * clock.SECONDS_PER_HOUR

    def summarise(self, messages: DataFrame) -> DataFrame:
        visit = struct("second", "monitor_id")
        summary_cols = {"first": visit, "last": visit, "readings": lit(1)}
        return filter_on_time_sightings(messages).withColumns(summary_cols)

    def combine(self, summaries: DataFrame) -> DataFrame:
        return summaries.groupBy("car", "period").agg(*_trip_aggregates())

    def derive(self, summaries: DataFrame) -> DataFrame:
        start_second = col("first.second")
        end_second = col("last.second")
        car_window = Window.partitionBy("car").orderBy(start_second)
        trips = (
            summaries.withColumn(
                "pause", start_second - lag(end_second).over(car_window)
            )
            .withColumn(
                "trip", count_if(col("pause") > TRIP_PAUSE_SECONDS).over(car_window)
            )
            .groupBy("car", "trip")
            .agg(*_trip_aggregates())
        )
        return trips.select(
            "car",
            clock.timestamp(start_second).alias("start_time"),
            clock.timestamp(end_second).alias("end_time"),
            col("first.monitor_id").alias("origin"),
            col("last.monitor_id").alias("destination"),
            "readings",
            start_second.alias("begins"),
            end_second.alias("ends"),
        )


def stream_car_last_seen(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the last-seen job and return the location and time of each car's latest reading."""
    return CarLastSeen(spark, Feed.from_settings(spark, data_dir), out_dir).run()


def stream_car_trips(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the trips job and return all trips so far, including those still in progress."""
    return CarTrips(spark, Feed.from_settings(spark, data_dir), out_dir).run()
