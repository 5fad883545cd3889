"""Streaming traffic flow and speed per station, over 60-second windows with a 10-second slide."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, when

from gantryflow.functions import clock
from gantryflow.functions.values import all_non_empty
from gantryflow.operators.readings import (
    parse_feed_records,
    filter_valid_passages,
    with_payload_fields,
    with_speed,
)
from gantryflow.session import run_concurrently
from gantryflow.sources.scratch import new_scratch_path
from gantryflow.sources.tables import SCHEMAS
from gantryflow.sources.watchlist import Watchlist
from gantryflow.streaming.feed import Feed
from gantryflow.streaming.job import MicroBatchJob, sum_columns
from gantryflow.streaming.tables import Batch
from gantryflow.streaming.timing import arrival_second, too_early, too_late
from gantryflow.streaming.watch import WatchlistHits, resolve_watchlist

WINDOW_SECONDS = 60
STEP_SECONDS = 10

_PERIOD_SECONDS = 1800
_STEPS_SCHEMA = "monitor_id string, step bigint, car_count bigint, speed_sum bigint"


def _merge_step_totals(steps: DataFrame) -> DataFrame:
    keys = [name for name in steps.columns if name not in ("car_count", "speed_sum")]
    return steps.groupBy(*keys).agg(*sum_columns("car_count", "speed_sum"))


def sliding_windows(steps: DataFrame) -> DataFrame:
    """Compute flow and average speed per station and sliding window from 10-second totals."""
    window_starts = array(
        *(col("step") - offset for offset in range(0, WINDOW_SECONDS, STEP_SECONDS))
    )
    return _merge_step_totals(steps.withColumn("step", explode(window_starts))).select(
        "monitor_id",
        clock.timestamp("step").alias("window_start"),
        clock.timestamp(col("step") + WINDOW_SECONDS).alias("window_end"),
        "car_count",
        "speed_sum",
        (col("speed_sum") / col("car_count")).alias("avg_speed"),
    )


class _SlidingSpeed(MicroBatchJob):
    """Appends each micro-batch's totals per station and 10-second step to ``speed_steps``.

    Windows are not held in memory and never close, so a message is counted however long it was
    delayed, and each batch writes only its own partial aggregates.
    """

    def __init__(self, spark: SparkSession, feed: Feed, out_dir: str | None = None):
        super().__init__(spark, feed, out_dir)
        self.steps = self.live_table(
            "speed_steps", _STEPS_SCHEMA, _PERIOD_SECONDS, _merge_step_totals
        )

    def result(self) -> DataFrame:
        return sliding_windows(self.steps.read())

    def _add_steps(self, readings: DataFrame, second: Column, batch: Batch) -> None:
        step = clock.floor_to(second, STEP_SECONDS).alias("step")
        step_totals = readings.groupBy("monitor_id", step).agg(
            count("*").alias("car_count"), F.sum("speed").alias("speed_sum")
        )
        self.steps.append(step_totals, col("step"), batch)


def _has_speed() -> Column:
    return all_non_empty("monitor_id") & col("speed").isNotNull()


class LiveRoad(_SlidingSpeed):
    """Computes arrival-time speed windows and watchlist hits; invalid rows go to ``skipped``."""

    def __init__(
        self,
        spark: SparkSession,
        feed: Feed,
        watchlist: Watchlist,
        out_dir: str | None = None,
    ):
        super().__init__(spark, feed, out_dir)
        self.watchlist = WatchlistHits(spark, feed, watchlist, self.out_dir)
        self.skipped = self.live_table(
            "skipped", SCHEMAS["passage_feed"], clock.SECONDS_PER_HOUR
        )

    def take_in(self, messages: DataFrame, batch: Batch) -> None:
        readings = with_speed(with_payload_fields(messages))
        run_concurrently(
            self.spark,
            lambda: self._add_steps(
                readings.where(_has_speed()), arrival_second(), batch
            ),
            lambda: self.skipped.append(
                readings.where(~_has_speed()), arrival_second(), batch
            ),
            lambda: self.watchlist.take_in(messages, batch),
        )


class EventTimeSpeed(_SlidingSpeed):
    """Computes event-time speed windows; records too late or too early go to ``unpunctual``."""

    def __init__(self, spark: SparkSession, feed: Feed, out_dir: str | None = None):
        super().__init__(spark, feed, out_dir)
        schema = f"{SCHEMAS['passage_feed']}, fault string"
        self.unpunctual = self.live_table("unpunctual", schema, clock.SECONDS_PER_HOUR)

    def take_in(self, messages: DataFrame, batch: Batch) -> None:
        fault = when(too_late(), "too_late").when(too_early(), "too_early")
        readings = with_speed(
            filter_valid_passages(parse_feed_records(messages))
        ).withColumn("fault", fault)
        rejected = readings.where(fault.isNotNull())
        on_time = readings.where(fault.isNull())
        run_concurrently(
            self.spark,
            lambda: self._add_steps(on_time.where(_has_speed()), col("second"), batch),
            lambda: self.unpunctual.append(rejected, arrival_second(), batch),
        )


def live_road_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the live road job and return its speed windows so far."""
    out_dir = out_dir or new_scratch_path(spark, "live-road")
    watchlist = resolve_watchlist(spark, data_dir, out_dir)
    return LiveRoad(
        spark, Feed.from_settings(spark, data_dir), watchlist, out_dir
    ).run()


def stream_event_time_speed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the event-time speed job and return its speed windows so far."""
    return EventTimeSpeed(spark, Feed.from_settings(spark, data_dir), out_dir).run()
