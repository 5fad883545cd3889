"""A route's conversion funnel, updated incrementally from the feed."""

from collections.abc import Sequence
from math import inf

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    col,
    collect_list,
    desc,
    explode,
    lag,
    lit,
    reverse,
    when,
)

from gantryflow.functions import clock
from gantryflow.functions.values import half_up_ratio
from gantryflow.operators.joins import bloom_semi_join
from gantryflow.operators.matching import count_prefix_matches, build_route_steps
from gantryflow.operators.ranking import top_n_per_group
from gantryflow.operators.timelines import Timelines, find_hot_keys
from gantryflow.sources.frames import cached
from gantryflow.sources.scratch import Workspace
from gantryflow.sources.store import ProgressCheckpoint, StoredTable
from gantryflow.streaming.feed import Feed
from gantryflow.streaming.job import MicroBatchJob, sum_columns
from gantryflow.streaming.tables import Batch
from gantryflow.streaming.timing import filter_on_time_sightings

DEFAULT_ROUTE = ("0000", "0001", "0002", "0003")

# Retention for hourly open-match snapshots; an older batch falls back to scanning all readings.
_RETENTION_HOURS = 48

_READINGS_SCHEMA = "car string, second bigint, monitor_id string, came_with bigint"
_CHANGES_SCHEMA = "step int, matches bigint"


def _turn(hour: int) -> int:
    return hour // clock.SECONDS_PER_HOUR % _RETENTION_HOURS


def _sum_matches_by_step(changes: DataFrame) -> DataFrame:
    return changes.groupBy("step", "period").agg(*sum_columns("matches"))


class RouteConversion(MicroBatchJob):
    """Appends each micro-batch's per-step match count deltas to ``conversion``.

    A late reading can complete a match or invalidate a counted one, across any time gap. The delta
    is therefore the match count of the batch's cars with the new readings minus the count without
    them. Earlier history is only needed as a snapshot of the matches still open at the start of a
    recent hour; these snapshots are written as the feed advances.
    """

    def __init__(
        self,
        spark: SparkSession,
        feed: Feed,
        route: Sequence[str],
        out_dir: str | None = None,
    ):
        super().__init__(spark, feed, out_dir)
        self._route = list(route)
        self._steps = build_route_steps(spark, {0: self._route})
        self._readings = self.live_table(
            "conversion_readings", _READINGS_SCHEMA, clock.SECONDS_PER_HOUR
        )
        self._changes = self.live_table(
            "conversion", _CHANGES_SCHEMA, clock.SECONDS_PER_DAY, _sum_matches_by_step
        )
        path = f"{self.out_dir}/open_matches"
        self._open = StoredTable(
            spark, path, f"{_READINGS_SCHEMA}, turn int", ("turn",)
        )
        self._open_hours = ProgressCheckpoint(spark, f"{path}.progress")

    def take_in(self, messages: DataFrame, batch: Batch) -> None:
        earliest = batch.seconds[0]
        snapshot_hours = [
            hour
            for hour in self._open_hours.read().get("hours", [])
            if hour <= earliest
        ]
        self._open_hours.write({"hours": snapshot_hours})
        new_readings = filter_on_time_sightings(messages).withColumn(
            "came_with", lit(batch.number)
        )
        self._readings.append(new_readings, col("second"), batch)
        is_new = col("came_with") == batch.number
        signs = explode(when(is_new, lit([1])).otherwise(lit([1, -1])))
        snapshot = self._open.read(
            f"turn={_turn(hour)}" for hour in snapshot_hours[-1:]
        ).drop("turn")
        history = snapshot.unionByName(
            self._readings.read(max(snapshot_hours, default=-inf))
        )
        affected = bloom_semi_join(history, new_readings.select("car"))
        with Workspace() as workspace, cached(affected):
            signed = affected.withColumn("sign", signs)
            hot_keys = find_hot_keys(affected, "car")
            tracks = Timelines.of(
                signed, ["car", "sign"], ["monitor_id"], hot_keys, workspace.store
            )
            deltas = (
                count_prefix_matches(tracks, self._steps, len(self._route))
                .groupBy("step")
                .agg(F.sum(col("matches") * col("sign")).alias("matches"))
            )
            self._changes.append(deltas, lit(0), batch)
        if (
            hour := earliest
            - earliest % clock.SECONDS_PER_HOUR
            - clock.SECONDS_PER_HOUR
        ) > max(snapshot_hours, default=-inf):
            self._store_open_matches(history, snapshot_hours, hour)

    def _store_open_matches(
        self, history: DataFrame, snapshot_hours: list[int], hour: int
    ) -> None:
        """Snapshot the last readings of tracks that end in a route prefix just before ``hour``."""
        newest_first = [desc("second"), desc("monitor_id")]
        max_prefix_len = len(self._route) - 1
        tails = top_n_per_group(
            history.where(col("second") < hour), ["car"], newest_first, max_prefix_len
        )
        car_window = Window.partitionBy("car")
        suffix = reverse(collect_list("monitor_id").over(car_window.orderBy("place")))
        open_matches = (
            tails.withColumn(
                "begins", suffix == F.slice(lit(self._route), 1, col("place"))
            )
            .withColumn("is_open", bool_or("begins").over(car_window))
            .where("is_open")
            .withColumn("turn", lit(_turn(hour)))
        )
        retained_hours = [
            other for other in snapshot_hours if _turn(other) != _turn(hour)
        ]
        self._open_hours.write({"hours": retained_hours})
        self._open.replace(open_matches, [f"turn={_turn(hour)}"])
        self._open_hours.write({"hours": [*retained_hours, hour]})

    def result(self) -> DataFrame:
        prev_matches = lag("matches").over(
            Window.partitionBy("route_id").orderBy("step")
        )
        return (
            self._steps.join(self._changes.read(), "step", "left")
            .fillna(0)
            .select(
                "step",
                array_join(F.slice(lit(self._route), 1, col("step")), ",").alias(
                    "prefix"
                ),
                "matches",
                half_up_ratio("matches", prev_matches).alias("rate"),
            )
        )


def stream_route_conversion(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    route: Sequence[str] = DEFAULT_ROUTE,
) -> DataFrame:
    """Run the conversion job and return the route's conversion funnel so far."""
    return RouteConversion(
        spark, Feed.from_settings(spark, data_dir), route, out_dir
    ).run()
