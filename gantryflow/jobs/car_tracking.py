"""Build each car's timestamped track and record the cars seen per station and time slot."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, lpad, overlay, shiftright, size

from gantryflow.functions import clock, packed
from gantryflow.jobs.slots import SlotTable
from gantryflow.jobs.task_job import TaskJob, TaskRun
from gantryflow.operators.readings import sightings
from gantryflow.operators.timelines import Fold, repeat_text
from gantryflow.operators.tracks import car_tracks
from gantryflow.session import run_concurrently


def build_timed_tracks(
    passages: DataFrame, group_cols: Sequence[str] = (), row_count: int | None = None
) -> DataFrame:
    """Build each car's full track as ``station=time|...``, keeping the raw timestamp strings."""
    tracks = car_tracks(passages, group_cols, keep=["action_time"], row_count=row_count)
    entries = repeat_text(packed.entry("monitor_id", "action_time"), col("copies"), "|")
    summaries = tracks.summarise(
        track=tracks.joined(entries, "|"),
        passage_count=Fold.using(F.sum, "copies"),
        stations=Fold.distinct("monitor_id"),
        first=Fold.using(F.min, "second"),
        last=Fold.using(F.max, "second"),
    )
    return summaries.select(
        *group_cols,
        "car",
        "track",
        "passage_count",
        size("stations").cast("long").alias("station_count"),
        clock.timestamp("first").alias("first_time"),
        clock.timestamp("last").alias("last_time"),
    )


def _get_latest_visits(passages: DataFrame) -> DataFrame:
    """Return the latest visit per car, station and task.

    If two timestamp strings denote the same time, the one with the later date part is kept.

    A valid timestamp string can be rebuilt from its epoch seconds and rollover days. Encoding both
    in one integer lets Spark compute the maximum without the sort aggregation a string requires.
    """
    rollover_days = floor(col("action_time").substr(12, 2).cast("int") / 24)
    visits = sightings(passages).groupBy("car", "monitor_id", "task_id")
    latest = visits.agg(F.max(col("second") * 8 + 7 - rollover_days).alias("visit"))
    seconds = shiftright("visit", 3)
    rollover_days = 7 - col("visit").bitwiseAND(7)
    hour = lpad(
        (clock.hour_of_day(seconds) + 24 * rollover_days).cast("string"), 2, "0"
    )
    raw_time = overlay(
        clock.format_timestamp(seconds - rollover_days * clock.SECONDS_PER_DAY),
        hour,
        12,
    )
    return latest.withColumns({"second": seconds, "action_time": raw_time}).drop(
        "visit"
    )


def store_tracks(run: TaskRun) -> DataFrame:
    """Write car_tracks with the run date and overwrite the tasks' slot table partitions."""
    passages = run.passages()
    dated_tracks = build_timed_tracks(passages, ["task_id"], run.row_count).withColumn(
        "track_date", lit(run.run_date.isoformat())
    )
    tracks, _ = run_concurrently(
        run.spark,
        lambda: run.store("car_tracks", dated_tracks),
        lambda: SlotTable(run.spark, run.out_dir).replace(
            _get_latest_visits(passages), run.partitions
        ),
    )
    return tracks.drop("track_date")


CAR_TRACKING = TaskJob("car_tracking", store_tracks)


def car_tracking_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run all ``car_tracking`` tasks and return their stored tracks."""
    return CAR_TRACKING.run_all(spark, data_dir, out_dir)
