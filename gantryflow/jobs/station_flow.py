"""The station flow job: station health, the busiest stations and the fastest passages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from gantryflow.jobs.task_job import TaskJob, TaskRun
from gantryflow.operators.ranking import top_n_per_group
from gantryflow.plans.health import summarise_health, station_health
from gantryflow.plans.stations import (
    DETAIL_COLUMNS,
    count_speed_bands,
    counted_passages,
    fastest_passages,
    fastest_stations,
)
from gantryflow.session import run_concurrently
from gantryflow.sources.frames import create_literal_df
from gantryflow.sources.scratch import materialize, materialize_concurrently
from gantryflow.sources.tasks import cross_join_tasks, task_count_parameter


def _aggregate_health_totals(run: TaskRun, health: DataFrame) -> DataFrame:
    """Return one row of health totals per task, even if the registry is empty."""
    task_ids = create_literal_df(
        run.spark, [(task.task_id,) for task in run.tasks], "task_id bigint"
    )
    totals = summarise_health(health, ["task_id"])
    return task_ids.join(totals, "task_id", "left").fillna(0).fillna("")


def _rank_stations(run: TaskRun, health: DataFrame) -> DataFrame:
    """Return the ``topNum`` busiest registered stations for each task."""
    max_n = max((task.number("topNum") for task in run.tasks), default=0)
    reporting = health.where(col("car_count") > 0)
    ranked = top_n_per_group(
        reporting, ["task_id"], [desc("car_count"), "monitor_id"], max_n
    )
    return ranked.where(
        col("place") <= task_count_parameter(run.tasks, "topNum")
    ).select(
        "task_id",
        "place",
        "monitor_id",
        "car_count",
        col("seen_count").alias("camera_count"),
        (col("state") == "normal").alias("is_normal"),
    )


def store_station_flow(run: TaskRun) -> DataFrame:
    """Write station_health, top_stations, top_station_passages and fastest_passages.

    Station health and both station rankings derive from one aggregation by camera and speed band.
    """
    passages = run.passages()
    registry = cross_join_tasks(run.read("camera_registry"), run.tasks)
    camera_counts = materialize(count_speed_bands(passages, ["task_id", "camera_id"]))
    health, fastest = materialize_concurrently(
        station_health(camera_counts, registry, ["task_id"], counted_passages()),
        fastest_stations(camera_counts, ["task_id"]),
    )
    top_speed_passages = fastest_passages(passages, ["task_id"], chosen=fastest)

    def store_top_stations() -> DataFrame:
        ranking = run.store("top_stations", _rank_stations(run, health))
        details = passages.join(ranking, ["task_id", "monitor_id"], "semi")
        run.store("top_station_passages", details.select("task_id", *DETAIL_COLUMNS))
        return ranking

    ranking, *_ = run_concurrently(
        run.spark,
        store_top_stations,
        lambda: run.store("station_health", _aggregate_health_totals(run, health)),
        lambda: run.store("fastest_passages", top_speed_passages),
    )
    return ranking


STATION_FLOW = TaskJob("station_flow", store_station_flow)


def station_flow_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run all ``station_flow`` tasks and return their stored rankings."""
    return STATION_FLOW.run_all(spark, data_dir, out_dir)
