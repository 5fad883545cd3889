"""Road report jobs: busiest roads per area and route conversion rates."""

from pyspark.sql import DataFrame, SparkSession

from gantryflow.jobs.task_job import TaskJob, TaskRun
from gantryflow.plans.roads import top_roads
from gantryflow.plans.routes import compute_route_conversion


def store_top_roads(run: TaskRun) -> DataFrame:
    """Write area_top_roads: the top three roads per area, with station histogram and flow grade."""
    return run.store(
        "area_top_roads", top_roads(run.passages(), run.read("areas"), ["task_id"])
    )


def store_conversion(run: TaskRun) -> DataFrame:
    """Write route_conversion: the share of traffic that continues at each step of ``roadFlow``."""
    return run.store(
        "route_conversion", compute_route_conversion(run.read("passages"), run.tasks)
    )


AREA_TOP_ROADS = TaskJob("area_top_roads", store_top_roads)
ROUTE_CONVERSION = TaskJob("route_conversion", store_conversion)


def area_top_roads_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run all ``area_top_roads`` tasks and return their stored reports."""
    return AREA_TOP_ROADS.run_all(spark, data_dir, out_dir)


def route_conversion_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run all ``route_conversion`` tasks and return their stored reports."""
    return ROUTE_CONVERSION.run_all(spark, data_dir, out_dir)
