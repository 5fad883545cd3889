"""Investigator search tasks: by area, plate, scene (stations and time range) or vehicle details."""

from collections.abc import Sequence
from datetime import date
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, lower, trim

from gantryflow.functions import clock
from gantryflow.functions.values import null_if_empty, all_non_empty
from gantryflow.operators.joins import bloom_semi_join
from gantryflow.operators.readings import filter_valid_passages
from gantryflow.plans.stations import summarise_stations
from gantryflow.sources.frames import create_literal_df
from gantryflow.sources.tables import PASSAGE_COLUMNS, read_tables
from gantryflow.sources.tasks import (
    VEHICLE_PARAMETERS,
    Task,
    build_range_filter,
    cross_join_tasks,
    join_passages_to_tasks,
    valid_tasks,
)

# Hour values go up to 99, so a reading can roll over this many days past its date component.
_ROLLOVER_DAYS = 4

# Maximum number of values to push down to the scan as an IN filter.
_MAX_PUSHDOWN_ITEMS = 10_000


def _build_pushdown_filter(
    col_name: str, tasks: Sequence[Task], parameter: str
) -> Column:
    """Build a pushdown predicate that covers every value in the tasks' list parameter."""
    items = sorted(set(chain.from_iterable(task.items(parameter) for task in tasks)))
    if len(items) > _MAX_PUSHDOWN_ITEMS:
        return build_range_filter(col_name, zip(items, items))
    return col(col_name).isin(items)


def _action_time_bounds(task: Task) -> tuple[str, str]:
    """Return lexicographic bounds covering every ``action_time`` in the task's time range."""
    try:
        start_day, end_day = (
            date.fromisoformat(time[:10]).toordinal() for time in task.dates
        )
        day_bounds = (
            start_day - _ROLLOVER_DAYS,
            end_day + int(task.dates[1][11:13]) // 24 + 1,
        )
        return tuple(date.fromordinal(day).isoformat() for day in day_bounds)
    except ValueError:
        return "0000", "9999~"


def _listed(
    spark: SparkSession, tasks: Sequence[Task], parameter: str, col_name: str
) -> DataFrame:
    """Return one row per distinct non-empty value in each task's list parameter."""
    rows = [
        (task.task_id, item)
        for task in tasks
        if parameter in task.params
        for item in dict.fromkeys(task.items(parameter))
        if item
    ]
    return create_literal_df(spark, rows, f"task_id bigint, {col_name} string")


def search_area(
    passages: DataFrame, areas: DataFrame, tasks: Sequence[Task]
) -> DataFrame:
    """Return the stations in each task's ``areaName``, with their traffic flow."""
    rows = [(task.task_id, task.params["areaName"]) for task in tasks]
    task_areas = create_literal_df(
        passages.sparkSession, rows, "task_id bigint, area_name string"
    )
    stations = summarise_stations(
        join_passages_to_tasks(passages, tasks), areas, ["task_id"]
    )
    return stations.join(task_areas, ["task_id", "area_name"], "semi").select(
        "task_id", "monitor_id", "area_id", "area_name", "camera_count", "car_count"
    )


def search_cars(passages: DataFrame, tasks: Sequence[Task]) -> DataFrame:
    """Return all passages of the plates in each task's ``cars`` parameter."""
    task_cars = _listed(passages.sparkSession, tasks, "cars", "car")
    candidates = passages.where(_build_pushdown_filter("car", tasks, "cars"))
    matches = join_passages_to_tasks(candidates, tasks).join(
        task_cars, ["task_id", "car"], "semi"
    )
    return matches.select("task_id", *PASSAGE_COLUMNS)


def search_scenes(passages: DataFrame, tasks: Sequence[Task]) -> DataFrame:
    """Return passages at each task's ``monitorIds`` strictly within its time range.

    Adds ``second``. Does not filter on ``action_date``, as late readings are recorded days later.
    """
    spark = passages.sparkSession
    time_bounds = [(task.task_id, *task.dates) for task in tasks]
    raw_periods = create_literal_df(
        spark, time_bounds, "task_id bigint, after string, before string"
    )
    periods = raw_periods.withColumns(
        {bound: clock.parse_epoch_seconds(bound) for bound in ("after", "before")}
    )
    scenes = _listed(spark, tasks, "monitorIds", "monitor_id").join(periods, "task_id")
    time_filter = build_range_filter("action_time", map(_action_time_bounds, tasks))
    return (
        filter_valid_passages(
            passages.where(
                _build_pushdown_filter("monitor_id", tasks, "monitorIds") & time_filter
            )
        )
        .join(scenes, "monitor_id")
        .where((col("second") > col("after")) & (col("second") < col("before")))
        .select("task_id", *PASSAGE_COLUMNS, "second")
    )


def cars_in_two_scenes(passages: DataFrame, tasks: Sequence[Task]) -> DataFrame:
    """Return the cars common to each pair of scenes.

    Aggregating by car and scene before the self-join limits each car to one input row per task.
    """
    scene_cars = (
        search_scenes(passages.where(all_non_empty("car")), tasks)
        .groupBy("car", "task_id")
        .agg(
            count("*").alias("passages"),
            clock.timestamp(F.min("second")).alias("first_time"),
        )
    )
    a, b = (
        scene_cars.toDF("car", f"task_{x}", f"passages_{x}", f"first_time_{x}")
        for x in "ab"
    )
    scene_pairs = a.join(b, "car").where(col("task_a") < col("task_b"))
    return scene_pairs.select(
        "task_a",
        "task_b",
        "car",
        "passages_a",
        "passages_b",
        "first_time_a",
        "first_time_b",
    )


def _normalise_attribute(col_name: str) -> Column:
    """Trim and lowercase an attribute, since manually entered values are inconsistent."""
    return lower(trim(col(col_name).cast("string")))


def search_vehicles(
    passages: DataFrame, vehicles: DataFrame, tasks: Sequence[Task]
) -> DataFrame:
    """Return registered cars that match each task's attributes and were seen in its date range.

    Every attribute is optional, as is ``monitorIds``, which restricts the search to those stations.
    """
    spark = passages.sparkSession
    criteria = create_literal_df(
        spark,
        [(task.task_id, *map(task.params.get, VEHICLE_PARAMETERS)) for task in tasks],
        "task_id bigint, "
        + ", ".join(f"wanted_{n} string" for n in VEHICLE_PARAMETERS.values()),
    )
    matches = cross_join_tasks(vehicles, tasks).join(criteria, "task_id")
    for col_name in VEHICLE_PARAMETERS.values():
        criterion = _normalise_attribute(f"wanted_{col_name}")
        matches = matches.where(
            criterion.isNull() | (criterion == _normalise_attribute(col_name))
        )

    all_station_task_ids = [
        task.task_id for task in tasks if "monitorIds" not in task.params
    ]
    stations = _listed(spark, tasks, "monitorIds", "monitor_id").withColumn(
        "listed", lit(True)
    )
    car_stats = (
        bloom_semi_join(
            join_passages_to_tasks(passages, tasks), matches.select("task_id", "car")
        )
        .groupBy("car", "task_id", "monitor_id", "action_date")
        .count()
        .join(stations, ["task_id", "monitor_id"], "left")
        .where(col("task_id").isin(all_station_task_ids) | col("listed"))
        .groupBy("car", "task_id")
        .agg(
            F.sum("count").alias("passage_count"),
            count_distinct(null_if_empty("monitor_id")).alias("station_count"),
            F.max("action_date").alias("last_date"),
        )
    )
    return matches.select("task_id", "car", "brand", "model_name").join(
        car_stats, ["task_id", "car"]
    )


def stations_in_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all ``area_stations`` tasks."""
    job_tasks, passages, areas = read_tables(
        spark, data_dir, "job_tasks", "passages", "areas"
    )
    return search_area(passages, areas, valid_tasks(job_tasks, "area_stations"))


def car_passage_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all ``car_search`` tasks."""
    job_tasks, passages = read_tables(spark, data_dir, "job_tasks", "passages")
    return search_cars(passages, valid_tasks(job_tasks, "car_search"))


def station_time_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all ``station_search`` tasks."""
    job_tasks, passages = read_tables(spark, data_dir, "job_tasks", "passages")
    return search_scenes(passages, valid_tasks(job_tasks, "station_search")).drop(
        "second"
    )


def cars_at_two_scenes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cars common to each pair of ``station_search`` tasks."""
    job_tasks, passages = read_tables(spark, data_dir, "job_tasks", "passages")
    return cars_in_two_scenes(passages, valid_tasks(job_tasks, "station_search"))


def vehicle_attribute_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all ``vehicle_search`` tasks."""
    job_tasks, passages, vehicles = read_tables(
        spark, data_dir, "job_tasks", "passages", "vehicles"
    )
    return search_vehicles(passages, vehicles, valid_tasks(job_tasks, "vehicle_search"))
