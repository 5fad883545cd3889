"""Route analysis: conversion funnels, station transitions and frequent station sequences."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    count_distinct,
    desc,
    explode,
    get,
    inline,
    lead,
    lit,
    max_by,
    min_by,
    posexplode,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from gantryflow.functions import clock
from gantryflow.functions.values import half_up_ratio
from gantryflow.operators.matching import count_prefix_matches, build_route_steps
from gantryflow.operators.ranking import top_n_per_group
from gantryflow.operators.readings import sightings
from gantryflow.operators.timelines import previous
from gantryflow.operators.tracks import car_tracks, is_move
from gantryflow.sources.frames import create_literal_df
from gantryflow.sources.tables import read_table, read_tables
from gantryflow.sources.tasks import Task, join_passages_to_tasks, valid_tasks


def _build_task_route_steps(spark: SparkSession, tasks: Sequence[Task]) -> DataFrame:
    return build_route_steps(
        spark, {task.task_id: task.items("roadFlow") for task in tasks}
    )


def _match_task_routes(passages: DataFrame, tasks: Sequence[Task]) -> DataFrame:
    """Run ``count_prefix_matches`` on the tasks' routes. Tasks with the same dates share tracks."""
    spark = passages.sparkSession
    task_by_dates = {task.dates: task for task in tasks}
    route_task_ids = [
        (task.task_id, task_by_dates[task.dates].task_id) for task in tasks
    ]
    steps = _build_task_route_steps(spark, tasks).join(
        create_literal_df(spark, route_task_ids, "route_id bigint, task_id bigint"),
        "route_id",
    )
    tracks = car_tracks(
        join_passages_to_tasks(passages, list(task_by_dates.values())), by=["task_id"]
    )
    max_length = max((len(task.items("roadFlow")) for task in tasks), default=1)
    return count_prefix_matches(tracks, steps, max_length).withColumn(
        "task_id", col("route_id")
    )


def compute_route_conversion(passages: DataFrame, tasks: Sequence[Task]) -> DataFrame:
    """Compute each task's step-to-step conversion rates, starting at step 2."""
    routes = create_literal_df(
        passages.sparkSession,
        [(task.task_id, task.items("roadFlow")) for task in tasks],
        "task_id bigint, route array<string>",
    )
    previous_step_counts = (
        _match_task_routes(passages, tasks)
        .groupBy("task_id", (col("step") + 1).alias("step"))
        .agg(F.sum("matches").alias("previous_matches"))
    )
    matches = lead("previous_matches", 1, 0).over(
        Window.partitionBy("task_id").orderBy("step")
    )
    return (
        previous_step_counts.withColumn("matches", matches)
        .join(routes, "task_id")
        .where(col("step") <= size("route"))
        .select(
            "task_id",
            "step",
            array_join(F.slice("route", 1, col("step")), ",").alias("prefix"),
            "matches",
            "previous_matches",
            half_up_ratio("matches", "previous_matches").alias("rate"),
        )
    )


def match_cars_to_routes(passages: DataFrame, tasks: Sequence[Task]) -> DataFrame:
    """Return the deepest step and match counts for each car that entered a task's route."""
    return (
        _match_task_routes(passages, tasks)
        .groupBy("task_id", "car")
        .agg(
            min_by("matches", "step").alias("starts"),
            F.max("step").alias("deepest_step"),
            max_by("matches", "step").alias("deepest_matches"),
            bool_or(col("step") == col("length")).alias("completed"),
        )
    )


def _funnel_depth(visits: Column, max_seconds: int) -> Column:
    """Count the funnel steps a car's visits complete in order within ``max_seconds``.

    A single pass tracks the latest start time from which each step was reached. Visits in the
    same second must be sorted by descending step so they cannot count as consecutive steps.
    """

    def update_starts(starts: Column, visit: Column) -> Column:
        step, visit_time = -visit["rank"], visit["second"]
        start = when(step == 1, visit_time).otherwise(get(starts, step - 2))
        updated = concat(
            F.slice(starts, 1, step - 1),
            array(start),
            F.slice(starts, step + 1, size(starts)),
        )
        return when(visit_time - start <= max_seconds, updated).otherwise(starts)

    return size(aggregate(visits, array().cast("array<bigint>"), update_starts))


def compute_route_funnels(
    passages: DataFrame, tasks: Sequence[Task], max_seconds: int = 1800
) -> DataFrame:
    """Count cars reaching each step of a task's route within ``max_seconds``, allowing detours.

    Each car's visits are grouped into overlapping time buckets and deduplicated by second and
    step, which bounds the group size regardless of how often the car is read.
    """
    steps = _build_task_route_steps(passages.sparkSession, tasks).withColumnRenamed(
        "route_id", "task_id"
    )
    stations = sorted({station for task in tasks for station in task.items("roadFlow")})
    route_sightings = join_passages_to_tasks(
        sightings(passages.where(col("monitor_id").isin(stations))), tasks
    )
    buckets = array(
        *(
            clock.floor_to(col("second") - offset, 12 * max_seconds)
            for offset in (0, max_seconds)
        )
    )
    visit = struct("second", (-col("step")).alias("rank"))
    depth_counts = (
        route_sightings.join(steps, ["task_id", "monitor_id"])
        .withColumn("block", explode(array_distinct(buckets)))
        .groupBy("car", "block", "task_id")
        .agg(sort_array(collect_set(visit)).alias("visits"))
        .groupBy("task_id", "car")
        .agg(F.max(_funnel_depth(col("visits"), max_seconds)).alias("step"))
        .groupBy("task_id", "step")
        .count()
    )
    step_desc_window = Window.partitionBy("task_id").orderBy(desc("step"))
    return (
        steps.join(depth_counts, ["task_id", "step"], "left")
        .withColumn("cars", coalesce(F.sum("count").over(step_desc_window), lit(0)))
        .withColumn("rate", try_divide("cars", lead("cars").over(step_desc_window)))
        .select("task_id", "step", "monitor_id", "cars", "rate")
    )


def count_transitions(passages: DataFrame) -> DataFrame:
    """Compute transition counts and rates from each station to the next station visited.

    Every reading counts once for its own station, in a row with a null ``to_station``, and once
    for its incoming transition, so one pass over the tracks yields numerator and denominator.
    """

    def build_transition(origin_col: str, destination: Column, count: Column) -> Column:
        return struct(
            col(origin_col).alias("from_station"),
            destination.alias("to_station"),
            count.alias("times"),
        )

    current_station = col("monitor_id")
    copies = col("copies")
    transitions = array(
        build_transition("monitor_id", lit(None).cast("string"), copies),
        build_transition("monitor_id", current_station, copies - 1),
        build_transition("previous_monitor_id", current_station, lit(1).cast("long")),
    )
    is_transition = col("to_station").isNotNull()
    counts = (
        car_tracks(passages)
        .with_previous("monitor_id")
        .rows()
        .select("car", inline(transitions))
        .where(col("from_station").isNotNull() & (col("times") > 0))
        .groupBy("from_station", "to_station", "car")
        .agg(F.sum("times").alias("times"))
        .groupBy("from_station", "to_station")
        .agg(F.sum("times").alias("matches"), F.count("*").alias("cars"))
    )
    from_count = F.max(when(~is_transition, col("matches"))).over(
        Window.partitionBy("from_station")
    )
    return (
        counts.withColumn("from_count", from_count)
        .where(is_transition)
        .withColumn("rate", col("matches") / col("from_count"))
    )


def most_driven_routes(
    passages: DataFrame, max_length: int = 5, top_n: int = 20
) -> DataFrame:
    """Return the most frequent uninterrupted routes of each length from 2 to ``max_length``."""
    origin = when(is_move(min_seconds=0), col("previous_monitor_id"))
    # A duplicated reading can start or end a route but cannot be an intermediate step.
    tracks = (
        car_tracks(passages)
        .with_previous("second", "monitor_id")
        .with_columns(came_from=origin, passed_from=when(col("copies") == 1, origin))
        .with_previous("passed_from", depth=max_length - 2)
    )
    suffixes, route = [], col("monitor_id")
    for col_name in (
        "came_from",
        *(previous("passed_from", n) for n in range(1, max_length - 1)),
    ):
        route = concat(col(col_name), lit(","), route)
        suffixes.append(route)
    counts = (
        tracks.rows()
        .select("car", posexplode(array(*suffixes)).alias("index", "route"))
        .where(col("route").isNotNull())
        .groupBy((col("index") + 2).alias("route_length"), "route")
        .agg(F.count("*").alias("matches"), count_distinct("car").alias("cars"))
    )
    ranked = top_n_per_group(
        counts, ["route_length"], [desc("matches"), "route"], top_n
    )
    return ranked.select("route_length", "place", "route", "matches", "cars")


def route_matches_per_car(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each car's progress along the route of every ``route_conversion`` task."""
    job_tasks, passages = read_tables(spark, data_dir, "job_tasks", "passages")
    return match_cars_to_routes(passages, valid_tasks(job_tasks, "route_conversion"))


def timed_route_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 30-minute route funnel for every ``route_conversion`` task."""
    job_tasks, passages = read_tables(spark, data_dir, "job_tasks", "passages")
    return compute_route_funnels(passages, valid_tasks(job_tasks, "route_conversion"))


def station_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one-step transition rates between stations."""
    return count_transitions(read_table(spark, data_dir, "passages"))


def frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent routes of each length from two to five stations."""
    return most_driven_routes(read_table(spark, data_dir, "passages"))
