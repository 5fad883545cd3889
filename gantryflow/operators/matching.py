"""Sequence matching of tracks against routes of stations."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    first,
    least,
    lit,
    row_number,
    sequence,
    when,
)

from gantryflow.operators.timelines import Timelines
from gantryflow.sources.frames import create_literal_df


def build_route_steps(
    spark: SparkSession, routes: Mapping[int, Sequence[str]]
) -> DataFrame:
    """Build a row per ``route_id`` and 1-based ``step``, with its station and route ``length``."""
    steps = [
        (route_id, step, station, len(stations))
        for route_id, stations in routes.items()
        for step, station in enumerate(stations, 1)
    ]
    return create_literal_df(
        spark, steps, "route_id bigint, step int, monitor_id string, length int"
    )


def count_prefix_matches(
    tracks: Timelines, steps: DataFrame, max_route_length: int
) -> DataFrame:
    """Count, per route, car and step, how often consecutive readings match that route prefix.

    A reading at track position p, at the station of step s, belongs to a candidate match starting
    at p - s + 1. A candidate reaches step n if all steps 1 to n match. The query plan is
    independent of route length, and readings not on a route are dropped right after numbering.

    ``steps`` may include track key columns to restrict a route to those tracks. Runs of duplicate
    readings are capped at ``max_route_length``, since further copies are indistinguishable; the
    first copy is weighted to account for the excess.
    """
    capped_copies = least(col("copies"), lit(max_route_length))
    shared_keys = [key for key in tracks.keys if key in steps.columns]
    step_matches = (
        tracks.with_running_total("end", capped_copies)
        .rows()
        .join(steps, [*shared_keys, "monitor_id"])
        .withColumn("nth", explode(sequence(lit(1), capped_copies)))
        .withColumns(
            {
                "start": col("end") - capped_copies + col("nth") - col("step"),
                "weight": when(
                    col("nth") == 1, col("copies") - capped_copies + 1
                ).otherwise(1),
            }
        )
    )
    match_window = Window.partitionBy(*tracks.keys, "route_id", "start").orderBy("step")
    return (
        step_matches.withColumns(
            {
                "supported": row_number().over(match_window),
                "starts": first("weight").over(match_window),
            }
        )
        .where(col("supported") == col("step"))
        .groupBy(*tracks.keys, "route_id", "step", "length")
        .agg(F.sum("starts").alias("matches"))
    )
