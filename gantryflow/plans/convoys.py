"""Convoy detection: groups of cars that travel together."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    array_min,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    desc,
    explode,
    expr,
    flatten,
    greatest,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
)

from gantryflow.functions import clock
from gantryflow.operators.graph import connected_components
from gantryflow.operators.joins import self_join_by_time
from gantryflow.operators.meetings import MEETING_SECONDS, Meetings
from gantryflow.operators.ranking import top_n_per_group
from gantryflow.operators.readings import sightings
from gantryflow.operators.timelines import previous
from gantryflow.operators.tracks import arrivals, car_tracks, is_move
from gantryflow.sources.scratch import materialize
from gantryflow.sources.tables import read_table


def group_linked_cars(passages: DataFrame, min_stations: int = 5) -> DataFrame:
    """Find connected components of cars that co-occur at ``min_stations`` or more stations."""
    edges = Meetings.of(sightings(passages)).pairs(min_stations)
    components = connected_components(
        edges.withColumnsRenamed({"car_a": "source", "car_b": "target"})
    )
    return components.select(
        col("node").alias("car"), "group_id", "group_size", col("degree").alias("links")
    )


def _extract_track_segments(passages: DataFrame, num_stations: int) -> DataFrame:
    """Extract each continuous track segment of ``num_stations`` stations and assign an ``id``."""
    visits = arrivals(car_tracks(passages))
    segments = visits.with_previous(
        "second", "monitor_id", depth=num_stations - 1
    ).rows()
    for lag in range(num_stations - 1):
        segments = segments.where(is_move(lag))
    lags = range(num_stations - 1, -1, -1)
    return materialize(
        segments.select(
            monotonically_increasing_id().alias("id"),
            "car",
            array(*(previous("monitor_id", lag) for lag in lags)).alias("stretch"),
            array(*(previous("second", lag) for lag in lags)).alias("times"),
        )
    )


def _link_convoy_segments(
    segments: DataFrame, num_stations: int, headway: int, tolerance: int
) -> DataFrame:
    """Build edges between segments whose time gap varies by at most ``tolerance`` across stations.

    Only segments with the same station sequence that start within ``headway`` seconds of each
    other are compared.
    """
    timed_segments = segments.select(
        "id", "stretch", "times", col("times")[0].alias("start")
    )
    gaps = [col("b.times")[i] - col("a.times")[i] for i in range(num_stations)]
    return (
        self_join_by_time(timed_segments, "stretch", "start", headway)
        .where(expr("a.id != b.id") & (greatest(*gaps) - least(*gaps) <= tolerance))
        .selectExpr("a.id AS source", "b.id AS target")
    )


def _split_chains_by_headway(
    chains: DataFrame, num_stations: int, headway: int
) -> DataFrame:
    """Split chains at their largest gaps so each ``piece`` passes every station within ``headway``.

    The gap threshold is repeatedly halved, and each segment is assigned to the valid subgroup with
    the largest threshold. As a result, evenly spaced traffic splits into individual cars.
    """
    times = col("times")
    gap_thresholds = [headway >> shift for shift in range(headway.bit_length() + 1)]
    chain_window = Window.partitionBy("group_id", "limit").orderBy(times[0])
    subgroup_window = Window.partitionBy("group_id", "limit", "cuts")
    time_spans = (
        F.max(times[i]).over(subgroup_window) - F.min(times[i]).over(subgroup_window)
        for i in range(num_stations)
    )
    valid_subgroups = (
        chains.withColumn("limit", explode(lit(gap_thresholds)))
        .withColumn("gap", times[0] - F.lag(times[0]).over(chain_window))
        .withColumn("cuts", count_if(col("gap") > col("limit")).over(chain_window))
        .withColumn("spread", greatest(*time_spans))
        .where(col("spread") <= headway)
        .withColumn("piece", struct("group_id", "limit", "cuts"))
    )
    return top_n_per_group(valid_subgroups, ["id"], [desc("limit")], 1)


def find_moving_convoys(
    passages: DataFrame,
    min_cars: int = 3,
    min_stations: int = 4,
    headway: int = MEETING_SECONDS,
    tolerance: int = 20,
) -> DataFrame:
    """Detect convoys and return their members, station sequence, and start and end times.

    Cars in ordinary traffic share roads but drift apart. Two cars are linked if they pass the
    same ``min_stations`` consecutive stations at most ``headway`` seconds apart, and that gap
    varies by at most ``tolerance`` seconds. A convoy is a chain of linked cars that passes each
    station within one ``headway``. It continues while its membership is unchanged; a short
    interruption, such as one missed reading, does not end it.
    """
    segments = _extract_track_segments(passages, min_stations)
    chains = connected_components(
        _link_convoy_segments(segments, min_stations, headway, tolerance)
    )
    candidate_chains = chains.where(col("group_size") >= min_cars).withColumnRenamed(
        "node", "id"
    )
    convoy_segments = (
        _split_chains_by_headway(
            segments.join(candidate_chains, "id"), min_stations, headway
        )
        .groupBy("piece")
        .agg(
            sort_array(collect_set("car")).alias("cars"),
            min_by(arrays_zip("times", "stretch"), struct("car", "times")).alias(
                "visits"
            ),
            F.min(array_min("times")).alias("start"),
            F.max(array_max("times")).alias("end"),
        )
        .where(size("cars") >= min_cars)
    )
    convoy_window = Window.partitionBy("cars").orderBy("start", "end")
    is_journey_start = coalesce(
        col("start") - F.lag("end").over(convoy_window) > headway, lit(True)
    )
    convoys = (
        convoy_segments.withColumn("sets_off", is_journey_start)
        .withColumn("journey", count_if("sets_off").over(convoy_window))
        .groupBy("cars", "journey")
        .agg(
            sort_array(array_distinct(flatten(collect_list("visits")))).alias("visits"),
            F.min("start").alias("start"),
            F.max("end").alias("end"),
        )
    )
    return convoys.select(
        array_join("cars", ",").alias("cars"),
        size("cars").alias("car_count"),
        array_join("visits.stretch", ",").alias("stretch"),
        size("visits").alias("station_count"),
        clock.timestamp("start").alias("start_time"),
        clock.timestamp("end").alias("end_time"),
    )


def convoy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups of cars linked by co-occurrence at five or more stations."""
    return group_linked_cars(read_table(spark, data_dir, "passages"))


def moving_convoys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return convoys of three or more cars spanning four or more stations."""
    return find_moving_convoys(read_table(spark, data_dir, "passages"))
