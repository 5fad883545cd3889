"""Plate recovery for readings whose plate could not be read.

Such a reading leaves a gap in a car's track: the car appears to drive directly from A to C,
although cars on that route nearly always pass B. Complete tracks give the intermediate stations
and the fraction of the travel time at which they are passed. Each gap thus gets a candidate
station and an expected time, which are matched against that station's unread readings.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    row_number,
    sequence,
    when,
)

from gantryflow.functions import clock
from gantryflow.functions.values import all_non_empty
from gantryflow.operators.ranking import top_n_per_group
from gantryflow.operators.readings import filter_valid_passages
from gantryflow.operators.tracks import arrivals, car_tracks, is_move
from gantryflow.sources.scratch import materialize
from gantryflow.sources.tables import PASSAGE_COLUMNS, read_table

# Width of the time buckets used to join gaps to unread readings.
CELL_SECONDS = 120
# Typical error of the expected time, as a fraction of the gap's duration.
TIMING_ERROR = 0.07
# Baseline score for a reading from a car that left no gap, e.g. at the start or end of a trip.
NO_GAP_SCORE = 0.0005

_GAP_KEY = ["car", "departure"]
_STATION_TIME_KEY = ["monitor_id", "second"]


def _get_moves_with_previous(passages: DataFrame) -> DataFrame:
    """Return each move with the origin and departure time of the move just before it, if any."""
    arrivals_df = (
        arrivals(car_tracks(passages))
        .with_previous("second", "monitor_id", depth=2)
        .rows()
    )
    return arrivals_df.where(is_move()).select(
        "car",
        col("previous_monitor_id").alias("previous_station"),
        col("monitor_id").alias("next_station"),
        col("previous_second").alias("departure"),
        col("second").alias("arrival"),
        when(is_move(1), col("previous2_monitor_id")).alias("earlier_station"),
        col("previous2_second").alias("earlier_departure"),
    )


def _infer_missed_stations(moves: DataFrame, unread_rate: float) -> DataFrame:
    """Return possible missed stations per observed link, with ``chance`` and time ``fraction``."""
    start = col("earlier_departure")
    intermediate_stations = (
        moves.where(col("earlier_station").isNotNull())
        .groupBy("earlier_station", "previous_station", "next_station")
        .agg(count("*"), avg((col("departure") - start) / (col("arrival") - start)))
        .toDF("previous_station", "monitor_id", "next_station", "complete", "fraction")
    )
    link_counts = moves.groupBy("previous_station", "next_station").count()
    probability = least(col("complete") * unread_rate / col("count"), lit(1.0))
    return intermediate_stations.join(
        link_counts, ["previous_station", "next_station"]
    ).withColumn("chance", probability)


def _candidates(
    moves: DataFrame, missed_stations: DataFrame, unread_keys: DataFrame
) -> DataFrame:
    """Score each gap against nearby (station, second) pairs that have unread readings."""
    duration = col("arrival") - col("departure")
    expected = col("departure") + duration * col("fraction")
    scale = duration * TIMING_ERROR + 1
    peak_score = col("chance") / (2 * scale)
    # Beyond this distance from the expected time, the score falls below NO_GAP_SCORE.
    radius = scale * log(peak_score / NO_GAP_SCORE)
    bounds = greatest(expected - radius, "departure"), least(
        expected + radius, "arrival"
    )
    buckets = sequence(*(floor(bound / CELL_SECONDS) for bound in bounds))
    bucketed_keys = unread_keys.withColumn("cell", floor(col("second") / CELL_SECONDS))
    error = F.abs(col("second") - expected)
    return (
        moves.join(missed_stations, ["previous_station", "next_station"])
        .where(peak_score > NO_GAP_SCORE)
        .withColumn("cell", explode(buckets))
        .join(bucketed_keys, ["monitor_id", "cell"])
        .where("second > departure AND second < arrival")
        .withColumn("score", peak_score * exp(-error / scale))
        .where(col("score") > NO_GAP_SCORE)
        .select(
            *_GAP_KEY, *_STATION_TIME_KEY, "previous_station", "next_station", "score"
        )
    )


def recover_plates(passages: DataFrame) -> DataFrame:
    """Infer the car for each distinct reading that has a station and time but no plate.

    ``car`` is null when there is no plausible match. Each gap keeps its highest-scoring station
    and second, and the readings there are assigned to gaps in score order, so matches are
    one-to-one. ``confidence`` is the match's score normalised over all hypotheses for that gap.
    """
    has_plate = all_non_empty("car")
    detail_cols = [
        name for name in PASSAGE_COLUMNS if name not in ("car", "monitor_id")
    ]
    unread = materialize(
        filter_valid_passages(passages.where(~has_plate), "monitor_id")
        .select(*_STATION_TIME_KEY, *detail_cols)
        .distinct()
    )
    unread_rate = passages.agg(avg((~has_plate).cast("double"))).first()[0] or 0.0
    moves = materialize(_get_moves_with_previous(passages))

    candidates = _candidates(
        moves,
        _infer_missed_stations(moves, unread_rate),
        unread.select(*_STATION_TIME_KEY).distinct(),
    )
    total_score = F.sum("score").over(Window.partitionBy(*_GAP_KEY)) + NO_GAP_SCORE
    scored = candidates.withColumn("confidence", col("score") / total_score)
    station_time_window = Window.partitionBy(*_STATION_TIME_KEY)
    best_matches = top_n_per_group(
        scored, _GAP_KEY, [desc("score"), *_STATION_TIME_KEY], 1
    ).withColumn(
        "turn", row_number().over(station_time_window.orderBy(desc("score"), "car"))
    )
    readings = unread.withColumn(
        "turn", row_number().over(station_time_window.orderBy(*detail_cols))
    )
    return readings.join(best_matches, [*_STATION_TIME_KEY, "turn"], "left").select(
        *PASSAGE_COLUMNS,
        clock.timestamp("second").alias("event_time"),
        "previous_station",
        "next_station",
        "confidence",
    )


def unread_plate_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings without a plate, each with its most likely car."""
    return recover_plates(read_table(spark, data_dir, "passages"))
