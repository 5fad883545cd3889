"""Next-station and travel-time prediction for moving cars.

Both models are tables of statistics over the moves that arrived before a training cutoff. They
grow with the network and the number of cars, so they are applied to later moves by regular joins.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    floor,
    inline,
    lit,
    percentile_approx,
    struct,
    when,
    xxhash64,
)

from gantryflow.functions import clock
from gantryflow.functions.values import weighted_mode, parse_int
from gantryflow.models.forecast import DEFAULT_CUT
from gantryflow.operators.quantiles import exact_quantiles
from gantryflow.operators.tracks import arrivals, car_tracks, is_move
from gantryflow.sources.scratch import materialize
from gantryflow.sources.tables import read_table

# Maps each context's feature columns to a smoothing pseudocount that discounts its confidence.
# Per-car contexts need little evidence; contexts pooled over all cars say less about any one car.
CONTEXTS = {
    ("car", "came_from", "from_station"): 0.3,
    ("car", "from_station", "afternoon"): 1.0,
    ("before_that", "came_from", "from_station"): 1.5,
    ("came_from", "from_station"): 1.5,
    ("from_station",): 3.0,
}

# Fallback used only when the training set is empty.
DEFAULT_TRAVEL_SECONDS = 120.0

_LINK_KEY = ["from_station", "to_station"]
_CONDITION_COLUMNS = ["period", "speed_class"]


def _get_moves_with_history(passages: DataFrame) -> DataFrame:
    """Return each move with the two prior stations of its trip, or empty strings if absent."""
    arrival_tracks = arrivals(car_tracks(passages)).with_columns(
        from_station=when(is_move(), col("previous_monitor_id")).otherwise(""),
        afternoon=clock.hour_of_day("previous_second") >= 12,
    )
    lag1_station = coalesce("previous_from_station", lit(""))
    lag2_station = when(lag1_station != "", col("previous2_from_station")).otherwise("")
    return (
        arrival_tracks.with_previous("from_station", depth=2)
        .rows()
        .where(col("from_station") != "")
        .withColumnRenamed("monitor_id", "to_station")
        .withColumns({"came_from": lag1_station, "before_that": lag2_station})
        .select("car", "second", *_LINK_KEY, "came_from", "before_that", "afternoon")
    )


def _explode_contexts() -> Column:
    contexts = []
    for index, (feature_cols, smoothing) in enumerate(CONTEXTS.items()):
        key = xxhash64(lit(index), *feature_cols)
        contexts.append(struct(key.alias("context"), lit(smoothing).alias("doubt")))
    return inline(array(*contexts))


def predict_next_stations(passages: DataFrame, cut: datetime) -> DataFrame:
    """Predict, as of departure, the destination of each move arriving at or after ``cut``.

    Each context predicts its most frequent destination; the highest-confidence prediction is used.
    """
    moves = materialize(_get_moves_with_history(passages))
    is_training = col("second") < clock.datetime_to_seconds(cut)
    model = (
        moves.where(is_training)
        .select("to_station", _explode_contexts())
        .groupBy("context", "doubt", "to_station")
        .count()
        .groupBy("context", "doubt")
        .agg(
            weighted_mode("to_station", "count").alias("guess"),
            (F.max("count") / (F.sum("count") + col("doubt"))).alias("confidence"),
        )
    )
    predicted_station = coalesce(weighted_mode("guess", "confidence"), "from_station")
    return (
        moves.where(~is_training)
        .select(
            "car",
            clock.timestamp("second").alias("arrive_time"),
            *_LINK_KEY,
            _explode_contexts()
        )
        .join(model, "context", "left")
        .groupBy("car", "arrive_time", *_LINK_KEY)
        .agg(predicted_station.alias("predicted_station"))
    )


def _get_moves_with_conditions(passages: DataFrame) -> DataFrame:
    """Return each move with its departure hour (-1 on weekends) and departure speed bucket."""
    tracks = car_tracks(passages, keep=["speed"]).with_previous(
        "second", "monitor_id", "speed"
    )
    departure = col("previous_second")
    period = when(clock.is_weekend(departure), -1).otherwise(
        clock.hour_of_day(departure)
    )
    moves = tracks.rows().where(is_move())
    return moves.select(
        "car",
        "second",
        clock.timestamp(departure).alias("depart_time"),
        col("previous_monitor_id").alias("from_station"),
        col("monitor_id").alias("to_station"),
        (col("second") - departure).alias("actual_seconds"),
        period.alias("period"),
        coalesce(floor(parse_int("previous_speed") / 10), lit(-1)).alias("speed_class"),
    )


def predict_travel_times(
    passages: DataFrame, cut: datetime, min_moves: int = 20
) -> DataFrame:
    """Predict, as of departure, the duration in seconds of each move arriving at or after ``cut``.

    The prediction is the link's median time, scaled by the median ratio of actual to link-median
    time for the same time of day and departure speed. Links unseen in training fall back to the
    median across all links, most of which also have little traffic.
    """
    moves = materialize(_get_moves_with_conditions(passages))
    is_training = col("second") < clock.datetime_to_seconds(cut)
    link_medians = materialize(
        exact_quantiles(moves.where(is_training), _LINK_KEY, "actual_seconds", usual=50)
    )
    fallback_seconds = (
        exact_quantiles(link_medians, [], "usual", median=50).first().median
        or DEFAULT_TRAVEL_SECONDS
    )
    ratio = col("actual_seconds") / col("usual")
    factors = (
        moves.where(is_training)
        .join(link_medians, _LINK_KEY)
        .groupBy(*_CONDITION_COLUMNS)
        .agg(
            percentile_approx(ratio, 0.5, 1000).alias("factor"),
            count("*").alias("moves"),
        )
        .where(col("moves") >= min_moves)
    )
    predicted = coalesce("usual", lit(fallback_seconds)) * coalesce("factor", lit(1.0))
    return (
        moves.where(~is_training)
        .join(link_medians, _LINK_KEY, "left")
        .join(factors, _CONDITION_COLUMNS, "left")
        .withColumn("predicted_seconds", predicted)
        .select("car", "depart_time", *_LINK_KEY, "actual_seconds", "predicted_seconds")
    )


def next_station_prediction(
    spark: SparkSession, data_dir: str, cut: datetime = DEFAULT_CUT
) -> DataFrame:
    """Return the predicted and actual next station for each move from the cutoff onward."""
    return predict_next_stations(read_table(spark, data_dir, "passages"), cut)


def travel_time_prediction(
    spark: SparkSession, data_dir: str, cut: datetime = DEFAULT_CUT
) -> DataFrame:
    """Return the predicted and actual duration for each move from the cutoff onward."""
    return predict_travel_times(read_table(spark, data_dir, "passages"), cut)
