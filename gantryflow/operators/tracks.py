"""Build tracks (each car's time-ordered sightings) and derive moves and trips from them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from gantryflow.operators.readings import sightings
from gantryflow.operators.sizing import estimate_partition_count
from gantryflow.operators.timelines import (
    Fold,
    Timelines,
    find_hot_keys,
    is_session_start,
    previous,
)

TRIP_PAUSE_SECONDS = 1800


def car_tracks(
    passages: DataFrame,
    by: Sequence[str] = (),
    keep: Sequence[str] = (),
    row_count: int | None = None,
) -> Timelines:
    """Return each car's sightings ordered by time, then station.

    ``by`` lists additional partition keys, such as ``task_id``; ``keep`` lists additional
    columns to retain, which also break remaining ties. Passing the ``row_count`` of
    ``passages`` saves a scan.
    """
    is_hot = find_hot_keys(passages, "car")
    num_partitions = estimate_partition_count(passages, row_count)
    return Timelines.of(
        sightings(passages),
        ("car", *by),
        ("monitor_id", *keep),
        is_hot,
        tasks=num_partitions,
    )


def arrivals(tracks: Timelines) -> Timelines:
    """Keep only the first of consecutive readings at the same station within a trip."""
    lagged = tracks.with_previous("second", "monitor_id")
    return lagged.where(_is_arrival())


def _is_arrival() -> Column:
    station_changed = col("monitor_id") != col("previous_monitor_id")
    return is_session_start(TRIP_PAUSE_SECONDS) | station_changed


def is_move(offset: int = 0, min_seconds: int = 1) -> Column:
    """Return whether the row ``offset`` rows earlier is a change of station within a trip."""
    gap = col(previous("second", offset)) - col(previous("second", offset + 1))
    station_changed = col(previous("monitor_id", offset)) != col(
        previous("monitor_id", offset + 1)
    )
    return station_changed & gap.between(min_seconds, TRIP_PAUSE_SECONDS)


def moves(passages: DataFrame) -> DataFrame:
    """Return each move between stations: car, from_station, to_station, departure and seconds."""
    lagged = car_tracks(passages).with_previous("second", "monitor_id").rows()
    return lagged.where(is_move()).select(
        "car",
        col("previous_monitor_id").alias("from_station"),
        col("monitor_id").alias("to_station"),
        col("previous_second").alias("departure"),
        (col("second") - col("previous_second")).alias("seconds"),
    )


def trips(tracks: Timelines) -> DataFrame:
    """Sessionize tracks into trips, splitting at gaps of more than 30 minutes.

    ``first`` and ``last`` are the trip's first and last rows as structs. ``route`` lists its
    stations with consecutive duplicates removed, and ``stops`` counts them.
    """
    is_new_stop = _is_arrival()
    row = struct(*tracks.order)
    return tracks.with_sessions("trip_no", TRIP_PAUSE_SECONDS, "monitor_id").summarise(
        "trip_no",
        first=Fold.using(F.min, row),
        last=Fold.using(F.max, row),
        passage_count=Fold.using(F.sum, "copies"),
        stops=Fold.using(F.sum, is_new_stop.cast("long")),
        route=tracks.joined(when(is_new_stop, col("monitor_id")), ","),
    )
