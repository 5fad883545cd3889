"""Journey analysis: passage gaps, trips, origin-destination flows, travel times and commutes."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    posexplode,
    when,
)

from gantryflow.functions import clock
from gantryflow.functions.values import weighted_mode
from gantryflow.operators.quantiles import exact_quantiles
from gantryflow.operators.sizing import estimate_partition_count
from gantryflow.operators.tracks import car_tracks, moves, trips
from gantryflow.sources.tables import read_table, read_tables

# Inclusive range of trip start hours for each peak period.
PEAK_HOURS = {"morning": (6, 9), "evening": (16, 19)}


def number_passages(passages: DataFrame) -> DataFrame:
    """Number each car's passages in time order, adding the previous station and gap in seconds."""
    track_rows = (
        car_tracks(passages)
        .with_previous("second", "monitor_id")
        .with_running_total("last_seq", col("copies"))
        .each_copy()
    )
    is_duplicate = col("copy") > 1
    previous_station = when(is_duplicate, col("monitor_id")).otherwise(
        col("previous_monitor_id")
    )
    gap = when(is_duplicate, 0).otherwise(col("second") - col("previous_second"))
    return track_rows.select(
        "car",
        (col("last_seq") - col("copies") + col("copy")).alias("seq"),
        "monitor_id",
        clock.timestamp("second").alias("event_time"),
        previous_station.alias("previous_station"),
        gap.alias("gap_seconds"),
    )


def list_trips(passages: DataFrame) -> DataFrame:
    """List each car's trips with their start and end times, origin, destination and route."""
    return trips(car_tracks(passages)).select(
        "car",
        col("trip_no").cast("int"),
        clock.timestamp("first.second").alias("start_time"),
        clock.timestamp("last.second").alias("end_time"),
        col("first.monitor_id").alias("origin"),
        col("last.monitor_id").alias("destination"),
        "passage_count",
        "route",
    )


def count_area_trips(passages: DataFrame, areas: DataFrame) -> DataFrame:
    """Count trips between known areas by departure hour, excluding single-station trips."""
    area_passages = passages.join(areas, "area_id", "semi")
    return (
        trips(car_tracks(area_passages, keep=["area_id"]))
        .where(col("stops") > 1)
        .groupBy(
            col("first.area_id").alias("origin_area"),
            col("last.area_id").alias("destination_area"),
            clock.hour_of_day("first.second").alias("start_hour"),
        )
        .agg(
            count("*").alias("trips"),
            count_distinct("car").alias("cars"),
            avg(col("last.second") - col("first.second")).alias("avg_seconds"),
        )
    )


def measure_links(passages: DataFrame, min_moves: int = 5) -> DataFrame:
    """Compute hourly median, p90 and mean travel time per link, and delay vs. its fastest hour."""
    link_keys = ["from_station", "to_station"]
    hourly_moves = moves(passages).withColumn(
        "start_hour", clock.hour_of_day("departure")
    )
    hourly_moves = hourly_moves.repartition(
        estimate_partition_count(passages), *link_keys, "start_hour"
    )
    travel_times = exact_quantiles(
        hourly_moves,
        [*link_keys, "start_hour"],
        "seconds",
        median_seconds=50,
        p90_seconds=90,
    )
    min_median = F.min("median_seconds").over(Window.partitionBy(*link_keys))
    return travel_times.where(col("count") >= min_moves).select(
        *link_keys,
        "start_hour",
        col("count").alias("moves"),
        "median_seconds",
        "p90_seconds",
        col("mean").alias("avg_seconds"),
        (col("median_seconds") / min_median).alias("delay_factor"),
    )


def find_commuters(passages: DataFrame, min_days: int = 3) -> DataFrame:
    """Find each car's most frequent route per peak and its share of the car's days in that peak."""
    hour = clock.hour_of_day("first.second")
    peak = coalesce(
        *(when(hour.between(*hours), name) for name, hours in PEAK_HOURS.items())
    )
    # Trips are at least 30 minutes apart, so a car has at most eight routes per day and peak.
    daily_routes = (
        trips(car_tracks(passages))
        .where((col("stops") > 1) & peak.isNotNull())
        .groupBy("car", peak.alias("peak"), clock.seconds_to_date("first.second"))
        .agg(collect_set("route").alias("routes"))
    )
    return (
        daily_routes.select("car", "peak", posexplode("routes").alias("index", "route"))
        .groupBy("car", "peak", "route")
        .agg(count("*").alias("days"), count_if(col("index") == 0).alias("days_opened"))
        .groupBy("car", "peak")
        .agg(
            weighted_mode("route", "days").alias("route"),
            F.max("days").alias("route_days"),
            F.sum("days_opened").alias("peak_days"),
        )
        .where(col("route_days") >= min_days)
        .withColumn("regularity", col("route_days") / col("peak_days"))
    )


def find_overnight_stations(passages: DataFrame, min_nights: int = 2) -> DataFrame:
    """Find each car's most frequent overnight station, to help locate the car.

    An overnight stay is a gap of more than six hours between consecutive readings that spans
    03:00. It is attributed to the earlier reading's station. A multi-night stay counts once.
    """
    shifted_dates = {
        time_col: clock.seconds_to_date(col(time_col) - 3 * clock.SECONDS_PER_HOUR)
        for time_col in ("previous_second", "second")
    }
    is_long_gap = col("second") - col("previous_second") > 6 * clock.SECONDS_PER_HOUR
    return (
        car_tracks(passages)
        .with_previous("second", "monitor_id")
        .rows()
        .where(
            is_long_gap & (shifted_dates["second"] > shifted_dates["previous_second"])
        )
        .groupBy("car", "previous_monitor_id")
        .count()
        .groupBy("car")
        .agg(
            weighted_mode("previous_monitor_id", "count").alias("monitor_id"),
            F.max("count").alias("stays_there"),
            F.sum("count").alias("stays"),
        )
        .where(col("stays_there") >= min_nights)
    )


def passage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each passage with the time since the same car's previous passage."""
    return number_passages(read_table(spark, data_dir, "passages"))


def car_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all car tracks sessionized into trips."""
    return list_trips(read_table(spark, data_dir, "passages"))


def origin_destination_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly origin-destination matrix of the city's areas."""
    return count_area_trips(*read_tables(spark, data_dir, "passages", "areas"))


def link_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return travel times between adjacent stations by hour of day."""
    return measure_links(read_table(spark, data_dir, "passages"))


def commuter_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cars that take the same route in the same peak period on three or more days."""
    return find_commuters(read_table(spark, data_dir, "passages"))


def overnight_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each car's most frequent overnight station, requiring at least two stays there."""
    return find_overnight_stations(read_table(spark, data_dir, "passages"))
