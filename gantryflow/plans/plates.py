"""Detect watchlisted, speeding, cloned and misread license plates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    length,
    lit,
    overlay,
    sequence,
    struct,
    when,
)

from gantryflow.functions import clock
from gantryflow.functions.values import weighted_mode, in_speed_band, all_non_empty
from gantryflow.operators.joins import bloom_semi_join
from gantryflow.operators.ranking import top_n_per_group
from gantryflow.operators.readings import sightings, with_speed
from gantryflow.operators.tracks import car_tracks
from gantryflow.sources.scratch import materialize
from gantryflow.sources.tables import read_table, read_tables
from gantryflow.sources.watchlist import current_plates


def trace_listed_plates(passages: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Summarise sightings of each plate on the latest watchlist, including plates never seen."""
    plates = materialize(current_plates(watchlist))
    station_stats = (
        sightings(bloom_semi_join(passages, plates.toDF("car")))
        .groupBy(col("car").alias("plate"), "monitor_id")
        .agg(
            count("*").alias("rows"),
            F.min("second").alias("first"),
            F.max("second").alias("last"),
        )
    )
    plate_stats = station_stats.groupBy("plate").agg(
        F.sum("rows").alias("passage_count"),
        count("*").alias("station_count"),
        clock.timestamp(F.min("first")).alias("first_time"),
        clock.timestamp(F.max("last")).alias("last_time"),
        F.max(struct("last", "monitor_id"))
        .getField("monitor_id")
        .alias("last_station"),
    )
    return plates.join(plate_stats, "plate", "left").fillna(
        0, ["passage_count", "station_count"]
    )


def find_speeders(
    passages: DataFrame, vehicles: DataFrame, min_violations: int = 3
) -> DataFrame:
    """Find cars repeatedly seen in the high speed band, counting duplicate readings once."""
    is_speeding = in_speed_band("speed", "high")
    daily_stats = (
        with_speed(sightings(passages))
        .where(col("speed").isNotNull())
        .groupBy("car", "monitor_id", "second")
        .agg(F.max("speed").alias("speed"))
        .groupBy(
            "car", when(is_speeding, clock.seconds_to_date("second")).alias("fast_day")
        )
        .agg(count("*").alias("rows"), F.max("speed").alias("speed"))
    )
    car_stats = daily_stats.groupBy("car").agg(
        F.sum("rows").alias("sightings"),
        F.sum(when(col("fast_day").isNotNull(), col("rows"))).alias("fast_sightings"),
        count("fast_day").alias("fast_days"),
        F.max("speed").alias("top_speed"),
    )
    return (
        car_stats.where(col("fast_sightings") >= min_violations)
        .join(vehicles, "car", "left")
        .select(
            "car",
            "vehicle_type",
            "sightings",
            "fast_sightings",
            "fast_days",
            "top_speed",
        )
    )


def find_cloned_plates(
    passages: DataFrame, max_seconds: int = 10, min_conflicts: int = 2
) -> DataFrame:
    """Find plates that repeatedly have impossibly short travel times between stations."""
    gap_seconds = col("second") - col("previous_second")
    first_conflict = F.min(
        struct("previous_second", "previous_monitor_id", "monitor_id")
    )
    return (
        car_tracks(passages)
        .with_previous("second", "monitor_id")
        .rows()
        .where(
            (col("monitor_id") != col("previous_monitor_id"))
            & (gap_seconds <= max_seconds)
        )
        .groupBy("car")
        .agg(
            count("*").alias("conflicts"),
            F.min(gap_seconds).alias("least_seconds"),
            clock.timestamp(first_conflict["previous_second"]).alias("first_time"),
            first_conflict["previous_monitor_id"].alias("from_station"),
            first_conflict["monitor_id"].alias("to_station"),
        )
        .where(col("conflicts") >= min_conflicts)
    )


def _mask_each_character(plates: DataFrame) -> DataFrame:
    """Explode each plate by character ``position``; ``rest`` is the plate minus that character."""
    car, position = col("car"), col("position")
    return plates.withColumn(
        "position", explode(sequence(lit(1), length(car)))
    ).withColumn("rest", overlay(car, lit(""), position, lit(1)))


def match_misread_plates(passages: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Match each unregistered plate to the most-read registered plate at Hamming distance 1.

    Such plates are equal once the differing character is removed. Registered plates are
    aggregated on the join key (``position``, ``rest``), which avoids pairwise comparison.
    """
    observed_plates = passages.select("car", lit(False).alias("registered"))
    plates = (
        observed_plates.unionByName(
            vehicles.select("car", lit(True).alias("registered"))
        )
        .where(all_non_empty("car"))
        .groupBy("car")
        .agg(
            count_if(~col("registered")).alias("readings"),
            F.max("registered").alias("registered"),
        )
    )
    unregistered = plates.where(~col("registered"))
    candidates = (
        _mask_each_character(plates.where("registered"))
        .groupBy("position", "rest")
        .agg(
            count("*").alias("candidates"),
            weighted_mode("car", "readings").alias("match"),
            F.max("readings").alias("match_readings"),
        )
    )
    # Filter by length first: corrupt plates can be thousands of characters long and never match.
    valid_lengths = vehicles.select(length("car").alias("length")).distinct()
    matchable_plates = unregistered.join(valid_lengths, length("car") == col("length"))
    matches = (
        _mask_each_character(matchable_plates)
        .join(candidates, ["position", "rest"])
        .groupBy("car", "readings")
        .agg(
            F.sum("candidates").alias("candidate_count"),
            weighted_mode("match", "match_readings").alias("best_match"),
            F.max("match_readings").alias("best_readings"),
        )
    )
    result = unregistered.drop("registered").join(matches, ["car", "readings"], "left")
    return result.fillna(0, ["candidate_count"])


def count_first_sightings(passages: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Count first-seen plates per day and station, both in total and unregistered.

    Many new registered cars indicate an entry point to the city; many new unregistered plates
    indicate a station that misreads plates.
    """
    first_sightings = top_n_per_group(
        sightings(passages), ["car"], ["second", "monitor_id"], 1
    )
    return (
        first_sightings.join(
            vehicles.select("car", lit(True).alias("registered")), "car", "left"
        )
        .groupBy(clock.seconds_to_date("second").alias("first_date"), "monitor_id")
        .agg(
            count("*").alias("new_cars"),
            count_if(col("registered").isNull()).alias("unregistered_cars"),
        )
    )


def watchlist_back_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise historical sightings of every plate on the current watchlist."""
    return trace_listed_plates(*read_tables(spark, data_dir, "passages", "watchlist"))


def speeding_cars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cars with three or more sightings at 120 km/h or faster."""
    return find_speeders(*read_tables(spark, data_dir, "passages", "vehicles"))


def cloned_plate_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return plates seen at two stations within ten seconds on at least two occasions."""
    return find_cloned_plates(read_table(spark, data_dir, "passages"))


def misread_plate_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unregistered plates with their most likely registered match."""
    return match_misread_plates(*read_tables(spark, data_dir, "passages", "vehicles"))


def first_seen_cars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return first-seen plate counts per day and station."""
    return count_first_sightings(*read_tables(spark, data_dir, "passages", "vehicles"))
