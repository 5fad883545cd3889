"""Vehicle co-occurrence analysis: shared time slots, followers, companions and similar tracks."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    col,
    collect_set,
    count,
    count_distinct,
    desc,
    explode,
    inline,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from gantryflow.functions import clock, packed
from gantryflow.functions.values import all_non_empty
from gantryflow.operators.joins import bloom_semi_join
from gantryflow.operators.meetings import MEETING_SECONDS, Meetings
from gantryflow.operators.neighbours import find_neighbours
from gantryflow.operators.ranking import top_n_per_group
from gantryflow.operators.readings import sightings
from gantryflow.operators.similarity import find_similar_owners
from gantryflow.operators.sizing import estimate_partition_count
from gantryflow.operators.timelines import find_hot_keys
from gantryflow.sources.scratch import materialize
from gantryflow.sources.tables import read_table, read_tables
from gantryflow.sources.watchlist import current_plates


def list_slot_cars(passages: DataFrame) -> DataFrame:
    """List visits per station and five-minute slot as time-ordered ``car=time`` entries."""
    slots = (
        sightings(passages)
        .groupBy(
            "monitor_id", clock.floor_to("second", clock.SLOT_SECONDS).alias("slot")
        )
        .agg(
            count("*").alias("passage_count"),
            sort_array(collect_set(struct("second", "car"))).alias("visits"),
        )
    )
    entries = transform(
        "visits", lambda v: packed.entry(v["car"], clock.format_timestamp(v["second"]))
    )
    return slots.select(
        "monitor_id",
        clock.timestamp("slot").alias("slot_start"),
        clock.timestamp(col("slot") + clock.SLOT_SECONDS).alias("slot_end"),
        "passage_count",
        size(array_distinct("visits.car")).cast("long").alias("distinct_cars"),
        array_join(entries, "|").alias("cars"),
    )


def find_following_pairs(passages: DataFrame, min_stations: int = 3) -> DataFrame:
    """Find car pairs that pass at least ``min_stations`` stations at most five minutes apart."""
    meetings = Meetings.of(
        sightings(passages), tasks=estimate_partition_count(passages)
    )
    return meetings.pairs(min_stations).select(
        "car_a",
        "car_b",
        size("stations").cast("long").alias("shared_stations"),
        array_join("stations", ",").alias("stations"),
    )


def _filter_follower_candidates(
    targets: DataFrame, all_sightings: DataFrame
) -> DataFrame:
    """Keep sightings at the same station as a target sighting, in the same or next time bucket.

    The result may include false positives; see ``bloom_semi_join``.
    """
    bucket = clock.floor_to("second", MEETING_SECONDS)
    join_keys = targets.select(
        "monitor_id", explode(array(bucket, bucket + MEETING_SECONDS)).alias("cell")
    )
    return bloom_semi_join(all_sightings.withColumn("cell", bucket), join_keys).drop(
        "cell"
    )


def _compute_followed_ranges(
    meetings: Meetings, pairs: DataFrame, watchlist_cars: DataFrame
) -> DataFrame:
    """Compute when each watchlisted ``car`` is followed, per follower, station and time bucket.

    A sighting counts as followed if it is earlier than ``before``, the follower's last reading in
    the bucket, or at or after ``from``, its first reading in the next bucket minus the maximum gap.
    """

    def follower_struct(follower_col: str, leader_col: str) -> Column:
        return struct(
            col(leader_col).alias("car"),
            meetings.cell_of(f"{leader_col}_first"),
            col(follower_col).alias("follower"),
            col(f"{follower_col}_first").alias("first"),
            col(f"{follower_col}_last").alias("last"),
        )

    both_directions = inline(
        array(follower_struct("light", "heavy"), follower_struct("heavy", "light"))
    )
    in_next_bucket = col("first") >= col("cell") + meetings.gap
    return (
        meetings.stays_of(pairs)
        .select("monitor_id", both_directions)
        .join(watchlist_cars, "car", "semi")
        .where(col("first") >= col("cell"))
        .groupBy("car", "follower", "monitor_id", "cell")
        .agg(
            F.max(when(~in_next_bucket, col("last"))).alias("before"),
            F.min(when(in_next_bucket, col("first") - meetings.gap)).alias("from"),
        )
    )


def rank_followers(
    passages: DataFrame, watchlist: DataFrame, min_stations: int = 3, top_n: int = 10
) -> DataFrame:
    """Rank the cars that most often pass a station within five minutes after each watchlisted car.

    Sightings are prefiltered to those shortly after a watchlisted car. Following implies
    co-occurrence, so counts are only computed for candidate pairs that may reach ``min_stations``.
    """
    watchlist_cars = materialize(current_plates(watchlist).toDF("car"))
    target_sightings = materialize(
        sightings(bloom_semi_join(passages, watchlist_cars))
        .select("car", "monitor_id", "second")
        .distinct()
    )
    meetings = Meetings.of(
        _filter_follower_candidates(target_sightings, sightings(passages)),
        tasks=estimate_partition_count(passages),
    )
    candidate_pairs = materialize(
        meetings.pairs(min_stations, watchlist_cars, confirm=False)
    )
    counts = (
        _compute_followed_ranges(meetings, candidate_pairs, watchlist_cars)
        .join(
            target_sightings.select("*", meetings.cell_of("second")),
            ["cell", "car", "monitor_id"],
        )
        .where((col("second") < col("before")) | (col("second") >= col("from")))
        .groupBy(col("car").alias("listed_car"), "follower")
        .agg(
            count("*").alias("followed_sightings"),
            count_distinct("monitor_id").alias("stations"),
        )
        .where(col("stations") >= min_stations)
    )
    order_by = [desc("followed_sightings"), desc("stations"), "follower"]
    ranked = top_n_per_group(counts, ["listed_car"], order_by, top_n)
    return ranked.select(
        "listed_car", "place", "follower", "followed_sightings", "stations"
    )


def count_companions(
    passages: DataFrame, max_gap_seconds: int = MEETING_SECONDS
) -> DataFrame:
    """For each sighting, count nearby sightings of other cars and identify the preceding car."""
    car_sightings = sightings(passages).select("monitor_id", "second", "car")
    hot_keys = find_hot_keys(passages, "monitor_id")
    return find_neighbours(
        car_sightings, max_gap_seconds, hot_keys, estimate_partition_count(passages)
    ).select(
        "monitor_id",
        clock.timestamp("second").alias("event_time"),
        "car",
        "companions",
        col("ahead.car").alias("car_ahead"),
        (col("second") - col("ahead.second")).alias("seconds_behind"),
    )


def find_similar_tracks(
    passages: DataFrame, threshold: Fraction = Fraction(4, 5), min_stations: int = 5
) -> DataFrame:
    """Find all car pairs with similar sets of visited stations, regardless of time."""
    car_stations = passages.where(all_non_empty("car", "monitor_id")).select(
        "car", "monitor_id"
    )
    pairs = find_similar_owners(
        car_stations.toDF("owner", "item"), threshold, min_stations
    )
    return pairs.toDF("car_a", "car_b", "shared_stations", "similarity")


def station_slot_cars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cars seen per station and five-minute slot."""
    return list_slot_cars(read_table(spark, data_dir, "passages"))


def following_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return car pairs that co-occur at three or more stations."""
    return find_following_pairs(read_table(spark, data_dir, "passages"))


def watchlist_followers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent followers of each car on the latest watchlist."""
    return rank_followers(*read_tables(spark, data_dir, "passages", "watchlist"))


def passage_companion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of nearby sightings of other cars for each sighting."""
    return count_companions(read_table(spark, data_dir, "passages"))


def similar_track_cars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return car pairs that share at least 80% of their stations."""
    return find_similar_tracks(read_table(spark, data_dir, "passages"))
