"""Coverage metrics: missed reads per station and cars in transit between stations."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    inline,
    lit,
    sequence,
    struct,
    when,
)

from gantryflow.functions import clock
from gantryflow.functions.values import total
from gantryflow.operators.sizing import estimate_partition_count
from gantryflow.operators.timelines import is_session_start, previous
from gantryflow.operators.tracks import (
    TRIP_PAUSE_SECONDS,
    arrivals,
    car_tracks,
    is_move,
)
from gantryflow.sources.tables import read_table, read_tables


def _count_daily_drives(passages: DataFrame) -> DataFrame:
    """Count daily drives between two stations, either direct or via one ``middle`` station."""
    visits = arrivals(car_tracks(passages)).with_columns(
        goes_on=~is_session_start(TRIP_PAUSE_SECONDS)
    )

    def drive_struct(lag: int, via_station: Column) -> Column:
        return struct(
            col(previous("monitor_id", lag)).alias("origin"),
            via_station.alias("middle"),
            clock.seconds_to_date(previous("second", lag)).alias("flow_date"),
        )

    direct = drive_struct(1, lit(None).cast("string"))
    indirect = when(
        col("previous_goes_on"), drive_struct(2, col("previous_monitor_id"))
    )
    return (
        visits.with_previous("second", "monitor_id", "goes_on", depth=2)
        .rows()
        .where("goes_on")
        .select(col("monitor_id").alias("destination"), inline(array(direct, indirect)))
        .where(col("origin") != col("destination"))
        .groupBy("origin", "destination", "middle", "flow_date")
        .count()
    )


def estimate_missed_reads(passages: DataFrame, min_drives: int = 5) -> DataFrame:
    """Estimate the fraction of passing cars that each station fails to read per day.

    A station is inferred to lie between an origin and a destination if most drives between them
    pass it. A drive with no intermediate visit then counts as a missed read for that station.
    """
    route_keys = ("origin", "destination")
    via_station = col("middle")
    count = col("count")
    via_count = col("through")
    majority_station = when(
        (via_count >= min_drives) & (2 * via_count > col("drives")), via_station
    )
    reads, misses = (
        total(when(condition, count))
        for condition in (via_station.isNotNull(), via_station.isNull())
    )
    return (
        _count_daily_drives(passages)
        .repartition(estimate_partition_count(passages), *route_keys)
        .withColumn("drives", F.sum(count).over(Window.partitionBy(*route_keys)))
        .withColumn(
            "through", F.sum(count).over(Window.partitionBy(*route_keys, via_station))
        )
        .withColumn(
            "monitor_id", F.max(majority_station).over(Window.partitionBy(*route_keys))
        )
        .where(col("monitor_id") == coalesce(via_station, "monitor_id"))
        .groupBy("monitor_id", "flow_date")
        .agg(
            reads.alias("read_count"),
            misses.alias("miss_count"),
            (misses / (reads + misses)).alias("miss_rate"),
        )
    )


def count_cars_in_transit(passages: DataFrame, areas: DataFrame) -> DataFrame:
    """Count cars in transit, and those heading to another area, per area at five-minute intervals.

    Each move is exploded into at most six sample times to avoid a range join.
    """
    tracks = car_tracks(passages.join(areas, "area_id", "semi"), keep=["area_id"])
    first_sample = clock.floor_to(
        col("previous_second") + (clock.SLOT_SECONDS - 1), clock.SLOT_SECONDS
    )
    sample_times = sequence(first_sample, col("second") - 1, lit(clock.SLOT_SECONDS))
    city_total = F.sum("cars").over(Window.partitionBy("mark_time"))
    is_leaving_area = col("area_id") != col("previous_area_id")
    return (
        tracks.with_previous("second", "monitor_id", "area_id")
        .rows()
        .where(is_move() & (first_sample < col("second")))
        .withColumn("mark", explode(sample_times))
        .groupBy("previous_area_id", clock.timestamp("mark"))
        .agg(F.count("*"), count_if(is_leaving_area))
        .toDF("area_id", "mark_time", "cars", "leaving_cars")
        .withColumn("city_share", col("cars") / city_total)
    )


def station_missed_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily miss rate of each station that lies between two others."""
    return estimate_missed_reads(read_table(spark, data_dir, "passages"))


def area_cars_under_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of cars in transit per known area at five-minute intervals."""
    return count_cars_in_transit(*read_tables(spark, data_dir, "passages", "areas"))
