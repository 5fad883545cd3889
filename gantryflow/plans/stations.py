"""Traffic flow and speed metrics per station."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    desc,
    flatten,
    greatest,
    lit,
    size,
    sort_array,
    try_divide,
)

from gantryflow.functions import clock
from gantryflow.functions.values import (
    SPEED_BANDS,
    weighted_mode,
    in_speed_band,
    null_if_empty,
    all_non_empty,
)
from gantryflow.operators.ranking import rank_rows, top_n_per_group
from gantryflow.operators.readings import filter_valid_passages, with_speed
from gantryflow.plans.health import registered_cameras
from gantryflow.sources.scratch import materialize
from gantryflow.sources.tables import read_table, read_tables

DETAIL_COLUMNS = (
    "action_date",
    "monitor_id",
    "camera_id",
    "car",
    "action_time",
    "speed",
    "road_id",
)

_BAND_COUNT_COLUMNS = tuple(f"{band}_count" for band in SPEED_BANDS)


def summarise_stations(
    passages: DataFrame, areas: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return each station's flow, reporting cameras and most frequently reported area."""
    station_keys = [*by, "monitor_id"]
    area_stats = (
        passages.where(all_non_empty("monitor_id"))
        .groupBy(*station_keys, "area_id", "camera_id")
        .count()
        .groupBy(*station_keys, "area_id")
        .agg(
            F.sum("count").alias("count"),
            collect_list(null_if_empty("camera_id")).alias("ids"),
        )
    )
    stations = area_stats.groupBy(*station_keys).agg(
        weighted_mode("area_id", "count").alias("area_id"),
        sort_array(array_distinct(flatten(collect_list("ids")))).alias("cameras"),
        F.sum("count").alias("car_count"),
    )
    return stations.join(areas, "area_id", "left").select(
        *station_keys,
        "area_id",
        "area_name",
        array_join("cameras", ",").alias("camera_ids"),
        size("cameras").cast("long").alias("camera_count"),
        "car_count",
    )


def get_busiest_station_passages(
    passages: DataFrame, registry: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return all passages at the busiest registered stations, with station rank as ``place``."""
    flows = passages.groupBy("monitor_id").count()
    registered_flows = flows.join(registered_cameras(registry), "monitor_id", "semi")
    busiest = top_n_per_group(
        registered_flows, (), [desc("count"), "monitor_id"], top_n
    )
    return passages.join(busiest, "monitor_id").select("place", *DETAIL_COLUMNS)


def count_speed_bands(passages: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count passages per station and speed band; ``other_count`` covers null or negative speeds."""
    band_counts = [
        count_if(in_speed_band("speed", band)).alias(name)
        for band, name in zip(SPEED_BANDS, _BAND_COUNT_COLUMNS, strict=True)
    ]
    is_invalid_speed = col("speed").isNull() | (col("speed") < 0)
    return (
        with_speed(passages.where(all_non_empty("monitor_id")))
        .groupBy(*by, "monitor_id")
        .agg(*band_counts, count_if(is_invalid_speed).alias("other_count"))
    )


def counted_passages() -> Column:
    """Return the total passage count for a row of ``count_speed_bands`` output."""
    return sum(map(col, _BAND_COUNT_COLUMNS), col("other_count"))


def _speed_rank_order() -> list:
    return [*(desc(name) for name in reversed(_BAND_COUNT_COLUMNS)), "monitor_id"]


def rank_by_speed(passages: DataFrame) -> DataFrame:
    """Rank all stations by their speed band counts, comparing the fastest band first."""
    ranked = rank_rows(count_speed_bands(passages), (), _speed_rank_order())
    return ranked.select(
        "monitor_id", col("place").cast("int"), *_BAND_COUNT_COLUMNS, "other_count"
    )


def fastest_stations(
    band_counts: DataFrame, by: Sequence[str] = (), top_n: int = 5
) -> DataFrame:
    """Return the top stations by high-speed passage count, with their rank as ``station_place``.

    ``band_counts`` comes from ``count_speed_bands`` and may have a finer grain, such as per camera.
    """
    keys = [*by, "monitor_id"]
    totals = band_counts.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in _BAND_COUNT_COLUMNS)
    )
    top_stations = top_n_per_group(
        totals, by, _speed_rank_order(), top_n, "station_place"
    )
    return top_stations.select(*keys, "station_place")


def fastest_passages(
    passages: DataFrame,
    by: Sequence[str] = (),
    num_stations: int = 5,
    per_station: int = 10,
    chosen: DataFrame | None = None,
) -> DataFrame:
    """Return the fastest passages at each of the top stations by high-speed passage count.

    Pass a precomputed ``fastest_stations`` result as ``chosen`` to avoid an extra scan.
    """
    keys = [*by, "monitor_id"]
    detail_cols = ["action_date", "camera_id", "car", "action_time", "road_id"]
    if chosen is None:
        chosen = fastest_stations(count_speed_bands(passages, by), by, num_stations)
    top_station_passages = passages.join(broadcast(chosen), keys)
    candidates = with_speed(top_station_passages).where(col("speed").isNotNull())
    fastest = top_n_per_group(
        candidates, keys, [desc("speed"), *detail_cols], per_station
    )
    return fastest.select(*keys, "place", "station_place", "speed", *detail_cols)


def find_surges(
    passages: DataFrame, min_cars: int = 10, min_factor: int = 4
) -> DataFrame:
    """Find hours when station flow reaches ``min_factor`` times that hour's mean on other days."""
    hourly_counts = materialize(
        filter_valid_passages(passages, "monitor_id")
        .groupBy(
            "monitor_id", clock.floor_to("second", clock.SECONDS_PER_HOUR).alias("hour")
        )
        .agg(count("*").alias("car_count"))
    )
    baseline_days = lit(
        hourly_counts.select(clock.seconds_to_date("hour")).distinct().count() - 1
    )
    hour_window = Window.partitionBy("monitor_id", clock.hour_of_day("hour"))
    flow = col("car_count")
    baseline_total = col("on_other_days")
    return (
        hourly_counts.withColumn("on_other_days", F.sum(flow).over(hour_window) - flow)
        .where(
            (baseline_days > 0)
            & (flow >= min_cars)
            & (flow * baseline_days >= baseline_total * min_factor)
        )
        .select(
            "monitor_id",
            clock.timestamp("hour").alias("hour_start"),
            "car_count",
            try_divide(baseline_total, baseline_days).alias("usual_count"),
        )
        .withColumn("surge_factor", try_divide(flow, "usual_count"))
    )


def find_peak_hours(passages: DataFrame) -> DataFrame:
    """Find each station's busiest 60-minute window per day, sliding in five-minute steps.

    The earliest peak window either starts at midnight or ends with a non-empty slot, so only
    those windows are evaluated and empty slots are never generated.
    """
    slot_counts = (
        filter_valid_passages(passages, "monitor_id")
        .groupBy(
            "monitor_id", clock.floor_to("second", clock.SLOT_SECONDS).alias("slot")
        )
        .count()
        .withColumn("day", clock.floor_to("slot", clock.SECONDS_PER_DAY))
    )
    lookback = clock.SECONDS_PER_HOUR - clock.SLOT_SECONDS
    window = Window.partitionBy("monitor_id", "day").orderBy("slot")
    daily_peaks = (
        slot_counts.withColumn(
            "in_period", F.sum("count").over(window.rangeBetween(-lookback, 0))
        )
        .groupBy("monitor_id", "day")
        .agg(
            F.sum("count").alias("day_count"),
            weighted_mode(greatest(col("slot") - lookback, "day"), "in_period").alias(
                "start"
            ),
            F.max("in_period").alias("peak_count"),
        )
    )
    return daily_peaks.select(
        "monitor_id",
        clock.seconds_to_date("day").alias("flow_date"),
        "day_count",
        clock.timestamp("start").alias("peak_start"),
        "peak_count",
        (col("peak_count") / col("day_count")).alias("peak_share"),
    )


def station_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flow, cameras and area of every reporting station."""
    return summarise_stations(*read_tables(spark, data_dir, "passages", "areas"))


def busiest_station_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all passages at the five busiest registered stations."""
    return get_busiest_station_passages(
        *read_tables(spark, data_dir, "passages", "camera_registry")
    )


def station_speed_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's speed band counts and speed rank."""
    return rank_by_speed(read_table(spark, data_dir, "passages"))


def fastest_ten_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten fastest passages at each of the top five stations by speed rank."""
    return fastest_passages(read_table(spark, data_dir, "passages"))


def station_flow_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hours with at least ten cars and four times the station's baseline flow."""
    return find_surges(read_table(spark, data_dir, "passages"))


def station_peak_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak hour for each station and day."""
    return find_peak_hours(read_table(spark, data_dir, "passages"))
