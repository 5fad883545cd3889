"""Traffic flow aggregations by road and area."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bit_count,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    desc,
    get,
    grouping_id,
    lit,
    try_divide,
    when,
)

from gantryflow.functions.sql_helpers import register_key_helpers
from gantryflow.functions.values import flow_level, null_if_empty, all_non_empty
from gantryflow.operators.histograms import (
    count_stations,
    merge_histograms,
    pack_histograms,
)
from gantryflow.operators.ranking import top_n_per_group
from gantryflow.operators.readings import with_speed
from gantryflow.sources.frames import create_literal_df
from gantryflow.sources.scratch import new_scratch_path
from gantryflow.sources.tables import read_table, read_tables


def top_roads(
    passages: DataFrame, areas: DataFrame, by: Sequence[str] = (), top_n: int = 3
) -> DataFrame:
    """Return the busiest roads per area in ``areas``, with station histogram and flow level."""
    keys = [*by, "area_id"]
    flows = pack_histograms(
        count_stations(passages, [*keys, "road_id"]), [*keys, "road_id"]
    )
    busiest = top_n_per_group(
        flows, keys, [desc("car_count"), asc_nulls_last("road_id")], top_n
    )
    return busiest.join(areas, "area_id").select(
        *keys,
        "place",
        "area_name",
        "road_id",
        "car_count",
        "monitor_infos",
        flow_level("car_count").alias("flow_level"),
    )


def flow_by_road_name(passages: DataFrame, areas: DataFrame) -> DataFrame:
    """Compute flow and station histogram per ``area name:road``, merging same-named areas."""
    area, road = (
        coalesce(col_name, lit("null")) for col_name in ("area_name", "road_id")
    )
    counts = (
        count_stations(passages, ["area_id", "road_id"])
        .join(areas, "area_id")
        .groupBy(concat_ws(":", area, road).alias("road_key"), "monitor_id")
        .agg(F.sum("count").alias("count"))
    )
    return pack_histograms(counts, ["road_key"])


def daily_road_histograms(passages: DataFrame) -> DataFrame:
    """Build compact histograms per day, area and road; skip empty ids and ids with delimiters."""
    packable = passages.where(
        all_non_empty("monitor_id") & ~col("monitor_id").rlike("[|=]")
    )
    keys = ["action_date", "area_id", "road_id"]
    histograms = pack_histograms(count_stations(packable, keys), keys, bare_ones=True)
    return histograms.select(*keys, "monitor_infos")


def subtotal_flow(passages: DataFrame) -> DataFrame:
    """Roll up flow, distinct cars and mean speed at station, road, area and city grain.

    Rows are pre-aggregated by location and car before the rollup expands them to its four grains.
    """
    location_cols = ["area_id", "road_id", "monitor_id"]
    speed = when(col("speed") >= 0, col("speed"))
    car_stats = (
        with_speed(passages)
        .groupBy(*location_cols, null_if_empty("car").alias("car"))
        .agg(
            count("*").alias("rows"),
            F.sum(speed).alias("sum"),
            count(speed).alias("speeds"),
        )
    )
    grains = lit(["station", "road", "area", "city"])
    subtotals = car_stats.rollup(*location_cols).agg(
        get(grains, bit_count(grouping_id())).alias("grain"),
        F.sum("rows").alias("car_count"),
        count_distinct("car").alias("distinct_cars"),
        try_divide(F.sum("sum"), F.sum("speeds")).alias("avg_speed"),
    )
    if passages.isEmpty():
        schema = "grain string, car_count bigint, distinct_cars bigint"
        city_total = create_literal_df(passages.sparkSession, [("city", 0, 0)], schema)
        subtotals = subtotals.unionByName(city_total, allowMissingColumns=True)
    return subtotals.select(
        "grain", *location_cols, "car_count", "distinct_cars", "avg_speed"
    )


ROAD_KEYS_SQL = """
SELECT monitor_id, road_key, prefixed_key, remove_random_prefix(prefixed_key) AS restored_key
FROM (
    SELECT monitor_id, road_key, random_prefix(road_key, 10) AS prefixed_key
    FROM (
        SELECT monitor_id, combine_key(area_name, road_id, ':') AS road_key
        FROM {passages} JOIN {areas} USING (area_id)
    )
)
"""


def prefix_road_keys(passages: DataFrame, areas: DataFrame) -> DataFrame:
    """Salt each passage's road key with a random prefix, then restore it, using the SQL helpers."""
    spark = passages.sparkSession
    register_key_helpers(spark)
    return spark.sql(ROAD_KEYS_SQL, passages=passages, areas=areas)


def named_road_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return traffic flow by area name and road."""
    return flow_by_road_name(*read_tables(spark, data_dir, "passages", "areas"))


def area_histogram_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the daily road histograms, overwriting previous output, and merge them by area."""
    path = f"{out_dir or new_scratch_path(spark, 'histograms')}/daily_road_histograms"
    histograms = daily_road_histograms(read_table(spark, data_dir, "passages"))
    histograms.write.mode("overwrite").parquet(path)
    return merge_histograms(
        spark.read.schema(histograms.schema).parquet(path), ["area_id"]
    )


def flow_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return station flow with road, area and city totals."""
    return subtotal_flow(read_table(spark, data_dir, "passages"))


def road_key_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the three SQL key helpers to every passage whose area is in ``areas``."""
    return prefix_road_keys(*read_tables(spark, data_dir, "passages", "areas"))
