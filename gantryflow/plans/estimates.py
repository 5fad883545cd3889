"""Dashboard estimates: distinct cars, speed percentiles, frequent cars and area overlap."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    least,
    lit,
    percentile_approx,
    sequence,
)

from gantryflow.functions import clock
from gantryflow.functions.values import all_non_empty, total
from gantryflow.operators.ranking import rank_rows, top_n_per_group
from gantryflow.operators.readings import filter_valid_passages, with_speed
from gantryflow.sources.scratch import materialize, new_scratch_path
from gantryflow.sources.tables import read_table, read_tables

# 2**14 registers: at most 16 KiB per sketch, with a standard error of about 0.8 %.
SKETCH_PRECISION = 14
# The percentile rank error is at most 0.1 % of the row count.
PERCENTILE_ACCURACY = 1000


def _car_sketch() -> Column:
    return hll_sketch_agg("car", SKETCH_PRECISION)


def sketch_station_days(passages: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of cars per station and day; sketches merge losslessly."""
    return (
        passages.where(all_non_empty("car", "monitor_id", "action_date"))
        .groupBy("monitor_id", "action_date")
        .agg(count("*").alias("passage_count"), _car_sketch().alias("sketch"))
    )


def estimate_distinct_cars(sketches: DataFrame) -> DataFrame:
    """Estimate distinct cars from sketches at the station-day, station, day and overall grains."""
    estimates = sketches.select(
        lit("station_day").alias("grain"),
        "monitor_id",
        "action_date",
        "passage_count",
        hll_sketch_estimate("sketch").alias("approx_cars"),
    )
    for grain, keys in {
        "station": ["monitor_id"],
        "day": ["action_date"],
        "all": [],
    }.items():
        merged = sketches.groupBy(*keys).agg(
            lit(grain).alias("grain"),
            total("passage_count").alias("passage_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_cars"),
        )
        estimates = estimates.unionByName(merged, allowMissingColumns=True)
    return estimates


def estimate_speed_percentiles(passages: DataFrame) -> DataFrame:
    """Estimate the median, 85th and 95th percentile speed per road and hour of day."""
    percentiles = (50, 85, 95)
    speeds = percentile_approx(
        "speed", [p / 100 for p in percentiles], PERCENTILE_ACCURACY
    )
    return (
        with_speed(filter_valid_passages(passages, "road_id"))
        .where(col("speed") >= 0)
        .groupBy("road_id", clock.hour_of_day("second").alias("hour_of_day"))
        .agg(
            count("*").alias("readings"),
            *(
                speeds[i].alias(f"p{percentile}")
                for i, percentile in enumerate(percentiles)
            ),
        )
    )


def most_frequent_cars(passages: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` most frequent cars at each station with at least that many cars.

    The counts are exact. A frequent-items sketch returns too few cars when there are no heavy
    hitters, and grouping by station and car already distributes a hot station across all tasks.
    """
    counts = (
        passages.where(all_non_empty("car", "monitor_id"))
        .groupBy("monitor_id", "car")
        .agg(count("*").alias("approx_count"))
    )
    station_totals = counts.groupBy("monitor_id").agg(
        F.sum("approx_count").alias("station_rows"), count("*").alias("cars")
    )
    return (
        top_n_per_group(counts, ["monitor_id"], [desc("approx_count"), "car"], top_n)
        .join(station_totals.where(col("cars") >= top_n), "monitor_id")
        .select("monitor_id", "place", "station_rows", "car", "approx_count")
    )


def estimate_area_overlap(passages: DataFrame, areas: DataFrame) -> DataFrame:
    """Estimate the distinct cars in the union and intersection of each pair of known areas.

    Readings are aggregated into one sketch per area and only the sketches are paired, which
    avoids a self-join on car.
    """
    area_passages = passages.where(all_non_empty("car")).join(areas, "area_id", "semi")
    sketches = materialize(
        area_passages.groupBy("area_id").agg(_car_sketch().alias("sketch"))
    )
    ranked = rank_rows(sketches, (), ["area_id"])
    left, right = (ranked.toDF(f"area_{side}", side, f"place_{side}") for side in "ab")
    preceding_ranks = explode(sequence(lit(0), col("place_b") - 1))
    union_size = hll_sketch_estimate(hll_union("a", "b"))
    intersection_size = (
        hll_sketch_estimate("a") + hll_sketch_estimate("b") - col("approx_union")
    )
    return (
        right.withColumn("place_a", preceding_ranks)
        .join(left, "place_a")
        .withColumn("approx_union", union_size)
        .withColumn(
            "approx_shared", least(greatest(intersection_size, lit(0)), "approx_union")
        )
        .select("area_a", "area_b", "approx_union", "approx_shared")
    )


def approx_distinct_cars(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite the stored station-day sketches and estimate distinct cars from them."""
    path = f"{out_dir or new_scratch_path(spark, 'sketches')}/station_day_sketches"
    sketches = sketch_station_days(read_table(spark, data_dir, "passages"))
    sketches.write.mode("overwrite").parquet(path)
    return estimate_distinct_cars(spark.read.schema(sketches.schema).parquet(path))


def approx_speed_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate speed percentiles per road and hour of day."""
    return estimate_speed_percentiles(read_table(spark, data_dir, "passages"))


def approx_frequent_cars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent cars per station."""
    return most_frequent_cars(read_table(spark, data_dir, "passages"))


def approx_area_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate number of cars shared by each pair of areas."""
    return estimate_area_overlap(*read_tables(spark, data_dir, "passages", "areas"))
