"""Stratified random sampling of cars, proportional to hourly traffic."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    floor,
    least,
    lit,
    size,
    xxhash64,
)

from gantryflow.functions import clock
from gantryflow.functions.values import all_non_empty
from gantryflow.operators.ranking import top_n_per_group
from gantryflow.operators.readings import filter_valid_passages
from gantryflow.operators.timelines import Fold, repeat_text
from gantryflow.operators.tracks import car_tracks
from gantryflow.plans.stations import DETAIL_COLUMNS
from gantryflow.sources.scratch import materialize
from gantryflow.sources.tables import read_table

DEFAULT_SAMPLE_SIZE = 1400


def cars_per_hour(passages: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the distinct cars seen in each ``hour`` bucket."""
    hour = clock.floor_to("second", clock.SECONDS_PER_HOUR).alias("hour")
    return filter_valid_passages(passages, "car").select(*by, hour, "car").distinct()


def allocate_quotas(
    hour_cars: DataFrame, sample_size: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Allocate the sample equally across days, then in proportion to each hour's distinct cars.

    Quotas are rounded down, so their total may be slightly below ``sample_size``. The window
    functions run on aggregated data with one row per calendar hour.
    """
    hourly_counts = (
        hour_cars.groupBy(*by, "hour")
        .agg(count("*").alias("hour_cars"))
        .withColumns(
            {
                "date_hour": clock.date_hour("hour"),
                "sample_date": clock.seconds_to_date("hour"),
            }
        )
    )
    num_days = size(collect_set("sample_date").over(Window.partitionBy(*by)))
    raw_quota = col("hour_cars") / col("day_cars") * col("per_day")
    return hourly_counts.withColumns(
        {
            "day_cars": F.sum("hour_cars").over(Window.partitionBy(*by, "sample_date")),
            "per_day": floor(sample_size / num_days),
        }
    ).withColumn("quota", least(floor(raw_quota), col("hour_cars")))


def sample_cars(
    passages: DataFrame, sample_size: Column, by: Sequence[str] = (), seed: int = 0
) -> DataFrame:
    """Sample each hour's quota of cars uniformly at random, numbered by ``draw_no``.

    Cars are ranked by a hash of the seed, hour and plate, so the sample is deterministic across
    task retries, reruns and repartitioning. A different seed gives a different sample.
    """
    keys = [*by, "hour"]
    cars = materialize(cars_per_hour(passages, by))
    quotas = materialize(allocate_quotas(cars, sample_size, by))
    max_quota = quotas.agg(F.max("quota")).first()[0] or 1
    hashed = cars.withColumn("lot", xxhash64(lit(seed), *keys, "car"))
    ranked = top_n_per_group(hashed, keys, ["lot", "car"], max_quota, "draw_no").join(
        quotas, keys
    )
    return ranked.where(col("draw_no") <= col("quota")).select(
        *by, "date_hour", "draw_no", "sample_date", "hour_cars", "quota", "car"
    )


def get_sampled_passages(
    passages: DataFrame, samples: DataFrame, by: Sequence[str] = (), once: bool = False
) -> DataFrame:
    """Return each sampled car's passages for every draw, or only its first draw if ``once``."""
    car_keys = [*by, "car"]
    sample_cols = ["date_hour", "draw_no"]
    if once:
        samples = top_n_per_group(samples, car_keys, sample_cols, 1)
    return passages.join(samples, car_keys).select(*by, *sample_cols, *DETAIL_COLUMNS)


def get_sampled_tracks(
    passages: DataFrame, samples: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Join each sample row to its car's full track.

    The sample's detail rows repeat a car's passages for each draw, so a car sampled in two
    different hours has every station in its track listed twice.
    """
    car_keys = [*by, "car"]
    sample_cols = [*by, "date_hour", "draw_no", "quota", "car"]
    draw_counts = materialize(
        samples.groupBy(*car_keys).agg(count("*").alias("times_drawn"))
    )
    tracks = car_tracks(passages.join(draw_counts, car_keys), by=[*by, "times_drawn"])
    detail_count = col("copies") * col("times_drawn")
    summaries = tracks.summarise(
        detail_rows=Fold.using(F.sum, detail_count),
        track=tracks.joined(repeat_text(col("monitor_id"), detail_count, ","), ","),
        last_date=Fold.using(F.max, clock.seconds_to_date("second")),
    )
    return (
        samples.join(draw_counts, car_keys)
        .join(summaries, [*car_keys, "times_drawn"], "left")
        .fillna({"detail_rows": 0, "track": ""})
        .select(*sample_cols, "times_drawn", "detail_rows", "track", "last_date")
    )


def hourly_sample_quota(
    spark: SparkSession, data_dir: str, sample_size: int = DEFAULT_SAMPLE_SIZE
) -> DataFrame:
    """Return the distinct car count and sample quota for each hour."""
    quotas = allocate_quotas(
        cars_per_hour(read_table(spark, data_dir, "passages")), lit(sample_size)
    )
    return quotas.select(
        "date_hour", "sample_date", "hour_cars", "day_cars", "per_day", "quota"
    )


def sampled_car_passages(
    spark: SparkSession,
    data_dir: str,
    sample_size: int = DEFAULT_SAMPLE_SIZE,
    seed: int = 0,
) -> DataFrame:
    """Return each passage of the sampled cars once, even if a car was sampled multiple times."""
    passages = read_table(spark, data_dir, "passages")
    samples = materialize(sample_cars(passages, lit(sample_size), seed=seed))
    return get_sampled_passages(passages, samples, once=True)


def sampled_car_tracks(
    spark: SparkSession,
    data_dir: str,
    sample_size: int = DEFAULT_SAMPLE_SIZE,
    seed: int = 0,
) -> DataFrame:
    """Sample the cars that have a track and return them with their tracks."""
    passages = read_table(spark, data_dir, "passages").where(
        all_non_empty("monitor_id")
    )
    return get_sampled_tracks(
        passages, materialize(sample_cars(passages, lit(sample_size), seed=seed))
    )
