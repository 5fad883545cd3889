"""Hourly traffic flow forecasting per station."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    explode,
    lit,
    sequence,
    when,
)

from gantryflow.functions import clock
from gantryflow.functions.values import total
from gantryflow.operators.readings import filter_valid_passages
from gantryflow.sources.scratch import materialize
from gantryflow.sources.tables import read_table

DEFAULT_CUT = datetime(2024, 2, 29)

# Weight of the citywide seasonal prior, as a pseudo-count of passages per station and hour of day.
CITY_PRIOR_WEIGHT = 8.0


def forecast_flow(
    passages: DataFrame,
    cutoff: datetime,
    train_hours: int = 240,
    forecast_hours: int = 96,
) -> DataFrame:
    """Forecast hourly flow from ``cutoff`` onward, alongside the actual flow and a flat baseline.

    The prior is the station's share of citywide flow for that hour of a weekday or weekend. It is
    adjusted by the station's own history for that hour, which carries more weight at busier
    stations (a gamma-Poisson estimate). Data at or after ``cutoff`` never affects a forecast.
    """
    start = clock.datetime_to_seconds(cutoff)
    hour, count = col("hour"), col("count")
    seasonal_keys = {
        "weekend": clock.is_weekend(hour),
        "hour_of_day": clock.hour_of_day(hour),
    }
    hourly = materialize(
        filter_valid_passages(passages, "monitor_id")
        .groupBy(
            "monitor_id", clock.floor_to("second", clock.SECONDS_PER_HOUR).alias("hour")
        )
        .count()
    )
    is_training = (hour >= start - train_hours * clock.SECONDS_PER_HOUR) & (
        hour < start
    )
    training = hourly.where(is_training).withColumns(seasonal_keys)
    city_profile = training.groupBy(*seasonal_keys).agg(
        F.sum(count).alias("city"), count_distinct(hour).alias("hours")
    )
    station_profiles = training.groupBy("monitor_id", *seasonal_keys).agg(
        F.sum(count).alias("own")
    )
    station_totals = (
        hourly.where(hour < start)
        .groupBy("monitor_id")
        .agg(total(when(is_training, count)).alias("level"))
    )

    horizon = sequence(
        lit(start),
        lit(start + (forecast_hours - 1) * clock.SECONDS_PER_HOUR),
        lit(clock.SECONDS_PER_HOUR),
    )
    expected = col("city") * col("level") / (training.agg(F.sum(count)).first()[0] or 1)
    correction = (col("own") + CITY_PRIOR_WEIGHT) / (expected + CITY_PRIOR_WEIGHT)
    baseline = col("level") / train_hours
    return (
        station_totals.withColumn("hour", explode(horizon.cast("array<bigint>")))
        .withColumns(seasonal_keys)
        .join(city_profile, list(seasonal_keys), "left")
        .join(station_profiles, ["monitor_id", *seasonal_keys], "left")
        .join(hourly.where(hour >= start), ["monitor_id", "hour"], "left")
        .fillna(0, ["own", "count"])
        .select(
            "monitor_id",
            clock.timestamp(hour).alias("hour_start"),
            count.alias("actual_count"),
            baseline.alias("baseline_count"),
            coalesce(expected / col("hours") * correction, baseline).alias(
                "forecast_count"
            ),
        )
    )


def hourly_flow_forecast(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUT
) -> DataFrame:
    """Forecast four days of hourly flow per station from the preceding ten days."""
    return forecast_flow(read_table(spark, data_dir, "passages"), cutoff)
