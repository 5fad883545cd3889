"""Camera data quality checks: clock skew, network latency and speed miscalibration."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    exp,
    log,
    sqrt,
    struct,
    try_divide,
    var_pop,
)

from gantryflow.functions import clock
from gantryflow.functions.values import MAX_PLAUSIBLE_KMH
from gantryflow.operators.readings import (
    parse_feed_records,
    filter_valid_passages,
    with_speed,
)
from gantryflow.plans.health import CAMERA_KEYS
from gantryflow.sources.scratch import materialize
from gantryflow.sources.tables import read_table, read_tables
from gantryflow.streaming.timing import delay_micros, too_early, too_late


def measure_punctuality(messages: DataFrame) -> DataFrame:
    """Count the records per camera that the streaming jobs reject as too late or too early.

    ``least_delay_seconds`` distinguishes the causes: a slow connection still delivers some records
    immediately, whereas clock skew shifts all of them.
    """
    delay_seconds = delay_micros() / clock.MICROS_PER_SECOND
    return (
        filter_valid_passages(parse_feed_records(messages), *CAMERA_KEYS)
        .groupBy(*CAMERA_KEYS)
        .agg(
            count("*").alias("records"),
            count_if(too_late()).alias("too_late"),
            count_if(too_early()).alias("too_early"),
            F.min(delay_seconds).alias("least_delay_seconds"),
            F.max(delay_seconds).alias("greatest_delay_seconds"),
        )
    )


def measure_speed_bias(passages: DataFrame, min_readings: int = 30) -> DataFrame:
    """Compute each camera's speed bias in km/h relative to the other cameras at its station.

    Cameras are compared within each hour, so one active only at rush hour does not appear slow.
    A camera with a large bias should be recalibrated before its speeds are used for enforcement.
    """
    station_hour_keys = ["hour", "monitor_id"]
    camera_totals = materialize(
        with_speed(filter_valid_passages(passages, *CAMERA_KEYS))
        .where(col("speed").between(0, MAX_PLAUSIBLE_KMH))
        .groupBy(
            clock.floor_to("second", clock.SECONDS_PER_HOUR).alias("hour"), *CAMERA_KEYS
        )
        .agg(count("*").alias("own"), F.sum("speed").alias("own_sum"))
    )
    station_totals = camera_totals.groupBy(*station_hour_keys).agg(
        F.sum("own").alias("all"), F.sum("own_sum").alias("all_sum")
    )
    peer_mean = (col("all_sum") - col("own_sum")) / (col("all") - col("own"))
    total_deviation = F.sum(col("own_sum") - col("own") * peer_mean)
    return (
        camera_totals.join(station_totals, station_hour_keys)
        .where(col("all") > col("own"))
        .groupBy(*CAMERA_KEYS)
        .agg(
            F.sum("own").alias("readings"),
            (total_deviation / F.sum("own")).alias("bias_kmh"),
        )
        .where(col("readings") >= min_readings)
    )


def _summarise_log_speeds(passages: DataFrame, output_col: str) -> DataFrame:
    """Compute count, mean and variance of log speed per camera, hour of day and weekend flag."""
    time_keys = clock.hour_of_day("second").alias("hour"), clock.is_weekend(
        "second"
    ).alias("weekend")
    log_speed = log("speed")
    stats = struct(
        count("*").alias("n"),
        avg(log_speed).alias("mean"),
        var_pop(log_speed).alias("variance"),
    )
    readings = with_speed(filter_valid_passages(passages, *CAMERA_KEYS))
    valid_readings = readings.where(col("speed").between(1, MAX_PLAUSIBLE_KMH))
    return valid_readings.groupBy(*CAMERA_KEYS, *time_keys).agg(stats.alias(output_col))


def measure_speed_drift(
    baseline: DataFrame,
    audited: DataFrame,
    tolerance: float = 0.05,
    min_readings: int = 30,
) -> DataFrame:
    """Compute each camera's speed drift ``factor`` relative to a trusted baseline period.

    The comparison is stratified by hour of day and weekday/weekend. A camera is ``miscalibrated``
    if its absolute log factor exceeds ``tolerance`` plus three standard errors.
    """
    old, new = col("old"), col("new")
    weight = old["n"] * new["n"] / (old["n"] + new["n"])
    log_ratio = F.sum(weight * (new["mean"] - old["mean"])) / F.sum(weight)
    sum_squares = F.sum(old["n"] * old["variance"] + new["n"] * new["variance"])
    std_error = sqrt(
        try_divide(sum_squares, F.sum(old["n"] + new["n"] - 2)) / F.sum(weight)
    )
    return (
        _summarise_log_speeds(baseline, "old")
        .join(_summarise_log_speeds(audited, "new"), [*CAMERA_KEYS, "hour", "weekend"])
        .groupBy(*CAMERA_KEYS)
        .agg(
            F.sum(new["n"]).alias("readings"),
            exp(log_ratio).alias("factor"),
            std_error.alias("standard_error"),
            (F.abs(log_ratio) > tolerance + 3 * std_error)
            .eqNullSafe(True)
            .alias("miscalibrated"),
        )
        .where(col("readings") >= min_readings)
    )


def camera_speed_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each camera's speed drift in the audit week, using stored passages as the baseline."""
    return measure_speed_drift(
        *read_tables(spark, data_dir, "passages", "audit_passages")
    )


def camera_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delay statistics for each camera in the stored feed."""
    return measure_punctuality(read_table(spark, data_dir, "passage_feed"))


def camera_speed_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the speed bias of each camera with at least 30 comparable readings."""
    return measure_speed_bias(read_table(spark, data_dir, "passages"))
