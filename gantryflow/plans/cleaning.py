"""Data quality profiling and cleaning for raw passages."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, greatest, lit, when

from gantryflow.functions import clock
from gantryflow.functions.values import ID_WIDTHS, parse_int, total, zero_pad
from gantryflow.operators.readings import sightings, with_second, with_speed
from gantryflow.operators.sizing import estimate_partition_count
from gantryflow.operators.timelines import Fold, Timelines, find_hot_keys
from gantryflow.sources.frames import create_literal_df
from gantryflow.sources.tables import PASSAGE_COLUMNS, read_table, read_tables

# Regex patterns for valid IDs and plates.
_COLUMN_PATTERNS = {
    "monitor_id": r"\d{4,}",
    "camera_id": r"\d{5,}",
    "road_id": r"\d+",
    "area_id": r"\d{2,}",
    "car": r"[\x{4E00}-\x{9FFF}][A-Z]\d{5}",
}


def _is_valid(name: Column, value: Column) -> Column:
    is_valid = (
        when(name == "action_date", clock.parse_date(value).isNotNull())
        .when(name == "action_time", clock.parse_epoch_seconds(value).isNotNull())
        .when(name == "speed", parse_int(value).isNotNull())
    )
    for column_name, pattern in _COLUMN_PATTERNS.items():
        is_valid = is_valid.when(name == column_name, value.rlike(rf"^{pattern}\z"))
    return is_valid


def profile_quality(passages: DataFrame) -> DataFrame:
    """Count the null, empty, valid, malformed and distinct values in each column.

    Values are aggregated first, so each distinct value is validated only once.
    """
    value_counts = (
        passages.unpivot([], list(PASSAGE_COLUMNS), "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    column_names_df = create_literal_df(
        passages.sparkSession,
        [(name,) for name in PASSAGE_COLUMNS],
        "column_name string",
    )
    value = col("value")
    validation_status = (
        when(value.isNull(), "null")
        .when(value == "", "empty")
        .when(_is_valid(col("column_name"), value), "valid")
        .otherwise("malformed")
    )
    status_counts = [
        total(when(col("verdict") == status, col("count"))).alias(f"{status}_count")
        for status in ("null", "empty", "valid", "malformed")
    ]
    return (
        value_counts.withColumn("verdict", validation_status)
        .unionByName(column_names_df, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(*status_counts, count("value").alias("distinct_count"))
    )


def deduplicate_passages(passages: DataFrame, max_gap: int = 5) -> DataFrame:
    """Merge a car's consecutive readings at a station, up to ``max_gap`` seconds apart."""
    readings = with_speed(sightings(passages))
    is_hot = find_hot_keys(passages, "car")
    num_partitions = estimate_partition_count(passages)
    visits = Timelines.of(
        readings, ["car", "monitor_id"], ["speed"], is_hot, tasks=num_partitions
    )
    crossings = visits.with_sessions("crossing", max_gap).summarise(
        "crossing",
        first_time=Fold.using(F.min, clock.timestamp("second")),
        last_time=Fold.using(F.max, clock.timestamp("second")),
        readings=Fold.using(F.sum, "copies"),
        top_speed=Fold.using(F.max, "speed"),
    )
    return crossings.drop("crossing")


def derive_time_keys(passages: DataFrame, run_date: date) -> DataFrame:
    """Derive each passage's timestamp and the hour, day, minute and slot keys used in reports."""
    days_ago = datediff(lit(run_date), clock.seconds_to_date("second"))
    label = when(days_ago == 0, "today").when(days_ago == 1, "yesterday")
    return with_second(passages).select(
        "action_date",
        "action_time",
        clock.timestamp("second").alias("event_time"),
        clock.date_hour("second").alias("date_hour"),
        clock.date_key("second").alias("date_key"),
        clock.minute_key("second").alias("minute_key"),
        clock.format_slot("second").alias("range_time"),
        label.when(days_ago.isNotNull(), "other").alias("day_label"),
        clock.parse_partition_date("action_date").alias("filed_date"),
    )


def restore_padding(passages: DataFrame, registry: DataFrame) -> DataFrame:
    """Count total and repaired passages by zero-padded IDs, and flag registered cameras."""
    padded = {name: zero_pad(name, width) for name, width in ID_WIDTHS.items()}
    is_repaired = greatest(*(value != col(name) for name, value in padded.items()))
    counts = (
        passages.groupBy(*ID_WIDTHS)
        .count()
        .groupBy(*(value.alias(name) for name, value in padded.items()))
        .agg(
            F.sum("count").alias("passage_count"),
            total(when(is_repaired, col("count"))).alias("repaired_count"),
        )
    )
    registered = registry.distinct().withColumn("is_registered", lit(True))
    return counts.join(registered, ["monitor_id", "camera_id"], "left").fillna(
        False, ["is_registered"]
    )


def passage_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return data quality metrics for each column of the raw passages."""
    return profile_quality(read_table(spark, data_dir, "passages"))


def repeat_reading_collapse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per crossing, merging duplicate rows and camera double triggers."""
    return deduplicate_passages(read_table(spark, data_dir, "passages"))


def passage_time_keys(
    spark: SparkSession, data_dir: str, run_date: date = date(2024, 3, 3)
) -> DataFrame:
    """Return the time keys of every passage, labelled relative to the run date."""
    return derive_time_keys(read_table(spark, data_dir, "passages"), run_date)


def padded_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the effect of restoring missing leading zeros in the readings' IDs."""
    return restore_padding(*read_tables(spark, data_dir, "passages", "camera_registry"))
