"""Parse raw text rows into the typed readings used by the analyses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_size, col, explode, get, split, when

from gantryflow.functions import clock
from gantryflow.functions.values import parse_int, all_non_empty
from gantryflow.sources.tables import PASSAGE_COLUMNS


def with_parsed(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column like ``withColumn``, but evaluate an expensive expression only once per row.

    Predicate pushdown inlines a column's expression into every downstream filter on it. Spark
    cannot push through a generator, so a single-element explode acts as an optimization barrier.
    """
    return df.withColumn(name, explode(array(expr)))


def with_speed(passages: DataFrame) -> DataFrame:
    """Parse ``speed`` as an integer, or null if it is malformed."""
    return with_parsed(passages, "speed", parse_int("speed"))


def with_second(passages: DataFrame) -> DataFrame:
    """Add ``second``, the event time in epoch seconds, or null if it is malformed."""
    return with_parsed(passages, "second", clock.parse_epoch_seconds("action_time"))


def filter_valid_passages(passages: DataFrame, *required_cols: str) -> DataFrame:
    """Keep passages with non-empty required columns and a valid time, added as ``second``."""
    complete = (
        passages.where(all_non_empty(*required_cols)) if required_cols else passages
    )
    return with_second(complete).where(col("second").isNotNull())


def sightings(passages: DataFrame) -> DataFrame:
    """Return the passages that have a car, a station and a valid time, added as ``second``."""
    return filter_valid_passages(passages, "car", "monitor_id")


def with_payload_fields(messages: DataFrame) -> DataFrame:
    """Split each tab-delimited feed payload into raw passage columns; missing fields are null.

    ``is_record`` indicates whether the payload has exactly the eight expected fields.
    """
    split_df = with_parsed(messages, "fields", split("payload", "\t"))
    fields = {name: get("fields", index) for index, name in enumerate(PASSAGE_COLUMNS)}
    is_record = array_size("fields").eqNullSafe(len(PASSAGE_COLUMNS))
    return split_df.withColumns({**fields, "is_record": is_record}).drop("fields")


def parse_feed_records(messages: DataFrame) -> DataFrame:
    """Parse payloads into passage columns, dropping messages with the wrong field count."""
    return with_payload_fields(messages).where("is_record").drop("is_record")


def reading_status(second: Column, speed: Column) -> Column:
    """Return ``ok`` or a reading's first validation failure, given its parsed time and speed."""
    return (
        when(~all_non_empty("monitor_id"), "no_station")
        .when(second.isNull(), "bad_time")
        .when(speed.isNull(), "bad_speed")
        .otherwise("ok")
    )
