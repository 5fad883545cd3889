"""Arrival-time and event-time expressions, with checks for late data and clock skew."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import call_function, col, lit

from gantryflow.functions import clock
from gantryflow.operators.readings import parse_feed_records, sightings

# A reading is on time if its event time is at most this far before or after its arrival time.
MAX_LATE_SECONDS = 600
MAX_EARLY_SECONDS = 60


def arrival_second() -> Column:
    """Return the arrival time floored to whole seconds, aliased as ``second``."""
    micros = clock.floor_to(clock.to_micros("received_at"), clock.MICROS_PER_SECOND)
    return call_function("div", micros, lit(clock.MICROS_PER_SECOND)).alias("second")


def delay_micros() -> Column:
    """Return the delay from event time to arrival time, in microseconds."""
    return clock.to_micros("received_at") - col("second") * clock.MICROS_PER_SECOND


def too_late() -> Column:
    """Return whether the arrival delay exceeds ``MAX_LATE_SECONDS``."""
    return delay_micros() > MAX_LATE_SECONDS * clock.MICROS_PER_SECOND


def too_early() -> Column:
    """Return whether the camera's clock is more than ``MAX_EARLY_SECONDS`` ahead of arrival."""
    return delay_micros() < -MAX_EARLY_SECONDS * clock.MICROS_PER_SECOND


def filter_on_time_sightings(messages: DataFrame) -> DataFrame:
    """Parse messages and return the on-time records that have a car and a station."""
    return sightings(parse_feed_records(messages)).where(~too_late() & ~too_early())
