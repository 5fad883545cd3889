"""Date and time functions for the city's local wall-clock time.

Times are represented internally as integer seconds since 1970-01-01 00:00:00 local time, so
durations and slots use integer arithmetic. These functions are independent of the session time
zone. ``date_format`` and ``date_trunc`` are avoided because both shift timestamps that fall in
that zone's daylight-saving gap.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_from_unix_date,
    expr,
    floor,
    lit,
    pmod,
    regexp_replace,
    replace,
    unix_date,
    weekday,
    when,
)

from gantryflow.functions.values import ColumnOrName, column

SLOT_SECONDS = 300
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400
MICROS_PER_SECOND = 1_000_000

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIMESTAMP_PATTERN = rf"^{_DATE_PATTERN} (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"
_ROLLOVER_TIMESTAMP_PATTERN = rf"^{_DATE_PATTERN} \d\d:[0-5]\d:[0-5]\d\z"
_COMPACT_DATE_PATTERN = r"^(\d{4})(\d\d)(\d\d)\z"


def _epoch() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def parse_epoch_seconds(text: ColumnOrName) -> Column:
    """Strictly parse ``yyyy-MM-dd HH:mm:ss`` to epoch seconds, returning null if invalid.

    Cameras that miss the midnight rollover keep incrementing the hour, so hours 24 to 99 carry
    over into later days.
    """
    text = column(text)
    parsed = (text.try_cast("timestamp_ntz") - _epoch()).cast("long")
    epoch_day = unix_date(text.substr(1, 10).try_cast("date")).cast("long")
    hour, minute, second = (text.substr(start, 2).cast("int") for start in (12, 15, 18))
    rolled_over = (
        epoch_day * SECONDS_PER_DAY + hour * SECONDS_PER_HOUR + minute * 60 + second
    )
    return when(text.rlike(_TIMESTAMP_PATTERN), parsed).when(
        text.rlike(_ROLLOVER_TIMESTAMP_PATTERN), rolled_over
    )


def parse_date(text: ColumnOrName) -> Column:
    """Strictly parse a ``yyyy-MM-dd`` date, returning null if invalid."""
    text = column(text)
    return when(text.rlike(rf"^{_DATE_PATTERN}\z"), text.try_cast("date"))


def parse_partition_date(text: ColumnOrName) -> Column:
    """Parse a date in ``yyyy-MM-dd`` or ``yyyyMMdd`` format."""
    iso_date = regexp_replace(text, _COMPACT_DATE_PATTERN, "$1-$2-$3")
    return coalesce(parse_date(text), parse_date(iso_date))


def datetime_to_seconds(dt: datetime) -> int:
    """Convert a naive datetime to epoch seconds."""
    return (dt - datetime(1970, 1, 1)) // timedelta(seconds=1)


def datetime_to_micros(dt: datetime) -> int:
    """Convert a naive datetime to epoch microseconds."""
    return (dt - datetime(1970, 1, 1)) // timedelta(microseconds=1)


def timestamp(seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to ``timestamp_ntz``."""
    return _epoch() + expr("INTERVAL '1' SECOND") * column(seconds)


def to_micros(ts: ColumnOrName) -> Column:
    """Convert ``timestamp_ntz`` to epoch microseconds; arrival times have sub-second precision."""
    return ((column(ts) - _epoch()).cast("decimal(18, 6)") * MICROS_PER_SECOND).cast(
        "long"
    )


def from_micros(micros: ColumnOrName) -> Column:
    """Convert epoch microseconds to ``timestamp_ntz``."""
    return _epoch() + expr("INTERVAL '0.000001' SECOND") * column(micros)


def floor_to(time: ColumnOrName, interval: int) -> Column:
    """Round ``time`` down to a multiple of ``interval``. Both must use the same unit."""
    return column(time) - pmod(column(time), lit(interval))


def seconds_to_date(seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to a date."""
    return date_from_unix_date(floor(column(seconds) / SECONDS_PER_DAY).cast("int"))


def hour_of_day(seconds: ColumnOrName) -> Column:
    """Extract the hour (0 to 23) from epoch seconds."""
    return (pmod(column(seconds), lit(SECONDS_PER_DAY)) / SECONDS_PER_HOUR).cast("int")


def is_weekend(seconds: ColumnOrName) -> Column:
    """Return whether the time falls on a Saturday or Sunday."""
    return weekday(seconds_to_date(seconds)) >= 5


def format_timestamp(seconds: ColumnOrName) -> Column:
    """Format epoch seconds as ``yyyy-MM-dd HH:mm:ss``."""
    return timestamp(seconds).cast("string")


def date_hour(seconds: ColumnOrName) -> Column:
    """Format epoch seconds as ``yyyy-MM-dd_HH``."""
    return replace(format_timestamp(seconds).substr(1, 13), lit(" "), lit("_"))


def date_key(seconds: ColumnOrName) -> Column:
    """Format epoch seconds as ``yyyyMMdd``."""
    return replace(format_timestamp(seconds).substr(1, 10), lit("-"))


def minute_key(seconds: ColumnOrName) -> Column:
    """Format epoch seconds as ``yyyyMMddHHmm``."""
    text = format_timestamp(seconds)
    return concat(date_key(seconds), text.substr(12, 2), text.substr(15, 2))


def format_slot(seconds: ColumnOrName) -> Column:
    """Format the enclosing five-minute slot as ``yyyy-MM-dd HH:mm~yyyy-MM-dd HH:mm``."""
    start = floor_to(seconds, SLOT_SECONDS)
    start_str, end_str = (
        format_timestamp(t).substr(1, 16) for t in (start, start + SLOT_SECONDS)
    )
    return concat(start_str, lit("~"), end_str)
