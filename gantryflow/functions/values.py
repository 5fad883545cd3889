"""Column expressions for speeds, IDs, ratios and ordered lists."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    call_function,
    coalesce,
    col,
    collect_list,
    length,
    lit,
    lpad,
    sort_array,
    struct,
    when,
)

ColumnOrName = Column | str

# Inclusive lower bound of each speed band in km/h. Negative speeds match no band.
SPEED_BANDS = {"low": 0, "normal": 60, "medium": 90, "high": 120}

# Speeds above this limit are treated as camera faults.
MAX_PLAUSIBLE_KMH = 259

# A road is assigned the first level whose threshold its passage count exceeds.
FLOW_LEVELS = {"A LEVEL": 170, "B LEVEL": 160, "C LEVEL": 150}
LOWEST_FLOW_LEVEL = "D LEVEL"

# Zero-padded width of each ID column.
ID_WIDTHS = {"monitor_id": 4, "camera_id": 5, "area_id": 2}


def column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def all_non_empty(*cols: ColumnOrName) -> Column:
    """Return whether all columns are non-null and non-empty.

    The result is never null and supports Parquet predicate pushdown.
    """
    first, *rest = map(column, cols)
    is_non_empty = first.isNotNull() & (first != "")
    return is_non_empty & all_non_empty(*rest) if rest else is_non_empty


def null_if_empty(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    return when(column(text) != "", column(text))


def parse_int(text: ColumnOrName) -> Column:
    """Parse ASCII digits with an optional sign as a 32-bit integer.

    Any other input, including strings containing whitespace, returns null.
    """
    text = column(text)
    return when(text.rlike(r"^[+-]?\d+\z"), text.try_cast("int"))


def in_speed_band(speed: ColumnOrName, band: str) -> Column:
    """Return whether a numeric speed falls in the given ``SPEED_BANDS`` band."""
    lower = SPEED_BANDS[band]
    above = [limit for limit in SPEED_BANDS.values() if limit > lower]
    return (
        column(speed).between(lower, min(above) - 1)
        if above
        else column(speed) >= lower
    )


def flow_level(car_count: ColumnOrName) -> Column:
    """Map a road's passage count to its flow level."""
    levels = [
        when(column(car_count) > limit, level) for level, limit in FLOW_LEVELS.items()
    ]
    return coalesce(*levels, lit(LOWEST_FLOW_LEVEL))


def zero_pad(text: ColumnOrName, width: int) -> Column:
    """Left-pad an ID with zeros. Longer IDs are not truncated, and empty IDs become null."""
    text = column(text)
    return when(length(text) >= width, text).when(text != "", lpad(text, width, "0"))


def half_up_ratio(count: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``count / total`` rounded half up to two decimals, or null if ``total <= 0``.

    Uses integer arithmetic because ties such as 201/200 have no exact floating-point
    representation and would otherwise round incorrectly.
    """
    count, total = column(count), column(total)
    return when(total > 0, call_function("div", count * 200 + total, total * 2) / 100)


def concat_sorted(
    text: ColumnOrName, separator: str, *order_by: ColumnOrName
) -> Column:
    """Concatenate a group's non-null strings, sorted by ``order_by`` (if given), then by value."""
    if not order_by:
        return array_join(sort_array(collect_list(text)), separator)
    sort_keys = [column(key).alias(f"key{n}") for n, key in enumerate(order_by)]
    text = column(text)
    entries = collect_list(
        when(text.isNotNull(), struct(*sort_keys, text.alias("text")))
    )
    return array_join(sort_array(entries).getField("text"), separator)


def total(value: ColumnOrName) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(value), lit(0))


def weighted_mode(value: ColumnOrName, weight: ColumnOrName) -> Column:
    """Return a group's non-null value with the highest weight, breaking ties by smallest value."""
    value = column(value)
    ranked = struct((-column(weight)).alias("rank"), value.alias("value"))
    return F.min(when(value.isNotNull(), ranked)).getField("value")
