"""Helpers for packed records: ``name=value|name=value`` strings, such as tracks and histograms.

The entry delimiter can be any string and is matched literally, not as a regex.
"""

import re
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    concat,
    get,
    lit,
    map_from_entries,
    regexp_replace,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from gantryflow.functions.values import ColumnOrName, column


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)`` without Spark re-evaluating ``value`` for every array element."""
    return transform(array(value), func)[0]


def entry(name: ColumnOrName, value: ColumnOrName) -> Column:
    """Build a ``name=value`` entry, or null if either input is null."""
    return concat(column(name), lit("="), column(value).cast("string"))


def entries(record: ColumnOrName, delimiter: str = "|") -> Column:
    """Split a record into entries, including empty and malformed ones."""
    return split(record, re.escape(delimiter))


def name_of(one_entry: Column) -> Column:
    """Return the substring before the first ``=``, or the whole entry if there is none."""
    return substring_index(one_entry, "=", 1)


def get_entry_value(one_entry: Column) -> Column:
    """Return the substring after the ``=`` in a well-formed entry."""
    return substring_index(one_entry, "=", -1)


def is_well_formed(one_entry: Column) -> Column:
    """Return whether the entry has exactly one ``=`` and a non-empty name and value."""
    return one_entry.rlike(r"^[^=]+=[^=]+\z")


def get_field(record: ColumnOrName, name: str, delimiter: str = "|") -> Column:
    """Return the value of the first well-formed entry matching ``name``, or null."""
    items = entries(record, delimiter)
    matches = F.filter(
        items, lambda item: (name_of(item) == name) & is_well_formed(item)
    )
    return get_entry_value(get(matches, 0))


def set_field(
    record: ColumnOrName, name: str, value: str, delimiter: str = "|"
) -> Column:
    """Overwrite the first entry matching ``name``, even if malformed, and keep all other entries.

    The output is always delimited by ``|``, regardless of the input delimiter.
    """
    items = entries(record, delimiter)

    def overwrite_at(position: Column) -> Column:
        return transform(
            items,
            lambda item, index: when(
                index + 1 == position, f"{name}={value}"
            ).otherwise(item),
        )

    match_position = array_position(transform(items, name_of), name)
    return array_join(_evaluate_once(match_position, overwrite_at), "|")


def to_map(record: ColumnOrName, delimiter: str = "|") -> Column:
    """Parse the well-formed entries into a map, keeping the last value for duplicate keys."""

    def to_indexed_struct(item: Column, index: Column) -> Column:
        return struct(
            name_of(item).alias("key"), index, get_entry_value(item).alias("value")
        )

    def keep_last_per_key(items: Column) -> Column:
        return F.filter(
            items,
            lambda item, index: ~item["key"].eqNullSafe(get(items, index + 1)["key"]),
        )

    well_formed = F.filter(entries(record, delimiter), is_well_formed)
    sorted_entries = sort_array(transform(well_formed, to_indexed_struct))
    deduplicated = _evaluate_once(sorted_entries, keep_last_per_key)
    return map_from_entries(
        transform(deduplicated, lambda x: struct(x["key"], x["value"]))
    )


def trim_commas(text: ColumnOrName) -> Column:
    """Remove at most one comma from each end."""
    return regexp_replace(text, r"^,|,\z", "")
