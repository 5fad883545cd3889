"""Spark SQL helpers for composite keys, key salting and packed records.

These are SQL UDFs, which Spark inlines into the calling query, so they add no overhead compared
with the equivalent built-in expressions.
"""

from pyspark.sql import SparkSession

_KEY_HELPERS = (
    """combine_key(first_part STRING, second_part STRING, separator STRING) RETURNS STRING
       COMMENT 'Joins two texts; a null is written as the text null.'
       RETURN concat(coalesce(first_part, 'null'), separator, coalesce(second_part, 'null'))""",
    """random_prefix(plain_key STRING, prefixes INT) RETURNS STRING NOT DETERMINISTIC
       COMMENT 'Spreads a hot key: puts a random number below prefixes and an underscore first.'
       RETURN concat(CAST(floor(rand() * prefixes) AS STRING), '_', plain_key)""",
    """remove_random_prefix(prefixed_key STRING) RETURNS STRING
       COMMENT 'Undoes random_prefix, also for keys that hold underscores themselves.'
       RETURN substring(prefixed_key, instr(prefixed_key, '_') + 1)""",
)

_PACKED_HELPERS = (
    """station_histogram(counts ARRAY<STRUCT<station: STRING, n: BIGINT>>, delimiter STRING)
       RETURNS STRING
       COMMENT 'Packs the collected counts of a group as station=count, in the order of stations.'
       RETURN array_join(transform(sort_array(counts), c -> c.station || '=' || c.n), delimiter)""",
    r"""packed_entries(record STRING, delimiter STRING) RETURNS ARRAY<STRING>
       COMMENT 'The entries of a record, empty and malformed ones included.'
       RETURN split(record, regexp_replace(delimiter, r'\W', r'\\$0'))""",
    r"""packed_field(record STRING, delimiter STRING, name STRING) RETURNS STRING
       COMMENT 'The value of the first well-formed entry of that name, or null.'
       RETURN substring_index(get(filter(packed_entries(record, delimiter),
           e -> e RLIKE r'^[^=]+=[^=]+\z' AND substring_index(e, '=', 1) = name), 0), '=', -1)""",
    """set_packed_field(record STRING, delimiter STRING, name STRING, value STRING) RETURNS STRING
       COMMENT 'Overwrites the first entry of that name; entries come back separated by |.'
       RETURN transform(
           array(array_position(transform(packed_entries(record, delimiter),
               e -> substring_index(e, '=', 1)), name)),
           found -> array_join(transform(packed_entries(record, delimiter),
               (e, i) -> if(i + 1 = found, name || '=' || value, e)), '|'))[0]""",
    r"""unpack_record(record STRING, delimiter STRING) RETURNS MAP<STRING, STRING>
       COMMENT 'The well-formed entries; of several with one name the last wins.'
       RETURN transform(
           array(sort_array(transform(
               filter(packed_entries(record, delimiter), e -> e RLIKE r'^[^=]+=[^=]+\z'),
               (e, i) -> named_struct('key', substring_index(e, '=', 1), 'i', i,
                   'value', substring_index(e, '=', -1))))),
           items -> map_from_entries(transform(
               filter(items, (e, i) -> NOT e.key <=> get(items, i + 1).key),
               e -> struct(e.key, e.value))))[0]""",
)


def register_key_helpers(spark: SparkSession) -> None:
    """Register the ``combine_key``, ``random_prefix`` and ``remove_random_prefix`` SQL UDFs."""
    for definition in _KEY_HELPERS:
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {definition}")


def register_packed_helpers(spark: SparkSession) -> None:
    """Register ``station_histogram`` and the other packed-record SQL UDFs."""
    for definition in _PACKED_HELPERS:
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {definition}")
