"""Parse and update the archive of packed (delimited string) tracks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_remove, col, posexplode, split, when

from gantryflow.functions import clock, packed
from gantryflow.functions.sql_helpers import register_packed_helpers
from gantryflow.operators.readings import with_parsed
from gantryflow.sources.tables import read_table

_ARCHIVE_KEYS = ("task_id", "track_date", "car")


def unpack_tracks(archive: DataFrame) -> DataFrame:
    """Explode ``station=time|...`` and ``station,...`` tracks into one typed row per visit.

    ``status`` is ``ok``, ``untimed``, ``bad_time`` or ``malformed``. Only empty entries are
    dropped.
    """
    track = col("track")
    entry = col("piece")
    is_timed = col("is_timed")
    entries = when(is_timed, packed.entries(track)).otherwise(
        split(packed.trim_commas(track), ",")
    )
    visits = archive.withColumn(
        "is_timed", track.contains("=") | track.contains("|")
    ).select(
        *_ARCHIVE_KEYS,
        is_timed,
        posexplode(array_remove(entries, "")).alias("index", "piece"),
    )
    station = when(~is_timed, entry).when(
        packed.is_well_formed(entry), packed.name_of(entry)
    )
    visits = with_parsed(visits, "monitor_id", station)
    has_time = is_timed & col("monitor_id").isNotNull()
    visits = with_parsed(
        visits,
        "second",
        when(has_time, clock.parse_epoch_seconds(packed.get_entry_value(entry))),
    )
    status = (
        when(~is_timed, "untimed")
        .when(col("monitor_id").isNull(), "malformed")
        .when(col("second").isNull(), "bad_time")
        .otherwise("ok")
    )
    return visits.select(
        *_ARCHIVE_KEYS,
        (col("index") + 1).alias("entry_no"),
        status.alias("status"),
        "monitor_id",
        clock.timestamp("second").alias("visit_time"),
    )


def overwrite_field(archive: DataFrame, name: str, value: str) -> DataFrame:
    """Overwrite each track's first ``name`` entry, returning the new track and the old value."""
    updated = archive.withColumn("new_track", packed.set_field("track", name, value))
    return updated.select(
        *_ARCHIVE_KEYS,
        packed.get_field("track", name).alias("old_value"),
        "new_track",
        (~col("new_track").eqNullSafe(col("track"))).alias("changed"),
    )


def packed_track_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the track archive and return one row per visit."""
    return unpack_tracks(read_table(spark, data_dir, "track_archive"))


def packed_track_edit(
    spark: SparkSession, data_dir: str, station: str = "0000", value: str = "withheld"
) -> DataFrame:
    """Redact the time of each archived track's first visit to ``station``."""
    return overwrite_field(read_table(spark, data_dir, "track_archive"), station, value)


# Pre-aggregate by station so each car's collected list is bounded by the number of stations.
CAR_HISTOGRAMS_SQL = r"""
WITH counts AS (
    SELECT car, monitor_id, count(*) AS n
    FROM {passages}
    WHERE car != '' AND monitor_id RLIKE r'^[0-9]+\z'
    GROUP BY car, monitor_id
), cars AS (
    SELECT car, collect_list(struct(monitor_id AS station, n)) AS counts FROM counts GROUP BY car
), records AS (
    SELECT car, delimiter, station_histogram(counts, delimiter) AS record
    FROM cars LATERAL VIEW explode(array('|', ';')) AS delimiter
), unpacked AS (
    SELECT *, unpack_record(record, delimiter) AS fields FROM records
)
SELECT car, delimiter, record,
       packed_field(record, delimiter, '0000') AS field_value,
       set_packed_field(record, delimiter, '0000', '0') AS edited,
       bigint(size(fields)) AS field_count,
       aggregate(map_values(fields), 0L, (so_far, n) -> so_far + bigint(n)) AS value_sum
FROM unpacked
"""


def packed_sql_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, query, update and unpack each car's station histogram using the SQL helpers."""
    register_packed_helpers(spark)
    return spark.sql(
        CAR_HISTOGRAMS_SQL, passages=read_table(spark, data_dir, "passages")
    )
