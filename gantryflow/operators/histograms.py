"""Station histograms packed as ``station=count|station=count``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, posexplode, when

from gantryflow.functions import packed
from gantryflow.functions.values import all_non_empty, concat_sorted


def count_stations(passages: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the row ``count`` per group and station.

    Spark partially aggregates within each task before the shuffle, so a heavily skewed road needs
    no key salting: it shuffles one row per station and task.
    """
    return passages.groupBy(*group_cols, "monitor_id").count()


def pack_histograms(
    counts: DataFrame, group_cols: Sequence[str], bare_ones: bool = False
) -> DataFrame:
    """Aggregate ``count_stations`` output to car_count, station_count and monitor_infos per group.

    Rows without a station contribute only to ``car_count``. ``bare_ones`` encodes a count of one
    as just the station ID, which makes sparse histograms smaller.
    """
    entry = packed.entry("monitor_id", "count")
    if bare_ones:
        entry = when(col("count") == 1, col("monitor_id")).otherwise(entry)
    return counts.groupBy(*group_cols).agg(
        F.sum("count").alias("car_count"),
        count_if(all_non_empty("monitor_id")).alias("station_count"),
        concat_sorted(
            when(all_non_empty("monitor_id"), entry), "|", "monitor_id"
        ).alias("monitor_infos"),
    )


def merge_histograms(histograms: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Sum the packed ``monitor_infos`` per group; ``merged_count`` is the number of inputs."""
    item = col("item")
    count = when(
        item.contains("="), packed.get_entry_value(item).cast("long")
    ).otherwise(1)
    counts = (
        histograms.select(
            *group_cols,
            posexplode(packed.entries("monitor_infos")).alias("index", "item")
        )
        .groupBy(*group_cols, packed.name_of(item).alias("monitor_id"))
        .agg(F.sum(count).alias("count"), count_if(col("index") == 0).alias("opened"))
    )
    has_station = all_non_empty("monitor_id")
    entry = when(has_station, packed.entry("monitor_id", "count"))
    return counts.groupBy(*group_cols).agg(
        concat_sorted(entry, "|", "monitor_id").alias("monitor_infos"),
        count_if(has_station).alias("station_count"),
        F.sum(when(has_station, col("count")).otherwise(0)).alias("car_count"),
        F.sum("opened").alias("merged_count"),
    )
