"""Station and camera health checks that reconcile readings against the camera registry."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_repeat,
    col,
    collect_list,
    concat,
    count,
    count_if,
    every,
    explode,
    flatten,
    lit,
    size,
    sort_array,
    when,
)

from gantryflow.functions import clock
from gantryflow.functions.values import all_non_empty, concat_sorted, total
from gantryflow.operators.intervals import count_between, find_inactivity_gaps
from gantryflow.operators.readings import filter_valid_passages
from gantryflow.sources.scratch import materialize
from gantryflow.sources.tables import read_tables

CAMERA_KEYS = ("monitor_id", "camera_id")


def registered_cameras(registry: DataFrame) -> DataFrame:
    """Return registry rows with non-empty station and camera IDs, including duplicates."""
    return registry.where(all_non_empty(*CAMERA_KEYS))


def camera_counts(
    passages: DataFrame,
    registry: DataFrame,
    group_cols: Sequence[str] = (),
    weight: Column | int = 1,
) -> DataFrame:
    """Compute ``registry_rows`` and ``passage_count`` per station and camera.

    Each row of ``passages`` counts as ``weight`` passages. Using a union instead of a join lets
    Spark partially aggregate hot stations before the shuffle.
    """
    keys = [*group_cols, *CAMERA_KEYS]
    observed = passages.where(all_non_empty("monitor_id")).select(
        *keys, lit(weight).alias("weight")
    )
    registered = registered_cameras(registry).select(*keys, lit(True).alias("listed"))
    return (
        observed.unionByName(registered, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            count("listed").alias("registry_rows"),
            total("weight").alias("passage_count"),
        )
    )


def station_health(
    passages: DataFrame,
    registry: DataFrame,
    group_cols: Sequence[str] = (),
    weight: Column | int = 1,
) -> DataFrame:
    """Classify the health of each registered station; see ``camera_counts`` for ``weight``.

    A station is ``silent`` if it has no passages, ``normal`` if its reporting and registered camera
    counts match, and ``abnormal`` otherwise. Only counts are compared, so replacing a camera with
    one that has a new ID is not flagged as a fault; ``reconcile_cameras`` compares the IDs.
    """
    has_passages = col("passage_count") > 0
    silent_camera_ids = when(
        ~has_passages, array_repeat("camera_id", col("registry_rows").cast("int"))
    )
    stations = (
        camera_counts(passages, registry, group_cols, weight)
        .groupBy(*group_cols, "monitor_id")
        .agg(
            F.sum("registry_rows").alias("registered_count"),
            count_if(has_passages & all_non_empty("camera_id")).alias("seen_count"),
            F.sum("passage_count").alias("car_count"),
            sort_array(flatten(collect_list(silent_camera_ids))).alias("unseen"),
        )
        .where(col("registered_count") > 0)
    )
    is_normal = col("seen_count") == col("registered_count")
    is_silent = col("car_count") == 0
    state = when(is_silent, "silent").when(is_normal, "normal").otherwise("abnormal")
    missing_cameras = when(is_normal, array()).otherwise(col("unseen"))
    return stations.select(
        *group_cols,
        "monitor_id",
        state.alias("state"),
        "registered_count",
        "seen_count",
        "car_count",
        size(missing_cameras).cast("long").alias("missing_count"),
        array_join(missing_cameras, ",").alias("missing_cameras"),
    )


def summarise_health(health: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Aggregate ``station_health`` per group, listing faults as ``station:camera,camera~...``."""
    is_faulty = col("state") != "normal"
    fault_entry = when(is_faulty, concat("monitor_id", lit(":"), "missing_cameras"))
    return health.groupBy(*group_cols).agg(
        count_if(~is_faulty).alias("normal_stations"),
        total(col("registered_count") - col("missing_count")).alias("normal_cameras"),
        count_if(is_faulty).alias("abnormal_stations"),
        total("missing_count").alias("abnormal_cameras"),
        concat_sorted(fault_entry, "~", "monitor_id").alias("abnormal_infos"),
    )


def reconcile_cameras(passages: DataFrame, registry: DataFrame) -> DataFrame:
    """Classify cameras as silent, unregistered or reporting, and flag fully reconciled stations."""
    state = (
        when(col("passage_count") == 0, "silent")
        .when(col("registry_rows") == 0, "unregistered")
        .otherwise("reporting")
    )
    counts = camera_counts(passages.where(all_non_empty("camera_id")), registry)
    cameras = materialize(counts.withColumn("state", state))
    stations = cameras.groupBy("monitor_id").agg(
        every(col("state") == "reporting").alias("station_matches")
    )
    return cameras.join(stations, "monitor_id")


def find_outages(
    passages: DataFrame,
    registry: DataFrame,
    threshold_seconds: int = clock.SECONDS_PER_DAY,
) -> DataFrame:
    """Find periods in which a registered camera has no readings, within the dataset's time range.

    ``station_rows`` counts readings from the station's other cameras during the outage, which
    distinguishes a camera failure from a station-wide power loss.
    """
    readings = filter_valid_passages(passages)
    periods = readings.groupBy(
        *CAMERA_KEYS, clock.floor_to("second", threshold_seconds).alias("period")
    )
    activity = materialize(
        periods.agg(F.min("second").alias("first"), F.max("second").alias("last"))
    )
    time_range = activity.agg(F.min("first"), F.max("last")).first()
    cameras = registered_cameras(registry).select(*CAMERA_KEYS)
    intervals = activity.join(cameras, list(CAMERA_KEYS), "semi").unionByName(
        _build_time_markers(cameras, lit(list(time_range)).cast("array<bigint>")),
        allowMissingColumns=True,
    )
    outages = materialize(
        find_inactivity_gaps(intervals, CAMERA_KEYS, threshold_seconds).select(
            *CAMERA_KEYS, "since", "until"
        )
    )
    return count_between(outages, readings, "monitor_id", "station_rows").select(
        *CAMERA_KEYS,
        clock.timestamp("since").alias("silent_from"),
        clock.timestamp("until").alias("silent_until"),
        (col("until") - col("since")).alias("silent_seconds"),
        "station_rows",
    )


def _build_time_markers(cameras: DataFrame, marker_seconds: Column) -> DataFrame:
    markers = cameras.distinct().withColumn("first", explode(marker_seconds))
    return markers.withColumn("last", col("first"))


def station_health_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each registered station's state and missing cameras."""
    return station_health(*read_tables(spark, data_dir, "passages", "camera_registry"))


def station_health_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single-row summary of city-wide station and camera health."""
    return summarise_health(station_health_detail(spark, data_dir))


def camera_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-camera reconciliation of the registry against the readings."""
    return reconcile_cameras(
        *read_tables(spark, data_dir, "passages", "camera_registry")
    )


def camera_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all camera outages longer than one day."""
    return find_outages(*read_tables(spark, data_dir, "passages", "camera_registry"))
