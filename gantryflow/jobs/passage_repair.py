"""Normalise malformed plates and impute missing location IDs, with an audit log of all changes."""

import string
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    inline,
    lit,
    pandas_udf,
    struct,
    translate,
    trim,
    when,
)

from gantryflow.functions.values import weighted_mode, all_non_empty
from gantryflow.session import run_concurrently
from gantryflow.sources.scratch import Workspace, new_scratch_path
from gantryflow.sources.store import StoredTable
from gantryflow.sources.tables import SCHEMAS, read_tables, table_path

_REPAIRABLE_COLUMNS = ("monitor_id", "car", "road_id", "area_id")
_REPAIR_LOG_SCHEMA = (
    f"{SCHEMAS['passages']}, column_name string, old_value string, new_value string"
)


def _normalize_nfkc(plates: pd.Series) -> pd.Series:
    return plates.str.normalize("NFKC")


def find_plate_corrections(passages: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Map unregistered ``car`` values to the registered plates they match after normalisation.

    Spark has no built-in Unicode normalisation, so a pandas UDF is applied to the distinct plates.
    """
    nfkc_plate = pandas_udf(_normalize_nfkc, "string")("car")
    canonical = translate(
        trim(nfkc_plate), string.ascii_lowercase, string.ascii_uppercase
    )
    plates = passages.where(col("car").isNotNull()).select("car").distinct()
    unregistered = plates.join(vehicles, "car", "anti").withColumn("mended", canonical)
    return unregistered.join(
        vehicles.select(col("car").alias("mended")), "mended", "semi"
    )


def _get_unambiguous_stations(registry: DataFrame) -> DataFrame:
    by_camera = registry.where(all_non_empty("monitor_id", "camera_id")).groupBy(
        "camera_id"
    )
    unique_station = when(
        F.min("monitor_id") == F.max("monitor_id"), F.min("monitor_id")
    )
    return by_camera.agg(unique_station.alias("mended")).dropna()


def _get_mode_by_group(
    location_counts: DataFrame, name: str, keys: Sequence[str]
) -> DataFrame:
    counts = (
        location_counts.where(all_non_empty(name, *keys))
        .groupBy(name, *keys)
        .sum("count")
    )
    return counts.groupBy(*keys).agg(weighted_mode(name, "sum(count)").alias("mended"))


def _repair_column(
    df: DataFrame, name: str, lookup: DataFrame, condition: Column
) -> DataFrame:
    join_keys = [column for column in lookup.columns if column != "mended"]
    value = coalesce(when(condition, col("mended")), name)
    return df.join(lookup, join_keys, "left").withColumn(name, value).drop("mended")


def repair_passages(
    passages: DataFrame, vehicles: DataFrame, registry: DataFrame, out_dir: str
) -> DataFrame:
    """Write the repaired ``passages`` and ``repair_log`` to ``out_dir`` for downstream jobs.

    A missing station is looked up in the registry if the camera maps to exactly one station.
    Missing areas are then imputed with the station's most frequent value, and missing roads with
    the camera's. Reruns overwrite both tables.
    """
    spark = passages.sparkSession
    repaired = StoredTable(
        spark,
        table_path(out_dir, "passages"),
        f"{SCHEMAS['passages']}, repaired string",
        (),
    )
    repair_log = StoredTable(
        spark, table_path(out_dir, "repair_log"), _REPAIR_LOG_SCHEMA, ()
    )

    def diff_column(name: str) -> Column:
        old = col(f"before.{name}").alias("old_value")
        new = col(name).alias("new_value")
        return when(
            ~old.eqNullSafe(new), struct(lit(name).alias("column_name"), old, new)
        )

    with Workspace() as scratch:
        df = passages.withColumn("before", struct(*_REPAIRABLE_COLUMNS))
        stations = scratch.store(_get_unambiguous_stations(registry))
        df = _repair_column(df, "monitor_id", stations, ~all_non_empty("monitor_id"))
        counts = scratch.store(
            df.groupBy("monitor_id", "camera_id", "road_id", "area_id").count()
        )
        for name, keys in (
            ("area_id", ["monitor_id"]),
            ("road_id", ["monitor_id", "camera_id"]),
        ):
            df = _repair_column(
                df,
                name,
                scratch.store(_get_mode_by_group(counts, name, keys)),
                ~all_non_empty(name),
            )
        df = _repair_column(
            df,
            "car",
            scratch.store(find_plate_corrections(passages, vehicles)),
            lit(True),
        )
        changes = array_compact(array(*map(diff_column, _REPAIRABLE_COLUMNS)))
        changed_cols = array_join(changes["column_name"], ",")
        run_concurrently(
            spark,
            lambda: repaired.write(df.withColumn("repaired", changed_cols)),
            lambda: repair_log.write(df.select("*", inline(changes))),
        )
    return repaired.read()


def passage_repair_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Repair all passages and return the stored rows with the names of their changed columns."""
    if out_dir and out_dir.rstrip("/") == data_dir.rstrip("/"):
        raise ValueError(
            "the repaired passages would overwrite the ones they are made from"
        )
    tables = read_tables(spark, data_dir, "passages", "vehicles", "camera_registry")
    return repair_passages(*tables, out_dir or new_scratch_path(spark, "repair"))
