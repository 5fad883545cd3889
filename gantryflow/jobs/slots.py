"""The slot table: cars grouped by task, station and the five-minute slot of their last visit."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    explode,
    size,
    sort_array,
)

from gantryflow.functions import clock, packed
from gantryflow.functions.values import all_non_empty
from gantryflow.operators.readings import filter_valid_passages
from gantryflow.sources.scratch import new_scratch_path
from gantryflow.sources.store import StoredTable
from gantryflow.sources.tables import read_table

_SCHEMA = "task_id bigint, slot_date date, monitor_id string, slot bigint, entries array<string>"
_KEY = ("slot", "monitor_id", "task_id", "slot_date")


def extract_last_visits(tracks: DataFrame) -> DataFrame:
    """Extract each packed track's last well-formed entry per station, if its timestamp is valid."""
    entries = explode(packed.to_map("track")).alias("monitor_id", "action_time")
    return filter_valid_passages(
        tracks.where(all_non_empty("car")).select("task_id", "car", entries)
    )


class SlotTable:
    """Slots partitioned by task and day.

    A slot's entries are a set, so upserts are idempotent and order-independent. Input visits have
    ``task_id``, ``car``, ``monitor_id``, the raw ``action_time`` string and ``second``.
    """

    NAME = "slot_cars"

    def __init__(self, spark: SparkSession, out_dir: str):
        self._table = StoredTable(
            spark, f"{out_dir}/{self.NAME}", _SCHEMA, ("task_id", "slot_date")
        )

    def upsert(self, visits: DataFrame) -> None:
        """Insert new slots and extend existing ones; partitions without new visits are untouched."""

        def merge(stored: DataFrame, added: DataFrame) -> DataFrame:
            stored_entries = stored.select(*_KEY, explode("entries").alias("entry"))
            return self._slots(stored_entries.unionByName(added))

        self._table.upsert(self._entries(visits), merge)

    def replace(self, visits: DataFrame, task_partitions: Iterable[str]) -> None:
        """Overwrite the given task partitions with slots built from ``visits``."""
        self._table.replace(self._slots(self._entries(visits)), task_partitions)

    def read(self) -> DataFrame:
        """Return all slots, with their entries formatted as ``car=time|car=time``."""
        return self._table.read().select(
            "task_id",
            "monitor_id",
            clock.format_slot("slot").alias("range_time"),
            array_join("entries", "|").alias("cars"),
            size("entries").cast("long").alias("entry_count"),
        )

    @staticmethod
    def _entries(visits: DataFrame) -> DataFrame:
        return visits.select(
            "task_id",
            clock.seconds_to_date("second").alias("slot_date"),
            "monitor_id",
            clock.floor_to("second", clock.SLOT_SECONDS).alias("slot"),
            packed.entry("car", "action_time").alias("entry"),
        )

    @staticmethod
    def _slots(entries: DataFrame) -> DataFrame:
        return entries.groupBy(*_KEY).agg(
            sort_array(collect_set("entry")).alias("entries")
        )


def slot_upsert_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the archived tracks into the slot table one day at a time and return the table."""
    archive = read_table(spark, data_dir, "track_archive")
    slots = SlotTable(spark, out_dir or new_scratch_path(spark, "slots"))
    for (load_date,) in sorted(archive.select("track_date").distinct().collect()):
        slots.upsert(extract_last_visits(archive.where(col("track_date") == load_date)))
    return slots.read()
