"""Merge archived packed tracks and newer passages into one movement history per car."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, when

from gantryflow.functions import clock, packed
from gantryflow.operators.readings import sightings
from gantryflow.operators.sizing import estimate_partition_count
from gantryflow.operators.timelines import Fold, Timelines, find_hot_keys
from gantryflow.sources.scratch import new_scratch_path
from gantryflow.sources.store import StoredTable
from gantryflow.sources.tables import read_tables

_VISIT_KEY = ("visit_date", "car", "second", "monitor_id")
_SCHEMA = (
    "visit_date date, car string, second bigint, monitor_id string, "
    "in_archive boolean, in_passages boolean"
)


def _merge_visits(stored: DataFrame, added: DataFrame) -> DataFrame:
    visits = stored.unionByName(added)
    return (
        visits.repartition(estimate_partition_count(visits), *_VISIT_KEY)
        .groupBy(*_VISIT_KEY)
        .agg(
            F.max("in_archive").alias("in_archive"),
            F.max("in_passages").alias("in_passages"),
        )
    )


class TrackHistory:
    """Deduplicated visits of all cars, partitioned by day.

    Loading a new day of passages rewrites only that partition. Storing one packed string per car
    would instead rewrite the full history of every car that moved.
    """

    def __init__(self, spark: SparkSession, out_dir: str):
        self._table = StoredTable(
            spark, f"{out_dir}/track_history", _SCHEMA, ("visit_date",)
        )

    def add_archive(self, archive: DataFrame) -> None:
        """Upsert the packed track entries that have a valid timestamp."""
        entry = col("entry")
        visits = (
            archive.select("car", explode(packed.entries("track")).alias("entry"))
            .where(packed.is_well_formed(entry))
            .withColumns(
                {
                    "monitor_id": packed.name_of(entry),
                    "action_time": packed.get_entry_value(entry),
                }
            )
        )
        self._add(visits, archived=True)

    def add_passages(self, passages: DataFrame) -> None:
        """Upsert passages. This operation is idempotent."""
        self._add(passages, archived=False)

    def read(self) -> DataFrame:
        """Return one row per car, with its full history as ``station=time|...`` and its origin."""
        stored = self._table.read()
        order = ["monitor_id", "in_archive", "in_passages"]
        hot_keys = find_hot_keys(stored, "car")
        visits = Timelines.of(
            stored, ["car"], order, hot_keys, tasks=estimate_partition_count(stored)
        )
        histories = visits.summarise(
            track=visits.joined(
                packed.entry("monitor_id", clock.format_timestamp("second")), "|"
            ),
            visit_count=Fold.using(F.sum, "copies"),
            first_time=Fold.using(F.min, clock.timestamp("second")),
            last_time=Fold.using(F.max, clock.timestamp("second")),
            archived=Fold.using(F.max, "in_archive"),
            recent=Fold.using(F.max, "in_passages"),
        )
        archived = col("archived")
        recent = col("recent")
        origin = when(~recent, "archive").when(~archived, "passages").otherwise("both")
        return histories.withColumn("origin", origin).drop("archived", "recent")

    def _add(self, readings: DataFrame, archived: bool) -> None:
        visits = sightings(readings).withColumn(
            "visit_date", clock.seconds_to_date("second")
        )
        flags = (
            lit(archived).alias("in_archive"),
            lit(not archived).alias("in_passages"),
        )
        self._table.upsert(visits.select(*_VISIT_KEY, *flags), _merge_visits)


def track_history_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the archived tracks, upsert the passages and return every car's history."""
    archive, passages = read_tables(spark, data_dir, "track_archive", "passages")
    history = TrackHistory(spark, out_dir or new_scratch_path(spark, "history"))
    history.add_archive(archive)
    history.add_passages(passages)
    return history.read()
