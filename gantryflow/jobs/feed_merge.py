"""Upsert new, late and corrected readings from the feed into the stored passages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit, when

from gantryflow.functions.values import null_if_empty, all_non_empty
from gantryflow.operators.joins import bloom_anti_join, bloom_semi_join
from gantryflow.operators.ranking import top_n_per_group
from gantryflow.operators.readings import parse_feed_records
from gantryflow.sources import folders
from gantryflow.sources.scratch import materialize, new_scratch_path
from gantryflow.sources.store import StoredTable
from gantryflow.sources.tables import PASSAGE_COLUMNS, SCHEMAS, read_tables

READING_KEY = ["car", "action_time", "monitor_id", "camera_id"]

_SCHEMA = f"{SCHEMAS['passages']}, origin string, reading_day string"


def _with_reading_day(passages: DataFrame) -> DataFrame:
    """Add the ``reading_day`` partition column from the date prefix of ``action_time``.

    Unlike ``action_date``, ``action_time`` is part of the merge key, so a correction always lands
    in the same partition as the rows it replaces.
    """
    day = col("action_time").substr(1, 10)
    return passages.withColumn(
        "reading_day", when(day.rlike(r"^\d{4}-\d\d-\d\d"), day).otherwise("other")
    )


def get_latest_readings(messages: DataFrame) -> DataFrame:
    """Return the last received version of each reading, dropping rows with incomplete keys."""
    records = (
        parse_feed_records(messages)
        .where(all_non_empty(*READING_KEY))
        .drop("payload", "topic")
    )
    latest = top_n_per_group(
        records, READING_KEY, [desc("received_at"), desc("message_id")], 1
    )
    return latest.select(*(null_if_empty(name).alias(name) for name in PASSAGE_COLUMNS))


def _upsert_readings(stored: DataFrame, readings: DataFrame) -> DataFrame:
    """Upsert readings, using Bloom filters to avoid shuffling stored rows that cannot match."""
    minute = col("action_time").substr(1, 16).alias("minute")
    late_keys = bloom_semi_join(
        readings.select(*READING_KEY, minute), stored.select(minute)
    )
    late_keys = materialize(late_keys.select(READING_KEY))
    candidates = bloom_semi_join(stored, late_keys)
    existing_keys = candidates.select(
        *READING_KEY, lit("updated").alias("origin")
    ).distinct()
    upserts = readings.join(existing_keys, READING_KEY, "left").fillna(
        "inserted", ["origin"]
    )
    merged = candidates.join(late_keys, READING_KEY, "anti").unionByName(upserts)
    return bloom_anti_join(stored, late_keys).unionByName(
        merged.hint("rebalance", "reading_day")
    )


class MergedPassages:
    """Raw passages partitioned by day, with an ``origin`` column: kept, updated or inserted."""

    def __init__(self, spark: SparkSession, out_dir: str):
        self._table = StoredTable(
            spark, f"{out_dir}/merged_passages", _SCHEMA, ("reading_day",)
        )
        self._seeded_note = f"{self._table.path}.seeded"

    def seed(self, passages: DataFrame) -> None:
        """Write the initial snapshot. A marker file stops reruns from overwriting merged rows."""
        spark = self._table.spark
        if not folders.exists(spark, self._seeded_note):
            self._table.write(
                _with_reading_day(passages).withColumn("origin", lit("kept"))
            )
            folders.write_text_file(spark, self._seeded_note, "complete")

    def merge(self, messages: DataFrame) -> None:
        """Upsert the feed's readings, rewriting only the affected date partitions."""
        readings = materialize(_with_reading_day(get_latest_readings(messages)))
        self._table.upsert(readings, _upsert_readings, compact=False)

    def read(self) -> DataFrame:
        """Return all rows, without the partition column."""
        return self._table.read().drop("reading_day")


def feed_merge_into_passages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the feed into a stored copy of the passages and return the merged table."""
    passages, feed = read_tables(spark, data_dir, "passages", "passage_feed")
    table = MergedPassages(spark, out_dir or new_scratch_path(spark, "merged"))
    table.seed(passages)
    table.merge(feed)
    return table.read()
