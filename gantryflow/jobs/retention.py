"""Purge passages past the retention cut-off, exempting watchlisted cars and recording counts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if, lit

from gantryflow.functions import clock
from gantryflow.functions.values import null_if_empty, total
from gantryflow.jobs.passage_load import to_partition_value
from gantryflow.operators.readings import with_second
from gantryflow.sources.scratch import new_scratch_path
from gantryflow.sources.store import ProgressCheckpoint, StoredTable
from gantryflow.sources.tables import SCHEMAS, read_tables
from gantryflow.sources.watchlist import current_plates

DEFAULT_CUT_OFF = date(2024, 2, 26)

_GROUP_KEY = ("monitor_id", "flow_date")
_PURGE_COUNTS_SCHEMA = "monitor_id string, flow_date date, deleted_rows bigint, deleted_cars bigint, purge int"


class RetainedPassages:
    """A passages table partitioned by ``action_date``, with counts of all purged rows.

    A purge writes its counts before deleting anything. An interrupted purge is completed with its
    original cut-off and exempt plates before the next starts, so no row is lost or double-counted.
    """

    def __init__(self, spark: SparkSession, out_dir: str):
        schema = f"{SCHEMAS['passages']}, filed_under string"
        self._passages = StoredTable(
            spark, f"{out_dir}/retained", schema, ("filed_under",)
        )
        self._counts = StoredTable(
            spark, f"{out_dir}/deleted_counts", _PURGE_COUNTS_SCHEMA, ("purge",)
        )
        self._spared = StoredTable(
            spark, f"{out_dir}/spared_plates", "plate string", ()
        )
        self._bookmark = ProgressCheckpoint(spark, f"{out_dir}/retained.progress")

    def load_once(self, passages: DataFrame) -> None:
        """Load the table on the first run only, so that purged rows are never reloaded."""
        if not self._bookmark.read():
            partitioned = passages.withColumn(
                "filed_under", to_partition_value(col("action_date"))
            )
            self._passages.write(partitioned)
            self._bookmark.write({"purges": 0, "unfinished": None})

    def purge(self, cut_off: date, exempt_plates: DataFrame) -> None:
        """Delete readings taken before ``cut_off``, except those matching an exempt ``plate``."""
        self._delete()
        purge_id = self._bookmark.read()["purges"]
        self._spared.write(exempt_plates)
        to_delete = self._judged(self._passages.read(), cut_off).where("doomed")
        counts = to_delete.groupBy(*_GROUP_KEY).agg(
            count("*").alias("deleted_rows"),
            count_distinct(null_if_empty("car")).alias("deleted_cars"),
        )
        self._counts.replace(
            counts.withColumn("purge", lit(purge_id)), [f"purge={purge_id}"]
        )
        self._bookmark.write(
            {"purges": purge_id + 1, "unfinished": cut_off.isoformat()}
        )
        self._delete()

    def summary(self, cut_off: date) -> DataFrame:
        """Count current, held (expired but retained) and deleted rows per station and day."""
        stored_counts = (
            self._judged(self._passages.read(), cut_off)
            .groupBy(*_GROUP_KEY)
            .agg(
                count_if(~col("expired")).alias("current_rows"),
                count_if("expired").alias("held_rows"),
            )
        )
        count_cols = ("current_rows", "held_rows", "deleted_rows", "deleted_cars")
        all_counts = stored_counts.unionByName(
            self._counts.read(), allowMissingColumns=True
        )
        return all_counts.groupBy(*_GROUP_KEY).agg(
            *(total(name).alias(name) for name in count_cols)
        )

    def _judged(self, df: DataFrame, cut_off: date) -> DataFrame:
        return (
            with_second(df)
            .join(self._spared.read().distinct(), col("car") == col("plate"), "left")
            .withColumn("flow_date", clock.seconds_to_date("second"))
            .withColumn("expired", (col("flow_date") < cut_off).eqNullSafe(True))
            .withColumn("doomed", col("expired") & col("plate").isNull())
        )

    def _delete(self) -> None:
        self._passages.finish_rewrite()
        if pending_cut_off := self._bookmark.read()["unfinished"]:
            cut_off = date.fromisoformat(pending_cut_off)
            table = self._passages
            partitions = table.partitions_of(
                self._judged(table.read(), cut_off).where("doomed")
            )
            table.rewrite(
                partitions, lambda df: self._judged(df, cut_off).where("NOT doomed")
            )
            self._bookmark.update(unfinished=None)


def passage_retention_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cut_off: date = DEFAULT_CUT_OFF,
) -> DataFrame:
    """Purge expired rows from the stored copy of the passages and return the retention summary."""
    passages, watchlist = read_tables(spark, data_dir, "passages", "watchlist")
    retained = RetainedPassages(spark, out_dir or new_scratch_path(spark, "retention"))
    retained.load_once(passages)
    retained.purge(cut_off, current_plates(watchlist))
    return retained.summary(cut_off)
