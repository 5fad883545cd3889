"""The versioned watchlist of wanted plates. Each version supersedes the previous one.

Streaming jobs read it as text with one plate per line: either a single file edited in place, or
one directory per version, named after its save time, such as ``saved_at=20240304T0715``.
"""

import logging
from dataclasses import dataclass
from datetime import datetime
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, translate, when

from gantryflow.functions import clock
from gantryflow.functions.values import all_non_empty
from gantryflow.session import get_setting
from gantryflow.sources import folders
from gantryflow.sources.frames import create_literal_df

log = logging.getLogger(__name__)

_VERSION_PREFIX = "saved_at="


def current_plates(watchlist: DataFrame) -> DataFrame:
    """Return the distinct plates from the latest version in the watchlist table."""
    latest_saved_at = watchlist.select(F.max("saved_at")).scalar()
    latest_version = watchlist.where(col("saved_at") == latest_saved_at)
    return latest_version.where(all_non_empty("plate")).select("plate").distinct()


@dataclass(frozen=True)
class WatchlistFolder:
    """A directory of watchlist versions stored as text. The listing is refreshed on every read."""

    spark: SparkSession
    path: str

    def publish(self, watchlist: DataFrame) -> None:
        """Write the versions in a watchlist table as text, leaving other versions untouched."""
        name = translate(col("saved_at").cast("string"), " -:", "T")
        has_newline = col("plate").rlike(r"[\r\n]")
        observation = Observation()
        lines = watchlist.observe(
            observation, count_if(has_newline).alias("broken")
        ).select(
            when(has_newline, "").otherwise(col("plate")).alias("plate"),
            name.alias("saved_at"),
        )
        writer = lines.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy("saved_at").text(self.path)
        if invalid_count := observation.get["broken"]:
            log.warning(
                "%d plates of the watch list hold a line break and are left out",
                invalid_count,
            )

    def in_force(self, start_micros: int, end_micros: int) -> DataFrame:
        """Return the plates on the watchlist at any time in the given inclusive range.

        Each row includes its version's ``saved_at`` and validity interval, from ``first`` to
        ``last`` in microseconds.
        """
        names = (
            n.removeprefix(_VERSION_PREFIX)
            for n in folders.list_names(self.spark, self.path, _VERSION_PREFIX)
        )
        versions = sorted(
            (clock.datetime_to_micros(datetime.fromisoformat(name)), name)
            for name in names
        )
        end_times = [next_start - 1 for next_start, _ in versions[1:]] + [end_micros]
        active_versions = [
            (name, valid_from, valid_to)
            for (valid_from, name), valid_to in zip(versions, end_times)
            if valid_from <= end_micros and valid_to >= start_micros
        ]
        intervals = create_literal_df(
            self.spark, active_versions, "name string, first bigint, last bigint"
        )
        intervals = intervals.withColumn("saved_at", clock.from_micros("first"))
        if not active_versions:
            return intervals.withColumnRenamed("name", "plate")
        reader = self.spark.read.schema("value string, saved_at string")
        paths = [
            f"{self.path}/{_VERSION_PREFIX}{name}" for name, _, _ in active_versions
        ]
        lines = reader.option("basePath", self.path).text(paths).toDF("plate", "name")
        return (
            lines.where(all_non_empty("plate"))
            .distinct()
            .join(intervals, "name")
            .drop("name")
        )


@dataclass(frozen=True)
class WatchlistFile:
    """A watchlist in one text file, edited in place. It must exist and is reloaded on each read."""

    spark: SparkSession
    path: str

    def __post_init__(self) -> None:
        if not folders.is_file(self.spark, self.path):
            raise FileNotFoundError(f"there is no watch list at {self.path}")

    def plates(self) -> DataFrame:
        """Return the distinct, non-empty ``plate`` values currently in the file."""
        return (
            self.spark.read.text(self.path)
            .toDF("plate")
            .where(all_non_empty("plate"))
            .distinct()
        )

    def saved_micros(self) -> int:
        """Return the file's modification time in microseconds, in the feed's local time zone."""
        zone = ZoneInfo(get_setting(self.spark, "feed.timeZone", "UTC"))
        modified_at = folders.get_modified_time(self.spark, self.path).astimezone(zone)
        return clock.datetime_to_micros(modified_at.replace(tzinfo=None))

    def in_force(self, start_micros: int, end_micros: int) -> DataFrame:
        """Return the current plates with the same columns as ``WatchlistFolder.in_force``.

        A single file has no version history, so its current contents apply to any time range.
        """
        saved_at = clock.from_micros(lit(self.saved_micros()))
        interval = {
            "first": lit(start_micros),
            "last": lit(end_micros),
            "saved_at": saved_at,
        }
        return self.plates().withColumns(interval)


Watchlist = WatchlistFolder | WatchlistFile


def open_watchlist(spark: SparkSession, path: str) -> Watchlist:
    """Open a versioned watchlist directory or a single file; raise if the path is neither."""
    if not folders.is_file(spark, path) and folders.list_names(
        spark, path, _VERSION_PREFIX
    ):
        return WatchlistFolder(spark, path)
    return WatchlistFile(spark, path)
