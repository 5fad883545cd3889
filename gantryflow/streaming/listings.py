"""Change history of a manually edited watchlist file: listing periods and hits per plate."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by

from gantryflow.functions import clock
from gantryflow.functions.values import all_non_empty
from gantryflow.operators.joins import bloom_semi_join
from gantryflow.operators.readings import with_payload_fields
from gantryflow.session import get_setting
from gantryflow.sources.frames import create_literal_df
from gantryflow.sources.store import ProgressCheckpoint, StoredTable
from gantryflow.sources.watchlist import WatchlistFile
from gantryflow.streaming.feed import Feed
from gantryflow.streaming.job import SummarisingJob
from gantryflow.streaming.tables import Batch
from gantryflow.streaming.timing import arrival_second

_HIT_STATS_SCHEMA = "hits bigint, first_hit timestamp_ntz, last_hit timestamp_ntz"
_LISTINGS_SCHEMA = f"plate string, listed_from timestamp_ntz, listed_until timestamp_ntz, {_HIT_STATS_SCHEMA}"


class WatchlistPeriods(SummarisingJob):
    """Maintains ``listings``: each continuous period a plate was listed, with its hit statistics.

    The file has no history, so each version the job detects is snapshotted to ``editions``. Plates
    from all messages are retained, as an edit may only be detected after messages it applies to.
    """

    name = "listing_hits"
    summary_schema = "plate string, received_at timestamp_ntz"
    published_schema = f"plate string, listed_from timestamp_ntz, {_HIT_STATS_SCHEMA}"
    period, reach = 900, 0

    def __init__(
        self,
        spark: SparkSession,
        feed: Feed,
        watchlist: WatchlistFile,
        out_dir: str | None = None,
    ):
        super().__init__(spark, feed, out_dir)
        self._watchlist, path = watchlist, f"{self.out_dir}/editions"
        self._editions = StoredTable(
            spark, path, "plate string, edition int", ("edition",)
        )
        self._saved = ProgressCheckpoint(spark, f"{path}.progress")
        self._listings = StoredTable(
            spark, f"{self.out_dir}/listings", _LISTINGS_SCHEMA, ()
        )

    def summarise(self, messages: DataFrame) -> DataFrame:
        with_plate = with_payload_fields(messages).where(all_non_empty("car"))
        return with_plate.select(
            col("car").alias("plate"), "received_at", arrival_second()
        )

    def derive(self, summaries: DataFrame) -> DataFrame:
        periods = self._periods()
        arrival = col("received_at")
        has_ended = (arrival >= col("listed_until")).eqNullSafe(True)
        return (
            bloom_semi_join(summaries, self._editions.read().select("plate"))
            .join(periods, "plate")
            .where((arrival >= col("listed_from")) & ~has_ended)
            .groupBy(
                "plate", "listed_from", clock.floor_to(arrival_second(), self.period)
            )
            .agg(count("*"), F.min(arrival), F.max(arrival))
            .toDF("plate", "listed_from", "ends", "hits", "first_hit", "last_hit")
            .withColumn("begins", col("ends"))
        )

    def take_in(self, messages: DataFrame, batch: Batch) -> None:
        self._notice_edit()
        super().take_in(messages, batch)

    def wind_up(self) -> None:
        self._notice_edit()
        self.publish(self.patience)

    def publish(self, patience: int | None) -> None:
        super().publish(patience)
        keys = ["plate", "listed_from"]
        hit_stats = (
            self.published()
            .groupBy(*keys)
            .agg(
                F.sum("hits").alias("hits"),
                F.min("first_hit").alias("first_hit"),
                F.max("last_hit").alias("last_hit"),
            )
        )
        self._listings.write(
            self._periods().join(hit_stats, keys, "left").fillna({"hits": 0})
        )

    def result(self) -> DataFrame:
        return self._listings.read()

    def _notice_edit(self) -> None:
        version_times = self._saved.read().get("moments", [])
        modified_at = self._watchlist.saved_micros()
        if not version_times or modified_at > version_times[-1]:
            plates = self._watchlist.plates().withColumn(
                "edition", lit(len(version_times))
            )
            self._editions.replace(plates, [f"edition={len(version_times)}"])
            self.outdate(modified_at // clock.MICROS_PER_SECOND)
            self._saved.write({"moments": [*version_times, modified_at]})

    def _periods(self) -> DataFrame:
        """Group consecutive versions that list a plate into periods (gaps and islands)."""
        version_times = self._saved.read().get("moments", [])
        intervals = zip(
            range(len(version_times)), version_times, [*version_times[1:], None]
        )
        versions = create_literal_df(
            self.spark, intervals, "edition int, saved bigint, replaced bigint"
        )
        row_number = F.row_number().over(Window.partitionBy("plate").orderBy("edition"))
        return (
            self._editions.read()
            .join(versions, "edition")
            .withColumn("missed", col("edition") - row_number)
            .groupBy("plate", "missed")
            .agg(
                clock.from_micros(F.min("saved")).alias("listed_from"),
                clock.from_micros(max_by("replaced", "edition")).alias("listed_until"),
            )
            .drop("missed")
        )


def follow_watchlist_file(
    spark: SparkSession, data_dir: str, out_dir: str
) -> DataFrame:
    """Keep the listings of the file at ``spark.gantryflow.watchlist.path`` and return them."""
    watchlist = WatchlistFile(
        spark, get_setting(spark, "watchlist.path", f"{data_dir}/watchlist.txt")
    )
    return WatchlistPeriods(
        spark, Feed.from_settings(spark, data_dir), watchlist, out_dir
    ).run()
