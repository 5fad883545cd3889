"""Streaming alerts for sightings of watchlisted cars and the cars following them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gantryflow.functions import clock
from gantryflow.operators.meetings import MEETING_SECONDS
from gantryflow.operators.neighbours import find_next_readings
from gantryflow.operators.readings import with_payload_fields
from gantryflow.session import get_setting
from gantryflow.sources.scratch import new_scratch_path
from gantryflow.sources.tables import read_table
from gantryflow.sources.watchlist import Watchlist, WatchlistFolder, open_watchlist
from gantryflow.streaming.feed import Feed
from gantryflow.streaming.job import MicroBatchJob, SummarisingJob
from gantryflow.streaming.tables import Batch
from gantryflow.streaming.timing import (
    MAX_LATE_SECONDS,
    arrival_second,
    filter_on_time_sightings,
)

MAX_FOLLOWERS = 3

_HITS_SCHEMA = (
    "message_id bigint, received_at timestamp_ntz, saved_at timestamp_ntz, car string, "
    "monitor_id string, action_time string, payload string"
)


class WatchlistHits(MicroBatchJob):
    """Appends to ``hits`` each message whose plate was on the watchlist at arrival time.

    The watchlist is reloaded for every micro-batch, so updates do not require a restart.
    """

    def __init__(
        self,
        spark: SparkSession,
        feed: Feed,
        watchlist: Watchlist,
        out_dir: str | None = None,
    ):
        super().__init__(spark, feed, out_dir)
        self._watchlist = watchlist
        self._hits = self.live_table("hits", _HITS_SCHEMA, clock.SECONDS_PER_DAY)

    def take_in(self, messages: DataFrame, batch: Batch) -> None:
        arrival_micros = clock.to_micros("received_at")
        hits = (
            with_payload_fields(messages)
            .join(
                self._watchlist.in_force(batch.first, batch.last),
                col("car") == col("plate"),
            )
            .where(arrival_micros.between(col("first"), col("last")))
        )
        self._hits.append(hits, arrival_second(), batch)

    def result(self) -> DataFrame:
        return self._hits.read()


def resolve_watchlist(spark: SparkSession, data_dir: str, out_dir: str) -> Watchlist:
    """The list at ``spark.gantryflow.watchlist.path``, or else the data folder's, as text."""
    if (path := get_setting(spark, "watchlist.path")) is not None:
        return open_watchlist(spark, path)
    watchlist = WatchlistFolder(spark, f"{out_dir}/watchlist")
    watchlist.publish(read_table(spark, data_dir, "watchlist"))
    return watchlist


class FollowingAlerts(SummarisingJob):
    """Writes to ``following_alerts`` the next three readings after a watchlisted car passes.

    An alert is emitted once no on-time reading can arrive between the lead and the follower, and
    is re-emitted if a delayed reading does.
    """

    name = "following_alerts"
    summary_schema = "message_id bigint, monitor_id string, car string, second bigint"
    published_schema = (
        "lead_message_id bigint, place int, monitor_id string, listed_car string, "
        "follower_message_id bigint, follower string, seconds_behind bigint"
    )
    period = reach = MEETING_SECONDS
    patience = MEETING_SECONDS + MAX_LATE_SECONDS

    def __init__(
        self,
        spark: SparkSession,
        feed: Feed,
        watchlist: DataFrame,
        out_dir: str | None = None,
    ):
        super().__init__(spark, feed, out_dir)
        self._listed = watchlist.select(col("plate").alias("car"))

    def summarise(self, messages: DataFrame) -> DataFrame:
        return filter_on_time_sightings(messages).select(
            "message_id", "monitor_id", "car", "second"
        )

    def derive(self, summaries: DataFrame) -> DataFrame:
        leads = summaries.join(self._listed, "car", "semi")
        lead_second = col("lead_second")
        return find_next_readings(
            leads, summaries, MEETING_SECONDS, MAX_FOLLOWERS
        ).select(
            "lead_message_id",
            "place",
            "monitor_id",
            col("lead_car").alias("listed_car"),
            col("message_id").alias("follower_message_id"),
            col("car").alias("follower"),
            (col("second") - lead_second).alias("seconds_behind"),
            lead_second.alias("begins"),
            lead_second.alias("ends"),
        )


def stream_watchlist_hits(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return all watchlist hits in the feed so far."""
    out_dir = out_dir or new_scratch_path(spark, "hits")
    watchlist = resolve_watchlist(spark, data_dir, out_dir)
    return WatchlistHits(
        spark, Feed.from_settings(spark, data_dir), watchlist, out_dir
    ).run()


def stream_following_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the followers of cars on any version of the watchlist, for the feed so far."""
    watchlist = read_table(spark, data_dir, "watchlist")
    return FollowingAlerts(
        spark, Feed.from_settings(spark, data_dir), watchlist, out_dir
    ).run()
