"""Streaming traffic metrics: congestion per station and the busiest roads per area."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from gantryflow.functions import clock
from gantryflow.functions.values import all_non_empty
from gantryflow.operators.ranking import top_n_per_group
from gantryflow.operators.readings import parse_feed_records, with_speed
from gantryflow.sources.tables import read_table
from gantryflow.streaming.feed import Feed
from gantryflow.streaming.job import SummarisingJob, sum_columns
from gantryflow.streaming.timing import arrival_second

SLOW_BELOW_KMH = 30
TOP_ROADS = 3


class CongestionEpisodes(SummarisingJob):
    """Maintains ``episodes``: runs of two or more slow five-minute slots at a station."""

    name = "episodes"
    summary_schema = (
        "monitor_id string, second bigint, car_count bigint, speed_sum bigint"
    )
    published_schema = (
        "monitor_id string, episode_start timestamp_ntz, episode_end timestamp_ntz, "
        "car_count bigint, avg_speed double"
    )
    period, reach = clock.SECONDS_PER_HOUR, clock.SLOT_SECONDS

    def summarise(self, messages: DataFrame) -> DataFrame:
        readings = with_speed(parse_feed_records(messages))
        return readings.where(all_non_empty("monitor_id") & (col("speed") >= 0)).select(
            "monitor_id",
            clock.floor_to(arrival_second(), clock.SLOT_SECONDS).alias("second"),
            lit(1).alias("car_count"),
            col("speed").alias("speed_sum"),
        )

    def combine(self, summaries: DataFrame) -> DataFrame:
        slots = summaries.groupBy("monitor_id", "second", "period")
        return slots.agg(*sum_columns("car_count", "speed_sum"))

    def derive(self, summaries: DataFrame) -> DataFrame:
        """Merge consecutive slow slots into episodes using gaps-and-islands grouping.

        The slot start minus row number times slot length is constant within an episode.
        """
        slow_slots = summaries.where(
            col("speed_sum") < col("car_count") * SLOW_BELOW_KMH
        )
        row_number = F.row_number().over(
            Window.partitionBy("monitor_id").orderBy("second")
        )
        bounds = F.min("second").alias("begins"), F.max("second").alias("ends")
        return (
            slow_slots.withColumn(
                "other_time", col("second") - row_number * clock.SLOT_SECONDS
            )
            .groupBy("monitor_id", "other_time")
            .agg(*bounds, *sum_columns("car_count", "speed_sum"))
            .where(col("ends") > col("begins"))
            .withColumn("episode_start", clock.timestamp("begins"))
            .withColumn(
                "episode_end", clock.timestamp(col("ends") + clock.SLOT_SECONDS)
            )
            .withColumn("avg_speed", col("speed_sum") / col("car_count"))
        )


class AreaTopRoads(SummarisingJob):
    """Maintains ``ranking``: the busiest roads per area and 15-minute arrival-time window."""

    name = "ranking"
    summary_schema = "second bigint, area_id string, road_id string, car_count bigint"
    published_schema = (
        "window_start timestamp_ntz, area_id string, place int, area_name string, road_id string, "
        "car_count bigint"
    )
    period, reach = 900, 0

    def __init__(
        self,
        spark: SparkSession,
        feed: Feed,
        areas: DataFrame,
        out_dir: str | None = None,
    ):
        super().__init__(spark, feed, out_dir)
        self._areas = areas

    def summarise(self, messages: DataFrame) -> DataFrame:
        columns = {
            "second": clock.floor_to(arrival_second(), self.period),
            "car_count": lit(1),
        }
        return (
            parse_feed_records(messages)
            .where(all_non_empty("road_id"))
            .withColumns(columns)
        )

    def combine(self, summaries: DataFrame) -> DataFrame:
        return summaries.groupBy("second", "area_id", "road_id", "period").agg(
            *sum_columns("car_count")
        )

    def derive(self, summaries: DataFrame) -> DataFrame:
        second = col("second")
        order_by = [desc("car_count"), "road_id"]
        ranked = top_n_per_group(summaries, ["second", "area_id"], order_by, TOP_ROADS)
        time_columns = {
            "window_start": clock.timestamp(second),
            "begins": second,
            "ends": second,
        }
        return ranked.join(self._areas, "area_id").withColumns(time_columns)


def stream_congestion_episodes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return all congestion episodes in the feed so far, including ongoing ones."""
    return CongestionEpisodes(spark, Feed.from_settings(spark, data_dir), out_dir).run()


def stream_area_top_roads(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the three busiest roads per area and 15-minute window in the feed so far."""
    areas = read_table(spark, data_dir, "areas")
    return AreaTopRoads(
        spark, Feed.from_settings(spark, data_dir), areas, out_dir
    ).run()
