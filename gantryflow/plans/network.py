"""Graph analysis of the road network inferred from car movements."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc

from gantryflow.operators.graph import detect_communities, page_rank, shortest_paths
from gantryflow.operators.quantiles import exact_quantiles
from gantryflow.operators.readings import sightings
from gantryflow.operators.tracks import moves
from gantryflow.sources.scratch import materialize_concurrently
from gantryflow.sources.tables import read_table


def _edges(passages: DataFrame) -> DataFrame:
    return moves(passages).withColumnsRenamed(
        {"from_station": "source", "to_station": "target"}
    )


def _weighted_edges(passages: DataFrame) -> DataFrame:
    return _edges(passages).groupBy("source", "target").agg(count("*").alias("weight"))


def score_stations(passages: DataFrame) -> DataFrame:
    """Compute each station's PageRank, with edges weighted by move count."""
    return page_rank(_weighted_edges(passages)).toDF(
        "monitor_id", "moves_in", "moves_out", "score"
    )


def find_quickest_paths(passages: DataFrame, min_moves: int = 5) -> DataFrame:
    """Find shortest paths from the busiest station, using median travel time as the edge cost.

    Edges with fewer than ``min_moves`` moves are excluded, as most result from missed readings.
    """
    edges = exact_quantiles(_edges(passages), ["source", "target"], "seconds", cost=50)
    station_counts = (
        sightings(passages).groupBy(col("monitor_id").alias("node")).count()
    )
    busiest_station = station_counts.orderBy(desc("count"), "node").limit(1)
    valid_edges = edges.where(col("count") >= min_moves)
    paths = shortest_paths(*materialize_concurrently(valid_edges, busiest_station))
    return paths.toDF("monitor_id", "total_seconds", "hops", "previous_station")


def divide_into_zones(passages: DataFrame) -> DataFrame:
    """Find connected zones by community detection, labelling each with its minimum station ID."""
    zones = detect_communities(_weighted_edges(passages)).select(
        "node", "degree", "group_id"
    )
    return zones.toDF("monitor_id", "moves", "zone_id")


def station_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PageRank score of each station in the network."""
    return score_stations(read_table(spark, data_dir, "passages"))


def quickest_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shortest travel times from the busiest station."""
    return find_quickest_paths(read_table(spark, data_dir, "passages"))


def station_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the traffic zone of each station."""
    return divide_into_zones(read_table(spark, data_dir, "passages"))
