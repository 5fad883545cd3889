"""Inactivity gap detection and event counts within time intervals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, inline, lit, struct

from gantryflow.functions import clock


def find_inactivity_gaps(
    activity: DataFrame, keys: Sequence[str], gap_threshold: int, *tie_breakers: Column
) -> DataFrame:
    """Find gaps longer than ``gap_threshold`` between each key's activity intervals.

    An interval runs from ``first`` to ``last`` and must not itself contain such a gap. Callers
    pre-aggregate events to one interval per time bucket of width ``gap_threshold``, so even a hot
    key has few rows. Each gap is returned as ``since`` and ``until`` on the interval that follows
    it; ``tie_breakers`` orders intervals with the same start.
    """
    ordered_window = Window.partitionBy(*keys).orderBy("first", *tie_breakers)
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    gaps = activity.withColumns(
        {"since": F.max("last").over(preceding_window), "until": col("first")}
    )
    return gaps.where(col("until") - col("since") > gap_threshold)


def count_between(
    intervals: DataFrame, events: DataFrame, key: str, output_col: str
) -> DataFrame:
    """For each distinct interval, count its key's events strictly between ``since`` and ``until``.

    Avoids a range join by subtracting the cumulative counts at the two boundaries. Each is a
    running total over the key's earlier hours plus one over the seconds of the boundary's hour.
    Events are counted per second only in hours that contain an interval boundary.
    """
    hour = clock.floor_to("second", clock.SECONDS_PER_HOUR)
    boundaries = array(
        struct((col("until") - 1).alias("second"), lit(1).alias("sign")),
        struct(col("since").alias("second"), lit(-1).alias("sign")),
    )
    boundary_df = intervals.select("*", inline(boundaries)).withColumn("hour", hour)
    boundary_hours = boundary_df.select(
        key, "hour", lit(True).alias("probed")
    ).distinct()

    # A null level marks hourly granularity; otherwise level is the hour of a per-second row.
    def explode_granularities(df: DataFrame, hourly_position: Column) -> DataFrame:
        per_hour = struct(lit(None).alias("level"), hourly_position.alias("position"))
        per_second = struct(col("hour").alias("level"), col("second").alias("position"))
        return df.select("*", inline(array(per_hour, per_second)))

    flagged_events = events.select(key, "second", hour.alias("hour")).join(
        boundary_hours, [key, "hour"], "left"
    )
    counts = (
        explode_granularities(flagged_events, col("hour"))
        .where(col("level").isNull() | col("probed"))
        .groupBy(key, "level", "position")
        .agg(count("*").alias("events"))
    )
    running_total = F.sum("events").over(
        Window.partitionBy(key, "level").orderBy("position")
    )
    return (
        explode_granularities(boundary_df, col("hour") - 1)
        .unionByName(counts, allowMissingColumns=True)
        .withColumn("so_far", coalesce(running_total, lit(0)))
        .where(col("sign").isNotNull())
        .groupBy(*intervals.columns)
        .agg(F.sum(col("sign") * col("so_far")).alias(output_col))
    )
