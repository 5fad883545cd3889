"""Compute the traffic around each sighting at its station without a pairwise self-join."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    desc,
    explode,
    inline,
    lag,
    last,
    lit,
    sequence,
    struct,
    when,
)

from gantryflow.functions import clock
from gantryflow.operators.ranking import top_n_per_group

_STATION_SECOND_KEYS = ["monitor_id", "second"]


def find_neighbours(
    sightings: DataFrame, max_gap: int, is_hot: Column | None, num_partitions: int
) -> DataFrame:
    """Return each distinct station, second and car with ``companions`` and ``ahead`` columns.

    ``companions`` counts other cars' sightings within ``max_gap`` seconds: the station's total
    minus the car's own. ``ahead`` is the latest earlier companion, with ties broken by smallest
    plate. ``is_hot`` matches stations that are too large for one task; the rest are hash
    partitioned by station into ``num_partitions``.
    """
    non_hot = sightings if is_hot is None else sightings.where(~is_hot)
    non_hot = non_hot.repartition(num_partitions, "monitor_id").distinct()
    traffic = _with_same_car_count(
        _with_nearby_traffic(non_hot, lit(1), max_gap), max_gap
    )
    if is_hot is not None:
        traffic = traffic.unionByName(
            _find_hot_station_neighbours(sightings.where(is_hot).distinct(), max_gap)
        )
    is_other_car = col("latest.car") != col("car")
    ahead = when(is_other_car, col("latest")).otherwise(col("latest_other"))
    return traffic.select(
        *sightings.columns,
        (col("around") - col("own")).alias("companions"),
        when(col("second") - ahead["second"] <= max_gap, ahead).alias("ahead"),
    )


def _find_hot_station_neighbours(sightings: DataFrame, max_gap: int) -> DataFrame:
    """Compute nearby traffic at hot stations, partitioned by time block to avoid skew.

    Each second is reduced to a count and its two smallest plates, as only those can be ``ahead``.
    """
    top_plates = top_n_per_group(sightings, _STATION_SECOND_KEYS, ["car"], 2).join(
        sightings.groupBy(*_STATION_SECOND_KEYS).count(), _STATION_SECOND_KEYS
    )
    is_first = col("place") == 1
    traffic_by_second = (
        _with_nearby_traffic(
            _assign_time_blocks(top_plates, max_gap),
            when(is_first, col("count")),
            max_gap,
            "block",
        )
        .where(is_first & ~col("guest"))
        .select(*_STATION_SECOND_KEYS, "around", "latest", "latest_other")
    )
    same_car_counts = _with_same_car_count(
        _assign_time_blocks(sightings, max_gap), max_gap, "block"
    ).where(~col("guest"))
    return same_car_counts.drop("block", "guest").join(
        traffic_by_second, _STATION_SECOND_KEYS
    )


def _assign_time_blocks(df: DataFrame, max_gap: int) -> DataFrame:
    """Assign rows to time blocks, with a ``guest`` copy in any other block within ``max_gap``."""
    block_seconds = 48 * max_gap
    blocks = array(
        *(
            clock.floor_to(col("second") + offset, block_seconds)
            for offset in (-max_gap, max_gap)
        )
    )
    return df.withColumn("block", explode(array_distinct(blocks))).withColumn(
        "guest", col("block") != clock.floor_to("second", block_seconds)
    )


def _with_nearby_traffic(
    df: DataFrame, weight: Column, max_gap: int, *extra_keys: str
) -> DataFrame:
    """Add ``around``, the sum of ``weight`` within ``max_gap`` seconds, and two prior sightings.

    ``latest`` is the last sighting from an earlier second; ``latest_other`` is the last one
    whose car differs from that of ``latest``.
    """
    partition_keys = ("monitor_id", *extra_keys)
    window = Window.partitionBy(*partition_keys).orderBy("second", desc("car"))
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    previous_row = col("before")
    other_car = when(previous_row["car"] != col("car"), previous_row)
    latest_other = last(other_car, ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_second = previous_row["second"] < col("second")
    prior_sightings = when(
        is_new_second, struct(previous_row.alias("latest"), "latest_other")
    )
    return (
        df.withColumn("before", lag(struct("second", "car")).over(window))
        .withColumn("latest_other", latest_other)
        .withColumn(
            "earlier", last(prior_sightings, ignorenulls=True).over(running_window)
        )
        .select(*df.columns, "earlier.*")
        .withColumn("around", _sliding_sum(weight, partition_keys, max_gap))
    )


def _with_same_car_count(df: DataFrame, max_gap: int, *extra_keys: str) -> DataFrame:
    return df.withColumn(
        "own", _sliding_sum(lit(1), ("car", "monitor_id", *extra_keys), max_gap)
    )


def _sliding_sum(value: Column, keys: tuple[str, ...], max_gap: int) -> Column:
    """Subtract two running sums, because Spark recomputes a sliding frame for every row."""
    window = Window.partitionBy(*keys).orderBy("second")
    upper, lower = (
        F.sum(value).over(window.rangeBetween(Window.unboundedPreceding, end))
        for end in (max_gap, -max_gap - 1)
    )
    return upper - coalesce(lower, lit(0))


def find_next_readings(
    leads: DataFrame, readings: DataFrame, max_gap: int, limit: int
) -> DataFrame:
    """Return each lead's next ``limit`` readings of other cars at its station within ``max_gap``.

    Both inputs have message_id, monitor_id, car and second; the lead's are returned as ``lead_*``.
    A lead is joined to the top candidates of each second in its own short time block and of each
    following block, which bounds the join fan-out regardless of traffic density.
    """
    block_seconds = math.isqrt(max_gap) + 1
    second = col("second")
    block = clock.floor_to("second", block_seconds)
    spans = array(
        struct(second.alias("span"), lit(True).alias("is_second")),
        struct(block.alias("span"), lit(False).alias("is_second")),
    )
    candidates = _select_candidate_readings(readings.select("*", inline(spans)), limit)
    lookups = leads.select(
        "monitor_id",
        *(col(name).alias(f"lead_{name}") for name in ("message_id", "car", "second")),
        explode(sequence(block, second + max_gap, lit(block_seconds))).alias("block"),
    ).withColumn("is_second", col("block") <= col("lead_second"))
    pairs = (
        lookups.join(
            candidates.withColumn("block", block), ["block", "monitor_id", "is_second"]
        )
        .where((second - col("lead_second")).between(1, max_gap))
        .where(col("car") != col("lead_car"))
        .drop("span", "block", "is_second")
    )
    return top_n_per_group(pairs, ["lead_message_id"], ["second", "message_id"], limit)


def _select_candidate_readings(readings: DataFrame, limit: int) -> DataFrame:
    """Keep the readings per station and time span that could be among a lead's next ``limit``.

    A lead excludes only its own car, so ``2 * limit`` readings suffice as long as each car is
    capped at ``limit``.
    """
    span_keys = ["span", "monitor_id", "is_second"]
    order_by = ["second", "message_id"]
    top_per_car = top_n_per_group(readings, [*span_keys, "car"], order_by, limit)
    return top_n_per_group(
        top_per_car.drop("place"), span_keys, order_by, 2 * limit
    ).drop("place")
