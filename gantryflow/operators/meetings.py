"""Find pairs of cars that pass the same stations at nearly the same time.

A time-range self-join is quadratic in a station's traffic. Large time buckets (cells) are split
across many tasks, and four optimizations reduce the work without changing the result:

* A car's readings at a station are aggregated into one *stay* per time bucket, with its first and
  last second. Stays are only compared within the same or adjacent buckets.
* A car seen at fewer than k stations cannot meet another car at k, so it is filtered out.
* A pair that meets at k stations also meets outside any k - 1 of them. Candidate generation can
  therefore skip up to k - 1 hot stations, which are only checked for pairs found elsewhere.
* A lookup probes from the car with fewer stays, so the stays of a very frequent plate are never
  replicated once per partner.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    col,
    collect_set,
    concat,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    size,
    sort_array,
    when,
    xxhash64,
)

from gantryflow.functions import clock
from gantryflow.functions.values import ColumnOrName
from gantryflow.operators.joins import bloom_semi_join, self_join_by_time, skew_join
from gantryflow.operators.sizing import estimate_partition_count
from gantryflow.sources.scratch import materialize

MEETING_SECONDS = 300

_PAIR_COLUMNS = ["car_a", "car_b"]


@dataclass(frozen=True)
class Meetings:
    """Finds meetings: two different cars read at one station at most ``gap`` seconds apart."""

    stays: DataFrame
    gap: int
    tasks: int

    @classmethod
    def of(
        cls,
        sightings: DataFrame,
        max_gap: int = MEETING_SECONDS,
        tasks: int | None = None,
    ) -> "Meetings":
        """Build an instance by aggregating the sightings into materialized stays.

        ``tasks`` is the partition count for large shuffles; omitting it triggers a row count.
        """
        tasks = tasks or estimate_partition_count(sightings)
        time_bucket = clock.floor_to("second", max_gap).alias("cell")
        stay_keys = ("car", "monitor_id", "cell")
        stays = (
            sightings.select("car", "monitor_id", time_bucket, "second")
            .repartition(tasks, *stay_keys)
            .groupBy(*stay_keys)
            .agg(F.min("second").alias("first"), F.max("second").alias("last"))
        )
        return cls(materialize(stays), max_gap, tasks)

    def cell_of(self, second: ColumnOrName) -> Column:
        """Return the time bucket of a reading as ``cell``."""
        return clock.floor_to(second, self.gap).alias("cell")

    def pairs(
        self,
        min_stations: int,
        target_cars: DataFrame | None = None,
        confirm: bool = True,
    ) -> DataFrame:
        """Return pairs ``car_a`` < ``car_b`` with at least ``min_stations`` shared ``stations``.

        If ``target_cars`` is given, each pair must include at least one of them. With ``confirm``
        off, every pair is assumed to meet at the hot stations. This yields false-positive pairs
        and stations, which is fine as input to ``stays_of`` because it verifies them all anyway.
        """
        hot_stations = self.crowded_stations(min_stations - 1)
        is_hot = col("monitor_id").isin(hot_stations)
        meetings = self._propose(
            self.of_roaming_cars(min_stations).where(~is_hot), target_cars
        )
        pairs = _collect_shared_stations(
            meetings, min_stations - len(hot_stations), self.tasks
        )
        if not hot_stations:
            return pairs
        if not confirm:
            return pairs.withColumn(
                "stations", sort_array(concat("stations", lit(hot_stations)))
            )
        candidates = materialize(pairs)
        pair_stations = candidates.select(
            *_PAIR_COLUMNS, explode(lit(hot_stations)).alias("monitor_id")
        )
        confirmed = self._look_up(pair_stations, materialize(self.stays.where(is_hot)))
        all_meetings = _explode_pair_stations(candidates).union(
            confirmed.select(*pair_stations.columns)
        )
        return _collect_shared_stations(all_meetings, min_stations, self.tasks)

    def of_roaming_cars(self, min_stations: int) -> DataFrame:
        """Bloom-filter the stays to cars seen at enough stations; false positives may remain."""
        station_counts = self.stays.groupBy("car").agg(
            size(collect_set("monitor_id")).alias("stations")
        )
        eligible_cars = materialize(
            station_counts.where(col("stations") >= min_stations).select("car")
        )
        return bloom_semi_join(self.stays, eligible_cars)

    def stays_of(self, pairs: DataFrame) -> DataFrame:
        """Return the two matching stays for every meeting of the given ``pairs``.

        The car with fewer stays at the station is ``light``, with ``light_first`` and
        ``light_last``; the other car has the equivalent ``heavy`` columns.
        """
        cars = pairs.select(explode(array(*_PAIR_COLUMNS)).alias("car"))
        return self._look_up(
            _explode_pair_stations(pairs),
            materialize(self.stays.join(cars, "car", "semi")),
        )

    def crowded_stations(self, limit: int) -> list[str]:
        """Return hot stations, each with over half the estimated pairs of the rest combined."""
        daily_counts = self.stays.groupBy(
            "monitor_id", clock.floor_to("cell", clock.SECONDS_PER_DAY)
        ).count()
        pair_estimates = daily_counts.rollup("monitor_id").agg(
            F.sum(F.pow("count", 2)).alias("pairs")
        )
        top_rows = pair_estimates.orderBy(
            desc("pairs"), asc_nulls_first("monitor_id")
        ).take(limit + 1)
        if not top_rows:
            return []
        grand_total, *stations = top_rows
        remaining_pairs = grand_total.pairs - sum(station.pairs for station in stations)
        while stations and stations[-1].pairs <= remaining_pairs / 2:
            remaining_pairs += stations.pop().pairs
        return [station.monitor_id for station in stations]

    def _propose(self, stays: DataFrame, target_cars: DataFrame | None) -> DataFrame:
        """Return the car pair and station of every meeting in ``stays``."""
        if target_cars is None:
            candidates = self_join_by_time(
                stays, "monitor_id", "cell", self.gap, self.tasks
            ).selectExpr(
                "a.monitor_id",
                *(f"{side}.car AS {side}" for side in "ab"),
                *(
                    f"{side}.{bound} AS {side}_{bound}"
                    for side in "ab"
                    for bound in ("first", "last")
                ),
            )
            candidates = candidates.where(
                "a_first < b_first OR (a_first = b_first AND a < b)"
            )
        else:
            probes = self._in_cells(stays.join(target_cars, "car", "semi"), (-1, 0, 1))
            # A range predicate keeps the station out of the join key, which enables radix sort.
            same_station = expr("monitor_id BETWEEN b_station AND b_station")
            partners = _prepare_join_side(stays, "b").withColumnRenamed(
                "monitor_id", "b_station"
            )
            candidates = skew_join(
                _prepare_join_side(probes, "a"), partners, "spot", "b"
            ).where(same_station)
        return candidates.where(self._close("a", "b") & (col("a") != col("b"))).select(
            least("a", "b").alias("car_a"),
            greatest("a", "b").alias("car_b"),
            "monitor_id",
        )

    def _look_up(self, pair_stations: DataFrame, stays: DataFrame) -> DataFrame:
        """Return the matching stays for each car pair and station in ``pair_stations``.

        ``stays`` is scanned four times, so it should be pre-filtered and materialized.
        """
        stay_counts = stays.groupBy("car", "monitor_id").count()
        for car_col in _PAIR_COLUMNS:
            pair_stations = pair_stations.join(
                stay_counts.toDF(car_col, "monitor_id", f"{car_col}_stays"),
                [car_col, "monitor_id"],
            )
        a_is_smaller = col("car_a_stays") <= col("car_b_stays")
        probes = pair_stations.select(
            *_PAIR_COLUMNS,
            when(a_is_smaller, col("car_a")).otherwise(col("car_b")).alias("car"),
            when(a_is_smaller, col("car_b")).otherwise(col("car_a")).alias("heavy"),
            "monitor_id",
        ).join(stays, ["car", "monitor_id"])
        nearby_stays = _prepare_join_side(self._in_cells(stays, (-1, 0, 1)), "heavy")
        return (
            bloom_semi_join(
                _prepare_join_side(probes, "light"),
                nearby_stays.select("spot", "heavy"),
            )
            .join(nearby_stays, ["spot", "heavy", "monitor_id", "cell"])
            .where(self._close("light", "heavy"))
            .drop("spot", "cell")
        )

    def _in_cells(self, stays: DataFrame, offsets: tuple[int, ...]) -> DataFrame:
        time_buckets = array(*(col("cell") + offset * self.gap for offset in offsets))
        return stays.withColumn("cell", explode(time_buckets))

    def _close(self, a: str, b: str) -> Column:
        a_after_b = col(f"{a}_first") - col(f"{b}_last")
        b_after_a = col(f"{b}_first") - col(f"{a}_last")
        return greatest(a_after_b, b_after_a) <= self.gap


def _prepare_join_side(stays: DataFrame, side: str) -> DataFrame:
    """Alias one join side and add ``spot``, a leading hash key, since numbers sort faster."""
    renamed = stays.withColumnsRenamed(
        {"car": side, "first": f"{side}_first", "last": f"{side}_last"}
    )
    return renamed.withColumn("spot", xxhash64("monitor_id", "cell"))


def _explode_pair_stations(pairs: DataFrame) -> DataFrame:
    return pairs.select(*_PAIR_COLUMNS, explode("stations").alias("monitor_id"))


def _collect_shared_stations(
    pair_stations: DataFrame, min_stations: int, tasks: int
) -> DataFrame:
    stations = sort_array(collect_set("monitor_id")).alias("stations")
    pairs = (
        pair_stations.repartition(tasks, *_PAIR_COLUMNS)
        .groupBy(xxhash64(*_PAIR_COLUMNS), *_PAIR_COLUMNS)
        .agg(stations)
    )
    return pairs.where(size("stations") >= min_stations).select(
        *_PAIR_COLUMNS, "stations"
    )
