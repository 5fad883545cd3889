"""Incrementally aggregate daily station flow, accounting for late-arriving data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit

from gantryflow.functions import clock
from gantryflow.functions.values import null_if_empty
from gantryflow.operators.readings import filter_valid_passages
from gantryflow.operators.sizing import estimate_partition_count
from gantryflow.sources.scratch import new_scratch_path
from gantryflow.sources.store import StoredTable
from gantryflow.sources.tables import read_table

_FLOW_SCHEMA = "monitor_id string, flow_date date, car_count bigint, distinct_cars bigint, refreshed boolean"
_CARS_SCHEMA = (
    "flow_date date, load_id bigint, monitor_id string, car string, count bigint"
)


class DailyFlow:
    """Daily flow table, backed by partial counts per load, day, station and car.

    Distinct counts are not additive, so each affected day is recomputed from its partial counts.
    """

    def __init__(self, spark: SparkSession, out_dir: str):
        self._flow = StoredTable(
            spark, f"{out_dir}/daily_flow", _FLOW_SCHEMA, ("flow_date",)
        )
        self._cars = StoredTable(
            spark, f"{out_dir}/daily_flow_cars", _CARS_SCHEMA, ("flow_date", "load_id")
        )

    def apply_load(self, load_id: int, passages: DataFrame) -> None:
        """Ingest a load, replacing any with the same ID, and recompute the affected dates."""
        group_cols = ("flow_date", "monitor_id", "car")
        car_counts = (
            filter_valid_passages(passages, "monitor_id")
            .select(
                clock.seconds_to_date("second").alias("flow_date"),
                "monitor_id",
                null_if_empty("car").alias("car"),
            )
            .repartitionByRange(estimate_partition_count(passages), *group_cols)
            .groupBy(*group_cols)
            .count()
            .withColumn("load_id", lit(load_id))
        )
        self._cars.replace(car_counts, self._partitions_of(load_id))
        date_partitions = [
            partition.split("/")[0] for partition in self._partitions_of(load_id)
        ]
        partial_counts = self._cars.read(date_partitions)
        flow = (
            partial_counts.repartition(
                estimate_partition_count(partial_counts), *group_cols
            )
            .groupBy("monitor_id", "flow_date")
            .agg(
                F.sum("count").alias("car_count"),
                count_distinct("car").alias("distinct_cars"),
                (F.min("load_id") != F.max("load_id")).alias("refreshed"),
            )
        )
        self._flow.replace(flow, date_partitions)

    def read(self) -> DataFrame:
        """Return one row per station and day; ``refreshed`` flags rows built from several loads."""
        return self._flow.read()

    def _partitions_of(self, load_id: int) -> list[str]:
        return [
            name
            for name in self._cars.partitions()
            if name.endswith(f"/load_id={load_id}")
        ]


def daily_flow_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    new_date: str = "2024-03-03",
) -> DataFrame:
    """Backfill, then load rows whose ``action_date`` is ``new_date``, and return the flow table."""
    passages = read_table(spark, data_dir, "passages")
    is_new = col("action_date").eqNullSafe(new_date)
    flow = DailyFlow(spark, out_dir or new_scratch_path(spark, "daily-flow"))
    flow.apply_load(1, passages.where(~is_new))
    flow.apply_load(2, passages.where(is_new))
    return flow.read()
