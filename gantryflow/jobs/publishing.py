"""Publish task results to the eight tables that downstream consumers already read."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gantryflow.jobs.runner import JOBS, run_open_tasks
from gantryflow.jobs.slots import SlotTable
from gantryflow.session import run_concurrently, get_setting
from gantryflow.sources import folders
from gantryflow.sources.database import Database
from gantryflow.sources.frames import create_literal_df, schema_to_ddl, cast_to_schema
from gantryflow.sources.scratch import new_scratch_path
from gantryflow.sources.store import StoredTable
from gantryflow.sources.tables import PASSAGE_COLUMNS
from gantryflow.sources.tasks import paginate_rows

_DETAIL_SCHEMA = ", ".join(f"{name} string" for name in PASSAGE_COLUMNS[:7])

# Schema of each result table, excluding task_id.
RESULT_TABLES = {
    "monitor_state": "normal_stations bigint, normal_cameras bigint, abnormal_stations bigint, "
    "abnormal_cameras bigint, abnormal_infos string",
    "topn_monitor_car_count": "monitor_id string, car_count bigint",
    "topn_monitor_detail_info": _DETAIL_SCHEMA,
    "top10_speed_detail": _DETAIL_SCHEMA,
    "random_extract_car": "car string, sample_date date, date_hour string",
    "random_extract_car_detail_info": _DETAIL_SCHEMA,
    "car_track": "track_date string, car string, track string",
    "monitor_range_time_car": "monitor_id string, range_time string, cars string",
}

# Source-to-destination table mapping for each job.
DESTINATIONS = {
    "station_flow": {
        "station_health": "monitor_state",
        "top_stations": "topn_monitor_car_count",
        "top_station_passages": "topn_monitor_detail_info",
        "fastest_passages": "top10_speed_detail",
    },
    "car_sampling": {
        "sampled_cars": "random_extract_car",
        "sampled_passages": "random_extract_car_detail_info",
        "sampled_tracks": "car_track",
    },
    "car_tracking": {
        "car_tracks": "car_track",
        SlotTable.NAME: "monitor_range_time_car",
    },
}

# Row counts for these tables depend on the random sample, so they are validated but not reported.
_SAMPLED_TABLES = ("sampled_passages", "sampled_tracks")


class PublishError(RuntimeError):
    """Raised when a result table has unexpected columns or a row count mismatch after a write."""


@dataclass(frozen=True)
class ParquetTables:
    """Result tables stored as Parquet directories.

    New tables are partitioned by ``task_id``. Existing unpartitioned tables keep their layout.
    """

    spark: SparkSession
    path: str

    def has_table(self, table: str) -> bool:
        """Return whether the table exists."""
        return folders.exists(self.spark, f"{self.path}/{table}")

    def create(self, table: str, empty_df: DataFrame) -> None:
        """Create a table with the schema of ``empty_df``."""
        empty_df.drop("task_id").write.parquet(f"{self.path}/{table}/task_id=0")

    def read(self, table: str) -> DataFrame:
        """Read a table, casting ``task_id`` to long if present."""
        df = self.spark.read.parquet(f"{self.path}/{table}")
        return df.withColumns(
            {c: df[c].cast("long") for c in df.columns if c == "task_id"}
        )

    def replace(self, table: str, df: DataFrame, task_ids: Sequence[int]) -> None:
        """Replace all rows for the given tasks with ``df``."""
        path = f"{self.path}/{table}"
        schema = self.read(table).schema
        if folders.list_names(self.spark, path, "task_id="):
            partitioned = StoredTable(
                self.spark, path, schema_to_ddl(schema), ("task_id",)
            )
            partitioned.replace(df, [f"task_id={task_id}" for task_id in task_ids])
        else:
            is_other_task = ~col("task_id").isin(task_ids).eqNullSafe(True)
            unpartitioned = StoredTable(self.spark, path, schema_to_ddl(schema), ())
            unpartitioned.rewrite(
                [""],
                lambda stored: stored.where(is_other_task).union(
                    cast_to_schema(df, schema)
                ),
            )

    def count_by_task(self, table: str, task_ids: Sequence[int]) -> dict[int, int]:
        """Return the row count for each given task, omitting tasks with no rows."""
        return _counts(self.read(table).where(col("task_id").isin(task_ids)))


Destination = ParquetTables | Database


def _counts(df: DataFrame) -> dict[int, int]:
    return dict(df.groupBy("task_id").count().collect())


def _create_empty_result(spark: SparkSession, table: str) -> DataFrame:
    return create_literal_df(spark, [], f"task_id bigint, {RESULT_TABLES[table]}")


def resolve_destination(spark: SparkSession, out_dir: str) -> Destination:
    """Return the destination configured by ``spark.gantryflow.results``.

    The setting is a directory path or ``database``, and defaults to ``<out_dir>/published``.
    """
    target = get_setting(spark, "results", f"{out_dir}/published")
    return (
        Database.from_settings(spark)
        if target == "database"
        else ParquetTables(spark, target)
    )


def prepare_tables(destination: Destination) -> None:
    """Validate the column names of existing result tables, then create any missing tables."""
    spark, pending_creates = destination.spark, []
    for table in RESULT_TABLES:
        empty_df = _create_empty_result(spark, table)
        if not destination.has_table(table):
            pending_creates.append(partial(destination.create, table, empty_df))
        elif sorted(map(str.lower, destination.read(table).columns)) != sorted(
            empty_df.columns
        ):
            raise PublishError(
                f"{table} must have just the columns {', '.join(empty_df.columns)}"
            )
    run_concurrently(spark, *pending_creates)


def _read_stored_result(
    spark: SparkSession, out_dir: str, name: str, task_ids: list[int]
) -> DataFrame | None:
    if name == SlotTable.NAME:
        return SlotTable(spark, out_dir).read().where(col("task_id").isin(task_ids))
    paths = (f"{out_dir}/{name}/task_id={task_id}" for task_id in task_ids)
    if not (existing_paths := [path for path in paths if folders.exists(spark, path)]):
        return None
    df = spark.read.option("basePath", f"{out_dir}/{name}").parquet(*existing_paths)
    if name == "sampled_tracks":
        return df.withColumnRenamed("last_date", "track_date").dropDuplicates(
            ["task_id", "car"]
        )
    return df


def publish_results(
    destination: Destination, out_dir: str, ledger: DataFrame
) -> DataFrame:
    """Publish the results of the ledger's completed tasks and validate destination row counts."""
    spark, report = destination.spark, []

    def publish(source: str, table: str, task_ids: list[int]) -> None:
        empty_df = _create_empty_result(spark, table)
        stored = _read_stored_result(spark, out_dir, source, task_ids)
        df = empty_df if stored is None else cast_to_schema(stored, empty_df.schema)
        destination.replace(table, df, task_ids)
        if (counts := destination.count_by_task(table, task_ids)) != _counts(df):
            raise PublishError(
                f"{table} does not hold the rows that were published to it"
            )
        report.extend(
            (
                task_id,
                table,
                None if source in _SAMPLED_TABLES else counts.get(task_id, 0),
            )
            for task_id in task_ids
        )

    for task_type, tables in DESTINATIONS.items():
        completed = ledger.where(
            (col("outcome") == "done") & (col("task_type") == task_type)
        )
        for page in paginate_rows(completed.select("task_id")):
            task_ids = [row.task_id for row in page]
            run_concurrently(
                spark, *(partial(publish, *pair, task_ids) for pair in tables.items())
            )
    return create_literal_df(
        spark, report, "task_id bigint, table_name string, row_count bigint"
    )


def task_results_publish(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the open flow, sampling and tracking tasks and publish their results."""
    out_dir = out_dir or new_scratch_path(spark, "publish")
    destination = resolve_destination(spark, out_dir)
    prepare_tables(destination)
    ledger = run_open_tasks(
        spark, data_dir, out_dir, {name: JOBS[name] for name in DESTINATIONS}
    )
    return publish_results(destination, out_dir, ledger)
