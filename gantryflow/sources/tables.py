"""Input table schemas and readers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gantryflow.session import get_setting
from gantryflow.sources.database import Database
from gantryflow.sources.frames import cast_to_schema

PASSAGE_COLUMNS = (
    "action_date",
    "monitor_id",
    "camera_id",
    "car",
    "action_time",
    "speed",
    "road_id",
    "area_id",
)

SCHEMAS = {
    "passages": ", ".join(f"{name} string" for name in PASSAGE_COLUMNS),
    "audit_passages": ", ".join(f"{name} string" for name in PASSAGE_COLUMNS),
    "passage_feed": "message_id bigint, topic string, received_at timestamp_ntz, payload string",
    "camera_registry": "monitor_id string, camera_id string",
    "vehicles": "car string, plate_color string, vehicle_type string, body_color string, "
    "brand string, model_name string, model_year int",
    "watchlist": "saved_at timestamp_ntz, plate string",
    "track_archive": "task_id bigint, track_date string, car string, track string",
    "areas": "area_id string, area_name string",
    "job_tasks": "task_id bigint, task_name string, create_time string, start_time string, "
    "finish_time string, task_type string, task_status string, task_param string",
}


class MissingColumnError(ValueError):
    """Raised when an input table is missing a column from its declared schema."""


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table's Parquet file or directory under ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def _read_source_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    source = get_setting(spark, f"table.{name}", table_path(data_dir, name))
    match source.split(":", 1):
        case ["catalog", table]:
            return spark.table(table)
        case ["database", table]:
            return Database.from_settings(spark).read(table)
    return spark.read.parquet(source)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table and cast it to its declared schema; raise if a column is missing.

    The table is read from ``data_dir`` unless ``spark.gantryflow.table.<name>`` points to another
    Parquet path, a session catalog table (``catalog:<table>``) or a JDBC table
    (``database:<table>``).
    """
    source_df = _read_source_table(spark, data_dir, name)
    schema = StructType.fromDDL(SCHEMAS[name])
    source_columns = {column.lower() for column in source_df.columns}
    if missing := [column for column in schema.names if column not in source_columns]:
        raise MissingColumnError(f"table {name} lacks the columns {', '.join(missing)}")
    return cast_to_schema(source_df, schema)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables and return them in the given order."""
    return [read_table(spark, data_dir, name) for name in names]
