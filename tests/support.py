"""Helpers to build test tables and compare results. All plates, IDs and names are synthetic."""

import json
from collections import Counter
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import udf

from gantryflow.plain_sql import load_statement
from gantryflow.sources.frames import create_literal_df
from gantryflow.sources.tables import PASSAGE_COLUMNS, SCHEMAS, table_path

NOON = datetime(2024, 2, 20, 12)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp_ntz": pa.timestamp("us"),
}


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after noon on the default test date."""
    return NOON + timedelta(seconds=seconds)


def passage(
    car: str | None, station: str | None, seconds: int = 0, **overrides: str | None
) -> tuple:
    """Build a raw passage row, applying ``overrides`` to individual columns."""
    values = {
        "action_date": str(at(seconds).date()),
        "monitor_id": station,
        "camera_id": f"{station}1",
        "car": car,
        "action_time": str(at(seconds)),
        "speed": "50",
        "road_id": "1",
        "area_id": "00",
    } | overrides
    return tuple(values[name] for name in PASSAGE_COLUMNS)


def to_payload(row: Sequence[str | None]) -> str:
    """Serialize a passage row as a tab-separated feed payload."""
    return "\t".join(value or "" for value in row)


def task(
    task_id: int, task_type: str | None, status: str = "new", **params: str
) -> tuple:
    """Build a task row covering all of 2024 unless ``params`` overrides the date range."""
    params = {"startDate": "2024-01-01", "endDate": "2024-12-31"} | params
    return raw_task(
        task_id, task_type, json.dumps({k: [v] for k, v in params.items()}), status
    )


def raw_task(
    task_id: int,
    task_type: str | None,
    raw_params: str | None,
    status: str | None = "new",
) -> tuple:
    """Build a task row using the parameter string verbatim."""
    return (task_id, "test", None, None, None, task_type, status, raw_params)


def make_table_df(
    spark: SparkSession, table: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame from ``rows`` using the input table's schema."""
    return create_literal_df(spark, rows, SCHEMAS[table])


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return a DataFrame with the same rows and an accumulator that counts row reads."""
    read_counter = df.sparkSession.sparkContext.accumulator(0)
    count_read_udf = udf(
        lambda: read_counter.add(1) or True, "boolean"
    ).asNondeterministic()
    return df.where(count_read_udf()), read_counter


def write_rows(path: Path, table: str, rows: Iterable[Sequence]) -> None:
    """Atomically write an input table's rows to a single Parquet file."""
    columns = [column.split() for column in SCHEMAS[table].split(", ")]
    schema = pa.schema([(name, _ARROW_TYPES[data_type]) for name, data_type in columns])
    path.parent.mkdir(parents=True, exist_ok=True)
    temp_path = path.with_name(f"_{path.name}")
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        temp_path,
    )
    temp_path.rename(path)


def write_tables(data_dir: Path, **rows_by_table: Iterable[Sequence]) -> str:
    """Write all input tables to ``data_dir`` and return its path; omitted tables are empty."""
    for table in SCHEMAS:
        write_rows(
            Path(table_path(str(data_dir), table)), table, rows_by_table.get(table, ())
        )
    return str(data_dir)


def collect_row_counts(result: DataFrame | pa.Table, *columns: str) -> Counter:
    """Collect rows into a multiset of tuples, rounding floats to nine significant digits."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    column_values = (
        column.to_pylist()
        for column in (table.select(columns) if columns else table).columns
    )
    return Counter(
        tuple(
            float(f"{value:.9g}") if isinstance(value, float) else value
            for value in row
        )
        for row in zip(*column_values)
    )


def sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return the rows as a sorted list of tuples, with nulls first."""
    rows = collect_row_counts(result, *columns).elements()
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{table_path(data_dir, table)}'"
            )
        return pa.table(connection.sql(query))


def assert_matches_sql(result: DataFrame, query_name: str, data_dir: str) -> int:
    """Assert that columns, types and rows match the named SQL query; return the row count."""
    actual = result.toArrow()
    expected = run_sql(data_dir, load_statement(query_name))
    assert actual.schema.names == expected.schema.names, actual.schema.names
    assert actual.schema.types == expected.schema.types, actual.schema.types
    unexpected = collect_row_counts(actual) - collect_row_counts(expected)
    missing = collect_row_counts(expected) - collect_row_counts(actual)
    assert (
        not unexpected and not missing
    ), f"surplus {list(unexpected)[:3]}, missing {list(missing)[:3]}"
    return actual.num_rows
