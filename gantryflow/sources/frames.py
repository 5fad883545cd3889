"""Helpers for creating, casting and caching DataFrames."""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame via Arrow, so it has size statistics and needs no Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def cast_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Select only the schema's columns, in order, and cast them to the declared types."""
    casts = (
        f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema
    )
    return rows.selectExpr(*casts)


def schema_to_ddl(schema: StructType) -> str:
    """Format a schema as a DDL string: ``name type, name type``."""
    return ", ".join(
        f"`{field.name}` {field.dataType.simpleString()}" for field in schema
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within the context. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
