"""Result storage in plain partitioned Parquet tables, with idempotent writes for safe reruns."""

import json
from collections.abc import Callable, Iterable
from contextlib import suppress
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, concat, concat_ws, lit
from pyspark.sql.types import StructType

from gantryflow.session import with_setting
from gantryflow.sources import folders
from gantryflow.sources.frames import create_literal_df, cast_to_schema

Merge = Callable[[DataFrame, DataFrame], DataFrame]

# A task writes up to this many partitions concurrently, then falls back to sorting remaining rows.
MAX_OPEN_WRITERS_CONF = ("spark.sql.maxConcurrentOutputFileWriters", "48")


def upsert_by(*keys: str) -> Merge:
    """Return a merge function that inserts updates, replacing target rows with the same key."""
    return lambda target, updates: target.join(updates, list(keys), "anti").unionByName(
        updates
    )


@dataclass(frozen=True)
class ProgressCheckpoint:
    """A small key-value checkpoint that records a job's progress.

    Writes alternate between two files, so an interrupted write leaves the previous version intact.
    """

    spark: SparkSession
    path: str

    def read(self) -> dict:
        """Return the latest values, or an empty dict if nothing has been written."""
        return self._newest()[1]

    def write(self, values: dict) -> None:
        """Replace all values."""
        version = self._newest()[0] + 1
        folders.write_text_file(
            self.spark, f"{self.path}/{version % 2}", json.dumps([version, values])
        )

    def update(self, **values: object) -> None:
        """Update the given keys and keep the rest."""
        self.write(self.read() | values)

    def _newest(self) -> list:
        entries = [[0, {}]]
        for slot in (0, 1):
            with suppress(json.JSONDecodeError):
                entries.append(
                    json.loads(
                        folders.read_text_file(self.spark, f"{self.path}/{slot}") or ""
                    )
                )
        return max(entries, key=lambda entry: entry[0])


@dataclass(frozen=True)
class StoredTable:
    """A Parquet table with Hive-style partitioning. Supports only one writer at a time.

    Partitions are identified by relative path, e.g. ``task_id=3`` or ``task_id=3/day=2024-02-19``.
    Partition values must be non-null numbers, dates or strings that need no escaping in a path.
    """

    spark: SparkSession
    path: str
    schema: str
    partition_by: tuple[str, ...]

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the whole table or only the given partitions. Missing paths are treated as empty."""
        paths = (
            [self.path]
            if partitions is None
            else [f"{self.path}/{p}" for p in partitions]
        )
        paths = [path for path in paths if folders.exists(self.spark, path)]
        if not paths:
            return create_literal_df(self.spark, [], self.schema)
        df = (
            self.spark.read.schema(self.schema)
            .option("basePath", self.path)
            .parquet(*paths)
        )
        return df.select(*StructType.fromDDL(self.schema).names)

    def write(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        self._save(df, self.path, "dynamic")

    def append(self, df: DataFrame) -> None:
        """Append rows as new files."""
        self.finish_rewrite()
        self._writer(df).mode("append").parquet(self.path)

    def replace(self, df: DataFrame, partitions: Iterable[str]) -> None:
        """Overwrite the given partitions with ``df``, truncating those it has no rows for."""
        self.finish_rewrite()
        self._replace(df, partitions)

    def rewrite(
        self,
        partitions: Iterable[str],
        transform: Callable[[DataFrame], DataFrame],
        compact: bool = True,
    ) -> None:
        """Rewrite the given partitions by applying ``transform`` to their existing rows.

        The output is fully staged before anything is overwritten, and an interrupted rewrite is
        completed by the next update, so a failure at any point loses no data.
        ``compact`` reduces the number of files at the cost of shuffling all rewritten rows.
        """
        self.finish_rewrite()
        if partitions := sorted(partitions):
            df = transform(self.read(partitions))
            self._save(
                self._clustered(df) if compact else df, self._staging.path, "static"
            )
            self._staged.write({"partitions": partitions})
            self.finish_rewrite()

    def finish_rewrite(self) -> None:
        """Commit the staged rewrite, if one is pending."""
        if partitions := self._staged.read().get("partitions"):
            self._replace(self._staging.read(), partitions)
            self._staged.write({})

    def upsert(self, updates: DataFrame, merge: Merge, compact: bool = True) -> None:
        """Rewrite the partitions affected by ``updates`` with ``merge(existing rows, updates)``.

        ``merge`` must be idempotent: applying the same updates twice must produce the same rows.
        """
        self.finish_rewrite()
        affected = (
            self.partitions_of(updates) if folders.exists(self.spark, self.path) else []
        )
        if to_rewrite := [
            partition for partition in affected if self.partitions(partition)
        ]:
            self.rewrite(to_rewrite, lambda target: merge(target, updates), compact)
        else:
            self.write(self._clustered(merge(self.read([]), updates)))

    def partitions(self, prefix: str = "") -> list[str]:
        """List existing leaf partitions, optionally only those at or below the ``prefix`` path."""
        depth = prefix.count("=")
        if depth == len(self.partition_by):
            return (
                [prefix] if folders.exists(self.spark, f"{self.path}/{prefix}") else []
            )
        names = folders.list_names(
            self.spark, f"{self.path}/{prefix}", f"{self.partition_by[depth]}="
        )
        return [
            leaf
            for name in names
            for leaf in self.partitions(f"{prefix}/{name}".lstrip("/"))
        ]

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the sorted, distinct partition paths for the rows in ``df``."""
        parts = [
            concat(lit(f"{key}="), col(key).cast("string")) for key in self.partition_by
        ]
        return sorted(
            row[0] for row in df.select(concat_ws("/", *parts)).distinct().collect()
        )

    @property
    def _staging(self) -> "StoredTable":
        return StoredTable(
            self.spark, f"{self.path}.staging/rows", self.schema, self.partition_by
        )

    @property
    def _staged(self) -> ProgressCheckpoint:
        return ProgressCheckpoint(self.spark, f"{self.path}.staging/pending")

    def _replace(self, df: DataFrame, partitions: Iterable[str]) -> None:
        leaf_dirs = [
            f"{self.path}/{leaf}"
            for part in partitions
            for leaf in self.partitions(part)
        ]
        old_files = {
            leaf_dir: folders.find_any_file(self.spark, leaf_dir)
            for leaf_dir in leaf_dirs
        }
        self.write(df)
        for leaf_dir, old_file in old_files.items() if self.partition_by else ():
            if old_file is not None and folders.exists(self.spark, old_file):
                self.read([]).drop(*self.partition_by).write.mode("overwrite").parquet(
                    leaf_dir
                )

    def _clustered(self, df: DataFrame) -> DataFrame:
        """Rebalance to avoid small files; Spark still splits large partitions across tasks."""
        return df.hint("rebalance", *self.partition_by)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        typed_df = cast_to_schema(df, StructType.fromDDL(self.schema))
        return typed_df.write.partitionBy(*self.partition_by)

    def _save(self, df: DataFrame, path: str, overwrite_mode: str) -> None:
        writer = self._writer(df).option("partitionOverwriteMode", overwrite_mode)
        with with_setting(df.sparkSession, *MAX_OPEN_WRITERS_CONF):
            writer.mode("overwrite").parquet(path)
