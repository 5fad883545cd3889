"""Scratch space in the cluster's shared checkpoint directory, which survives executor loss."""

import tempfile
import uuid
from collections.abc import Callable
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from gantryflow.session import run_concurrently, with_setting
from gantryflow.sources import folders

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="gantryflow-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/gantryflow/{prefix}-{uuid.uuid4().hex}"


def _write_table(rows: DataFrame) -> tuple[DataFrame, Callable[[], object]]:
    spark = rows.sparkSession
    path = new_scratch_path(spark, "step")
    cleanup = folders.make_temporary_folder(spark, path)
    rows.write.mode("append").parquet(path)
    return spark.read.schema(rows.schema).parquet(path), cleanup


def materialize(rows: DataFrame) -> DataFrame:
    """Write the rows to a Parquet table that lasts until the application exits and read it back.

    This truncates the lineage, survives executor loss, and gives Spark accurate size statistics,
    so it only chooses a broadcast join when the data really is small.
    """
    return _write_table(rows)[0]


def materialize_concurrently(
    first_df: DataFrame, *other_dfs: DataFrame
) -> list[DataFrame]:
    """Run ``materialize`` on several independent DataFrames concurrently."""
    actions = (partial(materialize, df) for df in (first_df, *other_dfs))
    return run_concurrently(first_df.sparkSession, *actions)


class Workspace:
    """Tracks a multi-step job's intermediate tables and deletes them when the context exits.

    Each step's shuffle files are cleaned up as soon as its table is written, so peak disk usage
    depends on the largest step rather than on the sum of all steps.
    """

    def __init__(self) -> None:
        self._removers: dict[DataFrame, Callable[[], object]] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self.free(*self._removers)

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize an intermediate table that is only valid inside the context."""
        with with_setting(rows.sparkSession, SHUFFLE_CLEANUP_CONF, "true"):
            table, cleanup = _write_table(rows)
        self._removers[table] = cleanup
        return table

    def result(self, rows: DataFrame) -> DataFrame:
        """Materialize a table that remains available after the context exits."""
        table = self.store(rows)
        del self._removers[table]
        return table

    def free(self, *tables: DataFrame) -> None:
        """Delete the given workspace tables. No later step may read them."""
        for table in tables:
            self._removers.pop(table)()
