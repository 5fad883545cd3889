"""Shared entry points and result storage for the five task jobs."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from gantryflow.sources.frames import schema_to_ddl
from gantryflow.sources.scratch import new_scratch_path
from gantryflow.sources.store import StoredTable
from gantryflow.sources.tables import read_table
from gantryflow.sources.tasks import (
    Task,
    join_passages_to_tasks,
    require_task,
    valid_tasks,
)


@dataclass(frozen=True)
class TaskRun:
    """Context for one job run over a batch of tasks of the same type that share input scans.

    ``input_rows`` maps task ids to their precomputed passage counts, where available.
    """

    spark: SparkSession
    data_dir: str
    out_dir: str
    tasks: Sequence[Task]
    run_date: date = field(default_factory=date.today)
    input_rows: Mapping[int, int] = field(default_factory=dict)

    @property
    def row_count(self) -> int | None:
        """The number of rows that ``passages`` returns, or None if unknown."""
        counts = [self.input_rows.get(task.task_id) for task in self.tasks]
        return None if None in counts else sum(counts)

    @property
    def partitions(self) -> list[str]:
        """The partitions that hold these tasks' rows in every result table."""
        return [f"task_id={task.task_id}" for task in self.tasks]

    def read(self, name: str) -> DataFrame:
        """Read an input table by name."""
        return read_table(self.spark, self.data_dir, name)

    def passages(self) -> DataFrame:
        """Return the passages in each task's date range, tagged with ``task_id``."""
        return join_passages_to_tasks(self.read("passages"), self.tasks)

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite these tasks' partitions of a result table and read them back."""
        schema = schema_to_ddl(df.schema)
        table = StoredTable(self.spark, f"{self.out_dir}/{name}", schema, ("task_id",))
        table.replace(df, self.partitions)
        return table.read(self.partitions)


@dataclass(frozen=True)
class TaskJob:
    """A job for one task type. ``run`` writes all its result tables and returns the main one."""

    task_type: str
    run: Callable[[TaskRun], DataFrame]

    def run_task(
        self, spark: SparkSession, data_dir: str, out_dir: str, task_id: int
    ) -> DataFrame:
        """Run one task; an unknown or invalid task raises ``TaskError`` and writes nothing."""
        task = require_task(
            read_table(spark, data_dir, "job_tasks"), task_id, self.task_type
        )
        return self.run(TaskRun(spark, data_dir, out_dir, [task]))

    def run_all(
        self, spark: SparkSession, data_dir: str, out_dir: str | None = None
    ) -> DataFrame:
        """Run every valid task of this type. ``out_dir`` defaults to a new scratch directory."""
        tasks = valid_tasks(read_table(spark, data_dir, "job_tasks"), self.task_type)
        return self.run(
            TaskRun(
                spark,
                data_dir,
                out_dir or new_scratch_path(spark, self.task_type),
                tasks,
            )
        )
