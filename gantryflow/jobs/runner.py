"""Run open task requests, tracking progress in a ledger so that an interrupted run can resume."""

import logging
from collections import Counter
from collections.abc import Mapping
from functools import partial
from itertools import batched
from threading import Lock

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from gantryflow.jobs.car_sampling import CAR_SAMPLING
from gantryflow.jobs.car_tracking import CAR_TRACKING
from gantryflow.jobs.road_reports import AREA_TOP_ROADS, ROUTE_CONVERSION
from gantryflow.jobs.station_flow import STATION_FLOW
from gantryflow.jobs.task_job import TaskJob, TaskRun
from gantryflow.session import run_concurrently
from gantryflow.sources.frames import create_literal_df
from gantryflow.sources.scratch import materialize, new_scratch_path
from gantryflow.sources.store import StoredTable
from gantryflow.sources.tables import read_table
from gantryflow.sources.tasks import (
    TaskError,
    fetch_tasks,
    require_task,
    validate_tasks,
)

log = logging.getLogger(__name__)

JOBS = {
    job.task_type: job
    for job in (
        STATION_FLOW,
        CAR_SAMPLING,
        CAR_TRACKING,
        AREA_TOP_ROADS,
        ROUTE_CONVERSION,
    )
}

# Maximum batch size. Tasks of the same type are run, then recorded in the ledger, as a batch.
TASKS_PER_RUN = 16

_LEDGER_SCHEMA = (
    "task_id bigint, task_type string, start_date string, end_date string, "
    "outcome string, input_rows bigint, problem string"
)


def run_task(
    spark: SparkSession, data_dir: str, out_dir: str, task_id: int
) -> DataFrame:
    """Dispatch one task to the job for its type; raise ``TaskError`` if it cannot be run."""
    task = require_task(read_table(spark, data_dir, "job_tasks"), task_id)
    if task.task_type not in JOBS:
        raise TaskError(
            f"task {task_id} is a search of type {task.task_type}, not a batch job"
        )
    return JOBS[task.task_type].run(TaskRun(spark, data_dir, out_dir, [task]))


def run_open_tasks(
    spark: SparkSession, data_dir: str, out_dir: str, jobs: Mapping[str, TaskJob] = JOBS
) -> DataFrame:
    """Run every open, valid task not yet marked done in the ledger, and return the ledger.

    Other requests are recorded as ``skipped`` (already closed), ``unsupported`` (no batch job) or
    ``rejected``, with the reason in ``problem``. If a job fails, the other jobs still finish before
    the error is raised, and the next run resumes with the remaining tasks.
    """
    ledger = StoredTable(spark, f"{out_dir}/task_ledger", _LEDGER_SCHEMA, ("task_id",))
    done = ledger.read().where(col("outcome") == "done")
    outcome = (
        when(col("task_status") == "done", "skipped")
        .when(col("task_type").isNull() | ~col("task_type").isin(*jobs), "unsupported")
        .when(col("problem").isNotNull(), "rejected")
    )
    requests = validate_tasks(read_table(spark, data_dir, "job_tasks"))
    pending = materialize(
        requests.join(done, "task_id", "anti").withColumn("outcome", outcome)
    )
    accepted = pending.where(col("outcome").isNull())

    excluded = pending.where(col("outcome").isNotNull()).withColumn(
        "input_rows", lit(None)
    )
    ledger.write(
        excluded.withColumnsRenamed({"startDate": "start_date", "endDate": "end_date"})
    )
    input_rows = _count_passages_in_shared_scans(spark, data_dir, out_dir, accepted)
    ledger_lock = Lock()

    def run_job_tasks(job: TaskJob) -> None:
        job_tasks = fetch_tasks(accepted.where(col("task_type") == job.task_type))
        for tasks in batched(job_tasks, TASKS_PER_RUN):
            run = TaskRun(spark, data_dir, out_dir, tasks, input_rows=input_rows)
            job.run(run)
            entries = _build_done_entries(run)
            with ledger_lock:
                ledger.write(entries)
            log.info(
                "finished %s tasks %s", job.task_type, [task.task_id for task in tasks]
            )

    run_concurrently(spark, *(partial(run_job_tasks, job) for job in jobs.values()))
    return ledger.read()


def _count_passages(run: TaskRun) -> dict[int, int]:
    counts = dict(run.passages().groupBy("task_id").count().collect())
    return {task.task_id: counts.get(task.task_id, 0) for task in run.tasks}


def _count_passages_in_shared_scans(
    spark: SparkSession, data_dir: str, out_dir: str, requests: DataFrame
) -> dict[int, int]:
    """Count the passages of each task, sharing scans across task types.

    Tasks with a duplicate id or a failed scan are omitted and counted later by their own run, so
    an unreadable day fails only the jobs that need it.
    """
    counts, id_occurrences = {}, Counter()
    for tasks in batched(fetch_tasks(requests), TASKS_PER_RUN):
        ids = [task.task_id for task in tasks]
        id_occurrences.update(ids)
        try:
            counts |= _count_passages(TaskRun(spark, data_dir, out_dir, tasks))
        except (Py4JJavaError, PySparkException):
            log.warning(
                "could not count the passages of tasks %s together", ids, exc_info=True
            )
    return {
        task_id: count
        for task_id, count in counts.items()
        if id_occurrences[task_id] == 1
    }


def _build_done_entries(run: TaskRun) -> DataFrame:
    counts = _count_passages(run) if run.row_count is None else run.input_rows
    entries = [
        (task.task_id, task.task_type, *task.dates, "done", counts[task.task_id], None)
        for task in run.tasks
    ]
    return create_literal_df(run.spark, entries, _LEDGER_SCHEMA)


def task_runner_resume(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run all open tasks. Pass the ``out_dir`` of an earlier run to resume it."""
    return run_open_tasks(
        spark, data_dir, out_dir or new_scratch_path(spark, "tasks")
    ).drop("problem")
