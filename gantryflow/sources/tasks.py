"""Task requests, each specifying a job type, a date range and parameters.

A request contains a JSON object of arrays; a parameter's value is the first element of its array.
Requests are validated in Spark. Valid ones are collected to the driver, so their date ranges can
be pushed down to the passages scan as literal filters, and all tasks of a job share one scan.
"""

import json
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    expr,
    flatten,
    from_json,
    lit,
    map_from_arrays,
    try_parse_json,
    when,
)

from gantryflow.sources.scratch import materialize

# Number of requests collected to the driver at a time.
TASKS_PER_PAGE = 2_000

# Maximum number of ranges inlined in a query plan as separate predicates.
MAX_LITERAL_RANGES = 16

DATE_PARAMETERS = ("startDate", "endDate")

# Required parameters for each task type, in addition to the start and end dates.
REQUIRED_PARAMETERS = {
    "station_flow": ("topNum",),
    "car_sampling": ("extractNum",),
    "car_tracking": (),
    "area_top_roads": (),
    "route_conversion": ("roadFlow",),
    "car_search": ("cars",),
    "area_stations": ("areaName",),
    "station_search": ("monitorIds",),
    "vehicle_search": (),
}

# Optional vehicle search parameters, mapped to the vehicle registry columns they filter on.
VEHICLE_PARAMETERS = {
    "plateColor": "plate_color",
    "vehicleType": "vehicle_type",
    "bodyColor": "body_color",
    "brand": "brand",
    "modelName": "model_name",
    "modelYear": "model_year",
}

_COUNT_PATTERN = r"^\d{1,9}\z"
_COUNT_PARAMETERS = ("topNum", "extractNum")
_ALL_PARAMETERS = (
    *DATE_PARAMETERS,
    *(name for names in REQUIRED_PARAMETERS.values() for name in names),
    *VEHICLE_PARAMETERS,
)


class TaskError(ValueError):
    """Raised when a task does not exist, has an unexpected type, or has invalid parameters."""


@dataclass(frozen=True)
class Task:
    """A validated task request. ``params`` contains only the parameters that were provided."""

    task_id: int
    task_type: str
    params: Mapping[str, str]

    @property
    def dates(self) -> tuple[str, str]:
        """The task's start and end dates, as unparsed strings."""
        return self.params["startDate"], self.params["endDate"]

    def number(self, name: str) -> int:
        """Return a count parameter as an integer."""
        return int(self.params[name])

    def items(self, name: str) -> list[str]:
        """Split a comma-separated parameter, preserving whitespace and empty items."""
        return self.params[name].split(",")


def _parse_parameters(json_col: Column) -> Column:
    arrays = from_json(
        json_col, ", ".join(f"{name} array<string>" for name in _ALL_PARAMETERS)
    )
    return when(try_parse_json(json_col).isNotNull(), arrays)


def _validation_error() -> Column:
    """Return a request's first validation error, or null if it is valid."""

    def build_checks(name: str) -> str:
        null_check = f"WHEN {name} IS NULL THEN '{name} is lacking' "
        format_check = f"WHEN {name} NOT RLIKE r'{_COUNT_PATTERN}' THEN '{name} is not one to nine digits' "
        return null_check + format_check if name in _COUNT_PARAMETERS else null_check

    type_cases = " ".join(
        f"WHEN '{task_type}' THEN CASE {''.join(map(build_checks, DATE_PARAMETERS + names))} END"
        for task_type, names in REQUIRED_PARAMETERS.items()
    )
    return expr(f"CASE task_type {type_cases} ELSE 'its type is unknown' END")


def validate_tasks(job_tasks: DataFrame) -> DataFrame:
    """Parse parameters into columns (null if missing) and add validation errors as ``problem``."""
    parsed = job_tasks.withColumn("given", _parse_parameters(col("task_param")))
    param_exprs = (f"get(given.{name}, 0) AS {name}" for name in _ALL_PARAMETERS)
    requests = parsed.selectExpr("task_id", "task_type", "task_status", *param_exprs)
    return requests.withColumn("problem", _validation_error())


def _to_task(request: Row) -> Task:
    params = {
        name: request[name] for name in _ALL_PARAMETERS if request[name] is not None
    }
    return Task(request.task_id, request.task_type, params)


def paginate_rows(df: DataFrame) -> Iterator[list[Row]]:
    """Yield pages of rows using keyset pagination on ``task_id``, which must be unique."""
    remaining_df = df
    while page := remaining_df.orderBy("task_id").take(TASKS_PER_PAGE):
        yield page
        if len(page) < TASKS_PER_PAGE:
            return
        remaining_df = df.where(col("task_id") > page[-1].task_id)


def fetch_tasks(requests: DataFrame) -> Iterator[Task]:
    """Yield a ``Task`` for each valid row from ``validate_tasks``, ordered by ID."""
    for page in paginate_rows(requests.where(col("problem").isNull())):
        yield from map(_to_task, page)


def valid_tasks(job_tasks: DataFrame, task_type: str) -> list[Task]:
    """Return all valid tasks of the given type, regardless of status."""
    return list(
        fetch_tasks(validate_tasks(job_tasks.where(col("task_type") == task_type)))
    )


def require_task(
    job_tasks: DataFrame, task_id: int, task_type: str | None = None
) -> Task:
    """Return the task with the given ID, or raise ``TaskError`` explaining why it cannot run."""
    request = validate_tasks(job_tasks.where(col("task_id") == task_id)).first()
    if request is None:
        raise TaskError(f"there is no task {task_id}")
    if task_type is not None and request.task_type != task_type:
        raise TaskError(
            f"task {task_id} is of type {request.task_type}, not {task_type}"
        )
    if request.problem is not None:
        raise TaskError(f"task {task_id} is invalid: {request.problem}")
    return _to_task(request)


def _nested_literal(value: object, data_type: str) -> Column:
    """Encode a nested value as a single literal, regardless of its size."""
    return from_json(lit(json.dumps(value)), data_type)


def cross_join_tasks(df: DataFrame, tasks: Sequence[Task]) -> DataFrame:
    """Replicate each row once per task, adding a ``task_id`` column."""
    task_ids = _nested_literal([task.task_id for task in tasks], "array<bigint>")
    return df.withColumn("task_id", explode(task_ids))


def build_range_filter(column: str, ranges: Iterable[tuple[str, str]]) -> Column:
    """Build a compact pushdown filter that matches at least the given inclusive string ranges."""
    merged = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        elif start <= end:
            merged.append([start, end])
    group_size = len(merged) // MAX_LITERAL_RANGES + 1
    groups = (
        merged[offset : offset + group_size]
        for offset in range(0, len(merged), group_size)
    )
    return reduce(
        or_, (col(column).between(g[0][0], g[-1][1]) for g in groups), lit(False)
    )


def join_passages_to_tasks(passages: DataFrame, tasks: Sequence[Task]) -> DataFrame:
    """Join passages to tasks by date range, adding ``task_id``. Dates are compared as strings."""
    ids_by_range = defaultdict(list)
    day = col("action_date")
    for task in tasks:
        ids_by_range[task.dates].append(task.task_id)
    passages = passages.where(build_range_filter("action_date", ids_by_range))
    if len(ids_by_range) <= MAX_LITERAL_RANGES:
        empty = array().cast("array<bigint>")
        ids = (
            when(day.between(*r), lit(ids_by_range[r])).otherwise(empty)
            for r in ids_by_range
        )
        return passages.withColumn("task_id", explode(concat(empty, *ids)))
    ranges = _nested_literal(
        [
            {"first": start, "last": end, "ids": task_ids}
            for (start, end), task_ids in ids_by_range.items()
        ],
        "array<struct<first: string, last: string, ids: array<bigint>>>",
    )
    ids = flatten(F.filter(ranges, lambda r: day.between(r["first"], r["last"]))["ids"])
    task_dates = materialize(
        passages.select(day).distinct().withColumn("task_id", explode(ids))
    )
    return passages.join(task_dates, "action_date").select(*passages.columns, "task_id")


def task_count_parameter(tasks: Sequence[Task], name: str) -> Column:
    """Return a column that looks up the named count parameter by each row's ``task_id``."""
    task_ids = _nested_literal([task.task_id for task in tasks], "array<bigint>")
    counts = _nested_literal([task.number(name) for task in tasks], "array<bigint>")
    return map_from_arrays(task_ids, counts)[col("task_id")]
