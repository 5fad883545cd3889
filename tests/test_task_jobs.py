"""Tests for task job outputs, error handling and resuming the runner after a failure."""

from collections import Counter
from datetime import date, timedelta
from pathlib import Path

import pytest

from gantryflow import cli
from gantryflow.jobs import runner
from gantryflow.jobs.car_tracking import CAR_TRACKING
from gantryflow.jobs.publishing import task_results_publish
from gantryflow.jobs.road_reports import ROUTE_CONVERSION
from gantryflow.jobs.slots import SlotTable
from gantryflow.jobs.station_flow import STATION_FLOW
from gantryflow.jobs.task_job import TaskJob
from gantryflow.sources.tasks import (
    Task,
    TaskError,
    join_passages_to_tasks,
    valid_tasks,
)
from tests.support import (
    assert_matches_sql,
    with_read_counter,
    make_table_df,
    passage,
    collect_row_counts,
    sorted_rows,
    task,
    write_tables,
)


@pytest.mark.parametrize(
    ("task_id", "reason"),
    [
        (404, "no task 404"),
        (4, "topNum is not one to nine digits"),
        (9, "of type car_tracking"),
    ],
)
def test_invalid_task_raises_descriptive_error_and_writes_nothing(
    spark, odd_dir, out_dir, task_id, reason
):
    with pytest.raises(TaskError, match=reason):
        STATION_FLOW.run_task(spark, odd_dir, out_dir, task_id)
    assert not Path(out_dir).exists()


def test_station_flow_writes_four_tables_and_rerun_overwrites_only_its_partition(
    spark, tmp_path, out_dir
):
    tables = {
        "passages": [
            passage("A", "0001", speed="130"),
            passage("B", "0001", speed="x"),
            passage("A", "rogue"),
        ],
        "camera_registry": [("0001", "00011"), ("0002", "b"), ("0002", "a")],
    }
    tasks = [task(1, "station_flow", topNum="5"), task(2, "station_flow", topNum="5")]
    STATION_FLOW.run_all(
        spark, write_tables(tmp_path / "a", job_tasks=tasks, **tables), out_dir
    )
    empty_range_tasks = [task(2, "station_flow", topNum="5", endDate="2024-01-02")]
    STATION_FLOW.run_task(
        spark,
        write_tables(tmp_path / "b", job_tasks=empty_range_tasks, **tables),
        out_dir,
        2,
    )

    def read_output_rows(table_name: str, *columns: str) -> list[tuple]:
        return sorted_rows(
            spark.read.parquet(f"{out_dir}/{table_name}"), "task_id", *columns
        )

    assert read_output_rows(
        "station_health", "normal_stations", "abnormal_cameras", "abnormal_infos"
    ) == [
        (1, 1, 2, "0002:a,b"),
        (2, 0, 3, "0001:00011~0002:a,b"),
    ]
    assert read_output_rows("top_stations", "monitor_id", "car_count") == [
        (1, "0001", 2)
    ]
    assert read_output_rows("top_station_passages", "car", "speed") == [
        (1, "A", "130"),
        (1, "B", "x"),
    ]
    assert read_output_rows(
        "fastest_passages", "station_place", "monitor_id", "speed"
    ) == [
        (1, 1, "0001", 130),
        (1, 2, "rogue", 50),
    ]


def test_tracking_records_run_date_and_stores_latest_visits_by_slot(
    spark, tmp_path, out_dir
):
    rows = [
        passage("A", "0001", 0),
        passage("A", "0001", 600),
        passage("B", "0001", 899),
        passage("C", "0001", 86_400),
    ]
    wide_range_dir = write_tables(
        tmp_path / "a", passages=rows, job_tasks=[task(1, "car_tracking")]
    )
    narrow_range_dir = write_tables(
        tmp_path / "b",
        passages=rows,
        job_tasks=[task(1, "car_tracking", endDate="2024-02-20")],
    )
    run_date = date.today().isoformat()
    for data_dir in (wide_range_dir, narrow_range_dir):
        CAR_TRACKING.run_task(spark, data_dir, out_dir, 1)

    tracks = spark.read.parquet(f"{out_dir}/car_tracks").collect()
    assert [track.track_date >= run_date for track in tracks] == [True, True]
    assert sorted_rows(SlotTable(spark, out_dir).read(), "range_time", "cars") == [
        (
            "2024-02-20 12:10~2024-02-20 12:15",
            "A=2024-02-20 12:10:00|B=2024-02-20 12:14:59",
        )
    ]


def test_route_conversion_supports_long_routes(spark, tmp_path, out_dir):
    route = [str(station) for station in range(2000)]
    rows = [
        passage(car, station, n)
        for car, end in [("A", 2000), ("B", 1500)]
        for n, station in enumerate(route[:end])
    ]
    data_dir = write_tables(
        tmp_path,
        passages=rows,
        job_tasks=[task(1, "route_conversion", roadFlow=",".join(route))],
    )
    steps = ROUTE_CONVERSION.run_task(spark, data_dir, out_dir, 1)
    assert collect_row_counts(steps, "matches", "rate") == {
        (2, 1.0): 1499,
        (1, 0.5): 1,
        (1, 1.0): 499,
    }


def test_resumed_run_retries_only_unfinished_tasks(spark, odd_dir, out_dir):
    attempts = Counter()

    def instrument_job(job: TaskJob) -> TaskJob:
        def run(task_run):
            attempts[job.task_type] += 1
            result = job.run(task_run)
            if job.task_type == "area_top_roads" and attempts[job.task_type] == 1:
                raise ConnectionError("the cluster went away")
            return result

        return TaskJob(job.task_type, run)

    jobs = {name: instrument_job(job) for name, job in runner.JOBS.items()}
    with pytest.raises(ConnectionError):
        runner.run_open_tasks(spark, odd_dir, out_dir, jobs)
    completed_tasks = spark.read.parquet(f"{out_dir}/task_ledger").where(
        "outcome = 'done'"
    )
    assert {row.task_type for row in completed_tasks.collect()} == set(jobs) - {
        "area_top_roads"
    }

    ledger = runner.run_open_tasks(spark, odd_dir, out_dir, jobs)
    assert_matches_sql(ledger.drop("problem"), "task_runner_resume", odd_dir)
    assert ledger.where("task_id = 20").first().problem == "roadFlow is lacking"
    assert attempts == dict.fromkeys(jobs, 1) | {"area_top_roads": 2}
    rows_per_rank = collect_row_counts(
        spark.read.parquet(f"{out_dir}/area_top_roads"), "task_id", "area_id", "place"
    )
    assert set(rows_per_rank.values()) == {1}


def test_published_tasks_share_passage_scans(spark, tmp_path, out_dir, configure):
    rows = [
        passage(car, station, 60 * n) for car in "AB" for n, station in enumerate("123")
    ]
    passages, read_counter = with_read_counter(make_table_df(spark, "passages", rows))
    passages.createOrReplaceTempView("counted_passages")
    configure("table.passages", "catalog:counted_passages")
    tasks = [
        task(1, "station_flow", topNum="1"),
        task(2, "car_sampling", extractNum="9"),
        task(3, "car_tracking"),
    ]
    data_dir = write_tables(
        tmp_path / "data", camera_registry=[("1", "11")], job_tasks=tasks
    )
    assert task_results_publish(spark, data_dir, out_dir).count() == 9
    # One scan for the ledger, two for sampling, and three each for flow and tracking.
    assert read_counter.value == 9 * len(rows)


def test_station_flow_matches_standalone_reports_on_edge_cases(
    spark, tmp_path, out_dir
):
    # The malformed speeds are synthetic test data.
    speeds = [None, "", "N/A", "-1", "0", "59", "60", "90", "+120", "99999999999"]
    stations = [None, "", *"1234567"]
    rows = [
        passage(car, station, speed=speed, camera_id=camera)
        for n, station in enumerate(stations)
        for speed in speeds[: n + 2]
        for car, camera in [("A", "a"), ("A", "a"), (None, None), ("", "")]
    ]
    rows += [passage("B", "1", speed="x")] * 40
    registry = [
        ("1", "a"),
        ("1", "a"),
        ("1", "b"),
        ("2", "a"),
        ("3", None),
        (None, "a"),
    ]
    data_dir = write_tables(
        tmp_path / "data",
        passages=rows,
        camera_registry=[*registry, ("7", "a"), ("8", "a")],
        job_tasks=[task(1, "station_flow", topNum="2")],
    )
    ranking = STATION_FLOW.run_task(spark, data_dir, out_dir, 1)
    assert sorted_rows(ranking, "place", "monitor_id", "car_count") == [
        (1, "1", 56),
        (2, "7", 40),
    ]

    def read_task_output(table_name: str):
        return spark.read.parquet(f"{out_dir}/{table_name}/task_id=1")

    assert_matches_sql(
        read_task_output("station_health"), "station_health_totals", data_dir
    )
    assert_matches_sql(
        read_task_output("fastest_passages"), "fastest_ten_passages", data_dir
    )
    expected_counts = Counter(row[:7] for row in rows if row[1] in ("1", "7"))
    assert (
        collect_row_counts(read_task_output("top_station_passages")) == expected_counts
    )


NOOP_JOBS = {
    name: TaskJob(name, lambda run: None) for name in ("car_tracking", "area_top_roads")
}


def test_ledger_row_counts_handle_nulls_empty_ranges_and_duplicate_ids(
    spark, tmp_path, out_dir
):
    rows = [
        passage(None, None),
        passage(None, None),
        passage("A", "1", action_date=None),
    ]
    tasks = [
        task(1, "car_tracking"),
        task(2, "car_tracking", endDate="2023-01-01"),
        task(3, "area_top_roads"),
    ]
    duplicate_id_tasks = [task(4, "car_tracking"), task(4, "area_top_roads")]
    for name, task_rows in [("first", tasks), ("then", duplicate_id_tasks)]:
        data_dir = write_tables(tmp_path / name, passages=rows, job_tasks=task_rows)
        ledger = runner.run_open_tasks(spark, data_dir, out_dir, NOOP_JOBS)
    assert sorted_rows(ledger, "task_id", "input_rows") == [
        (1, 2),
        (2, 0),
        (3, 2),
        (4, 2),
    ]


def test_corrupt_partition_fails_only_the_job_that_reads_it(
    spark, tmp_path, out_dir, configure
):
    passages_dir = tmp_path / "days"
    passages = make_table_df(
        spark, "passages", [passage("A", "1"), passage("A", "1", 86_400)]
    )
    passages.write.partitionBy("action_date").parquet(str(passages_dir))
    # The corrupt file is synthetic test data.
    (passages_dir / "action_date=2024-02-21" / "damaged.parquet").write_text(
        "no Parquet file"
    )
    configure("table.passages", passages_dir)
    tasks = [task(1, "car_tracking", endDate="2024-02-20"), task(2, "area_top_roads")]
    data_dir = write_tables(tmp_path / "data", job_tasks=tasks)
    with pytest.raises(Exception, match="damaged.parquet"):
        runner.run_open_tasks(spark, data_dir, out_dir, NOOP_JOBS)
    ledger = spark.read.parquet(f"{out_dir}/task_ledger")
    assert sorted_rows(ledger, "task_id", "outcome", "input_rows") == [(1, "done", 1)]


def test_valid_tasks_paginates_through_all_tasks(spark):
    job_tasks = make_table_df(
        spark, "job_tasks", [task(n, "car_tracking") for n in range(10_001)]
    )
    assert [
        valid_task.task_id for valid_task in valid_tasks(job_tasks, "car_tracking")
    ] == list(range(10_001))


def test_join_on_many_date_ranges_stays_within_codegen_limits(spark, configure):
    configure("spark.sql.codegen.fallback", "false")
    days = [str(date(2022, 1, 1) + timedelta(n)) for n in range(3010)]
    ranges = [(days[3 * n], days[3 * n + n % 5]) for n in range(1000)]
    tasks = [
        Task(n, "car_tracking", {"startDate": start, "endDate": end})
        for n, (start, end) in enumerate(ranges)
    ]
    passages = make_table_df(
        spark, "passages", [passage("A", "1", action_date=day) for day in days[::7]]
    )
    assert sorted_rows(
        join_passages_to_tasks(passages, tasks), "task_id", "action_date"
    ) == [
        (n, day)
        for n, (start, end) in enumerate(ranges)
        for day in days[::7]
        if start <= day <= end
    ]


def test_cli_runs_tasks_and_reports(spark, odd_dir, out_dir, tmp_path, capsys):
    dir_args = ["--data", odd_dir, "--out", out_dir]
    assert cli.main(["task", "11", *dir_args]) == 0
    assert "D LEVEL" in capsys.readouterr().out
    assert cli.main(["task", "13", *dir_args]) == 1
    assert "startDate is lacking" in capsys.readouterr().err
    assert (
        cli.main(["run", "station_flow", *dir_args, "--save", str(tmp_path / "saved")])
        == 0
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "saved")), "station_flow", odd_dir
    )
    assert cli.main(["list"]) == 0
    assert "live_road_job" in capsys.readouterr().out
