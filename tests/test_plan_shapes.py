"""Test the physical plan properties required for performance at scale."""

import re
from types import SimpleNamespace

import pytest

from gantryflow.catalog import entry_points
from gantryflow.plans.roads import top_roads
from gantryflow.sources.scratch import materialize, get_checkpoint_dir
from gantryflow.sources.tables import read_table, read_tables, table_path
from gantryflow.sources.tasks import Task, join_passages_to_tasks

SINGLE_DAY_TASKS = [
    Task(1, "area_top_roads", {"startDate": "2024-02-20", "endDate": "2024-02-20"})
]


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df) -> str:
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def test_task_scan_pushes_down_date_filter_and_prunes_columns(
    spark, sample_dir, plan_of
):
    passages_df, areas_df = read_tables(spark, sample_dir, "passages", "areas")
    plan = plan_of(
        top_roads(
            join_passages_to_tasks(passages_df, SINGLE_DAY_TASKS), areas_df, ["task_id"]
        )
    )
    assert "GreaterThanOrEqual(action_date,2024-02-20)" in plan
    assert (
        "struct<action_date:string,monitor_id:string,road_id:string,area_id:string>"
        in plan
    )


def test_task_date_filter_prunes_partitions(spark, sample_dir, tmp_path, plan_of):
    passages_df = read_table(spark, sample_dir, "passages").where(
        "action_date LIKE '2024-02-2_'"
    )
    passages_df.write.partitionBy("action_date").parquet(
        table_path(str(tmp_path), "passages")
    )
    result_df = join_passages_to_tasks(
        read_table(spark, str(tmp_path), "passages"), SINGLE_DAY_TASKS
    )
    assert re.search(r"PartitionFilters: .*2024-02-20", plan_of(result_df))
    assert (
        result_df.count()
        == join_passages_to_tasks(passages_df, SINGLE_DAY_TASKS).count()
        > 0
    )


@pytest.mark.parametrize(
    "name", ["car_trips", "passage_gaps", "repeat_reading_collapse"]
)
def test_unskewed_tracks_are_parsed_once_and_shuffled_once(
    spark, sample_dir, plan_of, name
):
    plan = plan_of(entry_points()[name](spark, sample_dir))
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == 1
    assert len(re.findall(r"try_cast\(action_time#\d+ as timestamp_ntz", plan)) == 1


@pytest.mark.parametrize(
    "name",
    [
        "approx_area_overlap",
        "camera_outages",
        "cars_at_two_scenes",
        "following_suspects",
        "misread_plate_matches",
        "passage_companion_counts",
        "vehicle_attribute_search",
    ],
)
def test_range_and_pair_queries_avoid_nested_loop_joins_and_python_udfs(
    spark, odd_dir, plan_of, name
):
    plan = plan_of(entry_points()[name](spark, odd_dir))
    assert not re.search("CartesianProduct|NestedLoop|EvalPython", plan)


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("station_time_search", "GreaterThanOrEqual(action_time"),
        ("car_passage_search", "In(car"),
    ],
)
def test_search_predicates_are_pushed_down(spark, odd_dir, plan_of, name, pushed):
    plan = plan_of(entry_points()[name](spark, odd_dir))
    assert re.search(f"PushedFilters: .*{re.escape(pushed)}", plan)


def test_materialized_hot_keys_avoid_rescanning_source(
    spark, odd_dir, plan_of, configure
):
    configure("hotKeyRows", 30)
    assert (
        plan_of(entry_points()["car_trips"](spark, odd_dir)).count("passages.parquet")
        == 1
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        get_checkpoint_dir(spark).removeprefix("file:") in file for file in files
    )


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
