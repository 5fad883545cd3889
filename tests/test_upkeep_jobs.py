"""Tests for table repair, retention and publishing jobs, and for idempotent reruns."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from gantryflow import cli
from gantryflow.catalog import entry_points
from gantryflow.jobs.passage_repair import passage_repair_job
from gantryflow.jobs.publishing import PublishError, task_results_publish
from gantryflow.jobs.retention import passage_retention_job
from gantryflow.sources.frames import create_literal_df
from gantryflow.sources.store import StoredTable
from gantryflow.sources.tables import read_table
from tests.support import (
    at,
    passage,
    collect_row_counts,
    sorted_rows,
    task,
    write_tables,
)


def test_repairs_use_only_values_from_registries_and_other_readings(
    spark, tmp_path, out_dir
):
    rows = [
        passage(" 岚ａ１ ", "0001", road_id="2", area_id="07"),
        passage("岚b2", "0001", road_id="3", area_id="05"),
        passage("岚c3", None, camera_id="00011", road_id="", area_id=None),
        passage(None, "", camera_id="twice", area_id=None),
    ]
    data_dir = write_tables(
        tmp_path,
        passages=rows,
        vehicles=[("岚A1",), ("岚b2",), ("岚B2",)],
        camera_registry=[
            ("0001", "00011"),
            ("", "00011"),
            ("1", "twice"),
            ("2", "twice"),
        ],
    )
    passage_repair_job(spark, data_dir, out_dir)
    repaired = passage_repair_job(spark, data_dir, out_dir)
    assert sorted_rows(
        repaired, "car", "monitor_id", "road_id", "area_id", "repaired"
    ) == [
        (None, "", "1", None, ""),
        ("岚A1", "0001", "2", "07", "car"),
        ("岚b2", "0001", "3", "05", ""),
        ("岚c3", "0001", "2", "05", "monitor_id,road_id,area_id"),
    ]
    repair_log = spark.read.parquet(f"{out_dir}/repair_log.parquet")
    assert sorted_rows(repair_log, "column_name", "old_value", "new_value") == [
        ("area_id", None, "05"),
        ("car", " 岚ａ１ ", "岚A1"),
        ("monitor_id", None, "0001"),
        ("road_id", "", "2"),
    ]
    assert read_table(spark, out_dir, "passages").count() == 4


def test_retried_purge_counts_rows_once_and_removes_them_from_all_files(
    spark, tmp_path, out_dir, monkeypatch
):
    car_days = [("gone", 0), ("gone", 0), ("wanted", 0), ("gone", 1), ("recent", 6)]
    rows = [passage(car, "0001", 86_400 * day) for car, day in car_days]
    data_dir = write_tables(
        tmp_path / "data", passages=rows, watchlist=[(at(0), "wanted")]
    )
    original_replace = StoredTable._replace

    def fail_on_passages(table, *args):
        if table.path.endswith("retained"):
            raise ConnectionError("the cluster went away")
        original_replace(table, *args)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(StoredTable, "_replace", fail_on_passages)
        passage_retention_job(spark, data_dir, out_dir)
    recent_partition_files = set(
        Path(out_dir, "retained/filed_under=2024-02-26").iterdir()
    )
    assert sorted_rows(passage_retention_job(spark, data_dir, out_dir)) == [
        ("0001", date(2024, 2, 20), 0, 1, 2, 1),
        ("0001", date(2024, 2, 21), 0, 0, 1, 1),
        ("0001", date(2024, 2, 26), 1, 0, 0, 0),
    ]
    assert all(path.exists() for path in recent_partition_files)
    files = Path(out_dir).rglob("*.parquet")
    assert not any(
        "gone" in str(pq.ParquetFile(path).read().to_pylist()) for path in files
    )


def test_publish_updates_existing_tables_and_preserves_other_tasks(
    spark, tmp_path, out_dir
):
    tasks = [
        task(1, "station_flow", topNum="1"),
        task(2, "car_sampling", extractNum="9"),
    ]
    data_dir = write_tables(
        tmp_path / "data",
        passages=[passage("岚A", "0001"), passage("岚A", "0001", 3600)],
        camera_registry=[("0001", "00011")],
        job_tasks=[
            *tasks,
            task(3, "car_tracking"),
            task(4, "car_tracking", endDate="2024-01-01"),
        ],
    )
    tracks_path = f"{out_dir}/published/car_track"
    schema = "track string, car string, task_id bigint, track_date string"
    existing_tracks = create_literal_df(
        spark, [("", "old", 3, None), ("", "other", 9, None)], schema
    )
    existing_tracks.write.parquet(tracks_path)
    assert cli.main(["tasks", "--data", data_dir, "--out", out_dir, "--export"]) == 0
    assert sorted_rows(task_results_publish(spark, data_dir, out_dir)) == [
        (1, "monitor_state", 1),
        (1, "top10_speed_detail", 2),
        (1, "topn_monitor_car_count", 1),
        (1, "topn_monitor_detail_info", 2),
        (2, "car_track", None),
        (2, "random_extract_car", 2),
        (2, "random_extract_car_detail_info", None),
        (3, "car_track", 1),
        (3, "monitor_range_time_car", 1),
        (4, "car_track", 0),
        (4, "monitor_range_time_car", 0),
    ]
    published_tracks = spark.read.parquet(tracks_path)
    assert published_tracks.columns == ["track", "car", "task_id", "track_date"]
    assert sorted_rows(published_tracks, "task_id", "car") == [
        (2, "岚A"),
        (3, "岚A"),
        (9, "other"),
    ]


def test_schema_mismatch_aborts_publish_before_any_write(spark, odd_dir, out_dir):
    spark.range(1).write.parquet(f"{out_dir}/published/car_track")
    with pytest.raises(PublishError, match="car_track"):
        task_results_publish(spark, odd_dir, out_dir)
    assert [path.name for path in Path(out_dir).glob("*/*")] == ["car_track"]


@pytest.mark.parametrize(
    "name", ["approx_distinct_cars", "area_histogram_merge", "car_profile_clusters"]
)
def test_rerun_into_same_output_dir_is_idempotent(spark, odd_dir, out_dir, name):
    first_run, second_run = (
        collect_row_counts(entry_points()[name](spark, odd_dir, out_dir))
        for _ in range(2)
    )
    assert first_run == second_run
