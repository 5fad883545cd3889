"""The workload per Spark task stays constant as the number of readings grows."""

import pytest
from pyspark.sql import DataFrameWriter

from gantryflow.catalog import entry_points
from gantryflow.jobs import car_tracking
from gantryflow.jobs.feed_merge import MergedPassages
from gantryflow.jobs.passage_load import PassageStore
from gantryflow.plans import convoys
from gantryflow.sources.frames import create_literal_df
from gantryflow.sources.tables import read_table
from tests.support import (
    assert_matches_sql,
    at,
    make_table_df,
    passage,
    to_payload,
    sorted_rows,
)

AUTO_PARTITIONED_QUERIES = [
    "origin_destination_flows",
    "link_travel_times",
    "daily_flow_refresh",
    "task_runner_resume",
    "track_history_merge",
    "station_missed_reads",
    "repeat_reading_collapse",
    "station_transitions",
    "passage_companion_counts",
    "frequent_routes",
]


@pytest.mark.parametrize("name", AUTO_PARTITIONED_QUERIES)
def test_task_count_scales_with_input_rows(spark, odd_dir, configure, name):
    sc = spark.sparkContext
    default_partitions = max(
        sc.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    configure(
        "rowsPerTask",
        max(
            1,
            read_table(spark, odd_dir, "passages").count() // (6 * default_partitions),
        ),
    )
    sc.setLocalProperty("spark.jobGroup.id", name)
    try:
        assert_matches_sql(entry_points()[name](spark, odd_dir), name, odd_dir)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(name))
    stages = (
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    )
    assert max(stage.numTasks for stage in stages if stage) > 3 * default_partitions


def test_merge_copies_unchanged_passages_without_shuffle(spark, out_dir, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    cars = [f"car{n}" for n in range(60, 0, -1)]
    table = MergedPassages(spark, out_dir)
    table.seed(
        make_table_df(
            spark, "passages", [passage(car, "0001") for car in cars]
        ).coalesce(1)
    )
    corrected_payload = to_payload(passage(cars[0], "0001", speed="70"))
    table.merge(
        make_table_df(spark, "passage_feed", [(1, "cameras", at(5), corrected_payload)])
    )
    rows = table.read().collect()
    assert [row.car for row in rows if row.origin == "kept"] == cars[1:]
    assert [(row.speed, row.origin) for row in rows if row.car == cars[0]] == [
        ("70", "updated")
    ]


def test_load_uses_concurrent_partition_writers_instead_of_sorting(
    spark, out_dir, monkeypatch
):
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    writer_limits = []
    original_parquet = DataFrameWriter.parquet

    def record_limit_and_write(writer, path):
        writer_limits.append(int(spark.conf.get(conf_key)))
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_limit_and_write)
    month_rows = [passage("car", "0001", n % 31 * 86400) for n in range(93)]
    store = PassageStore(spark, out_dir)
    store.load(make_table_df(spark, "passages", month_rows).coalesce(1))
    assert min(writer_limits) > 31 and spark.conf.get(conf_key) == "0"
    assert (
        len(store.typed.read().inputFiles()) == 31 and store.typed.read().count() == 93
    )


def test_latest_visits_preserve_raw_timestamps_without_sorting(spark, capsys):
    # The edge-case timestamps are synthetic; each car's latest visit is listed first.
    times_by_car = {
        "a": ["2024-03-01 01:10:00", "2024-02-29 25:10:00", "2024-02-28 49:10:00"],
        "b": ["2024-02-26 99:59:59", "2024-03-01 03:59:58"],
        "c": ["0001-01-01 24:00:00", "0001-01-01 23:59:59"],
        "d": ["9999-12-31 48:00:01", "1969-12-31 23:59:59"],
    }
    rows = [
        passage(car, "0001", action_time=time)
        for car in times_by_car
        for time in times_by_car[car]
    ]
    visits = car_tracking._get_latest_visits(
        make_table_df(spark, "passages", rows).selectExpr("*", "1 task_id")
    )
    assert sorted_rows(visits, "car", "action_time") == [
        (car, times_by_car[car][0]) for car in times_by_car
    ]
    visits.explain()
    assert "Sort" not in capsys.readouterr().out


def test_convoy_linking_avoids_sort_merge_join_in_light_traffic(
    spark, configure, capsys
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    segment_times = ([2200, 2260], [2500, 2580], [2501, 2602], [2900, 2960])
    rows = [(n, ["0001", "0002"], times) for n, times in enumerate(segment_times)]
    segments = create_literal_df(
        spark, rows, "id long, stretch array<string>, times array<long>"
    )
    links = convoys._link_convoy_segments(segments, 2, 300, 20)
    assert sorted_rows(links, "source", "target") == [(0, 1)]
    links.explain()
    assert "SortMergeJoin" not in capsys.readouterr().out
