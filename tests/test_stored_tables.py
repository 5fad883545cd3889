"""Test that loads and upserts rewrite only affected partitions and recover from interruptions."""

from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from gantryflow.jobs.daily_flow import DailyFlow
from gantryflow.jobs.feed_merge import feed_merge_into_passages
from gantryflow.jobs.passage_load import PassageStore, passage_table_load
from gantryflow.jobs.slots import slot_upsert_merge
from gantryflow.jobs.track_history import track_history_merge
from gantryflow.plain_sql import load_statement
from gantryflow.sources.store import StoredTable, upsert_by
from gantryflow.sources.tables import PASSAGE_COLUMNS, read_table
from tests.support import (
    assert_matches_sql,
    at,
    make_table_df,
    passage,
    collect_row_counts,
    run_sql,
    sorted_rows,
)


def list_parquet_files(directory: str) -> set[Path]:
    return set(Path(directory).rglob("*.parquet"))


def crash_while_replacing_partitions(monkeypatch: pytest.MonkeyPatch) -> None:
    """Make writes fail after deleting existing partition files but before writing new ones."""
    original_write = StoredTable.write

    def fail_on_overwrite(table: StoredTable, rows) -> None:
        existing_files = [
            f
            for part in table.partitions_of(rows)
            for f in list_parquet_files(f"{table.path}/{part}")
        ]
        for file in existing_files:
            file.unlink()
        if existing_files:
            raise ConnectionError("cut off")
        original_write(table, rows)

    monkeypatch.setattr(StoredTable, "write", fail_on_overwrite)


@pytest.mark.parametrize("job", [slot_upsert_merge, track_history_merge])
def test_interrupted_upsert_recovers_on_rerun(spark, odd_dir, out_dir, job):
    with pytest.MonkeyPatch.context() as patch, pytest.raises(ConnectionError):
        crash_while_replacing_partitions(patch)
        job(spark, odd_dir, out_dir)
    assert_matches_sql(job(spark, odd_dir, out_dir), job.__name__, odd_dir)


def test_interrupted_feed_merge_recovers_on_rerun(spark, odd_dir, out_dir):
    with pytest.MonkeyPatch.context() as patch, pytest.raises(ConnectionError):
        crash_while_replacing_partitions(patch)
        feed_merge_into_passages(spark, odd_dir, out_dir)
    expected = run_sql(odd_dir, load_statement("feed_merge_into_passages"))
    merged_df = feed_merge_into_passages(spark, odd_dir, out_dir)
    assert collect_row_counts(merged_df, *PASSAGE_COLUMNS) == collect_row_counts(
        expected, *PASSAGE_COLUMNS
    )


def test_interrupted_upsert_is_not_replayed_after_partition_overwrite(spark, out_dir):
    table = StoredTable(spark, out_dir, "id bigint, part int", ("part",))
    initial_df, updates_df, replacement_df = (
        spark.range(n, n + 1).selectExpr("id", "0 AS part") for n in range(3)
    )
    table.write(initial_df)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(ConnectionError):
        crash_while_replacing_partitions(patch)
        table.upsert(updates_df, upsert_by("id"))
    table.replace(replacement_df, ["part=0"])
    table.upsert(replacement_df, upsert_by("id"))
    assert sorted_rows(table.read()) == [(2, 0)]


def test_reload_overwrites_only_affected_date_in_typed_and_quarantine_tables(
    spark, out_dir
):
    store = PassageStore(spark, out_dir)
    invalid_next_day_row = passage("B", "0001", 86_400, speed="+x")
    store.load(
        make_table_df(
            spark,
            "passages",
            [
                passage("A", "0001", speed="?"),
                passage("B", "0001", 86_400),
                invalid_next_day_row,
            ],
        )
    )
    next_day_files = list_parquet_files(f"{store.typed.path}/filed_under=2024-02-21")
    store.load(make_table_df(spark, "passages", [passage("A", "0001", speed="+61")]))

    assert sorted_rows(store.typed.read(), "car", "action_time", "speed") == [
        ("A", at(0), 61),
        ("B", at(86_400), 50),
    ]
    assert sorted_rows(store.quarantine.read()) == [
        (*invalid_next_day_row, "bad_speed", "2024-02-21")
    ]
    assert next_day_files and next_day_files <= list_parquet_files(store.typed.path)


def test_load_fails_on_missing_column(spark, tmp_path, out_dir):
    pq.write_table(
        pa.table({name: ["x"] for name in PASSAGE_COLUMNS[:-1]}),
        tmp_path / "passages.parquet",
    )
    with pytest.raises(ValueError, match="passages lacks the columns area_id"):
        passage_table_load(spark, str(tmp_path), out_dir)


def test_reads_table_from_catalog(spark, empty_dir, configure):
    districts_df = spark.sql("SELECT 'North' AS AREA_NAME, 7 AS area_id, 0 AS other")
    districts_df.createOrReplaceTempView("districts")
    configure("table.areas", "catalog:districts")
    assert sorted_rows(read_table(spark, empty_dir, "areas")) == [("7", "North")]


def test_late_load_is_idempotent_and_rewrites_only_affected_partitions(spark, out_dir):
    flow = DailyFlow(spark, out_dir)
    flow.apply_load(
        1,
        make_table_df(
            spark, "passages", [passage("A", "0001"), passage("A", "0001", 86_400)]
        ),
    )
    next_day_files = list_parquet_files(f"{out_dir}/daily_flow/flow_date=2024-02-21")
    for _ in range(2):
        flow.apply_load(
            2,
            make_table_df(
                spark, "passages", [passage("A", "0001"), passage(None, "0001")]
            ),
        )

    assert sorted_rows(flow.read()) == [
        ("0001", date(2024, 2, 20), 3, 1, True),
        ("0001", date(2024, 2, 21), 1, 1, False),
    ]
    assert next_day_files and next_day_files <= list_parquet_files(
        f"{out_dir}/daily_flow"
    )
