"""Tests for relational database access, using the embedded database bundled with Spark."""

import pytest

from gantryflow.jobs.car_tracking import car_tracking_job
from gantryflow.sources.database import Database
from gantryflow.sources.tables import read_table
from tests.support import make_table_df, sorted_rows


@pytest.fixture
def database(spark, configure) -> Database:
    isolated_db = Database.from_settings(spark)
    configure("database.url", isolated_db.url)
    return isolated_db


def test_replace_deduplicates_rows_from_task_retries(spark, database, monkeypatch):
    original_write = Database._write

    def write_twice(self, table, df, mode):
        for _ in range(2 if mode == "append" else 1):
            original_write(self, table, df, mode)

    monkeypatch.setattr(Database, "_write", write_twice)
    database.replace("areas", make_table_df(spark, "areas", [("00", None), ("01", "")]))
    assert sorted_rows(database.read("areas")) == [("00", None), ("01", "")]
