"""Test that every query with a reference SQL statement returns the same results as that SQL."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from gantryflow.catalog import entry_points
from gantryflow.operators.timelines import DEFAULT_HOT_KEY_ROWS
from gantryflow.plain_sql import has_statement
from tests.support import assert_matches_sql

HOT_KEY_ROWS_CONF = "spark.gantryflow.hotKeyRows"
QUERIES = entry_points()
QUERIES_WITH_SQL = [name for name in QUERIES if has_statement(name)]

# These queries order rows per car or station and use a separate code path for hot keys.
HOT_KEY_QUERIES = [
    "car_tracking_job",
    "car_trips",
    "cloned_plate_suspects",
    "commuter_routes",
    "frequent_routes",
    "link_travel_times",
    "origin_destination_flows",
    "overnight_stations",
    "passage_companion_counts",
    "passage_gaps",
    "repeat_reading_collapse",
    "route_conversion_job",
    "route_matches_per_car",
    "station_transitions",
    "stream_route_conversion",
    "track_history_merge",
]


@pytest.fixture(scope="class")
def row_counts(request, spark) -> Iterator[dict[str, Future]]:
    """Validate a test class's queries concurrently, since each mostly waits on small tables."""
    data_dir = request.getfixturevalue(request.cls.tables)

    def validate_and_count_rows(name: str) -> int:
        result_df = QUERIES[name](spark, data_dir)
        return (
            assert_matches_sql(result_df, name, data_dir)
            if has_statement(name)
            else result_df.count()
        )

    query_names = [
        t.callspec.params["name"] for t in request.session.items if t.cls is request.cls
    ]
    spark.conf.set(
        HOT_KEY_ROWS_CONF, getattr(request.cls, "hot_key_rows", DEFAULT_HOT_KEY_ROWS)
    )
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {name: pool.submit(validate_and_count_rows, name) for name in query_names}
    spark.conf.unset(HOT_KEY_ROWS_CONF)


class TestOddRows:
    tables = "odd_dir"

    @pytest.mark.parametrize("name", QUERIES_WITH_SQL)
    def test_matches_sql(self, row_counts, name):
        assert row_counts[name].result() > 0


class TestHotKeysSplit:
    tables = "odd_dir"
    hot_key_rows = 30

    @pytest.mark.parametrize("name", HOT_KEY_QUERIES)
    def test_matches_sql(self, row_counts, name):
        assert row_counts[name].result() > 0


class TestSampleCity:
    tables = "sample_dir"

    @pytest.mark.parametrize("name", QUERIES_WITH_SQL)
    def test_matches_sql(self, row_counts, name):
        assert row_counts[name].result() > 0


class TestEmptyTables:
    tables = "empty_dir"

    @pytest.mark.parametrize("name", QUERIES)
    def test_returns_only_fixed_rows(self, row_counts, name):
        expected_counts = {
            "approx_distinct_cars": 1,
            "flow_subtotals": 1,
            "passage_quality_report": 8,
            "station_health_totals": 1,
            "stream_route_conversion": 4,
        }
        assert row_counts[name].result() == expected_counts.get(name, 0)
