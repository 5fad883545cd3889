"""Tests that approximate aggregations stay within their error bounds."""

from bisect import bisect_left, bisect_right
from itertools import combinations

import pytest

from gantryflow.plain_sql import load_statement
from gantryflow.plans import estimates
from tests.support import run_sql


@pytest.fixture(params=["odd_dir", "sample_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_distinct_cars_within_tolerance_at_every_grain(spark, data_dir):
    exact_rows = run_sql(
        data_dir,
        """SELECT monitor_id, action_date, count(*) AS passages, count(DISTINCT car) AS cars
           FROM passages WHERE car <> '' AND monitor_id <> '' AND action_date <> ''
           GROUP BY CUBE (monitor_id, action_date)""",
    ).to_pylist()
    rows = estimates.approx_distinct_cars(spark, data_dir).collect()
    estimates_by_key = {(row.monitor_id, row.action_date): row for row in rows}
    assert len(rows) == len(exact_rows)
    for expected in exact_rows:
        row = estimates_by_key[expected["monitor_id"], expected["action_date"]]
        assert row.passage_count == expected["passages"]
        assert row.approx_cars == pytest.approx(expected["cars"], rel=0.05, abs=2)


def test_approx_speed_percentiles_are_observed_values_within_rank_error(
    spark, data_dir
):
    groups = run_sql(
        data_dir,
        f"""SELECT road_id, hour(t) AS hour, list(kmh ORDER BY kmh) AS speeds
            FROM ({load_statement("typed_passages")})
            WHERE t IS NOT NULL AND kmh >= 0 AND road_id <> '' GROUP BY ALL""",
    ).to_pylist()
    speeds_by_key = {
        (group["road_id"], group["hour"]): group["speeds"] for group in groups
    }
    for row in estimates.approx_speed_percentiles(spark, data_dir).collect():
        speeds = speeds_by_key.pop((row.road_id, row.hour_of_day))
        assert row.readings == len(speeds)
        for quantile, speed in [(0.5, row.p50), (0.85, row.p85), (0.95, row.p95)]:
            assert speed in speeds
            assert bisect_left(speeds, speed) <= (quantile + 0.01) * len(speeds) + 1
            assert bisect_right(speeds, speed) >= (quantile - 0.01) * len(speeds) - 1
    assert not speeds_by_key


def test_approx_area_overlap_within_tolerance_for_all_pairs(spark, data_dir):
    areas = run_sql(
        data_dir,
        """SELECT area_id, list(car) AS cars FROM passages SEMI JOIN areas USING (area_id)
           WHERE car <> '' GROUP BY area_id ORDER BY area_id""",
    ).to_pylist()
    cars_by_area = {area["area_id"]: set(area["cars"]) for area in areas}
    rows = sorted(estimates.approx_area_overlap(spark, data_dir).collect())
    assert [row[:2] for row in rows] == list(combinations(cars_by_area, 2))
    for a, b, union_count, intersection_count in rows:
        tolerance = max(0.05 * len(cars_by_area[a] | cars_by_area[b]), 3)
        assert union_count == pytest.approx(
            len(cars_by_area[a] | cars_by_area[b]), abs=tolerance
        )
        assert intersection_count == pytest.approx(
            len(cars_by_area[a] & cars_by_area[b]), abs=tolerance
        )
        assert 0 <= intersection_count <= union_count
