"""Test small inputs against hand-computed results, mostly at boundary conditions."""

from datetime import date

import pytest

from gantryflow.catalog import entry_points
from tests.support import at, passage, to_payload, sorted_rows, task, write_tables

HOUR, DAY = 3600, 86_400


@pytest.fixture
def answer(spark, tmp_path):
    def run_query(name: str, **tables: list[tuple]) -> list[tuple]:
        return sorted_rows(
            entry_points()[name](spark, write_tables(tmp_path, **tables))
        )

    return run_query


def test_speed_bias_distinguishes_biased_camera_from_rush_hour_traffic(answer):
    speeds = [("fast", 0, 92), ("right", 0, 80), ("right", 5, 20), ("rush", 5, 20)]
    rows = [
        passage("A", "1", h * HOUR, camera_id=c, speed=str(kmh)) for c, h, kmh in speeds
    ]
    assert answer("camera_speed_bias", passages=rows * 30) == [
        ("1", "fast", 30, 12.0),
        ("1", "right", 60, -6.0),
        ("1", "rush", 30, 0.0),
    ]


def test_flags_camera_with_20_percent_drift_as_miscalibrated(answer):
    def make_passages(**factors: float) -> list[tuple]:
        speeds = [
            (camera, round(kmh * scale))
            for camera, scale in factors.items()
            for kmh in (50, 60)
        ]
        return [
            passage("A", "1", camera_id=camera, speed=str(kmh))
            for camera, kmh in speeds
        ] * 20

    baseline_rows = make_passages(drifted=1, steady=1)
    audit_rows = make_passages(drifted=1.2, steady=1)
    actual = answer(
        "camera_speed_drift", passages=baseline_rows, audit_passages=audit_rows
    )
    assert [
        (camera, factor, is_miscalibrated)
        for _, camera, _, factor, _, is_miscalibrated in actual
    ] == [
        ("drifted", 1.2, True),
        ("steady", 1.0, False),
    ]


def test_distinguishes_clock_skew_from_network_latency(answer):
    delays = [("ahead", -61), ("ahead", -60), ("slow", 0), ("slow", 600), ("slow", 601)]
    feed = [
        (n, "north", at(delay), to_payload(passage("A", "1", camera_id=camera)))
        for n, (camera, delay) in enumerate(delays)
    ]
    assert answer("camera_punctuality", passage_feed=feed) == [
        ("1", "ahead", 2, 0, 1, -61.0, -60.0),
        ("1", "slow", 3, 1, 0, 0.0, 601.0),
    ]


def test_overnight_stations_exclude_long_daytime_stays(answer):
    rows = [passage("A", "work", day * DAY - 4 * HOUR) for day in range(4)]
    rows += [
        passage("A", s, n * DAY + 8 * HOUR)
        for n, s in enumerate(["home", "bar", "home"])
    ]
    assert answer("overnight_stations", passages=rows) == [("A", "home", 2, 3)]


def test_plate_counts_as_new_only_at_first_sighting(answer):
    rows = [
        passage("A", "gate"),
        passage("B", "gate", 1),
        *(passage(c, "mid", DAY) for c in "AC"),
    ]
    assert answer("first_seen_cars", passages=rows, vehicles=[("A",), ("C",)]) == [
        (date(2024, 2, 20), "gate", 2, 1),
        (date(2024, 2, 21), "mid", 1, 0),
    ]


def test_outage_requires_gap_longer_than_one_day(answer):
    rows = [passage("A", "1", seconds) for seconds in (0, DAY, 2 * DAY + 1)]
    rows += [
        passage("A", "1", seconds, camera_id="other") for seconds in (DAY, DAY + 1)
    ]
    assert answer("camera_outages", passages=rows, camera_registry=[("1", "11")]) == [
        ("1", "11", at(DAY), at(2 * DAY + 1), DAY + 1, 1)
    ]


def test_peak_hour_uses_earliest_window_with_exclusive_end(answer):
    rows = [passage("A", "1", seconds) for seconds in (0, HOUR, HOUR + 299, 3 * HOUR)]
    expected_peak = ("1", date(2024, 2, 20), 4, at(300), 2, 0.5)
    assert answer("station_peak_hour", passages=rows) == [expected_peak]


def test_route_funnel_allows_detours_and_gap_of_exactly_30_minutes(answer):
    rows = [passage(car, "1") for car in "ABCD"] + [passage("A", "detour", 5)]
    rows += [passage("A", "2", 1800), passage("B", "2", 1801), passage("C", "2", 0)]
    funnel_task = task(1, "route_conversion", roadFlow="1,2")
    assert answer("timed_route_funnel", passages=rows, job_tasks=[funnel_task]) == [
        (1, 1, "1", 4, None),
        (1, 2, "2", 1, 0.25),
    ]


def test_followers_pass_1_to_300_seconds_after_watchlisted_car(answer):
    gap_by_car = {
        "wanted": 0,
        "ahead": -1,
        "abreast": 0,
        "close": 1,
        "far": 300,
        "too far": 301,
    }
    rows = [
        passage(car, str(n), 1000 * n + gap)
        for car, gap in gap_by_car.items()
        for n in range(3)
    ]
    assert answer(
        "watchlist_followers", passages=rows, watchlist=[(at(0), "wanted")]
    ) == [
        ("wanted", 1, "close", 3, 3),
        ("wanted", 2, "far", 3, 3),
    ]


def test_companions_are_other_cars_within_five_minutes(answer):
    sightings = [("B", 0), ("A", 0), ("A", 0), ("C", 300), ("C", 301)]
    rows = [passage(car, "1", seconds) for car, seconds in sightings]
    assert answer("passage_companion_counts", passages=rows) == [
        ("1", at(0), "A", 2, None, None),
        ("1", at(0), "B", 2, None, None),
        ("1", at(300), "C", 2, "A", 300),
        ("1", at(301), "C", 0, None, None),
    ]


def test_station_search_matches_timestamp_with_multi_day_hour_overflow(answer):
    row = passage("A", "1", action_time="2024-02-16 99:30:00")
    time_range = {"startDate": "2024-02-20 03:00:00", "endDate": "2024-02-19 28:00:00"}
    search_task = task(1, "station_search", monitorIds="1", **time_range)
    assert answer("station_time_search", passages=[row], job_tasks=[search_task]) == [
        (1, *row)
    ]
