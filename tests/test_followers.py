"""Tests for follower detection: scan counts and edge-case handling."""

import random
from dataclasses import replace

import pytest

from gantryflow.operators.meetings import Meetings
from gantryflow.operators.readings import sightings
from gantryflow.plans.companions import (
    find_following_pairs,
    rank_followers,
    watchlist_followers,
)
from tests.support import (
    assert_matches_sql,
    at,
    with_read_counter,
    make_table_df,
    passage,
    sorted_rows,
    write_tables,
)

BACKGROUND_TRAFFIC = [passage(f"car{n}", "bridge", 7200 + n) for n in range(60)]


def make_trip_passages(
    car: str | None, start: int, stations=("a", "b", "bridge"), **overrides
) -> list[tuple]:
    """Build one passage per station for a car, at one-hour intervals."""
    return [
        passage(car, station, start + 3600 * n, **overrides)
        for n, station in enumerate(stations)
    ]


# The malformed values are synthetic test data.
EDGE_CASE_ROWS = [
    *make_trip_passages("lead", 299) * 2,
    *make_trip_passages("near", 599) * 2,
    *make_trip_passages("far", 900),
    *make_trip_passages("turns off", 300, ["a", "b", None, ""]),
    passage("turns off", "bridge", 86_400),
    *make_trip_passages("lead", 299, ["a", "b", None, ""]),
    *make_trip_passages(None, 300),
    *make_trip_passages("", 300),
    *make_trip_passages("untimed", 300, action_time=None),
    *make_trip_passages("untimed", 300, action_time="2024-02-20 12:05"),
]


def test_pair_search_scans_stays_at_most_once_per_step(spark):
    rows = [
        *BACKGROUND_TRAFFIC,
        *make_trip_passages("A", 0),
        *make_trip_passages("B", 10),
    ]
    meetings = Meetings.of(sightings(make_table_df(spark, "passages", rows)))
    stays_df, read_counter = with_read_counter(meetings.stays)
    pairs_df = replace(meetings, stays=stays_df).pairs(3)
    assert [tuple(pair) for pair in pairs_df.collect()] == [
        ("A", "B", ["a", "b", "bridge"])
    ]
    # One scan each: hot stations, multi-station cars, hot periods, candidate pairs and pair lookup.
    assert read_counter.value <= 5 * len(rows)


@pytest.mark.parametrize("crowd", [[], BACKGROUND_TRAFFIC])
def test_following_pairs_ignore_duplicate_and_invalid_rows(spark, crowd):
    pairs_df = find_following_pairs(
        make_table_df(spark, "passages", EDGE_CASE_ROWS + crowd)
    )
    assert sorted_rows(pairs_df) == [("lead", "near", 3, "a,b,bridge")]


def test_empty_input_returns_no_pairs(spark):
    assert find_following_pairs(make_table_df(spark, "passages", [])).isEmpty()


def get_ranked_followers(spark, rows: list[tuple], *plates: str | None) -> list[tuple]:
    """Return the ranked followers for a watchlist of the given plates."""
    watchlist_df = make_table_df(
        spark, "watchlist", [(at(0), plate) for plate in plates]
    )
    return sorted_rows(
        rank_followers(make_table_df(spark, "passages", rows), watchlist_df)
    )


def test_follower_lookup_runs_once_and_only_on_stays_behind_watchlisted_cars(
    spark, monkeypatch
):
    stay_counts = []
    original_look_up = Meetings._look_up

    def look_up_spy(meetings, *tables):
        stay_counts.append(meetings.stays.count())
        return original_look_up(meetings, *tables)

    monkeypatch.setattr(Meetings, "_look_up", look_up_spy)
    nearby_rows = [
        *BACKGROUND_TRAFFIC,
        *make_trip_passages("wanted", 0),
        *make_trip_passages("behind", 10),
    ]
    rows = [
        *nearby_rows,
        *make_trip_passages("earlier", -600),
        *make_trip_passages("later", 900),
        *make_trip_passages("elsewhere", 10, "xyz"),
    ]
    assert get_ranked_followers(spark, rows, "wanted") == [
        ("wanted", 1, "behind", 3, 3)
    ]
    assert stay_counts == [len(nearby_rows)]


@pytest.mark.parametrize("crowd", [[], BACKGROUND_TRAFFIC])
def test_followers_ignore_duplicate_and_invalid_rows(spark, crowd):
    followers = get_ranked_followers(
        spark, EDGE_CASE_ROWS + crowd, "lead", "lead", "near", "", None
    )
    assert followers == [("lead", 1, "near", 3, 3)]


@pytest.mark.parametrize(("rows", "plates"), [([], ["lead"]), (EDGE_CASE_ROWS, [])])
def test_empty_input_returns_no_followers(spark, rows, plates):
    assert get_ranked_followers(spark, rows, *plates) == []


def test_followers_match_sql_at_time_bucket_boundaries(spark, tmp_path):
    rng = random.Random(3)
    seconds = [300 * bucket + offset for bucket in range(12) for offset in (-1, 0, 1)]
    stations = [*"abcde", *["bridge", "tunnel"] * 5]
    rows = [
        passage(f"car{n % 30}", rng.choice(stations), rng.choice(seconds))
        for n in range(600)
    ]
    watchlist = [(at(0), f"car{n}") for n in range(3)]
    data_dir = write_tables(tmp_path, passages=rows, watchlist=watchlist)
    assert assert_matches_sql(
        watchlist_followers(spark, data_dir), "watchlist_followers", data_dir
    )
