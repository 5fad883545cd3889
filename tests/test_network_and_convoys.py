"""Test road network analysis on the sample city and convoy detection on synthetic traffic."""

import random
from collections import Counter, defaultdict
from statistics import median_low

import numpy as np
import pytest

from gantryflow.plain_sql import load_statement
from gantryflow.plans import network
from gantryflow.plans.convoys import find_moving_convoys
from tests.support import at, make_table_df, passage, run_sql, sorted_rows


@pytest.fixture(scope="module")
def links(sample_dir) -> dict[tuple[str, str], list[int]]:
    durations = defaultdict(list)
    for move in run_sql(sample_dir, load_statement("car_moves")).to_pylist():
        durations[move["from_station"], move["to_station"]].append(move["duration"])
    return dict(durations)


def test_station_importance_matches_stationary_distribution(spark, sample_dir, links):
    stations, moves_in, moves_out, scores = zip(
        *sorted(network.station_importance(spark, sample_dir).collect())
    )
    counts = np.array(
        [[len(links.get((a, b), ())) for b in stations] for a in stations]
    )
    assert counts.sum() == sum(map(len, links.values()))
    assert (moves_in, moves_out) == (
        tuple(counts.sum(axis=0)),
        tuple(counts.sum(axis=1)),
    )
    transition_matrix = 0.85 * counts / counts.sum(axis=1, keepdims=True) + 0.15 / len(
        stations
    )
    assert scores == pytest.approx(
        np.linalg.matrix_power(transition_matrix, 500)[0], rel=1e-3
    )
    assert sum(scores) == pytest.approx(1)


def test_edge_relaxation_does_not_improve_quickest_paths(spark, sample_dir, links):
    paths = {
        station: tuple(path)
        for station, *path in network.quickest_paths(spark, sample_dir).collect()
    }
    candidate_paths = defaultdict(list, {"0000": [(0, 0, None)]})
    for (source, target), durations in links.items():
        if len(durations) >= 5 and source in paths:
            candidate_paths[target].append(
                (paths[source][0] + median_low(durations), paths[source][1] + 1, source)
            )
    assert paths == {
        station: min(candidates) for station, candidates in candidate_paths.items()
    }


def test_zones_are_connected_and_have_high_modularity(spark, sample_dir, links):
    rows = network.station_zones(spark, sample_dir).collect()
    zone_by_station = {row.monitor_id: row.zone_id for row in rows}
    intra_zone_links = {
        link: len(moves)
        for link, moves in links.items()
        if zone_by_station[link[0]] == zone_by_station[link[1]]
    }
    total_moves = sum(map(len, links.values()))
    volumes = Counter()
    for row in rows:
        volumes[row.zone_id] += row.moves
    assert volumes.total() == 2 * total_moves
    null_model_fraction = sum(
        (volume / volumes.total()) ** 2 for volume in volumes.values()
    )
    assert sum(intra_zone_links.values()) / total_moves - null_model_fraction > 0.3

    visited = set(zone_by_station.values())
    for _ in rows:
        visited |= {
            station
            for link in intra_zone_links
            if visited & set(link)
            for station in link
        }
    assert visited == set(zone_by_station)
    assert all(
        zone_by_station[zone] == zone <= station
        for station, zone in zone_by_station.items()
    )


def test_detects_convoy_among_cars_with_different_speeds(spark):
    rng = random.Random(5)
    stations = [f"{n:04d}" for n in range(12)]
    rows = [
        passage(car, station, offset + 100 * n + n % 2 * len(car))
        for car, offset in [
            ("A", 0),
            ("BB", 200),
            ("CCC", 290),
            ("pair1", 9000),
            ("pair2", 9010),
        ]
        for n, station in enumerate(stations)
        if (car, n) != ("BB", 5)
    ]
    rows += [
        *rows[:3],
        passage("A", "0007", 703),
        passage(None, "0001", 101),
        passage("A", "", 5),
    ]
    for car_index in range(8):
        start = rng.randrange(400)
        rows += [
            passage(f"other{car_index}", s, start + (130 + 25 * car_index) * n)
            for n, s in enumerate(stations)
        ]

    shared_stations = ",".join(stations[:5] + stations[6:])
    assert sorted_rows(find_moving_convoys(make_table_df(spark, "passages", rows))) == [
        ("A,BB,CCC", 3, shared_stations, 11, at(0), at(1393))
    ]


def test_detects_only_closely_spaced_convoy_in_steady_traffic(spark):
    start_times = {f"steady{n}": 240 * n for n in range(150)} | {
        "X": 24_010,
        "Y": 24_025,
    }
    rows = [
        passage(car, f"{n:04d}", t + 100 * n)
        for car, t in start_times.items()
        for n in range(5)
    ]
    convoys_df = find_moving_convoys(make_table_df(spark, "passages", rows))
    assert sorted_rows(convoys_df, "cars", "station_count") == [("X,Y,steady100", 5)]
