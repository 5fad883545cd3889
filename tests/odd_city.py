"""Generate a small synthetic traffic dataset with corrupt records and boundary values.

Time gaps fall on or next to the thresholds used by the analyses. Rows are duplicated, and nulls,
empty strings and malformed values are injected into every column.
"""

import random
from datetime import datetime, timedelta

from gantryflow.sources.tables import PASSAGE_COLUMNS
from tests.support import passage, to_payload, raw_task, task

STATIONS = ["0000", "0001", "0002", "0003", "0004", "0005", "0011", "1", "11"]
PLATES = [f"岚A{number:05d}" for number in range(22)] + [
    "岚a00001",
    "岚A00001 ",
    "𠀀A00002",
    "ＡA00002",
]
GAPS = [0, 0, 1, 5, 6, 10, 11, 60, 90, 120, 120, 299, 300, 301, 900, 1799, 1800, 1801]
FEED_START = datetime(2024, 3, 10, 1, 30)

# Hour 02 on 2024-03-10 falls in a DST gap in the test session's time zone.
TRIP_STARTS = [
    *(datetime(2024, 2, day, hour, 55) for day in (20, 21, 24, 26) for hour in (7, 17)),
    datetime(2024, 2, 28, 23, 50),
    datetime(2024, 3, 2, 23, 55),
    FEED_START,
]

MALFORMED_VALUES = {
    "action_date": [
        "20240220",
        "2024-02-30",
        "2024/02/20",
        "日/=%",
        "2024-03-03",
        "2024-02-20\n",
    ],
    "monitor_id": ["7", "00000", " 0001", "9999"],
    "camera_id": ["12", "000012", "x"],
    "car": ["岚A0000", "岚A00001" + "~" * 300, "a|b=c"],
    "action_time": [
        "2024-02-20 08:00",
        "0000-00-00 00:00:00",
        "2023-02-29 08:00:00",
        "2024-02-20 08:60:00",
        "2024-02-20T08:00:00",
        "2024-02-20 08:00:00 ",
        "2024-02-20 08:00:00\n",
        "2024-02-16 99:59:59",
        "1969-12-31 23:59:59",
    ],
    "speed": [
        "N/A",
        "-1",
        "+80",
        "080",
        "61.5",
        " 80",
        "2147483647",
        "2147483648",
        "８０",
    ],
    "road_id": ["01", "null", "10"],
    "area_id": ["99", "1", "04"],
}


def _random_time_string(rng: random.Random, event_time: datetime) -> str:
    if rng.random() > 0.1:
        return str(event_time)
    return f"{event_time.date() - timedelta(days=1)} {event_time.hour + 24}{str(event_time)[13:]}"


def _generate_reading(
    rng: random.Random, car: str, station: str, event_time: datetime
) -> tuple:
    values = {
        "action_date": str(event_time.date()),
        "monitor_id": station,
        "camera_id": station + rng.choice("112"),
        "car": car,
        "action_time": _random_time_string(rng, event_time),
        "speed": str(
            rng.choice(
                [0, 29, 30] if station == "0001" else [0, 59, 60, 89, 90, 119, 120, 200]
            )
        ),
        "road_id": rng.choice("1234"),
        "area_id": rng.choice(["00", "01", "02", "03"]),
    }
    if rng.random() < 0.2:
        column = rng.choice(PASSAGE_COLUMNS)
        values[column] = rng.choice([None, "", *MALFORMED_VALUES[column]])
    return tuple(values.values())


def _generate_trip(
    rng: random.Random, car: str, event_time: datetime, length: int
) -> list[tuple[datetime, tuple]]:
    readings = []
    station_index = rng.choice([0, 0, 0, 3, 6])
    for _ in range(length):
        event_time += timedelta(seconds=rng.choice(GAPS))
        row = _generate_reading(
            rng, car, STATIONS[station_index % len(STATIONS)], event_time
        )
        readings += [(event_time, row)] * rng.choices([1, 2, 7], [40, 4, 1])[0]
        station_index += rng.choice([1, 1, 1, 1, 1, 0, -1, 3])
    return readings


def _passages(rng: random.Random) -> list[tuple]:
    rows = []
    for car_index, car in enumerate(PLATES):
        for start in TRIP_STARTS if car_index < 3 else rng.sample(TRIP_STARTS, 4):
            rows += [
                row
                for _, row in _generate_trip(
                    rng, car, start, 20 if car_index < 3 else rng.randint(1, 9)
                )
            ]
    for start in TRIP_STARTS[:8]:
        for step, station in enumerate(STATIONS[:2]):
            rows.append(
                _generate_reading(
                    rng, "岚B00001", station, start + timedelta(minutes=step)
                )
            )
    rng.shuffle(rows)
    boundary_times = (
        "0001-01-01 00:00:00",
        "1582-10-10 12:00:00",
        "9999-12-30 23:59:59",
    )
    return rows + [
        passage(PLATES[0], "0000", action_time=event_time)
        for event_time in boundary_times
    ]


def _generate_feed(rng: random.Random, passages: list[tuple]) -> list[tuple]:
    delays = [0, 0, 1, 2.5, 30, 300, 599.999999, 600, 600.000001, -60, -60.000001, 2000]
    messages = []
    for car_index, car in enumerate(PLATES):
        for _ in range(6 if car_index == 0 else 1):
            for event_time, row in _generate_trip(rng, car, FEED_START, 18):
                messages.append(
                    (
                        event_time + timedelta(seconds=rng.choice(delays)),
                        to_payload(row),
                    )
                )
    for arrival_time, payload in rng.sample(messages, 30):
        messages.append(
            (
                arrival_time
                + timedelta(seconds=rng.choice([1, 600, 600.000001, 1100])),
                payload,
            )
        )
    future_row = (
        "2024-03-11",
        "0000",
        "00001",
        PLATES[5],
        "2024-03-11 01:00:00",
        "50",
        "1",
        "00",
    )
    messages.append((FEED_START, to_payload(future_row)))
    for _ in range(80):
        source_row = rng.choice(passages)
        malformed_payloads = [
            None,
            "",
            "ping",
            "ping",
            to_payload(source_row[:4]),
            to_payload(source_row[:6]),
            to_payload((*source_row, "x")),
        ]
        corrected_payload = to_payload((*source_row[:5], "77", *source_row[6:]))
        messages.append(
            (
                FEED_START + timedelta(seconds=rng.randrange(0, 12000, 300)),
                rng.choice([*malformed_payloads, corrected_payload]),
            )
        )
    message_ids = rng.sample(range(len(messages)), len(messages))
    return [
        (message_id, rng.choice(["north", "south"]), *message)
        for message_id, message in zip(message_ids, messages)
    ]


def _generate_archive(rng: random.Random) -> list[tuple]:
    malformed_entries = [
        "",
        "0000",
        "0000=",
        "=x",
        "0000=a=b",
        "0001=null",
        "00000=2024-02-20 07:55:00",
    ]
    tracks = [None, "", ",", "|", ",0000,0001,", ",,0001,,0000 ,,", "0000"]
    for _ in range(60):
        event_times = [
            rng.choice(TRIP_STARTS) + timedelta(seconds=rng.choice(GAPS))
            for _ in range(6)
        ]
        entries = [
            f"{rng.choice(STATIONS[:4])}={_random_time_string(rng, event_time)}"
            for event_time in event_times
        ]
        tracks.append(
            "|".join(rng.sample(entries + rng.sample(malformed_entries, 2), 7))
        )
    rows = [
        (
            rng.choice([31, 32]),
            f"2024-02-1{rng.randint(5, 7)}",
            rng.choice([None, "", "old", *PLATES]),
            track,
        )
        for track in tracks
    ]
    return rows + rows[:12]


def _build_tasks() -> list[tuple]:
    date_range = {"startDate": "2024-02-20", "endDate": "2024-02-21"}
    return [
        task(1, "station_flow", topNum="3"),
        task(2, "station_flow", topNum="999999999", **date_range),
        task(3, "station_flow", topNum="0"),
        task(4, "station_flow", topNum="1234567890"),
        task(5, "station_flow", topNum="３"),
        raw_task(
            6,
            "station_flow",
            '{"startDate": [""], "endDate": [9], "topNum": [2, 5], "x": 1}',
        ),
        task(7, "car_sampling", extractNum="60"),
        task(8, "car_sampling", extractNum="-5"),
        task(9, "car_tracking"),
        task(10, "car_tracking", "done", **date_range),
        task(11, "area_top_roads"),
        task(12, "area_top_roads", startDate="2024-02-27", endDate="2024-02-22"),
        raw_task(
            13,
            "area_top_roads",
            '{"startDate": ["2024-01-01"], "endDate": ["2024-12-31"]',
        ),
        raw_task(
            14, "area_top_roads", '{"startDate": "2024-01-01", "endDate": [null]}'
        ),
        task(15, "route_conversion", roadFlow="0000,0001,0002,0003,0004"),
        task(16, "route_conversion", roadFlow="0000,0000,0000,0001"),
        task(17, "route_conversion", roadFlow="1,11,9998,0000", **date_range),
        task(18, "route_conversion", roadFlow="0001,0000,0001"),
        task(19, "route_conversion", roadFlow="0003"),
        raw_task(
            20,
            "route_conversion",
            '{"startDate": ["a"], "endDate": ["b"], "roadFlow": []}',
        ),
        task(21, "car_search", cars=f"{PLATES[1]},,{PLATES[4]},{PLATES[1]},nobody"),
        task(22, "area_stations", areaName="Twin"),
        task(23, "area_stations", areaName="北_区", **date_range),
        task(
            24,
            "station_search",
            startDate="2024-02-20 07:55:00",
            endDate="2024-02-20 42:00:00",
            monitorIds="0000,,0001,0000",
        ),
        task(
            25,
            "station_search",
            startDate="2024-02-20 08:00:00",
            endDate="2024-03-10 02:30:00",
            monitorIds="0001",
        ),
        task(26, "station_search", monitorIds="0000"),
        task(27, "vehicle_search"),
        task(
            28,
            "vehicle_search",
            bodyColor=" WHITE",
            brand="élan",
            monitorIds="0000,0002,0000",
        ),
        task(29, "vehicle_search", modelYear="2020", vehicleType="taxi", **date_range),
        raw_task(-30, None, None, None),
    ]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate edge-case rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    passages = _passages(rng)
    watchlist_snapshots = {
        FEED_START
        + timedelta(seconds=60): [PLATES[0], PLATES[0], PLATES[3], "", "岚A00004 "],
        FEED_START + timedelta(seconds=1800): [""],
        FEED_START
        + timedelta(seconds=3000.5): [PLATES[0], PLATES[1], PLATES[5], "nobody", ""],
    }
    return {
        "passages": passages,
        "passage_feed": _generate_feed(rng, passages),
        "camera_registry": [
            (station, station + lane) for station in STATIONS[:6] for lane in "12"
        ]
        + [
            ("0001", "00011"),
            ("0002", "00029"),
            ("0002", "00029"),
            ("0008", "00011"),
            ("0011", "other"),
        ]
        + [(None, "00001"), ("1", None), ("", "x"), ("11", "")],
        "vehicles": [
            (
                car,
                "blue",
                rng.choice(["taxi", "private", None]),
                rng.choice(["white", "White ", None]),
                rng.choice(["Élan", "ÉLAN", "Other"]),
                rng.choice(["M1", None]),
                rng.choice([2020, None]),
            )
            for car in [*PLATES[1:18], "岚A00099", ""]
        ],
        "watchlist": [
            (saved_at, plate)
            for saved_at, plates in watchlist_snapshots.items()
            for plate in plates
        ],
        "track_archive": _generate_archive(rng),
        "areas": [
            ("00", "Twin"),
            ("01", "Twin"),
            ("02", None),
            ("03", "北_区"),
            ("04", "TWIN "),
            ("05", ""),
        ],
        "job_tasks": _build_tasks(),
    }
