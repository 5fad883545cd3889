"""Streaming jobs give the same result regardless of micro-batch boundaries and restarts."""

import os
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from gantryflow.catalog import entry_points
from gantryflow.sources.watchlist import WatchlistFile, WatchlistFolder
from gantryflow.streaming import tables
from gantryflow.streaming.archive import FeedArchive, FeedDeduplicator
from gantryflow.streaming.cameras import CameraSilence
from gantryflow.streaming.cars import CarLastSeen, CarTrips
from gantryflow.streaming.conversion import RouteConversion
from gantryflow.streaming.feed import Feed, kafka_messages
from gantryflow.streaming.listings import WatchlistPeriods
from gantryflow.streaming.speed import EventTimeSpeed, LiveRoad
from gantryflow.streaming.traffic import CongestionEpisodes
from gantryflow.streaming.watch import FollowingAlerts
from tests.odd_city import generate_edge_case_tables
from tests.support import (
    at,
    make_table_df,
    passage,
    to_payload,
    collect_row_counts,
    sorted_rows,
    write_rows,
)

STREAMING_JOBS = {
    name: job for name, job in entry_points().items() if ".streaming." in job.__module__
}


class FeedFolder:
    """A streaming source directory that tests write input files to."""

    def __init__(self, folder: Path):
        folder.mkdir()
        self.folder = folder
        self.feed = Feed(str(folder), trigger_seconds=0.1)
        self._sent = 0

    def add(self, messages: list[tuple]) -> None:
        self._sent += 1000
        write_rows(self.folder / f"{self._sent}.parquet", "passage_feed", messages)

    def send(self, *arrivals: tuple[float, tuple | str | None]) -> None:
        """Write one feed file from (arrival seconds after noon, passage or raw payload) pairs."""
        self.add(
            [
                (
                    self._sent + index,
                    "north",
                    at(seconds),
                    to_payload(record) if isinstance(record, tuple) else record,
                )
                for index, (seconds, record) in enumerate(arrivals)
            ]
        )


@pytest.fixture
def inbox(tmp_path) -> FeedFolder:
    return FeedFolder(tmp_path / "feed")


def on_time_message(
    car: str, station: str, seconds: int, **overrides: str
) -> tuple[int, tuple]:
    return seconds, passage(car, station, seconds, **overrides)


def split_edge_case_feed(num_batches: int, order: str) -> list[list[tuple]]:
    rng = random.Random(7)
    sort_keys = {
        "shuffled": lambda message: rng.random(),
        "lagging": lambda message: message[2]
        + timedelta(minutes=20 * (message[1] == "north")),
    }
    messages = sorted(generate_edge_case_tables()["passage_feed"], key=sort_keys[order])
    batch_size = len(messages) // num_batches + 1
    return [
        messages[start : start + batch_size]
        for start in range(0, len(messages), batch_size)
    ]


def read_output_table(spark, out_dir: str, name: str):
    return spark.read.parquet(f"{out_dir}/{name}").drop("period", "batch")


def delete_last_commits(out_dir: str) -> None:
    """Roll back checkpoints to simulate a crash after the last non-empty batch was written."""
    for checkpoint in Path(out_dir, "checkpoints").iterdir():
        offsets = {
            int(log_file.name): log_file.read_text().splitlines()[-1]
            for log_file in checkpoint.glob("offsets/[0-9]*")
        }
        last_data_batch, *empty_batches = sorted(
            batch_id
            for batch_id, offset in offsets.items()
            if offset == offsets[max(offsets)]
        )
        log_dirs = [
            checkpoint / "commits",
            checkpoint / "offsets",
            Path(out_dir, checkpoint.name, "_spark_metadata"),
        ]
        for log_dir, batch_id in [
            (log_dirs[0], last_data_batch),
            *(
                (log_dir, batch_id)
                for log_dir in log_dirs
                for batch_id in empty_batches
            ),
        ]:
            (log_dir / str(batch_id)).unlink(missing_ok=True)
            (log_dir / f".{batch_id}.crc").unlink(missing_ok=True)


# Output tables holding the full result after a run, and those holding only finalised rows.
CURRENT_STATE_TABLES = {
    "stream_area_top_roads": "ranking",
    "stream_camera_silence": "silence_alerts",
    "stream_car_last_seen": "last_seen",
    "stream_congestion_episodes": "episodes",
    "stream_first_deliveries": "deliveries",
}
FINALISED_TABLES = {
    "stream_car_trips": "trips",
    "stream_following_alerts": "following_alerts",
}


def test_batches_write_incrementally_until_compaction(
    spark, inbox, out_dir, monkeypatch
):
    monkeypatch.setattr(tables, "BATCHES_PER_COMPACTION", 2)
    job = EventTimeSpeed(spark, inbox.feed, out_dir)
    file_row_counts = []
    for stations in (range(500), [1], [1]):
        inbox.send(*(on_time_message("A", str(station), 0) for station in stations))
        result = job.catch_up()
        paths = Path(out_dir, "speed_steps").rglob("*.parquet")
        file_row_counts.append(
            {path: pq.read_metadata(path).num_rows for path in paths}
        )
    assert (
        file_row_counts[0].items() < file_row_counts[1].items()
        and sum(file_row_counts[1].values()) == 501
    )
    assert sorted(file_row_counts[2].values()) == [1, 500]
    assert collect_row_counts(result, "car_count") == {(1,): 6 * 499, (3,): 6}


def test_batch_retry_after_write_is_idempotent(spark, inbox, out_dir, monkeypatch):
    original_append = tables.PeriodTable.append

    def append_and_fail(table, rows):
        original_append(table, rows)
        # An aborted write leaves completed task files in _temporary, where the next commit finds them.
        rows.write.partitionBy("period").parquet(
            f"{table.path}/_temporary/0/task_0_0_m_0"
        )
        raise ConnectionError("the cluster went away")

    job = CarLastSeen(spark, inbox.feed, out_dir)
    inbox.send(on_time_message("A", "0002", 9))
    job.catch_up()
    inbox.send(on_time_message("A", "0001", 0))
    with monkeypatch.context() as patch, pytest.raises(Exception, match="went away"):
        patch.setattr(tables.PeriodTable, "append", append_and_fail)
        job.catch_up()
    assert sorted_rows(job.catch_up(), "monitor_id", "readings") == [("0002", 2)]


def write_watchlist(path: Path, seconds: int, text: str) -> None:
    path.write_bytes(text.encode())
    os.utime(path, (0, at(seconds).replace(tzinfo=timezone.utc).timestamp()))


def test_watchlist_hits_require_file_and_reflect_edits(
    spark, odd_dir, inbox, tmp_path, out_dir, configure
):
    configure("feed.path", inbox.folder)
    configure("watchlist.path", tmp_path / "wanted.txt")
    with pytest.raises(FileNotFoundError, match="wanted.txt"):
        STREAMING_JOBS["stream_watchlist_hits"](spark, odd_dir, out_dir)
    for seconds, text in ((10, "A\n"), (20, "B\n")):
        write_watchlist(tmp_path / "wanted.txt", seconds, text)
        inbox.send(
            on_time_message("A", "0001", seconds + 1),
            on_time_message("B", "0001", seconds + 1),
        )
        hits = STREAMING_JOBS["stream_watchlist_hits"](spark, odd_dir, out_dir)
    assert sorted_rows(hits, "car", "saved_at") == [("A", at(10)), ("B", at(20))]


def test_watchlist_periods_reflect_file_edits_while_running(
    spark, inbox, tmp_path, out_dir
):
    path = tmp_path / "wanted.txt"
    path.touch()
    job = WatchlistPeriods(spark, inbox.feed, WatchlistFile(spark, str(path)), out_dir)
    (query,) = job.start()
    try:
        for saved_seconds, text, arrival_seconds in (
            (0, "A\r\nB\n\nB", 150),
            (100, "B", 50),
            (200, "A\nB", 200),
        ):
            write_watchlist(path, saved_seconds, text)
            inbox.send(on_time_message("A", "0001", arrival_seconds))
            query.processAllAvailable()
    finally:
        query.stop()
    assert sorted_rows(job.result()) == [
        ("A", at(0), at(100), 1, at(50), at(50)),
        ("A", at(200), None, 1, at(200), at(200)),
        ("B", at(0), None, 0, None, None),
    ]


def test_live_road_emits_results_and_reloads_watchlist_while_running(
    spark, inbox, tmp_path, out_dir
):
    def write_watchlist_snapshot(seconds: int, text: str) -> None:
        folder = tmp_path / "editions" / f"saved_at={at(seconds):%Y%m%dT%H%M%S}"
        folder.mkdir(parents=True)
        (folder / "plates.txt").write_bytes(text.encode())

    write_watchlist_snapshot(5, "岚A\r\n\r\n岚A\r\nB \r\n")
    job = LiveRoad(
        spark, inbox.feed, WatchlistFolder(spark, str(tmp_path / "editions")), out_dir
    )
    queries = job.start()
    try:
        inbox.send(
            on_time_message("岚A", "0001", 0),
            on_time_message("岚A", "0001", 5, speed="70"),
            on_time_message("B", "", 6),
            (7, None),
        )
        for query in queries:
            query.processAllAvailable()
        assert sorted_rows(job.result(), "car_count", "avg_speed") == [(2, 60.0)] * 6

        write_watchlist_snapshot(7000, "B")
        inbox.send(
            on_time_message("岚A", "0001", 6999),
            on_time_message("岚A", "0001", 7000),
            on_time_message("B", "0001", 7001),
        )
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()

    hits = sorted_rows(job.watchlist.result(), "received_at", "car", "saved_at")
    assert hits == [
        (at(5), "岚A", at(5)),
        (at(6999), "岚A", at(5)),
        (at(7001), "B", at(7000)),
    ]
    skipped = spark.read.parquet(f"{out_dir}/skipped")
    assert sorted_rows(skipped, "received_at") == [(at(6),), (at(7),)]
    assert job.result().count() == 13
    assert not any(query.lastProgress.stateOperators for query in queries)


def test_future_event_time_does_not_drop_valid_records(spark, inbox, out_dir):
    job = EventTimeSpeed(spark, inbox.feed, out_dir)
    inbox.send((0, passage("A", "0001", 80_000)), (0, passage("A", "0001", -601)))
    job.catch_up()
    inbox.send((10, passage("B", "0001", -590)))
    assert sorted_rows(job.catch_up(), "car_count") == [(1,)] * 6
    assert sorted_rows(spark.read.parquet(f"{out_dir}/unpunctual"), "fault") == [
        ("too_early",),
        ("too_late",),
    ]


def test_late_reading_merges_trips_and_closed_trips_are_published(
    spark, inbox, out_dir
):
    job = CarTrips(spark, inbox.feed, out_dir)
    inbox.send(on_time_message("A", "0001", 0), on_time_message("A", "0003", 2000))
    assert job.catch_up().count() == 2
    inbox.send((2100, passage("A", "0002", 1800)), on_time_message("B", "0001", 9000))
    assert job.catch_up().count() == 2
    assert sorted_rows(job.published()) == [("A", at(0), at(2000), "0001", "0003", 3)]


def test_long_trip_is_published_without_splitting(spark, inbox, out_dir):
    job = CarTrips(spark, inbox.feed, out_dir)
    inbox.send(
        *(on_time_message("A", "0001", seconds) for seconds in range(0, 36_001, 1800))
    )
    job.catch_up()
    inbox.send((50_000, "ping"))
    job.catch_up()
    assert sorted_rows(job.published(), "start_time", "readings") == [(at(0), 21)]


def test_late_message_retracts_newly_identified_duplicate(spark, inbox, out_dir):
    job = FeedDeduplicator(spark, inbox.feed, out_dir)
    inbox.send((0, "ping"), (1200, "ping"), (90_000, "later"))
    job.catch_up()
    assert job.published().count() == 3
    inbox.send((600, "ping"))
    job.catch_up()
    assert sorted_rows(job.published(), "received_at") == [(at(0),), (at(90_000),)]


def test_silence_alert_is_emitted_once_before_camera_recovers(spark, inbox, out_dir):
    job = CameraSilence(
        spark,
        inbox.feed,
        make_table_df(spark, "camera_registry", [("0001", "00011")]),
        out_dir,
    )
    for arrivals in (
        [on_time_message("A", "0001", 0), (1800, "ping")],
        [(1801, "ping")],
        [(2500, "ping")],
    ):
        inbox.send(*arrivals)
        result = job.catch_up()
    assert sorted_rows(job.published()) == [("0001", "00011", at(0))]
    assert sorted_rows(result) == [("0001", "00011", at(0), at(2500), False)]


def test_later_slots_extend_published_congestion_episode(spark, inbox, out_dir):
    job = CongestionEpisodes(spark, inbox.feed, out_dir)
    inbox.send(
        *(
            on_time_message("A", "0001", seconds, speed="10")
            for seconds in range(0, 1500, 300)
        )
    )
    assert sorted_rows(job.catch_up(), "episode_end") == [(at(1500),)]
    inbox.send(on_time_message("A", "0001", 1500, speed="16"), (5000, "ping"))
    job.catch_up()
    assert sorted_rows(job.published()) == [("0001", at(0), at(1800), 6, 11.0)]


def test_late_readings_invalidate_and_complete_route_matches(spark, inbox, out_dir):
    job = RouteConversion(spark, inbox.feed, ["1", "2"], out_dir)
    inbox.send(
        on_time_message("slow", "1", -9000),
        on_time_message("A", "1", 0),
        on_time_message("A", "2", 100),
    )
    assert sorted_rows(job.catch_up()) == [(1, "1", 2, None), (2, "1,2", 1, 0.5)]
    inbox.send((200, passage("A", "9", 50)))
    assert sorted_rows(job.catch_up()) == [(1, "1", 2, None), (2, "1,2", 0, 0.0)]
    inbox.send(on_time_message("slow", "2", 9000))
    assert sorted_rows(job.catch_up()) == [(1, "1", 2, None), (2, "1,2", 1, 0.5)]
    assert set(
        collect_row_counts(read_output_table(spark, out_dir, "open_matches"), "car")
    ) == {("slow",)}
    inbox.send(on_time_message("slow", "9", -8000))
    assert sorted_rows(job.catch_up()) == [(1, "1", 2, None), (2, "1,2", 0, 0.0)]


def test_following_alerts_are_published_despite_repeated_lead_readings(
    spark, inbox, out_dir
):
    job = FollowingAlerts(
        spark, inbox.feed, make_table_df(spark, "watchlist", [(at(0), "A")]), out_dir
    )
    follower_messages = [
        on_time_message(car, "0001", seconds)
        for car, seconds in [("B", 40), ("C", 41), ("B", 300), ("D", 300)]
    ]
    inbox.send(
        on_time_message("A", "0001", 0),
        *[on_time_message("A", "0001", 40)] * 20,
        *follower_messages,
        (5000, "ping"),
    )
    job.catch_up()
    alerts = job.published().where("lead_message_id = 0")
    assert sorted_rows(alerts, "place", "follower", "seconds_behind") == [
        (1, "B", 40),
        (2, "C", 41),
        (3, "B", 300),
    ]


def test_archive_partitions_by_day_and_quarantines_malformed_payloads(
    spark, inbox, out_dir
):
    inbox.send(
        on_time_message("A", "0001", 0),
        (1, passage("A", "0001", action_time="2024-02-20 25:00:00")),
        (2, "a,b"),
    )
    FeedArchive(spark, inbox.feed, out_dir).catch_up()
    assert sorted(p.name for p in Path(out_dir, "readings").glob("day=*")) == [
        "day=2024-02-20",
        "day=2024-02-21",
    ]
    quarantine = pq.read_table(f"{out_dir}/quarantine")
    assert sorted_rows(quarantine, "status", "payload") == [("bad_shape", "a,b")]


def test_feed_is_configured_from_settings(spark, odd_dir, configure):
    assert Feed.from_settings(spark, odd_dir).trigger_seconds == 5
    configure("feed.topics", "north, west")
    expected = sum(
        topic == "north" for _, topic, *_ in generate_edge_case_tables()["passage_feed"]
    )
    assert STREAMING_JOBS["stream_feed_archive"](spark, odd_dir).count() == expected
    with pytest.raises(ValueError, match="topics"):
        Feed(servers="broker.invalid:9092")


def test_kafka_records_convert_to_messages_in_local_timezone(spark):
    arrival_time = datetime(2024, 2, 20, 4, tzinfo=timezone.utc)
    records = spark.createDataFrame(
        [
            (topic, partition, 7, arrival_time, "岚".encode())
            for topic in "ab"
            for partition in (0, 1)
        ],
        "topic string, partition int, offset bigint, timestamp timestamp, value binary",
    )
    messages = kafka_messages(records, ("a", "b"), "Asia/Shanghai")
    assert sorted_rows(messages, "received_at", "payload") == [(at(0), "岚")] * 4
    assert messages.select("message_id").distinct().count() == 4
