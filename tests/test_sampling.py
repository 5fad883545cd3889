"""Test random sampling quotas, uniformity and derived output tables."""

from collections import Counter, defaultdict

from pyspark.sql.functions import lit

from gantryflow.jobs.car_sampling import car_sampling_job
from gantryflow.plain_sql import load_statement
from gantryflow.plans.sampling import (
    sample_cars,
    sampled_car_passages,
    sampled_car_tracks,
)
from tests.support import (
    make_table_df,
    passage,
    collect_row_counts,
    run_sql,
    sorted_rows,
    task,
    write_tables,
)


def test_sampling_fills_hourly_quotas_and_repeats_tracks_per_draw(spark, odd_dir):
    cars_by_hour = defaultdict(set)
    tracks_by_car = defaultdict(list)
    for event_time, station, car in sorted_rows(
        run_sql(odd_dir, load_statement("sightings")), "t", "monitor_id", "car"
    ):
        cars_by_hour[event_time.isoformat("_", "hours")].add(car)
        tracks_by_car[car].append((event_time, station))
    daily_totals = Counter(
        hour[:10] for hour, cars in cars_by_hour.items() for _ in cars
    )
    quotas = {
        h: min(
            int(len(cars) / daily_totals[h[:10]] * (100 // len(daily_totals))),
            len(cars),
        )
        for h, cars in cars_by_hour.items()
    }

    draws = sampled_car_tracks(spark, odd_dir, sample_size=100).collect()
    assert sorted((d.date_hour, d.draw_no, d.quota) for d in draws) == [
        (
            hour,
            draw_index + 1,
            quota,
        )
        for hour, quota in sorted(quotas.items())
        for draw_index in range(quota)
    ]
    assert len({(draw.date_hour, draw.car) for draw in draws}) == len(draws)
    times_drawn = Counter(draw.car for draw in draws)
    for draw in draws:
        expected_track = sorted(tracks_by_car[draw.car] * times_drawn[draw.car])
        assert draw.car in cars_by_hour[draw.date_hour]
        assert (draw.times_drawn, draw.detail_rows) == (
            times_drawn[draw.car],
            len(expected_track),
        )
        assert draw.track == ",".join(station for _, station in expected_track)
        assert draw.last_date == expected_track[-1][0].date()


def test_sampling_is_uniform_across_cars_and_deterministic_per_seed(spark):
    cars = ["often"] * 20 + list("abc")
    passages_df = make_table_df(
        spark,
        "passages",
        [passage(car, "0001", 3600 * h) for h in range(-12, 588) for car in cars],
    )
    draws = collect_row_counts(sample_cars(passages_df, lit(650)), "date_hour", "car")
    assert all(110 < count < 190 for count in Counter(car for _, car in draws).values())
    assert (
        collect_row_counts(
            sample_cars(passages_df.repartition(3), lit(650)), "date_hour", "car"
        )
        == draws
    )
    assert (
        collect_row_counts(
            sample_cars(passages_df, lit(650), seed=1), "date_hour", "car"
        )
        != draws
    )


def test_sampling_job_writes_same_sample_to_three_tables(spark, tmp_path, out_dir):
    rows = [
        passage("A", "0001", 0),
        passage("A", "0002", 3600),
        passage("A", "0003", action_time="?"),
    ]
    rows += [passage("lost", None), passage("", "0001")]
    data_dir = write_tables(
        tmp_path,
        passages=rows,
        job_tasks=[task(1, "car_sampling", extractNum="999999999")],
    )
    for _ in range(2):
        draws_df = car_sampling_job(spark, data_dir, out_dir)

    assert sorted_rows(draws_df, "date_hour", "hour_cars", "quota", "car") == [
        ("2024-02-20_12", 2, 2, "A"),
        ("2024-02-20_12", 2, 2, "lost"),
        ("2024-02-20_13", 1, 1, "A"),
    ]
    assert collect_row_counts(
        spark.read.parquet(f"{out_dir}/sampled_passages"), "task_id", "car"
    ) == {
        (1, "A"): 6,
        (1, "lost"): 1,
    }
    assert collect_row_counts(
        spark.read.parquet(f"{out_dir}/sampled_tracks"), "car", "track"
    ) == {
        ("A", "0001,0001,0002,0002"): 2,
        ("lost", ""): 1,
    }


def test_repeated_draws_do_not_duplicate_sampled_passages(spark, odd_dir):
    sampled_table = sampled_car_passages(spark, odd_dir, sample_size=60).toArrow()
    sampled_cars = set(sampled_table["car"].to_pylist())
    source_counts = collect_row_counts(
        run_sql(odd_dir, "FROM passages"), "car", "action_time", "speed"
    )
    expected = {
        row: count for row, count in source_counts.items() if row[0] in sampled_cars
    }
    assert (
        sampled_cars
        and collect_row_counts(sampled_table, "car", "action_time", "speed") == expected
    )
