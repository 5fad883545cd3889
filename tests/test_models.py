"""Test that ML models outperform their baselines on held-out data without data leakage."""

from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, pmod, when, xxhash64

from gantryflow.catalog import entry_points
from gantryflow.functions import clock
from gantryflow.models import forecast, movement, recovery, usage
from gantryflow.plain_sql import load_statement
from gantryflow.sources.tables import read_table, read_tables
from tests.support import passage, collect_row_counts, run_sql, write_tables

CUT = forecast.DEFAULT_CUT
MODELS = [
    function
    for function in entry_points().values()
    if ".models." in function.__module__
]


@pytest.fixture(scope="module")
def moves(sample_dir) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Split car moves into training and test sets at the cutoff time."""
    moves_pdf = run_sql(sample_dir, load_statement("car_moves")).to_pandas()
    return (
        moves_pdf[moves_pdf.arrive_time < CUT],
        moves_pdf[moves_pdf.arrive_time >= CUT],
    )


def to_sorted_pandas(df, *sort_cols: str) -> pd.DataFrame:
    return df.toArrow().to_pandas().sort_values(list(sort_cols), ignore_index=True)


@pytest.mark.parametrize("model", MODELS)
def test_model_returns_non_null_output_for_edge_case_rows(spark, odd_dir, model):
    result_pdf = to_sorted_pandas(model(spark, odd_dir))
    output_col = (
        "event_time"
        if model is recovery.unread_plate_recovery
        else result_pdf.columns[-1]
    )
    assert len(result_pdf) > 0 and result_pdf[output_col].notna().all()


def test_forecast_beats_constant_baseline_without_leakage(spark, sample_dir):
    passages_df = read_table(spark, sample_dir, "passages")
    result_pdf = to_sorted_pandas(
        forecast.forecast_flow(passages_df, CUT), "monitor_id", "hour_start"
    )
    assert set(result_pdf.groupby("monitor_id").size()) == {96}
    holdout_table = run_sql(
        sample_dir,
        f"""SELECT * FROM ({load_statement("typed_passages")})
            WHERE monitor_id <> '' AND t >= '{CUT}' AND t < '2024-03-04'""",
    )
    assert result_pdf.actual_count.sum() == holdout_table.num_rows
    mae = (
        result_pdf[["forecast_count", "baseline_count"]]
        .sub(result_pdf.actual_count, axis=0)
        .abs()
        .mean()
    )
    assert mae.forecast_count <= 0.7 * mae.baseline_count

    train_df = passages_df.where(
        clock.parse_epoch_seconds("action_time") < clock.datetime_to_seconds(CUT)
    )
    train_only_pdf = to_sorted_pandas(
        forecast.forecast_flow(train_df, CUT), "monitor_id", "hour_start"
    )
    assert train_only_pdf.forecast_count.equals(result_pdf.forecast_count)


def test_next_station_prediction_beats_most_frequent_baseline(spark, sample_dir, moves):
    train_pdf, test_pdf = moves
    result_pdf = to_sorted_pandas(
        movement.next_station_prediction(spark, sample_dir), "car", "arrive_time"
    )
    assert list(result_pdf.to_station) == list(
        test_pdf.sort_values(["car", "arrive_time"]).to_station
    )
    top_destinations = train_pdf.groupby("from_station").to_station.agg(
        lambda stations: stations.mode()[0]
    )
    baseline_accuracy = (
        result_pdf.from_station.map(top_destinations) == result_pdf.to_station
    ).mean()
    assert (
        result_pdf.predicted_station == result_pdf.to_station
    ).mean() >= baseline_accuracy + 0.2


def test_travel_time_prediction_beats_global_median_baseline(spark, sample_dir, moves):
    train_pdf, test_pdf = moves
    result_pdf = to_sorted_pandas(
        movement.travel_time_prediction(spark, sample_dir), "car", "depart_time"
    )
    assert list(result_pdf.actual_seconds) == list(
        test_pdf.sort_values(["car", "depart_time"]).duration
    )
    assert (result_pdf.predicted_seconds > 0).all()
    baseline_mae = (
        (result_pdf.actual_seconds - train_pdf.duration.median()).abs().mean()
    )
    assert (
        result_pdf.actual_seconds - result_pdf.predicted_seconds
    ).abs().mean() <= 0.7 * baseline_mae


@pytest.mark.parametrize(
    "predict", [movement.predict_next_stations, movement.predict_travel_times]
)
def test_predictions_do_not_depend_on_future_data(spark, sample_dir, predict):
    passages_df = read_table(spark, sample_dir, "passages")
    truncated_df = passages_df.where(
        clock.parse_epoch_seconds("action_time")
        < clock.datetime_to_seconds(CUT) + clock.SECONDS_PER_DAY
    )
    assert collect_row_counts(predict(truncated_df, CUT)) < collect_row_counts(
        predict(passages_df, CUT)
    )


def test_profiles_are_assigned_to_nearest_stored_centroid(spark, sample_dir, out_dir):
    result_pdf = to_sorted_pandas(
        usage.car_profile_clusters(spark, sample_dir, out_dir), "car"
    )
    passages_pdf = (
        run_sql(sample_dir, load_statement("typed_passages"))
        .to_pandas()
        .query("car != ''")
    )
    hourly_counts = pd.crosstab(passages_pdf.car, passages_pdf.t.dt.hour).loc[
        lambda pdf: pdf.sum(axis=1) >= 30
    ]
    assert list(result_pdf.passage_count) == list(hourly_counts.sum(axis=1))
    profiles = hourly_counts.div(hourly_counts.sum(axis=1), axis=0).to_numpy()
    centroids = np.stack(
        pd.read_parquet(Path(out_dir, "profile_centers"))
        .sort_values("cluster_id")
        .center
    )

    assert centroids == pytest.approx(
        np.stack([profiles[result_pdf.cluster_id == n].mean(axis=0) for n in range(5)])
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert result_pdf.distance.to_numpy() == pytest.approx(
        distances[result_pdf.index, result_pdf.cluster_id]
    )
    assert (distances.argmin(axis=1) == result_pdf.cluster_id).mean() >= 0.95
    assert (result_pdf.distance**2).sum() <= 0.65 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()


def test_classifies_vehicle_types_without_label_leakage(spark, sample_dir):
    passages_df, vehicles_df = read_tables(spark, sample_dir, "passages", "vehicles")
    result_pdf = to_sorted_pandas(
        usage.classify_vehicles(passages_df, vehicles_df), "car"
    )
    holdout_pdf = result_pdf[result_pdf.held_out]
    is_correct = holdout_pdf.predicted_type == holdout_pdf.registered_type
    assert is_correct.groupby(holdout_pdf.registered_type).mean().mean() >= 0.75

    corrupted_label = when(col("car").rlike("[01]$"), "tractor").otherwise(
        col("vehicle_type")
    )
    relabeled_pdf = to_sorted_pandas(
        usage.classify_vehicles(
            passages_df, vehicles_df.withColumn("vehicle_type", corrupted_label)
        ),
        "car",
    )
    assert relabeled_pdf.predicted_type.equals(result_pdf.predicted_type)


def test_recovers_masked_plates(spark, sample_dir):
    passages_df = read_table(spark, sample_dir, "passages").where("car != ''")
    is_masked = pmod(xxhash64("car", "action_time"), lit(50)) == 0
    recovered_pdf = to_sorted_pandas(
        recovery.recover_plates(
            passages_df.withColumn("car", when(~is_masked, col("car")))
        )
    )
    ground_truth_pdf = to_sorted_pandas(passages_df.where(is_masked).distinct())
    joined_pdf = recovered_pdf.merge(
        ground_truth_pdf,
        on=["monitor_id", "camera_id", "action_time"],
        suffixes=("", "_true"),
    )
    assigned_pdf = joined_pdf[joined_pdf.car.notna()]
    assert len(assigned_pdf) >= 0.4 * len(joined_pdf)
    assert (assigned_pdf.car == assigned_pdf.car_true).mean() >= 0.9
    assert assigned_pdf.confidence.between(0, 1).all()


@pytest.mark.parametrize("model", MODELS)
def test_model_trains_on_single_car(spark, tmp_path, model):
    car_passages = [
        passage("A7", f"000{n % 3}", 100 * n + days * clock.SECONDS_PER_DAY)
        for n in range(20)
        for days in (0, 10)
    ]
    vehicles = [("A7", "blue", "taxi", None, None, None, None)]
    data_dir = write_tables(
        tmp_path, passages=[*car_passages, passage(None, "0001")], vehicles=vehicles
    )
    assert model(spark, data_dir).count() > 0
