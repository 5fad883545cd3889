"""Randomly sample cars for inspection, along with their passages and tracks."""

from pyspark.sql import DataFrame, SparkSession

from gantryflow.jobs.task_job import TaskJob, TaskRun
from gantryflow.operators.ranking import top_n_per_group
from gantryflow.plans.sampling import (
    sample_cars,
    get_sampled_passages,
    get_sampled_tracks,
)
from gantryflow.session import get_setting
from gantryflow.sources.tasks import task_count_parameter

_SAMPLE_KEY = ("date_hour", "draw_no")


def store_sample(run: TaskRun) -> DataFrame:
    """Write the sampled_cars, sampled_passages and sampled_tracks tables.

    Each table is derived from the previously written one, so all three contain the same cars.
    """
    passages = run.passages()
    seed = int(get_setting(run.spark, "sampleSeed", "0"))
    sample_size = task_count_parameter(run.tasks, "extractNum")
    samples = run.store(
        "sampled_cars", sample_cars(passages, sample_size, ["task_id"], seed)
    )
    details = run.store(
        "sampled_passages", get_sampled_passages(passages, samples, ["task_id"])
    )
    first_samples = top_n_per_group(samples, ["task_id", "car"], _SAMPLE_KEY, 1)
    deduplicated = details.join(first_samples, ["task_id", *_SAMPLE_KEY], "semi").drop(
        *_SAMPLE_KEY
    )
    run.store("sampled_tracks", get_sampled_tracks(deduplicated, samples, ["task_id"]))
    return samples


CAR_SAMPLING = TaskJob("car_sampling", store_sample)


def car_sampling_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run all ``car_sampling`` tasks and return their stored samples."""
    return CAR_SAMPLING.run_all(spark, data_dir, out_dir)
