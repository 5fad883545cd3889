"""Vehicle usage clustering and classification based on driving patterns."""

import logging

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    count,
    count_if,
    get,
    lit,
    right,
    sqrt,
    try_divide,
    when,
    zeroifnull,
    zip_with,
)

from gantryflow.functions import clock
from gantryflow.functions.values import MAX_PLAUSIBLE_KMH
from gantryflow.operators.readings import sightings, filter_valid_passages, with_speed
from gantryflow.sources.scratch import materialize, new_scratch_path
from gantryflow.sources.tables import read_table, read_tables

HOURS = range(24)

# The fraction of a car's passages in each part of the day is used as a feature.
DAY_PARTS = {
    "night": (22, 23, 0, 1, 2, 3, 4, 5),
    "rush": (7, 8, 17, 18),
    "midday": (10, 11, 12, 13, 14, 15),
}

MAX_ITERATIONS = 300

log = logging.getLogger(__name__)


def _warn_if_not_converged(algorithm: str, iterations: int) -> None:
    if iterations >= MAX_ITERATIONS:
        log.warning("%s had not converged after %d iterations", algorithm, iterations)


def build_hourly_profiles(passages: DataFrame, min_passages: int = 30) -> DataFrame:
    """Compute each frequent car's ``profile``: its distribution of passages by hour of day."""
    hour = clock.hour_of_day("second")
    return (
        filter_valid_passages(passages, "car")
        .groupBy("car")
        .agg(
            count("*").alias("passage_count"),
            array(*(count_if(hour == n) / count("*") for n in HOURS)).alias("profile"),
        )
        .where(col("passage_count") >= min_passages)
    )


def cluster_profiles(
    profiles: DataFrame, centers_path: str, num_clusters: int = 5, seed: int = 0
) -> DataFrame:
    """Run k-means, overwrite the stored centres, and return each car's distance to its centre."""
    profiles = materialize(profiles.sortWithinPartitions("car"))
    features_df = profiles.withColumn("features", array_to_vector("profile"))
    if len(profiles.select("profile").distinct().take(2)) < 2:
        assignments = features_df.withColumn("cluster_id", lit(0))
    else:
        k_means = KMeans(
            k=num_clusters,
            seed=seed,
            maxIter=MAX_ITERATIONS,
            predictionCol="cluster_id",
        )
        model = k_means.fit(features_df)
        _warn_if_not_converged("k-means", model.summary.numIter)
        assignments = model.transform(features_df)
    mean = array(*(avg(col("profile")[n]) for n in HOURS))
    centers = assignments.groupBy("cluster_id").agg(
        count("*").alias("cars"), mean.alias("center")
    )
    centers.write.mode("overwrite").parquet(centers_path)
    stored_centers = profiles.sparkSession.read.schema(centers.schema).parquet(
        centers_path
    )
    squared_diffs = zip_with(
        "profile", "center", lambda x, center: (x - center) * (x - center)
    )
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    return assignments.join(stored_centers, "cluster_id").select(
        "car", "passage_count", "cluster_id", distance.alias("distance")
    )


def extract_movement_features(passages: DataFrame) -> DataFrame:
    """Return one row per car with ``passage_count`` followed by numeric usage features."""
    hour = clock.hour_of_day("second")
    speed = when(col("speed").between(0, MAX_PLAUSIBLE_KMH), col("speed"))
    time_flags = {name: hour.isin(*hours) for name, hours in DAY_PARTS.items()}
    time_flags["weekend"] = clock.is_weekend("second")
    per_station = (
        with_speed(sightings(passages))
        .groupBy("car", "monitor_id")
        .agg(
            count("*").alias("rows"),
            F.sum(speed).alias("speed_sum"),
            count(speed).alias("speeds"),
            *(count_if(flag).alias(name) for name, flag in time_flags.items()),
        )
    )
    passage_count = F.sum("rows")
    station_count = count("*")
    return per_station.groupBy("car").agg(
        passage_count.alias("passage_count"),
        F.log(passage_count).alias("log_passages"),
        F.log(station_count).alias("log_stations"),
        F.log(F.max("rows")).alias("log_most_at_one_station"),
        zeroifnull(try_divide(F.sum("speed_sum"), F.sum("speeds"))).alias("mean_speed"),
        *((F.sum(name) / passage_count).alias(f"{name}_share") for name in time_flags),
    )


def classify_vehicles(passages: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Predict each car's vehicle type from its movement features.

    Registered cars whose plate ends in 0 or 1 are held out for unbiased evaluation. Classes are
    weighted by inverse frequency; otherwise every car would be classified as private.
    """
    features_df = extract_movement_features(passages)
    feature_cols = [
        name for name in features_df.columns if name not in ("car", "passage_count")
    ]
    registered_type = col("registered_type")
    labels_df = vehicles.select("car", col("vehicle_type").alias("registered_type"))
    is_held_out = registered_type.isNotNull() & right("car", lit(1)).isin("0", "1")
    cars = materialize(
        features_df.join(labels_df, "car", "left").withColumn("held_out", is_held_out)
    )
    output_cols = ["car", "passage_count", "registered_type", "held_out"]
    examples = cars.where(registered_type.isNotNull() & ~col("held_out"))
    if examples.isEmpty():
        return cars.select(
            *output_cols, lit(None).cast("string").alias("predicted_type")
        )

    class_weights = examples.groupBy(registered_type).agg(
        (1 / count("*")).alias("weight")
    )
    indexer = StringIndexer(inputCol="registered_type", outputCol="label").fit(examples)
    assembler = VectorAssembler(inputCols=feature_cols, outputCol="features")
    train_df = assembler.transform(
        indexer.transform(examples.join(class_weights, "registered_type"))
    )
    classifier = LogisticRegression(weightCol="weight", regParam=0.002, tol=1e-4)
    model = classifier.setMaxIter(MAX_ITERATIONS).fit(train_df)
    _warn_if_not_converged("logistic regression", model.summary.totalIterations)
    predicted_type = get(lit(list(indexer.labels)), col("prediction").cast("int"))
    predictions = model.transform(assembler.transform(cars))
    return predictions.select(*output_cols, predicted_type.alias("predicted_type"))


def car_profile_clusters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cluster cars with at least 30 passages into five usage profiles."""
    path = f"{out_dir or new_scratch_path(spark, 'profiles')}/profile_centers"
    return cluster_profiles(
        build_hourly_profiles(read_table(spark, data_dir, "passages")), path
    )


def vehicle_type_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the registered and predicted vehicle type of each observed car."""
    return classify_vehicles(*read_tables(spark, data_dir, "passages", "vehicles"))
