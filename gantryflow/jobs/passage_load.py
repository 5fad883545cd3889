"""Load raw passages into a typed table and quarantine invalid rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, lit, md5, when

from gantryflow.functions import clock
from gantryflow.functions.values import parse_int
from gantryflow.operators.readings import reading_status, with_parsed, with_second
from gantryflow.session import run_concurrently
from gantryflow.sources.scratch import new_scratch_path
from gantryflow.sources.store import StoredTable
from gantryflow.sources.tables import SCHEMAS, read_table

_TYPED_SCHEMA = (
    "action_date string, monitor_id string, camera_id string, car string, "
    "action_time timestamp_ntz, speed int, road_id string, area_id string, filed_under string"
)
_QUARANTINE_SCHEMA = f"{SCHEMAS['passages']}, status string, filed_under string"


def to_partition_value(action_date: Column) -> Column:
    """Return the raw date, mapping null, empty and malformed dates to distinct path-safe values."""
    return (
        when(action_date.rlike(r"^[\d-]{1,32}\z"), action_date)
        .when(action_date.isNull(), "none")
        .otherwise(concat(lit("other-"), md5(action_date)))
    )


class PassageStore:
    """Typed and quarantine tables, both partitioned as ``filed_under=<action_date>``."""

    def __init__(self, spark: SparkSession, out_dir: str):
        self.typed = StoredTable(
            spark, f"{out_dir}/typed_passages", _TYPED_SCHEMA, ("filed_under",)
        )
        self.quarantine = StoredTable(
            spark,
            f"{out_dir}/quarantined_passages",
            _QUARANTINE_SCHEMA,
            ("filed_under",),
        )

    def load(self, passages: DataFrame) -> None:
        """Load both tables, overwriting only the date partitions present in ``passages``."""
        raw = passages.withColumn("filed_under", to_partition_value(col("action_date")))
        partitions = self.typed.partitions_of(
            passages.select("action_date")
            .distinct()
            .select(to_partition_value(col("action_date")).alias("filed_under"))
        )
        classified = with_parsed(
            with_second(raw), "kmh", parse_int("speed")
        ).withColumn("status", reading_status(col("second"), col("kmh")))
        valid = classified.where(col("status") == "ok").withColumns(
            {"action_time": clock.timestamp("second"), "speed": col("kmh")}
        )
        run_concurrently(
            passages.sparkSession,
            lambda: self.typed.replace(valid, partitions),
            lambda: self.quarantine.replace(
                classified.where(col("status") != "ok"), partitions
            ),
        )

    def summary(self) -> DataFrame:
        """Summarise both tables by date and status for reconciliation against the source."""
        valid = self.typed.read().select(
            "action_date", lit("ok").alias("status"), "action_time", "speed"
        )
        time = clock.timestamp(clock.parse_epoch_seconds("action_time"))
        invalid = self.quarantine.read().select(
            "action_date", "status", time, parse_int("speed")
        )
        return (
            valid.union(invalid)
            .groupBy("action_date", "status")
            .agg(
                count("*").alias("row_count"),
                F.min("action_time").alias("first_time"),
                F.max("action_time").alias("last_time"),
                F.sum("speed").alias("speed_sum"),
            )
        )


def passage_table_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the raw passages and return a summary of the typed and quarantine tables."""
    store = PassageStore(spark, out_dir or new_scratch_path(spark, "passages"))
    store.load(read_table(spark, data_dir, "passages"))
    return store.summary()
