"""Tables that streaming jobs append to incrementally, writing only each micro-batch's new rows."""

from collections.abc import Callable
from dataclasses import dataclass
from math import inf

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from gantryflow.functions import clock
from gantryflow.sources.store import ProgressCheckpoint, StoredTable
from gantryflow.streaming.timing import MAX_EARLY_SECONDS, MAX_LATE_SECONDS

BATCHES_PER_COMPACTION = 64

# Up to this many partitions are looked up by name, so the cost does not grow with the table.
MAX_LISTED_PERIODS = 32


@dataclass(frozen=True)
class Batch:
    """A micro-batch's ID and its earliest and latest arrival times, in microseconds."""

    number: int
    first: int
    last: int

    @property
    def seconds(self) -> tuple[int, int]:
        """The range, in seconds, covering the batch's arrival times and on-time event times."""
        first = self.first // clock.MICROS_PER_SECOND
        last = self.last // clock.MICROS_PER_SECOND
        return first - MAX_LATE_SECONDS, last + MAX_EARLY_SECONDS


@dataclass(frozen=True)
class PeriodTable(StoredTable):
    """A stored table with one ``period=<start second>`` partition per interval of ``seconds``."""

    seconds: int

    @classmethod
    def at(
        cls, spark: SparkSession, path: str, schema: str, seconds: int
    ) -> "PeriodTable":
        """Return the table at ``path`` with ``schema`` plus the ``period`` partition column."""
        return cls(spark, path, f"{schema}, period bigint", ("period",), seconds)

    def between(self, first: float, last: float) -> list[str]:
        """List the existing partitions that overlap the inclusive range ``first`` to ``last``."""
        if last - first < MAX_LISTED_PERIODS * self.seconds:
            candidates = range(first - first % self.seconds, last + 1, self.seconds)
            return [
                name
                for start in candidates
                for name in self.partitions(f"period={start}")
            ]
        starts = {name: int(name.removeprefix("period=")) for name in self.partitions()}
        return [
            name
            for name, start in starts.items()
            if first - self.seconds < start <= last
        ]

    def placed(self, df: DataFrame, second: Column) -> DataFrame:
        """Add the ``period`` partition column, derived from ``second``."""
        return df.withColumn("period", clock.floor_to(second, self.seconds))


class StreamingTable:
    """A table partitioned by period, with exactly-once appends per micro-batch.

    If the rows are partial aggregates, ``combine`` merges those with the same key on read.
    Periodic compaction rewrites the modified partitions in merged form, which also keeps the file
    count low.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        seconds: int,
        combine: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        self._table = PeriodTable.at(spark, path, f"{schema}, batch bigint", seconds)
        self._bookmark = ProgressCheckpoint(spark, f"{path}.progress")
        self._combine = combine

    def append(self, df: DataFrame, second: Column, batch: Batch) -> None:
        """Append a batch to the period of ``second``, which must be 0 or within ``batch.seconds``.

        A batch replayed after a restart is skipped if it was committed, and rolled back first if
        it was interrupted.
        """
        state = {
            "batch": -1,
            "complete": True,
            "appended": 0,
            "grown": [],
        } | self._bookmark.read()
        if state["complete"] and state["batch"] >= batch.number:
            return
        if not state["complete"] or state["appended"] >= BATCHES_PER_COMPACTION:
            state = self._compacted(state)
        dirty_bounds = [*state["grown"], *batch.seconds]
        state |= {
            "batch": batch.number,
            "grown": [min(dirty_bounds), max(dirty_bounds)],
        }
        self._bookmark.write(state | {"complete": False})
        batch_df = df.withColumn("batch", lit(batch.number))
        self._table.append(self._table.placed(batch_df, second))
        self._bookmark.write(
            state | {"complete": True, "appended": state["appended"] + 1}
        )

    def compact(self) -> None:
        """Merge the rows appended since the last compaction."""
        if (state := self._bookmark.read()).get("appended") and state["batch"] > 0:
            self._bookmark.write(self._compacted(state))

    def read(self, first: float = -inf, last: float = inf) -> DataFrame:
        """Read merged rows from the partitions that overlap the range (all by default)."""
        partitions = (
            None if (first, last) == (-inf, inf) else self._table.between(first, last)
        )
        return self._combine(self._table.read(partitions).drop("batch")).drop("period")

    def _compacted(self, state: dict) -> dict:
        last_committed = state["batch"]
        if not state["complete"]:
            # The next commit would pick up an aborted write's files, so expose them for rollback.
            self._table.append(self._table.read([]))
            last_committed -= 1
        dirty_partitions = (
            self._table.between(*state["grown"]) if state["grown"] else []
        )

        def merge_committed(df: DataFrame) -> DataFrame:
            merged = self._combine(
                df.where(col("batch") <= last_committed).drop("batch")
            )
            return merged.withColumn("batch", lit(last_committed))

        self._table.rewrite(
            {*dirty_partitions, *self._table.partitions("period=0")}, merge_committed
        )
        return state | {
            "batch": last_committed,
            "complete": True,
            "appended": 0,
            "grown": [],
        }
