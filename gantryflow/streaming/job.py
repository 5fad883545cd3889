"""Base classes for streaming jobs: query lifecycle, checkpointing and result access.

Messages can be out of order and arbitrarily late, e.g. when one topic lags. A watermark would drop
them, so the jobs keep no streaming state. Instead they store small mergeable summaries by time
period and compute results from those with regular batch operators, which also split hot keys.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from gantryflow.functions import clock
from gantryflow.session import with_setting
from gantryflow.sources.frames import cached
from gantryflow.sources.scratch import new_scratch_path
from gantryflow.sources.store import ProgressCheckpoint
from gantryflow.streaming.feed import Feed
from gantryflow.streaming.tables import Batch, StreamingTable, PeriodTable

# Lets AQE coalesce the partitions of DataFrames cached within a micro-batch based on their size.
_COALESCE_CACHED_CONF = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"


class StreamingJob(ABC):
    """A streaming job that stores its tables and checkpoints in ``out_dir``.

    Restarting with the same ``out_dir`` resumes from the checkpoint with exactly-once semantics.
    If ``out_dir`` is omitted, a new directory under the cluster's checkpoint directory is used.
    """

    def __init__(self, spark: SparkSession, feed: Feed, out_dir: str | None = None):
        self.spark = spark
        self.feed = feed
        self.out_dir = out_dir or new_scratch_path(spark, type(self).__name__)

    @abstractmethod
    def outputs(self, messages: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's unstarted stream writers, keyed by name."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result so far, including unfinalised rows. Read it between micro-batches."""

    def wind_up(self) -> None:
        """Finalise the stored tables after the queries have terminated."""

    def start(self) -> list[StreamingQuery]:
        """Start queries that process new messages at the feed's trigger interval until stopped."""
        return self._start(processingTime=f"{self.feed.trigger_seconds} seconds")

    def catch_up(self) -> DataFrame:
        """Process all available messages, stop, and return the result."""
        return self._finish(self._start(availableNow=True))

    def run(self) -> DataFrame:
        """Run until stopped if ``feed.follow`` is set; otherwise process the available messages."""
        return self._finish(self.start()) if self.feed.follow else self.catch_up()

    def _finish(self, queries: list[StreamingQuery]) -> DataFrame:
        """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
        try:
            running = queries
            while running:
                running = [query for query in running if not query.awaitTermination(1)]
        finally:
            for query in queries:
                query.stop()
        self.wind_up()
        return self.result()

    def _start(self, **trigger: object) -> list[StreamingQuery]:
        outputs = self.outputs(self.feed.messages(self.spark))
        # A query copies the session config on start, so the setting can be restored afterwards.
        with with_setting(self.spark, _COALESCE_CACHED_CONF, "true"):
            return [
                writer.trigger(**trigger)
                .option("checkpointLocation", f"{self.out_dir}/checkpoints/{name}")
                .start()
                for name, writer in outputs.items()
            ]


class MicroBatchJob(StreamingJob):
    """A ``foreachBatch`` job that reads each micro-batch once and writes all its tables from it."""

    @abstractmethod
    def take_in(self, messages: DataFrame, batch: Batch) -> None:
        """Process a micro-batch and write its output. Implementations must be idempotent."""

    def outputs(self, messages: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            type(self).__name__: messages.writeStream.foreachBatch(self._each_batch)
        }

    def live_table(
        self,
        name: str,
        schema: str,
        period_seconds: int,
        *combine: Callable[[DataFrame], DataFrame],
    ) -> StreamingTable:
        """Return a table under ``out_dir`` for the job to append each micro-batch to."""
        return StreamingTable(
            self.spark, f"{self.out_dir}/{name}", schema, period_seconds, *combine
        )

    def _each_batch(self, messages: DataFrame, batch_id: int) -> None:
        with cached(messages):
            arrival_bounds = (
                clock.to_micros(agg_fn("received_at")) for agg_fn in (F.min, F.max)
            )
            first_arrival, last_arrival = messages.agg(*arrival_bounds).first()
            if first_arrival is not None:
                self.take_in(messages, Batch(batch_id, first_arrival, last_arrival))


class SummarisingJob(MicroBatchJob):
    """A streaming job that stores summaries by period and publishes a table derived from them.

    A published row is partitioned by the period of its last second, ``ends``. It depends only on
    summaries from ``begins - reach`` to ``ends + reach``, where ``begins`` is its first second.
    Each batch republishes the periods it may have changed, regardless of their age. The lookback
    is extended for rows that span more than ``usual_span``.

    ``patience`` is the publish delay: a period is first published once the feed is that many
    seconds past it, so an in-order feed writes each period once. If it is ``None``, periods are
    updated on every batch.
    """

    name: str
    summary_schema: str
    published_schema: str
    period: int
    reach: int
    patience: int | None = None
    usual_span = 0

    def __init__(self, spark: SparkSession, feed: Feed, out_dir: str | None = None):
        super().__init__(spark, feed, out_dir)
        path = f"{self.out_dir}/{self.name}"
        schema = self.summary_schema
        self.summaries = StreamingTable(
            spark, f"{path}_summaries", schema, self.period, self.combine
        )
        self._published = PeriodTable.at(
            spark, path, self.published_schema, self.period
        )
        self._bookmark = ProgressCheckpoint(spark, f"{path}.progress")

    @abstractmethod
    def summarise(self, messages: DataFrame) -> DataFrame:
        """Return one ``summary_schema`` row per usable message, with its time as ``second``."""

    def combine(self, summaries: DataFrame) -> DataFrame:
        """Merge summaries with the same key and ``period``."""
        return summaries

    @abstractmethod
    def derive(self, summaries: DataFrame) -> DataFrame:
        """Compute ``published_schema`` rows from the summaries, adding ``begins`` and ``ends``."""

    def arrivals(self) -> list[int]:
        """Return the min and max arrival times in microseconds, or ``[]`` before any message."""
        return self._bookmark.read().get("arrivals", [])

    def published(self) -> DataFrame:
        """Read the published table."""
        return self._published.read().drop("period")

    def result(self) -> DataFrame:
        return self.derive(self.summaries.read()).select(*self.published().columns)

    def take_in(self, messages: DataFrame, batch: Batch) -> None:
        period = col("period")
        with_period = self._published.placed
        with cached(
            self.combine(with_period(self.summarise(messages), col("second")))
        ) as new_summaries:
            self.summaries.append(new_summaries, period, batch)
            earliest = new_summaries.agg(
                least(F.min(period), lit(batch.first // clock.MICROS_PER_SECOND))
            ).first()
        arrivals = [*self.arrivals(), batch.first, batch.last]
        self._bookmark.update(arrivals=[min(arrivals), max(arrivals)])
        self.outdate(earliest[0] - self.reach)
        self.publish(self.patience)

    def outdate(self, second: int) -> None:
        """Mark published rows that end at or after ``second`` as stale."""
        stale_from = min(self._bookmark.read().get("stale_from", second), second)
        self._bookmark.update(stale_from=stale_from - stale_from % self.period)

    def publish(self, patience: int | None) -> None:
        """Write stale periods at least ``patience`` seconds behind the feed, or all if ``None``."""
        if not (arrivals := self.arrivals()):
            return
        latest_arrival = arrivals[-1] // clock.MICROS_PER_SECOND
        since = self._bookmark.read()["stale_from"]
        until = (
            latest_arrival + self.period
            if patience is None
            else latest_arrival - patience
        )
        until -= until % self.period
        if since < until:
            self._replace(since, until)
            self._bookmark.update(stale_from=until)

    def _replace(self, since: int, until: int) -> None:
        """Rebuild the rows that end in a range, extending the lookback until none is truncated."""
        end_second = col("ends")
        lookback_start = since - self.usual_span - self.reach
        while True:
            summaries = self.summaries.read(lookback_start, until - 1 + self.reach)
            with cached(
                self.derive(summaries).where(end_second.between(since, until - 1))
            ) as derived:
                (min_start,) = derived.agg(F.min("begins")).first()
                if min_start is None or min_start - self.reach >= lookback_start:
                    partitions = self._published.between(since, until - 1)
                    self._published.replace(
                        self._published.placed(derived, end_second), partitions
                    )
                    return
            lookback_start -= until - lookback_start


def sum_columns(*names: str) -> list[Column]:
    """Return a sum expression for each column, aliased to its original name."""
    return [F.sum(name).alias(name) for name in names]
