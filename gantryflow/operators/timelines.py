"""Time-ordered operations per key that never sort a hot key in a single task.

A window partitioned by car sends all of a car's rows to one task. That works well for millions of
typical cars but causes severe skew when one plate accounts for a third of the table, such as a
placeholder sent by a faulty camera. ``Timelines`` therefore splits the rows into two paths:

* non-hot keys are shuffled once by key and processed with regular windows;
* hot keys are deduplicated, keeping a duplicate count, and partitioned into short time slices.
  Only the few boundary rows of each slice are shuffled together per key.

Both paths produce the same results. Each row represents ``copies`` identical readings.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_agg,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    desc,
    explode,
    flatten,
    lead,
    least,
    lit,
    repeat,
    sequence,
    when,
    xxhash64,
)

from gantryflow.functions import clock
from gantryflow.functions.values import ColumnOrName, all_non_empty, concat_sorted
from gantryflow.session import get_setting
from gantryflow.sources.scratch import materialize

DEFAULT_HOT_KEY_ROWS = 10_000
MAX_HOT_KEYS = 20_000
SLICE_SECONDS = 600
COPIES_PER_BATCH = 10_000


def find_hot_keys(df: DataFrame, key: str) -> Column | None:
    """Return a predicate matching the hot values of ``key``, or None if there are none.

    A value is hot if it has more than ``hotKeyRows`` rows and over 1 / MAX_HOT_KEYS of all rows,
    so all hot hashes can be collected to the driver. The classification never affects results.
    """
    threshold = int(
        get_setting(df.sparkSession, "hotKeyRows", str(DEFAULT_HOT_KEY_ROWS))
    )
    counts = df.where(all_non_empty(key)).groupBy(xxhash64(key).alias("hash")).count()
    top_keys = (
        counts.where(col("count") > threshold).orderBy(desc("count")).take(MAX_HOT_KEYS)
    )
    if len(top_keys) == MAX_HOT_KEYS:
        threshold = df.count() // MAX_HOT_KEYS
    hashes = [row.hash for row in top_keys if row["count"] > threshold]
    return xxhash64(key).isin(hashes) if hashes else None


@dataclass(frozen=True)
class Fold:
    """An aggregate that can be computed per slice and then merged."""

    of_rows: Column
    of_slices: Callable[[Column], Column]

    @classmethod
    def using(
        cls, agg_func: Callable[[ColumnOrName], Column], value: ColumnOrName
    ) -> "Fold":
        """Build a fold whose aggregate also merges partial results: ``sum``, ``min`` or ``max``."""
        return cls(agg_func(value), agg_func)

    @classmethod
    def distinct(cls, value: ColumnOrName) -> "Fold":
        """Build a fold that collects distinct values into an array."""
        return cls(
            collect_set(value), lambda sets: array_distinct(flatten(array_agg(sets)))
        )


@dataclass(frozen=True)
class Timelines:
    """Time-ordered rows grouped by key. Build an instance with ``Timelines.of``."""

    keys: tuple[str, ...]
    order: tuple[str, ...]
    plain: DataFrame
    sliced: DataFrame | None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        tiebreakers: Sequence[str],
        is_hot: Column | None,
        materializer: Callable[[DataFrame], DataFrame] = materialize,
        tasks: int | None = None,
    ) -> "Timelines":
        """Order each key's rows by ``second`` and ``tiebreakers``; other columns are dropped.

        Keys must not be null. ``is_hot`` comes from ``find_hot_keys`` on one of them. Hot rows
        are deduplicated and materialized, since later steps read them several times. The rest are
        shuffled into ``tasks`` partitions, or as many as Spark chooses if it is omitted.
        """
        order_by = ("second", *tiebreakers)
        df = df.select(*keys, *order_by)
        sliced = None
        if is_hot is not None:
            deduplicated = (
                df.where(is_hot)
                .groupBy(*keys, *order_by)
                .agg(count("*").alias("copies"))
            )
            sliced = materializer(deduplicated).withColumn(
                "slice", clock.floor_to("second", SLICE_SECONDS)
            )
            df = df.where(~is_hot)
        partitioned = df.repartition(tasks, *keys) if tasks else df.repartition(*keys)
        plain = partitioned.withColumn("copies", lit(1).cast("long"))
        return cls(tuple(keys), order_by, plain, sliced)

    def rows(self) -> DataFrame:
        """Return all rows, each representing ``copies`` readings."""
        return self._union(lambda plain: plain, lambda sliced: sliced.drop("slice"))

    def each_copy(self) -> DataFrame:
        """Return one row per reading; ``copy`` numbers a row's duplicates from 1 to ``copies``."""

        def explode_copies(sliced: DataFrame) -> DataFrame:
            batch_starts = sequence(lit(1), "copies", lit(COPIES_PER_BATCH))
            batches = sliced.drop("slice").withColumn("copy", explode(batch_starts))
            batch_end = least(col("copy") + (COPIES_PER_BATCH - 1), col("copies"))
            return batches.repartition(*self.keys, *self.order, "copy").withColumn(
                "copy", explode(sequence("copy", batch_end))
            )

        return self._union(
            lambda plain: plain.withColumn("copy", col("copies")), explode_copies
        )

    def where(self, condition: Column) -> "Timelines":
        """Filter rows by the given condition."""
        return self._map_both(lambda df: df.where(condition))

    def with_columns(self, **columns: Column) -> "Timelines":
        """Add or replace columns that depend only on the current row."""
        return self._map_both(lambda df: df.withColumns(columns))

    def with_previous(self, *names: str, depth: int = 1) -> "Timelines":
        """Add lag columns ``previous_<name>``, ``previous2_<name>`` and so on, up to ``depth``."""
        lags = {
            previous(name, offset): F.lag(name, offset)
            for name in names
            for offset in range(1, depth + 1)
        }

        def add_lags(df: DataFrame, window: WindowSpec) -> DataFrame:
            return df.withColumns(
                {name: lag.over(window) for name, lag in lags.items()}
            )

        def add_lags_across_slices(sliced: DataFrame) -> DataFrame:
            slice_window = self._window("slice")
            flagged = add_lags(sliced, slice_window).withColumns(
                {
                    "opens": F.lag("second", depth).over(slice_window).isNull(),
                    "closes": lead("second", depth).over(slice_window).isNull(),
                }
            )
            # A key's boundary rows share one window partition; interior rows stay split by slice.
            boundary_window = self._window(
                when(~col("opens") & ~col("closes"), col("slice"))
            )
            corrected_lags = {
                name: when(col("opens"), lag.over(boundary_window)).otherwise(col(name))
                for name, lag in lags.items()
            }
            return flagged.withColumns(corrected_lags).drop("opens", "closes")

        return self._map(
            lambda plain: add_lags(plain, self._window()), add_lags_across_slices
        )

    def with_running_total(self, name: str, value: Column) -> "Timelines":
        """Add the cumulative sum of a non-null value per key, including the current row."""

        def running_sum(*extra_keys: str) -> Column:
            return F.sum(value).over(
                self._window(*extra_keys).rowsBetween(Window.unboundedPreceding, 0)
            )

        def add_total_across_slices(sliced: DataFrame) -> DataFrame:
            slice_totals = sliced.groupBy(*self.keys, "slice").agg(
                F.sum(value).alias("own")
            )
            cumulative_sum = F.sum("own").over(
                Window.partitionBy(*self.keys).orderBy("slice")
            )
            offsets = slice_totals.select(
                *self.keys, "slice", (cumulative_sum - col("own")).alias("before")
            )
            return (
                sliced.withColumn(name, running_sum("slice"))
                .join(offsets, [*self.keys, "slice"])
                .withColumn(name, col(name) + col("before"))
                .drop("before")
            )

        return self._map(
            lambda plain: plain.withColumn(name, running_sum()), add_total_across_slices
        )

    def with_sessions(
        self, name: str, max_gap: int, *extra_lag_cols: str
    ) -> "Timelines":
        """Number each key's sessions from 1; a gap over ``max_gap`` seconds starts a new one."""
        lagged = self.with_previous("second", *extra_lag_cols)
        return lagged.with_running_total(name, is_session_start(max_gap).cast("long"))

    def joined(self, text: Column, separator: str) -> Fold:
        """Build a fold concatenating non-null strings in timeline order. They must not be empty."""
        return Fold(
            concat_sorted(text, separator, *self.order),
            lambda part: concat_sorted(when(part != "", part), separator, "slice"),
        )

    def summarise(self, *by: str, **folds: Fold) -> DataFrame:
        """Aggregate by the keys and the ``by`` columns, producing one column per fold."""
        group_keys = [*self.keys, *by]
        row_aggs = [fold.of_rows.alias(name) for name, fold in folds.items()]
        merge_aggs = [
            fold.of_slices(col(name)).alias(name) for name, fold in folds.items()
        ]
        return self._union(
            lambda plain: plain.groupBy(*group_keys).agg(*row_aggs),
            lambda sliced: sliced.groupBy(*group_keys, "slice")
            .agg(*row_aggs)
            .groupBy(*group_keys)
            .agg(*merge_aggs),
        )

    def _window(self, *extra_keys: ColumnOrName) -> WindowSpec:
        return Window.partitionBy(*self.keys, *extra_keys).orderBy(*self.order)

    def _map(self, plain: Callable, sliced: Callable) -> "Timelines":
        hot_df = None if self.sliced is None else sliced(self.sliced)
        return replace(self, plain=plain(self.plain), sliced=hot_df)

    def _map_both(self, transform: Callable) -> "Timelines":
        return self._map(transform, transform)

    def _union(self, plain: Callable, sliced: Callable) -> DataFrame:
        mapped = self._map(plain, sliced)
        return (
            mapped.plain
            if mapped.sliced is None
            else mapped.plain.unionByName(mapped.sliced)
        )


def previous(name: str, offset: int = 1) -> str:
    """Return the column name for ``name`` lagged by ``offset`` rows; 0 is the current row."""
    return name if offset == 0 else f"previous{offset if offset > 1 else ''}_{name}"


def is_session_start(max_gap: int) -> Column:
    """Return whether a row is its key's first or over ``max_gap`` after ``previous_second``."""
    return coalesce(col("second") - col("previous_second") > max_gap, lit(True))


def repeat_text(text: Column, times: Column, separator: str) -> Column:
    """Repeat ``text`` with a separator, for a row that represents ``times`` readings."""
    suffix = repeat(concat(lit(separator), text), (times - 1).cast("int"))
    return when(times == 1, text).otherwise(concat(text, suffix))
