"""Spark session setup, library configuration and concurrent job execution."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SETTINGS_PREFIX = "spark.gantryflow."

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Micro-batches and graph iterations reuse the same few plans, so cache their generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_CONF_LOCK = Lock()
_conf_overrides: dict[tuple[SparkSession, str], tuple[int, str | None]] = {}


def build_session(app_name: str, conf: Mapping[str, str] | None = None) -> SparkSession:
    """Start a session. Master, memory and partition counts come from ``conf`` or spark-submit."""
    options = {**SESSION_DEFAULTS, **(conf or {})}
    return SparkSession.builder.appName(app_name).config(map=options).getOrCreate()


def get_setting(
    spark: SparkSession, name: str, default: str | None = None
) -> str | None:
    """Return the value of ``spark.gantryflow.<name>`` from the session config."""
    return spark.conf.get(SETTINGS_PREFIX + name, default)


@contextmanager
def with_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Override a Spark config value and restore it when the last thread exits the context."""
    with _CONF_LOCK:
        ref_count, original = _conf_overrides.get((spark, key)) or (
            0,
            spark.conf.get(key, None),
        )
        _conf_overrides[spark, key] = ref_count + 1, original
        spark.conf.set(key, value)
    try:
        yield
    finally:
        with _CONF_LOCK:
            ref_count, original = _conf_overrides.pop((spark, key))
            if ref_count > 1:
                _conf_overrides[spark, key] = ref_count - 1, original
            elif original is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, original)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order.

    Every action runs to completion even if another fails; the first failure is raised afterwards.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
