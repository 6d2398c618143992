"""Spark session setup and concurrent execution of independent actions."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column operation makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the Spark session. Omit ``master`` when running with ``spark-submit``."""
    builder = SparkSession.builder.appName("tillcast").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently(
    spark: SparkSession,
    actions: Mapping[str, Callable[[], Result]],
    max_workers: int | None = None,
) -> dict[str, Result]:
    """Run independent Spark actions concurrently so that short stages do not leave cores idle.

    ``max_workers`` optionally limits concurrency. Waits for all actions to finish, then returns their
    results by name or raises the first failure.
    """
    with ThreadPoolExecutor(max_workers=max_workers or max(len(actions), 1)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(action))
            for name, action in actions.items()
        }
    return {name: future.result() for name, future in futures.items()}
