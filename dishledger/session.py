"""Spark session configuration and concurrent execution of independent Spark jobs."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# Settings the jobs rely on. All of them can be changed on a running session.
REQUIRED_SETTINGS = {
    # Keep the last value of a duplicate JSON key instead of failing to parse the payload.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Split skewed join keys across tasks, even at the cost of an extra shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# Applied only if the session overrides neither setting. Spark estimates a table's size from its
# compressed files and ignores exploded arrays, so the estimate can be 30x too low. The static
# broadcast threshold is therefore very small, and larger tables rely on AQE runtime statistics.
DEFAULT_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": f"{2**20}b",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": f"{16 * 2**20}b",
}

# Performance-only settings, applied to sessions that this library starts.
TUNING_SETTINGS = {
    # A warehouse run compiles several hundred stages, and each later run compiles the same ones.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the required and default settings to an existing session."""
    for name, value in REQUIRED_SETTINGS.items():
        spark.conf.set(name, value)
    unchanged_defaults = {
        name: value
        for name, value in DEFAULT_SETTINGS.items()
        if spark.conf.get(name, value) == value
    }
    for name, value in unchanged_defaults.items():
        if unchanged_defaults == DEFAULT_SETTINGS:
            spark.conf.set(name, value)
        else:
            # A user who disables broadcasts with one threshold expects the other to follow it.
            spark.conf.unset(name)
    return spark


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session for warehouse jobs. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("dishledger").config(
        map={**TUNING_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return configure(builder.getOrCreate())


def run_concurrently(
    spark: SparkSession,
    steps: Mapping[str, Callable[[], T]],
    after: Mapping[str, Iterable[str]] | None = None,
) -> dict[str, T]:
    """Run steps concurrently and return their results by name.

    A step waits for its dependencies in `after`, which must precede it in `steps`, and is skipped if any
    of them fails. All other steps run to completion. Failures are then raised together as an `ExceptionGroup`.
    """
    futures: dict[str, Future[T]] = {}

    def run_when_ready(step: Callable[[], T], dependencies: list[Future[T]]) -> T:
        for future in dependencies:
            future.result()
        return step()

    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        for name, step in steps.items():
            dependencies = [
                futures[upstream]
                for upstream in (after or {}).get(name, ())
                if upstream in steps
            ]
            futures[name] = pool.submit(
                copy_context().run,
                inheritable_thread_target(spark)(run_when_ready),
                step,
                dependencies,
            )
    failures = {
        name: error for name, future in futures.items() if (error := future.exception())
    }
    if failures:
        raise ExceptionGroup(
            f"failed: {', '.join(failures)}", list(dict.fromkeys(failures.values()))
        )
    return {name: future.result() for name, future in futures.items()}
