"""Helpers for creating, configuring and tuning Spark sessions."""

import math
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 6

# Maximum file or shuffle bytes for a task that holds all its rows in memory, where they take up
# many times that size.
TASK_BYTES = 16 * 2**20

# Maximum size of an Arrow batch that a task sends to Python.
ARROW_BATCH_BYTES = 4 * 2**20


def build_session(
    app_name: str = "storepanel", settings: dict | None = None
) -> SparkSession:
    """Get or create a Spark session.

    The master, memory and partition counts come from the cluster or ``settings``.
    """
    defaults = {
        # Capturing the Python call site of every column expression slows down plan construction.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.adaptive.enabled": "true",
        # A report or stream runs too many distinct plans for the default cache of 100 classes.
        "spark.sql.codegen.cache.maxEntries": "2000",
        # Input files are often tiny; the default 4 MB open cost would limit a task to 32 of them.
        "spark.sql.files.openCostInBytes": "512k",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    builder = SparkSession.builder.appName(app_name).config(
        map=defaults | (settings or {})
    )
    return builder.getOrCreate()


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def clone_session(spark: SparkSession, settings: dict[str, str]) -> SparkSession:
    """Clone the session and apply ``settings`` to the clone, leaving concurrent jobs unaffected."""
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    for key, value in settings.items():
        cloned_session.conf.set(key, value)
    return cloned_session


def clone_session_for_size(spark: SparkSession, size: int) -> SparkSession:
    """Clone the session so that an input of ``size`` bytes yields more tasks, not larger ones.

    Spark uses a fixed number of shuffle partitions and sizes tasks by compressed bytes. That suits
    jobs that reduce their row count early, but not those that group or sort nearly all rows.
    """
    return clone_session(
        spark, task_size_conf(spark) | shuffle_conf_for_size(spark, size)
    )


def shuffle_conf_for_size(spark: SparkSession, size: int) -> dict[str, str]:
    """Return settings that provide enough shuffle partitions for an input of ``size`` bytes."""
    num_partitions = str(
        max(get_shuffle_partitions(spark), math.ceil(2 * size / TASK_BYTES))
    )
    return {
        "spark.sql.shuffle.partitions": num_partitions,
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": num_partitions,
    }


def task_size_conf(spark: SparkSession) -> dict[str, str]:
    """Return settings that cap task input at ``TASK_BYTES``, or at the session's limit if lower."""
    keys = (
        "spark.sql.files.maxPartitionBytes",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    )
    return {key: _cap_byte_conf(spark, key, TASK_BYTES) for key in keys}


def small_file_task_conf(spark: SparkSession) -> dict[str, str]:
    """Return :func:`task_size_conf` plus a low file open cost.

    Small files are then packed into tasks by size, where Spark would assign only 32 per task.
    """
    return task_size_conf(spark) | {"spark.sql.files.openCostInBytes": "2k"}


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the session's Arrow batches at about ``ARROW_BATCH_BYTES``; a larger row is never split.

    By default Spark sends up to 10,000 strings per batch through several off-heap buffers, which
    executors are slow to release. The limit is not reset, because DataFrames are evaluated lazily.
    """
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    spark.conf.set(key, _cap_byte_conf(spark, key, ARROW_BATCH_BYTES))


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for ``rows``; for a plain scan, the total file size."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before adaptive execution coalesces small ones."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return max(
        int(initial_partitions or 0),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def fits_task_size_limit(rows: DataFrame) -> bool:
    """Return whether an even shuffle of ``rows`` keeps every partition within ``TASK_BYTES``."""
    return estimated_bytes(rows) <= TASK_BYTES * get_shuffle_partitions(
        rows.sparkSession
    )


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently, so that small stages do not leave cores idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def _cap_byte_conf(spark: SparkSession, key: str, size: int) -> str:
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    return str(min(parse_bytes(spark.conf.get(key)), size))
