"""Fault-tolerant materialization and caching of intermediate results."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from storepanel.sources.filesystem import SharedPath


def get_checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Only a local session, whose executors share one machine, may leave it unset.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    return _get_local_root()


@cache
def _get_local_root() -> str:
    return f"file:{tempfile.mkdtemp(prefix='storepanel-')}"


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a temporary directory on shared storage that lasts until the application exits."""
    scratch_dir = f"{get_checkpoint_root(spark)}/storepanel-{uuid.uuid4().hex}"
    SharedPath(spark, scratch_dir).create_temporary_folder()
    return scratch_dir


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and read them back.

    The result is computed only once, and Spark gets accurate size statistics for deciding
    whether to broadcast it in joins.
    """
    return _write_and_read(rows, create_scratch_folder(rows.sparkSession))


@contextmanager
def scratch_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Context manager version of :func:`materialize` that deletes the scratch table on exit."""
    scratch_dir = create_scratch_folder(rows.sparkSession)
    try:
        yield _write_and_read(rows, scratch_dir)
    finally:
        SharedPath(rows.sparkSession, scratch_dir).remove_temporary_folder()


def _write_and_read(rows: DataFrame, scratch_dir: str) -> DataFrame:
    rows.write.parquet(f"{scratch_dir}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{scratch_dir}/rows")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` across actions and unpersist on exit. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
