"""Readers for the input tables in a data folder.

An input is ``<data_dir>/<name>.parquet``, either a single Parquet file or a folder of them. It can
also be a table that a job has written to ``<data_dir>/<name>``, so one job's output folder can be
another's data folder.
"""

import hashlib
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64

from storepanel.session import (
    estimated_bytes,
    run_concurrently,
    clone_session_for_size,
    clone_session,
    small_file_task_conf,
)
from storepanel.sources.filesystem import SharedPath
from storepanel.sources.schemas import INPUT_SCHEMAS, enforce_schema
from storepanel.sources.tables import Table


def resolve_input_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the input's Parquet path, or the folder ``<data_dir>/<name>`` if only that exists."""
    folder_path = f"{data_dir}/{name}"
    parquet_path = f"{data_dir}/{name}.parquet"
    if (
        SharedPath(spark, parquet_path).exists()
        or not SharedPath(spark, folder_path).exists()
    ):
        return parquet_path
    return folder_path


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input, raising ``SchemaError`` if a column is missing or has the wrong type."""
    path = resolve_input_path(spark, data_dir, name)
    df = (
        spark.read.parquet(path)
        if path.endswith(".parquet")
        else Table(spark, path).read()
    )
    return enforce_schema(df, name)


def read_inputs(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several inputs, listing their files concurrently."""
    return run_concurrently(
        spark, *(partial(read_input, spark, data_dir, name) for name in names)
    )


def read_days_and_stores(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the daily records and the store list, the two inputs that most analyses use."""
    days, stores = read_inputs(spark, data_dir, "store_days", "stores")
    return days, stores


def build_series_session(spark: SparkSession, data_dir: str) -> SparkSession:
    """Build a session that keeps tasks small for jobs that retain one row per store and date."""
    return clone_session_for_size(
        spark, estimated_bytes(read_input(spark, data_dir, "store_days"))
    )


def read_series_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Call :func:`read_days_and_stores` with a session from :func:`build_series_session`."""
    return read_days_and_stores(build_series_session(spark, data_dir), data_dir)


def stream_input(
    spark: SparkSession, data_dir: str, name: str, **options: str
) -> DataFrame:
    """Read an input as a stream that processes each Parquet file once.

    Stored tables raise ``ValueError``, because their files also contain updates and deletes, which
    a file stream cannot apply.
    """
    schema = ", ".join(
        f"{column} {data_type}" for column, data_type in INPUT_SCHEMAS[name].items()
    )
    path = resolve_input_path(spark, data_dir, name)
    if not path.endswith(".parquet"):
        raise ValueError(
            f"{path} is a stored table; a stream needs files in {name}.parquet"
        )
    location = SharedPath(spark, path)
    if location.exists() and not location.is_folder():
        # A file stream requires a folder or a glob pattern, so match a single file with a glob.
        path = f"{data_dir}/{{{name}.parquet}}"
    return enforce_schema(
        spark.readStream.schema(schema).options(**options).parquet(path), name
    )


def fingerprint_inputs(
    spark: SparkSession, data_dir: str, names: Sequence[str], settings: object = None
) -> str:
    """Return a short hash that changes when the named inputs' files or ``settings`` change.

    Jobs tag their results with it to distinguish a resumed run from a run on new data. Only file
    paths, sizes and modification times are read.
    """
    return fingerprint_paths(
        spark, [resolve_input_path(spark, data_dir, name) for name in names], settings
    )


def fingerprint_paths(
    spark: SparkSession, paths: list[str], settings: object = None
) -> str:
    """Fingerprint the files and folders at ``paths``; see :func:`fingerprint_inputs`."""
    session = clone_session(spark, small_file_task_conf(spark))
    files = (
        session.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(paths)
    )
    metadata_hash = files.agg(
        bit_xor(xxhash64("path", "length", "modificationTime"))
    ).first()[0]
    return hashlib.sha256(repr((metadata_hash, settings)).encode()).hexdigest()[:16]
