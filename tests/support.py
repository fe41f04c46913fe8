"""Helpers for building small test inputs and comparing results."""

import datetime
import io
import math
import statistics
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from storepanel.definitions import sql_definition
from storepanel.sources.filesystem import SharedPath
from storepanel.sources.schemas import INPUT_SCHEMAS
from storepanel.sources.tables import Table

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

date = datetime.date.fromisoformat


def make_arrow_table(name, rows):
    """Build an Arrow table with the named input's schema. Omitted columns are null."""
    schema = pa.schema(
        {column: ARROW_TYPES[dtype] for column, dtype in INPUT_SCHEMAS[name].items()}
    )
    return pa.Table.from_pylist(rows, schema)


def make_df(spark, name, rows):
    return spark.createDataFrame(make_arrow_table(name, rows))


def add_sequential_ids(rows, column="record_id"):
    return [{column: index} | row for index, row in enumerate(rows)]


def write_inputs(data_dir, **tables):
    """Write each input as a single Parquet file and return the data directory."""
    Path(data_dir).mkdir(exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), f"{data_dir}/{name}.parquet")
    return str(data_dir)


def append_parquet_file(data_dir, name, rows):
    """Atomically add a Parquet part file to an input directory."""
    input_dir = Path(data_dir, f"{name}.parquet")
    input_dir.mkdir(parents=True, exist_ok=True)
    part_number = len(list(input_dir.iterdir()))
    pq.write_table(make_arrow_table(name, rows), input_dir / "_incoming")
    (input_dir / "_incoming").rename(input_dir / f"part-{part_number}.parquet")


def write_csv_files(data_dir, name, files):
    """Write archived file records to disk as CSV files and return the data directory."""
    input_dir = Path(data_dir, name)
    input_dir.mkdir(parents=True, exist_ok=True)
    for file in files:
        path = input_dir / f"{file['file_id']}__{file['file_name']}"
        path.write_bytes((file["content"] or "").encode())
    return str(data_dir)


def median_file_size(files):
    """Return the median size in bytes, a threshold that classifies about half the files as large."""
    return int(
        statistics.median(len((file["content"] or "").encode()) for file in files)
    )


def run_sql(data_dir, definition_name):
    """Run one of the library's SQL definitions in DuckDB and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in INPUT_SCHEMAS:
                connection.register("source", pq.read_table(path))
                connection.execute(f"CREATE TABLE {path.stem} AS FROM source")
        return connection.sql(sql_definition(definition_name)).to_arrow_table()


def to_sorted_tuples(data):
    """Return the rows of a DataFrame or Arrow table as tuples in a deterministic order."""
    table = data if isinstance(data, pa.Table) else data.toArrow()
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(actual, expected):
    """Assert equal columns, types and rows, ignoring row order and floating-point summation error."""
    actual, expected = (
        data if isinstance(data, pa.Table) else data.toArrow()
        for data in (actual, expected)
    )
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert len(actual) == len(expected)
    abs_tols = [1e-15 if name == "density" else 1e-9 for name in actual.schema.names]
    for actual_row, expected_row in zip(
        to_sorted_tuples(actual), to_sorted_tuples(expected)
    ):
        for left, right, abs_tol in zip(actual_row, expected_row, abs_tols):
            if isinstance(left, float) and isinstance(right, float):
                assert math.isclose(left, right, rel_tol=1e-9, abs_tol=abs_tol), (
                    actual_row,
                    expected_row,
                )
            else:
                assert left == right, (actual_row, expected_row)


def get_physical_plan(df):
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def open_table(spark, base_dir, name):
    return Table(spark, f"{base_dir}/{name}")


class Stopped(Exception):
    """Raised to simulate the application being killed."""


def stop_before_commit(monkeypatch, table_name):
    """Simulate a crash after the table's files are written but before they are committed."""
    return _fail_at_commit(monkeypatch, table_name, committed=False)


def stop_after_commit(monkeypatch, table_name):
    """Simulate a crash immediately after the table is committed."""
    return _fail_at_commit(monkeypatch, table_name, committed=True)


@contextmanager
def _fail_at_commit(monkeypatch, table_name, committed):
    original_touch = SharedPath.touch

    def failing_touch(path):
        should_fail = f"/{table_name}/_commits/" in str(path)
        if committed or not should_fail:
            original_touch(path)
        if should_fail:
            raise Stopped(table_name)

    with monkeypatch.context() as patch:
        patch.setattr(SharedPath, "touch", failing_touch)
        yield
