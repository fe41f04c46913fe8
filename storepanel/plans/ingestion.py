"""Jobs that ingest raw CSV files into typed tables.

Files are read from the ``sales_files`` and ``store_files`` subdirectories of the data directory,
or from Parquet archives with those names. Loads overwrite their tables, so reruns are idempotent.
Rejected lines are written to ``<table>_quarantine`` with their source file and rejection reason.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from storepanel.operators import panel
from storepanel.session import estimated_bytes, run_concurrently, clone_session_for_size
from storepanel.sources import csv_records
from storepanel.sources.csv_lines import (
    list_source_files,
    read_source_lines,
    restore_original_file_names,
)
from storepanel.sources.csv_records import (
    FULL_SALES_LAYOUT,
    FULL_STORE_LAYOUT,
    SALES_LAYOUT,
    STORE_LAYOUT,
    CsvLayout,
)
from storepanel.sources.inputs import resolve_input_path, fingerprint_paths
from storepanel.sources.scratch import scratch_table
from storepanel.sources.tables import OutputFolder


def read_sales_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the valid lines of the sales files into typed records, without writing any tables."""
    return csv_records.read_sales_csv(
        spark, resolve_input_path(spark, data_dir, "sales_files")
    )


def read_stores_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the store files into the store list, without writing any tables."""
    return csv_records.read_stores_csv(
        spark, resolve_input_path(spark, data_dir, "store_files")
    )


def load_sales_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the sales files into ``loaded_sales`` and quarantine malformed lines."""
    path = resolve_input_path(spark, data_dir, "sales_files")
    output = OutputFolder(spark, output_dir)
    return load(output, "loaded_sales", path, SALES_LAYOUT, csv_records.sales_records)


def load_store_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the store files into ``loaded_stores`` and quarantine malformed lines."""
    path = resolve_input_path(spark, data_dir, "store_files")
    output = OutputFolder(spark, output_dir)
    return load(output, "loaded_stores", path, STORE_LAYOUT, csv_records.store_list)


def load_all_columns(
    spark: SparkSession,
    sales_path: str,
    stores_path: str,
    output_dir: str | None = None,
) -> DataFrame:
    """Load all columns of the sales and store CSV files or directories and return their join.

    Writes ``store_days`` and ``stores``, including state holidays and the recurring promotion, so
    the output directory can serve as ``data_dir`` for any other job. Unrecognized columns are
    preserved in those tables in the ``other_columns`` map. Unchanged inputs are not reloaded.
    """
    output = OutputFolder(spark, output_dir)

    def load_if_changed(
        table_name: str, path: str, layout: CsvLayout, transform: Callable
    ) -> DataFrame:
        df = load(
            output,
            table_name,
            path,
            layout,
            transform,
            fingerprint_paths(spark, [path], layout),
        )
        return df.select(*layout.headers, *layout.optional)

    days, stores = run_concurrently(
        spark,
        partial(
            load_if_changed,
            "store_days",
            sales_path,
            FULL_SALES_LAYOUT,
            csv_records.numbered_records,
        ),
        partial(
            load_if_changed,
            "stores",
            stores_path,
            FULL_STORE_LAYOUT,
            csv_records.winning_lines,
        ),
    )
    return panel.join_by_store(days, stores)


def files_to_panel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the sales and store files and write their join to ``loaded_panel``.

    ``sales_without_store`` contains per-store counts of the unmatched lines dropped by the join.
    """
    output = OutputFolder(spark, output_dir)
    jobs = (load_sales_files, load_store_files)
    load_tasks = (partial(job, spark, data_dir, output.path) for job in jobs)
    total_bytes = sum(map(estimated_bytes, run_concurrently(spark, *load_tasks)))
    # Size the tasks for the shuffle join needed when the store list is too large to broadcast.
    sized_output = OutputFolder(clone_session_for_size(spark, total_bytes), output.path)
    sales, stores = (
        sized_output.table(name).read().drop("file_id")
        for name in ("loaded_sales", "loaded_stores")
    )
    unmatched_counts = (
        sales.groupBy("store")
        .agg(count("*").alias("lines"))
        .join(stores, "store", "anti")
    )
    loaded_panel, _ = run_concurrently(
        spark,
        partial(output.publish, "loaded_panel", panel.build_panel(sales, stores)),
        partial(output.publish, "sales_without_store", unmatched_counts),
    )
    return loaded_panel


def file_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the accepted and rejected lines of each sales file, with rejection reasons.

    Empty files also get a row, with a null ``file_id`` unless the file name has a delivery number.
    """
    path = resolve_input_path(spark, data_dir, "sales_files")
    parsed = csv_records.parse_lines(read_source_lines(spark, path), SALES_LAYOUT)
    return csv_records.audit_files(
        restore_original_file_names(list_source_files(spark, path), path), parsed
    )


def load(
    output: OutputFolder,
    table_name: str,
    path: str,
    layout: CsvLayout,
    transform: Callable[[DataFrame], DataFrame],
    tag: str = "",
) -> DataFrame:
    """Load CSV files into a table and quarantine the rejected lines.

    The target table is written last, so its presence indicates a complete load. Files are parsed
    once into an unpartitioned scratch table; partitioning it by parse outcome would force each
    task to buffer and sort all of its lines.
    """
    table = output.table(table_name)
    if table.is_tagged(tag):
        return table.read()
    lines = read_source_lines(output.spark, path)
    with scratch_table(csv_records.parse_lines(lines, layout)) as parsed:
        rejected_lines = restore_original_file_names(csv_records.rejected(parsed), path)
        output.table(f"{table_name}_quarantine").replace(rejected_lines, tag)
        return table.replace(transform(parsed), tag)
