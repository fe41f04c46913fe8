"""Streaming ingestion of sales CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if

from storepanel.functions.retail import is_flag_set
from storepanel.session import session_settings, small_file_task_conf
from storepanel.sources import csv_records
from storepanel.sources.csv_lines import (
    read_batch_lines,
    stream_files,
    restore_original_file_names,
)
from storepanel.sources.csv_records import SALES_LAYOUT
from storepanel.sources.filesystem import SharedPath
from storepanel.sources.scratch import cached, scratch_table
from storepanel.sources.tables import OutputFolder
from storepanel.streaming.runner import Pace, run_foreach_batch

# On these file systems, unlike object stores, file size lookups are faster on the driver than in tasks.
FAST_LOOKUP_SCHEMES = ("file:", "hdfs:", "viewfs:")


def stream_sales_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Ingest each file in the ``sales_files`` directory once and maintain ``daily_totals``.

    Valid lines are appended to ``streamed_sales`` and rejected lines to its quarantine table.
    """
    input_dir = f"{data_dir}/sales_files"
    output = OutputFolder(spark, output_dir)
    sales_table, quarantine_table, totals_table = map(
        output.table, ("streamed_sales", "streamed_sales_quarantine", "daily_totals")
    )

    def process_batch(files_df: DataFrame, tag: str) -> None:
        with (
            cached(files_df),
            scratch_table(
                csv_records.parse_lines(read_batch_lines(files_df), SALES_LAYOUT)
            ) as parsed_df,
        ):
            sales_df = csv_records.sales_records(parsed_df)
            quarantine_table.append(
                restore_original_file_names(csv_records.rejected(parsed_df), input_dir),
                tag,
            )
            sales_table.append(sales_df, tag)
            delta_df = _aggregate_daily_totals(sales_df)
            totals_table.replace(
                (
                    _merge_daily_totals(totals_table.read(), delta_df)
                    if totals_table.exists()
                    else delta_df
                ),
                tag,
            )

    conf = small_file_task_conf(spark)
    if SharedPath(spark, input_dir).qualified().startswith(FAST_LOOKUP_SCHEMES):
        listing_threshold_key = "spark.sql.sources.parallelPartitionDiscovery.threshold"
        conf[listing_threshold_key] = str(pace.files_per_batch)
    with session_settings(spark, conf):
        return run_foreach_batch(
            totals_table,
            stream_files(spark, input_dir, **pace.source_options),
            process_batch,
            pace,
        )


def _aggregate_daily_totals(sales_df: DataFrame) -> DataFrame:
    return sales_df.groupBy("date").agg(
        count("*").alias("records"),
        count_if(is_flag_set("open")).alias("open_records"),
        F.sum("sales").alias("total_sales"),
        F.sum("customers").alias("total_customers"),
    )


def _merge_daily_totals(totals_df: DataFrame, delta_df: DataFrame) -> DataFrame:
    sum_exprs = [
        F.sum(column).alias(column) for column in totals_df.columns if column != "date"
    ]
    return delta_df.unionByName(totals_df).groupBy("date").agg(*sum_exprs)
