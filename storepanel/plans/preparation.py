"""Jobs that build, validate and clean the panel of daily records joined with store attributes."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from storepanel.operators import panel, quality
from storepanel.session import run_concurrently
from storepanel.sources.inputs import read_days_and_stores, read_input
from storepanel.sources.tables import OutputFolder

# Default record IDs to inspect after imputation.
SPOT_CHECK_RECORD_IDS = (260, 290, 621, 878)


def build_panel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join daily records with store attributes, add derived columns and write the ``panel`` table.

    Both input schemas are validated on read. ``panel_report`` contains the panel's row and column
    counts and the number of records dropped because they have no matching store.
    """
    days, stores = read_days_and_stores(spark, data_dir)
    output = OutputFolder(spark, output_dir)
    panel_df = output.publish("panel", panel.build_panel(days, stores))
    metrics = {
        "column_count": lit(len(panel_df.columns)),
        "records_dropped": days.agg(count("*")).scalar() - col("row_count"),
    }
    output.report(
        "panel_report", panel_df.agg(count("*").alias("row_count")).withColumns(metrics)
    )
    return panel_df


def panel_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the panel's first five records, along with its row and column counts."""
    return panel.preview_panel(*read_days_and_stores(spark, data_dir))


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the panel's row and column counts."""
    return panel.shape(*read_days_and_stores(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type and the non-null and null counts of each panel column."""
    return quality.profile_columns(*read_days_and_stores(spark, data_dir))


def validate_inputs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count violations per rule; write invalid rows to ``failing_days`` and ``failing_stores``."""
    days, stores = read_days_and_stores(spark, data_dir)
    output = OutputFolder(spark, output_dir)
    invalid_days, invalid_stores = run_concurrently(
        spark,
        lambda: output.publish("failing_days", quality.failing_days(days, stores)),
        lambda: output.publish("failing_stores", quality.failing_stores(days, stores)),
    )
    return quality.count_rule_violations(
        days, invalid_days, list(quality.daily_validation_rules())
    ).union(
        quality.count_rule_violations(
            stores, invalid_stores, list(quality.store_validation_rules())
        )
    )


def unmatched_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the stores, records and sales dropped from either side when joining the inputs."""
    return quality.find_unmatched_stores(*read_days_and_stores(spark, data_dir))


def repeated_store_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate store-days, distinguishing exact duplicates from conflicting values."""
    return quality.find_duplicate_store_days(read_input(spark, data_dir, "store_days"))


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the missing date ranges that make the stores' time series differ in length."""
    return quality.find_series_gaps(read_input(spark, data_dir, "store_days"))


def missing_distance_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records whose store has no competitor distance, before imputation."""
    return panel.missing_distance_records(*read_days_and_stores(spark, data_dir))


def impute_competition(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute missing competitor values and write the result to ``filled_records``.

    ``missing_before_filling`` contains the null count of each panel column. The inputs are left
    unchanged, because the analyses must not mistake an imputed year for a competitor's opening.
    """
    days, stores = read_days_and_stores(spark, data_dir)
    records = panel.competition_records(days, stores)
    output = OutputFolder(spark, output_dir)
    _, imputed_df = run_concurrently(
        spark,
        partial(
            output.publish,
            "missing_before_filling",
            quality.profile_columns(days, stores),
        ),
        partial(output.publish, "filled_records", panel.fill_competition(records)),
    )
    return imputed_df


def spot_check_rows(
    spark: SparkSession,
    data_dir: str,
    record_ids: Sequence[int] = SPOT_CHECK_RECORD_IDS,
) -> DataFrame:
    """Look up records by ID to inspect their imputed competitor values."""
    days, stores = read_days_and_stores(spark, data_dir)
    selected_days = days.filter(col("record_id").isin(*record_ids))
    return panel.fill_competition(panel.competition_records(selected_days, stores))
