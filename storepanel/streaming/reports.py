"""Streaming jobs on the change feed of new, corrected and withdrawn daily records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit

from storepanel.operators import feeds, panel
from storepanel.operators.series import PEAK_SALES_THRESHOLD
from storepanel.sources.inputs import read_input, stream_input
from storepanel.sources.schemas import DAY_VALUE_TYPES
from storepanel.sources.tables import OutputFolder, range_partition_expr
from storepanel.streaming.runner import Pace, run_foreach_batch

ALERT_COLUMNS = (
    "report_id",
    "record_id",
    "store",
    "date",
    "sales",
    "promo",
    "store_type",
    "remark",
)

# Record or report IDs per range partition. A micro-batch reads only the partitions containing its IDs.
IDS_PER_PARTITION = 1 << 20


def stream_panel_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Upsert the latest report for each record of a known store into ``reported_panel``.

    The table keeps tombstones, so a late-arriving older report cannot restore a withdrawn record.
    Reports without a store or date go to ``reported_panel_quarantine``.
    """
    output = OutputFolder(spark, output_dir)
    record_partition, report_partition = (
        range_partition_expr(key, IDS_PER_PARTITION)
        for key in ("record_id", "report_id")
    )
    panel_table = output.table(
        "reported_panel", ["record_id"], feeds.REPORT_ORDER, record_partition
    )
    quarantine_table = output.table(
        "reported_panel_quarantine", ["report_id"], ["sent_at"], report_partition
    )
    stores_df = read_input(spark, data_dir, "stores").select(
        "store", "store_type", "competition_open_since_year", lit(True).alias("_listed")
    )

    def upsert_batch(batch_df: DataFrame, tag: str) -> None:
        quarantine_table.merge(feeds.filter_invalid_reports(batch_df), tag=tag)
        changes_df = panel.join_by_store(
            feeds.get_latest_reports(batch_df), stores_df, "left"
        )
        delete_condition = feeds.is_withdrawn() | isnull("_listed")
        panel_table.merge(
            panel.with_derived_columns(changes_df),
            delete_when=delete_condition,
            tag=tag,
        )

    reports_df = stream_input(spark, data_dir, "day_reports", **pace.source_options)
    panel_df = run_foreach_batch(panel_table, reports_df, upsert_batch, pace)
    derived_columns = ["store_type", "year", "month", "days_to_competitor"]
    return panel_df.select(
        "record_id", "report_id", "store", "date", *DAY_VALUE_TYPES, *derived_columns
    )


def stream_sales_peaks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
    threshold: int = PEAK_SALES_THRESHOLD,
) -> DataFrame:
    """Append one row to ``peak_alerts`` for each report with sales above ``threshold``.

    Duplicates can arrive at any time, so reports are deduplicated against the table itself.
    Duplicates within a micro-batch are combined before the shuffle, however many there are.
    """
    report_partition = range_partition_expr("report_id", IDS_PER_PARTITION)
    alerts_table = OutputFolder(spark, output_dir).table(
        "peak_alerts", partition=report_partition
    )
    stores_df = read_input(spark, data_dir, "stores")

    def append_alerts(batch_df: DataFrame, tag: str) -> None:
        new_peaks_df = batch_df.distinct()
        if alerts_table.exists():
            new_peaks_df = new_peaks_df.join(
                alerts_table.read(near=batch_df), "report_id", "left_anti"
            )
        alerts_table.append(
            panel.with_store_attributes(new_peaks_df, stores_df, "store_type").select(
                *ALERT_COLUMNS
            ),
            tag,
        )

    reports_df = stream_input(spark, data_dir, "day_reports", **pace.source_options)
    is_peak = (col("sales") > threshold) & ~feeds.is_withdrawn()
    return run_foreach_batch(
        alerts_table,
        feeds.filter_valid_reports(reports_df).filter(is_peak),
        append_alerts,
        pace,
    )
