"""Streaming jobs that maintain aggregates over daily records arriving in any order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, inline, isnotnull, struct

from storepanel.functions.numeric import percent_change
from storepanel.operators import impact, panel, rollups, series
from storepanel.operators.feeds import STORE_MONTH_KEY
from storepanel.sources.inputs import read_input, stream_input
from storepanel.sources.scratch import cached
from storepanel.sources.tables import OutputFolder, range_partition_expr
from storepanel.streaming.runner import Pace, run_foreach_batch

# Store IDs per range partition. A micro-batch reads only the partitions containing its stores.
STORES_PER_PARTITION = 256


def stream_monthly_activity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain ``monthly_activity``: records, promotions, school holidays and mean customers.

    Each micro-batch is pre-aggregated by store and month, joined to the stores and then merged
    into the table. Joining in the stream would shuffle all of a skewed store's records to one task.
    """
    table = OutputFolder(spark, output_dir).table("monthly_activity")
    stores_df = read_input(spark, data_dir, "stores")

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        monthly_df = rollups.aggregate_by_month(batch_df, stores_df)
        if table.exists():
            monthly_df = rollups.merge_monthly_aggregates(
                monthly_df.union(table.read())
            )
        table.replace(monthly_df, tag)

    days_df = stream_input(spark, data_dir, "store_days", **pace.source_options)
    projected_df = days_df.select(
        "store", "date", "customers", "promo", "school_holiday"
    )
    return run_foreach_batch(table, projected_df, process_batch, pace).drop(
        *rollups.CUSTOMER_TOTALS
    )


def stream_recent_store_averages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain ``recent_averages``: each store's averages over its latest 90 open-day records.

    Each store's row also holds those records, and a micro-batch is reduced to its latest 90 per
    store before being combined with them. A stateful operator would shuffle all of a skewed
    store's records in the batch to one task.
    """
    store_partition = range_partition_expr("store", STORES_PER_PARTITION)
    table = OutputFolder(spark, output_dir).table(
        "recent_averages", ["store"], partition=store_partition
    )
    stores_df = read_input(spark, data_dir, "stores").select("store")
    record_columns = ["record_id", "date", "sales", "customers"]

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        latest_df = (
            series.last_records(batch_df)
            .join(stores_df, "store")
            .select("store", *record_columns)
        )
        if table.exists():
            existing_df = table.read(near=batch_df).join(
                batch_df.select("store").distinct(), "store"
            )
            latest_df = series.last_records(
                latest_df.union(existing_df.select("store", inline("kept")))
            )
        averages_df = latest_df.groupBy("store").agg(
            count("*").cast("int").alias("records"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            *series.rounded_averages(),
            collect_list(struct(*record_columns)).alias("kept"),
        )
        table.merge(averages_df, tag=tag)

    open_days_df = panel.filter_open_days(
        stream_input(spark, data_dir, "store_days", **pace.source_options)
    )
    return run_foreach_batch(
        table, open_days_df.select("store", *record_columns), process_batch, pace
    ).drop("kept")


def stream_competitor_impact(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain ``running_impact`` as data arrives for the months after a competitor opens.

    The streaming state holds the monthly means of all stores. Means updated by a micro-batch are
    upserted into ``running_months``, and the impact is recomputed only for the affected stores.
    """
    output = OutputFolder(spark, output_dir)
    store_partition = range_partition_expr("store", STORES_PER_PARTITION)
    months_table = output.table(
        "running_months", STORE_MONTH_KEY, partition=store_partition
    )
    impact_table = output.table("running_impact", key=["store"])
    stores_df = read_input(spark, data_dir, "stores").filter(
        isnotnull("competition_open_since_year")
    )

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        with cached(batch_df):
            # Force evaluation so the streaming state advances even when both writes are skipped.
            batch_df.count()
            months_table.merge(batch_df, tag=tag)
            history_df = months_table.read(near=batch_df).join(
                batch_df.select("store").distinct(), "store"
            )
            before_after_df = impact.aggregate_before_after(
                impact.build_event_window(history_df, stores_df), "mean_sales"
            )
            impact_df = before_after_df.select(
                "store",
                col("months_before").cast("int"),
                col("months_after").cast("int"),
                "mean_sales_before",
                "mean_sales_after",
                percent_change("mean_sales_before", "mean_sales_after").alias(
                    "impact_pct"
                ),
            )
            impact_table.merge(impact_df, tag=tag)

    days_df = stream_input(spark, data_dir, "store_days", **pace.source_options)
    monthly_means_df = rollups.store_months(days_df).select(
        *STORE_MONTH_KEY, "mean_sales"
    )
    return run_foreach_batch(
        impact_table, monthly_means_df, process_batch, pace, mode="update"
    )
