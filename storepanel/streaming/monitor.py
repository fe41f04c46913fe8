"""Streaming evaluation of sales estimates against actual sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnotnull, lit, unix_date

from storepanel.forecasting import scoring
from storepanel.functions.dates import week_start
from storepanel.functions.numeric import smape_term
from storepanel.operators.joins import skew_aware_join
from storepanel.sources.inputs import stream_input
from storepanel.sources.scratch import cached
from storepanel.sources.tables import OutputFolder, range_partition_expr
from storepanel.streaming.runner import Pace, run_foreach_batch


def stream_smape_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain ``weekly_smape``, scoring each estimate against every record for its store and date.

    Either side may arrive first and neither expires, so a stream-stream join would need unbounded
    state. Instead, each side is aggregated to counts and appended to a table partitioned by week,
    ``seen_sales`` or ``seen_estimates``. A micro-batch reads only the matching partitions of the
    other side and scores only the newly matched pairs.
    """
    output = OutputFolder(spark, output_dir)
    week_partition = range_partition_expr(unix_date("date"), 7)
    smape_table = output.table("weekly_smape")
    sales_table = output.table("seen_sales", partition=week_partition)
    estimates_table = output.table("seen_estimates", partition=week_partition)

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        with (
            cached(
                _count_batch_values(batch_df, ["sales"], "records", tag)
            ) as new_sales_df,
            cached(
                _count_batch_values(batch_df, ["issuer", "estimate"], "estimates", tag)
            ) as new_estimates_df,
        ):
            sales_table.append(new_sales_df, tag)
            estimates_table.append(new_estimates_df, tag)
            scores_df = _score_estimates(
                new_sales_df, estimates_table.read(near=new_sales_df)
            )
            if smape_table.exists():
                prior_sales_df = sales_table.read(near=new_estimates_df).filter(
                    col("batch") != tag
                )
                scores_df = scores_df.union(
                    _score_estimates(prior_sales_df, new_estimates_df)
                ).union(smape_table.read())
            smape_table.replace(
                scoring.pool_scores(scores_df, ["issuer", "week_start"]), tag
            )

    days_df = stream_input(spark, data_dir, "store_days", **pace.source_options)
    estimates_df = stream_input(
        spark, data_dir, "sales_estimates", **pace.source_options
    )
    actuals_df = days_df.filter(isnotnull("sales")).select("store", "date", "sales")
    valid_estimates_df = scoring.filter_valid_estimates(estimates_df).drop("issued_on")
    combined_df = actuals_df.unionByName(valid_estimates_df, allowMissingColumns=True)
    return run_foreach_batch(smape_table, combined_df, process_batch, pace)


def _count_batch_values(
    batch_df: DataFrame, value_columns: list[str], count_column: str, tag: str
) -> DataFrame:
    """Count rows by store, date and non-null values, so duplicates add weight instead of join rows."""
    grouped = batch_df.dropna(subset=value_columns).groupBy(
        "store", "date", *value_columns
    )
    return grouped.agg(count("*").alias(count_column), lit(tag).alias("batch"))


def _score_estimates(sales: DataFrame, estimates: DataFrame) -> DataFrame:
    """Join sales and estimate counts on store and date, returning each pair's sMAPE term and weight."""
    return skew_aware_join(
        sales, estimates.drop("batch"), ["store", "date"], spread_by=["sales"]
    ).select(
        "issuer",
        week_start().alias("week_start"),
        (col("records") * col("estimates")).alias("scored"),
        smape_term("sales", "estimate").alias("smape"),
    )
