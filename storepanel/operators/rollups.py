"""Aggregations of daily records by store and date, by store and month, and by month.

Records are aggregated before any join with the store list. This reduces shuffle size and limits
skew, since each store then has at most one row per date or month.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    format_string,
    isnull,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    try_divide,
    when,
)

from storepanel.functions.dates import year_and_month
from storepanel.functions.numeric import sketch_merge_salt
from storepanel.functions.retail import is_flag_set
from storepanel.operators.panel import filter_open_days

# A theta sketch of 2^14 hashes is exact up to that many stores and within about 1% beyond.
HLL_LG_CONFIG_K = 14

# Mean customers is stored as a sum and a count so that partial aggregates can be merged.
CUSTOMER_TOTALS = ("total_customers", "count_customers")


def aggregate_by_store_date(days: DataFrame, stores: DataFrame) -> DataFrame:
    """Compute ``records``, ``mean_sales`` and ``mean_customers`` per listed store and date."""
    return (
        days.groupBy("store", "date")
        .agg(
            count("*").alias("records"),
            avg("sales").alias("mean_sales"),
            avg("customers").alias("mean_customers"),
        )
        .join(stores, "store", "left_semi")
    )


def store_months(days: DataFrame) -> DataFrame:
    """Compute the record count, means and latest date per store (listed or not) and month."""
    return days.groupBy("store", *year_and_month()).agg(
        count("*").alias("records"),
        avg("sales").alias("mean_sales"),
        avg("customers").alias("mean_customers"),
        F.max("date").alias("last_date"),
    )


def aggregate_by_month(days: DataFrame, stores: DataFrame) -> DataFrame:
    """Compute monthly record counts, flag counts and mean customers across all listed stores.

    Counts are of store-days, not distinct dates. Closed days are included and lower the mean.
    """
    per_store = days.groupBy("store", *year_and_month()).agg(
        count("*").alias("records"),
        count_if(is_flag_set("promo")).alias("count_promo"),
        count_if(is_flag_set("school_holiday")).alias("count_school_holiday"),
        F.sum(col("customers").cast("double")).alias("total_customers"),
        count("customers").alias("count_customers"),
    )
    return merge_monthly_aggregates(per_store.join(stores, "store", "left_semi"))


def merge_monthly_aggregates(partial_aggregates: DataFrame) -> DataFrame:
    """Merge partial :func:`aggregate_by_month` results computed over disjoint sets of records."""
    sum_columns = ("records", "count_promo", "count_school_holiday", *CUSTOMER_TOTALS)
    return (
        partial_aggregates.groupBy("year", "month")
        .agg(*(F.sum(column).alias(column) for column in sum_columns))
        .withColumn("avg_customers", try_divide(*CUSTOMER_TOTALS))
    )


def monthly_flag_counts(days: DataFrame, stores: DataFrame, flag: str) -> DataFrame:
    """Count records with ``flag`` set per month as ``count_<flag>``, omitting months with none."""
    return aggregate_by_month(days.filter(is_flag_set(flag)), stores).select(
        "year", "month", col("records").alias(f"count_{flag}")
    )


def monthly_avg_customers(days: DataFrame, stores: DataFrame) -> DataFrame:
    """Compute the mean customers per record for each month."""
    return aggregate_by_month(days, stores).select("year", "month", "avg_customers")


def year_over_year(days: DataFrame, stores: DataFrame) -> DataFrame:
    """Compare each month's promotion share, holiday share and customers with the prior year's."""
    metrics = {
        "promo_share": col("count_promo") / col("records"),
        "school_holiday_share": col("count_school_holiday") / col("records"),
        "avg_customers": col("avg_customers"),
    }
    prior_year_window = Window.partitionBy("month").orderBy("year").rangeBetween(-1, -1)
    prior_metrics = {
        f"prior_{name}": F.max(metric).over(prior_year_window)
        for name, metric in metrics.items()
    }
    columns = [metric.alias(name) for name, metric in (metrics | prior_metrics).items()]
    return aggregate_by_month(days, stores).select("year", "month", "records", *columns)


def approx_open_stores(days: DataFrame, stores: DataFrame) -> DataFrame:
    """Count open records and estimate distinct open stores per month, per year and for ``all``.

    Longer periods merge the monthly theta sketches instead of rescanning the records.
    """
    monthly_sketches = (
        filter_open_days(days)
        .groupBy("store", *year_and_month())
        .agg(count("*").alias("records"))
        .join(stores, "store", "left_semi")
        .groupBy("year", "month", sketch_merge_salt())
        .agg(
            F.sum("records").alias("records"),
            theta_sketch_agg("store", HLL_LG_CONFIG_K).alias("seen"),
        )
    )
    period = (
        when(isnull("year"), "all")
        .when(isnull("month"), format_string("%04d", "year"))
        .otherwise(format_string("%04d-%02d", "year", "month"))
    )
    return (
        monthly_sketches.rollup("year", "month")
        .agg(
            F.sum("records").alias("open_records"),
            theta_sketch_estimate(theta_union_agg("seen", HLL_LG_CONFIG_K)).alias(
                "open_stores"
            ),
        )
        .select(period.alias("period"), "open_records", "open_stores")
    )
