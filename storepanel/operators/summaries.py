"""Summary statistics of daily records, by store and by store attribute."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    desc_nulls_last,
    try_divide,
    when,
)

from storepanel.functions.dates import year_and_month, year_month_label
from storepanel.functions.numeric import round_half_even
from storepanel.functions.retail import is_flag_set
from storepanel.operators.density import binned_density, kernel_density
from storepanel.operators.distribution import describe, describe_many
from storepanel.operators.impact import competitor_impact, filter_stores_with_sales_loss
from storepanel.operators.panel import (
    filter_to_listed_stores,
    filter_open_days,
    with_store_attributes,
)
from storepanel.operators.ranking import add_global_row_numbers
from storepanel.sources.scratch import materialize


def records_per_store(days: DataFrame, stores: DataFrame) -> DataFrame:
    """Count non-null sales values as ``num_records`` for each listed store that has records."""
    counts = days.groupBy("store").agg(count("sales").alias("num_records"))
    return counts.join(stores, "store", "left_semi")


def describe_record_counts(days: DataFrame, stores: DataFrame) -> DataFrame:
    """Summarize the distribution of per-store record counts; ``count`` is the number of stores."""
    return describe(records_per_store(days, stores), "num_records")


def describe_chain(days: DataFrame, stores: DataFrame, measure: str) -> DataFrame:
    """Summarize ``measure`` across all listed stores in one row, rounded to two decimals."""
    return describe(filter_to_listed_stores(days, stores), measure, digits=2)


def describe_by_attribute(
    days: DataFrame, stores: DataFrame, measure: str, attribute: str, digits: int = 2
) -> DataFrame:
    """Summarize ``measure`` for each value of a store attribute, pooling the stores' records."""
    return describe(
        with_store_attributes(days, stores, attribute), measure, [attribute], digits
    )


def rank_stores(days: DataFrame, stores: DataFrame, measure: str) -> DataFrame:
    """Summarize ``measure`` per store; ``mean_rank`` is 1 for the highest rounded mean."""
    store_stats = describe_many(days, measure, ["store"], digits=2)
    # Materialize first: the sort samples its input, which would compute all quartiles twice.
    listed_store_stats = materialize(store_stats.join(stores.select("store"), "store"))
    return add_global_row_numbers(
        listed_store_stats, [desc_nulls_last("mean"), "store"], "mean_rank"
    )


def store_distances(days: DataFrame, stores: DataFrame) -> DataFrame:
    """Return the competitor distance and store type of each store that has records."""
    stores_with_records = days.select("store").distinct()
    return stores.join(stores_with_records, "store").select(
        "store", "competition_distance", "store_type"
    )


def sales_density(days: DataFrame, stores: DataFrame, exact: bool = True) -> DataFrame:
    """Estimate the density of open-day sales for each store type."""
    records = with_store_attributes(filter_open_days(days), stores, "store_type")
    return (kernel_density if exact else binned_density)(records, "sales", "store_type")


def distance_density(days: DataFrame, stores: DataFrame) -> DataFrame:
    """Estimate the density of competitor distance for each store type, counting each store once."""
    distances = materialize(store_distances(days, stores))
    return kernel_density(distances, "competition_distance", "store_type")


def headline_findings(days: DataFrame, stores: DataFrame) -> DataFrame:
    """Compute the key exploratory metrics as one row, in a single pass over the records."""
    monthly_totals = materialize(
        _aggregate_monthly_totals(days).join(
            stores.select("store", "store_type"), "store"
        )
    )
    mean_open_sales, mean_open_customers = (
        try_divide(F.sum(f"open_{measure}"), F.sum(f"open_{measure}_count"))
        for measure in ("sales", "customers")
    )
    per_store = monthly_totals.groupBy("store").agg(
        F.sum("sales_count").alias("num_records"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.sum("open_sales").alias("open_sales"),
        F.sum("open_sales_count").alias("open_sales_count"),
        mean_open_customers.alias("mean_customers"),
    )
    top_store_type = (
        monthly_totals.groupBy("store_type")
        .agg(mean_open_sales.alias("mean_sales"))
        .dropna()
        .orderBy(desc("mean_sales"), "store_type")
        .select("store_type")
    )
    peak_promo_month = (
        monthly_totals.filter(col("promo_count") > 0)
        .groupBy("year", "month")
        .agg(F.sum("promo_count").alias("promo_count"))
        .orderBy(desc("promo_count"), "year", "month")
        .select(year_month_label())
    )
    stores_with_loss = filter_stores_with_sales_loss(
        competitor_impact(monthly_totals.drop("store_type"), stores)
    )
    return per_store.agg(
        count("*").alias("store_count"),
        F.min("num_records").alias("min_records"),
        F.max("num_records").alias("max_records"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        round_half_even(mean_open_sales, 2).alias("mean_open_sales"),
        round_half_even(F.min("mean_customers"), 2).alias("min_mean_customers"),
        round_half_even(F.max("mean_customers"), 2).alias("max_mean_customers"),
    ).withColumns(
        {
            "top_store_type": top_store_type.limit(1).scalar(),
            "peak_promo_month": peak_promo_month.limit(1).scalar(),
            "stores_hurt": stores_with_loss.agg(count("*")).scalar(),
        }
    )


def _aggregate_monthly_totals(days: DataFrame) -> DataFrame:
    """Compute the store-month aggregates needed by :func:`headline_findings`."""
    open_day_aggs = []
    for measure in ("sales", "customers"):
        open_day_value = when(is_flag_set("open"), col(measure).cast("double"))
        open_day_aggs.append(F.sum(open_day_value).alias(f"open_{measure}"))
        open_day_aggs.append(count(open_day_value).alias(f"open_{measure}_count"))
    return days.groupBy("store", *year_and_month()).agg(
        count("sales").alias("sales_count"),
        avg("sales").alias("mean_sales"),
        avg("customers").alias("mean_customers"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        count_if(is_flag_set("promo")).alias("promo_count"),
        *open_day_aggs,
    )
