"""Exploratory analysis jobs: summary statistics, monthly rollups, distributions, sales drivers."""

from pyspark.sql import DataFrame, SparkSession

from storepanel.operators import patterns, relationships, rollups, segments, summaries
from storepanel.operators.distribution import approx_quartiles_by_dimension
from storepanel.operators.panel import (
    filter_open_days,
    filter_trading_days,
    with_store_attributes,
)
from storepanel.sources.inputs import read_days_and_stores


def headline_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of key metrics, such as counts, date range, mean sales and top store type."""
    return summaries.headline_findings(*read_days_and_stores(spark, data_dir))


def records_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the non-null sales values for each store."""
    return summaries.records_per_store(*read_days_and_stores(spark, data_dir))


def record_count_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the distribution of non-null sales counts across stores."""
    return summaries.describe_record_counts(*read_days_and_stores(spark, data_dir))


def open_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize open-day sales across all stores."""
    days, stores = read_days_and_stores(spark, data_dir)
    return summaries.describe_chain(filter_open_days(days), stores, "sales")


def sales_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each store's open-day sales and rank the stores by their mean."""
    days, stores = read_days_and_stores(spark, data_dir)
    return summaries.rank_stores(filter_open_days(days), stores, "sales")


def customers_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each store's open-day customers and rank the stores by their mean."""
    days, stores = read_days_and_stores(spark, data_dir)
    return summaries.rank_stores(filter_open_days(days), stores, "customers")


def sales_by_store_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize open-day sales for each store type."""
    days, stores = read_days_and_stores(spark, data_dir)
    return summaries.describe_by_attribute(
        filter_open_days(days), stores, "sales", "store_type"
    )


def customers_by_store_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize open-day customers for each store type."""
    days, stores = read_days_and_stores(spark, data_dir)
    return summaries.describe_by_attribute(
        filter_open_days(days), stores, "customers", "store_type"
    )


def sales_by_assortment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize sales for each assortment, including closed days, rounded to three decimals."""
    days, stores = read_days_and_stores(spark, data_dir)
    return summaries.describe_by_attribute(
        days, stores, "sales", "assortment", digits=3
    )


def approx_sales_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of open-day sales overall, by store type and by assortment."""
    days, stores = read_days_and_stores(spark, data_dir)
    dimensions = ["store_type", "assortment"]
    records = with_store_attributes(filter_trading_days(days), stores, *dimensions)
    return approx_quartiles_by_dimension(records, "sales", dimensions)


def store_competition_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the competitor distance and store type of each store that has records."""
    return summaries.store_distances(*read_days_and_stores(spark, data_dir))


def monthly_school_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count store-days in school holidays per year and month."""
    return rollups.monthly_flag_counts(
        *read_days_and_stores(spark, data_dir), "school_holiday"
    )


def monthly_promos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count store-days with a promotion per year and month."""
    return rollups.monthly_flag_counts(*read_days_and_stores(spark, data_dir), "promo")


def monthly_avg_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean daily customers per year and month across all stores, including closed days."""
    return rollups.monthly_avg_customers(*read_days_and_stores(spark, data_dir))


def calendar_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly promotions, school holidays and customers year over year."""
    return rollups.year_over_year(*read_days_and_stores(spark, data_dir))


def approx_open_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct open stores per month, per year and overall."""
    return rollups.approx_open_stores(*read_days_and_stores(spark, data_dir))


def sales_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the kernel density estimate of open-day sales for each store type."""
    return summaries.sales_density(*read_days_and_stores(spark, data_dir))


def approx_sales_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the sales density curves by binning, with error within 1% of each curve's peak."""
    return summaries.sales_density(*read_days_and_stores(spark, data_dir), exact=False)


def distance_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the kernel density estimate of competitor distance for each store type."""
    return summaries.distance_density(*read_days_and_stores(spark, data_dir))


def distance_sales_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scatter points of competitor distance vs. sales by store type, for every open day."""
    return relationships.distance_sales_points(*read_days_and_stores(spark, data_dir))


def sample_scatter_points(
    spark: SparkSession, data_dir: str, size: int = 1000, seed: int = 42
) -> DataFrame:
    """Return a weighted sample of distance-sales points that keeps rare store types represented."""
    return relationships.sample_points(
        *read_days_and_stores(spark, data_dir), size, seed
    )


def distance_sales_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between competitor distance and sales for each store type."""
    return relationships.distance_sales_correlation(
        *read_days_and_stores(spark, data_dir)
    )


def sales_customers_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress daily sales on customer count for each store type."""
    return relationships.sales_customers_fit(*read_days_and_stores(spark, data_dir))


def promo_holiday_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each store's sales uplift during promotions and during school holidays."""
    return relationships.flag_uplift(*read_days_and_stores(spark, data_dir))


def promo2_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each participating store's sales during and outside its recurring promotion."""
    return relationships.promo2_uplift(*read_days_and_stores(spark, data_dir))


def holiday_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each state holiday type's effect on sales, from three days before to three after."""
    return patterns.holiday_effects(*read_days_and_stores(spark, data_dir))


def seasonal_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each store's weekly and yearly seasonal indices relative to its mean sales."""
    return relationships.seasonal_profiles(*read_days_and_stores(spark, data_dir))


def store_segments(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Cluster stores into ``k`` segments by mean sales and mean customers."""
    return segments.store_segments(*read_days_and_stores(spark, data_dir), k)
