"""Jobs that measure the impact of a nearby competitor's opening on store sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from storepanel.operators import fixed_effects, impact, panel, rollups
from storepanel.sources.inputs import read_days_and_stores, read_series_inputs
from storepanel.sources.scratch import materialize
from storepanel.sources.tables import OutputFolder


def _read_store_months_and_stores(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    days, stores = read_days_and_stores(spark, data_dir)
    return rollups.store_months(days), stores


def competitor_impact(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare each store's four months before and after the start of its competitor's opening year.

    Overwrites the ``competitor_impact`` table with the result.
    """
    impacts = impact.competitor_impact(*_read_store_months_and_stores(spark, data_dir))
    return OutputFolder(spark, output_dir).publish("competitor_impact", impacts)


def competitor_impact_by_open_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the four months before and after the competitor's recorded opening month."""
    return impact.competitor_impact(
        *_read_store_months_and_stores(spark, data_dir), use_open_month=True
    )


def later_competitor_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stores that predate their competitor, with the length of their history."""
    return impact.find_stores_predating_competitor(
        *_read_store_months_and_stores(spark, data_dir)
    )


def later_competitor_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all daily records of the stores that predate their competitor."""
    days, stores = read_days_and_stores(spark, data_dir)
    affected_stores = impact.find_stores_predating_competitor(
        rollups.store_months(days), stores
    ).select("store")
    return panel.filter_to_listed_stores(days, materialize(affected_stores)).select(
        *days.columns
    )


def competitor_timeline(
    spark: SparkSession, data_dir: str, store: int | None = None
) -> DataFrame:
    """Return the monthly series for one or all stores, with the competitor's opening flagged."""
    timeline = impact.build_store_timeline(
        *_read_store_months_and_stores(spark, data_dir)
    )
    return timeline if store is None else timeline.filter(col("store") == store)


def turning_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's first month with a competitor and that month's ordinal in its series."""
    turning_points = competitor_timeline(spark, data_dir).filter("is_turning_point")
    return turning_points.select(
        "store", "year_month", "month_ordinal", "competition_distance"
    )


def event_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the store-months used to compute impact, at offsets -4 to 3 from the opening."""
    window_months = impact.build_event_window(
        *_read_store_months_and_stores(spark, data_dir)
    )
    return window_months.select(
        "store", "month_offset", "year", "month", "mean_sales", "mean_customers"
    )


def negative_impact_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the stores whose sales fell after a competitor opened, largest loss first."""
    return impact.rank_stores_by_sales_loss(
        impact.competitor_impact(*_read_store_months_and_stores(spark, data_dir))
    )


def impact_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scatter points of sales loss vs. competitor distance, sized by customer change.

    Only stores whose sales fell are included.
    """
    return impact.impact_scatter_points(
        impact.competitor_impact(*_read_store_months_and_stores(spark, data_dir))
    )


def impact_by_distance_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the stores' sales impact by competitor distance band."""
    return impact.impact_by_distance_band(
        *_read_store_months_and_stores(spark, data_dir)
    )


def competitor_impact_vs_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sales impact relative to unaffected stores of the same type over the same months."""
    return impact.impact_vs_peers(*_read_store_months_and_stores(spark, data_dir))


def competitor_event_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average monthly sales profile around a competitor's opening."""
    return impact.event_profile(*_read_store_months_and_stores(spark, data_dir))


def competitor_arrival_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a model feature that flags records on or after the opening of a later competitor."""
    days, stores = read_days_and_stores(spark, data_dir)
    return panel.flag_competitor_arrival(
        days.select("record_id", "store", "date"), stores
    )


def competitor_effect_two_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the chain-wide effect of a competitor opening with store and date fixed effects."""
    return fixed_effects.competitor_effect_two_way(*read_series_inputs(spark, data_dir))
