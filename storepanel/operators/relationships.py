"""Relate open-day sales to competitor distance, customers, promotions and seasonality."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    covar_pop,
    inline,
    isnotnull,
    isnull,
    lit,
    month,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from storepanel.functions.dates import iso_weekday
from storepanel.functions.numeric import mean_where, percent_change
from storepanel.functions.retail import is_flag_set, promo2_is_running, promo2_schedule
from storepanel.operators.distribution import mean_ranks, value_counts
from storepanel.operators.joins import skew_aware_join
from storepanel.operators.panel import join_by_store, filter_trading_days
from storepanel.operators.sampling import stratified_sample
from storepanel.session import run_concurrently
from storepanel.sources.scratch import materialize

UPLIFT_FLAGS = ("promo", "school_holiday")
POINT_ATTRIBUTES = ("store_type", "competition_distance")


def distance_sales_points(daily_df: DataFrame, stores_df: DataFrame) -> DataFrame:
    """Return open-day records with non-null sales, store type and competitor distance."""
    points_df = join_by_store(
        filter_trading_days(daily_df),
        stores_df.select("store", *POINT_ATTRIBUTES).dropna(),
    )
    return points_df.select("record_id", *POINT_ATTRIBUTES, "sales")


def sample_points(
    daily_df: DataFrame, stores_df: DataFrame, sample_size: int, seed: int
) -> DataFrame:
    """Sample up to ``sample_size`` :func:`distance_sales_points` per store type, with weights."""
    counts_df = (
        _count_points_per_store(daily_df, stores_df)
        .groupBy("store_type")
        .sum("records")
    )
    points_df = distance_sales_points(daily_df, stores_df)
    return stratified_sample(
        points_df, "store_type", "record_id", sample_size, seed, counts_df
    )


def _count_points_per_store(daily_df: DataFrame, stores_df: DataFrame) -> DataFrame:
    counts_df = (
        filter_trading_days(daily_df).groupBy("store").agg(count("*").alias("records"))
    )
    return counts_df.join(
        stores_df.select("store", *POINT_ATTRIBUTES).dropna(), "store"
    )


def _has_distinct_values(column: str) -> Column:
    """Return an aggregate that is true for a non-constant column; computed variance is too inexact."""
    return F.min(column) < F.max(column)


def _safe_corr(x: str, y: str) -> Column:
    """Return a Pearson correlation aggregate that is null, not an error, for a constant column."""
    correlation = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return when(_has_distinct_values(x) & _has_distinct_values(y), correlation)


def distance_sales_correlation(daily_df: DataFrame, stores_df: DataFrame) -> DataFrame:
    """Compute Pearson and Spearman correlations of competitor distance and sales per store type.

    Ranks are computed on the distinct values and joined back, so the records are never sorted.
    """
    distance_col = "competition_distance"
    points_df = distance_sales_points(daily_df, stores_df)
    per_store_df = materialize(_count_points_per_store(daily_df, stores_df))

    def compute_ranks(
        df: DataFrame, column: str, weight: Column | None = None
    ) -> DataFrame:
        ranked_df = mean_ranks(
            value_counts(df, column, ["store_type"], weight), ["store_type"]
        )
        return materialize(ranked_df.toDF("store_type", column, f"{column}_rank"))

    def rank_stores_by_distance() -> DataFrame:
        distance_ranks_df = compute_ranks(per_store_df, distance_col, col("records"))
        return materialize(
            skew_aware_join(
                per_store_df, distance_ranks_df, ["store_type", distance_col]
            )
        )

    store_ranks_df, sales_ranks_df = run_concurrently(
        daily_df.sparkSession,
        rank_stores_by_distance,
        lambda: compute_ranks(points_df, "sales"),
    )
    sales_df = filter_trading_days(daily_df).select(
        "store", col("sales").cast("double")
    )
    correlations_df = (
        skew_aware_join(
            join_by_store(sales_df, store_ranks_df),
            sales_ranks_df,
            ["store_type", "sales"],
        )
        .groupBy("store_type")
        .agg(
            _safe_corr(distance_col, "sales").alias("linear_correlation"),
            _safe_corr(f"{distance_col}_rank", "sales_rank").alias("rank_correlation"),
        )
    )
    return (
        per_store_df.groupBy("store_type")
        .agg(F.sum("records").alias("records"), count("*").alias("store_count"))
        .join(correlations_df, "store_type")
    )


def sales_customers_fit(daily_df: DataFrame, stores_df: DataFrame) -> DataFrame:
    """Fit an OLS regression of sales on customers per store type, and add sales per customer.

    Records are first aggregated to per-store moments. Each type's sums of squares are the
    within-store plus the between-store sums of squares.
    """
    x = col("customers").cast("double")
    y = col("sales").cast("double")
    record_count = col("n")
    covariance_pairs = {"xx": (x, x), "xy": (x, y), "yy": (y, y)}
    moments_df = materialize(
        filter_trading_days(daily_df)
        .filter(isnotnull("customers"))
        .groupBy("store")
        .agg(
            count("*").alias("n"),
            F.sum(x).alias("x"),
            F.sum(y).alias("y"),
            *(covar_pop(*pair).alias(name) for name, pair in covariance_pairs.items()),
        )
        .join(stores_df.select("store", "store_type").dropna(), "store")
    )
    means_df = moments_df.groupBy("store_type").agg(
        *((F.sum(axis) / F.sum(record_count)).alias(f"mean_{axis}") for axis in "xy")
    )

    def sum_cross_products(name: str) -> Column:
        left_deviation, right_deviation = (
            col(axis) / record_count - col(f"mean_{axis}") for axis in name
        )
        return F.sum(record_count * (col(name) + left_deviation * right_deviation))

    ss_xx, ss_xy, ss_yy = map(sum_cross_products, covariance_pairs)
    slope = try_divide(ss_xy, ss_xx)
    return (
        skew_aware_join(moments_df, means_df, ["store_type"])
        .groupBy("store_type")
        .agg(
            F.sum(record_count).alias("records"),
            slope.alias("slope"),
            (F.max("mean_y") - slope * F.max("mean_x")).alias("intercept"),
            try_divide(ss_xy * ss_xy, ss_xx * ss_yy).alias("r_squared"),
            try_divide(F.sum("y"), F.sum("x")).alias("sales_per_customer"),
        )
    )


def _uplift_aggregates(is_on: Column, is_off: Column) -> list[Column]:
    """Return aggregates that compare sales on ``is_on`` days with sales on ``is_off`` days."""
    mean_on = mean_where(is_on, "sales")
    mean_off = mean_where(is_off, "sales")
    return [
        count_if(is_on).alias("records_on"),
        count_if(is_off).alias("records_off"),
        mean_on.alias("mean_sales_on"),
        mean_off.alias("mean_sales_off"),
        percent_change(mean_off, mean_on).alias("uplift_pct"),
    ]


def flag_uplift(daily_df: DataFrame, stores_df: DataFrame) -> DataFrame:
    """Compare sales with a flag at 1 and at 0, per store and ``factor`` (promo, school holiday)."""
    factors = [
        struct(
            lit(flag).alias("factor"),
            *_uplift_aggregates(is_flag_set(flag), col(flag) == 0),
        )
        for flag in UPLIFT_FLAGS
    ]
    return (
        filter_trading_days(daily_df)
        .groupBy("store")
        .agg(array(*factors).alias("factors"))
        .join(stores_df, "store", "left_semi")
        .select("store", inline("factors"))
    )


def promo2_uplift(daily_df: DataFrame, stores_df: DataFrame) -> DataFrame:
    """Compare open-day sales during and outside the recurring promotion, per participating store."""
    promo2_stores_df = stores_df.filter(is_flag_set("promo2")).select(
        "store", promo2_schedule().alias("schedule")
    )
    return (
        join_by_store(filter_trading_days(daily_df), promo2_stores_df)
        .withColumn("running", promo2_is_running(col("schedule")))
        .groupBy("store")
        .agg(*_uplift_aggregates(col("running"), ~col("running")))
    )


def seasonal_profiles(daily_df: DataFrame, stores_df: DataFrame) -> DataFrame:
    """Index mean sales per weekday (``weekly``) and month (``yearly``) to each store's own mean."""
    season_window = Window.partitionBy("store", "season")
    mean_sales = col("total") / col("records")
    store_mean = F.sum("total").over(season_window) / F.sum("records").over(
        season_window
    )
    return (
        filter_trading_days(daily_df)
        .select(
            "store",
            "sales",
            iso_weekday().alias("weekday"),
            month("date").alias("month"),
        )
        .groupingSets(
            [["store", "weekday"], ["store", "month"]], "store", "weekday", "month"
        )
        .agg(
            count("*").alias("records"),
            F.sum(col("sales").cast("double")).alias("total"),
        )
        .join(stores_df.select("store"), "store")
        .withColumn("season", when(isnull("month"), "weekly").otherwise("yearly"))
        .select(
            "store",
            "season",
            coalesce("weekday", "month").alias("slot"),
            "records",
            mean_sales.alias("mean_sales"),
            try_divide(mean_sales, store_mean).alias("sales_index"),
        )
    )
