"""Time series analysis of daily sales: holiday effects, gap filling, outliers and autocorrelation.

Records are aggregated to one row per store and date before any operation that needs a store's
days in the same partition, so those windows and groups are bounded by the number of dates.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    asc,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    datediff,
    desc,
    explode,
    inline,
    isnotnull,
    last,
    lead,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    try_divide,
    unix_date,
    weekday,
    when,
)

from storepanel.functions.numeric import indicator, mean_where, percent_change
from storepanel.functions.retail import STATE_HOLIDAYS, is_flag_set
from storepanel.operators.distribution import describe_many
from storepanel.operators.joins import skew_aware_join
from storepanel.operators.panel import filter_trading_days
from storepanel.operators.rollups import aggregate_by_store_date
from storepanel.sources.scratch import materialize

# A holiday window covers this many days before and after the holiday. Those days are compared
# with regular days at most BASELINE_WINDOW_DAYS away, to control for seasonality.
HOLIDAY_WINDOW_DAYS = 3
BASELINE_WINDOW_DAYS = 28


def holiday_effects(daily_df: DataFrame, stores_df: DataFrame) -> DataFrame:
    """Compare open-day sales with their baseline, per holiday type and ``day_offset``.

    A day's baseline is the mean of its store's nearby days with the same weekday and promotion
    state outside any holiday window. Days without a baseline are excluded; a day may count
    towards several holidays.
    """
    is_trading_day = is_flag_set("open") & isnotnull("sales")
    holiday_flags = [
        F.max(col("state_holiday").eqNullSafe(holiday_type))
        for holiday_type in STATE_HOLIDAYS
    ]
    series_df = (
        daily_df.groupBy("store", unix_date("date").alias("day"))
        .agg(
            mean_where(is_trading_day, "sales").alias("sales"),
            F.max(indicator(is_trading_day & is_flag_set("promo"))).alias("promoted"),
            array_compact(array(*map(when, holiday_flags, STATE_HOLIDAYS))).alias(
                "kinds"
            ),
        )
        .join(stores_df, "store", "left_semi")
    )

    holiday_window = (
        Window.partitionBy("store")
        .orderBy("day")
        .rangeBetween(-HOLIDAY_WINDOW_DAYS, HOLIDAY_WINDOW_DAYS)
    )
    holiday = when(array_size("kinds") > 0, struct(col("day").alias("on"), "kinds"))
    baseline_window = Window.partitionBy(
        "store", pmod("day", lit(7)), "promoted"
    ).orderBy("day")
    baseline = mean_where(array_size("holidays") == 0, "sales")
    pairs_df = (
        series_df.withColumn("holidays", collect_list(holiday).over(holiday_window))
        .withColumn(
            "norm",
            baseline.over(
                baseline_window.rangeBetween(
                    -BASELINE_WINDOW_DAYS, BASELINE_WINDOW_DAYS
                )
            ),
        )
        .dropna(subset=["sales", "norm"])
        .select("store", "day", "sales", "norm", inline("holidays"))
        .withColumn("state_holiday", explode("kinds"))
    )
    return pairs_df.groupBy(
        "state_holiday", (col("day") - col("on")).alias("day_offset")
    ).agg(
        count("*").alias("pairs"),
        count_distinct("store").alias("store_count"),
        avg("sales").alias("mean_sales"),
        avg("norm").alias("mean_norm"),
        percent_change(avg("norm"), avg("sales")).alias("effect_pct"),
    )


def fill_series_gaps(daily_df: DataFrame, stores_df: DataFrame) -> DataFrame:
    """Return ``sales`` and their ``source`` for every date from a store's first record to its last.

    A date with non-null sales is ``observed``. Any other is ``interpolated`` between the nearest
    observed dates of the same weekday, ``carried`` (forward- or back-filled) if only one side has
    such a date, or left ``missing``.
    """
    next_date = lead("date").over(Window.partitionBy("store").orderBy("date"))
    exploded_dates = posexplode(sequence("date", "until")).alias("later", "date")
    calendar_df = (
        aggregate_by_store_date(daily_df, stores_df)
        .withColumn("until", coalesce(next_date - 1, "date"))
        .select("store", "mean_sales", exploded_dates)
        .withColumn("known", when(col("later") == 0, col("mean_sales")))
    )

    def get_nearest_observation(order_by: Column) -> Column:
        observation = when(isnotnull("known"), struct("date", "known"))
        weekday_window = Window.partitionBy("store", weekday("date")).orderBy(order_by)
        return last(observation, ignorenulls=True).over(weekday_window)

    prev_sales = col("before.known")
    next_sales = col("after.known")
    weight = try_divide(
        datediff("date", "before.date"), datediff("after.date", "before.date")
    )
    source = (
        when(isnotnull("known"), "observed")
        .when(prev_sales.isNotNull() & next_sales.isNotNull(), "interpolated")
        .when(prev_sales.isNotNull() | next_sales.isNotNull(), "carried")
        .otherwise("missing")
    )
    sales = coalesce(
        "known", prev_sales + (next_sales - prev_sales) * weight, prev_sales, next_sales
    )
    neighbors = {
        "before": get_nearest_observation(asc("date")),
        "after": get_nearest_observation(desc("date")),
    }
    return calendar_df.withColumns(neighbors).select(
        "store", "date", sales.alias("sales"), source.alias("source")
    )


def find_outlier_days(
    daily_df: DataFrame, stores_df: DataFrame, threshold: float
) -> DataFrame:
    """Return open-day records whose sales are more than ``threshold`` MADs from the group median.

    Records are grouped by store, weekday and promotion state. ``usual_sales`` is the median and
    ``spread`` the median absolute deviation (MAD); a group with a MAD of zero has no outliers.
    """
    group_cols = ["store", "weekday", "promoted"]
    trading_df = filter_trading_days(daily_df).select(
        "record_id",
        "store",
        "date",
        "sales",
        weekday("date").alias("weekday"),
        indicator(is_flag_set("promo")).alias("promoted"),
    )

    def compute_medians(df: DataFrame, value_col: str, output_col: str) -> DataFrame:
        return describe_many(df, value_col, group_cols).select(
            *group_cols, col("p50").alias(output_col)
        )

    def join_group_stats(group_stats_df: DataFrame) -> DataFrame:
        return skew_aware_join(
            trading_df, group_stats_df, group_cols, spread_by=["record_id"]
        )

    deviation = col("sales") - col("usual_sales")
    medians_df = materialize(
        compute_medians(trading_df, "sales", "usual_sales").join(
            stores_df, "store", "left_semi"
        )
    )
    deviations_df = materialize(
        join_group_stats(medians_df).select(
            *group_cols, F.abs(deviation).alias("distance")
        )
    )
    stats_df = materialize(
        medians_df.join(
            compute_medians(deviations_df, "distance", "spread"), group_cols
        )
    )
    return (
        join_group_stats(stats_df)
        .withColumn("score", try_divide(deviation, "spread"))
        .filter(F.abs("score") > threshold)
        .select("record_id", "store", "date", "sales", "usual_sales", "spread", "score")
    )


def autocorrelation(
    daily_df: DataFrame, stores_df: DataFrame, max_lag: int
) -> DataFrame:
    """Compute sales ``autocorrelation`` and open-day ``pairs`` per store and calendar-day lag.

    Missing and closed days are not imputed. The result is null for a store with constant sales.
    """

    def compute_store_autocorrelation(store_table: pa.Table) -> pa.Table:
        store_table = store_table.sort_by("day")
        sales = store_table["mean_sales"].to_numpy()
        # No pair spans a gap longer than the maximum lag, so longer gaps can be capped.
        day_diffs = np.minimum(np.diff(store_table["day"].to_numpy()), max_lag + 1)
        positions = np.concatenate([[0], np.cumsum(day_diffs)])

        def sum_lagged_products(values: np.ndarray | float) -> np.ndarray:
            padded = np.zeros(positions[-1] + 1 + max_lag)
            padded[positions] = values
            return np.correlate(padded, padded[: positions[-1] + 1])

        pair_counts = sum_lagged_products(1.0).astype(np.int64)
        product_sums = sum_lagged_products(sales - sales.mean())
        lags = np.flatnonzero(pair_counts)[1:]
        coefficients = (
            product_sums[lags] / product_sums[0]
            if np.ptp(sales)
            else [None] * len(lags)
        )
        return pa.table(
            {
                "store": pa.repeat(store_table["store"][0], len(lags)),
                "lag_days": lags.astype(np.int32),
                "pairs": pair_counts[lags],
                "autocorrelation": pa.array(coefficients, pa.float64()),
            }
        )

    return (
        aggregate_by_store_date(filter_trading_days(daily_df), stores_df)
        .select("store", unix_date("date").alias("day"), "mean_sales")
        .groupBy("store")
        .applyInArrow(
            compute_store_autocorrelation,
            "store long, lag_days int, pairs long, autocorrelation double",
        )
    )
