"""Forecast evaluation using sMAPE, the symmetric mean absolute percentage error."""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    floor,
    isnotnull,
    isnull,
    lit,
    row_number,
    try_divide,
    weekday,
)

from storepanel.forecasting.features import HORIZON_DAYS
from storepanel.functions.numeric import is_finite, smape_term
from storepanel.operators.joins import skew_aware_join
from storepanel.operators.panel import filter_trading_days
from storepanel.sources.scratch import materialize

# The seasonal naive baseline averages the same weekday over the last eight weeks.
NAIVE_HISTORY_DAYS = 56


def smape(
    df: DataFrame,
    group_cols: Sequence[str] = (),
    actual_col: str = "sales",
    forecast_col: str = "forecast",
) -> DataFrame:
    """Compute ``smape`` and the ``scored`` row count per group, skipping null inputs."""
    row_error = smape_term(actual_col, forecast_col)
    return df.groupBy(*group_cols).agg(
        count(row_error).alias("scored"), avg(row_error).alias("smape")
    )


def pool_scores(
    scores: DataFrame,
    group_cols: Sequence[str],
    metric_cols: Sequence[str] = ("smape",),
) -> DataFrame:
    """Roll up scores to ``group_cols`` using means weighted by the ``scored`` row count."""
    weighted_means = [
        try_divide(F.sum(col(column) * col("scored")), F.sum("scored")).alias(column)
        for column in metric_cols
    ]
    return scores.groupBy(*group_cols).agg(
        F.sum("scored").alias("scored"), *weighted_means
    )


def flag_best_per_store(scores: DataFrame, tie_breakers: Sequence[str]) -> DataFrame:
    """Add an ``is_best`` flag marking the single row with the lowest ``smape`` in each store."""
    row_num = row_number().over(
        Window.partitionBy("store").orderBy("smape", *tie_breakers)
    )
    return scores.withColumn("is_best", row_num == 1)


def filter_valid_estimates(estimates: DataFrame) -> DataFrame:
    """Keep estimates that have a date, an issuer and a finite value."""
    return estimates.filter(
        isnotnull("date") & isnotnull("issuer") & is_finite("estimate")
    )


def filter_to_estimate_dates(df: DataFrame, estimates: DataFrame) -> DataFrame:
    """Filter ``df`` to the date range of the estimates.

    Estimates span weeks while sales records span years. The bounds are pushed down to the Parquet
    scan, so most records are never read.
    """
    min_date, max_date = (
        estimates.agg(agg_fn("date")).scalar() for agg_fn in (F.min, F.max)
    )
    return df.filter(col("date").between(min_date, max_date))


def with_actuals(estimates: DataFrame, daily_df: DataFrame) -> DataFrame:
    """Join valid estimates to ``actual``, the mean recorded sales for their store and date."""
    estimates = filter_valid_estimates(estimates)
    actuals = (
        filter_to_estimate_dates(daily_df.filter(isnotnull("sales")), estimates)
        .groupBy("store", "date")
        .agg(avg("sales").alias("actual"))
    )
    return skew_aware_join(estimates, actuals, ["store", "date"])


def smape_by_store(estimates: DataFrame, daily_df: DataFrame) -> DataFrame:
    """Compute the sMAPE of the estimates per store and issuer."""
    return smape(
        with_actuals(estimates, daily_df), ["store", "issuer"], "actual", "estimate"
    )


def smape_by_lead_time(estimates: DataFrame, daily_df: DataFrame) -> DataFrame:
    """Compute sMAPE and over/under-forecast counts per issuer and lead time in whole weeks.

    Estimates issued after their target date are excluded.
    """
    lead_days = datediff("date", "issued_on")
    return (
        with_actuals(estimates.filter(lead_days >= 0), daily_df)
        .groupBy("issuer", floor(lead_days / 7).cast("int").alias("lead_weeks"))
        .agg(
            count("*").alias("scored"),
            count_if(col("estimate") > col("actual")).alias("too_high"),
            count_if(col("estimate") < col("actual")).alias("too_low"),
            avg(smape_term("actual", "estimate")).alias("smape"),
        )
    )


def store_mean_forecast(daily_df: DataFrame, stores: DataFrame) -> DataFrame:
    """Forecast each store in ``stores`` as its trading-day mean, falling back to the chain mean."""
    totals = (
        filter_trading_days(daily_df)
        .groupBy("store")
        .agg(
            F.sum(col("sales").cast("double")).alias("total"),
            count("*").alias("records"),
        )
    )
    store_totals = materialize(stores.select("store").join(totals, "store", "left"))
    chain_mean = store_totals.agg(try_divide(F.sum("total"), F.sum("records"))).scalar()
    forecast = coalesce(try_divide("total", "records"), chain_mean, lit(0.0))
    return store_totals.select("store", forecast.alias("forecast"))


def seasonal_naive_backtest(
    daily_df: DataFrame, stores: DataFrame, cutoffs: Sequence[datetime.date]
) -> DataFrame:
    """Backtest a forecast of each weekday's recent mean, returning sMAPE per store and cutoff.

    Holdout records whose weekday has no recent sales are counted as ``skipped``.
    """
    start_date = min(cutoffs) - datetime.timedelta(NAIVE_HISTORY_DAYS)
    end_date = max(cutoffs) + datetime.timedelta(HORIZON_DAYS)
    records = (
        filter_trading_days(daily_df)
        .filter(col("date").between(start_date, end_date))
        .withColumns(
            {"cutoff": explode(lit(list(cutoffs))), "weekday": weekday("date")}
        )
    )
    days_ahead = datediff("date", "cutoff")
    join_keys = ["store", "cutoff", "weekday"]
    forecasts = (
        records.filter(days_ahead.between(1 - NAIVE_HISTORY_DAYS, 0))
        .groupBy(*join_keys)
        .agg(avg("sales").alias("forecast"))
    )
    holdout_df = records.filter(days_ahead.between(1, HORIZON_DAYS))
    return (
        skew_aware_join(
            holdout_df, forecasts, join_keys, "left", spread_by=["record_id"]
        )
        .groupBy("store", "cutoff")
        .agg(
            count("forecast").alias("scored"),
            count_if(isnull("forecast")).alias("skipped"),
            avg(smape_term("sales", "forecast")).alias("smape"),
        )
        .join(stores, "store", "left_semi")
    )
