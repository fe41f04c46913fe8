"""Forecast evaluation jobs: manual estimate scoring, backtests, tuning and model comparison."""

import datetime
import itertools
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, lit, when

from storepanel.forecasting import baseline, boosted, features, scoring
from storepanel.forecasting.baseline import ModelConfig
from storepanel.functions.numeric import smape_term
from storepanel.operators.panel import join_by_store, filter_trading_days
from storepanel.plans.forecasts import CUTOFF, saved_trees, train_boosted
from storepanel.plans.ingestion import load_all_columns
from storepanel.session import run_concurrently
from storepanel.sources.inputs import (
    fingerprint_inputs,
    read_days_and_stores,
    read_input,
    read_inputs,
    read_series_inputs,
)
from storepanel.sources.scratch import cached, materialize
from storepanel.sources.tables import OutputFolder

# Three consecutive six-week holdouts; the last ends on the final date of the exported data.
BACKTEST_CUTOFFS = (datetime.date(2015, 3, 27), datetime.date(2015, 5, 8), CUTOFF)

PARAM_GRID = tuple(
    itertools.starmap(ModelConfig, itertools.product((0, 3, 8), (3, 10)))
)

STORE_PARAM_COLUMNS = ["store", *ModelConfig._fields]

ESTIMATE_SCORING_INPUTS = ("sales_estimates", "store_days")


def smape_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score manual sales estimates against actual sales, per store and issuer."""
    return scoring.smape_by_store(
        *read_inputs(spark, data_dir, *ESTIMATE_SCORING_INPUTS)
    )


def smape_by_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the error and bias of sales estimates by lead time."""
    return scoring.smape_by_lead_time(
        *read_inputs(spark, data_dir, *ESTIMATE_SCORING_INPUTS)
    )


def seasonal_naive_backtest(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[datetime.date] = BACKTEST_CUTOFFS,
) -> DataFrame:
    """Backtest a same-weekday average, the benchmark that fitted models must beat."""
    return scoring.seasonal_naive_backtest(
        *read_days_and_stores(spark, data_dir), cutoffs
    )


def tune_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoffs: Sequence[datetime.date] = BACKTEST_CUTOFFS,
    grid: Sequence[ModelConfig] = PARAM_GRID,
) -> DataFrame:
    """Grid-search baseline hyperparameters on time-ordered holdouts and flag each store's best.

    Each cutoff's trials are written to ``trials/<cutoff>`` on completion and reused while the
    inputs and grid are unchanged. The best hyperparameters are written to ``best_settings``.
    """
    days, stores = read_series_inputs(spark, data_dir)
    output = OutputFolder(spark, output_dir)
    fingerprint = fingerprint_inputs(
        spark, data_dir, ["store_days", "stores"], tuple(grid)
    )
    trial_tables = {cutoff: output.table(f"trials/{cutoff}") for cutoff in cutoffs}

    def run_trials(store_models: DataFrame, cutoff: datetime.date) -> None:
        models = baseline.fill_with_chain_average(
            store_models.filter(col("cutoff") == cutoff).drop("cutoff")
        )
        forecasts = baseline.predict(
            features.holdout(filter_trading_days(days), cutoff), models
        )
        scores = scoring.smape(forecasts, STORE_PARAM_COLUMNS)
        trial_tables[cutoff].replace(
            scores.withColumn("cutoff", lit(cutoff)), fingerprint
        )

    if pending_cutoffs := [
        cutoff
        for cutoff, table in trial_tables.items()
        if not table.is_tagged(fingerprint)
    ]:
        training = features.training_days(
            features.through(days, max(pending_cutoffs)), stores
        )
        store_models = materialize(
            baseline.fit_store_models(training, stores, grid, cutoffs=pending_cutoffs)
        )
        run_concurrently(
            spark,
            *(partial(run_trials, store_models, cutoff) for cutoff in pending_cutoffs),
        )

    all_trials = reduce(
        DataFrame.union, (table.read() for table in trial_tables.values())
    )
    pooled_scores = scoring.pool_scores(all_trials, STORE_PARAM_COLUMNS)
    param_scores = output.publish(
        "setting_scores",
        scoring.flag_best_per_store(pooled_scores, ModelConfig._fields),
    )
    output.publish("best_settings", param_scores.filter("is_best").drop("is_best"))
    return param_scores


def tuned_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refit each store on all history with its best hyperparameters and forecast the planned days.

    Completed trials are reused. Stores that could not be scored use the default hyperparameters.
    """
    output = OutputFolder(spark, output_dir)
    best_params = tune_forecast(spark, data_dir, output.path).filter("is_best")
    days, stores = read_series_inputs(spark, data_dir)
    models = _fit_tuned_models(
        output, features.training_days(days, stores), stores, best_params
    )
    forecasts = baseline.predict(read_input(spark, data_dir, "planned_days"), models)
    columns = ["plan_id", "store", "date", *ModelConfig._fields, "forecast"]
    return output.publish("tuned_forecast", forecasts.select(*columns))


def compare_boosted_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime.date = CUTOFF,
) -> DataFrame:
    """Score the store-mean, baseline and boosted models per store on a single holdout.

    Writes the result to ``model_comparison`` and each model's overall sMAPE to ``model_scores``.
    """
    days, stores = read_series_inputs(spark, data_dir)
    history = features.through(days, cutoff)
    training = features.training_days(history, stores)
    holdout = features.holdout(filter_trading_days(days), cutoff)

    def fit_and_predict_boosted() -> DataFrame:
        profiles = boosted.store_profiles(training, stores, cutoff)
        return boosted.predict(holdout, profiles, boosted.fit(training, profiles))

    forecasters = {
        "store_mean_smape": lambda: join_by_store(
            holdout, scoring.store_mean_forecast(history, stores)
        ),
        "baseline_smape": lambda: baseline.predict(
            holdout, baseline.fit(training, stores)
        ),
        "boosted_smape": fit_and_predict_boosted,
    }
    with cached(training):
        # Populate the cache so that both models read training data already partitioned by store.
        training.count()
        model_forecasts = run_concurrently(spark, *forecasters.values())
    scores = [
        scoring.smape(forecasts, ["store"]).withColumnRenamed("smape", name)
        for name, forecasts in zip(forecasters, model_forecasts)
    ]
    joined_scores = reduce(
        lambda left, right: left.join(right.drop("scored"), "store"), scores
    )
    boosted_wins = col("boosted_smape") < col("baseline_smape")
    winner = when(boosted_wins, "boosted").otherwise("baseline")

    output = OutputFolder(spark, output_dir)
    comparison = output.publish(
        "model_comparison", joined_scores.withColumn("winner", winner)
    )
    output.report(
        "model_scores", scoring.pool_scores(comparison, [], list(forecasters))
    )
    return comparison


def files_to_forecast(
    spark: SparkSession,
    sales_path: str,
    stores_path: str,
    output_dir: str | None = None,
    cutoff: datetime.date = CUTOFF,
) -> DataFrame:
    """Load CSV files, train tuned baseline and boosted models, and compare them on unseen data.

    Hyperparameters are selected on the two six-week holdouts leading up to ``cutoff``; both models
    are then trained on data through ``cutoff`` and saved. ``holdout_forecast`` contains their
    forecasts and the mean actual sales per store and open date for the next six weeks, and
    ``holdout_scores`` contains their sMAPE. A rerun on the same files reuses the loaded tables,
    the trials and the boosted model.
    """
    output = OutputFolder(spark, output_dir)
    load_all_columns(spark, sales_path, stores_path, output.path)
    days, stores = read_series_inputs(spark, output.path)
    holdout = features.holdout(filter_trading_days(days), cutoff)

    def tune_and_fit_baseline() -> DataFrame:
        validation_cutoffs = [
            cutoff - datetime.timedelta(offset * features.HORIZON_DAYS)
            for offset in (2, 1)
        ]
        best_params = tune_forecast(
            spark, output.path, output.path, validation_cutoffs
        ).filter("is_best")
        training = features.training_days(features.through(days, cutoff), stores)
        return _fit_tuned_models(output, training, stores, best_params)

    models, _ = run_concurrently(
        spark,
        tune_and_fit_baseline,
        partial(train_boosted, spark, output.path, output.path, cutoff),
    )
    with_baseline = baseline.predict(holdout, models).select(
        *holdout.columns, col("forecast").alias("baseline")
    )
    forecasts = boosted.predict(with_baseline, *saved_trees(output))
    source_columns = {"sales": "sales", "baseline": "baseline", "boosted": "forecast"}
    means = (avg(column).alias(name) for name, column in source_columns.items())
    daily_forecasts = output.publish(
        "holdout_forecast", forecasts.groupBy("store", "date").agg(*means)
    )

    scores = (
        avg(smape_term("sales", name)).alias(f"{name}_smape")
        for name in [*source_columns][1:]
    )
    output.report(
        "holdout_scores", daily_forecasts.agg(count("*").alias("scored"), *scores)
    )
    return daily_forecasts


def _fit_tuned_models(
    output: OutputFolder, training: DataFrame, stores: DataFrame, best_params: DataFrame
) -> DataFrame:
    """Fit one model per store with its best hyperparameters and write them to ``tuned_models``."""
    store_models = baseline.fit_store_models(
        training, stores, PARAM_GRID, chosen=best_params
    )
    return baseline.fill_with_chain_average(
        output.publish("tuned_models", store_models), by_setting=False
    )
