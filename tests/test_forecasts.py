"""Test the models' holdout accuracy and forecast invariants."""

import datetime
import subprocess
import sys

import numpy as np
import pandas as pd
import pytest
from pyspark import cloudpickle
from storepanel.forecasting.baseline import ModelConfig
from storepanel.forecasting.baseline_fit import make_store_fitter
from storepanel.plans import evaluation
from tests.support import (
    date,
    run_sql,
)

FORECAST_COMPONENTS = ["trend", "weekly", "yearly", "event_effect"]


def smape(actual, forecast):
    return (
        (200 * (forecast - actual).abs() / (forecast.abs() + actual.abs()))
        .fillna(0)
        .mean()
    )


def scored(pdf):
    return pdf[(pdf.open == 1) & pdf.sales.notna()]


def test_store_fitter_unpickles_without_package_installed():
    script = "import pickle, sys; sys.modules['storepanel'] = None; pickle.load(sys.stdin.buffer)"
    pickled_fitter = cloudpickle.dumps(make_store_fitter([ModelConfig()]))
    subprocess.run(
        [sys.executable, "-c", script], input=pickled_fitter, check=True, timeout=120
    )


def test_tuned_model_outperforms_store_mean_baseline(spark, sample_dir):
    records = scored(run_sql(sample_dir, "panel").to_pandas())
    baseline_errors = []
    for cutoff in evaluation.BACKTEST_CUTOFFS:
        history = records[records.date <= cutoff]
        holdout = records[
            (records.date > cutoff) & (records.date <= cutoff + datetime.timedelta(42))
        ]
        store_means = holdout.store.map(history.groupby("store").sales.mean()).fillna(
            history.sales.mean()
        )
        baseline_errors.append(len(holdout) * smape(holdout.sales, store_means))
    best = evaluation.tune_forecast(spark, sample_dir).where("is_best").toPandas()
    assert (best.smape * best.scored).sum() <= 0.7 * sum(baseline_errors)
