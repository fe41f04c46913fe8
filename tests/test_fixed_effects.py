import math

import numpy as np
import pandas as pd
import pytest

from storepanel.operators import fixed_effects
from storepanel.plans.competition import competitor_effect_two_way
from tests.chains import make_date_range
from tests.support import add_sequential_ids, run_sql, write_inputs


def fit_with_dummies(data_dir):
    """Fit the reference regression with one dummy variable per store and per date."""
    panel = run_sql(data_dir, "panel").to_pandas().query("open == 1 and sales > 0")
    month = panel.competition_open_since_month
    opening_month_index = panel.competition_open_since_year * 12 + month.where(
        month.between(1, 12), 1
    )
    observations = (
        panel.assign(arrived=panel.year * 12 + panel.month >= opening_month_index)
        .groupby(["store", "date"], as_index=False)[["sales", "arrived"]]
        .mean()
    )
    dummies = pd.get_dummies(observations.store), pd.get_dummies(observations.date)
    design_matrix = np.column_stack([observations.arrived, *dummies])
    coefficient = np.linalg.lstsq(
        design_matrix, np.log(observations.sales), rcond=1e-10
    )[0][0]
    counts = (
        len(observations),
        observations.store.nunique(),
        observations.date.nunique(),
    )
    return *counts, coefficient, 100 * math.expm1(coefficient)


def write_panel_inputs(data_dir, store_dates, opening_months):
    """Write inputs where store n is open on ``store_dates[n]``.

    Its competitor opens in month ``opening_months[n]`` of 2014, unless that is None.
    """
    rng = np.random.default_rng(3)
    days = [
        {"store": store, "date": day, "open": 1, "sales": int(rng.integers(50, 500))}
        for store, dates in enumerate(store_dates)
        for day in dates
    ]
    stores = [
        {
            "competition_open_since_month": month,
            "competition_open_since_year": month and 2014,
        }
        for month in opening_months
    ]
    return write_inputs(
        data_dir,
        store_days=add_sequential_ids(days),
        stores=add_sequential_ids(stores, "store"),
    )


def test_matches_dummy_regression_on_edge_case_data(spark, odd_dir):
    result = competitor_effect_two_way(spark, odd_dir).first()
    assert tuple(result) == pytest.approx(fit_with_dummies(odd_dir), rel=1e-9)


def test_matches_dummy_regression_with_little_date_overlap(spark, tmp_path):
    dates = make_date_range("2014-01-05", "2014-12-31", 15)
    store_dates = [dates[start : start + 5] for start in (0, 3, 6, 9, 16, 18)]
    data_dir = write_panel_inputs(tmp_path, store_dates, [2, 3, 5, None, 11, None])
    result = competitor_effect_two_way(spark, data_dir).first()
    assert tuple(result) == pytest.approx(fit_with_dummies(data_dir), rel=1e-9)


@pytest.mark.parametrize(
    "months", [[6, 6, 6], [None, None, 1]], ids=["all at once", "no arrival"]
)
def test_effect_is_null_when_collinear_with_fixed_effects(spark, tmp_path, months):
    dates = make_date_range("2014-01-05", "2014-12-31", 15)
    data_dir = write_panel_inputs(tmp_path, [dates, dates[3:], dates[::2]], months)
    assert tuple(competitor_effect_two_way(spark, data_dir).first()) == (
        60,
        3,
        25,
        None,
        None,
    )


def test_empty_input_returns_null_effect(spark, empty_dir):
    assert tuple(competitor_effect_two_way(spark, empty_dir).first()) == (
        0,
        0,
        0,
        None,
        None,
    )


def test_store_days_per_worker_batch_are_bounded(spark, tmp_path, monkeypatch):
    dataframe_cls = type(spark.range(0))
    original_map_in_arrow = dataframe_cls.mapInArrow

    def check_batch_size(batch):
        if len(batch["days"].flatten()) > 60:
            raise MemoryError("The batch is too large")
        return batch

    def checked_map_in_arrow(df, func, schema):
        return original_map_in_arrow(
            df, lambda batches: func(map(check_batch_size, batches)), schema
        )

    monkeypatch.setattr(dataframe_cls, "mapInArrow", checked_map_in_arrow)
    monkeypatch.setattr(fixed_effects, "POINTS_PER_BATCH", 60)
    data_dir = write_panel_inputs(
        tmp_path,
        [make_date_range("2014-01-05", "2014-12-31", 15)] * 30,
        [3, 8, None] * 10,
    )
    result = competitor_effect_two_way(spark, data_dir).first()
    assert tuple(result) == pytest.approx(fit_with_dummies(data_dir), rel=1e-9)
