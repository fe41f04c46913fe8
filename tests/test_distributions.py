"""Test exact and approximate statistics against NumPy."""

import math

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, make_date

from storepanel.operators import rollups
from storepanel.operators.density import binned_density, kernel_density
from storepanel.operators.distribution import describe, describe_many
from storepanel.plans import exploration
from tests.support import assert_same_rows, get_physical_plan, run_sql, to_sorted_tuples

numbers = st.one_of(
    st.integers(-5, 5), st.integers(-(10**12), 10**12), st.floats(-1e6, 1e6), st.none()
)


def make_grouped_df(spark, groups):
    labels = [label for label, values in groups.items() for _ in values]
    values = pa.array(
        [value for values in groups.values() for value in values], pa.float64()
    )
    return spark.createDataFrame(pa.table({"label": labels, "number": values}))


@pytest.mark.parametrize("method", [describe, describe_many])
def test_describe_matches_known_values(spark, method):
    groups = {
        "a": [1, 2, 3, 4],
        "b": [10, None, 30],
        "c": [7],
        "d": [None, math.nan],
        None: [1],
    }
    assert to_sorted_tuples(
        method(make_grouped_df(spark, groups), "number", ["label"], digits=3)
    ) == [
        ("a", 4, 2.5, 1.291, 1.0, 1.75, 2.5, 3.25, 4.0),
        ("b", 2, 20.0, 14.142, 10.0, 15.0, 20.0, 25.0, 30.0),
        ("c", 1, 7.0, None, 7.0, 7.0, 7.0, 7.0, 7.0),
        ("d", 0, None, None, None, None, None, None, None),
    ]


@settings(max_examples=8, deadline=None, database=None)
@given(st.lists(st.lists(numbers, max_size=40), min_size=10, max_size=20))
def test_describe_matches_numpy(spark, samples):
    groups = {label: [*values, 0, 1] for label, values in enumerate(samples)}
    for label, *stats in to_sorted_tuples(
        describe(make_grouped_df(spark, groups), "number", ["label"])
    ):
        values = np.array(
            [value for value in groups[label] if value is not None], float
        )
        percentiles = np.percentile(values, [0, 25, 50, 75, 100])
        expected = [len(values), values.mean(), values.std(ddof=1), *percentiles]
        assert stats == pytest.approx(expected, abs=1e-13 * np.abs(values).max())


def test_describe_many_buckets_skewed_group_and_matches_describe(spark):
    rng = np.random.default_rng(1)
    groups = {label: rng.integers(0, 9_000, 40) for label in range(200)}
    df = make_grouped_df(spark, groups | {200: rng.integers(0, 9_000, 6_001)})
    stats_df = describe_many(df, "number", ["label"])
    assert "Window" in get_physical_plan(
        stats_df
    ) and "percentile" in get_physical_plan(stats_df)
    assert_same_rows(stats_df, describe(df, "number", ["label"]))


def test_density_curves_integrate_to_group_proportions(spark):
    rng = np.random.default_rng(0)
    groups = {
        "a": rng.normal(50, 10, 3_000),
        "b": rng.gamma(2, 30, 900),
        "constant": [5.0] * 100,
    }
    curves = kernel_density(
        make_grouped_df(spark, groups), "number", "label"
    ).toPandas()
    areas = {
        label: np.trapezoid(curve.density, curve.x)
        for label, curve in curves.sort_values("x").groupby("label")
    }
    assert areas == pytest.approx({"a": 3_000 / 4_000, "b": 900 / 4_000}, abs=1e-3)


def assert_within_one_percent_of_peak(approx_df, exact_table, label_col):
    merged = approx_df.toPandas().merge(
        exact_table.to_pandas(), on=[label_col, "grid_index"], how="outer"
    )
    peak = merged.groupby(label_col).density_y.transform("max")
    assert np.allclose(merged.x_x, merged.x_y)
    assert ((merged.density_x - merged.density_y).abs() <= 0.01 * peak).all()
    assert (merged.density_x >= 0).all()


def test_binned_density_is_accurate_when_outlier_coarsens_grid(spark):
    df = make_grouped_df(
        spark, {"a": [*np.random.default_rng(1).normal(100, 20, 50_000), 1e6]}
    )
    exact_df, binned_df = (
        estimator(df, "number", "label")
        for estimator in (kernel_density, binned_density)
    )
    assert_within_one_percent_of_peak(binned_df, exact_df.toArrow(), "label")


@pytest.mark.parametrize("data", ["odd_dir", "medium_dir"])
def test_approx_quartiles_are_within_rank_error_bound(spark, request, data):
    data_dir = request.getfixturevalue(data)
    panel = run_sql(data_dir, "panel").to_pandas().assign(all="all")
    open_days = panel[(panel.open == 1) & panel.sales.notna()]
    groups = {
        (dimension, label): values.to_numpy()
        for dimension in ("all", "store_type", "assortment")
        for label, values in open_days.groupby(dimension).sales
    }
    result = to_sorted_tuples(exploration.approx_sales_quartiles(spark, data_dir))
    assert {row[:2] for row in result} == set(groups)
    for dimension, label, count, minimum, *quartiles, maximum in result:
        values = groups[dimension, label]
        assert (count, minimum, maximum) == (len(values), values.min(), values.max())
        assert [minimum, *quartiles, maximum] == sorted([minimum, *quartiles, maximum])
        for fraction, quartile in zip((0.25, 0.5, 0.75), quartiles):
            assert (values < quartile).sum() <= (fraction + 0.001) * count + 1
            assert (values <= quartile).sum() >= (fraction - 0.001) * count - 1


def test_approx_open_stores_is_exact_at_low_cardinality(spark, odd_dir):
    panel = run_sql(odd_dir, "panel").to_pandas().query("open == 1")
    iso_dates = panel.date.astype(str)
    expected = [
        (period, len(stores), stores.nunique())
        for periods in (iso_dates.str[:7], iso_dates.str[:4], iso_dates.str[:0] + "all")
        for period, stores in panel.store.groupby(periods)
    ]
    assert to_sorted_tuples(exploration.approx_open_stores(spark, odd_dir)) == sorted(
        expected
    )


def test_approx_open_stores_is_within_tolerance_and_ignores_duplicates(spark):
    stores_df = spark.range(200_000).toDF("store")
    date_col = make_date(lit(2014), (col("store") % 2 + 1).cast("int"), lit(1))
    days_df = stores_df.withColumns({"date": date_col, "open": lit(1)})
    estimates_df, estimates_with_duplicates_df = (
        rollups.approx_open_stores(df, stores_df).drop("open_records")
        for df in (days_df, days_df.union(days_df).repartition(5))
    )
    assert_same_rows(estimates_df, estimates_with_duplicates_df)
    expected = {"2014-01": 100_000, "2014-02": 100_000, "2014": 200_000, "all": 200_000}
    assert dict(to_sorted_tuples(estimates_df)) == pytest.approx(expected, rel=0.03)
