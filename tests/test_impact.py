"""Test the competitor analyses on a small dataset with hand-calculated results."""

import pytest

from storepanel.operators import impact, panel, rollups, series
from tests.chains import STORE_COLUMNS
from tests.support import (
    assert_same_rows,
    date,
    make_df,
    add_sequential_ids,
    to_sorted_tuples,
)

STORES = [
    (1, "a", "a", 500.0, 6, 2014),
    (2, "b", "c", 1200.0, 1, 2015),
    (3, "a", "a", None, None, None),
    (4, "c", "b", 300.0, 3, 2010),
    (5, "d", "a", 800.0, 2, 2016),
    (6, "a", "c", 50.0, 1, 2014),
]

RECORDS = [
    (1, "2013-08-01", 9999, 999, 1),
    (1, "2013-09-01", 100, 10, 1),
    (1, "2013-10-01", 100, 10, 1),
    (1, "2013-11-01", 100, 10, 1),
    (1, "2013-12-01", 400, 40, 1),
    (1, "2013-12-02", 0, 0, 0),
    (1, "2014-01-01", 80, 11, 1),
    (1, "2014-02-01", 80, 11, 1),
    (1, "2014-03-01", 120, 11, 1),
    (1, "2014-04-01", 120, 11, 1),
    (1, "2014-05-01", 9999, 999, 1),
    (2, "2014-05-01", 200, 20, 1),
    (2, "2014-06-01", 200, 20, 1),
    (2, "2015-02-01", 250, 30, 1),
    (3, "2013-12-15", 50, 5, 1),
    (3, "2014-03-15", 45, 5, 1),
    (4, "2014-01-01", 70, 7, 1),
    (5, "2015-07-31", 90, 9, 1),
    (6, "2013-12-31", 0, 0, 0),
    (6, "2014-01-02", 60, 6, 1),
    (9, "2014-01-01", 10, 1, 1),
]


@pytest.fixture(scope="module")
def stores(spark):
    return make_df(
        spark, "stores", [dict(zip(STORE_COLUMNS, store)) for store in STORES]
    )


@pytest.fixture(scope="module")
def days(spark):
    rows = [
        {
            "store": store,
            "date": date(day),
            "sales": sales,
            "customers": customers,
            "open": is_open,
        }
        for store, day, sales, customers, is_open in RECORDS
    ]
    return make_df(spark, "store_days", add_sequential_ids(rows))


@pytest.fixture(scope="module")
def months(days):
    return rollups.store_months(days)


def test_impact_weights_months_equally_and_skips_missing_months(months, stores):
    assert to_sorted_tuples(impact.competitor_impact(months, stores)) == [
        (1, 500, 12.5, 11, 125, 100, 25, -20, -12),
        (2, 1200, 20, 30, 200, 250, 50, 25, 50),
        (6, 50, 0, 6, 0, 60, 60, None, None),
    ]


def test_shorter_span_uses_nearest_months(months, stores):
    row = impact.competitor_impact(months, stores, span=1).filter("store = 1").first()
    assert (row.mean_sales_1m_before, row.mean_sales_1m_after) == (200, 80)


def test_use_open_month_shifts_competitor_opening_date(months, stores):
    impact_df = impact.competitor_impact(months, stores, use_open_month=True)
    assert to_sorted_tuples(impact_df.select("store")) == [(2,), (6,)]


def test_store_timeline_flags_turning_points(months, stores):
    turning_points_df = impact.build_store_timeline(months, stores).filter(
        "is_turning_point"
    )
    assert to_sorted_tuples(
        turning_points_df.select("store", "year_month", "month_ordinal")
    ) == [
        (1, "2014-1", 5),
        (2, "2015-2", 2),
        (4, "2014-1", 0),
        (6, "2014-1", 1),
    ]


def test_peer_comparison_controls_for_seasonality(months, stores):
    first, second = to_sorted_tuples(impact.impact_vs_peers(months, stores))
    assert first == pytest.approx((1, "a", -20, -10, -10))
    assert second == (2, "b", 25, None, None)


def test_imputation_uses_record_date_and_is_idempotent(days, stores):
    imputed_df = panel.fill_competition(panel.competition_records(days, stores))
    no_competitor_df = imputed_df.filter("store = 3").select(*panel.COMPETITION_COLUMNS)
    assert to_sorted_tuples(no_competitor_df) == [
        (200_000, 3, 2014),
        (200_000, 12, 2013),
    ]
    assert_same_rows(panel.fill_competition(imputed_df), imputed_df)


def test_selects_first_and_last_records_of_series(days):
    open_days_df = panel.filter_open_days(days).filter("store = 1")
    assert to_sorted_tuples(
        series.select_boundary_records(open_days_df, "first", 2).select("sales")
    ) == [(100,), (9999,)]
    assert to_sorted_tuples(
        series.select_boundary_records(open_days_df, "last", 2).select("sales")
    ) == [(120,), (9999,)]
    with pytest.raises(ValueError, match="middle"):
        series.select_boundary_records(open_days_df, "middle")
