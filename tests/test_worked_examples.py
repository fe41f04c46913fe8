"""Test jobs on small datasets against results computed by hand or with NumPy, without SQL."""

import datetime

import numpy as np
import pandas as pd
import pytest

from storepanel.plans import (
    competition,
    evaluation,
    exploration,
    preparation,
)
from storepanel.streaming import activity, deliveries, monitor, reports
from tests.support import date, write_csv_files, add_sequential_ids, write_inputs


def make_record(store, date_str, sales, customers=None, **flags):
    record = {
        "store": store,
        "date": date(date_str),
        "sales": sales,
        "customers": customers,
    }
    return record | {"open": 1, "promo": 0} | flags


def assert_rows_equal(df, *expected_rows):
    """Assert that `df`, sorted by all columns, matches `expected_rows`, with dates as strings."""
    actual_rows = df.sort(*df.columns).collect()
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        values = [
            str(value) if isinstance(value, datetime.date) else value
            for value in actual_row
        ]
        assert values == pytest.approx(list(expected_row))


@pytest.fixture
def one_store(tmp_path):
    def write_store_inputs(*store_days, **tables):
        stores = [{"store": 1, "store_type": "a", "competition_open_since_year": 2015}]
        return write_inputs(
            tmp_path, store_days=add_sequential_ids(store_days), stores=stores, **tables
        )

    return write_store_inputs


@pytest.fixture(scope="module")
def rivals(tmp_path_factory):
    """Write inputs where four stores' sales change by -20%, -10%, +10% and -50% as a competitor opens in 2014."""
    store_days = [
        make_record(1, "2013-11-04", 80, 10, promo=1),
        make_record(1, "2013-12-02", 120, 10),
        make_record(1, "2014-01-06", 80, 9),
        make_record(2, "2013-12-02", 200, 20, promo=1),
        make_record(2, "2014-01-06", 170, 14, promo=1),
        make_record(2, "2014-12-01", 190, 14, school_holiday=1),
        make_record(3, "2013-12-02", 300, 30, promo=1),
        make_record(3, "2014-01-06", 330, 30, promo=1),
        make_record(4, "2013-12-02", 100, 10),
        make_record(4, "2014-01-06", 100, 16),
        make_record(4, "2014-01-07", 0, 0, open=0),
        make_record(5, "2014-01-06", 30, 3),
        make_record(99, "2012-01-01", 9_000, 900),
    ]
    stores = [
        {"store": store, "store_type": store_type, "competition_distance": distance_m}
        | {"competition_open_since_year": 2014}
        for store, store_type, distance_m in zip(
            range(1, 6), "aabac", (100, 999, 1000, 5000, None)
        )
    ]
    data_dir = tmp_path_factory.mktemp("rivals")
    return write_inputs(
        data_dir, store_days=add_sequential_ids(store_days), stores=stores
    )


def test_headline_findings(spark, rivals):
    expected = (5, 1, 3, "2013-11-04", "2014-12-01", 154.55, 3, 30, "b", "2013-12", 3)
    assert_rows_equal(exploration.headline_findings(spark, rivals), expected)


def test_negative_impact_stores(spark, rivals):
    result = competition.negative_impact_stores(spark, rivals)
    assert_rows_equal(
        result, (1, 2, 100, -20, -10), (2, 3, 999, -10, -30), (4, 1, 5000, -50, -20)
    )


def test_impact_points(spark, rivals):
    result = competition.impact_points(spark, rivals)
    assert_rows_equal(
        result,
        (1, 100, -20, -10, 500),
        (2, 999, -10, -30, 20),
        (4, 5000, -50, -20, 260),
    )


def test_impact_by_distance_band(spark, rivals):
    result = competition.impact_by_distance_band(spark, rivals)
    assert_rows_equal(
        result,
        ("far", 1, 1, -50, -50),
        ("middle", 1, 0, 10, 10),
        ("near", 2, 2, -15, -20),
    )


def test_competitor_event_profile(spark, rivals):
    result = competition.competitor_event_profile(spark, rivals)
    assert_rows_equal(
        result, (-2, 1, 80), (-1, 4, 105), (0, 4, (80 + 85 + 110 + 50) / 4), (1, 1, 95)
    )


def test_competitor_arrival_flag(spark, rivals):
    result = competition.competitor_arrival_flag(spark, rivals).where("store IN (1, 5)")
    assert_rows_equal(
        result.drop("store", "date"), (0, -58, 0), (1, -30, 0), (2, 5, 1), (11, 5, 0)
    )


def test_calendar_year_over_year(spark, rivals):
    assert_rows_equal(
        exploration.calendar_year_over_year(spark, rivals),
        (2013, 11, 1, 1, 0, 10, None, None, None),
        (2013, 12, 4, 0.5, 0, 17.5, None, None, None),
        (2014, 1, 6, 1 / 3, 0, 12, None, None, None),
        (2014, 12, 1, 0, 1, 14, 0.5, 0, 17.5),
    )


def test_stream_competitor_impact(spark, rivals):
    assert_rows_equal(
        activity.stream_competitor_impact(spark, rivals),
        (1, 2, 1, 100, 80, -20),
        (2, 1, 2, 200, 180, -10),
        (3, 1, 1, 300, 330, 10),
        (4, 1, 1, 100, 50, -50),
    )


def test_stream_monthly_activity(spark, rivals):
    assert_rows_equal(
        activity.stream_monthly_activity(spark, rivals),
        (2013, 11, 1, 1, 0, 10),
        (2013, 12, 4, 2, 0, 17.5),
        (2014, 1, 6, 2, 0, 12),
        (2014, 12, 1, 0, 1, 14),
    )


def test_stream_recent_store_averages(spark, one_store):
    store_days = [
        make_record(1, "2014-03-01", 1_000 if i == 0 else 10, i % 2) for i in range(91)
    ]
    data_dir = one_store(*store_days, make_record(1, "2014-01-01", 5))
    result = activity.stream_recent_store_averages(spark, data_dir)
    assert_rows_equal(result, (1, 90, "2014-03-01", "2014-03-01", 10, 0.5))


def test_stream_panel_upsert_and_sales_peaks(spark, one_store):
    def make_report(record_id, hour, store, sales, withdrawn=None):
        metadata = {
            "record_id": record_id,
            "sent_at": datetime.datetime(2015, 8, 1, hour),
        }
        return (
            make_record(store, "2015-01-11", sales)
            | metadata
            | {"withdrawn": withdrawn}
        )

    day_reports = [
        make_report(7, 9, 1, 500),
        make_report(7, 8, 1, 18_000),
        make_report(8, 8, 1, 17_000),
        make_report(8, 8, 1, 19_000, withdrawn=True),
        make_report(9, 8, 99, 20_000),
    ]
    data_dir = one_store(day_reports=2 * add_sequential_ids(day_reports, "report_id"))
    panel_df = reports.stream_panel_upsert(spark, data_dir)
    assert_rows_equal(
        panel_df.select("record_id", "report_id", "sales", "days_to_competitor"),
        (7, 0, 500, 10),
    )
    alerts_df = reports.stream_sales_peaks(spark, data_dir)
    assert_rows_equal(alerts_df, (1, 7, 1, "2015-01-11", 18_000, 0, "a", None))


def test_stream_sales_files(spark, tmp_path):
    content = "Store,Date,Sales,Open\n1,2014-01-01,5,1\n2,2014-01-01,7,0\n2,2014-01-02,,1\nbad"
    files = [
        {"file_id": file_id, "file_name": "a.csv", "content": content}
        for file_id in (1, 2)
    ]
    result = deliveries.stream_sales_files(
        spark, write_csv_files(tmp_path, "sales_files", files)
    )
    assert_rows_equal(
        result, ("2014-01-01", 4, 2, 24, None), ("2014-01-02", 2, 2, None, None)
    )


def test_smape_by_lead_time_and_by_week(spark, one_store):
    estimates = [
        {"store": 1, "date": date("2015-07-15"), "issuer": "manager"}
        | {"issued_on": date(f"2015-07-{day:02d}"), "estimate": estimate}
        for day, estimate in [(15, 300.0), (9, 200.0), (8, 100.0), (16, 300.0)]
    ]
    store_days = make_record(1, "2015-07-15", 100), make_record(1, "2015-07-15", 300)
    data_dir = one_store(*store_days, sales_estimates=estimates)
    lead_time_smape_df = evaluation.smape_by_lead_time(spark, data_dir)
    assert_rows_equal(
        lead_time_smape_df,
        ("manager", 0, 2, 1, 0, 20),
        ("manager", 1, 1, 0, 1, 200 / 3),
    )
    weekly_smape_df = monitor.stream_smape_monitor(spark, data_dir)
    assert_rows_equal(
        weekly_smape_df, ("manager", "2015-07-13", 8, (3 * 100 + 200 / 3 + 40) / 8)
    )


def test_series_gaps_and_duplicate_store_days(spark, one_store):
    store_days = [make_record(1, "2014-02-26", 1)] * 2
    store_days += [make_record(1, "2014-03-02", sales) for sales in (1, 2, 1)]
    data_dir = one_store(*store_days, make_record(1, "2014-03-03", None))
    assert_rows_equal(
        preparation.series_gaps(spark, data_dir), (1, "2014-02-27", "2014-03-01", 3)
    )
    duplicates_df = preparation.repeated_store_days(spark, data_dir)
    assert_rows_equal(
        duplicates_df, (1, "2014-02-26", 2, 1, 0, 1), (1, "2014-03-02", 3, 2, 2, 4)
    )


def test_seasonal_profiles(spark, one_store):
    store_days = (
        make_record(1, "2014-01-06", 10),
        make_record(1, "2014-02-03", 20),
        make_record(1, "2015-02-08", 60),
    )
    assert_rows_equal(
        exploration.seasonal_profiles(spark, one_store(*store_days)),
        (1, "weekly", 1, 2, 15, 0.5),
        (1, "weekly", 7, 1, 60, 2),
        (1, "yearly", 1, 1, 10, 1 / 3),
        (1, "yearly", 2, 2, 40, 4 / 3),
    )


def test_seasonal_naive_backtest(spark, one_store):
    friday_sales = {"01-30": 999, "02-06": 100, "03-27": 200, "04-03": 50}
    store_days = [
        make_record(1, f"2015-{day}", sales)
        for day, sales in (friday_sales | {"04-04": 70}).items()
    ]
    result = evaluation.seasonal_naive_backtest(spark, one_store(*store_days))
    assert_rows_equal(result, (1, "2015-03-27", 1, 1, 100))


def test_correlations_and_linear_fit_match_numpy(spark, odd_dir, odd_tables):
    panel_pdf = pd.DataFrame(odd_tables["store_days"]).merge(
        pd.DataFrame(odd_tables["stores"])
    )
    panel_pdf = panel_pdf.query("open == 1 and store_type == 'a'")

    points = panel_pdf[["competition_distance", "sales"]].dropna()
    result = exploration.distance_sales_correlation(spark, odd_dir).where(
        "store_type = 'a'"
    )
    expected = [np.corrcoef(values.T)[0, 1] for values in (points, points.rank())]
    assert_rows_equal(result.drop("store_count"), ("a", len(points), *expected))

    x, y = panel_pdf[["customers", "sales"]].dropna().to_numpy().T
    result = exploration.sales_customers_fit(spark, odd_dir).where("store_type = 'a'")
    assert_rows_equal(
        result,
        (
            "a",
            len(x),
            *np.polyfit(x, y, 1),
            np.corrcoef(x, y)[0, 1] ** 2,
            sum(y) / sum(x),
        ),
    )


def test_holiday_effects(spark, one_store):
    data_dir = one_store(
        make_record(1, "2014-05-01", 0, open=0, state_holiday="a"),
        make_record(1, "2014-04-30", 150),
        make_record(1, "2014-04-02", 80),
        make_record(1, "2014-05-07", 120),
        make_record(1, "2014-05-14", 999, promo=1),
        make_record(1, "2014-06-04", 999),
        make_record(1, "2014-05-02", 999),
    )
    assert_rows_equal(
        exploration.holiday_effects(spark, data_dir), ("a", -1, 1, 1, 150, 100, 50)
    )
