"""Test the output tables that batch jobs write in addition to their return values."""

import pyarrow.parquet as pq

from storepanel import cli
from storepanel.plans import competition, preparation
from tests.chains import SKEWED_STORE_ID, UNLISTED_STORE_ID, WITHOUT_RECORDS
from tests.support import (
    assert_same_rows,
    date,
    add_sequential_ids,
    run_sql,
    open_table,
    to_sorted_tuples,
    write_inputs,
)


def test_build_panel_reports_size_and_is_idempotent(
    spark, odd_dir, odd_tables, tmp_path
):
    unmatched_count = sum(
        day["store"] == UNLISTED_STORE_ID for day in odd_tables["store_days"]
    )
    matched_count = len(odd_tables["store_days"]) - unmatched_count
    for _ in range(2):
        assert (
            preparation.build_panel(spark, odd_dir, str(tmp_path)).count()
            == matched_count
        )
    assert to_sorted_tuples(open_table(spark, tmp_path, "panel_report").read()) == [
        (matched_count, 21, unmatched_count)
    ]


def test_rerun_overwrites_impact_table(spark, odd_dir, sample_dir, tmp_path):
    for data_dir in (sample_dir, odd_dir):
        competition.competitor_impact(spark, data_dir, str(tmp_path))
    table = open_table(spark, tmp_path, "competitor_impact")
    assert_same_rows(table.read(), run_sql(odd_dir, "competitor_impact"))


def test_invalid_rows_are_written_with_failed_rules(spark, odd_tables, tmp_path):
    valid_row = {
        "store": SKEWED_STORE_ID,
        "date": date("2014-01-01"),
        "sales": 5,
        "customers": 1,
    }
    flags = {"open": 1, "promo": 0, "school_holiday": 0}
    overrides = [
        {},
        {"sales": -1, "promo": 2},
        {"store": UNLISTED_STORE_ID, "open": None},
    ]
    days = add_sequential_ids([valid_row | flags | override for override in overrides])
    stores = [
        row
        for row in odd_tables["stores"]
        if row["store"] in (SKEWED_STORE_ID, WITHOUT_RECORDS)
    ]
    data_dir = write_inputs(tmp_path, store_days=days, stores=stores)
    preparation.validate_inputs(spark, data_dir, data_dir)
    assert dict(open_table(spark, data_dir, "failing_days").read().collect()) == {
        1: ["repeated_store_date", "bad_flag", "negative_value"],
        2: ["unknown_store", "missing_value"],
    }
    invalid_stores_df = open_table(spark, data_dir, "failing_stores").read()
    assert invalid_stores_df.collect() == [(WITHOUT_RECORDS, ["no_records"])]


def test_nulls_are_counted_before_imputation(spark, odd_dir, tmp_path):
    preparation.impute_competition(spark, odd_dir, str(tmp_path))
    counts_df = open_table(spark, tmp_path, "missing_before_filling").read()
    null_counts = dict(counts_df.select("column_name", "null_count").collect())
    assert null_counts["competition_distance"] == len(
        run_sql(odd_dir, "missing_distance_rows")
    )


def test_cli_lists_every_job_and_parses_options():
    usage = cli.build_parser().format_help()
    assert all(name in usage for name in cli.discover_jobs())
    assert {"exploration_report", "train_baseline", "stream_sales_files"} <= set(
        cli.discover_jobs()
    )
    options = cli.build_parser().parse_args(
        "fetch_store_series --output out --store 7".split()
    )
    assert (options.output, options.store) == ("out", 7)
