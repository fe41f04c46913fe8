"""Change feeds produce the same tables regardless of batching, ordering, replays or failures."""

import datetime

import pytest
from storepanel.plans import updates
from tests.support import (
    Stopped,
    assert_same_rows,
    date,
    run_sql,
    stop_before_commit,
    open_table,
    to_sorted_tuples,
    write_inputs,
)

FEED_JOBS = [
    (updates.merge_day_reports, "day_reports", "store_days", "corrected_records"),
    (updates.merge_store_changes, "store_changes", "stores", "changed_stores"),
    (
        updates.refresh_store_months,
        "day_reports",
        "store_months",
        "corrected_store_months",
    ),
    (
        updates.refresh_competitor_impact,
        "store_changes",
        "current_impact",
        "impact_revisions",
    ),
]


def test_reports_with_null_store_or_date_are_quarantined_once(
    spark, odd_dir, odd_tables, tmp_path
):
    for _ in range(2):
        updates.merge_day_reports(spark, odd_dir, str(tmp_path))
    reports = odd_tables["day_reports"]
    invalid_report_ids = {
        (row["report_id"],) for row in reports if None in (row["store"], row["date"])
    }
    quarantine_df = open_table(spark, tmp_path, "day_reports_quarantine").read()
    assert to_sorted_tuples(quarantine_df.select("report_id")) == sorted(
        invalid_report_ids
    )


def test_record_date_change_rewrites_only_old_and_new_months(
    spark, odd_tables, tmp_path, monkeypatch
):
    record = next(row for row in odd_tables["store_days"] if row["store"] == 2)
    correction = (
        odd_tables["day_reports"][0]
        | record
        | {"date": date("2016-02-01"), "withdrawn": None}
    )
    data_dir = write_inputs(tmp_path, **(odd_tables | {"day_reports": [correction]}))
    output_dir = f"{tmp_path}/out"
    with stop_before_commit(monkeypatch, "applied_reports"), pytest.raises(Stopped):
        updates.refresh_store_months(spark, data_dir, output_dir)
    refreshed_df = updates.refresh_store_months(spark, data_dir, output_dir)
    assert_same_rows(refreshed_df, run_sql(data_dir, "corrected_store_months"))

    rollup_table = open_table(spark, output_dir, "store_months")
    last_commit_df = spark.read.parquet(
        f"{rollup_table.path}/{rollup_table.commits()[-1].name}"
    )
    old_month_key = (2, record["date"].year, record["date"].month)
    assert to_sorted_tuples(last_commit_df.select("store", "year", "month")) == [
        old_month_key,
        (2, 2016, 2),
    ]
