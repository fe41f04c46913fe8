"""Streams end at their SQL definitions whatever the batching, and resume after a stop."""

import datetime
import os
import re
import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException

from storepanel.session import session_settings
from storepanel.sources import csv_lines
from storepanel.sources.tables import Table
from storepanel.streaming import activity, deliveries, monitor, reports
from storepanel.streaming.runner import Pace
from tests.support import (
    assert_same_rows,
    date,
    append_parquet_file,
    make_df,
    write_csv_files,
    median_file_size,
    run_sql,
    stop_after_commit,
    stop_before_commit,
    open_table,
    write_inputs,
)

# The table that each job commits last in a batch, which is also the name of its SQL definition.
STREAM_OUTPUT_TABLES = {
    reports.stream_panel_upsert: "reported_panel",
    reports.stream_sales_peaks: "peak_alerts",
    activity.stream_monthly_activity: "monthly_activity",
    activity.stream_recent_store_averages: "recent_averages",
    activity.stream_competitor_impact: "running_impact",
    monitor.stream_smape_monitor: "weekly_smape",
}

parametrize_streams = pytest.mark.parametrize(
    "job", STREAM_OUTPUT_TABLES, ids=lambda job: job.__name__
)


@parametrize_streams
@pytest.mark.parametrize("data", ["sample_dir", "empty_dir"])
def test_in_one_batch(spark, request, data, job):
    data_dir = request.getfixturevalue(data)
    assert_same_rows(job(spark, data_dir), run_sql(data_dir, STREAM_OUTPUT_TABLES[job]))


@parametrize_streams
def test_in_several_runs_with_stops(
    spark, odd_dir, odd_tables, tmp_path, monkeypatch, without_broadcasts, job
):
    data_dir = write_inputs(tmp_path, stores=odd_tables["stores"])
    output = f"{tmp_path}/out"
    pace = Pace(files_per_batch=1)

    def arrive(part):
        for name in ("store_days", "day_reports", "sales_estimates"):
            append_parquet_file(data_dir, name, odd_tables[name][part::3])

    arrive(0)
    job(spark, data_dir, output, pace)
    arrive(1)
    for stop in (stop_before_commit, stop_after_commit):
        with stop(monkeypatch, STREAM_OUTPUT_TABLES[job]):
            with pytest.raises(StreamingQueryException, match="Stopped"):
                job(spark, data_dir, output, pace)
    arrive(2)
    assert_same_rows(
        job(spark, data_dir, output, pace), run_sql(odd_dir, STREAM_OUTPUT_TABLES[job])
    )


def test_a_file_that_arrives_with_an_old_timestamp_is_not_skipped(
    spark, odd_dir, odd_tables, tmp_path
):
    data_dir = write_inputs(tmp_path, stores=odd_tables["stores"])
    output = f"{tmp_path}/out"
    append_parquet_file(data_dir, "store_days", odd_tables["store_days"][0::2])
    activity.stream_monthly_activity(spark, data_dir, output)
    append_parquet_file(data_dir, "store_days", odd_tables["store_days"][1::2])
    os.utime(f"{data_dir}/store_days.parquet/part-1.parquet", (1_000, 1_000))
    result = activity.stream_monthly_activity(spark, data_dir, output)
    assert_same_rows(result, run_sql(odd_dir, "monthly_activity"))


def test_a_polling_stream_picks_up_files_until_it_is_stopped(
    spark, odd_dir, odd_tables, tmp_path
):
    data_dir = write_inputs(tmp_path, stores=odd_tables["stores"])
    output = f"{tmp_path}/out"
    table = open_table(spark, output, "monthly_activity")
    days = odd_tables["store_days"]

    def wait_for(commits):
        deadline = time.monotonic() + 120
        while len(table.commits()) < commits and time.monotonic() < deadline:
            time.sleep(0.1)

    append_parquet_file(data_dir, "store_days", days[0::2])
    with ThreadPoolExecutor(1) as pool:
        pace = Pace(interval="200 milliseconds")
        running = pool.submit(
            activity.stream_monthly_activity, spark, data_dir, output, pace
        )
        wait_for(commits=1)
        append_parquet_file(data_dir, "store_days", days[1::2])
        wait_for(commits=2)
        for query in spark.streams.active:
            query.processAllAvailable()
            query.stop()
    assert_same_rows(running.result(), run_sql(odd_dir, "monthly_activity"))


def test_each_landed_file_counts_once_across_stops(
    spark, odd_dir, odd_tables, tmp_path, monkeypatch
):
    files = odd_tables["sales_files"]
    output = f"{tmp_path}/out"
    monkeypatch.setattr(csv_lines, "WHOLE_FILE_BYTES", median_file_size(files))
    data_dir = write_csv_files(tmp_path, "sales_files", [])
    assert deliveries.stream_sales_files(spark, data_dir, output).isEmpty()

    deliveries.stream_sales_files(
        spark, write_csv_files(data_dir, "sales_files", files[0::3]), output
    )
    with stop_before_commit(monkeypatch, "daily_totals"):
        with pytest.raises(StreamingQueryException, match="Stopped"):
            deliveries.stream_sales_files(
                spark, write_csv_files(data_dir, "sales_files", files[1::3]), output
            )
    write_csv_files(data_dir, "sales_files", files[2::3])
    totals = deliveries.stream_sales_files(spark, data_dir, output)

    assert_same_rows(totals, run_sql(odd_dir, "daily_totals"))
    loaded = run_sql(odd_dir, "loaded_sales")
    assert_same_rows(open_table(spark, output, "streamed_sales").read(), loaded)
    quarantined = open_table(spark, output, "streamed_sales_quarantine").read().count()
    assert quarantined == len(run_sql(odd_dir, "sales_lines")) - len(loaded)


@pytest.mark.parametrize(
    "job",
    [*STREAM_OUTPUT_TABLES][:2] + [*STREAM_OUTPUT_TABLES][3:],
    ids=lambda job: job.__name__,
)
def test_a_late_batch_reads_only_the_partitions_it_touches(
    spark, tmp_path, monkeypatch, job
):
    stores = [
        {"store": 1000 * part, "competition_open_since_year": 2014} for part in range(4)
    ]
    data_dir = write_inputs(tmp_path, stores=stores)
    output = f"{tmp_path}/out"

    def arrive(number, *parts):
        rows = [
            dict.fromkeys(["record_id", "report_id"], (part << 21) + number)
            | {"store": 1000 * part, "date": date(f"2013-0{part + 1}-01"), "open": 1}
            | {"sales": 20_000, "sent_at": datetime.datetime(2015, 8, 1)}
            | {"issuer": "budget", "estimate": 5.0}
            for part in parts
        ]
        for name in ("store_days", "day_reports", "sales_estimates"):
            append_parquet_file(data_dir, name, rows)

    arrive(0, 0, 1, 2)
    arrive(1, 1, 2, 3)
    job(spark, data_dir, output, Pace(files_per_batch=1))

    read, partitions = Table._rows_and_deletions, []

    def watched(table, near=None):
        rows = read(table, near)
        partitions.append(set(re.findall(r"_range=\d+", " ".join(rows.inputFiles()))))
        return rows

    monkeypatch.setattr(Table, "_rows_and_deletions", watched)
    arrive(2, 2)
    assert_same_rows(
        job(spark, data_dir, output), run_sql(data_dir, STREAM_OUTPUT_TABLES[job])
    )
    # The last read is that of the job's result.
    assert max(map(len, partitions[:-1])) == 1


def test_the_running_months_do_not_depend_on_broadcasts(spark, odd_dir, tmp_path):
    for limit in ("10m", "-1"):
        with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
            activity.stream_competitor_impact(spark, odd_dir, f"{tmp_path}/{limit}")
    months = (
        open_table(spark, tmp_path / limit, "running_months").read()
        for limit in ("10m", "-1")
    )
    assert_same_rows(*months)


def test_a_stored_table_is_refused_as_a_stream(spark, tmp_path):
    data_dir = write_inputs(tmp_path, stores=[])
    open_table(spark, data_dir, "store_days").replace(make_df(spark, "store_days", []))
    with pytest.raises(ValueError, match="stored table"):
        activity.stream_monthly_activity(spark, data_dir)


def test_a_batch_writes_one_file_per_range_of_stores(spark, tmp_path):
    stores = [{"store": store} for store in range(3 * activity.STORES_PER_PARTITION)]
    days = [
        row | {"record_id": row["store"], "date": date("2014-01-01")} for row in stores
    ]
    data_dir = write_inputs(tmp_path, store_days=days, stores=stores)
    activity.stream_competitor_impact(spark, data_dir, f"{tmp_path}/out")
    assert len(list(tmp_path.glob("out/running_months/*/_range=*/*.parquet"))) == 3
