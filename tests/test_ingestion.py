"""Test ingestion of CSV directories. The corrupt lines are synthetic."""

import gzip
import os

import pandas as pd
import pytest
from storepanel.plans import ingestion
from storepanel.plans.report import exploration_report
from storepanel.session import session_settings
from storepanel.sources import csv_lines, csv_records
from tests.support import (
    assert_same_rows,
    date,
    write_csv_files,
    median_file_size,
    get_physical_plan,
    run_sql,
    open_table,
    to_sorted_tuples,
)


@pytest.fixture(scope="module")
def landed_dir(tmp_path_factory, odd_tables):
    data_dir = tmp_path_factory.mktemp("landed")
    write_csv_files(data_dir, "store_files", odd_tables["store_files"])
    return write_csv_files(data_dir, "sales_files", odd_tables["sales_files"])


def test_each_line_is_loaded_or_quarantined_with_reason(spark, tmp_path):
    content = (
        '\N{BYTE ORDER MARK}"Date",Comment,Store,Sales\r\n'
        '2014-01-02,"a, ""b""", 7 ,12.0\r\n'
        "\r\n"
        "2014-01-03,,7,NA\r\n"
        "2014-01-04,7\r\n"
        "2014-02-30,,7,1\r\n"
        '"Date",Comment,Store,Sales\r\n'
        ",,7,1"
    )
    files = [{"file_id": 4, "file_name": "week 1+2.csv", "content": content}]
    data_dir = write_csv_files(tmp_path, "sales_files", files)
    output_dir = f"{tmp_path}/out"
    for _ in range(2):
        assert to_sorted_tuples(
            ingestion.load_sales_files(spark, data_dir, output_dir)
        ) == [
            (4, 7, date("2014-01-02"), 12, None, None, None, None),
            (4, 7, date("2014-01-03"), None, None, None, None, None),
        ]
        assert to_sorted_tuples(
            open_table(spark, output_dir, "loaded_sales_quarantine").read()
        ) == [
            (4, "week 1+2.csv", "bad_field_count", "2014-01-04,7"),
            (4, "week 1+2.csv", "bad_value", '"Date",Comment,Store,Sales'),
            (4, "week 1+2.csv", "bad_value", "2014-02-30,,7,1"),
            (4, "week 1+2.csv", "missing_key", ",,7,1"),
        ]


@pytest.mark.parametrize(
    ("job", "files", "statement"),
    [
        (ingestion.read_sales_csv, "sales_files", "loaded_sales"),
        (ingestion.read_stores_csv, "store_files", "loaded_stores"),
    ],
)
def test_large_files_are_split_across_tasks(
    spark,
    landed_dir,
    odd_dir,
    odd_tables,
    without_broadcasts,
    monkeypatch,
    job,
    files,
    statement,
):
    size_threshold = median_file_size(odd_tables[files])
    monkeypatch.setattr(csv_lines, "WHOLE_FILE_BYTES", size_threshold)
    with session_settings(
        spark, {"spark.sql.files.maxPartitionBytes": str(size_threshold // 3)}
    ):
        loaded_df = job(spark, landed_dir)
        assert "Scan text" in get_physical_plan(loaded_df)
        assert_same_rows(loaded_df, run_sql(odd_dir, statement))


def test_reads_compressed_files(spark, tmp_path):
    text = "\N{BYTE ORDER MARK}Store,Date,Sales\n1,2013-01-01,5\n"
    (tmp_path / "3__sales.csv.gz").write_bytes(gzip.compress(text.encode()))
    [record] = csv_records.read_sales_csv(spark, str(tmp_path)).collect()
    assert record[:4] == (3, 1, date("2013-01-01"), 5)


def test_files_without_id_are_ordered_by_modification_time(spark, tmp_path):
    for name, store_type, mtime in [("a.csv", "new", 2_000), ("b.csv", "old", 1_000)]:
        (tmp_path / name).write_text(f"Store,StoreType\n1,first\n1,{store_type}\n")
        os.utime(tmp_path / name, (mtime, mtime))
    [store] = csv_records.read_stores_csv(spark, str(tmp_path)).collect()
    assert (store.store_type, store.file_id) == ("new", 2_000_000)


def test_reads_single_file(spark, tmp_path):
    (tmp_path / "sales.csv").write_text("Store,Date,Sales\n1,2013-01-01,5\n")
    [record] = csv_records.read_sales_csv(spark, f"{tmp_path}/sales.csv").collect()
    assert record[1:4] == (1, date("2013-01-01"), 5)


def test_panel_and_unmatched_counts_reconcile_with_loaded_sales(
    spark, landed_dir, odd_dir, tmp_path
):
    panel_df = ingestion.files_to_panel(spark, landed_dir, str(tmp_path))
    assert_same_rows(panel_df, run_sql(odd_dir, "loaded_panel"))
    unmatched_counts = dict(
        to_sorted_tuples(open_table(spark, tmp_path, "sales_without_store").read())
    )
    assert 1 in unmatched_counts
    assert panel_df.count() + sum(unmatched_counts.values()) == len(
        run_sql(odd_dir, "loaded_sales")
    )


def test_large_file_headers_are_preserved_across_split_sizes(
    spark, landed_dir, monkeypatch
):
    def parse_sales_files():
        lines_df = csv_lines.read_csv_lines(spark, f"{landed_dir}/sales_files")
        return csv_records.parse_lines(lines_df, csv_records.SALES_LAYOUT)

    whole_file_df = parse_sales_files()
    monkeypatch.setattr(csv_lines, "WHOLE_FILE_BYTES", 0)
    split_file_df = parse_sales_files()
    for split_size in ("700", "1m"):
        with session_settings(spark, {"spark.sql.files.maxPartitionBytes": split_size}):
            for select_rows in (csv_records.sales_records, csv_records.rejected):
                assert_same_rows(select_rows(split_file_df), select_rows(whole_file_df))


def test_directory_audit_matches_archive_audit(spark, landed_dir, odd_dir):
    audit_df = ingestion.file_load_audit(spark, landed_dir)
    assert_same_rows(audit_df, run_sql(odd_dir, "file_load_audit"))


def test_files_without_id_and_with_same_mtime_keep_names_and_counts(spark, tmp_path):
    names = ["a.CSV", "n" * 226 + ".csv", "week 1 Köln.csv"]
    (tmp_path / "sales_files").mkdir()
    for bad_line_count, name in enumerate(names, start=1):
        (tmp_path / "sales_files" / name).write_text(
            "Store,Date\n" + "bad\n" * bad_line_count
        )
        os.utime(tmp_path / "sales_files" / name, (1_000, 1_000))
    expected = list(zip(names, (1, 2, 3)))
    audit_df = ingestion.file_load_audit(spark, str(tmp_path))
    assert to_sorted_tuples(audit_df.select("file_name", "bad_field_count")) == expected
    ingestion.load_sales_files(spark, str(tmp_path), str(tmp_path))
    quarantine_df = open_table(spark, tmp_path, "loaded_sales_quarantine").read()
    assert to_sorted_tuples(quarantine_df.groupBy("file_name").count()) == expected


@pytest.mark.parametrize("data", ["sample_dir", "odd_dir", "empty_dir"])
def test_load_all_columns_matches_sql_definition(spark, request, data):
    data_dir = request.getfixturevalue(data)
    paths = (f"{data_dir}/{name}.parquet" for name in ("sales_files", "store_files"))
    loaded_df = ingestion.load_all_columns(spark, *paths)
    assert_same_rows(loaded_df, run_sql(data_dir, "all_loaded_columns"))
