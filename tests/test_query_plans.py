"""Test the physical plan properties that the jobs rely on at scale."""

import re
from functools import partial

import pytest

from storepanel.operators import distribution
from storepanel.plans import (
    competition,
    evaluation,
    exploration,
    ingestion,
    preparation,
)
from tests.support import get_physical_plan


def get_plan_operators(df):
    """Return the physical plan's operator names, from the scans upwards."""
    return re.findall(r"^\(\d+\) (\w+)", get_physical_plan(df), re.MULTILINE)


def get_store_days_scan(df):
    return next(
        section
        for section in get_physical_plan(df).split("\n\n")
        if "store_days.parquet" in section
    )


@pytest.mark.parametrize(
    ("job", "pushed"),
    [
        (exploration.monthly_promos, "EqualTo(promo,1)"),
        (partial(competition.competitor_timeline, store=1101), "EqualTo(store,1101)"),
        (preparation.spot_check_rows, "In(record_id"),
        (evaluation.seasonal_naive_backtest, "GreaterThanOrEqual(date,2015-01-30)"),
    ],
)
def test_predicates_are_pushed_down_to_scan(
    spark, sample_dir, without_broadcasts, job, pushed
):
    assert pushed in get_store_days_scan(job(spark, sample_dir))


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        (exploration.monthly_promos, ["store", "date", "promo"]),
        (exploration.sales_by_store_type, ["store", "sales", "open"]),
        (competition.competitor_event_profile, ["store", "date", "sales"]),
        (preparation.table_shape, ["store"]),
    ],
)
def test_unused_columns_are_pruned(spark, sample_dir, monkeypatch, job, columns):
    # Materializing to a temporary table would hide the source scan from the final plan.
    monkeypatch.setattr(distribution, "materialize", lambda df: df)
    read_schema = get_store_days_scan(job(spark, sample_dir)).partition("ReadSchema: ")[
        2
    ]
    assert re.findall(r"(\w+):", read_schema) == columns


def test_impact_pre_aggregates_and_shuffles_twice(spark, sample_dir):
    operators = get_plan_operators(
        competition.competitor_impact_by_open_month(spark, sample_dir)
    )
    assert operators.count("Exchange") == 2
    assert operators.index("HashAggregate") < operators.index("Exchange")


def test_csv_lines_are_split_once_without_python_udfs(spark, sample_dir):
    plan = get_physical_plan(ingestion.read_sales_csv(spark, sample_dir))
    assert len(re.findall(r"split\(line#", plan)) == 1
    assert "Python" not in plan
