"""Per-store time series operations. Records with the same date are ordered by ``record_id``."""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, desc

from storepanel.functions.numeric import round_half_even
from storepanel.operators.panel import (
    filter_to_listed_stores,
    filter_open_days,
    with_store_attributes,
)
from storepanel.operators.ranking import add_group_row_numbers, top_n
from storepanel.operators.sampling import sample_one_id

TIME_ORDER = ("date", "record_id")

# Default number of records per store for recent history and for charting the start of a series.
RECORDS_PER_QUARTER = 90

# Daily sales above this threshold are reported as peaks to investigate.
PEAK_SALES_THRESHOLD = 17_000


def first_records(days: DataFrame, n: int = RECORDS_PER_QUARTER) -> DataFrame:
    """Return each store's earliest ``n`` records, numbered from 1 in ``day_number``."""
    return top_n(days, ["store"], TIME_ORDER, n, "day_number")


def last_records(
    days: DataFrame, n: int = RECORDS_PER_QUARTER, as_of: datetime.date | None = None
) -> DataFrame:
    """Return each store's latest ``n`` records, on or before ``as_of`` if given.

    ``recency`` is 1 for the most recent record.
    """
    if as_of is not None:
        days = days.filter(col("date") <= as_of)
    return top_n(days, ["store"], [desc(column) for column in TIME_ORDER], n, "recency")


def select_boundary_records(
    days: DataFrame, end: str, n: int = RECORDS_PER_QUARTER
) -> DataFrame:
    """Return each store's ``first`` or ``last`` ``n`` records, as specified by ``end``."""
    selector = {"first": first_records, "last": last_records}.get(end)
    if selector is None:
        raise ValueError(f"A series has a first and a last end, not {end!r}")
    return selector(days, n).select(*days.columns)


def add_day_numbers(days: DataFrame, stores: DataFrame) -> DataFrame:
    """Add a per-store ``day_number`` to the records of listed stores, sorted by store and time."""
    return add_group_row_numbers(
        filter_to_listed_stores(days, stores), ["store"], TIME_ORDER, "day_number"
    )


def sample_store_records(days: DataFrame, stores: DataFrame, seed: int) -> DataFrame:
    """Return all records of one store, sampled uniformly from the stores that were ever open."""
    return days.filter(
        col("store") == sample_one_id(ever_open_stores(days, stores), "store", seed)
    )


def ever_open_stores(days: DataFrame, stores: DataFrame) -> DataFrame:
    """Return the listed stores with at least one open day."""
    return (
        filter_open_days(days)
        .select("store")
        .distinct()
        .join(stores, "store", "left_semi")
    )


def rounded_averages() -> list[Column]:
    """Return the ``avg_sales`` and ``avg_customers`` aggregates, rounded to three decimals."""
    return [
        round_half_even(avg(measure), 3).alias(f"avg_{measure}")
        for measure in ("sales", "customers")
    ]


def recent_averages(
    days: DataFrame, stores: DataFrame, n: int = RECORDS_PER_QUARTER, end: str = "last"
) -> DataFrame:
    """Average sales and customers over each store's first or last ``n`` open records.

    The result includes the store type.
    """
    return (
        select_boundary_records(filter_open_days(days), end, n)
        .groupBy("store")
        .agg(*rounded_averages())
        .join(stores.select("store", "store_type"), "store")
    )


def sales_peaks(
    days: DataFrame, stores: DataFrame, threshold: float = PEAK_SALES_THRESHOLD
) -> DataFrame:
    """Return the records with sales above ``threshold``, joined with their store type."""
    peaks = days.filter(col("sales") > threshold)
    return with_store_attributes(peaks, stores, "store_type").select(
        *days.columns, "store_type"
    )
