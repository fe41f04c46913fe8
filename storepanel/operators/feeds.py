"""Change feeds for daily record corrections and store attribute updates.

Messages may be late, duplicated or out of order, so each feed defines ordering columns that
determine the latest message for a record or store.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, last_day, lit, make_date

from storepanel.functions.dates import year_and_month
from storepanel.operators.joins import skew_aware_join
from storepanel.operators.panel import filter_to_listed_stores
from storepanel.operators.ranking import latest_per_key
from storepanel.sources.schemas import STORE_DAYS_SCHEMA
from storepanel.sources.scratch import materialize

REPORT_ORDER = ("sent_at", "report_id")
CHANGE_ORDER = ("changed_at", "change_id")

STORE_MONTH_KEY = ("store", "year", "month")


def _has_store_and_date() -> Column:
    return isnotnull("store") & isnotnull("date")


def is_withdrawn() -> Column:
    """Return whether a report deletes its record. A null flag is treated as false."""
    return coalesce("withdrawn", lit(False))


def filter_valid_reports(reports: DataFrame) -> DataFrame:
    """Return the reports with a non-null store and date."""
    return reports.filter(_has_store_and_date())


def filter_invalid_reports(reports: DataFrame) -> DataFrame:
    """Return the deduplicated reports with a null store or date."""
    return reports.filter(~_has_store_and_date()).distinct()


def get_latest_reports(reports: DataFrame) -> DataFrame:
    """Return the latest valid report for each record, which may be a withdrawal."""
    valid_reports = filter_valid_reports(reports).select(
        *STORE_DAYS_SCHEMA, *REPORT_ORDER, "withdrawn"
    )
    return latest_per_key(valid_reports, ["record_id"], REPORT_ORDER)


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each store."""
    return latest_per_key(changes, ["store"], CHANGE_ORDER)


def apply_reports(days: DataFrame, latest_reports: DataFrame) -> DataFrame:
    """Upsert the output of :func:`get_latest_reports` into ``days`` and delete withdrawn records."""
    unchanged_records = days.join(latest_reports, "record_id", "left_anti").select(
        *STORE_DAYS_SCHEMA
    )
    return unchanged_records.union(
        latest_reports.filter(~is_withdrawn()).select(*STORE_DAYS_SCHEMA)
    )


def find_affected_months(
    new_reports: DataFrame,
    days: DataFrame,
    applied_reports: DataFrame,
    reports: DataFrame,
) -> DataFrame:
    """Return the store-months of all versions, exported or reported, of the records in ``new_reports``."""
    key_columns = ["record_id", "store", *year_and_month()]
    reported_versions = (
        applied_reports.select(key_columns)
        .union(reports.select(key_columns))
        .distinct()
    )
    min_id, max_id = new_reports.agg(F.min("record_id"), F.max("record_id")).first()
    all_versions = (
        days.filter(col("record_id").between(min_id, max_id))
        .select(key_columns)
        .union(reported_versions)
    )
    return (
        all_versions.join(new_reports.select("record_id"), "record_id")
        .select(*STORE_MONTH_KEY)
        .distinct()
    )


def find_months_with_listing_changes(
    rollup: DataFrame, stores: DataFrame, days: DataFrame, applied_reports: DataFrame
) -> DataFrame:
    """Return the store-months of stores that appear in only one of ``rollup`` and ``stores``."""
    added_stores = materialize(
        stores.join(rollup.select("store").distinct(), "store", "left_anti")
    )
    removed_store_months = rollup.join(stores, "store", "left_anti").select(
        *STORE_MONTH_KEY
    )
    if added_stores.isEmpty():
        return removed_store_months
    records = apply_reports(
        filter_to_listed_stores(days, added_stores), applied_reports
    )
    store_months = records.select("store", *year_and_month()).distinct()
    return store_months.join(added_stores, "store", "left_semi").union(
        removed_store_months
    )


def filter_to_store_months(days: DataFrame, store_months: DataFrame) -> DataFrame:
    """Return the records in the given store-months. The date range filter is pushed down to the scan."""
    month_start = make_date("year", "month", lit(1))
    min_date, max_date = store_months.agg(
        F.min(month_start), last_day(F.max(month_start))
    ).first()
    days_in_range = days.filter(col("date").between(min_date, max_date)).select(
        "*", *year_and_month()
    )
    return skew_aware_join(
        days_in_range, store_months, STORE_MONTH_KEY, "left_semi", ["record_id"]
    ).select(*days.columns)
