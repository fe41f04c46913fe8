"""Jobs that incrementally update tables from the day report and store change feeds.

A job's first run initializes its table from the export. Every run then merges new feed records in
a single commit. A feed can be delivered in full or in batches, out of order, and more than once.
"""

from pyspark.sql import DataFrame, SparkSession

from storepanel.forecasting import baseline, features
from storepanel.operators import feeds, impact, rollups
from storepanel.operators.feeds import CHANGE_ORDER, REPORT_ORDER, STORE_MONTH_KEY
from storepanel.operators.joins import prefilter_by_keys
from storepanel.operators.panel import join_by_store, filter_trading_days
from storepanel.session import run_concurrently
from storepanel.sources.inputs import (
    fingerprint_inputs,
    read_days_and_stores,
    read_input,
    read_inputs,
    build_series_session,
)
from storepanel.sources.schemas import (
    PROMO2_ATTRIBUTE_TYPES,
    STORE_DAYS_SCHEMA,
    STORES_SCHEMA,
    align_to_schema,
)
from storepanel.sources.scratch import materialize
from storepanel.sources.tables import OutputFolder


def merge_day_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply day reports to the ``store_days`` table as inserts, updates and deletes.

    Reports without a store or date are written to ``day_reports_quarantine``.
    """
    days, reports = read_inputs(spark, data_dir, "store_days", "day_reports")
    output = OutputFolder(spark, output_dir)
    target = output.table("store_days", key=["record_id"], sequence_by=REPORT_ORDER)
    quarantine = output.table(
        "day_reports_quarantine", key=["report_id"], sequence_by=["sent_at"]
    )
    run_concurrently(
        spark,
        lambda: target.ensure(lambda: days),
        lambda: quarantine.merge(feeds.filter_invalid_reports(reports)),
    )
    target.merge(feeds.get_latest_reports(reports), delete_when=feeds.is_withdrawn())
    return align_to_schema(target.read(), STORE_DAYS_SCHEMA | {"report_id": "bigint"})


def merge_store_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert store changes into the ``stores`` table, preserving recurring promotion attributes."""
    stores, changes = read_inputs(spark, data_dir, "stores", "store_changes")
    target = OutputFolder(spark, output_dir).table("stores", ["store"], CHANGE_ORDER)
    current_stores = target.ensure(lambda: stores)
    promotions = current_stores.select("store", *PROMO2_ATTRIBUTE_TYPES)
    target.merge(feeds.get_latest_changes(changes).join(promotions, "store", "left"))
    return align_to_schema(target.read(), STORES_SCHEMA | {"change_id": "bigint"})


def refresh_store_months(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recompute the rows of the ``store_months`` rollup that have changed since the last run.

    A new report affects both its own month and the month its record previously belonged to. Adding
    or removing a store affects all of that store's months. A different export triggers a full
    rebuild. ``applied_reports`` tracks the reports included in the rollup and is written after it,
    so a run that fails between the two writes can simply be retried. If no input file has changed,
    none is read.
    """
    output = OutputFolder(spark, output_dir)
    rollup_table = output.table("store_months", key=STORE_MONTH_KEY)
    applied_table = output.table(
        "applied_reports", key=["record_id"], sequence_by=REPORT_ORDER
    )
    last_run_table = output.table("refreshed_months")
    export_fingerprint, input_fingerprint = run_concurrently(
        spark,
        lambda: fingerprint_inputs(spark, data_dir, ["store_days"]),
        lambda: fingerprint_inputs(
            spark, data_dir, ["store_days", "stores", "day_reports"]
        ),
    )
    if last_run_table.is_tagged(input_fingerprint):
        return rollup_table.read()

    days, stores, reports = read_inputs(
        spark, data_dir, "store_days", "stores", "day_reports"
    )
    stores, reports = stores.select("store"), feeds.filter_valid_reports(reports)
    new_reports = materialize(applied_table.newer(feeds.get_latest_reports(reports)))
    applied_reports = (
        applied_table.read() if applied_table.exists() else new_reports.limit(0)
    )

    def build_rollup(records: DataFrame, reports_to_apply: DataFrame) -> DataFrame:
        return rollups.store_months(
            feeds.apply_reports(records, reports_to_apply)
        ).join(stores, "store")

    is_incremental = rollup_table.is_tagged(export_fingerprint)
    previous_rollup = rollup_table.ensure(
        lambda: build_rollup(days, applied_reports), export_fingerprint
    )
    affected_months = feeds.find_affected_months(
        new_reports, days, applied_reports, reports
    )
    if is_incremental:
        affected_months = affected_months.union(
            feeds.find_months_with_listing_changes(
                previous_rollup, stores, days, applied_reports
            )
        ).distinct()
    affected_months = materialize(affected_months)

    latest_reports = feeds.get_latest_reports(applied_reports.unionByName(new_reports))
    rollup_table.refresh(
        affected_months,
        build_rollup(
            feeds.filter_to_store_months(days, affected_months), latest_reports
        ),
    )
    applied_table.merge(new_reports)
    last_run_table.replace(affected_months, input_fingerprint)
    return rollup_table.read()


def refresh_competitor_impact(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recompute ``current_impact`` for changed stores and compare it with the original results.

    ``original_impact`` holds the results for the store list before any changes, and
    ``known_changes`` holds the latest change per store. A different export or store list rebuilds
    both impact tables.
    """
    days, stores = read_days_and_stores(spark, data_dir)
    output = OutputFolder(spark, output_dir)
    changes_table = output.table(
        "known_changes", key=["store"], sequence_by=CHANGE_ORDER
    )
    target = output.table("current_impact", key=["store"], sequence_by=CHANGE_ORDER)
    export_fingerprint = fingerprint_inputs(spark, data_dir, ["store_days", "stores"])

    def compute_impact(records: DataFrame, store_attributes: DataFrame) -> DataFrame:
        return impact.competitor_impact(rollups.store_months(records), store_attributes)

    changes_table.merge(
        feeds.get_latest_changes(read_input(spark, data_dir, "store_changes"))
    )
    original_impact = output.table("original_impact").ensure(
        lambda: compute_impact(days, stores), export_fingerprint
    )
    target.ensure(lambda: original_impact, export_fingerprint)

    changed_stores = materialize(target.newer(changes_table.read()))
    if not changed_stores.isEmpty():
        updated_impact = compute_impact(
            prefilter_by_keys(days, changed_stores, ["store"]), changed_stores
        )
        target.refresh(changed_stores.select("store", *CHANGE_ORDER), updated_impact)
    return impact.compare_impacts(original_impact, target.read())


def refresh_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply both feeds, refit the models of affected stores and overwrite ``current_forecast``.

    The first run fits ``current_models`` on the export. Each model stores a digest of its training
    data and is refitted only if the merged ``store_days`` and ``stores`` yield a different digest.
    If no input file has changed, none is read.
    """
    output = OutputFolder(spark, output_dir)
    models_table = output.table("current_models", ["store"])
    forecast_table = output.table("current_forecast")
    input_names = [
        "store_days",
        "stores",
        "day_reports",
        "store_changes",
        "planned_days",
    ]
    input_fingerprint = fingerprint_inputs(spark, data_dir, input_names)
    if forecast_table.is_tagged(input_fingerprint):
        return forecast_table.read()
    spark = build_series_session(spark, data_dir)

    def fit_models(days: DataFrame, summaries: DataFrame) -> DataFrame:
        training_df = features.training_days(
            prefilter_by_keys(days, summaries, ["store"]), summaries
        )
        return baseline.fit_store_models(training_df, summaries).join(
            summaries.select("store", *features.TRAINING_SUMMARY), "store"
        )

    def fit_initial_models() -> DataFrame:
        days, stores = read_days_and_stores(spark, data_dir)
        return fit_models(days, materialize(features.training_summary(days, stores)))

    saved_models, days, stores = run_concurrently(
        spark,
        lambda: models_table.ensure(fit_initial_models),
        lambda: merge_day_reports(spark, data_dir, output.path),
        lambda: merge_store_changes(spark, data_dir, output.path),
    )
    # Materialize once, or every read of the merged table reshuffles all records to apply reports.
    days = materialize(filter_trading_days(days).drop("customers", "report_id"))
    summaries = features.training_summary(days, stores)
    changed_summaries = materialize(
        summaries.join(saved_models, ["store", "training_digest"], "left_anti")
    )
    models_table.merge(fit_models(days, changed_summaries))

    current_models = baseline.fill_with_chain_average(materialize(models_table.read()))
    planned_days = read_input(spark, data_dir, "planned_days")
    training_columns = ["trained_records", "trained_through"]
    planned_days = join_by_store(
        planned_days, current_models.select("store", *training_columns)
    )
    forecasts = baseline.predict(planned_days, current_models.drop(*training_columns))
    output_columns = ["plan_id", "store", "date", *training_columns, "forecast"]
    return forecast_table.replace(forecasts.select(*output_columns), input_fingerprint)
