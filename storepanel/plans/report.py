"""End-to-end exploratory analysis, from raw CSV files to a folder of result tables."""

from collections.abc import Callable
from functools import cache, partial, reduce
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from storepanel.operators import impact, panel, quality, rollups, series, summaries
from storepanel.operators.density import kernel_density
from storepanel.operators.distribution import describe
from storepanel.plans import ingestion
from storepanel.session import run_concurrently
from storepanel.sources import csv_records
from storepanel.sources.csv_records import SALES_LAYOUT, STORE_LAYOUT, CsvLayout
from storepanel.sources.inputs import fingerprint_inputs, resolve_input_path
from storepanel.sources.schemas import INPUT_SCHEMAS, align_to_schema
from storepanel.sources.scratch import materialize
from storepanel.sources.tables import OutputFolder


def exploration_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the CSV files, write twenty result tables and return the row count of each.

    Every table is tagged with a fingerprint of the input files. A rerun on the same files reuses
    the tables completed by an earlier, possibly interrupted, run; different files rebuild them all.
    ``store_days`` and ``stores`` are also written, so other jobs can use the output folder as
    their ``data_dir``.
    """
    output = OutputFolder(spark, output_dir)
    fingerprint = fingerprint_inputs(spark, data_dir, ["sales_files", "store_files"])

    def load_table(
        name: str, input_name: str, layout: CsvLayout, transform: Callable
    ) -> DataFrame:
        def transform_and_align(parsed: DataFrame) -> DataFrame:
            return align_to_schema(transform(parsed), INPUT_SCHEMAS[name])

        return ingestion.load(
            output,
            name,
            resolve_input_path(spark, data_dir, input_name),
            layout,
            transform_and_align,
            fingerprint,
        )

    def write_and_count(name: str, build: Callable[[], DataFrame]) -> DataFrame:
        result_df = output.table(name).ensure(build, fingerprint)
        return result_df.agg(
            lit(name).alias("table_name"), count("*").alias("row_count")
        )

    days, stores = run_concurrently(
        spark,
        partial(
            load_table,
            "store_days",
            "sales_files",
            SALES_LAYOUT,
            csv_records.numbered_records,
        ),
        partial(
            load_table, "stores", "store_files", STORE_LAYOUT, csv_records.winning_lines
        ),
    )
    builders = _result_table_builders(days, stores)
    row_counts = run_concurrently(
        spark, *(partial(write_and_count, *item) for item in builders.items())
    )
    return reduce(DataFrame.union, row_counts)


def _materialize_lazily(df: DataFrame) -> Callable[[], DataFrame]:
    """Return a thread-safe getter that materializes ``df`` as a scratch table on first call."""
    lock = Lock()
    materialize_once = cache(partial(materialize, df))

    def get_materialized() -> DataFrame:
        with lock:
            return materialize_once()

    return get_materialized


def _result_table_builders(
    days: DataFrame, stores: DataFrame
) -> dict[str, Callable[[], DataFrame]]:
    """Map each result table name to a function that builds it.

    All builders read the unimputed inputs; imputed values never feed into another table.
    """
    open_days = panel.filter_open_days(days)
    get_store_months = _materialize_lazily(rollups.store_months(days))
    days_with_store_type = panel.with_store_attributes(open_days, stores, "store_type")
    get_sales_counts = _materialize_lazily(
        days_with_store_type.groupBy("store_type", "sales").agg(
            count("*").alias("records")
        )
    )
    weight = col("records")

    def compute_impact() -> DataFrame:
        return impact.competitor_impact(get_store_months(), stores)

    return {
        "sales_by_store": lambda: summaries.rank_stores(open_days, stores, "sales"),
        "customers_by_store": lambda: summaries.rank_stores(
            open_days, stores, "customers"
        ),
        "sales_density": lambda: kernel_density(
            get_sales_counts(), "sales", "store_type", weight=weight
        ),
        "distance_density": lambda: summaries.distance_density(days, stores),
        "record_count_summary": lambda: summaries.describe_record_counts(days, stores),
        "open_sales_summary": lambda: describe(
            get_sales_counts(), "sales", [], 2, weight
        ),
        "sales_by_store_type": lambda: describe(
            get_sales_counts(), "sales", ["store_type"], 2, weight
        ),
        "customers_by_store_type": lambda: summaries.describe_by_attribute(
            open_days, stores, "customers", "store_type"
        ),
        "sales_by_assortment": lambda: summaries.describe_by_attribute(
            days, stores, "sales", "assortment", digits=3
        ),
        "recent_store_averages": lambda: series.recent_averages(days, stores),
        "monthly_school_holidays": lambda: rollups.monthly_flag_counts(
            days, stores, "school_holiday"
        ),
        "monthly_promos": lambda: rollups.monthly_flag_counts(days, stores, "promo"),
        "monthly_avg_customers": lambda: rollups.monthly_avg_customers(days, stores),
        "later_competitor_stores": lambda: impact.find_stores_predating_competitor(
            get_store_months(), stores
        ),
        "competitor_impact": compute_impact,
        "negative_impact_stores": lambda: impact.rank_stores_by_sales_loss(
            compute_impact()
        ),
        "competitor_timeline": lambda: impact.build_store_timeline(
            get_store_months(), stores
        ),
        "column_profile": lambda: quality.profile_columns(days, stores),
        "missing_distance_rows": lambda: panel.missing_distance_records(days, stores),
        "impute_competition": lambda: panel.fill_competition(
            panel.competition_records(days, stores)
        ),
    }
