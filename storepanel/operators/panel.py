"""Build and query the panel: daily records joined to their store attributes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    lit,
    month,
    nvl,
    year,
    zeroifnull,
)

from storepanel.functions.dates import year_and_month
from storepanel.functions.numeric import indicator, nan_to_null
from storepanel.functions.retail import (
    NO_COMPETITOR_METRES,
    days_to_competitor,
    filled_distance,
    is_flag_set,
)
from storepanel.operators.joins import skew_aware_join
from storepanel.sources.scratch import materialize

COMPETITION_COLUMNS = (
    "competition_distance",
    "competition_open_since_month",
    "competition_open_since_year",
)


def filter_open_days(daily_df: DataFrame) -> DataFrame:
    """Return the records for days on which the store was open."""
    return daily_df.filter(is_flag_set("open"))


def filter_trading_days(daily_df: DataFrame) -> DataFrame:
    """Return the records for open days with non-null sales."""
    return daily_df.filter(is_flag_set("open") & isnotnull("sales"))


def join_by_store(
    daily_df: DataFrame, per_store_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join records to a per-store table, salting hot keys by ``record_id`` if it is present."""
    salt_cols = ["record_id"] if "record_id" in daily_df.columns else []
    return skew_aware_join(
        daily_df, per_store_df, ["store"], how, salt_cols, may_hash=True
    )


def filter_to_listed_stores(daily_df: DataFrame, stores_df: DataFrame) -> DataFrame:
    """Return the records whose store exists in ``stores_df``."""
    return join_by_store(daily_df, stores_df.select("store"), "left_semi")


def with_store_attributes(
    daily_df: DataFrame, stores_df: DataFrame, *attributes: str
) -> DataFrame:
    """Add the given store attributes, dropping records with no matching store."""
    return join_by_store(daily_df, stores_df.select("store", *attributes))


def with_derived_columns(df: DataFrame) -> DataFrame:
    """Add ``year``, ``month`` and ``days_to_competitor`` to records with store attributes."""
    return df.select(
        "*", *year_and_month(), days_to_competitor().alias("days_to_competitor")
    )


def build_panel(daily_df: DataFrame, stores_df: DataFrame) -> DataFrame:
    """Join both tables and add the derived columns, keeping closed days and duplicates."""
    attributes = [column for column in stores_df.columns if column != "store"]
    return with_derived_columns(
        join_by_store(daily_df, stores_df).select(*daily_df.columns, *attributes)
    )


def aggregate_by_store(
    daily_df: DataFrame, stores_df: DataFrame, *agg_exprs: Column
) -> DataFrame:
    """Return one panel row per store with its earliest date, record count and ``agg_exprs``.

    Panel-wide statistics are computed from these rows to avoid joining every record.
    """
    agg_exprs = (F.min("date").alias("date"), count("*").alias("records"), *agg_exprs)
    return with_derived_columns(
        daily_df.groupBy("store").agg(*agg_exprs).join(stores_df, "store")
    )


def column_types(daily_df: DataFrame, stores_df: DataFrame) -> dict[str, str]:
    """Map each panel column name to its data type."""
    return dict(with_derived_columns(daily_df.join(stores_df, "store")).dtypes)


def shape(daily_df: DataFrame, stores_df: DataFrame) -> DataFrame:
    """Return a single row with the panel's ``row_count`` and ``column_count``."""
    return aggregate_by_store(daily_df, stores_df).agg(
        zeroifnull(F.sum("records")).alias("row_count"),
        lit(len(column_types(daily_df, stores_df))).alias("column_count"),
    )


def preview_panel(daily_df: DataFrame, stores_df: DataFrame, n: int = 5) -> DataFrame:
    """Return the ``n`` panel rows with the lowest ``record_id``, each with the panel's shape.

    Their IDs cannot exceed the ``n``-th lowest per-store minimum ID, so filtering on that bound
    avoids reading most rows in full.
    """
    aggregated_df = aggregate_by_store(
        daily_df, stores_df, F.min("record_id").alias("first_id")
    )
    per_store_df = materialize(aggregated_df.select("records", "first_id"))
    earliest_stores = per_store_df.orderBy("first_id").take(n)
    if len(earliest_stores) == n:
        daily_df = daily_df.filter(col("record_id") <= earliest_stores[-1].first_id)
    preview_df = build_panel(daily_df, stores_df).orderBy("record_id").limit(n)
    row_count = per_store_df.agg(F.sum("records")).scalar()
    return preview_df.withColumns(
        {"row_count": row_count, "column_count": lit(len(preview_df.columns))}
    )


def competition_records(daily_df: DataFrame, stores_df: DataFrame) -> DataFrame:
    """Return each record's ``open`` flag and sales with its store's three competition columns."""
    return with_store_attributes(daily_df, stores_df, *COMPETITION_COLUMNS).select(
        "record_id", "store", "date", "open", "sales", *COMPETITION_COLUMNS
    )


def missing_distance_records(daily_df: DataFrame, stores_df: DataFrame) -> DataFrame:
    """Return the :func:`competition_records` for stores with a missing competitor distance."""
    return competition_records(
        daily_df, stores_df.filter(nan_to_null("competition_distance").isNull())
    )


def fill_competition(
    df: DataFrame, default_metres: float = NO_COMPETITOR_METRES
) -> DataFrame:
    """Impute missing competition values with defaults that mean "no competitor so far".

    The distance defaults to a very large value, and the opening month and year to those of the
    record's date. The columns are filled independently, and existing values are never overwritten.
    """
    return df.withColumns(
        {
            "competition_distance": filled_distance(default_metres),
            "competition_open_since_month": nvl(
                "competition_open_since_month", month("date")
            ),
            "competition_open_since_year": nvl(
                "competition_open_since_year", year("date")
            ),
        }
    )


def flag_competitor_arrival(daily_df: DataFrame, stores_df: DataFrame) -> DataFrame:
    """Add ``days_to_competitor`` and the model feature ``competitor_arrived``.

    The feature is 1 from the competitor's opening year onward for stores with records before that
    year. It stays 0 where the competitor was always present, since nothing changed for the store.
    """
    opening_year = col("competition_open_since_year")
    arrivals_df = materialize(
        daily_df.groupBy("store")
        .agg(year(F.min("date")).alias("first_year"))
        .join(stores_df, "store")
        .select(
            "store",
            opening_year,
            (col("first_year") < opening_year).alias("came_later"),
        )
    )
    has_arrived = indicator(col("came_later") & (days_to_competitor() >= 0))
    return join_by_store(daily_df, arrivals_df).select(
        *daily_df.columns,
        days_to_competitor().alias("days_to_competitor"),
        has_arrived.alias("competitor_arrived"),
    )
