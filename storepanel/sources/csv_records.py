"""Parse CSV lines into typed records and assign a rejection reason to invalid lines."""

from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    bool_or,
    col,
    count_if,
    explode,
    get,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    sequence,
    size,
    transform,
    when,
)

from storepanel.functions.csv import is_missing, parse_value, split_fields, unquote
from storepanel.functions.numeric import any_of
from storepanel.operators.ranking import add_global_row_numbers, latest_per_key
from storepanel.sources.csv_lines import read_source_lines
from storepanel.sources.schemas import (
    STORE_ATTRIBUTE_TYPES,
    STORE_DAYS_SCHEMA,
    STORES_SCHEMA,
)

# Listed in order of precedence: a line is assigned the first reason that applies.
REJECTION_REASONS = ("bad_field_count", "bad_value", "missing_key")

LINE_ORDER = ("file_id", "file_name", "position")


@dataclass(frozen=True)
class CsvLayout:
    """Schema of a CSV file: each column's header name and type, and the required columns.

    An unparseable value in an ``optional`` column becomes null without rejecting the line. A layout
    with optional columns also collects all unknown columns in the ``other_columns`` map.
    """

    headers: dict[str, str]
    types: dict[str, str]
    required: tuple[str, ...]
    optional: dict[str, str] = field(default_factory=dict)


SALES_LAYOUT = CsvLayout(
    headers={
        "store": "Store",
        "date": "Date",
        "sales": "Sales",
        "customers": "Customers",
        "open": "Open",
        "promo": "Promo",
        "school_holiday": "SchoolHoliday",
    },
    types=STORE_DAYS_SCHEMA,
    required=("store", "date"),
)

STORE_LAYOUT = CsvLayout(
    headers={
        "store": "Store",
        "store_type": "StoreType",
        "assortment": "Assortment",
        "competition_distance": "CompetitionDistance",
        "competition_open_since_month": "CompetitionOpenSinceMonth",
        "competition_open_since_year": "CompetitionOpenSinceYear",
    },
    types=STORES_SCHEMA,
    required=("store",),
)

FULL_SALES_LAYOUT = replace(
    SALES_LAYOUT,
    types=STORE_DAYS_SCHEMA | {"day_of_week": "int", "sales_comment": "string"},
    optional={
        "day_of_week": "DayOfWeek",
        "state_holiday": "StateHoliday",
        "sales_comment": "Comment",
    },
)

FULL_STORE_LAYOUT = replace(
    STORE_LAYOUT,
    types=STORES_SCHEMA | {"store_comment": "string"},
    optional={
        "promo2": "Promo2",
        "promo2_since_week": "Promo2SinceWeek",
        "promo2_since_year": "Promo2SinceYear",
        "promo_interval": "PromoInterval",
        "store_comment": "Comment",
    },
)


def parse_lines(lines: DataFrame, layout: CsvLayout) -> DataFrame:
    """Parse each line into typed columns, with the ``reason`` and raw ``line`` for rejected ones.

    Columns are matched by exact header name, and a column missing from a file is null. Header lines
    never contain a valid store ID, so they are always rejected.
    """
    raw_columns = {}
    typed_columns = {}
    bad_value_conditions = []
    for column, header in (layout.headers | layout.optional).items():
        index = array_position("header", header).cast("int") - 1
        raw_columns[f"_{column}"] = unquote(get("_fields", index))
        raw_value = col(f"_{column}")
        typed_columns[column] = parse_value(raw_value, layout.types[column])
        if column in layout.headers:
            bad_value_conditions.append(isnull(column) & ~is_missing(raw_value))
    if layout.optional:
        typed_columns["other_columns"] = _extra_columns_map(
            [*(layout.headers | layout.optional).values()]
        )
    missing_key_conditions = [isnull(column) for column in layout.required]
    reason = (
        when(size("_fields") != size("header"), "bad_field_count")
        .when(any_of(bad_value_conditions), "bad_value")
        .when(any_of(missing_key_conditions), "missing_key")
    )
    rejected_line = when(isnotnull("reason"), col("line")).alias("line")
    return (
        lines.withColumn("_fields", split_fields(col("line")))
        .withColumns(raw_columns)
        .withColumns(typed_columns)
        # Exploding a single-element array blocks predicate pushdown for filters on the reason.
        # A pushed-down filter would re-evaluate the split for every field reference.
        .withColumn("reason", explode(array(reason)))
        .select(
            "file_id",
            "file_name",
            "position",
            *typed_columns,
            "is_header",
            rejected_line,
            "reason",
        )
    )


def filter_accepted_records(parsed: DataFrame) -> DataFrame:
    """Return the accepted records from the output of :func:`parse_lines`."""
    return parsed.filter(isnull("reason")).drop("reason", "line", "is_header")


def rejected(parsed: DataFrame) -> DataFrame:
    """Return the lines rejected by :func:`parse_lines`, with their file and rejection reason."""
    columns = ["file_id", "file_name", "reason", "line"]
    rejected_lines = parsed.filter(isnotnull("reason"))
    header_counts = (
        rejected_lines.filter("is_header").groupBy("position.file", *columns).count()
    )
    duplicate_headers = header_counts.filter("count > 1").select(
        "*", explode(sequence(lit(2), "count"))
    )
    return (
        rejected_lines.filter("NOT is_header")
        .select(columns)
        .union(duplicate_headers.select(columns))
    )


def sales_records(parsed: DataFrame) -> DataFrame:
    """Return one row per accepted sales line, without deduplicating lines or resent files."""
    return filter_accepted_records(parsed).select("file_id", *SALES_LAYOUT.headers)


def numbered_records(parsed: DataFrame) -> DataFrame:
    """Assign accepted sales lines a zero-based ``record_id``, ordered by delivery and line."""
    numbered_df = add_global_row_numbers(
        filter_accepted_records(parsed), LINE_ORDER, "record_id"
    )
    return numbered_df.withColumn("record_id", col("record_id") - 1).drop(
        "file_name", "position"
    )


def winning_lines(parsed: DataFrame) -> DataFrame:
    """Deduplicate by store, keeping its last accepted line from the latest delivery listing it."""
    return latest_per_key(filter_accepted_records(parsed), ["store"], LINE_ORDER).drop(
        "file_name", "position"
    )


def store_list(parsed: DataFrame) -> DataFrame:
    """Return the ``file_id`` and the five attributes from each store's latest accepted line."""
    return winning_lines(parsed).select("store", "file_id", *STORE_ATTRIBUTE_TYPES)


def read_sales_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the valid daily records from a sales CSV file or a folder of them."""
    return sales_records(parse_lines(read_source_lines(spark, path), SALES_LAYOUT))


def read_stores_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the store list from a store CSV file or a folder of them."""
    return store_list(parse_lines(read_source_lines(spark, path), STORE_LAYOUT))


def audit_files(files: DataFrame, parsed: DataFrame) -> DataFrame:
    """Return each file's data line counts by outcome and the date range of its accepted records.

    Empty files are included with zero counts.
    """

    def count_excluding_header(condition: Column) -> Column:
        return count_if(condition) - bool_or(condition & col("is_header")).cast("int")

    is_accepted = isnull("reason")
    counts = {
        "data_lines": F.count("*") - 1,
        **{
            reason: count_excluding_header(col("reason").eqNullSafe(reason))
            for reason in REJECTION_REASONS
        },
        "accepted": count_if(is_accepted),
    }
    accepted_date = when(is_accepted, col("date"))
    file_stats = parsed.groupBy(col("position.file").alias("file")).agg(
        *(count.alias(name) for name, count in counts.items()),
        F.min(accepted_date).alias("first_date"),
        F.max(accepted_date).alias("last_date"),
    )
    return files.join(file_stats, "file", "left").drop("file").fillna(0, list(counts))


def _extra_columns_map(known_headers: list[str]) -> Column:
    """Build a map from header name to string value for each column not in ``known_headers``."""

    def get_field_value(header_name: Column) -> Column:
        index = array_position("header", header_name).cast("int") - 1
        return parse_value(unquote(get("_fields", index)), "string")

    extra_headers = array_except("header", lit(known_headers))
    return map_from_arrays(extra_headers, transform(extra_headers, get_field_value))
