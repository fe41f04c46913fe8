"""Data quality checks for the assumptions that the analyses make about their inputs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    bit_or,
    call_function,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    date_add,
    date_from_unix_date,
    date_sub,
    datediff,
    explode,
    getbit,
    inline,
    isnull,
    lead,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    split,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from storepanel.functions.numeric import any_of, nan_to_null
from storepanel.operators.joins import skew_aware_join, prefilter_by_keys
from storepanel.operators.panel import column_types, join_by_store, aggregate_by_store
from storepanel.sources.schemas import DAY_VALUE_TYPES
from storepanel.sources.scratch import materialize

FLAG_COLUMNS = ("open", "promo", "school_holiday")
MEASURE_COLUMNS = ("sales", "customers")
STORE_DAY_KEY = ["store", "date"]


def daily_validation_rules() -> dict[str, Column]:
    """Return each daily rule's failure condition. A null value fails only the null check."""
    sales, is_open = col("sales"), col("open")
    return {
        "unknown_store": isnull("_listed"),
        "repeated_store_date": col("record_id") > col("first_record_id"),
        "missing_value": any_of(
            isnull(column) for column in MEASURE_COLUMNS + FLAG_COLUMNS
        ),
        "bad_flag": any_of(~col(flag).isin(0, 1) for flag in FLAG_COLUMNS),
        "negative_value": any_of(col(measure) < 0 for measure in MEASURE_COLUMNS),
        "closed_with_sales": (is_open == 0) & (sales > 0),
        "open_without_sales": (is_open == 1) & (sales == 0),
    }


def store_validation_rules() -> dict[str, Column]:
    """Return each store rule's failure condition."""
    month = col("competition_open_since_month")
    return {
        "no_records": isnull("_has_records"),
        "missing_distance": nan_to_null("competition_distance").isNull(),
        "missing_opening": month.isNull() | isnull("competition_open_since_year"),
        "bad_month": ~month.between(1, 12),
    }


def failing_days(daily_df: DataFrame, stores_df: DataFrame) -> DataFrame:
    """Return ``record_id`` and failed ``rules`` for violations of :func:`daily_validation_rules`."""
    joined_df = skew_aware_join(
        daily_df,
        _aggregate_duplicates(daily_df),
        STORE_DAY_KEY,
        "left",
        spread_by=["record_id"],
    )
    joined_df = join_by_store(
        joined_df, stores_df.select("store", lit(True).alias("_listed")), "left"
    )
    return _find_rule_violations(joined_df, "record_id", daily_validation_rules())


def failing_stores(daily_df: DataFrame, stores_df: DataFrame) -> DataFrame:
    """Return ``store`` and failed ``rules`` for violations of :func:`store_validation_rules`."""
    active_stores_df = (
        daily_df.select("store").distinct().withColumn("_has_records", lit(True))
    )
    return _find_rule_violations(
        stores_df.join(active_stores_df, "store", "left"),
        "store",
        store_validation_rules(),
    )


def _find_rule_violations(
    df: DataFrame, id_col: str, rules: dict[str, Column]
) -> DataFrame:
    failed_rules = concat_ws(
        ",", *(when(condition, name) for name, condition in rules.items())
    )
    invalid_df = df.filter(any_of(rules.values()))
    return invalid_df.select(id_col, split(failed_rules, ",").alias("rules"))


def count_rule_violations(
    checked_df: DataFrame, violations_df: DataFrame, rule_names: list[str]
) -> DataFrame:
    """Count ``checked`` and ``failed`` rows per rule, including rules with no violations."""
    counts = [
        count_if(array_contains("rules", rule)).alias(rule) for rule in rule_names
    ]
    return (
        violations_df.agg(*counts)
        .unpivot([], rule_names, "rule", "failed")
        .select("rule", checked_df.agg(count("*")).scalar().alias("checked"), "failed")
    )


def find_unmatched_stores(daily_df: DataFrame, stores_df: DataFrame) -> DataFrame:
    """Return stores present in only one table, which the panel's inner join silently drops."""
    store_totals_df = daily_df.groupBy("store").agg(
        count("*").alias("records"), F.sum("sales").alias("total_sales")
    )
    return (
        store_totals_df.join(
            stores_df.select("store", lit(True).alias("listed")), "store", "full"
        )
        .filter(isnull("listed") | isnull("records"))
        .select(
            "store",
            when(col("listed"), "store_days").otherwise("stores").alias("missing_from"),
            coalesce("records", lit(0)).alias("records"),
            "total_sales",
        )
    )


def find_duplicate_store_days(daily_df: DataFrame) -> DataFrame:
    """Return duplicated store-date keys. ``versions`` is 1 for exact duplicates, more for conflicts."""
    duplicates_df = _aggregate_duplicates(daily_df)
    version_count = count_distinct(struct(*DAY_VALUE_TYPES)).alias("versions")
    return (
        prefilter_by_keys(daily_df, duplicates_df, STORE_DAY_KEY)
        .groupBy(STORE_DAY_KEY)
        .agg(version_count)
        .join(duplicates_df, STORE_DAY_KEY)
        .select(
            *STORE_DAY_KEY, "records", "versions", "first_record_id", "last_record_id"
        )
    )


def _aggregate_duplicates(daily_df: DataFrame) -> DataFrame:
    return materialize(
        daily_df.groupBy(STORE_DAY_KEY)
        .agg(
            count("*").alias("records"),
            F.min("record_id").alias("first_record_id"),
            F.max("record_id").alias("last_record_id"),
        )
        .filter(col("records") > 1)
    )


def find_series_gaps(daily_df: DataFrame) -> DataFrame:
    """Return each range of missing dates between a store's first and last record.

    A store's dates are packed into 64-day bitmasks before the shuffle. Only the days that
    start or end a run of set bits are unpacked and sorted.
    """
    epoch_day = unix_date("date")
    bitmask = col("present")
    day_bit = call_function("shiftleft", lit(1).cast("long"), pmod(epoch_day, lit(64)))
    bitmasks_df = daily_df.groupBy(
        "store", shiftright(epoch_day, 6).alias("block")
    ).agg(bit_or(day_bit).alias("present"))
    is_run_start = getbit(shiftleft(bitmask, 1), "bit") == 0
    is_run_end = getbit(shiftrightunsigned(bitmask, 1), "bit") == 0
    date = date_from_unix_date(col("block") * 64 + col("bit"))
    next_date = lead("date").over(Window.partitionBy("store").orderBy("date"))
    missing_days = datediff("following", "date") - 1
    return (
        bitmasks_df.withColumn("bit", explode(sequence(lit(0), lit(63))))
        .filter((getbit(bitmask, "bit") == 1) & (is_run_start | is_run_end))
        .select("store", date.alias("date"), is_run_end.alias("ends_run"))
        .withColumn("following", next_date)
        .filter(col("ends_run") & (missing_days > 0))
        .select(
            "store",
            date_add("date", 1).alias("gap_start"),
            date_sub("following", 1).alias("gap_end"),
            missing_days.alias("missing_days"),
        )
    )


def profile_columns(daily_df: DataFrame, stores_df: DataFrame) -> DataFrame:
    """Return the name, data type, non-null count and null count of every panel column."""
    dtypes = column_types(daily_df, stores_df)

    def normalize_nan(name: str) -> Column:
        return nan_to_null(name) if dtypes[name] in ("float", "double") else col(name)

    def build_profile(name: str) -> Column:
        store_level_count = when(normalize_nan(name).isNotNull(), col("records"))
        non_null_count = zeroifnull(
            F.sum(f"filled_{name}" if name in daily_df.columns else store_level_count)
        )
        return struct(
            lit(name).alias("column_name"),
            lit(dtypes[name]).alias("data_type"),
            non_null_count.alias("non_null_count"),
            (zeroifnull(F.sum("records")) - non_null_count).alias("null_count"),
        )

    counts = [
        count(normalize_nan(name)).alias(f"filled_{name}") for name in daily_df.columns
    ]
    profiles = array(*map(build_profile, dtypes)).alias("profiles")
    return (
        aggregate_by_store(daily_df, stores_df, *counts)
        .agg(profiles)
        .select(inline("profiles"))
    )
