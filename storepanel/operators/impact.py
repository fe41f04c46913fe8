"""Measure how a store's sales change when a competitor opens.

``monthly_df`` is the output of :func:`storepanel.operators.rollups.store_months`. The
comparison counts only months that have records, so it skips gaps, and weights those months equally.

By default the competitor is assumed to open in January of its opening year. This compares autumn
with the start of the next year, so the unadjusted impact is descriptive and includes seasonality.
:func:`impact_vs_peers` adjusts for seasonality.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lag,
    lit,
    try_divide,
    when,
)

from storepanel.functions.dates import year_month_label
from storepanel.functions.numeric import mean_where, percent_change, round_half_even
from storepanel.functions.retail import (
    competitor_is_open,
    days_to_competitor,
    distance_band,
)
from storepanel.operators.joins import skew_aware_join
from storepanel.operators.ranking import add_global_row_numbers
from storepanel.sources.scratch import materialize

MONTHS_PER_SIDE = 4

# Chart marker areas for the lowest and the highest change in customers.
MIN_MARKER_SIZE = 20
MAX_MARKER_SIZE = 500


def find_stores_predating_competitor(
    monthly_df: DataFrame, stores_df: DataFrame
) -> DataFrame:
    """Return stores with records before their competitor's opening year, with record counts."""
    records_before = when(
        col("year") < col("competition_open_since_year"), col("records")
    )
    return (
        monthly_df.join(stores_df, "store")
        .groupBy("store", "competition_open_since_year")
        .agg(
            F.sum(records_before).alias("records_before"),
            F.sum("records").alias("records"),
        )
        .filter(isnotnull("records_before"))
    )


def build_store_timeline(monthly_df: DataFrame, stores_df: DataFrame) -> DataFrame:
    """Build each store's monthly time series, flagging its first month with the competitor open."""
    store_window = Window.partitionBy("store").orderBy("year", "month")
    days_since_opening = days_to_competitor("last_date")
    has_competitor = coalesce(days_since_opening >= 0, lit(False))
    is_turning_point = has_competitor & ~lag(has_competitor, default=False).over(
        store_window
    )
    return monthly_df.join(stores_df, "store").select(
        "store",
        "year",
        "month",
        year_month_label().alias("year_month"),
        (F.row_number().over(store_window) - 1).alias("month_ordinal"),
        "mean_sales",
        "mean_customers",
        days_since_opening.alias("days_to_competitor"),
        "competition_distance",
        is_turning_point.alias("is_turning_point"),
    )


def _align_to_opening(
    monthly_df: DataFrame, stores_df: DataFrame, use_open_month: bool = False
) -> DataFrame:
    """Add store attributes and ``month_offset``, which is 0 in the competitor's first month."""
    store_window = Window.partitionBy("store")
    is_open = competitor_is_open("year", "month", use_open_month)
    months_before = count_if(~is_open).over(store_window)
    row_number = F.row_number().over(store_window.orderBy("year", "month"))
    return monthly_df.join(stores_df, "store").withColumns(
        {
            "month_offset": (row_number - 1 - months_before).cast("int"),
            "traded_before": months_before > 0,
            "traded_after": count_if(is_open).over(store_window) > 0,
        }
    )


def _filter_around_opening(aligned_df: DataFrame, span: int) -> DataFrame:
    in_span = col("month_offset").between(-span, span - 1)
    return aligned_df.filter(col("traded_before") & col("traded_after") & in_span)


def build_event_window(
    monthly_df: DataFrame,
    stores_df: DataFrame,
    span: int = MONTHS_PER_SIDE,
    use_open_month: bool = False,
) -> DataFrame:
    """Select up to ``span`` months on each side of the opening, for stores with both periods."""
    dated_stores_df = stores_df.filter(isnotnull("competition_open_since_year"))
    return _filter_around_opening(
        _align_to_opening(monthly_df, dated_stores_df, use_open_month), span
    )


def aggregate_before_after(event_df: DataFrame, *measures: str) -> DataFrame:
    """Aggregate :func:`build_event_window` output to month counts and means per store and period.

    The columns are ``months_before``, ``<measure>_before`` and their ``_after`` counterparts.
    """
    periods = {"before": col("month_offset") < 0, "after": col("month_offset") >= 0}
    counts = [
        count_if(in_period).alias(f"months_{period}")
        for period, in_period in periods.items()
    ]
    means = [
        mean_where(in_period, measure).alias(f"{measure}_{period}")
        for measure in measures
        for period, in_period in periods.items()
    ]
    return event_df.groupBy("store", "store_type", "competition_distance").agg(
        *counts, *means
    )


def competitor_impact(
    monthly_df: DataFrame,
    stores_df: DataFrame,
    span: int = MONTHS_PER_SIDE,
    use_open_month: bool = False,
) -> DataFrame:
    """Compare each store's sales and customers before and after the opening, to 2 decimals.

    Only stores with months in both periods are included.
    """
    event_df = build_event_window(monthly_df, stores_df, span, use_open_month)
    metrics = {
        "competition_distance": "competition_distance",
        f"mean_customers_{span}m_before": "mean_customers_before",
        f"mean_customers_{span}m_after": "mean_customers_after",
        f"mean_sales_{span}m_before": "mean_sales_before",
        f"mean_sales_{span}m_after": "mean_sales_after",
        "abs_mean_difference": F.abs(
            col("mean_sales_after") - col("mean_sales_before")
        ),
        "impact_pct": percent_change("mean_sales_before", "mean_sales_after"),
        "impact_customers_pct": percent_change(
            "mean_customers_before", "mean_customers_after"
        ),
    }
    return aggregate_before_after(event_df, "mean_sales", "mean_customers").select(
        "store",
        *(round_half_even(metric, 2).alias(name) for name, metric in metrics.items()),
    )


def filter_stores_with_sales_loss(impact_df: DataFrame) -> DataFrame:
    """Filter :func:`competitor_impact` output to the stores whose sales fell."""
    return impact_df.filter(col("impact_pct") < 0).select(
        "store", "competition_distance", "impact_pct", "impact_customers_pct"
    )


def rank_stores_by_sales_loss(impact_df: DataFrame) -> DataFrame:
    """Rank the stores whose sales fell, with ``impact_rank`` 1 for the largest loss."""
    return add_global_row_numbers(
        filter_stores_with_sales_loss(impact_df), ["impact_pct", "store"], "impact_rank"
    ).select(
        "store",
        "impact_rank",
        "competition_distance",
        "impact_pct",
        "impact_customers_pct",
    )


def impact_scatter_points(impact_df: DataFrame) -> DataFrame:
    """Return plottable stores with a sales loss, scaling markers linearly by customer change."""
    loss_df = materialize(filter_stores_with_sales_loss(impact_df))
    change = col("impact_customers_pct")
    min_change = loss_df.agg(F.min(change)).scalar()
    max_change = loss_df.agg(F.max(change)).scalar()
    size_offset = try_divide(
        (MAX_MARKER_SIZE - MIN_MARKER_SIZE) * (change - min_change),
        max_change - min_change,
    )
    return loss_df.dropna().withColumn("marker_size", MIN_MARKER_SIZE + size_offset)


def impact_vs_peers(
    monthly_df: DataFrame, stores_df: DataFrame, span: int = MONTHS_PER_SIDE
) -> DataFrame:
    """Compute each store's sales impact net of its peers' change over the same months.

    Peers are stores of the same type with no records predating a competitor's opening.
    """
    attributes = [
        "store",
        "store_type",
        "competition_distance",
        "competition_open_since_year",
    ]
    sales_df = monthly_df.select("store", "year", "month", "mean_sales")
    aligned_df = materialize(_align_to_opening(sales_df, stores_df.select(*attributes)))
    join_keys = ["store_type", "year", "month"]
    peers_df = materialize(
        aligned_df.filter(~col("traded_before"))
        .groupBy(*join_keys)
        .agg(avg("mean_sales").alias("peer_sales"))
    )
    event_df = skew_aware_join(
        _filter_around_opening(aligned_df, span),
        peers_df,
        join_keys,
        "left",
        spread_by=["store"],
    )
    store_change = percent_change("mean_sales_before", "mean_sales_after")
    peer_change = percent_change("peer_sales_before", "peer_sales_after")
    return (
        aggregate_before_after(event_df, "mean_sales", "peer_sales")
        .filter(store_change.isNotNull())
        .select(
            "store",
            "store_type",
            store_change.alias("impact_pct"),
            peer_change.alias("peer_pct"),
            (store_change - peer_change).alias("net_pct"),
        )
    )


def event_profile(
    monthly_df: DataFrame, stores_df: DataFrame, span: int = MONTHS_PER_SIDE
) -> DataFrame:
    """Compute the mean sales index per month offset, with each store's pre-opening mean as 100."""
    baseline = mean_where(col("month_offset") < 0, "mean_sales").over(
        Window.partitionBy("store")
    )
    return (
        build_event_window(monthly_df, stores_df, span)
        .select(
            "month_offset", try_divide(col("mean_sales") * 100, baseline).alias("index")
        )
        .filter(isnotnull("index"))
        .groupBy("month_offset")
        .agg(count("*").alias("store_count"), avg("index").alias("sales_index"))
    )


def impact_by_distance_band(
    monthly_df: DataFrame, stores_df: DataFrame, span: int = MONTHS_PER_SIDE
) -> DataFrame:
    """Summarize the stores' rounded sales impact by competitor distance band."""
    impact_pct = round_half_even(
        percent_change("mean_sales_before", "mean_sales_after"), 2
    )
    return (
        aggregate_before_after(
            build_event_window(monthly_df, stores_df, span), "mean_sales"
        )
        .filter(impact_pct.isNotNull())
        .groupBy(distance_band().alias("distance_band"))
        .agg(
            count("*").alias("store_count"),
            count_if(impact_pct < 0).alias("hurt_stores"),
            avg(impact_pct).alias("mean_impact_pct"),
            F.min(impact_pct).alias("worst_impact_pct"),
        )
    )


def compare_impacts(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Classify each store's impact as ``added``, ``dropped``, ``revised`` or ``same``."""
    old_pct = col("old_impact_pct")
    new_pct = col("new_impact_pct")
    status = (
        when(old_pct.isNull(), "added")
        .when(new_pct.isNull(), "dropped")
        .when(old_pct == new_pct, "same")
        .otherwise("revised")
    )
    return (
        old_df.select("store", col("impact_pct").alias("old_impact_pct"))
        .join(
            new_df.select("store", col("impact_pct").alias("new_impact_pct")),
            "store",
            "full",
        )
        .filter(old_pct.isNotNull() | new_pct.isNotNull())
        .withColumn("status", status)
    )
