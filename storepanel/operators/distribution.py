"""Order statistics for groups too large to sort in one task.

Exact statistics use two-level aggregation: each group is bucketed into bands of neighbouring values,
and distinct values are counted within each band. A band holds the values with the same integer
square root. For integers up to m, a group therefore has about sqrt(m) bands of at most 2 * sqrt(m)
distinct values, regardless of its row count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count,
    floor,
    isnotnull,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    percentile,
    signum,
    sqrt,
    stddev,
    try_divide,
    when,
    xxhash64,
)

from storepanel.functions.numeric import (
    any_of,
    sketch_merge_salt,
    nan_to_null,
    round_half_even,
)
from storepanel.operators.joins import find_hot_keys
from storepanel.sources.scratch import materialize

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
MOMENTS = ("count", "mean", "std", "min", "max")

# A KLL sketch of this size has a rank error within 0.02% at 99% confidence.
SKETCH_SIZE = 16_000


def value_counts(
    rows: DataFrame, value: str, by: Sequence[str] = (), weight: Column | None = None
) -> DataFrame:
    """Return the ``band`` and frequency (``copies``) of each distinct ``value`` per group.

    ``weight`` is an optional frequency weight for each row. Rows with a null group key are dropped.
    Null and NaN get a frequency of 0, so groups with only missing values are preserved.
    """
    return _count_values(_assign_bands(rows, value, by, weight), by)


def describe(
    rows: DataFrame,
    value: str,
    by: Sequence[str] = (),
    digits: int | None = None,
    weight: Column | None = None,
) -> DataFrame:
    """Compute ``count, mean, std, min, p25, p50, p75, max`` per group, ignoring missing values.

    ``std`` is the sample standard deviation (n - 1). Quartiles are exact and linearly interpolated.
    If ``digits`` is set, results are rounded half to even. The input is scanned once, to compute
    its :func:`value_counts`.
    """
    return _round_stats(
        _compute_summary_stats(materialize(value_counts(rows, value, by, weight)), by),
        digits,
    )


def describe_many(
    rows: DataFrame, value: str, by: Sequence[str], digits: int | None = None
) -> DataFrame:
    """Run :func:`describe` on mostly small groups, where counting values would not reduce the data.

    Groups that are small relative to a task's input use a single aggregation. Only hot keys use the
    band-based aggregation, which gives the same results.
    """
    hot_keys = list(find_hot_keys(rows, by))
    is_hot = xxhash64(*by).isin(hot_keys)
    numeric_value = nan_to_null(col(value).cast("double"))
    quartiles = percentile(numeric_value, list(QUARTILES.values()))
    summary = (
        rows.filter(~is_hot)
        .dropna(subset=list(by))
        .groupBy(*by)
        .agg(
            count(numeric_value).alias("count"),
            avg(numeric_value).alias("mean"),
            stddev(numeric_value).alias("std"),
            F.min(numeric_value).alias("min"),
            *(quartiles[index].alias(name) for index, name in enumerate(QUARTILES)),
            F.max(numeric_value).alias("max"),
        )
    )
    if hot_keys:
        summary = summary.union(
            _compute_summary_stats(value_counts(rows.filter(is_hot), value, by), by)
        )
    return _round_stats(summary, digits)


def moments(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``count, mean, std, min, max`` per group from the output of :func:`value_counts`."""
    return (
        _compute_band_stats(counts, by)
        .groupBy(*by)
        .agg(*(F.max(name).alias(name) for name in MOMENTS))
    )


def mean_ranks(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the 1-based ``rank`` of each :func:`value_counts` value in its group, averaging ties."""
    rank = col("below") + (col("copies") + 1) / 2
    return _with_cumulative_counts(counts, _compute_band_stats(counts, by), by).select(
        *by, "value", rank.alias("rank")
    )


def approx_quartiles_by_dimension(
    rows: DataFrame, value: str, dimensions: Sequence[str]
) -> DataFrame:
    """Compute approximate quartiles overall and for each label of each dimension, in one pass.

    The overall row has dimension ``all`` and label ``all``. Count, minimum and maximum are exact.
    KLL sketches are built per combination of labels and then merged for each output group.
    """
    numeric_value = col(value).cast("double")
    sketches = (
        rows.dropna(subset=value)
        .groupBy(*dimensions, lit("all").alias("all"), sketch_merge_salt())
        .agg(
            count("*").alias("count"),
            F.min(numeric_value).alias("min"),
            F.max(numeric_value).alias("max"),
            kll_sketch_agg_double(numeric_value, SKETCH_SIZE).alias("sketch"),
        )
        .unpivot(
            ["count", "min", "max", "sketch"],
            ["all", *dimensions],
            "dimension",
            "label",
        )
        .filter(isnotnull("label"))
    )
    merged_sketch = kll_merge_agg_double("sketch", SKETCH_SIZE)
    return sketches.groupBy("dimension", "label").agg(
        F.sum("count").alias("count"),
        F.min("min").alias("min"),
        *(
            kll_sketch_get_quantile_double(merged_sketch, lit(fraction)).alias(name)
            for name, fraction in QUARTILES.items()
        ),
        F.max("max").alias("max"),
    )


def _assign_bands(
    rows: DataFrame, value: str, by: Sequence[str], weight: Column | None = None
) -> DataFrame:
    numeric_value = nan_to_null(col(value).cast("double"))
    band = coalesce(floor(signum(numeric_value) * sqrt(F.abs(numeric_value))), lit(0))
    frequency = when(numeric_value.isNull(), 0).otherwise(
        1 if weight is None else weight
    )
    return rows.dropna(subset=list(by)).select(
        *by, band.alias("band"), numeric_value.alias("value"), frequency.alias("copies")
    )


def _count_values(values: DataFrame, by: Sequence[str]) -> DataFrame:
    return values.groupBy(*by, "band", "value").agg(F.sum("copies").alias("copies"))


def _compute_band_stats(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the number of values in and below each band, with its group's moments and range.

    For numerical stability with large, closely spaced values, sums of squares are computed relative
    to each band's lower bound and then shifted to the group mean.
    """
    lower_bound = col("band").cast("double") * F.abs("band")
    frequency = col("copies")
    offset = col("value") - lower_bound
    bands = counts.groupBy(*by, "band").agg(
        F.sum(frequency).alias("in_band"),
        F.sum(frequency * offset).alias("linear"),
        F.sum(frequency * offset * offset).alias("squared"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    group_window = Window.partitionBy(*by)
    band_count = col("in_band")
    group_count = F.sum(band_count).over(group_window)
    shift = lower_bound - col("mean")
    sum_of_squares = F.sum(
        col("squared") + shift * (2 * col("linear") + band_count * shift)
    ).over(group_window)
    return bands.withColumns(
        {
            "below_band": F.sum(band_count).over(group_window.orderBy("band"))
            - band_count,
            "count": group_count,
            "mean": try_divide(
                F.sum(col("linear") + band_count * lower_bound).over(group_window),
                group_count,
            ),
            "min": F.min("low").over(group_window),
            "max": F.max("high").over(group_window),
        }
    ).withColumn("std", sqrt(try_divide(F.abs(sum_of_squares), col("count") - 1)))


def _quantile_position(fraction: float) -> Column:
    """Return the zero-based position of a quantile in a group's sorted values."""
    return (col("count") - 1) * fraction


def _find_quartile_bands(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the bands needed to interpolate the quartiles, plus the band of each empty group."""
    start = col("below_band")
    end = col("below_band") + col("in_band")
    is_quartile_band = any_of(
        (pos > start - 1) & (pos < end)
        for pos in map(_quantile_position, QUARTILES.values())
    )
    return _compute_band_stats(counts, by).filter(
        is_quartile_band | (col("count") == 0)
    )


def _with_cumulative_counts(
    counts: DataFrame, bands: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Join value counts to ``bands`` and add ``below``, the number of smaller values in the group."""
    band_keys = [*by, "band"]
    preceding_count = F.sum("copies").over(
        Window.partitionBy(*band_keys).orderBy("value")
    ) - col("copies")
    return counts.join(bands, band_keys).withColumn(
        "below", col("below_band") + preceding_count
    )


def _compute_summary_stats(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    agg_exprs = {"count": coalesce(F.max("count"), lit(0))}
    agg_exprs |= {name: F.max(name) for name in ("mean", "std", "min")}
    agg_exprs |= {name: _quantile_agg(fraction) for name, fraction in QUARTILES.items()}
    agg_exprs |= {"max": F.max("max")}
    cumulative_counts = _with_cumulative_counts(
        counts, _find_quartile_bands(counts, by), by
    )
    return cumulative_counts.groupBy(*by).agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )


def _round_stats(summary: DataFrame, digits: int | None) -> DataFrame:
    columns_to_round = [] if digits is None else [*MOMENTS[1:], *QUARTILES]
    return summary.withColumns(
        {name: round_half_even(name, digits) for name in columns_to_round}
    )


def _quantile_agg(fraction: float) -> Column:
    """Return an aggregate that interpolates a quantile from :func:`_with_cumulative_counts` output."""
    position = _quantile_position(fraction)
    lower = F.max(when(col("below") <= floor(position), col("value")))
    upper = F.max(when(col("below") <= ceil(position), col("value")))
    return lower + (upper - lower) * F.max(position % 1)
