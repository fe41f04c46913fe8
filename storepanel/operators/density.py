"""Gaussian kernel density estimation (KDE), with one curve per group.

Each group's bandwidth follows Scott's rule, and its grid extends three bandwidths beyond its minimum
and maximum. The curves are normalized jointly, so their areas sum to 1. A group with fewer than two
distinct values gets no curve but still counts toward the normalization.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count,
    exp,
    explode,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    sequence,
    stddev,
    when,
)

from storepanel.functions.numeric import is_finite
from storepanel.operators.distribution import moments, value_counts
from storepanel.operators.joins import skew_aware_join
from storepanel.sources.scratch import materialize

GRID_POINTS = 200
GRID_MARGIN = 3

# Beyond this many bandwidths the kernel underflows to 0 in double precision.
KERNEL_CUTOFF = 39

# Bins of 1/32 bandwidth keep the kernel error under 0.5% up to six bandwidths away.
BINS_PER_BANDWIDTH = 32


def kernel_density(
    rows: DataFrame,
    value: str,
    by: str,
    points: int = GRID_POINTS,
    weight: Column | None = None,
) -> DataFrame:
    """Return each group's density curve as ``by, grid_index, x, density``, skipping non-finite values.

    Values are counted first, so the kernel is evaluated per distinct value rather than per row.
    ``weight`` is an optional frequency weight for each row.
    """
    counts = materialize(
        value_counts(rows.filter(is_finite(value)), value, [by], weight)
    )
    grids = materialize(_build_grids(moments(counts, [by]), by, points))
    return _sum_kernels(
        skew_aware_join(counts, grids.dropna(), [by]), grids, by, points
    )


def binned_density(
    rows: DataFrame, value: str, by: str, points: int = GRID_POINTS
) -> DataFrame:
    """Approximate :func:`kernel_density` by binning the values and using each bin's mean.

    One pass computes the moments and a second fills the bins. Both use map-side aggregation, so the
    shuffle size is independent of the row count and the number of distinct values.
    """
    numeric_value = col(value).cast("double")
    values = rows.filter(is_finite(value) & isnotnull(by)).select(
        by, numeric_value.alias("value")
    )
    group_stats = values.groupBy(by).agg(
        count("*").alias("count"),
        stddev("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    grids = materialize(_build_grids(group_stats, by, points))
    bin_position = (col("value") - col("start")) / col("bandwidth") * BINS_PER_BANDWIDTH
    bins = (
        skew_aware_join(values, grids.dropna(), [by])
        .groupBy(by, floor(bin_position))
        .agg(avg("value").alias("value"), count("*").alias("copies"))
    )
    return _sum_kernels(bins.join(grids, by), grids, by, points)


def _sum_kernels(
    weighted_values: DataFrame, grids: DataFrame, by: str, points: int
) -> DataFrame:
    """Sum the kernels of ``weighted_values``, which needs ``value``, ``copies`` and the grid columns."""
    grid_position = (col("value") - col("start")) / col("step")
    cutoff_steps = col("bandwidth") * KERNEL_CUTOFF / col("step")
    indices_within_cutoff = sequence(
        greatest(floor(grid_position - cutoff_steps), lit(0)).cast("int"),
        least(ceil(grid_position + cutoff_steps), lit(points - 1)).cast("int"),
    )
    x = col("start") + col("grid_index") * col("step")
    z = (x - col("value")) / col("bandwidth")
    kernel_sums = (
        weighted_values.withColumn("grid_index", explode(indices_within_cutoff))
        .groupBy(by, "grid_index")
        .agg(F.sum(col("copies") * exp(z * z * -0.5)).alias("height"))
    )

    normalizer = (
        grids.agg(F.sum("count")).scalar() * col("bandwidth") * math.sqrt(2 * math.pi)
    )
    density = coalesce("height", lit(0.0)) / normalizer
    return (
        grids.dropna()
        .withColumn("grid_index", explode(sequence(lit(0), lit(points - 1))))
        .join(kernel_sums, [by, "grid_index"], "left")
        .select(by, "grid_index", x.alias("x"), density.alias("density"))
    )


def _build_grids(group_stats: DataFrame, by: str, points: int) -> DataFrame:
    """Return each group's count, bandwidth and grid. The last two are null for constant groups."""
    min_value, max_value = col("min"), col("max")
    bandwidth = when(min_value < max_value, col("std") * F.pow("count", -0.2))
    start = min_value - bandwidth * GRID_MARGIN
    end = max_value + bandwidth * GRID_MARGIN
    step = (end - start) / (points - 1)
    return group_stats.select(
        by,
        "count",
        bandwidth.alias("bandwidth"),
        start.alias("start"),
        step.alias("step"),
    )
