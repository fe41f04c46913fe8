"""Partition a table into shards of equal byte size, clustered by metadata columns.

A k-d tree splits each node along its widest dimension at the byte-weighted median, so every shard
covers a small bounding box. All nodes on a level are split at once by iterative histogram
refinement, which shuffles no input rows and runs no Python on the executors.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    floor,
    get,
    greatest,
    isnotnull,
    lit,
    shiftleft,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType

from storepanel.functions.numeric import constant_array, is_finite
from storepanel.operators.joins import skew_aware_join
from storepanel.operators.ranking import add_group_row_numbers
from storepanel.sources.scratch import materialize

# A row's position on an axis is one integer: coordinate in the high bits, tie-breaker hash below.
COORDINATE_BITS, TIE_BITS = 20, 42
POSITION_UPPER_BOUND = 1 << COORDINATE_BITS + TIE_BITS

HISTOGRAM_BINS = 2048

# As fractions of the shard size: the allowed split error, and the largest group to co-locate.
SPLIT_TOLERANCE = 0.001
MAX_COLOCATED_GROUP_SHARE = 0.02


class _MedianSearch(NamedTuple):
    """Search state for a node whose median is at offset ``bytes`` within [``low``, ``high``]."""

    low: int
    high: int
    bytes: float


def assign_shards(
    df: DataFrame,
    key: str,
    size: str,
    dimensions: Sequence[str],
    *,
    target_bytes: int | None = None,
    shards: int | None = None,
    together: str | None = None,
) -> DataFrame:
    """Add a ``shard`` id and a ``slot`` index within the shard, both zero-based and contiguous.

    Pass either the number of ``shards`` or the ``target_bytes`` per shard. The ``size`` column
    holds each row's size in bytes. Numeric ``dimensions`` are split by value and all others are
    treated as categorical; a dimension's width is the fraction of its global range that a node
    covers. A node with an odd shard count is split proportionally. Slots are ordered by ``key``.

    Rows with the same ``together`` value are co-located in one shard, unless their total size
    exceeds both the largest row and 2% of a shard, in which case balanced shard sizes take
    priority. Ties within a dimension are broken by hash. Null and NaN sort before all other values
    of a dimension, null or negative sizes count as zero, and null keys get the first slots.
    Duplicate rows share a shard but get distinct slots. Shards are empty only if the rows are too
    few or too large to fill them. Existing ``shard`` or ``slot`` columns in ``df`` are replaced.
    """
    if (target_bytes is None) == (shards is None) or (target_bytes or shards or 0) < 1:
        raise ValueError(
            "Give either a positive target_bytes or a positive number of shards"
        )
    if not dimensions:
        raise ValueError("At least one dimension is needed")
    passthrough_cols = [
        name for name in df.columns if name.lower() not in ("shard", "slot")
    ]
    axes = [f"axis_{i}" for i in range(len(dimensions))]
    points = materialize(
        df.select(
            struct(*(f"`{name}`" for name in passthrough_cols)).alias("row"),
            col(key).alias("key"),
            greatest(col(size).cast("long"), lit(0)).alias("bytes"),
            xxhash64(together or key).alias("tie"),
            *(
                _dimension_to_numeric(df, name).alias(axis)
                for name, axis in zip(dimensions, axes)
            ),
        )
    )
    stats = points.agg(
        F.max("bytes").alias("largest"), *_size_and_bounds_aggs(axes)
    ).first()
    total_bytes = stats["bytes"] or 0
    shards = shards or max(math.ceil(total_bytes / target_bytes), 1)
    if together:
        max_group_bytes = max(
            stats["largest"] or 0, MAX_COLOCATED_GROUP_SHARE * total_bytes / shards
        )
        points = _colocate_small_groups(points, axes, max_group_bytes)

    points = points.withColumns(
        {axis: _axis_position(axis, *stats[axis]) for axis in axes}
    )
    points, shard_counts = points.withColumn("node", lit(0)), [shards]
    while max(shard_counts) > 1:
        points = _split_level(
            points, axes, shard_counts, SPLIT_TOLERANCE * total_bytes / shards
        )
        shard_counts = [
            half for count in shard_counts for half in (count - count // 2, count // 2)
        ]

    shard_offsets = [0]
    for count in shard_counts:
        shard_offsets.append(shard_offsets[-1] + count)
    sharded = points.select(
        "row", "key", "tie", _lookup_by_node(shard_offsets, "int").alias("shard")
    )
    numbered = add_group_row_numbers(sharded, ["shard"], ["key", "tie"], "number")
    return numbered.select("row.*", "shard", (col("number") - 1).alias("slot"))


def _dimension_to_numeric(df: DataFrame, dimension: str) -> Column:
    if isinstance(df.schema[dimension].dataType, NumericType):
        value = col(dimension).cast("double")
        return when(is_finite(value), value)
    return when(isnotnull(dimension), F.hash(dimension).cast("double"))


def _size_and_bounds_aggs(axes: list[str]) -> list[Column]:
    bounds = (struct(F.min(axis), F.max(axis)).alias(axis) for axis in axes)
    return [F.sum("bytes").alias("bytes"), *bounds]


def _colocate_small_groups(
    points: DataFrame, axes: list[str], max_group_bytes: float
) -> DataFrame:
    """Collapse each group of up to ``max_group_bytes`` to one point; salt larger groups by key."""
    min_coords = (F.min(axis).alias(f"group_{axis}") for axis in axes)
    groups = points.groupBy("tie").agg(
        F.count("*").alias("rows"),
        (F.sum("bytes") <= max_group_bytes).alias("whole"),
        *min_coords,
    )
    joined = skew_aware_join(
        points, materialize(groups.filter("rows > 1")), ["tie"], "left", ["key"]
    )
    is_small = col("whole")
    updates = {
        axis: when(is_small, col(f"group_{axis}")).otherwise(col(axis)) for axis in axes
    }
    updates["tie"] = when(~is_small, xxhash64("tie", "key")).otherwise(col("tie"))
    return materialize(joined.withColumns(updates).select(*points.columns))


def _axis_position(axis: str, low: float | None, high: float | None) -> Column:
    normalized = coalesce(try_divide(col(axis) - low, lit(high) - low), col(axis) * 0)
    coordinate = coalesce(floor(normalized * ((1 << COORDINATE_BITS) - 2)) + 1, lit(0))
    return shiftleft(coordinate, TIE_BITS) + shiftrightunsigned("tie", 64 - TIE_BITS)


def _lookup_by_node(values: list, element_type: str) -> Column:
    return get(constant_array(values, element_type), "node")


def _split_level(
    points: DataFrame, axes: list[str], shard_counts: list[int], tolerance: float
) -> DataFrame:
    """Split each node ``n``, with ``shard_counts[n]`` shards, into nodes ``2n`` and ``2n + 1``."""
    split_axes, searches = [0] * len(shard_counts), {}
    for stats in points.groupBy("node").agg(*_size_and_bounds_aggs(axes)).collect():
        node = stats["node"]
        count = shard_counts[stats["node"]]
        if count > 1 and stats["bytes"]:
            widths = [
                (stats[axis][1] >> TIE_BITS) - (stats[axis][0] >> TIE_BITS)
                for axis in axes
            ]
            split_axes[node] = widths.index(max(widths))
            left_fraction = (count - count // 2) / count
            searches[node] = _MedianSearch(
                *stats[axes[split_axes[node]]], stats["bytes"] * left_fraction
            )

    points = points.withColumn(
        "position", get(array(*axes), _lookup_by_node(split_axes, "int"))
    )
    split_points = [POSITION_UPPER_BOUND] * len(shard_counts)
    while searches:
        median_bins = _find_median_bins(points, searches, len(shard_counts)).collect()
        searches = {}
        for node, low, high, bin_bytes, median_offset in median_bins:
            if low < high and bin_bytes > tolerance:
                searches[node] = _MedianSearch(low, high, median_offset)
            else:
                split_points[node] = low if median_offset < bin_bytes / 2 else high + 1
    is_right_child = col("position") >= _lookup_by_node(split_points, "bigint")
    return points.withColumn("node", 2 * col("node") + is_right_child.cast("int"))


def _find_median_bins(
    points: DataFrame, searches: dict[int, _MedianSearch], num_nodes: int
) -> DataFrame:
    """Return the histogram bin containing each searched node's median and its byte offset in it."""
    lows, highs, offsets = zip(
        *(searches.get(node, _MedianSearch(1, 0, 0.0)) for node in range(num_nodes))
    )
    low = _lookup_by_node(list(lows), "bigint")
    high = _lookup_by_node(list(highs), "bigint")
    bin_width = call_function("div", high - low, lit(HISTOGRAM_BINS)) + 1
    # Put out-of-range points in a null-weight bin instead of filtering them. Predicate pushdown
    # would inline the expressions of earlier tree levels into the filter, several times per level.
    in_range = col("position").between(low, high)
    bin_index = when(in_range, call_function("div", col("position") - low, bin_width))
    bins = points.groupBy("node", bin_index).agg(
        F.min("position").alias("low"),
        F.max("position").alias("high"),
        F.sum(when(in_range, col("bytes"))).alias("weight"),
    )
    bytes_before = F.sum("weight").over(
        Window.partitionBy("node").orderBy("low")
    ) - col("weight")
    return bins.select(
        "node",
        "low",
        "high",
        "weight",
        (_lookup_by_node(list(offsets), "double") - bytes_before).alias("wanted"),
    ).filter("0 < wanted AND wanted <= weight")
