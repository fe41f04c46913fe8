"""Numeric column expressions. Undefined results are null rather than an error or infinity."""

import json
import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    from_json,
    isnan,
    lit,
    rint,
    spark_partition_id,
    try_divide,
    when,
)

from storepanel.functions import ColumnOrName, as_column


def round_half_even(value: ColumnOrName, digits: int) -> Column:
    """Round a double as NumPy and pandas do: scale, round half to even, then scale back.

    Spark's ``round`` and ``bround`` use the decimal representation instead and round 1.015 to 1.02,
    whereas this returns 1.01. Adding 0.0 normalizes negative zero.
    """
    scale = 10.0**digits
    return rint(as_column(value) * scale) / scale + 0.0


def percent_change(before: ColumnOrName, after: ColumnOrName) -> Column:
    """Return the percent change from ``before`` to ``after``, or null if ``before`` is 0."""
    return (try_divide(after, before) - 1) * 100


def nan_to_null(value: ColumnOrName) -> Column:
    """Replace NaN with null, since aggregates skip nulls but propagate NaN."""
    return when(~isnan(value), as_column(value))


def is_finite(value: ColumnOrName) -> Column:
    """Return true for finite values. Spark orders NaN above infinity, so one test excludes both."""
    return F.abs(value) < math.inf


def constant_array(values: list, element_type: str) -> Column:
    """Build an array literal from one JSON string, which stays cheap for thousands of values."""
    return from_json(lit(json.dumps(values)), f"array<{element_type}>")


def sketch_merge_salt() -> Column:
    """Return a salt column for merging sketches from many tasks in a two-stage aggregation."""
    return (spark_partition_id() % 256).alias("lane")


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical OR."""
    return reduce(operator.or_, conditions)


def indicator(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def mean_where(condition: Column, value: ColumnOrName) -> Column:
    """Aggregate function: average the non-null values in rows that match the condition."""
    return avg(when(condition, as_column(value)))


def smape_term(actual: ColumnOrName, forecast: ColumnOrName) -> Column:
    """Return the per-row symmetric absolute percentage error (0 to 200), whose mean is the sMAPE.

    The error is 0 if both inputs are 0, and null if either is null.
    """
    actual = as_column(actual).cast("double")
    forecast = as_column(forecast).cast("double")
    denominator = F.abs(actual) + F.abs(forecast)
    return when(denominator == 0, 0.0).otherwise(
        try_divide(F.abs(forecast - actual), denominator) * 200
    )
