"""Skew-aware joins for row-level data in which a few hot keys may hold most of the rows."""

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from storepanel.session import (
    estimated_bytes,
    fits_task_size_limit,
    get_shuffle_partitions,
)

# Fraction of rows sampled to detect hot keys. It affects partition balance only, never the result.
HOT_KEY_SAMPLE_FRACTION = 0.01

# Hot key splits are smaller than a partition, since several may hash to the same partition.
SPLITS_PER_PARTITION = 4


def fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark's size estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(df) <= threshold


def skew_aware_join(
    fact_df: DataFrame,
    dim_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    spread_by: Sequence[str] = (),
    may_broadcast: bool = True,
    may_hash: bool = False,
) -> DataFrame:
    """Join ``fact_df`` to ``dim_df`` without sending all rows of a hot key to one task.

    A dimension within the broadcast threshold is broadcast, so the fact table is not shuffled.
    Otherwise both sides are shuffled, with each hot key's fact rows salted and its dimension rows
    replicated once per salt. The salt is a hash of a row's partition ID and its ``spread_by``
    columns (default: all), so it can distribute even exact duplicates and, unlike a random salt,
    is deterministic across task retries.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. Disable ``may_broadcast`` for
    a dimension so highly compressed that its on-disk size is a poor estimate of its in-memory size.

    Enable ``may_hash`` to allow a shuffle hash join for a dimension with few rows per key. Each
    task then holds only its partition of the dimension and streams the fact rows without sorting.
    The hash table cannot spill to disk, so a sort-merge join is used if it would be too large.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A lookup cannot be a {how} join")
    on = list(on)
    if may_broadcast and fits_broadcast(dim_df):
        return fact_df.join(broadcast(dim_df), on, how)

    # Without the hint, Spark may broadcast the fact table, limiting parallelism to a few tasks.
    def shuffle_join(
        left_df: DataFrame, right_df: DataFrame, join_keys: list[str]
    ) -> DataFrame:
        strategy = (
            "shuffle_hash" if may_hash and fits_task_size_limit(dim_df) else "merge"
        )
        return left_df.join(right_df.hint(strategy), join_keys, how)

    hot_keys = find_hot_keys(fact_df, on)
    if not hot_keys:
        return shuffle_join(fact_df, dim_df, on)

    salt_hash = xxhash64(spark_partition_id(), *(spread_by or fact_df.columns))
    fact_df, dim_df = _with_salt_count(fact_df, on, hot_keys), _with_salt_count(
        dim_df, on, hot_keys
    )
    salted_df = fact_df.withColumn("_salt", pmod(salt_hash, "_fan_out")).drop(
        "_fan_out"
    )
    salt_values = explode(sequence(lit(0), col("_fan_out").cast("long") - 1))
    replicated_df = dim_df.withColumn("_salt", salt_values).drop("_fan_out")
    return shuffle_join(salted_df, replicated_df, [*on, "_salt"]).drop("_salt")


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Drop rows with no match in ``keys_df`` ahead of a join, if the keys can be broadcast."""
    keys_df = keys_df.select(*on)
    return (
        df.join(broadcast(keys_df), list(on), "left_semi")
        if fits_broadcast(keys_df)
        else df
    )


def find_hot_keys(df: DataFrame, on: Sequence[str]) -> dict[int, int]:
    """Map the hash of each key too large for one shuffle split to its number of splits.

    The number of hot keys is bounded by the shuffle partition count, regardless of data size.
    """
    num_splits = SPLITS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    sample_df = df.select(xxhash64(*on).alias("key")).sample(
        HOT_KEY_SAMPLE_FRACTION, seed=0
    )
    counts = dict(
        sample_df.rollup("key").count().orderBy(desc("count")).take(num_splits + 1)
    )
    # A key sampled fewer than ten times is small and may look hot only due to sampling noise.
    split_size = max(counts.pop(None, 0) / num_splits, 10)
    return {
        key: math.ceil(count / split_size)
        for key, count in counts.items()
        if count > split_size
    }


def has_hot_key(df: DataFrame, on: Sequence[str]) -> Column:
    """Return a non-null predicate that matches the keys detected by :func:`find_hot_keys`."""
    return xxhash64(*on).isin(list(find_hot_keys(df, on)))


def _with_salt_count(
    df: DataFrame, on: list[str], hot_keys: dict[int, int]
) -> DataFrame:
    salt_counts = pa.table(
        {"_key": list(hot_keys), "_fan_out": list(hot_keys.values())}
    )
    return (
        df.withColumn("_key", xxhash64(*on))
        .join(broadcast(df.sparkSession.createDataFrame(salt_counts)), "_key", "left")
        .withColumn("_fan_out", coalesce("_fan_out", lit(1)))
        .drop("_key")
    )
