"""Deterministic sampling by seeded hash, independent of row order and partitioning."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, least, lit, min_by, xxhash64

from storepanel.operators.joins import skew_aware_join
from storepanel.operators.ranking import top_n
from storepanel.sources.scratch import materialize


def _uniform_hash(id_col: str, seed: int) -> Column:
    """Hash the ID and seed to a uniformly distributed value between 0 and 1."""
    return xxhash64(lit(seed), id_col) / 2.0**64 + 0.5


def sample_one_id(df: DataFrame, id_col: str, seed: int) -> Column:
    """Sample one distinct ID uniformly, as a scalar subquery that is null if ``df`` is empty."""
    return df.agg(min_by(id_col, xxhash64(lit(seed), id_col))).scalar()


def stratified_sample(
    df: DataFrame,
    group_col: str,
    id_col: str,
    size: int,
    seed: int,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Sample ``size`` rows per group without replacement, keeping all rows of smaller groups.

    ``weight`` is the number of input rows each sampled row represents. The rows with the lowest
    hash values are selected. Rows above a rejection threshold are filtered out before sorting
    (Meng, "Scalable Simple Random Sampling and Stratified Sampling", 2013); the probability that
    too few rows remain is below e^-50.

    Pass ``counts`` (each group and its row count) if it is cheaper to obtain than counting ``df``.
    """
    group_size = col("_population")
    counts = df.groupBy(group_col).count() if counts is None else counts
    group_sizes = materialize(counts.toDF(group_col, "_population"))
    oversample_size = size + 50 + math.sqrt(50**2 + 100 * size)
    candidates = (
        skew_aware_join(df, group_sizes, [group_col], spread_by=[id_col])
        .withColumn("_lot", _uniform_hash(id_col, seed))
        .filter(col("_lot") * group_size <= oversample_size)
    )
    return top_n(candidates, [group_col], ["_lot", id_col], size, "_place").select(
        *df.columns, (group_size / least(group_size, lit(size))).alias("weight")
    )
