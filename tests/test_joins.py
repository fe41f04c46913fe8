import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, when

from storepanel import session
from storepanel.operators.joins import fits_broadcast, find_hot_keys, skew_aware_join
from storepanel.session import session_settings
from tests.support import assert_same_rows, get_physical_plan


@pytest.fixture
def facts(spark):
    """Return a skewed fact table where half the rows have key 7 and some keys are null."""
    row_id = col("id")
    key = when(row_id % 2 == 0, 7).when(row_id % 101 != 0, row_id % 500)
    return spark.range(40_000).withColumn("key", key)


@pytest.fixture
def dimension(spark):
    """Return a dimension table with keys 0 to 399, where keys below 20 appear twice."""
    return spark.range(420).select(
        (col("id") % 400).alias("key"), col("id").alias("label")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(facts, dimension, without_broadcasts, how):
    assert_same_rows(
        skew_aware_join(facts, dimension, ["key"], how),
        facts.join(dimension, "key", how),
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_hash_join_matches_regular_join_without_sorting(
    facts, dimension, without_broadcasts, how
):
    joined_df = skew_aware_join(facts, dimension, ["key"], how, may_hash=True)
    assert "Sort" not in get_physical_plan(joined_df)
    assert_same_rows(joined_df, facts.join(dimension, "key", how))


def test_large_dimension_falls_back_to_sort_merge_join(
    facts, dimension, without_broadcasts, monkeypatch
):
    monkeypatch.setattr(session, "TASK_BYTES", 2**6)
    assert "SortMergeJoin" in get_physical_plan(
        skew_aware_join(facts, dimension, ["key"], may_hash=True)
    )


def test_hot_key_is_spread_across_partitions(
    spark, facts, dimension, without_broadcasts
):
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "32",
    }
    with session_settings(spark, settings):
        assert len(find_hot_keys(facts, ["key"])) == 1
        joined_df = skew_aware_join(facts, dimension, ["key"], "left_semi")
        partition_sizes_df = joined_df.groupBy(spark_partition_id()).count()
        assert partition_sizes_df.agg(F.max("count")).first()[0] < 40_000 / 6


def test_fits_broadcast_respects_size_threshold(spark, dimension):
    assert fits_broadcast(dimension)
    assert not fits_broadcast(spark.range(10**9))


def test_rejects_join_types_that_would_duplicate_dimension_rows(facts, dimension):
    with pytest.raises(ValueError, match="full"):
        skew_aware_join(facts, dimension, ["key"], "full")
