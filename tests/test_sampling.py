from collections import Counter

from pyspark.sql.functions import avg, col, count, least, lit

from storepanel.operators.sampling import sample_one_id, stratified_sample
from storepanel.plans import exploration
from tests.support import assert_same_rows, run_sql, to_sorted_tuples


def test_sample_one_id_is_not_biased_by_frequency(spark):
    df = spark.range(1_000, numPartitions=1).select(least("id", lit(2)).alias("store"))
    sampled_ids = (
        spark.range(1)
        .select(*(sample_one_id(df, "store", seed) for seed in range(60)))
        .first()
    )
    assert all(10 <= Counter(sampled_ids)[store] <= 30 for store in range(3))


def test_scatter_sample_weights_sum_to_stratum_sizes(spark, odd_dir):
    points = run_sql(odd_dir, "distance_sales_points")
    sample = to_sorted_tuples(
        exploration.sample_scatter_points(spark, odd_dir, size=100)
    )
    assert len({row[0] for row in sample}) == len(sample)
    assert {row[:4] for row in sample} <= set(to_sorted_tuples(points))
    for store_type, stratum_size in Counter(points["store_type"].to_pylist()).items():
        sample_size = min(stratum_size, 100)
        assert [row[4] for row in sample if row[1] == store_type] == [
            stratum_size / sample_size
        ] * sample_size


def test_stratified_sample_is_uniform_and_independent_of_row_order(spark):
    df = spark.range(300_000).withColumn("rare", col("id") < 1_500)
    sample_df = stratified_sample(df, "rare", "id", 1_000, seed=42)
    assert_same_rows(
        stratified_sample(df.repartition(7), "rare", "id", 1_000, seed=42), sample_df
    )
    majority_stats = sample_df.filter(~col("rare")).agg(count("*"), avg("id")).first()
    assert majority_stats[0] == 1_000
    assert abs(majority_stats[1] - 150_750) < 0.16 * 86_000
