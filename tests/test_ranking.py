import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc_nulls_last,
    spark_partition_id,
    when,
    xxhash64,
)

from storepanel.operators.ranking import (
    add_global_row_numbers,
    add_group_row_numbers,
    top_n,
)
from storepanel.session import session_settings
from tests.support import assert_same_rows


@pytest.fixture
def rows(spark):
    """Yield a skewed DataFrame with half the rows in group 3 and a sixth in the null group.

    AQE partition coalescing is disabled so that range partitions are not merged.
    """
    row_id = col("id")
    group = when(row_id % 2 == 0, 3).when(row_id % 3 != 0, row_id % 40)
    score = when(row_id % 11 != 0, xxhash64(row_id) % 50)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield spark.range(6_000).withColumns({"group": group, "score": score})


def test_row_numbers_match_window_function(rows):
    order_by = [desc_nulls_last("score"), "id"]

    def number_with_window(*partition_cols):
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return rows.withColumn("place", row_number.cast("long"))

    assert_same_rows(
        add_global_row_numbers(rows, order_by, "place"), number_with_window()
    )
    assert_same_rows(
        add_group_row_numbers(rows, ["group"], order_by, "place"),
        number_with_window("group"),
    )


def test_numbered_rows_are_sorted_and_evenly_partitioned(rows):
    result_df = add_group_row_numbers(
        rows.dropna(), ["group"], ["score", "id"], "place"
    )
    collected = result_df.select(
        "group", "place", spark_partition_id().alias("task")
    ).collect()
    assert collected == sorted(collected)
    partition_ids = [row.task for row in collected]
    assert max(map(partition_ids.count, set(partition_ids))) < len(partition_ids) / 4


@pytest.mark.parametrize("n", [5, 1_500])
def test_top_n_below_and_above_window_limit(rows, n):
    row_number = F.row_number().over(Window.partitionBy("group").orderBy("score", "id"))
    expected_df = rows.withColumn("rank", row_number).filter(col("rank") <= n)
    assert_same_rows(top_n(rows, ["group"], ["score", "id"], n), expected_df)
