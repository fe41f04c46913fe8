"""Row numbering and top-N selection that scale to groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    get,
    isnotnull,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from storepanel.functions import ColumnOrName
from storepanel.functions.numeric import constant_array
from storepanel.session import get_shuffle_partitions
from storepanel.sources.scratch import materialize


def top_n(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    output_col: str = "rank",
) -> DataFrame:
    """Return the first ``n`` rows per group by ``order_by``, numbered from 1 in ``output_col``.

    Up to the window group limit threshold, Spark limits every group to ``n`` rows per task before
    the shuffle, so a skewed group is never shuffled in full. A larger ``n`` falls back to
    :func:`add_group_row_numbers`.
    """
    if n <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked_df = df.withColumn(
            output_col,
            row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by)),
        )
    else:
        ranked_df = add_group_row_numbers(df, group_cols, order_by, output_col)
    return ranked_df.filter(col(output_col) <= n).withColumn(
        output_col, col(output_col).cast("int")
    )


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], sequence_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the latest row according to the ``sequence_by`` columns."""
    newest_first = [desc(column) for column in sequence_by]
    return top_n(df, key_cols, newest_first, 1, "_age").drop("_age")


def add_global_row_numbers(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Number all rows from 1 by ``order_by`` without shuffling them to a single partition.

    Rows are sorted into range partitions, numbered within each, and offset by the row count of
    the preceding partitions.
    """
    # Range bounds are sampled, so materialize the sorted rows before reading them twice.
    position_cols = {
        "_range": spark_partition_id(),
        "_id": monotonically_increasing_id(),
    }
    sorted_df = materialize(df.orderBy(*order_by).withColumns(position_cols))
    partition_stats = (
        sorted_df.groupBy("_range").agg(count("*"), F.min("_id")).collect()
    )

    offsets, preceding_rows = {}, 0
    for partition_id, row_count, first_id in sorted(partition_stats):
        offsets[partition_id] = preceding_rows + 1 - first_id
        preceding_rows += row_count
    offset_array = constant_array(
        [offsets.get(i, 0) for i in range(max(offsets, default=0) + 1)], "bigint"
    )
    return sorted_df.select(
        *df.columns, (col("_id") + get(offset_array, "_range")).alias(output_col)
    )


def add_group_row_numbers(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[ColumnOrName],
    output_col: str,
) -> DataFrame:
    """Number the rows of each group from 1 by ``order_by``.

    A plain window would sort each group in a single task. Instead, rows are split into equally
    sized range partitions, numbered within each, and offset by their group's row count in preceding
    partitions. The result is globally sorted by ``group_cols`` and ``order_by``.
    """
    # Range bounds are sampled, so materialize the partition assignment before reading it twice.
    partitioned_df = materialize(
        df.repartitionByRange(*group_cols, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    join_key = struct("_range", *group_cols).alias("_piece")

    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Only a partition's first group can start in an earlier one, so each has at most one offset.
    offsets_df = (
        partitioned_df.groupBy("_range", *group_cols)
        .agg(count("*").alias("_rows"))
        .select(join_key, F.sum("_rows").over(preceding_window).alias("_carried"))
        .filter(isnotnull("_carried"))
    )

    local_row_number = row_number().over(
        Window.partitionBy("_range", *group_cols).orderBy(*order_by)
    )
    return (
        partitioned_df.repartitionById(
            get_shuffle_partitions(df.sparkSession), "_range"
        )
        .select("*", join_key, local_row_number.alias("_within"))
        .join(broadcast(offsets_df), "_piece", "left")
        .select(
            *df.columns,
            (col("_within") + coalesce("_carried", lit(0))).alias(output_col)
        )
    )
