"""Helpers for starting a streaming query and awaiting its termination."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from storepanel.session import session_settings
from storepanel.sources.tables import Table

ROCKSDB_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class Pace:
    """Trigger and batch size settings for a streaming query.

    Without ``interval``, the query processes all available input and stops, which suits scheduled
    runs. With an interval such as ``"5 minutes"``, it polls for new files until stopped. Files in
    excess of ``files_per_batch`` are deferred to the next micro-batch of the same run.
    """

    files_per_batch: int = 10_000
    interval: str | None = None

    @property
    def source_options(self) -> dict[str, str]:
        # By default, Spark ignores files more than a week older than the newest file it has seen.
        return {"maxFileAge": "36500d", "maxFilesPerTrigger": str(self.files_per_batch)}


def run_foreach_batch(
    table: Table,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, str], object],
    trigger_config: Pace,
    mode: str = "append",
) -> DataFrame:
    """Call ``process_batch(batch_df, tag)`` for each micro-batch and return the contents of ``table``.

    After a failure, Spark replays the last micro-batch with the same tag, so tagged table writes
    take effect exactly once. The checkpoint is stored in the table's directory.
    """
    spark = table.spark
    trigger_kwargs = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode(mode)
        .foreachBatch(
            lambda batch_df, batch_id: process_batch(batch_df, f"batch{batch_id}")
        )
        .option("checkpointLocation", f"{table.path}/_checkpoint")
        .trigger(**trigger_kwargs)
    )
    with session_settings(spark, _streaming_conf(spark)):
        query = writer.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
    if not table.exists():
        process_batch(spark.createDataFrame([], stream_df.schema), "")
    return table.read()


def _streaming_conf(spark: SparkSession) -> dict[str, str]:
    return {
        # By default, file listing uses one task per file, which takes longer than reading small files.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            4 * spark.sparkContext.defaultParallelism
        ),
        # State grows with the number of stores, so use RocksDB to keep it off the executor heap.
        "spark.sql.streaming.stateStore.providerClass": ROCKSDB_STATE_STORE_PROVIDER,
    }
