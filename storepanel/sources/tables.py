"""Parquet output tables with atomic commits.

Spark's overwrite mode deletes a table before writing its replacement, so a job that fails midway
loses both. Here each write goes to a new Parquet directory under the table path and becomes
visible only once an empty marker file of the same name exists under ``_commits``. Data is never
overwritten or deleted. A table supports only one writer at a time.
"""

import logging
import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    desc,
    floor,
    isnotnull,
    isnull,
    lit,
    pmod,
    row_number,
    struct,
)
from pyspark.sql.types import StructType

from storepanel.functions import ColumnOrName, as_column
from storepanel.sources.filesystem import SharedPath
from storepanel.sources.scratch import create_scratch_folder

log = logging.getLogger(__name__)

# Reads apply every merge since the last snapshot, so compact the table after this many merges.
MERGES_PER_SNAPSHOT = 32

# Tiered compaction: this many appends form a bundle, this many bundles a larger one, and so on.
APPENDS_PER_BUNDLE = 16

# Ranges map to partitions round-robin, which caps the partition count even for sparse keys.
MAX_PARTITIONS = 1024


class Commit(NamedTuple):
    """A completed write of kind ``snapshot``, ``append``, ``merge`` or ``bundle``."""

    number: str
    kind: str
    attempt: str
    tag: str = ""

    @property
    def name(self) -> str:
        return "-".join(filter(None, self))


def range_partition_expr(number: ColumnOrName, range_size: int) -> Column:
    """Return a partition expression that buckets ``number`` into ranges of ``range_size`` values."""
    return pmod(floor(as_column(number) / range_size), lit(MAX_PARTITIONS))


def _repartition_for_write(df: DataFrame, column: str) -> DataFrame:
    """Repartition by ``column`` to avoid writing one file per task per partition value."""
    # Spark ignores the hint without adaptive query execution, which stateful streams disable.
    if df.sparkSession.conf.get("spark.sql.adaptive.enabled").lower() == "true":
        return df.hint("rebalance", column)
    return df.repartition(column)


class Table:
    """A Parquet table with atomic replace, append and merge operations.

    ``key`` lists the merge key columns. With ``sequence_by``, a change is applied only if it sorts
    after the stored row or tombstone by those columns, so changes may arrive out of order.
    ``partition`` (see :func:`range_partition_expr`) must depend only on the key, if there is one.

    Every write takes an optional ``tag`` and is skipped if it matches the table's current tag.
    This makes retried micro-batches and resumed jobs idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        sequence_by: Sequence[str] = (),
        partition: Column | None = None,
    ):
        self.spark = spark
        self.path = path
        self.key = list(key)
        self.sequence_by = list(sequence_by)
        self.partition = partition
        self._schemas: dict[str, StructType] = {}
        self._folders: dict[str, list[str]] = {}
        self._own_log: list[Commit] | None = None

    def commits(self) -> list[Commit]:
        """Return all commits, oldest first. The writer caches them to avoid a directory listing."""
        if self._own_log is not None:
            return self._own_log
        names = SharedPath(self.spark, f"{self.path}/_commits").names()
        return [Commit(*name.split("-", 3)) for name in names]

    def exists(self) -> bool:
        return bool(self.commits())

    def tag(self) -> str:
        """Return the most recent commit tag, looking no further back than the latest snapshot."""
        candidates = (
            commit
            for commit in reversed(self.commits())
            if commit.tag or commit.kind == "snapshot"
        )
        return next((commit.tag for commit in candidates), "")

    def is_tagged(self, tag: str) -> bool:
        return bool(tag) and self.tag() == tag

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Return the current rows. Later commits do not affect the returned DataFrame.

        If ``near`` is given, a partitioned table is pruned to the partitions its rows map to.
        """
        df = self._rows_and_deletions(near)
        if "_deleted" not in df.columns:
            return df
        return df.filter(~col("_deleted").eqNullSafe(True)).drop("_deleted")

    def replace(self, df: DataFrame, tag: str = "") -> DataFrame:
        """Replace the table's contents with ``df`` and return the written data."""
        if not self.is_tagged(tag):
            self._write(df, "snapshot", tag)
        return self.read()

    def ensure(self, build_fn: Callable[[], DataFrame], tag: str = "") -> DataFrame:
        """Return the table, calling ``build_fn`` only if it is missing or lacks the given tag."""
        is_up_to_date = self.is_tagged(tag) if tag else self.exists()
        return self.read() if is_up_to_date else self.replace(build_fn(), tag)

    def append(self, df: DataFrame, tag: str = "") -> None:
        """Append ``df`` to a table that has no merge key."""
        if self.key:
            raise ValueError(f"{self.path} has a key; merge into it instead")
        if self.is_tagged(tag):
            return
        self._write(df, "append" if self.exists() else "snapshot", tag)
        while (
            len(delta_commits := list(self._current_commits().items())[1:])
            >= APPENDS_PER_BUNDLE
        ):
            commits, write_counts = zip(*delta_commits[-APPENDS_PER_BUNDLE:])
            if write_counts[0] > write_counts[-1]:
                break
            self._write(self._scan(list(commits)), "bundle", "")

    def merge(
        self, changes_df: DataFrame, delete_when: Column | None = None, tag: str = ""
    ) -> None:
        """Upsert or delete rows by key. ``changes_df`` must have at most one row per key.

        Only the changes are written, regardless of table size. New columns are null in the other
        rows. Columns prefixed with an underscore are available to ``delete_when`` but not stored.
        """
        if not self.key:
            raise ValueError(f"{self.path} has no key to merge on")
        if self.is_tagged(tag):
            return
        is_deleted = lit(False) if delete_when is None else delete_when
        # Store the merge key in the column metadata so readers don't have to supply it.
        deleted_flag = is_deleted.alias("_deleted", metadata={"key": self.key})
        stored_columns = [
            column for column in changes_df.columns if not column.startswith("_")
        ]
        changes_df = self.newer(changes_df).select(*stored_columns, deleted_flag)
        self._write(changes_df, "merge" if self.exists() else "snapshot", tag)
        if len(self._current_commits()) > MERGES_PER_SNAPSHOT:
            self.compact()

    def refresh(self, scope: DataFrame, source_df: DataFrame) -> None:
        """For each key in ``scope``, upsert its row from ``source_df`` or delete it if unmatched."""
        changes_df = scope.join(
            source_df.withColumn("_found", lit(True)), self.key, "left"
        )
        self.merge(changes_df, delete_when=isnull("_found"))

    def newer(self, changes_df: DataFrame) -> DataFrame:
        """Return the changes that are not superseded by a stored row or tombstone."""
        if not self.sequence_by or not self.exists():
            return changes_df
        stored_df = self._rows_and_deletions(changes_df)
        if self.sequence_by[0] not in stored_df.columns:
            return changes_df
        version = struct(*self.sequence_by)
        stored_df = stored_df.filter(isnotnull(self.sequence_by[0]))
        return (
            changes_df.join(
                stored_df.select(*self.key, version.alias("_stored")), self.key, "left"
            )
            .filter(isnull("_stored") | (version > col("_stored")))
            .select(*changes_df.columns)
        )

    def compact(self) -> None:
        """Compact all commits into one snapshot, leaving earlier commit directories unused."""
        self._write(self._rows_and_deletions(), "snapshot", self.tag())

    def _write(self, df: DataFrame, kind: str, tag: str) -> None:
        previous_commits = self.commits()
        number = int(previous_commits[-1].number) + 1 if previous_commits else 0
        commit = Commit(f"{number:08d}", kind, uuid.uuid4().hex[:8], tag)
        commit_dir = f"{self.path}/{commit.name}"
        if kind == "merge":
            df = df.withColumn("_commit", lit(number))
        if self.partition is None:
            df.write.parquet(commit_dir)
        else:
            partitioned_df = _repartition_for_write(
                df.withColumn("_range", self.partition), "_range"
            )
            partitioned_df.write.parquet(commit_dir, partitionBy="_range")
            if not self._partitions(commit):
                # An empty partitioned write creates no files, but readers need one for the schema.
                df.limit(0).write.parquet(commit_dir, mode="append")
        self._schemas[commit.name] = df.schema
        self._own_log = previous_commits
        if kind != "merge" or not self._scan([commit]).isEmpty():
            SharedPath(self.spark, f"{self.path}/_commits/{commit.name}").touch()
            self._own_log = [*previous_commits, commit]

    def _current_commits(self) -> dict[Commit, int]:
        """Map the latest snapshot and each active commit after it to the number of writes it covers."""
        active_commits: dict[Commit, int] = {}
        for commit in self.commits():
            num_replaced = {
                "snapshot": len(active_commits),
                "bundle": APPENDS_PER_BUNDLE,
            }.get(commit.kind, 0)
            active_commits[commit] = max(
                sum(active_commits.popitem()[1] for _ in range(num_replaced)), 1
            )
        if not active_commits:
            raise FileNotFoundError(f"No table has been written to {self.path}")
        return active_commits

    def _partitions(self, commit: Commit) -> list[str]:
        if commit.name not in self._folders:
            names = SharedPath(self.spark, f"{self.path}/{commit.name}").names()
            self._folders[commit.name] = [
                name for name in names if name.startswith("_range=")
            ]
        return self._folders[commit.name]

    def _scan(
        self, commits: list[Commit], partitions: set[str] | None = None
    ) -> DataFrame:
        def read_parquet(
            subdirs: list[str], schema: StructType | None = None
        ) -> DataFrame:
            paths = [f"{self.path}/{subdir}" for subdir in subdirs]
            return self.spark.read.load(
                paths, "parquet", schema, recursiveFileLookup=True
            )

        last_commit_name = commits[-1].name
        if partitions is None:
            return read_parquet(
                [commit.name for commit in commits], self._schemas.get(last_commit_name)
            )
        if last_commit_name not in self._schemas:
            self._schemas[last_commit_name] = read_parquet([last_commit_name]).schema
        subdirs = [
            f"{commit.name}/{name}"
            for commit in commits
            # Unpartitioned commits are read in full.
            for name in self._partitions(commit) or [""]
            if name in partitions or not name
        ]
        return read_parquet(subdirs, self._schemas[last_commit_name])

    def _rows_and_deletions(self, near: DataFrame | None = None) -> DataFrame:
        commits = self._current_commits()
        partitions = None
        if near is not None and self.partition is not None:
            partition_values = near.select(self.partition).distinct().collect()
            partitions = {f"_range={number}" for (number,) in partition_values}
        base_df = self._scan(
            [commit for commit in commits if commit.kind != "merge"], partitions
        )
        merge_commits = [commit for commit in commits if commit.kind == "merge"]
        if not merge_commits:
            return base_df
        changes_df = self._scan(merge_commits, partitions)
        key = changes_df.schema["_deleted"].metadata["key"]
        if len(merge_commits) > 1:
            recency_rank = row_number().over(
                Window.partitionBy(*key).orderBy(desc("_commit"))
            )
            changes_df = changes_df.withColumn("_age", recency_rank).filter(
                col("_age") == 1
            )
        unchanged_df = base_df.join(changes_df, key, "left_anti").select(
            *base_df.columns
        )
        return unchanged_df.unionByName(
            changes_df.drop("_commit", "_age"), allowMissingColumns=True
        )


class OutputFolder:
    """The output directory for a job's tables, models and streaming checkpoints.

    Defaults to a new scratch directory, which is suitable for one-off runs whose results are used
    within the same application.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = path or create_scratch_folder(spark)

    def table(
        self,
        name: str,
        key: Sequence[str] = (),
        sequence_by: Sequence[str] = (),
        partition: Column | None = None,
    ) -> Table:
        return Table(self.spark, f"{self.path}/{name}", key, sequence_by, partition)

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Replace the named table and return the written data."""
        return self.table(name).replace(df)

    def report(self, name: str, metrics_df: DataFrame) -> None:
        """Save and log a single-row run summary."""
        published_df = self.publish(name, metrics_df)
        if log.isEnabledFor(logging.INFO):
            log.info("%s: %s", name, published_df.first().asDict())
