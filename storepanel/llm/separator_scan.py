"""Locate and count the documents in flat token files that have no index.

Files are split into blocks, which tasks scan in parallel for the end-of-document id. A prefix scan
over one summary row per block then computes the start offset of each block's first document and the
number of preceding documents, however many blocks that document spans.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_prepend,
    array_size,
    array_union,
    arrays_zip,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    posexplode,
    sequence,
    when,
)

from storepanel.llm.batches import to_list_array
from storepanel.llm.task_files import open_file
from storepanel.operators.joins import skew_aware_join
from storepanel.session import get_shuffle_partitions
from storepanel.sources.scratch import materialize


def scan_documents(
    spark: SparkSession,
    paths: str | Sequence[str],
    separator: int,
    dtype: str = "<u2",
    block_tokens: int = 1 << 22,
) -> DataFrame:
    """Return one row per document in ``paths``, which are files or folders of NumPy ``dtype`` ids.

    ``number`` is the document's zero-based index in the file ``path``, ``start`` is the offset of
    its first token in that file, and ``n_tokens`` includes the separator. Two consecutive separators
    therefore produce a one-token document. Tokens after the last separator form a document with
    ``terminated`` set to false. An empty file or path list produces no rows, and duplicate paths are
    read once. Raises ``ValueError`` if a file is truncated in the middle of an id.
    """
    item_size = np.dtype(dtype).itemsize
    paths = [paths] if isinstance(paths, str) else list(paths)
    files = (
        spark.read.format("binaryFile").load(paths).select("path", "length").distinct()
    )
    if truncated_file := files.filter(col("length") % item_size != 0).first():
        raise ValueError(
            f"{truncated_file['path']} does not hold a whole number of {dtype} ids"
        )

    def find_separators(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, block in enumerate(batch.to_pylist()):
                token_count = min(block_tokens, block["file_tokens"] - block["first"])
                with open_file(block["path"]) as file:
                    ids = np.frombuffer(
                        file.read_at(
                            token_count * item_size, block["first"] * item_size
                        ),
                        dtype,
                    )
                ends = np.flatnonzero(ids == separator) + block["first"] + 1
                ends_column = to_list_array(ends, np.array([0, len(ends)]))
                yield batch[i : i + 1].append_column("ends", ends_column)

    file_sizes = files.select(
        "path", expr(f"length DIV {item_size}").alias("file_tokens")
    )
    block_starts = sequence(
        lit(0).cast("long"), col("file_tokens") - 1, lit(block_tokens)
    )
    blocks = materialize(
        file_sizes.filter("file_tokens > 0")
        .withColumn("first", explode(block_starts))
        .repartition(get_shuffle_partitions(spark), "path", "first")
        .mapInArrow(
            find_separators,
            "path string, file_tokens long, first long, ends array<long>",
        )
    )

    preceding_window = (
        Window.partitionBy("path")
        .orderBy("first")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    summaries = blocks.select(
        "path",
        "first",
        array_size("ends").alias("found"),
        array_max("ends").alias("last_end"),
    )
    prefix_stats = summaries.select(
        "path",
        "first",
        coalesce(F.sum("found").over(preceding_window), lit(0)).alias(
            "documents_before"
        ),
        coalesce(F.max("last_end").over(preceding_window), lit(0)).alias("open_since"),
    )

    # A trailing document without a separator ends at EOF.
    is_last_block = col("first") + block_tokens >= col("file_tokens")
    eof_bound = when(is_last_block, array("file_tokens")).otherwise(array())
    bounds = array_union(array_prepend("ends", col("open_since")), eof_bound)
    blocks_with_bounds = skew_aware_join(
        blocks, materialize(prefix_stats), ["path", "first"]
    ).withColumn("bounds", bounds)
    span_count = array_size("bounds") - 1
    spans = arrays_zip(
        F.slice("bounds", 1, span_count).alias("start"),
        F.slice("bounds", 2, span_count).alias("end"),
    )
    return blocks_with_bounds.select(
        "path",
        "documents_before",
        array_size("ends").alias("found"),
        posexplode(spans).alias("place", "span"),
    ).select(
        "path",
        (col("documents_before") + col("place")).alias("number"),
        "span.start",
        (col("span.end") - col("span.start")).alias("n_tokens"),
        (col("place") < col("found")).alias("terminated"),
    )


def summarize_files(documents: DataFrame) -> DataFrame:
    """Return the document count, token count and maximum document length of each scanned file."""
    return documents.groupBy("path").agg(
        count("*").alias("documents"),
        F.sum("n_tokens").alias("n_tokens"),
        F.max("n_tokens").alias("longest"),
    )
