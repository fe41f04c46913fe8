"""Store a tokenized corpus as one token id sequence in files of directly addressable codes (DACs).

A token store is a directory. ``codes/`` holds the data files, and the Parquet table ``index`` has
one row per file: its name, the position of its first token, and the ids and lengths of its
documents. The index is written last and readers only use the files it lists, so failed or retried
tasks cannot corrupt the store.
"""

import uuid
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, get, sequence, shiftright, xxhash64

from storepanel.functions.numeric import constant_array
from storepanel.llm.addressable_codes import CodeFileReader, write_codes
from storepanel.llm.batches import to_list_array, lengths_to_offsets, rebatch_by_size
from storepanel.llm.documents import doc_id, sanitize_text
from storepanel.llm.task_files import create_file, open_file
from storepanel.llm.tokenizing import broadcast_encoder
from storepanel.operators.joins import skew_aware_join
from storepanel.session import get_shuffle_partitions
from storepanel.sources.filesystem import SharedPath
from storepanel.sources.scratch import materialize

# Positions are joined to files on buckets of 2**POSITION_BUCKET_BITS tokens.
POSITION_BUCKET_BITS = 20


def write_token_store(
    docs: DataFrame,
    store_dir: str,
    tokenizer_path: str,
    end_id: int,
    file_text_bytes: int = 8 << 20,
) -> None:
    """Tokenize ``docs`` and write the token ids in ``doc_id`` order, appending ``end_id`` to each document.

    Documents are never split: a file holds about ``file_text_bytes`` of text, or one larger document.
    Null or empty text produces only ``end_id``. Null document ids sort first. Rows that share an id,
    including exact duplicates, are all stored, ordered by text hash. Empty input produces an empty
    store. Raises ``FileExistsError`` if ``store_dir`` already contains a store.
    """
    spark = docs.sparkSession
    store_dir = SharedPath(spark, store_dir).qualified()
    if SharedPath(spark, f"{store_dir}/index").exists():
        raise FileExistsError(f"{store_dir} holds a token store already")
    get_encoder = broadcast_encoder(spark, tokenizer_path, end_id)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        attempt_id = uuid.uuid4().hex
        for file_index, batch in enumerate(
            rebatch_by_size(batches, "text", file_text_bytes)
        ):
            token_ids, lengths = get_encoder()(batch["text"])
            file_name = f"codes/{partition_id:06d}-{file_index:05d}-{attempt_id}.dac"
            with create_file(f"{store_dir}/{file_name}") as file:
                write_codes(file, token_ids)
            list_offsets = np.array([0, len(batch)])
            yield pa.record_batch(
                {
                    "part": [partition_id],
                    "file": [file_name],
                    "n_tokens": [len(token_ids)],
                    "doc_ids": to_list_array(batch["doc_id"], list_offsets),
                    "lengths": to_list_array(lengths, list_offsets),
                }
            )

    sort_keys = ["doc_id", xxhash64("text")]
    files = materialize(
        docs.select(doc_id(), sanitize_text())
        .repartitionByRange(get_shuffle_partitions(spark), *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(
            write_files,
            "part long, file string, n_tokens long, doc_ids array<long>, lengths array<int>",
        )
    )

    token_counts = dict(files.groupBy("part").sum("n_tokens").collect())
    partition_sizes = np.array(
        [token_counts.get(part, 0) for part in range(max(token_counts, default=0) + 1)]
    )
    partition_offsets = constant_array(
        lengths_to_offsets(partition_sizes).tolist(), "bigint"
    )
    partition_start = get(partition_offsets, col("part").cast("int"))
    offset_in_partition = F.sum("n_tokens").over(
        Window.partitionBy("part").orderBy("file")
    ) - col("n_tokens")
    index = files.withColumn("start", partition_start + offset_in_partition).drop(
        "part"
    )
    index.write.parquet(f"{store_dir}/index")


def read_documents(spark: SparkSession, store_dir: str) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` position, ``n_tokens`` and ``ids``.

    ``ids`` are packed as little-endian unsigned 32-bit integers, ready for ``numpy.frombuffer``.
    """
    store_dir = SharedPath(spark, store_dir).qualified()

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_name, start, doc_ids, lengths in zip(*batch.columns):
                with open_file(f"{store_dir}/{file_name.as_py()}") as file:
                    token_ids = CodeFileReader(file).all_ids()
                offsets = lengths_to_offsets(lengths.values.to_numpy())
                buffers = [None, pa.py_buffer(4 * offsets), pa.py_buffer(token_ids)]
                packed_ids = pa.Array.from_buffers(
                    pa.large_binary(), len(doc_ids), buffers
                )
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids.values,
                        "start": start.as_py() + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": packed_ids.cast(pa.binary()),
                    }
                )

    return (
        spark.read.parquet(f"{store_dir}/index")
        .select("file", "start", "doc_ids", "lengths")
        .repartition(get_shuffle_partitions(spark), "file")
        .mapInArrow(read_files, "doc_id long, start long, n_tokens long, ids binary")
    )


def lookup_tokens(positions: DataFrame, store_dir: str) -> DataFrame:
    """Look up the ``token`` at each ``position`` by random access, without decoding other tokens.

    Null and out-of-range positions are dropped. Duplicate positions produce duplicate rows.
    """
    spark = positions.sparkSession
    store_dir = SharedPath(spark, store_dir).qualified()

    def read_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = []
            for file_name, rows in groupby(batch.to_pylist(), lambda row: row["file"]):
                with open_file(f"{store_dir}/{file_name}") as file:
                    reader = CodeFileReader(file)
                    tokens += [reader[row["position"] - row["start"]] for row in rows]
            yield pa.record_batch(
                {"position": batch["position"], "token": pa.array(tokens, pa.int64())}
            )

    last_position = col("start") + col("n_tokens") - 1
    buckets = sequence(
        shiftright("start", POSITION_BUCKET_BITS),
        shiftright(last_position, POSITION_BUCKET_BITS),
    )
    file_buckets = spark.read.parquet(f"{store_dir}/index").select(
        "file", "start", last_position.alias("last"), explode(buckets).alias("stretch")
    )
    position = col("position").cast("long")
    bucketed_positions = positions.select(
        position, shiftright(position, POSITION_BUCKET_BITS).alias("stretch")
    )
    return (
        skew_aware_join(bucketed_positions, materialize(file_buckets), ["stretch"])
        .filter("position BETWEEN start AND last")
        .select("file", "start", "position")
        .sortWithinPartitions("position")
        .mapInArrow(read_tokens, "position long, token long")
    )
