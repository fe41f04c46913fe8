"""SentencePiece encoding through a lookup table of distinct words, and decoding.

If no piece of a model crosses a whitespace marker, a text's token ids are the concatenated ids of
its marker-delimited words. Documents are therefore dictionary-encoded in blocks, each holding a
dictionary of distinct words and the codes that index into it. The words of all blocks are hash
partitioned, each distinct word is tokenized once, and its ids are joined back to its position in
every block that contains it. Words are deduplicated within a block, so frequent words do not become
hot keys. The codes, which are most of the data, are never shuffled: they stay in a scratch file
until the block's tokenized words have been regrouped.
"""

import math
import re
import uuid
from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import feather
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    lit,
    pmod,
    xxhash64,
)
from sentencepiece import SentencePieceProcessor

from storepanel.llm.batches import (
    SLICE_BYTES,
    to_list_array,
    batch_udf,
    lengths_to_offsets,
    broadcast_with_loader,
    rebatch_by_size,
    release_memory,
    slice_bounds,
)
from storepanel.llm.documents import doc_id, sanitize_text
from storepanel.llm.task_files import create_file, open_file
from storepanel.llm.words import span_hashes
from storepanel.session import limit_arrow_batch_size
from storepanel.sources.filesystem import SharedPath
from storepanel.sources.scratch import materialize, create_scratch_folder

WORD_BOUNDARY_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"

BLOCK_BYTES = 32 << 20
BUCKET_WORDS = 100_000
SLICE_WORDS = 200_000

# A serialized normalizer_spec with no character map, no dummy prefix and no whitespace trimming.
# Appending it to a model overrides those fields, so normalized words are not normalized again.
NO_NORMALIZER = b"\x1a\x06\x12\x00\x18\x00\x20\x00"

ProcessorLoader = Callable[[], SentencePieceProcessor]


def encode(
    docs: DataFrame,
    model_path: str,
    add_end: bool = True,
    round_trip: bool = False,
    table_blocks: int = 128,
) -> DataFrame:
    """Return ``doc_id`` and ``ids`` for each row of ``docs``, exactly matching SentencePiece.

    ``round_trip`` adds the ``text`` that :func:`decode` would return, while the ids are in memory.
    About ``table_blocks`` blocks of 32 MB share one word table. This keeps the shuffle records
    between blocks and buckets large, and the buckets small, at any corpus size; it does not affect
    the ids.

    A null or empty text yields only the EOS id, and long texts are never truncated. Null ids and
    duplicate rows are preserved. Raises ``ValueError`` if the model has pieces that span words.
    """
    spark = docs.sparkSession
    model = Path(model_path).read_bytes()
    driver_processor = _load_processor(model)
    if any(
        re.search(
            f"[^{WORD_BOUNDARY_MARKER}]{WORD_BOUNDARY_MARKER}",
            driver_processor.id_to_piece(i),
        )
        for i in range(len(driver_processor))
    ):
        raise ValueError(f"Pieces of {model_path} cross white space")
    suffix_ids = [driver_processor.eos_id()] if add_end else []
    processor = broadcast_with_loader(spark, model, _load_processor)
    word_tokenizer = broadcast_with_loader(
        spark, model + NO_NORMALIZER, _load_processor
    )

    limit_arrow_batch_size(spark)
    # Only files referenced by ``blocks`` are read, so failed or retried tasks are harmless.
    folder = SharedPath(spark, create_scratch_folder(spark)).qualified()
    blocks = materialize(
        docs.select(doc_id(), sanitize_text()).mapInArrow(
            partial(_dictionary_encode_blocks, processor, folder, BLOCK_BYTES),
            "block string, n_words long, sizes binary, words binary",
        )
    )
    block_count, word_count = blocks.agg(count("*"), F.sum("n_words")).first()
    table_count = max(math.ceil(block_count / table_blocks), 1)
    bucket_count = max(math.ceil((word_count or 0) / table_count / BUCKET_WORDS), 1)

    bucketed_words = blocks.drop("n_words").mapInArrow(
        partial(_partition_words_by_bucket, bucket_count),
        "block string, bucket long, positions binary, sizes binary, words binary",
    )
    tokenized_words = (
        bucketed_words.withColumn("table", pmod(xxhash64("block"), lit(table_count)))
        .groupBy("table", "bucket")
        .applyInArrow(
            lambda bucket: _tokenize_bucket(word_tokenizer, bucket),
            "block string, positions binary, id_counts binary, ids binary",
        )
    )

    def assemble_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _assemble_token_ids(
            folder, pa.Table.from_batches(batches), suffix_ids
        ):
            if round_trip:
                batch = batch.append_column(
                    "text", _decode_ids(processor, batch["ids"])
                )
            yield batch
        release_memory()

    output_schema = "doc_id long, ids array<int>" + (
        ", text string" if round_trip else ""
    )
    return tokenized_words.groupBy("block").applyInArrow(assemble_block, output_schema)


def decode(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode each row's ``ids`` into a ``text`` column, replacing any existing one.

    A null or empty array decodes to an empty string, and null elements are skipped.
    """
    processor = broadcast_with_loader(
        encoded.sparkSession, Path(model_path).read_bytes(), _load_processor
    )
    decode_udf = batch_udf(
        lambda ids: {"text": _decode_ids(processor, ids)}, "text string"
    )
    ids = coalesce(array_compact(col("ids").cast("array<int>")), array())
    return encoded.withColumn("text", decode_udf(ids)["text"])


def _load_processor(model: bytes) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=model)


def _decode_ids(processor: ProcessorLoader, ids: pa.ListArray) -> pa.Array:
    ids_per_row = np.split(
        ids.flatten().to_numpy(), np.cumsum(ids.value_lengths().to_numpy())[:-1]
    )
    return pa.array(
        [processor().decode(row_ids) if len(row_ids) else "" for row_ids in ids_per_row]
    )


def _dictionary_encode_blocks(
    processor: ProcessorLoader,
    folder: str,
    block_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Write each block's codes to a file named after the block, and yield its word dictionary."""
    slices, buffered_bytes = [], 0
    for batch in rebatch_by_size(batches, "text", min(block_bytes, SLICE_BYTES)):
        texts = [
            processor().normalize(text).encode() for text in batch["text"].to_pylist()
        ]
        words, word_counts = _split_at_markers(texts)
        slices.append(
            (batch["doc_id"].to_pylist(), words.dictionary_encode(), word_counts)
        )
        buffered_bytes += batch.nbytes
        if buffered_bytes >= block_bytes:
            yield _write_block(folder, *_drain_slices(slices))
            buffered_bytes = 0
    if slices:
        yield _write_block(folder, *_drain_slices(slices))
    release_memory()


def _drain_slices(slices: list[tuple]) -> tuple[tuple, pa.DictionaryArray, tuple]:
    """Clear ``slices`` and return their doc ids, words (with a unified dictionary) and word counts."""
    doc_ids, words, word_counts = zip(*slices)
    slices.clear()
    release_memory()
    return doc_ids, pa.concat_arrays(words), word_counts


def _write_block(
    folder: str, doc_ids: tuple, encoded_words: pa.DictionaryArray, word_counts: tuple
) -> pa.RecordBatch:
    release_memory()
    codes = encoded_words.indices.to_numpy()

    # Frequent words get small codes. Words that occur once sort last, in text order, so they can
    # all share the code of the first one.
    frequencies = np.bincount(codes, minlength=len(encoded_words.dictionary))
    order = np.argsort(-frequencies, kind="stable")
    repeated_count = np.count_nonzero(frequencies > 1)
    code_mapping = np.empty(len(order), np.int32)
    code_mapping[order] = np.minimum(np.arange(len(order)), repeated_count)

    block_id = uuid.uuid4().hex
    block = {
        "doc_ids": pa.array(
            [[id_ for slice_ids in doc_ids for id_ in slice_ids]], pa.list_(pa.int64())
        ),
        "word_counts": [_compress_ints(np.concatenate(word_counts))],
        "codes": [_compress_ints(code_mapping[codes])],
        "repeated": [repeated_count],
    }
    with create_file(f"{folder}/{block_id}") as file:
        feather.write_feather(pa.table(block), file)
    sizes, content = _compress_words(encoded_words.dictionary.take(order))
    dictionary_row = {
        "block": block_id,
        "n_words": len(order),
        "sizes": sizes,
        "words": content,
    }
    return pa.RecordBatch.from_pylist([dictionary_row])


def _split_at_markers(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """Split normalized texts before each run of markers; return the words and per-text word counts."""
    content = b"".join(texts)
    text_starts = lengths_to_offsets(np.array([len(text) for text in texts]))
    data = np.frombuffer(content, np.uint8)
    marker = WORD_BOUNDARY_MARKER.encode()
    marker_starts = np.flatnonzero(data == marker[0])
    marker_starts = marker_starts[
        (data[marker_starts + 1] == marker[1]) & (data[marker_starts + 2] == marker[2])
    ]

    is_start = np.zeros(len(data) + 1, np.bool_)
    is_start[marker_starts] = True
    is_start[marker_starts + len(marker)] = False
    is_start[text_starts] = True
    word_starts = np.flatnonzero(is_start)
    return _binary_array(content, word_starts), np.diff(
        np.searchsorted(word_starts, text_starts)
    )


def _partition_words_by_bucket(
    buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Hash-partition each block's dictionary into buckets, recording each word's position in it."""
    for batch in batches:
        for block, sizes, content in zip(*batch.columns):
            offsets = lengths_to_offsets(_decompress_ints(sizes))
            data = zstandard.decompress(content.as_py())
            words = _binary_array(data, offsets)
            bucket_ids = span_hashes(data, offsets[:-1], offsets[1:]) % np.uint64(
                buckets
            )
            order = np.argsort(bucket_ids, kind="stable")
            used_buckets, starts = np.unique(bucket_ids[order], return_index=True)
            # A block without words emits one empty row, so that it still reaches the assembly step.
            rows = [
                (
                    block.as_py(),
                    bucket,
                    _compress_ints(np.diff(positions, prepend=0)),
                    *_compress_words(words.take(positions)),
                )
                for bucket, positions in zip(
                    used_buckets.tolist() or [0], np.split(order, starts[1:])
                )
            ]
            column_names = ["block", "bucket", "positions", "sizes", "words"]
            yield pa.record_batch(
                [pa.array(column) for column in zip(*rows)], column_names
            )
            release_memory()


def _tokenize_bucket(word_tokenizer: ProcessorLoader, bucket: pa.Table) -> pa.Table:
    """Tokenize each distinct word of a bucket once, and return each block's ids in input order."""
    words_per_block = [
        _binary_array(
            zstandard.decompress(content.as_py()),
            lengths_to_offsets(_decompress_ints(sizes)),
        )
        for sizes, content in zip(bucket["sizes"], bucket["words"])
    ]
    encoded_words = pa.concat_arrays(words_per_block).dictionary_encode()
    distinct_words = encoded_words.dictionary.cast(pa.large_string()).to_pylist()
    id_lookup = pa.array(
        word_tokenizer().encode(distinct_words, num_threads=1), pa.list_(pa.int32())
    )

    block_offsets = lengths_to_offsets(
        np.array([len(words) for words in words_per_block])
    )
    ids_per_block = [
        id_lookup.take(encoded_words.indices[start:end])
        for start, end in pairwise(block_offsets)
    ]
    return pa.table(
        {
            "block": bucket["block"],
            "positions": bucket["positions"],
            "id_counts": [
                _compress_ints(ids.value_lengths().to_numpy()) for ids in ids_per_block
            ],
            "ids": [_compress_ints(ids.flatten().to_numpy()) for ids in ids_per_block],
        }
    )


def _assemble_token_ids(
    folder: str, tokenized_words: pa.Table, suffix_ids: list[int]
) -> Iterator[pa.RecordBatch]:
    """Replace a block's word codes with their token ids, a few documents at a time."""
    with open_file(f"{folder}/{tokenized_words['block'][0].as_py()}") as file:
        doc_ids, word_counts, codes, repeated_count = (
            column[0] for column in feather.read_table(file)
        )
    codes = _decompress_ints(codes)
    word_counts = _decompress_ints(word_counts)
    singleton_indices = np.flatnonzero(codes == repeated_count.as_py())
    codes[singleton_indices] += np.arange(len(singleton_indices))

    # The suffix is an extra lookup entry, which is inserted after each document's last word.
    ids = np.concatenate(
        [*map(_decompress_ints, tokenized_words["ids"]), np.array(suffix_ids, np.int32)]
    )
    id_counts = np.concatenate(
        [*map(_decompress_ints, tokenized_words["id_counts"]), [len(suffix_ids)]]
    )
    id_lookup = to_list_array(ids, lengths_to_offsets(id_counts))
    positions = np.concatenate(
        [np.cumsum(_decompress_ints(deltas)) for deltas in tokenized_words["positions"]]
    )
    code_to_entry = np.argsort(positions)
    word_starts = lengths_to_offsets(word_counts)

    for start, end in slice_bounds(word_counts + 1, SLICE_WORDS):
        entries = code_to_entry[codes[word_starts[start] : word_starts[end]]]
        ids_per_word = id_lookup.take(
            np.insert(entries, np.cumsum(word_counts[start:end]), len(code_to_entry))
        )
        id_starts = ids_per_word.offsets.to_numpy()[
            lengths_to_offsets(word_counts[start:end] + 1)
        ]
        yield pa.record_batch(
            {
                "doc_id": doc_ids.values[start:end],
                "ids": to_list_array(ids_per_word.values, id_starts),
            }
        )


def _binary_array(content: bytes, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(content)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _compress_words(words: pa.Array) -> tuple[bytes, bytes]:
    _, offsets_buffer, content = words.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(words) + 1)
    return _compress_ints(np.diff(offsets)), zstandard.compress(
        content[: offsets[-1]].to_pybytes(), 1
    )


def _compress_ints(values: np.ndarray) -> bytes:
    """Byte-shuffle and compress integers, which works well when most values are small."""
    return zstandard.compress(
        values.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1
    )


def _decompress_ints(packed: pa.BinaryScalar) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(packed.as_py()), np.uint8).reshape(
        4, -1
    )
    return np.stack(byte_planes, axis=1).view("<i4").ravel()
