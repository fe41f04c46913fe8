"""Detect benchmark contamination in training documents using winnowing.

Documents and benchmark items are both fingerprinted by selecting the n-gram with the minimum hash
in each sliding window (Schleimer, Wilkerson and Aiken, "Winnowing: Local Algorithms for Document
Fingerprinting", 2003). Any shared span of at least one window therefore shares a fingerprint. The
two sides are joined on fingerprint, and each match is extended using the hashes of the context
words stored with it, so no text is shuffled.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_position,
    array_size,
    array_sort,
    coalesce,
    col,
    collect_set,
    flatten,
    get,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    sort_array,
    struct,
    transform,
    zip_with,
)

from storepanel.llm.batches import to_list_array, batch_udf, matrix_to_list_array
from storepanel.llm.bloom import build_bloom_filter
from storepanel.llm.documents import doc_id, drop_rows_by_key, row_key, sanitize_text
from storepanel.llm.words import ALPHANUMERIC_TABLE, Words, ngram_hashes
from storepanel.operators.joins import skew_aware_join
from storepanel.session import limit_arrow_batch_size
from storepanel.sources.scratch import materialize

WINDOW_WORDS = 10
NGRAM_WORDS = 6

FINGERPRINT_SCHEMA = """n_words long, prints array<struct<
    fingerprint: long, position: int, size: int, before: array<long>, after: array<long>>>"""

# Padding for context words outside a text. The values differ so that matches stop at the boundary.
BEYOND_DOCUMENT, BEYOND_ITEM = 0, 1


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    ngram_size: int = NGRAM_WORDS,
) -> DataFrame:
    """Return one row per row of ``docs`` with the spans that overlap ``benchmark``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A word is
    contaminated if it is part of a match with ``window`` consecutive words of a benchmark item
    (``item_id``, ``text``), or with an entire shorter item. ``ngram_size`` trades the number of
    fingerprints against spurious candidate matches and does not affect the result.

    ``n_hit`` is the number of contaminated words out of ``n_words``, ``spans`` holds their word
    index ranges (zero-based ``start``, exclusive ``end``) and ``item_ids`` is the sorted list of
    matched items. ``doc_id`` and ``row_key`` identify the row.

    Null and empty texts have no words, and long texts are never truncated. Null ids and duplicate
    rows in ``docs`` are preserved. Duplicate items are listed once; items with a null id still
    match but are not listed. Hash ties within a window resolve to the rightmost n-gram.
    """
    if not 1 <= ngram_size <= window:
        raise ValueError("A gram must have between one word and the words of a window")
    limit_arrow_batch_size(docs.sparkSession)
    item_fingerprints = materialize(
        _fingerprint_benchmark(benchmark, window, ngram_size)
    )
    short_item_sizes = (
        item_fingerprints.filter(col("needed") < window)
        .agg(collect_set("needed"))
        .first()[0]
    )
    might_contain = build_bloom_filter(item_fingerprints.select("fingerprint"))

    def fingerprint_docs(texts: pa.Array) -> dict:
        words = Words(texts, ALPHANUMERIC_TABLE, lower=True)
        ngram_groups = [_winnow(words, window, ngram_size)]
        ngram_groups += [
            _hash_ngrams(words, words.window_starts(size), size)
            for size in short_item_sizes
        ]
        candidates = [ngrams[:, might_contain(ngrams[0])] for ngrams in ngram_groups]
        return _with_context_words(
            words, candidates, window - ngram_size, BEYOND_DOCUMENT
        )

    fingerprint_col = batch_udf(fingerprint_docs, FINGERPRINT_SCHEMA)(
        sanitize_text()
    ).alias("found")
    fingerprinted_docs = materialize(
        docs.select(doc_id(), row_key(), fingerprint_col).select(
            monotonically_increasing_id().alias("row"), "doc_id", "row_key", "found.*"
        )
    )

    doc_fingerprints = fingerprinted_docs.select("row", inline("prints"))
    matches = skew_aware_join(
        doc_fingerprints, item_fingerprints, ["fingerprint"], spread_by=["row"]
    ).select(
        "row",
        "item_id",
        "needed",
        (col("position") - _common_prefix_length("before", "item_before")).alias(
            "start"
        ),
        (
            col("position") + col("size") + _common_prefix_length("after", "item_after")
        ).alias("end"),
    )
    overlaps = (
        matches.filter(col("end") - col("start") >= col("needed"))
        .groupBy("row")
        .agg(
            collect_set(struct("start", "end")).alias("pieces"),
            array_sort(collect_set("item_id")).alias("item_ids"),
        )
    )
    word_indices = transform(
        "pieces", lambda span: sequence(span["start"], span["end"] - 1)
    )
    overlaps = overlaps.withColumn(
        "hit", sort_array(array_distinct(flatten(word_indices)))
    )
    return fingerprinted_docs.join(overlaps, "row", "left").select(
        "doc_id",
        "n_words",
        coalesce(array_size("hit"), lit(0)).cast("long").alias("n_hit"),
        coalesce(_collapse_to_ranges(col("hit")), array()).alias("spans"),
        coalesce("item_ids", array()).alias("item_ids"),
        "row_key",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    ngram_size: int = NGRAM_WORDS,
) -> DataFrame:
    """Drop the rows of ``docs`` flagged by :func:`find_contamination`; the rest are unchanged."""
    return drop_rows_by_key(
        docs,
        find_contamination(docs, benchmark, window, ngram_size).filter("n_hit > 0"),
    )


def _fingerprint_benchmark(
    benchmark: DataFrame, window: int, ngram_size: int
) -> DataFrame:
    """Return the fingerprints of each benchmark item and its minimum match length, ``needed``.

    An item shorter than ``window`` is hashed as a single n-gram.
    """

    def fingerprint_items(texts: pa.Array) -> dict:
        words = Words(texts, ALPHANUMERIC_TABLE, lower=True)
        ngram_groups = [_winnow(words, window, ngram_size)]
        for size in set(words.counts.tolist()) & set(range(1, window)):
            ngram_groups.append(
                _hash_ngrams(words, words.offsets[:-1][words.counts == size], size)
            )
        return _with_context_words(
            words, ngram_groups, window - ngram_size, BEYOND_ITEM
        )

    fingerprint_col = batch_udf(fingerprint_items, FINGERPRINT_SCHEMA)(
        sanitize_text()
    ).alias("found")
    min_match_length = least("found.n_words", lit(window)).alias("needed")
    return (
        benchmark.select("item_id", fingerprint_col)
        .select("item_id", min_match_length, inline("found.prints"))
        .withColumnsRenamed({"before": "item_before", "after": "item_after"})
        .drop("position", "size")
        .distinct()
    )


def _hash_ngrams(words: Words, starts: np.ndarray, size: int) -> np.ndarray:
    """Return a 3 x N array with the hash, start index and size of the n-grams at ``starts``."""
    hashes = ngram_hashes(words.hashes, size).view(np.int64)
    return np.stack([hashes[starts], starts, np.full_like(starts, size)])


def _winnow(words: Words, window: int, ngram_size: int) -> np.ndarray:
    """Select the minimum-hash n-gram of each window, in the format of :func:`_hash_ngrams`."""
    hashes = ngram_hashes(words.hashes, ngram_size).view(np.int64)
    # Pack the position into the low 32 bits of the hash, so the minimum also gives the argmin.
    packed = (hashes | 0xFFFFFFFF) - np.arange(len(hashes))
    window_min = packed.copy()
    for offset in range(1, window - ngram_size + 1):
        np.minimum(window_min[:-offset], packed[offset:], out=window_min[:-offset])
    is_selected = np.zeros(len(hashes), np.bool_)
    is_selected[~window_min[words.window_starts(window)] & 0xFFFFFFFF] = True
    starts = np.flatnonzero(is_selected)
    return np.stack([hashes[starts], starts, np.full_like(starts, ngram_size)])


def _with_context_words(
    words: Words, ngram_groups: list[np.ndarray], context_size: int, padding: int
) -> dict:
    """Group n-grams by text and attach ``context_size`` word hashes per side, nearest first."""
    ngrams = np.concatenate(ngram_groups, axis=1)
    fingerprints, starts, sizes = ngrams[:, np.argsort(ngrams[1])]
    text_index = np.searchsorted(words.offsets, starts, "right") - 1
    text_start = words.offsets[text_index, None]
    text_end = words.offsets[text_index + 1, None]

    def gather_hashes(positions: np.ndarray) -> pa.ListArray:
        hashes = words.hashes.view(np.int64).take(positions, mode="clip")
        return matrix_to_list_array(
            np.where(
                (text_start <= positions) & (positions < text_end), hashes, padding
            )
        )

    fields = {
        "fingerprint": fingerprints,
        "position": starts - text_start[:, 0],
        "size": sizes,
        "before": gather_hashes(starts[:, None] - 1 - np.arange(context_size)),
        "after": gather_hashes((starts + sizes)[:, None] + np.arange(context_size)),
    }
    fingerprint_structs = pa.record_batch(fields).to_struct_array()
    return {
        "n_words": words.counts,
        "prints": to_list_array(
            fingerprint_structs, np.searchsorted(starts, words.offsets)
        ),
    }


def _common_prefix_length(left_col: str, right_col: str) -> Column:
    """Return the length of the common prefix of two array columns."""
    is_equal = array_append(zip_with(left_col, right_col, lambda a, b: a == b), False)
    return (array_position(is_equal, False) - 1).cast("int")


def _collapse_to_ranges(indices: Column) -> Column:
    """Collapse runs of consecutive values in a sorted array into half-open ranges."""
    run_starts = F.filter(
        indices, lambda value, i: ~get(indices, i - 1).eqNullSafe(value - 1)
    )
    run_ends = F.filter(
        indices, lambda value, i: ~get(indices, i + 1).eqNullSafe(value + 1)
    )
    return zip_with(
        run_starts,
        run_ends,
        lambda start, last: struct(start.alias("start"), (last + 1).alias("end")),
    )
