"""Helpers for reading and filtering document tables with an integer ``doc_id`` and a ``text``."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    every,
    isnotnull,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from storepanel.llm.bloom import build_bloom_filter
from storepanel.operators.joins import fits_broadcast
from storepanel.sources.scratch import materialize


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def sanitize_text(column: str = "text") -> Column:
    """Return the column as valid UTF-8, replacing nulls with empty strings."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit("")).alias(column)


def row_key() -> Column:
    """Return a composite key of id and text hash, usable even when ids are null or duplicated."""
    # Match the type of a materialized key. Otherwise joining with one adds a cast and an extra
    # shuffle.
    key = struct(doc_id(), xxhash64("text")).cast(
        "struct<doc_id: long, text_hash: long>"
    )
    return key.alias("row_key")


def might_match_keys(keys: DataFrame) -> Column:
    """Return a Bloom filter predicate testing ``row_key`` against the materialized ``keys``.

    False positives are possible; false negatives are not.
    """
    might_contain = build_bloom_filter(keys.select(xxhash64("row_key")))

    @arrow_udf("boolean")
    def might_contain_udf(hashes: pa.Array) -> pa.Array:
        return pa.array(might_contain(hashes.to_numpy()))

    return might_contain_udf(xxhash64("row_key"))


def drop_rows_by_key(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``rejected`` on ``row_key``, preserving all columns of ``docs``.

    If the keys are too large to broadcast, only rows that pass a Bloom filter are shuffled.
    """
    keyed_docs = _with_row_key(docs)
    rejected_keys = materialize(rejected.select("row_key"))
    if fits_broadcast(rejected_keys):
        return keyed_docs.join(broadcast(rejected_keys), "row_key", "left_anti").select(
            "row.*"
        )
    is_candidate = might_match_keys(rejected_keys)
    false_positives = keyed_docs.filter(is_candidate).join(
        rejected_keys, "row_key", "left_anti"
    )
    return keyed_docs.filter(~is_candidate).union(false_positives).select("row.*")


def filter_and_deduplicate(docs: DataFrame, filter_results: DataFrame) -> DataFrame:
    """Return one row of ``docs``, with all its columns, per ``row_key`` marked as ``kept``.

    ``filter_results`` has one row per row of ``docs``. Only rows that might be rejected or
    duplicated are shuffled.
    """
    key_stats = filter_results.groupBy("row_key").agg(
        every("kept").alias("kept"), count("*").alias("rows")
    )
    flagged_keys = materialize(key_stats.filter("NOT kept OR rows > 1").drop("rows"))
    keyed_docs = _with_row_key(docs)
    is_candidate = might_match_keys(flagged_keys)
    deduplicated = keyed_docs.filter(is_candidate).dropDuplicates(["row_key"])
    accepted = deduplicated.join(
        flagged_keys.filter("NOT kept"), "row_key", "left_anti"
    )
    return keyed_docs.filter(~is_candidate).union(accepted).select("row.*")


def sample_labelled_docs(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``good`` for up to ``limit`` labels, sampled by id hash.

    ``labels`` has ``doc_id`` and ``quality``. Only rows with a non-null id and a quality of 0 or 1
    are used.
    """
    valid_labels = labels.filter(col("quality").isin(0, 1) & isnotnull("doc_id"))
    sampled_labels = (
        valid_labels.select(doc_id(), (col("quality") == 1).alias("good"))
        .orderBy(xxhash64("doc_id"), "good")
        .limit(limit)
    )
    labelled_docs = docs.select(doc_id(), "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    return labelled_docs.select("doc_id", sanitize_text(), "good")


def _with_row_key(docs: DataFrame) -> DataFrame:
    return docs.select(row_key(), struct("*").alias("row"))
