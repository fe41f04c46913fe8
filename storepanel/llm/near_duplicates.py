"""Near-duplicate detection with min-max hashing and locality-sensitive hashing (LSH).

Identical shingle sets collapse into one node, and nodes whose signatures match in a band share an
LSH bucket. Each node is first compared with the pivot (most central member) of each of its buckets,
which connects most groups in time linear in their size. If a bucket still spans several components,
the nodes outside the pivot's component are compared with all others in tiles of bounded size, so
buckets are never truncated. Every edge is verified against the full shingle sets.

Joins that carry text always use sort-merge joins: near duplicates compress extremely well, so file
size is not a safe estimate of broadcast size. Most documents share no bucket with any other, and
Bloom filters prune them before the joins.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from storepanel.llm.batches import (
    to_list_array,
    batch_udf,
    lengths_to_offsets,
    matrix_to_list_array,
)
from storepanel.llm.bloom import MembershipTest, build_bloom_filter
from storepanel.llm.components import connected_components, with_component
from storepanel.llm.documents import (
    doc_id,
    filter_and_deduplicate,
    might_match_keys,
    row_key,
    sanitize_text,
)
from storepanel.llm.shingles import (
    ShingleSets,
    meets_jaccard_threshold,
    required_band_count,
)
from storepanel.operators.joins import skew_aware_join
from storepanel.session import limit_arrow_batch_size
from storepanel.sources.scratch import materialize

ROWS_PER_BAND = 6
DIGEST_COLUMNS = ["digest_0", "digest_1"]

# Target number of shingles per block (one side of a tile). Each set adds a fixed overhead of
# SET_SHINGLES, which also bounds the number of sets per block.
BLOCK_SHINGLES = 1_000_000
SET_SHINGLES = 500


def find_near_duplicate_groups(
    docs: DataFrame,
    percent: int = 80,
    shingle_words: int = 5,
    false_negative_rate: float = 1e-6,
) -> DataFrame:
    """Assign each row of ``docs`` to a near-duplicate group, returning one row per input row.

    Two texts are linked if the Jaccard similarity of their shingle sets (see :class:`ShingleSets`)
    is at least ``percent``. LSH banding misses a pair at that threshold with probability
    ``false_negative_rate``, and more similar pairs far less often. ``n_shingles`` is the set size,
    ``component_id`` is the smallest id in the connected component, and ``kept`` is true if that is
    the row's own id. ``doc_id`` and ``row_key`` identify the row.

    Null texts and texts without words are never linked, and long texts are not truncated. Rows are
    linked by text only, so rows sharing an id may end up in different groups, and duplicate rows get
    the same result. A group whose ids are all null has a null ``component_id`` and is kept.
    """
    if not 0 < percent <= 100:
        raise ValueError("The similarity must be above 0 and at most 100 percent")
    limit_arrow_batch_size(docs.sparkSession)
    signature_udf = batch_udf(
        partial(
            _compute_signatures,
            shingle_words,
            required_band_count(percent, ROWS_PER_BAND, false_negative_rate),
        ),
        "n_shingles long, digest_0 long, digest_1 long, bands array<long>",
    )
    signatures = materialize(
        docs.select(
            doc_id(), row_key(), signature_udf(sanitize_text()).alias("signed")
        ).select("doc_id", "row_key", "signed.*")
    )
    distinct_sets = materialize(
        signatures.filter("n_shingles > 0")
        .groupBy(*DIGEST_COLUMNS, "n_shingles")
        .agg(
            F.min("doc_id").alias("first_id"),
            F.min("row_key").alias("row_key"),
            first("bands").alias("bands"),
        )
        .withColumn("node", monotonically_increasing_id())
    )

    bucket_members = _find_bucket_members(distinct_sets)
    texts = _with_representative_text(
        docs, distinct_sets.join(bucket_members.select("node").distinct(), "node")
    )
    pivot_components = connected_components(
        _find_pivot_edges(bucket_members, texts, shingle_words, percent)
    )
    cross_edges = _find_cross_component_edges(
        bucket_members, pivot_components, texts, shingle_words, percent
    )
    merged_components = connected_components(cross_edges)

    nodes = with_component(
        texts.select(*DIGEST_COLUMNS, "first_id", "node"),
        pivot_components,
        "node",
        "part",
    )
    nodes = materialize(with_component(nodes, merged_components, "part", "group"))
    group_ids = nodes.groupBy("group").agg(F.min("first_id").alias("group_id"))
    node_groups = skew_aware_join(nodes, group_ids, ["group"]).select(
        *DIGEST_COLUMNS, "group_id"
    )
    set_groups = distinct_sets.select(*DIGEST_COLUMNS, "first_id").join(
        node_groups, DIGEST_COLUMNS, "left"
    )

    component_id = coalesce("group_id", "first_id", "doc_id")
    return skew_aware_join(
        signatures.drop("bands"), set_groups, DIGEST_COLUMNS, "left", ["row_key"]
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
        "row_key",
    )


def drop_near_duplicates(
    docs: DataFrame, percent: int = 80, shingle_words: int = 5
) -> DataFrame:
    """Return the rows of ``docs`` kept by :func:`find_near_duplicate_groups`, deduplicated."""
    return filter_and_deduplicate(
        docs, find_near_duplicate_groups(docs, percent, shingle_words)
    )


def _compute_signatures(shingle_words: int, bands: int, texts: pa.Array) -> dict:
    shingle_sets = ShingleSets(texts, shingle_words)
    return dict(zip(DIGEST_COLUMNS, shingle_sets.digests().view(np.int64).T)) | {
        "n_shingles": shingle_sets.sizes,
        "bands": matrix_to_list_array(
            shingle_sets.band_keys(bands, ROWS_PER_BAND).view(np.int64)
        ),
    }


def _find_bucket_members(distinct_sets: DataFrame) -> DataFrame:
    """Return ``band``, ``size`` and ``pivot`` for each ``node`` in each bucket of two or more nodes.

    The pivot is the member with the largest total size across its buckets. Among edited copies of a
    document this is the original, which is similar to more of them than any other member.
    """
    bands = distinct_sets.select(explode("bands").alias("band"))
    buckets = materialize(
        bands.groupBy("band").agg(count("*").alias("size")).filter("size > 1")
    )
    bloom_filter = build_bloom_filter(buckets.select("band"))
    candidates = batch_udf(
        partial(_filter_band_keys, bloom_filter), "bands array<long>"
    )("bands")
    node_bands = materialize(
        distinct_sets.select("node", explode(candidates["bands"]).alias("band"))
    )

    total_bucket_size = F.sum("size").over(Window.partitionBy("node"))
    members = materialize(
        skew_aware_join(node_bands, buckets, ["band"]).withColumn(
            "company", total_bucket_size
        )
    )
    pivot = F.max(struct("company", "node"))["node"].alias("pivot")
    pivots = members.groupBy("band").agg(pivot)
    return materialize(skew_aware_join(members.drop("company"), pivots, ["band"]))


def _filter_band_keys(passes: MembershipTest, bands: pa.ListArray) -> dict:
    keys = bands.flatten().to_numpy().reshape(len(bands), -1)
    mask = passes(keys)
    return {"bands": to_list_array(keys[mask], lengths_to_offsets(mask.sum(axis=1)))}


def _with_representative_text(docs: DataFrame, candidate_sets: DataFrame) -> DataFrame:
    """Attach one representative text to each set, since a text is smaller than its shingles."""
    set_keys = materialize(candidate_sets.drop("bands"))
    candidate_docs = docs.select(row_key(), "text").filter(might_match_keys(set_keys))
    matched = candidate_docs.join(set_keys.hint("merge"), "row_key")
    return materialize(
        matched.withColumn("text", sanitize_text()).dropDuplicates(["row_key"])
    )


def _find_pivot_edges(
    bucket_members: DataFrame, texts: DataFrame, shingle_words: int, percent: int
) -> DataFrame:
    def verify_pairs(node_batch: pa.Array, pivot_batch: pa.Array) -> dict:
        node_sets = ShingleSets(node_batch, shingle_words)
        pivots = pivot_batch.dictionary_encode()
        distinct_pivot_sets = [
            ShingleSets(pivots.dictionary[index : index + 1], shingle_words).values
            for index in range(len(pivots.dictionary))
        ]
        pivot_sets = [
            distinct_pivot_sets[index] for index in pivots.indices.to_pylist()
        ]
        set_pairs = zip(node_sets.each(), pivot_sets)
        intersection_sizes = [
            len(np.intersect1d(left, right, assume_unique=True))
            for left, right in set_pairs
        ]
        pivot_sizes = np.array([len(pivot_set) for pivot_set in pivot_sets])
        return {
            "linked": meets_jaccard_threshold(
                np.array(intersection_sizes), node_sets.sizes, pivot_sizes, percent
            )
        }

    candidate_edges = (
        bucket_members.filter("node != pivot").select("node", "pivot").distinct()
    )
    edges_with_text = materialize(
        candidate_edges.join(texts.select("node", "text").hint("merge"), "node")
    )
    pivot_texts = texts.select(
        col("node").alias("pivot"), col("text").alias("pivot_text")
    )
    pairs = skew_aware_join(
        edges_with_text, pivot_texts, ["pivot"], spread_by=["node"], may_broadcast=False
    )
    verified = pairs.filter(
        batch_udf(verify_pairs, "linked boolean")("text", "pivot_text")["linked"]
    )
    return verified.select("node", "pivot")


def _find_cross_component_edges(
    bucket_members: DataFrame,
    linked: DataFrame,
    texts: DataFrame,
    shingle_words: int,
    percent: int,
) -> DataFrame:
    """Find edges between components of ``linked`` that still share a bucket.

    These buckets are grouped by their pivot's component (``home``) to avoid comparing a pair once
    per band. Buckets of size two are skipped because their only pair has already been compared.
    """
    labelled = with_component(
        bucket_members.filter("size > 2"), linked, "node", "component"
    )
    labelled = materialize(with_component(labelled, linked, "pivot", "home"))
    is_outer = col("component") != col("home")
    split_buckets = labelled.filter(is_outer).select("band").distinct()
    candidates = skew_aware_join(labelled, split_buckets, ["band"], "left_semi").select(
        "home", "component", "node"
    )
    sized_texts = texts.select("node", "n_shingles", "text").hint("merge")
    candidates = materialize(candidates.distinct().join(sized_texts, "node"))

    block_fraction = (col("n_shingles") + SET_SHINGLES) / BLOCK_SHINGLES
    block_counts = candidates.groupBy("home").agg(
        ceil(F.sum(when(is_outer, block_fraction))).alias("outer"),
        ceil(F.sum(when(~is_outer, block_fraction))).alias("inner"),
    )
    # Outer blocks (not in the pivot's component) come first and pair with all blocks; inner ones only with outer.
    n_outer = col("outer")
    n_inner = col("inner")
    node_hash = xxhash64("node")
    block = when(is_outer, pmod(node_hash, n_outer)).otherwise(
        n_outer + pmod(node_hash, n_inner)
    )
    paired_blocks = sequence(lit(0), n_outer + when(is_outer, n_inner).otherwise(0) - 1)
    tiled = (
        skew_aware_join(candidates, block_counts, ["home"], spread_by=["node"])
        .withColumn("block", block)
        .select(
            "home", "component", "text", "block", explode(paired_blocks).alias("other")
        )
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
    )
    return tiled.groupBy("home", "low", "high").applyInArrow(
        lambda tile: _find_tile_edges(tile, shingle_words, percent),
        "one long, other long",
    )


def _find_tile_edges(tile: pa.Table, shingle_words: int, percent: int) -> pa.Table:
    """Compare the two blocks of a tile and return at most one edge per component."""
    sets = ShingleSets(tile["text"].combine_chunks(), shingle_words)
    block_ids = tile["block"].to_numpy()
    left, right = (
        np.flatnonzero(block_ids == tile[side][0].as_py()) for side in ("low", "high")
    )
    intersection_sizes = sets.overlaps(left, right)

    original_ids = tile["component"].to_numpy()
    merged_ids = original_ids.copy()
    for row, counts in zip(left, intersection_sizes):
        matched_ids = merged_ids[
            right[
                meets_jaccard_threshold(
                    counts, sets.sizes[row], sets.sizes[right], percent
                )
            ]
        ]
        if (matched_ids != merged_ids[row]).any():
            merged_ids[np.isin(merged_ids, matched_ids)] = merged_ids[row]
    edges = np.unique(
        np.column_stack([original_ids, merged_ids])[original_ids != merged_ids], axis=0
    )
    return pa.table({"one": edges[:, 0], "other": edges[:, 1]})
