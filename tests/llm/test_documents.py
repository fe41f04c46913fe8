import re

import pytest
from pyspark.sql.functions import col, expr

from storepanel.llm import bloom
from storepanel.llm.documents import (
    drop_rows_by_key,
    filter_and_deduplicate,
    sample_labelled_docs,
    might_match_keys,
    row_key,
)
from storepanel.llm.queries import read_table
from storepanel.sources.scratch import materialize
from tests.llm.corpus import sort_rows, documents, add_conflicting_columns
from tests.support import get_physical_plan


def test_filter_and_deduplicate_shuffles_texts_once(
    spark, sample_dir, without_broadcasts
):
    docs_df = read_table(spark, sample_dir, "documents")
    duplicated_df = docs_df.union(docs_df)
    result_df = filter_and_deduplicate(
        duplicated_df, duplicated_df.select(row_key(), expr("doc_id < 3 AS kept"))
    )
    # One exchange shuffles the texts; the other shuffles the rejected keys.
    assert (
        len(
            re.findall(r"^\(\d+\) Exchange", get_physical_plan(result_df), re.MULTILINE)
        )
        == 2
    )
    assert sort_rows(result_df) == sort_rows(docs_df.filter("doc_id < 3"))


def test_prefilter_excludes_unmatched_keys_from_shuffle(spark, sample_dir):
    keys_df = read_table(spark, sample_dir, "documents").select(row_key())
    lookup_keys_df = materialize(keys_df.filter("row_key.doc_id < 20"))
    assert sort_rows(keys_df.filter(might_match_keys(lookup_keys_df))) == sort_rows(
        lookup_keys_df
    )


@pytest.mark.parametrize("cells", [1, 1 << 15], ids=["crowded filter", "roomy filter"])
def test_bloom_filter_false_positives_do_not_affect_results(
    spark, without_broadcasts, monkeypatch, cells
):
    monkeypatch.setattr(bloom, "FILTER_CELLS", (cells, cells))
    rows = [(doc_id, "good" if doc_id % 4 else "bad") for doc_id in range(120)]
    rows += [
        (1, "good"),
        (1, "bad"),
        (4, "bad"),
        (None, "bad"),
        (None, None),
        (None, None),
    ]
    docs_df = add_conflicting_columns(documents(spark, rows), "kept", "rows")
    is_bad = col("text").eqNullSafe("bad")
    keep_flags_df = docs_df.select(row_key(), (~is_bad).alias("kept"))
    expected = sort_rows(docs_df.filter(~is_bad))
    assert (
        sort_rows(drop_rows_by_key(docs_df, keep_flags_df.filter("NOT kept")))
        == expected
    )
    assert sort_rows(filter_and_deduplicate(docs_df, keep_flags_df)) == sort_rows(
        set(expected)
    )


def test_labelled_sample_is_bounded_and_independent_of_partitioning(spark, sample_dir):
    docs_df, labels_df = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    sample = sort_rows(sample_labelled_docs(docs_df, labels_df, 20))
    assert len(sample) == 20
    assert (
        sort_rows(sample_labelled_docs(docs_df, labels_df.repartition(5), 20)) == sample
    )
