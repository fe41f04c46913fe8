import itertools
import random
import re

import pytest

from storepanel.llm import bloom, queries
from storepanel.llm.decontamination import drop_contaminated, find_contamination
from storepanel.llm.definitions import sql_definition
from tests.llm.corpus import (
    sort_rows,
    documents,
    make_edge_case_rows,
    prose,
    run_duckdb_query,
    add_conflicting_columns,
    make_words,
)
from tests.support import assert_same_rows

ITEMS_SCHEMA = "item_id long, text string"


def split(text):
    return tuple(
        re.findall(rb"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (text or "").encode().lower())
    )


def brute_force_contamination(rows, items, window=10):
    item_ids_by_ngram = {}
    for item_id, text in items:
        words = split(text)
        for i in range(max(len(words) - window + 1, bool(words))):
            item_ids_by_ngram.setdefault(words[i : i + window], set()).add(item_id)
    for doc_id, text in rows:
        words = split(text)
        hit_positions = set()
        matched_ids = set()
        for size in set(map(len, item_ids_by_ngram)):
            for i in range(len(words) - size + 1):
                if words[i : i + size] in item_ids_by_ngram:
                    hit_positions.update(range(i, i + size))
                    matched_ids |= item_ids_by_ngram[words[i : i + size]]
        yield doc_id, len(words), len(hit_positions), sorted(hit_positions), sorted(
            matched_ids - {None}
        )


def expand_spans(contamination_df):
    for doc_id, n_words, n_hit, spans, item_ids, _ in contamination_df.collect():
        assert all(left.end < right.start for left, right in itertools.pairwise(spans))
        yield doc_id, n_words, n_hit, [
            i for span in spans for i in range(*span)
        ], item_ids


def test_benchmark_overlap_matches_sql_definition(spark, medium_dir):
    expected = run_duckdb_query(medium_dir, sql_definition("benchmark_overlap"))
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(queries.benchmark_overlap(spark, medium_dir), expected)


@pytest.mark.parametrize("gram", [1, 6, 10])
def test_finds_all_shared_windows_with_many_ties(spark, gram):
    rng = random.Random(gram)

    def make_two_word_vocab_text(count):
        return " ".join(rng.choices(["Heads", "tails"], k=count))

    rows = [
        (doc_id, make_two_word_vocab_text(rng.randint(0, 60))) for doc_id in range(150)
    ]
    items = [
        (item_id, make_two_word_vocab_text(count))
        for item_id, count in enumerate([6, 9, 10, 11, 15, 30])
    ]
    benchmark_df = spark.createDataFrame(items, ITEMS_SCHEMA)
    result_df = find_contamination(documents(spark, rows), benchmark_df, 10, gram)
    assert sort_rows(expand_spans(result_df)) == sort_rows(
        brute_force_contamination(rows, items)
    )


def test_edge_cases_with_saturated_bloom_filter_and_shuffle_joins(
    spark, without_broadcasts, monkeypatch
):
    monkeypatch.setattr(bloom, "FILTER_CELLS", (1, 1))
    passage = make_words("item", 40)
    items = [
        (1, " ".join(passage)),
        (2, "two-words"),
        (2, "two-words"),
        (3, None),
        (4, "?!"),
    ]
    items += [(None, "École"), (5, prose("long", 200_000)[-90:]), (6, "again " * 12)]
    rows = [
        (size, "so, " + ";".join(passage[5 : 5 + size]) + "!")
        for size in (9, 10, 11, 35)
    ]
    rows += make_edge_case_rows()
    docs_df = add_conflicting_columns(
        documents(spark, rows), "item_id", "n_hit", "found"
    )
    benchmark_df = add_conflicting_columns(
        spark.createDataFrame(items, ITEMS_SCHEMA), "doc_id", "needed"
    )
    result_df = find_contamination(docs_df, benchmark_df)
    assert sort_rows(expand_spans(result_df)) == sort_rows(
        brute_force_contamination(rows, items)
    )


def test_drops_only_contaminated_rows(spark):
    rows = [
        (1, "a leaked answer"),
        (1, "clean"),
        (None, "Leaked answer."),
        (None, None),
    ]
    docs_df = add_conflicting_columns(documents(spark, rows))
    clean_df = drop_contaminated(
        docs_df, spark.createDataFrame([(1, "leaked answer")], ITEMS_SCHEMA)
    )
    assert sort_rows(clean_df) == sort_rows(
        docs_df.filter("text IS NULL OR text = 'clean'")
    )


def test_handles_empty_inputs(spark):
    no_items_df, one_item_df = (
        spark.createDataFrame(items, ITEMS_SCHEMA) for items in ([], [(1, "word")])
    )
    assert find_contamination(documents(spark, []), one_item_df).isEmpty()
    result_df = find_contamination(documents(spark, [(1, "word")]), no_items_df)
    assert result_df.first()[:5] == (1, 1, 0, [], [])
