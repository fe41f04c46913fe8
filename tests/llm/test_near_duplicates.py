import random
import re

import pytest

from storepanel.llm import near_duplicates, queries
from storepanel.llm.components import connected_components
from storepanel.llm.definitions import sql_definition
from storepanel.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.corpus import (
    sort_rows,
    documents,
    make_edge_case_rows,
    run_duckdb_query,
    add_conflicting_columns,
    make_words,
)
from tests.support import assert_same_rows


def find_connected_components(nodes, has_edge):
    """Group ``nodes`` into connected components using the ``has_edge`` predicate."""
    components = []
    for node in nodes:
        adjacent = [
            component
            for component in components
            if any(has_edge(node, other) for other in component)
        ]
        components = [
            component for component in components if component not in adjacent
        ] + [sum(adjacent, [node])]
    return components


def brute_force_near_duplicates(rows, threshold_percent):
    shingle_sets = []
    for _, text in rows:
        words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
        shingle_sets.append(
            {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}
        )

    def meets_jaccard_threshold(i, j):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        return overlap and 100 * overlap >= threshold_percent * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        )

    result = []
    for component in find_connected_components(
        range(len(rows)), meets_jaccard_threshold
    ):
        min_doc_id = min(
            (rows[i][0] for i in component if rows[i][0] is not None), default=None
        )
        result += [
            (rows[i][0], len(shingle_sets[i]), min_doc_id, rows[i][0] == min_doc_id)
            for i in component
        ]
    return sort_rows(result)


def make_near_threshold_texts():
    """Return (doc_id, text) rows with Jaccard similarities on both sides of the threshold."""
    rng = random.Random(2)
    original = make_words("original", 200)
    chain_words = make_words("drift", 900)
    boundary_words = make_words("ladder", 104)
    texts = [original] * 30
    for _ in range(60):
        edited = list(original)
        for _ in range(rng.randint(1, 7)):
            edited[rng.randrange(0, 200, 10)] = rng.choice(["this", "that"])
        texts.append(edited)
    texts += [chain_words[start : start + 150] for start in range(0, 700, 10)]
    texts += [
        boundary_words,
        boundary_words[:89],
        make_words("rung", 104),
        make_words("rung", 88),
    ]
    texts += [
        ["two", "words"],
        ["words", "two"],
        ["again"] * 5,
        ["ÉCOLE"],
        ["École"],
        ["école"],
    ]
    rng.shuffle(texts)
    return [(doc_id, " ".join(text)) for doc_id, text in enumerate(texts)]


def test_duplicate_groups_match_sql_definition(spark, medium_dir):
    expected = run_duckdb_query(medium_dir, sql_definition("duplicate_groups"))
    assert_same_rows(queries.duplicate_groups(spark, medium_dir), expected)


def test_chains_clusters_and_edge_cases_match_brute_force_with_small_blocks(
    spark, without_broadcasts, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 6_000)
    rows = make_near_threshold_texts() + make_edge_case_rows()
    docs_df = add_conflicting_columns(
        documents(spark, rows), "component_id", "bands", "kept"
    )
    assert sort_rows(
        find_near_duplicate_groups(docs_df, 85).drop("row_key")
    ) == brute_force_near_duplicates(rows, 85)


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text = " ".join(make_words(1, 100))
    rows = [
        (5, text),
        (3, f"{text} more"),
        (3, f"{text} more"),
        (7, None),
        (8, None),
        (None, text),
    ]
    docs_df = add_conflicting_columns(documents(spark, rows))
    assert sort_rows(drop_near_duplicates(docs_df)) == sort_rows(
        docs_df.filter("doc_id != 5").distinct()
    )


def test_handles_empty_input(spark):
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()


def test_rejects_invalid_similarity_threshold(spark):
    with pytest.raises(ValueError, match="similarity"):
        find_near_duplicate_groups(documents(spark, []), percent=0)


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(5)
    path = rng.sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *((250, leaf) for leaf in range(200, 300)),
        (7, 7),
        (900, 900),
    ]
    edges += [(rng.randrange(300, 600), rng.randrange(300, 600)) for _ in range(200)]
    undirected_edges = {*edges, *((dst, src) for src, dst in edges)}
    components = find_connected_components(
        range(600), lambda *pair: pair in undirected_edges
    )
    expected = [
        (node, min(component))
        for component in components
        for node in component
        if node != min(component)
    ]
    assert sort_rows(connected_components(spark.createDataFrame(edges))) == sort_rows(
        expected
    )
