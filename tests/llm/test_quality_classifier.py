import random

import pytest
from pyspark.sql.functions import col

from storepanel.llm import queries
from storepanel.llm.quality_classifier import (
    fit_classifier,
    filter_by_quality_score,
    score_documents,
    url_levels,
)
from tests.llm.corpus import (
    sort_rows,
    documents,
    menu,
    make_edge_case_rows,
    prose,
    add_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, quality int"
GROUP_COLUMNS = ("source", "lang")


@pytest.fixture(scope="module")
def classifier(spark):
    rows = [(doc_id, (menu, prose)[doc_id % 2](doc_id)) for doc_id in range(400)]
    labels_df = spark.createDataFrame(
        [(doc_id, doc_id % 2) for doc_id, _ in rows], LABELS_SCHEMA
    )
    return fit_classifier(documents(spark, rows), labels_df)


def test_held_out_predictions_match_labels(spark, medium_dir):
    docs_df, labels_df = (
        queries.read_table(spark, medium_dir, name) for name in ("documents", "labels")
    )
    is_train = col("doc_id") % 2 == 0
    scored_df = score_documents(
        docs_df, fit_classifier(docs_df, labels_df.where(is_train), 150), GROUP_COLUMNS
    )
    held_out = (
        scored_df.select("doc_id", "kept")
        .join(labels_df.where(~is_train), "doc_id")
        .toPandas()
    )
    assert held_out.kept[held_out.quality == 1].mean() >= 0.98
    assert held_out.kept[held_out.quality == 0].mean() <= 0.1


def test_prior_shrinkage_recovers_true_strength(spark, classifier, without_broadcasts):
    rng, true_strength, rows = random.Random(1), 8, []
    good_text = prose("good", 40)
    bad_text = menu("bad", 40)
    for host in range(300):
        good_rate = rng.betavariate(0.7 * true_strength, 0.3 * true_strength)
        for _ in range(4_000 if host == 0 else rng.choice([2, 50])):
            text = good_text if rng.random() < good_rate else bad_text
            rows.append((len(rows), text, rng.choice("ab"), f"host{host}"))
    scored = (
        score_documents(documents(spark, rows), classifier, GROUP_COLUMNS)
        .sort("doc_id")
        .toPandas()
    )
    global_prior, host_prior, path_prior = (
        scored.site_priors.str[depth] for depth in range(3)
    )

    by_host = scored.own_quality.groupby([row[3] for row in rows])
    peer_count = by_host.transform("size") - 1
    peer_sum = by_host.transform("sum") - scored.own_quality
    implied_strength = (peer_sum - peer_count * host_prior) / (
        host_prior - global_prior
    )
    assert implied_strength.to_numpy() == pytest.approx(implied_strength[0], rel=1e-4)
    assert implied_strength[0] == pytest.approx(true_strength, rel=0.5)
    # All paths on a host share one distribution, so the path prior stays close to the host prior.
    assert (path_prior - host_prior).abs().max() < 0.03


def test_site_prior_shifts_score_of_identical_documents(spark, classifier):
    rows = [
        (0, prose(0), "news", "good"),
        (1, prose(0), "shop", "bad"),
        (2, prose(0), "x", "new"),
    ]
    rows += [(doc_id, prose(doc_id), "news", "good") for doc_id in range(10, 100)]
    rows += [(doc_id, menu(doc_id), "shop", "bad") for doc_id in range(100, 190)]
    scored = (
        score_documents(documents(spark, rows), classifier, GROUP_COLUMNS)
        .sort("doc_id")
        .take(3)
    )
    good_site_doc, bad_site_doc, new_site_doc = scored
    assert (
        good_site_doc.own_quality
        == bad_site_doc.own_quality
        == new_site_doc.own_quality
    )
    assert bad_site_doc.quality < new_site_doc.quality < good_site_doc.quality
    assert new_site_doc.site_priors == pytest.approx([0.5] * 3, abs=0.02)


def test_url_levels_extracts_host_and_top_level_directory(spark):
    urls = [
        "https://A.example.com/news/1?x=/y/",
        "http://b.example.org/page.html",
        "::",
        None,
    ]
    levels_df = spark.createDataFrame([(url,) for url in urls], "url string").select(
        url_levels("url")
    )
    expected = [
        ("a.example.com", "news"),
        ("b.example.org", ""),
        (None, None),
        (None, None),
    ]
    assert sort_rows(levels_df) == sort_rows(expected)


def test_handles_edge_case_rows(spark, classifier):
    rows = [*make_edge_case_rows(), (1, menu(1), "en", None), (2, menu(2), None, "web")]
    docs_df = add_conflicting_columns(
        documents(spark, rows), "quality", "kept", "site", "odds"
    )
    scored = score_documents(docs_df, classifier, GROUP_COLUMNS).collect()
    assert len(scored) == len(rows)
    assert all(
        0 <= row.quality <= 1 and row.kept == (row.quality >= 0.5) for row in scored
    )
    assert len({row.own_quality for row in scored if row.doc_id in (1000, 1001)}) == 1
    filtered_df = filter_by_quality_score(docs_df, classifier, GROUP_COLUMNS)
    assert filtered_df.schema.names == docs_df.schema.names
    assert sort_rows(filtered_df.select("doc_id")) == sort_rows(
        [row.doc_id] for row in scored if row.kept
    )
    assert {None, 2000, 2001} <= {row.doc_id for row in scored if row.kept} - {1, 2}


def test_untrained_classifier_keeps_all_rows_with_neutral_score(spark):
    empty_df = documents(spark, [])
    untrained = fit_classifier(empty_df, spark.createDataFrame([], LABELS_SCHEMA))
    assert score_documents(empty_df, untrained, GROUP_COLUMNS).isEmpty()
    scored_df = score_documents(
        documents(spark, [(1, menu(1)), (2, None)]), untrained, GROUP_COLUMNS
    )
    assert sort_rows(scored_df.select("quality", "kept")) == [(0.5, True)] * 2
