"""Document quality scoring from text shape features and site-level priors.

A logistic classifier provides the per-document evidence. Hosts and their paths form a hierarchy of
beta-binomial priors whose strengths are estimated from the corpus: a site with many documents is
dominated by its own data, while a sparse one is shrunk toward its parent level.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    element_at,
    exp,
    lit,
    lower,
    regexp_extract,
    try_divide,
    try_parse_url,
    xxhash64,
)

from storepanel.functions import ColumnOrName, as_column
from storepanel.llm.batches import batch_udf, matrix_to_list_array
from storepanel.llm.documents import (
    doc_id,
    drop_rows_by_key,
    sample_labelled_docs,
    row_key,
    sanitize_text,
)
from storepanel.llm.linear_models import fit_logistic
from storepanel.llm.text_shape import FEATURE_NAMES, Lines, shape_features
from storepanel.operators.joins import skew_aware_join
from storepanel.session import limit_arrow_batch_size
from storepanel.sources.scratch import materialize

# Minimum pseudo-count of a prior, in documents; equal to the strength of a uniform prior.
MIN_PRIOR_STRENGTH = 2.0


class QualityClassifier(NamedTuple):
    """Logistic regression weights and the log odds of a good document in the training sample."""

    weights: np.ndarray
    prior_odds: float


def fit_classifier(
    docs: DataFrame, labels: DataFrame, max_documents: int = 10_000
) -> QualityClassifier:
    """Train on at most ``max_documents`` texts whose ``quality`` in ``labels`` is 0 or 1.

    Without usable labels, the classifier is uninformative and all documents are kept.
    """
    limit_arrow_batch_size(docs.sparkSession)
    features_udf = batch_udf(
        lambda texts: {"row": matrix_to_list_array(_extract_features(texts))},
        "row array<double>",
    )
    sample = (
        sample_labelled_docs(docs, labels, max_documents)
        .select(
            xxhash64("doc_id", "text").alias("order"),
            "good",
            features_udf("text").alias("shape"),
        )
        .orderBy("order", "good")
        .limit(max_documents)
        .toArrow()
    )
    features = sample["shape"].combine_chunks().field("row").flatten().to_numpy()
    targets = sample["good"].to_numpy().astype(np.float64)
    weights = fit_logistic(features.reshape(-1, len(FEATURE_NAMES)), targets)
    return QualityClassifier(
        weights, math.log((targets.sum() + 1) / (len(targets) - targets.sum() + 1))
    )


def url_levels(url: ColumnOrName) -> list[Column]:
    """Return a URL's host and first path directory, for use as ``levels`` in :func:`score_documents`."""
    host, path = (try_parse_url(url, lit(part)) for part in ("HOST", "PATH"))
    return [lower(host), regexp_extract(path, "^/([^/]*)/", 1)]


def score_documents(
    docs: DataFrame,
    classifier: QualityClassifier,
    levels: Sequence[ColumnOrName],
    threshold: float = 0.5,
) -> DataFrame:
    """Estimate the probability that each document is good, returning one row per input row.

    ``levels`` defines the site hierarchy from coarsest to finest, such as host and path.
    ``own_quality`` is the classifier's score. ``site_priors`` holds the leave-one-out priors for the
    corpus and for each level. ``quality`` combines the finest prior with the document's evidence,
    and ``kept`` is true if it is at least ``threshold``. ``doc_id`` and ``row_key`` identify the row.

    Null texts are scored as empty, and long texts are not truncated. Null is treated as a separate
    site at any level. Null ids pass through, and duplicate rows are each counted.
    """
    if not levels:
        raise ValueError("At least one level is needed")
    limit_arrow_batch_size(docs.sparkSession)
    score_udf = batch_udf(
        lambda texts: {
            "odds": (_extract_features(texts) * classifier.weights).sum(axis=1)
        },
        "odds double",
    )
    scored = materialize(
        docs.select(
            doc_id(),
            row_key(),
            array(*(as_column(level).cast("string") for level in levels)).alias("site"),
            score_udf(sanitize_text())["odds"].alias("odds"),
        )
    ).withColumn("own_quality", _sigmoid(col("odds")))

    depths = range(1, len(levels) + 1)
    site_stats = _aggregate_by_site(scored, len(levels))
    corpus_stats = _anova_sums(site_stats, depths)

    own_quality = col("own_quality")
    pseudo_positives = MIN_PRIOR_STRENGTH * _sigmoid(lit(classifier.prior_odds))
    priors = [
        (pseudo_positives + corpus_stats["good"] - own_quality)
        / (MIN_PRIOR_STRENGTH + corpus_stats["docs"] - 1)
    ]
    for depth in depths:
        inverse_strength = _inverse_prior_strength(corpus_stats, depth)
        other_count = col(f"docs_{depth}") - 1
        other_score_sum = col(f"good_{depth}") - own_quality
        priors.append(
            (priors[-1] + inverse_strength * other_score_sum)
            / (1 + inverse_strength * other_count)
        )

    with_priors = skew_aware_join(
        scored, site_stats, ["site"], spread_by=["row_key"]
    ).withColumn("site_priors", array(*priors))
    prior = element_at("site_priors", -1)
    evidence = _sigmoid(col("odds") - classifier.prior_odds)
    posterior = try_divide(
        prior * evidence, prior * evidence + (1 - prior) * (1 - evidence)
    )
    return with_priors.withColumn("quality", coalesce(posterior, own_quality)).select(
        "doc_id",
        "own_quality",
        "site_priors",
        "quality",
        (col("quality") >= threshold).alias("kept"),
        "row_key",
    )


def filter_by_quality_score(
    docs: DataFrame,
    classifier: QualityClassifier,
    levels: Sequence[ColumnOrName],
    threshold: float = 0.5,
) -> DataFrame:
    """Drop the rows of ``docs`` whose id and text match a row rejected by :func:`score_documents`."""
    return drop_rows_by_key(
        docs, score_documents(docs, classifier, levels, threshold).filter("NOT kept")
    )


def _extract_features(texts: pa.Array) -> np.ndarray:
    return shape_features(Lines(texts).totals())


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def _aggregate_by_site(scored: DataFrame, max_depth: int) -> DataFrame:
    """Return one row per leaf site, with the document count and score sum at every level."""
    leaf_stats = materialize(
        scored.groupBy("site").agg(
            count("*").alias("docs"),
            F.sum("own_quality").alias("good"),
            F.sum(col("own_quality") ** 2).alias("squares"),
        )
    )
    site_stats = leaf_stats.withColumns(
        {f"{metric}_{max_depth}": col(metric) for metric in ("docs", "good")}
    )
    for depth in range(1, max_depth):
        ancestor = F.slice("site", 1, depth).alias("ancestor")
        ancestor_stats = leaf_stats.groupBy(ancestor).agg(
            F.sum("docs").alias(f"docs_{depth}"), F.sum("good").alias(f"good_{depth}")
        )
        joined = skew_aware_join(
            site_stats.select("*", ancestor), materialize(ancestor_stats), ["ancestor"]
        )
        site_stats = materialize(joined.drop("ancestor"))
    return site_stats


def _anova_sums(site_stats: DataFrame, depths: range) -> Row:
    """Compute the sums for a nested analysis of variance (ANOVA). Level 0 is the whole corpus."""
    doc_count = col("docs").cast("double")
    aggregates = {
        "docs": F.sum(doc_count),
        "good": F.sum("good"),
        "squares": F.sum("squares"),
        "groups_0": lit(1.0),
        "explained_0": F.sum("good") ** 2 / F.sum(doc_count),
    }
    for depth in depths:
        group_size = col(f"docs_{depth}")
        score_sum = col(f"good_{depth}")
        aggregates[f"groups_{depth}"] = F.round(F.sum(doc_count / group_size))
        aggregates[f"explained_{depth}"] = F.sum(
            doc_count * (score_sum / group_size) ** 2
        )
        aggregates[f"crowding_{depth}"] = (
            F.sum(doc_count * group_size / col(f"docs_{depth - 1}"))
            if depth > 1
            else F.sum(doc_count * group_size) / F.sum(doc_count)
        )
    return (
        site_stats.agg(*(expr.alias(name) for name, expr in aggregates.items()))
        .fillna(0.0)
        .first()
    )


def _inverse_prior_strength(corpus_stats: Row, depth: int) -> float:
    """Estimate the reciprocal of a level's prior strength by the method of moments.

    Returns 0, which falls back to the parent's prior, if sites differ no more than expected by
    chance or are too small to estimate the variance.
    """
    n_docs = corpus_stats["docs"]
    n_groups = corpus_stats[f"groups_{depth}"]
    dof_between = n_groups - corpus_stats[f"groups_{depth - 1}"]
    if dof_between <= 0 or n_docs <= n_groups:
        return 0.0
    mean_square_within = (
        corpus_stats["squares"] - corpus_stats[f"explained_{depth}"]
    ) / (n_docs - n_groups)
    sum_squares_between = (
        corpus_stats[f"explained_{depth}"] - corpus_stats[f"explained_{depth - 1}"]
    )
    variance = (sum_squares_between - dof_between * mean_square_within) / (
        n_docs - corpus_stats[f"crowding_{depth}"]
    )
    if variance <= 0:
        return 0.0
    mean = corpus_stats["good"] / n_docs
    return 1 / max(mean * (1 - mean) / variance - 1, MIN_PRIOR_STRENGTH)
