"""Document quality filtering based on the share of content versus boilerplate lines.

A linear-chain conditional random field (CRF) labels the lines, so short or unusual lines are
classified in the context of their neighbours. One feature is whether the line recurs across the
corpus, which is determined by counting the hashes of all lines.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    floor,
    inline,
    lit,
    struct,
    xxhash64,
)

from storepanel.llm.batches import (
    to_list_array,
    batch_udf,
    lengths_to_offsets,
    matrix_to_list_array,
)
from storepanel.llm.documents import doc_id, sample_labelled_docs, sanitize_text
from storepanel.llm.linear_models import LinearChainCRF, fit_crf, viterbi
from storepanel.llm.text_shape import FEATURE_NAMES, Lines, shape_features
from storepanel.operators.joins import fits_broadcast, skew_aware_join
from storepanel.session import limit_arrow_batch_size
from storepanel.sources.scratch import materialize

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MIN_CONTENT_SHARE = 0.5

# Consecutive lines per training sequence. This bounds training cost regardless of text length.
LINES_PER_SEQUENCE = 32

# A line found in at least this many documents is boilerplate, such as a header, footer or notice.
BOILERPLATE_MIN_DOCUMENTS = 3

DISTINCT_LINES_SCHEMA = "total long, lines array<struct<hash: long, chars: long>>"
VERDICT_SCHEMA = """n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    base_failed boolean, kept boolean, content_share double, boilerplate_lines array<int>"""


def find_boilerplate_lines(docs: DataFrame) -> DataFrame:
    """Materialize the ``hash`` of each line, of any length, that occurs in at least three documents.

    Lines of heavily duplicated documents also recur, but make up most of those documents' text. A
    line is excluded if over half of its documents are such copies. Duplicate rows count once.
    """
    limit_arrow_batch_size(docs.sparkSession)
    distinct_lines_udf = batch_udf(_extract_distinct_lines, DISTINCT_LINES_SCHEMA)
    doc_hash = xxhash64(doc_id(), sanitize_text()).alias("document")
    parsed_docs = docs.select(
        doc_hash, distinct_lines_udf(sanitize_text()).alias("text")
    )
    distinct_docs = materialize(
        parsed_docs.select("document", "text.*").dropDuplicates(["document"])
    )
    lines = distinct_docs.select("document", "total", inline("lines"))

    frequent_hashes = (
        lines.groupBy("hash").count().where(col("count") >= BOILERPLATE_MIN_DOCUMENTS)
    )
    shared_lines = skew_aware_join(
        lines,
        materialize(frequent_hashes.select("hash")),
        ["hash"],
        spread_by=["document"],
    )
    per_document = shared_lines.groupBy("document", "total").agg(
        (2 * F.sum("chars") > col("total")).alias("is_copy"),
        collect_list("hash").alias("hashes"),
    )
    return materialize(
        per_document.select("is_copy", explode("hashes").alias("hash"))
        .groupBy("hash")
        .agg((2 * count_if("is_copy") > count("*")).alias("in_copies"))
        .where("NOT in_copies")
        .select("hash")
    )


def fit_line_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 2_000,
    max_lines: int = 50_000,
    stock_lines: DataFrame | None = None,
) -> LinearChainCRF:
    """Train the line classifier on at most ``max_lines`` lines from ``max_documents`` labelled texts.

    ``labels`` holds document-level labels (``doc_id``, ``quality`` of 0 or 1). All lines of a bad
    document are labelled boilerplate, as are the lines of a good one that appear in ``stock_lines``.
    ``stock_lines`` is the output of :func:`find_boilerplate_lines`, computed by default over all
    ``docs``, labelled or not. Without usable labels, the model classifies every line as content.
    """
    limit_arrow_batch_size(docs.sparkSession)
    stock_lines = find_boilerplate_lines(docs) if stock_lines is None else stock_lines
    training_lines_udf = batch_udf(
        _extract_training_lines,
        "lines array<struct<place: long, hash: long, chars: long, features: array<double>>>",
    )
    sample = sample_labelled_docs(docs, labels, max_documents).select(
        xxhash64("doc_id", "text", "good").alias("document"),
        "good",
        inline(training_lines_udf("text")["lines"]),
    )
    sequences = sample.withColumn(
        "run", xxhash64("document", floor(col("place") / LINES_PER_SEQUENCE))
    )
    lines = materialize(sequences.orderBy("run", "place").limit(max_lines))
    flagged = skew_aware_join(
        lines, stock_lines.withColumn("stock", lit(True)), ["hash"], "left", ["run"]
    )
    training_pdf = flagged.fillna({"stock": False}).toArrow().to_pandas()
    return _fit_on_lines(
        training_pdf.drop_duplicates(["run", "place"]).sort_values(["run", "place"])
    )


def evaluate_quality_rules(
    docs: DataFrame,
    model: LinearChainCRF,
    min_content_share: float = MIN_CONTENT_SHARE,
    stock_lines: DataFrame | None = None,
) -> DataFrame:
    """Return the ``doc_id``, quality metrics and filter result for each row of ``docs``.

    Words are delimited by ASCII whitespace. ``word_chars`` counts their characters, ``n_symbols``
    the characters in ``#*$%&|<>``, ``n_dup_lines`` the non-blank lines that duplicate an earlier
    line, and ``n_repeat_words`` the words in trigrams that occur more than once in the text.
    ``base_failed`` flags texts with fewer than 50 words or with over half of them repeated. Any other
    text is ``kept`` if its ``content_share``, in word characters, is at least ``min_content_share``.
    ``boilerplate_lines`` lists the zero-based numbers of non-content lines; ties go to content.
    ``stock_lines`` is the output of :func:`find_boilerplate_lines`, computed from ``docs`` by default.

    Null and empty texts fail, with all counts and the share set to 0. Long texts are not truncated.
    Null ids and duplicate rows pass through.
    """
    evaluated = _with_verdict(
        docs.select(doc_id(), "text"), model, min_content_share, stock_lines
    )
    return evaluated.select("row.doc_id", "verdict.*")


def filter_by_quality_rules(
    docs: DataFrame,
    model: LinearChainCRF,
    min_content_share: float = MIN_CONTENT_SHARE,
    stock_lines: DataFrame | None = None,
) -> DataFrame:
    """Return the rows of ``docs`` that pass :func:`evaluate_quality_rules`, unchanged."""
    evaluated = _with_verdict(docs, model, min_content_share, stock_lines)
    return evaluated.where("verdict.kept").select("row.*")


def _with_verdict(
    docs: DataFrame,
    model: LinearChainCRF,
    min_content_share: float,
    stock_lines: DataFrame | None,
) -> DataFrame:
    """Return each ``row`` with its ``verdict``. Joins ``stock_lines`` if it is too large to broadcast."""
    limit_arrow_batch_size(docs.sparkSession)
    stock_lines = find_boilerplate_lines(docs) if stock_lines is None else stock_lines
    rows = docs.select(struct("*").alias("row"))
    text = sanitize_text("row.text")
    evaluate = _make_rule_evaluator(model, min_content_share)

    if fits_broadcast(stock_lines):
        hashes = np.sort(stock_lines.toArrow()["hash"].to_numpy())
        broadcast_hashes = docs.sparkSession.sparkContext.broadcast(hashes)
        verdict_udf = batch_udf(
            lambda texts: evaluate(texts, broadcast_hashes.value), VERDICT_SCHEMA
        )
        return rows.withColumn("verdict", verdict_udf(text))

    def evaluate_joined(texts: pa.Array, hashes: pa.Array) -> dict:
        return evaluate(texts, np.unique(hashes.flatten().to_numpy()))

    rows = rows.withColumn("text_hash", xxhash64(text))
    line_hashes = batch_udf(_extract_distinct_lines, DISTINCT_LINES_SCHEMA)(text)[
        "lines"
    ]["hash"]
    lines = materialize(rows.select("text_hash", explode(line_hashes).alias("hash")))
    boilerplate_by_text = (
        skew_aware_join(lines, stock_lines, ["hash"], "left_semi")
        .groupBy("text_hash")
        .agg(collect_set("hash").alias("stock"))
    )
    joined = skew_aware_join(
        rows,
        materialize(boilerplate_by_text),
        ["text_hash"],
        "left",
        may_broadcast=False,
    )
    return joined.withColumn(
        "verdict", batch_udf(evaluate_joined, VERDICT_SCHEMA)(text, "stock")
    )


def _make_rule_evaluator(
    model: LinearChainCRF, min_content_share: float
) -> Callable[[pa.Array, np.ndarray], dict]:
    def evaluate(texts: pa.Array, sorted_boilerplate: np.ndarray) -> dict:
        lines = Lines(texts)
        totals = lines.totals()
        hashes = lines.hashes.view(np.int64)
        is_known_boilerplate = sorted_boilerplate.searchsorted(
            hashes, "right"
        ) > sorted_boilerplate.searchsorted(hashes)
        features = _line_features(
            shape_features(lines.counts), lines.counts["chars"], is_known_boilerplate
        )
        is_content = viterbi(model, features, lines.offsets)
        content_share = lines.per_text(lines.counts["chars"] * is_content) / np.maximum(
            totals["chars"], 1
        )
        is_repetitive = (
            100 * totals["repeated_words"] > MAX_REPEATED_PERCENT * totals["words"]
        )
        base_failed = (totals["words"] < MIN_WORDS) | is_repetitive
        return {
            "n_words": totals["words"],
            "word_chars": totals["chars"],
            "n_symbols": totals["symbols"],
            "n_dup_lines": totals["repeated_lines"],
            "n_repeat_words": totals["repeated_words"],
            "base_failed": base_failed,
            "kept": ~base_failed & (content_share >= min_content_share),
            "content_share": content_share,
            "boilerplate_lines": to_list_array(
                lines.numbers[~is_content],
                lengths_to_offsets(lines.per_text(~is_content)),
            ),
        }

    return evaluate


def _line_features(
    shape_matrix: np.ndarray, char_counts: np.ndarray, is_known_boilerplate: np.ndarray
) -> np.ndarray:
    """Build CRF features, weighted by length so neighbours cannot easily override a long line's label."""
    length_weight = (char_counts[:, None] / 100) ** 0.25
    return np.column_stack([shape_matrix * length_weight, is_known_boilerplate])


def _extract_distinct_lines(texts: pa.Array) -> dict:
    """Count the word characters of each text, in total and per distinct line hash."""
    lines = Lines(texts)
    hashes = lines.hashes.view(np.int64)
    char_counts = lines.counts["chars"]
    is_first = ~lines.counts["repeated_lines"]
    # The sort is stable, so a line's first occurrence in a text directly precedes its duplicates.
    order = np.lexsort(
        (hashes, np.repeat(np.arange(len(texts)), np.diff(lines.offsets)))
    )
    group_starts = np.flatnonzero(is_first[order])
    fields = {
        "hash": hashes[order][group_starts],
        "chars": np.add.reduceat(char_counts[order], group_starts),
    }
    distinct_lines = pa.record_batch(fields).to_struct_array()
    return {
        "total": lines.per_text(char_counts),
        "lines": to_list_array(
            distinct_lines, lengths_to_offsets(lines.per_text(is_first))
        ),
    }


def _extract_training_lines(texts: pa.Array) -> dict:
    lines = Lines(texts)
    start_offsets = np.repeat(lines.offsets[:-1], np.diff(lines.offsets))
    fields = {
        "place": np.arange(len(start_offsets)) - start_offsets,
        "hash": lines.hashes.view(np.int64),
        "chars": lines.counts["chars"],
        "features": matrix_to_list_array(shape_features(lines.counts)),
    }
    return {
        "lines": to_list_array(pa.record_batch(fields).to_struct_array(), lines.offsets)
    }


def _fit_on_lines(lines: pd.DataFrame) -> LinearChainCRF:
    """Fit the CRF on lines from :func:`_extract_training_lines`, sorted by ``run`` and ``place``."""
    shape_matrix = np.array(lines["features"].tolist()).reshape(-1, len(FEATURE_NAMES))
    return fit_crf(
        _line_features(
            shape_matrix, lines["chars"].to_numpy(), lines["stock"].to_numpy()
        ),
        (lines["good"] & ~lines["stock"]).to_numpy(np.int64),
        lengths_to_offsets(lines.groupby("run").size().to_numpy()),
    )
