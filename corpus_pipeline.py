"""Pipeline that turns raw documents into the token IDs of a clean training corpus.

Each stage takes a SparkSession, the previous stage's output and the data directory. Both quality
models are trained on that directory's unfiltered labelled documents, including low-quality ones.
"""

from pyspark.sql import DataFrame, SparkSession

from storepanel.llm import (
    decontamination,
    near_duplicates,
    quality_classifier,
    quality_rules,
)
from storepanel.llm.queries import (
    SENTENCEPIECE_MODEL_FILE,
    SITE_LEVELS,
    sentencepiece_round_trip,
    read_table,
    resolve_tokenizer_path,
)
from storepanel.sources.scratch import materialize


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or mostly boilerplate."""
    corpus, labels = _read_docs_and_labels(spark, sf_dir)
    boilerplate_lines = quality_rules.find_boilerplate_lines(corpus)
    model = quality_rules.fit_line_model(corpus, labels, stock_lines=boilerplate_lines)
    if not docs.sameSemantics(corpus):
        boilerplate_lines = quality_rules.find_boilerplate_lines(docs)
    return quality_rules.filter_by_quality_rules(
        docs, model, stock_lines=boilerplate_lines
    )


def apply_quality_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents classified as low quality based on their structure and source site."""
    classifier = quality_classifier.fit_classifier(
        *_read_docs_and_labels(spark, sf_dir)
    )
    return quality_classifier.filter_by_quality_score(docs, classifier, SITE_LEVELS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their 5-word shingles, keeping the smallest ID."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item's word 10-gram, or an entire shorter item."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's SentencePiece IDs, with hashes of the IDs and the decoded text."""
    return sentencepiece_round_trip(
        docs, resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE)
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("quality_classifier", apply_quality_classifier),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("sentence_pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet.

    The first stage drops null, empty and short texts, and duplicate rows are kept only once. Nulls
    in other columns never drop a row, extra columns are passed through to the last stage, and
    empty input produces empty output.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _read_docs_and_labels(
    spark: SparkSession, sf_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
