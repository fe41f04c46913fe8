"""Queries that run the operators on a data folder, with results small enough to compare across runs.

The folder holds ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality),
``benchmark`` (item_id, text) and ``pages`` (page_id, url, html), each as ``<name>.parquet``.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    crc32,
    get,
    length,
    lit,
    sha2,
    sort_array,
    xxhash64,
)

from storepanel.llm import (
    decontamination,
    kd_shards,
    near_duplicates,
    quality_classifier,
    quality_rules,
    sentence_pieces,
    style_tree,
    token_store,
)
from storepanel.sources.scratch import create_scratch_folder

SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"

# Documents have no URL, so source is used as the host and language as the path.
SITE_LEVELS = ("source", "lang")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each page and its length in characters."""
    texts = style_tree.extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def document_shards(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """Assign documents to shards of equal byte size, partitioned by language, source and length.

    A document's size is its text bytes plus 8 bytes for its id. Identical texts are co-located.
    """
    text_bytes = coalesce(col("text").cast("string"), lit("")).cast("binary")
    doc_metadata = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (length(text_bytes).cast("long") + 8).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        xxhash64(text_bytes).alias("text_hash"),
        "lang",
        "source",
    )
    assignments = kd_shards.assign_shards(
        doc_metadata,
        "doc_id",
        "size",
        ["lang", "source", "size"],
        shards=shards,
        together="text_hash",
    )
    return assignments.select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word counts, content ratio and whether it passes the quality rules."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    boilerplate = quality_rules.find_boilerplate_lines(docs)
    model = quality_rules.fit_line_model(docs, labels, stock_lines=boilerplate)
    return quality_rules.evaluate_quality_rules(
        docs, model, stock_lines=boilerplate
    ).withColumn("boilerplate_lines", array_size("boilerplate_lines"))


def duplicate_groups(
    spark: SparkSession, data_dir: str, percent: int = 85
) -> DataFrame:
    """Return each document's near-duplicate group, identified by the group's smallest id."""
    docs = read_table(spark, data_dir, "documents")
    return near_duplicates.find_near_duplicate_groups(docs, percent).drop("row_key")


def site_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality probability, from its own features and source/language priors."""
    docs = read_table(spark, data_dir, "documents")
    classifier = quality_classifier.fit_classifier(
        docs, read_table(spark, data_dir, "labels")
    )
    prior_columns = ("corpus_prior", "host_prior", "path_prior")
    return quality_classifier.score_documents(docs, classifier, SITE_LEVELS).select(
        "doc_id",
        "own_quality",
        *(
            get("site_priors", depth).alias(name)
            for depth, name in enumerate(prior_columns)
        ),
        "quality",
        "kept",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of contaminated words and a digest of the matched benchmark items."""
    contamination = decontamination.find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        array_size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def sentencepiece_round_trip(docs: DataFrame, model_path: str) -> DataFrame:
    """Return each document's SentencePiece ids, with digests of the ids and the decoded text."""
    return sentence_pieces.encode(docs, model_path, round_trip=True).select(
        "doc_id",
        array_size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("text", 256).alias("decoded_sha256"),
        "ids",
    )


def piece_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count and round-trip digests."""
    docs = read_table(spark, data_dir, "documents")
    return sentencepiece_round_trip(
        docs, resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE, tokenizer_dir)
    ).drop("ids")


def stored_tokens(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
    end_id: int = 2,
) -> DataFrame:
    """Write all documents to a token store and read back each one's offset, length and checksum."""
    store_dir = output or create_scratch_folder(spark)
    docs = read_table(spark, data_dir, "documents")
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER_FILE, tokenizer_dir)
    token_store.write_token_store(docs, store_dir, tokenizer_path, end_id)
    stored_docs = token_store.read_documents(spark, store_dir)
    return stored_docs.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )
