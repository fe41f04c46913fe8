import subprocess
import sys

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import cloudpickle
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from storepanel.llm import batches, queries
from storepanel.llm.shingles import ShingleSets
from storepanel.sources.scratch import materialize
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    sort_rows,
    menu,
    prose,
    add_conflicting_columns,
)

LEAKED_BENCHMARK_TEXT = prose("benchmark", 20)


def write_corpus(data_dir, rows):
    """Write the documents, labels for IDs 0-99 (even IDs are high quality) and one benchmark item."""
    docs = pa.Table.from_pylist(
        [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in rows], DOCUMENTS_SCHEMA
    )
    labels = pa.table({"doc_id": range(100), "quality": [1, 0] * 50})
    benchmark = pa.table({"item_id": [1], "text": [LEAKED_BENCHMARK_TEXT]})
    for name, table in {
        "documents": docs,
        "labels": labels,
        "benchmark": benchmark,
    }.items():
        pq.write_table(table, f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_each_stage_drops_only_expected_rows(spark, tmp_path):
    rows = [
        (i, (prose, menu)[i % 2](i, 120), "en", f"site {i % 5}") for i in range(100)
    ]
    rows += [
        (100, None),
        (101, prose("short", 30)),
        (102, rows[0][1]),
        (103, f"{rows[2][1]} One more line."),
        rows[4],
        (104, f"{prose('leaky')} {LEAKED_BENCHMARK_TEXT}", "en", "site 0"),
        (None, prose("no id")),
    ]
    data_dir = write_corpus(tmp_path, rows)
    docs_df = add_conflicting_columns(
        queries.read_table(spark, data_dir, "documents"), "kept", "ids"
    )
    clean_ids = [*range(0, 100, 2), None]
    expected_ids = {
        "quality_rules": [*clean_ids, 102, 103, 4, 104],
        "quality_classifier": [*clean_ids, 102, 103, 4, 104],
        "near_duplicates": [*clean_ids, 104],
        "decontamination": clean_ids,
        "sentence_pieces": clean_ids,
    }
    input_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, data_dir))
        assert sort_rows(docs_df.select("doc_id")) == sort_rows(
            [doc_id] for doc_id in expected_ids[name]
        )

    tokenizer = SentencePieceProcessor(
        model_file=queries.resolve_tokenizer_path(queries.SENTENCEPIECE_MODEL_FILE)
    )
    texts = {row[0]: row[1] for row in rows}
    assert all(
        tokenizer.decode(row.ids) == texts[row.doc_id] for row in docs_df.collect()
    )


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_arrow_batch_size_is_bounded_for_long_texts(spark, tmp_path, monkeypatch, name):
    def checked_sizes(column, original_sizes=batches._sizes):
        if column.nbytes > 5 * 2**20:
            raise MemoryError(f"A batch of {column.nbytes} bytes")
        return original_sizes(column)

    monkeypatch.setattr(batches, "_sizes", checked_sizes)
    rows = [(i, prose(i, 120) + " " * 200_000, "en", "site") for i in range(0, 100, 2)]
    session = spark.newSession()
    data_dir = write_corpus(tmp_path, rows)
    docs_df = queries.read_table(session, data_dir, "documents")
    result_df = dict(corpus_pipeline.STAGES)[name](session, docs_df, data_dir)
    assert sort_rows(result_df.select("doc_id")) == sort_rows(row[:1] for row in rows)


def test_handles_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).isEmpty()


def test_executors_do_not_need_package_installed():
    unpickle_script = "import pickle, sys; sys.modules['storepanel'] = None; pickle.load(sys.stdin.buffer)"
    payload = cloudpickle.dumps(ShingleSets)
    subprocess.run(
        [sys.executable, "-c", unpickle_script], input=payload, check=True, timeout=120
    )
