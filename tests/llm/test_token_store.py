import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from storepanel.llm import queries, tokenizing
from storepanel.llm.addressable_codes import CodeFileReader, write_codes
from storepanel.llm.token_store import read_documents, lookup_tokens, write_token_store
from tests.llm.corpus import (
    sort_rows,
    documents,
    make_edge_case_rows,
    prose,
    read_rows,
    add_conflicting_columns,
)


@pytest.fixture(scope="module")
def tokenizer_path():
    return queries.resolve_tokenizer_path(queries.WORD_TOKENIZER_FILE)


@pytest.fixture(scope="module")
def ids_of(tokenizer_path):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def serialize_tokens(ids):
    sink = pa.BufferOutputStream()
    write_codes(sink, ids)
    return sink.getvalue()


class CountingReader:
    def __init__(self, content):
        self.file = pa.BufferReader(content)
        self.bytes_read = 0

    def read_at(self, nbytes, offset):
        self.bytes_read += nbytes
        return self.file.read_at(nbytes, offset)


@pytest.mark.parametrize("distinct", [0, 1, 256, 257, 512, 4096, 4097, 65_536, 70_001])
def test_codes_round_trip_with_full_scan_and_random_access(distinct):
    rng = np.random.default_rng(distinct)
    ids = rng.permutation(
        np.concatenate([np.arange(distinct), np.arange(distinct // 3)]) * 3
    )
    reader = CountingReader(serialize_tokens(ids))
    codes = CodeFileReader(reader)
    assert len(codes) == len(ids)
    assert codes.all_ids().tolist() == ids.tolist()
    for position in [*range(0, len(ids), 37), *range(len(ids))[-3:]]:
        reader.bytes_read = 0
        assert codes[position] == ids[position]
        assert reader.bytes_read <= 4 * 69
    with pytest.raises(IndexError):
        codes[len(ids)]


def test_skewed_ids_compress_below_twelve_bits_per_token():
    ids = 49_000 - np.random.default_rng(0).zipf(1.3, 500_000) % 49_000
    assert 8 * len(serialize_tokens(ids)) < 12 * len(ids)


def test_rejects_invalid_and_truncated_files():
    content = serialize_tokens(np.arange(1000)).to_pybytes()
    with pytest.raises(ValueError, match="Not a file"):
        CodeFileReader(pa.BufferReader(content[1:]))
    with pytest.raises(ValueError, match="cut short"):
        CodeFileReader(pa.BufferReader(content[:-5])).all_ids()


@pytest.mark.parametrize("name", [queries.WORD_TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer_regardless_of_cache_state(
    name, monkeypatch
):
    monkeypatch.setattr(tokenizing, "REMEMBERED_WORDS", 150)
    tokenizer = Tokenizer.from_file(queries.resolve_tokenizer_path(name))
    encoder = tokenizing.Encoder(tokenizer.to_str(), 7)
    edge_case_texts = [
        text
        for _, text in make_edge_case_rows()
        if text is not None and len(text) < 5_000
    ]
    latin_texts = [f"{chr(code)}. a{chr(code)}b, X{chr(code)}" for code in range(0x300)]
    for texts in (
        edge_case_texts,
        [prose(1)],
        [prose(1), prose(2)],
        edge_case_texts,
        [""],
        latin_texts,
    ):
        expected = [
            [*tokenizer.encode(text, add_special_tokens=False).ids, 7] for text in texts
        ]
        ids, lengths = encoder(pa.array(texts))
        assert (ids.tolist(), lengths.tolist()) == (
            sum(expected, []),
            list(map(len, expected)),
        )


def test_checksums_match_reference_tokenizer(spark, sample_dir, ids_of):
    expected, start = [], 0
    for row in sorted(
        read_rows(sample_dir, "documents"), key=lambda row: row["doc_id"]
    ):
        ids = np.array(ids_of(row["text"]), "<u4")
        expected.append((row["doc_id"], start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sort_rows(queries.stored_tokens(spark, sample_dir)) == sort_rows(expected)


def test_edge_case_rows_round_trip_across_multiple_files(
    spark, tmp_path, tokenizer_path, ids_of, without_broadcasts
):
    rows = make_edge_case_rows() + [(-i, prose(i)) for i in range(60)]
    docs_df = add_conflicting_columns(documents(spark, rows), "start", "file", "ids")
    store_dir = f"{tmp_path}/a store 100%"
    write_token_store(docs_df, store_dir, tokenizer_path, 2, file_text_bytes=2_000)
    # Simulate a partial file left behind by a failed task.
    (tmp_path / "a store 100%" / "codes" / "000000-00000-lost.dac").write_bytes(b"half")

    stored_rows = read_documents(spark, store_dir).sort("start").collect()
    doc_tokens = [np.frombuffer(row.ids, "<u4").tolist() for row in stored_rows]
    doc_ids = [row.doc_id for row in stored_rows]
    all_tokens = np.concatenate(doc_tokens)
    assert sort_rows(zip(doc_ids, doc_tokens)) == sort_rows(
        (doc_id, ids_of(text)) for doc_id, text in rows
    )
    assert doc_ids == [None, *sorted(doc_ids[1:])]
    end_offsets = np.cumsum([len(ids) for ids in doc_tokens]).tolist()
    assert [(row.start, row.start + row.n_tokens) for row in stored_rows] == list(
        zip([0, *end_offsets], end_offsets)
    )

    valid_positions = [0, 0, *range(1, len(all_tokens), 997), len(all_tokens) - 1]
    lookup_rows = [
        (position,) for position in (*valid_positions, None, -1, len(all_tokens))
    ]
    result_df = lookup_tokens(
        spark.createDataFrame(lookup_rows, "position long"), store_dir
    )
    assert sort_rows(result_df) == sort_rows(
        (position, int(all_tokens[position])) for position in valid_positions
    )


def test_empty_store_is_readable_and_not_overwritten(spark, tmp_path, tokenizer_path):
    write_token_store(documents(spark, []), str(tmp_path), tokenizer_path, 2)
    assert read_documents(spark, str(tmp_path)).isEmpty()
    with pytest.raises(FileExistsError):
        write_token_store(
            documents(spark, [(1, "word")]), str(tmp_path), tokenizer_path, 2
        )
