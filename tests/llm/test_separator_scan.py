import numpy as np
import pytest

from storepanel.llm.separator_scan import summarize_files, scan_documents
from tests.llm.corpus import sort_rows

# This ID's byte pattern also appears, unaligned, across the boundary between token IDs 256 and 0.
SEPARATOR_TOKEN_ID = 1


def scan_sequentially(path, token_ids):
    doc_index = start = 0
    for position, token in enumerate(token_ids, start=1):
        if token == SEPARATOR_TOKEN_ID or position == len(token_ids):
            yield path, doc_index, start, position - start, token == SEPARATOR_TOKEN_ID
            doc_index, start = doc_index + 1, position


@pytest.mark.parametrize(
    ("dtype", "block_tokens"), [("<u2", 1), ("<u2", 16), (">u4", 1 << 22)]
)
def test_merges_documents_across_block_boundaries(
    spark, tmp_path, without_broadcasts, dtype, block_tokens
):
    rng = np.random.default_rng(1)
    files = {
        "random 100%.bin": rng.integers(0, 12, 500).tolist(),
        "long.bin": [5] * 300 + [SEPARATOR_TOKEN_ID] + [256, 0] * 40,
        "at_borders.bin": ([5] * 15 + [SEPARATOR_TOKEN_ID]) * 3
        + [SEPARATOR_TOKEN_ID]
        + [5] * 15,
        "only_separators.bin": [SEPARATOR_TOKEN_ID] * 20,
        "no_separator.bin": [5] * 32,
        "empty.bin": [],
    }
    expected = []
    for name, token_ids in files.items():
        np.array(token_ids, dtype).tofile(tmp_path / name)
        expected += scan_sequentially(f"file:{tmp_path}/{name}", token_ids)

    paths = [str(tmp_path), f"{tmp_path}/long.bin"]
    result_df = scan_documents(spark, paths, SEPARATOR_TOKEN_ID, dtype, block_tokens)
    assert sort_rows(result_df) == sort_rows(expected)
    summary_df = (
        summarize_files(result_df).filter("path LIKE '%/long.bin'").drop("path")
    )
    assert sort_rows(summary_df) == [(2, 381, 301)]


def test_returns_no_rows_without_input_files(spark, tmp_path):
    assert scan_documents(spark, str(tmp_path), SEPARATOR_TOKEN_ID).isEmpty()
    assert scan_documents(spark, [], SEPARATOR_TOKEN_ID).isEmpty()


def test_rejects_file_truncated_mid_token(spark, tmp_path):
    (tmp_path / "torn.bin").write_bytes(bytes(5))
    with pytest.raises(ValueError, match="torn.bin"):
        scan_documents(spark, str(tmp_path), SEPARATOR_TOKEN_ID)
