"""Test the vectorized text kernels against pure Python reference implementations."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from storepanel.llm.batches import rebatch_by_size
from storepanel.llm.shingles import ShingleSets, required_band_count
from storepanel.llm.text_shape import Lines
from storepanel.llm.words import Words
from tests.llm.corpus import make_words

TEXT_FRAGMENTS = ["a", "A", "é", "b#", "\0", "abcdefgh", " ", " ", "\n", "\r", "\x1c"]
TEXT_STRATEGY = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=60).map("".join)
TEXT_LIST_STRATEGY = st.lists(st.none() | TEXT_STRATEGY, max_size=6)

no_deadline = settings(deadline=None, database=None)


def split(text):
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


@no_deadline
@given(TEXT_LIST_STRATEGY)
def test_word_hashes_match_only_for_equal_words(texts):
    actual = Words(pa.array(texts, pa.string()))
    expected = [word for text in texts for word in split(text)]
    assert actual.counts.tolist() == [len(split(text)) for text in texts]
    assert (
        len(set(zip(expected, actual.hashes)))
        == len(set(expected))
        == len(set(actual.hashes))
    )


@no_deadline
@given(TEXT_LIST_STRATEGY)
def test_line_totals_match_document_counts(texts):
    totals = Lines(pa.array(texts, pa.string())).totals()
    for doc_index, text in enumerate(texts):
        words = split(text)
        lines = [line for line in (text or "").split("\n") if split(line)]
        trigrams = list(zip(words, words[1:], words[2:]))
        trigram_counts = Counter(trigrams)
        repeat_starts = [
            i for i, trigram in enumerate(trigrams) if trigram_counts[trigram] > 1
        ]
        expected = {
            "words": len(words),
            "chars": len("".join(words)),
            "symbols": (text or "").count("#"),
            "repeated_lines": len(lines) - len(set(lines)),
            "repeated_words": len(
                {i + offset for i in repeat_starts for offset in range(3)}
            ),
        }
        assert {name: totals[name][doc_index] for name in expected} == expected


@no_deadline
@given(TEXT_LIST_STRATEGY.filter(len))
def test_shingle_sizes_overlaps_and_digests_match_python_sets(texts):
    shingle_sets = ShingleSets(pa.array(texts, pa.string()), 3)
    lowercase_docs = [split((text or "").replace("A", "a")) for text in texts]
    expected_sets = [
        {tuple(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))}
        for words in lowercase_docs
    ]
    doc_indices = np.arange(len(texts))
    overlaps = shingle_sets.overlaps(doc_indices, doc_indices)
    digests = shingle_sets.digests()
    assert shingle_sets.sizes.tolist() == list(map(len, expected_sets))
    for i in doc_indices:
        for j in doc_indices[:i]:
            assert overlaps[i, j] == len(expected_sets[i] & expected_sets[j])
            assert (digests[i] == digests[j]).all() == (
                expected_sets[i] == expected_sets[j]
            )


def test_min_max_hash_has_lower_variance_than_minhash_of_equal_length():
    texts = [" ".join(f"w{i}" for i in range(start, start + 3)) for start in (0, 1)]
    signatures = ShingleSets(pa.array(texts), 1).signatures(20_000)
    matches = signatures[..., 0] == signatures[..., 1]
    assert matches.mean(axis=1) == pytest.approx([0.5, 0.5], abs=0.015)
    assert matches.mean(axis=0).var() < 0.8 * 0.5 * 0.5 / 2


def test_lsh_band_collision_rate_matches_expected_probability():
    texts = []
    for seed in range(300):
        words = [f"{word}{i}" for i, word in enumerate(make_words(seed, 100))]
        texts += [" ".join(words[:90]), " ".join(words[10:])]
    keys = ShingleSets(pa.array(texts), 1).band_keys(
        required_band_count(80, 6, 1e-6), 6
    )
    collisions = keys[0::2] == keys[1::2]
    assert collisions.mean() == pytest.approx(0.8**6, abs=0.015)
    assert collisions.any(axis=1).all()


def test_rebatch_limits_batch_size_and_preserves_order():
    texts = ["x" * size for size in (0, 900, 5_000, 10, 10, 700, 700, 0)]
    batches = [
        pa.record_batch({"text": chunk}) for chunk in (texts[:3], texts[3:4], texts[4:])
    ]
    groups = [
        batch["text"].to_pylist() for batch in rebatch_by_size(batches, "text", 1_000)
    ]
    assert [text for group in groups for text in group] == texts
    assert all(len("".join(group[:-1])) < 2_000 for group in groups)
