"""Vectorized word splitting for batches of texts, as NumPy arrays of offsets and 64-bit hashes.

Words and n-grams are compared by hash. The collision probability is about 1 in 10^19 per
comparison.
"""

import numpy as np
import pyarrow as pa

from storepanel.llm.batches import lengths_to_offsets, concat_ranges

# Lookup tables that flag the bytes that are part of a word. Non-ASCII bytes always are.
NON_WHITESPACE_TABLE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC_TABLE = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))

# The constants of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_FACTORS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Words:
    """The words in a batch of texts. Null texts are treated as empty.

    ``data`` holds the UTF-8 bytes of the texts, each followed by a newline, and text ``i`` begins
    at ``text_starts[i]``. Its words are the slice ``offsets[i]:offsets[i + 1]`` of ``starts`` and
    ``hashes``.
    """

    def __init__(
        self,
        texts: pa.Array,
        word_byte_table: bytes = NON_WHITESPACE_TABLE,
        lower: bool = False,
    ):
        encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        data = b"\n".join([*encoded, b""])
        self.data = data.lower() if lower else data
        self.text_starts = lengths_to_offsets(
            np.array([len(text) + 1 for text in encoded], np.int64)
        )

        is_word_byte = np.frombuffer(
            b"\0" + self.data.translate(word_byte_table), np.bool_
        )
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        self.starts = boundaries[0::2].copy()
        self.hashes = span_hashes(self.data, self.starts, boundaries[1::2])
        self.offsets = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.offsets)

    def text_of_word(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def window_starts(self, size: int) -> np.ndarray:
        """Return the start index of every window of ``size`` consecutive words within a single text."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.counts - size + 1, 0))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which each output bit depends on all input bits."""
    values = values ^ (values >> np.uint64(30))
    values *= MIX_FACTORS[0]
    values ^= values >> np.uint64(27)
    values *= MIX_FACTORS[1]
    values ^= values >> np.uint64(31)
    return values


def span_hashes(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each span of ``data``, reading it in 8-byte blocks."""
    blocks_by_offset = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    lengths = ends - starts
    hash_sums = mix64(blocks_by_offset[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)])

    long_spans = np.flatnonzero(lengths > 8)
    extra_block_counts = (lengths[long_spans] - 1) >> 3
    block_indices = concat_ranges(np.ones_like(extra_block_counts), extra_block_counts)
    remaining_bytes = (
        np.repeat(lengths[long_spans], extra_block_counts) - 8 * block_indices
    )
    blocks = (
        blocks_by_offset[
            np.repeat(starts[long_spans], extra_block_counts) + 8 * block_indices
        ]
        & LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
    )
    blocks += block_indices.view(np.uint64) * GOLDEN_GAMMA
    hash_sums[long_spans] += np.add.reduceat(
        mix64(blocks), lengths_to_offsets(extra_block_counts)[:-1]
    )
    return mix64(hash_sums + lengths.view(np.uint64) * GOLDEN_GAMMA)


def ngram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash the n-gram of ``size`` hashes starting at each position, zero-padding past the end."""
    padded = np.concatenate([hashes, np.zeros(size, np.uint64)])
    combined = hashes.copy()
    for offset in range(1, size):
        combined *= GOLDEN_GAMMA
        combined += padded[offset : offset + len(hashes)]
    return mix64(combined)
