"""Batch text encoding with the Hugging Face ``tokenizers`` library."""

import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from storepanel.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    broadcast_with_loader,
)

# Limits of the per-worker token id cache: number of words, and characters per word.
REMEMBERED_WORDS = 1_000_000
MAX_CACHED_WORD_LENGTH = 40

# The overhead of a tokenizer call is about the cost of encoding one word, so stems are batched.
STEMS_PER_CALL = 500

# Latin letters followed by an optional period or comma.
PLAIN_WORD_PATTERN = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,]?)")

WHITESPACE_PROBE_TEXT = " Two  words,\tof the\n\nkind that's\r\n12 34 é\x0b- -\x0cend "


class Encoder:
    """Encode texts as token ids, appending ``end_id`` to each and adding no other special tokens.

    A tokenizer that discards whitespace never merges tokens across it, so each distinct word is
    encoded only once, which gives the same ids several times faster. If the tokenizer also
    lowercases, splits off punctuation and uses an end-of-word suffix, "Word," and "word." share
    one cached stem (the lowercased word without its punctuation).
    """

    def __init__(
        self, tokenizer_json: str, end_id: int, special_tokens_as_text: bool = False
    ):
        # Disable tokenizer threads, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = special_tokens_as_text
        self._ending = array("I", [end_id]).tobytes()
        self._known: dict[str, bytes] = {}
        self._marks = {
            punctuation: self._encode(punctuation) for punctuation in ("", ".", ",")
        }

        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self._tokenizer.get_vocab() if suffix else {}
        self._ends_word = np.zeros(max(vocabulary.values(), default=0) + 1, np.bool_)
        self._ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(suffix)
            ]
        ] = True
        self._by_word = self._splits_into(
            WHITESPACE_PROBE_TEXT, WHITESPACE_PROBE_TEXT.split()
        )
        normalizes_to_stems = self._splits_into("Word, ÉTÉ.", ["word", ",", "été", "."])
        self._by_stem = self._by_word and normalizes_to_stems and bool(suffix)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count per text. Texts must not be null."""
        if self._by_word:
            segments = pc.ascii_split_whitespace(texts)
        else:
            segments = to_list_array(texts, np.arange(len(texts) + 1))
        dict_array = segments.flatten().dictionary_encode()
        distinct_segments = dict_array.dictionary.to_numpy(
            zero_copy_only=False
        ).tolist()
        encoded = [*self._recall(distinct_segments, self._encode_parts), self._ending]
        token_counts = np.fromiter(map(len, encoded), np.int64, len(encoded)) // 4
        lookup_table = to_list_array(
            np.frombuffer(b"".join(encoded), np.uint32),
            lengths_to_offsets(token_counts),
        )

        segment_offsets = lengths_to_offsets(segments.value_lengths().to_numpy())
        ids = lookup_table.take(
            np.insert(
                dict_array.indices.to_numpy(), segment_offsets[1:], len(encoded) - 1
            )
        )
        text_offsets = ids.offsets.to_numpy()[
            segment_offsets + np.arange(len(segment_offsets))
        ]
        return ids.values.to_numpy(), np.diff(text_offsets)

    def _recall(
        self, segments: list[str], encode: Callable[[list[str]], Iterable[bytes]]
    ) -> list[bytes]:
        encoded = list(map(self._known.get, segments))
        miss_indices = [index for index, ids in enumerate(encoded) if ids is None]
        if len(self._known) + len(miss_indices) > REMEMBERED_WORDS:
            self._known.clear()
        cache_misses = [segments[index] for index in miss_indices]
        for index, segment, ids in zip(
            miss_indices, cache_misses, encode(cache_misses), strict=True
        ):
            encoded[index] = ids
            if len(segment) <= MAX_CACHED_WORD_LENGTH:
                self._known[segment] = ids
        return encoded

    def _encode_parts(self, segments: list[str]) -> Iterable[bytes]:
        if not self._by_stem:
            return map(self._encode, segments)
        parsed_words = [
            match and (match[1].lower(), match[2])
            for match in map(PLAIN_WORD_PATTERN.fullmatch, segments)
        ]
        stems = list({word[0] for word in parsed_words if word})
        ids_by_stem = dict(zip(stems, self._recall(stems, self._encode_stems)))
        return [
            (
                ids_by_stem[word[0]] + self._marks[word[1]]
                if word
                else self._encode(segment)
            )
            for segment, word in zip(segments, parsed_words)
        ]

    def _encode_stems(self, stems: list[str]) -> Iterator[bytes]:
        for batch_start in range(0, len(stems), STEMS_PER_CALL):
            ids = self._encode(
                " ".join(stems[batch_start : batch_start + STEMS_PER_CALL])
            )
            end_offsets = (
                4 * np.flatnonzero(self._ends_word[np.frombuffer(ids, np.uint32)]) + 4
            )
            yield from (
                ids[start:end] for start, end in pairwise([0, *end_offsets.tolist()])
            )

    def _encode(self, text: str) -> bytes:
        [encoding] = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return array("I", encoding.ids).tobytes()

    def _splits_into(self, text: str, segments: list[str]) -> bool:
        return self._encode(text) == b"".join(map(self._encode, segments))


def broadcast_encoder(
    spark: SparkSession,
    tokenizer_path: str,
    end_id: int,
    special_tokens_as_text: bool = False,
) -> Callable[[], Encoder]:
    """Broadcast a tokenizer file read on the driver and return a getter for the per-worker encoder."""
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    return broadcast_with_loader(
        spark,
        tokenizer_json,
        lambda text: Encoder(text, end_id, special_tokens_as_text),
    )
