"""Language-independent character counts and shape features for lines and texts."""

import numpy as np
import pyarrow as pa

from storepanel.llm.words import GOLDEN_GAMMA, Words, ngram_hashes, span_hashes

SYMBOLS = b"#*$%&|<>"
SENTENCE_PUNCTUATION = b".,;:?'\"()-"
SENTENCE_TERMINATORS = b".?!\"'"

# Classes are assigned per byte. A non-ASCII character counts as one letter, via its leading byte.
CHAR_CLASSES = (
    "uncounted",
    "letters",
    "capitals",
    "digits",
    "symbols",
    "sentence_marks",
    "other_marks",
)

# A word n-gram of this size counts as repeated if it occurs at least twice in the same text.
REPEAT_NGRAM_SIZE = 3

FEATURE_NAMES = (
    *CHAR_CLASSES[2:],
    "repeated_words",
    "repeated_lines",
    "sentence_ends",
    "few_words",
    "short_words",
    "constant",
)


def _classify_byte(byte: int) -> str:
    character = bytes([byte])
    if character.isspace() or 0x80 <= byte < 0xC0:
        return "uncounted"
    if character.islower() or byte >= 0xC0:
        return "letters"
    if character.isalnum():
        return "capitals" if character.isupper() else "digits"
    if character in SYMBOLS:
        return "symbols"
    return "sentence_marks" if character in SENTENCE_PUNCTUATION else "other_marks"


BYTE_TO_CHAR_CLASS = bytes(
    CHAR_CLASSES.index(_classify_byte(byte)) for byte in range(256)
)


class Lines:
    """The non-blank lines in a batch of texts.

    The lines of text ``i`` span ``offsets[i]:offsets[i + 1]``. ``numbers`` holds their zero-based
    line numbers in the original text, and ``counts`` maps each metric to an array of per-line counts.
    """

    def __init__(self, texts: pa.Array):
        words = Words(texts)
        data = np.frombuffer(words.data, np.uint8)
        line_ends = np.flatnonzero(data == ord("\n"))
        line_offsets = np.concatenate([[0], line_ends + 1])
        line_starts = line_offsets[:-1]

        bin_indices = np.repeat(
            np.arange(len(line_ends)) * len(CHAR_CLASSES), np.diff(line_offsets)
        )
        bin_indices += np.frombuffer(words.data.translate(BYTE_TO_CHAR_CLASS), np.uint8)
        class_counts = np.bincount(
            bin_indices, minlength=len(line_ends) * len(CHAR_CLASSES)
        ).reshape(-1, len(CHAR_CLASSES))
        word_offsets = np.searchsorted(words.starts, line_offsets)
        repeated_indices = np.flatnonzero(_flag_repeated_words(words))
        last_bytes = data[line_ends - 1 - (data[line_ends - 1] == ord("\r"))]
        counts = dict(zip(CHAR_CLASSES, class_counts.T)) | {
            "chars": class_counts[:, 1:].sum(axis=1),
            "words": np.diff(word_offsets),
            "repeated_words": np.diff(np.searchsorted(repeated_indices, word_offsets)),
            "sentence_ends": np.isin(last_bytes, list(SENTENCE_TERMINATORS)),
            "lines": np.ones(len(line_ends), np.int64),
        }

        non_blank = np.flatnonzero(counts["words"])
        first_lines = np.searchsorted(line_offsets, words.text_starts)
        self.offsets = np.searchsorted(non_blank, first_lines)
        text_indices = np.repeat(np.arange(len(texts)), np.diff(self.offsets))
        self.numbers = non_blank - first_lines[text_indices]
        self.hashes = span_hashes(
            words.data, line_starts[non_blank], line_ends[non_blank]
        )
        self.counts = {name: values[non_blank] for name, values in counts.items()}
        self.counts["repeated_lines"] = _flag_duplicates(
            _salt_by_text(self.hashes, text_indices)
        )

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-line integer values for each text."""
        return np.diff(
            np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[self.offsets]
        )

    def totals(self) -> dict[str, np.ndarray]:
        """Return the line counts aggregated per text."""
        return {name: self.per_text(values) for name, values in self.counts.items()}


def shape_features(counts: dict[str, np.ndarray]) -> np.ndarray:
    """Return one row of similarly scaled features per line or text, in ``FEATURE_NAMES`` order.

    Character class ratios are small, so they are scaled up. They are square-root transformed because
    the first few unusual characters are more informative than later ones.
    """
    chars, words, lines = (
        np.maximum(counts[name], 1) for name in ("chars", "words", "lines")
    )
    return np.column_stack(
        [
            *(
                4 * np.sqrt(counts[char_class] / chars)
                for char_class in CHAR_CLASSES[2:]
            ),
            counts["repeated_words"] / words,
            counts["repeated_lines"] / lines,
            counts["sentence_ends"] / lines,
            1 / np.sqrt(counts["words"] + 1),
            np.sqrt(counts["words"] / chars),
            np.ones(len(chars)),
        ]
    )


def _salt_by_text(hashes: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    return hashes + text_indices.astype(np.uint64) * GOLDEN_GAMMA


def _flag_duplicates(keys: np.ndarray) -> np.ndarray:
    is_duplicate = np.ones(len(keys), np.bool_)
    is_duplicate[np.unique(keys, return_index=True)[1]] = False
    return is_duplicate


def _flag_repeated_words(words: Words) -> np.ndarray:
    starts = words.window_starts(REPEAT_NGRAM_SIZE)
    keys = _salt_by_text(
        ngram_hashes(words.hashes, REPEAT_NGRAM_SIZE), words.text_of_word()
    )[starts]
    order = np.argsort(keys)
    adjacent_matches = np.flatnonzero(np.diff(keys[order]) == 0)
    repeated_starts = starts[
        order[np.concatenate([adjacent_matches, adjacent_matches + 1])]
    ]
    is_repeated = np.zeros(len(words.hashes), np.bool_)
    for offset in range(REPEAT_NGRAM_SIZE):
        is_repeated[repeated_starts + offset] = True
    return is_repeated
