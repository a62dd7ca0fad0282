"""Feature extraction for text classifiers: shape statistics and hashed terms."""

import unicodedata
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from ridewait.llm.kernels.arrays import (
    mix64,
    sequence_indices,
    range_hashes,
    sequence_sums,
)
from ridewait.llm.kernels.text import (
    TABLE_SIZE,
    code_points,
    find_words,
    fold_code_points,
)

_CHARACTER_CLASSES = (
    "letter",
    "capital",
    "digit",
    "space",
    "line_end",
    "punctuation",
    "symbol",
)
SHAPE_FEATURES = (
    *_CHARACTER_CLASSES,
    "short_word",
    "long_word",
    "echoed_word",
    "repeated_word",
    "repeated_triple",
    "log_words",
    "no_words",
)

_STEM_LETTERS = 5
_TERM_BITS = 40
_PROSE_PUNCTUATION = ".,;:'\"()-–—‘’“”„«»¿，。、"


class Features(NamedTuple):
    """One row of ``SHAPE_FEATURES`` per text, plus its distinct term hashes, delimited by offsets."""

    shapes: np.ndarray
    terms: np.ndarray
    offsets: np.ndarray


def extract_text_features(texts: pa.Array) -> Features:
    """Extract shape features and terms (words and prefixes of longer words) from full texts.

    Most shape features are the square root of a ratio, so a linear model is sensitive to small ratios.
    """
    codepoints, text_offsets = code_points(texts)
    words = find_words(codepoints, text_offsets)
    text_indices = sequence_indices(words.offsets)
    lengths = words.ends - words.starts
    word_counts = np.diff(words.offsets)
    num_classes = len(_CHARACTER_CLASSES)

    bins = sequence_indices(text_offsets) * num_classes + _character_classes().take(
        codepoints, mode="clip"
    )
    char_counts = np.bincount(bins, minlength=num_classes * len(texts)).reshape(
        -1, num_classes
    )
    char_counts[:, _CHARACTER_CLASSES.index("line_end")] -= 1

    # Clamp the lookback to each text's first word so other texts in the batch have no effect.
    positions = np.arange(len(text_indices))
    first_word = words.offsets[text_indices]
    lag1_hashes, lag2_hashes = (
        words.hashes[np.maximum(positions - lag, first_word)] for lag in (1, 2)
    )
    trigrams = words.hashes + mix64(lag1_hashes + mix64(lag2_hashes))
    word_feature_counts = [
        sequence_sums(lengths <= 3, words.offsets),
        sequence_sums(lengths >= 20, words.offsets),
        sequence_sums(
            (words.hashes == lag1_hashes) & (positions > first_word), words.offsets
        ),
        word_counts
        - np.diff(_distinct_hashes(words.hashes, text_indices, len(texts))[1]),
        word_counts - np.diff(_distinct_hashes(trigrams, text_indices, len(texts))[1]),
    ]
    shape_features = np.column_stack(
        [
            np.sqrt(char_counts / np.diff(text_offsets)[:, None]),
            np.sqrt(np.transpose(word_feature_counts) / (word_counts[:, None] + 1)),
            np.log1p(word_counts) / 10,
            word_counts == 0,
        ]
    )

    is_long = lengths > _STEM_LETTERS
    stems = range_hashes(
        fold_code_points(codepoints),
        words.starts[is_long],
        words.starts[is_long] + _STEM_LETTERS,
    )
    terms = np.append(words.hashes, stems), np.append(
        text_indices, text_indices[is_long]
    )
    return Features(shape_features, *_distinct_hashes(*terms, len(texts)))


def _distinct_hashes(
    hashes: np.ndarray, text_indices: np.ndarray, num_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Truncate hashes to ``_TERM_BITS`` bits, deduplicate per text, and return them with offsets."""
    keys = np.sort(
        text_indices << _TERM_BITS | (hashes >> (64 - _TERM_BITS)).view(np.int64)
    )
    keys = keys[np.diff(keys, prepend=-1) != 0]
    return keys % 2**_TERM_BITS, np.searchsorted(
        keys, np.arange(num_texts + 1) << _TERM_BITS
    )


@cache
def _character_classes() -> np.ndarray:
    def classify(character: str) -> str:
        category = unicodedata.category(character)
        if category[0] in "LM":
            return "capital" if category == "Lu" else "letter"
        if category[0] == "N":
            return "digit"
        if character.isspace():
            return "line_end" if character == "\n" else "space"
        return "punctuation" if character in _PROSE_PUNCTUATION else "symbol"

    classes = (
        _CHARACTER_CLASSES.index(classify(chr(codepoint)))
        for codepoint in range(TABLE_SIZE)
    )
    return np.fromiter(classes, np.uint8)
