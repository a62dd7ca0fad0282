"""Convert texts to arrays of code points, words and chunks."""

import unicodedata
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from ridewait.llm.kernels.arrays import lengths_to_offsets, range_hashes

SPACE, NEWLINE = ord(" "), ord("\n")
# Unicode has no letters, digits or whitespace at or above this code point.
TABLE_SIZE = 0x40000


class Words(NamedTuple):
    """The words in a batch of texts: hashes, start and end positions, and per-text offsets."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of all texts, with a newline after each text, and per-text offsets."""
    strings = texts.to_pylist()
    codepoints = np.frombuffer("\n".join([*strings, ""]).encode("utf-32-le"), "<u4")
    return codepoints, lengths_to_offsets([len(string) + 1 for string in strings])


def fold_code_points(codepoints: np.ndarray) -> np.ndarray:
    """Lowercase letters, marks and digits, and replace everything else with a space."""
    return _folding_table().take(codepoints, mode="clip")


def find_words(codepoints: np.ndarray, offsets: np.ndarray) -> Words:
    """Find words (runs of letters, marks and digits) and compute their case-insensitive hashes."""
    folded = fold_code_points(codepoints)
    boundaries = np.flatnonzero(np.diff(folded != SPACE, prepend=False))
    starts, ends = boundaries[::2], boundaries[1::2]
    return Words(
        range_hashes(folded, starts, ends),
        starts,
        ends,
        np.searchsorted(starts, offsets),
    )


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of an Arrow string or binary array, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[texts.offset :][: len(texts) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets; the inverse of :func:`utf8_bytes`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def chunk_offsets(
    data: np.ndarray, offsets: np.ndarray, delimiters: bytes
) -> np.ndarray:
    """Return offsets that split UTF-8 texts before each whitespace run starting with a delimiter.

    Subword tokenizers never merge across the start of whitespace, so identical chunks can reuse the
    same computation. Chunks are never empty and never span two texts.
    """
    positions = np.flatnonzero(
        np.logical_or.reduce([data == byte for byte in delimiters])
    )
    preceding_bytes = data.take(positions - 2, mode="clip"), data.take(
        positions - 1, mode="clip"
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[positions[~_ends_white_space()[preceding_bytes]]] = True
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


@cache
def _folding_table() -> np.ndarray:
    characters = map(chr, range(TABLE_SIZE))
    folded = (
        (
            ord(character.lower()[0])
            if unicodedata.category(character)[0] in "LMN"
            else SPACE
        )
        for character in characters
    )
    return np.fromiter(folded, np.uint32)


@cache
def _ends_white_space() -> np.ndarray:
    """Build a lookup table of the byte pairs that can end a UTF-8 whitespace character."""
    table = np.zeros((256, 256), bool)
    for character in filter(str.isspace, map(chr, range(TABLE_SIZE))):
        *prefix, last_byte = character.encode()
        table[prefix[-1] if prefix else slice(None), last_byte] = True
    return table
