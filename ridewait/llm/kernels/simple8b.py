"""Simple-8b encoding of unsigned 32-bit ids (Anh and Moffat, 2010), in independent blocks.

The top 4 bits of each 64-bit word select the count and bit width of the ids packed into the other
60, least significant bits first. Ids at or above ``escape`` are packed as that value and stored in
full in a separate array, so a rare large id does not increase the bit width of its neighbours.
Words never cross block boundaries.
"""

from typing import NamedTuple

import numpy as np

from ridewait.llm.kernels.arrays import lengths_to_offsets

# Ids per word and bits per id for selectors 0 to 15.
COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])

BLOCK_IDS = 1024
ESCAPE = 2**15 - 1

_OVERFLOW_SENTINEL = 255


class PackedIds(NamedTuple):
    """Encoded ids. Each row of ``blocks`` holds the id, word and escape counts of one block."""

    words: np.ndarray
    escapes: np.ndarray
    blocks: np.ndarray


def pack(
    ids: np.ndarray, escape: int = ESCAPE, block_size: int = BLOCK_IDS
) -> PackedIds:
    """Greedily pack as many ids as fit into each word, vectorized across blocks."""
    values = np.minimum(ids, escape).astype(np.uint64)
    escape_indices = np.flatnonzero(ids >= escape)
    block_offsets = np.append(np.arange(0, len(ids), block_size), len(ids))
    best_selectors = _best_selectors(values, block_size)

    is_word_start = np.zeros(len(ids), bool)
    positions = block_offsets[:-1]
    ends = block_offsets[1:]
    while len(positions):
        is_word_start[positions] = True
        positions = positions + COUNTS[best_selectors[positions]]
        is_active = positions < ends
        positions = positions[is_active]
        ends = ends[is_active]

    starts = np.flatnonzero(is_word_start)
    selectors = best_selectors[starts]
    words = selectors.astype(np.uint64) << 60
    for selector in np.flatnonzero(np.bincount(selectors, minlength=16) * WIDTHS):
        word_indices = np.flatnonzero(selectors == selector)
        lanes, shifts = _layout(selector)
        words[word_indices] |= np.bitwise_or.reduce(
            values[starts[word_indices] + lanes] << shifts
        )
    offsets = [
        block_offsets,
        np.searchsorted(starts, block_offsets),
        np.searchsorted(escape_indices, block_offsets),
    ]
    return PackedIds(words, ids[escape_indices], np.diff(offsets).T)


def unpack(words: np.ndarray, escapes: np.ndarray, escape: int = ESCAPE) -> np.ndarray:
    """Decode the ids of consecutive complete blocks, vectorized across words with the same selector."""
    selectors = (words >> 60).astype(np.uint8)
    starts = lengths_to_offsets(COUNTS[selectors])
    ids = np.zeros(starts[-1], np.uint32)
    for selector in np.flatnonzero(np.bincount(selectors, minlength=16) * WIDTHS):
        word_indices = np.flatnonzero(selectors == selector)
        lanes, shifts = _layout(selector)
        ids[starts[word_indices] + lanes] = (words[word_indices] >> shifts) & (
            2 ** int(WIDTHS[selector]) - 1
        )
    escape_indices = np.flatnonzero(ids == escape)
    if len(escape_indices) != len(escapes):
        raise ValueError(
            f"{len(escape_indices)} ids are escaped, but {len(escapes)} are stored"
        )
    ids[escape_indices] = escapes
    return ids


def _layout(selector: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the lane indices and bit shifts of the ids in a word, as column vectors."""
    lanes = np.arange(COUNTS[selector])[:, None]
    return lanes, (lanes * WIDTHS[selector]).astype(np.uint64)


def _best_selectors(values: np.ndarray, block_size: int) -> np.ndarray:
    """Return the selector that packs the most ids into a word starting at each position."""
    num_blocks = -(-len(values) // block_size)
    bit_widths = np.full(num_blocks * block_size, _OVERFLOW_SENTINEL, np.uint8)
    bit_widths[: len(values)] = np.frexp(values)[1]
    padding = ((0, 0), (0, COUNTS[0]))
    max_widths = np.pad(
        bit_widths.reshape(num_blocks, block_size),
        padding,
        constant_values=_OVERFLOW_SENTINEL,
    )

    selectors = np.full((num_blocks, block_size), 16, np.uint8)
    window_size = 1
    for count, width in zip(COUNTS[::-1].tolist(), WIDTHS[::-1].tolist()):
        shifted = max_widths[:, count - window_size :]
        max_widths = np.maximum(max_widths[:, : shifted.shape[1]], shifted)
        window_size = count
        selectors -= max_widths[:, :block_size] <= width
    return selectors.ravel()[: len(values)]
