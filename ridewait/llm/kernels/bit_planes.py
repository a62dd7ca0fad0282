"""Hamming distance search over fingerprints using bit-sliced comparison.

Fingerprints are transposed into bit planes: plane *p* holds bit *p* of every fingerprint, packed 64
per word. A single XOR then compares one bit of a fingerprint against a block of 64 others. The 64
distance counters are also bit-sliced, one word per counter bit, and updated by carry-save addition.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from ridewait.llm.kernels.arrays import concat_ranges

_ALL_BITS = np.uint64(2**64 - 1)
_BLOCKS_PER_BATCH = 2**13
_PLANES_PER_CHECK = 8


def to_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints into bit planes.

    Bit *i* of ``planes[p, w]`` is bit *p* of fingerprint ``64 * w + i``.
    """
    padded = np.zeros(-(-len(fingerprints) // 64) * 64, "<i8")
    padded[: len(fingerprints)] = fingerprints
    bits = np.unpackbits(
        padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"
    )
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(
        "<u8"
    )


def find_close_pairs(
    bucket_ids: np.ndarray, fingerprints: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row pairs *i* < *j* that share a bucket and are within Hamming distance ``radius``.

    Pairs are yielded in bounded batches. ``bucket_ids`` must be sorted.
    """
    planes = to_planes(fingerprints)
    bucket_ends = np.searchsorted(bucket_ids, bucket_ids, side="right")
    probe_rows = np.flatnonzero(np.arange(1, len(bucket_ids) + 1) < bucket_ends)
    first_blocks = (probe_rows + 1) // 64
    block_counts = (bucket_ends[probe_rows] - 1) // 64 - first_blocks + 1
    batch_starts = np.flatnonzero(
        np.diff(np.cumsum(block_counts) // _BLOCKS_PER_BATCH, prepend=-1)
    )

    for start, end in pairwise([*batch_starts, len(probe_rows)]):
        rows = np.repeat(probe_rows[start:end], block_counts[start:end])
        blocks = concat_ranges(first_blocks[start:end], block_counts[start:end])
        past_bucket_mask = _lane_mask(bucket_ends[rows] - 64 * blocks)
        candidate_mask = _lane_mask(rows + 1 - 64 * blocks) & ~past_bucket_mask
        matched, lanes = _within_radius(
            planes, fingerprints[rows], blocks, candidate_mask, radius
        )
        hits = np.flatnonzero(
            np.unpackbits(lanes.astype("<u8").view(np.uint8), bitorder="little")
        )
        yield rows[matched[hits // 64]], 64 * blocks[matched[hits // 64]] + hits % 64


def _lane_mask(start_bit: np.ndarray) -> np.ndarray:
    """Return 64-bit masks with all bits set from ``start_bit`` upwards."""
    return np.where(
        start_bit < 64,
        _ALL_BITS << np.clip(start_bit, 0, 63).astype(np.uint64),
        np.uint64(0),
    )


def _within_radius(
    planes: np.ndarray,
    probes: np.ndarray,
    blocks: np.ndarray,
    lanes: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each probe against the lanes of its block selected by the ``lanes`` mask.

    Return the indices of the probes that have matches, and a mask of the matching lanes for each.
    The counters are biased to overflow as soon as the distance exceeds ``radius``, which clears the
    lane. Blocks with no remaining lanes are pruned.
    """
    counter_bits = max(1, radius.bit_length())
    bias = 2**counter_bits - 1 - radius
    counters = [
        np.full(len(probes), _ALL_BITS * (bias >> i & 1)) for i in range(counter_bits)
    ]
    active = np.arange(len(probes))

    for first_plane in range(0, 64, _PLANES_PER_CHECK):
        for plane in range(first_plane, first_plane + _PLANES_PER_CHECK, 2):
            diff_a, diff_b = (
                planes[bit][blocks] ^ ((probes << (63 - bit)) >> 63).view(np.uint64)
                for bit in (plane, plane + 1)
            )
            partial_sum = diff_a ^ diff_b
            carry = (diff_a & diff_b) | (partial_sum & counters[0])
            counters[0] ^= partial_sum
            for i in range(1, counter_bits):
                carry, counters[i] = carry & counters[i], carry ^ counters[i]
            lanes = lanes & ~carry
        keep = np.flatnonzero(lanes)
        active, probes, blocks, lanes = (
            active[keep],
            probes[keep],
            blocks[keep],
            lanes[keep],
        )
        counters = [counter[keep] for counter in counters]
        if not len(active):
            break
    return active, lanes
