"""Ragged array utilities, where sequence *i* is ``values[offsets[i]:offsets[i + 1]]``."""

import numpy as np
import pyarrow as pa

# 2**64 divided by the golden ratio. It is odd, so it has an inverse modulo 2**64.
HASH_BASE = 0x9E3779B97F4A7C15

_HASH_BASE_INVERSE = pow(HASH_BASE, -1, 2**64)
_LOW_BIT_OF_EACH_BYTE = 0x0101010101010101
_WINDOWS_PER_CHUNK = 2**13


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert sequence lengths to offsets (prefix sums with a leading zero)."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def sequence_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def sliding_windows(offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start indices of each sequence's windows of size ``width``, and their offsets."""
    counts = np.maximum(np.diff(offsets) - width + 1, 0)
    return concat_ranges(offsets[:-1], counts), lengths_to_offsets(counts)


def gather_windows(values: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Gather a row of ``width`` values per start index, copying each as a contiguous block."""
    itemsize = values.itemsize
    windows = np.ndarray(
        len(values) - width + 1, f"V{width * itemsize}", values, strides=[itemsize]
    )
    return windows[starts].view(values.dtype).reshape(-1, width)


def window_argmin(values: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Return the index in ``values`` of each window's minimum, taking the first on ties."""
    min_indices = starts.copy()
    min_values = values[starts]
    for shift in range(1, width):
        candidates = values[starts + shift]
        improved = np.flatnonzero(candidates < min_values)
        min_indices[improved], min_values[improved] = (
            starts[improved] + shift,
            candidates[improved],
        )
    return min_indices


def sequence_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each sequence of integers or booleans."""
    return np.diff(lengths_to_offsets(values)[offsets])


def list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Convert the sequences to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to unsigned 64-bit integers."""
    mixed = values ^ (values >> 30)
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def range_hashes(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute a Karp-Rabin hash of each ``values[start:end]`` in a single pass over the values."""
    prefix_hashes = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(
        values * np.full(len(values), HASH_BASE, np.uint64).cumprod(),
        out=prefix_hashes[1:],
    )
    inverse_powers = np.full(len(values) + 1, _HASH_BASE_INVERSE, np.uint64).cumprod()
    return mix64((prefix_hashes[ends] - prefix_hashes[starts]) * inverse_powers[starts])


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Compute the :func:`range_hashes` of all windows of size ``width``, in cache-sized chunks."""
    hashes = np.empty(max(len(values) - width + 1, 0), np.uint64)
    for start in range(0, len(hashes), _WINDOWS_PER_CHUNK):
        end = start + _WINDOWS_PER_CHUNK
        hashes[start:end] = mix64(
            _polynomial_hashes(values[start : end + width - 1], width)
        )
    return hashes


def _polynomial_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Evaluate each window as a polynomial in ``HASH_BASE`` by repeatedly doubling the width."""
    hashes, span = values.astype(np.uint64), 1
    for bit in f"{width:b}"[1:]:
        hashes = hashes[:-span] + hashes[span:] * pow(HASH_BASE, span, 2**64)
        span = 2 * span
        if bit == "1":
            hashes = values[: len(hashes) - 1] + hashes[1:] * HASH_BASE
            span = span + 1
    return hashes


def simhash(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute the SimHash of each sequence: the bits that are set in more than half of its hashes.

    Eight bit positions are counted in parallel, one per byte of a 64-bit word. Hashes are summed in
    chunks of 255 so that the byte counters cannot overflow.
    """
    lengths = np.diff(offsets)
    chunk_counts = -(-lengths // 255)
    chunk_starts = np.repeat(offsets[:-1], chunk_counts) + 255 * concat_ranges(
        0, chunk_counts
    )
    bit_counts = np.zeros((len(chunk_starts) + 1, 8, 8), np.int64)
    for bit in range(8):
        packed_counts = np.add.reduceat(
            (hashes >> bit) & _LOW_BIT_OF_EACH_BYTE, chunk_starts
        )
        bit_counts[1:, :, bit] = (
            packed_counts.astype("<u8").view(np.uint8).reshape(-1, 8)
        )
    votes = np.diff(
        bit_counts.reshape(-1, 64).cumsum(axis=0)[lengths_to_offsets(chunk_counts)],
        axis=0,
    )
    return (
        np.packbits(2 * votes > lengths[:, None], axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    )
