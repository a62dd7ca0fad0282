"""Test the vectorized kernels against brute-force reference implementations."""

from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ridewait.llm.kernels.arrays import simhash, lengths_to_offsets, range_hashes
from ridewait.llm.kernels.bit_planes import find_close_pairs
from ridewait.llm.kernels.forest import UnionFind
from ridewait.llm.kernels.text import code_points, find_words
from ridewait.llm.kernels.tiling import greedy_tiles
from ridewait.llm.pigeonholes import block_masks
from ridewait.llm.tasks import slice_batches
from tests.llm import brute_force

small_int_lists = st.lists(st.integers(0, 2), max_size=45)


def test_simhash_sets_bits_by_strict_majority():
    lengths = [0, 1, 2, 255, 0, 256, 1_000, 0]
    hashes = np.random.default_rng(0).integers(
        2**64, size=sum(lengths), dtype=np.uint64
    )
    hashes[3:514] |= 1 << 63 | 1
    offsets = lengths_to_offsets(lengths)
    expected = [
        brute_force.simhash(hashes[start:end].tolist())
        for start, end in pairwise(offsets)
    ]
    assert simhash(hashes, offsets).view(np.uint64).tolist() == expected


@given(small_int_lists)
def test_range_hashes_match_iff_contents_match(numbers):
    values = np.array(numbers, np.uint64) + 1
    starts, ends = np.triu_indices(len(values) + 1, 1)
    contents = [tuple(numbers[start:end]) for start, end in zip(starts, ends)]
    hashes = range_hashes(values, starts, ends).tolist()
    assert len(set(contents)) == len(set(hashes)) == len(set(zip(contents, hashes)))


def test_find_words_ignores_case_and_punctuation():
    actual = find_words(
        *code_points(pa.array(["Élan, vital!", "", "—", "élan\nVITAL 42"]))
    )
    assert actual.offsets.tolist() == [0, 2, 2, 2, 5]
    assert actual.hashes[:2].tolist() == actual.hashes[2:4].tolist()


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 9])
def test_find_close_pairs_matches_brute_force_within_each_bucket(radius):
    rng = np.random.default_rng(radius)
    buckets = np.repeat(np.arange(7), [1, 63, 2, 64, 1_100, 5, 1])
    bit_flips = np.uint64(1) << rng.integers(
        64, size=(radius // 2 + 2, len(buckets)), dtype=np.uint64
    )
    bit_flips[:2, ::3] = 0
    centres = rng.integers(2**64, size=5, dtype=np.uint64)
    fingerprints = rng.choice(centres, len(buckets)) ^ np.bitwise_xor.reduce(bit_flips)

    batches = find_close_pairs(buckets, fingerprints.view(np.int64), radius)
    actual = [pair for batch in batches for pair in zip(*batch)]
    is_close = (np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= radius) & (
        buckets[:, None] == buckets
    )
    assert actual and sorted(actual) == list(zip(*np.nonzero(np.triu(is_close, 1))))


@pytest.mark.parametrize(
    ("count", "tables"), [(0, 3), (10**8, 3), (10**10, 6), (10**12, 10)]
)
def test_every_bit_pair_is_excluded_by_some_block_mask(count, tables):
    masks = block_masks(2, count)
    assert len(masks) == tables
    for bit_a, bit_b in combinations(range(64), 2):
        assert any(not mask & (1 << bit_a | 1 << bit_b) for mask in masks)


@given(st.lists(st.tuples(st.integers(0, 30), st.integers(0, 30)), min_size=1))
def test_union_find_maps_each_node_to_component_minimum(edges):
    union_find = UnionFind(np.array(edges).ravel())
    union_find.connect(np.arange(0, 2 * len(edges), 2), np.arange(1, 2 * len(edges), 2))
    expected = brute_force.components(range(31), edges)
    links = union_find.links().to_pydict()
    assert dict(zip(*links.values())) == {
        n: root for n, root in expected.items() if n != root
    }


@settings(deadline=None)
@given(small_int_lists, small_int_lists, st.integers(1, 5), st.booleans())
def test_running_karp_rabin_matches_brute_force_greedy_tiling(
    pattern, text, min_length, inject_pattern
):
    text = text[:7] + pattern[20:] + text[7:] + pattern[:20] if inject_pattern else text
    assert greedy_tiles(pattern, text, min_length) == brute_force.tiles(
        pattern, text, min_length
    )


def test_slice_batches_preserves_rows_and_splits_after_oversized_row():
    batch = pa.record_batch({"text": ["aaa", None, "b" * 50, "c", "", "dddd", "e"]})
    assert [len(part) for part in slice_batches([batch, batch.slice(0, 0)], 10)] == [
        3,
        3,
        1,
    ]
