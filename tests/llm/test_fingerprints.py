"""Test bottom-k sketches against exact shingle sets."""

import pytest
from pyspark.sql import functions as F

from ridewait.llm import fingerprints
from tests.llm.corpus import LONG_TEXT, with_conflicting_columns, words
from tests.samples import table


def shingles(text):
    tokens = (text or "").split()
    return {
        tuple(tokens[start : start + 5])
        for start in range(max(len(tokens) - 4, 1))
        if tokens
    }


def estimate_similarity(spark, pairs, k=fingerprints.SKETCH_SIZE):
    texts = table(spark, "one string, other string", pairs)
    sketch_cols = {name: fingerprints.sketch(F.col(name), k) for name in texts.columns}
    sketches = texts.withColumns(sketch_cols)
    left, right = F.col("one"), F.col("other")
    return sketches.select(
        fingerprints.jaccard_similarity(left, right, k),
        fingerprints.containment(left, right, k),
        fingerprints.estimate_distinct_shingles(left, k),
    ).collect()


def exact_similarity(left_text, right_text):
    left = shingles(left_text)
    right = shingles(right_text)
    intersection_size = len(left & right)
    jaccard = intersection_size / len(left | right) if left | right else 1
    return jaccard, intersection_size / len(left) if left else 1, len(left)


def test_estimates_are_exact_for_short_and_edge_case_texts(spark):
    tokens = words(1, 60)
    texts = [None, "", " \n", "a b", "a\tb ", "b a", "ab"]
    texts += [" ".join(tokens), " ".join(tokens[20:45] * 2)]
    pairs = [(left, right) for left in texts for right in texts]
    assert [*map(tuple, estimate_similarity(spark, pairs))] == [
        exact_similarity(*pair) for pair in pairs
    ]


def test_estimates_for_long_texts_are_within_tolerance(spark):
    tokens = LONG_TEXT.split()
    pairs = [
        (" ".join(tokens[:30_000]), " ".join(tokens[i:]))
        for i in range(0, 40_000, 8_000)
    ]
    for actual, pair in zip(estimate_similarity(spark, pairs, k=1_024), pairs):
        assert actual[:2] == pytest.approx(exact_similarity(*pair)[:2], abs=0.07)
        assert actual[2] == pytest.approx(exact_similarity(*pair)[2], rel=0.1)


def test_containment_is_null_when_excerpt_is_not_sampled(spark):
    assert (
        estimate_similarity(spark, [(" ".join(LONG_TEXT.split()[:5]), LONG_TEXT)], k=2)[
            0
        ][1]
        is None
    )


def test_merged_sketches_of_overlapping_chunks_match_full_text_sketch(spark):
    tokens = words(2, 3_000)
    chunks = [(1, " ".join(tokens[i : i + 104])) for i in range(0, 2_996, 100)] * 2
    chunks += [(1, None), (2, None), (None, "a b")]
    full_texts = [(1, " ".join(tokens)), (2, ""), (None, "a b")]

    def build_sketches(rows):
        texts = table(spark, "doc_id bigint, text string", rows)
        return texts.select(
            "doc_id", fingerprints.sketch(F.col("text")).alias("sketch")
        )

    merged = fingerprints.merge_sketches_by_key(
        with_conflicting_columns(build_sketches(chunks)), "doc_id"
    )
    assert dict(merged.collect()) == dict(build_sketches(full_texts).collect())
    assert (
        fingerprints.merge_sketches_by_key(build_sketches([]), "doc_id").collect() == []
    )


def test_sketch_round_trips_through_hex(spark):
    sketches = [[-(2**63), -1, 0, 15, 2**63 - 1], []]
    hex_col = fingerprints.sketch_to_hex(F.col("sketch"))
    original = table(spark, "sketch array<bigint>", zip(sketches))
    decoded = original.select(fingerprints.sketch_from_hex(hex_col))
    assert [row[0] for row in decoded.collect()] == sketches
