"""Test SimHash near-duplicate groups against a brute-force all-pairs comparison."""

import random
import re
from itertools import combinations, pairwise

import pytest
from xxhash import xxh64_intdigest

from ridewait.llm import pigeonholes
from ridewait.llm.components import EDGE_SCHEMA, connected_components
from ridewait.llm.near_dedup import drop_near_duplicates, find_near_duplicate_groups
from ridewait.primitives import skew
from ridewait.sources.scratch import stored
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    documents,
    sort_null_safe,
    make_text,
    with_conflicting_columns,
    words,
)
from tests.samples import table


def fingerprint(text, width):
    tokens = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    starts = range(max(len(tokens) - width + 1, 1)) if tokens else []
    shingles = (" ".join(tokens[start : start + width]).encode() for start in starts)
    return brute_force.simhash([xxh64_intdigest(shingle, 42) for shingle in shingles])


def make_near_duplicate_chains():
    """Yield chains of texts in which each text differs from the previous one by one word."""
    for chain in range(3):
        current = words(chain, 250)
        for step in range(40):
            current[step * 6] = "changed"
            yield " ".join(current)


@pytest.mark.parametrize(
    ("width", "radius", "is_crowded"), [(3, 2, False), (2, 4, True)]
)
def test_groups_match_all_pairs_comparison(
    spark, monkeypatch, width, radius, is_crowded
):
    if is_crowded:
        monkeypatch.setattr(pigeonholes, "CHUNK_BYTES", 64)
        monkeypatch.setattr(skew, "HOT_KEY_ROWS", 2)
    short_texts = [
        None,
        "",
        " \x0b",
        "One",
        "one\n",
        "É a",
        "é a",
        "a b",
        "a b",
        "A  b\tc",
        "a b c",
    ]
    texts = [*make_near_duplicate_chains(), *short_texts, *[make_text(7)] * 30]
    random.Random(0).shuffle(texts)
    fingerprints = [fingerprint(text, width) for text in texts]
    pairs = combinations(range(len(texts)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
    ]
    roots = brute_force.components(range(len(texts)), edges)
    assert any(
        (fingerprints[doc_id] ^ fingerprints[root]).bit_count() > radius
        for doc_id, root in roots.items()
    )

    groups_df = find_near_duplicate_groups(
        documents(spark, list(enumerate(texts))), width, radius
    )
    group_size = list(roots.values()).count
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", root, group_size(root))
        for doc_id, root in roots.items()
    ]
    assert sort_null_safe(groups_df.collect()) == sort_null_safe(expected)


def test_keeps_one_row_per_group_with_edge_case_ids(spark):
    duplicates = [
        (None, make_text(1)),
        (3, make_text(1).upper().lower()),
        (2, make_text(1)),
        (None, make_text(904)),
    ]
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS + duplicates))
    actual = drop_near_duplicates(docs).collect()
    expected = {*EDGE_CASE_ROWS, (2, make_text(1))} - {(902, ""), (903, " \n\t ")}
    assert sort_null_safe(row[:2] for row in actual) == sort_null_safe(expected)
    assert_conflicting_columns_preserved(actual)


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []


def test_connected_components_handles_long_chains_and_large_star_graphs(spark):
    nodes = random.Random(1).sample(range(-1_000, 1_000), 500)
    edges = [*pairwise(nodes[:200]), *((nodes[200], leaf) for leaf in nodes[201:400])]
    edges += [
        tuple(random.Random(seed).sample(nodes[400:], 2)) for seed in range(60)
    ] * 2
    edges_df = table(spark, EDGE_SCHEMA, [(max(edge), min(edge)) for edge in edges])
    expected = brute_force.components(nodes, edges)
    actual = connected_components(edges_df, stored).collect()
    assert sort_null_safe(actual) == sort_null_safe(
        pair for pair in expected.items() if pair[0] != pair[1]
    )
