"""Test benchmark overlap detection against brute-force tiling of all document-item pairs."""

import random

import pytest
from ridewait.llm import bloom
from ridewait.llm.decontamination import (
    find_benchmark_overlaps,
    drop_contaminated,
    flag_contaminated,
)
from ridewait.llm.tables import TABLE_SCHEMAS
from tests.llm import brute_force
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    documents,
    sort_null_safe,
    make_text,
    with_conflicting_columns,
    words,
)
from tests.samples import table

BENCHMARK_WORDS = words(77, 30)
BENCHMARK_ROWS = [(7, " ".join(BENCHMARK_WORDS))] * 2 + [
    (8, None),
    (9, ""),
    (10, "Ünï 語 end"),
    (None, make_text(55, 2)),
]
CONTAMINATED_ROWS = [
    (
        1,
        " ".join(
            BENCHMARK_WORDS[20:]
            + ["so"]
            + BENCHMARK_WORDS[10:20]
            + BENCHMARK_WORDS[:10]
        ).upper(),
    ),
    (2, f"{LONG_TEXT} {', '.join(BENCHMARK_WORDS[:15])}"),
    (None, make_text(55, 2)),
]
CLEAN_ROWS = [
    (3, " ".join(BENCHMARK_WORDS[:14] * 3)),
    (4, " ".join(reversed(BENCHMARK_WORDS))),
    *EDGE_CASE_ROWS,
]


def benchmark(spark, items):
    return with_conflicting_columns(table(spark, TABLE_SCHEMAS["benchmark"], items))


@pytest.mark.parametrize(
    ("least", "share", "filter_words"), [(4, 0.5, 2**10), (2, 0.9, 1)]
)
def test_overlaps_match_brute_force(spark, monkeypatch, least, share, filter_words):
    monkeypatch.setattr(bloom, "MAX_WORDS", filter_words)
    rng = random.Random(0)
    template = words(1, 6)
    items = [template + rng.choices("abcdefg", k=size) for size in range(0, 30, 2)]
    texts = []
    for _ in range(40):
        parts = [rng.choices("abcdefgh", k=rng.randrange(25)) for _ in range(3)]
        for item in rng.sample(items, 2):
            split_idx = rng.randrange(len(item))
            parts += rng.sample([item[:split_idx], item[split_idx:], []], 2)
        texts.append(sum(rng.sample(parts, len(parts)), []))

    expected = []
    for doc_id, text in enumerate(texts):
        for item_id, item in enumerate(items):
            tiles = sorted(brute_force.tiles(item, text, least))
            if (coverage := sum(length for _, _, length in tiles) / len(item)) >= share:
                expected.append((doc_id, item_id, coverage, tiles))
    actual = find_benchmark_overlaps(
        documents(spark, list(enumerate(map(" ".join, texts)))),
        benchmark(spark, enumerate(map(" ".join, items))),
        least,
        share,
    )
    assert expected
    assert (
        sorted((*row[:3], [*map(tuple, row.tiles)]) for row in actual.collect())
        == expected
    )


def test_flags_reordered_and_partial_items_without_false_positives(spark):
    docs = with_conflicting_columns(documents(spark, CONTAMINATED_ROWS + CLEAN_ROWS))
    actual = flag_contaminated(docs, benchmark(spark, BENCHMARK_ROWS)).collect()
    flags = [
        (row.doc_id, row.contaminated, row.item_id, row.coverage) for row in actual
    ]
    contaminated = [(1, True, 7, 1.0), (2, True, 7, 0.5), (None, True, None, 1.0)]
    assert sort_null_safe(flags) == sort_null_safe(
        contaminated + [(doc_id, False, None, 0.0) for doc_id, _ in CLEAN_ROWS]
    )
    assert_conflicting_columns_preserved(actual)


def test_drop_contaminated_preserves_clean_rows(spark):
    docs = with_conflicting_columns(documents(spark, CONTAMINATED_ROWS + CLEAN_ROWS))
    clean_docs = drop_contaminated(docs, benchmark(spark, BENCHMARK_ROWS))
    assert clean_docs.columns == docs.columns
    assert sort_null_safe(
        clean_docs.select("doc_id", "text").collect()
    ) == sort_null_safe(CLEAN_ROWS)


@pytest.mark.parametrize(
    ("rows", "items"), [([], BENCHMARK_ROWS), (CONTAMINATED_ROWS, [])]
)
def test_handles_empty_documents_or_benchmark(spark, rows, items):
    actual = flag_contaminated(
        documents(spark, rows), benchmark(spark, items)
    ).collect()
    assert [row.contaminated for row in actual] == [False] * len(rows)
