"""Test sentence span deduplication against a sequential single-pass reference."""

import random
import re
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest

from ridewait.llm.kernels.arrays import range_hashes
from ridewait.llm.kernels.text import code_points, find_words
from ridewait.llm.span_dedup import SpanRule, drop_repeated_spans
from ridewait.primitives import skew
from tests.llm.brute_force import tokens
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    documents,
    sort_null_safe,
    make_text,
    make_sentence,
    with_conflicting_columns,
    words,
)


def reference_spans(sentences, rule):
    def meets_min_length(start, end):
        word_count = len(tokens(" ".join(sentences[start:end])))
        meets_sentence_rule = (
            end - start >= rule.sentences and word_count >= rule.min_words
        )
        return meets_sentence_rule or word_count >= rule.sufficient_words

    return [
        (start, end)
        for start in range(len(sentences))
        for end in range(start + 1, len(sentences) + 1)
        if meets_min_length(start, end)
        and not (meets_min_length(start + 1, end) and meets_min_length(start, end - 1))
    ]


def reference_fallback_spans(text, spans, rule):
    """Return the minimizer n-gram of each passage containing no span. All spans are word ranges."""
    hashes = find_words(*code_points(pa.array([text]))).hashes
    width = rule.sufficient_words
    ngram_starts = np.arange(len(hashes) - width + 1)
    ranks = ~range_hashes(hashes, ngram_starts, ngram_starts + width)
    minimizer_starts = {
        min(range(start, start + rule.passage_words - width + 1), key=ranks.__getitem__)
        for start in range(len(hashes) - rule.passage_words + 1)
        if not any(
            start < span_start and span_end < start + rule.passage_words
            for span_start, span_end in spans
        )
    }
    return [(start, start + width) for start in sorted(minimizer_starts)]


def remove_seen_spans(sentences, rule, seen):
    """Return the text with previously seen spans removed, adding its spans to ``seen``."""
    text = "".join(sentences)
    removed_positions = set()
    word_bounds = [match.span() for match in re.finditer(r"\w+ ?", text)]
    char_offsets = [0, *accumulate(map(len, sentences))]
    word_offsets = [0, *accumulate(len(tokens(sentence)) for sentence in sentences)]
    sentence_spans = reference_spans(sentences, rule)
    fallback_spans = reference_fallback_spans(
        text, [(word_offsets[i], word_offsets[j]) for i, j in sentence_spans], rule
    )
    for kind, start, end in [
        *(("sentences", char_offsets[i], char_offsets[j]) for i, j in sentence_spans),
        *(
            ("words", word_bounds[i][0], word_bounds[j - 1][1])
            for i, j in fallback_spans
        ),
    ]:
        span_key = (kind, *tokens(text[start:end]))
        removed_positions.update(range(start, end) if span_key in seen else [])
        seen.add(span_key)
    return "".join(
        character
        for position, character in enumerate(text)
        if position not in removed_positions
    )


@pytest.mark.parametrize(
    "rule", [SpanRule(), SpanRule(2, 1, 1_000, 1_000), SpanRule(3, 8, 9, 14)]
)
def test_span_dedup_matches_single_pass_reference(spark, monkeypatch, rule):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 3)
    rng = random.Random(0)
    pool = [
        make_sentence(seed, length)
        for seed, length in enumerate([1, 2, 6, 9, 12, 17, 33])
    ]
    corpus = [
        [
            sentence + rng.choice([" ", "\n", "  "])
            for sentence in rng.choices(pool, k=size % 12)
        ]
        for size in range(80)
    ]
    seen = set()
    expected = dict(
        enumerate(remove_seen_spans(sentences, rule, seen) for sentences in corpus)
    )

    docs = documents(spark, list(enumerate(map("".join, corpus))))
    actual = drop_repeated_spans(docs, rule).collect()
    assert {row.doc_id: row.text for row in actual} == expected
    for row in actual:
        original_bytes = "".join(corpus[row.doc_id]).encode()
        bounds = [bound for span in row.removed_spans for bound in span]
        assert bounds == sorted(set(bounds))
        assert row.removed_bytes == len(original_bytes) - len(row.text.encode())


def test_removes_duplicate_passages_but_keeps_short_phrases_and_edge_case_rows(spark):
    passage = make_text(1)
    phrase = "Thank you. Bye. See you."
    long_sentence = make_sentence(2, 60)
    cases = [
        (
            1,
            f"{passage} {phrase}\n{long_sentence}",
            f"{passage} {phrase}\n{long_sentence}",
        ),
        (2, f"“Ünï 語 🙂!” {passage.upper()} Pi is 3.14.", "“Ünï 語 🙂!” Pi is 3.14."),
        (3, f"{phrase} {make_text(3)}", f"{phrase} {make_text(3)}"),
        (4, f"{make_text(4)}\n{make_text(4)}", f"{make_text(4)}\n"),
        (5, f"完了。{long_sentence}", "完了。"),
        (None, passage, ""),
        *((doc_id, text, text) for doc_id, text in EDGE_CASE_ROWS),
    ]
    docs = with_conflicting_columns(documents(spark, [case[:2] for case in cases]))
    actual = drop_repeated_spans(docs).collect()
    assert sort_null_safe(row[:2] for row in actual) == sort_null_safe(
        case[::2] for case in cases
    )
    assert_conflicting_columns_preserved(actual)


def test_deduplicates_mid_sentence_passages_regardless_of_punctuation(spark):
    rng = random.Random(0)
    rows = []
    unique_context = {}
    for index in range(120):
        period_rate = [0, 0.02, 0.05, 0.2][index % 4]
        passage = " ".join(
            word + "." * (rng.random() < period_rate)
            for word in words(index, 50 + index // 4)
        )
        for doc_id in (index, 1_000 + index):
            prefix, suffix = (
                " ".join(words(doc_id + seed_offset, 40))
                for seed_offset in (2_000, 4_000)
            )
            unique_context[doc_id] = (f"{prefix} {doc_id} ", f"{doc_id} {suffix}.")
            rows.append((doc_id, f"{passage} ".join(unique_context[doc_id])))

    texts = dict(rows)
    for row in drop_repeated_spans(documents(spark, rows)).collect():
        removed_word_count = len(tokens(texts[row.doc_id])) - len(tokens(row.text))
        assert (
            removed_word_count >= 20
            if row.doc_id >= 1_000
            else row.text == texts[row.doc_id]
        )
        prefix, suffix = unique_context[row.doc_id]
        assert row.text.startswith(prefix) and row.text.endswith(suffix)


def test_quoted_sentence_is_not_a_duplicate_of_itself(spark):
    rows = [
        (n, " ".join(f"“{make_sentence(9 * n + i, 30)}”" for i in range(9)))
        for n in range(40)
    ]
    assert (
        drop_repeated_spans(documents(spark, rows)).where("removed_bytes > 0").isEmpty()
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_input_without_sentences_is_unchanged(spark, rows):
    actual = drop_repeated_spans(documents(spark, rows)).collect()
    assert sort_null_safe(row[:2] for row in actual) == rows
