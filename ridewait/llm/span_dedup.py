"""Deduplicate repeated passages across a corpus using sliding windows of sentences."""

import re
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridewait.llm.documents import (
    KEY_COLUMNS,
    KEY_SCHEMA,
    select_keyed_texts,
    join_sparse_results,
    with_text,
)
from ridewait.llm.expressions import let
from ridewait.llm.kernels.arrays import (
    window_argmin,
    lengths_to_offsets,
    range_hashes,
    sliding_windows,
)
from ridewait.llm.kernels.text import SPACE, Words, code_points, find_words
from ridewait.llm.tasks import map_texts, build_result_batch
from ridewait.primitives.skew import salted_join
from ridewait.sources.scratch import scratch_tables, stored

# Matches a newline, a full-width sentence terminator, or a terminator followed by whitespace.
# Closing quotes or brackets may follow the terminator.
_SENTENCE_END = re.compile(
    r"""[.!?…。！？\n](?:(?<=\n)|(?<=[。！？])[”」』）]*|["'’”»)\]]*\s)\s*"""
)


@dataclass(frozen=True)
class SpanRule:
    """Length thresholds for treating repeated text as a duplicate rather than a coincidence.

    A span needs at least ``sentences`` sentences totaling ``min_words`` words, or fewer sentences
    totaling ``sufficient_words`` words. Every window of ``passage_words`` consecutive words gets a
    span, regardless of sentence boundaries.
    """

    sentences: int = 3
    min_words: int = 20
    sufficient_words: int = 30
    passage_words: int = 50

    def __post_init__(self) -> None:
        if min(self.sentences, self.min_words, self.sufficient_words) < 1:
            raise ValueError("a span needs at least one sentence and one word")
        if self.passage_words < self.sufficient_words:
            raise ValueError("passage_words must be at least sufficient_words")


def drop_repeated_spans(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Remove duplicate sentence spans from ``text``, both within and across documents.

    Each sentence starts one span and ends one: the shortest sequences that satisfy ``rule``. Spans
    are compared by a 64-bit hash of their words, ignoring case, punctuation and whitespace. The
    earliest occurrence in the first document is canonical and triggers no removal.

    If sentences are so long that a window of ``passage_words`` words contains no such span, its
    minimum-hash n-gram of ``sufficient_words`` words is used as a fallback, and only those words
    are removed. Every copy selects the same n-gram regardless of context, so no duplicate passage
    of that length remains intact, even if it was pasted into the middle of a sentence.

    Returns every row, adding ``removed_spans`` (the disjoint UTF-8 byte ranges removed from the
    original text) and ``removed_bytes`` (their total size). Null texts and texts too short for a
    span are unchanged. See :mod:`.documents` for the handling of unusual ids, duplicate rows and
    other columns.

    The global join shuffles only hashes and positions, and hot span keys are salted.
    """
    schema = f"{KEY_SCHEMA}, span bigint, start int, end int"
    position = F.struct(*KEY_COLUMNS, "start")
    with scratch_tables(docs.sparkSession) as materialize:
        spans = materialize(
            map_texts(
                select_keyed_texts(docs), partial(_extract_spans, rule=rule), schema
            )
        )
        duplicate_spans = materialize(
            spans.groupBy("span")
            .agg(F.min(position).alias("first"), F.count("*").alias("copies"))
            .where(F.col("copies") > 1)
        )
        removals = stored(
            salted_join(
                spans, duplicate_spans, "span", row_id="doc_order", counted="copies"
            )
            .where(position != F.col("first"))
            .groupBy(*KEY_COLUMNS)
            .agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("covered"))
            .select(
                *KEY_COLUMNS,
                let(F.col("covered"), _merge_ranges).alias("removed_spans"),
            )
        )
    return _remove_spans(join_sparse_results(docs, removals))


def _merge_ranges(covered: Column) -> Column:
    """Merge overlapping or adjacent ranges, splitting where sorted ``ends[i] < starts[i + 1]``."""

    def merge_sorted_bounds(starts: Column, ends: Column) -> Column:
        return F.zip_with(
            F.filter(
                starts,
                lambda start, i: F.coalesce(F.get(ends, i - 1) < start, F.lit(True)),
            ),
            F.filter(
                ends, lambda end, i: F.coalesce(end < F.get(starts, i + 1), F.lit(True))
            ),
            lambda start, end: F.struct(start.alias("start"), end.alias("end")),
        )

    bounds = F.struct(
        covered["start"].alias("starts"), F.sort_array(covered["end"]).alias("ends")
    )
    return let(bounds, lambda b: merge_sorted_bounds(b["starts"], b["ends"]))


def _remove_spans(annotated_docs: DataFrame) -> DataFrame:
    removed_spans = F.col("removed_spans")

    def build_remaining_text(text_bytes: Column) -> Column:
        parts = F.zip_with(
            F.array_prepend(removed_spans["end"], 0),
            F.array_append(removed_spans["start"], F.length(text_bytes)),
            lambda start, end: F.substring(text_bytes, start + 1, end - start).cast(
                "string"
            ),
        )
        return F.array_join(parts, "")

    deduped_text = let(F.col("text").cast("binary"), build_remaining_text)
    removed_bytes = F.aggregate(
        removed_spans, F.lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    empty_spans = F.array().cast("array<struct<start: int, end: int>>")
    return (
        with_text(
            annotated_docs,
            F.when(removed_spans.isNull(), F.col("text")).otherwise(deduped_text),
        )
        .withColumn("removed_spans", F.coalesce(removed_spans, empty_spans))
        .withColumn("removed_bytes", removed_bytes)
    )


class _Spans(NamedTuple):
    """Parallel arrays of span hashes, word ranges and code point ranges."""

    hashes: np.ndarray
    first_words: np.ndarray
    after_words: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def _extract_spans(batch: pa.RecordBatch, rule: SpanRule) -> pa.RecordBatch:
    codepoints, text_offsets = code_points(batch["text"])
    words = find_words(codepoints, text_offsets)
    sentence_spans = _sentence_spans(batch["text"], text_offsets, words, rule)
    spans = _Spans(
        *map(
            np.concatenate,
            zip(
                sentence_spans, _fallback_spans(codepoints, words, sentence_spans, rule)
            ),
        )
    )
    row_indices = np.searchsorted(text_offsets, spans.starts, side="right") - 1
    to_byte_offsets = partial(_byte_offsets, codepoints, text_offsets[row_indices])
    start = to_byte_offsets(spans.starts)
    end = to_byte_offsets(spans.ends)
    return build_result_batch(
        batch, row_indices, span=spans.hashes.view(np.int64), start=start, end=end
    )


def _sentence_spans(
    texts: pa.Array, offsets: np.ndarray, words: Words, rule: SpanRule
) -> _Spans:
    starts, ends = _split_sentences(texts, offsets)
    first_words = np.searchsorted(words.starts, starts)
    has_words = first_words < np.searchsorted(words.starts, ends)
    starts, ends = starts[has_words], ends[has_words]
    word_offsets = np.append(first_words[has_words], len(words.starts))

    start_idx, end_idx = _shortest_runs(
        word_offsets, np.searchsorted(starts, offsets), rule
    )
    word_ranges = word_offsets[start_idx], word_offsets[end_idx]
    return _Spans(
        range_hashes(words.hashes, *word_ranges),
        *word_ranges,
        starts[start_idx],
        ends[end_idx - 1],
    )


def _fallback_spans(
    codepoints: np.ndarray, words: Words, sentence_spans: _Spans, rule: SpanRule
) -> _Spans:
    """Select the minimum-hash n-gram of each passage that contains none of ``sentence_spans``.

    Spans touching the edge of a passage are ignored, as a copy may have no sentence boundary there.
    """
    word_count = len(words.starts)
    ngram_size = rule.sufficient_words
    span_ends = np.full(word_count + 1, word_count)
    np.minimum.at(span_ends, sentence_spans.first_words, sentence_spans.after_words)
    suffix_min_ends = np.minimum.accumulate(span_ends[::-1])[::-1]
    passage_starts, _ = sliding_windows(words.offsets, rule.passage_words)
    uncovered_starts = passage_starts[
        suffix_min_ends[passage_starts + 1] >= passage_starts + rule.passage_words
    ]

    ngram_starts = np.arange(word_count - ngram_size + 1)
    # Invert the hashes so an n-gram is not flagged as a duplicate of the sentence span that covers
    # the same words.
    hashes = ~range_hashes(words.hashes, ngram_starts, ngram_starts + ngram_size)
    start_idx = np.unique(
        window_argmin(hashes, uncovered_starts, rule.passage_words - ngram_size + 1)
    )
    ends = words.ends[start_idx + ngram_size - 1]
    ends_with_space = ends + (codepoints[ends] == SPACE)
    return _Spans(
        hashes[start_idx],
        start_idx,
        start_idx + ngram_size,
        words.starts[start_idx],
        ends_with_space,
    )


def _split_sentences(
    texts: pa.Array, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each sentence, including trailing whitespace."""
    starts, ends = [], []
    for text, offset in zip(texts.to_pylist(), offsets.tolist()):
        boundaries = [offset + match.end() for match in _SENTENCE_END.finditer(text)]
        starts += [offset, *boundaries]
        ends += [*boundaries, offset + len(text)]
    return np.array(starts, np.int64), np.array(ends, np.int64)


def _shortest_runs(
    word_offsets: np.ndarray, sentence_offsets: np.ndarray, rule: SpanRule
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start (inclusive) and end (exclusive) sentence indices of each span."""
    bounds = np.arange(len(word_offsets))

    def find_span_ends(word_counts: np.ndarray) -> np.ndarray:
        min_words_ends = np.searchsorted(word_counts, word_counts + rule.min_words)
        default_ends = np.maximum(bounds + rule.sentences, min_words_ends)
        return np.minimum(
            default_ends,
            np.searchsorted(word_counts, word_counts + rule.sufficient_words),
        )

    forward_ends = find_span_ends(word_offsets)
    backward_starts = bounds[-1] - find_span_ends(-word_offsets[::-1])[::-1]
    is_new = forward_ends.take(backward_starts, mode="clip") != bounds
    start_idx = np.append(bounds, backward_starts[is_new])
    end_idx = np.append(forward_ends, bounds[is_new])
    to_text_index = partial(np.searchsorted, sentence_offsets, side="right")
    in_same_text = (
        (start_idx >= 0)
        & (end_idx <= bounds[-1])
        & (to_text_index(start_idx) == to_text_index(end_idx - 1))
    )
    return start_idx[in_same_text], end_idx[in_same_text]


def _byte_offsets(
    codepoints: np.ndarray, text_starts: np.ndarray, places: np.ndarray
) -> np.ndarray:
    """Convert code point indices ``places`` to UTF-8 byte offsets relative to ``text_starts``."""
    multibyte_idx = np.flatnonzero(codepoints >= 0x80)
    cum_extra_bytes = lengths_to_offsets(
        np.searchsorted([0x80, 0x800, 0x10000], codepoints[multibyte_idx], side="right")
    )
    extra_bytes = (
        cum_extra_bytes[np.searchsorted(multibyte_idx, places)]
        - cum_extra_bytes[np.searchsorted(multibyte_idx, text_starts)]
    )
    return (places - text_starts + extra_bytes).astype(np.int32)
