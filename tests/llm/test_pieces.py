"""Test subword sampling against exhaustive enumeration, and check round-trip decoding."""

import math
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from ridewait.llm.kernels import lattice
from ridewait.llm.kernels.arrays import mix64
from ridewait.llm.kernels.lattice import vocabulary_for
from ridewait.llm.pieces import decode_pieces, sample_pieces
from ridewait.llm.tables import PIECE_MODEL_FILE, tokenizer_file
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_null_safe,
    make_text,
    with_conflicting_columns,
)
from tests.samples import table

MODEL_PATH = tokenizer_file(PIECE_MODEL_FILE)
REFERENCE_TOKENIZER = SentencePieceProcessor(model_file=MODEL_PATH)


def sample(texts, alpha=0.3, seeds=None):
    seeds = mix64(np.array(seeds or range(len(texts)), np.uint64))
    ids, offsets = vocabulary_for(Path(MODEL_PATH).read_bytes()).sample(
        pa.array(texts), seeds, alpha
    )
    return [tuple(part.tolist()) for part in np.split(ids, offsets[1:-1])]


def segmentations(normalized_text):
    if not normalized_text:
        yield ()
    for length in range(1, len(normalized_text) + 1):
        if piece_id := REFERENCE_TOKENIZER.piece_to_id(normalized_text[:length]):
            yield from (
                (piece_id, *rest) for rest in segmentations(normalized_text[length:])
            )


@pytest.mark.parametrize("alpha", [0, 0.1, 0.3, 50])
def test_sample_frequencies_match_segmentation_weights(alpha):
    text, num_samples = "there  é", 40_000
    harmonic = sum(
        1 / rank for rank in range(1, REFERENCE_TOKENIZER.get_piece_size() + 1)
    )
    scores = {
        ids: -alpha * sum(math.log((piece_id + 1) * harmonic) for piece_id in ids)
        for ids in segmentations(f" {text}".replace(" ", "▁"))
    }
    weights = {
        ids: math.exp(score - max(scores.values())) for ids, score in scores.items()
    }
    counts = Counter(sample([text] * num_samples, alpha))
    assert counts.keys() <= weights.keys() and len(weights) > 50
    for ids, weight in weights.items():
        expected = num_samples * weight / sum(weights.values())
        assert abs(counts[ids] - expected) <= 5 * math.sqrt(expected) + 2


@settings(deadline=None)
@given(st.lists(st.text() | st.text(" ▁\n<s>aé語"), min_size=1, max_size=5))
def test_sentencepiece_decodes_samples_to_original_text(texts):
    assert [REFERENCE_TOKENIZER.decode(list(ids)) for ids in sample(texts)] == texts


def test_byte_fallback_applies_only_to_out_of_vocabulary_characters():
    (ids,) = sample(["é\n𒀀"], alpha=0)
    assert [REFERENCE_TOKENIZER.is_byte(piece_id) for piece_id in ids][-6:] == [
        False,
        *[True] * 5,
    ]


@pytest.mark.parametrize("alpha", [0, 0.3, 50])
def test_long_word_samples_match_full_lattice_samples(monkeypatch, alpha):
    texts = [
        "a" + "語" * 800,
        "x" * 2_500,
        "so " + "there" * 500,
        make_text(1, 50).replace(" ", ""),
    ]
    samples = sample(texts, alpha)
    assert not any(map(REFERENCE_TOKENIZER.is_byte, samples[0]))
    assert sample(texts[1:2], alpha, seeds=[1]) == samples[1:2]
    monkeypatch.setattr(lattice, "LONGEST_WORD_BYTES", 10**6)
    assert samples == sample(texts, alpha)


def test_sample_depends_only_on_its_seed_and_text():
    baseline, reseeded = sample([make_text(1)] * 2, seeds=[7, 8])
    assert (
        sample([make_text(2), "", make_text(1)], seeds=[1, 2, 7])[-1]
        == baseline
        != reseeded
    )


def test_edge_case_rows_round_trip_regardless_of_partitioning(spark):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    actual = decode_pieces(sample_pieces(docs, MODEL_PATH), MODEL_PATH).collect()
    assert sort_null_safe((row.doc_id, row.text) for row in actual) == sort_null_safe(
        (doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS
    )
    assert all(row.lossless and row.n_pieces == len(row.ids) for row in actual)

    def collect_sampled_ids(df, seed):
        return sort_null_safe(
            sample_pieces(df, MODEL_PATH, seed=seed).select("doc_id", "ids").collect()
        )

    assert (
        collect_sampled_ids(docs.repartition(2), 0)
        == sort_null_safe(row[:2] for row in actual)
        != collect_sampled_ids(docs, 1)
    )


def test_decode_handles_nulls_control_tokens_and_invalid_utf8(spark):
    word_id = REFERENCE_TOKENIZER.piece_to_id("▁the")
    lead_byte_id = REFERENCE_TOKENIZER.piece_to_id("<0xC3>")
    rows = [
        (None,),
        ([],),
        ([1, word_id, None, word_id, 2],),
        ([word_id, lead_byte_id],),
    ]
    decoded_df = decode_pieces(table(spark, "ids array<int>", rows), MODEL_PATH)
    assert [row.text for row in decoded_df.collect()] == ["", "", "the the", "the�"]


def test_empty_input_returns_no_pieces(spark):
    assert (
        decode_pieces(
            sample_pieces(documents(spark, []), MODEL_PATH), MODEL_PATH
        ).collect()
        == []
    )
