"""Sample SentencePiece segmentations by forward filtering and backward sampling.

The lattice has a node at each byte position of a text and an edge for each piece that matches there.
The forward pass sums the weights of all paths into each node. The backward pass starts at the end
and samples each edge in proportion to its contribution to that sum, so paths are sampled by weight.

No piece crosses the start of a run of spaces, so the lattice factorizes by word. The forward pass
runs once per distinct word, vectorized across words one byte at a time. Each occurrence of a word
is then sampled independently.
"""

import math
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from ridewait.llm.kernels.arrays import (
    HASH_BASE,
    mix64,
    lengths_to_offsets,
    sequence_indices,
    sequence_sums,
)
from ridewait.llm.kernels.text import SPACE, binary_array, chunk_offsets, utf8_bytes

# Longer words are split wherever no piece crosses. Segments still over the limit are sampled individually.
LONGEST_WORD_BYTES = 1024

_SPACE_MARK = "▁"
# Low enough that a byte-fallback piece is only sampled where no other piece matches.
_FALLBACK_LOG_WEIGHT = -1e5


class _Lattice(NamedTuple):
    """Each node's incoming edges, longest first, with their cumulative probabilities in ``chances``.

    The node after ``n`` bytes of word ``w`` is ``level_starts[n] + w``.
    """

    level_starts: np.ndarray
    first_edges: np.ndarray
    pieces: np.ndarray
    lengths: np.ndarray
    chances: np.ndarray


class Vocabulary:
    """The vocabulary of a SentencePiece model with byte fallback, stored as a byte-level trie."""

    def __init__(self, model: bytes) -> None:
        processor = SentencePieceProcessor(model_proto=model)
        ids = range(processor.get_piece_size())
        self._adds_space = processor.normalize("a").startswith(_SPACE_MARK)
        surfaces = [_piece_bytes(processor, piece) for piece in ids]
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._is_fallback = np.array([processor.is_byte(piece) for piece in ids])
        if self._is_fallback.sum() != 256:
            raise ValueError("lossless encoding needs a model with byte fallback")
        if any(b" " in surface.lstrip(b" ") for surface in surfaces):
            raise ValueError("pieces that reach across words are not supported")
        self._log_probabilities = _log_probabilities(processor)

        # Trie nodes 0 to 255 are the single bytes. Regular pieces take precedence over byte fallback.
        transitions: dict[int, int] = {}
        piece_by_node: dict[int, int] = {}
        for piece in sorted(
            (piece for piece in ids if surfaces[piece]), key=processor.is_byte
        ):
            node, *suffix = surfaces[piece]
            for byte in suffix:
                node = transitions.setdefault(node << 8 | byte, 256 + len(transitions))
            piece_by_node.setdefault(node, piece)
        self._steps = pd.Index(list(transitions), np.int64)
        self._piece_at = np.full(256 + len(transitions), -1, np.int32)
        self._piece_at[list(piece_by_node)] = list(piece_by_node.values())

    def sample(
        self, texts: pa.Array, seeds: np.ndarray, alpha: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sample a segmentation of each text using its seed; return piece ids and per-text offsets."""
        data, offsets = utf8_bytes(texts)
        if not len(data):
            return np.zeros(0, np.int32), offsets
        if self._adds_space:
            is_nonempty = np.diff(offsets) > 0
            data = np.insert(data, offsets[:-1][is_nonempty], SPACE)
            offsets = offsets + lengths_to_offsets(is_nonempty)

        word_offsets = self._cut_long_words(data, chunk_offsets(data, offsets, b" "))
        text_indices = sequence_indices(np.searchsorted(word_offsets, offsets))
        word_seeds = (
            seeds[text_indices]
            + (word_offsets[:-1] - offsets[text_indices]).astype(np.uint64) * HASH_BASE
        )
        piece_by_start = np.full(len(data), -1, np.int32)
        is_short = np.diff(word_offsets) <= LONGEST_WORD_BYTES
        if is_short.any():
            words = binary_array(data, word_offsets).filter(is_short)
            sampled = self._sample_together(words, word_seeds[is_short], alpha)
            piece_by_start[np.repeat(is_short, np.diff(word_offsets))] = sampled
        for word_index in np.flatnonzero(~is_short):
            span = slice(word_offsets[word_index], word_offsets[word_index + 1])
            piece_by_start[span] = self._sample_alone(
                data[span], word_seeds[word_index], alpha
            )
        starts = np.flatnonzero(piece_by_start >= 0)
        return piece_by_start[starts], np.searchsorted(starts, offsets)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """Decode each sequence of ids to text, replacing invalid UTF-8 with U+FFFD."""
        data, piece_offsets = utf8_bytes(self._surfaces.take(ids))
        texts = binary_array(data, piece_offsets[offsets]).to_pylist()
        dummy_prefix = b" " if self._adds_space else b""
        return [
            text.removeprefix(dummy_prefix).decode(errors="replace") for text in texts
        ]

    def _log_weights(self, alpha: float) -> np.ndarray:
        return np.where(
            self._is_fallback, _FALLBACK_LOG_WEIGHT, alpha * self._log_probabilities
        )

    def _matches(
        self, word: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the starts, ends and ids of the pieces that match in a word, shortest first."""
        starts = np.arange(len(word))
        nodes = word.astype(np.int64)
        length = 1
        while len(starts):
            terminal = np.flatnonzero(self._piece_at[nodes] >= 0)
            yield starts[terminal], starts[terminal] + length, self._piece_at[
                nodes[terminal]
            ]
            starts = starts[starts + length < len(word)]
            transitions = self._steps.get_indexer(
                nodes[: len(starts)] << 8 | word[starts + length]
            )
            starts = starts[transitions >= 0]
            nodes = transitions[transitions >= 0] + 256
            length = length + 1

    def _cut_long_words(self, data: np.ndarray, word_offsets: np.ndarray) -> np.ndarray:
        """Split long words at positions that no piece crosses, since every path passes through them."""
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[word_offsets] = True
        for word_index in np.flatnonzero(np.diff(word_offsets) > LONGEST_WORD_BYTES):
            start, end = word_offsets[word_index : word_index + 2]
            positions = np.arange(1, end - start + 1)
            max_ends = positions.copy()
            for starts, ends, _ in self._matches(data[start:end]):
                max_ends[starts] = ends
            is_boundary[start + 1 : end + 1] = (
                np.maximum.accumulate(max_ends) == positions
            )
        return np.flatnonzero(is_boundary)

    def _sample_together(
        self, words: pa.Array, seeds: np.ndarray, alpha: float
    ) -> np.ndarray:
        """Segment a batch of words; return the sampled piece id starting at each byte, or -1."""
        occurrences = words.dictionary_encode()
        longest_first = np.argsort(-np.diff(utf8_bytes(occurrences.dictionary)[1]))
        lattice = self._filter_forward(
            occurrences.dictionary.take(longest_first), alpha
        )
        word_ids = np.argsort(longest_first)[occurrences.indices.to_numpy()]
        return _sample_backward(lattice, word_ids, utf8_bytes(words)[1], seeds)

    def _sample_alone(
        self, word: np.ndarray, seed: np.uint64, alpha: float
    ) -> np.ndarray:
        """Segment one long word, with the same output format as :meth:`_sample_together`.

        For a single word, plain loops are faster than a vectorized step per byte.
        """
        starts, ends, pieces = map(np.concatenate, zip(*self._matches(word)))
        order = np.lexsort([starts, ends])
        starts = starts[order]
        ends = ends[order]
        pieces = pieces[order]
        weights = self._log_weights(alpha)[pieces]
        log_mass = [0.0] + [-math.inf] * len(word)
        for start, end, weight in zip(starts.data, ends.data, weights.data):
            acc = log_mass[end]
            score = log_mass[start] + weight
            log_mass[end] = max(acc, score) + math.log1p(math.exp(-abs(acc - score)))

        target_nodes = ends - 1
        edge_counts = np.bincount(target_nodes)
        _, cdf = _normalize(
            np.array(log_mass)[starts] + weights, target_nodes, edge_counts
        )
        is_skipped = (
            cdf <= _random_uniform(seed, np.arange(1, len(word) + 1))[target_nodes]
        )
        first_edges = lengths_to_offsets(edge_counts)
        edges = first_edges[:-1] + sequence_sums(is_skipped, first_edges)
        piece_by_start = np.full(len(word), -1, np.int32)
        position = len(word)
        while position:
            edge = edges[position - 1]
            position = starts[edge]
            piece_by_start[position] = pieces[edge]
        return piece_by_start

    def _filter_forward(self, words: pa.Array, alpha: float) -> _Lattice:
        """Run the forward pass on distinct words, which must be sorted by descending length."""
        data, offsets = utf8_bytes(words)
        weights = self._log_weights(alpha)
        level_sizes = np.bincount(np.diff(offsets))[::-1].cumsum()[::-1]
        level_starts = lengths_to_offsets(level_sizes)
        log_mass = np.zeros(level_starts[-1])
        edge_counts = np.zeros(level_starts[-1], np.int32)

        # State of each partial match: word id, number of bytes matched and current trie node.
        word_ids = match_lengths = trie_nodes = np.zeros(0, np.int64)
        edges = []
        for level, size in enumerate(level_sizes[1:].tolist(), 1):
            level_bytes = data[offsets[:size] + (level - 1)]
            num_active = np.searchsorted(word_ids, size)
            transitions = self._steps.get_indexer(
                trie_nodes[:num_active] << 8 | level_bytes[word_ids[:num_active]]
            )
            extended = np.flatnonzero(transitions >= 0)
            word_ids = np.append(word_ids[extended], np.arange(size))
            order = np.argsort(word_ids, kind="stable")
            word_ids = word_ids[order]
            trie_nodes = np.append(transitions[extended] + 256, level_bytes)[order]
            match_lengths = np.append(
                match_lengths[extended] + 1, np.ones(size, np.int64)
            )[order]

            terminal = np.flatnonzero(self._piece_at[trie_nodes] >= 0)
            edge_word_ids = word_ids[terminal]
            lengths = match_lengths[terminal]
            pieces = self._piece_at[trie_nodes[terminal]]
            scores = (
                log_mass[level_starts[level - lengths] + edge_word_ids]
                + weights[pieces]
            )
            level_nodes = slice(level_starts[level], level_starts[level + 1])
            edge_counts[level_nodes] = np.bincount(edge_word_ids)
            log_mass[level_nodes], cdf = _normalize(
                scores, edge_word_ids, edge_counts[level_nodes]
            )
            edges.append((pieces, lengths.astype(np.int16), cdf))
        return _Lattice(
            level_starts,
            lengths_to_offsets(edge_counts),
            *map(np.concatenate, zip(*edges))
        )


@lru_cache(maxsize=1)
def vocabulary_for(model: bytes) -> Vocabulary:
    """Return the vocabulary of a serialized model, cached across tasks in the same process."""
    return Vocabulary(model)


def _normalize(
    scores: np.ndarray, target_nodes: np.ndarray, edge_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the log-sum-exp of each node's edge scores and each edge's cumulative probability.

    Weights are summed as fixed-point integers so that other words in the batch cannot affect rounding.
    """
    max_scores = np.full(len(edge_counts), -np.inf)
    np.maximum.at(max_scores, target_nodes, scores)
    prefix_sums = lengths_to_offsets(
        (np.exp(scores - max_scores[target_nodes]) * 2**32).astype(np.int64)
    )
    bounds = prefix_sums[lengths_to_offsets(edge_counts)]
    totals = np.diff(bounds)
    cdf = (prefix_sums[1:] - bounds[target_nodes]) / totals[target_nodes]
    return max_scores + np.log(totals / 2**32), cdf.astype(np.float32)


def _random_uniform(seeds: np.ndarray | np.uint64, places: np.ndarray) -> np.ndarray:
    """Return a deterministic uniform value in [0, 1) for each seed and stream position in ``places``."""
    return (mix64(seeds + places.view(np.uint64) * HASH_BASE) >> 40).astype(
        "f4"
    ) / 2**24


def _sample_backward(
    lattice: _Lattice, word_ids: np.ndarray, word_offsets: np.ndarray, seeds: np.ndarray
) -> np.ndarray:
    """Return the sampled piece id starting at each byte, or -1. Each step is vectorized across words."""
    piece_by_start = np.full(word_offsets[-1], -1, np.int32)
    starts = word_offsets[:-1]
    positions = np.diff(word_offsets)
    while len(positions):
        draws = _random_uniform(seeds, positions)
        edges = lattice.first_edges[lattice.level_starts[positions] + word_ids]
        pending = np.flatnonzero(lattice.chances[edges] <= draws)
        while len(pending):
            edges[pending] += 1
            pending = pending[lattice.chances[edges[pending]] <= draws[pending]]
        positions = positions - lattice.lengths[edges]
        piece_by_start[starts + positions] = lattice.pieces[edges]
        active = np.flatnonzero(positions)
        starts = starts[active]
        positions = positions[active]
        word_ids = word_ids[active]
        seeds = seeds[active]
    return piece_by_start


def _piece_bytes(processor: SentencePieceProcessor, piece: int) -> bytes:
    """Return the bytes that a piece represents; empty for control, unknown and unused pieces."""
    token = processor.id_to_piece(piece)
    if processor.is_byte(piece):
        return bytes([int(token.strip("<>"), 16)])
    if (
        processor.is_control(piece)
        or processor.is_unknown(piece)
        or processor.is_unused(piece)
    ):
        return b""
    return token.replace(_SPACE_MARK, " ").encode()


def _log_probabilities(processor: SentencePieceProcessor) -> np.ndarray:
    """Return the log probability of each piece.

    Unigram scores are used directly. BPE scores are only ranks, so BPE models use a Zipf
    distribution over piece ids.
    """
    scores = np.array(
        [processor.get_score(piece) for piece in range(processor.get_piece_size())]
    )
    if (scores != scores.round()).any():
        return scores
    inverse_ranks = 1 / np.arange(1, len(scores) + 1)
    return np.log(inverse_ranks / inverse_ranks.sum())
