"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993)."""

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

_FIRST_SEARCH_LENGTH = 16
_BASE, _MODULUS = 1_000_003, 2**61 - 1


class Tile(NamedTuple):
    """A match of ``length`` consecutive tokens between the pattern and the text."""

    pattern_start: int
    text_start: int
    length: int


def greedy_tiles(
    pattern: list[int], text: list[int | None], min_match: int
) -> list[Tile]:
    """Repeatedly mark the longest unmarked match until none of at least ``min_match`` tokens remains.

    Ties are broken by earliest position in the pattern, then in the text. ``None`` in the text
    never matches. The search length is halved whenever no match of that length remains.
    """
    unmarked_pattern: list[int | None] = list(pattern)
    unmarked_text, tiles = list(text), []
    search_length = max(min_match, _FIRST_SEARCH_LENGTH)
    while True:
        matches = _find_longest_matches(unmarked_pattern, unmarked_text, search_length)
        if not matches:
            if search_length == min_match:
                return tiles
            search_length = max(min_match, search_length // 2)
        for tile in sorted(matches):
            pattern_span = slice(tile.pattern_start, tile.pattern_start + tile.length)
            text_span = slice(tile.text_start, tile.text_start + tile.length)
            if (
                None not in unmarked_pattern[pattern_span]
                and None not in unmarked_text[text_span]
            ):
                unmarked_pattern[pattern_span] = unmarked_text[text_span] = [
                    None
                ] * tile.length
                tiles.append(tile)


def _find_longest_matches(
    pattern: list[int | None], text: list[int | None], min_length: int
) -> list[Tile]:
    """Return all longest common substrings, provided they have at least ``min_length`` tokens."""
    starts_by_hash = defaultdict(list)
    for start, digest in _window_hashes(pattern, min_length):
        starts_by_hash[digest].append(start)
    if not starts_by_hash:
        return []

    pattern, text = [*pattern, None], [*text, None]
    best_length, matches = min_length, []
    for text_start, digest in _window_hashes(text, min_length):
        for start in starts_by_hash.get(digest, ()):
            if (
                pattern[start - 1] is not None
                and pattern[start - 1] == text[text_start - 1]
            ):
                continue
            length = 0
            while (token := pattern[start + length]) is not None:
                if token != text[text_start + length]:
                    break
                length += 1
            if length > best_length:
                best_length, matches = length, []
            if length == best_length:
                matches.append(Tile(start, text_start, length))
    return matches


def _window_hashes(tokens: list[int | None], width: int) -> Iterator[tuple[int, int]]:
    """Yield the start index and rolling hash of every window of ``width`` unmarked tokens."""
    outgoing_weight = pow(_BASE, width, _MODULUS)
    digest = run_length = 0
    for position, token in enumerate(tokens):
        if token is None:
            digest = run_length = 0
            continue
        run_length += 1
        outgoing_token = tokens[position - width] if run_length > width else 0
        digest = (digest * _BASE + token - outgoing_token * outgoing_weight) % _MODULUS
        if run_length >= width:
            yield position - width + 1, digest
