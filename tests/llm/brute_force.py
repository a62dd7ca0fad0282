"""Brute-force reference implementations for testing the operators."""

import re
from collections.abc import Iterable, Sequence


def tokens(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())


def simhash(hashes: Sequence[int]) -> int:
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    groups = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = groups[src] | groups[dst]
        groups.update(dict.fromkeys(merged, merged))
    return {node: min(group) for node, group in groups.items()}


def levenshtein(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            substitution_cost = prev_row[j] + (source_char != target_char)
            row.append(min(row[-1] + 1, prev_row[j + 1] + 1, substitution_cost))
    return row[-1]


def tiles(
    pattern: Sequence, text: Sequence, min_length: int
) -> list[tuple[int, int, int]]:
    """Run greedy string tiling: repeatedly mark the longest unmarked match, earliest on ties."""
    pattern, text, matches = [*pattern, None], [*text, None], []
    while True:
        best = (0, 0, min_length - 1)
        for start, token in enumerate(pattern):
            for text_pos in (
                pos for pos, text_token in enumerate(text) if text_token == token
            ):
                length = 0
                while None is not pattern[start + length] == text[text_pos + length]:
                    length += 1
                best = max(best, (start, text_pos, length), key=lambda tile: tile[2])
        start, text_pos, length = best
        if length < min_length:
            return matches
        pattern[start : start + length] = text[text_pos : text_pos + length] = [
            None
        ] * length
        matches.append(best)
