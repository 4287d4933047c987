"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993).

Binary search finds the longest match length, so only the longest matches are enumerated. Each length costs a
few passes over the tokens, regardless of how often token runs repeat.
"""

from bisect import bisect_left
from collections import defaultdict, deque
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from splitline.llm.hashing import GOLDEN

_GOLDEN_INVERSE = np.uint64(pow(int(GOLDEN), -1, 1 << 64))


class Tile(NamedTuple):
    pattern_at: int
    text_at: int
    length: int


class _TokenSequence:
    """The tokens of the pattern or text, with a mask marking those already covered by tiles."""

    def __init__(self, tokens: Sequence[int]):
        self.tokens = np.asarray(tokens, np.int64)
        self.marks = np.zeros(len(tokens), bool)
        powers, self._inverse_powers = (
            np.cumprod(np.full(len(tokens), base)) for base in (GOLDEN, _GOLDEN_INVERSE)
        )
        self._sums = np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(self.tokens.view(np.uint64) * powers)]
        )

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and Karp-Rabin hash of every window of unmarked tokens."""
        n_marked = np.concatenate([[0], np.cumsum(self.marks)])
        starts = np.flatnonzero(n_marked[length:] == n_marked[:-length])
        return (
            starts,
            (self._sums[starts + length] - self._sums[starts])
            * self._inverse_powers[starts],
        )

    def is_free(self, start: int, length: int) -> bool:
        """Return whether the window is unmarked. No existing tile is shorter, so checking the endpoints is enough."""
        return not (self.marks[start] or self.marks[start + length - 1])


def find_greedy_tiles(
    pattern: Sequence[int], text: Sequence[int], min_length: int
) -> list[Tile]:
    """Find tiles by repeatedly marking the longest common run of unmarked tokens, down to ``min_length``.

    Matches may occur in any order and never share a token. Ties are broken by the earliest position in the
    pattern, then the earliest position in the text.
    """
    sequences, tiles, length = (
        (_TokenSequence(pattern), _TokenSequence(text)),
        [],
        min(len(pattern), len(text)),
    )

    def has_no_common_window(length: int) -> bool:
        return not _isin_sorted(
            sequences[1].windows(length)[1], sequences[0].windows(length)[1]
        ).any()

    while length >= min_length:
        if has_no_common_window(length):
            length = (
                min_length
                + bisect_left(range(min_length, length), True, key=has_no_common_window)
                - 1
            )
        if length >= min_length:
            tiles += _mark_matches(*sequences, length)
        length = min(
            length - 1,
            *(int(np.count_nonzero(~sequence.marks)) for sequence in sequences),
        )
    return tiles


def _mark_matches(
    pattern: _TokenSequence, text: _TokenSequence, length: int
) -> list[Tile]:
    """Mark and return matches of the given length. Tokens are compared first to rule out hash collisions."""
    (pattern_starts, pattern_hashes), (text_starts, text_hashes) = pattern.windows(
        length
    ), text.windows(length)
    starts_by_hash = defaultdict(deque)
    tiles = []
    is_shared = _isin_sorted(text_hashes, pattern_hashes)
    for t, window_hash in zip(
        text_starts[is_shared].tolist(), text_hashes[is_shared].tolist()
    ):
        starts_by_hash[window_hash].append(t)
    for p, window_hash in zip(pattern_starts.tolist(), pattern_hashes.tolist()):
        if not (candidates := starts_by_hash.get(window_hash)) or not pattern.is_free(
            p, length
        ):
            continue
        while candidates and not text.is_free(candidates[0], length):
            candidates.popleft()
        for t in candidates:
            if text.is_free(t, length) and np.array_equal(
                pattern.tokens[p : p + length], text.tokens[t : t + length]
            ):
                pattern.marks[p : p + length] = text.marks[t : t + length] = True
                tiles.append(Tile(p, t, length))
                break
    return tiles


def _isin_sorted(values: np.ndarray, lookup_values: np.ndarray) -> np.ndarray:
    lookup_values = np.sort(lookup_values)
    return lookup_values.searchsorted(values) < lookup_values.searchsorted(
        values, "right"
    )
