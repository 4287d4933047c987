"""Suffix array construction using the DC3 difference-cover algorithm.

Based on Kärkkäinen, Sanders and Burkhardt, "Linear work suffix array construction", 2006.
"""

import numpy as np


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of the lexicographically sorted suffixes of a sequence of positive integers."""
    n = len(symbols)
    if n < 2:
        return np.arange(n)
    text = np.concatenate([symbols, np.zeros(3, np.int64)])
    base = max(int(text.max()), len(text)) + 1
    pairs = text[:-1] * base + text[1:]
    if base**3 >= 2**63:
        pairs = np.unique(pairs, return_inverse=True)[1]

    # Sort the triples at positions 1 and 2 modulo 3. The first list always ends in a padded triple,
    # a sentinel that stops suffix comparisons from continuing into the second list.
    sample = np.concatenate([np.arange(1, n + 1, 3), np.arange(2, n, 3)])
    triples = pairs[sample] * base + text[sample + 2]
    order = np.argsort(triples)
    sorted_triples = triples[order]
    triple_ranks = np.empty(len(sample), np.int64)
    triple_ranks[order] = np.cumsum(
        np.concatenate([[True], sorted_triples[1:] != sorted_triples[:-1]])
    )

    # Break ties between equal triples by recursing on the sequence of their ranks.
    if triple_ranks[order[-1]] < len(sample):
        order = build_suffix_array(triple_ranks)
    sample = sample[order]
    sample = sample[sample < n]
    rank = np.zeros(len(text), np.int64)
    rank[sample] = np.arange(1, len(sample) + 1)

    # Compare non-sample suffixes with sample suffixes using one or two symbols followed by a known rank.
    def one_symbol_key(starts: np.ndarray) -> np.ndarray:
        return text[starts] * base + rank[starts + 1]

    def two_symbol_key(starts: np.ndarray) -> np.ndarray:
        return pairs[starts] * base + rank[starts + 2]

    non_sample = np.argsort(one_symbol_key(np.arange(0, n, 3))) * 3
    is_mod1 = sample % 3 == 1
    merge_positions = (
        np.arange(len(non_sample))
        + np.searchsorted(one_symbol_key(sample[is_mod1]), one_symbol_key(non_sample))
        + np.searchsorted(two_symbol_key(sample[~is_mod1]), two_symbol_key(non_sample))
    )
    merged = np.full(n, -1)
    merged[merge_positions] = non_sample
    merged[merged < 0] = sample
    return merged


def find_repeated_prefixes(
    data: np.ndarray, is_eligible: np.ndarray, length: int
) -> np.ndarray:
    """Return the sorted eligible positions whose next ``length`` bytes also occur at another eligible position."""
    suffixes = build_suffix_array(data.astype(np.int64) + 1)
    suffixes = suffixes[is_eligible[suffixes]]
    word_bytes = 8 if length >= 8 else 1
    words = np.ndarray(len(data) - word_bytes + 1, f"<u{word_bytes}", data, strides=1)
    left, right = suffixes[:-1], suffixes[1:]
    for offset in (length - word_bytes, *range(0, length - word_bytes, word_bytes)):
        is_match = words[left + offset] == words[right + offset]
        left, right = left[is_match], right[is_match]
    is_repeated = np.zeros(len(data), bool)
    is_repeated[left] = is_repeated[right] = True
    return np.flatnonzero(is_repeated)
