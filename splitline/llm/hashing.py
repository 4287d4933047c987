"""Vectorized 64-bit hashing of words and word n-grams."""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np

from splitline.llm.batches import joined, lengths_to_offsets, concat_ranges

# The SplitMix64 finalizer multipliers, and 2**64 divided by the golden ratio.
_FIRST, _SECOND, GOLDEN = (
    np.uint64(n) for n in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0x9E3779B97F4A7C15)
)

# Lookup tables marking the byte values that count as part of a word.
NON_WHITESPACE_MASK = np.array([not bytes([byte]).isspace() for byte in range(256)])
ALNUM_OR_NON_ASCII_MASK = np.array(
    [bytes([byte]).isalnum() or byte >= 0x80 for byte in range(256)]
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a uint64 bijection in which each output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * _FIRST
    values = (values ^ (values >> 27)) * _SECOND
    return values ^ (values >> 31)


def hash_words(
    texts: Sequence[bytes], word_byte_mask: np.ndarray = NON_WHITESPACE_MASK
) -> list[np.ndarray]:
    """Return the word hashes of each text, in word order."""
    data, offsets = joined(texts, b" " * 8)
    boundaries = np.flatnonzero(np.diff(word_byte_mask[data], prepend=False))
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    hashes = (
        _hash_spans(data, starts, lengths) if len(starts) else np.zeros(0, np.int64)
    )
    return [
        hashes[start:stop]
        for start, stop in pairwise(np.searchsorted(starts, offsets).tolist())
    ]


def hash_windows(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Return one hash per sliding window of ``width`` consecutive words."""
    n_windows = max(len(word_hashes) - width + 1, 0)
    word_hashes = word_hashes.view(np.uint64)
    hashes = word_hashes[:n_windows]
    for shift in range(1, width):
        hashes = hashes * GOLDEN + word_hashes[shift : shift + n_windows]
    return mix64(hashes).view(np.int64)


def _hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash spans in 8-byte chunks. ``data`` must extend at least seven bytes past the last span."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=1)
    n_chunks = (lengths + 7) >> 3
    chunk_offsets = concat_ranges(0, n_chunks) << 3
    excess_bytes = np.maximum(chunk_offsets + 8 - np.repeat(lengths, n_chunks), 0)
    chunks = uint64_view[np.repeat(starts, n_chunks) + chunk_offsets] << (
        excess_bytes << 3
    ).view(np.uint64)
    sums = np.add.reduceat(
        mix64(mix64(chunks) + chunk_offsets.view(np.uint64)),
        lengths_to_offsets(n_chunks)[:-1],
    )
    return mix64(sums + lengths.view(np.uint64)).view(np.int64)
