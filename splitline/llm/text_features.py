"""Features for text quality scoring: surface statistics and n-gram frequencies.

The n-gram features use hashed word unigrams, word bigrams and byte trigrams. The *counts* hold the document
frequency of each hash in the trusted corpus.
"""

import string
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from splitline.llm.batches import distinct, iter_slices, joined
from splitline.llm.corpus import to_utf8_bytes
from splitline.llm.hashing import (
    ALNUM_OR_NON_ASCII_MASK,
    GOLDEN,
    NON_WHITESPACE_MASK,
    hash_windows,
    hash_words,
)

_CHAR_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    "\n",
    ".",
    ",;:",
    "!?",
    "#*$%&",
    "|",
    "<>{}[]=\\/_^~@",
)
# Class 0 covers all other bytes, mostly lowercase letters and spaces.
_CHAR_CLASS_BY_BYTE = np.array(
    [
        next(
            (
                n
                for n, char_class in enumerate(_CHAR_CLASSES, 1)
                if chr(byte) in char_class
            ),
            0,
        )
        for byte in range(256)
    ]
)
_WORD_LENGTH_EDGES = (2, 4, 7, 11, 21)
_GRAM_KINDS, _HASH_BITS = 3, 18

N_SURFACE_FEATURES = len(_CHAR_CLASSES) + len(_WORD_LENGTH_EDGES) + 5
N_TEXT_FEATURES = N_SURFACE_FEATURES + 2 * _GRAM_KINDS


def count_ngrams(docs: DataFrame) -> np.ndarray:
    """Return document frequencies by n-gram type and hash. The result has a fixed size regardless of the corpus."""
    partition_counts = docs.select(to_utf8_bytes("text").alias("text")).mapInArrow(
        _count_partition_ngrams, "place long, n long"
    )
    totals = partition_counts.groupBy("place").sum("n").toArrow()
    counts = np.zeros(_GRAM_KINDS << _HASH_BITS, np.float32)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    return counts.reshape(_GRAM_KINDS, -1)


def extract_surface_features(texts: Sequence[bytes]) -> np.ndarray:
    """Return character class, word length and repetition ratios, square-root transformed to stabilize variance."""
    data, offsets = joined(texts, b" ")
    row_indices = _lengths_to_row_indices(np.diff(offsets))
    word_bounds = np.flatnonzero(np.diff(NON_WHITESPACE_MASK[data], prepend=False))
    word_length_bins = np.digitize(
        word_bounds[1::2] - word_bounds[::2], _WORD_LENGTH_EDGES
    )

    def compute_ratios(rows: np.ndarray, bins: np.ndarray, n_bins: int) -> np.ndarray:
        counts = np.bincount(
            rows * n_bins + bins, minlength=len(texts) * n_bins
        ).reshape(-1, n_bins)
        return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)

    words_per_text = hash_words(texts)
    trigrams_per_text = (hash_windows(words, 3) for words in words_per_text)
    lines_per_text = (list(filter(bytes.strip, text.split(b"\n"))) for text in texts)
    columns = [
        compute_ratios(row_indices, _CHAR_CLASS_BY_BYTE[data], len(_CHAR_CLASSES) + 1),
        compute_ratios(
            row_indices[word_bounds[::2]], word_length_bins, len(_WORD_LENGTH_EDGES) + 1
        ),
        [
            np.count_nonzero(words[1:] == words[:-1]) / max(len(words), 1)
            for words in words_per_text
        ],
        [
            (len(trigrams) - len(distinct(trigrams))) / max(len(trigrams), 1)
            for trigrams in trigrams_per_text
        ],
        [
            (len(lines) - len(set(lines))) / max(len(lines), 1)
            for lines in lines_per_text
        ],
    ]
    return np.sqrt(np.column_stack(columns))


def extract_ngram_features(
    texts: Sequence[bytes], counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per n-gram type, the fraction seen in trusted documents and the mean log document frequency.

    The second result is the leave-one-out variant, for texts included in ``counts``. Without n-grams, features are 0.
    """
    features, leave_one_out_features = [], []
    for (row_indices, hashes), type_counts in zip(_iter_ngram_hashes(texts), counts):
        n_grams, doc_freqs = (
            np.maximum(np.bincount(row_indices, minlength=len(texts)), 1),
            type_counts[hashes],
        )
        for columns, freqs in (
            (features, doc_freqs),
            (leave_one_out_features, np.maximum(doc_freqs - 1, 0)),
        ):
            columns += [
                np.bincount(row_indices, values, len(texts)) / n_grams
                for values in (freqs > 0, np.log1p(freqs))
            ]
    return np.column_stack(features), np.column_stack(leave_one_out_features)


def _iter_ngram_hashes(
    texts: Sequence[bytes],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and hashes of all n-grams, one n-gram type at a time. ASCII letters are lowercased."""
    texts = [text.lower() for text in texts]
    words, (data, offsets) = hash_words(texts, ALNUM_OR_NON_ASCII_MASK), joined(texts)
    word_rows = _lengths_to_row_indices(list(map(len, words)))
    words = np.concatenate(words)
    data = data.astype(np.uint64)
    byte_trigrams = (data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * GOLDEN
    ngrams_by_type = (
        (word_rows, words),
        (word_rows, hash_windows(words, 2)),
        (_lengths_to_row_indices(np.diff(offsets)), byte_trigrams),
    )
    for row_indices, hashes in ngrams_by_type:
        start_rows = row_indices[: len(hashes)]
        end_rows = row_indices[len(row_indices) - len(hashes) :]
        yield start_rows[start_rows == end_rows], (
            hashes.view(np.uint64)[start_rows == end_rows] >> 64 - _HASH_BITS
        ).view(np.int64)


def _lengths_to_row_indices(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    return np.repeat(np.arange(len(lengths)), lengths)


def _count_partition_ngrams(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((_GRAM_KINDS, 1 << _HASH_BITS), np.int64)
    for batch in iter_slices(batches, "text"):
        for (row_indices, hashes), type_counts in zip(
            _iter_ngram_hashes(batch["text"].to_pylist()), counts
        ):
            np.add.at(
                type_counts,
                distinct(row_indices << _HASH_BITS | hashes) % len(type_counts),
                1,
            )
    yield pa.record_batch({"place": np.flatnonzero(counts), "n": counts[counts > 0]})
