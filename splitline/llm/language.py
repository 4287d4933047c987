"""Language identification using rank-order character n-gram profiles.

A profile lists the most frequent character n-grams of length one to three, taken from lowercased words
padded with a space on each side. A text is assigned the language with the smallest out-of-place distance
(Cavnar and Trenkle, "N-gram-based text categorization", 1994).
"""

import unicodedata
from collections.abc import Iterator, Sequence
from functools import cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, make_valid_utf8, row_number

from splitline.llm.batches import (
    iter_slices,
    make_sliced_udf,
    concat_ranges,
    find_run_starts,
)
from splitline.llm.corpus import null_to_empty

UNDETERMINED = "und"
# Enough for 10,000 languages at the default profile size.
MAX_ENTRIES = 4_000_000

# Every letter's code point fits in 18 bits, so a trigram and a text index pack into one sortable integer.
_LETTER_BITS = 18
_GRAM_BITS = 3 * _LETTER_BITS
_MAX_TEXTS_PER_BATCH = 1 << (63 - _GRAM_BITS)
_CHARS_PER_CHUNK = 1 << 19
_SPACE_CODE_POINT = ord(" ")


class LanguageProfiles(NamedTuple):
    """Up to ``size`` entries per language, sorted by n-gram. Each has a rank and a language index into ``names``."""

    size: int
    names: list[str]
    grams: np.ndarray
    ranks: np.ndarray
    languages: np.ndarray


def fit_language_profiles(docs: DataFrame, size: int = 400) -> LanguageProfiles:
    """Fit profiles on all rows with a non-null ``lang``, including duplicates. Frequency ties are broken by n-gram.

    Texts are never truncated, extra columns are ignored, and an empty table yields no profiles. Profiles are
    serialized with every task, so more than `MAX_ENTRIES` n-grams in total raise a `ValueError`.
    """
    labelled = docs.filter(col("lang").isNotNull()).select(
        "lang", _sanitize_utf8("text").alias("text")
    )
    counts = labelled.mapInArrow(
        partial(_count_by_language, letters=_build_letter_table()),
        "lang string, gram long, n long",
    )
    by_frequency = Window.partitionBy("lang").orderBy(desc("n"), "gram")
    ranked = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    ranked = ranked.withColumn("rank", row_number().over(by_frequency)).filter(
        col("rank") <= size
    )
    entries = (
        ranked.select("gram", "rank", "lang")
        .limit(MAX_ENTRIES + 1)
        .toArrow()
        .sort_by("gram")
    )
    if len(entries) > MAX_ENTRIES:
        raise ValueError(f"lang has too many values for profiles of {size} n-grams")
    names, lang_indices = np.unique(
        np.array(entries["lang"].to_pylist(), object), return_inverse=True
    )
    return LanguageProfiles(
        size,
        names.tolist(),
        entries["gram"].to_numpy(),
        entries["rank"].to_numpy() - 1,
        lang_indices,
    )


def detect_language(text: Column | str, profiles: LanguageProfiles) -> Column:
    """Return a struct of ``lang`` and ``score``, from 0 (no shared n-grams) to 1 (identical profiles).

    The result is `UNDETERMINED` with score 0 if the text is null or has no letters, or if there are no profiles.
    Ties go to the first language by name. Texts are never truncated.
    """
    predict = partial(
        _predict_languages, profiles=profiles, letters=_build_letter_table()
    )
    return make_sliced_udf(predict, "struct<lang: string, score: double>")(
        _sanitize_utf8(text)
    )


def filter_by_language_score(
    docs: DataFrame, profiles: LanguageProfiles, min_score: float = 0.25
) -> DataFrame:
    """Keep rows whose language score is at least ``min_score``, which must be positive. All columns are preserved.

    If there are no profiles to score against, only rows whose text has no letters are dropped.
    """
    if not profiles.names:
        return docs.filter(col("text").rlike(r"\p{L}"))
    return docs.filter(detect_language("text", profiles)["score"] >= min_score)


def _sanitize_utf8(text: Column | str) -> Column:
    return make_valid_utf8(null_to_empty(text))


@cache
def _build_letter_table() -> np.ndarray:
    """Build a code point lookup table that lowercases letters and combining marks and maps the rest to a space."""
    characters = map(chr, range(1 << _LETTER_BITS))
    return np.array(
        [
            (
                ord(c.lower()[0])
                if unicodedata.category(c)[0] in "LM"
                else _SPACE_CODE_POINT
            )
            for c in characters
        ],
        np.int32,
    )


def _count_ngrams(
    texts: Sequence[str], letters: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return text indices, n-grams and counts, sorted by text and n-gram, for up to `_MAX_TEXTS_PER_BATCH` texts."""
    points = np.frombuffer(f"  {' '.join(texts)} ".encode("utf-32-le"), np.uint32)
    text_indices = np.repeat(
        np.arange(len(texts), dtype=np.int16), [len(text) + 1 for text in texts]
    )
    keys, counts = _count_chunk_ngrams(points, text_indices, letters)
    for offset in range(_CHARS_PER_CHUNK, len(text_indices), _CHARS_PER_CHUNK):
        chunk_keys, chunk_counts = _count_chunk_ngrams(
            points[offset:], text_indices[offset:], letters
        )
        keys, inverse = np.unique(np.append(keys, chunk_keys), return_inverse=True)
        counts = np.bincount(inverse, np.append(counts, chunk_counts)).astype(np.int64)
    return keys >> _GRAM_BITS, keys & ((1 << _GRAM_BITS) - 1), counts


def _count_chunk_ngrams(
    points: np.ndarray, text_indices: np.ndarray, letters: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Count the n-grams that end in the next chunk. ``points`` starts two code points before the chunk."""
    codes = letters.take(points[: _CHARS_PER_CHUNK + 2], mode="clip").astype(np.int64)
    is_letter = codes[2:] != _SPACE_CODE_POINT
    follows_letter = codes[1:-1] != _SPACE_CODE_POINT
    unigrams = (
        codes[2:] | text_indices[:_CHARS_PER_CHUNK].astype(np.int64) << _GRAM_BITS
    )
    bigrams = unigrams | codes[1:-1] << _LETTER_BITS
    trigrams = bigrams | codes[:-2] << 2 * _LETTER_BITS
    keys = np.sort(
        np.concatenate(
            [
                unigrams[is_letter],
                bigrams[is_letter | follows_letter],
                trigrams[follows_letter],
            ]
        )
    )
    run_starts = find_run_starts(keys)
    return keys[run_starts], np.diff(run_starts, append=len(keys))


def _count_by_language(
    batches: Iterator[pa.RecordBatch], letters: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in iter_slices((batch.sort_by("lang") for batch in batches), "text"):
        texts_by_lang: dict[str, list[str]] = {}
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
            texts_by_lang.setdefault(lang, []).append(text)
        for lang, lang_texts in texts_by_lang.items():
            _, grams, counts = _count_ngrams([" ".join(lang_texts)], letters)
            yield pa.record_batch(
                {"lang": pa.repeat(lang, len(grams)), "gram": grams, "n": counts}
            )


def _score_languages(
    texts: Sequence[str], profiles: LanguageProfiles, letters: np.ndarray
) -> np.ndarray:
    """Score each text against each language as 1 - (out-of-place distance / maximum possible distance)."""
    text_indices, grams, counts = _count_ngrams(texts, letters)
    n_grams = np.bincount(text_indices, minlength=len(texts))
    ranks = np.empty(len(grams), np.int64)
    ranks[np.argsort((text_indices << 32) - counts, kind="stable")] = concat_ranges(
        0, n_grams
    )
    text_indices, grams, ranks = (
        column[ranks < profiles.size] for column in (text_indices, grams, ranks)
    )

    # An n-gram missing from a profile gets the maximum penalty, `size`, so only matches need to be scored.
    match_starts = profiles.grams.searchsorted(grams)
    n_matches = profiles.grams.searchsorted(grams, "right") - match_starts
    match_indices = concat_ranges(match_starts, n_matches)
    match_scores = profiles.size - np.abs(
        np.repeat(ranks, n_matches) - profiles.ranks[match_indices]
    )
    flat_indices = (
        np.repeat(text_indices, n_matches) * len(profiles.names)
        + profiles.languages[match_indices]
    )
    totals = np.bincount(
        flat_indices, match_scores, len(texts) * len(profiles.names)
    ).reshape(len(texts), -1)
    return totals / (profiles.size * np.clip(n_grams, 1, profiles.size))[:, None]


def _predict_languages(
    column: pa.Array, profiles: LanguageProfiles, letters: np.ndarray
) -> pa.Array:
    texts = column.to_pylist()
    lang_indices = np.full(len(texts), len(profiles.names))
    best_scores = np.zeros(len(texts))
    scorable_indices = [
        i
        for i, text in enumerate(texts)
        if profiles.names and any(map(str.isalpha, text))
    ]
    for start in range(0, len(scorable_indices), _MAX_TEXTS_PER_BATCH):
        batch_indices = scorable_indices[start : start + _MAX_TEXTS_PER_BATCH]
        scores = _score_languages([texts[i] for i in batch_indices], profiles, letters)
        lang_indices[batch_indices], best_scores[batch_indices] = scores.argmax(
            axis=1
        ), scores.max(axis=1)
    names = pa.array([*profiles.names, UNDETERMINED])
    return pa.StructArray.from_arrays(
        [names.take(lang_indices), best_scores], ["lang", "score"]
    )
