import zlib
from collections import Counter

import pytest

from splitline.llm import jobs, language
from splitline.llm.language import (
    detect_language,
    filter_by_language_score,
    fit_language_profiles,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    stored,
    write_tables,
)

LANGUAGES = ("de", "en", "fr")


def reference_profile(texts, profile_size):
    """Rank the most frequent character n-grams in pure Python."""
    words = "".join(c.lower() if c.isalpha() else " " for c in " ".join(texts)).split()
    ngram_counts = Counter(
        f" {w} "[i : i + n]
        for w in words
        for n in (1, 2, 3)
        for i in range(len(w) + 3 - n)
    )
    del ngram_counts[" "]
    return {
        ngram: rank
        for rank, ngram in enumerate(
            sorted(ngram_counts, key=lambda g: (-ngram_counts[g], len(g), g))[
                :profile_size
            ]
        )
    }


def nearest(text, profiles, profile_size):
    text_profile = reference_profile([text or ""], profile_size)
    if not text_profile:
        return "und", 0.0
    distance, lang = min(
        (
            sum(
                abs(rank - ranks[ngram]) if ngram in ranks else profile_size
                for ngram, rank in text_profile.items()
            ),
            lang,
        )
        for lang, ranks in profiles.items()
    )
    return lang, pytest.approx(1 - distance / (profile_size * len(text_profile)))


@pytest.fixture
def labelled(rng):
    return [
        (n, generate_text(rng, 80, LANGUAGES[n % 3]).title(), LANGUAGES[n % 3])
        for n in range(45)
    ]


def test_predictions_and_scores_match_reference(spark, rng, labelled):
    profiles = fit_language_profiles(
        documents(spark, [*labelled, (50, None, "en"), (51, "zzz " * 900, None)]),
        size=60,
    )
    expected_profiles = {
        lang: reference_profile(
            [text for _, text, label in labelled if label == lang], 60
        )
        for lang in LANGUAGES
    }
    texts = [*EDGE_CASE_TEXTS, "漢字", generate_text(rng, 200_000, "fr")]
    texts += [generate_text(rng, 1 + n % 9, LANGUAGES[n % 3]) for n in range(1800)]
    predictions = (
        documents(spark, list(enumerate(texts)))
        .select("doc_id", detect_language("text", profiles))
        .collect()
    )
    assert [tuple(row[1]) for row in sorted(predictions)] == [
        nearest(text, expected_profiles, 60) for text in texts
    ]


def test_held_out_accuracy_on_sample_meets_threshold(spark, sample_dir):
    labels = {doc["doc_id"]: doc["lang"] for doc in stored(sample_dir, "documents")}
    predictions = jobs.identify_languages(spark, sample_dir).collect()
    assert {row.doc_id: row.held_out for row in predictions} == {
        doc_id: zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in labels
    }
    is_correct = [
        row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert sum(is_correct) >= 0.95 * len(is_correct) and all(
        0 <= row.score <= 1 for row in predictions
    )


def test_held_out_labels_do_not_leak_into_training(spark, labelled, tmp_path):
    rows = [
        (doc_id, text, "leak" if zlib.crc32(str(doc_id).encode()) % 4 == 2 else lang)
        for doc_id, text, lang in labelled
    ]
    predictions = jobs.identify_languages(
        spark, write_tables(tmp_path, documents=rows)
    ).collect()
    assert {row.doc_id: row.lang_pred for row in predictions} == {
        doc_id: lang for doc_id, _, lang in labelled
    }


def test_filter_drops_only_texts_matching_no_language_profile(spark, labelled):
    unmatched_rows = [(90, None, "en"), (91, "12 ?", "en"), (92, "漢字 кот", None)]
    docs_df = documents(spark, [*labelled, (None, "the", None), *unmatched_rows])
    filtered_df = filter_by_language_score(docs_df, fit_language_profiles(docs_df))
    assert filtered_df.columns == docs_df.columns
    assert {row.doc_id for row in filtered_df.collect()} == {*range(45), None}


def test_language_is_undetermined_without_training_labels(spark):
    docs_df = documents(spark, [(1, "some text")])
    assert tuple(
        docs_df.select(detect_language("text", fit_language_profiles(docs_df))).first()[
            0
        ]
    ) == ("und", 0.0)


def test_counts_duplicate_rows_and_breaks_ties_by_language_name(spark):
    def fit_and_predict(rows):
        profiles = fit_language_profiles(documents(spark, rows), size=2)
        return (
            documents(spark, [(1, "b")])
            .select(detect_language("text", profiles))
            .first()[0]
            .lang
        )

    rows = [(1, "a a", "first"), (2, "b", "first"), (3, "b", "second")]
    assert (fit_and_predict(rows), fit_and_predict([*rows, rows[1], rows[1]])) == (
        "second",
        "first",
    )


def test_rejects_high_cardinality_language_column(spark, labelled, monkeypatch):
    monkeypatch.setattr(language, "MAX_ENTRIES", 1000)
    with pytest.raises(ValueError, match="too many values"):
        fit_language_profiles(
            documents(
                spark, [(doc_id, text, str(doc_id)) for doc_id, text, _ in labelled]
            )
        )
