import re
import string
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from splitline.llm import jobs, pu_learning
from splitline.llm.quality_classifier import score_quality
from splitline.sources.scratch import staged
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    corrupt_text,
    stored,
    table,
    write_tables,
)


def make_training_df(spark, features, is_positive):
    columns = {
        "features": np.insert(features, 0, 1, axis=1).tolist(),
        "is_positive": is_positive,
    }
    return staged(
        spark.createDataFrame(
            pa.table(columns | {"is_unlabelled": ~is_positive})
        ).coalesce(2)
    )


def test_classifies_held_out_sample_documents(spark, sample_dir):
    results = {
        row.doc_id: row for row in jobs.classify_quality(spark, sample_dir).collect()
    }
    assert all(
        row.held_out == (zlib.crc32(str(n).encode()) % 5 == 0)
        for n, row in results.items()
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        for row in results.values()
    )
    labels = [
        label
        for label in stored(sample_dir, "labels")
        if results[label["doc_id"]].held_out
    ]
    for quality in (0, 1):
        is_correct = [
            results[label["doc_id"]].predicted == quality
            for label in labels
            if label["quality"] == quality
        ]
        assert sum(is_correct) >= 0.9 * len(is_correct)


def test_training_ignores_negative_and_held_out_labels(spark, rng, tmp_path_factory):
    docs = [
        (
            n,
            (
                corrupt_text(rng, generate_text(rng, 60))
                if n % 4 == 0
                else generate_text(rng, 60)
            ),
        )
        for n in range(200)
    ]
    is_held_out = {n: zlib.crc32(str(n).encode()) % 5 == 0 for n in range(200)}
    training_labels = [(n, 1) for n in range(120) if n % 4 and not is_held_out[n]]
    ignored_labels = [(n, int(is_held_out[n])) for n in range(120, 200)]
    baseline_scores, scores_with_ignored_labels = (
        dict(jobs.classify_quality(spark, data_dir).select("doc_id", "score").collect())
        for labels in (training_labels, training_labels + ignored_labels)
        for data_dir in [
            write_tables(
                tmp_path_factory.mktemp("labelled"), documents=docs, labels=labels
            )
        ]
    )
    assert scores_with_ignored_labels == pytest.approx(baseline_scores, abs=1e-6)
    assert all((score < 0.3) == (n % 4 == 0) for n, score in baseline_scores.items())


def test_recovers_prior_and_classes_without_negative_labels(spark):
    np_rng = np.random.default_rng(3)
    is_good = np.concatenate([np.ones(2000, bool), np_rng.random(6000) < 0.6])
    features = np_rng.normal(size=(8000, 2)) + np.where(is_good, 2, -2)[:, None] * [
        1,
        0,
    ]
    training_df = make_training_df(spark, features, np.arange(8000) < 2000)
    prior = pu_learning.estimate_prior(training_df, 3, 1e-4)
    weights = pu_learning.fit(training_df, 3, prior, 1e-4)
    assert prior == pytest.approx(0.6, abs=0.04)
    assert np.mean((weights[0] + features @ weights[1:] > 0) == is_good) > 0.96


def test_negative_class_risk_does_not_diverge(spark):
    # With this many features and so few rows, the unclipped unbiased risk would be unbounded below.
    features = np.random.default_rng(4).normal(size=(40, 30))
    is_positive = np.arange(40) < 10
    weights = pu_learning.fit(
        make_training_df(spark, features, is_positive), 31, 0.5, 1e-3
    )
    losses = np.logaddexp(0, weights[0] + features @ weights[1:])
    assert losses[~is_positive].mean() - 0.5 * losses[is_positive].mean() > -5


def run_gradient_descent(gradient_fn, n_weights):
    """Run gradient descent with a decaying step size, which also handles the non-smooth non-negative risk."""
    weights = np.zeros(n_weights)
    for step in range(20_000):
        weights -= gradient_fn(weights) * 300 / (300 + step)
    return weights


def test_prior_risk_and_scores_match_reference_fit(spark):
    np_rng = np.random.default_rng(5)
    l2_penalty = 1e-2
    is_good = np.r_[np.ones(300, bool), np_rng.random(900) < 0.6]
    is_positive = np.arange(1200) < 300
    features = np_rng.normal(size=(1200, 2)) + np.where(is_good, 1.5, -1.5)[:, None] * [
        1,
        0.5,
    ]
    x = np.insert(features, 0, 1, axis=1)

    def loss(weights, mask, sign):
        margins = sign * x[mask] @ weights
        return (
            np.logaddexp(0, margins).mean(),
            sign * x[mask].T @ (1 / (1 + np.exp(-margins))) / mask.sum(),
        )

    def risk(weights, prior):
        pos_loss = loss(weights, is_positive, -1)
        pos_as_neg_loss = loss(weights, is_positive, 1)
        neg_risk = [
            total - prior * pos
            for total, pos in zip(loss(weights, ~is_positive, 1), pos_as_neg_loss)
        ]
        ridge = l2_penalty * weights @ weights / 2, l2_penalty * weights
        return [
            prior * a + (neg_risk[0] > 0) * b + c
            for a, b, c in zip(pos_loss, neg_risk, ridge)
        ]

    logits = x @ run_gradient_descent(
        lambda w: (loss(w, is_positive, -1)[1] + loss(w, ~is_positive, 1)[1]) / 2
        + l2_penalty * w,
        3,
    )
    tail_rates = [
        (
            np.mean(logits[~is_positive] >= cutoff),
            np.mean(logits[is_positive] >= cutoff),
        )
        for cutoff in logits[is_positive]
    ]
    confidence_margin = np.sqrt(np.log(40) / 600) + np.sqrt(np.log(40) / 1800)
    unlabelled_rate, positive_rate = min(
        tail_rates, key=lambda rates: (rates[0] + confidence_margin) / rates[1]
    )

    training_df = make_training_df(spark, features, is_positive)
    assert pu_learning.estimate_prior(training_df, 3, l2_penalty) == pytest.approx(
        unlabelled_rate / positive_rate, abs=0.005
    )
    # An overestimated prior would push the negative-class risk below zero.
    for prior in (0.55, 0.75):
        actual, expected = pu_learning.fit(
            training_df, 3, prior, l2_penalty
        ), run_gradient_descent(lambda w: risk(w, prior)[1], 3)
        assert risk(actual, prior)[0] == pytest.approx(
            risk(expected, prior)[0], abs=2e-4
        )
        scores = sorted(
            score
            for (score,) in training_df.select(
                pu_learning.predict_probability(actual)
            ).collect()
        )
        np.testing.assert_allclose(
            scores, np.sort(1 / (1 + np.exp(-x @ expected))), atol=0.01
        )


def test_fit_raises_on_non_convergence(spark, monkeypatch):
    monkeypatch.setattr(pu_learning, "_MAX_PASSES", 1)
    with pytest.raises(ArithmeticError, match="did not settle"):
        pu_learning.fit(
            make_training_df(spark, np.arange(20.0)[:, None], np.arange(20) < 5),
            2,
            0.3,
            1e-4,
        )


def test_scores_decrease_as_more_words_are_scrambled(spark, rng, sample_dir):
    def scramble_words(text, fraction):
        """Replace about ``fraction`` of the words with random letters, preserving the text's structure."""

        def maybe_scramble(match):
            return (
                "".join(rng.choices(string.ascii_lowercase, k=len(match[0])))
                if rng.random() < fraction
                else match[0]
            )

        return re.sub("[a-z]+", maybe_scramble, text)

    texts = {row["doc_id"]: row["text"] for row in stored(sample_dir, "documents")}
    good_ids = [
        label["doc_id"] for label in stored(sample_dir, "labels") if label["quality"]
    ]
    held_out_texts = [
        scramble_words(texts[n], fraction)
        for fraction in (0, 0.25, 1)
        for n in good_ids[:50]
    ] + ["", None]
    rows = [
        *((n, text) for n, text in texts.items() if n not in good_ids[:50]),
        *enumerate(held_out_texts, -len(held_out_texts)),
    ]
    scored_df = score_quality(
        documents(spark, rows),
        table(spark, "labels", list(zip(good_ids[50:]))),
        col("doc_id") >= 0,
    )
    *scores, empty_score, null_score = [
        row.score for row in scored_df.filter("doc_id < 0").orderBy("doc_id").collect()
    ]
    intact, partly_scrambled, fully_scrambled = np.reshape(scores, (3, -1))
    assert (
        np.mean(intact >= 0.3) >= 0.95
        and fully_scrambled.max() < 0.3
        and empty_score == null_score < 0.3
    )
    assert (
        np.mean(intact > partly_scrambled) >= 0.9
        and (partly_scrambled > fully_scrambled).all()
        and len(set(intact)) >= 45
    )


def test_scores_edge_case_rows(spark, rng):
    rows = [
        *enumerate(
            [
                *(generate_text(rng, 50) for _ in range(30)),
                *EDGE_CASE_TEXTS,
                generate_text(rng, 80_000),
            ]
        ),
        (None, "a"),
        (3, "b"),
    ]
    docs_df = documents(spark, rows)
    positives_df = table(
        spark, "labels", list(zip([*range(20)] * 2 + [None, 30, 31, 999]))
    )
    actual = score_quality(docs_df, positives_df, prior=0.8).collect()
    assert len(actual) == len(rows) and all(0 <= row.score <= 1 for row in actual)
    assert all(row.score < 0.3 for row in actual if row.doc_id in (30, 31))
    assert {
        row.score for row in score_quality(docs_df, positives_df.limit(0)).collect()
    } == {0.5}
