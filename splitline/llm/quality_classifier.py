"""Document quality classifier trained on trusted and unlabelled text, without negative examples.

Features come from `text_features` and are transformed into deviations above or below the trusted documents' mean.
Every deviation starts with a negative weight, and training determines which ones matter.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    coalesce,
    col,
    expr,
    lit,
    stddev_pop,
    when,
)

from splitline.llm import pu_learning, text_features
from splitline.llm.batches import make_sliced_udf
from splitline.llm.corpus import WORD_PATTERN, null_to_empty, to_utf8_bytes
from splitline.llm.text_features import N_TEXT_FEATURES, N_SURFACE_FEATURES
from splitline.llm.workspace import Workspace
from splitline.tasks import to_list_array, to_matrix

# Lower bound on the standard deviation, for features that are nearly constant across trusted documents.
_MIN_FEATURE_SCALE = 0.01
# Weight of an outlier feature never observed in the corpus. A few such outliers are enough to reject a text.
_OUTLIER_PRIOR_WEIGHT = -3.0


def score_quality(
    docs: DataFrame,
    trusted: DataFrame,
    learn_from: Column | None = None,
    prior: float | None = None,
    penalty: float = 1e-3,
) -> DataFrame:
    """Score each row's similarity to the trusted documents, returning doc_id, ``score`` (0 to 1) and ``prior``.

    ``trusted`` lists the doc_id of good documents. All rows matching ``learn_from`` are unlabelled training
    examples, and the trusted ones among them are also positives. Duplicate rows count separately. ``prior`` is the
    fraction of good documents in the training data, and is estimated if omitted. If there are no trusted training
    rows, every score equals the prior, or 0.5 if none was given.

    Scores use the full, untruncated text and no other column. Null, empty or blank texts are never treated as
    trusted, and a fitted model scores them 0. Empty input returns no rows.
    """
    if prior is not None and not 0 < prior < 1:
        raise ValueError("prior must lie between 0 and 1")
    is_unlabelled = (
        lit(True) if learn_from is None else coalesce(learn_from, lit(False))
    )
    flags = is_unlabelled.alias("is_unlabelled"), null_to_empty("text").rlike(
        WORD_PATTERN
    ).alias("has_word")
    with Workspace(docs.sparkSession) as work:
        df = (
            docs.select("doc_id", "text", *flags)
            .join(
                work.lookup(
                    trusted.select("doc_id", lit(True).alias("is_positive")).distinct()
                ),
                "doc_id",
                "left",
            )
            .withColumn(
                "is_positive",
                expr("is_positive IS NOT NULL AND is_unlabelled AND has_word"),
            )
        )
        counts = docs.sparkSession.sparkContext.broadcast(
            text_features.count_ngrams(df.filter("is_positive"))
        )
        feature_udf = make_sliced_udf(
            partial(_extract_features, counts=counts),
            "struct<scored: array<double>, left_out: array<double>>",
        )
        df = work.stage(df.withColumn("text", feature_udf(to_utf8_bytes("text"))))

        # Train on leave-one-out features for trusted texts to avoid leakage from their own n-gram counts.
        training_features = when(col("is_positive"), col("text.left_out")).otherwise(
            col("text.scored")
        )
        feature_cols = [training_features[i] for i in range(N_TEXT_FEATURES)]
        trusted_stats = df.filter("is_positive").agg(
            *(array(*map(agg_fn, feature_cols)) for agg_fn in (avg, stddev_pop))
        )
        means, stddevs = trusted_stats.first()
        if means[0] is None:
            default_score = lit(prior or 0.5)
            return docs.select(
                "doc_id", default_score.alias("score"), default_score.alias("prior")
            )

        def transform_features(raw_features: pa.Array) -> pa.Array:
            return to_list_array(
                _compute_outlier_features(to_matrix(raw_features), means, stddevs)
            )

        outlier_features = arrow_udf(transform_features, "array<double>")(
            training_features
        ).alias("features")
        training_df = work.stage(
            df.filter("is_unlabelled").select(
                "is_positive", "is_unlabelled", outlier_features
            )
        )
        prior_weights = np.r_[
            0, np.full(N_SURFACE_FEATURES + N_TEXT_FEATURES, _OUTLIER_PRIOR_WEIGHT)
        ]
        prior = prior or pu_learning.estimate_prior(
            training_df, len(prior_weights), penalty
        )
        weights = pu_learning.fit(
            training_df, len(prior_weights), prior, penalty, prior_weights
        )

        def predict_scores(raw_features: pa.Array) -> pa.Array:
            margins = (
                _compute_outlier_features(to_matrix(raw_features), means, stddevs)
                * weights
            ).sum(axis=1)
            return pa.array(np.exp(-np.logaddexp(0, -margins)))

        score_col = (
            when(col("has_word"), arrow_udf(predict_scores, "double")("text.scored"))
            .otherwise(0.0)
            .alias("score")
        )
        return work.result(df.select("doc_id", score_col, lit(prior).alias("prior")))


def _extract_features(column: pa.Array, counts: Broadcast) -> pa.Array:
    texts = column.to_pylist()
    surface = text_features.extract_surface_features(texts)
    feature_arrays = [
        to_list_array(np.hstack([surface, ngram]))
        for ngram in text_features.extract_ngram_features(texts, counts.value)
    ]
    return pa.StructArray.from_arrays(feature_arrays, ["scored", "left_out"])


def _compute_outlier_features(
    raw_features: np.ndarray, means: Sequence[float], stddevs: Sequence[float]
) -> np.ndarray:
    """Return an intercept column and an outlier score per feature and direction.

    Scores are near 0 within three standard deviations of the mean and grow slowly beyond that. High n-gram overlap
    with trusted text is never penalized, so only surface features are also scored for upward deviations.
    """
    z_scores = (raw_features - means) / np.maximum(stddevs, _MIN_FEATURE_SCALE)
    excess = (
        np.logaddexp(
            0, 2 * (np.hstack([z_scores[:, :N_SURFACE_FEATURES], -z_scores]) - 3)
        )
        / 2
    )
    return np.column_stack([np.ones(len(raw_features)), np.log1p(excess / 4)])
