from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from splitline.llm import jobs
from splitline.llm.mixing import SourceMixer
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    to_sorted_tuples,
    stored,
    split_words,
)


def reference_targets(sizes):
    """Compute per-source word targets by capping them and redistributing the excess until convergence."""
    sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sources)}
    capped = {}
    while True:
        remaining_budget, uncapped = (
            1.5 * sum(sizes.values()) - sum(capped.values()),
            weights.keys() - capped.keys(),
        )
        targets = {
            source: remaining_budget * weights[source] / sum(map(weights.get, uncapped))
            for source in uncapped
        }
        if not (
            newly_capped := {
                source: 2 * sizes[source]
                for source in uncapped
                if targets[source] > 2 * sizes[source]
            }
        ):
            return targets | capped
        capped |= newly_capped


def assert_mix(decisions, input_rows):
    sizes, by_source = Counter(), defaultdict(list)
    for _, text, _, source in input_rows:
        sizes[source] += len(split_words(text))
    for row in decisions:
        by_source[row.source].append(row)
    assert to_sorted_tuples((r.doc_id, r.size) for r in decisions) == to_sorted_tuples(
        (r[0], len(split_words(r[1]))) for r in input_rows
    )
    for source, target in reference_targets(sizes).items():
        source_rows = by_source[source]
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in source_rows
        )
        assert all(
            row.taken == row.copies * row.size and 0 <= row.copies <= 2
            for row in source_rows
        )
        assert abs(sum(row.taken for row in source_rows) - target) <= max(
            max(row.size for row in source_rows) / 2, 0.02 * target
        )


def test_sample_mix_is_within_tolerance_of_targets(spark, sample_dir):
    rows = [
        (doc["doc_id"], doc["text"], None, doc["source"])
        for doc in stored(sample_dir, "documents")
    ]
    assert_mix(jobs.mix_sources(spark, sample_dir).collect(), rows)


def test_mix_handles_edge_cases_and_is_independent_of_row_order(
    spark, rng, nothing_is_small
):
    sources = ["hot"] * 6 + ["", "Z", "a", "é", "￿", "😀", None]
    rows = [
        (n, "w " * int(rng.lognormvariate(3, 1)), None, rng.choice(sources))
        for n in range(900)
    ]
    rows += [(None, text, None, "odd") for text in EDGE_CASE_TEXTS] + [
        (1, None, None, "wordless"),
        rows[0],
    ]
    mixer = SourceMixer(documents(spark, rows))
    shuffled_mixer = SourceMixer(documents(spark, rows[::-1]).repartition(7))
    plan = mixer.plan(mixer.cycling_weights([3, 1, 2]), 1.5, 2)
    decisions = mixer.decisions(plan).collect()
    assert_mix(decisions, rows)

    mixed_df = shuffled_mixer.documents(
        shuffled_mixer.plan(shuffled_mixer.cycling_weights([3, 1, 2]), 1.5, 2)
    )
    assert mixed_df.columns == documents(spark, []).columns
    expected = [
        (row.doc_id, row.source, "theirs")
        for row in decisions
        for _ in range(row.copies)
    ]
    assert to_sorted_tuples(
        mixed_df.select("doc_id", "source", "size").collect()
    ) == to_sorted_tuples(expected)


def test_samples_have_fixed_size_and_match_inclusion_probabilities(spark):
    # Sampling 30% of the words in proportion to size gives inclusion probabilities of 0.191 (8 words) and 0.358 (15).
    rows = [(n, "w " * (8 if n % 2 else 15), None, "listed") for n in range(4000)] + [
        (-1, "w", None, "unlisted")
    ]
    weights_df = spark.createDataFrame([("listed", 1)], "source string, weight int")
    samples = []
    for seed in (1, 2):
        mixer = SourceMixer(documents(spark, rows), seed)
        sampled_rows = (
            mixer.decisions(mixer.plan(weights_df, 0.3, 1, size_exponent=1))
            .filter(col("copies") > 0)
            .collect()
        )
        assert len(sampled_rows) == 1098 and {row.source for row in sampled_rows} == {
            "listed"
        }
        assert sum(row.size == 8 for row in sampled_rows) / 2000 == pytest.approx(
            0.191, abs=0.025
        )
        samples.append({row.doc_id for row in sampled_rows})
    assert samples[0] != samples[1]


def test_selected_documents_match_reference_pareto_sampling(spark, rng):
    rows = [(n, "w " * rng.randint(1, 63), None, "only") for n in range(3000)]
    mixer = SourceMixer(documents(spark, rows))
    by_size_bucket = defaultdict(list)
    for row in mixer.decisions(
        mixer.plan(mixer.cycling_weights([1]), 1.6, 2, size_exponent=1)
    ).collect():
        by_size_bucket[row.size.bit_length()].append(row)
    sizes = [len(text) // 2 for _, text, *_ in rows]
    inclusion_per_word = 0.6 * sum(sizes) / sum(size * size for size in sizes)
    assert all(
        row.inclusion == pytest.approx(inclusion_per_word * row.size)
        for row in by_size_bucket[6]
    )

    def odds(probability):
        return probability / (1 - probability)

    for bucket_rows in by_size_bucket.values():
        sampled_ids = {row.doc_id for row in bucket_rows if row.copies == 2}
        ranked_rows = sorted(
            bucket_rows,
            key=lambda row: (
                odds(row.draw) / odds(row.inclusion) if row.inclusion else 0
            ),
        )
        assert sampled_ids == {
            row.doc_id for row in ranked_rows[: len(sampled_ids)]
        } and all(row.copies for row in bucket_rows)
        assert abs(len(sampled_ids) - sum(row.inclusion for row in bucket_rows)) <= 1


@pytest.mark.parametrize("target", [46_250, 29_000, 53_000])
def test_meets_target_with_skewed_document_sizes(spark, target):
    rows = [
        (n, "w " * size, None, "skewed")
        for n, size in enumerate([20_000, *[100] * 150])
    ]
    mixer = SourceMixer(documents(spark, rows))
    decisions = mixer.decisions(
        mixer.plan(mixer.cycling_weights([1]), target / 35_000, 2)
    ).collect()
    assert (
        abs(sum(row.taken for row in decisions) - target) <= 50
        and max(row.copies for row in decisions) <= 2
    )
