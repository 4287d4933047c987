from collections import defaultdict
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pytest

from splitline.llm import jobs, near_duplicates
from splitline.llm.components import find_connected_components
from splitline.llm.hashing import hash_words
from splitline.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    groups,
    find_similar_pairs,
)
from splitline.llm.signature_tree import (
    Member,
    TreeJoin,
    build_tree,
    overlap_upper_bound,
)
from splitline.llm.workspace import Workspace
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    to_sorted_tuples,
    generate_text,
    stored,
    split_words,
)


def shingles(text, width):
    words = split_words((text or "").encode().lower().decode())
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width, 0) + 1)
        if words
    )


def brute_force_links(sets, percent):
    """Compare all pairs and return the intersection size of each with Jaccard similarity of at least `percent`%."""
    pairs = ((a, b, len(sets[a] & sets[b])) for a, b in combinations(sorted(sets), 2))
    return {
        (a, b): n
        for a, b, n in pairs
        if n and 100 * n >= percent * (len(sets[a]) + len(sets[b]) - n)
    }


def reference_components(nodes, edges):
    component_ids = {node: node for node in nodes}
    while any(component_ids[a] != component_ids[b] for a, b in edges):
        for a, b in edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def expected_groups(texts, width, percent):
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    component_ids = reference_components(
        shingle_sets, brute_force_links(shingle_sets, percent)
    )
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), component_ids[doc_id])
        for doc_id in shingle_sets
    )


@pytest.fixture
def crowded_texts(rng):
    """Generate a large near-threshold cluster, a chain with dissimilar ends, texts sharing a passage, and edge cases."""
    original = generate_text(rng, 120)
    passage = generate_text(rng, 90)
    chain = [generate_text(rng, 100)]
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 1))
    long_text = generate_text(rng, 30_000)
    texts = [
        *(apply_random_edits(rng, original, rng.randrange(4)) for _ in range(70)),
        *(f"{passage} {generate_text(rng, rng.randrange(20))}" for _ in range(50)),
        *(generate_text(rng, rng.randrange(1, 40)) for _ in range(30)),
        *(
            *chain,
            original.upper(),
            long_text,
            apply_random_edits(rng, long_text, 100),
            "É a b",
            "é a b",
            "É  A\tB",
            *EDGE_CASE_TEXTS,
        ),
    ]
    rng.shuffle(texts)
    return dict(enumerate(texts, -20))


def test_sample_groups_match_brute_force(spark, sample_dir):
    texts = {row["doc_id"]: row["text"] for row in stored(sample_dir, "documents")}
    assert sorted(
        map(tuple, jobs.group_near_duplicates(spark, sample_dir).collect())
    ) == expected_groups(texts, 4, 85)


def test_groups_match_brute_force_with_small_tiles(
    spark, crowded_texts, nothing_is_small
):
    groups_df = groups(
        documents(spark, list(crowded_texts.items())),
        SimilarityConfig(4, 85, tile_sets=4, large_tile_sets=6),
    )
    assert sorted(map(tuple, groups_df.collect())) == expected_groups(
        crowded_texts, 4, 85
    )


def test_every_similar_pair_is_listed_once(spark, crowded_texts):
    members_df, pairs_df = find_similar_pairs(
        documents(spark, list(crowded_texts.items())),
        SimilarityConfig(5, 80, large_tile_sets=16),
    )
    doc_ids_by_set = defaultdict(list)
    for row in members_df.filter("set_no IS NOT NULL").collect():
        doc_ids_by_set[row.set_no].append(row.doc_id)
    shingle_sets = {
        set_no: shingles(crowded_texts[ids[0]], 5)
        for set_no, ids in doc_ids_by_set.items()
    }
    distinct_sets = {shingles(text, 5) for text in crowded_texts.values()} - {
        frozenset()
    }
    assert sorted(shingle_sets.values(), key=sorted) == sorted(
        distinct_sets, key=sorted
    )
    assert sorted(map(tuple, pairs_df.collect())) == sorted(
        (*pair, n) for pair, n in brute_force_links(shingle_sets, 80).items()
    )


def test_shuffled_rows_scale_linearly_for_templated_pages(spark, rng):
    def render_page():
        return " ".join(
            f"slot{i}value{rng.randrange(4)}" if i % 10 == 5 else f"word{i}"
            for i in range(200)
        )

    def run_grouping(texts):
        with patch.object(
            near_duplicates._SimilarityJoin,
            "_search",
            autospec=True,
            side_effect=count_and_search,
        ) as spy:
            shuffle_counts.append(0)
            actual = groups(
                documents(spark, list(enumerate(texts))), SimilarityConfig(4, 85)
            ).collect()
        assert spy.call_count == 2
        return sorted(map(tuple, actual))

    def count_and_search(
        join, units, spanning, original_search=near_duplicates._SimilarityJoin._search
    ):
        shuffle_counts[-1] += units.count()
        return original_search(join, units, spanning)

    texts, shuffle_counts = [render_page() for _ in range(990)], []
    texts += [text.replace("slot45value", "slot45other") for text in texts[:10]]
    assert run_grouping(texts) == expected_groups(dict(enumerate(texts)), 4, 85)
    run_grouping([*texts, *(render_page() for _ in range(1000))])
    assert shuffle_counts[1] <= 2.5 * shuffle_counts[0] < 2.5 * 20 * len(texts)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark, rng):
    a, b, c = (generate_text(rng, 200) for _ in range(3))
    rows = [
        (5, a),
        (3, apply_random_edits(rng, a, 1)),
        (None, a),
        (7, b),
        (7, b),
        (None, c),
        (8, None),
        (9, None),
        (3, "other"),
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert to_sorted_tuples(
        deduplicated_df.select("doc_id", "text").collect()
    ) == to_sorted_tuples([rows[1], *rows[4:]])


def test_deduplication_is_independent_of_row_order(spark, rng):
    text = generate_text(rng, 50)
    unique_row = (2, generate_text(rng, 50), "en", "web")
    rows = [*((1, text, "en", f"source {n}") for n in range(9)), unique_row]
    for input_rows in (rows, rows[::-1]):
        deduplicated_df = drop_near_duplicates(
            documents(spark, input_rows).selectExpr("*", "map(1, 2) AS `a.map`")
        )
        assert sorted(row[:4] for row in deduplicated_df.collect()) == [
            rows[0],
            unique_row,
        ]


def test_similarity_threshold_is_inclusive():
    def is_linked(n_shared, n_extra):
        sets = [np.arange(n_shared + n_extra), np.arange(n_shared)]
        return bool(
            list(
                TreeJoin(85, spanning=False).links(
                    [Member(n, s, len(s), n) for n, s in enumerate(sets)]
                )
            )
        )

    assert is_linked(17, 3) and not is_linked(16, 3)


def test_overlap_upper_bound_holds_for_saturated_bitmaps(rng):
    sets = [np.array(rng.sample(range(300), rng.randint(1, 200))) for _ in range(16)]
    for n_bits in (8, 64, 4096):
        left, right = (
            build_tree([Member(0, s, len(s), 0) for s in half], n_bits)
            for half in (sets[:8], sets[8:])
        )
        assert overlap_upper_bound(left, right) >= max(
            len(np.intersect1d(a, b)) for a in sets[:8] for b in sets[8:]
        )


@pytest.mark.parametrize("n_shared, most_comparisons", [(0, 0), (195, 299)])
def test_tree_join_prunes_disjoint_and_already_connected_pairs(
    monkeypatch, n_shared, most_comparisons
):
    np_rng = np.random.default_rng(1)
    comparisons = []
    original_intersect = np.intersect1d
    monkeypatch.setattr(
        np,
        "intersect1d",
        lambda *args, **kwargs: comparisons.append(1)
        or original_intersect(*args, **kwargs),
    )
    shared_hashes = np_rng.integers(2**62, size=n_shared)
    members = [
        Member(
            n,
            np.append(shared_hashes, np_rng.integers(2**62, size=200 - n_shared)),
            200,
            n,
        )
        for n in range(300)
    ]
    assert (
        len(list(TreeJoin(85, spanning=True).links(members)))
        == len(comparisons)
        == most_comparisons
    )


def test_finds_connected_components_in_chain_and_star_graphs(spark, rng):
    chain = rng.sample(range(1000), 150)
    edges = [
        *zip(chain, chain[1:]),
        *((2000, leaf) for leaf in range(1500, 1600)),
        (3000, 3000),
        (2000, 1500),
    ]
    component_ids = reference_components(
        {node for edge in edges for node in edge}, edges
    )
    with Workspace(spark) as workspace:
        actual = dict(
            find_connected_components(
                workspace.stage(spark.createDataFrame(edges, "a long, b long")),
                workspace,
            ).collect()
        )
    assert actual == {
        node: component_id
        for node, component_id in component_ids.items()
        if node != component_id
    }


def test_word_hashes_are_consistent_and_collision_free(rng):
    words = [
        "".join(rng.choices("ab\x00", k=rng.randint(1, 19))) for _ in range(20_000)
    ]
    texts = [" ".join(words[i : i + 100]).encode() for i in range(0, len(words), 100)]
    hashes = np.concatenate(hash_words(texts)).tolist()
    assert (
        len(set(zip(words, hashes, strict=True))) == len(set(words)) == len(set(hashes))
    )
