"""Check the manifest against a pure-Python Merkle tree reference. All documents here are synthetic."""

from collections import defaultdict
from hashlib import sha256

import pytest

from splitline.llm import jobs
from splitline.llm.merkle import (
    MerkleScheme,
    build_manifest,
    diff_against_manifest,
    proof_digest,
    verify_manifest,
)
from tests.llm.support import EDGE_CASE_TEXTS, documents, to_sorted_tuples, stored


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def reference_leaf_hash(doc_id, text, lang, source, n_chars):
    values = (doc_id, source, lang, n_chars, text)
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def reference_tree(nodes, arity):
    """Return the Merkle root and each leaf's inclusion proof (its left and right siblings at each level)."""
    proofs, stride = [[] for _ in nodes], 1
    while len(nodes) > 1:
        for leaf_idx, proof in enumerate(proofs):
            node_idx = leaf_idx // stride
            group_start = node_idx - node_idx % arity
            proof.append(
                (
                    "".join(nodes[group_start:node_idx]),
                    "".join(nodes[node_idx + 1 : group_start + arity]),
                )
            )
        nodes, stride = [
            digest(*nodes[i : i + arity]) for i in range(0, len(nodes), arity)
        ], stride * arity
    return nodes[0], proofs


def reference_manifest(rows, arity=2):
    rows_by_lang = defaultdict(list)
    for row in sorted(
        rows,
        key=lambda row: (row[0] is not None, row[0] or 0, reference_leaf_hash(*row)),
    ):
        rows_by_lang[row[2]].append(row)
    langs = sorted(
        rows_by_lang, key=lambda lang: (lang is not None, (lang or "").encode())
    )
    subtrees = [
        reference_tree([reference_leaf_hash(*row) for row in rows_by_lang[lang]], arity)
        for lang in langs
    ]
    root, subroot_proofs = reference_tree([subroot for subroot, _ in subtrees], arity)
    return [
        (row[0], reference_leaf_hash(*row), subroot, root, proof + subroot_proof)
        for lang, (subroot, proofs), subroot_proof in zip(
            langs, subtrees, subroot_proofs
        )
        for row, proof in zip(rows_by_lang[lang], proofs)
    ]


def manifest_to_tuples(manifest_df):
    return to_sorted_tuples(
        (*row[:4], list(map(tuple, row.proof))) for row in manifest_df.collect()
    )


def test_sample_manifest_matches_reference_and_verifies(spark, sample_dir, out):
    jobs.seal_documents(spark, sample_dir).write.parquet(out)
    rows = [tuple(doc.values()) for doc in stored(sample_dir, "documents")]
    assert manifest_to_tuples(spark.read.parquet(out)) == to_sorted_tuples(
        reference_manifest(rows)
    )
    assert [
        row.verified for row in jobs.verify_documents(spark, sample_dir, out).collect()
    ] == [True] * len(rows)


@pytest.mark.parametrize(("arity", "block_nodes"), [(2, 4), (3, 10)])
def test_edge_case_rows_and_multi_tier_trees_match_reference(
    spark, nothing_is_small, arity, block_nodes
):
    doc_counts = {"hot": 37, None: 1, "": 2, "Z": 3, "a": 4, "é": 5, "￿": 9, "😀": 16}
    rows = [
        (7 * n - 20, f"text {n}", lang, "web", n)
        for lang, n_docs in doc_counts.items()
        for n in range(n_docs)
    ]
    rows += [
        (None, text, "odd", None, None)
        for text in (*EDGE_CASE_TEXTS, "long " * 400_000)
    ] + [rows[0]] * 3
    manifest_df = build_manifest(
        documents(spark, rows), MerkleScheme(arity=arity, block_nodes=block_nodes)
    )
    assert manifest_to_tuples(manifest_df) == to_sorted_tuples(
        reference_manifest(rows, arity)
    )


def test_single_leaf_is_the_root(spark):
    manifest_df = build_manifest(documents(spark, [(12, "é", None, "", 1)]))
    [row] = manifest_df.withColumn("siblings", proof_digest("proof")).collect()
    assert (
        row.leaf == row.subroot == row.root == digest("2:12", "0:", "-", "1:1", "2:é")
    )
    assert (row.proof, row.siblings) == ([], digest())


def test_only_modified_and_missing_rows_fail_verification(spark):
    rows = [(n, f"text {n}", ("en", "de")[n % 2], "web", 6) for n in range(9)] + [
        (None, "x", "en", None, None)
    ]
    manifest_df = build_manifest(documents(spark, [*rows, rows[3], rows[4]]))
    modified = (0, "text 0!", "en", "web", 6)
    relabelled = (1, "text 1", "en", "web", 6)
    added = (20, "", "en", "web", 0)
    current_df = documents(
        spark,
        [
            modified,
            relabelled,
            added,
            *rows[3:9],
            rows[4],
            (None, "y", "en", None, None),
        ],
    )
    results = verify_manifest(current_df, manifest_df).collect()
    assert to_sorted_tuples(
        [row.doc_id] for row in results if not row.verified
    ) == to_sorted_tuples(zip([0, 1, 2, 3, 3, None]))

    recomputed_roots = {row.doc_id: row.folded_root for row in results}
    assert (
        recomputed_roots[0]
        == reference_manifest([modified, *rows[1:], rows[3], rows[4]])[0][3]
        and recomputed_roots[2] is None
    )
    assert {
        row.doc_id
        for row in diff_against_manifest(current_df, manifest_df).collect()
        if row.surplus > 0
    } == {0, 1, 20, None}


def test_rejects_invalid_schemes():
    for kwargs in ({"arity": 1}, {"arity": 8, "block_nodes": 4}, {"fields": ()}):
        with pytest.raises(ValueError):
            MerkleScheme(**kwargs)
