"""Merkle manifest of a corpus: one root hash covering all rows, and an inclusion proof per row.

Each group of rows, such as a language, has its own tree, and the groups' *subroots* are the leaves of a
top-level tree. At each level, a parent is the SHA-256 of the concatenated hex digests of ``arity``
consecutive nodes. The last parent may have fewer children, or just one.

A node is stored on the row of its first leaf, so its siblings are at fixed row offsets and can be read with lag
and lead. Windows are partitioned into bounded blocks of leaves, whose roots are the leaves of the next *tier*.
A tier of ten binary levels takes one shuffle, no window partition exceeds a block, and texts are never shuffled.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    isnotnull,
    isnull,
    lag,
    last,
    lead,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    struct,
    transform,
    when,
)

from splitline.llm.workspace import Workspace
from splitline.operators.hints import with_join_hint
from splitline.operators.ranking import with_row_numbers


@dataclass(frozen=True)
class MerkleScheme:
    """Tree settings: the ``fields`` hashed into a leaf, the column that groups rows into trees, and the arity.

    ``block_nodes`` limits the window partition size and does not affect any digest.
    """

    fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")
    group_by: str = "lang"
    arity: int = 2
    block_nodes: int = 1024

    def __post_init__(self):
        if not self.fields or not 2 <= self.arity <= self.block_nodes:
            raise ValueError(f"not a usable scheme: {self}")

    def leaf(self) -> Column:
        """Hash a row's fields, encoding each as ``<UTF-8 byte length>:<value>``, or ``-`` if null."""
        values = (col(name).cast("string") for name in self.fields)
        length_prefixed = (
            concat(octet_length(value).cast("string"), lit(":"), value)
            for value in values
        )
        return _digest(*(coalesce(field, lit("-")) for field in length_prefixed))

    def strides(self) -> list[int]:
        """Return the row offset between adjacent nodes at each level of a tier."""
        strides = [1]
        while strides[-1] * self.arity**2 <= self.block_nodes:
            strides.append(strides[-1] * self.arity)
        return strides


def build_manifest(docs: DataFrame, scheme: MerkleScheme = MerkleScheme()) -> DataFrame:
    """Return doc_id, leaf, subroot, root and ``proof`` (the sibling hashes from leaf to root) for each row.

    Each proof step holds the concatenated digests to the ``left`` and ``right`` of the node. Leaves are sorted by
    doc_id and groups by byte order, both with nulls first. Ties on doc_id are broken by leaf hash, and duplicate
    rows each get a leaf. A single node is its own root. Null and empty values hash differently, texts are never
    truncated, extra columns are ignored, and an empty table yields an empty manifest.
    """
    # Encode the group as a non-null join key that preserves the sort order.
    tree_key = coalesce(
        concat(lit("+"), col(scheme.group_by).cast("string")), lit("")
    ).alias("tree")
    with Workspace(docs.sparkSession) as workspace:
        leaves = docs.select("doc_id", tree_key, scheme.leaf().alias("node"))
        leaves = workspace.stage(
            leaves.withColumn("copy", monotonically_increasing_id())
        )
        leaf_proofs, subroots = _build_trees(
            with_row_numbers(leaves, ["tree"], ["doc_id", "node", "copy"]).drop("copy"),
            scheme,
            workspace,
        )

        subroots = subroots.selectExpr("tree AS group", "'' AS tree", "node")
        subroot_proofs, _ = _build_trees(
            with_row_numbers(subroots, ["tree"], ["group"]), scheme, workspace
        )
        subroot_proofs = workspace.lookup(
            subroot_proofs.selectExpr(
                "group AS tree", "proof AS onwards", "top AS root"
            )
        )
        columns = (
            "doc_id",
            "node AS leaf",
            "top AS subroot",
            "root",
            "concat(proof, onwards) AS proof",
        )
        return workspace.result(
            leaf_proofs.join(subroot_proofs, "tree").selectExpr(*columns)
        )


def folded_root(leaf: Column | str, proof: Column | str) -> Column:
    """Recompute the root hash from a leaf and its proof."""
    return aggregate(
        proof, leaf, lambda node, step: _digest(step["left"], node, step["right"])
    )


def proof_digest(proof: Column | str) -> Column:
    """Return the SHA-256 of a proof's sibling hashes, concatenated level by level and left to right."""
    return _digest(
        array_join(
            transform(proof, lambda step: concat(step["left"], step["right"])), ""
        )
    )


def diff_against_manifest(
    docs: DataFrame, manifest: DataFrame, scheme: MerkleScheme = MerkleScheme()
) -> DataFrame:
    """Return doc_id, leaf and ``surplus`` (corpus row count minus manifest row count) where the counts differ."""
    corpus_leaves = docs.select(
        "doc_id", scheme.leaf().alias("leaf"), lit(1).alias("surplus")
    )
    signed_counts = corpus_leaves.union(manifest.select("doc_id", "leaf", lit(-1)))
    return (
        signed_counts.groupBy("doc_id", "leaf")
        .agg(F.sum("surplus").alias("surplus"))
        .filter("surplus != 0")
    )


def verify_manifest(
    docs: DataFrame, manifest: DataFrame, scheme: MerkleScheme = MerkleScheme()
) -> DataFrame:
    """Add ``folded_root``, recomputed from each current row and its proof, and a ``verified`` flag to the manifest.

    A deleted row has a null ``folded_root``. Duplicate rows are indistinguishable, so all fail if one has changed.
    If several changed rows share an id, the minimum leaf hash is used. Use `diff_against_manifest` to find added rows.
    """
    with Workspace(docs.sparkSession) as workspace:
        changes = workspace.stage(
            diff_against_manifest(docs, manifest, scheme)
        ).withColumn("id", struct("doc_id"))
        added = (
            changes.filter("surplus > 0")
            .groupBy("id")
            .agg(F.min("leaf").alias("successor"))
        )
        removed = (
            changes.filter("surplus < 0")
            .join(added, "id", "left")
            .select("leaf", "surplus", "successor")
        )
        removed = with_join_hint(workspace.result(removed))
    current_leaf = when(isnull("surplus"), col("leaf")).otherwise(col("successor"))
    recomputed = manifest.join(removed, "leaf", "left").withColumn(
        "folded_root", folded_root(current_leaf, "proof")
    )
    return recomputed.selectExpr(
        *manifest.columns, "folded_root", "folded_root <=> root AS verified"
    )


def _digest(*parts: Column) -> Column:
    return sha2(concat(*parts), 256)


def _build_trees(
    nodes: DataFrame, scheme: MerkleScheme, workspace: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Return the row-numbered nodes with their tree's root (``top``) and ``proof``, and one root node per tree."""
    block_size = scheme.strides()[-1] * scheme.arity
    tier = workspace.stage(
        _build_tier(
            nodes.withColumn("block", expr(f"(place - 1) DIV {block_size}")), scheme
        )
    )
    block_roots = tier.filter(f"(place - 1) % {block_size} = 0").selectExpr(
        "tree",
        "top AS node",
        "block + 1 AS place",
        f"(place_total - 1) DIV {block_size} + 1 AS place_total",
    )
    block_roots = workspace.stage(block_roots)
    if block_roots.filter("place_total > 1").isEmpty():
        return tier, block_roots
    block_proofs, roots = _build_trees(block_roots, scheme, workspace)
    block_proofs = workspace.lookup(
        block_proofs.selectExpr("tree", "place - 1 AS block", "proof AS onwards", "top")
    )
    joined = tier.drop("top").join(block_proofs, ["tree", "block"])
    return joined.withColumn("proof", concat("proof", "onwards")).drop("onwards"), roots


def _build_tier(nodes: DataFrame, scheme: MerkleScheme) -> DataFrame:
    """Add each node's block root (``top``) and its ``proof`` up to that root."""
    block_window = Window.partitionBy("tree", "block").orderBy("place")
    df = nodes.withColumn("top", col("node"))
    step_cols = []
    sibling_offsets = range(1, scheme.arity)
    for stride in scheme.strides():
        index, last_index = (
            expr(f"({name} - 1) DIV {stride}") for name in ("place", "place_total")
        )
        child_index = index % scheme.arity
        n_children = least(last_index - (index - child_index) + 1, lit(scheme.arity))
        left = (
            when(child_index >= n, lag("top", n * stride).over(block_window))
            for n in reversed(sibling_offsets)
        )
        right = (
            when(
                child_index + n < n_children, lead("top", n * stride).over(block_window)
            )
            for n in sibling_offsets
        )
        siblings = struct(
            concat_ws("", *left).alias("left"), concat_ws("", *right).alias("right")
        )

        step_cols.append(step_col := f"step_{stride}")
        parent = when(last_index == 0, col("top")).when(
            child_index == 0, _digest(col("top"), col(step_col)["right"])
        )
        df = df.withColumn(
            step_col, when(isnotnull("top") & (last_index > 0), siblings)
        ).withColumn("top", parent)

    # Forward-fill: at each level, a row's ancestor is the last node at or before that row.
    running_window = block_window.rowsBetween(Window.unboundedPreceding, 0)
    block_root, *proof_steps = (
        last(name, ignorenulls=True).over(running_window)
        for name in ("top", *step_cols)
    )
    return df.select(
        *nodes.columns,
        block_root.alias("top"),
        array_compact(array(*proof_steps)).alias("proof"),
    )
