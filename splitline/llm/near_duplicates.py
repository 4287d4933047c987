"""Exact Jaccard similarity join on document word shingles.

A document's shingle set holds its distinct n-grams of ``shingle_words`` words, with ASCII letters lowercased.
A shorter text forms a single shingle; a null or blank text has an empty set and matches nothing.
Shingles are compared by 64-bit hashes.

Sets are compared using signature trees. A single tree over the whole corpus would have all bits set in its upper
levels, so Spark first partitions the sets into small buckets without losing any similar pair:

1. Deduplicate identical sets.
2. Prune sets that have too many unique shingles to meet the similarity threshold.
3. Apply prefix filtering. Each shared shingle maps to a bucket keyed by the first set that contains it. With shingles
   ordered from rare to common, two similar sets must share a shingle in their prefixes. Each set is assigned only
   to the buckets of its prefix, so near duplicates are compared in a few buckets instead of once per shingle.
4. Split large buckets into tiles and join one or two tiles at a time per task. A first pass over small tiles connects
   the near duplicates. Only sets left unconnected move on to large tiles, which keeps the number of tile pairs low.
"""

from collections.abc import Iterator
from dataclasses import astuple, dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    greatest,
    isnull,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    struct,
)

from splitline.llm.batches import (
    from_list_array,
    distinct,
    iter_slices,
    to_list_array,
    rebatch_by_group,
)
from splitline.llm.components import find_connected_components
from splitline.llm.corpus import content_key, to_utf8_bytes
from splitline.llm.hashing import hash_windows, hash_words
from splitline.llm.signature_tree import Link, Member, TreeJoin
from splitline.llm.workspace import Workspace
from splitline.operators.hints import with_join_hint
from splitline.operators.ranking import with_running_totals

# Oversampling factor for step 2, relative to the fraction of shingles that must be unique to prune a set.
# A lower value only prunes fewer sets.
_PROBE_MARGIN = 1.4
_JOIN_UNIT_KEYS = ("bucket", "tile", "other_tile")


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle width, Jaccard threshold and tile size limits. Tile sizes don't affect results."""

    shingle_words: int = 5
    percent: int = 80
    tile_sets: int = 128
    tile_shingles: int = 1 << 21
    large_tile_sets: int = 8192

    def __post_init__(self):
        if min(astuple(self)) < 1 or self.percent > 100:
            raise ValueError(f"not a usable similarity: {self}")


class SimilarPairs(NamedTuple):
    """Result of a similarity join.

    ``members`` has doc_id, n_shingles and set_no. Identical shingle sets share a set_no, which is null for empty sets.
    ``links`` has set_a, set_b and overlap, with one row per similar pair of distinct sets.
    """

    members: DataFrame
    links: DataFrame


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> SimilarPairs:
    """Return all similar pairs. Unlike `groups`, this is quadratic in the size of a near-duplicate cluster."""
    with Workspace(docs.sparkSession) as work:
        join = _SimilarityJoin(docs, similarity, work)
        members = join.rows.join(
            join.sets.select("set_key", "set_no"), "set_key", "left"
        )
        return SimilarPairs(
            work.result(members.select("doc_id", "n_shingles", "set_no")),
            work.result(join.links()),
        )


def groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return doc_id, n_shingles and component_id for every input row, including duplicates.

    component_id is the smallest doc_id in the row's connected component. Rows with a null doc_id are matched
    normally, and component_id is null only if every doc_id in the component is null. Texts are never truncated,
    extra columns are ignored, and empty input returns no rows.
    """
    with Workspace(docs.sparkSession) as work:
        rows = _SimilarityJoin(docs, similarity, work).rows_with_first()
        return work.result(
            rows.select(
                "doc_id", "n_shingles", col("first.doc_id").alias("component_id")
            )
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest doc_id (nulls last) in each near-duplicate cluster, with all its columns.

    Ties are broken by text hash. Among rows with the same doc_id and text, the one whose string representation
    sorts first is kept. Only those rows are shuffled for this final tie-break.
    """
    with Workspace(docs.sparkSession) as work:
        rows = _SimilarityJoin(docs, similarity, work).rows_with_first()
        key_counts = rows.groupBy(
            "doc_id", "key", (col("first") == _dedup_sort_key()).alias("stays")
        ).count()
        duplicate_keys = work.result(
            key_counts.filter("count > 1 OR NOT stays").drop("count")
        )
    unique_docs = _join_on_document(docs, duplicate_keys, "left_anti")
    tied_keys = duplicate_keys.filter("stays")
    if tied_keys.isEmpty():
        return unique_docs
    min_row = min_by(struct("*"), struct("*").cast("string")).alias("row")
    return unique_docs.union(
        _join_on_document(docs, tied_keys, "left_semi")
        .groupBy("doc_id", "text")
        .agg(min_row)
        .select("row.*")
    )


class _SimilarityJoin:
    """Staged similarity join. ``rows`` has one row per document, and ``sets`` one per distinct non-empty set."""

    def __init__(self, docs: DataFrame, similarity: SimilarityConfig, work: Workspace):
        self._similarity, self._work = similarity, work
        texts = docs.select(
            col("doc_id").cast("long"),
            content_key(to_utf8_bytes("text")),
            to_utf8_bytes("text"),
        )
        summaries = texts.toDF("doc_id", "key", "text").mapInArrow(
            partial(_summarize_shingle_sets, similarity=similarity),
            "doc_id long, key binary, set_key binary, n_shingles long, probes array<long>",
        )
        self.rows = work.stage(
            summaries.withColumn("row_no", monotonically_increasing_id())
        )
        self.sets = work.stage(
            self.rows.filter("n_shingles > 0")
            .groupBy("set_key", col("n_shingles").alias("size"))
            .agg(
                F.min("row_no").alias("set_no"), F.min(_dedup_sort_key()).alias("first")
            )
        )
        self._shingled = work.stage(
            self._shingle(docs, work.lookup(self._sets_not_isolated()))
        )
        self._members = work.stage(self._in_buckets())

    def links(self) -> DataFrame:
        """Return all similar pairs of distinct sets."""
        members = self._in_tiles(
            self._members, self._similarity.large_tile_sets
        ).withColumn("group", col("set_no"))
        pairs = self._search(
            _build_self_join_units(members).unionByName(
                self._tile_pairs(members, members)
            ),
            spanning=False,
        )
        return pairs.select(
            least("a", "b").alias("set_a"), greatest("a", "b").alias("set_b"), "overlap"
        ).distinct()

    def rows_with_first(self) -> DataFrame:
        """Return ``rows`` with ``first``, the smallest `_dedup_sort_key` in each row's connected component."""
        grouped = _assign_groups(self.sets, self._components())
        first_by_group = self._work.lookup(
            grouped.groupBy("group").agg(F.min("first").alias("first"))
        )
        first_by_set = self._work.lookup(
            grouped.select("set_key", "group")
            .join(first_by_group, "group")
            .drop("group")
        )
        return self.rows.join(first_by_set, "set_key", "left").withColumn(
            "first", coalesce("first", _dedup_sort_key())
        )

    def _sets_not_isolated(self) -> DataFrame:
        """Return candidate sets, pruning those with too many unique shingles to meet the threshold.

        Probes include every shingle in a fixed hash range, so a probe that occurs once is unique to its set.
        """
        set_ids = with_join_hint(self.sets.select(col("set_no").alias("row_no")))
        probes = self.rows.join(set_ids, "row_no", "left_semi").select(
            "row_no", explode("probes").alias("shingle")
        )
        probe_counts = probes.groupBy("shingle").agg(
            count("*").alias("n_sets"), F.min("row_no").alias("set_no")
        )
        unique_counts = (
            probe_counts.filter("n_sets = 1")
            .groupBy("set_no")
            .agg(count("*").alias("n_own"))
        )
        is_candidate = self._can_reach(col("size") - coalesce("n_own", lit(0)))
        return (
            self.sets.join(unique_counts, "set_no", "left")
            .filter(is_candidate)
            .select("set_no", "first.doc_id", "first.key")
        )

    def _shingle(self, docs: DataFrame, candidates: DataFrame) -> DataFrame:
        texts = docs.join(candidates, _is_same_document(docs, candidates)).select(
            candidates["set_no"], to_utf8_bytes(docs["text"])
        )
        shingle_fn = partial(_shingle_batches, width=self._similarity.shingle_words)
        return (
            texts.toDF("set_no", "text")
            .distinct()
            .mapInArrow(shingle_fn, "set_no long, shingles array<long>")
        )

    def _in_buckets(self) -> DataFrame:
        """Assign sets to buckets by prefix filtering, returning bucket, set_no, size and reach.

        ``reach`` is an upper bound on overlap: the number of the set's shingles at least as frequent as the bucket's.
        """
        shingles = self._shingled.select("set_no", explode("shingles").alias("shingle"))
        shingle_counts = shingles.groupBy("shingle").agg(
            count("*").alias("n_sets"), F.min("set_no").alias("bucket")
        )
        shared_shingles = shingles.join(
            self._work.lookup(shingle_counts.filter("n_sets > 1")), "shingle"
        )
        frequency_window = Window.partitionBy("set_no").orderBy(
            desc("n_sets"), desc("bucket")
        )
        return (
            shared_shingles.groupBy("set_no", "n_sets", "bucket")
            .count()
            .withColumn("reach", F.sum("count").over(frequency_window))
            .join(self.sets.select("set_no", "size"), "set_no")
            .filter(self._can_reach(col("reach")))
            .groupBy("bucket", "set_no", "size")
            .agg(F.max("reach").alias("reach"))
        )

    def _can_reach(self, overlap: Column) -> Column:
        return 100 * overlap >= self._similarity.percent * col("size")

    def _in_tiles(
        self, members: DataFrame, sets_per_tile: Column | int, *partition_cols: str
    ) -> DataFrame:
        """Split each bucket into tiles, ordered by set size. ``is_split`` flags buckets that may span several tiles."""
        capacity = self._similarity.tile_shingles
        load = least(
            lit(capacity), greatest("size", floor(lit(capacity) / sets_per_tile))
        )
        with_totals = with_running_totals(
            members, ["bucket", *partition_cols], ["size", "set_no"], load=load
        )
        tiled = with_totals.withColumns(
            {
                "tile": expr(f"(load - 1) div {capacity}"),
                "is_split": col("load_total") > capacity,
            }
        )
        return self._work.stage(tiled.drop("load", "load_total"))

    def _components(self) -> DataFrame:
        """Find the connected components of the similarity graph in two passes.

        The first pass self-joins each tile along with its bucket's pivot (the most representative set), which connects
        most of the bucket. Only sets not connected to the pivot are then compared with each other and with the rest.
        """
        members = self._in_tiles(self._members, self._similarity.tile_sets)
        split_members = members.filter("is_split")
        pivot_expr = max_by(
            struct("set_no", "reach"),
            struct(col("reach") / col("size"), -col("set_no")),
        )
        pivots = self._work.stage(
            split_members.groupBy("bucket")
            .agg(pivot_expr.alias("set"))
            .select("bucket", "set.*")
        )
        replicated_pivots = (
            split_members.select("bucket", "tile").distinct().join(pivots, "bucket")
        )
        tiles = (
            members.select(*replicated_pivots.columns)
            .unionByName(replicated_pivots)
            .withColumn("group", col("set_no"))
        )
        components = find_connected_components(
            self._search(_build_self_join_units(tiles), spanning=True), self._work
        )

        grouped = _assign_groups(split_members, components)
        pivot_groups = self._work.lookup(
            _assign_groups(pivots, components).select("bucket", "group")
        )
        unconnected = self._work.stage(
            grouped.join(pivot_groups, ["bucket", "group"], "left_anti")
        )
        if unconnected.isEmpty():
            return components
        new_links = self._search(
            self._units_of(
                unconnected,
                grouped.join(pivot_groups, ["bucket", "group"], "left_semi"),
            ),
            spanning=True,
        )
        return (
            components
            if new_links.isEmpty()
            else find_connected_components(
                new_links.select("a", "b").union(components), self._work
            )
        )

    def _units_of(self, unconnected: DataFrame, connected: DataFrame) -> DataFrame:
        """Build join units that compare each bucket's unconnected sets with each other and with its connected sets.

        Unconnected sets are replicated to every tile of connected sets, so those tiles are sized to match the number
        of unconnected sets, clamped between the small and large tile sizes.
        """
        min_sets = self._similarity.tile_sets
        max_sets = self._similarity.large_tile_sets
        connected = connected.join(
            unconnected.groupBy("bucket").agg(count("*").alias("n_apart")), "bucket"
        )
        members = unconnected.unionByName(
            connected, allowMissingColumns=True
        ).withColumn("is_apart", isnull("n_apart"))
        sets_per_tile = expr(
            f"IF(is_apart, {max_sets}, least(greatest(n_apart, {min_sets}), {max_sets}))"
        )
        tiled = self._in_tiles(members, sets_per_tile, "is_apart")
        # Give connected tiles negative numbers so that they are paired with every unconnected tile.
        unconnected = tiled.filter("is_apart")
        all_tiles = tiled.withColumn("tile", expr("IF(is_apart, tile, -1 - tile)"))
        return _build_self_join_units(unconnected).unionByName(
            self._tile_pairs(unconnected, all_tiles)
        )

    def _tile_pairs(self, left: DataFrame, right: DataFrame) -> DataFrame:
        """Build join units that pair each left tile with the lower-numbered right tiles in its bucket.

        Pairs ruled out by the tiles' size and overlap bounds are pruned before their sets are shuffled.
        """

        def compute_tile_bounds(members: DataFrame, prefix: str) -> DataFrame:
            bounds = members.groupBy("bucket", "tile").agg(
                F.min("size"), F.max("reach")
            )
            return self._work.stage(
                bounds.toDF(
                    "bucket", f"{prefix}tile", f"{prefix}least", f"{prefix}reach"
                )
            )

        percent = self._similarity.percent
        is_candidate = (100 + percent) * least(
            "reach", "other_reach"
        ) >= percent * expr("least + other_least")
        pairs = (
            compute_tile_bounds(left, "")
            .join(compute_tile_bounds(right, "other_"), "bucket")
            .filter(is_candidate)
            .filter("other_tile < tile")
        )
        pairs = self._work.lookup(pairs.select(*_JOIN_UNIT_KEYS))
        left_members = left.join(pairs, ["bucket", "tile"]).withColumn(
            "is_right", lit(False)
        )
        right_members = right.withColumnRenamed("tile", "other_tile").join(
            pairs, ["bucket", "other_tile"]
        )
        return _select_unit_columns(
            left_members.unionByName(right_members.withColumn("is_right", lit(True)))
        )

    def _search(self, units: DataFrame, spanning: bool) -> DataFrame:
        # A bucket's tiles are the largest join units. Assign them round-robin, as hash partitioning would cause skew.
        n_partitions = int(units.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        partition_id = expr(
            f"int(pmod(hash(bucket, other_tile - tile) + tile, {n_partitions}))"
        )
        partitioned = self._shingled.join(
            self._work.lookup(units), "set_no"
        ).repartitionById(n_partitions, partition_id)
        join_fn = partial(
            _join_units, percent=self._similarity.percent, spanning=spanning
        )
        return self._work.stage(
            partitioned.sortWithinPartitions(*_JOIN_UNIT_KEYS).mapInArrow(
                join_fn, "a long, b long, overlap long"
            )
        )


def _dedup_sort_key() -> Column:
    return struct(col("doc_id").isNull().alias("lacks_id"), "doc_id", "key")


def _is_same_document(docs: DataFrame, doc_keys: DataFrame) -> Column:
    return docs["doc_id"].eqNullSafe(doc_keys["doc_id"]) & (
        content_key(to_utf8_bytes(docs["text"])) == doc_keys["key"]
    )


def _join_on_document(docs: DataFrame, doc_keys: DataFrame, how: str) -> DataFrame:
    doc_keys = with_join_hint(doc_keys.select("doc_id", "key"))
    return docs.join(doc_keys, _is_same_document(docs, doc_keys), how)


def _assign_groups(sets: DataFrame, components: DataFrame) -> DataFrame:
    return sets.join(components.toDF("set_no", "group"), "set_no", "left").withColumn(
        "group", coalesce("group", "set_no")
    )


def _build_self_join_units(members: DataFrame) -> DataFrame:
    """Build one self-join unit per tile."""
    return _select_unit_columns(
        members.withColumns({"other_tile": col("tile"), "is_right": lit(False)})
    )


def _select_unit_columns(members: DataFrame) -> DataFrame:
    return members.select(*_JOIN_UNIT_KEYS, "is_right", "set_no", "reach", "group")


def _compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    word_hashes = hash_words([text.lower() for text in texts.to_pylist()])
    return [
        (
            distinct(hash_windows(hashes, min(width, len(hashes))))
            if len(hashes)
            else hashes
        )
        for hashes in word_hashes
    ]


def _summarize_shingle_sets(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    probe_fraction = _PROBE_MARGIN * (101 - similarity.percent) / 100
    max_probe_hash = min(int(probe_fraction * 2**64) - 2**63, 2**63 - 1)
    for batch in iter_slices(batches, "text"):
        sets = _compute_shingle_sets(batch["text"], similarity.shingle_words)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "key": batch["key"],
                "set_key": [
                    xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets
                ],
                "n_shingles": [len(shingles) for shingles in sets],
                "probes": to_list_array(
                    [
                        shingles[: shingles.searchsorted(max_probe_hash, "right")]
                        for shingles in sets
                    ]
                ),
            }
        )


def _shingle_batches(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in iter_slices(batches, "text"):
        yield pa.record_batch(
            {
                "set_no": batch["set_no"],
                "shingles": to_list_array(_compute_shingle_sets(batch["text"], width)),
            }
        )


def _join_units(
    batches: Iterator[pa.RecordBatch], percent: int, spanning: bool
) -> Iterator[pa.RecordBatch]:
    for batch, offsets in rebatch_by_group(batches, _JOIN_UNIT_KEYS):
        set_no, reach, group, is_right = (
            batch[name].to_pylist() for name in ("set_no", "reach", "group", "is_right")
        )
        members = list(
            map(Member, set_no, from_list_array(batch["shingles"]), reach, group)
        )
        links: list[Link] = []
        for start, stop in pairwise(offsets):
            if stop - start > 1:
                sides = (
                    [members[i] for i in range(start, stop) if is_right[i] == side]
                    for side in (False, True)
                )
                links += TreeJoin(percent, spanning).links(*sides)
        if links:
            yield pa.record_batch(list(np.array(links, np.int64).T), names=Link._fields)
