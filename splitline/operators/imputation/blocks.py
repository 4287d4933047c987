"""Partition editions into size-bounded blocks of similar runners, and find candidate blocks for the neighbour search.

Every edition starts as one block. Each round builds a k-d tree (see `median_cuts`) from a bounded sample of each
oversized block, and assigns its runners to leaves without a shuffle. A block's ID is its path through these trees.

Each block and each of its ancestors has a bounding box over its runners' coordinates, so a query finds nearby
blocks with one equi-join per tree level. Sampling affects only how balanced the blocks are.
"""

from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    bit_or,
    col,
    collect_set,
    count,
    explode,
    expr,
    lit,
    row_number,
)

from splitline.functions.sql_text import sql_array
from splitline.operators.hints import (
    broadcast_if_small,
    with_join_hint,
    with_pushdown_barrier,
)
from splitline.operators.imputation.block_search import (
    BOUND_TOLERANCE,
    CATEGORY_PENALTY,
    DISTANCE_DECIMALS,
)
from splitline.operators.imputation.median_cuts import N_SPLITS, build_kd_tree
from splitline.sources.scratch import checkpoint, checkpoint_with_aggregate
from splitline.tasks import to_matrix

BLOCK_KEY = ["edition_id", "block"]
# Sorting is fastest with the high-cardinality key first.
REQUEST_KEY = ["row_id", "edition_id"]

# Each round partitions a block into up to 256 children and appends two hexadecimal digits to their IDs.
_CUTS_PER_ROUND, _DIGITS_PER_ROUND = 8, 2
_SAMPLE_ROWS = 16_384
# Target a block size below the maximum, so that sampling error rarely forces another round.
_TARGET_FILL_FACTOR = 0.8

_POSITIONS = range(N_SPLITS)
_AXES = range(2 * N_SPLITS)
# Labels are hashed to numbers, because min and max on strings would need a sort-based aggregation of all runners.
_CATEGORIES = {
    "gender_no": "gender",
    "age_no": "age_cat",
    "category": "gender, age_cat",
}
_BOUND_SIGNS = {"min": "-", "max": "+"}
# Blocks are ranked by bounding-box distance. Many boxes can contain a runner, so centroid distance breaks ties.
_MEAN_WEIGHT = 0.001


class BlockLayout:
    """Partitions profiles into blocks of at most ``block_rows`` rows.

    ``rows`` holds the profiles with their ``scales`` and assigned ``block``; ``rounds`` counts the partitioning rounds.
    No more than ``block_rows`` profiles may be identical.
    """

    def __init__(self, profiles: DataFrame, block_rows: int):
        self.rows = checkpoint(profiles.withColumn("block", lit("")))
        self.rounds = 0
        while True:
            sizes = self.rows.groupBy(*BLOCK_KEY).agg(count("*").alias("n_rows"))
            oversized, n_oversized = checkpoint_with_aggregate(
                sizes.filter(col("n_rows") > block_rows), count("*")
            )
            if not n_oversized:
                break
            trees = _build_kd_trees(
                self.rows.join(with_join_hint(oversized), BLOCK_KEY), block_rows
            )
            self.rows, self.rounds = (
                checkpoint(_assign_blocks(self.rows, broadcast_if_small(trees))),
                self.rounds + 1,
            )

    def boxes(self) -> "BoxTree":
        # Start with one box per donor. A missing coordinate leaves that axis unbounded, so it adds no distance.
        points = _with_coordinates(self.rows).selectExpr(
            "edition_id",
            "block AS parent",
            "known AS offered",
            *(
                f"{name} AS {side}_{name}"
                for name in _CATEGORIES
                for side in _BOUND_SIGNS
            ),
            *(
                f"coalesce(at_{i} {sign} abs(at_{i}) * {BOUND_TOLERANCE}D, double('{sign}inf')) AS {side}_{i}"
                for i in _AXES
                for side, sign in _BOUND_SIGNS.items()
            ),
            *(f"at_{i} AS mean_{i}" for i in _POSITIONS),
        )
        levels = [points]
        for _ in range(self.rounds):
            levels.append(_merge_bounding_boxes(levels[-1]))
        return BoxTree(levels[1:])


class BoxTree(NamedTuple):
    """A bounding-box hierarchy, with ``levels`` ordered from the individual blocks towards the root."""

    levels: list[DataFrame]

    def within_reach(
        self, requests: DataFrame, beam_width: int | None = None
    ) -> DataFrame:
        """Pair each request with every ``block`` not yet ``visited`` that may hold a donor within its distance limits.

        With ``beam_width``, follow only that many nearest boxes per level and missing split, which bounds the work even
        for requests with no limits yet. Unless a split is rarely observed, all missing splits select the same boxes.
        """
        # Include donors exactly at the limit, since ties go to the smaller row_id.
        limits = [
            f"IF(getbit(offered, {i}) = 1, limits[{i}] + 1e-{DISTANCE_DECIMALS}, NULL)"
            for i in _POSITIONS
        ]
        centroid_distance = _mean_per_term_sql(
            " + ".join(f"coalesce(pow(mean_{i} - at_{i}, 2), 0D)" for i in _POSITIONS)
        )
        score_sql = f"bound + {_MEAN_WEIGHT}D * {centroid_distance} AS promise"
        split_mask_sql = (
            " + ".join(
                f"IF(bound <= {limit}, {1 << i}, 0)" for i, limit in enumerate(limits)
            )
            + " AS gaps"
        )

        candidates = with_pushdown_barrier(requests, "box", lit(""))
        for boxes in reversed(self.levels):
            candidates = (
                _with_coordinates(
                    candidates.select(*requests.columns, col("box").alias("parent"))
                )
                .join(boxes, ["edition_id", "parent"])
                .filter(
                    f"{_distance_lower_bound_sql()} <= greatest({', '.join(limits)}) AND NOT array_contains(visited, box)"
                )
            )
            if beam_width:
                with_bounds = candidates.withColumn(
                    "bound", expr(_distance_lower_bound_sql())
                )
                top_boxes = _select_top_candidates(
                    with_bounds.selectExpr(
                        *REQUEST_KEY, "box", score_sql, split_mask_sql
                    ),
                    beam_width,
                )
                candidates = requests.join(top_boxes, REQUEST_KEY).withColumn(
                    "box", explode("box")
                )
        return candidates.select(*requests.columns, col("box").alias("block"))


def _select_top_candidates(candidates: DataFrame, beam_width: int) -> DataFrame:
    """Collect each request's top boxes per missing split. ``gaps`` is a bitmask of the splits a box may fill.

    Boxes are ranked within each bitmask first, so that only a few are exploded for the per-split ranking.
    """

    def select_top_per_group(boxes: DataFrame, group_col: str) -> DataFrame:
        rank = row_number().over(
            Window.partitionBy(*REQUEST_KEY, group_col).orderBy("promise", "box")
        )
        return boxes.withColumn("place", rank).filter(col("place") <= beam_width)

    per_split = select_top_per_group(candidates, "gaps").withColumn(
        "gap", explode(lit(list(_POSITIONS)))
    )
    top_boxes = select_top_per_group(per_split.filter("getbit(gaps, gap) = 1"), "gap")
    return top_boxes.groupBy(*REQUEST_KEY).agg(collect_set("box").alias("box"))


def _with_coordinates(runners: DataFrame) -> DataFrame:
    """Add the ``_CATEGORIES`` hashes, and `median_cuts.compute_coordinates` as ``at_<i>`` with null for NaN."""
    scaled = (
        f"IF(scales[{i}] IS NULL, 0D, paces[{i}] / scales[{i}]) AS at_{i}"
        for i in _POSITIONS
    )
    squares = [f"at_{i} * at_{i}" for i in _POSITIONS]
    prefix_norms = (
        f"sqrt({' + '.join(squares[: i + 1])}) AS at_{N_SPLITS + i}" for i in _POSITIONS
    )
    category_hashes = (
        f"double(xxhash64({labels})) AS {name}" for name, labels in _CATEGORIES.items()
    )
    return runners.selectExpr("*", *category_hashes, *scaled).selectExpr(
        "*", *prefix_norms
    )


def _with_points(runners: DataFrame) -> DataFrame:
    axes = ["category", "double(known)", *(f"coalesce(at_{i}, 0D)" for i in _AXES)]
    return _with_coordinates(runners).select(
        *runners.columns, sql_array(axes).alias("point")
    )


def _build_kd_trees(oversized_df: DataFrame, block_rows: int) -> DataFrame:
    """Return the ``axes`` and ``thresholds`` of a k-d tree per block. Sampling hashes row_id for reproducibility."""

    def fit_tree(sample: pa.Table) -> pa.Table:
        target_leaf_size = (
            block_rows * _TARGET_FILL_FACTOR * len(sample) / sample["n_rows"][0].as_py()
        )
        axes, thresholds = zip(
            *build_kd_tree(
                to_matrix(sample["point"]), target_leaf_size, _CUTS_PER_ROUND
            )
        )
        block = sample.select(BLOCK_KEY)[:1].append_column(
            "axes", pa.array([axes], pa.list_(pa.int32()))
        )
        return block.append_column("thresholds", pa.array([thresholds]))

    sample = _with_points(
        oversized_df.filter(f"pmod(xxhash64(block, row_id), n_rows) < {_SAMPLE_ROWS}")
    )
    by_block = sample.select(*BLOCK_KEY, "n_rows", "point").groupBy(*BLOCK_KEY)
    return by_block.applyInArrow(
        fit_tree,
        "edition_id long, block string, axes array<int>, thresholds array<double>",
    )


def _assign_blocks(runners: DataFrame, trees: DataFrame) -> DataFrame:
    """Append each runner's k-d tree leaf to its ``block`` ID, using the first leaf if the block has no tree."""
    traversal_df = (
        _with_points(runners).join(trees, BLOCK_KEY, "left").withColumn("node", lit(1))
    )
    for _ in range(_CUTS_PER_ROUND):
        traversal_df = traversal_df.withColumn(
            "node",
            expr("2 * node + IF(get(point, axes[node]) >= thresholds[node], 1, 0)"),
        )
    block = expr(f"concat(block, right(hex(node), {_DIGITS_PER_ROUND}))")
    return traversal_df.withColumn("block", block).select(*runners.columns)


def _merge_bounding_boxes(boxes: DataFrame) -> DataFrame:
    """Merge child boxes into one bounding box per parent. ``offered`` is a bitmask of the splits any donor has."""
    agg_exprs = [
        f"{side}({side}_{axis}) AS {side}_{axis}"
        for axis in (*_CATEGORIES, *_AXES)
        for side in _BOUND_SIGNS
    ]
    agg_exprs += [f"avg(mean_{i}) AS mean_{i}" for i in _POSITIONS]
    merged = boxes.groupBy("edition_id", col("parent").alias("box")).agg(
        bit_or("offered").alias("offered"), *map(expr, agg_exprs)
    )
    return broadcast_if_small(
        merged.withColumn(
            "parent", expr(f"left(box, length(box) - {_DIGITS_PER_ROUND})")
        )
    )


def _mean_per_term_sql(total: str) -> str:
    return f"({total}) / (bit_count(known & offered) + n_categories)"


def _distance_lower_bound_sql() -> str:
    """Build SQL for a lower bound on the distance to any donor in a bounding box.

    By the triangle inequality, two runners' distance over any prefix of splits is at least the difference of their norms.
    """

    def squared_distance_sql(axis: int) -> str:
        return f"pow(greatest(min_{axis} - at_{axis}, at_{axis} - max_{axis}, 0D), 2)"

    total = squared_distance_sql(0)
    for i in _POSITIONS[1:]:
        total = f"greatest({total} + {squared_distance_sql(i)}, {squared_distance_sql(N_SPLITS + i)})"
    gender_mismatch, age_mismatch, any_mismatch = (
        f"IF({name} < min_{name} OR {name} > max_{name}, 1, 0)" for name in _CATEGORIES
    )
    penalty = f"{CATEGORY_PENALTY}D * greatest({gender_mismatch} + {age_mismatch}, {any_mismatch})"
    return f"{1 - BOUND_TOLERANCE}D * {_mean_per_term_sql(f'{total} + {penalty}')}"
