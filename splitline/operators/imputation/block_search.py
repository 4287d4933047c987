"""Local nearest-neighbour search of query rows against one size-bounded block of donors.

The block is partitioned into *leaves*. Each query is compared with the donors in its nearest leaves first. The
remaining leaves are pruned when their distance lower bounds rule out a nearer donor.
"""

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from splitline.operators.imputation.median_cuts import (
    N_SPLITS,
    compute_coordinates,
    parts,
)
from splitline.tasks import factorize, to_matrix, register_module_by_value

DONOR_COLUMNS = ("row_id", "gender", "age_cat", "paces")
QUERY_COLUMNS = (*DONOR_COLUMNS, "scales", "n_categories", "limits")
NEIGHBOURS_TYPE = pa.list_(
    pa.struct(
        {
            "split_no": pa.int32(),
            "distance": pa.float64(),
            "donor_id": pa.int64(),
            "pace": pa.float64(),
        }
    )
)

# A category mismatch changes two one-hot indicators.
CATEGORY_PENALTY = 2.0
DISTANCE_DECIMALS = 9
# Relative margin for widening bounding boxes and reducing lower bounds; far larger than their rounding errors.
BOUND_TOLERANCE = 1e-12
LEAF_ROWS = 512

# Limits memory use: several query-by-leaf or query-by-leaf-donor matrices are held at once.
_QUERY_BATCH_SIZE = 1024
_ROW_BATCH_SIZE = 8192
_OPENING_SPLITS = 3
# The number of leaves a query may visit grows by this factor each round.
_GROWTH_FACTOR = 8
# Leaves with missing paces have wide boxes and few donors, so queries without distance limits rank them slightly lower.
_MISSING_PACE_WEIGHT = 0.01


class _Runners(NamedTuple):
    ids: np.ndarray
    genders: np.ndarray
    ages: np.ndarray
    paces: np.ndarray

    def take(self, index: np.ndarray | slice) -> "_Runners":
        return _Runners(*(values[index] for values in self))


class _Matches(NamedTuple):
    """Parallel arrays of query index (``seeker``), donor index, split to impute and distance."""

    seeker: np.ndarray
    donor: np.ndarray
    split: np.ndarray
    distance: np.ndarray

    @staticmethod
    def joined(batches: list["_Matches"]) -> "_Matches":
        return _Matches(
            *map(
                np.concatenate,
                zip([np.zeros(0, np.int64)] * 3 + [np.zeros(0)], *batches),
            )
        )

    def take(self, index: np.ndarray) -> "_Matches":
        return _Matches(*(values[index] for values in self))


def search_block(
    queries: pa.Table, donors: pa.Table, n_neighbours: int, leaf_rows: int = LEAF_ROWS
) -> pa.Array:
    """Return each query's nearest donors per split in this block, within its distance limit for that split."""
    if len(queries) == 0 or len(donors) == 0:
        return pa.array([[]] * len(queries), NEIGHBOURS_TYPE)
    query_indices, _, matches = zip(
        *search_in_batches(queries, donors, n_neighbours, leaf_rows)
    )
    return pa.concat_arrays(matches).take(np.argsort(np.concatenate(query_indices)))


def search_in_batches(
    queries: pa.Table, donors: pa.Table, n_neighbours: int, leaf_rows: int = LEAF_ROWS
) -> Iterator[tuple[np.ndarray, pa.Array, pa.Array]]:
    """Like `search_block`, but yield the query indices, tightened distance limits and matches for each batch.

    Neither table may be empty. Each query's donors are ordered by split, distance and id.
    """
    ids, genders, ages, paces = (
        pa.chunked_array(queries[name].chunks + donors[name].chunks)
        for name in DONOR_COLUMNS
    )
    all_runners = _Runners(
        ids.to_numpy(), factorize(genders), factorize(ages), _to_pace_matrix(paces)
    )
    query_rows = all_runners.take(slice(len(queries)))
    donor_rows = all_runners.take(slice(len(queries), None))
    index = _LeafIndex(
        donor_rows,
        to_matrix(queries["scales"][:1])[0],
        queries["n_categories"][0].as_py(),
        leaf_rows,
    )

    # Batch queries with the same category and similar opening paces together, since they visit the same leaves.
    order = np.lexsort(
        (
            query_rows.paces[:, :_OPENING_SPLITS].sum(axis=1),
            query_rows.ages,
            query_rows.genders,
        )
    )
    all_limits = queries["limits"].combine_chunks()
    for batch_idx in np.array_split(order, len(order) // _QUERY_BATCH_SIZE + 1):
        limits = to_matrix(all_limits.take(batch_idx))
        query_idx, donor_idx, split, distance = index.nearest(
            query_rows.take(batch_idx), limits, n_neighbours
        )
        fields = [
            split.astype(np.int32) + 1,
            distance,
            donor_rows.ids[donor_idx],
            donor_rows.paces[donor_idx, split],
        ]
        row_idx = np.arange(len(batch_idx) + 1, dtype=np.int32)
        offsets = np.searchsorted(query_idx, row_idx).astype(np.int32)
        matches = pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(fields, type=NEIGHBOURS_TYPE.value_type)
        )
        yield batch_idx, pa.ListArray.from_arrays(
            row_idx * N_SPLITS, pa.array(limits.ravel(), from_pandas=True)
        ), matches


def _to_pace_matrix(paces: pa.ChunkedArray) -> np.ndarray:
    """Apply `to_matrix` in batches to avoid full-size intermediate copies."""
    matrix = np.empty((len(paces), N_SPLITS))
    for batch in _batch_slices(len(paces)):
        matrix[batch] = to_matrix(paces[batch])
    return matrix


def _batch_slices(n_rows: int) -> Iterator[slice]:
    return (
        slice(start, start + _ROW_BATCH_SIZE)
        for start in range(0, n_rows, _ROW_BATCH_SIZE)
    )


class _LeafIndex:
    """A block's donors partitioned into leaves, each with a bounding box over its categories and coordinates."""

    def __init__(
        self, donors: _Runners, scales: np.ndarray, n_categories: int, leaf_rows: int
    ):
        self._donors = donors
        self._scales = scales
        self._n_categories = n_categories
        self._members = list(self._cut(leaf_rows))
        self._lacking = np.array(
            [np.isnan(donors.paces[members]).mean(axis=0) for members in self._members]
        )
        self._offered = self._lacking < 1
        # If any donor in a leaf is missing a coordinate, that axis is NaN and treated as unbounded.
        leaf_points = (self._places(donors.take(members)) for members in self._members)
        low, high = np.array(
            [(points.min(axis=0), points.max(axis=0)) for points in leaf_points]
        ).swapaxes(0, 1)
        self._low = (low - np.abs(low) * BOUND_TOLERANCE).T.copy()
        self._high = (high + np.abs(high) * BOUND_TOLERANCE).T.copy()

    def _cut(self, leaf_rows: int) -> Iterator[np.ndarray]:
        """Yield each leaf's donor indices, partitioning by label first to hold one group's coordinates at a time."""
        donors = self._donors
        known_bitmask = sum(
            ~np.isnan(donors.paces[:, split]) * (1 << split)
            for split in range(N_SPLITS)
        )
        labels = np.column_stack(
            [donors.genders * (donors.ages.max() + 1.0) + donors.ages, known_bitmask]
        )
        for group_idx in parts(labels, leaf_rows):
            points = np.empty((len(group_idx), labels.shape[1] + 2 * N_SPLITS))
            for batch in _batch_slices(len(group_idx)):
                idx = group_idx[batch]
                points[batch] = np.hstack(
                    [
                        labels[idx],
                        np.nan_to_num(
                            compute_coordinates(donors.paces[idx], self._scales)
                        ),
                    ]
                )
            yield from (group_idx[members] for members in parts(points, leaf_rows))

    def nearest(
        self, queries: _Runners, limits: np.ndarray, n_neighbours: int
    ) -> _Matches:
        """Search leaves in rounds of increasing lower bound, tightening ``limits`` in place after each round."""
        bounds = self._least_distances(queries)
        best = _Matches.joined([])
        leaf_budget = 1
        split_masks, leaf_mask_idx = np.unique(
            self._offered, axis=0, return_inverse=True
        )
        while True:
            radius = np.column_stack(
                [
                    np.fmax.reduce(limits[:, mask], axis=1, initial=-1)
                    for mask in split_masks
                ]
            )
            bounds[
                bounds > radius[:, leaf_mask_idx.ravel()] + 10.0**-DISTANCE_DECIMALS
            ] = np.inf
            scores = bounds + _MISSING_PACE_WEIGHT * np.isinf(limits) @ self._lacking.T
            next_leaves = np.argpartition(
                scores, min(leaf_budget, len(self._members)) - 1, axis=1
            )[:, :leaf_budget]
            query_idx, position = np.nonzero(
                np.isfinite(np.take_along_axis(bounds, next_leaves, axis=1))
            )
            leaf_idx = next_leaves[query_idx, position]
            if not len(query_idx):
                return best
            bounds[query_idx, leaf_idx], leaf_budget = (
                np.inf,
                leaf_budget * _GROWTH_FACTOR,
            )

            matches = [
                self._compare(
                    queries, query_idx[leaf_idx == i], i, limits, n_neighbours
                )
                for i in np.unique(leaf_idx)
            ]
            best = _Matches.joined([best, *matches])
            group_key = best.seeker * N_SPLITS + best.split
            order = np.lexsort((self._donors.ids[best.donor], best.distance, group_key))
            position = _positions_within_groups(group_key[order])
            best, kth = best.take(order[position < n_neighbours]), best.take(
                order[position == n_neighbours - 1]
            )
            limits[kth.seeker, kth.split] = kth.distance

    def _places(self, runners: _Runners) -> np.ndarray:
        return np.column_stack(
            [
                compute_coordinates(runners.paces, self._scales),
                runners.genders,
                runners.ages,
            ]
        )

    def _least_distances(self, queries: _Runners) -> np.ndarray:
        """Return a distance lower bound for each query and leaf.

        Over any prefix of splits, the distance between two runners is at least the difference of their norms.
        """
        points = self._places(queries)

        def axis_distance(axis: int) -> np.ndarray:
            coords = points[:, axis, None]
            return np.fmax(
                np.maximum(self._low[axis] - coords, coords - self._high[axis]), 0
            )

        total = np.square(axis_distance(0))
        for split in range(1, N_SPLITS):
            total = np.maximum(
                total + np.square(axis_distance(split)),
                np.square(axis_distance(N_SPLITS + split)),
            )
        total += CATEGORY_PENALTY * (
            np.sign(axis_distance(-2)) + np.sign(axis_distance(-1))
        )
        max_shared_splits = (~np.isnan(queries.paces)).astype(
            np.float64
        ) @ self._offered.T
        return (1 - BOUND_TOLERANCE) * total / (max_shared_splits + self._n_categories)

    def _compare(
        self,
        queries: _Runners,
        active_idx: np.ndarray,
        leaf: int,
        limits: np.ndarray,
        n_neighbours: int,
    ) -> _Matches:
        """Return the active queries' nearest donors per split in one leaf, within their distance limits."""
        active_queries = queries.take(active_idx)
        donors = self._donors.take(self._members[leaf])
        limits = np.where(self._offered[leaf], limits[active_idx], np.nan)
        has_pace = ~np.isnan(donors.paces)
        metric = _DistanceMetric(donors, self._scales, self._n_categories)
        query_idx, donor_idx = _select_candidate_pairs(
            *metric.estimate(active_queries), limits, has_pace, n_neighbours
        )
        distance = metric.exact(active_queries.take(query_idx), donors.take(donor_idx))
        order = np.lexsort((donors.ids[donor_idx], distance, query_idx))
        query_idx = query_idx[order]
        donor_idx = donor_idx[order]
        distance = distance[order]

        eligible = has_pace[donor_idx] & (distance[:, None] <= limits[query_idx])
        n_preceding = np.cumsum(eligible, axis=0) - eligible
        rank = n_preceding - n_preceding[np.searchsorted(query_idx, query_idx)]
        pair, split = np.nonzero(eligible & (rank < n_neighbours))
        return _Matches(
            active_idx[query_idx[pair]],
            self._members[leaf][donor_idx[pair]],
            split,
            distance[pair],
        )


def _positions_within_groups(sorted_keys: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run of equal keys in a sorted array."""
    return np.arange(len(sorted_keys)) - np.searchsorted(sorted_keys, sorted_keys)


class _DistanceMetric:
    """Squared distance, defined as the mean squared difference over shared paces and all one-hot indicators."""

    def __init__(self, donors: _Runners, scales: np.ndarray, n_categories: int):
        self._donors = donors
        self._scales = scales
        self._n_categories = n_categories
        scaled, self._known = self._scale(donors)
        self._factors = np.hstack([self._known, -2 * scaled, np.square(scaled)]).T
        self._magnitude = np.square(scaled).sum(axis=1).max()

    def estimate(self, queries: _Runners) -> tuple[np.ndarray, float]:
        """Estimate distances to all donors by matrix multiplication, and return them with an error bound."""
        scaled, known = self._scale(queries)
        total = np.hstack([np.square(scaled), scaled, known]) @ self._factors
        for query_codes, donor_codes in (
            (queries.genders, self._donors.genders),
            (queries.ages, self._donors.ages),
        ):
            np.add(
                total,
                CATEGORY_PENALTY,
                out=total,
                where=query_codes[:, None] != donor_codes,
            )
        total /= known @ self._known.T + self._n_categories
        magnitude = self._magnitude + np.square(scaled).sum(axis=1).max()
        return total, 10.0**-DISTANCE_DECIMALS + 100 * np.finfo(float).eps * magnitude

    def exact(self, queries: _Runners, donors: _Runners) -> np.ndarray:
        """Return the rounded distance for each row-aligned query and donor pair."""
        squared_diffs = np.square((queries.paces - donors.paces) / self._scales)
        mismatches = (queries.genders != donors.genders).astype(int) + (
            queries.ages != donors.ages
        )
        total = np.nansum(squared_diffs, axis=1) + CATEGORY_PENALTY * mismatches
        return np.round(
            total / ((~np.isnan(squared_diffs)).sum(axis=1) + self._n_categories),
            DISTANCE_DECIMALS,
        )

    def _scale(self, runners: _Runners) -> tuple[np.ndarray, np.ndarray]:
        known = ~np.isnan(runners.paces)
        return np.where(known, runners.paces / self._scales, 0.0), known.astype(
            np.float64
        )


def _select_candidate_pairs(
    estimates: np.ndarray,
    error_bound: float,
    limits: np.ndarray,
    has_pace: np.ndarray,
    n_neighbours: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and donor indices of possible nearest neighbours for any split, allowing for estimation error."""
    is_candidate = np.zeros(estimates.shape, bool)
    splits_by_mask = defaultdict(list)
    kth = min(n_neighbours, len(has_pace)) - 1
    for split in np.flatnonzero(~np.isnan(limits).all(axis=0)):
        splits_by_mask[has_pace[:, split].tobytes()].append(split)
    for splits in splits_by_mask.values():
        radius = np.fmax.reduce(limits[:, splits], axis=1)
        donor_mask = has_pace[:, splits[0]]
        active_idx = np.flatnonzero(~np.isnan(radius))
        distances = np.where(donor_mask, estimates[active_idx], np.inf)
        radius = np.minimum(
            radius[active_idx],
            np.partition(distances, kth, axis=1)[:, kth] + error_bound,
        )
        is_candidate[active_idx] |= donor_mask & (
            distances <= radius[:, None] + error_bound
        )
    return np.divmod(np.flatnonzero(is_candidate), is_candidate.shape[1])


register_module_by_value(__name__)
