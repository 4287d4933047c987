"""Recursive median cuts that partition runners into groups of similar runners.

Each runner is a point with these axes: a code for its gender and age class, a bitmask of its known splits, and its
*coordinates*. The coordinates are its ten scaled paces followed by ten *radii*: its distance from a pivot over the
first split, the first two, and so on. The pivot is the origin (pace 0). Runners differ mostly by a common factor on
all their paces, which moves them radially, so one radius separates them better than any single pace.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from splitline.course import SPLITS
from splitline.tasks import register_module_by_value

N_SPLITS = len(SPLITS)

_N_LABELS = 2
# Most missing paces come from drop-outs, and a cut on a split that a runner never reached cannot prune its search.
_AXIS_WEIGHTS = np.tile(1 - np.square(np.arange(N_SPLITS) / N_SPLITS), 2)
_SPREAD_SAMPLE_SIZE = 128


class Cut(NamedTuple):
    """An axis-aligned cut. Points at or above the threshold go to the upper side."""

    axis: int
    threshold: float

    def sides(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        is_upper = points[:, self.axis] >= self.threshold
        return ~is_upper, is_upper


def compute_coordinates(paces: np.ndarray, scales: np.ndarray) -> np.ndarray:
    """Return the scaled paces followed by the radii.

    A missing pace is NaN, as is every radius from that split on. A split with no paces at all is 0 for every runner.
    """
    scaled = np.where(np.isnan(scales), 0.0, paces / scales)
    return np.hstack([scaled, np.sqrt(np.cumsum(np.square(scaled), axis=1))])


def find_median_cut(points: np.ndarray) -> Cut | None:
    """Find a median cut on the first label axis that varies, or else on the coordinate with the widest weighted spread.

    Points equal to the median stay together, on the side that best balances the halves. Returns None if all
    points are equal.
    """
    is_varying = points.min(axis=0) < points.max(axis=0)
    if not is_varying.any():
        return None
    if (axis := int(is_varying.argmax())) >= _N_LABELS:
        sample = np.sort(
            points[:: len(points) // _SPREAD_SAMPLE_SIZE + 1, _N_LABELS:], axis=0
        )
        iqr = sample[len(sample) * 3 // 4] - sample[len(sample) // 4]
        axis = _N_LABELS + int(
            np.where(is_varying[_N_LABELS:], iqr * _AXIS_WEIGHTS, -1).argmax()
        )
    values = points[:, axis]
    median = np.partition(values, len(values) // 2)[len(values) // 2]
    upper_includes_ties = np.count_nonzero(values < median) >= np.count_nonzero(
        values > median
    )
    return Cut(
        axis, float(median if upper_includes_ties else np.nextafter(median, np.inf))
    )


def parts(points: np.ndarray, max_points: int) -> Iterator[np.ndarray]:
    """Recursively cut partitions larger than ``max_points`` and yield the row indices of each final partition."""
    stack = [np.arange(len(points))]
    while stack:
        indices = stack.pop()
        node_points = points if len(indices) == len(points) else points[indices]
        if len(indices) > max_points and (cut := find_median_cut(node_points)):
            stack += [indices[mask] for mask in cut.sides(node_points)]
        else:
            yield indices


def build_kd_tree(points: np.ndarray, max_points: float, depth: int) -> list[Cut]:
    """Build a k-d tree of median cuts down to ``depth``, for routing other points.

    The root is node 1, and node n has children 2n and 2n + 1. A node that needs no cut routes all points to the
    lower side.
    """
    cuts = [Cut(0, np.inf)] * (1 << depth)
    stack = [(1, points)]
    while stack:
        node, node_points = stack.pop()
        if (
            node < len(cuts)
            and len(node_points) > max_points
            and (cut := find_median_cut(node_points))
        ):
            cuts[node] = cut
            stack += [
                (2 * node + offset, node_points[mask])
                for offset, mask in enumerate(cut.sides(node_points))
            ]
    return cuts


register_module_by_value(__name__)
