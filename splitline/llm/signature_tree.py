"""Signature trees for a Jaccard similarity join over the bounded batch of sets that a task processes at a time.

A leaf holds one set and a bitmap of its hashed tokens. An internal node holds the OR of its children's
bitmaps and the range of their set sizes, which bound the overlap between any two sets in two subtrees.
Leaves are sorted by size and then by content, so that similar sets end up in the same subtree.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np

from splitline.llm.batches import distinct

BITS_PER_TOKEN = 16
# For subtrees with at most this many leaves, checking the bound for each leaf pair is cheaper than recursing.
_SMALL_SUBTREE_LEAVES = 32


class Member(NamedTuple):
    set_no: int
    tokens: np.ndarray
    reach: int  # maximum token overlap with any match that this join needs to find
    group: int  # component id, shared by sets already known to be connected


class Link(NamedTuple):
    a: int
    b: int
    overlap: int


@dataclass
class Node:
    bitmap: int
    hidden: int  # maximum number of tokens lost to bitmap collisions by any set in this subtree
    least: int
    most: int
    reach: int
    count: int
    first: Member
    children: tuple["Node", ...] = ()
    is_connected: bool = False

    @cached_property
    def leaves(self) -> list["Node"]:
        return [leaf for child in self.children for leaf in child.leaves or [child]]


def build_tree(members: Sequence[Member], n_bits: int) -> Node:
    """Build a balanced signature tree and return its root."""
    level = sorted(
        (_make_leaf(member, n_bits) for member in members),
        key=lambda leaf: (leaf.least, leaf.bitmap),
    )
    while len(level) > 1:
        level = [
            _make_parent(*level[i : i + 2]) if i + 1 < len(level) else level[i]
            for i in range(0, len(level), 2)
        ]
    return level[0]


def overlap_upper_bound(a: Node, b: Node) -> int:
    """Return an upper bound on the token overlap between any set under ``a`` and any set under ``b``."""
    return min(
        a.most,
        b.most,
        a.reach,
        b.reach,
        (a.bitmap & b.bitmap).bit_count() + min(a.hidden, b.hidden),
    )


class TreeJoin:
    """Finds pairs with a Jaccard similarity of at least ``percent`` using a dual-tree traversal.

    If ``spanning`` is set, nodes whose sets are already connected are skipped. This yields the same connected
    components as the full set of links, but a group of near-duplicates costs only one comparison per member.
    """

    def __init__(self, percent: int, spanning: bool):
        self._percent = percent
        self._spanning = spanning
        self._merged_into: dict[int, int] = {}

    def links(
        self, left: Sequence[Member], right: Sequence[Member] = ()
    ) -> Iterator[Link]:
        """Return the similar pairs between ``left`` and ``right``, or self-join ``left`` if ``right`` is empty."""
        sizes = [len(member.tokens) for member in (*left, *right)]
        n_bits = 1 << (BITS_PER_TOKEN * sum(sizes) // len(sizes)).bit_length()
        # A batch often has few distinct tokens. Remapping them to dense ids gives short, collision-free bitmaps.
        tokens = distinct(np.concatenate([member.tokens for member in (*left, *right)]))
        if len(tokens) <= n_bits:
            left, right = (
                [m._replace(tokens=tokens.searchsorted(m.tokens)) for m in side]
                for side in (left, right)
            )
        tree = build_tree(left, n_bits)
        return (
            self._across(tree, build_tree(right, n_bits))
            if right
            else self._within(tree)
        )

    def _within(self, node: Node) -> Iterator[Link]:
        if node.children:
            for child in node.children:
                yield from self._within(child)
            yield from self._across(*node.children)

    def _across(self, a: Node, b: Node) -> Iterator[Link]:
        if self._are_connected(a, b) or not self._suffices(
            overlap_upper_bound(a, b), a.least, b.least
        ):
            return
        if a.count < b.count:
            a, b = b, a
        if a.count > _SMALL_SUBTREE_LEAVES:
            for child in a.children:
                yield from self._across(child, b)
        elif b.children:
            for leaf in b.leaves:
                yield from self._across(a, leaf)
        else:
            yield from self._to_leaves(b, a)

    def _to_leaves(self, a: Node, node: Node) -> Iterator[Link]:
        bitmap = a.bitmap
        n_collisions = a.hidden
        size = a.least
        percent = self._percent
        for b in node.leaves or [node]:
            if (100 + percent) * (
                (bitmap & b.bitmap).bit_count() + n_collisions
            ) < percent * (size + b.least):
                continue
            if self._are_connected(a, b) or not self._suffices(
                overlap_upper_bound(a, b), size, b.least
            ):
                continue
            overlap = len(
                np.intersect1d(a.first.tokens, b.first.tokens, assume_unique=True)
            )
            if self._suffices(overlap, size, b.least):
                self._merged_into[self._group(a)] = self._group(b)
                yield Link(a.first.set_no, b.first.set_no, overlap)
                if self._are_connected(a, node):
                    return

    def _are_connected(self, a: Node, b: Node) -> bool:
        return (
            self._spanning
            and self._group(a) == self._group(b)
            and self._is_connected(a)
            and self._is_connected(b)
        )

    def _suffices(self, overlap: int, size_a: int, size_b: int) -> bool:
        return 100 * overlap >= self._percent * max(
            size_a + size_b - overlap, size_a, size_b
        )

    def _group(self, node: Node) -> int:
        group = node.first.group
        while (parent := self._merged_into.get(group, group)) != group:
            group = parent
        self._merged_into[node.first.group] = group
        return group

    def _is_connected(self, node: Node) -> bool:
        if not node.is_connected:
            left, right = node.children
            node.is_connected = self._group(left) == self._group(right) and all(
                map(self._is_connected, node.children)
            )
        return node.is_connected


def _make_leaf(member: Member, n_bits: int) -> Node:
    bits = np.zeros(n_bits, bool)
    bits[member.tokens & (n_bits - 1)] = True
    bitmap = int.from_bytes(np.packbits(bits, bitorder="little"), "little")
    size = len(member.tokens)
    return Node(
        bitmap,
        size - bitmap.bit_count(),
        size,
        size,
        member.reach,
        1,
        member,
        is_connected=True,
    )


def _make_parent(a: Node, b: Node) -> Node:
    return Node(
        bitmap=a.bitmap | b.bitmap,
        hidden=max(a.hidden, b.hidden),
        least=min(a.least, b.least),
        most=max(a.most, b.most),
        reach=max(a.reach, b.reach),
        count=a.count + b.count,
        first=a.first,
        children=(a, b),
    )
