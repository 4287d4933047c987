"""Compilation of regular expressions into a single minimal deterministic finite automaton (DFA) over bytes.

Patterns must be ASCII and may use character classes, escapes, ``.``, groups, ``(?i:...)``, ``|``, ``*``, ``+``,
``?`` and ``{m,n}``. Anchors, lookarounds, backreferences and lazy quantifiers are rejected.
"""

import re
from collections.abc import Iterator, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

import numpy as np

# This byte never occurs in valid UTF-8 and no pattern matches it, so it can safely delimit texts.
SEPARATOR = b"\xff"
_LANE_BYTES = 512

_TOKEN_PATTERN = re.compile(
    r"\(\?i?:|\{\d+(?:,\d*)?\}|\[\^?\]?(?:\\.|[^\]\\])*\]|\\x..|\\.|.", re.DOTALL
)
_UNSUPPORTED_SYNTAX_PATTERN = re.compile(r"[\^$*+?[]|\{.+|\\[AbBZz0-9]")
_QUANTIFIER_RANGES = {"*": "{0,}", "+": "{1,}", "?": "{0,1}"}


class Automaton(NamedTuple):
    """DFA tables. State 0 is the start state, and ``accepts`` has one row per state and one column per pattern."""

    byte_class: np.ndarray
    transitions: np.ndarray
    accepts: np.ndarray

    def states(self, data: np.ndarray) -> np.ndarray:
        """Return the DFA state after each byte.

        The input is split into lanes that NumPy runs speculatively in lockstep from the start state. Each lane is
        then recomputed from the previous lane's actual end state until it converges with the speculative run.
        """
        n_classes = self.transitions.shape[1]
        classes = self.byte_class[np.pad(data, (0, -len(data) % _LANE_BYTES))]
        lanes = np.ascontiguousarray(classes.reshape(-1, _LANE_BYTES).T)
        table = self.transitions.ravel()
        lane_states = np.empty(lanes.shape, np.int32)
        state = np.zeros(lanes.shape[1], np.int32)
        for step, step_classes in enumerate(lanes):
            state = lane_states[step] = table.take(state * n_classes + step_classes)

        states = lane_states.T.ravel()
        state_view = memoryview(states)
        table = memoryview(table)
        classes = memoryview(classes)
        for lane_start in range(_LANE_BYTES, len(data), _LANE_BYTES):
            pos = lane_start
            while (
                pos < len(data)
                and (
                    actual_state := table[
                        state_view[pos - 1] * n_classes + classes[pos]
                    ]
                )
                != state_view[pos]
            ):
                state_view[pos] = actual_state
                pos += 1
        return states[: len(data)]


class Matcher:
    """Finds the end offsets of a pattern's matches anchored at a given start offset."""

    def __init__(self, pattern: str):
        automaton = compile_patterns([pattern])
        self._next = automaton.transitions[:, automaton.byte_class].tolist()
        self._accepts = automaton.accepts[:, 0].tolist()
        self._dead = self._next[0][SEPARATOR[0]]

    def ends(self, text: bytes, start: int) -> Iterator[int]:
        state, pos = 0, start
        while state != self._dead:
            if self._accepts[state]:
                yield pos
            state = self._next[state][text[pos]] if pos < len(text) else self._dead
            pos += 1


def compile_patterns(
    patterns: Sequence[str], anywhere: bool = False, backwards: bool = False
) -> Automaton:
    """Compile the patterns into one DFA. ``anywhere`` unanchors the match start; ``backwards`` matches in reverse."""
    nfa = _GlushkovNFA(backwards)
    fragments = [nfa.add(pattern) for pattern in patterns]
    classes = {
        positions: class_id
        for class_id, positions in enumerate(dict.fromkeys(nfa.matching))
    }
    start_mask = 1 << len(nfa.follow)
    follow = [*nfa.follow, reduce(or_, (fragment.first for fragment in fragments), 0)]
    accept_masks = [
        fragment.last | start_mask * fragment.may_be_empty for fragment in fragments
    ]

    # Most positions are followed only by the adjacent position, so a single bit shift advances all of them.
    def shift_positions(positions: int) -> int:
        return positions >> 1 if backwards else positions << 1

    shift_mask = sum(
        1 << position
        for position, follow_set in enumerate(follow)
        if follow_set == shift_positions(1 << position)
    )

    # Subset construction: each DFA state is the set of positions that the last byte may have matched.
    subsets = [start_mask]
    state_ids = {start_mask: 0}
    transitions = []
    for subset in subsets:
        reachable = reduce(
            or_,
            (follow[pos] for pos in _members(subset & ~shift_mask)),
            shift_positions(subset & shift_mask),
        )
        successors = [
            reachable & positions | start_mask * anywhere for positions in classes
        ]
        for successor in successors:
            if successor not in state_ids:
                state_ids[successor] = len(subsets)
                subsets.append(successor)
        transitions.append([state_ids[successor] for successor in successors])
    accepts = [
        [bool(subset & accept_mask) for accept_mask in accept_masks]
        for subset in subsets
    ]
    byte_class = np.array([classes[positions] for positions in nfa.matching], np.uint8)
    return Automaton(
        byte_class, *_minimize_dfa(np.array(transitions), np.array(accepts, bool))
    )


def _minimize_dfa(
    transitions: np.ndarray, accepts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge states that accept the same patterns and have equivalent successors (Moore's partition refinement)."""

    def factorize_rows(rows: np.ndarray) -> np.ndarray:
        row_ids: dict[bytes, int] = {}
        return np.array(
            [row_ids.setdefault(row.tobytes(), len(row_ids)) for row in rows], np.int32
        )

    block_ids = factorize_rows(accepts)
    while (
        refined_ids := factorize_rows(
            np.column_stack([block_ids, block_ids[transitions]])
        )
    ).max() > block_ids.max():
        block_ids = refined_ids
    representatives = np.unique(block_ids, return_index=True)[1]
    return block_ids[transitions[representatives]], accepts[representatives]


def _members(bitset: int) -> Iterator[int]:
    while bitset:
        yield (highest_bit := bitset.bit_length() - 1)
        bitset ^= 1 << highest_bit


class _Fragment(NamedTuple):
    """A subpattern, represented by bitsets of the positions that can match its first and last byte."""

    may_be_empty: bool = True
    first: int = 0
    last: int = 0


class _GlushkovNFA:
    """A Glushkov NFA, with one position per literal or character class in the patterns."""

    def __init__(self, backwards: bool):
        self._backwards = backwards
        self.follow: list[int] = []
        self.matching = [0] * 256

    def add(self, pattern: str) -> _Fragment:
        re.compile(pattern.encode("ascii"))
        self._tokens, self._at = [*_TOKEN_PATTERN.findall(pattern), ")"], 0
        return self._group(re.NOFLAG)

    def _group(self, flags: re.RegexFlag) -> _Fragment:
        alternatives = [_Fragment()]
        while (token := self._tokens[self._at]) != ")":
            if token == "|":
                alternatives.append(_Fragment())
                self._at += 1
            else:
                alternatives[-1] = self._then(alternatives[-1], self._repeated(flags))
        self._at += 1
        return _Fragment(*(reduce(or_, field) for field in zip(*alternatives)))

    def _repeated(self, flags: re.RegexFlag) -> _Fragment:
        atom_start = self._at
        copies = [self._atom(flags)]
        bounds = re.fullmatch(
            r"\{(\d+)(,?)(\d*)\}",
            _QUANTIFIER_RANGES.get(self._tokens[self._at], self._tokens[self._at]),
        )
        if not bounds:
            return copies[0]
        min_repeats = int(bounds[1])
        is_unbounded = bounds[2] and not bounds[3]
        n_copies = (
            max(min_repeats, 1) if is_unbounded else int(bounds[3] or min_repeats)
        )
        while len(copies) < n_copies:
            self._at = atom_start
            copies.append(self._atom(flags))
        self._at += 1
        if is_unbounded:
            self._then(copies[-1], copies[-1])
        optional_copies = [
            copy._replace(may_be_empty=True) for copy in copies[min_repeats:n_copies]
        ]
        return reduce(self._then, copies[:min_repeats] + optional_copies, _Fragment())

    def _atom(self, flags: re.RegexFlag) -> _Fragment:
        token = self._tokens[self._at]
        self._at += 1
        if token.startswith("("):
            return self._group(re.IGNORECASE if token == "(?i:" else flags)
        if _UNSUPPORTED_SYNTAX_PATTERN.fullmatch(token):
            raise ValueError(
                f"{token!r} is not supported at this place of {''.join(self._tokens[:-1])!r}"
            )
        position_mask = 1 << len(self.follow)
        atom_regex = re.compile(token.encode(), flags)
        self.follow.append(0)
        for byte in range(SEPARATOR[0]):
            if atom_regex.fullmatch(bytes([byte])):
                self.matching[byte] |= position_mask
        return _Fragment(False, position_mask, position_mask)

    def _then(self, left: _Fragment, right: _Fragment) -> _Fragment:
        left, right = (right, left) if self._backwards else (left, right)
        for position in _members(left.last):
            self.follow[position] |= right.first
        first = left.first | right.first * left.may_be_empty
        last = right.last | left.last * right.may_be_empty
        return _Fragment(left.may_be_empty and right.may_be_empty, first, last)
