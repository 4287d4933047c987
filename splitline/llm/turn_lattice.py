"""Model the edits that repair a conversation's role order as a layered lattice.

A well-formed conversation is empty, or has at most one system turn followed by user/assistant pairs.
Lattice states track the position in that pattern, and each row of the conversation is one layer.
"""

from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass
from typing import NamedTuple

from splitline.llm.auction import Arc, AuctionSolver, Layer

START, _AFTER_SYSTEM, _AFTER_USER, _AFTER_ANSWER = _STATES = range(4)
# For each state, maps a role's initial to the next state.
_TRANSITIONS = (
    {"s": _AFTER_SYSTEM, "u": _AFTER_USER},
    {"u": _AFTER_USER},
    {"a": _AFTER_ANSWER},
    {"u": _AFTER_USER},
)
_CLOSING_EDITS = ("", "II", "I", "")

# A row's *kind* is UNUSABLE, END, or its role's initial (or OTHER_ROLE) with an optional TRUNCATED suffix.
OTHER_ROLE = "?"
TRUNCATED = "~"
UNUSABLE = "x"
END = "$"


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit and the penalty for retaining a truncated row. Keeping a valid row costs nothing."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self):
        if min(astuple(self)) < 0 or not (self.insert and self.rerole):
            raise ValueError(
                f"costs must not be negative, nor inserting or reroling free: {self}"
            )


class Edit(NamedTuple):
    """A keep (K), rerole (R), delete (D) or insert (I) operation. ``row`` indexes the rows repaired together."""

    edit: str
    row: int | None
    new_role: str | None
    cost: int


class TurnLattice:
    def __init__(self, costs: EditCosts):
        self._costs = costs
        kinds = [
            initial + suffix
            for initial in ("s", "u", "a", OTHER_ROLE)
            for suffix in ("", TRUNCATED)
        ]
        self._layers = {
            kind: [self._arcs(kind, state) for state in _STATES]
            for kind in (*kinds, UNUSABLE)
        }
        # END transitions back to START, so a complete conversation is a path from START to START.
        self._layers[END] = [
            [Arc(len(edits) * costs.insert, START, edits)] for edits in _CLOSING_EDITS
        ]

    def layers(self, kinds: Sequence[str]) -> list[Layer]:
        return [self._layers[kind] for kind in kinds]

    def edits(self, kinds: Sequence[str], origin: int, destination: int) -> list[Edit]:
        """Return the minimum-cost edits between two states, breaking ties lexicographically by edit code."""
        edits, state = [], origin
        for row_index, arc in enumerate(
            AuctionSolver(self.layers(kinds), destination).shortest_path(origin)
        ):
            edits += [
                edit
                for edit, _ in self._walk(arc.label, kinds[row_index], row_index, state)
            ]
            state = arc.head
        return edits

    def _arcs(self, kind: str, state: int) -> list[Arc]:
        """Return the minimum-cost arc to each reachable state.

        An arc applies up to two insertions before editing the row; a third would be redundant.
        """
        allowed_ops = "D" if kind == UNUSABLE else "DKR"
        best_arcs: dict[int, Arc] = {}
        for label in (
            inserts + op for inserts in ("", "I", "II") for op in allowed_ops
        ):
            edits, heads = zip(*self._walk(label, kind, 0, state))
            if heads[-1] is not None:
                arc = Arc(sum(edit.cost for edit in edits), heads[-1], label)
                best_arcs[arc.head] = min(best_arcs.get(arc.head, arc), arc)
        return sorted(best_arcs.values(), key=lambda arc: arc.label)

    def _walk(
        self, label: str, kind: str, row_index: int, state: int
    ) -> Iterator[tuple[Edit, int | None]]:
        """Yield each edit in a label with the resulting state, which is None if it keeps an out-of-order role."""
        truncation_penalty = self._costs.truncated * kind.endswith(TRUNCATED)
        for op in label:
            expected_role = "assistant" if state == _AFTER_USER else "user"
            edit, emitted_role = {
                "D": (Edit("D", row_index, None, self._costs.delete), None),
                "I": (
                    Edit("I", None, expected_role, self._costs.insert),
                    expected_role,
                ),
                "K": (Edit("K", row_index, None, truncation_penalty), kind),
                "R": (
                    Edit(
                        "R",
                        row_index,
                        expected_role,
                        self._costs.rerole + truncation_penalty,
                    ),
                    expected_role,
                ),
            }[op]
            state = _TRANSITIONS[state].get(emitted_role[0]) if emitted_role else state
            yield edit, state
