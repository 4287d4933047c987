"""Scan texts for credentials, matching all rules in a single pass over the bytes.

The scan runs backwards using one automaton compiled from all the reversed rules, which identifies the
rules with a match *starting* at each byte. A rule's own automaton runs only at those positions, to find
where the match ends. The cost per byte is independent of the number of rules.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from splitline.llm.automaton import SEPARATOR, Matcher, compile_patterns
from splitline.llm.batches import joined, make_sliced_udf
from splitline.llm.corpus import to_utf8_bytes


class SecretRule(NamedTuple):
    """A rule matching at least ``min_length`` characters of ``pattern`` immediately after the prefix ``lead``.

    The reported span includes the prefix if ``spans_lead`` is set. The prefix never counts towards the length.
    """

    kind: str
    pattern: str
    min_length: int = 1
    lead: str = ""
    spans_lead: bool = False


_ASSIGNMENT_PATTERN = (
    r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?"""
)
BASE_RULES = (
    SecretRule(
        "assign", r"[A-Za-z0-9+/_.=-]+", 6, lead=_ASSIGNMENT_PATTERN, spans_lead=True
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", 20),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
# Published formats of well-known tokens, and contexts where passwords appear in plaintext.
RULES = (
    *BASE_RULES,
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]+", 40),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]+", 24),
    SecretRule("google", r"AIza[A-Za-z0-9_-]+", 39),
    SecretRule("stripe", r"[rs]k_live_[A-Za-z0-9]+", 24),
    SecretRule("jwt", r"eyJ[\w-]+\.eyJ[\w-]+\.[\w-]+", 32),
    SecretRule(
        "bearer", r"[A-Za-z0-9+/_.~=-]+", 20, lead=r"(?i:authorization: *bearer) +"
    ),
    SecretRule("url_login", r"[\w.%+-]+:[^\s/@]+@", 6, lead=r"://"),
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]+-----END [A-Z ]*PRIVATE KEY-----",
    ),
)


def find_secrets(text: Column | str, rules: Sequence[SecretRule] = RULES) -> Column:
    """Return secrets as an array of (kind, start, exclusive end) in code points; empty for a null text.

    Each rule's matches are leftmost-longest and non-overlapping; matches that are too short are then
    dropped. Matches of different rules may overlap. Results are sorted by start, then by rule order.

    Any number of rules is supported. Each text is scanned in full regardless of length, and independently
    of other rows and columns, so duplicate rows produce the same result.
    """
    return make_sliced_udf(
        _SecretScanner(rules).scan,
        "array<struct<kind: string, start: long, end: long>>",
        2 << 20,
    )(to_utf8_bytes(text))


class _SecretScanner:
    def __init__(self, rules: Sequence[SecretRule]):
        self._rules = list(rules)
        self._matchers = [(Matcher(rule.lead), Matcher(rule.pattern)) for rule in rules]
        if any(
            list(secret_matcher.ends(b"", 0)) for _, secret_matcher in self._matchers
        ):
            raise ValueError("a rule must not match the empty text")
        full_patterns = [f"(?:{rule.lead})(?:{rule.pattern})" for rule in rules]
        self._combined = compile_patterns(full_patterns, anywhere=True, backwards=True)

    def scan(self, texts: pa.Array) -> pa.Array:
        data, offsets = joined(texts.to_pylist(), SEPARATOR)
        states = self._combined.states(data[::-1])[::-1]
        match_starts = np.flatnonzero(self._combined.accepts.any(axis=1)[states])
        accepting_states = states[match_starts]
        content = data.tobytes()
        matches = sorted(
            (
                prefix_start if self._rules[rule_index].spans_lead else secret_start,
                rule_index,
                secret_start,
                end,
            )
            for rule_index, accepts in enumerate(self._combined.accepts.T)
            for prefix_start, secret_start, end in self._secrets(
                content,
                match_starts[accepts[accepting_states]],
                *self._matchers[rule_index],
            )
        )
        starts, rule_indices, secret_starts, ends = (
            np.array(matches, np.int64).reshape(-1, 4).T
        )

        row_indices = np.searchsorted(offsets, starts, "right") - 1
        continuation_offsets = np.flatnonzero(data >> 6 == 0b10)
        byte_offsets = offsets[row_indices], starts, secret_starts, ends
        text_starts, starts, secret_starts, ends = (
            pos - np.searchsorted(continuation_offsets, pos) for pos in byte_offsets
        )
        meets_min_length = (
            ends - secret_starts
            >= np.array([rule.min_length for rule in self._rules], np.int64)[
                rule_indices
            ]
        )
        kinds = pa.array([rule.kind for rule in self._rules], pa.string()).take(
            rule_indices
        )
        spans = pa.StructArray.from_arrays(
            [kinds, starts - text_starts, ends - text_starts], ["kind", "start", "end"]
        )
        list_offsets = np.searchsorted(
            row_indices[meets_min_length], np.arange(len(texts) + 1)
        ).astype(np.int32)
        return pa.ListArray.from_arrays(list_offsets, spans.filter(meets_min_length))

    @staticmethod
    def _secrets(
        content: bytes,
        match_starts: np.ndarray,
        prefix_matcher: Matcher,
        secret_matcher: Matcher,
    ) -> Iterator[tuple[int, ...]]:
        """Yield the (prefix start, secret start, end) byte offsets of each match."""
        end = 0
        while (next_index := match_starts.searchsorted(end)) < len(match_starts):
            prefix_start = int(match_starts[next_index])
            secret_starts = prefix_matcher.ends(content, prefix_start)
            end, start = max(
                (stop, start)
                for start in secret_starts
                for stop in secret_matcher.ends(content, start)
            )
            yield prefix_start, start, end
