"""Secret scanning tests. All credentials in this file are fake."""

import re
from hashlib import sha256

import numpy as np
import pytest

from splitline.llm import jobs
from splitline.llm.automaton import Matcher, compile_patterns
from splitline.llm.secret_scan import RULES, SecretRule, find_secrets
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    to_sorted_tuples,
    stored,
    write_tables,
)

SECRET_ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.I | re.A,
)


def reference_spans(text):
    """Return the expected spans for the base rules, computed with Python's ``re`` module."""
    matches = [
        *(
            (m.start(), 0, "assign", m.end())
            for m in SECRET_ASSIGNMENT_PATTERN.finditer(text)
            if len(m[2]) >= 6
        ),
        *(
            (m.start(), 1, "access", m.end())
            for m in re.finditer("AKIA[A-Z0-9]+", text)
            if len(m[0]) >= 20
        ),
        *(
            (m.start(), 2, "hex", m.end())
            for m in re.finditer("[0-9a-f]+", text)
            if len(m[0]) >= 24
        ),
    ]
    return [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(matches)]


def digest(doc_id, text):
    spans = reference_spans(text or "")
    counts = (
        sum(span.startswith(kind) for span in spans)
        for kind in ("assign", "access", "hex")
    )
    return doc_id, *counts, sha256(",".join(spans).encode()).hexdigest()


def random_pattern(rng, depth=3):
    if depth == 0:
        return rng.choice(["a", "b", "[ab]", "[^a]", ".", "(?i:C)", r"\x61"])
    a = random_pattern(rng, depth - 1)
    b = random_pattern(rng, rng.randrange(depth))
    return rng.choice(
        [
            a + b,
            a + b,
            f"({a}|{b})",
            f"(?:{a}){rng.choice(['*', '+', '?', '{2}', '{0,2}', '{2,}'])}",
        ]
    )


def test_base_rules_match_regex_reference(spark, rng, sample_dir, tmp_path):
    fragments = [
        "token",
        "PassWd",
        "api_key",
        "ApiKey",
        "ſecret",
        "AKIA",
        "X9" * 4,
        "0a" * 6,
        "f",
        *"=:=:\"' \né😀-",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(400))) for _ in range(600)]
    texts += [
        "token=a secret=token=abcdef",
        "token=token: abcdefg",
        "é" * 600 + "secret=" + "ab" * 200_000,
        *EDGE_CASE_TEXTS,
    ]
    texts += [
        "a" * 12,
        "a" * 12,
        "token=",
        "abcdefg",
        *(doc["text"] for doc in stored(sample_dir, "documents")),
    ]
    rows = [*enumerate(texts), (None, texts[0]), (None, texts[0])]
    actual = jobs.scan_secrets(spark, write_tables(tmp_path, documents=rows)).collect()
    assert to_sorted_tuples(row[:5] for row in actual) == to_sorted_tuples(
        digest(*row) for row in rows
    )
    assert all(
        set(reference_spans(texts[row.doc_id or 0] or "")) <= set(row.spans.split(","))
        for row in actual
    )
    assert min(sum(row[column] for row in actual) for column in (1, 2, 3)) > 5


def test_assignment_span_includes_key_but_min_length_applies_to_value(spark, tmp_path):
    spans_by_text = {
        "é Token = 'abcdef'": "assign:2:17",
        "password=abcde": "",
        "api_key:" + "0a" * 12: "assign:0:32,hex:8:32",
        "AKIA" + "X" * 11 + "TOKEN=zzzzzz": "access:0:20,assign:15:27",
    }
    result_df = jobs.scan_secrets(
        spark, write_tables(tmp_path, documents=list(enumerate(spans_by_text)))
    ).orderBy("doc_id")
    expected = [
        (spans, sha256(spans.encode()).hexdigest()) for spans in spans_by_text.values()
    ]
    assert result_df.select("spans", "base_sha256").collect() == expected


def test_each_additional_rule_detects_its_secret(spark):
    examples = {
        "github": ("", "ghp_" + "Zz" * 18),
        "slack": ("", "xoxb-" + "Z-" * 10),
        "google": ("", "AIza" + "z" * 35),
        "stripe": ("", "sk_live_" + "Z" * 16),
        "jwt": ("", "eyJ" + "z" * 10 + ".eyJ" + "z" * 10 + "." + "z" * 10),
        "bearer": ("Authorization: Bearer ", "z" * 20),
        "url_login": ("ftp://", "nobody:nöthing@"),
        "private_key": (
            "",
            "-----BEGIN EC PRIVATE KEY-----\nZZZZ\n-----END EC PRIVATE KEY-----",
        ),
    }
    assert list(examples) == [rule.kind for rule in RULES[3:]]
    text = (
        "".join(f"ü {prefix}{secret} " for prefix, secret in examples.values())
        + "ghp_short http://host:80/a@b"
    )
    [[spans]] = documents(spark, [(1, text)]).select(find_secrets("text")).collect()
    assert [(kind, text[start:end]) for kind, start, end in spans] == [
        (k, v[1]) for k, v in examples.items()
    ]


def test_automata_match_regex_reference_on_random_patterns(rng):
    for _ in range(60):
        patterns, text = [random_pattern(rng) for _ in range(3)], "".join(
            rng.choices("abc\n", k=14)
        )
        reverse_dfa = compile_patterns(patterns, anywhere=True, backwards=True)
        start_flags = reverse_dfa.accepts[
            reverse_dfa.states(np.frombuffer(text.encode(), np.uint8)[::-1])
        ][::-1].tolist()
        for pattern_index, pattern in enumerate(patterns):
            expected_ends = [
                end for end in range(len(text) + 1) if re.fullmatch(pattern, text[:end])
            ]
            assert list(Matcher(pattern).ends(text.encode(), 0)) == expected_ends
            expected_start_flags = [
                bool(re.match(pattern, text[start:])) for start in range(len(text))
            ]
            assert [
                flags[pattern_index] for flags in start_flags
            ] == expected_start_flags


def test_single_pass_scan_of_200_rules_matches_regex_reference(spark, rng):
    bodies = ["[A-Za-z0-9]+", "[0-9a-f]{16}", r"[\w-]{10,}", "[A-Z]{4,9}"]
    prefixes = [
        "".join(rng.choices("abcdxyz", k=rng.randint(2, 5))) + rng.choice("_-")
        for _ in range(200)
    ]
    rules = [
        SecretRule(f"rule {n}", prefix + bodies[n % len(bodies)])
        for n, prefix in enumerate(prefixes)
    ]
    fragments = [*prefixes, *["0a1b2c3d", "ABCDE", "é", " "] * 100]
    texts = ["".join(rng.choices(fragments, k=300)) for _ in range(60)]
    actual = dict(
        documents(spark, list(enumerate(texts)))
        .select("doc_id", find_secrets("text", rules))
        .collect()
    )
    for doc_id, text in enumerate(texts):
        spans = (
            (m.start(), n, m.end())
            for n, rule in enumerate(rules)
            for m in re.finditer(rule.pattern, text, re.A)
        )
        assert actual[doc_id] == [
            (f"rule {n}", start, end) for start, n, end in sorted(spans)
        ]
    assert len({span.kind for spans in actual.values() for span in spans}) > 150


def test_automata_are_minimal():
    # The textbook DFA has four states; this one needs a fifth for all other bytes.
    assert len(compile_patterns(["(a|b)*abb"]).transitions) == 5
    assert len(compile_patterns(["(a*b*)*ab{2}|abb"]).transitions) == 5


@pytest.mark.parametrize("pattern", ["^a", r"a\b", "a+?", "(?=a)b", r"(a)\1", "a*"])
def test_rejects_unsupported_patterns(spark, pattern):
    with pytest.raises(ValueError):
        find_secrets("text", [SecretRule("odd", pattern)])
