"""Tests for the secret scanner against Python's regular expressions. All credentials are synthetic."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import documents, sorted_tuples, edge_case_texts
from tillcast.llm import secret_scan
from tillcast.llm.automaton import compile_patterns

# Each base rule is (kind, pattern, capture group to check, minimum length of that group).
BASE_RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]+", 0, 16),
]
FRAGMENTS = [
    "Token",
    "secret",
    "API_KEY",
    "passwd",
    "=",
    "=",
    ":",
    " ",
    '"',
    "'",
    "AKIA",
    "01234567",
    "dead",
    "é",
    "🙂",
    "\n",
]
PATTERNS = [r"a(b|cb)*c", r"(?i:ab){2,3}", r"[^a]\d?.c{2}", r"a[bc]+1"]


def find_spans_by_regex(text: str | None) -> list[tuple]:
    matches = [
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, pattern, group, min_length) in enumerate(BASE_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


@settings(deadline=None)
@given(st.text("abcAB1\n", max_size=25), st.integers(0, 600))
def test_reverse_automaton_marks_match_start_offsets(text, repeat_count):
    data = text.replace("b", "b" * repeat_count, 1).encode()
    automaton = compile_patterns(PATTERNS, anchored=False, backwards=True)
    match_flags = automaton.accepts[
        automaton.run(np.frombuffer(data, np.uint8)[::-1])[::-1]
    ]
    compiled = [re.compile(pattern.encode()) for pattern in PATTERNS]
    assert match_flags.tolist() == [
        [bool(pattern.match(data, offset)) for pattern in compiled]
        for offset in range(len(data))
    ]


def test_equivalent_patterns_minimise_to_same_state_count():
    state_counts = {
        len(compile_patterns([pattern]).transitions)
        for pattern in ("[ab]*abb", "(a|b|ab)*a(bb|bb)")
    }
    assert state_counts == {5}


@pytest.mark.parametrize(
    "pattern", ["^a", "(?=a)b", r"(a)\1", "a+?", "a*", "[ab]{20}a"]
)
def test_rejects_unsupported_or_overly_complex_patterns(pattern):
    with pytest.raises(ValueError):
        secret_scan.compile_rules([secret_scan.Rule("bad", pattern)])


def test_spans_match_regex_reference(spark):
    rows = [
        (
            n,
            "".join(
                random.Random(n).choices(
                    FRAGMENTS, [1] * 11 + [5, 2, 1, 1, 1], k=n % 200
                )
            ),
        )
        for n in range(1500)
    ]
    rows += [
        *edge_case_texts(),
        (-1, "token=secret = abcdefghijklmnop"),
        (-2, "é token" + " " * 5000 + "=" + "f" * 100_000),
    ]
    actual = (
        documents(spark, rows)
        .select("doc_id", secret_scan.compile_rules().spans("text"))
        .collect()
    )
    expected = [(doc_id, find_spans_by_regex(text)) for doc_id, text in rows]
    assert {kind for _, spans in expected for kind, _, _ in spans} == {
        "assign",
        "access",
        "hex",
    }
    assert sorted_tuples(
        (doc_id, [*map(tuple, spans)]) for doc_id, spans in actual
    ) == sorted_tuples(expected)


def test_redaction_replaces_only_secrets(spark):
    cases = {
        'größe token = "0123456789abcdef0123" ok': 'größe token = "[SECRET]" ok',
        "use ghp_" + "Zy9" * 12 + ".": "use [SECRET].",
        "at https://user:hunter22@example.org": "at https://[SECRET]example.org",
        "Bearer "
        + "Qx" * 15
        + " eyJ"
        + ".".join(["Zq" * 8] * 3): "Bearer [SECRET] [SECRET]",
        "pi is 3.14159265358979323846, token=1234567890123456": "pi is 3.14159265358979323846, token=[SECRET]",
        "token = short": "token = short",
        "": "",
        None: None,
    }
    docs_df = documents(spark, enumerate(cases))
    assert (
        dict(
            docs_df.select(
                "text", secret_scan.compile_rules().redacted("text")
            ).collect()
        )
        == cases
    )
