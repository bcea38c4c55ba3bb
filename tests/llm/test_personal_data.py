"""Tests for PII detection against a Python regex reference. All names and numbers are synthetic."""

import random
import re

import numpy as np
import pytest
import regex
from pyspark.sql import functions as F

from tests.llm.corpus import documents, sorted_tuples, edge_case_texts, generate_text
from tillcast.llm import personal_data, spans
from tillcast.llm.personal_labelers import EXTENDED_KINDS, GIVEN_NAMES, KINDS, SURNAMES
from tillcast.llm.tables import materialise


def extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_valid_card_number(value: str) -> bool:
    luhn_sum = sum(
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(extract_digits(value)[::-1])
    )
    return 12 <= len(extract_digits(value)) <= 19 and luhn_sum % 10 == 0


BASE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_valid_card_number),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}
FRAGMENTS = [
    "a@b.c",
    "@",
    "_x",
    ".",
    "0255.1.",
    "25.",
    "256",
    "4111",
    "1111",
    "+1",
    " ",
    "-",
    "(",
    ")",
    "é",
    "🙂",
    "\n",
]


def find_spans_by_regex(text: str) -> list[tuple]:
    matches = [
        (match.start(), kind_no, kind, match.end())
        for kind_no, (kind, (pattern, is_valid)) in enumerate(BASE_RULES.items())
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def redact_texts(spark, texts: list) -> dict:
    docs = documents(spark, enumerate(texts))
    candidates_df = materialise(
        docs.select(
            "text", personal_data.find_candidate_spans("text").alias("candidates")
        )
    )
    accepted = personal_data.fit_span_classifier(candidates_df).spans("candidates")
    return dict(
        candidates_df.select("text", spans.redacted("text", accepted)).collect()
    )


def test_base_spans_match_regex_reference(spark):
    rows = [
        (n, "".join(random.Random(n).choices(FRAGMENTS, k=n % 120)))
        for n in range(1200)
    ]
    rows += [
        (-1, "é 1.2.3.4, " * 5000),
        (-2, "1 " * 50_000),
        (-3, "a@b" + ".c" * 50_000),
    ]
    expected = [(doc_id, find_spans_by_regex(text)) for doc_id, text in rows] + [
        (doc_id, []) for doc_id, _ in edge_case_texts()
    ]
    assert {kind for _, doc_spans in expected for kind, _, _ in doc_spans} == set(
        BASE_RULES
    )
    long_runs_row = (-4, "x" * 200_000 + " @ " + "7" * 200_000)
    results = personal_data.find_personal_data(
        documents(spark, [*rows, *edge_case_texts(), long_runs_row])
    ).collect()
    base_spans = [
        (doc_id, [span[:3] for span in doc_spans if span.kind in BASE_RULES])
        for doc_id, doc_spans in results
    ]
    assert sorted_tuples(base_spans) == sorted_tuples([*expected, (-4, [])])


def test_extended_spans_match_sequential_scoring_reference(spark):
    fragments = """Dear|order|born|lives at|ssn|call|iban|account|🙂|and|María García|Zorbin Quell|Central Park|12 Elm Street
        |7 John Smith Road|12.03.1985|219-09-9999|(202) 555-0143|+1 202 555 0143|DE89 3704 0044 0532 0130 00
        |9807915762804491|4111 1111 1111 1111|zq@example.org""".split(
        "|"
    )
    texts = [
        ", ".join(map(str.strip, random.Random(n).choices(fragments, k=n % 25)))
        for n in range(200)
    ]
    docs = documents(spark, enumerate(texts))
    candidates_df = materialise(
        docs.select(
            "text", personal_data.find_candidate_spans("text").alias("candidates")
        )
    )
    model = personal_data.fit_span_classifier(candidates_df)
    kinds = [kind.name for kind in KINDS]
    outcomes = set()
    for text, candidates, accepted in candidates_df.withColumn(
        "accepted", model.spans("candidates")
    ).collect():
        candidates_by_key = {
            (span.start, span.kind_no, span.end): span for span in candidates
        }
        extended_spans = [
            (kind.name, *match.span())
            for kind in EXTENDED_KINDS
            for match in regex.finditer(kind.pattern, text)
        ]
        expected_keys = sorted(
            (start, kinds.index(kind), end)
            for kind, start, end in find_spans_by_regex(text) + extended_spans
        )
        assert list(candidates_by_key) == expected_keys
        expected = []
        for start, kind_no, end in expected_keys:
            span, kind = candidates_by_key[start, kind_no, end], kinds[kind_no]
            log_odds = model.kind_weights[kind_no] + model.vote_weights @ span.votes
            probability = 1 / (
                1 + np.exp(-log_odds - model.context_weights[span.contexts].sum())
            )
            is_nested = any(end <= previous[2] for previous in expected)
            outcome = (
                "base"
                if kind in BASE_RULES
                else (
                    "unlikely"
                    if probability < 0.5
                    else "inside" if is_nested else "added"
                )
            )
            outcomes.add(outcome)
            if outcome in ("base", "added"):
                expected.append((kind, start, end, pytest.approx(probability)))
        assert list(map(tuple, accepted)) == expected
    assert outcomes == {"base", "unlikely", "inside", "added"}


def test_estimates_labeler_accuracies_from_votes_alone():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.7, 0.55])
    true_labels = rng.choice([-1, 1], (40_000, 1))
    votes = np.where(
        rng.random((40_000, 4)) < accuracies, true_labels, -true_labels
    ) * (rng.random((40_000, 4)) < 0.7)
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    estimated = personal_data.estimate_accuracies(
        np.zeros(len(patterns)), patterns, counts
    )
    np.testing.assert_allclose(estimated, accuracies, atol=0.02)


def test_redacts_extended_kinds_without_false_positives(spark):
    cases = {
        "Dear Zorbin Quell, write to zq@example.org.": "Dear [NAME], write to [EMAIL].",
        "María García, born 12.03.1985": "[NAME], born [BIRTH_DATE]",
        "lives at 12 Elm Street": "lives at [STREET]",
        "ssn 219-09-9999, call (202) 555-0143": "ssn [NATIONAL_ID], call [LOCAL_PHONE]",
        "🙂 +1 (202) 555-0143 or 4111 1111 1111 1111": "🙂 [PHONE] or [CARD]",
        "iban DE89 3704 0044 0532 0130 00, account 9807915762804491": "iban [IBAN], account [ACCOUNT]",
    }
    non_pii_texts = [
        "the General Public License of 2007-06-29",
        "order 9807915762804",
        "The The End",
        "000-00-0000",
        "",
        None,
    ]
    assert redact_texts(spark, [*cases, *non_pii_texts]) == cases | dict(
        zip(non_pii_texts, non_pii_texts)
    )


def test_classifier_learns_context_cue_not_covered_by_labelers(spark):
    person_texts = [
        f"{generate_text(n, 5)} witness {GIVEN_NAMES[n % 50].title()} {SURNAMES[n % 30].title()}"
        for n in range(200)
    ]
    location_texts = [f"{generate_text(n, 5)} near Central Park" for n in range(400)]
    redacted = redact_texts(
        spark,
        [*person_texts, *location_texts, "witness Zorbin Quell", "near Zorbin Quell"],
    )
    assert (redacted["witness Zorbin Quell"], redacted["near Zorbin Quell"]) == (
        "witness [NAME]",
        "near Zorbin Quell",
    )


def test_candidate_span_query_plan_has_no_python_udfs(spark, capsys):
    spark.range(1).select(
        personal_data.find_candidate_spans(F.col("id").cast("string"))
    ).explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)
