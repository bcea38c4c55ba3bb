"""Compare regex matching of sites to tills with a brute-force check of every pattern-location pair."""

import re
from itertools import product

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import make_df, collect_sorted_rows
from tillcast.functions.regex import pattern_error, required_literals
from tillcast.operators import patterns

PATTERN_TEMPLATES = [
    "^@-0[12]",
    "(^|/)@[-/]",
    "^web @|@-0[13]",
    "^ *(web )?@",
    "^restaurant chain .*@",
    "(?<!/)(@)+-[0-9]{2}$",
]
ATOMS = st.sampled_from(
    [
        "A",
        "B",
        "AB",
        "BBA",
        "-",
        ".",
        "[AB]",
        "[^A]",
        "[A-B]",
        "^",
        "$",
        r"\b",
        r"\1",
        "",
    ]
)
WRAPPERS = [
    "(%s)",
    "(?:%s)?",
    "(%s)*",
    "(%s)+?",
    "(%s){2}",
    "(%s){0}",
    "(?=%s)",
    "(?!%s)",
    "(?>%s)",
    "(?i:%s)",
]
EXPRESSIONS = st.recursive(
    ATOMS,
    lambda inner: st.builds(
        str.join, st.sampled_from(["", "|"]), st.lists(inner, min_size=2, max_size=4)
    )
    | st.builds(str.__mod__, st.sampled_from(WRAPPERS), inner),
    max_leaves=8,
)
SHORT_TEXTS = [
    "".join(chars) for length in range(6) for chars in product("ABa-", repeat=length)
]


def sites_from_patterns(spark, regexes):
    return patterns.patterns_to_sites(
        make_df(spark, patterns.PATTERNS_SCHEMA, enumerate(regexes))
    )


@settings(deadline=None, max_examples=400, derandomize=True)
@given(EXPRESSIONS)
def test_every_match_contains_required_literals(pattern):
    alternatives = required_literals(pattern)
    assert bool(alternatives) != bool(pattern_error(pattern))
    for text in filter(re.compile(pattern).search, SHORT_TEXTS) if alternatives else ():
        assert any(
            all(literal in text for literal in alternative)
            for alternative in alternatives
        ), text


def test_extracts_required_literals_from_example_patterns():
    assert required_literals(r"^WEB (JA|KB)\d+-01") == [
        ["-01", "WEB JA"],
        ["-01", "WEB KB"],
    ]
    assert required_literals(r"A\.B-0[12]") == [["A.B-01"], ["A.B-02"]]
    assert required_literals("ABCDEFGHI") == [["ABCDEFGH", "BCDEFGHI"]]
    assert (
        required_literals("^.{5}$")
        == required_literals("")
        == required_literals("(?i)JA")
        == [[""]]
    )
    assert all(
        "JA" in alternative for alternative in required_literals(f"{'[01]' * 40}JA")
    )


def test_large_pattern_set_matches_brute_force_with_few_candidate_pairs(spark):
    codes = ["".join(chars) for chars in product("ABCDEFGHIJKÄ", repeat=3)] + [
        "A.B",
        "(X)",
    ]
    regexes = [
        template.replace("@", re.escape(code.lower()))
        for i, code in enumerate(codes)
        for template in PATTERN_TEMPLATES[i % 3 :: 3]
    ]
    till_templates = [
        "@-01",
        "@-03",
        "WEB @",
        "  @",
        "JA/@-02",
        "RESTAURANT CHAIN NO. @",
        "@@-11",
    ]
    tills = [
        template.replace("@", code) for code in codes for template in till_templates
    ] + ["abc-01", "", "-1", "ABC-01\n"]
    locations_df = make_df(spark, "apd string", zip(tills * 2))
    sites_df = sites_from_patterns(spark, regexes)
    expected = sorted(
        (regex, till)
        for regex in map(str.upper, regexes)
        for till in filter(re.compile(regex).search, tills)
    )
    assert (
        collect_sorted_rows(patterns.match_patterns(locations_df, sites_df)) == expected
    )
    assert (
        patterns.candidate_pairs(locations_df, sites_df).count()
        < 12 * len(regexes)
        < len(regexes) * len(tills) / 1_000
    )


def test_patterns_without_literals_are_checked_against_all_locations(
    spark, monkeypatch
):
    monkeypatch.setattr("tillcast.operators.joins.TASK_ROWS", 4)
    locations_df = make_df(spark, "apd string", zip(["", "JA-01", "ja", "12"]))
    matches_df = patterns.match_patterns(
        locations_df, sites_from_patterns(spark, ["", "^.{2}$", "ja|^[0-9]", None, "("])
    )
    assert collect_sorted_rows(matches_df) == [
        *(("", till) for till in ("", "12", "JA-01", "ja")),
        ("JA|^[0-9]", "12"),
        ("JA|^[0-9]", "JA-01"),
        ("^.{2}$", "12"),
        ("^.{2}$", "ja"),
    ]
