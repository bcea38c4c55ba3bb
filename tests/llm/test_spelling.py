"""Tests for spelling variants against a brute-force pairwise comparison. All words are synthetic."""

import random
import re
from collections import Counter
from itertools import combinations, product

import numpy as np
import pytest

from tests.llm.corpus import (
    documents,
    sorted_tuples,
    edge_case_texts,
    with_conflicting_columns,
    words,
)
from tests.support import make_df
from tillcast.llm import spelling
from tillcast.llm.tables import materialise


def is_one_edit_apart(left: str, right: str) -> bool:
    short, long = sorted((left, right), key=len)
    if len(short) == len(long):
        return sum(a != b for a, b in zip(short, long)) == 1
    return len(long) == len(short) + 1 and any(
        long[:i] + long[i + 1 :] == short for i in range(len(long))
    )


def reference_variants(counts: Counter) -> list[tuple]:
    eligible = {word: n for word, n in counts.items() if len(word) >= 7 and n >= 2}
    neighbours = {
        word: [other for other in eligible if is_one_edit_apart(word, other)]
        for word in eligible
    }
    best = {
        word: min(others, key=lambda w: (-eligible[w], w))
        for word, others in neighbours.items()
        if others
    }
    corrections = {
        word: form
        for word, form in best.items()
        if eligible[form] >= 10 * eligible[word]
    }

    def find_root(word: str) -> str:
        return find_root(corrections[word]) if word in corrections else word

    return [
        (
            word,
            corrections.get(word),
            find_root(word),
            n,
            len(neighbours[word]),
            eligible.get(corrections.get(word)),
        )
        for word, n in eligible.items()
    ]


def make_word_counts(spark, vocabulary):
    return materialise(
        make_df(spark, "word string, n bigint", [(word, 1) for word in vocabulary])
    )


def collect_variants(spark, counts: Counter) -> list[tuple]:
    words_df = make_df(spark, "word string", [(word,) for word in counts.elements()])
    return sorted_tuples(spelling.group_variants(words_df).collect())


@pytest.mark.parametrize("bucket_words", [2, 10_000])
def test_finds_each_pair_once_regardless_of_bucket_size(spark, bucket_words):
    rng = random.Random(1)
    # A two-letter alphabet maximises repeated q-grams; the second alphabet covers 1- to 4-byte UTF-8 characters.
    vocabulary = {
        "".join(letters)
        for size in range(4, 9)
        for letters in product("ab", repeat=size)
    }
    vocabulary |= {
        "".join(rng.choices("aé語𠜎", k=rng.randint(4, 6))) for _ in range(600)
    }
    vocabulary |= {word for word in words(1, 900) if len(word) > 3}
    actual = spelling.find_one_edit_pairs(
        make_word_counts(spark, vocabulary), bucket_words
    ).collect()
    expected = [
        pair for pair in combinations(sorted(vocabulary), 2) if is_one_edit_apart(*pair)
    ]
    assert (
        sorted(tuple(sorted((row.word, row.other_word))) for row in actual) == expected
    )


def test_pivots_are_minimum_weight_disjoint_qgrams():
    rng = np.random.default_rng(1)
    positions = rng.permuted(np.tile(np.arange(9), (200, 1)), axis=1)[:, :5]
    weights = rng.random((200, 5))
    for num_pivots in (2, 3):
        for pivots, offsets, costs in zip(
            spelling.choose_pivots(positions, weights, num_pivots), positions, weights
        ):
            cost_by_offset = dict(zip(offsets, costs))
            disjoint = [
                grams
                for grams in combinations(sorted(offsets), num_pivots)
                if min(np.diff(grams)) >= 2
            ]
            assert tuple(pivots) == min(
                disjoint, key=lambda grams: sum(map(cost_by_offset.get, grams))
            )


def test_common_stem_does_not_cause_all_pairs_comparison(spark):
    def count_candidates_per_word(num_words: int) -> float:
        rng = random.Random(num_words)
        vocabulary = {
            f"{'stem' * 6}{''.join(rng.choices('xyz', k=16))}{'end' * 5}"
            for _ in range(num_words)
        }
        signatures_df = spelling._with_signatures(make_word_counts(spark, vocabulary))
        return spelling._candidates(signatures_df, bucket_words=8).count() / num_words

    assert count_candidates_per_word(20_000) < 8


def test_resolves_dominant_forms_ties_and_variant_chains(spark):
    counts = Counter(
        {
            "spelling": 2000,
            "speling": 200,
            "spelinq": 20,
            "spelinqs": 2,
            "spellinq": 1,
            "spelin": 9,
            None: 3,
        }
        | {
            "tiedword": 2,
            "tiedwore": 20,
            "tiedworé": 20,
            "closecall": 2,
            "closecalls": 19,
            "solitary": 5,
        }
    )
    actual = collect_variants(spark, counts)
    del counts[None]
    assert actual == sorted_tuples(reference_variants(counts))
    assert ("spelinqs", "spelinq", "spelling", 2, 1, 20) in actual
    assert ("tiedword", "tiedwore", "tiedwore", 2, 2, 20) in actual
    assert ("closecall", None, "closecall", 2, 1, None) in actual


def test_very_long_words_are_compared_exactly(spark):
    word = "".join(words(2, 20_000))
    deletion = word[:500] + word[501:]
    substitution = f"{word[:-1]}ü"
    two_edits = f"üü{word[2:]}"
    actual = collect_variants(
        spark, Counter({word: 20, deletion: 2, substitution: 2, two_edits: 2})
    )
    assert {row[0]: (row[2] == word, row[4]) for row in actual} == {
        word: (True, 2),
        deletion: (True, 1),
        substitution: (True, 1),
        two_edits: (False, 0),
    }


def test_variants_match_reference_on_edge_case_documents(spark):
    rows = [row for row in edge_case_texts() if row[0] != 9005] + [
        (1, "ÉLÉPHANTS Éléphants éléphants, ÉLÉPHANTS-Éléphants9éléphants×"),
        (2, " ".join(words(3, 1_500) * 2 + words(3, 300) * 20)),
    ]
    tokens = (
        token for _, text in rows for token in re.findall("[A-Za-zÀ-ÿ]+", text or "")
    )
    counts = Counter(token.encode().lower().decode() for token in tokens)
    words_df = spelling.extract_words(documents(spark, rows))
    extended_df = with_conflicting_columns(
        words_df.withColumnRenamed("word", "run")
    ).drop("word")
    result_df = spelling.group_variants(
        extended_df.selectExpr("*", "run AS word", "0 AS n", "0 AS form", "0 AS root")
    )
    assert sorted_tuples(result_df.collect()) == sorted_tuples(
        reference_variants(counts)
    )


def test_empty_table_returns_no_variants_and_invalid_settings_raise(spark):
    empty_df = spelling.extract_words(documents(spark, []))
    assert spelling.group_variants(empty_df).collect() == []
    for settings in ({"min_length": 3}, {"dominance": 1}):
        with pytest.raises(ValueError):
            spelling.group_variants(empty_df, **settings)
