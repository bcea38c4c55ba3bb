"""Tests for mixing sources according to target weights."""

from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import documents, sorted_tuples, edge_case_texts
from tests.support import make_df, to_pandas
from tillcast.llm import mixing

WEIGHTS_SCHEMA = "source string, weight double"


@given(
    st.dictionaries(st.integers(1, 40), st.integers(0, 4), max_size=4),
    st.integers(0, 200),
)
def test_knapsack_matches_brute_force_optimum(histogram, budget):
    lengths = list(histogram)
    counts = list(histogram.values())
    selected_counts = mixing.knapsack_counts(lengths, counts, budget, seed=1)
    subset_sums = (
        np.dot(lengths, subset)
        for subset in product(*(range(count + 1) for count in counts))
    )
    assert all(
        0 <= selected <= count for selected, count in zip(selected_counts, counts)
    )
    assert np.dot(lengths, selected_counts) == min(
        subset_sums, key=lambda total: (abs(total - budget), total)
    )


def test_large_budget_is_met_exactly_and_preserves_length_distribution():
    lengths = list(range(3000, 0, -7))
    counts = [10**10 // length for length in lengths]
    total = sum(length * count for length, count in zip(lengths, counts))
    selected_counts = mixing.fit_budget(lengths, counts, total // 3, 1 << 16, seed=0)
    assert (
        sum(length * count for length, count in zip(lengths, selected_counts))
        == total // 3
    )
    np.testing.assert_allclose(np.divide(selected_counts, counts), 1 / 3, rtol=1e-3)


@pytest.mark.parametrize("per_length", [4, 40, 4_000, 4_000_000])
def test_preserves_length_distribution_across_source_sizes(per_length):
    lengths = list(range(120, 20, -1))
    budget = sum(lengths) * per_length // 4 + 7
    selected_counts = mixing.fit_budget(
        lengths, [per_length] * len(lengths), budget, 1 << 16, seed=0
    )
    assert np.dot(lengths, selected_counts) == budget
    cumulative_deviation = np.cumsum(np.subtract(selected_counts, per_length // 4))
    assert np.abs(cumulative_deviation).max() <= 3


@given(
    st.dictionaries(st.integers(1, 40), st.integers(1, 4), min_size=1, max_size=4),
    st.integers(0, 600),
)
def test_fit_budget_matches_brute_force_optimum(histogram, raw_budget):
    lengths = list(histogram)
    counts = list(histogram.values())
    budget = raw_budget % int(np.dot(lengths, counts))
    selected_counts = mixing.fit_budget(lengths, counts, budget, 1 << 16, seed=1)
    subset_sums = (
        np.dot(lengths, subset)
        for subset in product(*(range(count + 1) for count in counts))
    )
    assert all(
        0 <= selected <= count for selected, count in zip(selected_counts, counts)
    )
    assert np.dot(lengths, selected_counts) == min(
        subset_sums, key=lambda total: (abs(total - budget), total)
    )


def test_assigns_weights_in_code_point_order_with_nulls_last(spark):
    sizes = make_df(
        spark,
        "source string",
        [(name,) for name in ("é", None, "b", "B", "", "a10", "a2", "b")],
    )
    expected = {"": 5, "B": 2, "a10": 1, "a2": 5, "b": 2, "é": 1, None: 5}
    assert dict(mixing.cyclic_weights(sizes, (5, 2, 1)).collect()) == expected


def test_redistributes_excess_budget_until_no_source_exceeds_its_cap(spark):
    rows = [
        (1, "w " * 10, None, "tiny"),
        (2, "w " * 100, None, None),
        (3, "w " * 70, None, "unweighted"),
    ]
    rows += [(10 + n, "w " * (1 + n), None, "large") for n in range(40)]
    weights = make_df(
        spark, WEIGHTS_SCHEMA, [("tiny", 5.0), (None, 2.0), ("large", 1.0)]
    )
    plan = to_pandas(
        mixing.plan_mix(mixing.document_sizes(documents(spark, rows)), weights)
    ).fillna("null")
    by_source = plan.assign(taken=plan["size"] * plan.copies).groupby("source")
    expected = {"tiny": 30, "null": 300, "large": 670, "unweighted": 0}
    assert by_source.target.max().to_dict() == pytest.approx(expected)
    assert by_source.taken.sum().to_dict() == expected


def test_sampling_equal_length_documents_depends_only_on_seed(spark):
    sizes = mixing.document_sizes(
        documents(spark, [(n, "w " * 7, None, "hot") for n in range(20_000)])
    )
    weights = make_df(spark, WEIGHTS_SCHEMA, [("hot", 1.0)])

    def sample_doc_ids(sizes_df, seed):
        return {
            row.doc_id
            for row in mixing.plan_mix(sizes_df, weights, 0.25, seed=seed)
            .where("copies = 1")
            .collect()
        }

    baseline_ids = sample_doc_ids(sizes, 1)
    assert len(baseline_ids) == 5000 and baseline_ids == sample_doc_ids(
        sizes.repartition(5), 1
    )
    assert 1000 < len(baseline_ids & sample_doc_ids(sizes, 2)) < 1500


def test_plan_covers_edge_case_rows_and_mix_matches_plan(spark):
    docs = documents(spark, edge_case_texts())
    sizes = mixing.document_sizes(docs)
    plan = mixing.plan_mix(sizes, mixing.cyclic_weights(sizes, [1]), budget_share=2)
    expected = [
        (doc_id, len((text or "").encode().split()))
        for doc_id, text in edge_case_texts()
    ]
    plan_rows = plan.select("doc_id", "size", "copies").collect()
    assert sorted_tuples(plan_rows) == sorted_tuples(
        (*row, 2 * bool(row[1])) for row in expected
    )

    mixed_df = mixing.mixed_documents(docs, plan)
    assert set(mixed_df.columns) == set(docs.columns)
    assert Counter(row.doc_id for row in mixed_df.collect()) == Counter(
        2 * [doc_id for doc_id, size in expected if size]
    )
