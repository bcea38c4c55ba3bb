"""Tests for benchmark decontamination."""

import random
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    SCHEMAS,
    documents,
    sorted_tuples,
    edge_case_texts,
    generate_text,
    words,
)
from tests.support import make_df
from tillcast.llm import decontamination
from tillcast.llm.sparse import SPARSE_COLUMNS
from tillcast.llm.svd import randomised_svd
from tillcast.llm.texts import Words, alphanumeric_rule, split_words

BENCHMARK_ITEMS = [words(10_000 + i, 15 + i % 60) for i in range(300)]


def perturb_words(item: list[str], fraction: float, seed: int) -> list[str]:
    """Apply a random substitution, deletion or insertion to a fraction of the item's words."""
    rng = random.Random(seed)
    segments = [[word] for word in item]
    for position, noise_word in zip(
        rng.sample(range(len(item)), int(fraction * len(item))),
        words(-seed, len(item), "es"),
    ):
        segments[position] = rng.choice(
            [[noise_word], [], [item[position], noise_word]]
        )
    return [word for segment in segments for word in segment]


def make_contaminated_document(doc_id: int, passage: list[str]) -> tuple[int, str]:
    filler = words(doc_id, 150)
    return doc_id, " ".join(
        [*filler[: doc_id % 150], *passage, *filler[doc_id % 150 :]]
    )


@pytest.fixture(scope="module")
def benchmark(spark):
    rows = [(item_id, " ".join(item)) for item_id, item in enumerate(BENCHMARK_ITEMS)]
    return make_df(
        spark,
        SCHEMAS["benchmark"],
        [*rows, rows[0], (900, None), (None, ""), (901, "th er")],
    )


@given(
    st.lists(st.integers(0, 3), max_size=70), st.lists(st.integers(0, 4), max_size=20)
)
def test_lcs_length_matches_dynamic_programming_reference(first, second):
    table = np.zeros((len(first) + 1, len(second) + 1), int)
    for i, j in np.ndindex(len(first), len(second)):
        table[i + 1, j + 1] = max(
            table[i, j] + (first[i] == second[j]), table[i, j + 1], table[i + 1, j]
        )
    assert decontamination.lcs_length(first, second) == table[-1, -1]


@given(
    st.lists(st.integers(1, 4), max_size=80), st.lists(st.integers(1, 5), max_size=90)
)
def test_lcs_upper_bound_never_underestimates(item, text):
    item_words = Words(np.array(item, np.uint64), np.array([0, len(item)]))
    zero_index = np.array([0])
    (bound,) = decontamination.lcs_upper_bounds(
        item_words, zero_index, np.array(text, np.uint64), zero_index, len(text)
    )
    assert 0 <= bound - decontamination.lcs_length(item, text) <= max(0, len(item) - 64)


def test_distributed_svd_matches_dense_svd(spark):
    rng = np.random.default_rng(0)
    matrix = (
        rng.normal(size=(200, 60))
        * 0.7 ** np.arange(60)
        @ np.linalg.qr(rng.normal(size=(60, 60))).Q
    )
    matrix_df = make_df(
        spark, SPARSE_COLUMNS, [(list(range(60)), row) for row in matrix.tolist()]
    ).repartition(4)
    values, vectors = randomised_svd(matrix_df, 60, rank=5)
    expected = np.linalg.svd(matrix)
    np.testing.assert_allclose(values, expected.S[:5], rtol=1e-4)
    np.testing.assert_allclose(np.abs(expected.Vh[:5] @ vectors), np.eye(5), atol=1e-3)


def test_detects_copies_and_paraphrases_without_false_positives(spark, benchmark):
    copies = [
        make_contaminated_document(i, [word.upper() + "," for word in item])
        for i, item in enumerate(BENCHMARK_ITEMS)
    ]
    paraphrases = [
        make_contaminated_document(1000 + i, perturb_words(item, 0.25, i))
        for i, item in enumerate(BENCHMARK_ITEMS)
    ]
    shuffled = [
        make_contaminated_document(
            2000 + i,
            random.Random(i).sample(BENCHMARK_ITEMS[i], len(BENCHMARK_ITEMS[i])),
        )
        for i in range(30, 60)
    ]
    clean = [(i, generate_text(i, 400)) for i in range(3000, 3300)]
    leaks = decontamination.find_leaks(
        documents(spark, copies + paraphrases + shuffled + clean), benchmark
    ).collect()
    assert all(
        leak.doc_id < 2000 and leak.item_id == leak.doc_id % 1000 for leak in leaks
    )
    assert sorted(
        leak.doc_id for leak in leaks if leak.doc_id < 1000 and leak.is_copy
    ) == list(range(300))
    # A brute-force comparison of all document-item pairs would find all 300.
    assert sum(leak.doc_id >= 1000 for leak in leaks) >= 0.95 * 300


def test_recall_against_brute_force(spark, benchmark):
    rows = [
        (
            i,
            " ".join(
                perturb_words(BENCHMARK_ITEMS[i], 0.1 * (1 + i % 6), i)
                + words(i, 9, "de")
            ),
        )
        for i in range(300)
    ]
    docs = documents(
        spark, rows + [(i, generate_text(i, 400)) for i in range(3000, 3300)]
    )
    # With the answer check disabled, any text containing at least half of an item's words in order is a leak.
    leaks = decontamination.find_leaks(
        docs, benchmark, thresholds=decontamination.Thresholds(answer=0)
    )
    expected = {
        (doc_id, item_id)
        for doc_id, text in rows
        for item_id, item in enumerate(BENCHMARK_ITEMS)
        if 2 * decontamination.lcs_length(item, text.split()) >= len(item)
    }
    actual = {(leak.doc_id, leak.item_id) for leak in leaks.collect()}
    assert actual <= expected and len(actual) >= 0.9 * len(expected) > 250


def test_large_benchmark_needs_few_verifications_on_clean_text(spark):
    texts = [generate_text(i, 400) for i in range(200)]
    items = [(i, generate_text(50_000 + i, 15 + i % 45), None) for i in range(10_000)]
    benchmark_df = make_df(spark, "item_id bigint, text string, answer string", items)
    space = decontamination.fit_space(documents(spark, enumerate(texts)), benchmark_df)
    index = decontamination._ItemIndex(
        benchmark_df.toArrow(), space, decontamination.Thresholds()
    )
    with mock.patch.object(index, "_verify", wraps=index._verify) as verify_spy:
        assert (
            index.search(
                pa.record_batch({"doc_id": range(200), "text": texts})
            ).num_rows
            == 0
        )
    assert verify_spy.call_count < 200


def test_reports_items_below_min_words(spark, benchmark, caplog):
    assert {
        row.item_id for row in decontamination.find_short_items(benchmark).collect()
    } == {900, 901, None}
    docs = documents(spark, [(1, "so th er on")])
    items = benchmark.filter("item_id = 901")
    assert (
        decontamination.find_leaks(docs, items).isEmpty()
        and "1 benchmark items" in caplog.text
    )
    assert (
        decontamination.find_leaks(
            docs, items, thresholds=decontamination.Thresholds(min_words=2)
        ).count()
        == 1
    )


def test_detects_embedded_short_items_but_ignores_fragments(spark):
    items = [words(20_000 + i, 5 + i % 10) for i in range(200)]
    copies = [make_contaminated_document(i, item) for i, item in enumerate(items)]
    fragments = [(1000 + i, " ".join(item[:4])) for i, item in enumerate(items)]
    clean = [(i, generate_text(i, 400)) for i in range(3000, 3200)]
    benchmark_df = make_df(spark, SCHEMAS["benchmark"], enumerate(map(" ".join, items)))
    leaks = decontamination.find_leaks(
        documents(spark, copies + fragments + clean), benchmark_df
    )
    assert sorted(leaks.select("doc_id", "item_id").collect()) == [
        (i, i) for i in range(200)
    ]


def test_detects_all_copies_with_large_benchmark(spark):
    items = [words(30_000 + i, 15 + i % 17) for i in range(3000)]
    docs = documents(
        spark, [make_contaminated_document(i, item) for i, item in enumerate(items)]
    )
    benchmark_df = make_df(spark, SCHEMAS["benchmark"], enumerate(map(" ".join, items)))
    leaks = decontamination.find_leaks(docs, benchmark_df).select(
        "doc_id", "item_id", "is_copy"
    )
    assert sorted(leaks.collect()) == [(i, i, True) for i in range(3000)]


def test_detects_verbatim_copies_with_all_zero_projection(spark, benchmark):
    idf = np.ones(decontamination.IDF_BUCKETS, np.float32)
    space = decontamination.LatentSpace(
        idf, np.zeros((decontamination.COLUMNS, 2), np.float32)
    )
    docs = documents(
        spark,
        [make_contaminated_document(i, item) for i, item in enumerate(BENCHMARK_ITEMS)],
    )
    leaks = decontamination.find_leaks(docs, benchmark, space).select(
        "doc_id", "item_id", "lcs_share"
    )
    assert sorted(leaks.collect()) == [(i, i, 1) for i in range(300)]


def test_detects_excerpts_regardless_of_item_length(spark):
    items = [words(40_000 + i, size) for i, size in enumerate([59, 400, 2000])]
    excerpts = [items[0][9:38], items[1][105:295], items[2][-28:]]
    interleaved = [
        word for item_word in items[1][:40] for word in (item_word, "aside", "again")
    ]
    rows = [
        make_contaminated_document(i, passage)
        for i, passage in enumerate([*excerpts, interleaved, items[1][50:65]])
    ]
    benchmark_df = make_df(spark, SCHEMAS["benchmark"], enumerate(map(" ".join, items)))
    leaks = decontamination.find_leaks(documents(spark, rows), benchmark_df).select(
        "doc_id", "item_id", "is_copy"
    )
    assert sorted(leaks.collect()) == [(i, i, False) for i in range(3)]


def test_paraphrased_question_is_flagged_only_with_its_answer(spark):
    question = BENCHMARK_ITEMS[25]
    answer = words(5, 3, "de")
    items = [(1, " ".join(question), " ".join(answer)), (2, generate_text(7, 30), None)]
    paraphrase = [
        word if position % 4 else f"other{position}"
        for position, word in enumerate(question)
    ]
    rows = [
        make_contaminated_document(1, paraphrase + answer),
        make_contaminated_document(2, paraphrase),
        make_contaminated_document(3, question),
        (4, generate_text(7, 30)),
    ]
    docs = documents(
        spark, rows + [make_contaminated_document(i, []) for i in range(10, 100)]
    )
    leaks = decontamination.find_leaks(
        docs,
        make_df(spark, "item_id int, text string, answer string", items),
        block_bytes=200,
    )
    assert sorted(leaks.select("doc_id", "item_id", "is_copy").collect()) == [
        (1, 1, False),
        (3, 1, True),
        (4, 2, True),
    ]


def test_keeps_edge_case_rows_unless_their_text_is_contaminated(spark, benchmark):
    leaked_text = " ".join(BENCHMARK_ITEMS[3])
    docs = documents(
        spark,
        [
            *edge_case_texts(),
            (None, leaked_text),
            (9009, leaked_text),
            (1, f"{generate_text(1, 50_000)} {leaked_text}"),
        ],
    )
    clean_df = decontamination.drop_contaminated(docs, benchmark)
    assert clean_df.columns == docs.columns
    assert sorted_tuples(clean_df.select("doc_id", "text").collect()) == sorted_tuples(
        edge_case_texts()
    )


def test_empty_benchmark_returns_no_leaks(spark):
    docs = documents(spark, [(1, generate_text(1, 50))])
    assert decontamination.find_leaks(
        docs, make_df(spark, SCHEMAS["benchmark"], [])
    ).isEmpty()


def test_fit_space_uses_every_passage_of_large_corpus(spark):
    # Synthetic corpus: 150,000 identical passages plus 20 texts that each repeat a unique word.
    rare_texts = [f"rare{letter} " * 40 for letter in "abcdefghijklmnopqrst"]
    docs = documents(spark, enumerate([*["common " * 1_616] * 1_500, *rare_texts]))
    space = decontamination.fit_space(
        docs, documents(spark, [(0, "item " * 20)]), rank=24
    )
    passages = decontamination.split_passages(
        split_words(pa.array(rare_texts), alphanumeric_rule)
    )
    expected_norms = np.abs(
        decontamination._tf_idf_entries(passages.hashes(), space.idf)[1].sum(axis=1)
    )
    np.testing.assert_allclose(space.embed(passages)[1], expected_norms, rtol=1e-3)


def test_blockwise_passage_product_matches_dense_product(spark):
    texts = [" ".join(words(size, size)) for size in (1, 16, 33, 100)] + [
        None,
        "",
        "?!",
    ]
    rng = np.random.default_rng(0)
    idf = rng.random(decontamination.IDF_BUCKETS, np.float32)
    dense = rng.random((decontamination.COLUMNS, 3), np.float32)
    hashes = decontamination.split_passages(
        split_words(pa.array(texts), alphanumeric_rule)
    ).hashes()
    matrix = np.array(
        [
            np.bincount(columns, weights / np.linalg.norm(weights), len(dense))
            for columns, weights in zip(*decontamination._tf_idf_entries(hashes, idf))
        ]
    )
    blocks = decontamination._tf_idf_blocks(
        documents(spark, enumerate(texts)), idf, 4
    ).toArrow()
    (batch,) = blocks.combine_chunks().to_batches()
    expected = matrix.T @ (matrix @ dense) / 4
    np.testing.assert_allclose(
        decontamination._passage_product(batch, dense), expected, atol=1e-5
    )
