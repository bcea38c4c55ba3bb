"""Tests for language identification."""

from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tests.llm.corpus import SYLLABLES, documents, edge_case_texts, generate_text
from tillcast.llm import language


def make_labelled_rows(seeds: range) -> list[tuple]:
    languages = list(SYLLABLES)
    return [
        (n, generate_text(n, 10 + n % 150, languages[n % 3]), languages[n % 3])
        for n in seeds
    ]


@pytest.fixture(scope="module")
def model(spark) -> language.LanguageModel:
    rows = [
        *make_labelled_rows(range(300)),
        (1, None, "xx"),
        (2, "123", "xx"),
        (3, generate_text(3, 9), None),
    ]
    return language.fit_languages(documents(spark, rows), rows_per_language=60)


def identify_languages(spark, model, rows) -> list:
    return (
        documents(spark, rows)
        .select("doc_id", "lang", model.identify("text").alias("found"))
        .collect()
    )


def test_ngrams_do_not_cross_word_or_text_boundaries():
    counts = language.count_ngrams(pa.array(["Aba, ab", None, "7"]))
    expected = Counter(
        [
            "a",
            "b",
            "a",
            "a",
            "b",
            " a",
            "ab",
            "ba",
            " a",
            "ab",
            " ab",
            "aba",
            "ba ",
            " ab",
            "ab ",
        ]
    )
    assert sorted(counts.row(0)[1]) == sorted(expected.values())
    assert counts.bounds[1:].tolist() == [len(expected)] * 3


def test_identifies_language_of_unseen_texts(spark, model):
    assert model.languages == ["de", "en", "es"] and model.centroids.shape[1] == 12
    rows = identify_languages(spark, model, make_labelled_rows(range(1000, 1200)))
    assert all(
        row.found.lang == row.lang and 0 < row.found.similarity <= 1 for row in rows
    )


def test_cosine_similarities_match_dense_unhashed_reference(spark):
    def count_ngrams(text: str) -> Counter:
        padded = [f" {word} " for word in text.split()]
        positions = ((word, i) for word in padded for i in range(1, len(word) - 1))
        return Counter(
            ngram
            for w, i in positions
            for ngram in (w[i], w[i - 1 : i + 1], w[i - 1 : i + 2])
        )

    def l2_normalise(df: pd.DataFrame) -> pd.DataFrame:
        return df.div(np.linalg.norm(df, axis=1), axis=0)

    train_rows = make_labelled_rows(range(90))
    test_rows = make_labelled_rows(range(90, 150))
    counts = pd.DataFrame([count_ngrams(text) for _, text, _ in train_rows + test_rows])
    vectors = l2_normalise(
        ((1 + np.log(counts)) * (1 + np.log(91 / (1 + counts[:90].count())))).fillna(0)
    )
    similarities = (
        vectors[90:]
        @ l2_normalise(
            vectors[:90].groupby(np.array([lang for *_, lang in train_rows])).sum()
        ).T
    )
    fitted_model = language.fit_languages(
        documents(spark, train_rows), centroids_per_language=1
    )
    predictions = sorted(identify_languages(spark, fitted_model, test_rows))
    assert [row.found.nearest_lang for row in predictions] == similarities.idxmax(
        axis=1
    ).tolist()
    # The tolerance allows for a few n-gram hash collisions.
    np.testing.assert_allclose(
        [row.found.similarity for row in predictions],
        similarities.max(axis=1),
        atol=0.01,
    )


def test_centroids_are_normalised_cluster_means():
    idf = np.ones(1 << language.GRAM_BITS, np.float32)
    vectors = language.tf_idf(
        pa.array([text for _, text, _ in make_labelled_rows(range(60))]), idf
    )
    dense = np.zeros((60, len(idf)))
    for i, row in enumerate(dense):
        np.put(row, *vectors.row(i))
    centroids = language.spherical_kmeans(vectors, 4)
    for cluster in set(assignments := (dense @ centroids).argmax(axis=1)):
        cluster_sum = dense[assignments == cluster].sum(axis=0)
        np.testing.assert_allclose(
            centroids[:, cluster], cluster_sum / np.linalg.norm(cluster_sum), atol=1e-6
        )


def test_breaks_ties_alphabetically_and_rejects_too_many_languages(spark):
    tied_model = language.fit_languages(
        documents(spark, [(1, "same words", "zz"), (2, "same words", "aa")])
    )
    assert [
        row.found.lang
        for row in identify_languages(spark, tied_model, [(3, "same words")])
    ] == ["aa"]
    with pytest.raises(ValueError, match="more than 256"):
        language.fit_languages(
            documents(spark, [(n, "word", f"l{n}") for n in range(257)])
        )


def test_rejects_texts_in_unknown_languages(spark, model):
    unknown_rows = [
        (1, "kyllä täällä myydään pyykkiä " * 10),
        (2, "это совсем другой язык"),
        (3, "qqq www kkk"),
    ]
    for row in identify_languages(spark, model, unknown_rows):
        assert (
            row.found.is_rejected
            and row.found.lang == "und"
            and row.found.nearest_lang in model.languages
        )


def test_supports_dissimilar_variants_under_one_language_label(spark):
    rows = [
        (n, text, "en" if lang == "en" else "other")
        for n, text, lang in make_labelled_rows(range(90))
    ]
    predictions = identify_languages(
        spark,
        language.fit_languages(documents(spark, rows)),
        make_labelled_rows(range(500, 560)),
    )
    assert all(
        row.found.lang == ("en" if row.lang == "en" else "other") for row in predictions
    )


def test_only_texts_without_letters_have_no_nearest_language(spark, model):
    rows = identify_languages(spark, model, edge_case_texts())
    assert len(rows) == len(edge_case_texts())
    undetermined_rows = [row for row in rows if row.found.nearest_lang == "und"]
    assert {(row.doc_id, row.found.similarity) for row in undetermined_rows} == {
        (n, 0) for n in (9001, 9002, 9003, 9004, None)
    }


def test_empty_training_set_predicts_undetermined(spark):
    (row,) = identify_languages(
        spark, language.fit_languages(documents(spark, [])), [(1, "some words")]
    )
    assert tuple(row.found) == ("und", "und", 0, True)
