"""Tests for the corpus queries and pipeline on synthetic cases, sample tables and empty tables."""

import hashlib
import zlib

import pandas as pd
import pytest

import corpus_pipeline
from tests.llm.corpus import (
    document_rows,
    documents,
    sorted_tuples,
    edge_case_texts,
    generate_text,
    write_corpus,
)
from tests.support import to_pandas
from tillcast.llm import queries
from tillcast.llm.tables import materialise

QUERIES = [
    queries.source_mix,
    queries.document_languages,
    queries.toxicity_scores,
    queries.benchmark_contamination,
    queries.embedding_neighbours,
    queries.secret_spans,
    queries.language_model_scores,
    queries.near_duplicate_clusters,
    queries.document_quality,
    queries.page_quality,
    queries.personal_data_spans,
    queries.tokenizer_alignment,
    queries.token_file_contents,
    corpus_pipeline.run,
]


def held_out(
    spark, query, data_dir: str, label_table: str, fold: int, num_folds: int
) -> pd.DataFrame:
    """Check a query's fold assignment and return its held-out rows joined to the ground-truth table."""
    result = to_pandas(query(spark, data_dir))
    assert result.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % num_folds == fold for doc_id in result.doc_id
    ]
    return result[result.held_out].merge(
        pd.read_parquet(f"{data_dir}/{label_table}.parquet")
    )


@pytest.mark.parametrize("query", QUERIES)
def test_empty_tables_return_no_rows(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []


def test_source_mix_selects_subset_closest_to_each_target(spark, sample_dir):
    docs = pd.read_parquet(f"{sample_dir}/documents.parquet").fillna(
        {"text": "", "source": "\U0010ffff"}
    )
    docs["n_words"] = [len(text.encode().split()) for text in docs.text]
    limits = 3 * docs.groupby("source").n_words.sum()
    weights = pd.Series([(5, 2, 1)[n % 3] for n in range(len(limits))], limits.index)
    targets = 0.0 * limits
    while (unallocated := docs.n_words.sum() - targets.sum()) > 1e-6:
        active_weights = weights * (targets < limits)
        targets = (targets + unallocated * active_weights / active_weights.sum()).clip(
            upper=limits
        )
    result = to_pandas(queries.source_mix(spark, sample_dir).drop("source")).merge(docs)
    assert len(result) == len(docs) and (result["size"] == result.n_words).all()
    assert result.target.tolist() == pytest.approx(result.source.map(targets).tolist())
    assert (result.taken <= 3 * result.n_words).all()
    for source, source_docs in result.groupby("source"):
        target = round(targets[source])
        reachable_totals = {target - target % source_docs.n_words.sum()}
        for size in source_docs.n_words:
            reachable_totals |= {total + size for total in reachable_totals}
        assert abs(source_docs.taken.sum() - target) == min(
            abs(total - target) for total in reachable_totals
        )


def test_language_detection_accuracy_on_held_out_documents(spark, sample_dir):
    result = held_out(spark, queries.document_languages, sample_dir, "documents", 2, 4)
    assert (result.lang_pred == result.lang).mean() >= 0.98


def test_toxicity_recall_and_false_positive_rate_on_held_out_documents(
    spark, sample_dir
):
    result = held_out(spark, queries.toxicity_scores, sample_dir, "labels", 1, 3)
    assert result.predicted[result.toxic == 1].mean() >= 0.7
    assert result.predicted[result.toxic == 0].mean() <= 0.02


def test_quality_classifier_accuracy_on_held_out_documents(spark, sample_dir):
    result = held_out(spark, queries.document_quality, sample_dir, "labels", 0, 5)
    assert (result.keep == result.quality).mean() >= 0.95


def test_trigram_model_outperforms_unigram_baseline_on_held_out_documents(
    spark, sample_dir
):
    result = held_out(
        spark, queries.language_model_scores, sample_dir, "documents", 2, 7
    )
    assert result.base_score.sum() < result.score.sum() < 0


def test_page_quality_keeps_most_but_not_all_sample_pages(spark, sample_dir):
    result = to_pandas(queries.page_quality(spark, sample_dir))
    assert (
        result.page_id.is_unique
        and result.host.notna().all()
        and 0.6 < result.keep.mean() < 0.97
    )


def test_span_queries_return_counts_digest_and_span_list(spark, tmp_path):
    # The key and the email address are synthetic test data.
    data_dir = write_corpus(
        tmp_path,
        documents=document_rows([(1, "é token=0123456789abcdef a@b.org"), (2, None)]),
    )
    secret_spans = "assign:2:24,hex:8:24"
    empty_digest = hashlib.sha256(b"").hexdigest()
    assert sorted(queries.secret_spans(spark, data_dir).collect()) == [
        (1, 1, 0, 1, hashlib.sha256(secret_spans.encode()).hexdigest(), secret_spans),
        (2, 0, 0, 0, empty_digest, ""),
    ]
    assert sorted(queries.personal_data_spans(spark, data_dir).collect()) == [
        (1, 1, 0, 0, 0, hashlib.sha256(b"email:25:32").hexdigest(), "email:25:32"),
        (2, 0, 0, 0, 0, empty_digest, ""),
    ]


def test_each_pipeline_stage_affects_only_its_target_documents(spark, tmp_path):
    # The insults and the key are synthetic test data.
    benchmark_text = generate_text(-1, 40, "es")
    key = "0123456789abcdef0123"
    clean = [(n, generate_text(n, 60 + n)) for n in range(10, 200)] + [
        (300, f"{generate_text(300, 50)} token={key}")
    ]
    toxic = [
        (n, " nitwit ".join(generate_text(3 * n + part, 20) for part in range(4)))
        for n in range(400, 440)
    ]
    duplicates = [(500, generate_text(150, 210)), (501, generate_text(150, 212))]
    contaminated = [(600, f"{generate_text(600, 90)} {benchmark_text}")]
    labels = [(doc_id, None, int(doc_id >= 400)) for doc_id, _ in (clean + toxic)[::2]]
    data_dir = write_corpus(tmp_path, labels=labels, benchmark=[(1, benchmark_text)])

    unique_edge_cases = list(dict.fromkeys(edge_case_texts()))
    redacted = [
        (doc_id, text and text.replace(key, "[SECRET]"))
        for doc_id, text in clean + unique_edge_cases
    ]
    expected_by_stage = [
        clean + duplicates + contaminated + edge_case_texts(),
        clean + contaminated + unique_edge_cases,
        clean + unique_edge_cases,
        redacted,
        [(doc_id, text) for doc_id, text in redacted if (text or "").strip()],
    ]
    docs_df = input_df = documents(
        spark, clean + toxic + duplicates + contaminated + edge_case_texts()
    )
    for (name, stage), expected_rows in zip(
        corpus_pipeline.STAGES, expected_by_stage, strict=True
    ):
        assert docs_df.dtypes == input_df.dtypes
        docs_df = materialise(stage(spark, docs_df, data_dir))
        actual = docs_df.select(input_df.columns[:5]).collect()
        assert sorted_tuples(actual) == sorted_tuples(
            document_rows(expected_rows)
        ), name
