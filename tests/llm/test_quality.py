"""Tests for quality scoring from text features and site-level priors."""

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    SCHEMAS,
    document_rows,
    documents,
    edge_case_texts,
    words,
    write_corpus,
)
from tests.support import make_df, to_pandas
from tillcast.llm import quality, queries

EVIDENCE_SCHEMA = "doc_id bigint, host string, path string, evidence double"


def example(doc_id: int) -> tuple[int, str, int]:
    tokens = words(doc_id, 30 + doc_id % 100)
    junk_texts = [
        " | ".join(tokens),
        "!! ".join(tokens).upper(),
        " ".join(tokens[:3] * 20),
    ]
    return (
        (doc_id, junk_texts[doc_id % 12], 0)
        if doc_id % 12 < 3
        else (doc_id, " ".join(tokens), 1)
    )


def test_text_statistics_match_hand_computed_values():
    _, values = quality.text_statistics(pa.array(["ab", "Ab ab 1.\n# x\n# x"]))
    expected = [
        *np.log([8, 17 / 8, 17 / 4]),
        1 / 17,
        1 / 17,
        1 / 17,
        2 / 17,
        1 / 8,
        3 / 7,
        0,
        1 / 3,
        8**-0.5,
    ]
    assert dict(zip(quality.STATISTICS, values)) == pytest.approx(
        dict(zip(quality.STATISTICS, expected))
    )


def test_parses_host_and_top_level_directory_from_url(spark):
    cases = {
        "https://u:p@WWW.Example.org:80/Docs/a/1?x=/y/": ("example.org", "Docs"),
        "http://m.example.org/page.html": ("m.example.org", None),
        "no url": (None, None),
        None: (None, None),
    }
    parsed_rows = (
        make_df(spark, "url string", zip(cases))
        .select("url", *quality.parse_host_and_path("url"))
        .collect()
    )
    assert {url: tuple(site) for url, *site in parsed_rows} == cases


def test_classifies_unseen_texts_and_scores_edge_case_rows(spark):
    rows = [example(doc_id) for doc_id in range(600)]
    docs = documents(spark, [*(row[:2] for row in rows), *edge_case_texts()])
    labels = [(doc_id, label, None) for doc_id, _, label in rows[:300]] + [
        (9001, 0, 0),
        (None, 1, 0),
        (400, None, 0),
    ]
    classifier = quality.fit_text_classifier(
        docs, make_df(spark, SCHEMAS["labels"], labels), max_examples=200
    )
    scored_rows = quality.score_quality(
        docs.withColumnsRenamed({"source": "host", "lang": "path"}), classifier
    ).collect()
    assert len(scored_rows) == docs.count() and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    is_good = {row.doc_id: row.score >= 0.5 for row in scored_rows}
    assert all(is_good[doc_id] == label for doc_id, _, label in rows[300:])


def test_site_pooling_improves_on_noisy_text_scores(spark):
    rng = np.random.default_rng(0)
    rates = (np.repeat(rng.beta(0.6, 0.6, 60), 4) + rng.normal(0, 0.15, 240)).clip(0, 1)
    paths = rng.integers(240, size=12_000)
    is_good = rng.random(len(paths)) < rates[paths]
    evidence = 2 * rng.normal(2 * is_good - 1)
    rows = [
        (n, f"h{path // 4}", f"p{path % 4}", value)
        for n, (path, value) in enumerate(zip(paths, evidence))
    ]
    pooled_df = to_pandas(
        quality.pool_by_site(make_df(spark, EVIDENCE_SCHEMA, rows))
    ).sort_values("doc_id")
    assert np.mean((pooled_df.score - is_good) ** 2) < 0.8 * np.mean(
        (pooled_df.text_score - is_good) ** 2
    )
    assert (
        np.corrcoef(pooled_df.path_rate, rates[paths])[0, 1]
        > np.corrcoef(pooled_df.host_rate, rates[paths])[0, 1]
        > 0.8
    )


def test_sparse_site_rates_shrink_to_corpus_mean_and_exclude_own_row(spark):
    host_counts = {f"h{n}": (100, 40 + 5 * n) for n in range(9)} | {
        "large": (400, 0),
        "small": (3, 0),
    }
    host_counts |= {"lone_good": (1, 1), "lone_bad": (1, 0)}
    rows = [
        (n, host, None, 9.0 if n < n_good else -9.0)
        for host, (n_docs, n_good) in host_counts.items()
        for n in range(n_docs)
    ]
    rate = (
        to_pandas(quality.pool_by_site(make_df(spark, EVIDENCE_SCHEMA, rows)))
        .groupby("host")
        .path_rate.mean()
    )
    assert (
        rate.large < 0.02 < rate.small < rate.lone_bad == pytest.approx(rate.lone_good)
    )
    assert 0.4 < rate.lone_good < 0.6


def test_path_rate_matches_leave_one_out_posterior_mean(spark):
    rng = np.random.default_rng(1)
    hosts = rng.geometric(0.2, 300)
    paths = rng.integers(4, size=300)
    evidence = (
        2 * np.sin(3 * hosts) + np.sin(hosts * (paths + 1)) + rng.normal(size=300)
    )
    rows = zip(range(300), map(str, hosts), map(str, paths), evidence)
    pooled_df = to_pandas(
        quality.pool_by_site(make_df(spark, EVIDENCE_SCHEMA, rows))
    ).sort_values("doc_id", ignore_index=True)

    def estimate_between_group_variance(groups, noise_variance: float) -> float:
        excess = sum(
            w @ (m - np.average(m, weights=w)) ** 2 / noise_variance - len(w) + 1
            for w, m in groups
        )
        return excess / sum(w.sum() - w @ w / w.sum() for w, _ in groups)

    scores = pooled_df.text_score.to_numpy()
    by_path = pooled_df.groupby(["host", "path"]).text_score
    noise_variance = np.square(scores - by_path.transform("mean")).sum() / (
        300 - by_path.ngroups
    )
    host_groups = [
        site.to_numpy().T for _, site in by_path.agg(["size", "mean"]).groupby("host")
    ]
    path_variance = estimate_between_group_variance(host_groups, noise_variance)
    weighted_groups = [
        (sizes / (1 + path_variance * sizes), means) for sizes, means in host_groups
    ]
    host_variance = estimate_between_group_variance(
        [np.array([(w.sum(), np.average(m, weights=w)) for w, m in weighted_groups]).T],
        noise_variance,
    )

    covariance = np.equal.outer(hosts, hosts) * (
        host_variance + path_variance * np.equal.outer(paths, paths)
    )
    mean = np.average(
        scores, weights=np.linalg.solve(covariance + np.eye(300), np.ones(300))
    )
    for i, others_mask in enumerate(~np.eye(300, dtype=bool)):
        weights = np.linalg.solve(
            covariance[others_mask][:, others_mask] + np.eye(299),
            covariance[i, others_mask],
        )
        assert pooled_df.path_rate[i] == pytest.approx(
            mean + weights @ (scores[others_mask] - mean)
        )
    odds = np.exp(evidence) * pooled_df.path_rate / (1 - pooled_df.path_rate)
    np.testing.assert_allclose(pooled_df.score, odds / (1 + odds))


def test_keeps_borderline_page_only_on_high_quality_host(spark, tmp_path):
    rows, borderline_text = [example(doc_id) for doc_id in range(240)], "ONE 2 ONE 2 ?"
    rows += [(1000 + i, borderline_text, i % 2) for i in range(40)]
    pages = [
        (n, f"https://{['junk', 'prose'][label]}.example/a/{n}", f"<p>{text}</p>")
        for n, text, label in rows[:240]
    ]
    pages += [
        (2000, "https://junk.example/a/1", borderline_text),
        (2001, "https://prose.example/a/1", borderline_text),
    ]
    # The malformed HTML is synthetic test data.
    pages += [
        (3000, None, None),
        (3001, "no url", "<script>never closed"),
        (3002, "//h", "<p <b>a < b</i"),
    ]
    corpus_dir = write_corpus(
        tmp_path,
        documents=document_rows(row[:2] for row in rows),
        labels=[(doc_id, label, None) for doc_id, _, label in rows],
        pages=pages,
    )
    keep_by_page_id = dict(
        queries.page_quality(spark, corpus_dir).select("page_id", "keep").collect()
    )
    assert len(keep_by_page_id) == len(pages) and None not in keep_by_page_id.values()
    assert (keep_by_page_id[2000], keep_by_page_id[2001]) == (False, True)
