"""Score document quality from text features and a prior based on other documents from the same site.

A classifier maps text statistics to evidence, a log likelihood ratio. The prior is hierarchical:
each path's rate of good documents varies around its host's rate, and each host's around the corpus
rate. The variances are estimated from all documents by the method of moments (hierarchical
credibility; Jewell, 1975), so sites with few documents are shrunk towards their parent level.
"""

import math
import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.llm.sparse import count_cells
from tillcast.llm.tables import seeded_uniform, null_safe_key, join_lookup, materialise
from tillcast.llm.texts import (
    GOLDEN_RATIO_64,
    Words,
    to_code_points,
    segment_ids,
    map_text_chunks,
    mix64,
    whitespace_rule,
    split_words,
    translate,
)

STATISTICS = (
    "log_words",
    "log_word_length",
    "log_line_length",
    "upper_case",
    "digits",
    "punctuation",
    "symbols",
    "stuttered_words",
    "repeated_words",
    "repeated_trigrams",
    "repeated_lines",
    "brevity",
)
# Clip the site prior to [1 - PRIOR_LIMIT, PRIOR_LIMIT] so that text evidence can still outweigh it.
PRIOR_LIMIT = 0.98

_OTHER, _UPPER, _DIGIT, _PUNCTUATION, _SYMBOL = range(5)
# Punctuation used in ordinary prose. All other punctuation is counted as symbols.
_PROSE_MARKS = ".,;:?'\"()-’“”«»。、，"
_HASH_BITS = 48
_MIN_VARIANCE = 1e-4


def _character_class(character: str) -> int:
    category = unicodedata.category(character)
    if category[0] in "PS":
        return _PUNCTUATION if character in _PROSE_MARKS else _SYMBOL
    return {"Lu": _UPPER, "Nd": _DIGIT}.get(category, _OTHER)


def _duplicate_ratio(items: Words) -> np.ndarray:
    """Return the fraction of items in each text that duplicate an earlier item in that text."""
    cells = segment_ids(items.bounds) << _HASH_BITS | (
        items.hashes >> 64 - _HASH_BITS
    ).view(np.int64)
    n_distinct = np.diff(count_cells(cells, len(items.bounds) - 1, _HASH_BITS).bounds)
    return (items.sizes() - n_distinct) / np.maximum(items.sizes(), 1)


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of ``STATISTICS`` per text, without truncation."""
    code_points, bounds = to_code_points(texts)
    cells = (
        segment_ids(bounds) * (_SYMBOL + 1)
        + translate(code_points, _character_class, np.uint8)[:-1]
    )
    class_counts = np.bincount(cells, minlength=len(texts) * (_SYMBOL + 1)).reshape(
        len(texts), -1
    )
    words = split_words(texts, whitespace_rule)
    lines = split_words(texts, lambda character: ord(character) ^ ord("\n"))
    n_characters = np.diff(bounds)
    n_words = words.sizes() + 1
    row_ids = segment_ids(words.bounds)
    positions = np.arange(len(row_ids)) - words.bounds[row_ids]
    lag1_hashes, lag2_hashes = (
        np.where(positions >= lag, np.roll(words.hashes, lag), 0) for lag in (1, 2)
    )
    trigrams = Words(
        mix64(
            (lag2_hashes * GOLDEN_RATIO_64 + lag1_hashes) * GOLDEN_RATIO_64
            + words.hashes
        ),
        words.bounds,
    )
    return np.column_stack(
        [
            np.log(n_words),
            np.log(n_characters / n_words),
            np.log(n_characters / (lines.sizes() + 1)),
            class_counts[:, _UPPER:] / n_characters[:, None],
            np.bincount(row_ids[lag1_hashes == words.hashes], minlength=len(texts))
            / n_words,
            *map(_duplicate_ratio, (words, trigrams, lines)),
            n_words**-0.5,
        ]
    )


def _build_hinge_features(
    statistics: np.ndarray, means: np.ndarray, stddevs: np.ndarray
) -> np.ndarray:
    """Build z-scores plus hinge features at +/-1, so the model can penalise both extremes."""
    z_scores = ((statistics - means) / stddevs).clip(-6, 6)
    return np.column_stack(
        [
            np.ones(len(z_scores)),
            z_scores,
            (z_scores - 1).clip(min=0),
            (z_scores + 1).clip(max=0),
        ]
    )


@dataclass(frozen=True)
class TextClassifier:
    """Logistic regression on ``STATISTICS``, with the log odds of the good class in its training set."""

    means: np.ndarray
    spreads: np.ndarray
    weights: np.ndarray
    base_log_odds: float

    def evidence(self, text: Column | str) -> Column:
        """Return the text's log likelihood ratio of good to bad quality. Null text is treated as empty."""
        return map_text_chunks(self._evidence, "double", text)

    def _evidence(self, texts: pa.Array) -> pa.Array:
        terms = (
            _build_hinge_features(text_statistics(texts), self.means, self.spreads)
            * self.weights
        )
        return pa.array(terms.sum(axis=1) - self.base_log_odds)


def _fit_logistic_regression(
    features: np.ndarray, targets: np.ndarray, l2: float
) -> np.ndarray:
    """Fit an L2-regularised logistic regression using Newton's method."""
    weights = np.zeros(features.shape[1])
    for _ in range(50):
        predicted = 0.5 + 0.5 * np.tanh(features @ weights / 2)
        hessian = (features.T * (predicted * (1 - predicted))) @ features + l2 * np.eye(
            len(weights)
        )
        step = np.linalg.solve(
            hessian, features.T @ (targets - predicted) - l2 * weights
        )
        weights += step / max(1, np.abs(step).max())
        if np.abs(step).max() < 1e-8:
            break
    return weights


def fit_text_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 100_000,
    l2: float = 1.0,
    seed: int = 0,
) -> TextClassifier:
    """Fit a classifier on ``docs`` joined to ``labels`` (``doc_id``, ``quality``: 1 for good, 0 for bad).

    Uses a seeded sample of at most ``max_examples`` rows and collects their statistics, not their texts.
    Null ids and labels are ignored, and labels for duplicate ids are averaged. With no training
    examples, the evidence is zero for every text.
    """

    def compute_statistics(texts: pa.Array) -> pa.Array:
        return pa.array(list(text_statistics(texts)), pa.list_(pa.float64()))

    valid_labels_df = labels.filter(
        F.col("doc_id").isNotNull() & F.col("quality").isNotNull()
    )
    mean_labels_df = valid_labels_df.groupBy("doc_id").agg(
        F.avg(F.col("quality").cast("double")).alias("is_good")
    )
    sampled_labels_df = F.broadcast(
        mean_labels_df.orderBy(seeded_uniform(seed, "doc_id")).limit(max_examples)
    )
    labelled_df = docs.select("doc_id", "text").join(sampled_labels_df, "doc_id")
    statistics_col = map_text_chunks(compute_statistics, "array<double>", "text").alias(
        "values"
    )
    features_df = materialise(labelled_df.select("doc_id", statistics_col, "is_good"))
    examples = (
        features_df.orderBy(seeded_uniform(seed, "doc_id"), "values")
        .limit(max_examples)
        .toArrow()
    )

    statistics = (
        pc.list_flatten(examples["values"]).to_numpy().reshape(-1, len(STATISTICS))
    )
    targets = examples["is_good"].to_numpy()
    n_examples = max(len(examples), 1)
    means = statistics.sum(axis=0) / n_examples
    stddevs = np.sqrt(
        ((statistics - means) ** 2).sum(axis=0) / n_examples + _MIN_VARIANCE
    )
    weights = _fit_logistic_regression(
        _build_hinge_features(statistics, means, stddevs), targets, l2
    )
    return TextClassifier(
        means,
        stddevs,
        weights,
        math.log((targets.sum() + 1) / ((1 - targets).sum() + 1)),
    )


def parse_host_and_path(url: Column | str) -> tuple[Column, Column]:
    """Extract a URL's ``host`` (lowercased, without ``www.``) and first directory as ``path``, or nulls."""
    host = F.regexp_extract(
        F.lower(url), r"^(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#]*@)?(?:www\.)?([^/?#:]+)", 1
    )
    path = F.regexp_extract(url, r"//[^/?#]*/([^/?#]+)/", 1)
    return F.nullif(host, F.lit("")).alias("host"), F.nullif(path, F.lit("")).alias(
        "path"
    )


def _excess_variance(
    groups_df: DataFrame, parent_keys: list[str], noise_variance: float
) -> float:
    """Estimate the variance of true group rates within their parents, as a multiple of ``noise_variance``.

    A group's observed rate is ``good / weight``, and its sampling variance is ``noise_variance / weight``.
    """
    weight, good = F.col("weight"), F.col("good")
    sum_of_squares = F.sum(good * good / weight) - F.sum(good) ** 2 / F.sum(weight)
    parent_stats_df = groups_df.groupBy(*parent_keys).agg(
        (sum_of_squares / noise_variance - (F.count("*") - 1)).alias("excess"),
        F.when(
            F.count("*") > 1, F.sum(weight) - F.sum(weight * weight) / F.sum(weight)
        ).alias("scale"),
    )
    (ratio,) = parent_stats_df.agg(
        F.try_divide(F.sum("excess"), F.sum("scale"))
    ).first()
    return max(ratio or 0.0, 0.0)


def _logistic(log_odds: Column) -> Column:
    return 0.5 + 0.5 * F.tanh(log_odds / 2)


def pool_by_site(evidence_df: DataFrame, base_log_odds: float = 0.0) -> DataFrame:
    """Combine each row's ``evidence`` with a prior pooled from the other rows of its ``host`` and ``path``.

    Expects materialised input. Adds ``text_score``, the probability of good quality from the text alone;
    ``host_rate`` and ``path_rate``, the posterior rates of good documents, computed leave-one-out to avoid
    double-counting the row's text; and ``score``, the probability given both the text and the site.
    """
    text_score = F.col("text_score")
    site_keys = ["host_key", "path_key"]
    scored_df = evidence_df.withColumn(
        "text_score", _logistic(F.col("evidence") + base_log_odds)
    )
    keyed_df = scored_df.withColumns(
        {"host_key": null_safe_key("host"), "path_key": null_safe_key("path")}
    )
    path_aggs = F.count("*").cast("double").alias("weight"), F.sum(text_score).alias(
        "good"
    )
    path_stats_df = materialise(
        keyed_df.groupBy(*site_keys).agg(
            *path_aggs, F.sum(text_score**2).alias("squares")
        )
    )
    within_variance, total_variance = path_stats_df.selectExpr(
        "try_divide(sum(squares - good * good / weight), sum(weight - 1))",
        "try_divide(sum(squares) - sum(good) * sum(good) / sum(weight), sum(weight) - 1)",
    ).first()
    noise_variance = max(
        (total_variance or 0.0) if within_variance is None else within_variance,
        _MIN_VARIANCE,
    )
    path_variance = _excess_variance(path_stats_df, ["host_key"], noise_variance)

    # Credibility weighting limits a path's influence on its host, however many documents it has.
    def apply_credibility(value: Column, weight: Column) -> Column:
        return value / (1 + path_variance * weight)

    weight, good = F.col("weight"), F.col("good")
    host_aggs = F.sum(apply_credibility(weight, weight)).alias("weight"), F.sum(
        apply_credibility(good, weight)
    ).alias("good")
    host_stats_df = materialise(path_stats_df.groupBy("host_key").agg(*host_aggs))
    host_variance = _excess_variance(host_stats_df, [], noise_variance)
    discount = 1 + host_variance * weight
    (global_rate,) = host_stats_df.agg(
        F.sum(good / discount) / F.sum(weight / discount)
    ).first()
    site_stats_df = materialise(
        join_lookup(
            path_stats_df,
            host_stats_df.toDF("host_key", "host_weight", "host_good"),
            site_keys[:1],
            "path_key",
        )
    )

    loo_weight = weight - 1
    loo_good = good - text_score
    host_weight = (
        F.col("host_weight")
        - apply_credibility(weight, weight)
        + apply_credibility(loo_weight, loo_weight)
    )
    host_good = (
        F.col("host_good")
        - apply_credibility(good, weight)
        + apply_credibility(loo_good, loo_weight)
    )
    host_rate = (host_variance * host_good + global_rate) / (
        host_variance * host_weight + 1
    )
    path_rate = (path_variance * loo_good + F.col("host_rate")) / (
        path_variance * loo_weight + 1
    )
    prior = F.least(F.greatest("path_rate", F.lit(1 - PRIOR_LIMIT)), F.lit(PRIOR_LIMIT))
    score = _logistic(F.col("evidence") + F.log(prior / (1 - prior)))
    pooled_df = join_lookup(keyed_df, site_stats_df, site_keys, "doc_id").withColumn(
        "host_rate", host_rate
    )
    return pooled_df.withColumn("path_rate", path_rate).select(
        *scored_df.columns, "host_rate", "path_rate", score.alias("score")
    )


def score_quality(docs: DataFrame, classifier: TextClassifier) -> DataFrame:
    """Score each row of ``docs`` (``doc_id``, ``text``, ``host``, ``path``); see ``pool_by_site``.

    Null text is treated as empty. A null host or path forms its own group, and every duplicate row counts
    towards its site. Long texts are not truncated, and identical texts from the same site get identical
    scores. Extra columns are ignored. Empty input returns no rows.
    """
    evidence_df = materialise(
        docs.select(
            "doc_id", "host", "path", classifier.evidence("text").alias("evidence")
        )
    )
    return pool_by_site(evidence_df, classifier.base_log_odds)
