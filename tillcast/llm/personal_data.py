"""Detect PII with weak supervision, using only built-in Spark functions on the corpus.

Regex patterns extract candidate spans, and regex, gazetteer and context labelers vote on each one.
Expectation-maximisation over the vote pattern counts estimates each labeler's accuracy
(Dawid and Skene, 1979). The resulting probabilities are soft labels for a span classifier, which also
uses each span's shape and preceding word as features, so it can learn cues that no labeler covers.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.llm.personal_labelers import BASE_KINDS, KINDS, LABELERS, PiiKind
from tillcast.llm.spans import let, find_matches, prefix_scan
from tillcast.llm.tables import materialise

# Prior on labeler accuracy: its mean, and its strength as a pseudo-count of votes.
PRIOR_ACCURACY, PRIOR_VOTES = 0.85, 50
ACCURACY_RANGE = (0.5, 0.98)
CONTEXT_BUCKETS = 1 << 14

_PRIOR_LOG_ODDS = np.log([kind.prior / (1 - kind.prior) for kind in KINDS])


def _candidates_for_kind(
    text: Column, has_digit: Column, kind_index: int, kind: PiiKind
) -> Column:
    """Extract candidate spans of one kind. For base kinds, drop spans that fail format validation."""

    def annotate_span(span: Column) -> Column:
        is_valid = (
            kind.is_valid(span.value) if kind.is_valid else F.lit(None).cast("boolean")
        )
        return (
            span.withField("kind_no", F.lit(kind_index))
            .withField("kind", F.lit(kind.name))
            .withField("is_valid", is_valid)
        )

    may_match = text.contains(kind.must_contain) if kind.must_contain else has_digit
    spans = F.transform(
        F.when(may_match, find_matches(text, kind.pattern)), annotate_span
    )
    return (
        F.filter(spans, lambda span: ~span.is_valid.eqNullSafe(False))
        if kind in BASE_KINDS
        else spans
    )


def _apply_labelers(span: Column) -> Column:
    shape = F.regexp_replace(F.regexp_replace(span.value, r"\p{L}+", "a"), "[0-9]", "9")
    previous_word = F.lower(
        F.regexp_extract(span.before, r"(?<!\p{L})(\p{L}++)\P{L}*+\z", 1)
    )
    context_buckets = [
        F.pmod(F.hash(F.lit(feature_index), span.kind_no, feature), CONTEXT_BUCKETS)
        for feature_index, feature in enumerate((shape, previous_word))
    ]
    return F.struct(
        span.start.alias("start"),
        span.kind_no.alias("kind_no"),
        span.end.alias("end"),
        F.array([labeler(span).cast("byte") for labeler in LABELERS.values()]).alias(
            "votes"
        ),
        F.array(context_buckets).alias("contexts"),
    )


def find_candidate_spans(text: Column | str) -> Column:
    """Return all candidate spans with their votes and context features, sorted by start and then kind."""
    text = F.coalesce(text, F.lit(""))

    def match_all_kinds(has_digit: Column) -> Column:
        by_kind = F.array(
            [
                _candidates_for_kind(text, has_digit, index, kind)
                for index, kind in enumerate(KINDS)
            ]
        )
        return F.flatten(F.filter(by_kind, lambda spans: spans.isNotNull()))

    return F.sort_array(
        F.transform(let(text.rlike("[0-9]"), match_all_kinds), _apply_labelers)
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def estimate_accuracies(
    prior_log_odds: np.ndarray, votes: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Estimate labeler accuracies, excluding abstentions, from vote patterns (rows) and their ``counts``."""
    accuracies = np.full(votes.shape[1], PRIOR_ACCURACY)
    for _ in range(500):
        posteriors = _sigmoid(
            prior_log_odds + votes @ np.log(accuracies / (1 - accuracies))
        )
        expected_correct = (counts * posteriors) @ (votes > 0) + (
            counts * (1 - posteriors)
        ) @ (votes < 0)
        estimate = (expected_correct + PRIOR_ACCURACY * PRIOR_VOTES) / (
            counts @ (votes != 0) + PRIOR_VOTES
        )
        previous = accuracies
        accuracies = estimate.clip(*ACCURACY_RANGE)
        if np.abs(accuracies - previous).max() < 1e-9:
            break
    return accuracies


def _fit_logistic_regression(
    indices: np.ndarray,
    values: np.ndarray,
    labels: np.ndarray,
    counts: np.ndarray,
    prior_weights: np.ndarray,
) -> np.ndarray:
    """Fit a logistic regression to soft labels using block coordinate descent.

    The L2 penalty is centred on ``prior_weights``. Features are sparse: example ``i`` has feature
    ``indices[i, j]`` with value ``values[i, j]``.
    """
    l2, weights = 5.0, prior_weights.copy()
    log_odds = (weights[indices] * values).sum(axis=1)
    for _ in range(60):
        for block_indices, block_values in zip(indices.T, values.T):
            gradient = np.bincount(
                block_indices,
                counts * block_values * (labels - _sigmoid(log_odds)),
                len(weights),
            )
            curvature = np.bincount(
                block_indices, counts * block_values**2 / 4, len(weights)
            )
            step = (
                (gradient - l2 * (weights - prior_weights))
                / (curvature + l2)
                * (curvature > 0)
            )
            weights += step
            log_odds += step[block_indices] * block_values
    return weights


def _double_array_literal(values: np.ndarray) -> Column:
    return F.split(F.lit(" ".join(map(repr, values.tolist()))), " ").cast(
        "array<double>"
    )


@dataclass(frozen=True)
class SpanClassifier:
    """Fitted PII span classifier: estimated labeler accuracies and weights by kind, labeler and context."""

    accuracies: dict[str, float]
    kind_weights: np.ndarray
    vote_weights: np.ndarray
    context_weights: np.ndarray

    def _scored(self, span: Column) -> Column:
        terms = F.concat(
            F.zip_with(
                span.votes,
                _double_array_literal(self.vote_weights),
                lambda vote, weight: vote * weight,
            ),
            F.transform(
                span.contexts,
                lambda bucket: _double_array_literal(self.context_weights)[bucket],
            ),
        )
        log_odds = F.aggregate(
            terms,
            _double_array_literal(self.kind_weights)[span.kind_no],
            lambda acc, x: acc + x,
        )
        return F.struct(
            F.lit([kind.name for kind in KINDS])[span.kind_no].alias("kind"),
            span.start.alias("start"),
            span.end.alias("end"),
            (0.5 + 0.5 * F.tanh(log_odds / 2)).alias("probability"),
        )

    def spans(self, candidates: Column | str, threshold: float = 0.5) -> Column:
        """Return the PII spans in ``candidates`` as ``kind``, ``start``, ``end`` and ``probability``.

        Spans of the base kinds are always kept. Other spans are kept if their probability is at least
        ``threshold`` and they are not contained in an earlier span.
        """

        def is_base_kind(span: Column) -> Column:
            return span.kind.isin([kind.name for kind in BASE_KINDS])

        def drop_nested_spans(spans: Column) -> Column:
            def filter_by_max_end(max_ends: Column) -> Column:
                return F.filter(
                    spans,
                    lambda span, i: is_base_kind(span)
                    | ~max_ends[i].eqNullSafe(F.get(max_ends, i - 1)),
                )

            return let(prefix_scan(spans.end, F.greatest), filter_by_max_end)

        scored = F.transform(candidates, self._scored)
        return let(
            F.filter(
                scored,
                lambda span: is_base_kind(span) | (span.probability >= threshold),
            ),
            drop_nested_spans,
        )


def _matrix(rows: list, field: str, width: int) -> np.ndarray:
    return np.array([row[field] for row in rows], np.int64).reshape(-1, width)


def _to_vote_count_arrays(rows: list) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    kinds, counts = (_matrix(rows, field, 1).ravel() for field in ("kind_no", "count"))
    return kinds, _matrix(rows, "votes", len(LABELERS)), counts


def fit_span_classifier(
    candidates_df: DataFrame, max_examples: int = 50_000
) -> SpanClassifier:
    """Fit a span classifier on a materialised ``candidates`` column, without ground-truth labels.

    Accuracies are estimated from all candidates, which have at most kinds * 3 ** labelers vote patterns.
    The classifier is trained on the ``max_examples`` most frequent combinations of votes and contexts.
    Each is used once with its votes and once with them masked, forcing weight onto the context features.
    """
    voted_df = candidates_df.select(F.inline("candidates")).filter(
        F.exists("votes", lambda vote: vote != 0)
    )
    counts_df = materialise(voted_df.groupBy("kind_no", "votes", "contexts").count())
    vote_patterns = sorted(
        counts_df.groupBy("kind_no", "votes")
        .agg(F.sum("count").alias("count"))
        .collect()
    )
    examples = (
        counts_df.orderBy(F.desc("count"), *counts_df.columns)
        .limit(max_examples)
        .collect()
    )

    kinds, votes, counts = _to_vote_count_arrays(vote_patterns)
    accuracies = estimate_accuracies(_PRIOR_LOG_ODDS[kinds], votes, counts)
    accuracy_log_odds = np.log(accuracies / (1 - accuracies))
    kinds, votes, counts = _to_vote_count_arrays(examples)
    soft_labels = _sigmoid(_PRIOR_LOG_ODDS[kinds] + votes @ accuracy_log_odds)

    # Weight layout: context buckets, votes, per-kind intercepts, per-kind intercepts for masked examples.
    prior_weights = np.concatenate(
        [np.zeros(CONTEXT_BUCKETS), accuracy_log_odds, _PRIOR_LOG_ODDS, _PRIOR_LOG_ODDS]
    )
    vote_offset, kind_offset, masked_offset = np.cumsum(
        [CONTEXT_BUCKETS, len(LABELERS), len(KINDS)]
    )
    shared_indices = np.hstack(
        [np.indices(votes.shape)[1] + vote_offset, _matrix(examples, "contexts", 2)]
    )
    indices = np.vstack(
        [
            np.column_stack([shared_indices, kinds + offset])
            for offset in (kind_offset, masked_offset)
        ]
    )
    values = np.ones(indices.shape)
    values[:, : len(LABELERS)] = np.vstack([votes, np.zeros_like(votes)])
    weights = _fit_logistic_regression(
        indices, values, np.tile(soft_labels, 2), np.tile(counts, 2), prior_weights
    )
    context_weights, vote_weights, kind_weights, _ = np.split(
        weights, [vote_offset, kind_offset, masked_offset]
    )
    return SpanClassifier(
        dict(zip(LABELERS, accuracies.tolist())),
        kind_weights,
        vote_weights,
        context_weights,
    )


def find_personal_data(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Fit a span classifier on all of ``docs`` and return ``doc_id`` and PII ``spans`` for each row.

    Texts are scanned once and never shuffled. Null or empty texts have no spans, duplicate rows are
    preserved, long texts are not truncated, and extra columns are ignored. Empty input returns no rows.
    """
    candidates_df = materialise(
        docs.select("doc_id", find_candidate_spans("text").alias("candidates"))
    )
    return candidates_df.select(
        "doc_id",
        fit_span_classifier(candidates_df)
        .spans("candidates", threshold)
        .alias("spans"),
    )
