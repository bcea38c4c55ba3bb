"""Score toxicity with FTRL-proximal logistic regression over hashed word n-grams and skip-grams.

The optimiser follows McMahan et al., "Ad click prediction: a view from the trenches" (2013). Shards of the
labelled texts are trained in parallel, each upweighted to represent the full dataset, and their states are averaged.
This sums the gradients of all shards before the L1 penalty is applied, so evidence counts equally however it is
distributed across shards. The penalty makes the model sparse, and only non-zero weights are sent to the scoring tasks.

During training, each n-gram is scaled by its log-count ratio (Wang and Manning, "Baselines and bigrams",
2012). An insult then exceeds the L1 threshold after a few labels, while a word common to both classes rarely does.

Each text is scored in full and in overlapping windows, so that clean text cannot dilute a toxic passage.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.llm.sparse import SparseRows, count_cells
from tillcast.llm.tables import seeded_uniform, materialise
from tillcast.llm.texts import (
    GOLDEN_RATIO_64,
    alphanumeric_rule,
    sizes_to_bounds,
    segment_ids,
    map_text_chunks,
    pieces,
    mix64,
    split_words,
)

# Words hash to the lower half of the columns and word pairs to the upper half, so the two never collide.
COLUMN_BITS = 23
# Each word also emits a stem feature, so that learned weights generalise to its inflections.
STEM_LENGTH = 5
# A pair is a bigram, or a skip-gram that skips up to this many words.
MAX_SKIP = 2
# Added to every text's word count, so that a single word cannot dominate the score of a very short text.
PADDING_WORDS = 50
# Additive smoothing: a pseudo-count of texts per n-gram, split between the classes in proportion to their sizes.
PRIOR_TEXTS = 10
# Lower bound on the scale: an n-gram equally common in both classes may still have an informative frequency.
MIN_SCALE = 0.1
# A window is two consecutive blocks of this many words, so neighbouring windows overlap by half.
BLOCK_WORDS = 64
# More windows make a false positive more likely. To compensate, a window's log odds are reduced by
# this factor times the natural log of the ratio of text length to window length.
WINDOW_DISCOUNT = 0.4

_HALF = 1 << (COLUMN_BITS - 1)
_BLOCK_COLUMNS = 1 << 16
_BLOCKS_SCHEMA = "start long, block binary"


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL hyperparameters. The per-weight learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``."""

    alpha: float = 20.0
    beta: float = 1.0
    l1: float = 2.5
    l2: float = 0.0
    epochs: int = 6
    toxic_weight: float = 3.0

    def weights(self, z: np.ndarray, sqrt_n: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the regularised cumulative loss. They are zero where ``|z| <= l1``."""
        return (z.clip(-self.l1, self.l1) - z) / (
            (self.beta + sqrt_n) / self.alpha + self.l2
        )


def _sigmoid(logit: np.ndarray | float) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logit)


def _extract_grams(
    texts: pa.Array, column_mask: np.ndarray | None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the texts' word offsets, plus the last-word position and column index of each selected n-gram."""
    words = split_words(texts, alphanumeric_rule)
    rows = segment_ids(words.bounds)
    shift = 64 - (COLUMN_BITS - 1)
    stems = mix64(split_words(texts, alphanumeric_rule, STEM_LENGTH).hashes)
    ngrams = [
        (0, hashes >> shift, np.full(len(rows), True))
        for hashes in (words.hashes, stems)
    ]
    for gap in range(1, MAX_SKIP + 2):
        pair_hashes = mix64(
            words.hashes[:-gap] * GOLDEN_RATIO_64 + words.hashes[gap:] + (gap > 1)
        )
        ngrams.append((gap, (pair_hashes >> shift) + _HALF, rows[gap:] == rows[:-gap]))
    positions, columns = [], []
    for gap, column, is_valid in ngrams:
        column = column.view(np.int64)
        indices = np.flatnonzero(
            is_valid if column_mask is None else is_valid & column_mask.take(column)
        )
        positions.append(indices + gap)
        columns.append(column[indices])
    return words.bounds, np.concatenate(positions), np.concatenate(columns)


def _frequencies(
    rows: np.ndarray, columns: np.ndarray, n_words: np.ndarray
) -> SparseRows:
    counts = count_cells(rows << COLUMN_BITS | columns, len(n_words), COLUMN_BITS)
    lengths = np.repeat(
        (n_words + PADDING_WORDS).astype(np.float32), np.diff(counts.bounds)
    )
    return counts._replace(values=np.sqrt(counts.values / lengths))


def gram_features(texts: pa.Array) -> SparseRows:
    """Return the square root of each n-gram's frequency, normalised by text length in words."""
    bounds, positions, columns = _extract_grams(texts, None)
    return _frequencies(segment_ids(bounds)[positions], columns, np.diff(bounds))


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse model of at most ``2 ** COLUMN_BITS`` non-zero ``weights`` and their ``columns``."""

    intercept: float
    columns: np.ndarray
    weights: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the toxicity probability of the full text or of its highest-scoring window, whichever is higher.

        Null and empty texts are scored from the intercept alone, and long texts are never truncated. Scores are
        deterministic and depend only on the text column. An empty table produces an empty result.
        """
        return map_text_chunks(self._score, "double", text)

    @cached_property
    def _is_used(self) -> np.ndarray:
        column_mask = np.zeros(1 << COLUMN_BITS, bool)
        column_mask[self.columns] = True
        return column_mask

    def _log_odds(
        self, rows: np.ndarray, columns: np.ndarray, n_words: np.ndarray
    ) -> np.ndarray:
        features = _frequencies(rows, columns, n_words)
        terms = (
            features.values
            * self.weights[np.searchsorted(self.columns, features.columns)]
        )
        return self.intercept + features.row_sums(terms)

    def _score(self, texts: pa.Array) -> pa.Array:
        bounds, positions, columns = _extract_grams(texts, self._is_used)
        rows = segment_ids(bounds)[positions]
        n_words = np.diff(bounds)
        window_bounds = sizes_to_bounds(np.maximum((n_words - 1) // BLOCK_WORDS, 1))
        text_ids = segment_ids(window_bounds)
        remaining_words = (
            n_words[text_ids]
            - (np.arange(len(text_ids)) - window_bounds[text_ids]) * BLOCK_WORDS
        )
        # Assign each n-gram to the window starting at its block and to the previous one, if they exist in its text.
        window_ids = (
            window_bounds[rows]
            + (positions - bounds[rows]) // BLOCK_WORDS
            - np.array([[0], [1]])
        )
        is_valid = (window_bounds[rows] <= window_ids) & (
            window_ids < window_bounds[rows + 1]
        )
        window_inputs = (
            window_ids[is_valid],
            np.stack([columns, columns])[is_valid],
            remaining_words.clip(max=2 * BLOCK_WORDS),
        )
        max_window_logits = np.maximum.reduceat(
            self._log_odds(*window_inputs), window_bounds[:-1]
        )
        max_window_logits -= WINDOW_DISCOUNT * np.log(
            np.maximum(n_words / (2 * BLOCK_WORDS), 1)
        )
        return pa.array(
            _sigmoid(
                np.maximum(self._log_odds(rows, columns, n_words), max_window_logits)
            )
        )


def gram_counts(examples: Iterable[pa.RecordBatch]) -> np.ndarray:
    """Count the clean and ``toxic`` examples whose ``text`` contains each hashed n-gram."""
    counts = np.zeros((1 << COLUMN_BITS, 2), np.float32)
    for chunk in pieces(examples):
        features = gram_features(chunk["text"])
        for row_index, is_toxic in enumerate(chunk["toxic"].to_pylist()):
            counts[features.row(row_index)[0], int(is_toxic)] += 1
    return counts


def gram_scales(counts: np.ndarray, toxic_prior: float) -> np.ndarray:
    """Return the absolute smoothed log-count ratio for each row of ``gram_counts``, floored at ``MIN_SCALE``."""
    log_clean, log_toxic = np.log1p(
        counts / np.float32([1 - toxic_prior, toxic_prior]) / PRIOR_TEXTS
    ).T
    return np.abs(log_toxic - log_clean).clip(min=MIN_SCALE).astype(np.float16)


def train_shard(
    examples: pa.Table,
    ftrl: FtrlConfig,
    intercept: float,
    scales: np.ndarray,
    n_shards: int = 1,
) -> np.ndarray:
    """Train on ``text`` and ``toxic`` in input order, multiplying each feature column by its scale.

    Every example is weighted by ``n_shards``. Returns the FTRL state of each column: ``z`` and ``sqrt_n``.
    """
    state = np.zeros((1 << COLUMN_BITS, 2), np.float32)
    for _ in range(ftrl.epochs):
        for chunk in pieces(examples.to_batches()):
            features = gram_features(chunk["text"])
            for row_index, is_toxic in enumerate(chunk["toxic"].to_pylist()):
                columns, values = features.row(row_index)
                values = values * scales.take(columns)
                z, sqrt_n = state.take(columns, axis=0).T
                weights = ftrl.weights(z, sqrt_n)
                error = float(_sigmoid(intercept + weights @ values)) - is_toxic
                gradient = values * (error * (ftrl.toxic_weight if is_toxic else 1))
                scaled_gradient = n_shards * gradient
                new_sqrt_n = np.sqrt(sqrt_n * sqrt_n + scaled_gradient * gradient)
                state[columns, 0] = (
                    z + scaled_gradient - (new_sqrt_n - sqrt_n) / ftrl.alpha * weights
                )
                state[columns, 1] = new_sqrt_n
    return state


def _to_blocks(column_values: np.ndarray) -> Iterator[pa.RecordBatch]:
    for start in range(0, len(column_values), _BLOCK_COLUMNS):
        yield pa.record_batch(
            {
                "start": [start],
                "block": [column_values[start : start + _BLOCK_COLUMNS].tobytes()],
            }
        )


def _sum_blocks(
    blocks: DataFrame, finalise: Callable[[int, np.ndarray], dict], schema: str
) -> pa.Table:
    """Sum ``_to_blocks`` output (two values per column) across tasks, apply ``finalise`` to each sum and collect."""

    def sum_group(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        partials = (
            np.frombuffer(block.as_buffer(), np.float32)
            for batch in batches
            for block in batch["block"]
        )
        yield pa.record_batch(
            finalise(
                key[0].as_py(),
                sum(partials, np.zeros(2 * _BLOCK_COLUMNS)).reshape(-1, 2),
            )
        )

    result = blocks.groupBy("start").applyInArrow(sum_group, schema).toArrow()
    return result.sort_by(result.column_names[0])


def _compute_global_scales(examples: DataFrame, toxic_prior: float) -> np.ndarray:
    """Compute ``gram_scales`` over all examples, as one float16 per column."""

    def compute_block_scales(start: int, counts: np.ndarray) -> dict:
        return {"start": [start], "block": [gram_scales(counts, toxic_prior).tobytes()]}

    count_blocks = examples.select("text", "toxic").mapInArrow(
        lambda batches: _to_blocks(gram_counts(batches)), _BLOCKS_SCHEMA
    )
    return np.frombuffer(
        b"".join(
            _sum_blocks(count_blocks, compute_block_scales, _BLOCKS_SCHEMA)[
                "block"
            ].to_pylist()
        ),
        np.float16,
    )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    ftrl: FtrlConfig = FtrlConfig(),
    max_examples: int = 40_000,
    shard_bytes: int = 24 << 20,
    seed: int = 0,
) -> ToxicityModel:
    """Train a model on the texts in ``docs`` that have a 0 or 1 label in ``labels`` (``doc_id``, ``toxic``).

    At most ``max_examples`` labels are sampled using ``seed``. Their full texts are partitioned into
    shards of about ``shard_bytes``, so the model does not depend on the cluster. All shards share one set of
    scales and one L1 threshold. Null ids, null labels and extra columns are ignored. Examples are deduplicated by
    id and count as toxic if any of their labels is toxic. With no examples, every text scores 0.5.
    """
    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col("toxic").isNotNull()
    )
    deduplicated_labels = valid_labels.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("boolean")).alias("toxic")
    )
    sampled_labels = F.broadcast(
        deduplicated_labels.orderBy(seeded_uniform(seed, "doc_id")).limit(max_examples)
    )
    grouped_texts = (
        docs.select("doc_id", "text")
        .join(sampled_labels, "doc_id")
        .groupBy("doc_id", "toxic")
    )
    examples = materialise(
        grouped_texts.agg(F.max("text").alias("text")).withColumn(
            "turn", seeded_uniform(seed + 1, "doc_id")
        )
    )
    n_toxic, n_examples, n_bytes = examples.agg(
        F.count_if("toxic"), F.count("*"), F.sum(F.octet_length("text"))
    ).first()
    toxic_prior = (n_toxic + 1) / (n_examples + 2)
    # Use the prior log odds. Frequent words act as an additional intercept for texts that contain words.
    intercept = math.log(toxic_prior / (1 - toxic_prior))
    n_shards = 1 + (n_bytes or 0) // shard_bytes
    scales = docs.sparkSession.sparkContext.broadcast(
        _compute_global_scales(examples.coalesce(n_shards), toxic_prior)
    )

    def train_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sorted_examples = pa.Table.from_batches(batches).sort_by("turn")
        yield from _to_blocks(
            train_shard(sorted_examples, ftrl, intercept, scales.value, n_shards)
        )

    def compute_nonzero_weights(start: int, state_sums: np.ndarray) -> dict:
        weights = ftrl.weights(*state_sums.T / n_shards)
        return {
            "column": start + np.flatnonzero(weights),
            "weight": weights[weights != 0],
        }

    sharded = examples.withColumn(
        "shard", F.floor(F.col("turn") * n_shards).cast("int")
    ).repartitionById(n_shards, "shard")
    merged = _sum_blocks(
        sharded.groupBy("shard").applyInArrow(train_group, _BLOCKS_SCHEMA),
        compute_nonzero_weights,
        "column long, weight double",
    )
    scales.unpersist()
    columns, weights = (merged[name].to_numpy() for name in merged.column_names)
    return ToxicityModel(intercept, columns, weights * scales.value[columns])
