"""Detect benchmark items in a corpus, including paraphrases, using latent semantic retrieval.

Documents and items are split into overlapping passages. Their TF-IDF vectors are projected onto the
leading singular vectors of a passage matrix, and corpus passages are compared with benchmark passages by
cosine similarity. The context around each hit is then verified against the whole item, by longest common
subsequence (LCS) and by answer coverage. Texts are scanned within their partitions and never shuffled.

A leak retains at least half of an item's words, so it almost certainly contains one of the rarest words
of some passage. Item vectors are therefore stored in an inverted index on those words, and a corpus passage
is compared only with the vectors its words retrieve. Cost scales with the matches, not the benchmark size.

The more items share the latent space, the less accurately it represents each. Item n-grams are therefore
also looked up by hash, which finds every verbatim copy regardless of cosine similarity.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm.sparse import SparseRows
from tillcast.llm.svd import randomised_svd
from tillcast.llm.tables import row_key, materialise, sum_partition_arrays
from tillcast.llm.texts import (
    BATCH_BYTES,
    GOLDEN_RATIO_64,
    Words,
    alphanumeric_rule,
    sizes_to_bounds,
    segment_ids,
    chunk_slices,
    pieces,
    run_starts,
    split_words,
)
from tillcast.runtime import broadcast_if_small

log = logging.getLogger(__name__)

# A passage is two consecutive blocks of this many words, so neighbouring passages overlap by half.
BLOCK_WORDS = 16
PASSAGE_WORDS = 2 * BLOCK_WORDS
# A full-size passage dilutes the signal of a shorter item, so those are also searched with smaller blocks.
SHORT_BLOCK_WORDS = 4
# An item passage is indexed by this fraction of its words, plus one.
KEY_SHARE = 0.25
# The rarest n-gram in each group of this many consecutive item n-grams is an anchor, looked up by hash.
RUNS_PER_ANCHOR = 8
# Feature hashing sizes: buckets for word frequencies, and matrix columns (with signed hashing).
IDF_BUCKETS = 1 << 18
COLUMNS = 1 << 13

# Each SVD task returns a full dense matrix, so the number of passages per task is kept within these bounds.
_LEAST_FIT_ROWS = 20_000
_MOST_FIT_ROWS = 1_000_000
_ENTRY = np.dtype([("column", "<u2"), ("weight", "<f4")])
_BLOCK_BATCH_SIZE = 64
_PAIR_BATCH_SIZE = 2048
_PREFILTER_SLOTS = 1 << 22
_ROW_WORDS = 64
_POSITION_BUCKETS = 1 << 9
_MATCH_COLUMNS = "first_word long, cosine double, lcs_share double, answer_share double"


@dataclass(frozen=True)
class Thresholds:
    """Thresholds for retrieving candidate passages and classifying them as leaks.

    A candidate has a latent similarity of at least ``cosine`` with an item passage and covers at least the
    fraction ``overlap`` of it. It is a copy if the fraction ``copy`` of the item's words occur in order in
    its context. It is a paraphrase if the fraction ``paraphrase`` do, and the IDF-weighted fraction
    ``answer`` of the answer's words also occur there. In-order matches under ``min_words`` are ignored.
    For items under ``short_words``, the matched words must also be close together. A passage containing
    the start of an anchor (an item n-gram of ``min_words`` words) is a candidate regardless of similarity.
    However long the item, an excerpt also counts as a leak: the fraction ``copy`` of any ``PASSAGE_WORDS``
    consecutive item words, in order and close together.
    """

    cosine: float = 0.45
    overlap: float = 0.4
    copy: float = 0.85
    paraphrase: float = 0.5
    answer: float = 0.5
    min_words: int = 5
    short_words: int = 15


class Passages(NamedTuple):
    """Zero-padded word hashes, one block per row, with each passage's first block, text index and word offset."""

    blocks: np.ndarray
    first_blocks: np.ndarray
    texts: np.ndarray
    first_words: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return the word hashes, one passage per row."""
        return np.hstack(
            [self.blocks[self.first_blocks], self.blocks[self.first_blocks + 1]]
        )

    def only(self, indices: np.ndarray) -> "Passages":
        """Select the passages at ``indices``, dropping unused blocks."""
        starts = self.first_blocks[indices]
        used = np.flatnonzero(np.bincount(np.concatenate([starts, starts + 1])))
        return Passages(
            self.blocks[used],
            used.searchsorted(starts),
            self.texts[indices],
            self.first_words[indices],
        )


def split_passages(words: Words, block_words: int = BLOCK_WORDS) -> Passages:
    """Split texts into overlapping passages that cover every word. Texts without words produce no passages."""
    sizes = words.sizes()
    block_bounds = sizes_to_bounds(
        np.where(sizes > 0, np.maximum(2, -(-sizes // block_words)), 0)
    )
    blocks = np.zeros(block_bounds[-1] * block_words, np.uint64)
    shifts = np.repeat(block_bounds[:-1] * block_words - words.bounds[:-1], sizes)
    blocks[np.arange(len(shifts)) + shifts] = words.hashes
    text_ids = segment_ids(block_bounds)
    first_blocks = np.flatnonzero(text_ids[1:] == text_ids[:-1])
    first_words = (first_blocks - block_bounds[text_ids[first_blocks]]) * block_words
    return Passages(
        blocks.reshape(-1, block_words),
        first_blocks,
        text_ids[first_blocks],
        first_words,
    )


def _idf_buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes & (IDF_BUCKETS - 1)).view(np.int64)


def _tf_idf_entries(
    hashes: np.ndarray, idf: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's column and signed weight in the TF-IDF matrix. Padding has zero weight."""
    signs = np.sign(hashes.view(np.int64)).astype(np.float32)
    return ((hashes >> 32) & (COLUMNS - 1)).view(np.int64), signs * idf.take(
        _idf_buckets(hashes)
    )


def _multiply_blocks(
    columns: np.ndarray, weights: np.ndarray, dense: np.ndarray
) -> np.ndarray:
    """Multiply the sparse block rows by a dense matrix."""
    product = np.empty((len(columns), 1, dense.shape[1]), np.float32)
    for start in range(0, len(columns), _BLOCK_BATCH_SIZE):
        chunk = slice(start, start + _BLOCK_BATCH_SIZE)
        np.matmul(
            weights[chunk, None], dense.take(columns[chunk], axis=0), out=product[chunk]
        )
    return product[:, 0]


@dataclass(frozen=True)
class LatentSpace:
    """Passage-level IDF weights per bucket, and a basis with the right singular vectors as columns."""

    idf: np.ndarray
    basis: np.ndarray

    def embed(self, passages: Passages) -> tuple[np.ndarray, np.ndarray]:
        """Return the L2-normalised passage embeddings and their original norms."""
        block_vectors = _multiply_blocks(
            *_tf_idf_entries(passages.blocks, self.idf), self.basis
        )
        vectors = (
            block_vectors[passages.first_blocks]
            + block_vectors[passages.first_blocks + 1]
        )
        norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
        vectors *= 1 / np.maximum(norms, 1e-20)[:, None]
        return vectors, norms


def _passage_frequencies(texts: DataFrame) -> tuple[np.ndarray, float]:
    """Return the number of passages containing each word bucket, and the total passage count."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros(IDF_BUCKETS + 1, np.int64)
        for batch in pieces(batches):
            hashes = split_passages(
                split_words(batch["text"], alphanumeric_rule)
            ).hashes()
            buckets = np.sort(
                np.where(hashes == 0, -1, _idf_buckets(hashes)).astype(np.int32), axis=1
            )
            np.add.at(
                counts, buckets[np.diff(buckets, axis=1, prepend=np.int32(-1)) > 0], 1
            )
            counts[-1] += len(hashes)
        return counts

    counts = sum_partition_arrays(
        texts.select("text"), count_partition, (IDF_BUCKETS + 1,)
    )
    return counts[:-1], counts[-1]


def _tf_idf_blocks(texts: DataFrame, idf: np.ndarray, n_passages: float) -> DataFrame:
    """Return each text's TF-IDF block ``entries`` and the target squared norm of its passages, ``share``.

    Each word is stored and multiplied once, even though it belongs to two passages.
    """

    def vectorise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            passages = split_passages(split_words(batch["text"], alphanumeric_rule))
            entries = np.empty(passages.blocks.shape, _ENTRY)
            entries["column"], entries["weight"] = _tf_idf_entries(passages.blocks, idf)
            by_text = np.split(
                entries, passages.first_blocks[passages.first_words == 0]
            )[1:]
            yield pa.record_batch(
                {"entries": pa.array([text.tobytes() for text in by_text], pa.binary())}
            )

    blocks_df = texts.select("text").mapInArrow(vectorise, "entries binary")
    return blocks_df.withColumn("share", F.lit(1 / max(1.0, float(n_passages))))


def _passage_product(batch: pa.RecordBatch, dense: np.ndarray) -> np.ndarray:
    """Compute ``A.T @ A @ dense``, where ``A`` is the passage matrix for a batch of ``_tf_idf_blocks``."""
    total = np.zeros_like(dense)
    for chunk in chunk_slices(batch["entries"], 2 * BATCH_BYTES):
        buffers = batch["entries"][chunk].to_pylist()
        entries = np.frombuffer(b"".join(buffers), _ENTRY).reshape(-1, BLOCK_WORDS)
        columns = entries["column"].copy()
        weights = entries["weight"].copy()
        block_counts = np.array(list(map(len, buffers))) // (
            BLOCK_WORDS * _ENTRY.itemsize
        )
        # Every block except the last in its text starts a passage.
        target_sq_norms = batch["share"][chunk].to_numpy().repeat(block_counts)
        target_sq_norms[block_counts.cumsum() - 1] = 0
        sq_norms = np.vecdot(weights, weights)
        block_sums = _multiply_blocks(columns, weights, dense)
        passages = block_sums[:-1] + block_sums[1:]
        passages *= (
            target_sq_norms[:-1] / np.maximum(sq_norms[:-1] + sq_norms[1:], 1e-30)
        ).astype(np.float32)[:, None]
        np.add(passages[:-1], passages[1:], out=block_sums[1:-1])
        block_sums[[0, -1]] = passages[[0, -1]]
        blocks = SparseRows(
            np.arange(len(entries) + 1) * BLOCK_WORDS, columns.ravel(), weights.ravel()
        )
        total += blocks.transposed(COLUMNS).times(block_sums)
    return total


def fit_space(
    docs: DataFrame, benchmark: DataFrame, rank: int = 128, seed: int = 0
) -> LatentSpace:
    """Fit IDF weights and a truncated SVD on all corpus and benchmark passages.

    The corpus and benchmark are weighted equally, so the space captures both the features that
    distinguish items and word co-occurrence in the corpus.
    """
    (corpus_freqs, n_corpus), (benchmark_freqs, n_benchmark) = map(
        _passage_frequencies, (docs, benchmark)
    )
    n_passages = n_corpus + n_benchmark
    idf = np.log((n_passages + 2) / (corpus_freqs + benchmark_freqs + 1)).astype(
        np.float32
    )
    blocks_df = materialise(
        _tf_idf_blocks(docs, idf, n_corpus).union(
            _tf_idf_blocks(benchmark, idf, n_benchmark)
        )
    )
    n_cores = docs.sparkSession.sparkContext.defaultParallelism
    n_partitions = math.ceil(
        max(1, min(n_cores, n_passages / _LEAST_FIT_ROWS), n_passages / _MOST_FIT_ROWS)
    )
    _, basis = randomised_svd(
        blocks_df.coalesce(n_partitions),
        COLUMNS,
        rank,
        seed=seed,
        of_batch=_passage_product,
    )
    return LatentSpace(idf, np.ascontiguousarray(basis, np.float32))


def lcs_length(first: list[int], second: list[int]) -> int:
    """Return the longest common subsequence length, using a bit-parallel DP row packed into one integer."""
    position_masks: dict[int, int] = {}
    for pos, word in enumerate(first):
        position_masks[word] = position_masks.get(word, 0) | 1 << pos
    dp_row = full_mask = (1 << len(first)) - 1
    for word in filter(position_masks.__contains__, second):
        matched = dp_row & position_masks[word]
        dp_row = ((dp_row + matched) | (dp_row - matched)) & full_mask
    return len(first) - dp_row.bit_count()


def compact_lcs_length(item: list[int], text: list[int]) -> int:
    """Return the maximum LCS length between ``item`` and any window of ``text`` 1.5 times the item's length."""
    window_size = 3 * len(item) // 2
    item_words = set(item)
    windows = (
        text[start : start + window_size]
        for start, word in enumerate(text)
        if word in item_words
    )
    return max((lcs_length(item, window) for window in windows), default=0)


def has_excerpt(item: list[int], text: list[int], min_matches: int) -> bool:
    """Check whether any ``PASSAGE_WORDS`` window of ``item`` reaches a compact LCS of ``min_matches`` with ``text``."""
    start = 0
    while start + PASSAGE_WORDS <= len(item):
        window = item[start : start + PASSAGE_WORDS]
        n_missing = min_matches - lcs_length(window, text)
        if n_missing <= 0 and compact_lcs_length(window, text) >= min_matches:
            return True
        # Sliding the window by one word adds at most one match, so it is safe to skip ahead.
        start += max(1, n_missing)
    return False


def lcs_upper_bounds(
    words: Words, items: np.ndarray, text: np.ndarray, starts: np.ndarray, span: int
) -> np.ndarray:
    """Return an upper bound on each item's ``lcs_length`` with the ``span`` words of ``text`` at its start offset.

    Vectorised over all pairs. Words in the same bucket count as equal, and those after an item's 64th as matched.
    """
    unique_items, rows = np.unique(items, return_inverse=True)
    sizes = words.sizes()[unique_items]
    masks = np.zeros((len(unique_items), _POSITION_BUCKETS), np.uint64)
    for pos in range(min(sizes.max(), _ROW_WORDS)):
        active = np.flatnonzero(sizes > pos)
        masks[
            active,
            words.hashes[words.bounds[unique_items[active]] + pos] % _POSITION_BUCKETS,
        ] |= (
            1 << pos
        )
    buckets = np.pad((text & _POSITION_BUCKETS - 1).view(np.int64), (0, span))
    offsets = rows * _POSITION_BUCKETS
    dp_row = ~np.zeros(len(items), np.uint64)
    for step in range(min(span, len(text))):
        matched = dp_row & masks.take(offsets + buckets[step:].take(starts))
        dp_row = (dp_row + matched) | (dp_row - matched)
    return np.bitwise_count(~dp_row) + (sizes - _ROW_WORDS).clip(0)[rows]


def _get_word_hashes(words: Words, text_index: int) -> np.ndarray:
    return words.hashes[words.bounds[text_index] : words.bounds[text_index + 1]]


def _ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Return the hash of the n-gram starting at each position."""
    count = max(0, len(hashes) - n + 1)
    return reduce(
        lambda acc, word: acc * GOLDEN_RATIO_64 + word,
        (hashes[i : i + count] for i in range(n)),
    )


class _Postings:
    """An inverted index from 64-bit hashes to integer IDs. A hash may map to several IDs."""

    def __init__(self, hashes: np.ndarray, ids: np.ndarray) -> None:
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        self.numbers = ids[order]

    @cached_property
    def _sieve(self) -> np.ndarray:
        prefilter = np.zeros(_PREFILTER_SLOTS, bool)
        prefilter[self.hashes % _PREFILTER_SLOTS] = True
        return prefilter

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the position in ``hashes`` and the stored ID for every match."""
        positions = np.flatnonzero(
            self._sieve.take((hashes & _PREFILTER_SLOTS - 1).view(np.int64))
        )
        starts, ends = (
            self.hashes.searchsorted(hashes[positions], side)
            for side in ("left", "right")
        )
        bounds = sizes_to_bounds(ends - starts)
        matches = segment_ids(bounds)
        return (
            positions[matches],
            self.numbers[np.arange(len(matches)) + (starts - bounds[:-1])[matches]],
        )


def _build_anchor_index(words: Words, ngram_size: int, idf: np.ndarray) -> _Postings:
    """Index items by anchor n-grams chosen throughout each item, preferring the least repeated n-grams."""
    items = segment_ids(words.bounds)
    starts = np.flatnonzero(
        np.arange(len(items)) + ngram_size <= words.bounds[items + 1]
    )
    items = items[starts]
    hashes = _ngram_hashes(words.hashes, ngram_size)[starts]
    _, ngram_ids, ngram_counts = np.unique(
        hashes, return_inverse=True, return_counts=True
    )
    idf_sums = sum(
        idf[_idf_buckets(words.hashes[starts + i])] for i in range(ngram_size)
    )
    groups = starts - (starts - words.bounds[items]) % RUNS_PER_ANCHOR
    anchors = np.lexsort((-idf_sums, ngram_counts[ngram_ids], groups))[groups == starts]
    return _Postings(hashes[anchors], items[anchors])


class _ItemPassages(NamedTuple):
    """Item passages at one block size: each passage's item, unit vector and norm, plus a rare-word index."""

    block_words: int
    items: np.ndarray
    vectors: np.ndarray
    lengths: np.ndarray
    by_rare_word: _Postings


class _ItemIndex:
    """A search index over one shard of the benchmark, sent to the tasks that scan the corpus."""

    def __init__(
        self, items: pa.Table, space: LatentSpace, thresholds: Thresholds
    ) -> None:
        self.space, self.thresholds = space, thresholds
        self.item_ids = items["item_id"].combine_chunks()
        self.words = split_words(items["text"].combine_chunks(), alphanumeric_rule)
        self.answers = split_words(items["answer"].combine_chunks(), alphanumeric_rule)
        sizes = self.words.sizes()
        is_usable = sizes >= thresholds.min_words
        is_short = sizes < max(PASSAGE_WORDS, thresholds.short_words)
        item_masks = {BLOCK_WORDS: is_usable, SHORT_BLOCK_WORDS: is_usable & is_short}
        self.anchor_words = max(1, thresholds.min_words)
        self.anchors = _build_anchor_index(self.words, self.anchor_words, space.idf)
        self.levels = [
            self._level(block_words, mask)
            for block_words, mask in item_masks.items()
            if mask.any()
        ]

    def _level(self, block_words: int, item_mask: np.ndarray) -> _ItemPassages:
        passages = split_passages(self.words, block_words)
        passages = passages.only(np.flatnonzero(item_mask[passages.texts]))
        hashes = passages.hashes()
        word_idf = np.where(
            hashes == 0, -np.inf, self.space.idf.take(_idf_buckets(hashes))
        )
        rarest = np.argsort(-word_idf, axis=1, kind="stable")[
            :, : int(KEY_SHARE * 2 * block_words) + 1
        ]
        keys = np.take_along_axis(hashes, rarest, axis=1)
        index = _Postings(keys[keys != 0], np.nonzero(keys)[0])
        return _ItemPassages(
            block_words, passages.texts, *self.space.embed(passages), index
        )

    def _similar(
        self, passages: Passages, level: _ItemPassages
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the passage, item and cosine similarity of each retrieved pair that meets the thresholds."""
        positions, match_ids = level.by_rare_word.find(passages.hashes().ravel())
        pair_keys = np.sort(
            positions // (2 * level.block_words) * len(level.items) + match_ids
        )
        passage_ids, match_ids = np.divmod(
            pair_keys[run_starts(pair_keys)], len(level.items)
        )
        unique_ids, rows = np.unique(passage_ids, return_inverse=True)
        (vectors, norms), cosines = self.space.embed(
            passages.only(unique_ids)
        ), np.empty(len(passage_ids), np.float32)
        for start in range(0, len(passage_ids), _PAIR_BATCH_SIZE):
            chunk = slice(start, start + _PAIR_BATCH_SIZE)
            cosines[chunk] = np.vecdot(
                vectors.take(rows[chunk], axis=0),
                level.vectors.take(match_ids[chunk], axis=0),
            )
        has_overlap = (
            cosines * norms[rows] >= self.thresholds.overlap * level.lengths[match_ids]
        )
        hits = np.flatnonzero(has_overlap & (cosines >= self.thresholds.cosine))
        return passage_ids[hits], level.items[match_ids[hits]], cosines[hits]

    def _anchored(
        self, words: Words, passages: Passages, level: _ItemPassages
    ) -> Iterator[tuple[int, int, float]]:
        """Yield (passage, item, cosine) for each passage in which an anchor starts, regardless of similarity."""
        positions, items = self.anchors.find(
            _ngram_hashes(words.hashes, self.anchor_words)
        )
        hits = (words.bounds[passages.texts] + passages.first_words).searchsorted(
            positions, "right"
        ) - 1
        for passage_id, item, vector in zip(
            hits.tolist(), items.tolist(), self.space.embed(passages.only(hits))[0]
        ):
            item_vectors = level.vectors[
                slice(*level.items.searchsorted([item, item + 1]))
            ]
            yield passage_id, item, float((item_vectors @ vector).max())

    def _candidates(
        self, words: Words, level: _ItemPassages
    ) -> Iterator[tuple[int, int, int, float]]:
        """Yield (text index, word offset, item, highest cosine) for each distinct candidate passage-item pair."""
        passages = split_passages(words, level.block_words)
        passage_ids, items, cosines = self._similar(passages, level)
        is_candidate = self._may_leak(words, passages.only(passage_ids), items)
        hits = list(
            zip(
                *(
                    values[is_candidate].tolist()
                    for values in (passage_ids, items, cosines)
                )
            )
        )
        if level.block_words == BLOCK_WORDS:
            hits += self._anchored(words, passages, level)
        for (passage_id, item), cosine in {
            hit[:2]: hit[2] for hit in sorted(hits)
        }.items():
            yield int(passages.texts[passage_id]), int(
                passages.first_words[passage_id]
            ), item, cosine

    def _may_leak(self, words: Words, hits: Passages, items: np.ndarray) -> np.ndarray:
        """Prefilter hits in bulk, as false positives are common. Only excludes hits that ``_verify`` would reject."""
        sizes = self.words.sizes()[items]
        margin = sizes + self.answers.sizes()[items]
        max_lcs = sizes.copy()
        if len(short_hits := np.flatnonzero(margin <= 2 * _ROW_WORDS)):
            starts = words.bounds[hits.texts] + (hits.first_words - margin).clip(0)
            span = 2 * (margin[short_hits].max() + hits.blocks.shape[1])
            max_lcs[short_hits] = lcs_upper_bounds(
                self.words, items[short_hits], words.hashes, starts[short_hits], span
            )
        meets_threshold = (max_lcs / sizes >= self.thresholds.paraphrase) | (
            max_lcs >= self.thresholds.copy * PASSAGE_WORDS
        )
        return (max_lcs >= self.thresholds.min_words) & meets_threshold

    def _verify(
        self, text: np.ndarray, start: int, end: int, item: int
    ) -> tuple[float, float] | None:
        """Return the fractions of the item and answer matched in a passage's context, or None if it is not a leak."""
        words = _get_word_hashes(self.words, item)
        answer = _get_word_hashes(self.answers, item)
        margin = len(words) + len(answer)
        context = text[max(0, start - margin) : end + margin]
        lcs_len = lcs_length(words.tolist(), context.tolist())
        if (
            lcs_len >= self.thresholds.min_words
            and len(words) < self.thresholds.short_words
        ):
            # Limit the window, since a few common words can match in order by chance over a long span.
            lcs_len = compact_lcs_length(words.tolist(), context.tolist())
        lcs_share = lcs_len / len(words)
        min_matches = math.ceil(self.thresholds.copy * PASSAGE_WORDS)
        is_excerpt = lcs_len >= min_matches and has_excerpt(
            words.tolist(), context.tolist(), min_matches
        )
        if lcs_len < self.thresholds.min_words or (
            lcs_share < self.thresholds.paraphrase and not is_excerpt
        ):
            return None
        expected = np.unique(answer if len(answer) else words)
        answer_share = np.average(
            np.isin(expected, context), weights=self.space.idf[_idf_buckets(expected)]
        )
        is_leak = (
            is_excerpt
            or lcs_share >= self.thresholds.copy
            or answer_share >= self.thresholds.answer
        )
        return (lcs_share, float(answer_share)) if is_leak else None

    def search(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Return the best match for each pair of document and leaked item."""
        words = split_words(batch["text"], alphanumeric_rule)
        best_matches = {}
        for level in self.levels:
            for row, start, item, cosine in self._candidates(words, level):
                if scores := self._verify(
                    _get_word_hashes(words, row),
                    start,
                    start + 2 * level.block_words,
                    item,
                ):
                    best_matches[row, item] = max(
                        best_matches.get((row, item), ()), (*scores, cosine, -start)
                    )
        rows, items = np.array(list(best_matches), np.int64).reshape(-1, 2).T
        lcs_share, answer_share, cosine, negated_start = (
            np.array(list(best_matches.values())).reshape(-1, 4).T
        )
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(rows),
                "item_id": self.item_ids.take(items),
                "first_word": -negated_start.astype(np.int64),
                "cosine": cosine,
                "lcs_share": lcs_share,
                "answer_share": answer_share,
            }
        )


def find_short_items(
    benchmark: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Return items under ``min_words`` words, which the search skips because they can match by chance."""
    n_words = F.regexp_count("text", F.lit(r"[\p{L}\p{N}\p{M}]+"))
    return benchmark.filter(F.coalesce(n_words, F.lit(0)) < thresholds.min_words)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    space: LatentSpace | None = None,
    thresholds: Thresholds = Thresholds(),
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Return one row per leaked benchmark item for each row of ``docs`` (``doc_id``, ``text``).

    ``benchmark`` has ``item_id``, ``text`` and optionally ``answer``; items without an answer fall back to
    their own text. Returns ``doc_id``, ``item_id``, the ``first_word`` of the best passage,
    its ``cosine``, ``lcs_share`` and ``answer_share``, and ``is_copy``. Case and punctuation are ignored.

    The benchmark is sent to tasks in shards of about ``block_bytes``, with one corpus scan per shard. Null
    and empty texts never match, and long texts are not truncated. Ties are broken by the earliest passage.
    Duplicate items count once, duplicate document rows are each reported, other columns are ignored,
    and empty input returns no rows. The number of skipped items (``find_short_items``) is logged as a warning.
    """
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None)
    items_df = materialise(
        benchmark.select(
            "item_id", "text", answer.cast("string").alias("answer")
        ).distinct()
    )
    if n_skipped := find_short_items(items_df, thresholds).count():
        log.warning(
            "%d benchmark items have under %d words and are not sought",
            n_skipped,
            thresholds.min_words,
        )
    space = space or fit_space(docs, items_df)
    (n_bytes,) = items_df.agg(
        F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text", "answer")))
    ).first()
    n_shards = 1 + (n_bytes or 0) // block_bytes
    id_schema = f"doc_id {dict(docs.dtypes)['doc_id']}, item_id {dict(items_df.dtypes)['item_id']}"

    def find_shard_leaks(shard: int) -> DataFrame:
        index = _ItemIndex(
            items_df.filter(F.pmod(F.xxhash64("*"), n_shards) == shard).toArrow(),
            space,
            thresholds,
        )
        matches_df = docs.select("doc_id", "text").mapInArrow(
            lambda batches: map(index.search, pieces(batches)),
            f"{id_schema}, {_MATCH_COLUMNS}",
        )
        return materialise(matches_df)

    leaks_df = reduce(DataFrame.union, map(find_shard_leaks, range(n_shards)))
    return leaks_df.withColumn("is_copy", F.col("lcs_share") >= thresholds.copy)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Drop rows that leak a benchmark item, preserving all columns. Each row is checked on its own text."""
    join_key = row_key().alias("doc_id")
    leaks_df = find_leaks(
        docs.select(join_key, "text"), benchmark, thresholds=thresholds
    )
    keyed_df = docs.select(join_key, F.struct("*").alias("row"))
    contaminated_ids_df = broadcast_if_small(leaks_df.select("doc_id").distinct())
    return keyed_df.join(contaminated_ids_df, "doc_id", "left_anti").select("row.*")
