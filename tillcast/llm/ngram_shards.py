"""Executor-side code for building and querying a single shard of a trigram model.

A shard consists of three memory-mapped files in the shared folder: a trigram trie, a bigram trie,
and the smoothed probabilities and back-off weights at one byte per node. Trie paths list the context
words in reverse order (most recent first), followed by the predicted word.
"""

import uuid
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa

from tillcast.llm.elias_fano import EliasFano, Trie, encode, encode_trie
from tillcast.llm.packets import sum_by_key
from tillcast.llm.texts import sizes_to_bounds, segment_ids
from tillcast.sources.files import resolve_arrow_path

ID_BITS = 31
# Byte c encodes a log10 probability of -c * c * COST_UNIT, from 0 to -14, with finest resolution near 0.
COST_UNIT = 14 / 255**2

# Maps word ids to their add-one smoothed unigram probabilities.
Unigrams = Callable[[np.ndarray], np.ndarray]


def pack_ids(paths: Sequence[np.ndarray]) -> np.ndarray:
    """Pack trie paths of one or two word ids into int64 keys that preserve sort order."""
    return sum(
        word_ids.astype(np.int64) << ID_BITS * i
        for i, word_ids in enumerate(reversed(paths))
    )


def unpack_ids(keys: np.ndarray, order: int) -> list[np.ndarray]:
    """Unpack keys created by ``pack_ids`` into ``order`` arrays of word ids."""
    return [keys >> ID_BITS * i & (1 << ID_BITS) - 1 for i in reversed(range(order))]


def ngram_keys(
    contexts: np.ndarray, predicted: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique contexts and packed (context rank, word) keys. Three ids would overflow an int64."""
    unique_contexts, ranks = np.unique(contexts, return_inverse=True)
    return unique_contexts, pack_ids([ranks, predicted])


def sum_by_ngram(
    contexts: np.ndarray, predicted: np.ndarray, counts: np.ndarray | None = None
) -> list[np.ndarray]:
    """Sum ``counts`` (default 1 each) by n-gram, returning contexts, words and totals in n-gram order."""
    unique_contexts, keys = ngram_keys(contexts, predicted)
    keys, counts = (
        np.unique(keys, return_counts=True)
        if counts is None
        else sum_by_key(keys, counts)
    )
    ranks, predicted = unpack_ids(keys, 2)
    return [unique_contexts[ranks], predicted, counts]


def quantise(probabilities: np.ndarray) -> np.ndarray:
    """Quantise each probability to one byte."""
    return (
        np.sqrt(-np.log10(probabilities.clip(max=1)) / COST_UNIT)
        .round()
        .clip(max=255)
        .astype(np.uint8)
    )


def write_buffers(folder: str, buffers: Sequence[bytes]) -> str:
    """Write an Arrow file and return its path. File names are unique, so task retries never overwrite data."""
    filesystem, local_folder = resolve_arrow_path(folder)
    filesystem.create_dir(local_folder)
    name = f"{uuid.uuid4().hex}.arrow"
    batch = pa.record_batch({"buffer": pa.array(buffers, pa.large_binary())})
    with filesystem.open_output_stream(f"{local_folder}/{name}") as file:
        with pa.ipc.new_file(file, batch.schema) as writer:
            writer.write_batch(batch)
    return f"{folder}/{name}"


def map_buffers(path: str) -> list[memoryview]:
    """Return a file's buffers, memory-mapped from a mounted folder or read from an object store."""
    filesystem, local_path = resolve_arrow_path(path)
    batch = pa.ipc.open_file(filesystem.open_input_file(local_path)).get_batch(0)
    return [memoryview(buffer.as_buffer()) for buffer in batch["buffer"]]


def write_counts(
    folder: str, contexts: np.ndarray, words: np.ndarray, counts: np.ndarray, order: int
) -> str:
    """Write sorted n-grams as a trie, followed by their cumulative counts."""
    levels = encode_trie([*unpack_ids(contexts, order - 1), words])
    return write_buffers(folder, [*levels, encode(sizes_to_bounds(counts))])


def continuation_counts(trigram_path: str) -> list[np.ndarray]:
    """Return the suffix bigrams of a shard's trigrams and the number of distinct words preceding each."""
    prev1, _, predicted = Trie(map_buffers(trigram_path)[:-1]).paths()
    keys, counts = np.unique(pack_ids([prev1, predicted]), return_counts=True)
    return [*unpack_ids(keys, 2), counts]


def _interpolate_probabilities(
    trie: Trie, cum_counts: np.ndarray, discount: float, lower_probs: np.ndarray
) -> list[np.ndarray]:
    """Return n-gram probabilities interpolated with the lower order, and each context's back-off weight."""
    bounds = trie.pointers[-1].decode()
    contexts = segment_ids(bounds)
    context_totals = np.diff(cum_counts[bounds])
    weights = discount * np.diff(bounds) / context_totals
    return [
        (np.diff(cum_counts) - discount) / context_totals[contexts]
        + weights[contexts] * lower_probs,
        weights,
    ]


def write_probabilities(
    folder: str,
    bigram_path: str,
    trigram_path: str,
    unigrams: Unigrams,
    discounts: tuple[float, float],
) -> str:
    """Write the interpolated Kneser-Ney probabilities and back-off weights of both orders."""
    *bigram_levels, bigram_totals = map_buffers(bigram_path)
    *trigram_levels, trigram_totals = map_buffers(trigram_path)
    bigrams = Trie(bigram_levels)
    trigrams = Trie(trigram_levels)
    bigram_ids, (prev1, _, predicted) = bigrams.paths(), trigrams.paths()
    bigram_params = _interpolate_probabilities(
        bigrams,
        EliasFano(bigram_totals).decode(),
        discounts[0],
        unigrams(bigram_ids[1]),
    )
    lower_probs = bigram_params[0][
        pack_ids(bigram_ids).searchsorted(pack_ids([prev1, predicted]))
    ]
    trigram_params = _interpolate_probabilities(
        trigrams, EliasFano(trigram_totals).decode(), discounts[1], lower_probs
    )
    return write_buffers(
        folder,
        [quantise(values).tobytes() for values in (*trigram_params, *bigram_params)],
    )


class Shard:
    """A shard opened for scoring."""

    def __init__(
        self,
        bigram_path: str,
        trigram_path: str,
        probability_path: str,
        unigrams: Unigrams,
    ) -> None:
        codes = [
            np.frombuffer(buffer, np.uint8) for buffer in map_buffers(probability_path)
        ]
        tries = [Trie(map_buffers(path)[:-1]) for path in (trigram_path, bigram_path)]
        self.orders = list(zip(tries, codes[0::2], codes[1::2]))
        self.unigrams = unigrams

    def costs(
        self, prev1: np.ndarray, prev2: np.ndarray, predicted: np.ndarray
    ) -> np.ndarray:
        """Return each predicted word's negative log10 probability as an integer number of ``COST_UNIT``s."""
        pending = np.argsort(ngram_keys(pack_ids([prev1, prev2]), predicted)[1])
        costs = np.zeros(len(pending), np.int64)
        paths = [prev1, prev2, predicted], [prev1, predicted]
        for (trie, probabilities, backoff_weights), path in zip(self.orders, paths):
            *_, context_nodes, ngram_nodes = trie.walk(
                [words[pending] for words in path]
            )
            is_known = ngram_nodes >= 0
            needs_backoff = (ngram_nodes < 0) & (context_nodes >= 0)
            costs[pending[is_known]] += (
                probabilities[ngram_nodes[is_known]].astype(np.int64) ** 2
            )
            costs[pending[needs_backoff]] += (
                backoff_weights[context_nodes[needs_backoff]].astype(np.int64) ** 2
            )
            pending = pending[~is_known]
        costs[pending] += (
            quantise(self.unigrams(predicted[pending])).astype(np.int64) ** 2
        )
        return costs
