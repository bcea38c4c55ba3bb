"""Score texts with a Kneser-Ney trigram model stored in sharded Elias-Fano tries.

Training trigrams are never pruned, so the model grows with the corpus and is never broadcast or
loaded whole by a task. The shard key is the word preceding the predicted word, which co-locates each
trigram with its back-off n-grams. Scoring shuffles each trigram to its shard and sums the resulting
costs. To limit skew, very frequent words span several shards and hot shards get several reader tasks.

Texts are split on ASCII whitespace, with A to Z lowercased and one end token appended. Every training
word has a unique id. The most frequent words are serialised with each task. The rest are looked up
in files in the shared folder, which tasks write and memory-map in the same way as the tries.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm import ngram_shards, packets
from tillcast.llm.ngram_shards import (
    COST_UNIT,
    ID_BITS,
    Shard,
    pack_ids,
    unpack_ids,
    sum_by_ngram,
)
from tillcast.llm.packets import PACKET_COLUMNS
from tillcast.llm.tables import materialise
from tillcast.llm.texts import (
    sizes_to_bounds,
    segment_ids,
    map_text_chunks,
    pieces,
    mix64,
    whitespace_ascii_case_rule,
    split_words,
)
from tillcast.runtime import broadcast_if_small, new_workspace_path

START, END, UNSEEN, FIRST_WORD = range(4)
# Bounds on the default number of tokens a task processes at once. Each token takes about 150 bytes.
MIN_SHARD_TOKENS = 1 << 20
MAX_SHARD_TOKENS = 1 << 23
# Texts with adjacent keys are aggregated in the same partition, which keeps a packet's key deltas small.
_KEY_RUN_BITS = 10
_TRIE_COLUMNS = "route int, path string, tokens long, once long, twice long"
_SHARD_COLUMNS = (
    "route int, tokens long, bigrams string, trigrams string, probabilities string"
)


@dataclass(frozen=True)
class _Vocabulary:
    """Vocabulary sent to every task: frequent ``words``, their ``counts`` by id, and rare-word file paths.

    Rare words are hash-partitioned into files. Ids after the frequent range go to the files round-robin.
    ``first_shard`` and ``n_shards`` have one entry per frequent id, followed by one per bucket of rare ids.
    """

    words: np.ndarray
    counts: np.ndarray
    rare_paths: list[str]
    add_one_total: int
    first_shard: np.ndarray
    n_shards: np.ndarray

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.words)

    @cached_property
    def _rare_files(self) -> list[list[np.ndarray]]:
        files = map(ngram_shards.map_buffers, self.rare_paths)
        return [
            [np.frombuffer(buffer, np.int64) for buffer in buffers] for buffers in files
        ]

    def _by_file(self, values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Group ``values`` modulo the file count, returning (file id, indices into ``values``) pairs."""
        file_ids = values % len(self.rare_paths)
        order = np.lexsort((values, file_ids))
        unique_file_ids, starts = np.unique(file_ids[order], return_index=True)
        return zip(unique_file_ids.tolist(), np.split(order, starts[1:]))

    def _ids(self, hashes: np.ndarray) -> np.ndarray:
        hashes = hashes.view(np.int64)
        positions = self._index.get_indexer(hashes)
        ids = np.where(positions < 0, UNSEEN, positions + FIRST_WORD)
        rare_indices = np.flatnonzero(positions < 0)
        for file_id, rows in self._by_file(hashes[rare_indices]):
            words = self._rare_files[file_id][0]
            lookup_hashes = hashes[rare_indices[rows]]
            if len(words):
                ranks = words.searchsorted(lookup_hashes)
                rare_ids = len(self.counts) + ranks * len(self.rare_paths) + file_id
                ids[rare_indices[rows]] = np.where(
                    words.take(ranks, mode="clip") == lookup_hashes, rare_ids, UNSEEN
                )
        return ids.astype(np.int32)

    def _counts_of(self, ids: np.ndarray) -> np.ndarray:
        counts = self.counts.take(ids, mode="clip")
        rare_indices = np.flatnonzero(ids >= len(self.counts))
        offsets = ids[rare_indices] - len(self.counts)
        for file_id, rows in self._by_file(offsets):
            counts[rare_indices[rows]] = self._rare_files[file_id][1][
                offsets[rows] // len(self.rare_paths)
            ]
        return counts

    def unigrams(self, ids: np.ndarray) -> np.ndarray:
        return (self._counts_of(ids) + 1) / self.add_one_total

    def trigrams(self, texts: pa.Array) -> list[np.ndarray]:
        """Return parallel arrays with, for each token i, its text index and the word ids at i-1, i-2 and i."""
        words = split_words(texts, whitespace_ascii_case_rule)
        predicted = np.insert(self._ids(words.hashes), words.bounds[1:], END)
        bounds = sizes_to_bounds(words.sizes() + 1)
        prev1 = np.roll(predicted, 1)
        prev1[bounds[:-1]] = START
        prev2 = np.roll(prev1, 1)
        prev2[bounds[:-1]] = START
        return [segment_ids(bounds), prev1, prev2, predicted]

    def shards_of(self, prev1: np.ndarray, prev2: np.ndarray) -> np.ndarray:
        n_frequent = len(self.counts)
        n_buckets = len(self.n_shards) - len(self.counts)
        entries = np.where(prev1 < n_frequent, prev1, n_frequent + prev1 % n_buckets)
        return self.first_shard[entries] + prev2 % self.n_shards[entries]

    def unigram_terms(self, texts: pa.Array) -> pa.Array:
        """Return each text's token count, in-vocabulary token count and unigram log10 probability."""
        text_indices, _, _, ids = self.trigrams(texts)
        counts = self._counts_of(ids)
        columns = {
            "n_tokens": np.bincount(text_indices),
            "n_known": np.bincount(text_indices[counts > 0], minlength=len(texts)),
            "unigram_score": np.bincount(
                text_indices, np.log10((counts + 1) / self.add_one_total)
            ),
        }
        return pa.record_batch(columns).to_struct_array()


@dataclass(frozen=True)
class NgramModel:
    """A fitted trigram model. ``shards`` is a materialised table of each shard's file paths."""

    vocabulary: _Vocabulary
    shards: DataFrame
    n_tokens: int
    n_types: int
    shard_tokens: int


def _count_words(texts: DataFrame, chunk_tokens: int) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = (
            [split_words(batch["text"], whitespace_ascii_case_rule).hashes]
            for batch in pieces(batches)
        )
        for (hashes,) in packets.iter_chunks(words, 2 * chunk_tokens):
            yield pa.record_batch(
                list(np.unique(hashes.view(np.int64), return_counts=True)),
                ["word", "n"],
            )

    return materialise(
        texts.mapInArrow(count_partition, "word long, n long")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )


def _write_words(word_counts: DataFrame, n_files: int, first_id: int) -> list[str]:
    """Hash-partition word counts into files sorted by word. Empty partitions also get a file."""
    spark = word_counts.sparkSession
    folder = new_workspace_path(spark)

    def write_file(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        table = table.drop_null().sort_by("word")
        if first_id + len(table) * n_files > 1 << ID_BITS:
            raise ValueError(f"Word ids have {ID_BITS} bits")
        path = ngram_shards.write_buffers(
            folder, [table[name].to_numpy().tobytes() for name in ("word", "n")]
        )
        return pa.table({"file": pa.array(key), "path": [path]})

    bucketed = word_counts.withColumn(
        "file", F.pmod("word", F.lit(n_files)).cast("int")
    )
    placeholders = spark.range(n_files).select(F.col("id").cast("int").alias("file"))
    by_file = bucketed.unionByName(
        placeholders, allowMissingColumns=True
    ).repartitionById(n_files, "file")
    file_paths = by_file.groupBy("file").applyInArrow(
        write_file, "file int, path string"
    )
    return [path for _, path in sorted(file_paths.collect())]


def shard_size(n_tokens: int) -> int:
    """Choose tokens per shard so a chunk of that size sends about 100 to each shard, within memory limits."""
    return min(max(10 * math.isqrt(n_tokens), MIN_SHARD_TOKENS), MAX_SHARD_TOKENS)


def _shard_layout(
    counts: np.ndarray, shard_tokens: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each id's first shard and shard count. Frequent ids get dedicated shards; the rest share."""
    n_dedicated = np.where(2 * counts > shard_tokens, -(-counts // shard_tokens), 0)
    shared_shards = (
        n_dedicated.sum()
        + sizes_to_bounds(np.where(n_dedicated > 0, 0, counts))[:-1] // shard_tokens
    )
    return np.where(
        n_dedicated > 0, sizes_to_bounds(n_dedicated)[:-1], shared_shards
    ), np.maximum(n_dedicated, 1)


def _count_tries(
    partial_counts: DataFrame, n_shards: int, order: int, folder: str, chunk_tokens: int
) -> DataFrame:
    """Aggregate packets of n-gram counts into one trie per shard, including empty shards."""

    def build_trie(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        totals = [np.empty(0, np.int64)] * 3
        for chunk in packets.iter_chunks(packets.from_packets(batches), chunk_tokens):
            totals = sum_by_ngram(*map(np.concatenate, zip(totals, chunk)))
        *ngrams, counts = totals
        yield pa.record_batch(
            {
                "route": pa.array(key),
                "path": [ngram_shards.write_counts(folder, *ngrams, counts, order)],
                "tokens": [counts.sum()],
                "once": [np.count_nonzero(counts == 1)],
                "twice": [np.count_nonzero(counts == 2)],
            }
        )

    empty_packet = F.array_repeat(F.lit(packets.pack(np.empty(0))), 3)
    placeholders = partial_counts.sparkSession.range(n_shards).select(
        F.col("id").cast("int"), empty_packet
    )
    by_shard = (
        partial_counts.union(placeholders)
        .repartitionById(n_shards, "route")
        .groupBy("route")
    )
    return materialise(by_shard.applyInArrow(build_trie, _TRIE_COLUMNS))


def _estimate_discount(tries: DataFrame) -> float:
    """Compute Ney's discount from singleton and doubleton n-gram counts, kept strictly between 0 and 1."""
    n_singletons, n_doubletons = tries.agg(F.sum("once"), F.sum("twice")).first()
    return (n_singletons + 1) / (n_singletons + 2 * n_doubletons + 2)


def _build_shards(
    texts: DataFrame, vocabulary: _Vocabulary, shard_tokens: int
) -> DataFrame:
    """Count trigrams, derive bigram continuation counts from them, and smooth both orders."""
    spark = texts.sparkSession
    folder = new_workspace_path(spark)
    # All shards of a frequent word share the bigram trie of its first shard (the home shard).
    home_shards = np.unique(vocabulary.first_shard)
    home_by_shard = np.repeat(
        home_shards,
        np.diff(
            home_shards, append=(vocabulary.first_shard + vocabulary.n_shards).max()
        ),
    )
    n_shards = len(home_by_shard)
    layout = spark.createDataFrame(
        pa.table({"route": np.arange(n_shards, dtype=np.int32), "home": home_by_shard})
    )

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = (vocabulary.trigrams(batch["text"])[1:] for batch in pieces(batches))
        for prev1, prev2, predicted in packets.iter_chunks(words, shard_tokens):
            contexts, *word_counts = sum_by_ngram(pack_ids([prev1, prev2]), predicted)
            yield packets.to_packets(
                vocabulary.shards_of(*unpack_ids(contexts, 2)), contexts, *word_counts
            )

    def count_continuations(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for home_shard, path in zip(
                batch["home"].to_pylist(), batch["path"].to_pylist()
            ):
                *ngrams, counts = ngram_shards.continuation_counts(path)
                yield packets.to_packets(
                    np.full(len(counts), home_shard), *ngrams, counts
                )

    trigram_packets = texts.mapInArrow(count_trigrams, PACKET_COLUMNS)
    trigrams = _count_tries(trigram_packets, n_shards, 3, folder, shard_tokens).join(
        layout, "route"
    )
    bigram_packets = trigrams.repartitionById(n_shards, "route").mapInArrow(
        count_continuations, PACKET_COLUMNS
    )
    bigrams = _count_tries(bigram_packets, n_shards, 2, folder, shard_tokens)
    discounts = (_estimate_discount(bigrams), _estimate_discount(trigrams))
    unigrams = vocabulary.unigrams

    def smooth(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            trie_paths = zip(
                batch["bigrams"].to_pylist(), batch["trigrams"].to_pylist()
            )
            paths = [
                ngram_shards.write_probabilities(folder, *pair, unigrams, discounts)
                for pair in trie_paths
            ]
            yield batch.append_column("probabilities", pa.array(paths, pa.string()))

    return materialise(
        trigrams.join(bigrams.selectExpr("route AS home", "path AS bigrams"), "home")
        .selectExpr("route", "tokens", "bigrams", "path AS trigrams")
        .repartitionById(n_shards, "route")
        .mapInArrow(smooth, _SHARD_COLUMNS)
    )


def fit_ngram_model(
    docs: DataFrame, vocabulary_size: int = 1 << 18, shard_tokens: int | None = None
) -> NgramModel:
    """Fit a trigram model on ``text``. Null texts are treated as empty, and duplicate rows are all counted.

    The ``vocabulary_size`` most frequent words are sent to every task; the rest are looked up in files.
    Each task processes about ``shard_tokens`` tokens at a time, which defaults to the corpus's
    ``shard_size``. Neither setting affects the scores.
    """
    texts = docs.select("text")
    n_texts = texts.count()
    word_counts = _count_words(texts, shard_tokens or MIN_SHARD_TOKENS)
    # A log2 histogram of word counts (at most 64 rows) gives the minimum count for a frequent word.
    histogram = (
        word_counts.groupBy(F.floor(F.log2("n")))
        .agg(F.min("n"), F.count("*"), F.sum("n"))
        .collect()
    )
    n_tokens, n_words, min_count = n_texts, 0, 0
    for _, bin_min, bin_words, bin_tokens in sorted(histogram, reverse=True):
        min_count = bin_min if n_words < vocabulary_size else min_count
        n_tokens, n_words = n_tokens + bin_tokens, n_words + bin_words
    frequent_words = (
        word_counts.where(F.col("n") >= min_count)
        .orderBy(F.desc("n"), "word")
        .limit(vocabulary_size)
        .toArrow()
    )

    n_types = n_words + (n_texts > 0)
    counts = frequent_words["n"].to_numpy()
    rare_tokens = n_tokens - n_texts - counts.sum()
    shard_tokens = shard_tokens or shard_size(n_tokens)
    rare_words = word_counts
    if len(counts):
        cutoff = frequent_words.slice(len(counts) - 1).to_pylist()[0]
        n = F.col("n")
        rare_words = rare_words.where(
            (n < cutoff["n"]) | (n == cutoff["n"]) & (F.col("word") > cutoff["word"])
        )
    # Each shard spans several rare-word buckets, and each file holds a fraction of shard_tokens words.
    n_buckets, n_files = (
        1 + 4 * size // shard_tokens for size in (rare_tokens, n_words - len(counts))
    )
    context_counts = np.concatenate(
        [[n_texts, 0, 0], counts, np.full(n_buckets, rare_tokens // n_buckets)]
    )
    vocabulary = _Vocabulary(
        frequent_words["word"].to_numpy(),
        np.concatenate([[0, n_texts, 0], counts]),
        _write_words(rare_words, n_files, FIRST_WORD + len(counts)),
        n_tokens + n_types + 1,
        *_shard_layout(context_counts, shard_tokens),
    )
    shards = _build_shards(texts, vocabulary, shard_tokens)
    return NgramModel(vocabulary, shards, n_tokens, n_types, shard_tokens)


def _deduplicate_with_keys(docs: DataFrame) -> DataFrame:
    """Deduplicate rows, adding a ``copies`` count and a unique ``key`` (``doc_id`` if unique and non-null)."""
    df = docs.select("doc_id", "text", F.xxhash64("doc_id").alias("id_hash"))
    id_counts = df.groupBy("doc_id", "id_hash").count()
    ambiguous_ids = materialise(
        id_counts.where("count > 1 OR doc_id IS NULL").select("id_hash")
    )
    id_keyed_cols = (
        F.col("doc_id").cast("long").alias("key"),
        "doc_id",
        "text",
        F.lit(1).cast("long").alias("copies"),
    )
    if ambiguous_ids.isEmpty():
        return df.select(*id_keyed_cols)
    ambiguous_ids = broadcast_if_small(ambiguous_ids)
    deduplicated = (
        df.join(ambiguous_ids, "id_hash", "left_semi").groupBy("doc_id", "text").count()
    )
    hash_keyed = deduplicated.select(
        F.xxhash64("doc_id", "text", F.isnull("text")), "doc_id", "text", "count"
    )
    return (
        df.join(ambiguous_ids, "id_hash", "left_anti")
        .select(*id_keyed_cols)
        .union(hash_keyed)
    )


def _trigram_costs(
    texts: DataFrame, model: NgramModel, n_texts: int, n_tokens: int
) -> DataFrame:
    """Compute the total ``cost`` per text ``key``. Costs are integers, so summation order does not matter."""
    vocabulary = model.vocabulary
    unigrams = model.vocabulary.unigrams
    chunk_tokens = model.shard_tokens
    # Estimate each shard's scoring load from its share of the training tokens.
    tokens_by_shard = (
        model.shards.select("route", "tokens")
        .toArrow()
        .sort_by("route")["tokens"]
        .to_numpy()
    )
    n_readers = 1 + (
        tokens_by_shard / max(model.n_tokens, 1) * n_tokens / (2 * chunk_tokens)
    ).astype(np.int64)
    first_reader = sizes_to_bounds(n_readers)
    n_reducers = 1 + n_tokens // (8 * chunk_tokens)

    def route_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def extract_keyed_trigrams(batch: pa.RecordBatch) -> list[np.ndarray]:
            text_indices, *words = vocabulary.trigrams(batch["text"])
            return [batch["key"].to_numpy()[text_indices], *words]

        trigrams = map(extract_keyed_trigrams, pieces(batches))
        for keys, prev1, prev2, predicted in packets.iter_chunks(
            trigrams, chunk_tokens
        ):
            salts = mix64(keys).view(np.int64)
            # Out-of-vocabulary words are not in any trie, so any shard can score the word that follows one.
            shards = np.where(
                prev1 == UNSEEN,
                salts % len(n_readers),
                vocabulary.shards_of(prev1, prev2),
            )
            readers = first_reader[shards] + salts % n_readers[shards]
            yield packets.to_packets(readers, keys, prev1, prev2, predicted)

    def score_trigrams(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        shard = Shard(*(path.as_py() for path in key[1:]), unigrams)
        for keys, *words in packets.iter_chunks(
            packets.from_packets(batches), chunk_tokens // 2
        ):
            keys, costs = packets.sum_by_key(keys, shard.costs(*words))
            yield packets.to_packets(
                mix64(keys >> _KEY_RUN_BITS) % n_reducers, keys, costs
            )

    def sum_costs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, costs = packets.streaming_sum_by_key(
            packets.from_packets(batches), chunk_tokens
        )
        yield pa.record_batch({"key": keys, "cost": costs})

    shard_by_reader = segment_ids(first_reader)
    readers = pa.table(
        {
            "reader": np.arange(len(shard_by_reader), dtype=np.int32),
            "route": shard_by_reader,
        }
    )
    reader_files = texts.sparkSession.createDataFrame(readers).join(
        model.shards, "route"
    )
    reader_files = reader_files.selectExpr(
        "reader AS route", "bigrams", "trigrams", "probabilities"
    )
    return (
        texts.select("key", "text")
        .mapInArrow(route_trigrams, PACKET_COLUMNS)
        .repartitionById(len(shard_by_reader), "route")
        .join(broadcast_if_small(reader_files), "route")
        .groupBy(*reader_files.columns)
        .applyInArrow(score_trigrams, PACKET_COLUMNS)
        .repartitionById(n_reducers, "route")
        .groupBy("route")
        .applyInArrow(sum_costs, "key long, cost long")
    )


def score_texts(docs: DataFrame, model: NgramModel) -> DataFrame:
    """Score every row of ``docs`` (integer ``doc_id``, ``text``), preserving duplicate rows.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``unigram_score`` (log10
    probability under the add-one smoothed unigram model) and ``score`` (under the trigram model, whose
    probabilities are quantised to one byte). Null texts are treated as empty, so only the end token is
    scored. Long texts are not truncated, other columns are ignored, and an empty input produces no rows.
    """
    texts = _deduplicate_with_keys(docs)
    terms = map_text_chunks(
        model.vocabulary.unigram_terms,
        "n_tokens long, n_known long, unigram_score double",
        "text",
    )
    unigram_stats = materialise(
        texts.withColumn("terms", terms).select("key", "doc_id", "copies", "terms.*")
    )
    n_texts, n_tokens = unigram_stats.agg(F.count("*"), F.sum("n_tokens")).first()
    return (
        unigram_stats.join(_trigram_costs(texts, model, n_texts, n_tokens or 0), "key")
        .withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
        .select(
            "doc_id",
            "n_tokens",
            "n_known",
            "unigram_score",
            (-F.col("cost") * COST_UNIT).alias("score"),
        )
    )
