"""Align the tokens that two tokenizers, A and B, produce for the same text.

Alignments are used to transfer token labels, logits or embeddings between models with different vocabularies.
A text is split into *groups* at the byte offsets where both an A token and a B token end. Every A token in a
group is *linked* to every B token in it. A text's *alignment* is a binary value of little-endian 32-bit
integers: for each group, ``2 * id`` for every A token followed by ``2 * id + 1`` for every B token.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.llm import subwords
from tillcast.llm.tables import materialise
from tillcast.llm.texts import (
    BATCH_BYTES,
    sizes_to_bounds,
    segment_ids,
    map_text_chunks,
    chunk_slices,
    run_starts,
)
from tillcast.llm.token_spans import LOSSY, WordAligner

# Maximum number of id pairs to broadcast, at 16 bytes each.
MAX_BROADCAST_PAIRS = 1 << 21
# Two token ids and a row index within a chunk pack into one signed 64-bit integer.
_ID_BITS = 22
_ID_MASK = (1 << _ID_BITS) - 1
_ROW_BITS = 19
_CHUNK_BYTES = 1 << 21
_TOTALS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")


def align_texts(docs: DataFrame, tokenizer_a: bytes, tokenizer_b: bytes) -> DataFrame:
    """Materialise each row's ``doc_id``, a unique ``row_no`` and the ``alignment`` of its space-prefixed ``text``.

    A is a byte-level definition for the tokenizers library, and B is a SentencePiece model that adds the
    leading space itself. Special tokens are not added, and their strings are encoded as plain text.

    The alignment is empty if the text is null, is empty or does not round-trip through both tokenizers.
    Long texts are not truncated. Duplicate rows and rows with a null id are kept, other columns are
    ignored, and empty input returns no rows.
    """
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definitions": (tokenizer_a, tokenizer_b)}
    )

    def align(texts: pa.Array) -> pa.Array:
        # Workers reuse the broadcast value across tasks, so it also caches the tokenizers and aligned words.
        if "aligner" not in (state := broadcast_state.value):
            state.update(aligner=WordAligner(*state["definitions"]), cache={})
        prefixed = pc.binary_replace_slice(
            texts.cast(pa.large_binary()).fill_null(b""), 0, 0, b" "
        )
        data, bounds = subwords.unpack(prefixed, "u1")
        is_boundary = (
            subwords.word_starts(data, bounds) & state["aligner"].splits_at_words
        )
        aligned = subwords.encode_by_word(
            data, bounds, is_boundary, state["aligner"].align, state["cache"]
        )
        codes, bounds = subwords.unpack(aligned)
        is_lossy = np.diff(np.searchsorted(np.flatnonzero(codes == LOSSY), bounds)) > 0
        return pc.if_else(is_lossy, b"", aligned.cast(pa.binary()))

    aligned = docs.select(
        "doc_id",
        map_text_chunks(align, "binary", "text", BATCH_BYTES).alias("alignment"),
    )
    return materialise(
        aligned.withColumn("row_no", F.monotonically_increasing_id()),
        compression="zstd",
    )


def token_groups(alignment: Column | str) -> Column:
    """Decode an alignment into an ordered array of groups, each with ``a_ids`` and ``b_ids``."""

    def decode_groups(alignments: pa.Array) -> pa.Array:
        codes, bounds = subwords.unpack(alignments, "<i4")
        run_bounds = np.append(run_starts(codes & 1), len(codes))
        id_lists = [
            pa.ListArray.from_arrays(
                sizes_to_bounds(np.diff(run_bounds)[side::2]),
                codes[codes & 1 == side] >> 1,
            )
            for side in (0, 1)
        ]
        groups = pa.StructArray.from_arrays(id_lists, ["a_ids", "b_ids"])
        return pa.ListArray.from_arrays(
            np.searchsorted(run_bounds, bounds) // 2, groups
        )

    return map_text_chunks(
        decode_groups,
        "array<struct<a_ids: array<int>, b_ids: array<int>>>",
        alignment,
        _CHUNK_BYTES,
    )


def groups_as_text(alignment: Column | str) -> Column:
    """Format an alignment's token ids as ``a1,a2|b1;a3|b2,b3``."""

    def render(alignments: pa.Array) -> pa.Array:
        codes, bounds = subwords.unpack(alignments, "<i4")
        sides, separators = codes & 1, [",", "|", ";", ""]
        sep_indices = (sides != np.roll(sides, -1)) * (1 + sides)
        sep_indices[bounds[bounds > 0] - 1] = separators.index("")
        keys = (codes >> 1) * len(separators) + sep_indices
        is_used = np.bincount(keys) > 0
        ids, used_seps = np.divmod(np.flatnonzero(is_used), len(separators))
        entries = pc.binary_join_element_wise(
            pa.array(ids).cast("string"), pa.array(separators).take(used_seps), ""
        )
        rendered = subwords.concat_segments(
            entries.take(sizes_to_bounds(is_used).take(keys)), bounds
        )
        return rendered.cast(pa.binary()).view(pa.string())

    return map_text_chunks(render, "string", alignment, _CHUNK_BYTES)


def _extract_links(
    codes: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return every group's packed id pairs, the link count of each pair, and each text's bounds in those arrays.

    Ids are deduplicated per group before pairing, so long spans with no shared token boundary stay cheap.
    """
    code_bounds = np.append(run_starts(codes & 1), len(codes))
    unique_keys, counts = np.unique(
        segment_ids(code_bounds) << _ID_BITS | codes >> 1, return_counts=True
    )
    run_ids = unique_keys >> _ID_BITS
    ids = unique_keys & _ID_MASK
    run_bounds = np.append(run_starts(run_ids), len(unique_keys))
    a_indices = np.flatnonzero(run_ids & 1 == 0)
    b_run_ids = run_ids[a_indices] + 1
    b_run_sizes = np.diff(run_bounds)[b_run_ids]
    link_bounds = sizes_to_bounds(b_run_sizes)
    left = np.repeat(a_indices, b_run_sizes)
    right = np.arange(len(left)) + np.repeat(
        run_bounds[b_run_ids] - link_bounds[:-1], b_run_sizes
    )
    text_bounds = link_bounds[
        np.searchsorted(b_run_ids, np.searchsorted(code_bounds, bounds))
    ]
    return ids[left] << _ID_BITS | ids[right], counts[left] * counts[right], text_bounds


def _chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch[chunk]
        for batch in batches
        for chunk in chunk_slices(batch["alignment"], _CHUNK_BYTES)
    )


def link_counts(aligned: DataFrame) -> DataFrame:
    """Materialise the number of rows (``n_documents``) in which each ``a_id`` and ``b_id`` pair is linked.

    ``is_best`` flags the pairs with the highest count for their ``a_id``, including ties.
    """

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunk_batches(batches):
            pairs, _, bounds = _extract_links(*subwords.unpack(chunk["alignment"]))
            pair_row_keys = np.sort(pairs << _ROW_BITS | segment_ids(bounds))
            pairs = pair_row_keys[run_starts(pair_row_keys)] >> _ROW_BITS
            starts = run_starts(pairs)
            yield pa.record_batch(
                {"pair": pairs[starts], "n": np.diff(starts, append=len(pairs))}
            )

    partial_counts = aligned.select("alignment").mapInArrow(
        count_pairs, "pair bigint, n bigint"
    )
    counts = partial_counts.groupBy(
        F.shiftright("pair", _ID_BITS).cast("int").alias("a_id"),
        F.col("pair").bitwiseAND(_ID_MASK).cast("int").alias("b_id"),
    ).agg(F.sum("n").alias("n_documents"))
    # Each window partition is bounded by the size of B's vocabulary.
    max_count = F.max("n_documents").over(Window.partitionBy("a_id"))
    return materialise(counts.withColumn("is_best", F.col("n_documents") == max_count))


def _is_common(counts: DataFrame, max_pairs: int) -> Column:
    """Build a predicate that selects the most frequent pairs, up to ``max_pairs``."""
    bit_length = F.length(F.bin("n_documents"))
    histogram = sorted(counts.groupBy(bit_length).count().collect(), reverse=True)
    totals = np.cumsum([size for _, size in histogram])
    return bit_length > max(
        (bits for (bits, _), total in zip(histogram, totals) if total > max_pairs),
        default=0,
    )


def link_support(
    aligned: DataFrame, counts: DataFrame, broadcast_pairs: int = MAX_BROADCAST_PAIRS
) -> DataFrame:
    """Compute corpus support metrics for each alignment, keyed by ``row_no`` and ``doc_id``.

    Returns the numbers of tokens (``n_a``, ``n_b``), groups, links and links flagged ``is_best`` in ``counts``
    (``n_best``), plus the sum of the links' document counts (``count_sum``). All are 0 for an empty alignment.
    Pairs missing from ``counts`` contribute nothing to ``n_best`` or ``count_sum``.

    The most frequent pairs, up to ``broadcast_pairs``, use a broadcast lookup. Only the remaining links are
    joined to their counts, which keeps the shuffle small and avoids skew. The limit does not affect the result.
    """
    pair_key = F.shiftleft(F.col("a_id").cast("bigint"), _ID_BITS) + F.col("b_id")
    keyed = counts.withColumn("pair", pair_key)
    is_common = _is_common(counts, broadcast_pairs)
    lookup = (
        keyed.filter(is_common)
        .selectExpr("pair", "2 * n_documents + int(is_best)")
        .toArrow()
        .sort_by("pair")
    )
    # Append a sentinel larger than any pair key so that searchsorted always returns a valid index.
    broadcast_lookup = aligned.sparkSession.sparkContext.broadcast(
        [np.append(column, 1 << 62) for column in lookup]
    )

    def compute_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup_keys, lookup_values = broadcast_lookup.value
        for chunk in _chunk_batches(batches):
            codes, token_bounds = subwords.unpack(chunk["alignment"])
            pairs, links, bounds = _extract_links(codes, token_bounds)
            encoded = pa.array(pairs).dictionary_encode()
            positions = np.searchsorted(lookup_keys, encoded.dictionary)
            values = (
                lookup_values[positions]
                * (lookup_keys[positions] == encoded.dictionary)
            ).take(encoded.indices)
            n_b = np.diff(sizes_to_bounds(codes & 1)[token_bounds])
            n_groups = (
                np.diff(np.searchsorted(run_starts(codes & 1), token_bounds)) // 2
            )
            sums = [
                np.diff(sizes_to_bounds(links * weight)[bounds])
                for weight in (1, values & 1, values >> 1)
            ]
            rare_indices = np.flatnonzero(values == 0)
            rare_links = pa.StructArray.from_arrays(
                [pairs[rare_indices], links[rare_indices]], ["pair", "links"]
            )
            yield pa.record_batch(
                {"row_no": chunk["row_no"], "doc_id": chunk["doc_id"]}
                | dict(
                    zip(_TOTALS, [np.diff(token_bounds) - n_b, n_b, n_groups, *sums])
                )
                | {
                    "rare": pa.ListArray.from_arrays(
                        np.searchsorted(rare_indices, bounds), rare_links
                    )
                }
            )

    schema = ", ".join(f"{name} bigint" for name in ("row_no", "doc_id", *_TOTALS))
    rows = aligned.select("row_no", F.col("doc_id").cast("bigint"), "alignment")
    totals = materialise(
        rows.mapInArrow(
            compute_totals, f"{schema}, rare array<struct<pair: bigint, links: bigint>>"
        )
    )
    rare_support = (
        totals.select("row_no", "doc_id", F.inline("rare"))
        .join(keyed.filter(~is_common), "pair")
        .selectExpr(
            "row_no",
            "doc_id",
            "links * int(is_best) AS n_best",
            "links * n_documents AS count_sum",
        )
    )
    partial_totals = totals.drop("rare").unionByName(
        rare_support, allowMissingColumns=True
    )
    return partial_totals.groupBy("row_no", "doc_id").agg(
        *(F.sum(name).alias(name) for name in _TOTALS)
    )
