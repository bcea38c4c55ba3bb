"""Join documents on the Jaccard similarity of their word shingles, with Bayesian candidate pruning.

1. Deduplicate documents with identical shingle sets into one text, regardless of the number of duplicates.
2. Group texts that share a MinHash LSH band with another text into blocks, keyed by their largest
   bucket, to co-locate similar texts. Large buckets are split into several blocks.
   Shared boilerplate creates oversized buckets of texts that are not near-duplicates. These texts use
   prefix filtering instead: they are bucketed by their rarest shingles, of which any two near-duplicates
   share at least one.
3. Pair blocks that share a bucket into tiles, the unit of work. Within a tile, compare signatures
   incrementally and prune a pair once its posterior probability of reaching the threshold falls
   below the tolerance (Satuluri and Parthasarathy, "Bayesian locality sensitive hashing", 2012).
4. Verify the remaining candidate pairs exactly, recomputing shingles only for their texts.

Pairs are never materialised as rows: a tile emits each text's link count and one edge for connected components.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm import shingles
from tillcast.llm.components import connected_components
from tillcast.llm.shingles import NUM_HASHES, ShingleSets
from tillcast.llm.tables import join_lookup, row_key, materialise, sum_partition_arrays
from tillcast.llm.texts import sizes_to_bounds, segment_ids, map_text_chunks, pieces
from tillcast.operators.joins import salted_join
from tillcast.runtime import broadcast_if_small, checkpoint, repartition_by_hash

_TILES_PER_COPY = 8
_SHINGLE_SLOTS = 1 << 18


@dataclass(frozen=True)
class JoinSettings:
    """Settings for linking texts whose ``width``-word shingles have Jaccard similarity of at least ``threshold``.

    With six hashes per band, LSH misses a pair at similarity 0.8 with probability 6e-5, and one at 0.85
    with probability 3e-7; lower thresholds need shorter bands. Pruning drops such a pair with a probability
    of a few dozen times ``tolerance``. Blocks are limited to roughly ``block_texts`` texts or
    ``block_shingles`` shingles. A bucket with more than ``block_texts`` texts is considered oversized.
    """

    threshold: float = 0.8
    width: int = 5
    band_hashes: int = 6
    tolerance: float = 1e-8
    block_texts: int = 256
    block_shingles: int = 1 << 18


def _compute_signatures(docs: DataFrame, width: int, band_hashes: int) -> DataFrame:
    """Compute each row's shingle count, plus its ``fingerprint`` and ``signature`` if it has any shingles."""

    def compute_batch_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in pieces(batches):
            sets = shingles.shingle_sets(chunk["text"], width)
            has_words = sets.sizes() > 0
            non_empty = sets.only(has_words)
            indices = pa.array(np.cumsum(has_words) - 1, mask=~has_words)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "row_key": chunk["row_key"],
                    "size": sets.sizes(),
                    "fingerprint": pa.array(non_empty.fingerprints()).take(indices),
                    "signature": pa.array(
                        map(bytes, non_empty.signatures(band_hashes)), pa.binary()
                    ).take(indices),
                }
            )

    keyed_docs = docs.select(F.col("doc_id").cast("long"), row_key(), "text")
    return materialise(
        keyed_docs.mapInArrow(
            compute_batch_signatures,
            "doc_id long, row_key long, size long, fingerprint long, signature binary",
        )
    )


def _filter_shared_buckets(entries: DataFrame) -> DataFrame:
    """Keep entries whose ``bucket`` has more than one entry, adding the bucket size as ``count``."""
    shared_buckets = materialise(entries.groupBy("bucket").count().filter("count > 1"))
    return join_lookup(entries, shared_buckets, ["bucket"], "fingerprint")


def _with_texts(docs: DataFrame, keys: DataFrame) -> DataFrame:
    return (
        docs.select(row_key(), "text")
        .join(broadcast_if_small(materialise(keys)), "row_key")
        .distinct()
    )


def _prefix_filter_shingles(
    docs: DataFrame, texts: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Bucket each text by a prefix of its rarest shingles, sized so the rest cannot reach the threshold alone.

    Prefix filtering has no false negatives under any global ordering, so approximate frequencies from a
    fixed-size hash table are sufficient despite collisions. Only the prefix shingles are exploded into rows.
    """
    width = settings.width
    threshold = settings.threshold
    with_text = materialise(
        _with_texts(docs, texts.select("row_key", "fingerprint", "size"))
    )

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros(_SHINGLE_SLOTS)
        for chunk in pieces(batches):
            np.add.at(
                counts,
                shingles.shingle_sets(chunk["text"], width).hashes % _SHINGLE_SLOTS,
                1.0,
            )
        return counts

    frequencies = sum_partition_arrays(
        with_text.select("text"), count_shingles, (_SHINGLE_SLOTS,)
    )

    def extract_prefixes(chunk: pa.Array) -> pa.Array:
        sets = shingles.shingle_sets(chunk, width)
        row_ids = segment_ids(sets.bounds)
        sizes = sets.sizes()
        sorted_hashes = sets.hashes[
            np.lexsort(
                (sets.hashes, frequencies[sets.hashes % _SHINGLE_SLOTS], row_ids)
            )
        ]
        prefix_lengths = np.minimum(
            sizes - (threshold * sizes).astype(np.int64) + 1, sizes
        )
        in_prefix = (
            np.arange(len(row_ids)) < (sets.bounds[:-1] + prefix_lengths)[row_ids]
        )
        return pa.ListArray.from_arrays(
            sizes_to_bounds(prefix_lengths), sorted_hashes[in_prefix].view(np.int64)
        )

    buckets = F.explode(map_text_chunks(extract_prefixes, "array<long>", "text"))
    return materialise(with_text.select("fingerprint", "size", buckets.alias("bucket")))


def _build_blocks_and_tiles(
    docs: DataFrame, texts: DataFrame, settings: JoinSettings
) -> tuple[DataFrame, DataFrame]:
    """Return the ``block`` assignment of each ``fingerprint`` in a shared bucket, and the tiles to compare."""
    step = settings.band_hashes
    bands = [
        f"xxhash64({i}, substr(signature, {i * step + 1}, {step}), substr(signature, {NUM_HASHES + 2 * i + 1}, 2))"
        for i in range(NUM_HASHES // step)
    ]
    entries = texts.selectExpr(
        "fingerprint", "size", f"explode(array({', '.join(bands)})) AS bucket"
    )
    members = materialise(_filter_shared_buckets(entries))
    is_oversized = F.col("count") > settings.block_texts
    if not members.filter(is_oversized).isEmpty():
        texts_to_rebucket = texts.join(
            members.filter(is_oversized), "fingerprint", "left_semi"
        )
        rebucketed = _filter_shared_buckets(
            _prefix_filter_shingles(docs, texts_to_rebucket, settings)
        )
        members = members.filter(~is_oversized).unionByName(rebucketed)

    largest_bucket = F.max(F.struct("count", "bucket")).bucket
    assignments = materialise(
        members.groupBy("fingerprint", "size").agg(largest_bucket.alias("home"))
    )
    load_factor = F.greatest(
        F.count("*") / settings.block_texts, F.sum("size") / settings.block_shingles
    )
    split_counts = materialise(
        assignments.groupBy("home")
        .agg(F.ceil(load_factor).alias("parts"))
        .filter("parts > 1")
    )
    block = F.xxhash64("home", F.pmod("fingerprint", "parts")).alias("block")
    blocks = join_lookup(
        assignments, split_counts, ["home"], "fingerprint", "left"
    ).select("fingerprint", block)

    bucket_blocks = materialise(
        members.join(blocks, "fingerprint").select("bucket", "block").distinct()
    )
    sides = bucket_blocks.toDF("bucket", "left"), bucket_blocks.toDF("bucket", "right")
    block_pairs = salted_join(*sides, ["bucket"], "left", fan_out=1000)
    return blocks, materialise(
        block_pairs.filter("left <= right").select("left", "right").distinct()
    )


def _with_blocks(tiles: DataFrame, block_data: DataFrame) -> DataFrame:
    """Join ``block_data`` to both sides of the materialised tiles, as ``left_block`` and ``right_block``.

    Blocks used by many tiles are salted and replicated across tasks to reduce skew.
    """
    usage = (
        tiles.selectExpr("explode(array(left, right)) AS block")
        .groupBy("block")
        .count()
    )
    hot_blocks = materialise(
        usage.selectExpr("block", f"ceil(count / {_TILES_PER_COPY}) AS parts").filter(
            "parts > 1"
        )
    )
    hot_blocks = broadcast_if_small(hot_blocks)
    n_salts = F.coalesce("parts", F.lit(1))
    salt = F.explode(F.sequence(F.lit(0), n_salts - 1))
    replicas = block_data.join(hot_blocks, "block", "left").select(
        "block", salt, F.struct(*block_data.columns[1:])
    )
    for side, other in (("left", "right"), ("right", "left")):
        salted = tiles.join(hot_blocks.toDF(side, "parts"), side, "left").withColumn(
            "part", F.pmod(other, n_salts)
        )
        side_blocks = replicas.toDF(side, "part", f"{side}_block").hint("merge")
        tiles = (
            repartition_by_hash(salted, side, "part")
            .join(side_blocks, [side, "part"])
            .drop("part", "parts")
        )
    return tiles


class _SignatureBlock(NamedTuple):
    ids: np.ndarray
    sizes: np.ndarray
    signatures: np.ndarray


def _iter_signature_blocks(blocks: pa.StructArray) -> Iterator[_SignatureBlock]:
    text_lists = blocks.field("texts")
    fingerprints, sizes, signatures = text_lists.flatten().flatten()
    signatures = np.frombuffer(b"".join(signatures.to_pylist()), np.uint8).reshape(
        -1, NUM_HASHES
    )
    columns = fingerprints.to_numpy(), sizes.to_numpy(), signatures
    for start, end in pairwise(
        sizes_to_bounds(text_lists.value_lengths().to_numpy()).tolist()
    ):
        yield _SignatureBlock(*(column[start:end] for column in columns))


def _prune_tile(
    left: _SignatureBlock,
    right: _SignatureBlock,
    threshold: float,
    min_matches: list[int],
) -> dict:
    """Prune a tile, returning the fingerprints still in a candidate pair and a packed bitmask of those pairs."""
    max_similarity = np.minimum.outer(left.sizes, right.sizes) / np.maximum.outer(
        left.sizes, right.sizes
    )
    is_eligible = (max_similarity >= threshold) & np.not_equal.outer(
        left.ids, right.ids
    )
    is_candidate = shingles.prune_candidate_pairs(
        left.signatures, right.signatures, is_eligible, min_matches
    )
    row_mask = is_candidate.any(axis=1)
    column_mask = is_candidate.any(axis=0)
    bitmask = np.packbits(is_candidate[row_mask][:, column_mask]).tobytes()
    return {
        "left_ids": left.ids[row_mask],
        "right_ids": right.ids[column_mask],
        "bits": bitmask,
    }


def _prune_tiles(
    texts: DataFrame, blocks: DataFrame, tiles: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Apply ``_prune_tile`` to every tile and keep those with at least one remaining candidate pair."""
    min_matches = shingles.min_matches_per_step(settings.threshold, settings.tolerance)
    threshold = settings.threshold

    def prune_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tile_keys = batch.select(["left", "right"]).to_pylist()
            block_pairs = zip(
                _iter_signature_blocks(batch["left_block"]),
                _iter_signature_blocks(batch["right_block"]),
            )
            pruned = (
                key | _prune_tile(*pair, threshold, min_matches)
                for key, pair in zip(tile_keys, block_pairs)
            )
            if candidate_tiles := [tile for tile in pruned if tile["bits"]]:
                yield pa.RecordBatch.from_pylist(candidate_tiles)

    signature_struct = F.struct(
        "fingerprint",
        "size",
        F.substring("signature", 1, NUM_HASHES).alias("signature"),
    )
    sorted_signatures = F.sort_array(F.collect_list(signature_struct)).alias("texts")
    block_data = checkpoint(
        texts.join(blocks, "fingerprint").groupBy("block").agg(sorted_signatures)
    )
    schema = "left long, right long, left_ids array<long>, right_ids array<long>, bits binary"
    return materialise(
        _with_blocks(tiles, block_data).mapInArrow(prune_batches, schema)
    )


def _shingle_blocks(
    docs: DataFrame, texts: DataFrame, candidates: DataFrame, width: int
) -> DataFrame:
    """Pack the shingles of candidate texts into one row per block, where they compress well together."""

    def pack_block(table: pa.Table) -> pa.Table:
        table = table.sort_by("fingerprint")
        chunk_sets = [
            shingles.shingle_sets(chunk["text"], width)
            for chunk in pieces(table.to_batches())
        ]
        return pa.table(
            {
                "block": table["block"][:1],
                "ids": [table["fingerprint"].to_numpy()],
                "copies": [table["copies"].to_numpy()],
                "sizes": [np.concatenate([sets.sizes() for sets in chunk_sets])],
                "hashes": [
                    pa.compress(
                        np.concatenate([sets.hashes for sets in chunk_sets]),
                        "zstd",
                        asbytes=True,
                    )
                ],
            }
        )

    sides = [
        candidates.select(F.col(side).alias("block"), F.explode(f"{side}_ids"))
        for side in ("left", "right")
    ]
    candidate_ids = sides[0].union(sides[1]).toDF("block", "fingerprint").distinct()
    candidate_keys = candidate_ids.join(texts, "fingerprint").select(
        "row_key", "block", "fingerprint", "copies"
    )
    with_text = _with_texts(docs, candidate_keys)
    schema = "block long, ids array<long>, copies array<long>, sizes array<long>, hashes binary"
    return checkpoint(with_text.groupBy("block").applyInArrow(pack_block, schema))


def _unpack_block(
    block: pa.StructScalar, ids: np.ndarray
) -> tuple[ShingleSets, np.ndarray]:
    """Decompress a block and return the shingle sets and copy counts for ``ids``."""
    stored_ids, copies, sizes = (
        block[name].values.to_numpy() for name in ("ids", "copies", "sizes")
    )
    hashes = np.frombuffer(
        pa.decompress(block["hashes"].as_buffer(), 8 * sizes.sum(), "zstd"), np.uint64
    )
    is_selected = (
        np.bincount(stored_ids.searchsorted(ids), minlength=len(stored_ids)) > 0
    )
    return (
        ShingleSets(hashes, sizes_to_bounds(sizes)).only(is_selected),
        copies[is_selected],
    )


def _verify_tile(tile: pa.StructScalar, threshold: float) -> np.ndarray:
    """Verify a tile, returning each text's fingerprint, link count and smallest connected fingerprint."""
    left_ids, right_ids = (
        tile[name].values.to_numpy() for name in ("left_ids", "right_ids")
    )
    left, left_copies = _unpack_block(tile["left_block"], left_ids)
    right, right_copies = _unpack_block(tile["right_block"], right_ids)
    is_similar = shingles.jaccard_matrix(left, right) >= threshold
    candidate_mask = np.unpackbits(
        np.frombuffer(tile["bits"].as_buffer(), np.uint8), count=is_similar.size
    )
    is_linked = is_similar & candidate_mask.view(bool).reshape(is_similar.shape)
    roots = shingles.find_connected_components(
        left_ids, right_ids, is_linked | np.equal.outer(left_ids, right_ids)
    )
    sides = [left_ids, is_linked @ right_copies, roots[0]], [
        right_ids,
        left_copies @ is_linked,
        roots[1],
    ]
    return np.hstack(sides[:1] if tile["left"] == tile["right"] else sides)


def _find_links(docs: DataFrame, texts: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return the per-tile ``links`` count and component ``root`` of each linked ``fingerprint``."""
    threshold = settings.threshold

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = np.hstack(
                [_verify_tile(tile, threshold) for tile in batch.to_struct_array()]
            )
            yield pa.record_batch(list(results), ["fingerprint", "links", "root"])

    candidates = _prune_tiles(
        texts, *_build_blocks_and_tiles(docs, texts, settings), settings
    )
    tiles = _with_blocks(
        candidates, _shingle_blocks(docs, texts, candidates, settings.width)
    )
    return materialise(
        tiles.mapInArrow(
            verify_batches, "fingerprint long, links long, root long"
        ).filter("links > 0")
    )


def _assign_classes(docs: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return every row with ``component``, ``class_id``, ``class_size`` and ``n_links`` (null if unlinked)."""
    signatures = _compute_signatures(docs, settings.width, settings.band_hashes)
    by_fingerprint = signatures.filter("size > 0").groupBy(
        "fingerprint", "size", "signature"
    )
    min_ids = (F.min(name).alias(name) for name in ("doc_id", "row_key"))
    texts = materialise(by_fingerprint.agg(*min_ids, F.count("*").alias("copies")))
    links = _find_links(docs, texts, settings)
    components = connected_components(links.select("fingerprint", "root")).toDF(
        "fingerprint", "component"
    )
    linked = materialise(
        texts.join(
            links.groupBy("fingerprint").agg(F.sum("links").alias("links")),
            "fingerprint",
            "left",
        )
        .filter("copies > 1 OR links > 0")
        .join(components, "fingerprint", "left")
        .selectExpr(
            "fingerprint",
            "doc_id AS first_id",
            "copies",
            "coalesce(component, fingerprint) AS component",
            "copies - 1 + coalesce(links, 0) AS n_links",
        )
    )
    class_aggs = F.min("first_id").alias("class_id"), F.sum("copies").alias(
        "class_size"
    )
    classes = join_lookup(
        linked,
        materialise(linked.groupBy("component").agg(*class_aggs)),
        ["component"],
        "fingerprint",
    )
    return join_lookup(
        signatures,
        materialise(classes.drop("first_id", "copies")),
        ["fingerprint"],
        "row_key",
        "left",
    )


def similarity_classes(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return each row's integer ``doc_id`` with its ``class_id``, ``n_links`` and ``class_size``.

    ``n_links`` counts the other rows with similarity at or above the threshold, including identical texts
    and duplicate rows. A class is a connected component of the links, identified by its smallest non-null
    ``doc_id``. Null and blank texts have no links, and long texts are compared without truncation.
    Other columns are ignored. Empty input produces an empty result.
    """
    return _assign_classes(docs, settings).selectExpr(
        "doc_id",
        "coalesce(class_id, doc_id) AS class_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(class_size, 1) AS class_size",
    )


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep one row with the smallest ``doc_id`` from each of the ``similarity_classes``, with all columns."""
    duplicates = _assign_classes(docs, settings).filter("class_size > 1")
    representatives = (
        duplicates.filter("doc_id <=> class_id")
        .groupBy("component")
        .agg(F.min("row_key").alias("row_key"))
    )
    key_counts = (
        duplicates.groupBy("row_key").count().join(representatives, "row_key", "left")
    )
    # Exclude non-representative rows, plus duplicated representatives, which are added back once below.
    excluded_keys = materialise(
        key_counts.filter("component IS NULL OR count > 1").select(
            "row_key", "component"
        )
    )
    keyed_docs = docs.select(row_key(), F.struct("*").alias("row"))
    result = keyed_docs.join(broadcast_if_small(excluded_keys), "row_key", "left_anti")
    repeated_keys = excluded_keys.filter("component IS NOT NULL")
    if not repeated_keys.isEmpty():
        deduped = keyed_docs.join(
            broadcast_if_small(repeated_keys), "row_key", "left_semi"
        ).dropDuplicates(["row_key"])
        result = result.union(deduped)
    return result.select("row.*")
