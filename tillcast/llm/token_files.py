"""Write and read a corpus in parallel as a single stream of token ids, stored in entropy-coded shards.

Texts are range-partitioned by ``doc_id`` in one shuffle. Each task tokenizes its partition and writes a shard
whenever it has buffered enough tokens. Each shard has its own frequency table, shared by its blocks, so no
preliminary pass over the corpus is needed. A manifest lists the shards in order with their stream offsets.
Files missing from the manifest, such as orphan files from failed tasks, are never read.
"""

import re
from array import array
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillcast.llm import rans, subwords
from tillcast.llm.tables import materialise
from tillcast.llm.texts import BATCH_BYTES, chunk_slices
from tillcast.llm.token_shards import Shard, write_shard
from tillcast.runtime import repartition_by_hash
from tillcast.sources.files import resolve_arrow_path
from tillcast.sources.inputs import read_table
from tillcast.sources.store import StoredTable

SHARD_TOKENS = 1 << 23
BLOCK_TOKENS = 1 << 15
READ_TOKENS = 1 << 22

# Matches words that the byte-level pre-tokenizer never splits.
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏ]*")
_SHARD_FIELDS = """file string, n_documents bigint, n_tokens bigint, n_bytes bigint,
                   first_doc_id bigint, last_doc_id bigint, start bigint"""


def _encode_words(tokenizer: Tokenizer, words: list[bytes]) -> list[bytes]:
    texts = [word.decode(errors="replace") for word in words]
    encoded = tokenizer.encode(texts, is_pretokenized=True, add_special_tokens=False)
    sizes = np.bincount(np.array(encoded.word_ids, np.intp), minlength=len(words))
    return subwords.pack_segments(np.array(encoded.ids), sizes)


def _encode_byte_level(tokenizer: Tokenizer, words: list[bytes]) -> list[bytes]:
    """Encode words, passing plain words directly to the tokenizer's model to skip offset tracking."""
    tokenize = tokenizer.model.tokenize
    alphabet = subwords.BYTE_ALPHABET
    is_plain = [
        bool(_PLAIN_WORD.fullmatch(word.decode(errors="replace"))) for word in words
    ]
    fallback_ids = iter(
        _encode_words(
            tokenizer, [word for word, plain in zip(words, is_plain) if not plain]
        )
    )
    return [
        (
            array(
                "I",
                [
                    token.id
                    for token in tokenize(word.decode("latin-1").translate(alphabet))
                ],
            ).tobytes()
            if plain
            else next(fallback_ids)
        )
        for word, plain in zip(words, is_plain)
    ]


def _token_ids(texts: pa.Array, state: dict) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened token ids and each text's bounds. ``state`` caches the tokenizer across tasks."""
    if "encode" not in state:
        tokenizer = Tokenizer.from_buffer(state["definition"])
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = state["special_as_text"]
        added = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        can_split = subwords.splits_at_words(state["definition"])
        encode = (
            _encode_byte_level
            if can_split and not any(map(_PLAIN_WORD.fullmatch, added))
            else _encode_words
        )
        state.update(
            encode=partial(encode, tokenizer), added=added, may_cut=can_split, cache={}
        )
    data, bounds = subwords.unpack(texts, "u1")
    is_boundary = (
        subwords.word_starts(data, bounds) | subwords.letter_ends(data)
    ) & state["may_cut"]
    # Added tokens can span word boundaries, so texts that contain one are encoded without splitting.
    for added_token in state["added"]:
        for text_idx in pc.indices_nonzero(
            pc.match_substring(texts, added_token)
        ).to_pylist():
            is_boundary[bounds[text_idx] : bounds[text_idx + 1]] = False
    return subwords.unpack(
        subwords.encode_by_word(
            data, bounds, is_boundary, state["encode"], state["cache"]
        )
    )


def _group_into_shards(chunks: Iterable[tuple], shard_tokens: int) -> Iterator[tuple]:
    """Yield document ids, sizes and token ids per shard, flushing after the document that fills the shard."""
    doc_ids, sizes, token_buffer = [], [], bytearray()
    for chunk_doc_ids, chunk_token_ids, bounds in chunks:
        start = 0
        while start < len(chunk_doc_ids):
            remaining_capacity = shard_tokens - len(token_buffer) // 4
            stop = min(
                np.searchsorted(bounds, bounds[start] + remaining_capacity),
                len(chunk_doc_ids),
            )
            doc_ids.append(chunk_doc_ids[start:stop])
            sizes.append(np.diff(bounds[start : stop + 1]))
            token_buffer += chunk_token_ids[bounds[start] : bounds[stop]].data
            if len(token_buffer) // 4 >= shard_tokens:
                yield pa.concat_arrays(doc_ids), np.concatenate(sizes), np.frombuffer(
                    token_buffer, "<u4"
                )
                doc_ids, sizes, token_buffer = [], [], bytearray()
            start = stop
    if token_buffer:
        yield pa.concat_arrays(doc_ids), np.concatenate(sizes), np.frombuffer(
            token_buffer, "<u4"
        )


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer: bytes,
    eos_id: int,
    special_as_text: bool = False,
    shard_tokens: int = SHARD_TOKENS,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Write each ``text`` as token ids followed by ``eos_id``, by ascending ``doc_id``, and return the manifest.

    ``tokenizer`` is a definition for the tokenizers library. Special tokens are not added, but those in a text
    are encoded as their ids unless ``special_as_text`` is set. Tasks access ``folder`` through PyArrow.
    Writing to the same folder again replaces the manifest atomically and deletes no files.

    A null or empty text is written as just ``eos_id``. Texts are never split, so a long one enlarges its shard.
    Duplicate rows are kept. Null ids sort first, and ties on id are broken by a hash of the text.
    Other columns are ignored. Empty input produces an empty manifest.
    """
    if shard_tokens < 1 or block_tokens < 1 or block_tokens % rans.LANES:
        raise ValueError(
            f"Shards need room for a token, and blocks for a multiple of {rans.LANES}"
        )
    spark = docs.sparkSession
    broadcast_state = spark.sparkContext.broadcast(
        {"definition": tokenizer, "special_as_text": special_as_text}
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for chunk in chunk_slices(batch["text"], BATCH_BYTES):
                token_ids, bounds = _token_ids(
                    batch["text"][chunk], broadcast_state.value
                )
                # Copy the document ids so that the batch's text buffers can be freed.
                doc_ids = pa.concat_arrays([batch["doc_id"][chunk]])
                yield doc_ids, np.insert(
                    token_ids, bounds[1:], eos_id
                ), bounds + np.arange(len(bounds))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = 0
        for doc_ids, sizes, token_ids in _group_into_shards(
            tokenize_batches(batches), shard_tokens
        ):
            metadata = write_shard(
                f"{folder}/shards", doc_ids, sizes, token_ids, block_tokens
            )
            position = {
                "first_doc_id": doc_ids[:1],
                "last_doc_id": doc_ids[-1:],
                "start": [start],
            }
            yield pa.record_batch(
                {name: [value] for name, value in metadata.items()} | position
            )
            start += len(token_ids)

    rows = docs.select(
        F.col("doc_id").cast("bigint"), "text", F.xxhash64("text").alias("tie")
    )
    ordered = (
        rows.repartitionByRange("doc_id", "tie")
        .sortWithinPartitions("doc_id", "tie")
        .drop("tie")
    )
    shards = materialise(
        ordered.mapInArrow(write_partition, _SHARD_FIELDS).withColumn(
            "range", F.spark_partition_id()
        )
    )
    # One row per partition, so the unpartitioned window below stays small.
    totals = shards.groupBy("range").agg(F.sum("n_tokens").alias("total"))
    offsets = totals.select(
        "range",
        (F.sum("total").over(Window.orderBy("range")) - F.col("total")).alias("at"),
    )
    manifest = StoredTable(spark, f"{folder}/manifest", _SHARD_FIELDS)
    manifest.replace(
        shards.join(offsets, "range").withColumn("start", F.col("start") + F.col("at"))
    )
    return manifest.read()


def read_token_files(
    spark: SparkSession,
    folder: str,
    start: int = 0,
    stop: int | None = None,
    packed: bool = False,
    tokens_per_split: int = READ_TOKENS,
) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` offset in the stream and ``token_ids``, including the EOS id.

    Returns the documents that begin in ``[start, stop)``, skipping unneeded shards and blocks. Shards are
    decoded in parallel, in splits of ``tokens_per_split`` tokens. If ``packed`` is set, the ids are returned as
    binary (little-endian uint32) instead of an array. A block checksum mismatch fails the job.
    """

    def decode_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, shard_dir = resolve_arrow_path(f"{folder}/shards")
        for split in (row for batch in batches for row in batch.to_pylist()):
            with filesystem.open_input_file(f"{shard_dir}/{split['file']}") as file:
                doc_ids, offsets, ids = Shard(file, split["file"]).documents(
                    split["first"], split["last"]
                )
            for chunk in chunk_slices(ids, BATCH_BYTES):
                flat_ids, bounds = subwords.unpack(ids[chunk], "<i4")
                tokens = (
                    ids[chunk].cast(pa.binary())
                    if packed
                    else pa.ListArray.from_arrays(bounds, flat_ids)
                )
                starts = split["start"] + offsets[chunk]
                yield pa.record_batch(
                    {"doc_id": doc_ids[chunk], "start": starts, "token_ids": tokens}
                )

    shard_ranges = read_table(spark, f"{folder}/manifest", _SHARD_FIELDS).select(
        "file",
        "start",
        F.greatest(start - F.col("start"), F.lit(0)).alias("low"),
        F.least(F.lit(stop).cast("bigint") - F.col("start"), "n_tokens").alias("high"),
    )
    split_starts = F.explode(
        F.sequence("low", F.col("high") - 1, F.lit(tokens_per_split))
    )
    splits = shard_ranges.filter("low < high").withColumn("first", split_starts)
    splits = splits.select(
        "file",
        "start",
        "first",
        F.least(F.col("first") + tokens_per_split, "high").alias("last"),
    )
    schema = (
        f"doc_id bigint, start bigint, token_ids {'binary' if packed else 'array<int>'}"
    )
    return repartition_by_hash(splits, "start", "first").mapInArrow(
        decode_splits, schema
    )
