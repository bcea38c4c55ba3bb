"""NumPy text utilities for Spark tasks: code points, word splitting and word hashing.

Batches are split into chunks of whole texts, so a task's working memory scales with the chunk size or
its longest text, whichever is larger.
"""

import hashlib
import unicodedata
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

BATCH_BYTES = 1 << 22
CHUNK_BYTES = 1 << 18
# Per-row overhead added to each text's size, which also caps the number of rows in a chunk.
_ROW_BYTES = 64
_SPACES = " \t\n\v\f\r"
# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
# Long patterned words, such as Thue-Morse strings, collide under every polynomial hash modulo 2 ** 64.
_POLYNOMIAL_LENGTH = 64


class Words(NamedTuple):
    """Word hashes for a batch of texts. Text ``i`` maps to ``hashes[bounds[i] : bounds[i + 1]]``."""

    hashes: np.ndarray
    bounds: np.ndarray

    def sizes(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.bounds)


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    return np.flatnonzero(
        np.concatenate([[len(values) > 0], values[1:] != values[:-1]])
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finalizer."""
    values = values.astype(np.uint64, copy=False)
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to ``BATCH_BYTES``, unless the session already sets a limit.

    The JVM and the Python worker each hold several batches off-heap, and Spark's default size is large.
    """
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(config_key, None) is None:
        spark.conf.set(config_key, BATCH_BYTES)


def chunk_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Return consecutive slices of about ``chunk_bytes`` each, without splitting any text."""
    sizes = (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + _ROW_BYTES
    )
    starts = run_starts(sizes_to_bounds(sizes)[:-1] // chunk_bytes).tolist()
    return [slice(start, end) for start, end in zip(starts, [*starts[1:], len(texts)])]


def pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks based on the byte size of their ``text`` column."""
    for batch in batches:
        for chunk in chunk_slices(batch["text"]):
            yield batch[chunk]


def map_text_chunks(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    text: Column | str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to ``text`` in chunks using an Arrow UDF. Only that column is sent to Python."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[chunk]) for chunk in chunk_slices(texts, chunk_bytes)]
        )

    return F.arrow_udf(apply_in_chunks, return_type)(text)


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Convert texts to UTF-8 bytes, treating nulls as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def to_strings(texts: pa.Array) -> list[str]:
    """Convert texts to Python strings. Nulls become empty, and malformed bytes become replacement characters."""
    return [text.decode(errors="replace") for text in to_utf8_bytes(texts)]


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points, with a newline on both sides of each text, and the text bounds."""
    decoded = to_strings(texts)
    code_points = np.frombuffer(
        "\n".join(["", *decoded, ""]).encode("utf-32-le"), "<u4"
    )
    return code_points.astype(np.intp), sizes_to_bounds(
        [len(text) + 1 for text in decoded]
    )


def translate(
    code_points: np.ndarray, rule: Callable[[str], int], dtype: type = np.uint32
) -> np.ndarray:
    """Map code points through ``rule``, which is called once for each distinct character."""
    distinct_points = np.flatnonzero(np.bincount(code_points))
    lookup = np.zeros(distinct_points[-1] + 1, dtype)
    lookup[distinct_points] = [
        rule(chr(code_point)) for code_point in distinct_points.tolist()
    ]
    return lookup.take(code_points)


def whitespace_rule(character: str) -> int:
    """Word-splitting rule: split on ASCII whitespace and ignore case."""
    return 0 if character in _SPACES else ord(character.lower()[0]) + 1


def whitespace_ascii_case_rule(character: str) -> int:
    """Word-splitting rule: split on ASCII whitespace and ignore case for ASCII letters only."""
    return whitespace_rule(character) if character.isascii() else ord(character) + 1


def alphanumeric_rule(character: str) -> int:
    """Word-splitting rule: match runs of letters, digits and combining marks, and ignore case."""
    return (
        whitespace_rule(character) if unicodedata.category(character)[0] in "LNM" else 0
    )


def _powers(count: int) -> np.ndarray:
    step = 512
    low = np.cumprod(np.full(step, GOLDEN_RATIO_64, np.uint64))
    high = np.cumprod(np.full(count // step + 1, low[-1]))
    return np.multiply.outer(high, low).ravel()[:count]


def split_words(
    texts: pa.Array, rule: Callable[[str], int], stem_length: int | None = None
) -> Words:
    """Split texts at the characters that ``rule`` maps to zero, and hash each word to 64 bits.

    If ``stem_length`` is set, only the first ``stem_length`` characters of each word are hashed.
    """
    code_points, text_bounds = to_code_points(texts)
    codes = translate(code_points, rule)
    in_word = codes != 0
    starts = np.flatnonzero(in_word[1:] & ~in_word[:-1]) + 1
    if stem_length:
        is_suffix = np.logical_and.reduce(
            [np.roll(in_word, shift + 1) for shift in range(stem_length)]
        )
        codes *= ~is_suffix
    # Compute a polynomial hash over the whole chunk, then rescale each word's sum to be position-independent.
    powers = _powers(len(codes))
    sums = np.add.reduceat(codes * powers, starts) * powers[::-1][starts]
    hashes = mix64(sums * pow(int(powers[-1]), -1, 1 << 64))
    ends = np.append(starts[1:], len(codes))
    for word_idx in np.flatnonzero(ends - starts > _POLYNOMIAL_LENGTH).tolist():
        segment = codes[starts[word_idx] : ends[word_idx]]
        if len(word := segment[segment != 0]) > _POLYNOMIAL_LENGTH:
            hashes[word_idx] = int.from_bytes(
                hashlib.blake2b(word, digest_size=8).digest()
            )
    return Words(hashes, np.searchsorted(starts, text_bounds))
