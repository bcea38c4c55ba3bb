"""Subword tokenization with a per-worker cache, so each worker encodes a distinct word roughly once.

Texts are split only at boundaries the tokenizer never merges across, so concatenating the per-word
tokens gives exactly the same result as tokenizing the full text.
"""

import json
import os
import string
from collections.abc import Callable
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa

from tillcast.llm.texts import sizes_to_bounds

# Per-worker cache limits: number of entries and bytes per word. The cache is cleared when full.
CACHED_WORDS = 1 << 20
CACHED_WORD_BYTES = 48
_WORDS_PER_CALL = 2048

# Returns each word's token ids packed as little-endian uint32.
WordEncoder = Callable[[list[bytes]], list[bytes]]

# Byte-level vocabularies map these bytes to themselves and the rest to code points starting at U+0100.
_PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_NON_PRINTABLE = [byte for byte in range(256) if byte not in _PRINTABLE]
BYTE_ALPHABET = "".join(
    chr(byte if byte in _PRINTABLE else 0x100 + _NON_PRINTABLE.index(byte))
    for byte in range(256)
)

_SPACE = ord(" ")
# In UTF-8, every whitespace character starts with one of these bytes.
_MAY_START_SPACE = np.isin(np.arange(256), [*range(_SPACE + 1), 0xC2, 0xE1, 0xE2, 0xE3])
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
_ENDS_LETTERS = ~_IS_LETTER & (np.arange(256) < 128)


def read_tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Read a tokenizer definition from ``folder``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()


def splits_at_words(tokenizer_json: bytes) -> bool:
    """Check that a ``tokenizers`` config uses the ByteLevel regex with no normalizer or prefix space."""
    config = json.loads(tokenizer_json)
    expected = {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}
    return (
        not config["normalizer"]
        and expected.items() <= (config["pre_tokenizer"] or {}).items()
    )


def unpack(values: pa.Array, dtype: str = "<u4") -> tuple[np.ndarray, np.ndarray]:
    """Unpack an Arrow binary array into a flat NumPy array and per-value offsets. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    flat_values = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]].view(dtype)
    return flat_values, (bounds - bounds[0]) // flat_values.itemsize


def pack(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack a flat NumPy array and its offsets into an Arrow binary array. Inverse of ``unpack``."""
    offsets = pa.py_buffer(bounds.astype(np.int64) * values.itemsize)
    return pa.Array.from_buffers(
        pa.large_binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(values)]
    )


def concat_segments(parts: pa.Array, bounds: np.ndarray) -> pa.Array:
    """Concatenate ``parts`` into one binary value per segment defined by ``bounds``."""
    data, part_bounds = unpack(parts, "u1")
    return pack(data, part_bounds[bounds])


def word_starts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return a byte mask of single spaces that are followed by a word in the same text."""
    is_start = data == _SPACE
    is_start[1:] &= data[:-1] != _SPACE
    is_start[:-1] &= ~_MAY_START_SPACE.take(data[1:])
    is_start[bounds[bounds > 0] - 1] = False
    return is_start


def letter_ends(data: np.ndarray) -> np.ndarray:
    """Return a mask of the non-letter ASCII bytes that follow an ASCII letter."""
    is_end = _ENDS_LETTERS.take(data)
    is_end[1:] &= _IS_LETTER.take(data[:-1])
    return is_end


def encode_by_word(
    data: np.ndarray,
    bounds: np.ndarray,
    split_mask: np.ndarray,
    encode: WordEncoder,
    cache: dict[bytes, bytes],
) -> pa.Array:
    """Return each text's packed token ids, splitting before flagged bytes and encoding only cache misses."""
    split_mask = np.append(split_mask, True)
    split_mask[bounds] = True
    splits = np.flatnonzero(split_mask)
    dict_array = pack(data, splits).dictionary_encode()
    words = dict_array.dictionary.to_numpy(zero_copy_only=False).tolist()
    tokens = list(map(cache.get, words))
    for miss_indices in batched(
        [idx for idx, cached in enumerate(tokens) if cached is None], _WORDS_PER_CALL
    ):
        if len(cache) >= CACHED_WORDS:
            cache.clear()
        uncached_words = [words[idx] for idx in miss_indices]
        for idx, word, encoded in zip(
            miss_indices, uncached_words, encode(uncached_words), strict=True
        ):
            tokens[idx] = encoded
            if len(word) <= CACHED_WORD_BYTES:
                cache[word] = encoded
    return concat_segments(
        pa.array(tokens, pa.large_binary()).take(dict_array.indices),
        np.searchsorted(splits, bounds),
    )


def pack_segments(token_ids: np.ndarray, sizes: np.ndarray) -> list[bytes]:
    """Pack consecutive segments of ``token_ids`` into the ``WordEncoder`` output format."""
    return (
        pack(token_ids.astype("<u4"), sizes_to_bounds(sizes))
        .to_numpy(zero_copy_only=False)
        .tolist()
    )
