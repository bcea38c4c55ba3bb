"""Task-level reader and writer for a single shard file of compressed token ids.

    header    magic, tokens per block, symbol, document and block counts, index size
    crc32     checksum of the header and the index
    index     zlib-compressed: the frequency table, each document's id and length, each block's checkpoint
    blocks    the 32-bit words of every block

All integers are little-endian. A checkpoint stores its block's coder states, size and the crc32 of its token
ids, so any contiguous range of blocks can be fetched in one read, then decoded and verified independently.
"""

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tillcast.llm import rans
from tillcast.llm.subwords import pack
from tillcast.llm.texts import sizes_to_bounds
from tillcast.sources.files import resolve_arrow_path

MAGIC = b"TOKRANS1"
_HEADER = "<8s5Q"
_HEADER_BYTES = struct.calcsize(_HEADER)
_CRC_BYTES = 4
_SYMBOL = np.dtype([("id", "<u4"), ("share", "<u4")])
_DOCUMENT = np.dtype([("id", "<i8"), ("has_id", "?"), ("n_tokens", "<i8")])
_CHECKPOINT = np.dtype(
    [("states", "<u8", rans.LANES), ("n_words", "<u4"), ("crc", "<u4")]
)
# Large enough to amortise NumPy's per-call overhead, and small enough to fit in the CPU cache.
_BLOCKS_PER_BATCH = 128


class CorruptShardError(ValueError):
    """Raised when a shard is truncated or fails an integrity check."""


def _iter_chunks(ids: np.ndarray, size: int) -> Iterator[np.ndarray]:
    return (ids[start : start + size] for start in range(0, len(ids), size))


def _checksum(content: bytes) -> bytes:
    return zlib.crc32(content).to_bytes(_CRC_BYTES, "little")


def write_shard(
    folder: str,
    doc_ids: pa.Array,
    sizes: np.ndarray,
    ids: np.ndarray,
    block_tokens: int,
) -> dict:
    """Write documents of ``sizes`` tokens to a uniquely named shard, so task retries never overwrite a file."""
    n_bins = int(ids.max()) + 1
    stride = _BLOCKS_PER_BATCH * block_tokens
    freqs = rans.normalise_frequencies(
        sum(np.bincount(batch, minlength=n_bins) for batch in _iter_chunks(ids, stride))
    )
    encoded = [
        rans.encode(batch, freqs, block_tokens) for batch in _iter_chunks(ids, stride)
    ]
    checkpoints = np.empty(-(-len(ids) // block_tokens), _CHECKPOINT)
    checkpoints["states"] = np.concatenate([blocks.states for blocks in encoded])
    checkpoints["n_words"] = np.concatenate([blocks.sizes for blocks in encoded])
    checkpoints["crc"] = [
        zlib.crc32(block) for block in _iter_chunks(ids, block_tokens)
    ]
    documents = [
        doc_ids.fill_null(0).to_numpy(),
        doc_ids.is_valid().to_numpy(zero_copy_only=False),
        sizes,
    ]
    sections = [
        np.rec.fromarrays(freqs, _SYMBOL),
        np.rec.fromarrays(documents, _DOCUMENT),
        checkpoints,
    ]
    index = zlib.compress(b"".join(section.tobytes() for section in sections), 1)
    header = struct.pack(_HEADER, MAGIC, block_tokens, *map(len, sections), len(index))

    name, (filesystem, shard_dir) = f"{uuid.uuid4().hex}.rans", resolve_arrow_path(
        folder
    )
    filesystem.create_dir(shard_dir)
    with filesystem.open_output_stream(f"{shard_dir}/{name}") as file:
        file.write(header + _checksum(header + index) + index)
        for blocks in encoded:
            file.write(blocks.words.astype("<u4").tobytes())
        return {
            "file": name,
            "n_documents": len(sizes),
            "n_tokens": len(ids),
            "n_bytes": file.tell(),
        }


class Shard:
    """Shard reader that loads the header and index up front and reads blocks on demand."""

    def __init__(self, file: pa.NativeFile, name: str) -> None:
        self.file, self.name = file, name
        header = self._read(0, _HEADER_BYTES)
        index_start = _HEADER_BYTES + _CRC_BYTES
        magic, self.block_tokens, *counts, index_bytes = struct.unpack(_HEADER, header)
        index = self._read(index_start, index_bytes)
        if magic != MAGIC or self._read(_HEADER_BYTES, _CRC_BYTES) != _checksum(
            header + index
        ):
            raise CorruptShardError(f"The index of {name} fails its checksum")
        index_dtype = np.dtype(
            [
                ("", dtype, (n,))
                for dtype, n in zip((_SYMBOL, _DOCUMENT, _CHECKPOINT), counts)
            ]
        )
        symbols, self.listed, self.checkpoints = np.frombuffer(
            zlib.decompress(index), index_dtype
        )[0]
        self.table = rans.Frequencies(symbols["id"].copy(), symbols["share"].copy())
        self.offsets = (
            index_start + index_bytes + 4 * sizes_to_bounds(self.checkpoints["n_words"])
        )
        self.bounds = sizes_to_bounds(self.listed["n_tokens"])

    def _read(self, offset: int, size: int) -> bytes:
        if offset + size > self.file.size():
            raise CorruptShardError(f"{self.name} is cut off")
        return self.file.read_at(size, offset)

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at shard offsets ``[start, stop)``, reading only the blocks that contain them."""
        first = start // self.block_tokens
        last = -(-stop // self.block_tokens)
        base_offset = first * self.block_tokens
        checkpoints = self.checkpoints[first:last]
        words = np.frombuffer(
            self._read(self.offsets[first], self.offsets[last] - self.offsets[first]),
            "<u4",
        )
        blocks = rans.Blocks(checkpoints["states"], checkpoints["n_words"], words)
        n_tokens = min(last * self.block_tokens, self.bounds[-1]) - base_offset
        ids = rans.decode(blocks, self.table, self.block_tokens, n_tokens)
        for block_idx, (block, crc) in enumerate(
            zip(_iter_chunks(ids, self.block_tokens), checkpoints["crc"]), first
        ):
            if zlib.crc32(block) != crc:
                raise CorruptShardError(
                    f"Block {block_idx} of {self.name} fails its checksum"
                )
        return ids[start - base_offset : stop - base_offset]

    def documents(self, start: int, stop: int) -> tuple[pa.Array, np.ndarray, pa.Array]:
        """Return the ids, start offsets and packed tokens of the documents that begin in ``[start, stop)``."""
        first, last = np.searchsorted(self.bounds[:-1], [start, stop])
        entries = self.listed[first:last]
        bounds = self.bounds[first : last + 1]
        ids = self.tokens(bounds[0], bounds[-1]) if first < last else np.empty(0, "<u4")
        return (
            pa.array(entries["id"].copy(), mask=~entries["has_id"]),
            bounds[:-1],
            pack(ids, bounds - bounds[0]),
        )
