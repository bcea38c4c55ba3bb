"""Elias-Fano sequences, and tries with Elias-Fano encoded levels (Pibiri and Venturini, 2017).

Both are read in place from any buffer, such as a memory-mapped file, and support vectorised
lookups.
"""

from collections.abc import Sequence

import numpy as np

from tillcast.llm.texts import sizes_to_bounds, segment_ids, run_starts

_HEADER_BYTES = 24
# Lookup table: row b lists the positions of the set bits in byte b.
_SET_BITS = np.argsort(
    1 - (np.arange(256)[:, None] >> np.arange(8) & 1), axis=1, kind="stable"
)


def encode(values: np.ndarray) -> bytes:
    """Encode ascending non-negative integers using about 2 + log2(mean gap) bits per value."""
    values = np.ascontiguousarray(values, "<i8")
    count = len(values)
    end = int(values.max(initial=0)) + 1
    low_width = max(0, (end // max(count, 1)).bit_length() - 1)
    low_bits = np.unpackbits(
        values.view(np.uint8).reshape(-1, 8), axis=1, count=low_width, bitorder="little"
    )
    # High parts are unary-coded: a 0 starts each bucket of equal high parts, followed by a 1 per value.
    high_bits = np.zeros(count + (end >> low_width) + 2, bool)
    high_bits[(values >> low_width) + np.arange(1, count + 1)] = True
    parts = (
        np.array([count, low_width, end], "<i8"),
        np.packbits(low_bits, bitorder="little"),
        np.zeros(8, np.uint8),
    )
    return b"".join(
        part.tobytes() for part in (*parts, np.packbits(high_bits, bitorder="little"))
    )


class _BitSelectIndex:
    """A select index that finds the n-th set bit of a bit vector using cumulative per-byte popcounts."""

    def __init__(self, bits: np.ndarray) -> None:
        self.bits = bits
        self.before = sizes_to_bounds(np.bitwise_count(bits))

    def __call__(self, ranks: np.ndarray) -> np.ndarray:
        byte_offsets = self.before.searchsorted(ranks, "right") - 1
        return (
            8 * byte_offsets
            + _SET_BITS[self.bits[byte_offsets], ranks - self.before[byte_offsets]]
        )


class EliasFano:
    """A reader for an Elias-Fano encoded sequence."""

    def __init__(self, buffer: bytes | memoryview) -> None:
        self.count, self.width, self.end = np.frombuffer(buffer, "<i8", 3).tolist()
        low_bytes = -(-self.count * self.width // 8)
        # View a 64-bit word at every byte offset, so any value's low bits can be fetched in a single read.
        self._low_words = np.ndarray(
            low_bytes + 1, "<i8", buffer, _HEADER_BYTES, strides=1
        )
        self._high = np.frombuffer(
            buffer, np.uint8, offset=_HEADER_BYTES + low_bytes + 8
        )
        self._one, self._zero = _BitSelectIndex(self._high), _BitSelectIndex(
            ~self._high
        )

    def _low(self, indices: np.ndarray) -> np.ndarray:
        bit_offsets = indices * self.width
        return (
            self._low_words[bit_offsets >> 3] >> (bit_offsets & 7)
            & (1 << self.width) - 1
        )

    def at(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at the given indices."""
        return (self._one(indices) - indices - 1) << self.width | self._low(indices)

    def decode(self) -> np.ndarray:
        """Decode the full sequence."""
        set_positions = np.flatnonzero(np.unpackbits(self._high, bitorder="little"))
        indices = np.arange(self.count)
        return (set_positions - indices - 1) << self.width | self._low(indices)

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target, and whether it is an exact match."""
        buckets, target_low_bits = np.divmod(
            np.minimum(targets, self.end), 1 << self.width
        )
        left = self._zero(buckets) - buckets
        bucket_end = self._zero(buckets + 1) - buckets - 1
        right = bucket_end.copy()
        active = np.flatnonzero(left < bucket_end)
        while len(active):
            low, high = left[active], right[active]
            middle = (low + high) >> 1
            is_below = self._low(middle) < target_low_bits[active]
            left[active] = low = np.where(is_below, middle + 1, low)
            right[active] = high = np.where(is_below, high, middle)
            active = active[low < high]
        return left, (left < bucket_end) & (self._low(left) == target_low_bits)


def encode_trie(paths: Sequence[np.ndarray]) -> list[bytes]:
    """Encode distinct sorted paths, given as one array of words per level, into two sequences per level.

    The first stores the start offset of each parent's children. The second stores the children's words,
    offset by the previous parent's last value so that the whole level is monotonically increasing.
    """
    sequences = []
    parents = np.zeros(len(paths[0]), np.int64)
    n_parents = 1
    for words in paths:
        is_first_child = np.diff(parents, prepend=-1) != 0
        gaps = np.where(is_first_child, words + 1, np.diff(words, prepend=0))
        is_new_node = gaps != 0
        pointers = sizes_to_bounds(
            np.bincount(parents[is_new_node], minlength=n_parents)
        )
        sequences += [encode(pointers), encode(sizes_to_bounds(gaps[is_new_node]))]
        parents = np.cumsum(is_new_node) - 1
        n_parents = pointers[-1]
    return sequences


class Trie:
    """A reader for an encoded trie. The nodes of each level are numbered from 0 in sorted order."""

    def __init__(self, buffers: Sequence[bytes | memoryview]) -> None:
        self.pointers = [EliasFano(buffer) for buffer in buffers[0::2]]
        self.words = [EliasFano(buffer) for buffer in buffers[1::2]]

    def _children(
        self, level: int, parents: np.ndarray, words: np.ndarray
    ) -> np.ndarray:
        """Look up each word relative to its parent's base value, returning the child node or -1."""
        starts = run_starts(parents)
        run_lengths = np.diff(starts, append=len(parents))
        run_parents = parents[starts]
        child_start = self.pointers[level].at(run_parents)
        child_end = self.pointers[level].at(run_parents + 1)
        base = np.repeat(self.words[level].at(child_start), run_lengths)
        index, is_match = self.words[level].successor(base + words + 1)
        return np.where(
            is_match & (index <= np.repeat(child_end, run_lengths)), index - 1, -1
        )

    def walk(self, paths: Sequence[np.ndarray]) -> list[np.ndarray]:
        """Return each path's node per level, or -1 if missing. Adjacent paths share lookups for common prefixes."""
        nodes = np.zeros(len(paths[0]), np.int64)
        nodes_by_level = []
        for level, words in enumerate(paths):
            starts = np.flatnonzero(
                (np.diff(nodes, prepend=-2) != 0) | (np.diff(words, prepend=0) != 0)
            )
            children = np.full(len(starts), -1)
            has_parent = nodes[starts] >= 0
            children[has_parent] = self._children(
                level, nodes[starts[has_parent]], words[starts[has_parent]]
            )
            nodes = np.repeat(children, np.diff(starts, append=len(words)))
            nodes_by_level.append(nodes)
        return nodes_by_level

    def paths(self) -> list[np.ndarray]:
        """Return all root-to-leaf paths in sorted order, as one array of words per level."""
        paths: list[np.ndarray] = []
        for pointers, words in zip(self.pointers, self.words):
            bounds, values = pointers.decode(), words.decode()
            parents = segment_ids(bounds)
            paths = [
                *(prefix_words[parents] for prefix_words in paths),
                values[1:] - values[bounds[parents]] - 1,
            ]
        return paths
