"""Static range asymmetric numeral systems (rANS; Duda, 2013) with interleaved states (Giesen, 2014).

Symbols are encoded in independent blocks that share one frequency table. Within a block they are
assigned round-robin to ``LANES`` 64-bit states, which emit 32-bit words into a single stream. Each
step is vectorised with NumPy across all lanes of all input blocks.
"""

from typing import NamedTuple

import numpy as np

from tillcast.llm.texts import sizes_to_bounds

LANES = 32
# The frequencies in a table sum to 2 ** PRECISION.
PRECISION = 20
_TOTAL = 1 << PRECISION
_MIN_STATE = 1 << 32


class Frequencies(NamedTuple):
    """Frequency table: observed symbols in ascending order, with frequencies summing to ``2 ** PRECISION``."""

    symbols: np.ndarray
    shares: np.ndarray


class Blocks(NamedTuple):
    """Encoded blocks: initial decoder states and word count per block, and the concatenated word stream."""

    states: np.ndarray
    sizes: np.ndarray
    words: np.ndarray


def normalise_frequencies(counts: np.ndarray) -> Frequencies:
    """Scale counts, indexed by symbol, to sum to ``2 ** PRECISION``, giving each observed symbol at least 1."""
    symbols = np.flatnonzero(counts)
    if not 0 < len(symbols) <= _TOTAL:
        raise ValueError(
            f"A frequency table holds 1 to {_TOTAL} symbols, not {len(symbols)}"
        )
    freqs = 1 + counts[symbols] * (_TOTAL - len(symbols)) // counts.sum()
    freqs[freqs.argmax()] += _TOTAL - freqs.sum()
    return Frequencies(symbols, freqs)


def encode(symbols: np.ndarray, table: Frequencies, block_size: int) -> Blocks:
    """Encode symbols in blocks of ``block_size``, a multiple of ``LANES``. The last block may be shorter."""
    n_blocks = -(-len(symbols) // block_size)
    n_steps = -(-min(len(symbols), block_size) // LANES)
    # Pad the last block with a symbol of probability one, which leaves the state unchanged.
    pad_symbol = int(table.symbols[-1]) + 1
    freqs = np.full(pad_symbol + 1, _TOTAL, np.uint64)
    cum_freqs = np.zeros(pad_symbol + 1, np.uint64)
    freqs[table.symbols], cum_freqs[table.symbols] = (
        table.shares,
        sizes_to_bounds(table.shares)[:-1],
    )
    interleaved = np.full((n_blocks, n_steps, LANES), pad_symbol, np.uint32)
    interleaved.ravel()[: len(symbols)] = symbols

    states = np.full((n_blocks, LANES), _MIN_STATE, np.uint64)
    words = np.empty_like(interleaved)
    is_emitted = np.empty(interleaved.shape, bool)
    for step in reversed(range(n_steps)):
        step_symbols = interleaved[:, step].astype(np.intp)
        step_freqs = freqs.take(step_symbols)
        needs_renorm = states >> 64 - PRECISION >= step_freqs
        words[:, step], is_emitted[:, step] = states, needs_renorm
        quotients, remainders = np.divmod(
            states >> needs_renorm * np.uint64(32), step_freqs
        )
        states = (quotients << PRECISION) + remainders + cum_freqs.take(step_symbols)
    return Blocks(states, np.count_nonzero(is_emitted, axis=(1, 2)), words[is_emitted])


def decode(
    blocks: Blocks, table: Frequencies, block_size: int, count: int
) -> np.ndarray:
    """Decode the first ``count`` symbols from consecutive blocks.

    Corrupt blocks produce incorrect symbols rather than raising an error.
    """
    n_steps = -(-min(count, block_size) // LANES)
    slot_to_entry = np.repeat(
        np.arange(len(table.shares), dtype=np.uint32), table.shares
    )
    freqs = table.shares.astype(np.uint64)
    cum_freqs = sizes_to_bounds(table.shares).astype(np.uint64)
    words = np.append(blocks.words, np.uint32(0))
    read_offsets = sizes_to_bounds(blocks.sizes)[:-1]

    states = blocks.states.astype(np.uint64).ravel()
    symbols = np.empty((len(read_offsets), n_steps, LANES), "<u4")
    for step in range(n_steps):
        slots = states & _TOTAL - 1
        entries = slot_to_entry.take(slots.view(np.int64)).astype(np.intp)
        symbols[:, step] = table.symbols.take(entries).reshape(-1, LANES)
        states = (
            freqs.take(entries) * (states >> PRECISION)
            + slots
            - cum_freqs.take(entries)
        )
        renorm_lanes = np.flatnonzero(states < _MIN_STATE)
        read_counts = np.bincount(renorm_lanes // LANES, minlength=len(read_offsets))
        read_offsets = read_offsets + read_counts
        word_indices = np.arange(len(renorm_lanes)) + np.repeat(
            read_offsets - np.cumsum(read_counts), read_counts
        )
        states[renorm_lanes] = states[renorm_lanes] << 32 | words.take(
            word_indices, mode="clip"
        )
    return symbols.ravel()[:count]
