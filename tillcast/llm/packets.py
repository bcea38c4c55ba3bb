"""Sum values by integer key, shuffling compressed packets instead of one row per key.

Shuffling one row per n-gram would move several times the size of the corpus.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

from tillcast.llm.texts import run_starts

PACKET_COLUMNS = "route int, arrays array<binary>"


def pack(values: np.ndarray) -> bytes:
    """Compress 64-bit integers one byte plane at a time, omitting unused high-order planes."""
    values = np.ascontiguousarray(values, "<i8")
    width = -(-int(values.view("<u8").max(initial=1)).bit_length() // 8)
    planes = values.view(np.uint8).reshape(-1, 8).T[:width]
    header = np.array([len(values), width], "<u4").tobytes()
    return header + b"".join(
        pa.compress(plane.tobytes(), "zstd", asbytes=True) for plane in planes
    )


def unpack(packed: bytes) -> np.ndarray:
    """Decompress the output of ``pack`` into the original integers."""
    count, width = np.frombuffer(packed, "<u4", 2).tolist()
    planes = np.frombuffer(
        pa.decompress(packed[8:], count * width, "zstd"), np.uint8
    ).reshape(width, count)
    values = np.zeros((count, 8), np.uint8)
    for byte_index, plane in enumerate(planes):
        values[:, byte_index] = plane
    return values.view("<i8").ravel()


def to_packets(
    routes: np.ndarray, keys: np.ndarray, *value_arrays: np.ndarray
) -> pa.RecordBatch:
    """Build one ``PACKET_COLUMNS`` row per route. Keys are delta-encoded, so ascending keys compress best."""
    order = np.argsort(
        routes.astype(np.min_scalar_type(routes.max(initial=0))), kind="stable"
    )
    starts = run_starts(routes[order])
    arrays = [
        [
            pack(np.diff(keys[indices], prepend=0)),
            *(pack(values[indices]) for values in value_arrays),
        ]
        for indices in np.split(order, starts)[1:]
    ]
    columns = [
        pa.array(routes[order[starts]], pa.int32()),
        pa.array(arrays, pa.list_(pa.binary())),
    ]
    return pa.record_batch(columns, ["route", "arrays"])


def from_packets(batches: Iterable[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """Decode each packet into its keys and value arrays."""
    for batch in batches:
        for packet in batch["arrays"]:
            key_deltas, *value_arrays = map(unpack, packet.as_py())
            yield [np.cumsum(key_deltas), *value_arrays]


def iter_chunks(
    batches: Iterable[Sequence[np.ndarray]], min_rows: int
) -> Iterator[list[np.ndarray]]:
    """Concatenate batches of parallel arrays into chunks of at least ``min_rows``; the last may be smaller."""
    buffered, n_buffered = [], 0
    for batch in batches:
        buffered.append(batch)
        n_buffered += len(batch[0])
        if n_buffered >= min_rows:
            chunk, buffered, n_buffered = (
                [np.concatenate(arrays) for arrays in zip(*buffered)],
                [],
                0,
            )
            yield chunk
    if buffered:
        yield [np.concatenate(arrays) for arrays in zip(*buffered)]


def sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique keys and the sum of ``values`` for each."""
    order = np.argsort(keys, kind="stable")
    starts = run_starts(keys[order])
    return keys[order[starts]], np.add.reduceat(values[order], starts)


def streaming_sum_by_key(
    batches: Iterable[Sequence[np.ndarray]], chunk_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Apply ``sum_by_key`` to a stream, keeping only per-key totals and about ``chunk_rows`` rows in memory."""
    totals = np.empty(0, np.int64), np.empty(0, np.int64)
    for chunk in iter_chunks(batches, chunk_rows):
        totals = sum_by_key(*map(np.concatenate, zip(totals, chunk)))
    return totals
