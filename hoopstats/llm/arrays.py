"""NumPy helpers for segmented integer arrays and for packing them into binary cells.

A segment is the slice ``values[offsets[i]:offsets[i + 1]]``. Shuffling one packed segment per sender and receiver
costs about two bytes per value, compared with twenty for one row per value. When a sender has fewer values than there
are receivers, segments shrink to a single value and cost as much as a row.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

# Cells of at least this size are compressed, then padded to this size, so length alone identifies a compressed cell.
_LONG_CELL_THRESHOLD = 32


def offsets_from_sizes(sizes: np.ndarray) -> np.ndarray:
    """Return the offsets of consecutive segments with the given sizes."""
    return np.cumulative_sum(sizes, dtype=np.int64, include_initial=True)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = offsets_from_sizes(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of integers or booleans. Empty segments sum to 0."""
    return np.diff(offsets_from_sizes(values)[offsets])


def coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of length ``size`` marking the positions covered by any half-open span. Spans may overlap."""
    depth = np.zeros(size + 1, np.int32)
    np.add.at(depth, starts, np.int32(1))
    np.add.at(depth, ends, np.int32(-1))
    return np.cumsum(depth, out=depth)[:-1] > 0


def binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Wrap byte segments in a zero-copy Arrow array."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def bytes_and_offsets(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of an Arrow string array. Nulls are treated as empty."""
    strings = strings.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, strings.offset + len(strings) + 1)[
        strings.offset :
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def pack(values: np.ndarray, offsets: np.ndarray, ascending: bool = False) -> pa.Array:
    """Encode each segment of 64-bit integers as a cell of compressed varints, delta-encoded if ``ascending``."""
    values = values.astype(np.uint64)
    if ascending:
        segment_starts = offsets[:-1][np.diff(offsets) > 0]
        deltas = np.diff(values, prepend=np.uint64(0))
        deltas[segment_starts] = values[segment_starts]
        values = deltas
    sizes = np.ones(len(values), np.uint8)
    for shift in range(7, int(values.max(initial=0)).bit_length(), 7):
        sizes += values >= 1 << shift
    byte_offsets = offsets_from_sizes(sizes)
    data = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while len(values):
        has_more = values > 0x7F
        data[positions] = values.astype(np.uint8) | (has_more.view(np.uint8) << 7)
        values = values[has_more] >> 7
        positions = positions[has_more] + 1
    compress = zstandard.ZstdCompressor(level=1).compress
    cells = _recode_long_cells(
        binary_array(data, byte_offsets[offsets]),
        lambda cell: compress(cell).ljust(_LONG_CELL_THRESHOLD),
    )
    return cells.cast(pa.binary())


def unpack(
    cells: pa.Array | pa.ChunkedArray, ascending: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Decode packed cells into unsigned values and segment offsets."""
    combined = cells.combine_chunks() if isinstance(cells, pa.ChunkedArray) else cells
    data, cell_offsets = bytes_and_offsets(
        _recode_long_cells(combined, zstandard.ZstdDecompressor().decompress)
    )
    byte_offsets = np.flatnonzero(np.insert(data <= 0x7F, 0, True))
    offsets = np.searchsorted(byte_offsets, cell_offsets)
    varint_bytes = data[byte_offsets[:-1]]
    values = (varint_bytes & 0x7F).astype(np.uint64)
    pending = np.flatnonzero(varint_bytes > 0x7F)
    for byte_index in range(1, 10):
        varint_bytes = data[byte_offsets[pending] + byte_index]
        values[pending] |= (varint_bytes & 0x7F).astype(np.uint64) << 7 * byte_index
        pending = pending[varint_bytes > 0x7F]
    if ascending:
        prefix_sums = np.cumulative_sum(values, include_initial=True)
        np.subtract(
            prefix_sums[1:],
            np.repeat(prefix_sums[offsets[:-1]], np.diff(offsets)),
            out=values,
        )
    return values, offsets


def _recode_long_cells(cells: pa.Array, recode: Callable[[bytes], bytes]) -> pa.Array:
    is_long = pc.greater_equal(pc.binary_length(cells), _LONG_CELL_THRESHOLD)
    return pc.replace_with_mask(
        cells,
        is_long,
        pa.array(map(recode, cells.filter(is_long).to_pylist()), cells.type),
    )


class ShardPartitioner:
    """Partition one sender's entries by shard, preserving their order within each shard."""

    def __init__(self, shard_ids: np.ndarray):
        downcast_ids = shard_ids.astype(np.min_scalar_type(shard_ids.max(initial=0)))
        self._order = np.argsort(downcast_ids, kind="stable")
        sorted_ids = downcast_ids[self._order].astype(np.int64)
        shard_starts = np.flatnonzero(np.diff(sorted_ids, prepend=-1))
        self.shards = sorted_ids[shard_starts]
        self._bounds = np.append(shard_starts, len(sorted_ids))

    def each(self, value: int) -> np.ndarray:
        """Repeat ``value`` once per shard in ``shards``."""
        return np.full(len(self.shards), value, np.int64)

    def pack(self, values: np.ndarray, ascending: bool = False) -> pa.Array:
        """Pack the per-entry values into one cell per shard in ``shards``."""
        return pack(values[self._order], self._bounds, ascending)

    def gather(self, responses: pa.Table, name: str) -> np.ndarray:
        """Unpack responses into the original entry order. Each ``shard`` must return one value per entry, in order."""
        values = np.empty(len(self._order), np.uint64)
        values[self._order] = unpack(responses.sort_by("shard")[name])[0]
        return values
