"""Conversions between NumPy arrays and Arrow columns for tasks that process batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

SHUFFLE_BLOCK_SCHEMA = "address long, parcel binary"

CONCAT_TARGET_BYTES = 12 << 20


def _make_binary_array(data: np.ndarray, end_offsets: np.ndarray) -> pa.Array:
    offsets = np.append(0, end_offsets).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))]
    return pa.Array.from_buffers(pa.binary(), len(end_offsets), buffers)


def pack_rows(matrix: np.ndarray) -> pa.Array:
    """Pack each row of ``matrix`` into one binary value."""
    return _make_binary_array(
        matrix, np.arange(1, len(matrix) + 1) * matrix.shape[1] * matrix.itemsize
    )


def pack_by_key(records: np.ndarray, keys: np.ndarray) -> pa.RecordBatch:
    """Return one row per key, with the key in ``address`` and its packed records in ``parcel``.

    Shuffling a few large values is much faster than shuffling many small rows.
    """
    order = np.argsort(keys, kind="stable")
    unique_keys, counts = np.unique(keys, return_counts=True)
    packed = _make_binary_array(
        records.take(order), np.cumsum(counts) * records.itemsize
    )
    return pa.record_batch({"address": unique_keys.astype(np.int64), "parcel": packed})


def pack_groups(
    records: np.ndarray, indices_by_key: dict[int, np.ndarray]
) -> pa.RecordBatch:
    """Pack records like :func:`pack_by_key`, using precomputed record indices for each key."""
    group_indices = list(indices_by_key.values())
    end_offsets = np.cumsum(list(map(len, group_indices))) * records.itemsize
    packed = _make_binary_array(
        records.take(np.concatenate(group_indices)), end_offsets
    )
    return pa.record_batch(
        {"address": np.fromiter(indices_by_key, np.int64), "parcel": packed}
    )


def concat_blocks(
    batches: Iterable[pa.RecordBatch], dtype: np.dtype
) -> Iterator[np.ndarray]:
    """Yield the records of a binary ``block`` column in arrays of about ``CONCAT_TARGET_BYTES``."""
    buffer = bytearray()
    for block in (block for batch in batches for block in batch["block"]):
        buffer += block.as_buffer()
        if len(buffer) >= CONCAT_TARGET_BYTES:
            yield np.frombuffer(buffer, dtype)
            buffer = bytearray()
    if buffer:
        yield np.frombuffer(buffer, dtype)


def unpack_binary(packed: pa.Array | pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    """Unpack binary rows or record groups into one flat array."""
    return np.frombuffer(b"".join(packed.to_numpy(zero_copy_only=False)), dtype)


def view_binary_value(packed: pa.Array, index: int, dtype: np.dtype) -> np.ndarray:
    """Return a zero-copy view of one binary value. Regular indexing would copy it."""
    _, offsets_buffer, data_buffer = packed.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64 if packed.type == pa.large_binary() else np.int32
    )
    start, stop = offsets[packed.offset + index :][:2].tolist()
    return np.frombuffer(data_buffer[start:stop], dtype)


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert ``matrix`` to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
