"""Whole arrays as compressed bytes, for tables that hold one array per row."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_FAST = pa.Codec("zstd", compression_level=1)
_SMALL = pa.Codec("zstd", compression_level=6)


def pack_text(data: bytes | np.ndarray) -> bytes:
    """Text that is stored and shuffled more than once, packed tightly."""
    return _SMALL.compress(data, asbytes=True)


def unpack_text(data: bytes, size: int) -> np.ndarray:
    return np.frombuffer(_SMALL.decompress(data, size, asbytes=True), np.uint8)


def pack(values: np.ndarray) -> bytes:
    """Numbers with their bytes sorted by weight, which compresses well."""
    return _FAST.compress(values.view(np.uint8).reshape(len(values), -1).T.tobytes(), asbytes=True) if len(values) else b""


def unpack(data: bytes, n: int, dtype: type) -> np.ndarray:
    if not n:
        return np.empty(0, dtype)
    size = np.dtype(dtype).itemsize
    parts = np.frombuffer(_FAST.decompress(data, n * size, asbytes=True), np.uint8)
    return np.ascontiguousarray(parts.reshape(size, n).T).reshape(-1).view(dtype)


def pack_sorted(keys: np.ndarray) -> bytes:
    """Rising unsigned numbers, packed as their differences."""
    return pack(np.diff(keys, prepend=keys.dtype.type(0)))


def unpack_sorted(data: bytes, n: int, dtype: type = np.uint64) -> np.ndarray:
    return np.cumsum(unpack(data, n, dtype), dtype=dtype)
