"""Helpers shared by the corpus operators: reading tables, text buffers, packed columns."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def shuffle_slots(spark: SparkSession) -> int:
    """Number of slots that packed rows are dealt to: one for each shuffle partition.

    It grows with ``spark.sql.shuffle.partitions``, which is sized to the input (some
    10 to 30 MB for each), so that one slot stays small.  An odd number spreads
    regular ids evenly.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions")) | 1


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its texts; null is empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), offsets


def pack(values: np.ndarray, width: int | None = None) -> bytes:
    """Integers as compressed byte planes, of their ``width`` low bytes only."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize)
    return zstandard.compress(np.ascontiguousarray(planes[:, :width].T).tobytes(), 1)


def unpack(data: bytes, dtype: type, width: int | None = None) -> np.ndarray:
    size = np.dtype(dtype).itemsize
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(width or size, -1)
    out = np.zeros((planes.shape[1], size), np.uint8)
    out[:, :planes.shape[0]] = planes.T
    return out.view(dtype).ravel()


def by_slot(slots: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each slot that occurs, with the positions of its rows in their order."""
    order = np.argsort(slots, kind="stable")
    ordered = slots[order]
    starts = group_starts(ordered)
    for start, end in zip(starts, np.r_[starts, len(slots)][1:], strict=True):
        yield int(ordered[start]), order[start:end]


def group_starts(*keys: np.ndarray) -> np.ndarray:
    """Start of each run of equal rows in columns of the same length."""
    if not len(keys[0]):
        return np.zeros(0, np.int64)
    new = np.zeros(len(keys[0]), bool)
    new[0] = True
    for key in keys:
        new[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(new)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All integers of the ranges ``[start, start + length)``, one range after the other."""
    total = int(lengths.sum())
    before = np.cumsum(lengths) - lengths
    return np.arange(total) + np.repeat(starts - before, lengths)


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random word for each byte, and the powers of an odd base and of its inverse."""
    base = 0x9E3779B97F4A7C15
    up, down = np.full(n, base, np.uint64), np.full(n, pow(base, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.random.default_rng(1).integers(1, 1 << 63, 256, dtype=np.uint64), np.cumprod(up), np.cumprod(down)


def hash_sums(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums that hash any part of ``data``: ``(sums[end] - sums[start]) * down[start]``.

    Equal parts have equal hashes, wherever they lie.
    """
    words, up, down = _powers(max(1 << 21, 1 << len(data).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(words[data] * up[:len(data)], out=sums[1:])
    return sums, down


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit hashes over all their bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))
