"""Arrow string columns as NumPy arrays, and the word, line and span hashes built on them.

A batch of texts is one array of UTF-8 bytes with the offsets of its texts, so
every measure below costs a few array passes whatever the number of texts.
"""

from __future__ import annotations

import ctypes

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: ASCII space and the controls 09-0D separate words; every other byte belongs to one.
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[32, *range(9, 14)]] = True

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and the n + 1 offsets between them; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, width)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def _return_memory() -> None:
    """Give freed memory back to the system, where its C library can: idle workers then hold little."""
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)
    pa.default_memory_pool().release_unused()


def blocks(texts: pa.Array, limit: int = 1 << 20):
    """Slices of ``texts`` of about ``limit`` bytes, so that arrays over their bytes stay small.

    A longer text makes a slice of its own.
    """
    _, offsets = text_bytes(texts)
    start = 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1)
        yield texts.slice(start, stop - start)
        start = stop
    _return_memory()


def in_blocks(measure, texts: pa.Array) -> list[np.ndarray]:
    """``measure`` of each block, whose arrays (one value a text) are joined again."""
    parts = [measure(block) for block in blocks(texts)] or [measure(texts)]
    return [np.concatenate(column) for column in zip(*parts, strict=True)]


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of true bytes; a run never crosses a text's end."""
    edge = np.ones(len(inside) + 1, bool)
    edge[1:-1] = ~inside[:-1]
    edge[offsets[:-1]] = True
    starts = np.flatnonzero(inside & edge[:-1])
    edge[1:-1] = ~inside[1:]
    edge[0] = False
    edge[offsets] = True
    return starts, np.flatnonzero(inside & edge[1:]) + 1


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and the n + 1 word numbers at which the texts begin."""
    starts, ends = runs(~IS_SPACE[data], offsets)
    return starts, ends, np.searchsorted(starts, offsets)


def lines(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """As ``words``, for the non-empty pieces between line feeds."""
    starts, ends = runs(data != 10, offsets)
    return starts, ends, np.searchsorted(starts, offsets)


def span_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between consecutive ``bounds``."""
    total = np.zeros(len(values) + 1, np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


def _powers_up_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        for k, base in enumerate((int(_BASE), pow(int(_BASE), -1, 1 << 64))):
            table = np.full(max(n, 1 << 16), base, np.uint64)
            table[0] = 1
            _powers[k] = np.cumprod(table, dtype=np.uint64)
    return _powers[0], _powers[1]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte spans from one prefix sum; equal spans have equal hashes."""
    up, down = _powers_up_to(len(data) + 1)
    prefix = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[: len(data)], out=prefix[1:], dtype=np.uint64)
    return mixed((prefix[ends] - prefix[starts]) * down[starts])


def gram_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """``span_hashes`` of the ``size`` bytes from every position on."""
    up, down = _powers_up_to(len(data) + 1)
    prefix = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[: len(data)], out=prefix[1:], dtype=np.uint64)
    return mixed((prefix[size:] - prefix[:-size]) * down[: max(len(data) - size + 1, 0)])


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of several spans, one span after the other."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)
