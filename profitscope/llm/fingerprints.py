"""Document fingerprints from prefix polynomial hashes.

The hashes of all prefixes of a text, modulo a prime and for two bases, answer
whether any two spans are equal in constant time. From them come the
fingerprint (the least hash of each of 64 classes of spans) and, by binary
search, how far two texts agree from any two positions on.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from profitscope.llm.text_arrays import blocks, mixed, text_bytes

#: The Mersenne prime 2^31 - 1: sums of residues and products of two stay within 64 bits.
PRIME = (1 << 31) - 1
BASES = (1_103_515_245, 742_938_285)
SPAN = 16
CLASSES = 64
#: Texts of fewer bytes also count every short span: few long ones would outlive an edit.
SHORT_TEXT, SHORT_SPAN = 512, 3
_P, _SHIFT = np.uint64(PRIME), np.uint64(31)
_powers: dict[int, np.ndarray] = {}


def _reduced(x: np.ndarray) -> np.ndarray:
    """Residues of values below 2^63."""
    x = (x & _P) + (x >> _SHIFT)
    x = (x & _P) + (x >> _SHIFT)
    return np.where(x >= _P, x - _P, x)


def _powers_of(base: int, n: int) -> np.ndarray:
    """The first n powers of ``base`` modulo the prime."""
    table = _powers.get(base, np.ones(1, np.uint64))
    while len(table) < n:
        table = np.concatenate([table, _reduced(table * np.uint64(pow(base, len(table), PRIME)))])
    _powers[base] = table
    return table[:n]


@dataclass(frozen=True)
class PrefixHashes:
    """Prefix sums over an array of bytes, one for each base."""

    sums: list[np.ndarray]

    @staticmethod
    def of(data: np.ndarray) -> PrefixHashes:
        values = data.astype(np.uint64) + np.uint64(1)
        sums = []
        for base in BASES:
            total = np.zeros(len(data) + 1, np.uint64)
            np.cumsum(_reduced(values * _powers_of(base, len(data))), out=total[1:])
            sums.append(total)
        return PrefixHashes(sums)

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """62-bit hashes of spans; equal spans have equal ones wherever they lie."""
        found = np.zeros(len(starts), np.uint64)
        for base, total in zip(BASES, self.sums, strict=True):
            inverse = _powers_of(pow(base, -1, PRIME), len(total))
            found = (found << _SHIFT) | _reduced(_reduced(total[ends] - total[starts]) * inverse[starts])
        return found


def common_extensions(one: PrefixHashes, i: np.ndarray, other: PrefixHashes, j: np.ndarray, most: np.ndarray) -> np.ndarray:
    """For each k, how many bytes agree from i[k] in one array and j[k] in the other on, up to most[k]."""
    low, high = np.zeros(len(i), np.int64), most.astype(np.int64)
    while (low < high).any():
        middle = (low + high + 1) // 2
        same = one.spans(i, i + middle) == other.spans(j, j + middle)
        low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
    return low


def _sketches(texts: pa.Array) -> np.ndarray:
    """Per text the least hash (16 bits, never 0) of each class of its spans; 0 for a class without any."""
    data, offsets = text_bytes(texts)
    hashes = PrefixHashes.of(data)
    owner_ends = np.repeat(offsets[1:], np.diff(offsets))
    after = np.append(data[1:], data[:1])
    # Spans begin where the two bytes there say so: equal passages choose the same spans, in any script.
    chosen = (data * np.uint8(37) + after * np.uint8(101)) < 64
    starts = np.flatnonzero(chosen & (np.arange(len(data)) + SPAN <= owner_ends))
    sizes = np.diff(offsets)
    short = np.flatnonzero(np.repeat(sizes < SHORT_TEXT, sizes) & (np.arange(len(data)) + SHORT_SPAN <= owner_ends))
    lengths = np.repeat([SPAN, SHORT_SPAN], [len(starts), len(short)])
    starts = np.concatenate([starts, short])
    owner = np.searchsorted(offsets, starts, "right") - 1
    rest = np.flatnonzero(np.bincount(owner, minlength=len(texts)) == 0)  # these texts are one span each
    owner = np.concatenate([owner, rest])
    found = mixed(hashes.spans(np.concatenate([starts, offsets[rest]]), np.concatenate([starts + lengths, offsets[rest + 1]])))
    sketch = np.full((len(texts), CLASSES), np.iinfo(np.uint64).max, np.uint64)
    np.minimum.at(sketch.reshape(-1), owner * CLASSES + (found >> np.uint64(58)).astype(np.int64), found & np.uint64((1 << 58) - 1))
    return np.where(sketch == np.iinfo(np.uint64).max, 0, (mixed(sketch) & np.uint64(0xFFFF)) | np.uint64(1)).astype(">u2")


def fingerprint(text: str) -> Column:
    """The fingerprint of a whole text: 256 hexadecimal digits. Equal texts have equal ones; null counts as empty."""

    def sketched(texts: pa.Array) -> pa.Array:
        return pa.array([row.tobytes().hex() for block in blocks(texts) for row in _sketches(block)], pa.string())

    return F.arrow_udf(sketched, "string")(F.col(text))


def likeness(one: str, other: str) -> Column:
    """The share of spans that two fingerprinted texts have in common, estimated from 0 to 1."""

    def compared(one: pa.Array, other: pa.Array) -> pa.Array:
        a, b = (np.frombuffer(text_bytes(x)[0].tobytes(), "S4").reshape(-1, CLASSES) for x in (one, other))
        either = (a != b"0000") | (b != b"0000")
        overlap = ((a == b) & either).sum(axis=1) / np.maximum(either.sum(axis=1), 1)
        return pa.array(2 * overlap / (1 + overlap))

    return F.arrow_udf(compared, "double")(F.col(one), F.col(other))


def common_prefix(one: str, other: str) -> Column:
    """How many bytes two whole texts share from their start (long), by binary search over prefix hashes."""

    def searched(one: pa.Array, other: pa.Array) -> pa.Array:
        found, done = [np.zeros(0, np.int64)], 0
        for block in blocks(one):
            (a, i), (b, j) = text_bytes(block), text_bytes(other.slice(done, len(block)))
            done += len(block)
            found.append(common_extensions(PrefixHashes.of(a), i[:-1], PrefixHashes.of(b), j[:-1], np.minimum(np.diff(i), np.diff(j))))
        return pa.array(np.concatenate(found))

    return F.arrow_udf(searched, "long")(F.col(one), F.col(other))
