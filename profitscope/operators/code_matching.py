"""Registered project codes that mistyped ones were most likely meant to be.

Two codes within two edits of each other become equal once at most two characters are deleted
from each. So both sides are indexed by the hashes of all they can become, and only codes that
share a hash are compared: no pair without a chance is ever formed. The number of deletions
grows with the square of a code's length, so long codes are indexed by thirds instead: two
edits leave at least one third as it was, moved by at most two characters.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from profitscope.sources.checkpoints import materialise

# Keys are made on executors, which need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MOST_EDITS = 2
#: Registered codes up to this length are indexed by deletions, longer ones by thirds.
SHORT = 40
#: Codes that one task turns into keys, some 150 each.
CODES_PER_TASK = 20_000


def _deleted(texts: list[str], size: int, edits: int) -> np.ndarray:
    """A row for each of ``texts``, all of ``size`` characters: hashes of it without any ``edits`` characters or fewer.

    A text's hash is the sum of its characters' values, each times a power of one odd number that its place sets.
    So sums up to each place, with the powers as they are and moved by one and two places, give all hashes.
    """
    signs = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(len(texts), size).astype(np.uint64)
    signs = (signs + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    signs ^= signs >> np.uint64(32)
    powers = np.cumprod(np.full(size + 2, 0xD6E8FEB86659FD93, np.uint64))
    sums = np.zeros((3, len(texts), size + 1), np.uint64)
    for moved in range(3):
        np.cumsum(signs * powers[2 - moved : 2 - moved + size], axis=1, out=sums[moved, :, 1:])
    at = np.arange(size)
    found = [sums[0, :, -1:], sums[0, :, at].T + sums[1, :, -1:] - sums[1, :, at + 1].T]
    if edits == 2:
        first, second = np.triu_indices(size, 1)
        found.append(sums[0][:, first] + sums[1][:, second] - sums[1][:, first + 1] + sums[2, :, -1:] - sums[2][:, second + 1])
    return np.concatenate(found, axis=1).view(np.int64)


def _deletion_keys(code: Column, edits: int) -> Column:
    """Hashes of ``code`` without any ``edits`` characters or fewer, each once."""

    @F.pandas_udf("array<long>")
    def keys(codes: pd.Series) -> pd.Series:
        found = pd.Series(index=codes.index, dtype=object)
        for size, some in codes.groupby(codes.str.len()):
            found[some.index] = pd.Series([np.unique(row) for row in _deleted(some.tolist(), size, edits)], some.index)
        return found

    return keys(code)


def _third_key(code: Column, size: Column, third: int, shift: int = 0) -> Column:
    """Hash of what ``code`` has where the given third of a code with ``size`` characters would be."""
    start, end = (F.floor(size * F.lit(k) / F.lit(3)).cast("int") for k in (third, third + 1))
    return F.xxhash64(size, F.lit(third), F.substr(code, start + 1 + shift, end - start))


def _spread(codes: DataFrame) -> DataFrame:
    """``codes`` over as many tasks as their keys need; the codes alone would fit in few."""
    return codes.repartition(codes.count() // CODES_PER_TASK + 1)


def _pairs(codes: DataFrame, registered: DataFrame, edits: int) -> DataFrame:
    """(code, candidate, distance) of all pairs that are ``edits`` or fewer edits apart; columns ``code`` and ``candidate``."""
    code, candidate = F.col("code"), F.col("candidate")
    size, shifts = F.char_length(code), range(-edits, edits + 1)
    moved = F.array(*[_third_key(code, size + longer, third, shift) for longer in shifts for third in range(3) for shift in shifts])
    thirds = F.array(*[_third_key(candidate, F.char_length(candidate), third) for third in range(3)])
    found = []
    for asked, held in (
        (codes.where(size <= SHORT + edits).select("code", F.explode(_deletion_keys(code, edits)).alias("key")),
         registered.where(F.char_length("candidate") <= SHORT).select("candidate", F.explode(_deletion_keys(candidate, edits)).alias("key"))),
        (codes.where(size > SHORT - edits).select("code", F.explode(F.array_distinct(moved)).alias("key")),
         registered.where(F.char_length("candidate") > SHORT).select("candidate", F.explode(thirds).alias("key"))),
    ):
        # Spark takes exploded rows for as few as their codes, so left alone it would collect them for a broadcast.
        close = asked.join(held.hint("merge"), "key").select("code", "candidate", F.levenshtein("code", "candidate", edits).alias("distance"))
        found.append(close.where("distance >= 0"))
    return found[0].unionByName(found[1]).distinct()


def nearest_codes(codes: DataFrame, registered: DataFrame) -> DataFrame:
    """(project_code, distance, num_candidates, suggested_code) for each of the distinct codes in ``codes``.

    ``distance`` is the least number of characters to insert, delete or replace that leads to a registered code,
    if that is 1 or 2; ``suggested_code`` is the only one at that distance, NULL if there are several. Codes one edit
    away are looked for first, as most slips are; only the others are looked up at two.
    """
    asked = _spread(materialise(codes.select(F.col("project_code").alias("code"))))
    held = _spread(materialise(registered.where("project_code is not null").select(F.col("project_code").alias("candidate")).distinct()))
    matched = []
    for edits in range(1, MOST_EDITS + 1):
        pairs = _pairs(asked, held, edits).where(F.col("distance") == edits)
        matched.append(materialise(pairs.groupBy("code").agg(
            F.lit(edits).alias("distance"), F.count(F.lit(1)).alias("num_candidates"), F.min("candidate").alias("first"))))
        asked = asked.join(matched[-1], "code", "left_anti")
    every = asked.select("code", F.lit(None).cast("int").alias("distance"), F.lit(0).cast("long").alias("num_candidates"), F.lit(None).cast("string").alias("first"))
    for some in matched:
        every = every.unionByName(some)
    suggested = F.when(F.col("num_candidates") == 1, F.col("first"))
    return every.select(F.col("code").alias("project_code"), "distance", "num_candidates", suggested.alias("suggested_code"))


def mistyped_codes(ts: DataFrame, *registers: DataFrame) -> DataFrame:
    """Rows and hours of every code in the clean timesheet that no register holds, with the code it was likely meant to be."""
    registered = registers[0].select("project_code")
    for other in registers[1:]:
        registered = registered.unionByName(other.select("project_code"))
    booked = ts.where("project_code is not null").groupBy("project_code").agg(
        F.count(F.lit(1)).alias("num_rows"), F.sum("hours").alias("total_hours"))
    unknown = materialise(booked.join(registered, "project_code", "left_anti"))
    return unknown.join(nearest_codes(unknown, registered), "project_code")
