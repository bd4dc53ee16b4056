"""Near-duplicate groups by SimHash, with pivot distance tables as the pair filter.

Fingerprints within two bits of each other agree in at least six of their eight
bytes, so pairs are looked for among distinct fingerprints that share six
given bytes: such a group has at most 65,536 members at any input size. There,
the Hamming distances to a set of pivots, computed once a fingerprint, discard
a pair as soon as one coordinate differs by more than two; survivors are
verified bit by bit. Links become groups by repeated star contraction.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from profitscope.llm.tables import documents, with_plain_names
from profitscope.llm.text_arrays import blocks, text_bytes
from profitscope.sources.checkpoints import materialise

WORDS = 3
MAX_BITS = 2
#: Reference fingerprints: hashes of their own numbers.
PIVOTS = np.array([xxhash.xxh64_intdigest(str(k)) for k in range(16)], np.uint64)


def _majority(hashes: list[int]) -> int:
    """The bits that are set in over half of the hashes."""
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = np.array(hashes[at : at + (1 << 16)], "<u8")
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def simhash(text: bytes, n_words: int = WORDS) -> int:
    """The 64-bit SimHash of a UTF-8 text over shingles of ``n_words`` words, A-Z in lower case.

    A text with fewer words is one shingle; one without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    starts, at = [], 0
    for word in words:
        starts.append(at)
        at += len(word) + 1
    ends = [*starts[n_words:], at]
    digest = xxhash.xxh64_intdigest
    return _majority([digest(joined[a : b - 1], 42) for a, b in zip(starts, ends, strict=False)])


def fingerprint(text: str = "text", n_words: int = WORDS) -> Column:
    """The SimHash of a whole text as a (signed) long; null counts as empty."""

    def hashed(texts: pa.Array) -> pa.Array:
        found = []
        for block in blocks(texts):
            data, offsets = text_bytes(block)
            raw = data.tobytes()
            found += [simhash(raw[a:b], n_words) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        return pa.array(np.array(found, np.uint64).view(np.int64))

    return F.arrow_udf(hashed, "long")(F.col(text))


def _linked(prints: np.ndarray, pivot_table: np.ndarray, one: np.ndarray, other: np.ndarray, max_bits: int) -> np.ndarray:
    """Which pairs (positions ``one`` and ``other``) are within ``max_bits``: pivot filter first, then verification."""
    close = np.ones(len(one), bool)
    for column in pivot_table.T:
        close[close] = np.abs(column[one[close]] - column[other[close]]) <= max_bits
    close[close] = np.bitwise_count(prints[one[close]] ^ prints[other[close]]) <= max_bits
    return close


def _spanning_links(prints: np.ndarray, sizes: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect, within each group of fingerprints, all that a chain of close pairs connects."""
    pivot_table = np.bitwise_count(prints[:, None] ^ PIVOTS).astype(np.int8)
    starts = np.cumsum(sizes) - sizes
    pairs = starts[sizes == 2]
    found = pairs[_linked(prints, pivot_table, pairs, pairs + 1, max_bits)]
    one, other = [found], [found + 1]
    for start, size in zip(starts[sizes > 2], sizes[sizes > 2], strict=True):
        left = np.arange(start, start + size)
        while len(left) > 1:  # walk one component after the other, each member once
            front, left = [left[0]], left[1:]
            while front and len(left):
                at = front.pop()
                near = _linked(prints, pivot_table, np.full(len(left), at), left, max_bits)
                new = left[near]
                one.append(np.full(len(new), at))
                other.append(new)
                front.extend(new)
                left = left[~near]
    return prints[np.concatenate(one)], prints[np.concatenate(other)]


def links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) between the distinct fingerprints in column ``fp``, enough to connect every group.

    Exact for up to two differing bits, which touch at most two bytes.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("blocks of six shared bytes find pairs of up to two differing bits")
    full = (1 << 64) - 1
    masks = []
    for low, high in combinations(range(8), 2):
        mask = full ^ (0xFF << 8 * low) ^ (0xFF << 8 * high)
        masks.append(F.struct(F.lit(len(masks)).alias("block"), F.col("fp").bitwiseAND(mask - (1 << 64) if mask >> 63 else mask).alias("shared")))
    grouped = prints.select("fp", F.inline(F.array(*masks))).groupBy("block", "shared").agg(F.collect_list("fp").alias("fps")).where(F.size("fps") > 1)

    def connect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["fps"]
            a, b = _spanning_links(lists.flatten().to_numpy().view(np.uint64), lists.value_lengths().to_numpy().astype(np.int64), max_bits)
            yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    return grouped.select("fps").mapInArrow(connect, "a long, b long").distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of the edges (a, b): root is the smallest node of its component, which roots leave out.

    Alternates large-star and small-star contraction until nothing changes. Each step is stored in the
    shared checkpoint folder. Members of large groups meet by joins, which the engine can split, never in one list.
    """

    def to_smallest(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("a").agg(F.min("b").alias("root"))

    def state(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges = materialise(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = state(edges)
    while before[0]:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = to_smallest(both).select("a", F.least("a", "root").alias("root"))
        large = both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        large = large.unionByName(smallest.where("a <> root").select("a", F.col("root").alias("b"))).distinct()
        smallest = to_smallest(large)
        small = large.join(smallest, "a").where("b <> root").select(F.col("b").alias("a"), F.col("root").alias("b"))
        edges = materialise(small.unionByName(smallest.select("a", F.col("root").alias("b"))).distinct())
        after = state(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def groups(docs: DataFrame, key: str = "doc_id", text: str = "text", n_words: int = WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(key, fp, component_id) for every row: the smallest key that a chain of links reaches from it.

    Equal texts are one fingerprint and so one group; texts without words form a group. Null keys
    are never the smallest unless a group has no other.
    """
    prints = materialise(docs.select(F.col(key).alias("key"), fingerprint(text, n_words).alias("fp")))
    smallest = prints.groupBy("fp").agg(F.min("key").alias("least_key"))
    roots = components(links(smallest.select("fp"), max_bits))
    rooted = smallest.join(roots, smallest.fp == roots.node, "left").select("fp", "least_key", F.coalesce("root", "fp").alias("root"))
    named = rooted.groupBy("root").agg(F.min("least_key").alias("component_id"))
    by_print = rooted.join(named, "root").select("fp", "component_id")
    return prints.join(by_print, "fp").select(F.col("key").alias(key), "fp", "component_id")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = groups(documents(spark, folder))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """One document of each near-duplicate group: that with the smallest doc_id, then the smallest text digest.

    A document without a doc_id stays only if nothing in its group has one. Rows that share a doc_id, or
    have none, are told apart by their texts; of rows equal in both, one stays.
    """
    digest = F.md5(F.coalesce("text", F.lit("")).cast("binary"))
    rows = docs.select(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", digest.alias("digest")).alias("row"), "text")
    first = groups(rows, "row").select(F.col("component_id.doc_id").alias("kept_id"), F.col("component_id.digest").alias("kept_digest")).distinct()
    marked = with_plain_names(docs, "doc_id", "text").withColumn("_digest", digest)
    kept = marked.join(first, F.col("doc_id").eqNullSafe(F.col("kept_id")) & (F.col("_digest") == F.col("kept_digest")), "left_semi")
    return kept.dropDuplicates(["doc_id", "_digest"]).drop("_digest").toDF(*docs.columns)
