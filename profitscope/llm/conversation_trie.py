"""The prefix trie of a set of conversations: which openings they share, and what sharing saves.

A node is a distinct sequence of first turns; the root has none. Every prefix becomes a
16-byte digest, and texts go no further than that. A count-min sketch over all prefixes then
tells which of them only one conversation can have: an estimate of one is proof, as the
sketch never counts too low. Those tails are described where they are. Only prefixes that
may be shared are shuffled and grouped exactly.

Figures over a subtree use that the smallest member of a node is the smallest member of a
chain of nodes below it: each node's share is added up along its smallest member alone, and
from there to the nodes which that conversation passes. Work grows with the number of turns,
however deep or common a prefix is.

Null roles and texts count as empty. Rows with the same turn number are ordered by digest;
repeated rows are turns each time. Rows without a conversation id take no part. An empty
table has no nodes, not even a root.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from profitscope.sources.checkpoints import materialise

#: Cells in each of the sketch's two rows. The tasks get one bit a cell, 4 MB in all. With far more prefixes
#: than cells the sketch proves less, and more prefixes are grouped exactly.
CELLS = 1 << 24
#: Cells whose counts are merged together.
BLOCK = 1 << 16

NODE_COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
_NO_ENDS = sha256().hexdigest()


def prefixes(turns: DataFrame, key: str = "conv_id", order: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """(conv_id, depth, node, parent, n_chars, last) for every turn: the digests of the prefixes with and without it.

    Conversations are streamed in the order of their turns, so one of any length needs no more memory.
    """
    said_by, said = (F.coalesce(name, F.lit("")) for name in (role, text))
    told = turns.where(F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("conv_id"),
        F.col(order).alias("turn"),
        F.unhex(F.md5(F.concat_ws(":", F.char_length(said_by), said_by, said))).alias("digest"),
        F.char_length(said).cast("long").alias("n_chars"),
    )

    def chained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "depth", "node", "parent", "n_chars", "last"]
        types = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.int64(), pa.bool_()]
        rows: list[list] = []
        for batch in batches:
            for conv_id, digest, n_chars in zip(*(batch[c].to_pylist() for c in ("conv_id", "digest", "n_chars")), strict=True):
                goes_on = bool(rows) and rows[-1][0] == conv_id
                depth, parent = (rows[-1][1], rows[-1][2]) if goes_on else (0, b"")
                if goes_on:
                    rows[-1][5] = False
                rows.append([conv_id, depth + 1, blake2b(parent + digest, digest_size=16).digest(), parent, n_chars, True])
            if len(rows) > 1:  # whether the latest row is a last turn shows in the next batch
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows[:-1]), types, strict=True)], names)
                rows = rows[-1:]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types, strict=True)], names)

    in_order = told.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "digest")
    return in_order.mapInArrow(chained, "conv_id long, depth long, node binary, parent binary, n_chars long, last boolean")


def _cells_of(digests: pa.Array, cells: int) -> np.ndarray:
    """The cell of each 16-byte digest in both rows of the sketch; the second row's cells follow the first's."""
    halves = np.frombuffer(b"".join(digests.to_pylist()), "<u8").reshape(-1, 2)
    return (halves % np.uint64(cells)).astype(np.int64) + np.array([0, cells])


def counted_twice(found: DataFrame, cells: int = CELLS) -> np.ndarray:
    """One bit for each cell of a count-min sketch of column ``node``: whether its count is above one.

    Every task counts by itself, up to two, and passes on the cells that it has touched.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 * cells, np.uint8)
        for batch in batches:
            touched, times = np.unique(_cells_of(batch["node"], cells), return_counts=True)
            counts[touched] = np.minimum(counts[touched] + np.minimum(times, 2), 2)
        touched = np.flatnonzero(counts)
        touched = np.sort(np.concatenate([touched, np.flatnonzero(counts == 2)]))
        blocks, starts = np.unique(touched // BLOCK, return_index=True)
        parts = [part.astype("<u2").tobytes() for part in np.split(touched % BLOCK, starts[1:])] if len(blocks) else []
        yield pa.RecordBatch.from_arrays([pa.array(blocks, pa.int64()), pa.array(parts, pa.binary())], ["block", "cells"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, part in zip(batch["block"].to_pylist(), batch["cells"].to_pylist(), strict=True):
                touched, times = np.unique(np.frombuffer(part, "<u2"), return_counts=True)
                counts = merged.setdefault(block, np.zeros(BLOCK, np.uint8))
                counts[touched] = np.minimum(counts[touched] + times, 2)
        bits = [np.packbits(counts == 2).tobytes() for counts in merged.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(merged), pa.int64()), pa.array(bits, pa.binary())], ["block", "cells"])

    schema = "block long, cells binary"
    bits = np.zeros(max(2 * cells, BLOCK) // 8, np.uint8)
    for row in found.select("node").mapInArrow(count, schema).repartition("block").mapInArrow(merge, schema).collect():
        at = row["block"] * BLOCK // 8
        bits[at : at + BLOCK // 8] = np.frombuffer(row["cells"], np.uint8)
    return bits


def _maybe_shared(found: DataFrame, cells: int) -> DataFrame:
    """Add ``shared`` and ``parent_shared``: false only where one conversation alone has the prefix."""
    sketch = found.sparkSession.sparkContext.broadcast(counted_twice(found, cells))

    def estimated(digests: pa.Array) -> pa.Array:
        at = _cells_of(digests, cells)
        return pa.array((sketch.value[at // 8] >> (7 - at % 8).astype(np.uint8) & 1).all(axis=1))

    above_one = F.arrow_udf(estimated, "boolean")
    parent = F.when(F.col("depth") > 1, F.col("parent")).otherwise(F.col("node"))
    return found.select("*", above_one("node").alias("shared"), above_one(parent).alias("parent_shared"))


def _ends(members: DataFrame) -> DataFrame:
    """(node, ends_sha256) over (node, conv_id): the SHA-256 of each node's ids, ascending and comma-joined, streamed."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (pair for batch in batches for pair in zip(batch["node"].to_pylist(), batch["conv_id"].to_pylist(), strict=True))
        for node, group in groupby(rows, key=lambda pair: pair[0]):
            digest = sha256(str(next(group)[1]).encode())
            for _, conv_id in group:
                digest.update(f",{conv_id}".encode())
            yield pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([digest.hexdigest()])], ["node", "ends_sha256"])

    return members.repartition("node").sortWithinPartitions("node", "conv_id").mapInArrow(hashed, "node binary, ends_sha256 string")


def _below(heads: DataFrame, shares: DataFrame) -> DataFrame:
    """(node, n_leaves, saved_tokens): the ``shares`` of each head's subtree, which its members carry."""
    carried = heads.select("conv_id", "depth", "node", F.lit(0).alias("leaves"), F.lit(0).cast("long").alias("saved"))
    carried = carried.unionByName(shares, allowMissingColumns=True)
    deeper = Window.partitionBy("conv_id").orderBy(F.desc("depth")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    summed = carried.select("node", F.sum("leaves").over(deeper).alias("leaves"), F.sum("saved").over(deeper).alias("saved"))
    return summed.where("node is not null").groupBy("node").agg(F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))


def prefix_trie(turns: DataFrame, turnless: DataFrame | None = None, cells: int = CELLS, **columns: str) -> DataFrame:
    """One row for each node of the trie; ``columns`` names those of ``turns`` (see ``prefixes``).

    ``turnless`` lists, in its first column, conversations that have no turn and end at the root. Returned:
    conv_id, the node's smallest member; depth; parent_conv_id, its parent's smallest member; n_convs, its
    members; n_children; n_leaves, childless nodes in its subtree; saved_tokens, the characters that need not be
    repeated if each turn in the subtree is kept once; ends_sha256 of the ids of conversations that end here.
    """
    found = materialise(_maybe_shared(materialise(prefixes(turns, **columns)), cells))
    heads, tails = found.where("shared"), found.where("not shared")
    grouped = materialise(heads.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"),
        *[F.min(name).alias(name) for name in ("depth", "parent", "parent_shared", "n_chars")],
    ))
    attached = "parent_shared and depth > 1"
    children = grouped.where(attached).select("parent").unionByName(tails.where(attached).select("parent"))
    children = children.groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = materialise(grouped.join(children, "node", "left").fillna({"n_children": 0}))
    shares = nodes.select("conv_id", "depth", (F.col("n_children") == 0).cast("int").alias("leaves"), ((F.col("n_convs") - 1) * F.col("n_chars")).alias("saved"))
    shares = shares.unionByName(tails.where("last").select("conv_id", "depth", F.lit(1).alias("leaves"), F.lit(0).cast("long").alias("saved")))

    at_root = F.lit(b"").alias("node")
    ends = heads.where("last").select("node", "conv_id")
    members = found.where("depth = 1").agg(F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("least"))
    if turnless is not None:
        ids = turnless.select(F.col(turnless.columns[0]).cast("long").alias("conv_id")).where("conv_id is not null").distinct()
        ends = ends.unionByName(ids.select(at_root, "conv_id"))
        members = members.unionByName(ids.agg(F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("least")))
    ends = materialise(_ends(ends))
    root = members.agg(F.min("least").alias("conv_id"), F.sum("n").alias("n_convs")).where("n_convs > 0").crossJoin(
        shares.agg(F.coalesce(F.sum("leaves"), F.lit(1)).alias("n_leaves"), F.coalesce(F.sum("saved"), F.lit(0)).alias("saved_tokens"))
    ).crossJoin(nodes.where("depth = 1").agg(F.count(F.lit(1)).alias("heads"))).crossJoin(tails.where("depth = 1").agg(F.count(F.lit(1)).alias("tails")))
    root = root.select("*", F.lit(0).alias("depth"), at_root, (F.col("heads") + F.col("tails")).alias("n_children"), F.lit(None).cast("long").alias("parent_conv_id"))
    first = root.select("conv_id").first()

    inner = nodes.join(_below(heads, shares), "node").select("*", F.lit(False).alias("last"))
    single = tails.select("*", F.lit(1).alias("n_convs"), (~F.col("last")).cast("int").alias("n_children"), F.lit(1).alias("n_leaves"), F.lit(0).alias("saved_tokens"))
    owners = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))

    def with_parent(some: DataFrame) -> DataFrame:
        known = F.when(F.col("depth") == 1, F.lit(first and first["conv_id"])).otherwise(F.col("conv_id"))
        return some.where(attached).join(owners, "parent").unionByName(some.where(f"not ({attached})").withColumn("parent_conv_id", known))

    def described(some: DataFrame, digest: Column) -> DataFrame:
        return some.withColumn("ends_sha256", digest).select(*[F.col(c).cast("string" if c == "ends_sha256" else "long").alias(c) for c in NODE_COLUMNS])

    shared = with_parent(inner).unionByName(root, allowMissingColumns=True).join(ends.withColumnRenamed("ends_sha256", "ends"), "node", "left")
    own_end = F.when(F.col("last"), F.sha2(F.col("conv_id").cast("string").cast("binary"), 256)).otherwise(_NO_ENDS)
    return described(shared, F.coalesce("ends", F.lit(_NO_ENDS))).unionByName(described(with_parent(single), own_end))
