"""Hard negatives: rows of another label that are nearly as close to an anchor as its positives.

Vectors become whole numbers, so scores are exact. Anchors are taken in blocks of bounded
size; each block is sent to the tasks that read the rows, which are never moved. A task
multiplies tiles of anchors and candidates by Strassen's recursion and keeps, for every
anchor, a heap of its best positives; heaps of all tasks merge by rank. The merged positives
set the score windows for a second reading, which keeps a heap for each window.

Rows without an id or label, or with a missing, null or non-finite vector component, take no
part. Shorter vectors count as padded with zeros. Ties go to the smaller id. Repeated rows are
candidates each time, never for an anchor of their own id; of anchors with one id, one counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from profitscope.sources.checkpoints import materialise

#: Anchors sent to the tasks at a time; with 64 components about 32 MB.
ANCHOR_BLOCK = 1 << 16
#: Anchors and candidates in one tile.
TILE = 512, 4096
#: Strassen's recursion ends at tiles with a side of at most this.
LEAF = 32
#: Scores must stay below this for ties and windows to be exact in 64 bits.
LIMIT = 1 << 50

_NO_ROW = np.iinfo(np.int64).min


def product(a: np.ndarray, b: np.ndarray, leaf: int = LEAF) -> np.ndarray:
    """The exact matrix product of two int64 matrices by Strassen's seven products of half-size tiles.

    Odd sides are padded with a zero row or column. Sums may wrap around in 64 bits on the way; the result
    is exact as long as it fits. Small tiles go through float64 where its 53 bits hold every sum.
    """
    (m, k), n = a.shape, b.shape[1]
    if min(m, k, n) <= leaf:
        largest = [max(int(x.max()), -int(x.min())) if x.size else 0 for x in (a, b)]
        if largest[0] * largest[1] * k < 1 << 53:
            return np.rint(a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64)
        return a @ b
    a, b = (np.pad(x, [(0, side % 2) for side in x.shape]) for x in (a, b))
    (i, j), h = (side // 2 for side in a.shape), b.shape[1] // 2
    a11, a12, a21, a22 = a[:i, :j], a[:i, j:], a[i:, :j], a[i:, j:]
    b11, b12, b21, b22 = b[:j, :h], b[:j, h:], b[j:, :h], b[j:, h:]
    p1, p2 = product(a11 + a22, b11 + b22, leaf), product(a21 + a22, b11, leaf)
    p3, p4 = product(a11, b12 - b22, leaf), product(a22, b21 - b11, leaf)
    p5, p6 = product(a11 + a12, b22, leaf), product(a21 - a11, b11 + b12, leaf)
    p7 = product(a12 - a22, b21 + b22, leaf)
    return np.block([[p1 + p4 - p5 + p7, p3 + p5], [p2 + p4, p1 - p2 + p3 + p6]])[:m, :n]


def whole_vectors(batch: pa.RecordBatch, scale: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(ids, labels, vectors) of the rows that take part, in order of their ids; components are floor(scale * x)."""
    ids, labels, lists = (batch.column(k) for k in range(3))
    sizes = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    values = np.floor(scale * lists.flatten().cast("double").to_numpy(zero_copy_only=False))
    row = np.repeat(np.arange(len(sizes)), sizes)
    usable = np.logical_and.reduce([column.is_valid().to_numpy(zero_copy_only=False) for column in (ids, labels, lists)])
    usable[row[~np.isfinite(values)]] = False
    inside = usable[row]
    values, row = values[inside], row[inside]
    if len(values) and np.abs(values).max() >= 2.0**62:
        raise OverflowError("a vector component is too large for whole-number scores")
    vectors = np.zeros((len(sizes), int(sizes.max(initial=0))), np.int64)
    starts = np.cumsum(sizes) - sizes
    place = np.arange(int(sizes.sum())) - np.repeat(starts, sizes)
    vectors[row, place[inside]] = values.astype(np.int64)
    keep = np.flatnonzero(usable)
    keys = ids.fill_null(0).to_numpy(zero_copy_only=False)[keep]
    order = np.argsort(keys, kind="stable")
    keep = keep[order]
    return keys[order], labels.fill_null(0).to_numpy(zero_copy_only=False)[keep], vectors[keep]


def _top(scores: np.ndarray, ids: np.ndarray, keep: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``keep`` best entries of each row: highest score first, then smallest id."""
    order = np.lexsort((ids, ~scores), axis=1)[:, :keep]
    return np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)


def _tile_top(scores: np.ndarray, allowed: np.ndarray, ids: np.ndarray, keep: int) -> tuple[np.ndarray, np.ndarray]:
    """``_top`` of a tile's allowed candidates, whose ``ids`` ascend: score and place make one number without ties."""
    n = len(ids)
    ranked = np.where(allowed, scores * n + np.arange(n - 1, -1, -1), _NO_ROW)
    if n > keep:
        ranked = np.partition(ranked, n - keep, axis=1)[:, n - keep :]
    found = ranked != _NO_ROW
    return np.where(found, ranked // n, _NO_ROW), ids[np.where(found, n - 1 - ranked % n, 0)]


def _best_candidates(
    rows: DataFrame, anchors: tuple[np.ndarray, ...], low: np.ndarray, high: np.ndarray, same_label: bool, keep: int, scale: int
) -> DataFrame:
    """(anchor_id, slot, rank, id, score): the ``keep`` best rows for each anchor and score window.

    ``low`` and ``high`` have a row for each anchor and a column (slot) for each of its windows, bounds included.
    """
    shared = rows.sparkSession.sparkContext.broadcast((*anchors, low, high))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor_ids, anchor_labels, vectors, low, high = shared.value
        best = np.full((*low.shape, keep), _NO_ROW), np.zeros((*low.shape, keep), np.int64)
        for batch in batches:
            for start in range(0, len(batch), TILE[1]):
                ids, labels, candidates = whole_vectors(batch.slice(start, TILE[1]), scale)
                width = max(vectors.shape[1], candidates.shape[1])
                candidates = np.pad(candidates, [(0, 0), (0, width - candidates.shape[1])]).T
                for first in range(0, len(anchor_ids) if len(ids) else 0, TILE[0]):
                    part = slice(first, first + TILE[0])
                    tile = np.pad(vectors[part], [(0, 0), (0, width - vectors.shape[1])])
                    if float(np.abs(tile).sum(axis=1).max()) * float(np.abs(candidates).max()) >= LIMIT:
                        raise OverflowError("scores are too large to be compared exactly")
                    scores = product(tile, candidates)
                    labelled = (anchor_labels[part, None] == labels) == same_label
                    labelled &= anchor_ids[part, None] != ids
                    for slot in range(low.shape[1]):
                        allowed = labelled & (scores >= low[part, slot, None]) & (scores <= high[part, slot, None])
                        if allowed.any():
                            new = _tile_top(scores, allowed, ids, keep)
                            merged = _top(*(np.hstack([old[part, slot], more]) for old, more in zip(best, new, strict=True)), keep)
                            best[0][part, slot], best[1][part, slot] = merged
        anchor, slot, place = np.nonzero(best[0] != _NO_ROW)
        columns = anchor_ids[anchor], slot, best[1][anchor, slot, place], best[0][anchor, slot, place]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["anchor_id", "slot", "id", "score"])

    found = rows.mapInArrow(search, "anchor_id long, slot long, id long, score long")
    ranked = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "id")
    merged = materialise(found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= keep))
    shared.unpersist()
    return merged


def hard_negatives(
    rows: DataFrame,
    anchors: DataFrame,
    key: str = "vec_id",
    label: str = "label",
    vector: str = "embedding",
    n_positives: int = 5,
    n_negatives: int = 3,
    window: tuple[int, int] = (50, 95),
    scale: int = 256,
    block: int = ANCHOR_BLOCK,
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the given ``anchors``.

    An anchor's positives are its ``n_positives`` best rows of the same label. For each, the best ``n_negatives``
    rows of other labels are returned whose score is between ``window`` percent of the positive's. Labels and ids
    are whole numbers.
    """
    columns = [F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"), F.col(vector).alias("vector")]
    rows, anchors = rows.select(*columns), materialise(anchors.select(*columns).distinct())
    n_blocks = max(1, -(-anchors.count() // block))
    found = []
    for n in range(n_blocks):
        some = anchors.where(F.pmod(F.xxhash64("id"), F.lit(n_blocks)) == n).sort("id", "label", "vector")
        ids, labels, vectors = whole_vectors(pa.RecordBatch.from_struct_array(some.toArrow().to_struct_array().combine_chunks()), scale)
        ids, first = np.unique(ids, return_index=True)
        chosen = ids, labels[first], vectors[first]
        everything = np.full((len(ids), 1), -LIMIT), np.full((len(ids), 1), LIMIT)
        positives = _best_candidates(rows, chosen, *everything, True, n_positives, scale)
        merged = positives.select("anchor_id", "rank", "score").toPandas()
        at = np.searchsorted(ids, merged["anchor_id"]), merged["rank"] - 1
        low, high = np.ones((len(ids), n_positives), np.int64), np.zeros((len(ids), n_positives), np.int64)
        low[at], high[at] = -(-window[0] * merged["score"] // 100), window[1] * merged["score"] // 100
        negatives = _best_candidates(rows, chosen, low, high, False, n_negatives, scale)
        pairs = positives.select("anchor_id", (F.col("rank") - 1).alias("slot"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
        found.append(negatives.join(pairs, ["anchor_id", "slot"]))
    joined = found[0]
    for other in found[1:]:
        joined = joined.unionByName(other)
    return joined.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
