"""Hard negatives against a comparison of all pairs."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from profitscope.llm import hard_negatives as mining

SCHEMA = "vec_id long, embedding array<float>, label int, id string"


def plain_negatives(rows: list[tuple], every: int) -> list[tuple]:
    usable = [(k, [math.floor(256 * x) for x in v], c) for k, v, c, _ in rows if None not in (k, v, c) and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for anchor, a, label in usable:
        if anchor % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(a, v)), k, c) for k, v, c in usable if k != anchor)
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            near = [(s, k) for s, k, c in scored if c != label and 50 * -p <= 100 * -s <= 95 * -p][:3]
            found += [(anchor, positive, n + 1, k, -p, -s) for n, (s, k) in enumerate(near)]
    return sorted(found)


def vectors(rng: random.Random) -> list[tuple]:
    rows = [(k, [rng.gauss(0.2, 0.2) for _ in range(7)], rng.randrange(3), "clash") for k in range(300)]
    rows += [(k, rows[0][1], k % 2, None) for k in range(300, 340)]  # one very common vector: ties
    odd = [[None] * 7, [float("nan")] * 7, [float("inf")] + [0.0] * 6, None, [], [0.5, 0.5]]
    return rows + [(340 + 10 * n, v, 1, None) for n, v in enumerate(odd)] + [(500, [0.1] * 7, None, None), (None, [0.1] * 7, 1, None), (510, [-0.3] * 7, 9, None)]


def as_tuples(df) -> list[tuple]:
    return sorted(tuple(r) for r in df.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score").collect())


def test_negatives_equal_all_pairs(spark):
    rows = [(k, v and [None if x is None else float(np.float32(x)) for x in v], c, x) for k, v, c, x in vectors(random.Random(1))]
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    anchors = table.where("vec_id % 10 = 0")
    want = plain_negatives(rows, 10)
    assert want and as_tuples(mining.hard_negatives(table, anchors)) == want
    assert as_tuples(mining.hard_negatives(table, anchors, block=15)) == want


def test_repeated_rows_are_candidates_each_time(spark):
    rows = [(0, [1.0], 1, None), (0, [1.0], 1, None), (1, [1.0], 1, None), (1, [1.0], 1, None), (2, [0.75], 2, None)]
    table = spark.createDataFrame(rows, SCHEMA)
    assert as_tuples(mining.hard_negatives(table, table.where("vec_id = 0"))) == 2 * [(0, 1, 1, 2, 65536, 49152)]


def test_empty_tables(spark):
    table = spark.createDataFrame([], SCHEMA)
    assert mining.hard_negatives(table, table).count() == 0


def test_product_is_exact_for_any_shape_and_size():
    rng = np.random.default_rng(1)
    for shape in [(1, 1, 1), (33, 40, 35), (70, 65, 131), (5, 0, 4)]:
        for largest in (200, 1 << 28):
            a, b = rng.integers(-largest, largest, shape[:2]), rng.integers(-largest, largest, shape[1:])
            assert (mining.product(a, b, leaf=4) == a @ b).all()


def test_scores_beyond_64_bits_stop_the_job():
    import pyarrow as pa

    batch = pa.RecordBatch.from_pydict({"id": [1], "label": [1], "vector": [[1e30]]})
    with pytest.raises(OverflowError):
        mining.whole_vectors(batch, 256)
