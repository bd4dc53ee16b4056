"""Distributed positions and exact percentiles against NumPy, with ties and a hot group."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from profitscope.operators.ranking import exact_quantiles, with_positions

PROBS = {"p0": 0.0, "p25": 0.25, "p50": 0.5, "p90": 0.9, "p100": 1.0}


def _data(seed: int = 7, n: int = 3000):
    rng = np.random.default_rng(seed)
    groups = rng.choice(["A", "B", "C"], size=n, p=[0.8, 0.19, 0.01])  # A is the hot group
    values = np.round(rng.normal(0, 100, size=n), 1)
    values[rng.random(n) < 0.3] = 0.0  # many ties
    return list(zip(groups.tolist(), values.tolist()))


def test_global_quantiles_match_numpy(spark):
    rows = _data()
    df = spark.createDataFrame(rows, "g string, v double").repartition(7)
    got = exact_quantiles(df, "v", PROBS).first().asDict()
    values = np.array([v for _, v in rows])
    for k, q in PROBS.items():
        assert got[k] == pytest.approx(np.quantile(values, q), abs=1e-9)


def test_grouped_quantiles_match_numpy(spark):
    rows = _data(11)
    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    got = {r["g"]: r.asDict() for r in exact_quantiles(df, "v", PROBS, by=["g"]).collect()}
    for g in ("A", "B", "C"):
        values = np.array([v for gg, v in rows if gg == g])
        for k, q in PROBS.items():
            assert got[g][k] == pytest.approx(np.quantile(values, q), abs=1e-9)


def test_quantiles_of_nothing_are_null(spark):
    df = spark.createDataFrame([], "v double")
    assert exact_quantiles(df, "v", {"m": 0.5}).collect()[0]["m"] is None
    one = spark.createDataFrame([(4.0,)], "v double")
    assert exact_quantiles(one, "v", {"m": 0.5, "q": 0.9}).first().asDict() == {"m": 4.0, "q": 4.0}


def test_positions_are_a_permutation_and_ordered(spark):
    rows = [(i % 4, (i * 37) % 101, i) for i in range(2000)]
    df = spark.createDataFrame(rows, "g int, v int, id int").repartition(9)
    out = with_positions(df, [F.col("v"), F.col("id")], by=["g"]).collect()
    for g in range(4):
        mine = sorted((r["position"], r["v"], r["id"]) for r in out if r["g"] == g)
        assert [p for p, _, _ in mine] == list(range(1, len(mine) + 1))
        assert [(v, i) for _, v, i in mine] == sorted((v, i) for _, v, i in mine)


def test_positions_do_not_depend_on_partitioning(spark):
    rows = [(float(i % 13), i) for i in range(500)]
    base = spark.createDataFrame(rows, "v double, id int")
    a = {r["id"]: r["position"] for r in with_positions(base.repartition(3), [F.col("v"), F.col("id")]).collect()}
    b = {r["id"]: r["position"] for r in with_positions(base.repartition(11), [F.col("v"), F.col("id")]).collect()}
    assert a == b


def test_positions_of_many_wide_rows_have_no_gap(spark):
    wide = spark.range(0, 600_000, 1, 12).select("id", (F.col("id") * 7919 % 1000).alias("v"), F.repeat(F.lit("x"), 200).alias("text"))
    out = with_positions(wide, [F.col("v"), F.col("id")])
    r = out.agg(F.count_distinct("position").alias("n"), F.min("position").alias("lo"), F.max("position").alias("hi")).first()
    assert (r["n"], r["lo"], r["hi"]) == (600_000, 1, 600_000)
