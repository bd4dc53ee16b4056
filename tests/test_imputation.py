"""Imputation branches and the laws each branch keeps."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fixture_tables import register_row, timesheet_rows, write_inputs
from profitscope.operators import impute
from profitscope.params import AnalysisParams
from profitscope.plans.context import Analysis


def _inputs(spark, folder, complete: int, extra_incomplete: bool = True):
    lines, gs, iss = [], [], []
    for i in range(complete):
        code = f"GS2400{i:02d}-BJ01"
        for d in range(1 + i % 3):
            lines.append(("7/1-7/7", f"{code} work", f"D{d}", "task", str(5 + i)))
        gs.append(register_row(i + 1, code, str(100000 + 10000 * i), str(60000 + 5000 * i)))
    if extra_incomplete:
        lines.append(("7/1-7/7", "ISS240001-SH01 x", "D0", "t", "7"))
        iss.append(register_row(1, "ISS240001-SH01", "TBD", "0"))      # both missing
        iss.append(register_row(2, "ISS240002-SH01", "50000", None))  # cost missing
        iss.append(register_row(3, "GS240000-BJ01", "0", "1000"))      # shares a code with GS row 1
    return Analysis.from_folder(spark, write_inputs(spark, folder, timesheet_rows(lines), gs, iss))


def _imputed(a: Analysis, strategy: str = "auto"):
    with_effort = a.completeness.drop("is_gs", "price_missing", "cost_missing", "complete")
    return impute.impute_prices(with_effort, a.params, strategy)


def test_ten_complete_rows_use_medians(spark, scratch):
    a = _inputs(spark, f"{scratch}/ten", 10)
    out = {(r["project_type"], r["row_index"]): r for r in _imputed(a).collect()}
    prices = sorted(100000 + 10000 * i for i in range(10))
    assert out[("ISS", 1)]["contract_price"] == pytest.approx((prices[4] + prices[5]) / 2)
    assert out[("ISS", 1)]["price_imputed"] and out[("ISS", 1)]["cost_imputed"]


def test_nothing_incomplete_changes_nothing(spark, scratch):
    a = _inputs(spark, f"{scratch}/none", 12, extra_incomplete=False)
    out = _imputed(a).collect()
    assert all(not r["price_imputed"] and not r["cost_imputed"] for r in out)
    assert sorted(r["contract_price"] for r in out) == sorted(100000.0 + 10000 * i for i in range(12))


def test_forest_branch_laws(spark, scratch):
    a = _inputs(spark, f"{scratch}/forest", 11)
    out = _imputed(a).collect()
    rows = {(r["project_type"], r["row_index"]): r for r in out}
    train = [100000 + 10000 * i for i in range(11)]
    predicted = rows[("ISS", 1)]["contract_price"]
    assert min(train) <= predicted <= max(train)
    # Cost from the ratio rule stays within its clip of the price.
    r = rows[("ISS", 2)]
    assert 0.6 * r["contract_price"] - 1e-6 <= r["purchase_cost"] <= 0.95 * r["contract_price"] + 1e-6
    # The last incomplete row of a code overwrites every row with that code.
    shared = [x for x in out if x["project_code"] == "GS240000-BJ01"]
    assert len({(x["contract_price"], x["purchase_cost"]) for x in shared}) == 1
    # Complete rows whose code has no incomplete row keep their values.
    assert rows[("GS", 2)]["contract_price"] == 110000 and rows[("GS", 2)]["purchase_cost"] == 65000


def test_predictions_depend_only_on_features(spark, scratch):
    a = _inputs(spark, f"{scratch}/features", 11)
    c = a.completeness.withColumn("contract_price", F.when(F.col("row_index") == 1, F.lit(0.0)).otherwise(F.col("contract_price")))
    preds = impute.impute_contract_price(c, a.params).collect()
    by_features = {}
    feats = {(r["project_type"], r["row_index"]): (r["total_hours"], r["num_departments"], r["num_tasks"], r["is_gs"])
             for r in c.collect()}
    for p in preds:
        key = feats[(p["project_type"], p["row_index"])]
        by_features.setdefault(key, set()).add(round(p["predicted_price"], 6))
    assert all(len(v) == 1 for v in by_features.values())
    assert {(p["project_type"], p["row_index"]) for p in preds} == {k for k, r in feats.items()
                                                                    if k in {("GS", 1), ("ISS", 1), ("ISS", 3)}}


def test_no_complete_rows_fall_back(spark, scratch):
    lines = [("7/1-7/7", "GS240001-BJ01 x", "D0", "t", "5")]
    gs = [register_row(1, "GS240001-BJ01", "0", "0")]
    a = Analysis.from_folder(spark, write_inputs(spark, f"{scratch}/empty", timesheet_rows(lines), gs, []))
    r = _imputed(a).first()
    assert (r["contract_price"], r["purchase_cost"]) == (1_000_000.0, 800_000.0)


def test_forest_partitions_have_an_upper_end(spark):
    rows = [("GS", "r", n, f"GS{n}", 0.0 if n % 5 == 0 else 100.0 * n, n % 5 != 0, float(n), n % 3, n, 1) for n in range(1, 41)]
    schema = "project_type string, source string, row_index long, project_code string, contract_price double, complete boolean, total_hours double, num_departments long, num_tasks long, is_gs int"
    completeness = spark.createDataFrame(rows, schema)
    limited = AnalysisParams(forest_trees=5, forest_rows_per_partition=1, forest_most_partitions=1)
    one = AnalysisParams(forest_trees=5, forest_rows_per_partition=1_000)
    found = [sorted(map(tuple, impute.impute_contract_price(completeness, params).collect())) for params in (limited, one)]
    assert len(found[0]) == 8 and found[0] == found[1]
