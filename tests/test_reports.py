"""Recommendation rules on both sides of their thresholds, and the batch run."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from fixture_tables import register_row, timesheet_rows, write_inputs
from profitscope.operators import portfolio
from profitscope.plans import bundles
from profitscope.plans.analysis import run_analysis
from profitscope.plans.context import Analysis
from profitscope.params import AnalysisParams

FS_SCHEMA = (
    "project_type string, source string, row_index bigint, project_code string, project_name string, "
    "status string, contract_price double, total_cost double, profit double, profit_margin double, "
    "efficiency_score double, total_hours double"
)
DS_SCHEMA = "department string, num_projects bigint, total_hours double, total_labor_cost double"


def _fs(spark, rows):
    full = [("GS" if i % 2 == 0 else "ISS", "s", i, f"C{i}", "n", st, price, cost, price - cost,
             (price - cost) / price * 100, eff, 10.0) for i, (st, price, cost, eff) in enumerate(rows)]
    return spark.createDataFrame(full, FS_SCHEMA)


def _rules(fs, ds, params=AnalysisParams()):
    return {r["rule"]: r for r in bundles.recommendations(fs, ds, params).collect()}


def test_rules_fire_above_their_thresholds(spark):
    fs = _fs(spark, [("Fail", 100.0, 150.0, -500.0), ("Success", 100.0, 99.0, 400.0), ("Fail", 100.0, 90.0, 10.0)])
    ds = spark.createDataFrame([("A", 10, 100.0, 50.0), ("B", 1, 10.0, 5.0), ("C", 1, 10.0, 500.0)], DS_SCHEMA)
    rules = _rules(fs, ds)
    assert rules["loss_projects"]["value"] == 1
    assert rules["efficiency_variance"]["value"] > 100
    assert rules["fail_rate"]["value"] == pytest.approx(100.0)
    assert rules["top_labor_cost"]["subject"] == "C"
    assert rules["overloaded"]["value"] == 1
    assert rules["low_margin"]["value"] < 15
    assert rules["high_labor_share"]["value"] > 40
    assert "replicate_top" in rules
    assert rules["best_type"]["subject"] in ("GS", "ISS")


def test_rules_stay_quiet_below_their_thresholds(spark):
    fs = _fs(spark, [("Success", 100.0, 50.0, 10.0), ("Success", 100.0, 50.0, 12.0)])
    ds = spark.createDataFrame([("A", 2, 100.0, 1.0), ("B", 2, 100.0, 1.0)], DS_SCHEMA)
    rules = _rules(fs, ds)
    for quiet in ("loss_projects", "efficiency_variance", "fail_rate", "overloaded", "low_margin", "high_labor_share"):
        assert quiet not in rules
    assert set(rules) == {"top_labor_cost", "replicate_top", "best_type"}


def test_empty_inputs_fire_only_the_margin_rule(spark):
    # An empty portfolio has a weighted margin of 0, which is below the threshold.
    fs = spark.createDataFrame([], FS_SCHEMA)
    ds = spark.createDataFrame([], DS_SCHEMA)
    rules = _rules(fs, ds)
    assert set(rules) == {"low_margin"} and rules["low_margin"]["value"] == 0


def test_batch_run_writes_every_output(spark, scratch):
    lines = [("7/1-7/7", "GS240001-BJ01 a", "测绘组", "t", "10"), ("7/8-7/14", "ISS24001-SH01 b", "X", "t", "4")]
    gs = [register_row(1, "GS240001-BJ01", "100000", "50000"), register_row(3, "GS240002-BJ01", "TBD", "5000")]
    iss = [register_row(1, "ISS24001-SH01", "5000", "1000")]
    folder = write_inputs(spark, f"{scratch}/run-inputs", timesheet_rows(lines), gs, iss)
    a = Analysis.from_folder(spark, folder, strategy="median")
    out = f"{scratch}/run-out"
    totals = run_analysis(a, out, snapshot_target=f"{scratch}/run-history", report_date="2024-09-30").first()
    overall = portfolio.overall_profitability(a.financial_summary).first()
    assert totals["total_revenue"] == overall["total_revenue"]
    assert totals["average_profit_margin"] == overall["average_profit_margin"]
    for name in ("financial_summary", "department_summary", "efficiency_analysis", "executive_summary",
                 "department_report", "gs_status_report", "recommendations", "period_report", "charts/weekly_activity"):
        assert os.path.isdir(f"{out}/{name}"), name
    report = spark.read.json(f"{out}/period_report").first()
    assert report["report_period"] == "2024-09-01 to 2024-09-30"


def test_summary_does_not_depend_on_partitioning(spark):
    from conftest import data_dir

    folder = data_dir() / "sf0.001"
    a = Analysis.from_folder(spark, str(folder), strategy="median")
    fs = a.financial_summary
    keyed = fs.select("project_type", "source", "row_index", F.round("profit", 6).alias("p"), F.round("labor_cost", 6).alias("l"))
    again = Analysis.from_folder(spark, str(folder), strategy="median")
    again.__dict__["timesheet"] = again.timesheet.repartition(13)
    keyed2 = again.financial_summary.select("project_type", "source", "row_index", F.round("profit", 6).alias("p"),
                                             F.round("labor_cost", 6).alias("l"))
    assert keyed.exceptAll(keyed2).count() == 0 and keyed2.exceptAll(keyed).count() == 0
