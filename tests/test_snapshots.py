"""Snapshot history: appends, date replacement, period reads and the report log."""

from __future__ import annotations

import datetime as dt
import json
import re

import pytest
from pyspark.sql import functions as F

from fixture_tables import register_row, timesheet_rows, write_inputs
from profitscope.operators import period
from profitscope.plans import bundles
from profitscope.plans import period_report as reports
from profitscope.plans.context import Analysis
from profitscope.sources import snapshots

LINES = [("7/1-7/7", "GS240001-BJ01 x", "测绘组", "t", "10"), ("7/1-7/7", "ISS24001-SH01 y", "X", "t", "5")]
GS = [register_row(1, "GS240001-BJ01", "100000", "50000"), register_row(2, "GS240002-BJ01", "1000", "2000")]
ISS = [register_row(1, "ISS24001-SH01", "5000", "1000")]


def _analysis(spark, scratch, name):
    return Analysis.from_folder(spark, write_inputs(spark, f"{scratch}/{name}", timesheet_rows(LINES), GS, ISS),
                                strategy="median")


def test_append_twice_keeps_both_copies(spark, scratch):
    a = _analysis(spark, scratch, "append")
    target = f"{scratch}/history-append"
    day = dt.date(2024, 9, 30)
    first = snapshots.append_financial_snapshot(a.financial_summary, target, day)
    assert first.count() == 3
    snapshots.append_financial_snapshot(a.financial_summary, target, day)
    history = snapshots.read_history(spark, target, snapshots.FINANCIAL_TABLE)
    assert history.count() == 6
    summary = period.period_summary(period.in_period(history, "2024-09-01", "2024-09-30")).first()
    assert summary["total_projects"] == 3
    assert summary["total_revenue"] == 2 * (100000 + 1000 + 5000)
    row = first.where(F.col("project_code") == "GS240001-BJ01").first()
    assert str(row["contract_price"]) == "100000.00"


def test_replace_is_idempotent_and_keeps_other_dates(spark, scratch):
    a = _analysis(spark, scratch, "replace")
    target = f"{scratch}/history-replace"
    snapshots.append_financial_snapshot(a.financial_summary, target, dt.date(2024, 9, 15))
    snapshots.append_financial_snapshot(a.financial_summary, target, dt.date(2024, 9, 30))
    snapshots.append_financial_snapshot(a.financial_summary, target, dt.date(2024, 9, 30))
    once = snapshots.replace_financial_snapshot(a.financial_summary, target, dt.date(2024, 9, 30))
    counts = {r[0]: r[1] for r in once.groupBy("report_date").count().collect()}
    assert counts == {dt.date(2024, 9, 15): 3, dt.date(2024, 9, 30): 3}
    twice = snapshots.replace_financial_snapshot(a.financial_summary, target, dt.date(2024, 9, 30))
    assert twice.count() == 6


def test_department_snapshot_types(spark, scratch):
    a = _analysis(spark, scratch, "dept")
    rows = snapshots.append_department_snapshot(a.department_summary, f"{scratch}/history-dept", dt.date(2024, 9, 30))
    types = dict(rows.dtypes)
    assert types["num_projects"] == "int" and types["total_labor_cost"] == "decimal(15,2)"
    assert rows.count() == 2


def test_period_report_and_alerts(spark, scratch):
    a = _analysis(spark, scratch, "period")
    target = f"{scratch}/history-period"
    snapshots.append_financial_snapshot(a.financial_summary, target, dt.date(2024, 9, 15))
    snapshots.append_department_snapshot(a.department_summary, target, dt.date(2024, 9, 15))
    snap = snapshots.read_history(spark, target, snapshots.FINANCIAL_TABLE)
    dept = snapshots.read_history(spark, target, snapshots.DEPARTMENT_TABLE)
    report = reports.period_report(snap, dept, "2024-09-01", "2024-09-30").first()
    assert report["report_period"] == "2024-09-01 to 2024-09-30"
    assert [t["project_type"] for t in report["project_types"]] == ["GS", "ISS"]
    types = [x["type"] for x in report["alerts"]]
    assert types[0] == "loss_making_projects"
    loss = period.loss_alert(snap).first()
    assert loss["n"] == 1 and loss["message"].startswith("1 projects with total loss of ¥")
    empty = reports.period_report(snap, dept, "2023-01-01", "2023-01-31").first()
    assert empty["summary"]["total_projects"] == 0 and empty["alerts"] == [] and empty["project_types"] == []


def test_report_log_row_parses(spark, scratch):
    a = _analysis(spark, scratch, "log")
    summary = bundles.executive_summary(a.financial_summary, a.department_summary)
    row = snapshots.log_report(summary, f"{scratch}/history-log", "executive_summary", "reports/x.json",
                               dt.date(2024, 9, 30)).first()
    parsed = json.loads(row["summary"])
    assert set(parsed) == {"overview", "key_findings", "financial_highlights"}
    assert parsed["overview"]["total_projects"] == 3


def test_period_reads_prune_date_partitions(spark, scratch, capsys):
    a = _analysis(spark, scratch, "prune")
    target = f"{scratch}/history-prune"
    snapshots.append_financial_snapshot(a.financial_summary, target, dt.date(2024, 8, 31))
    snapshots.append_financial_snapshot(a.financial_summary, target, dt.date(2024, 9, 15))
    snap = snapshots.read_history(spark, target, snapshots.FINANCIAL_TABLE)
    in_range = period.in_period(snap, "2024-09-01", "2024-09-30")
    capsys.readouterr()
    in_range.explain()
    plan = capsys.readouterr().out
    assert re.search(r"PartitionFilters: [^\n]*report_date#\d+ >= 2024-09-01", plan)
    assert in_range.count() == 3


def test_a_change_that_fails_leaves_the_history_as_it_was(spark, scratch):
    a = _analysis(spark, scratch, "crash")
    target, day = f"{scratch}/history-crash", dt.date(2024, 9, 30)
    snapshots.append_financial_snapshot(a.financial_summary, target, day)
    before = sorted(map(str, snapshots.read_history(spark, target, snapshots.FINANCIAL_TABLE).collect()))
    broken = F.when(F.col("project_type") == "ISS", F.raise_error(F.lit("lost"))).otherwise(F.col("project_name"))
    with pytest.raises(Exception, match="lost"):
        snapshots.replace_financial_snapshot(a.financial_summary.withColumn("project_name", broken), target, day)
    # A run that ends after writing its rows and before publishing them.
    spark.createDataFrame([("left behind",)], "project_code string").write.parquet(f"{target}/{snapshots.FINANCIAL_TABLE}/version=9/report_date=2024-09-30")
    assert sorted(map(str, snapshots.read_history(spark, target, snapshots.FINANCIAL_TABLE).collect())) == before
    assert snapshots.replace_financial_snapshot(a.financial_summary.limit(0), target, day).count() == 0
