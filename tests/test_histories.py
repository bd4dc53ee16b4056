"""Current uploads, code reconciliation, shared projects, repaired histories and trends, on small tables worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from profitscope.operators import clean, costing, departments, period, summary
from profitscope.plans import period_report as reports
from profitscope.sources import snapshots

LINE = "source string, row_index long, loaded_at timestamp, date_text string, project string, stage string, department string, task string, hours string"


def _line(source, row, day, project, department="A", hours="1"):
    return (source, row, dt.datetime(2024, 9, day), "9/1-9/7", project, None, department, "t", hours)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_only_the_latest_upload_counts(spark):
    lines = [_line("a", 1, 1, "old"), _line("a", 9, 1, "gone"), _line("a", 1, 2, "new"), _line("a", 1, 2, "new"), _line("b", 1, 1, None), _line(None, 1, 1, "x")]
    found = clean.current_loads(spark.createDataFrame(lines, LINE))
    assert found.columns == [c.split()[0] for c in LINE.split(", ")]
    assert _rows(found.select("source", "row_index", "project")) == _rows(spark.createDataFrame([("a", 1, "new"), ("b", 1, None), (None, 1, "x")], "s string, r long, p string"))
    assert clean.current_loads(spark.createDataFrame([], LINE)).count() == 0


def test_uploads_are_shuffled_once(spark, capsys):
    clean.current_loads(spark.createDataFrame([_line("a", 1, 1, "x")], LINE)).explain()
    assert capsys.readouterr().out.count("Exchange") == 1


def test_all_hours_are_accounted_for(spark):
    projects = ["GS240001-BJ01 x", "gs240001-bj01", "ＧＳ２４０００１－ＢＪ０１- y", "ISS99", "leave", None]
    ts = clean.clean_timesheet(spark.createDataFrame([_line("a", k, 1, p) for k, p in enumerate(projects)], LINE))
    register = spark.createDataFrame([("GS240001-BJ01",), ("GS240001-BJ01",), (None,)], "project_code string")
    assert _rows(clean.reconcile_codes(ts, register, register)) == [
        ("", "no_code", 2, 2.0), ("GS240001-BJ01", "matched", 1, 1.0), ("GS240001-BJ01", "recoverable", 2, 2.0), ("ISS99", "unregistered", 1, 1.0)]


def test_matrix_rows_are_narrow_until_they_leave(spark, capsys):
    rows = [("P", "A", 1.0), ("P", "a", 2.0), ("P", "A", 4.0), ("Q", "B", float("nan")), ("Q", None, 9.0), (None, "B", 9.0), ("R", None, 1.0)]
    matrix = departments.project_department_matrix(spark.createDataFrame(rows, "project_code string, department string, total_hours double"))
    assert matrix.columns == ["project_code", "A", "B", "a (2)"]
    assert _rows(matrix) == [("P", 5.0, 0.0, 2.0), ("Q", 0.0, 0.0, 0.0)]
    matrix.explain()
    assert "pivotfirst" not in capsys.readouterr().out


def test_departments_share_projects(spark):
    rows = [("P", "A", 1.0), ("P", "A", 2.0), ("P", "B", 4.0), ("Q", "B", 8.0), ("Q", "A", 0.0), ("Q", "a", 5.0), ("P", None, 9.0), (None, "B", 9.0)]
    found = departments.department_collaboration(spark.createDataFrame(rows, "project_code string, department string, hours double"))
    assert _rows(found) == [("A", "B", 2, 3.0, 12.0), ("A", "a", 1, 0.0, 5.0), ("B", "a", 1, 8.0, 5.0)]


def test_a_code_stays_one_row_however_many_dates(spark):
    ts = clean.clean_timesheet(spark.createDataFrame([_line("a", k, k, "GS1") for k in range(1, 6)], LINE))
    salaries = spark.createDataFrame([("A", 2080.0)], "department string, salary double")
    dates = [dt.date(2024, 9, day) for day in range(1, 31)]
    effort = costing.effort_as_of(ts, salaries, dates)
    assert effort.count() == 1
    totals = [costing.total_as_of("hours", F.lit(day)) for day in (dt.date(2024, 8, 31), dates[0], dates[2], dates[-1])]
    assert tuple(effort.select(*totals).first()) == (0.0, 1.0, 3.0, 5.0)


@pytest.fixture
def history(spark):
    def row(day, code, profit, run, hours=1):
        money = Decimal(profit)
        return (dt.date(2024, 9, day), code, None, "GS", "Unknown", money, money, money, money, money, Decimal(10), Decimal(hours), Decimal(1), dt.datetime(2024, 10, run))

    rows = [
        row(1, "P", 5, 1), row(1, "P", 6, 2), row(1, "P", 6, 2), row(1, "P", 7, 2), row(1, "Q", -1, 1),
        row(2, "P", -3, 1), row(3, "Q", 0, 1, hours=4), row(3, None, 2, 1),
    ]
    return spark.createDataFrame(rows, snapshots.FINANCIAL_SNAPSHOT_SCHEMA)


def test_repair_keeps_the_latest_run_of_each_project(spark, scratch, history):
    departments = spark.createDataFrame([], snapshots.DEPARTMENT_SNAPSHOT_SCHEMA)
    repaired = snapshots.repair_history(history, departments, f"{scratch}/repaired")
    assert repaired.schema == snapshots.FINANCIAL_SNAPSHOT_SCHEMA
    assert sorted((r.report_date.day, str(r.project_code), int(r.profit)) for r in repaired.collect()) == [
        (1, "P", 6), (1, "P", 7), (1, "Q", -1), (2, "P", -3), (3, "None", 2), (3, "Q", 0)]
    assert _rows(snapshots.latest_rows(repaired, "project_code")) == _rows(repaired)


def test_trends_compare_each_date_with_the_one_before(history):
    found = period.period_trends(snapshots.latest_rows(history, "project_code")).orderBy("report_date")
    assert [t for _, t in found.dtypes] == ["date", "bigint", "decimal(25,2)", "decimal(25,2)", "decimal(20,2)", "double", "decimal(25,2)", "decimal(25,2)", "decimal(20,2)", "bigint", "bigint"]
    columns = ["total_projects", "total_profit", "profit_change", "hours_change", "new_losses", "recovered"]
    assert [tuple(r) for r in found.select(*columns).collect()] == [(2, 12, None, None, 0, 0), (1, -3, -15, -2, 1, 0), (1, 2, 5, 4, 0, 1)]


def test_daily_reports_of_a_range_equal_the_single_ones(spark, history):
    start, end = dt.date(2024, 8, 30), dt.date(2024, 10, 1)
    found = {r.run_date: r for r in reports.daily_reports(history, start, end).collect()}
    assert len(found) == 33
    for day in (start, dt.date(2024, 9, 1), dt.date(2024, 9, 2), dt.date(2024, 9, 30), end):
        assert tuple(found[day])[1:] == tuple(reports.daily_report(history, day).first())
    assert found[end].alerts == [] and found[end].summary.total_projects == 0
    assert found[dt.date(2024, 9, 3)].summary.total_projects == 2


def test_report_log_keeps_earlier_rows(spark, scratch, history):
    found = reports.daily_reports(history, dt.date(2024, 9, 1), dt.date(2024, 9, 3))
    rows = found.selectExpr("run_date as report_date", "'x' as file_path", "summary")
    assert snapshots.log_reports(rows, f"{scratch}/log", "daily_report").count() == 3
    snapshots.log_reports(rows, f"{scratch}/log", "daily_report")
    assert snapshots.read_history(spark, f"{scratch}/log", snapshots.REPORT_LOG_TABLE).count() == 6


def test_backfilled_dates_use_the_timesheet_as_it_stood(spark, scratch):
    ts = clean.clean_timesheet(spark.createDataFrame([_line("a", 1, 1, "GS1", hours="2"), _line("a", 1, 1, "GS1", hours="2"), _line("b", 1, 3, "GS1", "B", "4")], LINE))
    salaries = spark.createDataFrame([("A", 2080.0), ("C", 6240.0)], "department string, salary double")
    schema = "project_type string, source string, row_index long, project_code string, project_name string, contract_price double, purchase_cost double, color_code string, status string"
    projects = spark.createDataFrame([("GS", "r", 1, "GS1", None, 100.0, 10.0, None, None), ("GS", "r", 2, None, None, 0.0, 20.0, None, None)], schema)
    dates = [dt.date(2024, 9, 2), dt.date(2024, 8, 31), dt.date(2024, 9, 3)]
    for _ in range(2):
        fs = summary.financial_summaries_as_of(projects, costing.effort_as_of(ts, salaries, dates), dates)
        found = snapshots.backfill_financial_snapshots(fs, f"{scratch}/rebuilt", dates)
    assert found.schema == snapshots.FINANCIAL_SNAPSHOT_SCHEMA
    # B is not on the rate card, so its hours cost the mean rate of 2.
    assert sorted((str(r.report_date), str(r.project_code), int(r.total_hours), int(r.labor_cost), int(r.profit)) for r in found.collect()) == [
        ("2024-08-31", "GS1", 0, 0, 90), ("2024-08-31", "None", 0, 0, 80), ("2024-09-02", "GS1", 4, 4, 86), ("2024-09-02", "None", 0, 0, 80),
        ("2024-09-03", "GS1", 8, 12, 78), ("2024-09-03", "None", 0, 0, 80)]
    one = summary.financial_summaries_as_of(projects, costing.effort_as_of(ts, salaries, dates[:1]), dates[:1])
    snapshots.backfill_financial_snapshots(one, f"{scratch}/rebuilt", dates[:1])
    assert snapshots.read_history(spark, f"{scratch}/rebuilt", snapshots.FINANCIAL_TABLE).count() == 6
