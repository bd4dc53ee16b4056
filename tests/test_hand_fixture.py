"""The hand-worked example: every figure below was worked out by hand from the rules."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fixture_tables import register_row, timesheet_rows, write_inputs
from profitscope.operators import charts, portfolio
from profitscope.plans import bundles
from profitscope.plans.context import Analysis

TIMESHEET = [
    ("7/1-7/7", "GS240001-BJ01 Office", "测绘组", "draw", "10"),
    ("7/1-7/7", "GS240001-BJ01 Office", "选材组", "buy", "20"),
    ("7/8-7/14", "GS240001-BJ01 Office", "预算部", None, "10"),
    ("7/8-7/14", "ISS24001-SH01 Repair", "测绘组", "fix", "8"),
    ("7/15-7/21", "ISS24001-SH01 Repair", None, "fix", "2"),
    ("7/15-7/21", "GS240002-BJ02改造", "预算部", "quote", "5"),
    ("7/15-7/21", "Internal training", "内审部", "audit", "4"),
    ("n/a", "GS240003-BJ03", "测绘组", "call", "abc"),
]
GS = [
    register_row(1, "GS240001-BJ01", "100000", "80000"),
    register_row(2, None, "1", "1"),
    register_row(3, "GS240002-BJ02", "TBD", "30000"),
    register_row(4, "GS240003-BJ03", "10000", "50000"),
    register_row(6, "GS240004-BJ04", "20000", None),
]
ISS = [
    register_row(1, "ISS24001-SH01", "5000", "4000"),
    register_row(2, "OTHER24001-BJ01", "7000", "7000"),
]


@pytest.fixture(scope="module")
def analysis(spark, scratch):
    folder = write_inputs(spark, f"{scratch}/hand", timesheet_rows(TIMESHEET), GS, ISS)
    return Analysis.from_folder(spark, folder, strategy="auto")


def by_code(fs):
    return {r["project_code"]: r for r in fs.collect()}


def test_median_branch_and_per_project_figures(analysis):
    fs = by_code(analysis.financial_summary)
    assert set(fs) == {"GS240001-BJ01", "GS240002-BJ02", "GS240003-BJ03", "GS240004-BJ04",
                       "ISS24001-SH01", "OTHER24001-BJ01"}
    expected = {
        # code: (status, hours, labour, profit, margin, efficiency)
        "GS240001-BJ01": ("Success", 40, 1500, 18500, 18.5, 462.5),
        "GS240002-BJ02": ("In Progress", 0, 0, -21500, -200, 0),
        "GS240003-BJ03": ("Negotiation", 0, 0, -40000, -200, 0),
        "GS240004-BJ04": ("Fail", 0, 0, -8500, -42.5, 0),
        "ISS24001-SH01": ("Unknown", 10, 480, 520, 10.4, 52),
        "OTHER24001-BJ01": ("Unknown", 0, 0, 0, 0, 0),
    }
    for code, (status, hours, labour, profit, margin, eff) in expected.items():
        r = fs[code]
        assert r["status"] == status
        assert r["total_hours"] == pytest.approx(hours)
        assert r["labor_cost"] == pytest.approx(labour, abs=1e-4)
        assert r["profit"] == pytest.approx(profit, abs=1e-4)
        assert r["profit_margin"] == pytest.approx(margin, abs=1e-4)
        assert r["efficiency_score"] == pytest.approx(eff, abs=1e-4)
    # Four complete rows: the medians fill the gaps.
    assert fs["GS240002-BJ02"]["contract_price"] == 8500
    assert fs["GS240004-BJ04"]["purchase_cost"] == 28500
    assert fs["GS240002-BJ02"]["price_imputed"] and not fs["GS240002-BJ02"]["cost_imputed"]


def test_overall_profitability(analysis):
    r = portfolio.overall_profitability(analysis.financial_summary).first()
    assert r["total_revenue"] == pytest.approx(150500)
    assert r["total_cost"] == pytest.approx(201480)
    assert r["total_profit"] == pytest.approx(-50980)
    assert r["average_profit_margin"] == pytest.approx(-33.8738, abs=1e-4)
    assert (r["profitable_projects"], r["loss_making_projects"], r["break_even_projects"]) == (2, 3, 1)
    assert r["total_projects"] == 6


def test_distribution_and_rates(analysis):
    fs, ds = analysis.financial_summary, analysis.department_summary
    d = portfolio.efficiency_distribution(fs).first()
    assert d["mean"] == pytest.approx(85.75, abs=1e-4)
    assert d["std"] == pytest.approx(185.7374, abs=1e-4)
    assert d["median"] == 0
    assert portfolio.success_rate(fs).first()["success_rate"] == pytest.approx(25)
    assert portfolio.fail_rate(fs).first()["fail_rate"] == pytest.approx(25)
    assert portfolio.labor_cost_share(fs, ds).first()["labor_cost_percentage"] == pytest.approx(1.1217, abs=1e-4)


def test_department_summary(analysis):
    ds = {r["department"]: r for r in analysis.department_summary.collect()}
    assert set(ds) == {"测绘组", "选材组", "预算部", "内审部"}
    expected = {"测绘组": (18, 3, 3, 900), "选材组": (20, 1, 1, 600), "预算部": (15, 2, 1, 600),
                "内审部": (4, 0, 1, 160)}
    for dept, (hours, projects, tasks, labour) in expected.items():
        r = ds[dept]
        assert (r["total_hours"], r["num_projects"], r["num_tasks"]) == (hours, projects, tasks)
        assert r["total_labor_cost"] == pytest.approx(labour, abs=1e-4)
    assert ds["内审部"]["hours_per_project"] is None


def test_weekly_activity(analysis):
    rows = charts.weekly_activity(analysis.timesheet).orderBy("position").collect()
    assert [(r["week_label"], r["total_hours"], r["num_projects"]) for r in rows] == [
        ("7/1", 30, 1), ("7/15", 11, 2), ("7/8", 18, 2)]


def test_no_timesheet_row_is_dropped(analysis):
    ts = analysis.timesheet
    assert ts.count() == len(TIMESHEET)
    codes = [r["project_code"] for r in ts.orderBy("row_index").collect()]
    assert codes == ["GS240001-BJ01", "GS240001-BJ01", "GS240001-BJ01", "ISS24001-SH01", "ISS24001-SH01",
                     "GS240002-BJ02改造", None, "GS240003-BJ03"]
    assert ts.where(F.col("hours") == 0).count() == 1


def test_share_of_total_and_row_index(spark, analysis):
    shares = {r["status"]: r for r in charts.share_of_total(
        analysis.financial_summary.where(F.col("project_type") == "GS"), "status").collect()}
    assert sum(r["share"] for r in shares.values()) == pytest.approx(100)
    assert shares["Success"]["count"] == 1
    by_hours = {r["department"]: r["share"] for r in charts.share_of_total(
        analysis.department_summary, "department", "total_hours").collect()}
    assert by_hours["选材组"] == pytest.approx(20 / 57 * 100)
    from profitscope.operators.clean import with_row_index

    raw = analysis.inputs.timesheet.drop("row_index")
    indexed = with_row_index(raw, [F.col("date_text"), F.col("project"), F.col("department")])
    assert sorted(r["row_index"] for r in indexed.collect()) == list(range(1, len(TIMESHEET) + 1))


def codes(listed) -> list[str]:
    return [r["project_code"] for r in listed]


def test_types_and_extremes(analysis):
    fs = analysis.financial_summary
    types = {r["project_type"]: tuple(r)[1:] for r in portfolio.type_comparison(fs).collect()}
    assert types["GS"] == pytest.approx((4, 138500, -51500, -106, 115.625), abs=1e-4)
    assert types["ISS"] == pytest.approx((2, 12000, 520, 5.2, 26), abs=1e-4)
    extremes = {r["kind"]: r for r in portfolio.extreme_projects(fs).collect()}
    assert (extremes["top_performer"]["project_code"], extremes["biggest_concern"]["project_code"]) == ("GS240001-BJ01", "GS240003-BJ03")
    assert extremes["biggest_concern"]["profit"] == pytest.approx(-40000) and extremes["top_performer"]["profit_margin"] == pytest.approx(18.5)
    by_profit = portfolio.top_projects(fs, "profit").orderBy("rank").collect()
    assert codes(by_profit) == ["GS240001-BJ01", "ISS24001-SH01", "OTHER24001-BJ01", "GS240004-BJ04", "GS240002-BJ02", "GS240003-BJ03"]


def test_analysis_bundles(analysis):
    fs, ds = analysis.financial_summary, analysis.department_summary
    found = bundles.efficiency_analysis(fs).first()
    assert codes(found["top_efficient"]) == ["GS240001-BJ01", "ISS24001-SH01", "GS240002-BJ02", "GS240003-BJ03", "GS240004-BJ04", "OTHER24001-BJ01"]
    assert codes(found["bottom_efficient"]) == ["GS240002-BJ02", "GS240003-BJ03", "GS240004-BJ04", "OTHER24001-BJ01", "ISS24001-SH01", "GS240001-BJ01"]
    assert [tuple(r)[:2] for r in found["by_type"]] == [("GS", 115.62), ("ISS", 26)]  # rounded, halves to even
    assert found["by_type"][0]["std"] == pytest.approx(231.25) and found["distribution"]["mean"] == pytest.approx(85.75)

    found = bundles.profitability_analysis(fs).first()
    assert codes(found["profitable_projects"]) == ["GS240001-BJ01", "ISS24001-SH01"]
    assert codes(found["loss_making_projects"]) == ["GS240003-BJ03", "GS240002-BJ02", "GS240004-BJ04"]
    assert found["overall_metrics"]["total_profit"] == pytest.approx(-50980)
    assert {r["status"]: r["mean"] for r in found["profit_margin_by_status"]}["Success"] == pytest.approx(18.5)
    assert found["profit_by_type"][0]["mean"] == pytest.approx(-12875)

    found = bundles.executive_summary(fs, ds).first()
    findings = found["key_findings"]
    assert found["overview"]["total_projects"] == 6 and findings["top_performer"]["profit"] == pytest.approx(18500)
    assert findings["biggest_concern"]["loss"] == pytest.approx(-40000) and findings["project_success_rate"] == pytest.approx(25)
    assert findings["most_efficient_department"] == "测绘组"


def test_approximate_percentiles_are_values_found_there(analysis):
    fs = analysis.financial_summary
    found = portfolio.efficiency_distribution_approx(fs).first()
    assert [found[p] for p in ("p25", "p50", "p75", "p90")] == pytest.approx([0, 0, 52, 462.5], abs=1e-4)
    assert found["mean"] == pytest.approx(85.75) and found["std"] == pytest.approx(185.7374, abs=1e-4)
    boxes = {r["project_type"]: r for r in charts.margin_box_stats_approx(fs).collect()}
    assert [boxes["GS"][c] for c in ("n", "q1", "median", "q3", "n_outliers")] == pytest.approx([4, -200, -200, -42.5, 0], abs=1e-4)
