"""The whole batch analysis in one run, and the chart-data export.

The financial and department summaries are written once, then every analysis,
report and chart table is computed from the written copies. Writing them cuts
the lineage (the forest fit and the timesheet shuffle never run twice) and
survives the loss of executors, unlike an in-memory cache.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profitscope.operators import charts, departments, portfolio
from profitscope.operators.summary import FINANCIAL_COLUMNS
from profitscope.plans import bundles
from profitscope.plans import period_report as reports
from profitscope.plans.context import Analysis
from profitscope.sources import snapshots
from profitscope.sources.sinks import write_table


def _write(df: DataFrame, path: str, written: list[tuple[str, str]], name: str, fmt: str = "parquet") -> None:
    write_table(df, f"{path}/{name}", fmt)
    written.append((name, f"{path}/{name}"))


def chart_tables(a: Analysis, fs: DataFrame, ds: DataFrame) -> dict[str, DataFrame]:
    """The data behind the six chart pages, keyed by table name."""
    box = charts.margin_box_stats(fs)
    return {
        # Dashboard.
        "gs_status_shares": charts.gs_status_shares(fs),
        "top_projects_by_profit": portfolio.top_projects(
            fs, "profit", a.params.top_n,
            [*portfolio.IDENTITY, "project_code", "project_name", "profit", "total_hours", "profit_margin"],
        ),
        "type_comparison": portfolio.type_comparison(fs),
        "margin_box_stats": box,
        "margin_outliers": charts.margin_outliers(fs, box),
        # Profitability.
        "project_scatter": charts.project_scatter(fs),
        "break_even_extent": charts.break_even_extent(fs),
        "profit_histogram": charts.profit_histogram(fs, a.params.histogram_bins),
        "profit_by_type": portfolio.profit_by_type(fs),
        "loss_making_projects": portfolio.loss_making_projects(fs, a.params.top_n),
        "margin_by_status": portfolio.margin_by_status(fs),
        # Efficiency.
        "efficiency_trend": charts.efficiency_trend(fs),
        "department_efficiency": departments.department_efficiency(a.code_department, fs),
        # Departments.
        "department_hour_shares": departments.department_hour_shares(ds),
        "department_productivity": departments.department_productivity(ds),
        # GS status.
        "status_summary": portfolio.status_summary(fs),
        "gs_revenue_shares": charts.gs_revenue_shares(fs),
        # Time series.
        "weekly_activity": charts.weekly_activity(a.timesheet),
    }


def export_chart_data(a: Analysis, out: str) -> DataFrame:
    """Write every chart table under ``out``; return (table, path, rows) per table."""
    fs, ds = a.financial_summary, a.department_summary
    written: list[tuple[str, str]] = []
    for name, df in chart_tables(a, fs, ds).items():
        _write(df, out, written, name)
    spark = a.spark
    listing = spark.createDataFrame(written, "table string, path string")
    counts = [spark.read.parquet(p).select(F.lit(n).alias("table"), F.count(F.lit(1)).alias("rows"))
              for n, p in written]
    total = counts[0]
    for c in counts[1:]:
        total = total.unionByName(c)
    return listing.join(total.groupBy("table").agg(F.sum("rows").alias("rows")), "table")


def run_analysis(
    a: Analysis,
    out: str,
    snapshot_target: str | None = None,
    report_date: dt.date | str | None = None,
) -> DataFrame:
    """Summaries, analyses, reports, chart data and optional snapshots, in one run.

    Returns one row: total revenue, total profit and the revenue-weighted margin.
    Any failing step raises and fails the run.
    """
    spark = a.spark
    a.write_summaries(out)
    fs = a.financial_summary.select(*FINANCIAL_COLUMNS)
    ds = a.department_summary
    written: list[tuple[str, str]] = []
    _write(bundles.efficiency_analysis(fs, a.params), out, written, "efficiency_analysis", "json")
    _write(bundles.profitability_analysis(fs, a.params), out, written, "profitability_analysis", "json")
    _write(bundles.executive_summary(fs, ds), out, written, "executive_summary", "json")
    _write(departments.department_rankings(ds), out, written, "department_report")
    _write(portfolio.status_listing(fs, a.params.name_width), out, written, "gs_status_report")
    _write(bundles.recommendations(fs, ds, a.params), out, written, "recommendations")
    for name, df in chart_tables(a, fs, ds).items():
        _write(df, f"{out}/charts", written, name)
    if snapshot_target is not None:
        day = dt.date.fromisoformat(report_date) if isinstance(report_date, str) else report_date or dt.date.today()
        snapshots.append_financial_snapshot(fs, snapshot_target, day)
        snapshots.append_department_snapshot(ds, snapshot_target, day)
        history = snapshots.read_history(spark, snapshot_target, snapshots.FINANCIAL_TABLE)
        dept_history = snapshots.read_history(spark, snapshot_target, snapshots.DEPARTMENT_TABLE)
        report = reports.period_report(history, dept_history, day.replace(day=1), day, a.params.low_efficiency_threshold)
        _write(report, out, written, "period_report", "json")
    overall = portfolio.overall_profitability(fs)
    return overall.select("total_revenue", "total_profit", "average_profit_margin")
