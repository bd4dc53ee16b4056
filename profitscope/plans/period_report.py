"""The automated period report and the month-to-date daily report."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profitscope.operators import period
from profitscope.plans.bundles import collect_sorted


def _as_date(value: dt.date | str) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def period_report(
    snap: DataFrame,
    dept_snap: DataFrame,
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
    threshold: float = 100.0,
    top_n: int = 10,
) -> DataFrame:
    """One record: period label, summary, breakdowns, top departments and alerts.

    All parts read the same date range, so the history is pruned to it once per
    part; every row in range counts, reruns and repeats included.
    """
    first, today = period.default_period()
    lo = _as_date(start) if start is not None else first
    hi = _as_date(end) if end is not None else today
    rows = period.in_period(snap, lo, hi)
    dept_rows = period.in_period(dept_snap, lo, hi)
    summary = period.period_summary(rows)
    types = collect_sorted(
        period.period_by_type(rows), ["project_type"], ["project_type", "count", "total_profit", "avg_margin"],
        "project_types",
    )
    statuses = collect_sorted(period.period_by_status(rows), ["status"], ["status", "count", "avg_margin"], "project_status")
    top = collect_sorted(
        period.period_top_departments(dept_rows, top_n),
        ["rank"],
        [F.col("department_name").alias("department"), "total_hours", "total_cost", "avg_projects"],
        "top_departments",
    )
    alerts = collect_sorted(period.alerts(rows, threshold), ["_order"], ["type", "severity", "message"], "alerts")
    return (
        summary.select(F.struct(*summary.columns).alias("summary"))
        .crossJoin(types)
        .crossJoin(statuses)
        .crossJoin(top)
        .crossJoin(alerts)
        .select(
            F.lit(f"{lo.isoformat()} to {hi.isoformat()}").alias("report_period"),
            F.current_timestamp().alias("generated_at"),
            "summary",
            "project_types",
            "project_status",
            "top_departments",
            "alerts",
            F.create_map().cast("map<string,string>").alias("trends"),
        )
    )


def daily_report(
    snap: DataFrame,
    run_date: dt.date | str | None = None,
    threshold: float = 100.0,
) -> DataFrame:
    """Month-to-date summary and alerts as of ``run_date`` (default today)."""
    day = _as_date(run_date) if run_date is not None else dt.date.today()
    rows = period.in_period(snap, day.replace(day=1), day)
    summary = period.period_summary(rows)
    alerts = collect_sorted(period.alerts(rows, threshold), ["_order"], ["type", "severity", "message"], "alerts")
    label = F.lit(f"{day.replace(day=1).isoformat()} to {day.isoformat()}").alias("report_period")
    return summary.select(label, F.struct(*summary.columns).alias("summary")).crossJoin(alerts)


def daily_reports(snap: DataFrame, start: dt.date | str, end: dt.date | str, threshold: float = 100.0) -> DataFrame:
    """What ``daily_report`` gives for each run_date from ``start`` to ``end``, from two passes over the history."""
    days = period.month_to_date(snap, _as_date(start), _as_date(end), threshold)
    label = F.concat_ws(" to ", F.trunc("run_date", "month"), "run_date")
    return days.select("run_date", label.alias("report_period"), "summary", "alerts")


def write_daily_reports(reports: DataFrame, path: str) -> None:
    """Write each report as text to a folder ``run_date=<day>`` of its own under ``path``."""
    daily_report_text(reports, "run_date").repartition("run_date").write.partitionBy("run_date").text(path)


def daily_report_text(report: DataFrame, *keys: str) -> DataFrame:
    """The daily report as lines of text, one ``value`` row per report, after its ``keys``."""
    s = F.col("summary")
    alert_lines = F.transform(
        F.col("alerts"), lambda a: F.format_string("[%s] %s: %s", F.upper(a["severity"]), a["type"], a["message"])
    )
    lines = F.array(
        F.concat(F.lit("Daily report "), F.col("report_period")),
        F.format_string("Projects: %d", s["total_projects"]),
        F.concat(F.lit("Revenue: "), F.format_number(s["total_revenue"], 2)),
        F.concat(F.lit("Cost: "), F.format_number(s["total_cost"], 2)),
        F.concat(F.lit("Profit: "), F.format_number(s["total_profit"], 2)),
        F.concat(F.lit("Average margin: "), F.format_number(s["avg_profit_margin"], 2), F.lit("%")),
        F.concat(F.lit("Hours: "), F.format_number(s["total_hours"], 2)),
        F.lit("Alerts:"),
    )
    return report.select(
        *keys,
        F.array_join(F.concat(lines, F.coalesce(alert_lines, F.array().cast("array<string>"))), "\n").alias("value"),
    )


def write_daily_report(report: DataFrame, path: str) -> None:
    """Write the daily report as a UTF-8 text file (one part file) under ``path``."""
    daily_report_text(report).coalesce(1).write.mode("overwrite").text(path)
