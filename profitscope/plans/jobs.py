"""Runnable jobs: each takes a Spark session and the folder holding the input tables.

These are the entry points a scheduler calls. Jobs that must leave a table
behind write it under the session's shared checkpoint folder
(``spark.checkpoint.dir``), in a new subfolder per run, and return the written
table read back, so the result is materialised once and its lineage ends there.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profitscope.operators import charts, clean, code_matching, costing, department_patterns, departments, impute
from profitscope.operators import period, period_digests, portfolio, price_error, summary
from profitscope.plans import bundles, summary_store
from profitscope.plans import period_report as reports
from profitscope.plans.analysis import export_chart_data, run_analysis
from profitscope.plans.context import Analysis
from profitscope.sources import snapshots
from profitscope.sources.sinks import write_table

# Defaults of the period and snapshot jobs; a scheduler passes its own dates.
PERIOD_START = dt.date(2024, 9, 1)
PERIOD_END = dt.date(2024, 9, 30)
REPORT_DATE = dt.date(2024, 9, 30)
DAILY_RUN_DATE = dt.date(2024, 9, 20)
FIRST_UPLOADS_UNTIL = dt.datetime(2024, 6, 11, tzinfo=dt.timezone.utc)
TIMESHEET_YEAR = 2024  # week labels carry no year
BACKFILL_DAYS = (dt.date(2024, 7, 1), dt.date(2024, 9, 30))
MONTH_ENDS = [dt.date(2024 + month // 12, month % 12 + 1, 1) - dt.timedelta(1) for month in range(1, 13)]


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new folder for this run's output under the shared checkpoint folder."""
    base = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for job output")
    return f"{base.rstrip('/')}/profitscope-output/{name}-{uuid.uuid4().hex}"


def _median(spark: SparkSession, folder: str) -> Analysis:
    return Analysis.from_folder(spark, folder, strategy="median")


def _written(spark: SparkSession, folder: str) -> Analysis:
    """The median-imputed analysis with both summaries written once for reuse."""
    return _median(spark, folder).write_summaries(scratch_dir(spark, "summaries"))


def _materialised(df: DataFrame, name: str) -> DataFrame:
    spark = df.sparkSession
    path = scratch_dir(spark, name)
    write_table(df, path, "parquet")
    return spark.read.parquet(path)


# Cleaning and costing.

def clean_timesheet(spark: SparkSession, folder: str) -> DataFrame:
    return _median(spark, folder).timesheet


def clean_projects(spark: SparkSession, folder: str) -> DataFrame:
    return _median(spark, folder).projects


def rate_card(spark: SparkSession, folder: str) -> DataFrame:
    a = _median(spark, folder)
    return costing.rate_card(a.inputs.salaries, a.params.hours_per_year)


def project_effort(spark: SparkSession, folder: str) -> DataFrame:
    return costing.project_effort(_median(spark, folder).code_department)


def project_labor_cost(spark: SparkSession, folder: str) -> DataFrame:
    return costing.project_labor_cost(_median(spark, folder).code_department)


def project_department_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return departments.project_department_matrix(_median(spark, folder).code_department)


def department_collaboration(spark: SparkSession, folder: str) -> DataFrame:
    return departments.department_collaboration(_median(spark, folder).timesheet)


def project_code_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    a = _median(spark, folder)
    return clean.reconcile_codes(a.timesheet, a.inputs.gs_register, a.inputs.iss_register)


def mistyped_code_matches(spark: SparkSession, folder: str) -> DataFrame:
    a = _median(spark, folder)
    return code_matching.mistyped_codes(a.timesheet, a.inputs.gs_register, a.inputs.iss_register)


def timesheet_current_loads(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the clean timesheet of the latest uploads, and effort and labour per project over it, under ``target``."""
    a, target = _median(spark, folder), target or scratch_dir(spark, "current_loads")
    write_table(clean.clean_timesheet(clean.current_loads(a.inputs.timesheet)), f"{target}/timesheet", "parquet")
    current = spark.read.parquet(f"{target}/timesheet")
    effort = costing.code_department_effort(current, a.inputs.salaries, a.params.hours_per_year)
    write_table(costing.project_effort_and_labor(effort), f"{target}/project_effort", "parquet")
    return current


def timesheet_quality_gate(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write rows with usable hours, cleaned, and the others as they came under ``target``; return a tally per workbook."""
    raw, target = _median(spark, folder).inputs.timesheet, target or scratch_dir(spark, "quality_gate")
    judged = raw.withColumn("outcome", clean.hours_outcome(F.col("hours")))
    write_table(clean.clean_timesheet(judged.where("outcome = 'accepted'").drop("outcome")), f"{target}/accepted", "parquet")
    write_table(judged.where("outcome <> 'accepted'"), f"{target}/quarantined", "parquet")
    return clean.outcome_tally(spark.read.parquet(f"{target}/accepted"), spark.read.parquet(f"{target}/quarantined"))


# Imputation.

def project_completeness(spark: SparkSession, folder: str) -> DataFrame:
    return _median(spark, folder).completeness.select(*impute.COMPLETENESS_COLUMNS)


def median_imputation(spark: SparkSession, folder: str) -> DataFrame:
    out = impute.median_imputation(_median(spark, folder).projects)
    return out.select(*impute.IDENTITY, "project_code", "contract_price", "purchase_cost", "price_imputed", "cost_imputed")


def cost_ratio_by_type(spark: SparkSession, folder: str) -> DataFrame:
    return impute.cost_ratio_by_type(_median(spark, folder).projects)


def ratio_cost_imputation(spark: SparkSession, folder: str) -> DataFrame:
    out = impute.ratio_cost_imputation(_median(spark, folder).completeness)
    return out.select(*impute.IDENTITY, "project_code", "contract_price", "purchase_cost")


def impute_contract_price(spark: SparkSession, folder: str) -> DataFrame:
    a = _median(spark, folder)
    return impute.impute_contract_price(a.completeness, a.params)


def imputed_projects(spark: SparkSession, folder: str) -> DataFrame:
    a = Analysis.from_folder(spark, folder)
    with_effort = a.completeness.drop("is_gs", "price_missing", "cost_missing", "complete")
    out = impute.impute_prices(with_effort, a.params, "auto")
    return _materialised(
        out.select(*impute.IDENTITY, "project_code", "contract_price", "purchase_cost", "price_imputed", "cost_imputed"),
        "imputed_projects",
    )


def price_imputation_error(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write fold, actual and predicted price of every complete project to ``target``; return the error per type."""
    a, target = _median(spark, folder), target or scratch_dir(spark, "held_out_prices")
    write_table(price_error.held_out_prices(a.completeness, a.params), target, "parquet")
    return price_error.imputation_error(spark.read.parquet(target))


# Summaries.

def financial_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The flagship summary with the default imputation, written as a table."""
    return _materialised(Analysis.from_folder(spark, folder).financial_summary, "financial_summary")


def financial_summary_median(spark: SparkSession, folder: str) -> DataFrame:
    return _materialised(_median(spark, folder).financial_summary, "financial_summary_median")


def department_summary(spark: SparkSession, folder: str) -> DataFrame:
    return _materialised(_median(spark, folder).department_summary, "department_summary")


def financial_summary_update(
    spark: SparkSession, folder: str, first_until: dt.datetime = FIRST_UPLOADS_UNTIL, store: str | None = None
) -> DataFrame:
    """Store the summary of uploads loaded before ``first_until`` in the new folder ``store``, then take in the later ones."""
    a, store = _median(spark, folder), store or scratch_dir(spark, "summary_store")
    early = F.col("loaded_at") < F.lit(first_until)
    summary_store.create_store(a.projects, store, a.params)
    for uploads in (a.inputs.timesheet.where(early), a.inputs.timesheet.where(~early)):
        summary_store.take_in(spark, store, uploads, a.inputs.salaries, a.params)
    return summary_store.read_summary(spark, store)


# Portfolio analyses (median-imputed summary).

def efficiency_stats_by_type(spark: SparkSession, folder: str) -> DataFrame:
    return portfolio.metric_stats_by_type(_median(spark, folder).financial_summary, "efficiency_score")


def profit_stats_by_type(spark: SparkSession, folder: str) -> DataFrame:
    return portfolio.metric_stats_by_type(_median(spark, folder).financial_summary, "profit")


def efficiency_stats_by_status(spark: SparkSession, folder: str) -> DataFrame:
    return portfolio.metric_stats_by_status(_median(spark, folder).financial_summary, "efficiency_score")


def margin_stats_by_status(spark: SparkSession, folder: str) -> DataFrame:
    return portfolio.metric_stats_by_status(_median(spark, folder).financial_summary, "profit_margin")


def efficiency_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return portfolio.efficiency_distribution(_median(spark, folder).financial_summary)


def efficiency_distribution_approx(spark: SparkSession, folder: str) -> DataFrame:
    return portfolio.efficiency_distribution_approx(_median(spark, folder).financial_summary)


def overall_profitability(spark: SparkSession, folder: str) -> DataFrame:
    return portfolio.overall_profitability(_median(spark, folder).financial_summary)


def type_comparison(spark: SparkSession, folder: str) -> DataFrame:
    return portfolio.type_comparison(_median(spark, folder).financial_summary)


def status_summary(spark: SparkSession, folder: str) -> DataFrame:
    return portfolio.status_summary(_median(spark, folder).financial_summary)


def profit_by_type(spark: SparkSession, folder: str) -> DataFrame:
    return portfolio.profit_by_type(_written(spark, folder).financial_summary)


def margin_by_status(spark: SparkSession, folder: str) -> DataFrame:
    return portfolio.margin_by_status(_median(spark, folder).financial_summary)


def success_rate(spark: SparkSession, folder: str) -> DataFrame:
    return portfolio.success_rate(_median(spark, folder).financial_summary)


def fail_rate(spark: SparkSession, folder: str) -> DataFrame:
    return portfolio.fail_rate(_median(spark, folder).financial_summary)


def labor_cost_share(spark: SparkSession, folder: str) -> DataFrame:
    a = _written(spark, folder)
    return portfolio.labor_cost_share(a.financial_summary, a.department_summary)


def financial_highlights(spark: SparkSession, folder: str) -> DataFrame:
    a = _written(spark, folder)
    return portfolio.financial_highlights(a.financial_summary, a.department_summary)


def top_projects_by_efficiency(spark: SparkSession, folder: str) -> DataFrame:
    return portfolio.top_projects(_median(spark, folder).financial_summary, "efficiency_score")


def top_projects_by_profit(spark: SparkSession, folder: str) -> DataFrame:
    fs = _median(spark, folder).financial_summary
    cols = [*portfolio.IDENTITY, "project_code", "project_name", "profit", "total_hours", "profit_margin"]
    return portfolio.top_projects(fs, "profit", columns=cols)


def bottom_projects_by_efficiency(spark: SparkSession, folder: str) -> DataFrame:
    return portfolio.bottom_projects(_median(spark, folder).financial_summary, "efficiency_score")


def profitable_projects(spark: SparkSession, folder: str) -> DataFrame:
    return portfolio.profitable_projects(_median(spark, folder).financial_summary)


def loss_making_projects(spark: SparkSession, folder: str) -> DataFrame:
    return portfolio.loss_making_projects(_median(spark, folder).financial_summary)


def extreme_projects(spark: SparkSession, folder: str) -> DataFrame:
    return portfolio.extreme_projects(_written(spark, folder).financial_summary)


def gs_status_listing(spark: SparkSession, folder: str) -> DataFrame:
    return _materialised(portfolio.status_listing(_median(spark, folder).financial_summary), "gs_status_listing")


def custom_report(spark: SparkSession, folder: str, project_type: str = "GS", status: str = "In Progress") -> DataFrame:
    return portfolio.filter_projects(_median(spark, folder).financial_summary, project_type, status)


# Departments.

def department_productivity(spark: SparkSession, folder: str) -> DataFrame:
    return departments.department_productivity(_median(spark, folder).department_summary)


def overloaded_departments(spark: SparkSession, folder: str) -> DataFrame:
    a = _median(spark, folder)
    return departments.overloaded_departments(a.department_summary, a.params.overload_factor)


def most_efficient_department(spark: SparkSession, folder: str) -> DataFrame:
    return departments.most_efficient_department(_median(spark, folder).department_summary)


def departments_by_cost(spark: SparkSession, folder: str) -> DataFrame:
    return departments.departments_by_cost(_median(spark, folder).department_summary)


def department_rankings(spark: SparkSession, folder: str) -> DataFrame:
    ranked = departments.department_rankings(_median(spark, folder).department_summary)
    return _materialised(ranked, "department_rankings")


def department_efficiency(spark: SparkSession, folder: str) -> DataFrame:
    a = _written(spark, folder)
    return departments.department_efficiency(a.code_department, a.financial_summary)


def department_project_report(spark: SparkSession, folder: str, department: str | None = None) -> DataFrame:
    """The projects of ``department``, or of all departments, written as a table."""
    a = _written(spark, folder)
    return _materialised(departments.department_projects(a.code_department, a.financial_summary, department), "department_projects")


def department_hour_breaks(spark: SparkSession, folder: str, year: int = TIMESHEET_YEAR) -> DataFrame:
    return department_patterns.department_hour_breaks(_median(spark, folder).timesheet, year)


def department_groups(spark: SparkSession, folder: str) -> DataFrame:
    return department_patterns.department_groups(department_collaboration(spark, folder))


def department_hour_shares(spark: SparkSession, folder: str) -> DataFrame:
    return departments.department_hour_shares(_median(spark, folder).department_summary)


# Reports.

def recommendations(spark: SparkSession, folder: str) -> DataFrame:
    a = _written(spark, folder)
    return _materialised(bundles.recommendations(a.financial_summary, a.department_summary, a.params), "recommendations")


def efficiency_analysis(spark: SparkSession, folder: str) -> DataFrame:
    a = _written(spark, folder)
    return bundles.efficiency_analysis(a.financial_summary, a.params)


def profitability_analysis(spark: SparkSession, folder: str) -> DataFrame:
    a = _written(spark, folder)
    return bundles.profitability_analysis(a.financial_summary, a.params)


def executive_summary(spark: SparkSession, folder: str) -> DataFrame:
    a = _written(spark, folder)
    return bundles.executive_summary(a.financial_summary, a.department_summary)


# Chart data.

def weekly_activity(spark: SparkSession, folder: str) -> DataFrame:
    return charts.weekly_activity(_median(spark, folder).timesheet)


def profit_histogram(spark: SparkSession, folder: str) -> DataFrame:
    a = _written(spark, folder)
    return charts.profit_histogram(a.financial_summary, a.params.histogram_bins)


def margin_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    return charts.margin_box_stats(_written(spark, folder).financial_summary)


def margin_box_stats_approx(spark: SparkSession, folder: str) -> DataFrame:
    return charts.margin_box_stats_approx(_written(spark, folder).financial_summary)


def margin_outliers(spark: SparkSession, folder: str) -> DataFrame:
    fs = _written(spark, folder).financial_summary
    return charts.margin_outliers(fs, charts.margin_box_stats(fs))


def break_even_extent(spark: SparkSession, folder: str) -> DataFrame:
    return charts.break_even_extent(_median(spark, folder).financial_summary)


def project_scatter(spark: SparkSession, folder: str) -> DataFrame:
    return charts.project_scatter(_median(spark, folder).financial_summary)


def gs_status_shares(spark: SparkSession, folder: str) -> DataFrame:
    return charts.gs_status_shares(_median(spark, folder).financial_summary)


def gs_revenue_shares(spark: SparkSession, folder: str) -> DataFrame:
    return charts.gs_revenue_shares(_median(spark, folder).financial_summary)


def efficiency_trend(spark: SparkSession, folder: str) -> DataFrame:
    return charts.efficiency_trend(_written(spark, folder).financial_summary)


def chart_data_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write every chart table under a new folder; return the list of written tables."""
    a = _written(spark, folder)
    return export_chart_data(a, scratch_dir(spark, "chart_data"))


# Snapshot history, read side.

def _snapshots(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    a = _median(spark, folder)
    return a.inputs.project_snapshots, a.inputs.department_snapshots


def read_snapshots(spark: SparkSession, folder: str, start: dt.date = PERIOD_START, end: dt.date = PERIOD_END) -> DataFrame:
    snap, _ = _snapshots(spark, folder)
    return snapshots.read_snapshots(snap, start, end)


def period_summary(spark: SparkSession, folder: str, start: dt.date = PERIOD_START, end: dt.date = PERIOD_END) -> DataFrame:
    snap, _ = _snapshots(spark, folder)
    return period.period_summary(period.in_period(snap, start, end))


def period_by_type(spark: SparkSession, folder: str, start: dt.date = PERIOD_START, end: dt.date = PERIOD_END) -> DataFrame:
    snap, _ = _snapshots(spark, folder)
    return period.period_by_type(period.in_period(snap, start, end))


def period_by_status(spark: SparkSession, folder: str, start: dt.date = PERIOD_START, end: dt.date = PERIOD_END) -> DataFrame:
    snap, _ = _snapshots(spark, folder)
    return period.period_by_status(period.in_period(snap, start, end))


def period_top_departments(spark: SparkSession, folder: str, start: dt.date = PERIOD_START, end: dt.date = PERIOD_END) -> DataFrame:
    _, dept = _snapshots(spark, folder)
    return period.period_top_departments(period.in_period(dept, start, end))


def loss_alert(spark: SparkSession, folder: str, start: dt.date = PERIOD_START, end: dt.date = PERIOD_END) -> DataFrame:
    snap, _ = _snapshots(spark, folder)
    return period.loss_alert(period.in_period(snap, start, end))


def low_efficiency_alert(spark: SparkSession, folder: str, start: dt.date = PERIOD_START, end: dt.date = PERIOD_END) -> DataFrame:
    snap, _ = _snapshots(spark, folder)
    return period.low_efficiency_alert(period.in_period(snap, start, end))


def snapshot_history_repair(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write both histories, each run's rows counted once, to the new folder ``target``."""
    return snapshots.repair_history(*_snapshots(spark, folder), target or scratch_dir(spark, "repaired_history"))


def period_digest_report(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Store a digest of each report date under ``target`` and answer every month from the digests."""
    target = target or scratch_dir(spark, "period_digests")
    period_digests.store_digests(_snapshots(spark, folder)[0], target)
    return period_digests.monthly_digest_report(period_digests.read_digests(spark, target))


def period_trends(spark: SparkSession, folder: str) -> DataFrame:
    return period.period_trends(snapshot_history_repair(spark, folder))


def period_report(spark: SparkSession, folder: str, start: dt.date = PERIOD_START, end: dt.date = PERIOD_END) -> DataFrame:
    snap, dept = _snapshots(spark, folder)
    report = _materialised(reports.period_report(snap, dept, start, end), "period_report_rows")
    path = scratch_dir(spark, "period_report")
    report.write.mode("overwrite").json(path)
    return report


def daily_report(spark: SparkSession, folder: str, run_date: dt.date = DAILY_RUN_DATE) -> DataFrame:
    report = _materialised(reports.daily_report(_snapshots(spark, folder)[0], run_date), "daily_report_row")
    reports.write_daily_report(report, scratch_dir(spark, "daily_report"))
    return report


def daily_report_backfill(
    spark: SparkSession, folder: str, start: dt.date = BACKFILL_DAYS[0], end: dt.date = BACKFILL_DAYS[1], history: str | None = None
) -> DataFrame:
    """Write the daily report of every day from ``start`` to ``end`` and log each in ``history`` (default: a new one)."""
    target = scratch_dir(spark, "daily_reports")
    found = _materialised(reports.daily_reports(_snapshots(spark, folder)[0], start, end), "daily_report_rows")
    reports.write_daily_reports(found, target)
    path = F.concat(F.lit(f"{target}/run_date="), F.col("run_date").cast("string"))
    snapshots.log_reports(
        found.select(F.col("run_date").alias("report_date"), path.alias("file_path"), "summary"),
        history or f"{target}-history",
        "daily_report",
    )
    return found


def snapshot_history_backfill(
    spark: SparkSession, folder: str, dates: list[dt.date] = MONTH_ENDS, history: str | None = None
) -> DataFrame:
    """Rebuild the project snapshots of past ``dates`` in ``history`` (default: a new one), each from the timesheet as it stood then."""
    a = _median(spark, folder)
    effort = costing.effort_as_of(a.timesheet, a.inputs.salaries, dates, a.params.hours_per_year)
    found = summary.financial_summaries_as_of(a.projects, effort, dates, a.params)
    return snapshots.backfill_financial_snapshots(found, history or scratch_dir(spark, "rebuilt_history"), dates)


# The whole batch run.

def analysis_run(spark: SparkSession, folder: str, report_date: dt.date = REPORT_DATE, history: str | None = None) -> DataFrame:
    """Run the batch analysis, append its snapshots to ``history`` and report on the month so far.

    Without a history folder, a new one takes over the given snapshot tables first.
    """
    a = Analysis.from_folder(spark, folder)
    out = scratch_dir(spark, "analysis_run")
    if history is None:
        history = f"{out}/history"
        snapshots.import_history(a.inputs.project_snapshots, a.inputs.department_snapshots, history)
    return run_analysis(a, f"{out}/reports", snapshot_target=history, report_date=report_date)


def report_log_append(spark: SparkSession, folder: str, report_date: dt.date = REPORT_DATE, history: str | None = None) -> DataFrame:
    """Log the executive summary, as a report of type 'executive_summary', in ``history`` (default: a new one)."""
    a = _written(spark, folder)
    record = bundles.executive_summary(a.financial_summary, a.department_summary)
    target = history or scratch_dir(spark, "report_log")
    return snapshots.log_report(record, target, "executive_summary", "reports/executive_summary.json", report_date)
