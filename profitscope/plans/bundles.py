"""Report records assembled from the portfolio and department analyses.

Each bundle is one row whose fields are small results (top-k lists, per-type or
per-status statistics, one-row aggregates) collected into arrays and structs.
Every collected list has a fixed bound (top-k, project types, statuses), so no
unbounded group is gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from profitscope.operators import departments, portfolio
from profitscope.params import DEFAULT_PARAMS, AnalysisParams


def collect_sorted(df: DataFrame, order: list[str], fields: list[str], name: str) -> DataFrame:
    """One row holding ``df``'s rows as an array of structs sorted by ``order``.

    Empty input gives an empty array.
    """
    keyed = F.struct(*[F.col(c).alias(f"_k{i}") for i, c in enumerate(order)])
    packed = df.select(F.struct(keyed.alias("_key"), F.struct(*fields).alias("_row")).alias("_e"))
    agg = packed.agg(F.sort_array(F.collect_list("_e")).alias("_all"))
    return agg.select(F.transform(F.col("_all"), lambda e: e["_row"]).alias(name))


def efficiency_analysis(fs: DataFrame, params: AnalysisParams = DEFAULT_PARAMS) -> DataFrame:
    """Top and bottom projects by efficiency, statistics by type and status, and the distribution."""
    listed = ["rank", "project_code", "project_name", "efficiency_score", "profit", "total_hours"]
    stats = ["mean", "std", "min", "max", "count"]
    top = collect_sorted(portfolio.top_projects(fs, "efficiency_score", params.top_n), ["rank"], listed, "top_efficient")
    bottom = collect_sorted(
        portfolio.bottom_projects(fs, "efficiency_score", params.top_n), ["rank"], listed, "bottom_efficient"
    )
    by_type = collect_sorted(
        portfolio.metric_stats_by_type(fs, "efficiency_score"), ["project_type"], ["project_type", *stats], "by_type"
    )
    by_status = collect_sorted(
        portfolio.metric_stats_by_status(fs, "efficiency_score"), ["status"], ["status", *stats], "by_status"
    )
    dist = portfolio.efficiency_distribution(fs)
    distribution = dist.select(F.struct(*dist.columns).alias("distribution"))
    return top.crossJoin(bottom).crossJoin(by_type).crossJoin(by_status).crossJoin(distribution)


def profitability_analysis(fs: DataFrame, params: AnalysisParams = DEFAULT_PARAMS) -> DataFrame:
    """Totals, profitable and loss-making lists, profit by type and margin by status."""
    listed = ["rank", "project_code", "project_name", "profit", "profit_margin", "status"]
    stats = ["mean", "std", "min", "max", "count"]
    overall = portfolio.overall_profitability(fs)
    return (
        overall.select(F.struct(*overall.columns).alias("overall_metrics"))
        .crossJoin(
            collect_sorted(portfolio.profitable_projects(fs, params.profit_list_n), ["rank"], listed, "profitable_projects")
        )
        .crossJoin(
            collect_sorted(
                portfolio.loss_making_projects(fs, params.profit_list_n), ["rank"], listed, "loss_making_projects"
            )
        )
        .crossJoin(
            collect_sorted(
                portfolio.metric_stats_by_type(fs, "profit"), ["project_type"], ["project_type", *stats], "profit_by_type"
            )
        )
        .crossJoin(
            collect_sorted(
                portfolio.metric_stats_by_status(fs, "profit_margin"),
                ["status"],
                ["status", *stats],
                "profit_margin_by_status",
            )
        )
    )


def executive_summary(fs: DataFrame, ds: DataFrame) -> DataFrame:
    """One record: overview, key findings and financial highlights."""
    overall = portfolio.overall_profitability(fs)
    extremes = portfolio.extreme_projects(fs)

    def pick(kind: str, profit_name: str) -> Column:
        return F.max(
            F.when(
                F.col("kind") == kind,
                F.struct(
                    "project_code",
                    "project_name",
                    F.col("profit").alias(profit_name),
                    F.col("profit_margin").alias("margin"),
                ),
            )
        )

    findings = (
        extremes.agg(pick("top_performer", "profit").alias("top_performer"), pick("biggest_concern", "loss").alias("biggest_concern"))
        .crossJoin(departments.most_efficient_department(ds).select(F.col("department").alias("most_efficient_department")))
        .crossJoin(portfolio.success_rate(fs).select(F.col("success_rate").alias("project_success_rate")))
    )
    highlights = portfolio.financial_highlights(fs, ds)
    return (
        overall.select(F.struct(*overall.columns).alias("overview"))
        .crossJoin(findings.select(F.struct(*findings.columns).alias("key_findings")))
        .crossJoin(highlights.select(F.struct(*highlights.columns).alias("financial_highlights")))
    )


def _rule(section: str, rule: str, fires: Column, subject: Column, value: Column, message: Column) -> Column:
    return F.when(
        fires,
        F.struct(
            F.lit(section).alias("section"),
            F.lit(rule).alias("rule"),
            subject.cast("string").alias("subject"),
            value.cast("double").alias("value"),
            message.alias("message"),
        ),
    )


def recommendations(fs: DataFrame, ds: DataFrame, params: AnalysisParams = DEFAULT_PARAMS) -> DataFrame:
    """One row (section, rule, subject, value, message) per rule whose threshold is crossed.

    The inputs of all nine rules are one-row aggregates joined into a single KPI
    row; each rule is a conditional struct and the firing ones are exploded.
    """
    dist = fs.agg(F.stddev_samp("efficiency_score").alias("efficiency_std"))
    overall = portfolio.overall_profitability(fs).select(
        F.col("loss_making_projects").alias("losses"),
        F.col("average_profit_margin").alias("weighted_margin"),
        F.col("total_projects").alias("projects"),
    )
    fail = portfolio.fail_rate(fs).select("fail_rate")
    costliest = departments.departments_by_cost(ds, 1).agg(
        F.first("department").alias("top_department"), F.first("total_labor_cost").alias("top_cost")
    )
    overloaded = departments.overloaded_departments(ds, params.overload_factor).agg(F.count(F.lit(1)).alias("overloaded"))
    share = portfolio.labor_cost_share(fs, ds).select(F.col("labor_cost_percentage").alias("labor_share"))
    by_type = portfolio.profit_by_type(fs)
    best = by_type.agg(
        F.max(F.when(F.col("is_best"), F.struct("project_type", "total_profit"))).alias("best"),
        F.count(F.lit(1)).alias("types"),
    )
    departments_n = ds.agg(F.count(F.lit(1)).alias("departments"))
    kpis = (
        dist.crossJoin(overall)
        .crossJoin(fail)
        .crossJoin(costliest)
        .crossJoin(overloaded)
        .crossJoin(share)
        .crossJoin(best)
        .crossJoin(departments_n)
    )
    none = F.lit(None).cast("string")
    c = F.col
    rules = [
        _rule("project_management", "loss_projects", c("losses") > 0, none, c("losses"),
              F.format_string("%d projects are losing money; review their costs and scope", c("losses"))),
        _rule("project_management", "efficiency_variance", c("efficiency_std") > params.efficiency_std_threshold,
              none, c("efficiency_std"),
              F.format_string("Efficiency varies widely (std %.2f); standardise delivery", c("efficiency_std"))),
        _rule("project_management", "fail_rate", c("fail_rate") > params.fail_rate_threshold, none, c("fail_rate"),
              F.format_string("%.1f%% of GS projects failed; strengthen bid qualification", c("fail_rate"))),
        _rule("resource_allocation", "top_labor_cost", c("departments") > 0, c("top_department"), c("top_cost"),
              F.format_string("%s has the highest labour cost (%.2f); check its allocation",
                              c("top_department"), c("top_cost"))),
        _rule("resource_allocation", "overloaded", c("overloaded") > 0, none, c("overloaded"),
              F.format_string("%d departments carry far more projects than average; rebalance", c("overloaded"))),
        _rule("financial_optimisation", "low_margin", c("weighted_margin") < params.low_margin_threshold, none,
              c("weighted_margin"),
              F.format_string("Portfolio margin is %.2f%%; review pricing", c("weighted_margin"))),
        _rule("financial_optimisation", "high_labor_share", c("labor_share") > params.labor_share_threshold, none,
              c("labor_share"),
              F.format_string("Labour is %.2f%% of project cost; improve productivity", c("labor_share"))),
        _rule("strategic", "replicate_top", c("projects") > 0, none, F.lit(None),
              F.lit("Replicate the practices of the most efficient projects")),
        _rule("strategic", "best_type", c("types") >= 2, c("best.project_type"), c("best.total_profit"),
              F.format_string("%s projects are the most profitable (%.2f); grow that line",
                              c("best.project_type"), c("best.total_profit"))),
    ]
    return kpis.select(F.inline(F.filter(F.array(*rules), lambda r: r.isNotNull())))
