"""Portfolio analyses over the financial summary (``fs``) and department summary (``ds``).

All results are aggregates, filters or top-k lists of ``fs``: partial aggregation
for the sums and moments, ``TakeOrderedAndProject`` for the top-k lists, and the
distributed percentiles of ``ranking`` for distributions. Project ties always go
to the earlier register row (GS before ISS, then workbook, then sheet row).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from profitscope.functions.numeric import ratio_or_zero, round_half_even
from profitscope.functions.text import truncate_name
from profitscope.operators.clean import UNKNOWN, register_order, register_order_key
from profitscope.operators.ranking import exact_quantiles, with_positions
from profitscope.operators.summary import FINANCIAL_SUMMARY_MEDIAN_CTE
from profitscope.sources.checkpoints import materialise

IDENTITY = ["project_type", "source", "row_index"]
STATUS_ORDER = ["Success", "Negotiation", "In Progress", "Fail", "Unknown"]
DISTRIBUTION_PROBABILITIES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9}


def metric_stats(fs: DataFrame, metric: str, by: str) -> DataFrame:
    """Mean, sample std, min and max of ``metric`` per ``by`` (2 decimals, ties to even), and the count."""
    m = F.col(metric)
    return fs.groupBy(by).agg(
        round_half_even(F.avg(m)).alias("mean"),
        round_half_even(F.stddev_samp(m)).alias("std"),
        round_half_even(F.min(m)).alias("min"),
        round_half_even(F.max(m)).alias("max"),
        F.count(F.lit(1)).alias("count"),
    )


def metric_stats_by_type(fs: DataFrame, metric: str) -> DataFrame:
    return metric_stats(fs, metric, "project_type")


def metric_stats_by_status(fs: DataFrame, metric: str) -> DataFrame:
    """As ``metric_stats`` per status, leaving out Unknown."""
    return metric_stats(fs.where(F.col("status") != UNKNOWN), metric, "status")


def efficiency_distribution(fs: DataFrame) -> DataFrame:
    """Mean, median, sample std and exact p25/p50/p75/p90 of efficiency_score. The scores are worked out once and stored."""
    scores = materialise(fs.select("efficiency_score"))
    moments = scores.agg(
        F.avg("efficiency_score").alias("mean"), F.stddev_samp("efficiency_score").alias("std")
    )
    quantiles = exact_quantiles(scores, "efficiency_score", DISTRIBUTION_PROBABILITIES)
    return moments.crossJoin(quantiles).select(
        "mean", F.col("p50").alias("median"), "std", "p25", "p50", "p75", "p90"
    )


def efficiency_distribution_approx(fs: DataFrame, accuracy: int = 100_000) -> DataFrame:
    """As ``efficiency_distribution`` with approximate percentiles (rank error about 1/accuracy)."""
    probs = list(DISTRIBUTION_PROBABILITIES.values())
    row = fs.agg(
        F.avg("efficiency_score").alias("mean"),
        F.stddev_samp("efficiency_score").alias("std"),
        F.percentile_approx("efficiency_score", probs, accuracy).alias("_q"),
    )
    q = F.col("_q")
    return row.select(
        "mean",
        q.getItem(1).alias("median"),
        "std",
        q.getItem(0).alias("p25"),
        q.getItem(1).alias("p50"),
        q.getItem(2).alias("p75"),
        q.getItem(3).alias("p90"),
    )


def overall_profitability(fs: DataFrame) -> DataFrame:
    """Totals, revenue-weighted (unclipped) margin and profit-sign counts, in one row."""
    agg = fs.agg(
        F.coalesce(F.sum("contract_price"), F.lit(0.0)).alias("total_revenue"),
        F.coalesce(F.sum("total_cost"), F.lit(0.0)).alias("total_cost"),
        F.coalesce(F.sum("profit"), F.lit(0.0)).alias("total_profit"),
        F.count_if(F.col("profit") > 0).alias("profitable_projects"),
        F.count_if(F.col("profit") < 0).alias("loss_making_projects"),
        F.count_if(F.col("profit") == 0).alias("break_even_projects"),
        F.count(F.lit(1)).alias("total_projects"),
    )
    return agg.select(
        "total_revenue",
        "total_cost",
        "total_profit",
        (ratio_or_zero(F.col("total_profit"), F.col("total_revenue")) * 100).alias("average_profit_margin"),
        "profitable_projects",
        "loss_making_projects",
        "break_even_projects",
        "total_projects",
    )


def type_comparison(fs: DataFrame) -> DataFrame:
    """Per type: project count, revenue, profit, mean clipped margin and mean efficiency."""
    return fs.groupBy("project_type").agg(
        F.count(F.lit(1)).alias("num_projects"),
        F.sum("contract_price").alias("total_revenue"),
        F.sum("profit").alias("total_profit"),
        F.avg("profit_margin").alias("avg_margin"),
        F.avg("efficiency_score").alias("avg_efficiency"),
    )


def status_summary(fs: DataFrame) -> DataFrame:
    """GS rows per status, Unknown included: count, revenue, profit, margin and hours."""
    return (
        fs.where(F.col("project_type") == "GS")
        .groupBy("status")
        .agg(
            F.count(F.lit(1)).alias("num_projects"),
            F.sum("contract_price").alias("total_revenue"),
            F.sum("profit").alias("total_profit"),
            F.avg("profit").alias("avg_profit"),
            F.avg("profit_margin").alias("avg_margin"),
            F.sum("total_hours").alias("total_hours"),
        )
    )


def profit_by_type(fs: DataFrame) -> DataFrame:
    """Total profit per type; ``is_best`` marks the top type when there are at least two.

    The window runs over one row per project type.
    """
    per_type = fs.groupBy("project_type").agg(F.sum("profit").alias("total_profit"))
    order = Window.orderBy(F.desc("total_profit"), F.asc("project_type"))
    everyone = Window.partitionBy()
    return per_type.select(
        "project_type",
        "total_profit",
        ((F.row_number().over(order) == 1) & (F.count(F.lit(1)).over(everyone) >= 2)).alias("is_best"),
    )


def margin_by_status(fs: DataFrame) -> DataFrame:
    """Mean clipped margin per known status, with its position from the highest.

    The window runs over one row per status.
    """
    per_status = (
        fs.where(F.col("status") != UNKNOWN).groupBy("status").agg(F.avg("profit_margin").alias("avg_margin"))
    )
    order = Window.orderBy(F.desc("avg_margin"), F.asc("status"))
    return per_status.select("status", "avg_margin", F.row_number().over(order).alias("position"))


def success_rate(fs: DataFrame) -> DataFrame:
    """Success as a percentage of GS rows with a known status (0 when there are none)."""
    gs = fs.where(F.col("project_type") == "GS")
    agg = gs.agg(
        F.count_if(F.col("status") == "Success").alias("success_count"),
        F.count_if(F.col("status") != UNKNOWN).alias("known_count"),
    )
    return agg.select(
        (ratio_or_zero(F.col("success_count").cast("double"), F.col("known_count")) * 100).alias("success_rate"),
        "success_count",
        "known_count",
    )


def fail_rate(fs: DataFrame) -> DataFrame:
    """Fail as a percentage of all GS rows; NULL without GS rows."""
    gs = fs.where(F.col("project_type") == "GS")
    agg = gs.agg(
        F.count_if(F.col("status") == "Fail").alias("fail_count"),
        F.count(F.lit(1)).alias("gs_count"),
    )
    return agg.select(
        F.when(F.col("gs_count") > 0, F.col("fail_count") / F.col("gs_count") * 100).alias("fail_rate"),
        "fail_count",
        "gs_count",
    )


def labor_cost_share(fs: DataFrame, ds: DataFrame) -> DataFrame:
    """Department labour total as a percentage of the projects' total cost."""
    labor = ds.agg(F.coalesce(F.sum("total_labor_cost"), F.lit(0.0)).alias("total_labor_cost"))
    cost = fs.agg(F.coalesce(F.sum("total_cost"), F.lit(0.0)).alias("total_project_cost"))
    return labor.crossJoin(cost).select(
        "total_labor_cost",
        "total_project_cost",
        (ratio_or_zero(F.col("total_labor_cost"), F.col("total_project_cost")) * 100).alias("labor_cost_percentage"),
    )


def financial_highlights(fs: DataFrame, ds: DataFrame) -> DataFrame:
    """Project-attributed hours, mean contract size, department labour and its cost share."""
    totals = fs.agg(
        F.coalesce(F.sum("total_hours"), F.lit(0.0)).alias("total_work_hours"),
        F.avg("contract_price").alias("average_project_size"),
    )
    return totals.crossJoin(labor_cost_share(fs, ds)).select(
        "total_work_hours", "average_project_size", "total_labor_cost", "labor_cost_percentage"
    )


def _ranked_top(df: DataFrame, order: list[Column], n: int, columns: list[str]) -> DataFrame:
    """The first ``n`` rows in ``order`` with a 1-based ``rank``.

    ``limit`` after a sort plans as a per-partition top-k merged on one task, so
    only ``n`` rows per partition ever move.
    """
    top = df.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), *columns)


def top_projects(fs: DataFrame, metric: str, n: int = 10, columns: list[str] | None = None) -> DataFrame:
    """The ``n`` largest ``metric`` values, earliest register row first among ties."""
    cols = columns or [*IDENTITY, "project_code", "project_name", metric, "profit", "total_hours"]
    return _ranked_top(fs, [F.desc(metric), *register_order()], n, cols)


def bottom_projects(fs: DataFrame, metric: str, n: int = 10, columns: list[str] | None = None) -> DataFrame:
    """The ``n`` smallest ``metric`` values, earliest register row first among ties."""
    cols = columns or [*IDENTITY, "project_code", "project_name", metric, "profit", "total_hours"]
    return _ranked_top(fs, [F.asc(metric), *register_order()], n, cols)


PROFIT_LIST_COLUMNS = [*IDENTITY, "project_code", "project_name", "profit", "profit_margin", "status"]


def profitable_projects(fs: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most profitable rows among those with profit > 0."""
    return top_projects(fs.where(F.col("profit") > 0), "profit", n, PROFIT_LIST_COLUMNS)


def loss_making_projects(fs: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` worst rows among those with profit < 0, largest loss first."""
    return bottom_projects(fs.where(F.col("profit") < 0), "profit", n, PROFIT_LIST_COLUMNS)


def extreme_projects(fs: DataFrame) -> DataFrame:
    """Highest-profit row ('top_performer') and lowest-profit row ('biggest_concern').

    Two ``min_by`` aggregates in one pass; no output for an empty summary.
    """
    picked = F.struct("project_code", "project_name", "profit", "profit_margin")
    key = register_order_key()
    agg = fs.agg(
        F.min_by(picked, F.struct(F.negative(F.col("profit")).alias("k"), key.alias("o"))).alias("top"),
        F.min_by(picked, F.struct(F.col("profit").alias("k"), key.alias("o"))).alias("bottom"),
        F.count(F.lit(1)).alias("_n"),
    ).where(F.col("_n") > 0)
    rows = agg.select(
        F.inline(
            F.array(
                F.struct(F.lit("top_performer").alias("kind"), F.col("top").alias("p")),
                F.struct(F.lit("biggest_concern").alias("kind"), F.col("bottom").alias("p")),
            )
        )
    )
    return rows.select(
        "kind",
        F.col("p.project_code").alias("project_code"),
        F.col("p.project_name").alias("project_name"),
        F.col("p.profit").alias("profit"),
        F.col("p.profit_margin").alias("profit_margin"),
    )


def status_listing(fs: DataFrame, width: int = 50) -> DataFrame:
    """GS rows ordered Success, Negotiation, In Progress, Fail, Unknown, then register order.

    ``position`` is 1..N over all GS rows, computed with a distributed sort rather
    than a single-task window.
    """
    rank = F.array_position(F.array(*[F.lit(s) for s in STATUS_ORDER]), F.col("status"))
    gs = fs.where(F.col("project_type") == "GS").withColumn(
        "_status_rank", F.when(rank > 0, rank).otherwise(F.lit(len(STATUS_ORDER) + 1))
    )
    positioned = with_positions(
        gs, [F.col("_status_rank"), F.col("status"), F.col("source"), F.col("row_index")]
    )
    return positioned.select(
        F.col("position").cast("int").alias("position"),
        "source",
        "row_index",
        "project_code",
        truncate_name(F.col("project_name"), width).alias("display_name"),
        "status",
        "contract_price",
        "profit",
        "profit_margin",
        "total_hours",
    )


def filter_projects(fs: DataFrame, project_type: str | None = None, status: str | None = None) -> DataFrame:
    """Rows whose type and status equal the given values exactly; None does not filter."""
    out = fs
    if project_type is not None:
        out = out.where(F.col("project_type") == F.lit(project_type))
    if status is not None:
        out = out.where(F.col("status") == F.lit(status))
    return out


# Reference SQL (DuckDB) stating what each query returns, over the raw input tables.
_FS = FINANCIAL_SUMMARY_MEDIAN_CTE
_REGISTER_ORDER = "CASE WHEN project_type = 'GS' THEN 0 ELSE 1 END, source, row_index"
_LISTED = "project_type, source, row_index, project_code, project_name"


def _stats_sql(metric: str, key: str, where: str = "") -> str:
    def r(agg: str) -> str:
        return f"round_even({agg}({metric}) * 100, 0) / 100"

    return (f"{_FS}\nSELECT {key}, {r('avg')} AS mean, {r('stddev_samp')} AS std, {r('min')} AS min, "
            f"{r('max')} AS max, count(*) AS count FROM fs {where} GROUP BY {key}")



def _top_sql(metric: str, direction: str, n: int, cols: str, where: str = "") -> str:
    order = f"{metric} {direction}, {_REGISTER_ORDER}"
    return (f"{_FS}\nSELECT CAST(row_number() OVER (ORDER BY {order}) AS INTEGER) AS rank, "
            f"{_LISTED}, {cols} FROM fs {where} ORDER BY {order} LIMIT {n}")

EFFICIENCY_STATS_BY_TYPE_SQL = _stats_sql("efficiency_score", "project_type")

PROFIT_STATS_BY_TYPE_SQL = _stats_sql("profit", "project_type")

EFFICIENCY_STATS_BY_STATUS_SQL = _stats_sql("efficiency_score", "status", "WHERE status <> 'Unknown'")

MARGIN_STATS_BY_STATUS_SQL = _stats_sql("profit_margin", "status", "WHERE status <> 'Unknown'")

EFFICIENCY_DISTRIBUTION_SQL = f"""{_FS}
SELECT avg(efficiency_score) AS mean, quantile_cont(efficiency_score, 0.5) AS median,
       stddev_samp(efficiency_score) AS std, quantile_cont(efficiency_score, 0.25) AS p25,
       quantile_cont(efficiency_score, 0.5) AS p50, quantile_cont(efficiency_score, 0.75) AS p75,
       quantile_cont(efficiency_score, 0.9) AS p90
FROM fs"""

OVERALL_PROFITABILITY_SQL = f"""{_FS}
SELECT coalesce(sum(contract_price), 0) AS total_revenue, coalesce(sum(total_cost), 0) AS total_cost,
       coalesce(sum(profit), 0) AS total_profit,
       CASE WHEN sum(contract_price) > 0 THEN sum(profit) / sum(contract_price) * 100 ELSE 0 END
 AS average_profit_margin,
       count(*) FILTER (WHERE profit > 0) AS profitable_projects,
       count(*) FILTER (WHERE profit < 0) AS loss_making_projects,
       count(*) FILTER (WHERE profit = 0) AS break_even_projects,
       count(*) AS total_projects
FROM fs"""

STATUS_SUMMARY_SQL = f"""{_FS}
SELECT status, count(*) AS num_projects, sum(contract_price) AS total_revenue, sum(profit) AS total_profit,
       avg(profit) AS avg_profit, avg(profit_margin) AS avg_margin, sum(total_hours) AS total_hours
FROM fs WHERE project_type = 'GS' GROUP BY status"""

PROFIT_BY_TYPE_SQL = f"""{_FS},
t AS (SELECT project_type, sum(profit) AS total_profit FROM fs GROUP BY project_type)
SELECT project_type, total_profit,
       (row_number() OVER (ORDER BY total_profit DESC, project_type) = 1 AND count(*) OVER () >= 2) AS is_best
FROM t"""

MARGIN_BY_STATUS_SQL = f"""{_FS},
t AS (SELECT status, avg(profit_margin) AS avg_margin FROM fs WHERE status <> 'Unknown' GROUP BY status)
SELECT status, avg_margin, CAST(row_number() OVER (ORDER BY avg_margin DESC, status) AS INTEGER) AS position FROM t"""

SUCCESS_RATE_SQL = f"""{_FS},
g AS (SELECT count(*) FILTER (WHERE status = 'Success') AS s, count(*) FILTER (WHERE status <> 'Unknown') AS k
      FROM fs WHERE project_type = 'GS')
SELECT CASE WHEN k > 0 THEN s / k * 100 ELSE 0 END AS success_rate, s AS success_count, k AS known_count FROM g"""

FAIL_RATE_SQL = f"""{_FS},
g AS (SELECT count(*) FILTER (WHERE status = 'Fail') AS f, count(*) AS n FROM fs WHERE project_type = 'GS')
SELECT CASE WHEN n > 0 THEN f / n * 100 END AS fail_rate, f AS fail_count, n AS gs_count FROM g"""

LABOR_COST_SHARE_SQL = f"""{_FS},
l AS (SELECT coalesce(sum(total_labor_cost), 0) AS total_labor_cost FROM ds),
c AS (SELECT coalesce(sum(total_cost), 0) AS total_project_cost FROM fs)
SELECT total_labor_cost, total_project_cost,
       CASE WHEN total_project_cost > 0 THEN total_labor_cost / total_project_cost * 100 ELSE 0 END
 AS labor_cost_percentage
FROM l CROSS JOIN c"""

FINANCIAL_HIGHLIGHTS_SQL = f"""{_FS},
l AS (SELECT coalesce(sum(total_labor_cost), 0) AS total_labor_cost FROM ds),
c AS (SELECT coalesce(sum(total_hours), 0) AS total_work_hours, avg(contract_price) AS average_project_size,
     coalesce(sum(total_cost), 0) AS total_project_cost FROM fs)
SELECT total_work_hours, average_project_size, total_labor_cost,
       CASE WHEN total_project_cost > 0 THEN total_labor_cost / total_project_cost * 100 ELSE 0 END
 AS labor_cost_percentage
FROM c CROSS JOIN l"""

TOP_PROJECTS_BY_EFFICIENCY_SQL = _top_sql("efficiency_score", "DESC", 10, "efficiency_score, profit, total_hours")

BOTTOM_PROJECTS_BY_EFFICIENCY_SQL = _top_sql("efficiency_score", "ASC", 10, "efficiency_score, profit, total_hours")

PROFITABLE_PROJECTS_SQL = _top_sql("profit", "DESC", 20, "profit, profit_margin, status", "WHERE profit > 0")

LOSS_MAKING_PROJECTS_SQL = _top_sql("profit", "ASC", 20, "profit, profit_margin, status", "WHERE profit < 0")

GS_STATUS_LISTING_SQL = f"""{_FS}
SELECT CAST(row_number() OVER (ORDER BY coalesce(list_position(['Success', 'Negotiation', 'In Progress', 'Fail',
 'Unknown'], status), 6), status, source, row_index) AS INTEGER) AS position,
       source, row_index, project_code,
       CASE WHEN length(project_name) > 50 THEN substring(project_name, 1, 50) || '...' ELSE project_name END
 AS display_name,
       status, contract_price, profit, profit_margin, total_hours
FROM fs WHERE project_type = 'GS'"""

CUSTOM_REPORT_SQL = f"{_FS}\nSELECT * FROM fs WHERE project_type = 'GS' AND status = 'In Progress'"

