"""The per-project financial summary."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profitscope.functions.numeric import clip, ratio_or_zero
from profitscope.operators.costing import total_as_of
from profitscope.operators.impute import impute_prices
from profitscope.params import DEFAULT_PARAMS, AnalysisParams

EFFORT_COLUMNS = ["total_hours", "num_departments", "num_tasks", "labor_cost"]

FINANCIAL_COLUMNS = [
    "project_type",
    "source",
    "row_index",
    "project_code",
    "project_name",
    "status",
    "color_code",
    "contract_price",
    "purchase_cost",
    "price_imputed",
    "cost_imputed",
    "total_hours",
    "num_departments",
    "num_tasks",
    "labor_cost",
    "total_cost",
    "profit",
    "profit_margin",
    "efficiency_score",
    "revenue_per_hour",
    "cost_per_hour",
]


def attach_effort(projects: DataFrame, effort: DataFrame) -> DataFrame:
    """Left join per-code effort and labour onto every project row; misses are 0.

    Each row sharing a code gets the code's full figures; codes booked in the
    timesheet but absent from the registers contribute nothing. The effort side has
    one row per code, so the join cannot multiply register rows.
    """
    e = effort.select("project_code", *EFFORT_COLUMNS)
    return projects.join(e, "project_code", "left").fillna(
        {"total_hours": 0.0, "num_departments": 0, "num_tasks": 0, "labor_cost": 0.0}
    )


def with_profit_metrics(df: DataFrame, margin_cap: float = 200.0) -> DataFrame:
    """Total cost, profit, clipped margin and the three per-hour figures."""
    hours = F.col("total_hours")
    return (
        df.withColumn("total_cost", F.col("purchase_cost") + F.col("labor_cost"))
        .withColumn("profit", F.col("contract_price") - F.col("total_cost"))
        .withColumn(
            "profit_margin",
            clip(
                F.when(
                    F.col("contract_price") > 0, F.col("profit") / F.col("contract_price") * 100
                ).otherwise(F.lit(0.0)),
                -margin_cap,
                margin_cap,
            ),
        )
        .withColumn("efficiency_score", ratio_or_zero(F.col("profit"), hours))
        .withColumn("revenue_per_hour", ratio_or_zero(F.col("contract_price"), hours))
        .withColumn("cost_per_hour", ratio_or_zero(F.col("total_cost"), hours))
    )


def financial_summary(
    projects: DataFrame,
    effort: DataFrame,
    params: AnalysisParams = DEFAULT_PARAMS,
    strategy: str = "auto",
) -> DataFrame:
    """One row per register row: imputed price and cost, effort, labour, profit metrics."""
    with_effort = attach_effort(projects, effort)
    imputed = impute_prices(with_effort, params, strategy)
    return with_profit_metrics(imputed, params.margin_cap).select(*FINANCIAL_COLUMNS)


def financial_summaries_as_of(
    projects: DataFrame, effort: DataFrame, dates: list[dt.date], params: AnalysisParams = DEFAULT_PARAMS
) -> DataFrame:
    """The summary with median imputation for each report_date in ``dates``; ``effort`` comes from ``effort_as_of``.

    Prices and costs don't depend on the date, so they are imputed once. Every project has a row on every date.
    """
    days = F.explode(F.array(*map(F.lit, sorted(set(dates)))))
    # Projects meet their effort before they are repeated for each date.
    dated = impute_prices(projects, params, "median").join(effort, "project_code", "left").withColumn("report_date", days)
    totals = {"total_hours": total_as_of("hours", F.col("report_date")), "labor_cost": total_as_of("labor_cost", F.col("report_date"))}
    return with_profit_metrics(dated.withColumns(totals).drop("added"), params.margin_cap)


def _financial_summary_sql() -> str:
    from profitscope.operators.clean import CLEAN_PROJECTS_SQL
    from profitscope.operators.costing import CLEAN_TS_CTE, DEPARTMENT_SUMMARY_CTE_BODY
    from profitscope.operators.impute import MEDIAN_IMPUTATION_SQL_BODY

    return f"""
WITH {CLEAN_TS_CTE},
effort AS (
  SELECT project_code, sum(hours) AS total_hours, count(DISTINCT ts.department) AS num_departments,
         count(task) AS num_tasks,
         sum(hours * (coalesce(s.salary, (SELECT avg(salary) FROM salaries)) / 2080.0)) AS labor_cost
  FROM ts LEFT JOIN salaries s ON s.department = ts.department
  WHERE project_code IS NOT NULL GROUP BY project_code
),
projects AS ({CLEAN_PROJECTS_SQL}),
{MEDIAN_IMPUTATION_SQL_BODY},
joined AS (
  SELECT i.*, coalesce(e.total_hours, 0) AS total_hours, coalesce(e.num_departments, 0) AS num_departments,
         coalesce(e.num_tasks, 0) AS num_tasks, coalesce(e.labor_cost, 0) AS labor_cost
  FROM imputed i LEFT JOIN effort e ON e.project_code = i.project_code
),
costed AS (
  SELECT *, purchase_cost + labor_cost AS total_cost,
         contract_price - (purchase_cost + labor_cost) AS profit
  FROM joined
),
fs AS (
  SELECT project_type, source, row_index, project_code, project_name, status, color_code,
         contract_price, purchase_cost, price_imputed, cost_imputed, total_hours,
         CAST(num_departments AS BIGINT) AS num_departments, CAST(num_tasks AS BIGINT) AS num_tasks,
         labor_cost, total_cost, profit,
         least(greatest(CASE WHEN contract_price > 0 THEN profit / contract_price * 100 ELSE 0 END, -200), 200)
           AS profit_margin,
         CASE WHEN total_hours > 0 THEN profit / total_hours ELSE 0 END AS efficiency_score,
         CASE WHEN total_hours > 0 THEN contract_price / total_hours ELSE 0 END AS revenue_per_hour,
         CASE WHEN total_hours > 0 THEN total_cost / total_hours ELSE 0 END AS cost_per_hour
  FROM costed
),{DEPARTMENT_SUMMARY_CTE_BODY}"""


# Common table expressions defining ``fs`` (the median-imputed financial summary)
# and ``ds`` (the department summary) over the raw input tables.
FINANCIAL_SUMMARY_MEDIAN_CTE = _financial_summary_sql()

FINANCIAL_SUMMARY_MEDIAN_SQL = FINANCIAL_SUMMARY_MEDIAN_CTE + "\nSELECT * FROM fs\n"


# The same summary over the latest upload of each workbook alone.
FINANCIAL_SUMMARY_UPDATE_SQL = f"""
WITH timesheet AS (
  SELECT * FROM main.timesheet
  QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY source)
      AND row_number() OVER (PARTITION BY source, row_index, loaded_at) = 1
),{FINANCIAL_SUMMARY_MEDIAN_SQL.split("WITH", 1)[1]}"""


def _completeness_sql() -> str:
    return f"""{FINANCIAL_SUMMARY_MEDIAN_CTE}
SELECT p.project_type, p.source, p.row_index, p.project_code, p.contract_price, p.purchase_cost,
       CAST(p.project_type = 'GS' AS INTEGER) AS is_gs,
       coalesce(e.total_hours, 0) AS total_hours, CAST(coalesce(e.num_departments, 0) AS BIGINT) AS num_departments,
       CAST(coalesce(e.num_tasks, 0) AS BIGINT) AS num_tasks,
       p.contract_price <= 0 AS price_missing, p.purchase_cost <= 0 AS cost_missing,
       p.contract_price > 0 AND p.purchase_cost > 0 AS complete
FROM projects p LEFT JOIN effort e ON e.project_code = p.project_code
"""


PROJECT_COMPLETENESS_SQL = _completeness_sql()


RATIO_COST_IMPUTATION_SQL = f"""{FINANCIAL_SUMMARY_MEDIAN_CTE},
comp AS (
  SELECT p.project_type, p.source, p.row_index, p.project_code, p.contract_price, p.purchase_cost,
         coalesce(e.num_departments, 0) AS num_departments,
         p.contract_price > 0 AND p.purchase_cost > 0 AS complete
  FROM projects p LEFT JOIN effort e ON e.project_code = p.project_code
),
ratios AS (SELECT project_type, avg(purchase_cost / contract_price) AS r FROM comp WHERE complete GROUP BY project_type),
filled AS (
  SELECT c.*,
         CASE WHEN c.purchase_cost <= 0 THEN c.contract_price * least(greatest(
              coalesce(ratios.r, 0.8) * (1 + 0.02 * (c.num_departments
                - (SELECT avg(num_departments) FROM comp WHERE complete))), 0.6), 0.95)
              ELSE c.purchase_cost END AS cost_filled
  FROM comp c LEFT JOIN ratios ON ratios.project_type = c.project_type
),
last_incomplete AS (
  SELECT project_code,
         arg_max(contract_price, (CASE WHEN project_type = 'GS' THEN 0 ELSE 1 END, source, row_index)) AS lp,
         arg_max(cost_filled, (CASE WHEN project_type = 'GS' THEN 0 ELSE 1 END, source, row_index)) AS lc
  FROM filled WHERE NOT complete GROUP BY project_code
)
SELECT f.project_type, f.source, f.row_index, f.project_code,
       coalesce(l.lp, f.contract_price) AS contract_price, coalesce(l.lc, f.cost_filled) AS purchase_cost
FROM filled f LEFT JOIN last_incomplete l ON l.project_code = f.project_code
"""
