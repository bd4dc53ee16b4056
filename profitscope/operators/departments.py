"""Department analyses over the department summary (``ds``).

``ds`` has one row per department name as typed, a few hundred at most, so the
rankings here use plain windows over it. Department ties go to the lowest name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from profitscope.functions.numeric import ratio, ratio_or_zero
from profitscope.operators.charts import share_of_total
from profitscope.operators.clean import register_order_key
from profitscope.operators.summary import FINANCIAL_SUMMARY_MEDIAN_CTE


def department_productivity(ds: DataFrame) -> DataFrame:
    """Projects per 1,000 hours, labour cost per project and per hour; NULL on a 0 divisor."""
    return ds.select(
        "department",
        (ratio(F.col("num_projects").cast("double"), F.col("total_hours")) * 1000).alias("projects_per_1000_hours"),
        ratio(F.col("total_labor_cost"), F.col("num_projects")).alias("labor_cost_per_project"),
        ratio(F.col("total_labor_cost"), F.col("total_hours")).alias("labor_cost_per_hour"),
    )


def _distinct_names(names: Sequence[str], taken: set[str]) -> list[str]:
    """Column names that differ whatever their case: repeats get a number, as in "BIM (2)"."""
    taken, out = set(taken), []
    for name in names:
        new, number = name, 1
        while new.lower() in taken:
            number += 1
            new = f"{name} ({number})"
        taken.add(new.lower())
        out.append(new)
    return out


def project_department_matrix(code_dept: DataFrame, departments: Sequence[str] | None = None) -> DataFrame:
    """Hours by project code (rows) and department (one column each); gaps are 0.

    Rows or columns without a key are left out. Without an explicit department
    list the pivot values are discovered with one distinct query over the
    already-aggregated (code, department) table.
    """
    keyed = code_dept.where(F.col("project_code").isNotNull() & F.col("department").isNotNull())
    values = list(departments) if departments is not None else sorted(
        r["department"] for r in keyed.select("department").distinct().collect()
    )
    # A code's few departments are grouped as entries; rows get their full width only as they leave.
    booked = keyed.groupBy("project_code", "department").agg(F.sum("total_hours").alias("hours"))
    entries = booked.groupBy("project_code").agg(F.map_from_entries(F.collect_list(F.struct("department", "hours"))).alias("_hours"))
    # Gaps are filled by position, as names may differ only in case, which column lookup ignores.
    slots = [f"_d{i}" for i in range(len(values))]
    matrix = entries.select("project_code", *[F.try_element_at("_hours", F.lit(name)).alias(slot) for name, slot in zip(values, slots)])
    filled = matrix.fillna(0.0, subset=slots)
    return filled.toDF("project_code", *_distinct_names(values, {"project_code"}))


def department_collaboration(ts: DataFrame) -> DataFrame:
    """The project codes that each pair of departments shares, and the hours both booked to them.

    Hours are summed per code and department first, so a code meets itself once a department, not once an entry.
    """
    booked = ts.where("project_code is not null and department is not null").groupBy("project_code", "department").agg(F.sum("hours").alias("hours"))
    one = booked.select("project_code", F.col("department").alias("department_a"), F.col("hours").alias("hours_a"))
    other = booked.select("project_code", F.col("department").alias("department_b"), F.col("hours").alias("hours_b"))
    return one.join(other, "project_code").where("department_a < department_b").groupBy("department_a", "department_b").agg(
        F.count(F.lit(1)).alias("shared_projects"), F.sum("hours_a").alias("hours_a"), F.sum("hours_b").alias("hours_b"))


def overloaded_departments(ds: DataFrame, factor: float = 1.5) -> DataFrame:
    """Departments whose project count is strictly above ``factor`` times the mean."""
    mean = ds.agg(F.avg("num_projects").alias("mean_projects"))
    return (
        ds.crossJoin(mean)
        .where(F.col("num_projects") > F.lit(factor) * F.col("mean_projects"))
        .select("department", "num_projects", "mean_projects")
    )


def department_rankings(ds: DataFrame) -> DataFrame:
    """Three 1..N rankings with no shared places: hours, projects, cost per hour."""
    cost_per_hour = ratio(F.col("total_labor_cost"), F.col("total_hours"))
    base = ds.select("department", "total_hours", "num_projects", cost_per_hour.alias("cost_per_hour"))
    name = F.asc("department")
    return base.select(
        "department",
        "total_hours",
        "num_projects",
        "cost_per_hour",
        F.row_number().over(Window.orderBy(F.desc("total_hours"), name)).alias("hours_rank"),
        F.row_number().over(Window.orderBy(F.desc("num_projects"), name)).alias("projects_rank"),
        F.row_number()
        .over(Window.orderBy(F.asc_nulls_last(F.round(F.col("cost_per_hour"), 6)), name))
        .alias("cost_per_hour_rank"),
    )


def most_efficient_department(ds: DataFrame) -> DataFrame:
    """The department with most projects per 1,000 hours; 'Unknown' when none has a score."""
    scored = ds.select(
        "department", (ratio(F.col("num_projects").cast("double"), F.col("total_hours")) * 1000).alias("score")
    ).where(F.col("score").isNotNull())
    best = scored.agg(
        F.min_by(F.struct("department", "score"), F.struct(F.negative("score"), F.col("department"))).alias("b")
    )
    return best.select(
        F.coalesce(F.col("b.department"), F.lit("Unknown")).alias("department"),
        F.col("b.score").alias("score"),
    )


def departments_by_cost(ds: DataFrame, n: int | None = None) -> DataFrame:
    """Departments by labour cost, costliest first, with their position."""
    order = Window.orderBy(F.desc("total_labor_cost"), F.asc("department"))
    out = ds.select(F.row_number().over(order).alias("position"), "department", "total_labor_cost")
    return out.where(F.col("position") <= n) if n is not None else out


def department_hour_shares(ds: DataFrame) -> DataFrame:
    """Hours per department and their percentage of all department hours."""
    return share_of_total(ds, "department", "total_hours")


def department_projects(code_dept: DataFrame, fs: DataFrame, department: str | None = None) -> DataFrame:
    """Every registered project that each department (or the given one) worked on, with its share of hours and profit.

    Of summary rows sharing a code, the first in register order describes the project. Rows without a department
    or a code are in no row of the result.
    """
    described = ["project_name", "project_type", "status", "total_hours", "profit"]
    projects = fs.groupBy("project_code").agg(F.min_by(F.struct(*described), register_order_key()).alias("project"))
    booked = code_dept.where("department is not null and project_code is not null")
    if department is not None:
        booked = booked.where(F.col("department") == department)
    joined = booked.withColumnRenamed("total_hours", "hours").join(projects, "project_code").select("*", "project.*")
    share = ratio_or_zero(F.col("hours"), F.col("total_hours"))
    return joined.select(
        "department", "project_code", "project_name", "project_type", "status", "hours", "labor_cost",
        share.alias("hours_share"), F.col("profit").alias("project_profit"), (share * F.col("profit")).alias("profit_share"))


def department_efficiency(code_dept: DataFrame, fs: DataFrame) -> DataFrame:
    """Per department: mean efficiency over its distinct registered codes, 0 when none.

    A code's efficiency is that of its first register row. Distinct (department,
    code) pairs come from the aggregated timesheet, so repeated rows and hours do
    not matter.
    """
    first_score = fs.groupBy("project_code").agg(
        F.min_by("efficiency_score", register_order_key()).alias("_score")
    )
    pairs = code_dept.where(F.col("department").isNotNull()).select("department", "project_code")
    scored = pairs.join(first_score, "project_code", "left")
    per_dept = scored.groupBy("department").agg(F.coalesce(F.avg("_score"), F.lit(0.0)).alias("avg_efficiency"))
    order = Window.orderBy(F.desc("avg_efficiency"), F.asc("department"))
    return per_dept.select("department", "avg_efficiency", F.row_number().over(order).alias("position"))


# Reference SQL (DuckDB) stating what each query returns, over the raw input tables.
_FS = FINANCIAL_SUMMARY_MEDIAN_CTE

DEPARTMENT_PRODUCTIVITY_SQL = f"""{_FS}
SELECT department,
       CASE WHEN total_hours <> 0 THEN num_projects / total_hours * 1000 END AS projects_per_1000_hours,
       CASE WHEN num_projects <> 0 THEN total_labor_cost / num_projects END AS labor_cost_per_project,
       CASE WHEN total_hours <> 0 THEN total_labor_cost / total_hours END AS labor_cost_per_hour
FROM ds"""

OVERLOADED_DEPARTMENTS_SQL = f"""{_FS}
SELECT department, num_projects, (SELECT avg(num_projects) FROM ds) AS mean_projects
FROM ds WHERE num_projects > 1.5 * (SELECT avg(num_projects) FROM ds)"""

DEPARTMENT_RANKINGS_SQL = f"""{_FS},
r AS (SELECT department, total_hours, num_projects,
     CASE WHEN total_hours <> 0 THEN total_labor_cost / total_hours END AS cost_per_hour FROM ds)
SELECT department, total_hours, num_projects, cost_per_hour,
       CAST(row_number() OVER (ORDER BY total_hours DESC, department) AS INTEGER) AS hours_rank,
       CAST(row_number() OVER (ORDER BY num_projects DESC, department) AS INTEGER) AS projects_rank,
       CAST(row_number() OVER (ORDER BY round(cost_per_hour, 6) ASC NULLS LAST, department) AS INTEGER)
 AS cost_per_hour_rank
FROM r"""

MOST_EFFICIENT_DEPARTMENT_SQL = f"""{_FS},
s AS (SELECT department, CASE WHEN total_hours <> 0 THEN num_projects / total_hours * 1000 END AS score FROM ds),
b AS (SELECT department, score FROM s WHERE score IS NOT NULL ORDER BY score DESC, department LIMIT 1)
SELECT coalesce((SELECT department FROM b), 'Unknown') AS department, (SELECT score FROM b) AS score"""

DEPARTMENTS_BY_COST_SQL = f"""{_FS}
SELECT CAST(row_number() OVER (ORDER BY total_labor_cost DESC, department) AS INTEGER) AS position,
       department, total_labor_cost
FROM ds"""

DEPARTMENT_HOUR_SHARES_SQL = f"""{_FS}
SELECT department, total_hours,
       CASE WHEN sum(total_hours) OVER () <> 0 THEN total_hours / sum(total_hours) OVER () * 100 END AS share
FROM ds"""

DEPARTMENT_EFFICIENCY_SQL = f"""{_FS},
firsts AS (
  SELECT project_code, arg_min(efficiency_score,
 (CASE WHEN project_type = 'GS' THEN 0 ELSE 1 END, source, row_index)) AS score
  FROM fs GROUP BY project_code
),
pairs AS (SELECT DISTINCT department, project_code FROM ts WHERE department IS NOT NULL),
per AS (SELECT p.department, coalesce(avg(f.score), 0) AS avg_efficiency
FROM pairs p LEFT JOIN firsts f ON f.project_code = p.project_code GROUP BY p.department)
SELECT department, avg_efficiency,
       CAST(row_number() OVER (ORDER BY avg_efficiency DESC, department) AS INTEGER) AS position
FROM per"""


DEPARTMENT_PROJECT_REPORT_SQL = f"""{_FS},
firsts AS (
  SELECT * FROM fs
  QUALIFY row_number() OVER (PARTITION BY project_code ORDER BY project_type, source, row_index) = 1
),
booked AS (
  SELECT ts.department, project_code, sum(hours) AS hours,
         sum(hours * (coalesce(s.salary, (SELECT avg(salary) FROM salaries)) / 2080.0)) AS labor_cost
  FROM ts LEFT JOIN salaries s ON s.department = ts.department
  WHERE ts.department IS NOT NULL AND project_code IS NOT NULL GROUP BY ALL
)
SELECT b.department, b.project_code, f.project_name, f.project_type, f.status, b.hours, b.labor_cost,
       CASE WHEN f.total_hours > 0 THEN b.hours / f.total_hours ELSE 0 END AS hours_share, f.profit AS project_profit,
       CASE WHEN f.total_hours > 0 THEN b.hours / f.total_hours ELSE 0 END * f.profit AS profit_share
FROM booked b JOIN firsts f ON f.project_code = b.project_code"""
