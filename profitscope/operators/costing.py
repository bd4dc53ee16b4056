"""Labour costing and effort aggregation over the clean timesheet.

The timesheet is the large table. It is scanned and shuffled once, into
``code_department_effort``: one row per (project code, department) with summed
hours, task count and labour cost. Every per-project and per-department figure
is a cheap second aggregation of that table, so the raw rows never shuffle
twice. Map-side partial aggregation collapses hot keys (the firm-wide programme
code, rows with no code) before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from profitscope.functions.numeric import ratio


def fallback_salary(salaries: DataFrame) -> Column:
    """Unweighted mean salary of the rate card, as a scalar subquery."""
    return salaries.agg(F.avg("salary")).scalar()


def rate_card(salaries: DataFrame, hours_per_year: float = 2080.0) -> DataFrame:
    """Hourly rate per department, plus one fallback row (department NULL)."""
    listed = salaries.select(
        "department",
        F.lit(False).alias("is_fallback"),
        F.col("salary").cast("double").alias("salary"),
        (F.col("salary") / F.lit(hours_per_year)).alias("hourly_rate"),
    )
    fallback = salaries.agg(F.avg("salary").alias("salary")).select(
        F.lit(None).cast("string").alias("department"),
        F.lit(True).alias("is_fallback"),
        "salary",
        (F.col("salary") / F.lit(hours_per_year)).alias("hourly_rate"),
    )
    return listed.unionByName(fallback)


def cost_timesheet(ts: DataFrame, salaries: DataFrame, hours_per_year: float = 2080.0) -> DataFrame:
    """Add ``hourly_rate`` and ``labor_cost = hours * hourly_rate`` to each timesheet row.

    The rate comes from the rate-card row with exactly the same department; any
    other department, NULL included, is charged the mean rate. The rate card is
    a lookup of one row per department, which the planner broadcasts when small.
    """
    rates = salaries.select(F.col("department").alias("_rate_dept"), F.col("salary").alias("_salary"))
    joined = ts.join(rates, ts["department"] == rates["_rate_dept"], "left")
    rate = F.coalesce(F.col("_salary"), fallback_salary(salaries)) / F.lit(hours_per_year)
    return (
        joined.withColumn("hourly_rate", rate)
        .withColumn("labor_cost", F.col("hours") * F.col("hourly_rate"))
        .drop("_rate_dept", "_salary")
    )


def code_department_effort(ts: DataFrame, salaries: DataFrame, hours_per_year: float = 2080.0) -> DataFrame:
    """One row per (project_code, department), NULLs included as keys.

    Columns: total_hours, num_tasks (non-NULL tasks), labor_cost. Repeated rows
    count each time.
    """
    booked = ts.groupBy("project_code", "department").agg(F.sum("hours").alias("hours"), F.count("task").alias("num_tasks"))
    costed = cost_timesheet(booked, salaries, hours_per_year)
    return costed.select("project_code", "department", F.col("hours").alias("total_hours"), "num_tasks", "labor_cost")


def effort_as_of(ts: DataFrame, salaries: DataFrame, dates: list[dt.date], hours_per_year: float = 2080.0) -> DataFrame:
    """Per project_code: what each of ``dates`` added to its hours and labour, as an array ``added`` in their order.

    A row belongs to the first date by whose end, in UTC, it was loaded. ``total_as_of`` adds up the entries. So a
    code stays one row, however many dates there are.
    """
    days = sorted(set(dates))
    midnights = [dt.datetime.combine(day + dt.timedelta(1), dt.time(), dt.timezone.utc) for day in days]
    first = F.coalesce(*[F.when(F.col("loaded_at") < F.lit(after), F.lit(k)) for k, after in enumerate(midnights)])
    known = ts.where("project_code is not null").withColumn("_first", first).where("_first is not null")
    booked = known.groupBy("project_code", "department", "_first").agg(F.sum("hours").alias("hours"))
    costed = cost_timesheet(booked, salaries, hours_per_year).groupBy("project_code", "_first").agg(
        F.sum("hours").alias("hours"), F.sum("labor_cost").alias("labor_cost")
    )
    day = F.get(F.array(*map(F.lit, days)), F.col("_first")).alias("since")
    return costed.groupBy("project_code").agg(F.sort_array(F.collect_list(F.struct(day, "hours", "labor_cost"))).alias("added"))


def total_as_of(figure: str, day: Column) -> Column:
    """``hours`` or ``labor_cost`` of a row of ``effort_as_of`` by the end of ``day``; 0 if nothing was booked by then."""
    counted = F.filter("added", lambda entry: entry["since"] <= day)
    return F.coalesce(F.aggregate(counted, F.lit(0.0), lambda total, entry: total + entry[figure]), F.lit(0.0))


def dated_labor_cost(ts: DataFrame, card: DataFrame, salaries: DataFrame, hours_per_year: float = 2080.0) -> DataFrame:
    """Per non-NULL code: total_hours, labor_cost and fallback_hours, each row paid by the rate valid when it was loaded.

    ``card`` has department, salary, valid_from and valid_to (dates, both included; NULL: open). A row loaded on a
    day (in UTC) for which its department has no salary is paid the mean of all salaries valid that day, or of
    ``salaries`` if there is none; fallback_hours are the hours of such rows. Where periods overlap, the one that
    began last counts. The timesheet is summed by day first; a department's periods then arrive as one array, so
    that each sum meets one row however often the department's pay changed.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("loaded_at") / F.lit(86400)).cast("int")).alias("day")
    booked = ts.where("project_code is not null").groupBy("project_code", "department", day).agg(F.sum("hours").alias("hours"))
    periods = card.groupBy(F.col("department").alias("_department")).agg(
        F.sort_array(F.collect_list(F.struct("valid_from", "valid_to", "salary")), asc=False).alias("_periods"))
    valid = F.filter("_periods", lambda p: F.coalesce(p["valid_from"] <= F.col("day"), F.lit(True)) & F.coalesce(p["valid_to"] >= F.col("day"), F.lit(True)))
    known = booked.join(periods, F.col("department") == F.col("_department"), "left").withColumn("_own", F.get(valid, F.lit(0))["salary"])

    span = booked.agg(F.min("day").alias("first"), F.max("day").alias("last"))
    start, end = F.greatest("valid_from", "first"), F.least("valid_to", "last")
    daily = card.crossJoin(span).where(start <= end).select(F.explode(F.sequence(start, end)).alias("day"), "salary")
    means = daily.groupBy("day").agg(F.avg("salary").alias("_mean"))
    pay = F.coalesce("_own", "_mean", fallback_salary(salaries))
    return known.join(means, "day", "left").groupBy("project_code").agg(
        F.sum("hours").alias("total_hours"),
        F.sum(F.col("hours") * pay / F.lit(hours_per_year)).alias("labor_cost"),
        F.sum(F.when(F.col("_own").isNull(), F.col("hours")).otherwise(0.0)).alias("fallback_hours"),
    )


def project_effort_and_labor(code_dept: DataFrame) -> DataFrame:
    """Per non-NULL code: hours, distinct non-NULL departments, tasks, labour cost."""
    return (
        code_dept.where(F.col("project_code").isNotNull())
        .groupBy("project_code")
        .agg(
            F.sum("total_hours").alias("total_hours"),
            F.count("department").alias("num_departments"),
            F.sum("num_tasks").alias("num_tasks"),
            F.sum("labor_cost").alias("labor_cost"),
        )
    )


def project_effort(code_dept: DataFrame) -> DataFrame:
    """Per non-NULL code: total_hours, num_departments, num_tasks."""
    return project_effort_and_labor(code_dept).select(
        "project_code", "total_hours", "num_departments", "num_tasks"
    )


def project_labor_cost(code_dept: DataFrame) -> DataFrame:
    """Per non-NULL code: labor_cost, the sum of its entries' hours times rate."""
    return project_effort_and_labor(code_dept).select("project_code", "labor_cost")


DEPARTMENT_COLUMNS = [
    "department",
    "num_projects",
    "num_tasks",
    "total_hours",
    "average_salary",
    "hourly_rate",
    "total_labor_cost",
    "hours_per_project",
    "hours_per_task",
]


def department_summary(code_dept: DataFrame, salaries: DataFrame, hours_per_year: float = 2080.0) -> DataFrame:
    """Per non-NULL department, over all its hours (coded or not).

    num_projects counts distinct non-NULL codes, registered or not. Labour cost is
    the department's hours at its rate (mean rate when it is not on the card).
    """
    agg = (
        code_dept.where(F.col("department").isNotNull())
        .groupBy("department")
        .agg(
            F.sum("total_hours").alias("total_hours"),
            F.count("project_code").alias("num_projects"),
            F.sum("num_tasks").alias("num_tasks"),
        )
    )
    rates = salaries.select(F.col("department").alias("_rate_dept"), F.col("salary").alias("_salary"))
    joined = agg.join(rates, agg["department"] == rates["_rate_dept"], "left")
    return (
        joined.withColumn(
            "average_salary", F.coalesce(F.col("_salary").cast("double"), fallback_salary(salaries))
        )
        .withColumn("hourly_rate", F.col("average_salary") / F.lit(hours_per_year))
        .withColumn("total_labor_cost", F.col("total_hours") * F.col("hourly_rate"))
        .withColumn("hours_per_project", ratio(F.col("total_hours"), F.col("num_projects")))
        .withColumn("hours_per_task", ratio(F.col("total_hours"), F.col("num_tasks")))
        .select(*DEPARTMENT_COLUMNS)
    )


CLEAN_TS_CTE = r"""
ts AS (
  SELECT department, task, date_text,
         nullif(regexp_extract(project, '((?:GS|ISS)\p{Nd}+[-\p{L}\p{N}_]*)', 1), '') AS project_code,
         CASE WHEN regexp_full_match(trim(hours), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN CAST(trim(hours) AS DOUBLE) ELSE 0 END AS hours
  FROM timesheet
)"""

RATE_CARD_SQL = """
SELECT department, false AS is_fallback, salary, salary / 2080.0 AS hourly_rate FROM salaries
UNION ALL
SELECT CAST(NULL AS VARCHAR), true, avg(salary), avg(salary) / 2080.0 FROM salaries
"""

PROJECT_EFFORT_SQL = f"""
WITH {CLEAN_TS_CTE}
SELECT project_code, sum(hours) AS total_hours, count(DISTINCT department) AS num_departments,
       count(task) AS num_tasks
FROM ts WHERE project_code IS NOT NULL GROUP BY project_code
"""

PROJECT_LABOR_COST_SQL = f"""
WITH {CLEAN_TS_CTE}
SELECT project_code,
       sum(hours * (coalesce(s.salary, (SELECT avg(salary) FROM salaries)) / 2080.0)) AS labor_cost
FROM ts LEFT JOIN salaries s ON s.department = ts.department
WHERE project_code IS NOT NULL GROUP BY project_code
"""

DEPARTMENT_SUMMARY_CTE_BODY = """
dept_agg AS (
  SELECT department, count(DISTINCT project_code) AS num_projects, count(task) AS num_tasks,
         sum(hours) AS total_hours
  FROM ts WHERE department IS NOT NULL GROUP BY department
), dept_rated AS (
  SELECT a.*, coalesce(s.salary, (SELECT avg(salary) FROM salaries)) AS average_salary
  FROM dept_agg a LEFT JOIN salaries s ON s.department = a.department
), ds AS (
  SELECT department, num_projects, num_tasks, total_hours, average_salary,
         average_salary / 2080.0 AS hourly_rate,
         total_hours * (average_salary / 2080.0) AS total_labor_cost,
         CASE WHEN num_projects <> 0 THEN total_hours / num_projects END AS hours_per_project,
         CASE WHEN num_tasks <> 0 THEN total_hours / num_tasks END AS hours_per_task
  FROM dept_rated
)"""

DEPARTMENT_SUMMARY_SQL = f"WITH {CLEAN_TS_CTE},{DEPARTMENT_SUMMARY_CTE_BODY}\nSELECT * FROM ds\n"
