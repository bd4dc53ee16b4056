"""Period figures and alerts over the dated snapshot history.

Every snapshot row in the period counts, reruns of a date and exact repeats
included, so a date appended twice doubles the sums but not the distinct count.
Reading the history with a ``report_date`` range prunes date partitions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from profitscope.operators.clean import UNKNOWN


def default_period(today: dt.date | None = None) -> tuple[dt.date, dt.date]:
    """First day of the current month up to today."""
    day = today or dt.date.today()
    return day.replace(day=1), day


def in_period(snap: DataFrame, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Rows with report_date in [start, end]."""
    return snap.where(
        F.col("report_date").between(F.lit(start).cast("date"), F.lit(end).cast("date"))
    )


def _as_double(c: Column) -> Column:
    return c.cast("double")


def _mean(name: str) -> Column:
    """Mean of a decimal column as a double: the exact decimal sum over the count.

    ``avg`` of a decimal rounds to the decimal's scale plus four places.
    """
    return F.sum(name).cast("double") / F.count(name)


def period_summary(snap: DataFrame) -> DataFrame:
    """Distinct codes, summed money and hours, and unweighted mean margin; 0 when empty."""
    zero = F.lit(0.0)
    return snap.agg(
        F.count_distinct("project_code").alias("total_projects"),
        F.coalesce(_as_double(F.sum("contract_price")), zero).alias("total_revenue"),
        F.coalesce(_as_double(F.sum("total_cost")), zero).alias("total_cost"),
        F.coalesce(_as_double(F.sum("profit")), zero).alias("total_profit"),
        F.coalesce(_mean("profit_margin"), zero).alias("avg_profit_margin"),
        F.coalesce(_as_double(F.sum("total_hours")), zero).alias("total_hours"),
    )


def period_by_type(snap: DataFrame) -> DataFrame:
    """Row count, total profit and mean margin per project type."""
    return snap.groupBy("project_type").agg(
        F.count(F.lit(1)).alias("count"),
        _as_double(F.sum("profit")).alias("total_profit"),
        _mean("profit_margin").alias("avg_margin"),
    )


def period_by_status(snap: DataFrame) -> DataFrame:
    """GS rows with a known status: row count and mean margin per status."""
    return (
        snap.where((F.col("project_type") == "GS") & (F.col("status") != UNKNOWN))
        .groupBy("status")
        .agg(F.count(F.lit(1)).alias("count"), _mean("profit_margin").alias("avg_margin"))
    )


def period_top_departments(dept_snap: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` departments with the most summed hours, with cost and mean project count."""
    per_dept = dept_snap.groupBy("department_name").agg(
        _as_double(F.sum("total_hours")).alias("total_hours"),
        _as_double(F.sum("total_labor_cost")).alias("total_cost"),
        F.avg("num_projects").alias("avg_projects"),
    )
    order = [F.desc("total_hours"), F.asc("department_name")]
    top = per_dept.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "department_name",
        "total_hours",
        "total_cost",
        "avg_projects",
    )


def _loss_message(n: Column, total_loss: Column) -> Column:
    return F.format_string("%d projects with total loss of ¥%s", n, F.format_number(total_loss, 2))


def _low_efficiency_message(n: Column) -> Column:
    return F.format_string("%d projects with low efficiency scores", n)


def loss_alert(snap: DataFrame) -> DataFrame:
    """One high-severity row when any snapshot row shows a loss; none otherwise."""
    losses = snap.where(F.col("profit") < 0).agg(
        F.count(F.lit(1)).alias("n"), F.abs(F.sum("profit")).alias("total_loss")
    )
    return losses.where(F.col("n") > 0).select(
        F.lit("loss_making_projects").alias("alert_type"),
        F.lit("high").alias("severity"),
        "n",
        F.col("total_loss").cast("decimal(25,2)").alias("total_loss"),
        _loss_message(F.col("n"), F.col("total_loss")).alias("message"),
    )


def low_efficiency_alert(snap: DataFrame, threshold: float = 100.0) -> DataFrame:
    """One medium-severity row when rows with hours score below ``threshold``; none otherwise."""
    low = snap.where(
        (F.col("efficiency_score") < F.lit(threshold)) & (F.col("total_hours") > 0)
    ).agg(F.count(F.lit(1)).alias("n"))
    return low.where(F.col("n") > 0).select(
        F.lit("low_efficiency").alias("alert_type"),
        F.lit("medium").alias("severity"),
        "n",
        _low_efficiency_message(F.col("n")).alias("message"),
    )


def month_to_date(snap: DataFrame, start: dt.date, end: dt.date, threshold: float = 100.0) -> DataFrame:
    """For each day from ``start`` to ``end``: run_date, and the summary and alerts of its month up to that day.

    The history is aggregated to its report dates first, and a day adds up the dates of its month
    so far. A project counts on the first date of the month that has it.
    """
    rows = in_period(snap, start.replace(day=1), end)
    month, losing = F.trunc("report_date", "month"), F.col("profit") < 0
    summed = ("contract_price", "total_cost", "profit", "profit_margin", "total_hours")
    dates = rows.groupBy("report_date").agg(
        *[F.sum(c).alias(c) for c in summed],
        F.count("profit_margin").alias("margins"),
        F.count_if(losing).alias("losses"),
        F.sum(F.when(losing, F.col("profit"))).alias("lost"),
        F.count_if((F.col("efficiency_score") < threshold) & (F.col("total_hours") > 0)).alias("low"),
    )
    first_seen = rows.where("project_code is not null").groupBy(month, "project_code").agg(F.min("report_date").alias("report_date"))
    dates = dates.join(first_seen.groupBy("report_date").agg(F.count("*").alias("projects")), "report_date", "left")
    days = snap.sparkSession.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("run_date"))
    so_far = (month == F.trunc("run_date", "month")) & (F.col("report_date") <= F.col("run_date"))
    counted = ("projects", "margins", "losses", "low")
    total = days.join(dates, so_far, "left").groupBy("run_date").agg(
        *[F.sum(c).alias(c) for c in (*summed, "lost")], *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counted]
    )

    def figure(value: Column, name: str) -> Column:
        return F.coalesce(_as_double(value), F.lit(0.0)).alias(name)

    def alert(kind: str, severity: str, n: str, message: Column) -> Column:
        return F.when(F.col(n) > 0, F.struct(F.lit(kind).alias("type"), F.lit(severity).alias("severity"), message.alias("message")))

    lost = F.abs("lost").cast("decimal(25,2)")
    return total.select(
        "run_date",
        F.struct(
            F.col("projects").alias("total_projects"),
            figure(F.col("contract_price"), "total_revenue"),
            figure(F.col("total_cost"), "total_cost"),
            figure(F.col("profit"), "total_profit"),
            figure(_as_double(F.col("profit_margin")) / F.nullif("margins", F.lit(0)), "avg_profit_margin"),
            figure(F.col("total_hours"), "total_hours"),
        ).alias("summary"),
        F.array_compact(F.array(
            alert("loss_making_projects", "high", "losses", _loss_message(F.col("losses"), lost)),
            alert("low_efficiency", "medium", "low", _low_efficiency_message(F.col("low"))),
        )).alias("alerts"),
    )


def alerts(snap: DataFrame, threshold: float = 100.0) -> DataFrame:
    """Both alerts as (order, type, severity, message), loss first."""
    return loss_alert(snap).select(
        F.lit(1).alias("_order"), F.col("alert_type").alias("type"), "severity", "message"
    ).unionByName(
        low_efficiency_alert(snap, threshold).select(
            F.lit(2).alias("_order"), F.col("alert_type").alias("type"), "severity", "message"
        )
    )


def period_trends(snap: DataFrame) -> DataFrame:
    """Figures of each report date, their change since the date before, and projects that turned to a loss or back.

    A project's profit is compared with that on its own latest earlier date. Rows without a code have none.
    """
    sums = {"revenue": "contract_price", "profit": "profit", "hours": "total_hours"}
    dates = snap.groupBy("report_date").agg(
        F.count_distinct("project_code").alias("total_projects"),
        *[F.sum(c).alias(f"total_{name}") for name, c in sums.items()],
        _mean("profit_margin").alias("avg_profit_margin"),
    )
    by_date = Window.orderBy(F.asc_nulls_last("report_date"))  # one row a date
    changes = {f"{name}_change": F.col(f"total_{name}") - F.lag(f"total_{name}").over(by_date) for name in sums}
    dates = dates.withColumns({name: c.cast(dates.schema[f"total_{name[:-7]}"].dataType) for name, c in changes.items()})
    results = snap.where("project_code is not null").groupBy("report_date", "project_code").agg(F.sum("profit").alias("profit"))
    before = F.lag("profit").over(Window.partitionBy("project_code").orderBy("report_date"))
    turns = results.withColumn("before", before).groupBy(F.col("report_date").alias("_date")).agg(
        F.count_if((F.col("profit") < 0) & (F.col("before") >= 0)).alias("new_losses"),
        F.count_if((F.col("profit") >= 0) & (F.col("before") < 0)).alias("recovered"),
    )
    turned = [F.coalesce(c, F.lit(0)).alias(c) for c in ("new_losses", "recovered")]
    return dates.join(turns, F.col("report_date").eqNullSafe(F.col("_date")), "left").select(*dates.columns, *turned)


_IN_SEPTEMBER = "report_date BETWEEN DATE '2024-09-01' AND DATE '2024-09-30'"

# Reference SQL (DuckDB) for the period queries over September 2024.
READ_SNAPSHOTS_SQL = f"SELECT * FROM project_snapshots WHERE {_IN_SEPTEMBER}"

PERIOD_SUMMARY_SQL = f"""
SELECT count(DISTINCT project_code) AS total_projects,
       CAST(coalesce(sum(contract_price), 0) AS DOUBLE) AS total_revenue,
       CAST(coalesce(sum(total_cost), 0) AS DOUBLE) AS total_cost,
       CAST(coalesce(sum(profit), 0) AS DOUBLE) AS total_profit,
       CAST(coalesce(avg(profit_margin), 0) AS DOUBLE) AS avg_profit_margin,
       CAST(coalesce(sum(total_hours), 0) AS DOUBLE) AS total_hours
FROM project_snapshots WHERE {_IN_SEPTEMBER}"""

PERIOD_BY_TYPE_SQL = f"""
SELECT project_type, count(*) AS count, CAST(sum(profit) AS DOUBLE) AS total_profit,
       CAST(avg(profit_margin) AS DOUBLE) AS avg_margin
FROM project_snapshots WHERE {_IN_SEPTEMBER} GROUP BY project_type"""

PERIOD_BY_STATUS_SQL = f"""
SELECT status, count(*) AS count, CAST(avg(profit_margin) AS DOUBLE) AS avg_margin
FROM project_snapshots WHERE {_IN_SEPTEMBER} AND project_type = 'GS' AND status <> 'Unknown' GROUP BY status"""

PERIOD_TOP_DEPARTMENTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY sum(total_hours) DESC, department_name) AS INTEGER) AS rank,
       department_name, CAST(sum(total_hours) AS DOUBLE) AS total_hours,
       CAST(sum(total_labor_cost) AS DOUBLE) AS total_cost, avg(num_projects) AS avg_projects
FROM department_snapshots WHERE {_IN_SEPTEMBER} GROUP BY department_name
ORDER BY sum(total_hours) DESC, department_name LIMIT 10"""

LOSS_ALERT_SQL = f"""
SELECT 'loss_making_projects' AS alert_type, 'high' AS severity, count(*) AS n,
       CAST(abs(sum(profit)) AS DECIMAL(25, 2)) AS total_loss,
       printf('%d projects with total loss of ¥%s', count(*), format('{{:,.2f}}', CAST(abs(sum(profit)) AS DOUBLE)))
         AS message
FROM project_snapshots WHERE {_IN_SEPTEMBER} AND profit < 0 HAVING count(*) > 0"""

LOW_EFFICIENCY_ALERT_SQL = f"""
SELECT 'low_efficiency' AS alert_type, 'medium' AS severity, count(*) AS n,
       printf('%d projects with low efficiency scores', count(*)) AS message
FROM project_snapshots WHERE {_IN_SEPTEMBER} AND efficiency_score < 100 AND total_hours > 0 HAVING count(*) > 0"""
