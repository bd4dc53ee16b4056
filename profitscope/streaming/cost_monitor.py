"""Alerts on projects whose margin gets too low, as their timesheet rows arrive.

A keyed table holds, for each project code, its latest load, the labour cost before it and the
highest that this ever was after a complete load. An alert is raised at the load that first takes
the labour past its limit, which shows from these figures alone: no timesheet row is read again.

Rows arrive in the order of ``loaded_at``; a load may be split over several batches. The latest
load of a code stays open: its alerts are written at once, and again if more of its rows come.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from profitscope.operators.clean import coded_timesheet
from profitscope.operators.costing import cost_timesheet
from profitscope.operators.impute import IDENTITY
from profitscope.streaming.timesheet_streams import BATCH, read_keyed_table, upsert_by_key

#: An alert holds while the margin in percent is below its limit.
LIMITS = {"low_margin": 15.0, "loss": 0.0}
ALERT_KEYS = [*IDENTITY, "alert", "raised_at"]
ALERT_COLUMNS = [*IDENTITY, "project_code", "alert", "raised_at", "labor_cost", "margin", "from_start"]

#: What is kept of a code: its latest load, that load's labour, and the total and highest total before it.
STATE = "project_code string, loaded_at timestamp, cost double, closed double, peak double"


def running_costs(rows: DataFrame, earlier: DataFrame, salaries: DataFrame, hours_per_year: float = 2080.0) -> DataFrame:
    """Labour cost of each project code after each load of the timesheet ``rows``, with the highest before it.

    ``earlier`` has the codes' ``STATE`` before these rows; the rows marked ``latest`` hold the new one.
    """
    booked = coded_timesheet(rows).where("loaded_at is not null")
    costed = cost_timesheet(booked, salaries, hours_per_year)
    new = costed.groupBy("project_code", "loaded_at").agg(F.sum("labor_cost").alias("cost"))
    sides = new.withColumn("is_new", F.lit(True)).unionByName(earlier.withColumn("is_new", F.lit(False)), allowMissingColumns=True)
    loads = sides.groupBy("project_code", "loaded_at").agg(
        F.sum("cost").alias("cost"), F.max("closed").alias("start"), F.max("peak").alias("highest"),
        F.max("is_new").alias("is_new"), F.max(~F.col("is_new")).alias("reopened"))
    code = Window.partitionBy("project_code")
    ordered = code.orderBy("loaded_at")
    begun = loads.withColumns({
        "start": F.coalesce(F.max("start").over(code), F.lit(0.0)),
        "highest": F.max("highest").over(code),
        "is_new": F.max("is_new").over(code),
        "place": F.row_number().over(ordered),
        "latest": F.lead("loaded_at").over(ordered).isNull(),
    }).where("is_new")
    added = F.col("cost") + F.when(F.col("place") == 1, F.col("start")).otherwise(0.0)
    totals = begun.withColumn("labor_cost", F.sum(added).over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
    return totals.select(
        "project_code", "loaded_at", "cost", "labor_cost", "reopened", "latest",
        F.coalesce(F.lag("labor_cost").over(ordered), "start").alias("closed"),
        F.greatest("highest", F.max("labor_cost").over(ordered.rowsBetween(Window.unboundedPreceding, -1))).alias("peak"),
    )


def _margin(labor: Column) -> Column:
    return (F.col("contract_price") - F.col("purchase_cost") - labor) / F.col("contract_price") * 100


def raised_alerts(points: DataFrame, projects: DataFrame) -> DataFrame:
    """The alerts that each point of ``running_costs`` raises on its registered projects; ``holds`` is false where one is taken back."""
    watched = projects.where("contract_price > 0 and purchase_cost > 0").select(*IDENTITY, "project_code", "contract_price", "purchase_cost")
    limits = F.explode(F.array(*[F.struct(F.lit(name).alias("alert"), F.lit(limit).alias("limit")) for name, limit in LIMITS.items()]))
    rising = points.where("peak is null or labor_cost > peak or reopened")
    judged = rising.join(watched, "project_code").select("*", limits.alias("rule")).select("*", "rule.*")
    held_before = F.coalesce(_margin(F.col("peak")) < F.col("limit"), F.lit(False))
    return judged.select(
        *IDENTITY,
        "project_code",
        "alert",
        F.col("loaded_at").alias("raised_at"),
        "labor_cost",
        _margin(F.col("labor_cost")).alias("margin"),
        (_margin(F.lit(0.0)) < F.col("limit")).alias("from_start"),
        ((_margin(F.col("labor_cost")) < F.col("limit")) & ~held_before).alias("holds"),
        "reopened",
    ).where("holds or reopened").drop("reopened")


def start_cost_monitor(
    stream: DataFrame,
    projects: DataFrame,
    salaries: DataFrame,
    target: str,
    checkpoint: str,
    hours_per_year: float = 2080.0,
    available_now: bool = True,
) -> StreamingQuery:
    """Write alerts on ``projects`` to ``target`` as timesheet rows arrive; ``read_cost_alerts`` reads them."""

    spark, costs = projects.sparkSession, f"{target}/running_costs"
    # An empty table to start from; one that is there stays as it is.
    spark.createDataFrame([], STATE).write.mode("ignore").parquet(f"{costs}/{BATCH}=-1")

    def write(rows: DataFrame, batch_id: int) -> None:
        # A replayed batch starts from what was known before it, and replaces what it wrote.
        earlier = read_keyed_table(rows.sparkSession, costs, ["project_code"], before=batch_id)
        points = running_costs(rows, earlier, salaries, hours_per_year).persist()
        upsert_by_key(points.where("latest").select(*earlier.columns), costs, batch_id)
        upsert_by_key(raised_alerts(points, projects), f"{target}/alerts", batch_id)
        points.unpersist()

    writer = stream.writeStream.foreachBatch(write)
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_cost_alerts(spark: SparkSession, target: str) -> DataFrame:
    """Every alert raised so far, once; it stays when the margin recovers."""
    return read_keyed_table(spark, f"{target}/alerts", ALERT_KEYS).where("holds").select(*ALERT_COLUMNS)
