"""A stored financial summary that takes in new timesheet uploads.

The store holds what each upload booked, summed by workbook, project and department. A new upload
is compared with the one that it replaces; only projects whose figures differ are worked out again,
from those sums. The timesheet's earlier rows are never read again.

An update adds one batch to each table of the store, to the summary last. After a crash in between,
taking in the same uploads again completes the update. Which uploads are withdrawn and which projects
are touched is written before it is joined with the bookings: such lists are mostly short, and by their
size on disk Spark can tell that the bookings need no shuffle to meet them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profitscope.operators import clean, costing, summary
from profitscope.operators.impute import IDENTITY, impute_prices
from profitscope.params import DEFAULT_PARAMS, AnalysisParams
from profitscope.streaming.timesheet_streams import BATCH, read_keyed_table, upsert_by_key

BOOKING_KEYS = ["source", "project_code", "department"]
_FIGURES = ["hours", "num_tasks", "num_rows"]


def create_store(projects: DataFrame, store: str, params: AnalysisParams = DEFAULT_PARAMS) -> None:
    """Start a store in the new folder ``store``: all registered projects, prices and costs filled by medians, no hours yet."""
    imputed = impute_prices(projects, params, "median")
    imputed.write.parquet(f"{store}/projects")
    imputed = projects.sparkSession.read.parquet(f"{store}/projects")
    upsert_by_key(_summarised(imputed, None, params), f"{store}/summary", 0)
    _finish(projects.sparkSession, store, 0)


def _summarised(projects: DataFrame, effort: DataFrame | None, params: AnalysisParams) -> DataFrame:
    if effort is None:
        types = {"total_hours": "double", "labor_cost": "double"}
        effort = projects.limit(0).select("project_code", *[F.lit(0).cast(types.get(c, "long")).alias(c) for c in summary.EFFORT_COLUMNS])
    return summary.with_profit_metrics(summary.attach_effort(projects, effort), params.margin_cap).select(*summary.FINANCIAL_COLUMNS)


def read_summary(spark: SparkSession, store: str) -> DataFrame:
    """The financial summary as it stands."""
    return read_keyed_table(spark, f"{store}/summary", IDENTITY)


def _finish(spark: SparkSession, store: str, batch: int) -> None:
    upsert_by_key(spark.range(1), f"{store}/finished", batch)


def _next_batch(spark: SparkSession, store: str) -> int:
    return spark.read.parquet(f"{store}/finished").agg(F.max(BATCH)).first()[0] + 1


def _bookings(uploads: DataFrame) -> DataFrame:
    """Hours, tasks and rows of each workbook's latest upload by project and department, rows without either included.

    Lines are cut to what is summed before they are shuffled; the text of their cells is most of a timesheet.
    """
    lines = clean.clean_timesheet(uploads).select(
        "source", "row_index", "loaded_at", "project_code", "department", "hours", F.col("task").isNotNull().alias("has_task"))
    return clean.current_loads(lines).groupBy(*BOOKING_KEYS).agg(
        F.max("loaded_at").alias("loaded_at"), F.sum("hours").alias("hours"), F.count_if("has_task").alias("num_tasks"), F.count(F.lit(1)).alias("num_rows"))


def _touched_codes(bookings: DataFrame, withdrawn: DataFrame, batch: int) -> DataFrame:
    """The project codes with bookings that ``batch`` adds, changes or withdraws."""
    added, replaced = bookings.where(F.col(BATCH) == batch), withdrawn.select("source")
    again = added.join(replaced, "source", "left_semi").unionByName(bookings.join(withdrawn, ["source", BATCH], "left_semi"))
    # A booking that is the same in the old and the new upload comes twice.
    changed = again.groupBy(*BOOKING_KEYS, *_FIGURES).agg(F.count(F.lit(1)).alias("times")).where("times = 1")
    return added.join(replaced, "source", "left_anti").select("project_code").union(changed.select("project_code")).distinct()


def take_in(spark: SparkSession, store: str, uploads: DataFrame, salaries: DataFrame, params: AnalysisParams = DEFAULT_PARAMS) -> None:
    """Bring the store up to date with ``uploads``, raw timesheet rows of whole uploads.

    An upload (the rows with one source and loaded_at) replaces the earlier one of its workbook, lines that it
    no longer has included; one that isn't newer than the stored one changes nothing. Rows of projects without
    added, changed or withdrawn lines are not written again.
    """
    batch, path = _next_batch(spark, store), f"{store}/bookings"
    new = _bookings(uploads)
    if batch > 1:  # the first uploads replace none
        stored = spark.read.parquet(path).where(F.col(BATCH) < batch).groupBy("source").agg(F.max("loaded_at").alias("stored_load"))
        new = new.join(stored, "source", "left").where("stored_load is null or loaded_at > stored_load").drop("stored_load")
    upsert_by_key(new, path, batch)

    bookings = spark.read.parquet(path).where(F.col(BATCH) <= batch)
    loads = bookings.groupBy("source").agg(F.max(BATCH).alias("latest"), F.max(F.when(F.col(BATCH) < batch, F.col(BATCH))).alias("withdrawn"))
    upsert_by_key(loads.where((F.col("latest") == batch) & F.col("withdrawn").isNotNull()).select("source", "withdrawn"), f"{store}/withdrawn", batch)
    withdrawn = spark.read.parquet(f"{store}/withdrawn").where(F.col(BATCH) <= batch)
    projects = spark.read.parquet(f"{store}/projects")
    codes = _touched_codes(bookings, _as_batches(withdrawn.where(F.col(BATCH) == batch)), batch)
    upsert_by_key(projects.select("project_code").distinct().join(codes, "project_code", "left_semi"), f"{store}/touched", batch)
    touched = spark.read.parquet(f"{store}/touched/{BATCH}={batch}")

    booked = bookings.join(_as_batches(withdrawn), ["source", BATCH], "left_anti")
    by_department = booked.groupBy("project_code", "department").agg(F.sum("hours").alias("hours"), F.sum("num_tasks").alias("num_tasks"))
    costed = costing.cost_timesheet(by_department.join(touched, "project_code", "left_semi"), salaries, params.hours_per_year)
    effort = costing.project_effort_and_labor(costed.withColumnRenamed("hours", "total_hours"))
    upsert_by_key(_summarised(projects.join(touched, "project_code", "left_semi"), effort, params), f"{store}/summary", batch)
    _finish(spark, store, batch)


def _as_batches(withdrawn: DataFrame) -> DataFrame:
    """The workbooks and batches of bookings that no longer count."""
    return withdrawn.select("source", F.col("withdrawn").alias(BATCH))
