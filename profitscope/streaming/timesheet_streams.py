"""Structured Streaming jobs over timesheet rows as they arrive.

* ``start_timesheet_ingest`` cleans each arriving row into an append-only
  Parquet table. The file sink commits every micro-batch in its metadata log
  together with the source offsets in the checkpoint, so a stop and restart
  neither loses nor repeats rows.
* ``start_project_effort`` and ``start_weekly_activity`` keep keyed tables
  current. A streaming aggregation holds the running figures in the state
  store (checkpointed with the offsets); every micro-batch emits the full
  current figures of the keys it touched, and ``foreachBatch`` upserts them.
  Writing full values rather than increments makes a replayed batch harmless.

A keyed table is a Parquet folder with one partition a micro-batch; readers take
the newest row of each key. Nothing is deleted or replaced but the partition of
a batch that is replayed, so a crash at any point loses no row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from profitscope.functions.text import week_label
from profitscope.operators.charts import with_week_numbers
from profitscope.operators.clean import clean_timesheet, coded_timesheet
from profitscope.operators.costing import cost_timesheet

BATCH = "_batch"
#: A week's project codes are counted in this many parts. A stream keeps the number that it started with.
CODE_BUCKETS = 64
WEEK_KEYS = ("week_label", "bucket")


def upsert_by_key(updates: DataFrame, target: str, batch_id: int) -> None:
    """Insert or replace rows in the keyed table at ``target``: their full values become its newest batch."""
    updates.write.mode("overwrite").parquet(f"{target}/{BATCH}={batch_id}")


def read_keyed_table(spark: SparkSession, target: str, keys: Sequence[str], before: int | None = None) -> DataFrame:
    """The newest row of each key, or the newest from a batch ``before`` the given one; NULL is a key like others."""
    rows = spark.read.parquet(target)
    rows = rows if before is None else rows.where(F.col(BATCH) < before)
    columns = [c for c in rows.columns if c != BATCH]
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*columns), BATCH).alias("_row"))
    return newest.select("_row.*")


def merge_batches(spark: SparkSession, source: str, target: str, keys: Sequence[str]) -> None:
    """Write the newest row of each key in ``source`` to the new folder ``target``, as a batch older than any other.

    A stream that was stopped goes on with ``target`` and its old checkpoint; a batch that it replays counts as newer.
    """
    upsert_by_key(read_keyed_table(spark, source, keys), target, -1)


def start_timesheet_ingest(
    stream: DataFrame,
    target: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Clean arriving raw timesheet rows and append them to the Parquet table ``target``."""
    writer = (
        clean_timesheet(stream)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(target)


def project_effort_updates(stream: DataFrame, salaries: DataFrame, hours_per_year: float = 2080.0) -> DataFrame:
    """Running per-code hours, departments, tasks and labour cost of a timesheet stream.

    The department set per code is bounded by the number of departments, and
    partial aggregation runs before the state-store shuffle, so the firm-wide
    programme code is no hotter than any other key.
    """
    costed = cost_timesheet(coded_timesheet(stream), salaries, hours_per_year)
    return costed.groupBy("project_code").agg(
        F.sum("hours").alias("total_hours"),
        F.size(F.collect_set("department")).cast("long").alias("num_departments"),
        F.count("task").alias("num_tasks"),
        F.sum("labor_cost").alias("labor_cost"),
    )


def start_project_effort(
    stream: DataFrame,
    salaries: DataFrame,
    target: str,
    checkpoint: str,
    hours_per_year: float = 2080.0,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the table ``target`` (one row per code) current as timesheet rows arrive."""
    updates = project_effort_updates(stream, salaries, hours_per_year)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        upsert_by_key(batch, target, batch_id)

    writer = (
        updates.writeStream.outputMode("update")
        .foreachBatch(upsert)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def weekly_activity_updates(stream: DataFrame, buckets: int = CODE_BUCKETS) -> DataFrame:
    """Running hours and distinct codes of a timesheet stream per week label and bucket of project codes."""
    labelled = clean_timesheet(stream).withColumn("week_label", week_label(F.col("date_text"))).where("week_label is not null")
    bucket = F.pmod(F.xxhash64("project_code"), F.lit(buckets)).alias("bucket")
    return labelled.groupBy("week_label", bucket).agg(
        F.sum("hours").alias("total_hours"), F.size(F.collect_set("project_code")).cast("long").alias("num_projects"))


def start_weekly_activity(
    stream: DataFrame,
    target: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep per-week hours and distinct codes current, late rows included; ``read_weekly_activity`` reads them.

    The codes that a week has had are kept in the state store, split into buckets, so that a batch touches only
    parts of a week, spread over all tasks. No batch reads what an earlier one has written.
    """
    updates = weekly_activity_updates(stream)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        upsert_by_key(batch, target, batch_id)

    writer = (
        updates.writeStream.outputMode("update")
        .foreachBatch(upsert)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_weekly_activity(spark: SparkSession, target: str) -> DataFrame:
    """Hours and distinct codes per week label, as kept by ``start_weekly_activity``."""
    weeks = read_keyed_table(spark, target, WEEK_KEYS).groupBy("week_label").agg(
        F.sum("total_hours").alias("total_hours"), F.sum("num_projects").alias("num_projects"))
    return with_week_numbers(weeks)
