"""Dated snapshot history that changes in single steps.

Every change of a table goes to a folder of its own, a version, partitioned by ``report_date``.
Readers skip it until it is published: one small file then names its dates, and which of them it
replaces. So a change that fails at any point leaves the history as it was, and a period read
still prunes date partitions. Appends add to a date, so a rerun of one adds a second copy;
replacements supersede all that the date had before.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from profitscope.functions.numeric import to_decimal
from profitscope.operators.clean import UNKNOWN

FINANCIAL_SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("report_date", T.DateType()),
        T.StructField("project_code", T.StringType()),
        T.StructField("project_name", T.StringType()),
        T.StructField("project_type", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("contract_price", T.DecimalType(15, 2)),
        T.StructField("purchase_cost", T.DecimalType(15, 2)),
        T.StructField("labor_cost", T.DecimalType(15, 2)),
        T.StructField("total_cost", T.DecimalType(15, 2)),
        T.StructField("profit", T.DecimalType(15, 2)),
        T.StructField("profit_margin", T.DecimalType(5, 2)),
        T.StructField("total_hours", T.DecimalType(10, 2)),
        T.StructField("efficiency_score", T.DecimalType(10, 2)),
        T.StructField("created_at", T.TimestampType()),
    ]
)

DEPARTMENT_SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("report_date", T.DateType()),
        T.StructField("department_name", T.StringType()),
        T.StructField("total_hours", T.DecimalType(10, 2)),
        T.StructField("avg_hourly_rate", T.DecimalType(10, 2)),
        T.StructField("total_labor_cost", T.DecimalType(15, 2)),
        T.StructField("num_projects", T.IntegerType()),
        T.StructField("num_tasks", T.IntegerType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

REPORT_LOG_SCHEMA = T.StructType(
    [
        T.StructField("report_type", T.StringType()),
        T.StructField("file_path", T.StringType()),
        T.StructField("summary", T.StringType()),
        T.StructField("report_date", T.DateType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

FINANCIAL_TABLE = "project_snapshots"
DEPARTMENT_TABLE = "department_snapshots"
REPORT_LOG_TABLE = "report_log"
_SCHEMAS = {FINANCIAL_TABLE: FINANCIAL_SNAPSHOT_SCHEMA, DEPARTMENT_TABLE: DEPARTMENT_SNAPSHOT_SCHEMA, REPORT_LOG_TABLE: REPORT_LOG_SCHEMA}


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def _table_path(target: str, table: str) -> str:
    return f"{target.rstrip('/')}/{table}"


def create_snapshot_tables(spark: SparkSession, target: str) -> None:
    """Create the three history tables under ``target`` if they are absent, without rows."""
    for table, schema in _SCHEMAS.items():
        if table == REPORT_LOG_TABLE:
            if not _exists(spark, _table_path(target, table)):
                spark.createDataFrame([], schema).write.mode("ignore").parquet(_table_path(target, table))
        elif not _exists(spark, _versions_path(target, table)):
            _publish(spark.createDataFrame([], schema), target, table)


def _versions_path(target: str, table: str) -> str:
    return f"{_table_path(target, table)}_versions"


def _publish(rows: DataFrame, target: str, table: str, replaced: Sequence[dt.date | str] = ()) -> None:
    """Add ``rows`` to a history table as one version, which supersedes all earlier rows of the ``replaced`` dates."""
    spark, version = rows.sparkSession, time.time_ns()
    path = f"{_table_path(target, table)}/version={version}"
    # All rows of a date go to few tasks, so that it gets few files.
    rows.hint("rebalance", "report_date").write.partitionBy("report_date").parquet(path)
    written = spark.read.schema(_SCHEMAS[table]).parquet(path).select("report_date").distinct()
    entries = written.select(F.lit(version).alias("version"), "report_date", F.lit(False).alias("replaces"))
    superseded = spark.createDataFrame([(version, str(day), True) for day in replaced], "version long, report_date string, replaces boolean")
    entries = entries.unionByName(superseded.withColumn("report_date", F.col("report_date").cast("date")))
    entries.coalesce(1).write.mode("append").parquet(_versions_path(target, table))


def _live_versions(spark: SparkSession, target: str, table: str) -> DataFrame:
    """(version, report_date) of all that counts: a date's latest replacement and what came after it."""
    versions = spark.read.schema("version long, report_date date, replaces boolean").parquet(_versions_path(target, table))
    since = versions.where("replaces").groupBy("report_date").agg(F.max("version").alias("since"))
    return versions.join(since, "report_date", "left").where("since is null or version >= since").select("version", "report_date").distinct()


def read_history(spark: SparkSession, target: str, table: str) -> DataFrame:
    """A history table with its declared column order."""
    schema = _SCHEMAS[table]
    if table == REPORT_LOG_TABLE:
        return spark.read.schema(schema).parquet(_table_path(target, table))
    rows = spark.read.schema(T.StructType([*schema.fields, T.StructField("version", T.LongType())])).parquet(_table_path(target, table))
    live = _live_versions(spark, target, table)
    published = (rows.version == live.version) & rows.report_date.eqNullSafe(live.report_date)
    return rows.join(live, published, "left_semi").select(*schema.fieldNames())


def import_history(project_snapshots: DataFrame, department_snapshots: DataFrame, target: str) -> None:
    """Start a history under ``target`` with the rows of existing snapshot tables."""
    for table, df in ((FINANCIAL_TABLE, project_snapshots), (DEPARTMENT_TABLE, department_snapshots)):
        _publish(df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in _SCHEMAS[table].fields]), target, table)


def latest_rows(history: DataFrame, name: str) -> DataFrame:
    """The rows of the latest run for each report date and ``name``; of rows equal in every column, one.

    A rerun that covered only some names replaces only theirs.
    """
    latest = history.groupBy(F.col("report_date").alias("_date"), F.col(name).alias("_name")).agg(F.max("created_at").alias("_latest"))
    same = F.col("report_date").eqNullSafe(F.col("_date")) & F.col(name).eqNullSafe(F.col("_name"))
    return history.join(latest, same & F.col("created_at").eqNullSafe(F.col("_latest")), "left_semi").distinct()


def repair_history(project_snapshots: DataFrame, department_snapshots: DataFrame, target: str) -> DataFrame:
    """Write both histories without superseded and repeated rows to the new folder ``target``; return the projects' one.

    The given histories are only read, so they stay as they are whether or not the job succeeds.
    """
    import_history(latest_rows(project_snapshots, "project_code"), latest_rows(department_snapshots, "department_name"), target)
    return read_history(project_snapshots.sparkSession, target, FINANCIAL_TABLE)


def _stamp(report_date: dt.date | str | Column | None, created_at: dt.datetime | None) -> tuple[Column, Column]:
    day = F.lit(report_date).cast("date") if report_date is not None else F.current_date()
    stamp = F.lit(created_at).cast("timestamp") if created_at is not None else F.current_timestamp()
    return day, stamp


def financial_snapshot_rows(
    fs: DataFrame,
    report_date: dt.date | str | Column | None = None,
    created_at: dt.datetime | None = None,
) -> DataFrame:
    """The summary as stored: rounded to the history's decimals, absent values as 0 or Unknown.

    ``report_date`` is one date for all rows, or a column of ``fs``.
    A value too large for its decimal type fails the job instead of being stored
    as NULL.
    """
    day, stamp = _stamp(report_date, created_at)

    def money(c: str) -> Column:
        return to_decimal(F.col(c), 15, 2, c).alias(c)

    def zero_if_absent(c: str, p: int) -> Column:
        return to_decimal(F.coalesce(F.col(c), F.lit(0.0)), p, 2, c).alias(c)

    return fs.select(
        day.alias("report_date"),
        "project_code",
        "project_name",
        "project_type",
        F.coalesce(F.col("status"), F.lit(UNKNOWN)).alias("status"),
        money("contract_price"),
        money("purchase_cost"),
        to_decimal(F.coalesce(F.col("labor_cost"), F.lit(0.0)), 15, 2, "labor_cost").alias("labor_cost"),
        money("total_cost"),
        money("profit"),
        to_decimal(F.col("profit_margin"), 5, 2, "profit_margin").alias("profit_margin"),
        zero_if_absent("total_hours", 10),
        zero_if_absent("efficiency_score", 10),
        stamp.alias("created_at"),
    )


def department_snapshot_rows(
    ds: DataFrame,
    report_date: dt.date | str | None = None,
    created_at: dt.datetime | None = None,
) -> DataFrame:
    """The department summary as stored in the department history."""
    day, stamp = _stamp(report_date, created_at)
    return ds.select(
        day.alias("report_date"),
        F.col("department").alias("department_name"),
        to_decimal(F.col("total_hours"), 10, 2, "total_hours").alias("total_hours"),
        to_decimal(F.col("hourly_rate"), 10, 2, "avg_hourly_rate").alias("avg_hourly_rate"),
        to_decimal(F.col("total_labor_cost"), 15, 2, "total_labor_cost").alias("total_labor_cost"),
        F.col("num_projects").cast("int").alias("num_projects"),
        F.col("num_tasks").cast("int").alias("num_tasks"),
        stamp.alias("created_at"),
    )


def append_financial_snapshot(
    fs: DataFrame,
    target: str,
    report_date: dt.date | str | None = None,
    created_at: dt.datetime | None = None,
) -> DataFrame:
    """Append the summary under ``report_date`` (default today); return the appended rows.

    The rows are stamped with one ``created_at`` fixed at call time, which is
    how the returned frame finds them again in the table.
    """
    spark = fs.sparkSession
    create_snapshot_tables(spark, target)
    stamp = created_at or dt.datetime.now(dt.timezone.utc)
    day = report_date or dt.date.today()
    _publish(financial_snapshot_rows(fs, day, stamp), target, FINANCIAL_TABLE)
    return _appended(spark, target, FINANCIAL_TABLE, day, stamp)


def append_department_snapshot(
    ds: DataFrame,
    target: str,
    report_date: dt.date | str | None = None,
    created_at: dt.datetime | None = None,
) -> DataFrame:
    """Append the department summary under ``report_date``; return the appended rows."""
    spark = ds.sparkSession
    create_snapshot_tables(spark, target)
    stamp = created_at or dt.datetime.now(dt.timezone.utc)
    day = report_date or dt.date.today()
    _publish(department_snapshot_rows(ds, day, stamp), target, DEPARTMENT_TABLE)
    return _appended(spark, target, DEPARTMENT_TABLE, day, stamp)


def _appended(spark: SparkSession, target: str, table: str, day, stamp: dt.datetime) -> DataFrame:
    history = read_history(spark, target, table)
    return history.where(
        (F.col("report_date") == F.lit(day).cast("date")) & (F.col("created_at") == F.lit(stamp).cast("timestamp"))
    )


def replace_financial_snapshot(
    fs: DataFrame,
    target: str,
    report_date: dt.date | str | None = None,
    created_at: dt.datetime | None = None,
) -> DataFrame:
    """Write the summary as the only rows of ``report_date``; return the whole table.

    A failing summary leaves the table as it was; an empty one leaves the date without rows.
    """
    spark = fs.sparkSession
    create_snapshot_tables(spark, target)
    stamp = created_at or dt.datetime.now(dt.timezone.utc)
    day = report_date or dt.date.today()
    _publish(financial_snapshot_rows(fs, day, stamp), target, FINANCIAL_TABLE, [day])
    return read_history(spark, target, FINANCIAL_TABLE)


def backfill_financial_snapshots(fs: DataFrame, target: str, dates: list[dt.date], created_at: dt.datetime | None = None) -> DataFrame:
    """Write summaries with a ``report_date`` among ``dates`` as the only rows of ``dates``; return these rows."""
    spark = fs.sparkSession
    create_snapshot_tables(spark, target)
    rows = financial_snapshot_rows(fs, F.col("report_date"), created_at or dt.datetime.now(dt.timezone.utc))
    _publish(rows, target, FINANCIAL_TABLE, dates)
    return read_history(spark, target, FINANCIAL_TABLE).where(F.col("report_date").isin(dates))


def read_snapshots(
    snap: DataFrame,
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
) -> DataFrame:
    """Snapshot rows with report_date in [start, end]; defaults: month start to today."""
    first, today = dt.date.today().replace(day=1), dt.date.today()
    lo = start if start is not None else first
    hi = end if end is not None else today
    return snap.where(F.col("report_date").between(F.lit(lo).cast("date"), F.lit(hi).cast("date")))


def log_report(
    summary: DataFrame,
    target: str,
    report_type: str,
    file_path: str,
    report_date: dt.date | str | None = None,
    created_at: dt.datetime | None = None,
) -> DataFrame:
    """Append one audit row with ``summary`` (a one-row frame) as JSON; return that row."""
    day = report_date or dt.date.today()
    report = summary.select(F.lit(day).alias("report_date"), F.lit(file_path).alias("file_path"), F.struct(*summary.columns).alias("summary"))
    return log_reports(report, target, report_type, created_at)


def log_reports(reports: DataFrame, target: str, report_type: str, created_at: dt.datetime | None = None) -> DataFrame:
    """Append one audit row for each of ``reports`` (report_date, file_path, summary struct); return these rows."""
    spark = reports.sparkSession
    create_snapshot_tables(spark, target)
    stamp = created_at or dt.datetime.now(dt.timezone.utc)
    rows = reports.select(
        F.lit(report_type).alias("report_type"),
        "file_path",
        F.to_json("summary", {"ignoreNullFields": "false"}).alias("summary"),
        F.col("report_date").cast("date").alias("report_date"),
        F.lit(stamp).cast("timestamp").alias("created_at"),
    )
    rows.write.mode("append").parquet(_table_path(target, REPORT_LOG_TABLE))
    log = read_history(spark, target, REPORT_LOG_TABLE)
    return log.where(
        (F.col("report_type") == report_type) & (F.col("created_at") == F.lit(stamp).cast("timestamp"))
    )


__all__ = [
    "append_department_snapshot",
    "append_financial_snapshot",
    "backfill_financial_snapshots",
    "create_snapshot_tables",
    "department_snapshot_rows",
    "financial_snapshot_rows",
    "import_history",
    "latest_rows",
    "log_report",
    "log_reports",
    "read_history",
    "read_snapshots",
    "repair_history",
    "replace_financial_snapshot",
]
