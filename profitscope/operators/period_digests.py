"""Percentiles and project turnover of any period, from small digests of single report dates.

A digest holds a date's row count, a quantile sketch of its efficiency scores and a distinct-count
sketch of its project codes. Digests of several dates merge into that of the whole period, so a
question about a period reads one row for each of its dates and never the snapshots again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Size of the quantile sketch: ranks are off by about 0.3 % of the rows, and rarely by more.
QUANTILE_SIZE = 2048
#: Binary logarithm of the distinct-count sketch's size: counts are off by about 0.6 %.
DISTINCT_SIZE = 15

PERCENTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9}


def digests(snap: DataFrame) -> DataFrame:
    """One row for each report_date: num_rows and the sketches ``efficiency`` and ``codes``. Every snapshot row counts."""
    return snap.groupBy("report_date").agg(
        F.count(F.lit(1)).alias("num_rows"),
        F.kll_sketch_agg_double(F.col("efficiency_score").cast("double"), QUANTILE_SIZE).alias("efficiency"),
        F.theta_sketch_agg("project_code", DISTINCT_SIZE).alias("codes"),
    )


def store_digests(snap: DataFrame, target: str) -> None:
    """Write the digests of the report dates in ``snap`` to the table ``target``; those of other dates stay as they are."""
    writer = digests(snap).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("report_date").parquet(target)


def read_digests(spark: SparkSession, target: str) -> DataFrame:
    """The stored digests; a filter on report_date reads those dates alone."""
    schema = "num_rows long, efficiency binary, codes binary, report_date date"
    return spark.read.schema(schema).parquet(target)


def merged_digests(stored: DataFrame, *period: str) -> DataFrame:
    """One digest for each value of the columns ``period``, in whatever order the dates come."""
    return stored.groupBy(*period).agg(
        F.sum("num_rows").alias("num_rows"),
        F.kll_merge_agg_double("efficiency", QUANTILE_SIZE).alias("efficiency"),
        F.theta_union_agg("codes", DISTINCT_SIZE).alias("codes"),
    )


def monthly_digest_report(stored: DataFrame) -> DataFrame:
    """Per month with a report date: rows, efficiency percentiles, projects, and how many joined or left since the month before.

    The month before is the preceding one in the result; the first has none, so its turnover is NULL.
    """
    months = merged_digests(stored.withColumn("month", F.trunc("report_date", "month")), "month")
    # One row a month: small however long the history is.
    before = F.lag("codes").over(Window.orderBy("month"))
    turned = months.withColumn("before", before)
    return turned.select(
        "month",
        "num_rows",
        *[F.kll_sketch_get_quantile_double("efficiency", F.lit(q)).alias(name) for name, q in PERCENTILES.items()],
        F.theta_sketch_estimate("codes").alias("num_projects"),
        F.theta_sketch_estimate(F.theta_difference("codes", "before")).alias("joined"),
        F.theta_sketch_estimate(F.theta_difference("before", "codes")).alias("left_projects"),
    )
