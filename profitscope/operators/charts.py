"""Data behind the chart pages: scatter points, shares, histograms, box plots, trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from profitscope.functions.numeric import ratio
from profitscope.functions.text import week_label
from profitscope.operators.ranking import exact_quantiles, with_positions
from profitscope.operators.summary import FINANCIAL_SUMMARY_MEDIAN_CTE

IDENTITY = ["project_type", "source", "row_index"]
BOX_PROBABILITIES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def with_week_numbers(per_week: DataFrame) -> DataFrame:
    """Add the numbers in ``week_label`` as week_month and week_day, for a calendar sort."""
    parts = F.split(F.col("week_label"), "/")
    return per_week.withColumns({"week_month": parts.getItem(0).try_cast("int"), "week_day": parts.getItem(1).try_cast("int")})


def weekly_activity(ts: DataFrame) -> DataFrame:
    """Hours and distinct codes per week label, with the label's position in text order.

    The label is the first "M/d" of the date text; rows without one are left out.
    """
    labelled = ts.select(week_label(F.col("date_text")).alias("week_label"), "project_code", "hours").where(
        F.col("week_label").isNotNull()
    )
    per_week = labelled.groupBy("week_label").agg(
        F.sum("hours").alias("total_hours"), F.count_distinct("project_code").alias("num_projects")
    )
    ranked = with_positions(with_week_numbers(per_week), [F.col("week_label")])
    return ranked.withColumn("position", F.col("position").cast("int"))


def profit_histogram(fs: DataFrame, bins: int = 30) -> DataFrame:
    """Counts of profit in ``bins`` equal-width bins from min to max, empty bins included."""
    bounds = fs.agg(F.min("profit").alias("lo"), F.max("profit").alias("hi"), F.count(F.lit(1)).alias("n"))
    width = (F.col("hi") - F.col("lo")) / F.lit(bins)
    binned = fs.select("profit").crossJoin(bounds).select(
        F.when(
            F.col("hi") > F.col("lo"),
            F.least(
                F.floor((F.col("profit") - F.col("lo")) / (F.col("hi") - F.col("lo")) * F.lit(bins)) + 1,
                F.lit(bins),
            ),
        ).otherwise(F.lit(1)).cast("int").alias("bin")
    )
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("count"))
    all_bins = bounds.where(F.col("n") > 0).select(
        "lo",
        "hi",
        F.explode(
            F.when(F.col("hi") > F.col("lo"), F.sequence(F.lit(1), F.lit(bins))).otherwise(F.array(F.lit(1)))
        ).alias("bin"),
    )
    return (
        all_bins.join(counts, "bin", "left")
        .select(
            "bin",
            (F.col("lo") + (F.col("bin") - 1) * width).alias("lower"),
            F.when(F.col("hi") > F.col("lo"), F.col("lo") + F.col("bin") * width)
            .otherwise(F.col("hi"))
            .alias("upper"),
            F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        )
    )


def _box_from_quartiles(fs: DataFrame, quartiles: DataFrame, whisker: float) -> DataFrame:
    """Fences, whiskers and outlier counts per type given its quartiles."""
    fences = quartiles.select(
        "project_type",
        "q1",
        "median",
        "q3",
        (F.col("q3") - F.col("q1")).alias("iqr"),
    ).select(
        "*",
        (F.col("q1") - F.lit(whisker) * F.col("iqr")).alias("lower_fence"),
        (F.col("q3") + F.lit(whisker) * F.col("iqr")).alias("upper_fence"),
    )
    margins = fs.select("project_type", "profit_margin").where(F.col("profit_margin").isNotNull())
    m = F.col("profit_margin")
    stats = margins.join(fences, "project_type").groupBy("project_type").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.when(m >= F.col("lower_fence"), m)).alias("lower_whisker"),
        F.max(F.when(m <= F.col("upper_fence"), m)).alias("upper_whisker"),
        F.count_if((m < F.col("lower_fence")) | (m > F.col("upper_fence"))).alias("n_outliers"),
    )
    return fences.join(stats, "project_type").select(
        "project_type",
        "n",
        "q1",
        "median",
        "q3",
        "iqr",
        "lower_fence",
        "upper_fence",
        "lower_whisker",
        "upper_whisker",
        "n_outliers",
    )


def margin_box_stats(fs: DataFrame, whisker: float = 1.5) -> DataFrame:
    """Box-plot statistics of clipped margin per type, with exact quartiles."""
    quartiles = exact_quantiles(fs, "profit_margin", BOX_PROBABILITIES, by=["project_type"])
    return _box_from_quartiles(fs, quartiles, whisker)


def margin_box_stats_approx(fs: DataFrame, whisker: float = 1.5, accuracy: int = 100_000) -> DataFrame:
    """As ``margin_box_stats`` with approximate quartiles (rank error about 1/accuracy)."""
    q = F.percentile_approx("profit_margin", list(BOX_PROBABILITIES.values()), accuracy)
    quartiles = (
        fs.where(F.col("profit_margin").isNotNull())
        .groupBy("project_type")
        .agg(q.alias("_q"))
        .select(
            "project_type",
            F.col("_q").getItem(0).alias("q1"),
            F.col("_q").getItem(1).alias("median"),
            F.col("_q").getItem(2).alias("q3"),
        )
    )
    return _box_from_quartiles(fs, quartiles, whisker)


def margin_outliers(fs: DataFrame, box: DataFrame) -> DataFrame:
    """Rows whose margin lies strictly outside their type's fences; ``box`` is one row per type."""
    fences = box.select("project_type", "lower_fence", "upper_fence")
    m = F.col("profit_margin")
    return (
        fs.join(fences, "project_type")
        .where((m < F.col("lower_fence")) | (m > F.col("upper_fence")))
        .select(*IDENTITY, "project_code", "profit_margin")
    )


def break_even_extent(fs: DataFrame) -> DataFrame:
    """End of the break-even line: the larger of the largest cost and largest price."""
    return fs.agg(
        F.max("total_cost").alias("max_total_cost"), F.max("contract_price").alias("max_contract_price")
    ).select("max_total_cost", "max_contract_price", F.greatest("max_total_cost", "max_contract_price").alias("extent"))


def project_scatter(fs: DataFrame) -> DataFrame:
    """Points of the revenue-versus-cost and efficiency-versus-hours charts."""
    return fs.select(
        *IDENTITY,
        "project_code",
        "total_cost",
        "contract_price",
        "total_hours",
        "efficiency_score",
        "profit_margin",
        (F.col("contract_price") / F.lit(100000.0)).alias("size"),
    )


def share_of_total(df: DataFrame, key: str, value: str | None = None) -> DataFrame:
    """Pie-chart data: per ``key``, the count (or the sum of ``value``) and its percentage.

    The percentage is NULL when the total is 0. The window runs over one row per key.
    """
    measure = F.count(F.lit(1)) if value is None else F.sum(value)
    name = "count" if value is None else value
    per_key = df.groupBy(key).agg(measure.alias(name))
    total = F.sum(name).over(Window.partitionBy())
    return per_key.select(key, name, (ratio(F.col(name), total) * 100).alias("share"))


def gs_status_shares(fs: DataFrame) -> DataFrame:
    """GS project count per status and its percentage of all GS rows."""
    return share_of_total(fs.where(F.col("project_type") == "GS"), "status").withColumnRenamed("count", "num_projects")


def gs_revenue_shares(fs: DataFrame) -> DataFrame:
    """GS revenue per status and its percentage of GS revenue (NULL when that is 0)."""
    return share_of_total(fs.where(F.col("project_type") == "GS"), "status", "contract_price").withColumnRenamed("contract_price", "revenue")


def efficiency_trend(fs: DataFrame) -> DataFrame:
    """Least-squares line of efficiency on hours over rows with hours, if more than two."""
    x, y = F.col("total_hours"), F.col("efficiency_score")
    fit = fs.where(x > 0).agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_slope(y, x).alias("slope"),
        F.regr_intercept(y, x).alias("intercept"),
        F.min(x).alias("x_min"),
        F.max(x).alias("x_max"),
    )
    flat = F.col("x_min") == F.col("x_max")
    return fit.where(F.col("n") > 2).select(
        "n",
        F.when(~flat, F.col("slope")).alias("slope"),
        F.when(~flat, F.col("intercept")).alias("intercept"),
        "x_min",
        "x_max",
        F.when(~flat, F.col("intercept") + F.col("slope") * F.col("x_min")).alias("y_at_min"),
        F.when(~flat, F.col("intercept") + F.col("slope") * F.col("x_max")).alias("y_at_max"),
    )


# Reference SQL (DuckDB) stating what each query returns, over the raw input tables.
_FS = FINANCIAL_SUMMARY_MEDIAN_CTE

# Per-type quartiles and fences of the clipped margin, as common table expressions.
_MARGIN_FENCES = f"""{_FS},
q AS (
  SELECT project_type, count(*) AS n, quantile_cont(profit_margin, 0.25) AS q1,
     quantile_cont(profit_margin, 0.5) AS median, quantile_cont(profit_margin, 0.75) AS q3
  FROM fs WHERE profit_margin IS NOT NULL GROUP BY project_type
),
f AS (SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM q)"""

MARGIN_BOX_STATS_SQL = f"""{_MARGIN_FENCES}
SELECT f.project_type, f.n, q1, median, q3, iqr, lower_fence, upper_fence,
       min(fs.profit_margin) FILTER (WHERE fs.profit_margin >= lower_fence) AS lower_whisker,
       max(fs.profit_margin) FILTER (WHERE fs.profit_margin <= upper_fence) AS upper_whisker,
       count(*) FILTER (WHERE fs.profit_margin < lower_fence OR fs.profit_margin > upper_fence) AS n_outliers
FROM f JOIN fs ON fs.project_type = f.project_type
GROUP BY f.project_type, f.n, q1, median, q3, iqr, lower_fence, upper_fence"""

MARGIN_OUTLIERS_SQL = f"""{_MARGIN_FENCES}
SELECT fs.project_type, source, row_index, project_code, profit_margin
FROM fs JOIN f ON f.project_type = fs.project_type
WHERE profit_margin < lower_fence OR profit_margin > upper_fence"""

BREAK_EVEN_EXTENT_SQL = f"""{_FS}
SELECT max(total_cost) AS max_total_cost, max(contract_price) AS max_contract_price,
       greatest(max(total_cost), max(contract_price)) AS extent FROM fs"""

PROJECT_SCATTER_SQL = f"""{_FS}
SELECT project_type, source, row_index, project_code, total_cost, contract_price, total_hours,
       efficiency_score, profit_margin, contract_price / 100000.0 AS size FROM fs"""

GS_STATUS_SHARES_SQL = f"""{_FS}
SELECT status, count(*) AS num_projects, count(*) / sum(count(*)) OVER () * 100 AS share
FROM fs WHERE project_type = 'GS' GROUP BY status"""

GS_REVENUE_SHARES_SQL = f"""{_FS}
SELECT status, sum(contract_price) AS revenue,
       CASE WHEN sum(sum(contract_price)) OVER () <> 0
    THEN sum(contract_price) / sum(sum(contract_price)) OVER () * 100 END AS share
FROM fs WHERE project_type = 'GS' GROUP BY status"""

EFFICIENCY_TREND_SQL = f"""{_FS},
t AS (SELECT count(*) AS n, regr_slope(efficiency_score, total_hours) AS slope,
     regr_intercept(efficiency_score, total_hours) AS intercept,
     min(total_hours) AS x_min, max(total_hours) AS x_max FROM fs WHERE total_hours > 0)
SELECT n, CASE WHEN x_min <> x_max THEN slope END AS slope, CASE WHEN x_min <> x_max THEN intercept END AS intercept,
       x_min, x_max, CASE WHEN x_min <> x_max THEN intercept + slope * x_min END AS y_at_min,
       CASE WHEN x_min <> x_max THEN intercept + slope * x_max END AS y_at_max
FROM t WHERE n > 2"""

PROFIT_HISTOGRAM_SQL = f"""{_FS},
b AS (SELECT min(profit) AS lo, max(profit) AS hi, count(*) AS n FROM fs),
binned AS (
  SELECT CASE WHEN hi > lo THEN least(CAST(floor((profit - lo) / (hi - lo) * 30) AS BIGINT) + 1, 30) ELSE 1 END AS bin
  FROM fs CROSS JOIN b
),
counts AS (SELECT bin, count(*) AS count FROM binned GROUP BY bin),
bins AS (
  SELECT CAST(i AS INTEGER) AS bin, lo, hi FROM b, range(1, 31) r(i) WHERE n > 0 AND hi > lo
  UNION ALL SELECT 1, lo, hi FROM b WHERE n > 0 AND hi = lo
)
SELECT bins.bin, lo + (bins.bin - 1) * (hi - lo) / 30 AS lower,
       CASE WHEN hi > lo THEN lo + bins.bin * (hi - lo) / 30 ELSE hi END AS upper,
       coalesce(counts.count, 0) AS count
FROM bins LEFT JOIN counts ON counts.bin = bins.bin"""

