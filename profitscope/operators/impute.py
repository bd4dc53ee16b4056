"""Filling in missing contract prices and purchase costs.

A price or cost of zero or less counts as missing; a project is complete when
both are present. Three strategies exist:

* ``median``: each missing value becomes that column's median over complete rows;
* ``forest``: a random forest predicts missing prices from project effort, a
  type-specific cost ratio fills missing costs, and the last incomplete row of a
  code then overwrites every row that shares the code;
* ``auto``: nothing when every row is complete, the forest with more than
  ``min_complete_for_forest`` complete rows, medians otherwise.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profitscope.functions.numeric import clip
from profitscope.operators.clean import register_order_key
from profitscope.operators.ranking import exact_quantiles
from profitscope.sources.checkpoints import materialise
from profitscope.params import DEFAULT_PARAMS, AnalysisParams

IDENTITY = ["project_type", "source", "row_index"]
FEATURES = ["total_hours", "num_departments", "num_tasks", "is_gs"]

COMPLETENESS_COLUMNS = [
    *IDENTITY,
    "project_code",
    "contract_price",
    "purchase_cost",
    "is_gs",
    "total_hours",
    "num_departments",
    "num_tasks",
    "price_missing",
    "cost_missing",
    "complete",
]


def flag_complete(projects: DataFrame) -> DataFrame:
    """Add is_gs (0/1), price_missing, cost_missing and complete."""
    return (
        projects.withColumn("is_gs", (F.col("project_type") == "GS").cast("int"))
        .withColumn("price_missing", F.col("contract_price") <= 0)
        .withColumn("cost_missing", F.col("purchase_cost") <= 0)
        .withColumn("complete", ~F.col("price_missing") & ~F.col("cost_missing"))
    )


def _with_flags(projects: DataFrame) -> DataFrame:
    return projects.withColumn("price_imputed", F.col("contract_price") <= 0).withColumn(
        "cost_imputed", F.col("purchase_cost") <= 0
    )


def completeness_counts(projects: DataFrame) -> tuple[int, int]:
    """(complete rows, incomplete rows): the one action that picks the strategy."""
    row = projects.agg(
        F.count_if((F.col("contract_price") > 0) & (F.col("purchase_cost") > 0)).alias("c"),
        F.count_if(~((F.col("contract_price") > 0) & (F.col("purchase_cost") > 0))).alias("i"),
    ).first()
    return int(row["c"]), int(row["i"])


def median_imputation(projects: DataFrame, params: AnalysisParams = DEFAULT_PARAMS) -> DataFrame:
    """Replace each price or cost <= 0 by that column's median over complete rows.

    Each row is handled alone. With no complete row the fallbacks apply. Adds
    ``price_imputed`` and ``cost_imputed``.
    """
    complete = projects.where((F.col("contract_price") > 0) & (F.col("purchase_cost") > 0))
    # Both columns stacked into one (column, value) table: one distributed sort for both medians.
    stacked = complete.select(
        F.explode(
            F.array(
                F.struct(F.lit("price").alias("_column"), F.col("contract_price").alias("_value")),
                F.struct(F.lit("cost").alias("_column"), F.col("purchase_cost").alias("_value")),
            )
        ).alias("_s")
    ).select("_s._column", "_s._value")
    per_column = exact_quantiles(stacked, "_value", {"_median": 0.5}, by=["_column"])
    medians = per_column.agg(
        F.max(F.when(F.col("_column") == "price", F.col("_median"))).alias("_price_median"),
        F.max(F.when(F.col("_column") == "cost", F.col("_median"))).alias("_cost_median"),
    )
    filled = projects.crossJoin(medians)
    price_fill = F.coalesce(F.col("_price_median"), F.lit(params.fallback_price))
    cost_fill = F.coalesce(F.col("_cost_median"), F.lit(params.fallback_cost))
    return (
        _with_flags(filled)
        .withColumn("contract_price", F.when(F.col("price_imputed"), price_fill).otherwise(F.col("contract_price")))
        .withColumn("purchase_cost", F.when(F.col("cost_imputed"), cost_fill).otherwise(F.col("purchase_cost")))
        .drop("_price_median", "_cost_median")
    )


def _ratios_over(complete: DataFrame) -> DataFrame:
    return complete.groupBy("project_type").agg(
        F.avg(F.col("purchase_cost") / F.col("contract_price")).alias("cost_ratio"),
        F.count(F.lit(1)).alias("complete_rows"),
    )


def cost_ratio_by_type(projects: DataFrame) -> DataFrame:
    """Per type with complete rows: the mean of cost / price over them, and their count."""
    return _ratios_over(
        projects.where((F.col("contract_price") > 0) & (F.col("purchase_cost") > 0))
    )


def _empty_predictions(completeness: DataFrame) -> DataFrame:
    return completeness.select(*IDENTITY, "project_code", F.lit(None).cast("double").alias("predicted_price")).limit(0)


def impute_contract_price(
    completeness: DataFrame,
    params: AnalysisParams = DEFAULT_PARAMS,
    complete_rows: int | None = None,
) -> DataFrame:
    """Random-forest prediction of each contract price <= 0.

    ``completeness`` carries the effort features (see ``flag_complete``). The
    forest trains on all complete rows, with no holdout, and only when there are
    more than ``min_complete_for_forest`` of them and some price is missing;
    otherwise the result is empty. ``complete_rows`` skips that count when the
    caller has already made it. Training rows are hash-partitioned by identity
    into a number of partitions set by the row count and sorted within them, so
    that the same data always gives the same forest. Every partition sends its
    statistics of every tree node, so their number has an upper end.
    """
    if complete_rows is None:
        row = completeness.agg(
            F.count_if(F.col("complete")).alias("c"), F.count_if(F.col("contract_price") <= 0).alias("m")
        ).first()
        if row["c"] <= params.min_complete_for_forest or row["m"] == 0:
            return _empty_predictions(completeness)
        complete_rows = row["c"]
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="_features")
    typed = completeness.select(
        *IDENTITY,
        "project_code",
        "contract_price",
        "complete",
        *[F.col(c).cast("double").alias(c) for c in FEATURES],
    )
    train = assembler.transform(typed.where(F.col("complete"))).select(*IDENTITY, "_features", "contract_price")
    partitions = max(1, min(-(-complete_rows // params.forest_rows_per_partition), params.forest_most_partitions))
    train = train.repartition(partitions, *IDENTITY).sortWithinPartitions(*IDENTITY)
    forest = RandomForestRegressor(
        featuresCol="_features",
        labelCol="contract_price",
        predictionCol="predicted_price",
        numTrees=params.forest_trees,
        seed=params.forest_seed,
        featureSubsetStrategy="all",
        maxDepth=params.forest_max_depth,
        maxBins=params.forest_max_bins,
        maxMemoryInMB=params.forest_max_memory_mb,
        cacheNodeIds=params.forest_cache_node_ids,
        subsamplingRate=1.0,
    )
    model = forest.fit(train)
    to_predict = assembler.transform(typed.where(F.col("contract_price") <= 0))
    return model.transform(to_predict).select(*IDENTITY, "project_code", "predicted_price")


def ratio_cost_imputation(
    completeness: DataFrame,
    params: AnalysisParams = DEFAULT_PARAMS,
) -> DataFrame:
    """Fill costs <= 0 from the type's cost ratio, then align rows sharing a code.

    Missing cost = price * clip(r * (1 + step * (num_departments - m)), floor, ceiling),
    r being the type's mean cost ratio over complete rows (the default when the type
    has none) and m the mean department count of complete rows. Prices are taken
    as they stand. Then, for each code with an incomplete row, the price and cost of
    its last incomplete row (register order) replace those of every row of the code.
    Keeps all input columns; ``complete`` refers to the values before this step.
    """
    complete = completeness.where(F.col("complete"))
    ratios = _ratios_over(complete).select("project_type", F.col("cost_ratio").alias("_ratio"))
    mean_departments = complete.agg(F.avg("num_departments")).scalar()
    adjusted = F.coalesce(F.col("_ratio"), F.lit(params.default_cost_ratio)) * (
        F.lit(1.0) + F.lit(params.department_cost_step) * (F.col("num_departments") - mean_departments)
    )
    filled = completeness.join(ratios, "project_type", "left").withColumn(
        "purchase_cost",
        F.when(
            F.col("purchase_cost") <= 0,
            F.col("contract_price") * clip(adjusted, params.cost_ratio_floor, params.cost_ratio_ceiling),
        ).otherwise(F.col("purchase_cost")),
    ).drop("_ratio")
    last_incomplete = (
        filled.where(~F.col("complete"))
        .groupBy("project_code")
        .agg(
            F.max_by(
                F.struct(F.col("contract_price").alias("p"), F.col("purchase_cost").alias("c")),
                register_order_key(),
            ).alias("_last")
        )
    )
    return (
        filled.join(last_incomplete, "project_code", "left")
        .withColumn("contract_price", F.coalesce(F.col("_last.p"), F.col("contract_price")))
        .withColumn("purchase_cost", F.coalesce(F.col("_last.c"), F.col("purchase_cost")))
        .drop("_last")
    )


def forest_imputation(
    projects: DataFrame, params: AnalysisParams = DEFAULT_PARAMS, complete_rows: int | None = None
) -> DataFrame:
    """Forest prices, ratio costs and per-code alignment, over projects with effort."""
    completeness = flag_complete(_with_flags(projects))
    predictions = impute_contract_price(completeness, params, complete_rows).select(*IDENTITY, "predicted_price")
    priced = completeness.join(predictions, IDENTITY, "left").withColumn(
        "contract_price",
        F.when(F.col("contract_price") <= 0, F.col("predicted_price")).otherwise(F.col("contract_price")),
    ).drop("predicted_price")
    return ratio_cost_imputation(priced, params).drop("is_gs", "price_missing", "cost_missing", "complete")


def impute_prices(
    projects: DataFrame,
    params: AnalysisParams = DEFAULT_PARAMS,
    strategy: str = "auto",
) -> DataFrame:
    """Projects (with effort columns) with missing prices and costs filled in.

    Adds ``price_imputed`` and ``cost_imputed``: whether the row's own value was
    missing. ``auto`` runs one two-count action to choose the branch.
    """
    if strategy == "median":
        return median_imputation(projects, params)
    if strategy not in ("auto", "forest"):
        raise ValueError(f"unknown imputation strategy {strategy!r}")
    # The forest scans its inputs many times: materialise them once, cutting the
    # lineage back to the timesheet aggregation.
    projects = materialise(projects)
    complete_n, incomplete_n = completeness_counts(projects)
    if strategy == "auto":
        if incomplete_n == 0:
            return _with_flags(projects)
        if complete_n <= params.min_complete_for_forest:
            return median_imputation(projects, params)
    return forest_imputation(projects, params, complete_n)


def _projects_cte() -> str:
    from profitscope.operators.clean import CLEAN_PROJECTS_SQL

    return f"projects AS ({CLEAN_PROJECTS_SQL})"


MEDIAN_IMPUTATION_SQL_BODY = """
complete AS (SELECT * FROM projects WHERE contract_price > 0 AND purchase_cost > 0),
medians AS (
  SELECT coalesce((SELECT quantile_cont(contract_price, 0.5) FROM complete), 1000000.0) AS mp,
         coalesce((SELECT quantile_cont(purchase_cost, 0.5) FROM complete), 800000.0) AS mc
),
imputed AS (
  SELECT p.* REPLACE (
           CASE WHEN p.contract_price <= 0 THEN m.mp ELSE p.contract_price END AS contract_price,
           CASE WHEN p.purchase_cost <= 0 THEN m.mc ELSE p.purchase_cost END AS purchase_cost),
         p.contract_price <= 0 AS price_imputed,
         p.purchase_cost <= 0 AS cost_imputed
  FROM projects p CROSS JOIN medians m
)"""

MEDIAN_IMPUTATION_SQL = f"""WITH {_projects_cte()},{MEDIAN_IMPUTATION_SQL_BODY}
SELECT project_type, source, row_index, project_code, contract_price, purchase_cost, price_imputed, cost_imputed
FROM imputed
"""

COST_RATIO_BY_TYPE_SQL = f"""WITH {_projects_cte()}
SELECT project_type, avg(purchase_cost / contract_price) AS cost_ratio, count(*) AS complete_rows
FROM projects WHERE contract_price > 0 AND purchase_cost > 0 GROUP BY project_type
"""
