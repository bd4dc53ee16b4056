"""How far imputed contract prices are off, measured on projects whose price is known.

Every complete project is priced by a forest that was trained without it: the projects are
dealt into folds, whole codes together, and each fold is priced by a forest over the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from profitscope.operators.impute import FEATURES, IDENTITY, impute_contract_price
from profitscope.operators.ranking import exact_quantiles, with_positions
from profitscope.params import DEFAULT_PARAMS, AnalysisParams
from profitscope.sources.checkpoints import materialise

FOLDS = 5


def held_out_prices(completeness: DataFrame, params: AnalysisParams = DEFAULT_PARAMS, folds: int = FOLDS) -> DataFrame:
    """Fold, actual and predicted price of every complete project; none if they are too few to train on.

    Codes are dealt in the order of their hashes, so the folds are of like size, none is empty and reruns agree.
    """
    complete = materialise(completeness.where("complete").select(*IDENTITY, "project_code", "contract_price", *FEATURES))
    codes = with_positions(complete.select("project_code").distinct(), [F.xxhash64("project_code"), F.col("project_code")])
    dealt = materialise(complete.join(codes.select("project_code", (F.col("position") % folds).cast("int").alias("fold")), "project_code"))
    sizes = {r["fold"]: r["count"] for r in dealt.groupBy("fold").count().collect()}
    rows = sum(sizes.values())
    result = dealt.select(*IDENTITY, "project_code", "fold", F.col("contract_price").alias("actual_price"))
    if rows <= params.min_complete_for_forest or len(sizes) < folds:
        return result.withColumn("predicted_price", F.lit(None).cast("double")).limit(0)
    predicted = None
    for fold, size in sorted(sizes.items()):
        # To the forest, a held-out project is one without a price.
        hidden = F.col("fold") == fold
        masked = dealt.withColumn("complete", ~hidden).withColumn("contract_price", F.when(hidden, 0.0).otherwise(F.col("contract_price")))
        priced = impute_contract_price(masked, params, complete_rows=rows - size).select(*IDENTITY, "predicted_price")
        predicted = priced if predicted is None else predicted.unionByName(priced)
    return result.join(predicted, IDENTITY)


def imputation_error(held_out: DataFrame) -> DataFrame:
    """Per project type: mean absolute error of the forest, and of the median price taken for every project instead."""
    median = exact_quantiles(held_out, "actual_price", {"median": 0.5}).scalar()

    def error(predicted: Column) -> Column:
        return F.avg(F.abs(predicted - F.col("actual_price")))

    return held_out.withColumn("median", median).groupBy("project_type").agg(
        F.count(F.lit(1)).alias("num_projects"), error(F.col("predicted_price")).alias("forest_error"), error(F.col("median")).alias("median_error"))
