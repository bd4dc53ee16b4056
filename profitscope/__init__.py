"""Project-profitability and labour-cost analytics on Spark DataFrames."""

from profitscope.params import DEFAULT_PARAMS, AnalysisParams

__all__ = ["AnalysisParams", "DEFAULT_PARAMS"]
__version__ = "0.1.0"
