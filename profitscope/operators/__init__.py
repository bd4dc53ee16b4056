"""Operators over Spark DataFrames: cleaning, costing, imputation, summaries and analyses."""
