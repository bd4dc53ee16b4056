"""Reading a corpus folder, splitting it into folds, and broadcasting what is small."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def in_fold(key: str, folds: int, fold: int) -> Column:
    """Whether a row belongs to one of ``folds`` folds, dealt by the CRC-32 of its key; null keys do."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % folds == fold, F.lit(True))


def chance(*keys: str) -> Column:
    """A number in [0, 1) that depends on the keys alone: the same rows are sampled in every run."""
    return F.pmod(F.xxhash64(*keys), F.lit(1 << 32)) / float(1 << 32)


def looked_up(df: DataFrame, most_rows: int = 50_000) -> DataFrame:
    """``df``, marked for broadcast if it is counted to be small; a larger one is joined by shuffling."""
    return F.broadcast(df) if df.limit(most_rows + 1).count() <= most_rows else df


def with_plain_names(docs: DataFrame, *kept: str) -> DataFrame:
    """``docs`` with all columns but ``kept`` numbered instead of named, so that none clashes with an operator's own."""
    return docs.toDF(*[name if name in kept else f"column_{n}" for n, name in enumerate(docs.columns)])
