"""Distributed positions and exact percentiles.

Both are built on one global sort. A range-partitioned sort spreads the rows over
many tasks; each row's position is its partition's offset (a prefix sum over the
small table of per-partition counts) plus its index inside the partition. No step
holds a whole group in one task, so a group with a third of all rows is split
across partitions like any other run of sort keys.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from profitscope.sources.checkpoints import materialise

# monotonically_increasing_id puts the partition index in the bits above 33.
_PARTITION_SHIFT = 33
_INDEX_MASK = (1 << _PARTITION_SHIFT) - 1


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` treating NULL as equal to NULL, keeping the left key columns."""
    if not keys:
        return left.join(right, how=how) if how != "inner" else left.crossJoin(right)
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"_r_{k}")
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = c if cond is None else cond & c
    out = left.join(renamed, cond, how)
    return out.drop(*[f"_r_{k}" for k in keys])


def _sorted_runs(df: DataFrame, order_by: Sequence[Column], by: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Globally sorted rows tagged (_pid, _idx), and their per-partition runs.

    The sorted rows are stored before they are counted: a second sort could split
    them at other places, and positions would then repeat and skip.

    ``runs`` has one row per (partition, group) run, at most partitions + groups
    rows, with the run's size, its first in-partition index and the number of
    rows of its group in earlier partitions.
    """
    keys = [F.col(c) for c in by] + list(order_by)
    tagged = (
        materialise(df.orderBy(*keys))
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_pid", F.shiftright(F.col("_mid"), _PARTITION_SHIFT))
        .withColumn("_idx", F.col("_mid").bitwiseAND(F.lit(_INDEX_MASK)))
        .drop("_mid")
    )
    runs = tagged.groupBy("_pid", *by).agg(
        F.count(F.lit(1)).alias("_cnt"), F.min("_idx").alias("_first")
    )
    before = Window.partitionBy(*by).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("_offset", F.coalesce(F.sum("_cnt").over(before), F.lit(0)))
    return tagged, runs


def with_positions(
    df: DataFrame,
    order_by: Sequence[Column],
    by: Sequence[str] = (),
    name: str = "position",
) -> DataFrame:
    """Add a 1-based, gap-free position of each row in ``order_by`` order, within ``by``.

    Ties in ``order_by`` get distinct positions in an unspecified order, so callers
    end every ordering with a unique key when the choice among ties matters.
    """
    tagged, runs = _sorted_runs(df, order_by, by)
    joined = _null_safe_join(tagged, runs.drop("_cnt"), ["_pid", *by])
    return joined.withColumn(
        name, (F.col("_offset") + F.col("_idx") - F.col("_first") + 1).cast("long")
    ).drop("_pid", "_idx", "_offset", "_first")


def exact_quantiles(
    df: DataFrame,
    value: str,
    probabilities: Mapping[str, float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Exact linear-interpolation percentiles of ``value`` per group of ``by``.

    Percentile q is the value at 0-based position (n - 1) * q of the ascending
    non-NULL values, interpolated between its two neighbours. One output row per
    group; with no ``by`` exactly one row, all NULL when there are no values.

    The values are sorted once, over all tasks. The wanted ranks are located in the
    small per-partition run table, and only the rows at those ranks are fetched.
    """
    values = df.select(*by, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    tagged, runs = _sorted_runs(values, [F.col("_v")], by)
    counts = runs.groupBy(*by).agg(F.sum("_cnt").alias("_n"))
    wanted = counts.select(
        *by,
        F.explode(
            F.array(*[F.struct(F.lit(k).alias("_name"), F.lit(float(q)).alias("_q"))
                      for k, q in probabilities.items()])
        ).alias("_w"),
        "_n",
    ).select(
        *by,
        F.col("_w._name").alias("_name"),
        ((F.col("_n") - 1) * F.col("_w._q")).alias("_h"),
    ).select(
        *by,
        "_name",
        (F.floor("_h") + 1).cast("long").alias("_lo"),
        (F.ceil("_h") + 1).cast("long").alias("_hi"),
        (F.col("_h") - F.floor("_h")).alias("_frac"),
    )
    targets = (
        wanted.select(*by, F.col("_lo").alias("_pos"))
        .unionByName(wanted.select(*by, F.col("_hi").alias("_pos")))
        .distinct()
    )
    located = (
        _null_safe_join(targets, runs, list(by))
        .where((F.col("_pos") > F.col("_offset")) & (F.col("_pos") <= F.col("_offset") + F.col("_cnt")))
        .select(*by, "_pos", "_pid", (F.col("_first") + F.col("_pos") - F.col("_offset") - 1).alias("_idx"))
    )
    picked = tagged.select("_pid", "_idx", "_v").join(located, ["_pid", "_idx"])
    # At most 2 x probabilities entries per group.
    by_group = picked.groupBy(*by).agg(
        F.map_from_entries(F.collect_list(F.struct("_pos", "_v"))).alias("_vals")
    )
    result = _null_safe_join(wanted, by_group, list(by))
    lo_v, hi_v = F.col("_vals")[F.col("_lo")], F.col("_vals")[F.col("_hi")]
    result = result.withColumn("_q_v", lo_v + (hi_v - lo_v) * F.col("_frac"))
    # A global aggregate always yields one row, so an empty input gives NULLs.
    return result.groupBy(*by).agg(
        *[F.max(F.when(F.col("_name") == k, F.col("_q_v"))).alias(k) for k in probabilities]
    )
