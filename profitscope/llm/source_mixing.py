"""Mixing sources to target weights by Efraimidis-Spirakis sampling, in DataFrame operations only.

Every document gets an exponential key scaled by its quality weight; its source
takes documents in key order until their words reach the source's budget. Whole
passes over a source come first, and only the rest of the budget is sampled.
The cut in each source is found from word counts of key intervals and then
within one interval, so no task ever sorts a whole source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W

from profitscope.llm.tables import documents, looked_up
from profitscope.sources.checkpoints import materialise

SOURCE_WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_PASSES = 2
#: Intervals of keys, each with about the same share of a source's documents.
INTERVALS = 1024
_SPACES = " \t\n\x0b\x0c\r"


def word_count(text: str = "text") -> Column:
    """The number of words between ASCII white space (long); 0 for null."""
    trimmed = F.btrim(F.coalesce(F.col(text), F.lit("")), F.lit(_SPACES))
    return F.when(trimmed == "", 0).otherwise(F.size(F.split(trimmed, r"[ \t-\r]+"))).cast("long")


def quality_weight(text: str = "text") -> Column:
    """A sampling weight in (0, 1]: 1 for plain prose, lower the more symbols stand in for words."""
    symbols = F.length(text) - F.length(F.translate(F.col(text), "#*$%&|<>!", ""))
    return F.coalesce(1 / (1 + 20 * symbols / F.greatest(F.length(text), F.lit(1))), F.lit(1.0))


def sampling_key(weight: Column, key: str = "doc_id", text: str = "text", seed: int = 1) -> Column:
    """An exponential variate of rate ``weight`` that depends on the document's key, its text and the seed.

    Rows without a key are told apart by their places in the table too, so copies among them are not taken
    together. Runs over the same stored table agree.
    """
    place = F.when(F.col(key).isNull(), F.monotonically_increasing_id())
    uniform = (F.pmod(F.xxhash64(F.col(key), F.col(text), place, F.lit(seed)), F.lit(1 << 50)) + 1) / float(1 << 50)
    return -F.log(uniform) / weight


def budgets(sources: DataFrame, weights: tuple[float, ...] = SOURCE_WEIGHTS, share: float = SHARE, most_passes: float = MOST_PASSES) -> DataFrame:
    """Add ``target`` to one row a source (source, source_size).

    Sources in code-point order, null last, weigh ``weights`` in turn, and share ``share`` times all words.
    A target stops at ``most_passes`` times its source's size; the excess goes to the others by weight.
    """
    turn = F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1
    limited = sources.withColumn("turn", turn).withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (F.col("turn") % len(weights) + 1).cast("int")))
    limited = limited.withColumn("most", F.col("source_size") * float(most_passes))
    # Sources are filled up in the order of most / weight; the first that the common level doesn't fill fixes that level.
    filling = W.orderBy(F.col("most") / F.col("weight"), "turn")
    before = F.coalesce(F.sum("most").over(filling.rowsBetween(W.unboundedPreceding, -1)), F.lit(0.0))
    level = (share * F.sum("source_size").over(W.partitionBy(F.lit(0))) - before) / F.sum("weight").over(filling.rowsBetween(0, W.unboundedFollowing))
    levels = limited.withColumn("level", level).withColumn("open", F.col("most") > F.col("level") * F.col("weight"))
    common = F.first(F.when(F.col("open"), F.col("level")), ignorenulls=True).over(filling.rowsBetween(W.unboundedPreceding, W.unboundedFollowing))
    return levels.withColumn("common", common).select("source", "source_size", F.when(F.col("open"), F.col("common") * F.col("weight")).otherwise(F.col("most")).alias("target"))


def cuts(sized: DataFrame, **options) -> DataFrame:
    """Per source: its size and target in words, the whole ``passes``, and the sampling key at which the last pass ends.

    ``sized`` has source, size and sample_key. A document belongs to the last pass if more than half of it fits.
    """
    interval = F.least(F.floor((1 - F.exp(-F.col("sample_key"))) * INTERVALS), F.lit(INTERVALS - 1)).alias("interval")
    sized = sized.select("source", "size", "sample_key", interval)
    counted = materialise(sized.groupBy("source", "interval").agg(F.sum("size").alias("words")))
    totals = budgets(counted.groupBy("source").agg(F.sum("words").alias("source_size")), **options)
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    totals = materialise(totals.withColumn("passes", passes).withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size")))

    up_to = F.sum("words").over(W.partitionBy("source").orderBy("interval"))
    placed = counted.withColumn("before", up_to - F.col("words")).withColumnRenamed("source", "of")
    split = placed.join(looked_up(totals), F.col("of").eqNullSafe(F.col("source")))
    split = split.where("before <= rest and rest < before + words").select("of", F.col("interval").alias("at"), "before", "rest")
    inside = sized.join(looked_up(split), F.col("source").eqNullSafe(F.col("of")) & (F.col("interval") == F.col("at")))
    reached = F.col("before") + F.sum("size").over(W.partitionBy("source").orderBy("sample_key")) - F.col("size") / 2
    last = inside.withColumn("reached", reached).groupBy(F.col("source").alias("of")).agg(
        F.max(F.when(F.col("reached") <= F.col("rest"), F.col("sample_key"))).alias("last_key"), F.first("at").alias("at"))
    cut = F.coalesce("last_key", -F.log(1 - F.col("at") / INTERVALS), F.lit(0.0))
    return materialise(totals.join(last, F.col("source").eqNullSafe(F.col("of")), "left").select("source", "source_size", "target", "passes", cut.alias("cut")))


def mix(sized: DataFrame, **options) -> DataFrame:
    """Add source_size, target and ``copies`` (how often the mix takes a document) to rows with source, size and sample_key.

    Null is a source of its own. Rows that agree in key, and so in sampling key, are taken together.
    """
    limits = looked_up(cuts(sized, **options).withColumnRenamed("source", "of"))
    joined = sized.join(limits, F.col("source").eqNullSafe(F.col("of")), "left")
    return joined.withColumn("copies", F.col("passes") + (F.col("sample_key") <= F.col("cut")).cast("int")).drop("of", "passes", "cut")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the mix takes, with its source's size and target."""
    key = sampling_key(quality_weight())
    mixed = mix(materialise(documents(spark, folder).select("doc_id", "source", word_count().alias("size"), key.alias("sample_key"))))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).cast("long").alias("taken"))


def repeat_to_targets(docs: DataFrame) -> DataFrame:
    """The documents as often as the mix takes them: repeated rows for two passes, none where a source is cut short.

    ``docs`` is read twice and must give the same rows in the same places, as a stored table does.
    """
    keyed = docs.select(F.struct("*").alias("row"), F.col("source").alias("from"), sampling_key(quality_weight()).alias("sample_key"))
    sized = docs.select("source", word_count().alias("size"), sampling_key(quality_weight()).alias("sample_key"))
    joined = keyed.join(looked_up(cuts(materialise(sized))), F.col("source").eqNullSafe(F.col("from")), "left")
    copies = (F.col("passes") + (F.col("sample_key") <= F.col("cut")).cast("int")).cast("int")
    return joined.select("row", F.explode(F.array_repeat(F.lit(0), copies))).select("row.*")
