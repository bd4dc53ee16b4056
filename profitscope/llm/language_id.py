"""Language identification: multinomial naive Bayes over hashed character n-grams.

Training counts n-grams with Spark on a bounded sample of labelled texts; the
matrix of log-probabilities (languages x buckets, a few MB) is broadcast, and
whole texts are scored in NumPy, a batch at a time.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from profitscope.llm.tables import chance, documents, in_fold, with_plain_names
from profitscope.llm.text_arrays import blocks, in_blocks, span_sums, text_bytes

BUCKETS = 1 << 16
ORDERS = (1, 2, 3)
UNKNOWN = "und"
_SPACE = 32


@dataclass(frozen=True)
class LanguageModel:
    """``log_probs``: one row a language, one column a bucket and a last one of zeros."""

    languages: list[str]
    log_priors: np.ndarray
    log_probs: np.ndarray


def _folding() -> np.ndarray:
    """Lower case for all letters of Unicode, a space for all else."""
    table = np.full(sys.maxunicode + 1, _SPACE, np.uint32)
    for code in range(len(table)):
        char = chr(code)
        if char.isalpha():
            table[code] = ord(char.lower()[0])
    return table


_FOLD: list[np.ndarray] = []


def gram_buckets(texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """For each order, the bucket of the n-gram that starts at each character; and the texts' character offsets.

    N-grams that would leave their text or start with two spaces get bucket ``BUCKETS``.
    """
    if not _FOLD:
        _FOLD.append(_folding())
    data, offsets = text_bytes(texts)
    first_bytes = np.zeros(len(data) + 1, np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=first_bytes[1:])
    bounds = first_bytes[offsets]
    codes = _FOLD[0][np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)]
    space = np.append(codes == _SPACE, True)
    grams, value = [], np.zeros(len(codes), np.uint32)
    for order in range(1, max(ORDERS) + 1):
        if order > 1:
            value = value * np.uint32(0x01000193)
        value[: len(codes) - order + 1] += codes[order - 1 :] + np.uint32(order)
        if order not in ORDERS:
            continue
        bucket = ((value * np.uint32(0x9E3779B1)) >> np.uint32(16)).astype(np.int32)
        bucket[space[:-1] & (space[1:] if order > 1 else True)] = BUCKETS
        for back in range(1, order):
            last = bounds[1:] - back
            bucket[last[last >= bounds[:-1]]] = BUCKETS
        grams.append(bucket)
    return grams, bounds


def train(labelled: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang", per_language: int = 4000, smoothing: float = 0.1) -> LanguageModel:
    """Fit on at most about ``per_language`` texts of each language, chosen by a hash of ``key``.

    Rows without a text or a language are left out; without any row the model knows no language.
    """
    labelled = labelled.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(lang).alias("lang")).where("lang is not null")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros(0), np.zeros((0, BUCKETS + 1), np.float32))
    share = F.element_at(F.create_map(*[F.lit(x) for name in languages for x in (name, per_language / sizes[name])]), F.col("lang"))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(languages), BUCKETS + 1), np.int64)
        for batch in batches:
            names = np.array([languages.index(x) for x in batch["lang"].to_pylist()], np.int64)
            done = 0
            for block in blocks(batch["text"]):
                grams, bounds = gram_buckets(block)
                row = np.repeat(names[done : done + len(block)], np.diff(bounds)) * (BUCKETS + 1)
                done += len(block)
                for bucket in grams:
                    total += np.bincount(row + bucket, minlength=total.size).reshape(total.shape)
        row, bucket = np.nonzero(total[:, :BUCKETS])
        yield pa.RecordBatch.from_arrays([pa.array(row.astype(np.int32)), pa.array(bucket.astype(np.int32)), pa.array(total[row, bucket])], ["row", "bucket", "n"])

    sample = labelled.where(chance("key") < share).select("text", "lang")
    counts = sample.mapInArrow(counted, "row int, bucket int, n long").groupBy("row", "bucket").agg(F.sum("n").alias("n")).toPandas()
    table = np.full((len(languages), BUCKETS), smoothing)
    table[counts["row"], counts["bucket"]] += counts["n"]
    log_probs = np.zeros((len(languages), BUCKETS + 1), np.float32)
    log_probs[:, :BUCKETS] = np.log(table / table.sum(axis=1, keepdims=True))
    priors = np.array([sizes[x] for x in languages], float)
    return LanguageModel(languages, np.log(priors / priors.sum()), log_probs)


def language(spark: SparkSession, model: LanguageModel, text: str = "text") -> Column:
    """A struct column (lang, score): the likeliest language of a whole text and its posterior probability.

    Null, empty and letterless texts, and all texts under a model without languages, are ``und`` with score 0.
    Equal scores go to the language first in order.
    """
    shared = spark.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> pa.Array:
        m = shared.value
        names = pa.array([*m.languages, UNKNOWN])

        def best(block: pa.Array) -> tuple[np.ndarray, np.ndarray]:
            grams, bounds = gram_buckets(block)
            scores = np.full((len(m.languages) + 1, len(block)), -np.inf)
            for k, row in enumerate(m.log_probs):
                scores[k] = span_sums(sum(row[bucket] for bucket in grams), bounds) + m.log_priors[k]
            letters = span_sums(grams[0] != BUCKETS, bounds)
            scores[:-1, letters == 0], scores[-1, letters == 0] = -np.inf, 0
            if not m.languages:
                scores[-1] = 0
            top = scores.argmax(axis=0)
            sure = 1 / np.exp(scores - scores.max(axis=0)).sum(axis=0)
            return top, np.where(top == len(m.languages), 0.0, sure)

        top, score = in_blocks(best, texts)
        return pa.StructArray.from_arrays([names.take(pa.array(top)), pa.array(score)], ["lang", "score"])

    # Called non-deterministic so that a filter on the result doesn't score every text a second time.
    return F.arrow_udf(predict, "lang string, score double").asNondeterministic()(F.col(text))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three of four folds of the labelled ones."""
    docs = documents(spark, folder)
    held_out = in_fold("doc_id", 4, 2)
    model = train(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language(spark, model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def keep_identified(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents with a letter, their ``lang`` replaced by the language that the labelled ones among them teach.

    Empty and letterless texts go. Without any label no language can be told: then ``lang`` stays null.
    """
    model = train(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    plain = with_plain_names(docs, "text", "lang")
    judged = plain.withColumn("found", language(spark, model)).where(F.col("found.lang") != UNKNOWN)
    return judged.select(*[F.col("found.lang" if name == "lang" else name) for name in plain.columns]).toDF(*docs.columns)
