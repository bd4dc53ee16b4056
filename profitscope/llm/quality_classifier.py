"""Text quality classifier: a factorisation machine over hashed words, structure and metadata.

A text is a sparse vector: its distinct hashed words, and one feature for the
bin of each structure statistic and of its declared length. Pairwise
interactions have low rank, and the sum-of-squares identity

    sum_{i<j} <v_i, v_j> x_i x_j = 1/2 sum_f ((sum_i v_if x_i)^2 - sum_i v_if^2 x_i^2)

scores a text in time linear in its words.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from profitscope.llm.tables import chance, documents, in_fold
from profitscope.llm.text_arrays import IS_SPACE, blocks, lines, span_hashes, span_sums, text_bytes, words

WORD_BUCKETS = 1 << 16
BINS = 12
_RATIO_EDGES = np.array([0.002, 0.01, 0.03, 0.06, 0.1, 0.15, 0.25, 0.4, 0.6, 0.8])
#: Structure statistics and metadata, one group of ``BINS`` features each.
STATISTICS = ("size", "word_length", "punctuation", "capitals", "digits", "distinct_words", "distinct_lines", "line_length", "declared_size")
FEATURES = WORD_BUCKETS + BINS * len(STATISTICS)


@dataclass(frozen=True)
class FactorisationMachine:
    bias: float
    weights: np.ndarray
    factors: np.ndarray


def _log_bins(values: np.ndarray) -> np.ndarray:
    return np.clip(np.log2(np.maximum(values, 1)), 0, BINS - 2).astype(np.int64)


def _bytes_in(values: str) -> np.ndarray:
    return np.isin(np.arange(256), list(values.encode()))


_CAPITAL = _bytes_in("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_DIGIT = _bytes_in("0123456789")
_PUNCTUATION = _bytes_in("!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~")


def features(texts: pa.Array, declared: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature numbers and values of all texts, and the n + 1 bounds between texts.

    ``declared`` is the length that the source states, or a negative number. An empty text has only
    its structure features.
    """
    n = len(texts)
    data, offsets = text_bytes(texts)
    starts, ends, bounds = words(data, offsets)
    bucket = span_hashes(data, starts, ends) >> np.uint64(64 - 16)
    keys = np.unique((np.repeat(np.arange(n, dtype=np.uint64), np.diff(bounds)) << np.uint64(16)) | bucket)
    owner, bucket = (keys >> np.uint64(16)).astype(np.int64), (keys & np.uint64(0xFFFF)).astype(np.int64)
    distinct = np.bincount(owner, minlength=n)

    line_starts, line_ends, line_bounds = lines(data, offsets)
    line_owner = np.repeat(np.arange(n, dtype=np.uint64), np.diff(line_bounds))
    line_keys = np.unique(np.stack([line_owner, span_hashes(data, line_starts, line_ends)]), axis=1) if len(line_starts) else np.zeros((2, 0), np.uint64)
    n_lines, n_words = np.diff(line_bounds), np.diff(bounds)
    size = np.maximum(span_sums(~IS_SPACE[data], offsets), 1)

    ratios = [span_sums(table[data], offsets) / size for table in (_PUNCTUATION, _CAPITAL, _DIGIT)]
    ratios += [distinct / np.maximum(n_words, 1), np.bincount(line_keys[0].astype(np.int64), minlength=n) / np.maximum(n_lines, 1)]
    binned = [_log_bins(n_words), np.clip(size // np.maximum(n_words, 1), 0, BINS - 1)]
    binned += [np.digitize(r, _RATIO_EDGES) for r in ratios]
    binned += [_log_bins(n_words / np.maximum(n_lines, 1)), np.where(declared < 0, BINS - 1, _log_bins(declared / 16))]
    structure = WORD_BUCKETS + np.arange(len(STATISTICS)) * BINS + np.stack(binned, axis=1)

    of = np.concatenate([owner, np.repeat(np.arange(n), len(STATISTICS))])
    order = np.argsort(of, kind="stable")
    number = np.concatenate([bucket, structure.ravel()])[order]
    value = np.concatenate([1 / np.sqrt(distinct[owner]), np.full(structure.size, 0.5)])[order].astype(np.float32)
    return number, value, np.concatenate([[0], np.cumsum(distinct + len(STATISTICS))])


def decision(model: FactorisationMachine, number: np.ndarray, value: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The machine's log-odds of each text."""
    vx = model.factors[number] * value[:, None]
    sums = np.add.reduceat(vx, bounds[:-1], axis=0)
    squares = np.add.reduceat((vx * vx).sum(axis=1), bounds[:-1])
    return model.bias + np.add.reduceat(model.weights[number] * value, bounds[:-1]) + 0.5 * ((sums * sums).sum(axis=1) - squares)


def fit(texts: pa.Array, declared: np.ndarray, labels: np.ndarray, rank: int = 6, epochs: int = 12, batch: int = 128, rate: float = 0.1, decay: float = 1e-5) -> FactorisationMachine:
    """Fit by AdaGrad on the logistic loss; the same rows in the same order give the same machine.

    Labels of one class only, or none, give a machine that always answers with their (smoothed) share.
    """
    random = np.random.default_rng(11)
    share = (labels.sum() + 1) / (len(labels) + 2)
    model = FactorisationMachine(float(np.log(share / (1 - share))), np.zeros(FEATURES), random.normal(0, 0.02, (FEATURES, rank)))
    if len(np.unique(labels)) < 2:
        return FactorisationMachine(model.bias, model.weights, np.zeros((FEATURES, rank)))
    rows = []
    done = 0
    for block in blocks(texts):
        number, value, bounds = features(block, declared[done : done + len(block)])
        rows += [(number[a:b], value[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        done += len(block)
    seen = np.full(FEATURES, 1e-6), np.full((FEATURES, rank), 1e-6)
    for _ in range(epochs):
        order = random.permutation(len(rows))
        for at in range(0, len(rows), batch):
            chosen = order[at : at + batch]
            number = np.concatenate([rows[i][0] for i in chosen])
            value = np.concatenate([rows[i][1] for i in chosen])
            sizes = np.array([len(rows[i][0]) for i in chosen])
            bounds = np.concatenate([[0], np.cumsum(sizes)])
            error = 1 / (1 + np.exp(-decision(model, number, value, bounds))) - labels[chosen]
            scaled = np.repeat(error / len(chosen), sizes) * value
            vx = model.factors[number] * value[:, None]
            others = np.repeat(np.add.reduceat(vx, bounds[:-1], axis=0), sizes, axis=0) - vx
            touched, slot = np.unique(number, return_inverse=True)
            for parameters, gradient, squares in ((model.weights, scaled[:, None], seen[0]), (model.factors, scaled[:, None] * others, seen[1])):
                total = np.stack([np.bincount(slot, g, len(touched)) for g in gradient.T], axis=1).reshape(-1, *parameters.shape[1:])
                total += decay * parameters[touched]
                squares[touched] += total**2
                parameters[touched] -= rate * total / np.sqrt(squares[touched])
    return model


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", declared: str = "n_chars", label: str = "quality", sample: int = 6000) -> FactorisationMachine:
    """Fit on at most about ``sample`` labelled texts, chosen by a hash of their key.

    Rows without a label are left out; a key that is labelled twice counts as its larger label.
    """
    labels = labels.where(F.col(label).isNotNull()).groupBy(key).agg(F.max(label).alias("label"))
    share = sample / max(labels.count(), 1)
    chosen = F.broadcast(labels.where(chance(key) < share))  # its size is bounded by ``sample``
    rows = docs.select(key, F.col(text).alias("text"), F.coalesce(F.col(declared).cast("long"), F.lit(-1)).alias("declared")).join(chosen, key)
    table = rows.toArrow().sort_by([(key, "ascending"), ("text", "ascending")])
    return fit(table["text"].combine_chunks(), table["declared"].to_numpy(), table["label"].to_numpy().astype(float))


def quality(spark: SparkSession, model: FactorisationMachine, text: str = "text", declared: str = "n_chars") -> Column:
    """The probability (double) that a whole text is of label 1; null and empty texts are scored too."""
    shared = spark.sparkContext.broadcast(FactorisationMachine(model.bias, model.weights.astype(np.float32), model.factors.astype(np.float32)))

    def score(texts: pa.Array, declared: pa.Array) -> pa.Array:
        lengths, scores, done = declared.to_numpy(zero_copy_only=False), [np.zeros(0)], 0
        for block in blocks(texts):
            odds = decision(shared.value, *features(block, lengths[done : done + len(block)]))
            scores.append(1 / (1 + np.exp(-odds.astype(np.float64))))
            done += len(block)
        return pa.array(np.concatenate(scores))

    return F.arrow_udf(score, "double")(F.col(text), F.coalesce(F.col(declared).cast("long"), F.lit(-1)))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, learned from four of five folds of the labelled ones."""
    docs = documents(spark, folder)
    held_out = in_fold("doc_id", 5, 0)
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out)
    model = train(docs, labels)
    scored = docs.select("doc_id", held_out.alias("held_out"), quality(spark, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
