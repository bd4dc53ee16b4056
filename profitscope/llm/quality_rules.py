"""Text quality rules as a ledger of failure bits.

Every text is measured once and every rule evaluated once; the ledger keeps
the measurements and one bit for each failed rule. Policies are versioned
masks over these bits, so trying another policy, or asking what each rule of
a policy removes by itself, never reads a text again.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from profitscope.llm.tables import documents
from profitscope.llm.text_arrays import IS_SPACE, in_blocks, lines, mixed, span_hashes, span_sums, text_bytes, words

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_letters", "n_capitals")
WINDOW = 8
_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_CAPITAL = np.isin(np.arange(256), np.arange(65, 91))
_LETTER = _CAPITAL | np.isin(np.arange(256), np.arange(97, 123)) | (np.arange(256) >= 0xC0)

#: Rule by bit: a name and the SQL condition under which a text fails it.
RULES = {
    "few_words": "n_words < 20",
    "repeated_windows": "100 * n_repeat_words > 30 * n_words",
    "symbols": "10 * n_symbols > 3 * n_words",
    "duplicate_lines": "n_lines >= 4 and 100 * n_dup_lines > 30 * n_lines",
    "word_length": "word_chars < 2 * n_words or word_chars > 25 * n_words",
    "capitals": "100 * n_capitals > 40 * n_letters",
    "few_letters": "2 * n_letters < word_chars",
}
#: Policy by version: the rules that it applies.
POLICIES = {
    "base": ("few_words", "repeated_windows"),
    "v1": tuple(RULES),
}


def _measure(texts: pa.Array) -> tuple[np.ndarray, ...]:
    data, offsets = text_bytes(texts)
    starts, ends, bounds = words(data, offsets)
    in_word = ~IS_SPACE[data]
    line_starts, line_ends, line_bounds = lines(data, offsets)

    hashes = span_hashes(data, starts, ends)
    text_of_word = np.repeat(np.arange(len(texts)), np.diff(bounds))
    covered = np.zeros(len(starts), bool)
    if len(starts) >= WINDOW:
        last = len(starts) - WINDOW + 1
        window = np.zeros(last, np.uint64)
        for k in range(WINDOW):
            window = window * np.uint64(0xD6E8FEB86659FD93) + hashes[k : k + last]
        whole = text_of_word[:last] == text_of_word[WINDOW - 1 :]
        window = mixed(window + text_of_word[:last].astype(np.uint64) * np.uint64(0xA24BAED4963EE407))
        order = np.sort(window[whole])
        twice = np.unique(order[1:][order[1:] == order[:-1]])
        if len(twice):
            at = np.minimum(np.searchsorted(twice, window), len(twice) - 1)
            found = np.flatnonzero((twice[at] == window) & whole)
            change = np.zeros(len(starts) + 1, np.int32)
            np.add.at(change, found, 1)
            np.add.at(change, found + WINDOW, -1)
            covered = np.cumsum(change[:-1]) > 0

    words_before = np.searchsorted(starts, line_starts), np.searchsorted(starts, line_ends)
    with_word = words_before[1] > words_before[0]
    line_text = np.repeat(np.arange(len(texts)), np.diff(line_bounds))
    line_hash = mixed(span_hashes(data, line_starts, line_ends) + line_text.astype(np.uint64) * np.uint64(0xA24BAED4963EE407))
    _, first = np.unique(line_hash[with_word], return_index=True)
    repeat = np.ones(int(with_word.sum()), bool)
    repeat[first] = False
    dup_lines = np.bincount(line_text[with_word][repeat], minlength=len(texts))

    def per_text(flags: np.ndarray) -> np.ndarray:
        return span_sums(flags, offsets)

    return (
        np.diff(bounds),
        per_text(in_word & ((data & 0xC0) != 0x80)),
        per_text(_SYMBOL[data]),
        dup_lines,
        span_sums(covered, bounds),
        np.bincount(line_text[with_word], minlength=len(texts)),
        per_text(_LETTER[data]),
        per_text(_CAPITAL[data]),
    )


def measures(text: str = "text") -> Column:
    """A struct column of all ``MEASURES`` (long) of a whole text; all are 0 for null and empty texts.

    Letters are counted as ASCII letters and all characters from U+00C0 on. A line is a repeat if
    it has a word and equals an earlier line; a word counts as repeated if it lies in an 8-word
    window that occurs twice or more in its text.
    """

    def measured(texts: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays([pa.array(x.astype(np.int64)) for x in in_blocks(_measure, texts)], list(MEASURES))

    return F.arrow_udf(measured, ", ".join(f"{name} long" for name in MEASURES))(F.col(text))


def mask(rules: tuple[str, ...]) -> int:
    """The bits of the named rules."""
    return sum(1 << list(RULES).index(name) for name in rules)


def ledger(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row a document: its key, all measurements, and ``failures`` with a bit for each failed rule."""
    measured = docs.select(F.col(key), measures(text).alias("m")).select(key, "m.*")
    bits = [F.when(F.expr(condition), 1 << bit).otherwise(0) for bit, condition in enumerate(RULES.values())]
    failures = bits[0]
    for bit in bits[1:]:
        failures = failures.bitwiseOR(bit)
    return measured.withColumn("failures", failures.cast("long"))


def passes(policy: str) -> Column:
    """Whether a row of the ledger fails no rule of the policy."""
    return F.col("failures").bitwiseAND(mask(POLICIES[policy])) == 0


def ablation(rows: DataFrame, policy: str) -> DataFrame:
    """For each rule of a policy: the documents that fail it, those that fail it alone, and those kept without it."""
    whole = mask(POLICIES[policy])
    failed = F.col("failures").bitwiseAND(whole)
    per_rule = [
        F.struct(
            F.lit(name).alias("rule"),
            F.count_if(failed.bitwiseAND(mask((name,))) != 0).alias("n_failed"),
            F.count_if(failed == mask((name,))).alias("n_failed_alone"),
            F.count_if(failed.bitwiseAND(whole & ~mask((name,))) == 0).alias("n_kept_without"),
        )
        for name in POLICIES[policy]
    ]
    return rows.agg(F.array(*per_rule).alias("rules")).select(F.inline("rules"))


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements, failure bits and the verdict of the current policy for every document."""
    rows = ledger(documents(spark, folder))
    columns = ["doc_id", *MEASURES[:5], (~passes("base")).alias("base_failed"), passes("v1").alias("kept"), *MEASURES[5:], "failures"]
    return rows.select(*columns)
