"""Language, quality and rule operators against counts made the plain way, odd rows included."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from profitscope.llm import language_id, quality_classifier, quality_rules
from profitscope.llm.tables import in_fold

WORD = r"[^\x20\x09-\x0D]+"
# Texts made up for the tests: repeated windows and lines, symbols, other scripts, no words, one very long text.
ODD = [None, "", " \n\t ", "a", "one two three four five six seven eight " * 3, "same line\nsame line\n\n \nsame  line", "é ß 漢字 #*$ |<>",
       "x" * 5000, "a b\x0bc\x0cd\re f", "word " * 200_000, "12 34\n12 34", "a b c d e f g h i a b c d e f g h"]


def plain_measures(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(WORD, text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    times, covered = Counter(windows), set()
    for i, window in enumerate(windows):
        if times[window] > 1:
            covered.update(range(i, i + 8))
    lines = [x for x in text.split("\n") if re.search(WORD, x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_rule_measures_equal_plain_counts(spark):
    docs = spark.createDataFrame([(k, x, "clash") for k, x in enumerate(ODD)], "doc_id long, text string, failures string").repartition(3)
    rows = {r["doc_id"]: r for r in quality_rules.ledger(docs).collect()}
    for key, text in enumerate(ODD):
        assert tuple(rows[key][name] for name in quality_rules.MEASURES[:5]) == plain_measures(text), key


def test_policies_and_ablation_agree_with_the_ledger(spark):
    texts = [" ".join(f"word{k}x{i}" for i in range(30)) for k in range(5)] + ["short text", "THE CAPS " + " ".join(f"W{i}ORD" for i in range(40)), "again and " * 30]
    ledger = quality_rules.ledger(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).cache()
    kept = {r["doc_id"] for r in ledger.where(quality_rules.passes("v1")).collect()}
    assert kept == {0, 1, 2, 3, 4}
    rules = {r["rule"]: r for r in quality_rules.ablation(ledger, "v1").collect()}
    assert (rules["few_words"]["n_failed"], rules["few_words"]["n_failed_alone"], rules["few_words"]["n_kept_without"]) == (1, 1, 6)
    assert rules["capitals"]["n_kept_without"] == 6


LANGUAGES = {"en": "the quick brown fox and the lazy dog with this", "de": "der schnelle braune fuchs und die faule katze mit", "fr": "le renard brun rapide et la chienne avec été"}


def labelled(spark, n=60):
    random = np.random.default_rng(1)
    rows = [(k, " ".join(random.choice(LANGUAGES[lang].split(), 12)), lang) for k in range(n) for lang in [list(LANGUAGES)[k % 3]]]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


def test_language_of_held_out_texts(spark):
    docs = labelled(spark)
    model = language_id.train(docs.where(~in_fold("doc_id", 4, 2)))
    found = docs.where(in_fold("doc_id", 4, 2)).select("lang", language_id.language(spark, model).alias("f")).collect()
    assert len(found) > 5 and all(r["lang"] == r["f"]["lang"] and 0 <= r["f"]["score"] <= 1 for r in found)


def test_texts_without_letters_have_no_language(spark):
    model = language_id.train(labelled(spark))
    texts = [None, "", "123 ### \n", "é", "the " * 100_000, "😀 12 🎉🎉!", "𠀀𠀁"]
    found = spark.createDataFrame([(x,) for x in texts], "text string").select(language_id.language(spark, model).alias("f")).collect()
    assert [r["f"]["lang"] == "und" for r in found] == [True, True, True, False, False, True, False]
    nothing = language_id.train(labelled(spark).where("false"))
    assert labelled(spark, 3).select(language_id.language(spark, nothing).alias("f")).first()["f"].asDict() == {"lang": "und", "score": 0.0}


def test_factorisation_identity():
    """The linear-time score equals the sum over all pairs."""
    random = np.random.default_rng(2)
    model = quality_classifier.FactorisationMachine(0.3, random.normal(size=50), random.normal(size=(50, 4)))
    number, value = random.permutation(50)[:9], random.normal(size=9)
    pairs = sum(model.factors[number[i]] @ model.factors[number[j]] * value[i] * value[j] for i in range(9) for j in range(i))
    got = quality_classifier.decision(model, number, value, np.array([0, 9]))[0]
    assert got == pytest.approx(0.3 + model.weights[number] @ value + pairs)


def test_quality_of_held_out_texts(spark):
    random = np.random.default_rng(3)
    vocabulary = [f"wort{k}" for k in range(300)]
    rows = [(k, " ".join(w + "###" * (k % 2) for w in random.choice(vocabulary, 40)), None, 1 - k % 2) for k in range(400)]
    rows += [(1000, None, 5, None), (1001, "", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, quality int")
    model = quality_classifier.train(docs.where("doc_id < 300").drop("quality"), docs.where("doc_id < 300").select("doc_id", "quality"))
    scores = {r["doc_id"]: r["s"] for r in docs.select("doc_id", quality_classifier.quality(spark, model).alias("s")).collect()}
    assert all((scores[k] > 0.5) == (k % 2 == 0) for k in range(300, 400))
    assert all(0 <= scores[k] <= 1 for k in (1000, 1001))


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, n_chars long, lang string, quality int")
    assert quality_rules.ledger(empty).count() == 0
    model = quality_classifier.fit(pa.array([], pa.string()), np.zeros(0), np.zeros(0))
    assert empty.select(quality_classifier.quality(spark, model).alias("s")).where(F.col("s") > 0).count() == 0
