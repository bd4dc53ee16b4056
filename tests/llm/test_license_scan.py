"""Licence scans against a plain word-by-word search."""

from __future__ import annotations

import random
import re

from profitscope.llm import license_scan

# Texts made up for the test, with notices in odd surroundings.
TEXTS = [
    None,
    "",
    " .,; ",
    "Released under the MIT License.",
    "MIT people like the License",
    "This work is licensed under the GNU General Public License, version 3.\nAll rights reserved.",
    "general public license general public license",
    "Licensed under CC BY-NC 4.0. cc by cc by",
    "Licensed under the Apache License, Version 2.0.",
    "apache version 2 0 license",
    "all all rights reserved ALL-RIGHTS-RESERVED all rightsé reserved",
    "ÀLL RIGHTS RESERVED \x00 all\x00rights\x7freserved",
    "the GNU Affero General Public License version 3",
    "ALL RIGHTS RESERVED. " * 5000,
]


def plain_scan(text: str | None) -> tuple:
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    places = []
    for phrase, label in license_scan.PHRASES.items():
        wanted = phrase.split()
        places += [(at, label) for at in range(len(words)) if words[at : at + len(wanted)] == wanted]
    starts = [at for at, _ in places]
    labels = ",".join(sorted({label for _, label in places}))
    return len(words), len(places), min(starts, default=None), max(starts, default=None), labels


def test_scan_equals_word_by_word_search(spark):
    rng = random.Random(1)
    pieces = ["cc", "CC", "by", "General", "public", "license", "all", "rights", "reserved", "é", "x", "-", "4.0", "mit"]
    texts = TEXTS + [" ".join(rng.choices(pieces, k=60)) for _ in range(100)]
    docs = spark.createDataFrame(list(enumerate(texts)), "key long, text string").repartition(3)
    got = {r["key"]: r for r in license_scan.scan(docs, "key").collect()}
    assert {k: tuple(r)[1:6] for k, r in got.items()} == {k: plain_scan(text) for k, text in enumerate(texts)}
    assert [got[k]["labels"] for k in range(14)] == [
        "", "", "", "mit", "", "gpl,gpl-3.0,reserved", "gpl", "cc-by,cc-by-nc-4.0", "apache-2.0", "", "reserved", "reserved", "agpl-3.0,gpl", "reserved"
    ]
    assert all(0 <= r["score"] <= 1 for r in got.values())
    assert got[0]["score"] == 0 and got[3]["score"] == 1 and got[13]["score"] == 0.5
    assert got[8]["notices"][0].asDict() == {"label": "apache-2.0", "start": 0, "share": 1.0}


def test_empty_table_and_rows_without_a_key(spark):
    assert license_scan.scan(spark.createDataFrame([], "doc_id long, text string, hits string")).count() == 0
    rows = spark.createDataFrame([(None, "MIT License", 1), (None, "cc by", 2), (7, "x", 3), (7, "x", 3)], "doc_id long, text string, words int")
    assert sorted((r["doc_id"] or 0, r["labels"]) for r in license_scan.scan(rows).collect()) == [(0, "cc-by"), (0, "mit"), (7, ""), (7, "")]


def test_key_phrases_stand_in_their_notices():
    for _, notice, phrase in license_scan.NOTICES:
        assert f" {phrase} " in f" {notice} "


def test_phrases_of_common_words_are_compared_in_full(spark):
    docs = spark.createDataFrame([(1, "terms of use"), (2, "terms to use"), (3, "terms use")], "doc_id long, text string")
    got = license_scan.scan(docs, phrases={"terms of use": "terms"}, notices=license_scan.NOTICES[:1]).collect()
    assert {r["doc_id"]: r["labels"] for r in got} == {1: "terms", 2: "", 3: ""}
