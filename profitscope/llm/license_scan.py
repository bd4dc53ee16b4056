"""Licence notices in whole texts, found through a positional index of their rare words.

Each notice is a short word sequence with a key phrase that must stand there in full.
The texts are read once and leave only their licence words with positions behind.
For every notice, the two of its words that a text has and that fewest documents use say
where the notice could begin; both must agree on the place, and so must the key phrase.
All steps are array functions on one row, so no text is shuffled and no group is gathered.

Null and empty texts have no words and no labels; rows with repeated or missing keys are
scanned like others.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from profitscope.llm.tables import documents
from profitscope.sources.checkpoints import materialise

#: Everything in ASCII but digits and letters separates words.
SEPARATORS = "".join(chr(code) for code in range(128) if not chr(code).isalnum())

#: Phrases that name a licence or a reservation wherever they stand.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: (label, words of the notice, key phrase in it). Wording as in the licences' own notices.
NOTICES = [
    ("agpl-3.0", "gnu affero general public license version 3", "affero general public license"),
    ("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "binary forms"),
    ("cc-by-4.0", "licensed under cc by 4 0", "cc by 4 0"),
    ("cc-by-nc-4.0", "licensed under cc by nc 4 0", "cc by nc 4 0"),
    ("cc-by-sa-4.0", "licensed under cc by sa 4 0", "cc by sa 4 0"),
    ("cc0-1.0", "cc0 1 0 universal public domain dedication", "cc0 1 0"),
    ("gpl-2.0", "licensed under the gnu general public license version 2", "general public license version 2"),
    ("gpl-3.0", "licensed under the gnu general public license version 3", "general public license version 3"),
    ("lgpl", "licensed under the gnu lesser general public license", "lesser general public license"),
    ("mit", "released under the mit license", "mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy", "hereby granted free"),
    ("mpl-2.0", "subject to the terms of the mozilla public license", "mozilla public license"),
]

#: Words of everyday language: a notice is told by its other words. Phrases are compared in full.
COMMON = frozenset({"a", "and", "any", "are", "in", "is", "of", "or", "the", "to", "use", "with"})


def _placed(phrase: str, left_out: frozenset[str] = frozenset()) -> list[tuple[int, str]]:
    """(place, word) of the words of ``phrase``."""
    return [(at, word) for at, word in enumerate(phrase.split()) if word not in left_out]


def vocabulary(notices: list[tuple[str, str, str]] = NOTICES, phrases: dict[str, str] = PHRASES) -> list[str]:
    """All words that the index holds."""
    placed = [_placed(text) for text in [*phrases, *(key for _, _, key in notices)]] + [_placed(notice, COMMON) for _, notice, _ in notices]
    return sorted({word for words in placed for _, word in words})


def anchors(notices: list[tuple[str, str, str]] = NOTICES, phrases: dict[str, str] = PHRASES) -> list[str]:
    """One word of every phrase and key phrase, the longest: a text without any of them has no label."""
    return sorted({max(text.split(), key=len) for text in [*phrases, *(key for _, _, key in notices)]})


def licence_words(docs: DataFrame, words: list[str], needed: list[str], key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_words, present, hits) for every row: its number of words, which of ``words`` it has, and where, from 0.

    The places are looked up only where one of the ``needed`` words stands; other rows have no hits.
    """
    plain = F.translate(F.coalesce(text, F.lit("")), ascii_uppercase + SEPARATORS, ascii_lowercase + " " * len(SEPARATORS))
    split = docs.select(F.col(key).alias("key"), F.array_remove(F.split(plain, " "), "").alias("words"))
    present = split.select("key", "words", F.array_intersect("words", F.array(*map(F.lit, words))).alias("present"))
    placed = F.transform("words", lambda word, at: F.struct(at.alias("at"), word.alias("word")))
    hits = F.when(F.arrays_overlap("present", F.array(*map(F.lit, needed))), F.filter(placed, lambda hit: hit["word"].isin(words)))
    return present.select("key", F.size("words").cast("long").alias("n_words"), "present", hits.alias("hits"))


def document_frequencies(found: DataFrame) -> dict[str, int]:
    """In how many rows each licence word stands; at most as many entries as the index has words."""
    return {r["word"]: r["count"] for r in found.select(F.explode("present").alias("word")).groupBy("word").count().collect()}


def _as_array(words: list[tuple[int, str]]) -> Column:
    return F.array(*[F.struct(F.lit(at).alias("at"), F.lit(word).alias("word")) for at, word in words])


def _starts(placed: Column) -> Column:
    """Where a phrase would begin that has the word of ``placed`` at its place."""
    same = F.filter("hits", lambda hit: hit["word"] == placed["word"])
    return F.transform(same, lambda hit: hit["at"] - placed["at"]).cast("array<int>")


def _agreed(words: Column, starts: Column) -> Column:
    """Those of ``starts`` where all ``words`` of a phrase stand in their places."""
    return F.aggregate(words, starts, lambda left, placed: F.array_intersect(left, _starts(placed)).cast("array<int>"))


def _rarest_agreed(words: Column) -> Column:
    """Where the first two of ``words`` that the text has agree."""
    present = F.filter(F.transform(words, _starts), lambda starts: F.size(starts) > 0)
    return F.aggregate(F.slice(present, 2, 1), F.get(present, F.lit(0)), lambda left, starts: F.array_intersect(left, starts).cast("array<int>"))


def _index(notices: list[tuple[str, str, str]], frequencies: dict[str, int]) -> Column:
    """The notices as an array of label, words from the rarest on, and key phrase, all with their places."""
    entries = []
    for label, notice, key in notices:
        by_rarity = sorted(_placed(notice, COMMON), key=lambda placed: (frequencies.get(placed[1], 0), placed))
        skipped = len(notice[: f" {notice} ".index(f" {key} ")].split())
        key_words = [(at + skipped, word) for at, word in _placed(key)]
        entries.append(F.struct(F.lit(label).alias("label"), _as_array(by_rarity).alias("words"), _as_array(key_words).alias("key")))
    return F.array(*entries)


def _sorted_labels(labels: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(labels)), ",")


def scan(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    notices: list[tuple[str, str, str]] = NOTICES,
    phrases: dict[str, str] = PHRASES,
) -> DataFrame:
    """Licence labels of every row, whatever its text.

    Returns the key with n_words; n_base, first_word and last_word (number, smallest and largest start of the
    ``phrases``); base_labels and labels (comma-joined; labels has those of notices too); score, from 0 (nothing
    found) to 1 (every uncommon word of a notice in its place; a phrase alone counts as half); and the found
    notices with label, start and share.
    """
    found = materialise(licence_words(docs, vocabulary(notices, phrases), anchors(notices, phrases), key, text))
    frequencies = document_frequencies(found)
    licensed = F.col("hits").isNotNull()
    named = F.array(*[F.struct(F.lit(label).alias("label"), _as_array(_placed(phrase)).alias("words")) for phrase, label in phrases.items()])
    bases = F.transform(named, lambda phrase: F.struct(phrase["label"].alias("label"), _agreed(phrase["words"], _starts(phrase["words"][0])).alias("starts")))
    aligned = F.transform(_index(notices, frequencies), lambda notice: F.struct(
        notice["label"].alias("label"), notice["words"].alias("words"), _agreed(notice["key"], _rarest_agreed(notice["words"])).alias("starts")))
    shared = F.transform(F.filter("aligned", lambda notice: F.size(notice["starts"]) > 0), lambda notice: F.struct(
        notice["label"].alias("label"),
        F.array_min(notice["starts"]).alias("start"),
        (F.size(F.filter(notice["words"], lambda placed: F.arrays_overlap(_starts(placed), notice["starts"]))) / F.size(notice["words"])).alias("share"),
    ))
    placed = found.select("key", "n_words", "hits", F.when(licensed, F.filter(bases, lambda base: F.size(base["starts"]) > 0)).alias("bases"), F.when(licensed, aligned).alias("aligned"))
    judged = placed.select(
        "key",
        "n_words",
        F.coalesce(F.flatten("bases.starts"), F.array().cast("array<int>")).alias("places"),
        F.coalesce("bases.label", F.array().cast("array<string>")).alias("base"),
        F.coalesce(F.when(licensed, shared), F.array().cast("array<struct<label:string,start:int,share:double>>")).alias("notices"),
    )
    half = F.when(F.size("base") > 0, 0.5).otherwise(0.0)
    return judged.select(
        F.col("key").alias(key),
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places").cast("long").alias("first_word"),
        F.array_max("places").cast("long").alias("last_word"),
        _sorted_labels(F.col("base")).alias("base_labels"),
        _sorted_labels(F.concat("base", "notices.label")).alias("labels"),
        F.greatest(half, F.coalesce(F.array_max("notices.share"), F.lit(0.0))).alias("score"),
        "notices",
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence labels of every document."""
    return scan(documents(spark, folder))
