"""The pipeline's stages on small documents: what goes, what stays, and the columns in between."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_clean_documents(spark, scratch):
    clean = [(k, " ".join(f"{w}{k}" for w in "the river runs past old houses and green hills to the sea".split()) + ".", "en", f"s{k % 3}", 70) for k in range(40)]
    odd = [(100, None, "en", "s1", None), (101, "", None, None, 0), (102, "12 34", "en", "s0", 5), (200, clean[0][1], None, "s2", 70), (None, "no identifier here", "en", None, 18)]
    docs = spark.createDataFrame(clean + odd, "doc_id long, text string, lang string, source string, n_chars long")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, "").write.parquet(f"{scratch}/stages/{name}")
        docs = spark.read.parquet(f"{scratch}/stages/{name}")
        kept[name] = docs
    ids = {name: {r["doc_id"] for r in df.collect()} for name, df in kept.items()}
    assert ids["language_id"] == {*range(40), 200, None}
    assert ids["near_duplicates"] == {*range(40), None}
    assert ids["repeated_passages"] == {*range(40), None}
    assert all(kept[name].columns == ["doc_id", "text", "lang", "source", "n_chars"] for name in list(kept)[:-1])
    assert {"sequence_id", "offset"} <= set(kept["packing"].columns)


def test_language_stage_names_every_language(spark):
    """Texts made up for the test; a third have no label, and one has a wrong one."""
    english, german = "the river runs past old houses and green hills", "der Fluss läuft an alten Häusern und grünen Hügeln vorbei"
    rows = [(k, f"{german if k % 2 else english} {k}", None if k % 3 == 0 else "de" if k % 2 else "en", 1) for k in range(60)]
    docs = spark.createDataFrame([*rows, (100, english, "de", 1), (101, "12 !", "en", 1)], "doc_id long, text string, lang string, found int")
    kept = corpus_pipeline.identify_language(spark, docs, "")
    assert kept.columns == docs.columns
    assert {r["doc_id"]: r["lang"] for r in kept.collect()} == {**{k: "de" if k % 2 else "en" for k in range(60)}, 100: "en"}
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert {(r["doc_id"], r["lang"]) for r in corpus_pipeline.identify_language(spark, unlabelled, "").collect()} == {(k, None) for k in [*range(60), 100]}
