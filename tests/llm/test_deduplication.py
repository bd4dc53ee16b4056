"""SimHash groups, suffix-array removal and fingerprints against brute force."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import functions as F

from profitscope.llm import fingerprints, simhash, suffix_dedup


def plain_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(x, 42) for x in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_groups_equal_brute_force(spark):
    rng = random.Random(1)
    base = [rng.choice(["the", "of", "Älter", "x", "data", "lake"]) + str(rng.randrange(50)) for _ in range(400)]
    texts = [None, "", " \n", "one", "One", "one two", "a b c"]
    for _ in range(120):  # near copies, made up by replacing a few words
        copy = list(base)
        for _ in range(rng.randrange(4)):
            copy[rng.randrange(400)] = "changed"
        texts.append(" ".join(copy))
    docs = spark.createDataFrame([(k * 3 % 1009, x) for k, x in enumerate(texts)], "doc_id long, text string").repartition(4)
    got = {r["doc_id"]: r for r in simhash.groups(docs).collect()}
    prints = {k * 3 % 1009: plain_simhash(x) for k, x in enumerate(texts)}
    assert {k: r["fp"] & (1 << 64) - 1 for k, r in got.items()} == prints
    group = {k: k for k in prints}
    for _ in prints:
        for a in prints:
            group[a] = min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 2)
    assert {k: r["component_id"] for k, r in got.items()} == group


def test_one_row_of_each_group_stays_whatever_its_key(spark):
    rng = random.Random(7)
    a, b, c, d, e = (" ".join(str(rng.randrange(10**6)) for _ in range(30)) for _ in range(5))
    rows = [(None, a), (None, b), (None, b), (5, c), (5, d), (5, d), (4, e), (None, e), (5, e), (6, None), (None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = [tuple(r) for r in simhash.keep_one_of_each_group(docs).collect()]
    assert sorted(kept, key=str) == sorted([(None, a), (None, b), (5, c), (5, d), (4, e), (6, None)], key=str)


def test_links_find_every_close_pair(spark):
    rng = random.Random(2)
    values = {rng.getrandbits(64) for _ in range(40)}
    values |= {v ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64) for v in list(values)}
    signed = [(int(np.uint64(v).view(np.int64)),) for v in values]
    links = simhash.links(spark.createDataFrame(signed, "fp long")).collect()
    linked = {frozenset((r["a"], r["b"])) for r in links}
    close = {frozenset((a, b)) for (a,) in signed for (b,) in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 2}
    assert linked == close and close


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(k, k + 1) for k in range(60)] + [(500, k) for k in range(501, 560)] + [(7, 7)]
    roots = {r["node"]: r["root"] for r in simhash.components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert roots == {k: 0 for k in range(1, 61)} | {k: 500 for k in range(501, 560)}


def plain_removal(docs: list[tuple[int, bytes]]) -> dict[int, tuple]:
    first: dict[bytes, int] = {}
    for key, text in docs:
        for i in range(len(text) - 49):
            first[text[i : i + 50]] = min(first.get(text[i : i + 50], key), key)
    found = {}
    for key, text in docs:
        gone = np.zeros(len(text), int)
        for i in range(len(text) - 49):
            if first[text[i : i + 50]] < key:
                gone[i : i + 50] = 1
        kept = bytes(np.frombuffer(text, np.uint8)[gone == 0])
        found[key] = (len(text), int(gone.sum()), int((np.diff(gone, prepend=0) == 1).sum()), hashlib.sha256(kept).hexdigest())
    return found


def overlapping_rows() -> list[tuple[int, str | None]]:
    rng = random.Random(3)
    base = "".join(rng.choice("ab cé") for _ in range(400))
    rows = [(k, "".join(rng.choice("xyz ") for _ in range(rng.randrange(30))) + base[(a := rng.randrange(200)) : a + rng.randrange(200)] + "a" * rng.randrange(300)) for k in range(60)]
    return [*rows, (70, None), (71, ""), (72, base), (73, base), (74, base[:49])]


def test_removal_equals_brute_force(spark):
    rows = overlapping_rows()
    docs = spark.createDataFrame([(k, "clash", x) for k, x in rows], "doc_id long, id string, text string").repartition(5)
    got = suffix_dedup.repeated_spans(docs).select("doc_id", suffix_dedup.removal().alias("r")).select("doc_id", "r.*").collect()
    assert {r["doc_id"]: tuple(r)[1:5] for r in got} == plain_removal([(k, (x or "").encode()) for k, x in rows])


def test_passage_with_other_surroundings_in_every_document(spark):
    """Its edges have one anchor and a different content in each document, yet no partition gets them all."""
    rng = random.Random(5)
    passage = "".join(rng.choice("abcdefgh ") for _ in range(90))
    rows = [(k, "".join(rng.choice("uvwxyz ") for _ in range(60)) + passage + "".join(rng.choice("uvwxyz ") for _ in range(60))) for k in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    common = suffix_dedup.common_anchors(docs, common=200)
    assert len(common)
    data, offsets = suffix_dedup.text_bytes(pa.array([x for _, x in rows]))
    runs = suffix_dedup.anchor_runs(data, offsets)
    first, counts, anchors = suffix_dedup.split_common(data, *runs, common)
    assert counts.sum() == runs[1].sum()
    contents = {(a, data[i : i + n + 49].tobytes()) for i, n, a in zip(first.tolist(), counts.tolist(), anchors.tolist(), strict=True)}
    assert max(Counter(a for a, _ in contents).values()) < 200
    got = suffix_dedup.repeated_spans(docs, common=200).select("doc_id", suffix_dedup.removal().alias("r")).select("doc_id", "r.*").collect()
    assert {r["doc_id"]: tuple(r)[1:5] for r in got} == plain_removal([(k, x.encode()) for k, x in rows])


def test_rows_without_a_key_of_their_own_lose_only_what_they_repeat(spark):
    rng = random.Random(6)
    one, other, *own = ("".join(rng.choice("abcdefgh ") for _ in range(200)) for _ in range(8))
    rows = [(1, one), (2, other), (None, own[0] + one), (None, own[1]), (None, other[:120] + own[2] + own[0]), (3, own[3] + other[20:]), (3, own[4] + own[5]), (3, one[:90] + own[3])]
    docs = spark.createDataFrame([(k, x, n) for n, (k, x) in enumerate(rows)], "doc_id long, text string, n long").repartition(3)
    kept = {r["n"]: r["r"]["kept"] for r in suffix_dedup.repeated_spans(docs).select("n", suffix_dedup.removal().alias("r")).collect()}
    assert kept == {0: one, 1: other, 2: own[0], 3: own[1], 4: own[2] + own[0], 5: own[3], 6: own[4] + own[5], 7: own[3]}


def test_columns_named_like_the_operators_own_come_through(spark):
    passage = " ".join(str(k) for k in range(100, 140))
    names = ["_digest", "_id", "_row", "_cut", "_spans", "id", "key", "fp", "column_2", "n_chars"]
    rows = [(1, f"first {passage}"), (2, f"second {passage}"), (2, f"third {passage} x"), (None, None), (None, "first")]
    docs = spark.createDataFrame([(*row, *[f"{n}{row[0]}" for n in names[:-1]], 7) for row in rows], ["doc_id", "text", *names])
    for operator, left in ((simhash.keep_one_of_each_group, 5), (suffix_dedup.remove_repeats, 5)):
        kept = operator(docs)
        assert kept.columns == docs.columns
        assert sorted(r["_digest"] + r["column_2"] for r in kept.collect()) == sorted(f"_digest{k}column_2{k}" for k, _ in rows)
        assert kept.count() == left


def test_shards_merge_to_the_same_result():
    rows = [(k, x.encode()) for k, x in overlapping_rows() if x and len(x.encode()) >= 50]
    text, sizes = np.frombuffer(b"".join(x for _, x in rows), np.uint8), np.array([len(x) for _, x in rows])
    arguments = text, sizes, np.ones(len(rows), np.uint64), np.array([k for k, _ in rows])
    whole = suffix_dedup.seen_before(*arguments)
    assert whole.any() and (whole == suffix_dedup.seen_before(*arguments, shard=700)).all()


def test_suffix_array_is_sorted():
    text = np.frombuffer(b"banana bandana " * 4 + b"ananas", np.uint8)
    order = suffix_dedup.suffix_array(text, len(text))
    assert [bytes(text[i:]) for i in order] == sorted(bytes(text[i:]) for i in range(len(text)))


def test_fingerprint_likeness(spark):
    rng = random.Random(4)
    one, other = (" ".join(str(rng.randrange(10**6)) for _ in range(2000)) for _ in range(2))
    half = one[: len(one) // 2] + other[: len(one) // 2]
    rows = [(1, one, one), (2, one, half), (3, one, other), (4, None, ""), (5, "short", "short"), (6, "é" * 10**6, "é" * 10**6)]
    docs = spark.createDataFrame(rows, "k int, a string, b string").withColumns({"fa": fingerprints.fingerprint("a"), "fb": fingerprints.fingerprint("b")})
    docs = docs.select("k", (F.col("fa") == F.col("fb")).alias("same"), fingerprints.likeness("fa", "fb").alias("near"), fingerprints.common_prefix("a", "b").alias("shared"))
    got = {r["k"]: r for r in docs.collect()}
    assert [got[k]["same"] for k in range(1, 7)] == [True, False, False, True, True, True]
    assert got[1]["near"] == 1 and 0.25 < got[2]["near"] < 0.75 and got[3]["near"] < 0.1
    assert got[2]["shared"] == len(os.path.commonprefix([one, half])) and got[6]["shared"] == 2 * 10**6


def test_short_texts_with_an_equal_half_are_alike(spark):
    long = "x" + "".join(random.Random(9).choices("abcdefghij ", k=600))
    rows = [("abcdefghijklmnopqrst", "abcdefghij0123456789"), ("abcdefghijklmnopqrst", "01234567890123456789"), (long, long[:500])]
    docs = spark.createDataFrame(rows, "a string, b string").withColumns({"fa": fingerprints.fingerprint("a"), "fb": fingerprints.fingerprint("b")})
    near = [r["near"] for r in docs.select("a", "b", fingerprints.likeness("fa", "fb").alias("near")).orderBy("a", F.desc("b")).collect()]
    assert 0.2 < near[0] < 0.8 and near[1] == 0 and near[2] > 0


def test_common_extensions_from_any_position():
    a, b = (np.frombuffer(x, np.uint8) for x in (b"xxhello worldyy", b"say hello wormhole"))
    one, other = fingerprints.PrefixHashes.of(a), fingerprints.PrefixHashes.of(b)
    assert fingerprints.common_extensions(one, np.array([2]), other, np.array([4]), np.array([10])).tolist() == [9]
    assert len(fingerprints._sketches(pa.array(["", "a"]))) == 2
