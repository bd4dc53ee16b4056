"""Mixing, packing, token counts and archives: exact laws and round trips."""

from __future__ import annotations

import os
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from profitscope.llm import packing, simhash, source_mixing, suffix_dedup, token_counts, warc
from profitscope.sources.checkpoints import shared_folder

TEXTS = [None, "", "Hello, world. It's É. İ 漢字 12.5,a", "a\n\nb c\n", "\n\nstart", "word " * 5000, "<|endoftext|> as text", "end."]


def test_mix_meets_capped_targets(spark):
    rows = [(k, f"s{k % 4}" if k % 4 else None, 10 + k % 7) for k in range(4000)] + [(9000 + k, "tiny", 5) for k in range(3)] + [(9999, "none", 0)]
    sized = spark.createDataFrame(rows, "doc_id long, source string, size long").withColumn("sample_key", source_mixing.sampling_key(F.lit(0.5), text="source"))
    got = source_mixing.mix(sized).collect()
    again = source_mixing.mix(sized.repartition(7)).collect()
    assert {(r["doc_id"], r["copies"]) for r in got} == {(r["doc_id"], r["copies"]) for r in again}
    by_source: dict = {}
    for r in got:
        of = by_source.setdefault(r["source"], [0, r["target"], r["source_size"]])
        of[0] += r["size"] * r["copies"]
    total = sum(size for _, _, size in by_source.values())
    assert sum(target for _, target, _ in by_source.values()) == pytest.approx(1.5 * total)
    assert all(abs(taken - target) <= 10 and target <= 2 * size for taken, target, size in by_source.values())
    weights = {"none": 3, "s1": 1, "s2": 2, "s3": 3, "tiny": 1, None: 2}
    level = {s: t / weights[s] for s, (_, t, size) in by_source.items() if t < 2 * size}
    assert max(level.values()) == pytest.approx(min(level.values()))


def test_documents_are_taken_in_the_order_of_their_keys(spark, scratch):
    """Also where none of a source has an identifier, and copies are many. The texts are made up for the test."""
    rows = [(k if k % 3 else None, f"{'w ' * (k % 9)}{k}", f"s{k % 3}", None, 0) for k in range(3000)] + [(None, "same old text", "s0", 5, 1)] * 900
    spark.createDataFrame(rows, "doc_id long, text string, source string, row long, _copy int").repartition(5).write.parquet(f"{scratch}/mixed")
    docs = spark.read.parquet(f"{scratch}/mixed")
    sized = docs.select("*", source_mixing.word_count().alias("size"), source_mixing.sampling_key(source_mixing.quality_weight()).alias("sample_key"))
    got = source_mixing.mix(sized).collect()
    for source in ("s0", "s1", "s2"):
        of = sorted((r["sample_key"], r["size"], r["copies"]) for r in got if r["source"] == source)
        total, target = sum(size for _, size, _ in of), next(r["target"] for r in got if r["source"] == source)
        left, want = target % total if target < 2 * total else 0, []
        for _, size, _ in of:
            want.append(int(target // total) + (left > 0 and size / 2 <= left))
            left -= size
        assert [copies for _, _, copies in of] == want
        assert abs(sum(size * copies for _, size, copies in of) - target) <= 5
    repeated = source_mixing.repeat_to_targets(docs)
    assert repeated.columns == docs.columns
    assert repeated.groupBy("text").count().where("text <> 'same old text'").count() == len({r["text"] for r in got if r["copies"] and r["text"] != "same old text"})
    assert repeated.count() == sum(r["copies"] for r in got)


def test_mix_of_nothing(spark, scratch):
    nothing = spark.createDataFrame([], "doc_id long, text string, source string")
    nothing.write.parquet(f"{scratch}/nothing-to-mix")
    for docs in (nothing, spark.read.parquet(f"{scratch}/nothing-to-mix")):
        assert source_mixing.repeat_to_targets(docs).count() == 0


def test_word_count_ignores_only_ascii_space(spark):
    texts = {None: 0, "": 0, " \n": 0, " a b\x0bc ": 3, "a b": 1, "x\r\ny": 2}
    rows = spark.createDataFrame([(x,) for x in texts], "text string").select("text", source_mixing.word_count().alias("n")).collect()
    assert {r["text"]: r["n"] for r in rows} == texts


def test_packed_pieces_fill_sequences_without_gaps(spark):
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.createDataFrame([(k, x) for k, x in enumerate(TEXTS * 5)], "doc_id long, text string").repartition(3)
    rows = packing.pack_documents(docs.unionByName(docs.where("doc_id < 3")), tokenizer).collect()
    plain = Tokenizer.from_file(tokenizer)
    sizes = [len(plain.encode(x or "", add_special_tokens=False).ids) + 1 for x in TEXTS]
    assert sum(r["length"] for r in rows) == 5 * sum(sizes) + sum(sizes[:3])
    end: dict = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == end.get(r["sequence_id"], 0)
        end[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(end.values()) <= packing.CAPACITY
    assert len(end) <= -(-sum(r["length"] for r in rows) // packing.CAPACITY) + 2


def test_pieces_equal_whole_text_encoding(spark):
    """Special tokens, in capitals too, accents, other scripts and long texts, all made up for the test."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [*TEXTS, "<|EndOfText|>", "A<|endoftext|>B <|STARTOFTEXT|>, x", "<|endoftext|><|ENDOFTEXT|>.", "ÀÉ e\u0301. ΣΑΣ ǅ ﬁ İI", "Привет, МИР. 漢字かな", "It's WE'LL 'S 3.14,15 A.B.C, a..b,,c", "\x00\x1c\u2028\u3000x\xa0y\u200b.", "<|endof text|>", "MiXeD, Case. " * 3000]
    rng = np.random.default_rng(3)
    parts = ["<|", "|>", "endoftext", "EndOfText", "<|endoftext|>", "é", "É.", " ", ",", ".", "Ab", "\n", "'s", "٣"]
    texts += ["".join(rng.choice(parts, 40)) for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    got = sorted(tuple(r) for r in packing.pieces(docs, path).select("doc_id", "piece", "start", "length", "ids_crc32").collect())
    tokenizer, want = Tokenizer.from_file(path), []
    for k, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        want += [(k, n, at, len(ids[at : at + 2048]), zlib.crc32(ids[at : at + 2048])) for n, at in enumerate(range(0, len(ids), 2048))]
    assert got == want


def test_configurations_place_every_length_once():
    counts = np.random.default_rng(5).poisson(3, 257)
    counts[0] = 0
    placed = np.zeros(257, np.int64)
    for content, times in packing.configurations(counts):
        assert sum(content) <= 256
        np.add.at(placed, list(content), times)
    assert (placed == counts).all()


def test_section_tokens_add_up_to_whole_documents(spark):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    encoder = token_counts.OffsetEncoder(ranks)
    got: dict = {}
    for r in token_counts.section_tokens(docs, ranks).collect():
        got.setdefault(r["doc_id"], []).append(r)
    for key, text in enumerate(TEXTS):
        assert sum(r["n_tokens"] for r in got[key]) == len(encoder.encoding.encode_ordinary(text or ""))
        assert sum(r["n_bytes"] for r in got[key]) == len((text or "").encode())


def test_tokens_belong_to_the_line_that_they_start_in(spark):
    """Against a walk over every token of every text."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encoding = token_counts.OffsetEncoder(ranks).encoding
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").repartition(3)
    got = {(r["doc_id"], r["section"]): (r["start"], r["n_bytes"], r["n_tokens"], r["n_crossing"]) for r in token_counts.section_tokens(docs, ranks).collect()}
    want = {}
    for key, text in enumerate(TEXTS):
        raw, at, spans = (text or "").encode(), 0, []
        for token in encoding.encode_ordinary(text or ""):
            size = len(encoding.decode_single_token_bytes(token))
            spans.append((at, at + size))
            at += size
        lines = [m.span() for m in re.finditer(rb"\A\n*[^\n]+\n*|[^\n]+\n*|\A\n+\Z", raw)] or [(0, 0)]
        for n, (start, end) in enumerate(lines):
            inside = [b for a, b in spans if start <= a < end]
            want[key, n] = (start, end - start, len(inside), sum(b > end for b in inside))
    assert got == want


def test_crossing_tokens_belong_where_they_start():
    bounds = np.array([0, 3, 5, 9])  # tokens 0-3, 3-5, 5-9
    tokens, crossing = token_counts.attribute(bounds, np.array([0, 4]), np.array([4, 9]))
    assert tokens.tolist() == [2, 1] and crossing.tolist() == [1, 0]


def test_archives_return_every_payload(spark):
    pages = [(1, "http://a", "x\r\n\r\ny" * 1000), (2, None, "x\r\n\r\ny" * 1000), (3, "http://c d", None), (4, "u", ""), (5, "u", "é" * 7), (6, "u", "WARC/1.1\r\n")]
    folder = f"{shared_folder(spark)}/archives"
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), folder)
    payloads: dict = {}
    for r in sorted(warc.read_chunks(spark, folder, chunk=700).collect(), key=lambda r: (r["record_id"], r["chunk"])):
        assert len(r["data"]) <= 700
        payloads.setdefault(r["record_id"], [b"", r["refers_to"]])[0] += bytes(r["data"])
        assert r["bytes_so_far"] == len(payloads[r["record_id"]][0])
        if r["last"] and r["record_type"] == "response":
            assert r["digest_so_far"] == r["stated_digest"]
    assert {k: v[1] for k, v in payloads.items()} == {"1": None, "2": "1", "3": None, "4": "3", "5": None, "6": None}
    assert all(payloads[str(k)][0] == (html or "").encode() for k, _, html in pages if payloads[str(k)][1] is None)


def test_empty_tables(spark):
    nothing = spark.createDataFrame([], "doc_id long, text string, source string, lang string, n_chars long")
    tokenizer, ranks = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("word_bpe_49k.json", "byte_bpe_50k.tiktoken"))
    for found in (packing.pack_documents(nothing, tokenizer), token_counts.section_tokens(nothing, ranks), simhash.groups(nothing), suffix_dedup.remove_repeats(nothing)):
        assert found.count() == 0
    folder = f"{shared_folder(spark)}/no-archives"
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), folder)
    assert warc.read_chunks(spark, folder).count() == 0


def test_program_covers_most_pieces_of_many_lengths():
    counts = np.full(801, 1000)
    counts[0] = 0
    placed = sum(len(chosen) * times for chosen, times in packing._solve_program(counts))
    assert placed >= 0.8 * counts.sum()
