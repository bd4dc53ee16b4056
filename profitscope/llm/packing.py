"""Packing tokenised documents into as few fixed-length sequences as possible.

Only the histogram of piece lengths reaches the driver: its size is fixed by
the sequence length. There the configuration linear program (which sets of
lengths fill a sequence, and how often each set is used) is solved by
multiplicative weights with a knapsack program as pricing, then rounded. The
pieces find their places in the rounded configurations by their rank among
pieces of equal length, all in parallel.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W
from tokenizers import Tokenizer

from profitscope.llm.tables import documents
from profitscope.llm.text_arrays import blocks, text_bytes
from profitscope.sources.checkpoints import materialise

CAPACITY = 2048
END_OF_TEXT = 0
_LETTER = np.isin(np.arange(256), np.arange(97, 123))
_STOP = np.isin(np.arange(256), list(b".,"))


class WordTokenizer(dict):
    """Token ids of texts by way of their words, each encoded once.

    For tokenizers that drop white space and ignore ASCII case, so that a text's ids are those of its
    words in turn. Maps a word to its number; ``limit`` bounds the words kept in memory.
    """

    def __init__(self, path: str, limit: int = 200_000) -> None:
        super().__init__()
        self.tokenizer, self.limit = Tokenizer.from_file(path), limit
        self.special = [token.content.encode() for token in self.tokenizer.get_added_tokens_decoder().values()]
        self._reset()

    def _reset(self) -> None:
        self.clear()
        self.new: list[str] = []
        self.ids, self.ends = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        self.new.append(word.decode("utf-8"))
        return number

    def _encode_words(self, words: list[str]) -> list[list[int]]:
        """Ids of each word. Words of plain letters need only the model, without the steps before it."""
        plain = self.tokenizer.model.tokenize
        others = iter(self.tokenizer.encode_batch_fast([x for x in words if not (x.isascii() and x.isalpha())], add_special_tokens=False))
        return [[t.id for t in plain(x)] if x.isascii() and x.isalpha() else next(others).ids for x in words]

    def _lowered(self, raw: bytes) -> np.ndarray:
        """The bytes with A-Z in lower case, but for places like special tokens: those are told by their case."""
        lowered = raw.lower()
        data = np.frombuffer(lowered, np.uint8)
        for token in self.special:
            at = lowered.find(token.lower())
            if at >= 0 and not data.flags.writeable:
                data = data.copy()
            while at >= 0:
                data[at : at + len(token)] = np.frombuffer(raw, np.uint8, len(token), at)
                at = lowered.find(token.lower(), at + len(token))
        return data

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, and the n + 1 bounds between texts."""
        if len(self) > self.limit:
            self._reset()
        data, offsets = text_bytes(texts)
        data = self._lowered(data.tobytes())
        # A full stop or comma after a letter is a token of its own: parting them leaves fewer distinct words.
        part = np.flatnonzero(_LETTER[data[:-1]] & _STOP[data[1:]]) + 1
        raw = np.insert(data, part, 32).tobytes()
        offsets = offsets + np.searchsorted(part, offsets)
        found = [raw[a:b].split() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        sizes = [len(x) for x in found]
        numbers = np.fromiter(map(self.__getitem__, chain.from_iterable(found)), np.int64, sum(sizes))
        if self.new:
            encoded, self.new = self._encode_words(self.new), []
            self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(encoded), np.uint32)])
            self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum([len(x) for x in encoded])])
        lengths = self.ends[numbers + 1] - self.ends[numbers]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        places = np.repeat(self.ends[numbers] - ends[:-1], lengths) + np.arange(ends[-1])
        return self.ids[places], ends[np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)]


@lru_cache(maxsize=1)
def _tokenizer(path: str) -> WordTokenizer:
    """One tokenizer a worker process, so that its tasks share the words seen."""
    return WordTokenizer(path)


def pieces(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", capacity: int = CAPACITY) -> DataFrame:
    """(key, piece, start, length, ids_crc32): every document's ids and a final end-of-text id, cut at ``capacity``.

    ``tokenizer`` is the path of a tokenizer file, readable on every executor. A null text is empty: one id.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _tokenizer(tokenizer)
        for batch in batches:
            done = 0
            for block in blocks(batch["text"]):
                ids, bounds = encoder.encode(block)
                rows = []
                for row, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True), done):
                    own = np.append(ids[a:b], np.uint32(END_OF_TEXT)).astype("<u4")
                    for piece, start in enumerate(range(0, len(own), capacity)):
                        part = own[start : start + capacity]
                        rows.append((row, piece, start, len(part), zlib.crc32(part)))
                done += len(block)
                row, *columns = (pa.array(np.array(x, np.int64)) for x in zip(*rows, strict=True))
                columns[0] = columns[0].cast(pa.int32())
                yield pa.RecordBatch.from_arrays([batch["key"].take(row), *columns], ["key", "piece", "start", "length", "ids_crc32"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(cut, f"key {rows.schema['key'].dataType.simpleString()}, piece int, start long, length long, ids_crc32 long").withColumnRenamed("key", key)


def _fill(values: np.ndarray) -> np.ndarray:
    """The set of lengths of greatest total value that fits a sequence, found by an unbounded knapsack program.

    ``values`` holds the value of each length from 0 to the capacity, 0 for lengths that can't be taken.
    """
    capacity = len(values) - 1
    best, taken = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)  # best: by the room that is left
    for room in range(1, capacity + 1):
        total = values[1 : room + 1] + best[capacity - room + 1 :]
        taken[room] = total.argmax() + 1
        best[capacity - room] = total[taken[room] - 1]
    chosen, room = [], capacity
    while room:
        if values[taken[room]] > 0:
            chosen.append(taken[room])
        room -= taken[room]
    return np.array(chosen, np.int64)


def _solve_program(counts: np.ndarray, rate: float = 2.0, stop: float = 0.2) -> list[tuple[np.ndarray, float]]:
    """Configurations and how often to use each (fractions), covering all but a share ``stop`` of the pieces.

    Multiplicative weights: lengths of which more is left than of others gain value, so each round's
    best-filled configuration serves those that lag behind. A round uses up a length or half its pieces, so the
    rounds are bounded by the number of lengths, not of pieces.
    """
    capacity, some = len(counts) - 1, counts > 0
    left, size = counts.astype(float), np.arange(len(counts)) / capacity
    program = []
    while left.sum() > stop * counts.sum():
        share = left / np.maximum(counts, 1)
        chosen = _fill(np.where(left >= 1, size * np.exp(rate * (share - share[some].mean())), 0))
        if not len(chosen):
            break
        used = np.bincount(chosen, minlength=capacity + 1)
        has = used > 0
        times = min((left[has] / used[has]).min(), max(1.0, 0.5 * (counts[has] / used[has]).min()))
        program.append((chosen, times))
        left = np.maximum(left - used * times, 0)
    return program


def _best_fit(counts: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Configurations for all pieces by best fit, longest first; equal sequences are handled as one."""
    capacity = len(counts) - 1
    by_room: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)
    rooms = np.zeros(capacity + 1, bool)
    for length in range(capacity, 0, -1):
        left = int(counts[length])
        while left:
            tight = np.flatnonzero(rooms[length:])
            room = int(tight[0]) + length if len(tight) else capacity
            content, times = by_room[room].pop() if len(tight) else ((), left)
            filled = min(times, left)
            if times > filled:
                by_room[room].append((content, times - filled))
            by_room[room - length].append(((*content, length), filled))
            rooms[room], rooms[room - length] = bool(by_room[room]), True
            left -= filled
    return [x for group in by_room.values() for x in group]


def configurations(counts: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Sets of lengths and the number of sequences that hold each, placing every piece of the histogram exactly once.

    ``counts`` holds the number of pieces of each length from 0 to the capacity. The program's solution is
    rounded down; what that leaves is placed by best fit.
    """
    left, found = counts.copy(), []
    for chosen, times in _solve_program(counts):
        used = np.bincount(chosen, minlength=len(counts))
        whole = min(int(times), int((left[used > 0] // used[used > 0]).min()))
        if whole:
            found.append((tuple(map(int, chosen)), whole))
            left -= used * whole
    return found + _best_fit(left)


def pack(lengths: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add sequence_id and offset to rows with a ``length`` of 1 to ``capacity``; sequences are filled without gaps.

    Rows may repeat; each has a place of its own. An empty table stays empty.
    """
    rows = materialise(lengths).withColumn("_part", F.spark_partition_id())
    counted = materialise(rows.groupBy("_part", "length").agg(F.count("*").alias("n")))
    counts = np.zeros(capacity + 1, np.int64)
    for row in counted.groupBy("length").agg(F.sum("n").alias("n")).collect():  # one row a length
        counts[row["length"]] = row["n"]

    keys, sequences, offsets = [], [], []
    ranked, sequence = np.zeros(capacity + 1, np.int64), 0
    for content, times in configurations(counts):
        at = 0
        for length in content:
            keys.append((length << 44) + ranked[length])
            sequences.append(sequence)
            offsets.append(at)
            ranked[length] += times
            at += length
        sequence += times
    order = np.argsort(np.array(keys, np.int64))
    plan = rows.sparkSession.sparkContext.broadcast([np.array(x, np.int64)[order] for x in (keys, sequences, offsets)])

    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        keys, sequences, offsets = plan.value
        key = (length.to_numpy(zero_copy_only=False) << 44) + rank.to_numpy(zero_copy_only=False)
        at = np.searchsorted(keys, key, "right") - 1
        return pa.StructArray.from_arrays([pa.array(sequences[at] + key - keys[at]), pa.array(offsets[at])], ["sequence_id", "offset"])

    before = F.sum("n").over(W.partitionBy("length").orderBy("_part")) - F.col("n")
    within = F.row_number().over(W.partitionBy("_part", "length").orderBy(F.lit(0))) - 1
    ranks = rows.withColumn("_within", within).join(counted.select("_part", "length", before.alias("_before")), ["_part", "length"])
    placed = ranks.withColumn("_place", F.arrow_udf(place, "sequence_id long, offset long")(F.col("length").cast("long"), (F.col("_before") + F.col("_within")).cast("long")))
    return placed.select(*lengths.columns, "_place.*")


def pack_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Tokenise and pack all documents; ``tokenizer`` defaults to the word tokenizer in the folder TOKENIZER_DIR."""
    return pack(pieces(docs, tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))


def document_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences."""
    return pack_documents(documents(spark, folder))
